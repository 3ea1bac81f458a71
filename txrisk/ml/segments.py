"""Segmentation of wallets into peer groups with similar behaviour."""

from dataclasses import dataclass
from functools import partial

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from txrisk.ml.scaler import Scaler, fit_scalers, scale_features
from txrisk.parallel import run_concurrently
from txrisk.schema import WALLET
from txrisk.sources.scratch import materialize

# Wallet profile columns used as clustering features.
PROFILE_FEATURES = (
    "sent_count",
    "received_count",
    "sent_eth",
    "received_eth",
    "counterparty_count",
)

_POINTS_PER_TASK = 100_000


@dataclass(frozen=True)
class Segmentation:
    """Each wallet's `segment` and `distance` to its centroid, the segment centroids and the fitted scaler."""

    wallets: DataFrame
    means: DataFrame
    scaler: Scaler


def segment_wallets(
    profiles: DataFrame, num_segments: int = 8, starts: int = 4, seed: int = 42
) -> Segmentation:
    """Cluster wallet profiles with k-means on standardised log features, keeping the best of `starts` runs."""
    log_features = [
        F.log1p(F.greatest(F.col(name), F.lit(0.0))).alias(name)
        for name in PROFILE_FEATURES
    ]
    log_profiles = materialize(profiles.select(WALLET, *log_features))
    scaler_row = fit_scalers(log_profiles, PROFILE_FEATURES).first()
    scaler = Scaler.from_entries(scaler_row["scaler"] if scaler_row else [])
    points = scale_features(log_profiles, scaler)
    assignments = _run_kmeans(
        points,
        scaler_row["row_count"] if scaler_row else 0,
        num_segments,
        range(seed, seed + starts),
    )

    centroid_aggs = [F.avg(name).alias(f"mean_{name}") for name in PROFILE_FEATURES]
    centroids = materialize(assignments.groupBy("segment").agg(*centroid_aggs))
    distance = F.sqrt(
        sum((F.col(name) - F.col(f"mean_{name}")) ** 2 for name in PROFILE_FEATURES)
    )
    wallets = assignments.join(F.broadcast(centroids), "segment")
    return Segmentation(
        wallets.select(WALLET, "segment", distance.alias("distance")), centroids, scaler
    )


def _run_kmeans(
    points: DataFrame, num_points: int, num_segments: int, seeds: range
) -> DataFrame:
    if num_points == 0:
        return points.withColumn("segment", F.lit(0))
    # Unlike the block solver, the row solver handles fewer distinct points than segments.
    estimators = [
        KMeans(k=num_segments, seed=seed, weightCol="weight", tol=0.01, solver="row")
        for seed in seeds
    ]
    vector = array_to_vector(F.array(*PROFILE_FEATURES))
    # Deduplicate wallets with identical features into one weighted point. Initial centroids are sampled
    # by row position, so partition and sort deterministically to make reruns reproducible.
    train_df = (
        points.groupBy(*PROFILE_FEATURES)
        .agg(F.count("*").alias("weight"), F.min(F.xxhash64(WALLET)).alias("place"))
        .repartition(num_points // _POINTS_PER_TASK + 1, "place")
        .sortWithinPartitions("place")
        .select(vector.alias("features"), "weight")
        .persist()
    )
    try:
        models = run_concurrently(
            points.sparkSession,
            *(partial(estimator.fit, train_df) for estimator in estimators),
        )
        best_model = min(
            models, key=lambda model: round(model.summary.trainingCost / num_points, 9)
        )
    finally:
        train_df.unpersist()
    return best_model.setPredictionCol("segment").transform(
        points.withColumn("features", vector)
    )
