"""Model monitoring: alert explanations, comparison with the heuristic, feature drift and offset estimation."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from txrisk.functions.numbers import zero_if_null
from txrisk.functions.times import utc_week_start
from txrisk.ml.model import AnomalyModel
from txrisk.ml.scaler import Scaler, scale_features
from txrisk.operators.alerts import rank_top_alerts
from txrisk.operators.scoring import (
    with_heuristic_risk,
    with_model_risk,
    compute_raw_scores,
)
from txrisk.operators.sketches import QUANTILE_ACCURACY
from txrisk.schema import (
    ALERT_COUNT,
    FEATURES,
    SENDER_TX_GAP,
    HIGH_RISK_THRESHOLD,
    RISK_SCORE,
    BLOCK_TIMESTAMP,
    TX_HASH,
)
from txrisk.sources.scratch import materialize


def explain_top_alerts(
    features: DataFrame, model: AnomalyModel, k: int = ALERT_COUNT
) -> DataFrame:
    """For each top alert and feature, compute the drop in anomaly score when it is set to its training mean."""
    scored = with_model_risk(model.transform(features.select(TX_HASH, *FEATURES)))
    values = F.array(*(zero_if_null(name).cast("double") for name in FEATURES))
    exploded_features = F.explode(F.map_from_arrays(F.lit(list(FEATURES)), values))
    ablated_features = {
        name: F.when(F.col("feature") == name, mean).otherwise(F.col(name))
        for name, mean in zip(model.scaler.features, model.scaler.means)
    }
    contribution = F.col("anomaly_score") - model.anomaly_score(features.sparkSession)
    return (
        rank_top_alerts(scored, k, tiebreak=[F.desc(SENDER_TX_GAP)])
        .select("*", exploded_features.alias("feature", "feature_value"))
        .withColumns(ablated_features)
        .withColumn("contribution", contribution)
        .select(
            "alert_rank",
            "feature",
            TX_HASH,
            RISK_SCORE,
            "feature_value",
            "contribution",
        )
    )


def compare_with_heuristic(
    features: DataFrame,
    model: AnomalyModel,
    threshold: float = HIGH_RISK_THRESHOLD,
    k: int = ALERT_COUNT,
) -> DataFrame:
    """Compare model and heuristic in one row: high-risk counts, top-`k` overlap and Spearman correlation."""
    inputs = compute_raw_scores(features, model).select(
        TX_HASH, "raw_score", "value_z_score", "tx_fee"
    )
    scored = with_heuristic_risk(
        with_model_risk(inputs).withColumnRenamed(RISK_SCORE, "model")
    )
    scores = materialize(
        scored.groupBy(TX_HASH).agg(
            F.max("model").alias("model"), F.max(RISK_SCORE).alias("heuristic")
        )
    )

    def get_top_k(score_col: str) -> DataFrame:
        return scores.orderBy(F.desc(score_col), TX_HASH).limit(k).select(TX_HASH)

    def compute_ranks(score_col: str) -> DataFrame:
        # Both scores have two decimals and lie in 0..100, so this has at most 10,001 rows.
        rank = F.sum("count").over(Window.orderBy(score_col)) - (F.col("count") - 1) / 2
        return F.broadcast(
            scores.groupBy(score_col)
            .count()
            .select(score_col, rank.alias(f"{score_col}_rank"))
        )

    model_high = F.col("model") >= threshold
    heuristic_high = F.col("heuristic") >= threshold
    both_vary = (F.min("model") < F.max("model")) & (
        F.min("heuristic") < F.max("heuristic")
    )
    stddev_product = F.stddev_pop("model_rank") * F.stddev_pop("heuristic_rank")
    correlation = F.try_divide(
        F.covar_pop("model_rank", "heuristic_rank"), stddev_product
    )
    ranked = scores.join(compute_ranks("model"), "model").join(
        compute_ranks("heuristic"), "heuristic"
    )
    metrics = ranked.agg(
        F.count("*").alias("tx_count"),
        F.count_if(model_high).alias("model_high_count"),
        F.count_if(heuristic_high).alias("heuristic_high_count"),
        F.count_if(model_high & heuristic_high).alias("both_high_count"),
        F.when(both_vary, correlation).alias("rank_correlation"),
    )
    overlap = (
        get_top_k("model")
        .join(get_top_k("heuristic"), TX_HASH)
        .agg(F.count("*"))
        .scalar()
    )
    return metrics.select(
        *metrics.columns[:-1], overlap.alias("top_overlap"), "rank_correlation"
    )


def feature_drift(
    features: DataFrame, scaler: Scaler, extreme: float = 3.0
) -> DataFrame:
    """Compute each feature's mean shift and spread per UTC week, in training standard deviations."""

    def build_drift_stats(name: str) -> Column:
        return F.struct(
            F.lit(name).alias("feature"),
            F.count("*").alias("tx_count"),
            F.avg(name).alias("mean_shift"),
            F.stddev_pop(name).alias("spread_ratio"),
            F.count_if(F.abs(name) > extreme).alias("extreme_count"),
        )

    return (
        scale_features(features.filter(F.col(BLOCK_TIMESTAMP).isNotNull()), scaler)
        .groupBy(utc_week_start(BLOCK_TIMESTAMP).alias("week_start"))
        .agg(F.array(*map(build_drift_stats, scaler.features)).alias("features"))
        .select("week_start", F.inline("features"))
    )


def estimate_offset(features: DataFrame, model: AnomalyModel) -> DataFrame:
    """Return one row with the count flagged by the current offset and the offset matching `contamination`.

    Scores are aggregated directly into a quantile sketch, so they are neither materialised nor shuffled.
    """
    scores = features.select(
        (-model.anomaly_score(features.sparkSession)).alias("negated")
    )
    return scores.agg(
        F.count("*").alias("tx_count"),
        F.lit(model.score_offset).alias("old_offset"),
        F.count_if(F.col("negated") < model.score_offset).alias("old_flagged_count"),
        F.percentile_approx("negated", model.contamination, QUANTILE_ACCURACY).alias(
            "new_offset"
        ),
    )
