"""The fitted isolation forest model and its DataFrame scoring functions."""

import pickle
from collections.abc import Iterator, Mapping
from dataclasses import dataclass, replace
from functools import cached_property

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.ml import Model
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from txrisk.ml import trees
from txrisk.ml.scaler import Scaler
from txrisk.operators.features import zero_filled_features

# Pickle by value so executors need only NumPy and PyArrow, not an installed copy of this package.
cloudpickle.register_pickle_by_value(trees)


@dataclass(eq=False, repr=False)
class AnomalyModel(Model):
    """Isolation forest with its scaler and score offset. `transform` adds three columns to the features:

    `anomaly_score` in (0, 1], higher for rows that are easier to isolate; `raw_score`, which is
    `-anomaly_score - score_offset`; and `is_anomaly`, true where `raw_score` is negative.
    """

    name: str
    scaler: Scaler
    trees: list[list[dict]]
    sample_size: int
    contamination: float
    score_offset: float
    seed: int | None = None

    def __post_init__(self) -> None:
        super().__init__()

    @cached_property
    def leaf_index(self) -> trees.LeafIndex:
        return trees.LeafIndex(self.trees, self.scaler.features, self.sample_size)

    def with_offset(self, score_offset: float) -> "AnomalyModel":
        return replace(self, score_offset=score_offset)

    def anomaly_score(self, spark: SparkSession) -> Column:
        """Return a column that computes the anomaly score from a row's unscaled features."""
        return routed_anomaly_score(spark, {0: self}, F.lit(0))

    def _transform(self, dataset: DataFrame) -> DataFrame:
        scored = dataset.withColumn(
            "anomaly_score", self.anomaly_score(dataset.sparkSession)
        )
        return with_raw_score(scored, F.lit(self.score_offset))


def with_raw_score(scored: DataFrame, offset: Column) -> DataFrame:
    """Add `raw_score` and `is_anomaly` to rows that have an `anomaly_score`."""
    df = scored.withColumn("raw_score", -F.col("anomaly_score") - offset)
    return df.withColumn("is_anomaly", F.col("raw_score") < 0)


def routed_anomaly_score(
    spark: SparkSession, models: Mapping[int, AnomalyModel], model_id: Column
) -> Column:
    """Return a column that scores each row with the model selected by `model_id`, without a shuffle.

    Only the models are broadcast; their size depends on their hyperparameters, not on the data volume.
    """
    features = sorted(
        {name for model in models.values() for name in model.scaler.features}
    )
    scorers = {
        key: (model.scaler.entries(), model.leaf_index) for key, model in models.items()
    }
    # Use cloudpickle first: broadcasts use plain pickle, which would serialise the `trees` classes by reference.
    broadcast_scorers = spark.sparkContext.broadcast(cloudpickle.dumps(scorers))

    @F.arrow_udf("double")
    def anomaly_score(batches: Iterator[tuple[pa.Array, ...]]) -> Iterator[pa.Array]:
        local_scorers = pickle.loads(broadcast_scorers.value)
        for batch in batches:
            model_ids, *values = (array.to_numpy() for array in batch)
            columns, scores = dict(zip(features, values)), np.empty(len(model_ids))
            for key in np.unique(model_ids):
                (scaler_entries, leaf_index), mask = (
                    local_scorers[key],
                    model_ids == key,
                )
                scaled = [
                    (columns[entry["feature"]][mask] - entry["mean"]) / entry["scale"]
                    for entry in scaler_entries
                ]
                scores[mask] = leaf_index.anomaly_scores(scaled)
            yield pa.array(scores)

    return anomaly_score(model_id, *zero_filled_features(features))
