"""Compute risk scores from 0 to 100 using the anomaly model or the heuristic.

Both scores are min-max scaled per batch: the whole table, or each group of the `scope` columns.
The batch's min and max are needed before any row can be scored, so the rows are materialized once
to avoid evaluating their features and the model's trees twice.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from txrisk.functions.numbers import zero_if_null, round_two_decimals
from txrisk.ml.model import AnomalyModel
from txrisk.operators import features
from txrisk.operators.joins import salted_join
from txrisk.operators.skew import materialize_if_large
from txrisk.schema import RISK_SCORE
from txrisk.sources.scratch import materialize

# Heuristic weights for the z-score and fee, and an epsilon that prevents division by zero when scaling.
Z_WEIGHT = 0.6
FEE_WEIGHT = 0.4
RANGE_EPSILON = 1e-9

_LOW, _HIGH = "_low", "_high"


def with_model_risk(raw_scores: DataFrame, scope: Sequence[str] = ()) -> DataFrame:
    """Add `risk_score`, scaled from 100 for the batch's lowest `raw_score` to 0 for its highest."""
    df = _with_min_max(materialize(raw_scores), F.col("raw_score"), scope)
    scaled_score = zero_if_null(
        F.try_divide(F.col("raw_score") - F.col(_LOW), F.col(_HIGH) - F.col(_LOW))
    )
    return df.withColumn(RISK_SCORE, round_two_decimals(100 * (1 - scaled_score))).drop(
        _LOW, _HIGH
    )


def with_heuristic_risk(
    df: DataFrame,
    scope: Sequence[str] = (),
    z_weight: float = Z_WEIGHT,
    fee_weight: float = FEE_WEIGHT,
) -> DataFrame:
    """Add `risk_score` from a weighted sum of the amount's absolute per-sender z-score and the scaled fee."""
    fee = zero_if_null("tx_fee")
    weighted_sum = z_weight * F.abs(
        zero_if_null("value_z_score")
    ) + fee_weight * _min_max_scale(fee)
    unscaled_scores = _with_min_max(materialize(df), fee, scope).withColumn(
        RISK_SCORE, weighted_sum
    )
    df = _with_min_max(unscaled_scores.drop(_LOW, _HIGH), F.col(RISK_SCORE), scope)
    score = round_two_decimals(100 * _min_max_scale(F.col(RISK_SCORE)))
    return df.withColumn(RISK_SCORE, score).drop(_LOW, _HIGH)


def with_heuristic_features(
    transactions: DataFrame, scope: Sequence[str] = ()
) -> DataFrame:
    """Add only the features the heuristic needs, none of which require sorting."""
    df = features.with_transaction_fee(features.with_value_eth(transactions))
    sender_stats = features.compute_sender_stats(df, scope)
    return features.value_z_score(features.attach_sender_stats(df, sender_stats, scope))


def compute_raw_scores(df: DataFrame, model: AnomalyModel) -> DataFrame:
    """Apply the model to a DataFrame of features, adding only `raw_score`."""
    return model.transform(df).drop("anomaly_score", "is_anomaly")


def score_transactions(
    df: DataFrame, model: AnomalyModel | None = None, scope: Sequence[str] = ()
) -> DataFrame:
    """Score a DataFrame of features with `model`, or the heuristic if it is None. `score_method` records which."""
    if model is None:
        return with_heuristic_risk(df, scope).withColumn(
            "score_method", F.lit("heuristic")
        )
    return with_model_risk(compute_raw_scores(df, model), scope).withColumn(
        "score_method", F.lit("model")
    )


def _min_max_scale(value: Column) -> Column:
    return (value - F.col(_LOW)) / (F.col(_HIGH) - F.col(_LOW) + RANGE_EPSILON)


def _with_min_max(df: DataFrame, value: Column, scope: Sequence[str]) -> DataFrame:
    bounds = df.groupBy(*scope).agg(F.min(value).alias(_LOW), F.max(value).alias(_HIGH))
    if scope:
        return salted_join(df, materialize_if_large(bounds), scope, value)
    global_bounds = bounds.first().asDict()
    return df.withColumns(
        {name: F.lit(bound).cast("double") for name, bound in global_bounds.items()}
    )
