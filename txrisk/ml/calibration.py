"""Calibration of the relative risk score to the probability that a transaction is illicit."""

from pyspark.ml.regression import IsotonicRegression
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from txrisk.operators.evaluation import LABEL, highest_scores
from txrisk.operators.groups import Groups, Running
from txrisk.operators.joins import join_by_key
from txrisk.schema import RISK_SCORE, TX_HASH
from txrisk.sources.scratch import materialize

PROBABILITY_COL = "illicit_probability"


def fit_calibration(scored: DataFrame, labels: DataFrame) -> DataFrame:
    """Fit an isotonic regression and return transaction counts and the probability per distinct score."""
    score_counts = materialize(
        highest_scores(scored)
        .join(labels, TX_HASH, "left")
        .groupBy(RISK_SCORE)
        .agg(
            F.count("*").alias("tx_count"),
            F.count(LABEL).alias("labelled_count"),
            F.count_if(LABEL).alias("illicit_count"),
        )
    )
    has_labels = F.col("labelled_count") > 0
    illicit_rates = score_counts.filter(has_labels).withColumn(
        "label", F.expr("illicit_count / labelled_count")
    )
    if illicit_rates.isEmpty():
        return score_counts.withColumn(PROBABILITY_COL, F.lit(None).cast("double"))
    estimator = IsotonicRegression(
        featuresCol=RISK_SCORE,
        weightCol="labelled_count",
        predictionCol=PROBABILITY_COL,
    )
    predictions = estimator.fit(illicit_rates).transform(score_counts)
    return _fill_missing_fits(
        predictions.withColumn(
            PROBABILITY_COL, F.when(has_labels, F.col(PROBABILITY_COL))
        )
    )


def apply_calibration(scored: DataFrame, calibration: DataFrame) -> DataFrame:
    """Add `illicit_probability` to scored rows, including those whose score is not in `calibration`."""
    scores = scored.select(RISK_SCORE).dropna()
    lookup = (
        calibration.select(RISK_SCORE, PROBABILITY_COL)
        .unionByName(scores, allowMissingColumns=True)
        .groupBy(RISK_SCORE)
        .agg(F.max(PROBABILITY_COL).alias(PROBABILITY_COL))
    )
    return join_by_key(scored, _fill_missing_fits(materialize(lookup)), [RISK_SCORE])


def _fill_missing_fits(calibration: DataFrame) -> DataFrame:
    """Forward-fill null probabilities in score order, using the minimum probability for leading nulls."""
    # The fit is non-decreasing, so the running max equals the last non-null value.
    filled = (
        Groups.of(calibration, [], [RISK_SCORE])
        .with_preceding({"_below": Running.max(F.col(PROBABILITY_COL))})
        .with_totals({"_lowest": F.min(PROBABILITY_COL)})
        .with_columns(
            {PROBABILITY_COL: F.coalesce(PROBABILITY_COL, "_below", "_lowest")}
        )
    )
    return filled.rows().drop("_below", "_lowest")
