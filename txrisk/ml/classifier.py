"""Classifier trained on analyst labels to predict the probability that a transaction is illicit."""

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from txrisk.functions.numbers import zero_if_null
from txrisk.operators.evaluation import LABEL
from txrisk.schema import FEATURES
from txrisk.sources.scratch import create_small_dataframe

# One low-weight synthetic example per class keeps the fit well defined when a class has no labels.
_PRIOR_WEIGHT = 0.01


def _build_input_vector() -> Column:
    """Build a vector of the signed-log features (they are heavy-tailed) plus the z-score's log magnitude."""
    log_magnitudes = {
        name: F.log1p(F.abs(zero_if_null(name).cast("double"))) for name in FEATURES
    }
    signed_logs = [
        F.signum(zero_if_null(name)) * magnitude
        for name, magnitude in log_magnitudes.items()
    ]
    return array_to_vector(F.array(*signed_logs, log_magnitudes["value_z_score"]))


def fit_classifier(
    labelled: DataFrame, regularization: float = 0.01
) -> LogisticRegressionModel:
    """Fit a logistic regression on rows with the nine features and `is_illicit`.

    Its optimum is unique, so the fit does not depend on how the rows are partitioned, and its
    probabilities average out to the illicit share of the training rows.
    """
    examples = labelled.select(*FEATURES, LABEL, F.lit(1.0).alias("weight"))
    prior_rows = [{LABEL: label, "weight": _PRIOR_WEIGHT} for label in (False, True)]
    examples = examples.unionByName(
        create_small_dataframe(labelled.sparkSession, prior_rows, examples.schema),
        allowMissingColumns=True,
    )
    train_df = examples.select(
        _build_input_vector().alias("features"),
        F.col(LABEL).cast("double").alias("label"),
        "weight",
    )
    estimator = LogisticRegression(regParam=regularization, weightCol="weight")
    return estimator.fit(train_df.hint("rebalance"))


def predict_illicit(
    features: DataFrame, classifier: LogisticRegressionModel
) -> DataFrame:
    """Add `illicit_probability` to rows with the nine features."""
    predictions = classifier.transform(
        features.withColumn("features", _build_input_vector())
    )
    probability = vector_to_array(F.col("probability"))[1]
    return predictions.select(
        *features.columns, probability.alias("illicit_probability")
    )
