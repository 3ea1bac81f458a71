"""Queries that evaluate the ranking quality of the saved risk scores."""

from pyspark.sql import DataFrame, SparkSession

from txrisk.operators import evaluation
from txrisk.operators.joins import join_by_key
from txrisk.plans import evaluation as jobs
from txrisk.queries.dataset import ARCHIVE, VERDICTS, Dataset
from txrisk.schema import RISK_SCORE, BLOCK_TIMESTAMP, TX_HASH


def evaluate_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute ROC AUC and average precision, with the top 1% of scores pseudo-labelled as anomalies."""
    return jobs.evaluate_scores(spark, Dataset(spark, data_dir).path(ARCHIVE))


def evaluate_against_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute ROC AUC and average precision against analyst verdicts."""
    dataset = Dataset(spark, data_dir)
    return jobs.evaluate_against_verdicts(
        spark, dataset.path(ARCHIVE), dataset.path(VERDICTS)
    )


def pseudo_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Label each scored row by whether its score is in the top 1%."""
    return evaluation.pseudo_labels(
        Dataset(spark, data_dir).archive().select(TX_HASH, BLOCK_TIMESTAMP, RISK_SCORE)
    )


def evaluation_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the validation set from the top 1% of rows and a sample of five times as many other rows."""
    return evaluation.evaluation_sample(
        pseudo_labels(spark, data_dir).drop("threshold")
    )


def roc_auc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute ROC AUC: the probability that a row labelled illicit scores above one labelled licit."""
    return evaluation.roc_auc(_load_labelled_rows(spark, data_dir))


def average_precision(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the average precision of the risk score over rows with an analyst verdict."""
    return evaluation.average_precision(_load_labelled_rows(spark, data_dir))


def threshold_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute alert volume, precision and recall at each integer threshold."""
    dataset = Dataset(spark, data_dir)
    return evaluation.threshold_sweep(
        dataset.archive(), evaluation.latest_labels(dataset.raw(VERDICTS))
    )


def _load_labelled_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    dataset = Dataset(spark, data_dir)
    return join_by_key(
        dataset.archive(), evaluation.latest_labels(dataset.raw(VERDICTS)), [TX_HASH]
    )
