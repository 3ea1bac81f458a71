"""Queries that compute chart data."""

from pyspark.sql import DataFrame, SparkSession

from txrisk.operators import correlation, distributions
from txrisk.operators.scoring import with_heuristic_risk
from txrisk.queries.dataset import Dataset
from txrisk.schema import FEATURES


def risk_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a histogram of risk scores with 30 equal-width bins."""
    return distributions.risk_histogram(Dataset(spark, data_dir).archive())


def top_alert_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a 10-bin histogram of risk scores for the top 100 alerts."""
    return distributions.top_alert_distribution(Dataset(spark, data_dir).archive())


def risk_density(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the kernel density estimate of the risk score."""
    return distributions.risk_density(Dataset(spark, data_dir).archive())


def risk_density_by_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the kernel density estimate of the risk score for each hour of the day."""
    return distributions.risk_density_by_hour(Dataset(spark, data_dir).archive())


def risk_box_by_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return box plot statistics of the risk score for each hour of the day."""
    return distributions.risk_box_by_hour(Dataset(spark, data_dir).archive())


def value_vs_risk(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a 2D histogram of transaction value and risk score."""
    return distributions.value_vs_risk(Dataset(spark, data_dir).archive())


def risk_over_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return an hourly time series of risk score statistics."""
    return distributions.risk_over_time(Dataset(spark, data_dir).archive())


def feature_correlation(spark: SparkSession, data_dir: str) -> DataFrame:
    """The correlation matrix of the nine features and the heuristic score."""
    features_df = Dataset(spark, data_dir).features().select(*FEATURES)
    return correlation.feature_correlation(with_heuristic_risk(features_df))
