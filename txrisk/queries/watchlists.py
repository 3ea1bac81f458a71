"""Alerts and watchlists from the saved scored report."""

from pyspark.sql import DataFrame, SparkSession

from txrisk.operators import alerts
from txrisk.operators import watchlist as lists
from txrisk.operators.evaluation import latest_labels
from txrisk.plans import reporting, watchlists
from txrisk.queries.dataset import ARCHIVE, VERDICTS, WATCHLIST, Dataset
from txrisk.schema import HIGH_RISK_THRESHOLD, RISK_SCORE, TX_HASH
from txrisk.sources import files, readers, writers


def top_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 100 rows with the highest risk scores."""
    return alerts.top_alerts(Dataset(spark, data_dir).archive())


def triage_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each high-risk transaction with its severity, review status and queue rank."""
    dataset = Dataset(spark, data_dir)
    return alerts.triage_alerts(
        dataset.archive(HIGH_RISK_THRESHOLD), latest_labels(dataset.raw(VERDICTS))
    )


def alert_funding_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest payment the sender received before each high-risk transaction."""
    return alerts.find_funding_sources(Dataset(spark, data_dir).archive())


def high_risk(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the rows scoring at or above the high-risk threshold."""
    return alerts.filter_high_risk(
        Dataset(spark, data_dir).archive(HIGH_RISK_THRESHOLD)
    )


def flag_risky(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag whether each row scores at or above the high-risk threshold."""
    return alerts.flag_risky(
        Dataset(spark, data_dir).archive().select(TX_HASH, RISK_SCORE)
    )


def risky_counts_by_role(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each wallet's high-risk transactions as sender and as receiver."""
    return lists.risky_counts_by_role(
        Dataset(spark, data_dir).archive(HIGH_RISK_THRESHOLD)
    )


def wallet_risk_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank all wallets that have high-risk transactions by their high-risk count."""
    return lists.wallet_risk_totals(
        Dataset(spark, data_dir).archive(HIGH_RISK_THRESHOLD)
    )


def watchlist(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 50 wallets with the most high-risk transactions."""
    return lists.watchlist(Dataset(spark, data_dir).archive(HIGH_RISK_THRESHOLD))


def risk_levels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the watchlist bucketed into three risk levels, without writing a report."""
    return lists.with_risk_level(watchlist(spark, data_dir))


def generate_watchlist(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the standalone watchlist job and return the watchlist with its risk levels."""
    dataset = Dataset(spark, data_dir)
    return watchlists.generate_watchlist(spark, dataset.path(ARCHIVE), dataset.output())


def refresh_watchlist(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the watchlist computed from the report into the saved one and return the result."""
    dataset = Dataset(spark, data_dir)
    paths = (dataset.path(WATCHLIST), dataset.path(ARCHIVE), dataset.output())
    return watchlists.refresh_watchlist(spark, *paths)


def rolling_watchlist(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a watchlist for each day, computed over a trailing seven-day window."""
    return lists.rolling_watchlist(Dataset(spark, data_dir).archive())


def watchlist_deep_dive(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all transactions involving a wallet on the watchlist computed from the report."""
    return lists.deep_dive(
        Dataset(spark, data_dir).archive(), watchlist(spark, data_dir)
    )


def deep_dive(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all transactions involving a wallet on the saved watchlist."""
    dataset = Dataset(spark, data_dir)
    return lists.deep_dive(dataset.archive(), dataset.watchlist())


def wallet_histories(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the timestamp, value and risk score of each transaction sent by a watchlisted wallet."""
    dataset = Dataset(spark, data_dir)
    return lists.wallet_histories(dataset.archive(), dataset.watchlist())


def read_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the report, normalising hashes and replacing invalid values with null."""
    return Dataset(spark, data_dir).archive()


def write_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the report to CSV and read it back."""
    dataset = Dataset(spark, data_dir)
    output_dir = dataset.output()
    writers.write_reports({reporting.SCORED: dataset.archive()}, output_dir)
    return readers.read_report(spark, files.join_path(output_dir, reporting.SCORED))
