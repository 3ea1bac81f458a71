"""Wallet-level queries for the dashboard and for investigations."""

from pyspark.sql import DataFrame, SparkSession

from txrisk.operators import wallets, watchlist
from txrisk.operators.cleaning import deduplicate_transactions
from txrisk.plans import investigation, reporting, watchlists
from txrisk.queries.dataset import ARCHIVE, SEARCHES, WATCHLIST, Dataset
from txrisk.sources.files import join_path


def dashboard_watchlist_panel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each watchlist wallet's hash preview, alert count and mean risk score of sent transactions."""
    dataset = Dataset(spark, data_dir)
    return investigation.dashboard_watchlist_panel(
        spark, dataset.path(WATCHLIST), dataset.path(ARCHIVE)
    )


def dashboard_wallet_drilldown(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build timelines for a new watchlist from the saved watchlist's histories and the new deep-dive report."""
    dataset = Dataset(spark, data_dir)
    output_dir = dataset.output()
    archive_path = dataset.path(ARCHIVE)
    investigation.export_wallet_histories(
        spark,
        dataset.path(WATCHLIST),
        archive_path,
        join_path(output_dir, reporting.HISTORIES),
    )
    watchlists.generate_watchlist(spark, archive_path, output_dir)
    return investigation.dashboard_wallet_drilldown(spark, output_dir)


def watchlist_listing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Derive a watchlist from the scored report and format it for the dashboard."""
    return wallets.watchlist_listing(
        watchlist.watchlist(Dataset(spark, data_dir).archive())
    )


def wallet_avg_risk(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the mean risk score of each watchlist wallet's sent transactions."""
    dataset = Dataset(spark, data_dir)
    watchlist_df = dataset.watchlist()
    return wallets.wallet_avg_risk(
        watchlist.wallet_histories(dataset.archive(), watchlist_df), watchlist_df
    )


def overview_kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the four KPIs shown in the dashboard overview."""
    dataset = Dataset(spark, data_dir)
    return wallets.overview_kpis(dataset.archive(), dataset.watchlist())


def wallet_timelines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each watchlist wallet's sent transactions, numbered in chronological order."""
    dataset = Dataset(spark, data_dir)
    return wallets.wallet_timelines(dataset.archive(), dataset.watchlist())


def wallet_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all transactions sent or received by each watchlist wallet."""
    return investigation.export_wallet_activity(spark, *_export_paths(spark, data_dir))


def export_wallet_histories(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export each watchlist wallet's transaction history and return the manifest."""
    return investigation.export_wallet_histories(spark, *_export_paths(spark, data_dir))


def export_case_bundles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export a case bundle for each watchlist wallet and return the case summaries."""
    return investigation.export_case_bundles(spark, *_export_paths(spark, data_dir))


def wallet_kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the wallet explorer's KPIs per wallet and side (sent, received or both)."""
    return wallets.wallet_kpis(Dataset(spark, data_dir).archive())


def search_wallets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the wallets matching each wallet explorer search."""
    dataset = Dataset(spark, data_dir)
    return wallets.search_wallets(
        dataset.archive(), dataset.raw(SEARCHES), dataset.watchlist()
    )


def top_senders_by_avg_risk(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten senders with the highest mean risk score."""
    return wallets.top_senders_by_avg_risk(Dataset(spark, data_dir).archive())


def wallet_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate volumes, fees, counterparty counts and first/last seen times for each wallet in the ledger."""
    ledger_df = Dataset(spark, data_dir).ledger(pool_missing=False)
    return wallets.wallet_profiles(deduplicate_transactions(ledger_df))


def watchlist_counterparties(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each watchlist wallet's top ten counterparties by transaction count."""
    dataset = Dataset(spark, data_dir)
    return wallets.top_counterparties(dataset.archive(), dataset.watchlist())


def wallet_risk_sparklines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each watchlist wallet's daily risk series on a shared date axis."""
    dataset = Dataset(spark, data_dir)
    return wallets.risk_sparklines(dataset.archive(), dataset.watchlist())


def approx_active_wallets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct active and high-risk wallet counts per period from stored daily sketches."""
    dataset = Dataset(spark, data_dir)
    return investigation.summarize_active_wallets(
        spark, dataset.path(ARCHIVE), dataset.output()
    )


def _export_paths(spark: SparkSession, data_dir: str) -> tuple[str, str, str]:
    dataset = Dataset(spark, data_dir)
    return dataset.path(WATCHLIST), dataset.path(ARCHIVE), dataset.output()
