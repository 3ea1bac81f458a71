"""Jobs that serve the dashboard and export watchlisted wallet data for investigators."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from txrisk.functions.numbers import zero_if_null
from txrisk.functions.text import normalize_text
from txrisk.functions.wallets import file_stem, history_file_name
from txrisk.operators import wallets as views
from txrisk.operators.cleaning import clean_report
from txrisk.operators.ends import COUNTERPARTY_COL, is_on_side
from txrisk.operators.sketches import active_wallets, daily_wallet_sketches
from txrisk.operators.skew import materialize_if_large
from txrisk.operators.watchlist import wallet_histories
from txrisk.plans.reporting import DEEP_DIVE, HISTORIES, WATCHLIST
from txrisk.schema import (
    HIGH_RISK_THRESHOLD,
    HISTORY_COLUMNS,
    BLOCK_TIMESTAMP,
    TX_HASH,
    WALLET,
)
from txrisk.sources import exports, files
from txrisk.sources.readers import read_report, read_watchlist
from txrisk.sources.writers import write_report, write_table


def dashboard_watchlist_panel(
    spark: SparkSession,
    watchlist_path: str,
    report_path: str,
    histories_dir: str | None = None,
) -> DataFrame:
    """Return each watchlisted wallet with its preview, alert count and the mean risk of its sent transactions.

    `report_path` points to the scored report or the deep dive. A wallet's saved history in
    `histories_dir`, if it has one, takes precedence over the report.
    """
    wallets = read_watchlist(spark, watchlist_path)
    report = read_report(spark, report_path, "scored report")
    return views.watchlist_panel(
        _load_sent_transactions(wallets, report, histories_dir), wallets
    )


def dashboard_wallet_drilldown(
    spark: SparkSession,
    reports_dir: str,
    wallet_hashes: Sequence[str] = (),
    threshold: float = HIGH_RISK_THRESHOLD,
) -> DataFrame:
    """Build timelines from saved reports for all watchlisted wallets, or only those in `wallet_hashes`.

    A wallet's `source` is its saved history if one exists, even if empty, and otherwise the deep dive.
    The full scored report is not needed. Timestamps are truncated to seconds to match saved histories.
    """
    wallets = read_watchlist(spark, files.join_path(reports_dir, WATCHLIST))
    deep_dive = read_report(spark, files.join_path(reports_dir, DEEP_DIVE), "deep dive")
    if wallet_hashes:
        wallets = wallets.filter(
            F.col(WALLET).isin(
                [normalize_text(F.lit(wallet_hash)) for wallet_hash in wallet_hashes]
            )
        )
    sent = _load_sent_transactions(
        wallets, deep_dive, files.join_path(reports_dir, HISTORIES)
    )
    timelines = views.with_history_sequence(
        materialize_if_large(
            sent.withColumn(BLOCK_TIMESTAMP, F.date_trunc("second", BLOCK_TIMESTAMP))
        ),
        threshold,
    )
    return timelines.select(WALLET, "seq", "source", *HISTORY_COLUMNS, "is_risky")


def export_wallet_activity(
    spark: SparkSession,
    watchlist_path: str,
    scored_path: str,
    output_path: str,
    side: str = "both",
) -> DataFrame:
    """Export watchlisted wallets' transactions on `side` (`sent`, `received` or `both`) as CSV and return them."""
    scored = read_report(spark, scored_path, "scored report")
    activity = views.wallet_activity(
        scored, read_watchlist(spark, watchlist_path), side
    )
    write_report(activity, output_path)
    return activity


def export_wallet_histories(
    spark: SparkSession, watchlist_path: str, scored_path: str, output_dir: str
) -> DataFrame:
    """Overwrite the CSV histories of watchlisted wallets and return a manifest of the written files."""
    wallets = read_watchlist(spark, watchlist_path)
    scored = read_report(spark, scored_path, "scored report")
    exports.write_wallet_histories(
        wallet_histories(scored, wallets), wallets, output_dir
    )

    written_by_wallet = exports.read_wallet_histories(wallets, output_dir).groupBy(
        WALLET
    )
    file_stats = written_by_wallet.agg(
        F.count("*").alias("row_count"),
        F.min(BLOCK_TIMESTAMP).alias("first_sent"),
        F.max(BLOCK_TIMESTAMP).alias("last_sent"),
    )
    return wallets.join(file_stats, WALLET, "left").select(
        WALLET,
        history_file_name(WALLET).alias(exports.FILE_NAME),
        zero_if_null("row_count").alias("row_count"),
        "first_sent",
        "last_sent",
    )


def export_case_bundles(
    spark: SparkSession, watchlist_path: str, scored_path: str, output_dir: str
) -> DataFrame:
    """Overwrite the case directories of watchlisted wallets and return the summaries as written.

    Each `case=<name>` directory contains `part=sent` and `part=received` as CSV and `part=summary` as JSON.
    """
    wallets = read_watchlist(spark, watchlist_path)
    scored = read_report(spark, scored_path, "scored report")
    case_col = file_stem(WALLET).alias("case")

    part_col = F.when(is_on_side("sent"), "sent").otherwise("received").alias("part")
    case_transactions = views.watchlisted_wallet_sides(scored, wallets).select(
        case_col, part_col, TX_HASH, COUNTERPARTY_COL, *HISTORY_COLUMNS
    )
    expected_partitions = wallets.select(
        case_col, F.explode(F.lit(["sent", "received"])).alias("part")
    )
    exports.write_csv_exports(case_transactions, expected_partitions, output_dir)

    summaries = views.case_summaries(scored, wallets)
    summary_export = summaries.select("*", case_col, F.lit("summary").alias("part"))
    writer = summary_export.write.option("ignoreNullFields", False).mode("append")
    writer.partitionBy("case", "part").json(str(output_dir))
    reader = spark.read.options(recursiveFileLookup=True, pathGlobFilter="*.json")
    return reader.schema(summaries.schema).json(str(output_dir))


def summarize_active_wallets(
    spark: SparkSession, scored_path: str, summaries_path: str
) -> DataFrame:
    """Write daily wallet sketches and use them to estimate distinct wallets per day, per month and overall."""
    scored = read_report(spark, scored_path, "scored report")
    return active_wallets(write_table(daily_wallet_sketches(scored), summaries_path))


def _load_sent_transactions(
    wallets: DataFrame, report: DataFrame, histories_dir: str | None
) -> DataFrame:
    """Load sent transactions from saved histories, falling back to the report with missing columns as null."""
    missing_columns = {
        name: F.lit(None) for name in HISTORY_COLUMNS if name not in report.columns
    }

    def load_from_report(selected_wallets: DataFrame) -> DataFrame:
        return wallet_histories(
            report.withColumns(missing_columns), selected_wallets
        ).withColumn("source", F.lit(DEEP_DIVE))

    if histories_dir is None or not files.exists(wallets.sparkSession, histories_dir):
        return load_from_report(wallets)
    saved_histories = clean_report(
        exports.read_wallet_histories(wallets, histories_dir)
    )
    wallets_without_history = wallets.join(
        exports.wallets_with_history(wallets, histories_dir), WALLET, "left_anti"
    )
    return saved_histories.withColumn("source", F.lit("history")).unionByName(
        load_from_report(wallets_without_history)
    )
