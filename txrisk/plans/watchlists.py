"""Jobs that build and maintain the watchlist from a saved scored report."""

import hashlib

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from txrisk.operators import watchlist
from txrisk.operators.watchlist import RISKY_COUNT_COL
from txrisk.plans.reporting import DEEP_DIVE, WATCHLIST
from txrisk.schema import HIGH_RISK_THRESHOLD, WALLET, WATCHLIST_SIZE
from txrisk.sources.keyed_table import KeyedTable
from txrisk.sources.readers import read_report, read_watchlist
from txrisk.sources.scratch import materialize, scratch_scope
from txrisk.sources.writers import write_reports


def generate_watchlist(
    spark: SparkSession,
    scored_path: str,
    output_dir: str,
    threshold: float = HIGH_RISK_THRESHOLD,
    list_size: int = WATCHLIST_SIZE,
) -> DataFrame:
    """Select the wallets with the most high-risk transactions and assign each a risk level.

    Overwrites the watchlist and deep-dive reports, and returns the watchlist.
    """
    scored_df = read_report(spark, scored_path, "scored report")
    high_risk_df = read_report(spark, scored_path, min_score=threshold)
    watchlist_df = materialize(
        watchlist.with_risk_level(
            watchlist.watchlist(high_risk_df, threshold, list_size)
        )
    )
    write_reports(
        {
            WATCHLIST: watchlist_df,
            DEEP_DIVE: watchlist.deep_dive(scored_df, watchlist_df),
        },
        output_dir,
    )
    return watchlist_df


def refresh_watchlist(
    spark: SparkSession,
    watchlist_path: str,
    scored_path: str,
    store_dir: str,
    threshold: float = HIGH_RISK_THRESHOLD,
    list_size: int = WATCHLIST_SIZE,
) -> DataFrame:
    """Upsert a report's watchlist into the stored table, marking wallets as added, kept or dropped.

    The first run initializes the table from the watchlist at `watchlist_path`. A refresh with the same
    counts and settings as the previous one is a no-op, regardless of the source files. Returns the
    stored table.
    """
    high_risk_df = read_report(spark, scored_path, "scored report", min_score=threshold)
    table = KeyedTable(spark, store_dir, [WALLET])
    if not table.labels():
        initial_df = read_watchlist(spark, watchlist_path).select(
            WALLET,
            F.lit("added").alias("status"),
            F.lit(None).cast("long").alias("old_count"),
            F.col(RISKY_COUNT_COL).alias("new_count"),
            F.lit(None).cast("string").alias("risk_level"),
        )
        table.replace(initial_df, "start")

    with scratch_scope(spark):
        counts_df = materialize(watchlist.risky_counts_by_role(high_risk_df, threshold))
        checksum = counts_df.agg(
            F.bit_xor(F.xxhash64(WALLET, RISKY_COUNT_COL))
        ).first()[0]
        idempotency_key = hashlib.sha256(
            repr((checksum, float(threshold), list_size)).encode()
        ).hexdigest()[:16]
        applied_labels = table.labels()
        if not applied_labels[-1].endswith(idempotency_key):
            active_df = table.read().filter(F.col("status") != "dropped")
            previous_df = active_df.select(
                WALLET, F.col("new_count").alias(RISKY_COUNT_COL)
            )
            table.upsert(
                watchlist.merge_watchlists(previous_df, counts_df, list_size),
                f"{len(applied_labels)}_{idempotency_key}",
            )
    return table.read()
