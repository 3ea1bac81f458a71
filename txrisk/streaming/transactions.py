"""Streaming jobs on the raw transaction feed. All jobs deduplicate redelivered transactions."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from txrisk.functions.times import is_in_dates, seconds_between, utc_date
from txrisk.operators.baselines import SENT_VALUE
from txrisk.operators.cleaning import prepare_transactions
from txrisk.operators.features import with_value_eth
from txrisk.operators.history import merge_across_midnight, merge_runs, single_runs
from txrisk.operators.joins import salted_join
from txrisk.operators.skew import materialize_if_large
from txrisk.operators.watchlist import deep_dive
from txrisk.schema import (
    LEDGER_COLUMNS,
    RECEIVER,
    SENDER,
    BLOCK_TIMESTAMP,
    TX_HASH,
    WALLET,
)
from txrisk.sources.scratch import materialize
from txrisk.streaming import jobs
from txrisk.streaming.jobs import StreamJob
from txrisk.streaming.redelivery import delivered_once

_RUN_DATE = "run_date"


def ingest_transactions(feed: DataFrame, folder: str, salt: str) -> StreamJob:
    """Create a job that appends pseudonymised transactions and their indexing delay to a table."""
    indexing_delay = seconds_between(BLOCK_TIMESTAMP, "indexed_at").alias(
        "delay_seconds"
    )
    transactions_df = prepare_transactions(feed, salt).select(
        *LEDGER_COLUMNS, indexing_delay
    )
    return jobs.create_append_job(delivered_once(transactions_df, [TX_HASH]), folder)


def screen_against_watchlist(
    feed: DataFrame, wallets: DataFrame, folder: str, salt: str
) -> StreamJob:
    """Create a job that appends one row per transaction involving a watchlisted wallet.

    Only matching transactions are kept in the deduplication state.
    """
    matched_wallet = F.when(F.col("direction") == "sent", F.col(SENDER)).otherwise(
        F.col(RECEIVER)
    )
    matches_df = deep_dive(
        with_value_eth(prepare_transactions(feed, salt)), wallets
    ).select(
        TX_HASH, matched_wallet.alias(WALLET), "direction", BLOCK_TIMESTAMP, "value_eth"
    )
    return jobs.create_append_job(delivered_once(matches_df, [TX_HASH]), folder)


def sender_baselines(feed: DataFrame, folder: str, salt: str) -> StreamJob:
    """Create a job that upserts per-sender baselines.

    Each baseline holds the transaction count, last send time, and mean and sample standard
    deviation of the value sent.
    """
    sender_stats_df = (
        _deduplicate_sent_transactions(feed, salt)
        .groupBy(SENDER)
        .agg(
            F.count(BLOCK_TIMESTAMP).alias("tx_count"),
            F.max(BLOCK_TIMESTAMP).alias("last_sent"),
            *SENT_VALUE.aggregates("value_eth"),
        )
    )
    baselines_df = sender_stats_df.select(
        SENDER,
        "tx_count",
        "last_sent",
        SENT_VALUE.count.alias("value_count"),
        SENT_VALUE.mean.alias("sender_mean"),
        SENT_VALUE.sample_std.alias("sender_std"),
    )
    return jobs.create_upsert_job(baselines_df, folder, [SENDER])


def sender_bursts(
    feed: DataFrame,
    folder: str,
    salt: str,
    max_gap_seconds: float = 600,
    min_size: int = 3,
) -> StreamJob:
    """Create a job that sessionises each sender's transactions into runs.

    Consecutive transactions in a run are at most `max_gap_seconds` apart.

    Session windows require a watermark, which would drop late data. Instead, runs of every size are
    stored by UTC date. Each micro-batch reads only the dates it contains and is merged with stored
    runs within `max_gap_seconds` of its time range per sender and date, so a late row can still
    extend a run or merge two. Reading the output merges runs across midnight and returns those with
    at least `min_size` transactions.
    """
    group_cols = [_RUN_DATE, SENDER]
    key_cols = [_RUN_DATE, SENDER, "burst_start"]
    table = jobs.get_output_table(feed.sparkSession, folder, key_cols, clustered=True)
    runs_df = single_runs(
        _deduplicate_sent_transactions(feed, salt, pool_missing=False)
    ).select(utc_date("burst_start").alias(_RUN_DATE), "*")

    def merge_batch(batch_df: DataFrame, batch_id: int) -> None:
        batch_label = jobs.format_batch_label(batch_id)
        if not table.labels():
            table.upsert(
                merge_runs(batch_df, max_gap_seconds, [_RUN_DATE]), batch_label
            )
            return
        time_ranges_df = batch_df.groupBy(*group_cols).agg(
            F.min("burst_start").alias("earliest"), F.max("burst_end").alias("latest")
        )
        batch_dates = sorted(
            run_date for (run_date,) in batch_df.select(_RUN_DATE).distinct().collect()
        )
        stored_runs_df = table.read(
            restrict=lambda df: df.filter(is_in_dates(F.col(_RUN_DATE), batch_dates))
        )
        candidate_runs_df = materialize(
            salted_join(
                stored_runs_df,
                materialize_if_large(time_ranges_df),
                group_cols,
                "burst_start",
            )
            .filter(seconds_between("burst_end", "earliest") <= max_gap_seconds)
            .filter(seconds_between("latest", "burst_start") <= max_gap_seconds)
            .select(*batch_df.columns)
        )
        merged_df = materialize(
            merge_runs(batch_df.union(candidate_runs_df), max_gap_seconds, [_RUN_DATE])
        )
        changed_df = merged_df.join(
            candidate_runs_df, [*key_cols, "tx_count"], "left_anti"
        ).select(*batch_df.columns)
        table.upsert(
            changed_df,
            batch_label,
            deleted=candidate_runs_df.join(merged_df, key_cols, "left_anti"),
        )

    def read_bursts() -> DataFrame:
        merged_runs_df = merge_across_midnight(
            table.read_or_empty(runs_df.schema).drop(_RUN_DATE), max_gap_seconds
        )
        return merged_runs_df.filter(F.col("tx_count") >= min_size)

    return jobs.create_foreach_batch_job(runs_df, folder, merge_batch, read_bursts)


def _deduplicate_sent_transactions(
    feed: DataFrame, salt: str, pool_missing: bool = True
) -> DataFrame:
    transactions_df = with_value_eth(prepare_transactions(feed, salt, pool_missing))
    return delivered_once(
        transactions_df.select(TX_HASH, SENDER, BLOCK_TIMESTAMP, "value_eth"), [TX_HASH]
    )
