"""Streaming jobs on the feed of scored transactions."""

from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from txrisk.functions.times import (
    MICROS_PER_HOUR,
    periods_since_epoch,
    seconds_between,
    utc_date,
)
from txrisk.operators.alerts import filter_high_risk, is_high_risk, rank_top_alerts
from txrisk.operators.cleaning import clean_report
from txrisk.operators.ends import explode_wallet_sides
from txrisk.operators.watchlist import (
    RISKY_COUNT_COL,
    top_risky_wallets,
    with_risk_level,
)
from txrisk.schema import (
    ALERT_COUNT,
    HIGH_RISK_THRESHOLD,
    RISK_SCORE,
    BLOCK_TIMESTAMP,
    TX_HASH,
    WALLET,
    WATCHLIST_SIZE,
)
from txrisk.streaming import jobs
from txrisk.streaming.jobs import StreamJob
from txrisk.streaming.redelivery import delivered_once

_LIVE_WATCHLIST_SCHEMA = f"{WALLET} string, {RISKY_COUNT_COL} bigint, risk_level string, last_risky_at timestamp"
_DAILY_ALERTS_SCHEMA = (
    f"alert_date date, alert_rank int, {TX_HASH} string, {RISK_SCORE} double"
)


def live_watchlist(
    feed: DataFrame,
    folder: str,
    threshold: float = HIGH_RISK_THRESHOLD,
    size: int = WATCHLIST_SIZE,
) -> StreamJob:
    """Republish the watchlist with risk levels after each micro-batch.

    The streaming state holds counts for all wallets. Counts only increase, so the new watchlist can
    be computed from the previous one plus the wallets updated in this batch.
    """
    table = jobs.get_output_table(feed.sparkSession, folder, [WALLET])
    counts_df = (
        explode_wallet_sides(filter_high_risk(clean_report(feed), threshold))
        .groupBy(WALLET)
        .agg(
            F.count("*").alias(RISKY_COUNT_COL),
            F.max(BLOCK_TIMESTAMP).alias("last_risky_at"),
        )
    )

    def publish_watchlist(batch_df: DataFrame, batch_id: int) -> None:
        if table.labels():
            by_wallet = batch_df.union(table.read().select(*batch_df.columns)).groupBy(
                WALLET
            )
            batch_df = by_wallet.agg(
                *(F.max(name).alias(name) for name in batch_df.columns[1:])
            )
        watchlist_df = with_risk_level(top_risky_wallets(batch_df, size))
        output_df = watchlist_df.select(
            WALLET, RISKY_COUNT_COL, "risk_level", "last_risky_at"
        )
        table.replace(output_df, jobs.format_batch_label(batch_id))

    return jobs.create_foreach_batch_job(
        counts_df,
        folder,
        publish_watchlist,
        partial(table.read_or_empty, _LIVE_WATCHLIST_SCHEMA),
        output_mode="update",
    )


def daily_top_alerts(feed: DataFrame, folder: str, k: int = ALERT_COUNT) -> StreamJob:
    """Maintain the top `k` transactions by risk score for each UTC day, including late arrivals.

    The stored rankings are the only state needed: an evicted transaction can only re-enter with a
    higher score, which supersedes its earlier one.
    """
    table = jobs.get_output_table(
        feed.sparkSession, folder, ["alert_date", "alert_rank"]
    )
    scored_df = clean_report(feed).dropna(subset=[BLOCK_TIMESTAMP, RISK_SCORE])

    def upsert_top_alerts(batch_df: DataFrame, batch_id: int) -> None:
        if table.labels():
            existing_df = table.lookup(batch_df.select("alert_date").distinct())
            batch_df = batch_df.union(existing_df.select(*batch_df.columns))
        max_scores_df = batch_df.groupBy("alert_date", TX_HASH).agg(
            F.max(RISK_SCORE).alias(RISK_SCORE)
        )
        ranked_df = rank_top_alerts(max_scores_df, k, ["alert_date"])
        table.upsert(
            ranked_df.select("alert_date", "alert_rank", TX_HASH, RISK_SCORE),
            jobs.format_batch_label(batch_id),
        )

    dated_df = scored_df.select(
        utc_date(BLOCK_TIMESTAMP).alias("alert_date"), TX_HASH, RISK_SCORE
    )
    return jobs.create_foreach_batch_job(
        dated_df,
        folder,
        upsert_top_alerts,
        partial(table.read_or_empty, _DAILY_ALERTS_SCHEMA),
    )


def risk_windows(
    feed: DataFrame,
    folder: str,
    length: str = "1 hour",
    slide: str = "15 minutes",
    threshold: float = HIGH_RISK_THRESHOLD,
) -> StreamJob:
    """Aggregate volume and risk over sliding windows of block time. Late rows update their windows."""
    window_stats_df = (
        clean_report(feed)
        .dropna(subset=[BLOCK_TIMESTAMP, RISK_SCORE])
        .groupBy(
            F.window(BLOCK_TIMESTAMP, length, slide)["start"].alias("window_start")
        )
        .agg(
            F.count("*").alias("tx_count"),
            F.avg(RISK_SCORE).alias("avg_risk"),
            F.max(RISK_SCORE).alias("max_risk"),
            F.count_if(is_high_risk(threshold)).alias("high_risk_count"),
        )
    )
    return jobs.create_upsert_job(window_stats_df, folder, ["window_start"])


def alert_reviews(
    feed: DataFrame,
    verdicts: DataFrame,
    folder: str,
    within_hours: float = 168,
    threshold: float = HIGH_RISK_THRESHOLD,
    verdict_shards: int = 8,
) -> StreamJob:
    """Join high-risk alerts to the verdicts decided within `within_hours`, in either arrival order.

    A stream-stream outer join must wait for a watermark to emit unmatched alerts. Instead, each
    alert is appended on arrival and each match when the inner join emits it. On read, an alert's
    unmatched row is returned only while it has no match.

    Time is bucketed into periods of `within_hours`, and the period is part of the join key. An
    alert is thus compared only with the verdicts of two periods, however often its hash occurs.
    The verdicts for a hash are salted across `verdict_shards` state shards, with the alert
    replicated to each. The shard count must not change for the lifetime of the stream.
    """
    deadline_micros = round(within_hours * MICROS_PER_HOUR)

    def to_period(time_col: str) -> Column:
        return periods_since_epoch(time_col, max(deadline_micros, 1))

    alert_keys = [TX_HASH, BLOCK_TIMESTAMP]
    alerts_df = (
        filter_high_risk(clean_report(feed), threshold).select(*alert_keys).dropna()
    )
    keyed_alerts_df = delivered_once(alerts_df, alert_keys).withColumn(
        "period",
        F.explode(F.array(to_period(BLOCK_TIMESTAMP), to_period(BLOCK_TIMESTAMP) + 1)),
    )
    keyed_verdicts_df = verdicts.filter(F.col("decided_at").isNotNull()).withColumn(
        "period", to_period("decided_at")
    )
    keyed_alerts_df = keyed_alerts_df.withColumn(
        "shard", F.explode(F.sequence(F.lit(0), F.lit(verdict_shards - 1)))
    )
    keyed_verdicts_df = keyed_verdicts_df.withColumn(
        "shard", F.pmod(F.hash("verdict_id"), F.lit(verdict_shards))
    )
    matched_df = (
        keyed_alerts_df.join(keyed_verdicts_df, [TX_HASH, "period", "shard"])
        .filter(
            (F.unix_micros("decided_at") - F.unix_micros(BLOCK_TIMESTAMP)).between(
                0, deadline_micros
            )
        )
        .withColumn("review_seconds", seconds_between(BLOCK_TIMESTAMP, "decided_at"))
        .select(*alert_keys, "verdict_id", "is_illicit", "review_seconds")
    )
    append_job = jobs.create_append_job(
        matched_df.unionByName(alerts_df, allowMissingColumns=True), folder
    )

    def read_reviews() -> DataFrame:
        log_df = append_job.read()
        is_match = F.col("verdict_id").isNotNull()
        reviewed_keys_df = log_df.filter(is_match).select(*alert_keys).distinct()
        unreviewed_df = (
            log_df.filter(~is_match)
            .distinct()
            .join(reviewed_keys_df, alert_keys, "left_anti")
        )
        return log_df.filter(is_match).unionByName(unreviewed_df)

    return StreamJob(append_job.spark, folder, append_job.writer, read_reviews)
