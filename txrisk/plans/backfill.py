"""Backfill of daily risk scores for historical transactions."""

from collections.abc import Sequence
from datetime import UTC, date, datetime, time, timedelta
from itertools import batched

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from txrisk.functions.times import utc_date
from txrisk.operators.alerts import is_high_risk
from txrisk.operators.cleaning import prepare_transactions
from txrisk.operators.ordering import sort_balanced
from txrisk.operators.scoring import with_heuristic_features, with_heuristic_risk
from txrisk.schema import LEDGER_COLUMNS, RISK_SCORE, BLOCK_TIMESTAMP, TX_HASH
from txrisk.sources.files import join_path, list_names
from txrisk.sources.keyed_table import KeyedTable
from txrisk.sources.readers import read_transactions
from txrisk.sources.scratch import materialize, scratch_scope, create_small_dataframe
from txrisk.sources.writers import write_table

DATE_COL = "tx_date"
SUMMARY_SCHEMA = (
    "tx_date date, tx_count bigint, avg_risk double, high_risk_count bigint, "
    "top_transaction_hash string"
)


def backfill_daily_scores(
    spark: SparkSession,
    input_path: str,
    output_dir: str,
    salt: str,
    first_date: date | None = None,
    last_date: date | None = None,
    resume: bool = False,
    dates_per_step: int = 100,
) -> DataFrame:
    """Compute heuristic scores for each UTC day as an independent batch and return the summary of all days.

    Overwrites each date's partition in `scores`, then upserts its row in `summary`. If a stored date no
    longer has input rows, its partition is emptied and its summary row is deleted. With `resume`, dates
    already in the summary are skipped. Rows without a timestamp are written to `quarantine`.
    Up to `dates_per_step` dates are scored together in the same Spark jobs.
    """
    ledger = prepare_transactions(read_transactions(spark, input_path), salt).select(
        *LEDGER_COLUMNS
    )
    write_table(
        ledger.filter(F.col(BLOCK_TIMESTAMP).isNull()),
        join_path(output_dir, "quarantine"),
    )

    summary = KeyedTable(spark, join_path(output_dir, "summary"), [DATE_COL])
    transactions = ledger.filter(_mined_between(first_date, last_date)).withColumn(
        DATE_COL, utc_date(BLOCK_TIMESTAMP)
    )
    scores_dir = join_path(output_dir, "scores")
    dates = {
        row[DATE_COL] for row in transactions.select(DATE_COL).distinct().collect()
    }
    dates |= {
        day
        for day in _list_date_partitions(spark, scores_dir)
        if (first_date or day) <= day <= (last_date or day)
    }
    if resume and summary.labels():
        dates -= {row[DATE_COL] for row in summary.read().select(DATE_COL).collect()}

    with scratch_scope(spark):
        if len(dates) > dates_per_step:
            # Stage the input partitioned by date to avoid rescanning all of it in every step.
            transactions = materialize(
                sort_balanced(transactions, DATE_COL, TX_HASH), partition_by=[DATE_COL]
            )
        for step_dates in batched(sorted(dates), dates_per_step):
            with scratch_scope(spark):
                written_scores, empty_dates = _overwrite_date_partitions(
                    transactions, step_dates, scores_dir
                )
                deleted_keys = create_small_dataframe(
                    spark, ({DATE_COL: day} for day in empty_dates), f"{DATE_COL} date"
                )
                summary.upsert(
                    _summarize_by_date(written_scores),
                    f"step_{len(summary.labels())}",
                    deleted_keys,
                )
    return summary.read_or_empty(SUMMARY_SCHEMA)


def _mined_between(first_date: date | None, last_date: date | None) -> Column:
    """Build a date range filter on the raw timestamp, so Parquet predicate pushdown can skip row groups."""
    condition = F.col(BLOCK_TIMESTAMP).isNotNull()
    if first_date is not None:
        condition &= F.col(BLOCK_TIMESTAMP) >= datetime.combine(
            first_date, time.min, UTC
        )
    if last_date is not None and last_date < date.max:
        condition &= F.col(BLOCK_TIMESTAMP) < datetime.combine(
            last_date + timedelta(days=1), time.min, UTC
        )
    return condition


def _list_date_partitions(spark: SparkSession, table_dir: str) -> list[date]:
    partition_specs = (name.partition("=") for name in list_names(spark, table_dir))
    return [
        date.fromisoformat(day) for key, _, day in partition_specs if key == DATE_COL
    ]


def _overwrite_date_partitions(
    transactions: DataFrame, dates: Sequence[date], table_dir: str
) -> tuple[DataFrame, set[date]]:
    """Score `dates` and overwrite their partitions. Return the written rows and the dates with no rows."""
    date_filter = F.col(DATE_COL).isin(*dates)
    scored = with_heuristic_risk(
        with_heuristic_features(transactions.filter(date_filter), [DATE_COL]),
        [DATE_COL],
    )
    writer = sort_balanced(scored, DATE_COL, TX_HASH).write.option(
        "partitionOverwriteMode", "dynamic"
    )
    writer.mode("overwrite").partitionBy(DATE_COL).parquet(table_dir)
    empty_dates = set(dates) - {
        row[DATE_COL] for row in scored.select(DATE_COL).distinct().collect()
    }
    for day in empty_dates:
        write_table(
            scored.drop(DATE_COL).limit(0), join_path(table_dir, f"{DATE_COL}={day}")
        )
    return (
        transactions.sparkSession.read.schema(scored.schema)
        .parquet(table_dir)
        .filter(date_filter),
        empty_dates,
    )


def _summarize_by_date(scored: DataFrame) -> DataFrame:
    return scored.groupBy(DATE_COL).agg(
        F.count("*").alias("tx_count"),
        F.avg(RISK_SCORE).alias("avg_risk"),
        F.count_if(is_high_risk()).alias("high_risk_count"),
        F.min(F.struct(-F.col(RISK_SCORE), TX_HASH))[TX_HASH].alias(
            "top_transaction_hash"
        ),
    )
