"""Sorting, row numbering and top-k that avoid sending a whole table or group to a single task."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from txrisk.operators.skew import range_partition, source_partition_id
from txrisk.schema import BLOCK_TIMESTAMP, TX_HASH
from txrisk.sources.scratch import materialize, create_small_dataframe

# `monotonically_increasing_id` stores the row index in this many low bits and the partition ID above them.
_INDEX_BITS = 33

_TOP_K_SHARDS = 256


def asc_nulls_last(*columns: str) -> list[Column]:
    """Return ascending sort expressions with nulls last."""
    return [F.asc_nulls_last(name) for name in columns]


def asc_numeric_ids(*columns: str) -> list[Column]:
    """Like `asc_nulls_last`, but sort IDs read as strings from CSV numerically, so "2" precedes "100"."""
    return [
        order
        for name in columns
        for order in (
            F.col(name).try_cast("long").asc_nulls_last(),
            *asc_nulls_last(name),
        )
    ]


def sort_chronologically(
    transactions: DataFrame, first: int | None = None
) -> DataFrame:
    """Sort transactions by timestamp, nulls last. If `first` is set, return only that many of the earliest."""
    order = asc_nulls_last(BLOCK_TIMESTAMP, TX_HASH)
    return (
        sort_balanced(transactions, *order)
        if first is None
        else transactions.orderBy(*order).limit(first)
    )


def sort_balanced(df: DataFrame, *order: Column | str) -> DataFrame:
    """Sort a DataFrame into evenly sized partitions, even when many rows tie.

    A write partitioned by the leading sort columns then produces few files, splits a large output
    partition across several tasks, and names each partition's files in sort order.
    """
    return range_partition(df, order).sortWithinPartitions(*order)


def with_global_row_number(
    df: DataFrame, order: Sequence[Column], name: str = "position"
) -> DataFrame:
    """Add a 0-based global row number using a single range shuffle.

    Each partition numbers its own rows, offset by the row count of the preceding partitions. The
    sorted rows are materialized first because range boundaries are resampled on every evaluation.
    """
    indexed = materialize(
        sort_balanced(df, *order).withColumn(name, F.monotonically_increasing_id())
    )
    indexed = indexed.withColumn("_partition", F.shiftright(name, _INDEX_BITS))
    offsets, rows_before = [], 0
    for partition_id, row_count in sorted(
        indexed.groupBy("_partition").count().collect()
    ):
        offsets.append(
            {
                "_partition": partition_id,
                "_shift": rows_before - (partition_id << _INDEX_BITS),
            }
        )
        rows_before += row_count
    offsets_df = create_small_dataframe(
        df.sparkSession, offsets, "_partition long, _shift long"
    )
    with_offsets = indexed.join(F.broadcast(offsets_df), "_partition")
    return with_offsets.withColumn(name, F.col(name) + F.col("_shift")).drop(
        "_partition", "_shift"
    )


def rank_top_k(
    df: DataFrame, order: Sequence[Column], k: int, rank_col: str
) -> DataFrame:
    """Return the top `k` rows with a 1-based rank. Each task emits only its local top `k`."""
    top_k = df.orderBy(*order).limit(k)
    return top_k.select(
        F.row_number().over(Window.orderBy(*order)).alias(rank_col), "*"
    )


def rank_top_k_per_group(
    df: DataFrame, keys: Sequence[str], order: Sequence[Column], k: int, rank_col: str
) -> DataFrame:
    """Return the top `k` rows per group with a 1-based rank, or the global top `k` if `keys` is empty.

    Groups are ranked within each shard first, so the final task for a group sees at most `k`
    rows per shard, regardless of the number of input partitions.
    """
    if not keys:
        return rank_top_k(df, order, k, rank_col)

    def filter_top_k(candidates: DataFrame, *partition_cols: str) -> DataFrame:
        row_number = F.row_number().over(
            Window.partitionBy(*partition_cols).orderBy(*order)
        )
        return candidates.withColumn(rank_col, row_number).filter(F.col(rank_col) <= k)

    sharded = df.withColumn(
        "_shard", F.pmod(source_partition_id(), F.lit(_TOP_K_SHARDS))
    )
    return filter_top_k(filter_top_k(sharded, *keys, "_shard").drop("_shard"), *keys)
