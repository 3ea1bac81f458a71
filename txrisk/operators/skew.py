"""Data skew detection: find hot keys that have too many rows for a single task.

Detection only selects an execution strategy. Every strategy processes all rows and gives the same result.
"""

import math
from collections.abc import Sequence
from dataclasses import dataclass

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from txrisk.sources.scratch import from_arrow, materialize

HOT_ROWS_SETTING = "spark.txrisk.hotGroupRows"
DEFAULT_HOT_ROWS = 100_000

# Only this many of the largest groups can be hot. Any other group holds under 1/10,000 of the rows.
MAX_HOT_KEYS = 10_000

# Upper bound on the number of parts that hot rows are split into. Each part targets half a task's rows.
MAX_PARTS = 50_000

NUM_PARTS_COL = "_parts"

# Group sizes are estimated from a sample. A group at the threshold contributes about this many rows.
_SAMPLED_ROWS_AT_LIMIT = 200

# Lets a key with over an eighth of the rows be hot even when there are very few shuffle partitions.
_MIN_TASKS = 8

# A source with more bytes than this is treated as large without counting its rows.
_MIN_BYTES_TO_COUNT = 128 * 1024**2

_ROW_COUNT_CACHE_SIZE = 1_024
_row_count_cache: dict[tuple[int, int], int] = {}


def get_hot_group_threshold(spark: SparkSession) -> int:
    """Return the row count that a group must exceed before it can be considered hot."""
    return int(spark.conf.get(HOT_ROWS_SETTING, str(DEFAULT_HOT_ROWS)))


def get_shuffle_task_count(spark: SparkSession) -> int:
    """Return the configured number of shuffle partitions."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def _estimate_size_bytes(plan) -> int:
    return int(str(plan.stats().sizeInBytes()))


def _count_source_rows(spark: SparkSession, source) -> float:
    """Return the row count of a logical plan leaf. Parquet counts come from file footers and are cached."""
    if source.maxRows().isDefined():
        return source.maxRows().get()
    size_bytes = _estimate_size_bytes(source)
    if source.isStreaming() or size_bytes > _MIN_BYTES_TO_COUNT:
        return math.inf
    cache_key = source.semanticHash(), size_bytes
    if (count := _row_count_cache.get(cache_key)) is None:
        if len(_row_count_cache) >= _ROW_COUNT_CACHE_SIZE:
            _row_count_cache.clear()
        dataset = getattr(spark._jvm, "org.apache.spark.sql.classic.Dataset").ofRows(
            spark._jsparkSession, source
        )
        count = _row_count_cache[cache_key] = dataset.count()
    return count


def is_small(df: DataFrame) -> bool:
    """Return whether the total row count of the DataFrame's sources is within the hot group threshold."""
    leaves = df._jdf.queryExecution().analyzed().collectLeaves()
    spark = df.sparkSession
    return sum(
        _count_source_rows(spark, leaves.apply(i)) for i in range(leaves.size())
    ) <= get_hot_group_threshold(spark)


def can_broadcast(df: DataFrame) -> bool:
    """Return whether Spark will auto-broadcast the DataFrame, so that joining it needs no shuffle."""
    threshold = (
        df.sparkSession._jsparkSession.sessionState()
        .conf()
        .autoBroadcastJoinThreshold()
    )
    return _estimate_size_bytes(df._jdf.queryExecution().optimizedPlan()) <= threshold


def materialize_if_large(df: DataFrame) -> DataFrame:
    """Materialize an expensive DataFrame before hot key detection, unless it is small enough to skip detection."""
    return df if is_small(df) else materialize(df)


def source_partition_id() -> Column:
    """Return a salt that spreads out identical rows. Unlike a random salt, it is stable across retries."""
    return F.spark_partition_id()


def range_partition(
    df: DataFrame, order_by: Sequence[Column | str], num_partitions: int | None = None
) -> DataFrame:
    """Repartition into equally sized ranges of `order_by`, by default one per shuffle partition."""
    num_partitions = num_partitions or get_shuffle_task_count(df.sparkSession)
    salted = df.withColumn("_source", source_partition_id())
    return salted.repartitionByRange(num_partitions, *order_by, "_source").drop(
        "_source"
    )


@dataclass(frozen=True)
class HotKeys:
    """Up to `MAX_HOT_KEYS` hot keys, each with the number of parts (`NUM_PARTS_COL`) to split its rows into."""

    table: DataFrame
    total_parts: int


def find_hot_keys(
    df: DataFrame, keys: Sequence[str], group_size: Column | None = None
) -> HotKeys | None:
    """Find keys with more rows than both the threshold and an average task, in one scan of the key columns.

    If the groups are already counted, pass a DataFrame with one row per key and its `group_size` column.
    """
    if is_small(df):
        return None
    spark = df.sparkSession
    threshold = get_hot_group_threshold(spark)
    if group_size is None:
        fraction = min(1.0, _SAMPLED_ROWS_AT_LIMIT / threshold)
        df = df.select(*keys).sample(fraction, seed=0).groupBy(*keys).count()
        group_size = F.col("count") / fraction
    # Aggregate all groups within the threshold into one row, so they still count toward the total.
    large_keys = [F.when(group_size > threshold, F.col(key)).alias(key) for key in keys]
    group_sizes = df.groupBy(
        *large_keys, (group_size > threshold).alias("_is_key")
    ).agg(F.sum(group_size).alias("_size"))
    largest_groups = group_sizes.orderBy(F.desc("_size")).limit(MAX_HOT_KEYS).toArrow()

    threshold = max(
        threshold,
        _total_size(largest_groups) / max(get_shuffle_task_count(spark), _MIN_TASKS),
    )
    hot_groups = largest_groups.filter(
        pc.field("_is_key") & (pc.field("_size") > float(threshold))
    )
    if hot_groups.num_rows == 0:
        return None
    num_parts = F.least(F.ceil(2 * F.col("_size") / threshold), F.lit(MAX_PARTS)).alias(
        NUM_PARTS_COL
    )
    hot_keys = from_arrow(spark, hot_groups, group_sizes.schema).select(
        *keys, num_parts
    )
    return HotKeys(
        F.broadcast(hot_keys),
        min(math.ceil(2 * _total_size(hot_groups) / threshold), MAX_PARTS),
    )


def _total_size(groups: pa.Table) -> float:
    return pc.sum(groups["_size"], min_count=0).as_py()
