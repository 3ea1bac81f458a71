"""Deterministic, seeded sampling that depends only on table content, not on row order or partitioning."""

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from txrisk.functions.text import escaped_column
from txrisk.operators.joins import SaltedJoin
from txrisk.operators.skew import get_hot_group_threshold, materialize_if_large
from txrisk.sources.scratch import materialize

SAMPLE_KEY_COL = "_draw"
SAMPLE_KEY_BITS = 62

_BUCKET_BITS = 12
_COPIES_PER_ROW = 1 << 16


def with_margin(size: int) -> float:
    """Return an oversampling target ten standard deviations above `size`, so a sample rarely falls short."""
    return size + 10 * math.sqrt(size) + 100


def sample_by_hash(rows: DataFrame, fraction: Column, seed: int) -> DataFrame:
    """Return the rows whose `SAMPLE_KEY_COL` falls in the lowest `fraction` of the key range.

    The sample key is a uniform integer below `2 ** SAMPLE_KEY_BITS`, hashed from a row's content and
    its index among its duplicates. The first scan counts duplicates using only the content hash.
    The second keeps one row for each content hash with a sampled copy.
    """
    hash_inputs = [
        expr
        for name in rows.columns
        for expr in (escaped_column(name).isNull(), escaped_column(name))
    ]
    hashed = rows.withColumns(
        {"_content": F.xxhash64(F.lit(seed), *hash_inputs), "_share": fraction}
    )
    num_copies = F.col("_copies")
    range_start = F.col("_first")

    def sample_key(copy_index: Column) -> Column:
        return F.shiftrightunsigned(
            F.xxhash64("_content", copy_index.cast("long")), 64 - SAMPLE_KEY_BITS
        )

    def is_sampled(copy_index: Column) -> Column:
        return sample_key(copy_index) / 2.0**SAMPLE_KEY_BITS <= F.col("_share")

    copy_counts = hashed.groupBy("_content", "_share").agg(
        F.count("*").alias("_copies")
    )
    may_sample_duplicate = F.when(num_copies > _COPIES_PER_ROW, True).when(
        num_copies > 1, F.exists(F.sequence(F.lit(2), num_copies), is_sampled)
    )
    duplicate_counts = materialize_if_large(
        copy_counts.filter(may_sample_duplicate).drop("_share")
    )
    with_counts = SaltedJoin(hashed, ["_content"], "_content").join(
        hashed, duplicate_counts
    )
    candidates = with_counts.filter(
        num_copies.isNotNull() | is_sampled(F.lit(1))
    ).dropDuplicates(["_content"])

    # Split the copy indices of heavily duplicated rows into ranges to spread the work across tasks.
    last_index = F.coalesce(num_copies, F.lit(1))
    index_ranges = candidates.withColumn(
        "_first", F.explode(F.sequence(F.lit(1), last_index, F.lit(_COPIES_PER_ROW)))
    )
    copy_indices = F.sequence(
        range_start, F.least(range_start + _COPIES_PER_ROW - 1, last_index)
    )
    sample_keys = F.explode(F.transform(F.filter(copy_indices, is_sampled), sample_key))
    return (
        index_ranges.repartition("_content", range_start)
        .withColumn(SAMPLE_KEY_COL, sample_keys)
        .drop("_content", "_share", "_copies", "_first")
    )


def sample_exactly(rows: DataFrame, size: int, seed: int) -> DataFrame:
    """Sample exactly `size` rows uniformly without replacement, or return all rows if there are fewer.

    Selects the rows with the smallest sample keys. Only a slight oversample is materialized. Since
    that can still be large, it is trimmed by filtering on the key rather than by a sort and limit.
    """
    if size <= 0:
        return rows.limit(0)
    total_count = rows.count()
    target_size = with_margin(size)
    sampled_count = 0
    if total_count <= size:
        return rows
    while sampled_count < size:
        sampled = materialize(
            sample_by_hash(rows, F.lit(target_size / total_count), seed)
        )
        sampled_count = sampled.count()
        target_size = 2 * target_size
    return sampled.filter(
        F.col(SAMPLE_KEY_COL)
        <= _nth_smallest_sample_key(sampled.select(SAMPLE_KEY_COL), sampled_count, size)
    ).drop(SAMPLE_KEY_COL)


def _nth_smallest_sample_key(sample_keys: DataFrame, count: int, rank: int) -> int:
    """Find the key at 1-based `rank` by radix selection on the leading bits until few enough remain to sort."""
    remaining_bits = SAMPLE_KEY_BITS
    while (
        count > get_hot_group_threshold(sample_keys.sparkSession)
        and remaining_bits >= _BUCKET_BITS
    ):
        remaining_bits -= _BUCKET_BITS
        bucket = F.shiftright(SAMPLE_KEY_COL, remaining_bits)
        for bucket_id, count in sorted(sample_keys.groupBy(bucket).count().collect()):
            if rank <= count:
                sample_keys = sample_keys.filter(bucket == bucket_id)
                break
            rank -= count
    return (
        sample_keys.orderBy(SAMPLE_KEY_COL)
        .limit(rank)
        .agg(F.max(SAMPLE_KEY_COL))
        .first()[0]
    )
