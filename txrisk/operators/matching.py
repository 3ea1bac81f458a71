"""Semi-joins, anti-joins and deduplication that shuffle only the candidate rows of a large table.

Key sets too large to broadcast are summarized in a bounded-size Bloom filter. It has no false negatives,
and rows that pass it are compared exactly, so a very large key set affects run time but not the result.
"""

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from txrisk.operators.joins import join_by_key
from txrisk.operators.skew import can_broadcast, is_small

FILTER_SLOTS = 1 << 19

# The six bits of the key hash at each of these offsets select one bit in the key's 64-bit slot.
_HASH_BIT_SHIFTS = (40, 46, 52, 58)

_KEY_HASH_COL = "_key_hash"


def prefilter_for_join(
    rows: DataFrame, lookup_df: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Return all rows that match `lookup_df` on `keys`, possibly along with false positives."""
    return (
        _split_by_key_hash(rows, keys, _hash_keys(lookup_df, keys))[0]
        if _should_prefilter(rows, lookup_df, keys)
        else rows
    )


def semi_join(rows: DataFrame, keys_df: DataFrame) -> DataFrame:
    """Return the rows with a null-safe match in `keys_df`, whose columns are the join keys."""
    return join_by_key(
        prefilter_for_join(rows, keys_df, keys_df.columns),
        keys_df,
        keys_df.columns,
        "left_semi",
    )


def anti_join(rows: DataFrame, keys_df: DataFrame) -> DataFrame:
    """Return the rows with no match in `keys_df`. May scan `rows` twice."""
    if not _should_prefilter(rows, keys_df, keys_df.columns):
        return join_by_key(rows, keys_df, keys_df.columns, "left_anti")
    candidates, unmatched = _split_by_key_hash(
        rows, keys_df.columns, _hash_keys(keys_df, keys_df.columns)
    )
    return unmatched.unionByName(
        join_by_key(candidates, keys_df, keys_df.columns, "left_anti")
    )


def deduplicate_by_key(rows: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Deduplicate like `dropDuplicates`, in three scans. For rows with a unique key, only a hash is shuffled."""
    if rows.isStreaming or is_small(rows):
        return rows.dropDuplicates(list(keys))
    duplicate_hashes = (
        _hash_keys(rows, keys).groupBy(_KEY_HASH_COL).count().filter(F.col("count") > 1)
    )
    candidates, unique_rows = _split_by_key_hash(rows, keys, duplicate_hashes)
    return unique_rows.unionByName(candidates.dropDuplicates(list(keys)))


def _should_prefilter(
    rows: DataFrame, lookup_df: DataFrame, keys: Sequence[str]
) -> bool:
    """Return whether `lookup_df` is too large to broadcast and has the same key types as `rows`.

    Equal values of different types hash differently, so mismatched types are left to the join.
    """
    return (
        not can_broadcast(lookup_df)
        and rows.select(*keys).dtypes == lookup_df.select(*keys).dtypes
    )


def _hash_keys(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    return df.select(F.xxhash64(*keys).alias(_KEY_HASH_COL))


def _split_by_key_hash(
    rows: DataFrame, keys: Sequence[str], hashes: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Split `rows` into possible matches and definite non-matches using a Bloom filter of `hashes`."""
    slot = F.pmod(_KEY_HASH_COL, F.lit(FILTER_SLOTS))
    one = F.lit(1).cast("long")
    bits = (
        F.call_function(
            "shiftleft",
            one,
            F.shiftright(_KEY_HASH_COL, shift).bitwiseAND(63).cast("int"),
        )
        for shift in _HASH_BIT_SHIFTS
    )
    mask = reduce(lambda left, right: left.bitwiseOR(right), bits)
    bloom_filter = hashes.groupBy(slot.alias("_slot")).agg(
        F.bit_or(mask).alias("_mask")
    )
    joined = rows.withColumn(_KEY_HASH_COL, F.xxhash64(*keys)).join(
        F.broadcast(bloom_filter), slot == F.col("_slot"), "left"
    )
    may_match = F.coalesce("_mask", F.lit(0)).bitwiseAND(mask) == mask
    return tuple(
        joined.filter(condition).drop(_KEY_HASH_COL, "_slot", "_mask")
        for condition in (may_match, ~may_match)
    )
