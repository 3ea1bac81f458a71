"""Null-safe and salted joins against per-key lookup tables."""

import operator
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from functools import cached_property, reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from txrisk.operators.skew import (
    NUM_PARTS_COL,
    HotKeys,
    find_hot_keys,
    can_broadcast,
    source_partition_id,
)

SALT_COL = "_salt"

# Salts are hash-partitioned across tasks, so several per task are needed to balance the load.
_SALTS_PER_PART = 16


def join_by_key(
    df: DataFrame, lookup_df: DataFrame, keys: Sequence[str], how: str = "left"
) -> DataFrame:
    """Join `df` to a lookup table with one row per key, using null-safe equality.

    The null-safe comparison also keeps hot keys splittable. With plain equality, Spark would fuse
    an aggregate on the right side into the join stage, where adaptive query execution cannot split
    a skewed partition. With null-safe equality, each side gets its own shuffle.
    """
    key_aliases = {key: f"_key_{index}" for index, key in enumerate(keys)}
    conditions = [
        F.col(key).eqNullSafe(F.col(alias)) for key, alias in key_aliases.items()
    ]
    joined = df.join(
        lookup_df.withColumnsRenamed(key_aliases),
        reduce(operator.and_, conditions),
        how,
    )
    return joined.drop(*key_aliases.values())


@dataclass(frozen=True)
class SaltedJoin:
    """A salted `join_by_key` for lookup tables that may be too large to broadcast, such as all wallets.

    Hot keys are detected at most once, by passing `probe` and `size` to `find_hot_keys`. Each join
    then distributes their rows across several tasks by the `spread` column, and replicates only
    the lookup rows for those keys, once per salt.
    """

    probe: DataFrame
    keys: Sequence[str]
    spread: Column | str
    size: Column | None = None

    @cached_property
    def _hot(self) -> HotKeys | None:
        return find_hot_keys(self.probe, self.keys, self.size)

    @property
    def has_hot_keys(self) -> bool:
        """Whether any key needs salting. Call `salted` and `repeated` only if this is true."""
        return self._hot is not None

    def join(self, df: DataFrame, lookup_df: DataFrame, how: str = "left") -> DataFrame:
        if can_broadcast(lookup_df) or not self.has_hot_keys:
            return join_by_key(df, lookup_df, self.keys, how)
        return join_by_key(
            self.salted(df), self.repeated(lookup_df), [*self.keys, SALT_COL], how
        ).drop(SALT_COL)

    def salted(self, df: DataFrame) -> DataFrame:
        """Add `SALT_COL` to each row. The salt is 0 unless the row's key is hot."""
        return self._with_salts(
            df,
            lambda num_salts: F.pmod(
                F.xxhash64(self.spread, source_partition_id()), num_salts
            ),
        )

    def repeated(self, lookup_df: DataFrame) -> DataFrame:
        """Replicate each lookup row once per `SALT_COL` value of its key."""
        return self._with_salts(
            lookup_df, lambda num_salts: F.explode(F.sequence(F.lit(0), num_salts - 1))
        )

    def _with_salts(
        self, df: DataFrame, salt_fn: Callable[[Column], Column]
    ) -> DataFrame:
        num_salts = F.coalesce(F.col(NUM_PARTS_COL) * _SALTS_PER_PART, F.lit(1))
        return (
            join_by_key(df, self._hot.table, self.keys)
            .withColumn(SALT_COL, salt_fn(num_salts))
            .drop(NUM_PARTS_COL)
        )


def salted_join(
    df: DataFrame, lookup_df: DataFrame, keys: Sequence[str], salt_by: Column | str
) -> DataFrame:
    """Run a one-off left `SaltedJoin`. `df` should be cheap to scan twice."""
    return SaltedJoin(df, keys, salt_by).join(df, lookup_df)


def flag_members(
    df: DataFrame, key: str, members: DataFrame, flag_col: str
) -> DataFrame:
    """Add `flag_col`, which is true if the row's `key` is in `members`, a single column of distinct values."""
    joined = df.join(members.toDF("_member"), F.col(key) == F.col("_member"), "left")
    return joined.withColumn(flag_col, F.col("_member").isNotNull()).drop("_member")
