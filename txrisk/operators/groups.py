"""Skew-tolerant window functions for groups of any size.

A window sends each group to a single task, and adaptive query execution cannot split it. This does
not scale on ledger data, where one exchange wallet can account for a third of all rows. `Groups`
uses a plain window for ordinary groups and range-partitions hot groups into slices of consecutive
rows. Each slice is windowed independently, then combined with a small table of per-slice aggregates.
"""

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from txrisk.operators.joins import join_by_key
from txrisk.operators.skew import find_hot_keys, range_partition
from txrisk.sources.scratch import materialize

_SLICE_COL = "_slice"
_GLOBAL_GROUP_COL = "_one_group"


@dataclass(frozen=True)
class Running:
    """A running aggregate whose partial results over two row ranges can be merged."""

    value: Column
    aggregate: Callable[[Column], Column]
    combine: Callable[[Column, Column], Column]

    @classmethod
    def sum(cls, value: Column) -> "Running":
        return cls(
            value, F.sum, lambda left, right: F.coalesce(left + right, left, right)
        )

    @classmethod
    def min(cls, value: Column) -> "Running":
        return cls(value, F.min, F.least)

    @classmethod
    def max(cls, value: Column) -> "Running":
        return cls(value, F.max, F.greatest)


@dataclass(frozen=True)
class Groups:
    """Rows grouped by `keys` and ordered by `order`. Chained operations share one shuffle and sort.

    Rows that tie on `order` must be interchangeable, such as exact duplicates. Every table broadcast
    here has at most `MAX_HOT_KEYS + MAX_PARTS` rows.
    """

    keys: Sequence[str]
    order: Sequence[Column | str]
    ordinary: DataFrame
    hot: DataFrame | None = None
    # Number of slices. Reset to 0 once the first window has repartitioned them to one task each.
    unplaced_slices: int = 0
    is_reversed: bool = False

    @classmethod
    def of(
        cls,
        df: DataFrame,
        keys: Sequence[str],
        order: Sequence[Column | str],
        group_sizes: DataFrame | None = None,
    ) -> "Groups":
        """Detect and slice hot groups. Pass an expensive `df` through `materialize_if_large` first.

        If the groups are already counted, pass their keys and `size` as `group_sizes` to save a scan.
        """
        if not keys:
            df, keys = df.withColumn(_GLOBAL_GROUP_COL, F.lit(0)), [_GLOBAL_GROUP_COL]
        hot_keys = (
            find_hot_keys(df, keys)
            if group_sizes is None
            else find_hot_keys(group_sizes, keys, F.col("size"))
        )
        if hot_keys is None:
            return cls(keys, order, df)

        if keys == [_GLOBAL_GROUP_COL]:
            hot, ordinary = df, df.limit(0)
        else:
            hot, ordinary = (
                join_by_key(df, hot_keys.table, keys, how) for how in ("semi", "anti")
            )
        # Range boundaries are resampled on every evaluation, so materialize the slices to keep them stable.
        partitioned = range_partition(hot, [*keys, *order], hot_keys.total_parts)
        slices = materialize(partitioned.withColumn(_SLICE_COL, F.spark_partition_id()))
        return cls(keys, order, ordinary, slices, hot_keys.total_parts)

    def with_columns(self, columns: Mapping[str, Column]) -> "Groups":
        """Add columns that depend only on the current row."""
        hot = None if self.hot is None else self.hot.withColumns(dict(columns))
        return replace(self, ordinary=self.ordinary.withColumns(dict(columns)), hot=hot)

    def with_totals(self, aggregates: Mapping[str, Column]) -> "Groups":
        """Add aggregates computed over each row's entire group."""
        group_window = self._window().rowsBetween(
            Window.unboundedPreceding, Window.unboundedFollowing
        )
        ordinary = self.ordinary.withColumns(
            {
                name: aggregate.over(group_window)
                for name, aggregate in aggregates.items()
            }
        )
        if self.hot is None:
            return replace(self, ordinary=ordinary)
        agg_exprs = [aggregate.alias(name) for name, aggregate in aggregates.items()]
        totals = materialize(self.hot.groupBy(*self.keys).agg(*agg_exprs))
        hot = join_by_key(self.hot.drop(*aggregates), F.broadcast(totals), self.keys)
        return replace(self, ordinary=ordinary, hot=hot)

    def with_figures(self, lookup_df: DataFrame) -> "Groups":
        """Left-join a materialized table with one row per non-null key, without reshuffling the grouped rows."""
        keys = list(self.keys)
        ordinary = self.ordinary.join(lookup_df, keys, "left")
        if self.hot is None:
            return replace(self, ordinary=ordinary)
        hot_lookup = lookup_df.join(
            F.broadcast(self.hot.select(*keys).distinct()), keys, "left_semi"
        )
        return replace(
            self,
            ordinary=ordinary,
            hot=self.hot.join(F.broadcast(hot_lookup), keys, "left"),
        )

    def with_preceding(self, measures: Mapping[str, Running]) -> "Groups":
        """Add running aggregates over the preceding rows of each group. They are null for the first row."""
        ordinary = self.ordinary.withColumns(
            _aggregate_preceding_rows(measures, self._window())
        )
        if self.hot is None:
            return replace(self, ordinary=ordinary)
        within_slice_aggs = _aggregate_preceding_rows(
            measures, self._window(_SLICE_COL)
        )
        combined_aggs = {
            name: measure.combine(
                F.col(_carry_column_name(name)), within_slice_aggs[name]
            )
            for name, measure in measures.items()
        }
        partitioned = (
            self.hot.repartitionById(self.unplaced_slices, _SLICE_COL)
            if self.unplaced_slices
            else self.hot
        )
        hot = (
            join_by_key(
                partitioned,
                F.broadcast(self._carry(measures)),
                [*self.keys, _SLICE_COL],
            )
            .withColumns(combined_aggs)
            .drop(*map(_carry_column_name, measures))
        )
        return replace(self, ordinary=ordinary, hot=hot, unplaced_slices=0)

    def reversed(self, order: Sequence[Column]) -> "Groups":
        """Return the same groups in reverse order. `order` must be the exact reverse of the current order."""
        return replace(self, order=order, is_reversed=not self.is_reversed)

    def with_row_number(self, name: str) -> "Groups":
        """Add a 1-based, 64-bit row number within each group."""
        with_counts = self.with_preceding({name: Running.sum(F.lit(1))})
        return with_counts.with_columns({name: F.coalesce(name, F.lit(0)) + 1})

    def rows(self) -> DataFrame:
        """Return the ordinary and hot rows as one DataFrame, including the added columns."""
        df = self.ordinary
        if self.hot is not None:
            df = df.unionByName(self.hot.drop(_SLICE_COL))
        return df.drop(_GLOBAL_GROUP_COL)

    def _window(self, *extra_keys: str) -> WindowSpec:
        return Window.partitionBy(*self.keys, *extra_keys).orderBy(*self.order)

    def _carry(self, measures: Mapping[str, Running]) -> DataFrame:
        """For each slice, aggregate the measures over all preceding slices of its group."""
        slice_totals = self.hot.groupBy(*self.keys, _SLICE_COL).agg(
            *(
                measure.aggregate(measure.value).alias(_carry_column_name(name))
                for name, measure in measures.items()
            )
        )
        carry_measures = {
            _carry_column_name(name): replace(
                measure, value=F.col(_carry_column_name(name))
            )
            for name, measure in measures.items()
        }
        slice_window = Window.partitionBy(*self.keys).orderBy(
            F.desc(_SLICE_COL) if self.is_reversed else _SLICE_COL
        )
        return materialize(
            slice_totals.withColumns(
                _aggregate_preceding_rows(carry_measures, slice_window)
            )
        )


def _carry_column_name(name: str) -> str:
    return f"_carried_{name}"


def _aggregate_preceding_rows(
    measures: Mapping[str, Running], window: WindowSpec
) -> dict[str, Column]:
    preceding_window = window.rowsBetween(Window.unboundedPreceding, -1)
    return {
        name: measure.aggregate(measure.value).over(preceding_window)
        for name, measure in measures.items()
    }
