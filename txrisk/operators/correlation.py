"""Correlation matrix with pairwise deletion: each pair uses the rows where both columns are non-null."""

from collections.abc import Sequence
from itertools import product

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from txrisk.schema import FEATURES, RISK_SCORE
from txrisk.sources.scratch import materialize_local, create_small_dataframe

# Caps the number of null patterns at 2 ** 16, since their statistics are broadcast.
MAX_COLUMNS = 16


def feature_correlation(
    scored: DataFrame, names: Sequence[str] = (*FEATURES, RISK_SCORE)
) -> DataFrame:
    """Compute the Pearson correlation for every ordered pair of columns, or null if either is constant.

    Rows with the same null pattern contribute to the same pairs, so moments are aggregated per pattern
    instead of per pair. Each pair then pools the few patterns in which both columns are non-null.
    """
    if len(names) > MAX_COLUMNS:
        raise ValueError(f"cannot correlate more than {MAX_COLUMNS} columns")
    a = F.col("a")
    b = F.col("b")
    means = F.col("means")
    both_not_null = means[a].isNotNull() & means[b].isNotNull()
    weight = F.when(both_not_null, F.col("rows"))
    pair_window = Window.partitionBy("a", "b")

    def mean_offset(idx: Column) -> Column:
        return means[idx] - F.sum(weight * means[idx]).over(pair_window) / F.sum(
            weight
        ).over(pair_window)

    def pooled_comoment(left: str, right: str) -> Column:
        pattern_comoment = F.col("products")[F.col(left) * len(names) + F.col(right)]
        return F.sum(
            pattern_comoment + weight * F.col(f"shift_{left}") * F.col(f"shift_{right}")
        )

    def has_variance(idx: Column) -> Column:
        return F.min(F.when(both_not_null, F.col("lows")[idx])) < F.max(
            F.when(both_not_null, F.col("highs")[idx])
        )

    coefficient = F.try_divide(
        pooled_comoment("a", "b"),
        F.sqrt(pooled_comoment("a", "a")) * F.sqrt(pooled_comoment("b", "b")),
    )
    correlation = F.when(
        has_variance(a) & has_variance(b), F.when(a == b, 1.0).otherwise(coefficient)
    )
    exploded_names = F.posexplode(F.lit(list(names)))
    return (
        _moments_by_null_pattern(scored, names)
        .select("*", exploded_names.alias("a", "feature_a"))
        .select("*", exploded_names.alias("b", "feature_b"))
        .withColumns({"shift_a": mean_offset(a), "shift_b": mean_offset(b)})
        .groupBy("a", "b", "feature_a", "feature_b")
        .agg(
            F.coalesce(F.sum(weight), F.lit(0)).alias("pair_count"),
            correlation.alias("correlation"),
        )
        .drop("a", "b")
    )


def _moments_by_null_pattern(scored: DataFrame, names: Sequence[str]) -> DataFrame:
    """Compute `rows` and arrays of `means`, `lows`, `highs` and centred `products` per null pattern.

    Two passes of plain sums are many times faster than a single pass with one covariance per pair,
    whose aggregation buffers are too wide for code generation.
    """
    columns = [f"x{i}" for i in range(len(names))]
    values = scored.select(*(F.col(name).cast("double") for name in names)).toDF(
        *columns
    )
    # Add an all-null row so every pair is reported even for empty input. It contributes to no pair.
    values = values.union(
        create_small_dataframe(
            scored.sparkSession, [{}], ", ".join(f"{x} double" for x in columns)
        )
    )
    null_mask_sql = " + ".join(
        f"if({x} IS NULL, {1 << i}, 0)" for i, x in enumerate(columns)
    )
    values = values.withColumn("pattern", F.expr(null_mask_sql))
    pattern_stats = materialize_local(
        values.groupBy("pattern").agg(
            F.count("*").alias("rows"),
            F.array(*map(F.avg, columns)).alias("means"),
            F.array(*map(F.min, columns)).alias("lows"),
            F.array(*map(F.max, columns)).alias("highs"),
        )
    )
    product_sums_sql = ", ".join(
        "sum({} * {})".format(*sorted(pair)) for pair in product(columns, repeat=2)
    )
    return (
        values.join(F.broadcast(pattern_stats), "pattern")
        .selectExpr(
            "pattern", *(f"{x} - means[{i}] AS {x}" for i, x in enumerate(columns))
        )
        .groupBy("pattern")
        .agg(F.expr(f"array({product_sums_sql})").alias("products"))
        .join(F.broadcast(pattern_stats), "pattern")
    )
