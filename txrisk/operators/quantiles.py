"""Exact quantiles computed from value counts.

Spark's `percentile` holds a group's distinct values in one task's memory. Counting per value and
taking a cumulative sum stays distributed, and immediately reduces two-decimal scores to 10,001 rows.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from txrisk.functions.numbers import zero_if_null
from txrisk.operators.groups import Groups, Running
from txrisk.operators.joins import salted_join
from txrisk.operators.skew import materialize_if_large

# The relative rank error of an approximate percentile is at most 1 / accuracy.
_PERCENTILE_ACCURACY = 10_000


def value_counts(df: DataFrame, value_col: str, by: Sequence[str] = ()) -> DataFrame:
    """Return the `frequency` of each non-null value per group. Large results are materialized to avoid recounting."""
    non_null = df.filter(F.col(value_col).isNotNull())
    return materialize_if_large(
        non_null.groupBy(*by, value_col).agg(F.count("*").alias("frequency"))
    )


def value_counts_near_quantiles(
    df: DataFrame,
    value_col: str,
    probabilities: Sequence[float],
    by: Sequence[str] = (),
) -> DataFrame:
    """Return compact `value_counts` for materialized, high-cardinality data, valid only at `probabilities`.

    Approximate percentiles bracket each requested quantile. Values in each gap outside the brackets are
    counted under that gap's min and max. Ranks inside the brackets are unchanged, so the quantiles stay exact.
    """
    bound_probabilities = [
        min(max(probability + margin / _PERCENTILE_ACCURACY, 0.0), 1.0)
        for probability in sorted(set(probabilities))
        for margin in (-2, 2)
    ]
    brackets = df.groupBy(*by).agg(
        F.percentile_approx(value_col, bound_probabilities, _PERCENTILE_ACCURACY).alias(
            "ends"
        )
    )
    value = F.col(value_col)
    non_null = df.filter(F.col(value_col).isNotNull())
    if by:
        bracketed = salted_join(non_null, materialize_if_large(brackets), by, value_col)
    else:
        bracketed = non_null.withColumn("ends", brackets.scalar())
    bounds = [
        (F.col("ends")[i], F.col("ends")[i + 1])
        for i in range(0, len(bound_probabilities), 2)
    ]
    gap_index = sum((value > high).cast("int") for _, high in bounds)
    value_in_bracket = F.coalesce(
        *(F.when(value.between(low, high), value) for low, high in bounds)
    )
    buckets = bracketed.groupBy(*by, gap_index, value_in_bracket)
    bucket_stats = buckets.agg(
        F.min(value).alias("least"),
        F.max(value).alias("most"),
        F.count("*").alias("size"),
    )
    max_value_frequency = (F.col("most") != F.col("least")).cast("long")
    endpoint_frequencies = (
        ("least", F.col("size") - max_value_frequency),
        ("most", max_value_frequency),
    )
    endpoint_structs = F.array(
        *(
            F.struct(F.col(endpoint).alias(value_col), frequency.alias("frequency"))
            for endpoint, frequency in endpoint_frequencies
        )
    )
    return materialize_if_large(
        bucket_stats.select(*by, F.inline(endpoint_structs)).filter(
            F.col("frequency") > 0
        )
    )


def with_cumulative_counts(
    counts: DataFrame, value_col: str, by: Sequence[str] = ()
) -> DataFrame:
    """Add `below` (the group's rows with a smaller value) and `total` (its row count) to `value_counts` output."""
    return (
        Groups.of(counts, by, [value_col])
        .with_totals({"total": F.sum("frequency")})
        .with_preceding({"below": Running.sum(F.col("frequency"))})
        .with_columns({"below": zero_if_null("below")})
        .rows()
    )


def quantile(value_col: str, probability: Column | float) -> Column:
    """Aggregate `with_cumulative_counts` output into the quantile interpolated at `probability * (n - 1)`."""
    position = probability * (F.col("total") - 1)

    def value_at(index: Column) -> Column:
        return F.max(F.when(F.col("below") <= index, F.col(value_col)))

    lower = value_at(F.floor(position))
    upper = value_at(F.ceil(position))
    return lower + (upper - lower) * F.max(position - F.floor(position))
