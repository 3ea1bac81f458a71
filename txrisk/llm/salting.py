"""Skew-resistant group aggregates, row numbering and lookups, using only built-in functions.

Each group is salted by a row hash into at least as many buckets as there are shuffle partitions.
Rows are only shuffled by key and salt, and a group's buckets are merged as one summary row each. A
hot key with a third of the table is therefore spread like any other, with no need to detect it first.
"""

from collections.abc import Callable, Mapping

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from txrisk.llm.columns import unique_column_name
from txrisk.operators.skew import can_broadcast

_MIN_SALT_BUCKETS = 32


def _salt_bucket(df: DataFrame, *salt_by: Column | str) -> Column:
    num_buckets = max(
        int(df.sparkSession.conf.get("spark.sql.shuffle.partitions")), _MIN_SALT_BUCKETS
    )
    return F.pmod(F.xxhash64(*salt_by), F.lit(num_buckets)).cast("int")


def with_group_totals(
    df: DataFrame,
    key: str,
    salt_by: Column | str,
    aggregations: Mapping[str, tuple[Callable[[Column | str], Column], Column | str]],
    having: Column | None = None,
) -> DataFrame:
    """Add aggregates over the rows that share a non-null `key`, keeping only groups that satisfy `having`.

    Each aggregation is a function (`sum`, `min` or `max`) and its input column. Scans `df` twice.
    """
    salt_col = unique_column_name(df, "part")
    salted_df = df.withColumn(salt_col, _salt_bucket(df, salt_by))
    partials_df = salted_df.groupBy(key, salt_col).agg(
        *(agg_fn(value).alias(name) for name, (agg_fn, value) in aggregations.items())
    )
    key_window = Window.partitionBy(key)
    totals_df = partials_df.withColumns(
        {
            name: agg_fn(name).over(key_window)
            for name, (agg_fn, _) in aggregations.items()
        }
    )
    return salted_df.join(
        totals_df if having is None else totals_df.filter(having), [key, salt_col]
    ).drop(salt_col)


def with_group_index(
    df: DataFrame, key: str, id_cols: list[str], output_col: str
) -> DataFrame:
    """Add a zero-based row index within each non-null `key`, in an order determined by `id_cols`.

    Scans `df` twice.
    """
    salt_col = unique_column_name(df, "part")
    salted_df = df.withColumn(salt_col, _salt_bucket(df, *id_cols))
    counts_df = salted_df.groupBy(key, salt_col).agg(F.count("*").alias(output_col))
    offsets_df = counts_df.withColumn(
        output_col,
        F.sum(output_col).over(Window.partitionBy(key).orderBy(salt_col))
        - F.col(output_col),
    )
    index_in_bucket = (
        F.row_number().over(Window.partitionBy(key, salt_col).orderBy(*id_cols)) - 1
    )
    return (
        salted_df.join(offsets_df, [key, salt_col])
        .withColumn(output_col, F.col(output_col) + index_in_bucket)
        .drop(salt_col)
    )


def salted_lookup(
    df: DataFrame,
    key: Column,
    lookup_df: DataFrame,
    output_col: str,
    salt_by: Column | str,
) -> DataFrame:
    """Left join a materialised key-value table with unique keys, adding its value as `output_col`.

    The lookup table is broadcast only if Spark estimates it to be small enough. Otherwise each of
    its rows is replicated to the salt buckets that reference its key.
    """
    key_col = unique_column_name(df, "wanted")
    salt_col = unique_column_name(df, "part")
    lookup_df = lookup_df.toDF(key_col, output_col)
    join_condition = key == F.col(key_col)
    if not can_broadcast(lookup_df):
        salted_keys_df = df.select(
            key.alias(key_col), _salt_bucket(df, salt_by).alias(salt_col)
        ).distinct()
        lookup_df = salted_keys_df.join(lookup_df, key_col)
        join_condition = join_condition & (_salt_bucket(df, salt_by) == F.col(salt_col))
    return df.join(lookup_df, join_condition, "left").drop(key_col, salt_col)
