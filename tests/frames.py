"""Helpers for creating small test DataFrames and inspecting results."""

from pyspark.sql.types import StructType

from txrisk.schema import SCORED_FEED_SCHEMA
from txrisk.sources.scratch import create_small_dataframe


def make_df(spark, schema, *records):
    struct_type = StructType.fromDDL(schema)
    return create_small_dataframe(
        spark, (dict(zip(struct_type.names, row)) for row in records), struct_type
    )


def make_scored_df(spark, *records):
    return make_df(spark, SCORED_FEED_SCHEMA, *records)


def rows(df, *columns):
    """Collect rows as sorted tuples, with nulls first and timestamps in UTC."""
    table = (df.select(*columns) if columns else df).toArrow()
    records = zip(*(array.to_pylist() for array in table.columns))
    return sorted(
        records, key=lambda row: [(value is not None, value) for value in row]
    )


def column(df, name=None):
    """Collect a single column as a list, preserving row order."""
    return df.toArrow().column(name or 0).to_pylist()


def executed_plan(df):
    """Execute the DataFrame and return its final physical plan."""
    df.collect()
    return (
        df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .split("== Initial Plan ==")[0]
    )
