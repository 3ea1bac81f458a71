"""Column expressions shared by the text operators."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

WHITE_SPACE = " \t\n\v\f\r"
WORD_PATTERN = r"[^\x20\x09-\x0D]+"


def text_or_empty(name: str = "text") -> Column:
    """Return the text column with nulls replaced by empty strings."""
    return F.coalesce(F.col(name), F.lit(""))


def document_key() -> Column:
    """Build a key that distinguishes documents with duplicate or null ids and sorts by id, nulls last."""
    doc_id = F.col("doc_id")
    return F.struct(
        doc_id.isNull().alias("no_id"),
        doc_id.alias("id"),
        F.xxhash64(text_or_empty()).alias("digest"),
    )


def unique_column_name(df: DataFrame, name: str) -> str:
    """Return a temporary column name that does not collide with the columns of `df`."""
    existing_names = {column.lower() for column in df.columns}
    while name in existing_names:
        name += "_"
    return name


def with_struct_fields(df: DataFrame, struct: Column) -> DataFrame:
    """Compute a struct once and add its fields as columns."""
    temp_name = unique_column_name(df, "fields")
    struct_df = df.withColumn(temp_name, struct)
    fields = struct_df.schema[temp_name].dataType.names
    return struct_df.withColumns(
        {field: F.col(temp_name)[field] for field in fields}
    ).drop(temp_name)


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Evaluate `value` once per row, even if `body` references it repeatedly inside lambdas."""
    return F.transform(F.array(value), lambda x: body(x))[0]


def prefix_scan(values: Column, combine: Callable[[Column, Column], Column]) -> Column:
    """Return 0 followed by the prefix scan (e.g. cumulative sum or maximum) of an integer array.

    Appending to an array copies it, so the scan runs in blocks of about sqrt(n) elements.
    """

    def scan(array: Column) -> Column:
        block_size = F.ceil(F.sqrt(F.size(array) + 1)).cast("int")
        blocks = F.transform(
            F.sequence(F.lit(0), F.size(array), block_size),
            lambda offset: F.slice(array, offset + 1, block_size),
        )

        def scan_element(acc: Column, x: Column) -> Column:
            return F.array_append(acc, combine(F.element_at(acc, -1), x))

        def scan_block(acc: Column, block: Column) -> Column:
            return F.concat(
                acc,
                F.slice(
                    F.aggregate(block, F.slice(acc, -1, 1), scan_element), 2, block_size
                ),
            )

        return F.aggregate(blocks, F.array(F.lit(0)).cast("array<int>"), scan_block)

    return let(values, scan)
