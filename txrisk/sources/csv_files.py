"""Read CSV files as strings, detecting malformed records so they cannot corrupt adjacent ones.

By default each line is one record, regardless of file size. This keeps files splittable across
tasks and limits an unclosed quote to its own line. Multi-line fields are opt-in.
"""

import csv
from collections.abc import Iterator
from itertools import accumulate

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from txrisk.errors import InvalidInputError
from txrisk.functions.csv_lines import malformed_reason, split_cells, unquote
from txrisk.sources.scratch import materialize

MULTI_LINE_SETTING = "spark.txrisk.csv.multiLine"

# Column holding the parse error for a malformed record; null for valid records.
MALFORMED_COLUMN = "_malformed"

# Spreadsheet exports prepend a BOM to the header line.
BYTE_ORDER_MARK = chr(0xFEFF)

# Quotes inside a quoted field are escaped by doubling; backslashes are literal.
CSV_DIALECT = {"header": True, "quote": '"', "escape": '"'}

# With quoting off and a separator that never occurs, Spark validates and skips headers but does not split lines.
_RAW_LINE_OPTIONS = {
    "header": True,
    "quote": "",
    "sep": "\uffff",
    "enforceSchema": False,
}


def read_csv(
    spark: SparkSession,
    path: str,
    multi_line: bool | None = None,
    keep_malformed: bool = False,
    position: str | None = None,
) -> DataFrame:
    """Read CSV files that share a header. Blank lines are skipped and empty fields become null.

    A line with an unclosed quote or more fields than the header fails the query that reads it. With
    `keep_malformed` it is kept, with the fields before the error and the reason in `MALFORMED_COLUMN`.

    `multi_line` allows line breaks in quoted fields and defaults to the session's `MULTI_LINE_SETTING`.
    Each file is then read by one task, and parse errors always raise, as record boundaries are ambiguous.

    `position` names a row index column to add (see `with_file_position`). It also forces one task per file.
    """
    if multi_line is None:
        multi_line = spark.conf.get(MULTI_LINE_SETTING, "false").lower() == "true"
    if not multi_line:
        return _read_single_line_csv(spark, str(path), keep_malformed, position)
    df = _read_multi_line_csv(spark, str(path))
    return with_file_position(df, position, whole_files=True) if position else df


def with_file_position(
    df: DataFrame, col_name: str = "position", whole_files: bool = False
) -> DataFrame:
    """Add a zero-based row index, ordered by file name and position in the file, without sorting the rows.

    Input splits can differ between scans, so the rows are materialized first, unless `whole_files`
    indicates that the reader does not split files.
    """
    if whole_files:
        return _add_row_numbers_by_file(df, col_name)
    split_key = F.struct("_metadata.file_path", "_metadata.file_block_start")
    indexed_df = materialize(
        df.withColumns({"_split": split_key, col_name: F.monotonically_increasing_id()})
    )
    splits_df = indexed_df.groupBy("_split").agg(
        F.min(col_name).alias("first"), F.count("*").alias("size")
    )
    offset = (
        F.sum("size").over(Window.orderBy("_split")) - F.col("size") - F.col("first")
    )
    joined_df = indexed_df.join(
        materialize(splits_df.select("_split", offset.alias("_shift"))), "_split"
    )
    return joined_df.withColumn(col_name, F.col(col_name) + F.col("_shift")).drop(
        "_split", "_shift"
    )


def _add_row_numbers_by_file(df: DataFrame, col_name: str) -> DataFrame:
    """Count the rows per file in one scan, then number rows from each file's start offset on later scans."""
    path = F.col("_metadata.file_path")
    counts = sorted(
        df.groupBy(path.alias("path"))
        .count()
        .withColumn("file", F.xxhash64("path"))
        .collect()
    )
    offsets = dict(
        zip(
            (row["file"] for row in counts),
            accumulate((row["count"] for row in counts), initial=0),
        )
    )
    tagged_df = df.withColumn(col_name, F.xxhash64(path))
    col_idx = tagged_df.columns.index(col_name)

    def assign_row_numbers(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        next_offsets = dict(offsets)
        for batch in batches:
            runs = pc.run_end_encode(batch.column(col_idx))
            positions = np.arange(len(batch))
            start = 0
            for file_hash, end in zip(
                runs.values.to_pylist(), runs.run_ends.to_pylist()
            ):
                positions[start:end] += next_offsets[file_hash] - start
                next_offsets[file_hash] += end - start
                start = end
            yield batch.set_column(
                col_idx, batch.schema.field(col_idx), pa.array(positions)
            )

    return tagged_df.mapInArrow(assign_row_numbers, tagged_df.schema)


def _read_single_line_csv(
    spark: SparkSession, path: str, keep_malformed: bool, position: str | None
) -> DataFrame:
    # With quoting off each record is still one line; `multiLine` only stops Spark from splitting the files.
    raw_df = spark.read.options(**_RAW_LINE_OPTIONS, multiLine=bool(position)).csv(path)
    if not raw_df.columns:
        return raw_df
    names = _deduplicate_column_names(
        next(csv.reader([raw_df.columns[0].removeprefix(BYTE_ORDER_MARK)]))
    )
    line = F.col("line")
    cells = F.col("cells")
    parse_error = F.col(MALFORMED_COLUMN)
    raw_df = (
        with_file_position(raw_df.toDF("line"), "at", whole_files=True)
        if position
        else raw_df.toDF("line")
    )
    parsed_df = raw_df.withColumn("cells", split_cells(line))
    parsed_df = parsed_df.withColumn(
        MALFORMED_COLUMN, malformed_reason(line, cells, F.lit(len(names)))
    )
    if not keep_malformed:
        hint = (
            f" in a line of {path}; if cells hold line breaks, set {MULTI_LINE_SETTING}"
        )
        cells = F.when(parse_error.isNull(), cells).otherwise(
            F.raise_error(F.concat(parse_error, F.lit(hint)))
        )
    # The explode blocks predicate pushdown, so each line is split once however often its fields are referenced.
    parsed_df = parsed_df.select(
        *raw_df.columns[1:], parse_error, F.explode(F.array(cells)).alias("cells")
    )
    columns = [
        unquote(F.nullif(F.get("cells", i), F.lit(""))).alias(name)
        for i, name in enumerate(names)
    ]
    if position:
        columns = [
            column
            for column, name in zip(columns, names)
            if name.lower() != position.lower()
        ]
        columns.append(F.col("at").alias(position))
    return parsed_df.select(*columns, *([parse_error] if keep_malformed else []))


def _deduplicate_column_names(header: list[str]) -> list[str]:
    """Return the header's column names, appending the column index to empty or duplicate ones."""
    lower_names = [name.lower() for name in header]
    return [
        name if name and lower_names.index(name.lower()) == i else f"{name}_{i}"
        for i, name in enumerate(header)
    ]


def _read_multi_line_csv(spark: SparkSession, path: str) -> DataFrame:
    num_quotes = F.octet_length("value") - F.octet_length(
        F.replace("value", F.lit('"'))
    )
    parity_df = (
        spark.read.text(path)
        .groupBy("_metadata.file_path")
        .agg((F.sum(num_quotes) % 2).alias("unclosed"))
    )
    if malformed_file := parity_df.filter("unclosed = 1").first():
        raise InvalidInputError(f"unclosed quote in {malformed_file.file_path}")

    options = {
        **CSV_DIALECT,
        "multiLine": True,
        "unescapedQuoteHandling": "RAISE_ERROR",
    }
    try:
        df = spark.read.options(**options, enforceSchema=False).csv(path)
        overflow_reader = spark.read.options(**options).schema(
            StructType([*df.schema]).add("_surplus", "string")
        )
        overflow_count = (
            overflow_reader.csv(path).filter(F.col("_surplus").isNotNull()).count()
        )
    except (PySparkException, Py4JJavaError) as error:
        if "Unescaped quote" not in str(error):
            raise
        raise InvalidInputError(f"unclosed quote in {path}") from error
    if overflow_count:
        raise InvalidInputError(
            f"more cells than the header in {overflow_count} records of {path}"
        )
    bom_renames = {
        name: name[1:].strip('"')
        for name in df.columns
        if name.startswith(BYTE_ORDER_MARK)
    }
    return df.withColumnsRenamed(bom_renames)
