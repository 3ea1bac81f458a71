"""Writers for tables and reports. Reports omit plaintext address columns by default."""

from collections.abc import Mapping
from functools import partial

from pyspark.sql import DataFrame, DataFrameWriter
from pyspark.sql import functions as F

from txrisk.functions.text import escaped_column
from txrisk.functions.times import format_utc_timestamp
from txrisk.operators.privacy import drop_plain_addresses
from txrisk.parallel import run_concurrently
from txrisk.sources import files
from txrisk.sources.csv_files import CSV_DIALECT

FORMATS = ("csv", "parquet")


def write_table(rows: DataFrame, path: str, mode: str = "overwrite") -> DataFrame:
    """Write a Parquet table and return a DataFrame that reads it back."""
    if mode == "overwrite":
        files.require_safe_overwrite(rows, path)
    rows.write.mode(mode).parquet(str(path))
    return rows.sparkSession.read.schema(rows.schema).parquet(str(path))


def csv_writer(rows: DataFrame) -> DataFrameWriter:
    """Return a CSV writer with a header, untrimmed values and timestamps like `2024-10-05 07:08:09+00:00`."""
    string_cols = {}
    for name, dtype in rows.dtypes:
        if dtype == "timestamp":
            string_cols[name] = F.concat(
                format_utc_timestamp(escaped_column(name)), F.lit("+00:00")
            )
        elif dtype == "binary":
            string_cols[name] = F.hex(escaped_column(name))
        elif dtype.startswith(("array", "map", "struct")):
            string_cols[name] = F.to_json(escaped_column(name))
    return (
        rows.withColumns(string_cols)
        .write.format("csv")
        .options(
            **CSV_DIALECT, ignoreLeadingWhiteSpace=False, ignoreTrailingWhiteSpace=False
        )
    )


def write_report(
    rows: DataFrame, path: str, file_format: str = "csv", keep_plain: bool = False
) -> None:
    """Overwrite a report. An empty CSV report still includes its header."""
    if file_format not in FORMATS:
        raise ValueError(f"file_format must be one of {FORMATS}, not {file_format!r}")
    files.require_safe_overwrite(rows, path)
    rows = rows if keep_plain else drop_plain_addresses(rows)
    writer = csv_writer(rows) if file_format == "csv" else rows.write.format("parquet")
    writer.mode("overwrite").save(str(path))


def write_reports(
    reports: Mapping[str, DataFrame],
    folder: str,
    file_format: str = "csv",
    keep_plain: bool = False,
) -> None:
    """Overwrite several reports concurrently, each in a subdirectory named after it."""
    if not reports:
        return
    write_tasks = [
        partial(
            write_report, df, files.join_path(folder, name), file_format, keep_plain
        )
        for name, df in reports.items()
    ]
    run_concurrently(next(iter(reports.values())).sparkSession, *write_tasks)
