"""Readers for transaction exports and saved reports in Parquet or CSV format."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from txrisk.errors import MissingInputError
from txrisk.functions.numbers import is_finite
from txrisk.operators.cleaning import clean_report, standardize_times
from txrisk.operators.watchlist import clean_watchlist
from txrisk.schema import RISK_SCORE
from txrisk.sources import files
from txrisk.sources.csv_files import read_csv

PARQUET_MAGIC = b"PAR1"


def read_table(
    spark: SparkSession, path: str, what: str = "table", **csv_options: bool
) -> DataFrame:
    """Read a file or directory as typed Parquet, or as string-typed CSV with the `read_csv` options."""
    files.require_exists(spark, path, what)
    sample_file = files.find_first_data_file(spark, path)
    if sample_file is None:
        raise MissingInputError(f"{what} at {path} has no data files")
    if (
        files.read_leading_bytes(spark, sample_file, len(PARQUET_MAGIC))
        == PARQUET_MAGIC
    ):
        return spark.read.parquet(str(path))
    return read_csv(spark, path, **csv_options)


def read_transactions(
    spark: SparkSession,
    path: str,
    time_formats: Sequence[str] = (),
    **csv_options: bool,
) -> DataFrame:
    """Read raw transactions as is, except that timestamps matching `time_formats` become ISO strings."""
    return standardize_times(
        read_table(spark, path, "transaction input", **csv_options), time_formats
    )


def read_report(
    spark: SparkSession, path: str, what: str = "report", min_score: float | None = None
) -> DataFrame:
    """Read a saved report, casting known columns and replacing invalid values with null.

    `min_score` keeps only rows with at least that score. For typed tables the filter is pushed down to the scan.
    """
    report_df = read_table(spark, path, what)
    if min_score is None:
        return clean_report(report_df)
    score_filter = (F.col(RISK_SCORE) >= min_score) & is_finite(F.col(RISK_SCORE))
    if dict(report_df.dtypes).get(RISK_SCORE) == "double":
        return clean_report(report_df.filter(score_filter))
    return clean_report(report_df).filter(score_filter)


def read_watchlist(spark: SparkSession, path: str) -> DataFrame:
    """Read a saved watchlist, deduplicated to one row per wallet with its `risky_tx_count`."""
    return clean_watchlist(read_report(spark, path, "watchlist"))


def read_verdicts(spark: SparkSession, path: str) -> DataFrame:
    """Read analyst verdicts, casting `verdict_id` and `is_illicit` so that CSV input is typed too."""
    verdicts_df = read_table(spark, path, "verdicts")
    column_types = {"verdict_id": "bigint", "is_illicit": "boolean"}
    return verdicts_df.withColumns(
        {name: F.col(name).try_cast(dtype) for name, dtype in column_types.items()}
    )
