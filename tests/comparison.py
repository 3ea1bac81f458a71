"""Helpers for comparing Spark results with equivalent DuckDB SQL queries."""

import math
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame


def run_sql(sql: str, data_dir: str) -> pa.Table:
    """Run a DuckDB query with each Parquet table in `data_dir` registered as a view."""
    with duckdb.connect() as connection:
        for table_path in Path(data_dir).glob("*.parquet"):
            file_pattern = (
                table_path / "*.parquet" if table_path.is_dir() else table_path
            )
            connection.execute(
                f"CREATE VIEW {table_path.stem} AS SELECT * FROM '{file_pattern}'"
            )
        return connection.sql(sql).to_arrow_table()


def _strip_time_zones(table: pa.Table) -> pa.Table:
    fields = [
        (
            field.name,
            pa.timestamp("us") if pa.types.is_timestamp(field.type) else field.type,
        )
        for field in table.schema
    ]
    return table.cast(pa.schema(fields))


def _sort_key(row: tuple, float_indices: set[int]) -> tuple:
    exact_values = [str(value) for i, value in enumerate(row) if i not in float_indices]
    rounded_values = [
        math.inf if row[i] is None else float(f"{row[i] + 1:.7g}")
        for i in float_indices
    ]
    return exact_values, rounded_values


def _values_match(left: object, right: object) -> bool:
    if isinstance(left, float) and isinstance(right, float):
        return math.isclose(left, right, rel_tol=1e-9, abs_tol=1e-11)
    return left == right


def assert_same_table(actual: pa.Table, expected: pa.Table) -> None:
    """Assert that schemas and rows match within floating-point tolerance, ignoring row order."""
    actual, expected = _strip_time_zones(actual), _strip_time_zones(expected)
    assert (
        actual.schema == expected.schema
    ), f"{actual.schema}\n-- is not --\n{expected.schema}"
    assert (
        actual.num_rows == expected.num_rows
    ), f"{actual.num_rows} != {expected.num_rows} rows"
    float_indices = {
        i for i, field in enumerate(actual.schema) if pa.types.is_floating(field.type)
    }
    sorted_tables = (
        sorted(
            zip(*table.to_pydict().values()),
            key=lambda row: _sort_key(row, float_indices),
        )
        for table in (actual, expected)
    )
    for actual_row, expected_row in zip(*sorted_tables):
        assert all(
            map(_values_match, actual_row, expected_row)
        ), f"{actual_row} != {expected_row}"


def assert_matches_sql(result: DataFrame, sql: str, data_dir: str) -> None:
    assert_same_table(result.toArrow(), run_sql(sql, data_dir))


def assert_same_rows(actual: DataFrame, expected: DataFrame) -> None:
    assert_same_table(actual.toArrow(), expected.toArrow())
