"""Normalise raw headers and values into the typed columns that downstream operators expect."""

from collections.abc import Callable, Iterable, Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from txrisk.errors import InvalidInputError
from txrisk.functions.numbers import finite_or_null, parse_number
from txrisk.functions.text import (
    normalize_text,
    escaped_column,
    trim_whitespace,
    null_if_missing,
)
from txrisk.functions.times import parse_timestamp, format_utc_timestamp
from txrisk.operators.matching import deduplicate_by_key
from txrisk.operators.privacy import pseudonymize
from txrisk.schema import (
    ADDRESS_COLUMNS,
    SENDER_TX_GAP,
    HEADER_ALIASES,
    INPUT_COLUMNS,
    NUMBER_COLUMNS,
    RECEIVED_COUNT,
    RECEIVER,
    RISK_SCORE,
    SENDER,
    SENT_COUNT,
    BLOCK_TIMESTAMP,
    TX_HASH,
    WALLET,
)

# Data types of the numeric columns that a saved report may contain.
REPORT_NUMERIC_TYPES = {
    "value": "double",
    "gas": "double",
    "gas_price": "double",
    "value_eth": "double",
    "tx_fee": "double",
    "hour": "int",
    SENT_COUNT: "bigint",
    RECEIVED_COUNT: "bigint",
    "sender_mean": "double",
    "sender_std": "double",
    "value_z_score": "double",
    SENDER_TX_GAP: "double",
    "raw_score": "double",
    RISK_SCORE: "double",
    "risky_tx_count": "bigint",
    "alert_rank": "int",
}


def table_shape(rows: DataFrame) -> DataFrame:
    """Return a single row with the table's `row_count` and `column_count`."""
    return rows.agg(
        F.count("*").alias("row_count"), F.lit(len(rows.columns)).alias("column_count")
    )


def _resolve_aliases(
    rows: DataFrame, aliases: Mapping[str, Sequence[str]]
) -> dict[str, str]:
    """Map each missing column to its first alias in the table, if any. Names must match exactly."""
    matches = {
        name: existing_columns(rows, candidates)
        for name, candidates in aliases.items()
        if name not in rows.columns
    }
    return {name: candidates[0] for name, candidates in matches.items() if candidates}


def map_headers(
    rows: DataFrame, aliases: Mapping[str, Sequence[str]] = HEADER_ALIASES
) -> DataFrame:
    """Add each missing column as a copy of its first matching alias, keeping the alias column."""
    resolved_aliases = _resolve_aliases(rows, aliases)
    return rows.withColumns(
        {name: escaped_column(alias) for name, alias in resolved_aliases.items()}
    )


def clean_cells(rows: DataFrame, columns: Iterable[str]) -> DataFrame:
    """Convert the columns to trimmed strings and replace missing-value tokens such as `N/A` with null."""
    dtypes = dict(rows.dtypes)
    string_exprs = {
        name: (
            format_utc_timestamp(name)
            if dtypes[name] == "timestamp"
            else trim_whitespace(F.col(name).cast("string"))
        )
        for name in columns
    }
    return rows.withColumns(string_exprs).withColumns(
        {name: null_if_missing(F.col(name)) for name in string_exprs}
    )


def _parse_cells(
    rows: DataFrame,
    columns: Sequence[str],
    parse: Callable[[Column], Column],
    strict: bool,
) -> DataFrame:
    def parse_column(name: str) -> Column:
        value = F.col(name)
        if not strict:
            return parse(value)
        parse_error = F.raise_error(F.concat(F.lit(f"cannot parse {name}: "), value))
        return F.when(value.isNotNull(), F.coalesce(parse(value), parse_error))

    return clean_cells(rows, columns).withColumns(
        {name: parse_column(name) for name in columns}
    )


def coerce_timestamps(
    rows: DataFrame,
    columns: Sequence[str] = (BLOCK_TIMESTAMP,),
    strict: bool = False,
    extra_formats: Sequence[str] = (),
) -> DataFrame:
    """Parse the columns as timestamps. Unparsable values become null, or fail the query if `strict`."""
    dtypes = dict(rows.dtypes)
    cols_to_parse = [name for name in columns if dtypes[name] != "timestamp"]
    return _parse_cells(
        rows, cols_to_parse, lambda value: parse_timestamp(value, extra_formats), strict
    )


def standardize_times(raw: DataFrame, formats: Sequence[str]) -> DataFrame:
    """Reformat string timestamps that match one of the given Spark datetime patterns as ISO 8601."""
    name = _resolve_aliases(raw, HEADER_ALIASES).get(BLOCK_TIMESTAMP, BLOCK_TIMESTAMP)
    if not formats or dict(raw.dtypes).get(name) != "string":
        return raw
    return raw.withColumn(
        name,
        F.coalesce(
            format_utc_timestamp(parse_timestamp(trim_whitespace(name), formats)),
            F.col(name),
        ),
    )


def coerce_numbers(
    rows: DataFrame, columns: Sequence[str] = NUMBER_COLUMNS, strict: bool = False
) -> DataFrame:
    """Cast the columns to finite doubles. Unparsable values become null, or fail the query if `strict`."""
    dtypes = dict(rows.dtypes)
    string_cols = [name for name in columns if dtypes[name] == "string"]
    numeric_casts = {
        name: finite_or_null(F.col(name).cast("double"))
        for name in columns
        if name not in string_cols
    }
    return _parse_cells(
        rows.withColumns(numeric_casts), string_cols, parse_number, strict
    )


def with_input_columns(raw: DataFrame) -> DataFrame:
    """Rename aliased input columns to their canonical names and add missing ones as null."""
    rows = map_headers(raw).drop(*_resolve_aliases(raw, HEADER_ALIASES).values())
    missing_cols = [
        name
        for name in INPUT_COLUMNS
        if not {name, f"{name}_hashed"} & set(rows.columns)
    ]
    if len(missing_cols) == len(INPUT_COLUMNS):
        raise InvalidInputError(f"no transaction columns among {raw.columns}")
    return rows.withColumns({name: F.lit(None).cast("string") for name in missing_cols})


def existing_columns(rows: DataFrame, names: Iterable[str]) -> list[str]:
    """Return the given column names that exist in the table."""
    return [name for name in names if name in rows.columns]


def needs_text_parsing(raw: DataFrame) -> bool:
    """Return whether the timestamp or any numeric input column is still a string, as in a text export."""
    dtypes = dict(map_headers(raw).dtypes)
    return any(
        dtypes.get(name) == "string" for name in (BLOCK_TIMESTAMP, *NUMBER_COLUMNS)
    )


def coerce_transactions(raw: DataFrame, strict: bool = False) -> DataFrame:
    """Map headers and coerce the seven input columns. Other columns pass through unchanged."""
    rows = with_input_columns(raw)
    if needs_text_parsing(raw):
        rows = clean_cells(rows, existing_columns(rows, (TX_HASH, *ADDRESS_COLUMNS)))
    return coerce_numbers(coerce_timestamps(rows, strict=strict), strict=strict)


def prepare_transactions(
    raw: DataFrame, salt: str, pool_missing: bool = True
) -> DataFrame:
    """Coerce and pseudonymise transactions from a typed table or a text export."""
    return pseudonymize(coerce_transactions(raw), salt, pool_missing)


def deduplicate_transactions(transactions: DataFrame) -> DataFrame:
    """Keep one row per transaction hash. Assumes rows that share a hash are exact duplicates."""
    return deduplicate_by_key(transactions, [TX_HASH])


def clean_report(report: DataFrame) -> DataFrame:
    """Cast a report's known columns to their expected types and normalise its wallet hashes."""
    dtypes = dict(report.dtypes)
    numeric_types = {
        name: dtype
        for name, dtype in REPORT_NUMERIC_TYPES.items()
        if name in dtypes and (dtype == "double" or dtype != dtypes[name])
    }
    normalized_hashes = {
        name: normalize_text(name)
        for name in (SENDER, RECEIVER, WALLET)
        if name in dtypes
    }
    casts = {name: F.col(name).try_cast(dtype) for name, dtype in numeric_types.items()}
    parsed_report = coerce_timestamps(report) if BLOCK_TIMESTAMP in dtypes else report
    return coerce_numbers(parsed_report, list(numeric_types)).withColumns(
        {**normalized_hashes, **casts}
    )
