"""Queries that load, validate, pseudonymize and merge transactions."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from txrisk.operators import audit, cleaning, ordering
from txrisk.operators import privacy as addresses
from txrisk.plans import deliveries, ingest, privacy
from txrisk.queries.dataset import ARCHIVE, EXPORT, LEDGER, SALT, UPLOADS, Dataset
from txrisk.schema import (
    ADDRESS_COLUMNS,
    INPUT_COLUMNS,
    LEDGER_COLUMNS,
    NUMBER_COLUMNS,
    RECEIVER,
    RISK_SCORE,
    SENDER,
    BLOCK_TIMESTAMP,
    TX_HASH,
)

NEXT_SALT = "test-salt-2"
MONTH_FIRST_FORMATS = ("MM/dd/yyyy HH:mm", "MM/dd/yyyy HH:mm:ss")


def ingest_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the text export into a typed table with hashed addresses."""
    dataset = Dataset(spark, data_dir)
    ingested_df = ingest.ingest_export(
        spark, dataset.path(EXPORT), dataset.output(), SALT
    )
    return ingested_df.select("row_id", *LEDGER_COLUMNS, "memo")


def validate_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count missing and unparsable values per delivery and column."""
    dataset = Dataset(spark, data_dir)
    return ingest.validate_export(spark, dataset.path(EXPORT), dataset.output(), SALT)


def reprocess_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Retry quarantined rows with month-first date formats and return the status of every export row."""
    dataset = Dataset(spark, data_dir)
    reprocessed_df = ingest.reprocess_quarantine(
        spark, dataset.path(EXPORT), dataset.output(), SALT, MONTH_FIRST_FORMATS
    )
    invalid_columns = F.array_join(F.map_keys(audit.INVALID_CELLS), ",").alias(
        "invalid_columns"
    )
    typed_columns = (
        F.when(F.col("status") != "quarantined", F.col(name)).alias(name)
        for name in LEDGER_COLUMNS
    )
    return reprocessed_df.select("row_id", "status", invalid_columns, *typed_columns)


def load_upload_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load all uploaded CSV files into one typed table with hashed addresses."""
    dataset = Dataset(spark, data_dir)
    return ingest.load_upload_files(
        spark, dataset.path(UPLOADS), dataset.output(), SALT
    )


def pseudonymize_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a pseudonymized copy of the ledger for publication."""
    dataset = Dataset(spark, data_dir)
    return privacy.pseudonymize_transactions(
        spark, dataset.path(LEDGER), dataset.output(), SALT
    )


def redact_embedded_addresses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mask known addresses in each ledger row's call data and list the exposed wallets."""
    dataset = Dataset(spark, data_dir)
    redacted_df = privacy.redact_embedded_addresses(
        spark, dataset.path(LEDGER), dataset.output(), SALT
    )
    return redacted_df.select(
        TX_HASH, "redacted_call_data", "occurrence_count", "exposed_wallets"
    )


def rotate_salt(spark: SparkSession, data_dir: str) -> DataFrame:
    """The scored report under the next salt."""
    dataset = Dataset(spark, data_dir)
    paths = (dataset.path(ARCHIVE), dataset.path(LEDGER), dataset.output())
    report_df = privacy.rotate_salt(spark, *paths, old_salt=SALT, new_salt=NEXT_SALT)
    return report_df.select(TX_HASH, SENDER, RECEIVER, RISK_SCORE, "unresolved_count")


def merge_export_into_ledger(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert all export deliveries into the ledger and return the result."""
    dataset = Dataset(spark, data_dir)
    paths = (dataset.path(LEDGER), dataset.path(EXPORT), dataset.output())
    return deliveries.merge_export_into_ledger(spark, *paths, SALT)


def audit_transaction_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find duplicate transaction hashes within and across the ledger and the export."""
    dataset = Dataset(spark, data_dir)
    export_df = cleaning.prepare_transactions(dataset.raw(EXPORT), SALT)
    return audit.recurring_transactions(dataset.ledger(), export_df)


def chronological_ledger(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each ledger row a global row number in chronological order."""
    ledger_df = Dataset(spark, data_dir).ledger().select(TX_HASH, BLOCK_TIMESTAMP)
    numbered_df = ordering.with_global_row_number(
        ledger_df, ordering.asc_nulls_last(BLOCK_TIMESTAMP, TX_HASH)
    )
    return numbered_df.select("position", TX_HASH, BLOCK_TIMESTAMP)


def chronological(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten earliest ledger rows as a preview."""
    return ordering.sort_chronologically(Dataset(spark, data_dir).ledger(), first=10)


def table_shape(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ledger's row and column counts."""
    return cleaning.table_shape(Dataset(spark, data_dir).raw(LEDGER))


def map_headers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map the export's headers to canonical column names, leaving the values as strings."""
    return _read_export_with_mapped_headers(spark, data_dir).select(
        "row_id", *INPUT_COLUMNS
    )


def coerce_timestamps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the export's timestamp strings into timestamps."""
    return cleaning.coerce_timestamps(
        _read_export_with_mapped_headers(spark, data_dir)
    ).select("row_id", BLOCK_TIMESTAMP)


def coerce_numbers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cast the export's value and gas columns to numeric types."""
    return cleaning.coerce_numbers(
        _read_export_with_mapped_headers(spark, data_dir)
    ).select("row_id", *NUMBER_COLUMNS)


def normalize_addresses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Normalize the ledger's addresses for hashing."""
    ledger_df = Dataset(spark, data_dir).raw(LEDGER)
    return addresses.normalize_addresses(ledger_df).select(TX_HASH, *ADDRESS_COLUMNS)


def hash_addresses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each ledger row's sender and receiver hashes, as used for scoring."""
    hashed_df = addresses.hash_addresses(normalize_addresses(spark, data_dir), SALT)
    return hashed_df.select(TX_HASH, SENDER, RECEIVER)


def _read_export_with_mapped_headers(spark: SparkSession, data_dir: str) -> DataFrame:
    return cleaning.map_headers(Dataset(spark, data_dir).raw(EXPORT))
