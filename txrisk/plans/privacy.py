"""Jobs that publish pseudonymized data and rotate the salt used for wallet hashes."""

from pyspark.sql import DataFrame, SparkSession

from txrisk.operators.cleaning import (
    prepare_transactions,
    existing_columns,
    coerce_transactions,
)
from txrisk.operators.privacy import drop_plain_addresses, pseudonymize, rehash_wallets
from txrisk.operators.redaction import redact_call_data
from txrisk.schema import LEDGER_COLUMNS
from txrisk.sources.readers import read_report, read_transactions
from txrisk.sources.scratch import scratch_scope
from txrisk.sources.writers import write_table

# Allowlist of columns that are safe to publish; call data and memos may embed addresses.
PUBLISHED_COLUMNS = (*LEDGER_COLUMNS, "block_number")


def pseudonymize_transactions(
    spark: SparkSession, input_path: str, output_path: str, salt: str
) -> DataFrame:
    """Overwrite the published ledger, replacing wallet addresses with salted hashes.

    A missing address gets a null hash. Returns the written table.
    """
    hashed_df = prepare_transactions(
        read_transactions(spark, input_path), salt, pool_missing=False
    )
    return write_table(
        hashed_df.select(*existing_columns(hashed_df, PUBLISHED_COLUMNS)), output_path
    )


def redact_embedded_addresses(
    spark: SparkSession, input_path: str, output_path: str, salt: str
) -> DataFrame:
    """Hash the ledger's addresses, mask known addresses in its call data and overwrite the output.

    Returns the written table, which also records whose addresses each row exposed.
    """
    ledger_df = coerce_transactions(read_transactions(spark, input_path))
    with scratch_scope(spark):
        return write_table(
            pseudonymize(redact_call_data(ledger_df, salt), salt, pool_missing=False),
            output_path,
        )


def rotate_salt(
    spark: SparkSession,
    scored_path: str,
    ledger_path: str,
    output_path: str,
    old_salt: str,
    new_salt: str,
) -> DataFrame:
    """Rewrite a scored report with the hashes of a new salt, into a folder that must be new."""
    report_df = drop_plain_addresses(read_report(spark, scored_path, "scored report"))
    ledger_df = coerce_transactions(read_transactions(spark, ledger_path))
    rehashed_df = rehash_wallets(report_df, ledger_df, old_salt, new_salt)
    return write_table(rehashed_df, output_path, mode="errorifexists")
