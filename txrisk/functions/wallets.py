"""Wallet hashes and the previews and file names derived from them."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Placeholder hashed in place of a missing address, so all missing addresses map to one wallet.
MISSING_ADDRESS = "nan"

# Length of the hash prefix used in previews and file names.
PREVIEW_LENGTH = 16


def wallet_hash(address: Column, salt: str) -> Column:
    """Return the hex SHA-256 of a normalised address with the salt appended, or null for a null address."""
    if not salt:
        raise ValueError("a non-empty salt is required to hash addresses")
    return F.sha2(F.concat(address, F.lit(salt)), 256)


def wallet_preview(wallet: Column | str) -> Column:
    """Truncate a wallet hash for display."""
    return F.concat(F.substring(wallet, 1, PREVIEW_LENGTH), F.lit("..."))


def file_stem(wallet: Column | str) -> Column:
    """Build a wallet's file stem from its hash prefix (for readability) and its SHA-1 (for uniqueness)."""
    return F.concat(F.substring(wallet, 1, PREVIEW_LENGTH), F.lit("_"), F.sha1(wallet))


def history_file_name(wallet: Column | str) -> Column:
    """Return the export file name for a wallet's sent transactions."""
    return F.concat(file_stem(wallet), F.lit("_sent.csv"))
