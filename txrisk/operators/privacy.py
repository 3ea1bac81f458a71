"""Replace wallet addresses with salted hashes.

This is pseudonymization, not anonymization: a transaction hash can still be looked up on the public chain.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from txrisk.functions.text import normalize_text
from txrisk.functions.wallets import MISSING_ADDRESS, wallet_hash
from txrisk.operators.joins import SaltedJoin
from txrisk.schema import ADDRESS_COLUMNS, HEADER_ALIASES, RECEIVER, SENDER, TX_HASH

_PLAIN_ADDRESS_HEADERS = {
    header for name in ADDRESS_COLUMNS for header in (name, *HEADER_ALIASES[name])
}


def normalize_addresses(
    df: DataFrame, columns: Sequence[str] = ADDRESS_COLUMNS, pool_missing: bool = True
) -> DataFrame:
    """Trim and lowercase addresses.

    If `pool_missing` is true (scoring), all null and blank addresses map to one placeholder address.
    Otherwise (training), they become null and are not attributed to any wallet.
    """
    fill_value = F.lit(MISSING_ADDRESS if pool_missing else None)
    return df.withColumns(
        {name: F.coalesce(normalize_text(name), fill_value) for name in columns}
    )


def hash_addresses(
    df: DataFrame, salt: str, columns: Sequence[str] = ADDRESS_COLUMNS
) -> DataFrame:
    """Add `<column>_hashed` for each column of normalized addresses."""
    return df.withColumns(
        {f"{name}_hashed": wallet_hash(F.col(name), salt) for name in columns}
    )


def drop_plain_addresses(df: DataFrame) -> DataFrame:
    """Drop plaintext address columns and their aliases, ignoring case and surrounding whitespace."""
    plaintext_cols = [
        name for name in df.columns if name.strip().lower() in _PLAIN_ADDRESS_HEADERS
    ]
    return df.drop(*plaintext_cols)


def pseudonymize(
    transactions: DataFrame, salt: str, pool_missing: bool = True
) -> DataFrame:
    """Replace plaintext addresses with wallet hashes.

    A sender or receiver with only a hash column is assumed to be pseudonymized with the same salt.
    Its hashes are preserved, except that missing addresses are handled according to `pool_missing`.
    """
    plaintext_cols = [name for name in ADDRESS_COLUMNS if name in transactions.columns]
    prehashed_cols = [
        f"{name}_hashed" for name in ADDRESS_COLUMNS if name not in plaintext_cols
    ]
    missing_hash = wallet_hash(F.lit(MISSING_ADDRESS), salt)
    handle_missing = F.coalesce if pool_missing else F.nullif
    hashed = hash_addresses(
        normalize_addresses(transactions, plaintext_cols, pool_missing),
        salt,
        plaintext_cols,
    )
    return drop_plain_addresses(
        hashed.withColumns(
            {
                name: handle_missing(normalize_text(name), missing_hash)
                for name in prehashed_cols
            }
        )
    )


def rehash_wallets(
    report: DataFrame, transactions: DataFrame, old_salt: str, new_salt: str
) -> DataFrame:
    """Rehash a report's wallets with a new salt, using the plaintext addresses in `transactions`.

    Hashes of unknown addresses become null and are counted in `unresolved_count`. The mapping
    between old and new hashes exists only inside the query and is never stored as a table.
    """
    if old_salt == new_salt:
        raise ValueError("the new salt must differ from the old one")
    addresses = F.array(*(normalize_text(name) for name in ADDRESS_COLUMNS))
    known_addresses = (
        transactions.select(F.explode(addresses).alias("address")).dropna().distinct()
    )
    address = F.col("address")
    hash_mapping = known_addresses.select(
        wallet_hash(address, old_salt), wallet_hash(address, new_salt)
    )

    rehashed = report.withColumn("unresolved_count", F.lit(0))
    for wallet_col in (SENDER, RECEIVER):
        unresolved_flag = (
            F.col(wallet_col).isNotNull() & F.col("_new_hash").isNull()
        ).cast("int")
        rehashed = (
            SaltedJoin(report, [wallet_col], TX_HASH)
            .join(rehashed, hash_mapping.toDF(wallet_col, "_new_hash"))
            .withColumn("unresolved_count", F.col("unresolved_count") + unresolved_flag)
            .withColumn(wallet_col, F.col("_new_hash"))
            .drop("_new_hash")
        )
    return rehashed
