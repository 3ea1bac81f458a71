"""Explode transactions into sender-side and receiver-side rows in a single scan."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from txrisk.schema import RECEIVER, SENDER, WALLET

COUNTERPARTY_COL = "counterparty_hash"
SIDES = ("sent", "received", "both")


def explode_wallet_sides(transactions: DataFrame) -> DataFrame:
    """Return one row per non-null sender or receiver of each transaction. A self-transfer yields two.

    Replaces the sender and receiver columns with `wallet_hash`, `counterparty_hash` and `is_sender`.
    """

    def side_struct(wallet_col: str, counterparty_col: str) -> Column:
        return F.struct(
            F.col(wallet_col).alias(WALLET),
            F.col(counterparty_col).alias(COUNTERPARTY_COL),
            F.lit(wallet_col == SENDER).alias("is_sender"),
        )

    exploded_sides = F.inline(
        F.array(side_struct(SENDER, RECEIVER), side_struct(RECEIVER, SENDER))
    )
    return (
        transactions.select("*", exploded_sides)
        .drop(SENDER, RECEIVER)
        .filter(F.col(WALLET).isNotNull())
    )


def is_self_transfer() -> Column:
    """Return whether an `explode_wallet_sides` row is a transfer from a wallet to itself."""
    return F.col(WALLET).eqNullSafe(F.col(COUNTERPARTY_COL))


def counterparty_unless_self() -> Column:
    """Return the counterparty of an `explode_wallet_sides` row, or null for a self-transfer."""
    return F.nullif(F.col(COUNTERPARTY_COL), F.col(WALLET))


def is_on_side(side: str) -> Column:
    """Return whether an `explode_wallet_sides` row matches `side`. `both` matches a self-transfer once."""
    if side not in SIDES:
        raise ValueError(f"side must be one of {SIDES}, not {side!r}")
    is_sender = F.col("is_sender")
    return {
        "sent": is_sender,
        "received": ~is_sender,
        "both": is_sender | ~is_self_transfer(),
    }[side]
