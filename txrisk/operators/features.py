"""Compute the nine model features and the sender statistics they depend on.

All operators take typed, pseudonymised transactions. `scope` lists the columns that partition the
table into independent batches, such as uploads or days; statistics are computed within each batch.
Rows with a null wallet hash get null counts and statistics, and a z-score and time gap of 0.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from txrisk.functions.moments import Moments, z_score
from txrisk.functions.numbers import WEI_PER_ETH, finite_or_null, zero_if_null
from txrisk.functions.text import escaped_column
from txrisk.functions.times import seconds_between, utc_hour
from txrisk.operators.groups import Groups, Running
from txrisk.operators.joins import SaltedJoin, salted_join
from txrisk.operators.ordering import asc_nulls_last, asc_numeric_ids
from txrisk.operators.skew import materialize_if_large
from txrisk.schema import (
    FEATURES,
    SENDER_TX_GAP,
    RECEIVED_COUNT,
    RECEIVER,
    SENDER,
    SENT_COUNT,
    BLOCK_TIMESTAMP,
    TX_HASH,
)

# Columns added by `build_features`, in output order.
DERIVED_COLUMNS = (
    "value_eth",
    "tx_fee",
    "hour",
    SENT_COUNT,
    RECEIVED_COUNT,
    "sender_mean",
    "sender_std",
    "value_z_score",
    SENDER_TX_GAP,
)

PREVIOUS_SENT_COL = "previous_sent"

_SENT_VALUE_MOMENTS = Moments("_sent_value")


def with_value_eth(transactions: DataFrame) -> DataFrame:
    """Add `value_eth`, the amount in ETH."""
    return transactions.withColumn("value_eth", F.col("value") / WEI_PER_ETH)


def with_transaction_fee(transactions: DataFrame) -> DataFrame:
    """Add `tx_fee` in wei."""
    return transactions.withColumn(
        "tx_fee", finite_or_null(F.col("gas") * F.col("gas_price"))
    )


def with_hour_of_day(transactions: DataFrame) -> DataFrame:
    """Add `hour`, the UTC hour in which the transaction was mined."""
    return transactions.withColumn("hour", utc_hour(BLOCK_TIMESTAMP))


def with_row_features(transactions: DataFrame) -> DataFrame:
    """Add the row-level features, which need no aggregation."""
    return with_hour_of_day(with_transaction_fee(with_value_eth(transactions)))


def compute_sender_stats(
    transactions: DataFrame, scope: Sequence[str] = ()
) -> DataFrame:
    """Compute the mean (`sender_mean`) and sample standard deviation (`sender_std`) of `value_eth` per sender."""
    sender_moments = transactions.groupBy(*scope, SENDER).agg(
        *_SENT_VALUE_MOMENTS.aggregates("value_eth")
    )
    return sender_moments.withColumns(_sender_stat_columns()).drop(
        *_SENT_VALUE_MOMENTS.names
    )


def attach_sender_stats(
    transactions: DataFrame, stats: DataFrame, scope: Sequence[str] = ()
) -> DataFrame:
    """Join each transaction to its sender's statistics."""
    return salted_join(transactions, stats, [*scope, SENDER], TX_HASH)


def value_z_score(transactions: DataFrame) -> DataFrame:
    """Add `value_z_score`. Requires the `sender_mean` and `sender_std` columns."""
    score = z_score(F.col("value_eth"), F.col("sender_mean"), F.col("sender_std"))
    return transactions.withColumn("value_z_score", score)


def with_address_tx_counts(
    transactions: DataFrame, scope: Sequence[str] = ()
) -> DataFrame:
    """Add the sender's sent count and the receiver's received count, counting only timestamped rows."""
    activity = _count_wallet_activity(transactions, scope)
    return _with_tx_count(
        _with_tx_count(transactions, activity, SENDER, scope), activity, RECEIVER, scope
    )


def with_sender_time_gap(
    transactions: DataFrame,
    scope: Sequence[str] = (),
    tiebreak: Sequence[str] = (),
    sender_stats: DataFrame | None = None,
) -> DataFrame:
    """Add the sender's `previous_sent` timestamp and the seconds elapsed since then.

    The gap is 0 for a sender's first row or a null timestamp. Ties are ordered by hash, then by the
    `tiebreak` columns. Precomputed `sender_stats`, if given, are joined in the same shuffle.
    """
    sender_groups = _with_time_gap(_group_by_sender(transactions, scope, tiebreak))
    return (
        sender_groups
        if sender_stats is None
        else sender_groups.with_figures(sender_stats)
    ).rows()


def build_features(
    transactions: DataFrame, scope: Sequence[str] = (), tiebreak: Sequence[str] = ()
) -> DataFrame:
    """Add all `DERIVED_COLUMNS`, preserving every input row and column.

    One per-wallet aggregate provides the receiver counts and the hot keys on both sides. The sender
    count, statistics and time gap share one shuffle and sort. Joining the aggregate by receiver takes
    a second shuffle, unless the aggregate is small enough to broadcast.
    """
    transactions = transactions.drop(*DERIVED_COLUMNS)
    activity = _count_wallet_activity(transactions, scope)
    sender_groups = (
        _group_by_sender(
            with_row_features(transactions),
            scope,
            tiebreak,
            _activity_for_side(activity, SENDER),
        )
        .with_totals(
            {
                SENT_COUNT: F.count(BLOCK_TIMESTAMP),
                **_SENT_VALUE_MOMENTS.of("value_eth"),
            }
        )
        .with_columns(
            {
                SENT_COUNT: _null_if_wallet_missing(SENDER, F.col(SENT_COUNT)),
                **_sender_stat_columns(),
            }
        )
    )
    rows = _with_tx_count(
        value_z_score(_with_time_gap(sender_groups).rows()), activity, RECEIVER, scope
    )
    return rows.select(*map(escaped_column, transactions.columns), *DERIVED_COLUMNS)


def zero_filled_features(features: Sequence[str] = FEATURES) -> list[Column]:
    """Return the feature columns as model inputs: cast to double, with nulls replaced by 0."""
    return [zero_if_null(name).cast("double").alias(name) for name in features]


def with_feature_vector(
    rows: DataFrame, features: Sequence[str] = FEATURES
) -> DataFrame:
    """Add `features`, the model's input vector. The individual feature columns keep their nulls."""
    return rows.withColumn("features", F.array(*zero_filled_features(features)))


def _null_if_wallet_missing(wallet_col: str, value: Column) -> Column:
    return F.when(F.col(wallet_col).isNotNull(), value)


def _count_wallet_activity(transactions: DataFrame, scope: Sequence[str]) -> DataFrame:
    """Count all rows (`size`) and timestamped rows (`timed`) per wallet and side, including null wallets."""
    exploded = transactions.withColumn("_end", F.explode(F.lit([SENDER, RECEIVER])))
    wallet = F.when(F.col("_end") == SENDER, F.col(SENDER)).otherwise(F.col(RECEIVER))
    grouped = exploded.groupBy(
        *scope, (F.col("_end") == SENDER).alias("_sends"), wallet.alias("_wallet")
    )
    return materialize_if_large(
        grouped.agg(F.count("*").alias("size"), F.count(BLOCK_TIMESTAMP).alias("timed"))
    )


def _activity_for_side(activity: DataFrame, wallet_col: str) -> DataFrame:
    return activity.filter(F.col("_sends") == (wallet_col == SENDER)).withColumnRenamed(
        "_wallet", wallet_col
    )


def _with_tx_count(
    rows: DataFrame, activity: DataFrame, wallet_col: str, scope: Sequence[str]
) -> DataFrame:
    """Add `<wallet_col>_tx_count` by joining the per-wallet `activity` counts."""
    side_activity = _activity_for_side(activity, wallet_col)
    counts = side_activity.select(
        *scope,
        wallet_col,
        _null_if_wallet_missing(wallet_col, F.col("timed")).alias(
            f"{wallet_col}_tx_count"
        ),
    )
    return SaltedJoin(side_activity, [*scope, wallet_col], TX_HASH, F.col("size")).join(
        rows, counts
    )


def _sender_stat_columns() -> dict[str, Column]:
    return {
        "sender_mean": _null_if_wallet_missing(SENDER, _SENT_VALUE_MOMENTS.mean),
        "sender_std": _null_if_wallet_missing(SENDER, _SENT_VALUE_MOMENTS.sample_std),
    }


def _group_by_sender(
    transactions: DataFrame,
    scope: Sequence[str],
    tiebreak: Sequence[str],
    group_sizes: DataFrame | None = None,
) -> Groups:
    order = [*asc_nulls_last(BLOCK_TIMESTAMP, TX_HASH), *asc_numeric_ids(*tiebreak)]
    return Groups.of(transactions, [*scope, SENDER], order, group_sizes)


def _with_time_gap(sender_groups: Groups) -> Groups:
    gap = zero_if_null(
        _null_if_wallet_missing(
            SENDER, seconds_between(PREVIOUS_SENT_COL, BLOCK_TIMESTAMP)
        )
    )
    return sender_groups.with_preceding(
        {PREVIOUS_SENT_COL: Running.max(F.col(BLOCK_TIMESTAMP))}
    ).with_columns({SENDER_TX_GAP: gap})
