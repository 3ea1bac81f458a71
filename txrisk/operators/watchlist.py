"""Build the wallet watchlist and find the transactions that involve its wallets.

Watchlist joins have no broadcast hint. Spark broadcasts a watchlist it knows to be small, and otherwise
shuffles both sides and splits the skewed partitions of hot wallets.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from txrisk.functions.numbers import zero_if_null
from txrisk.functions.times import utc_date
from txrisk.operators.alerts import filter_high_risk
from txrisk.operators.ends import is_on_side, explode_wallet_sides
from txrisk.operators.joins import join_by_key
from txrisk.operators.ordering import rank_top_k_per_group
from txrisk.operators.skew import materialize_if_large
from txrisk.schema import (
    HIGH_RISK_THRESHOLD,
    HISTORY_COLUMNS,
    RECEIVER,
    SENDER,
    BLOCK_TIMESTAMP,
    WALLET,
    WATCHLIST_SIZE,
)

RISKY_COUNT_COL = "risky_tx_count"

# Watchlist risk levels, in ascending order of high-risk event count.
RISK_LEVELS = ("Low", "Medium", "High")


def risky_counts_by_role(
    scored: DataFrame, threshold: float = HIGH_RISK_THRESHOLD, scope: Sequence[str] = ()
) -> DataFrame:
    """Count each wallet's high-risk rows as sender, as receiver and in total. Self-transfers count twice."""
    return (
        explode_wallet_sides(filter_high_risk(scored, threshold))
        .groupBy(*scope, WALLET)
        .agg(
            F.count_if(is_on_side("sent")).alias("risky_sent_count"),
            F.count_if(is_on_side("received")).alias("risky_received_count"),
            F.count("*").alias(RISKY_COUNT_COL),
        )
    )


def wallet_risk_totals(
    scored: DataFrame, threshold: float = HIGH_RISK_THRESHOLD
) -> DataFrame:
    """Return `risky_counts_by_role` with a `wallet_rank` column. Equal totals share a rank.

    Only the distinct totals are ranked and broadcast. For n high-risk rows they sum to at most 2 * n,
    so there are fewer than 2 * sqrt(n) of them, regardless of the number of wallets.
    """
    totals = materialize_if_large(risky_counts_by_role(scored, threshold))
    higher_totals_window = Window.orderBy(F.desc(RISKY_COUNT_COL)).rowsBetween(
        Window.unboundedPreceding, -1
    )
    rank = zero_if_null(F.sum("count").over(higher_totals_window)) + 1
    ranks = (
        totals.groupBy(RISKY_COUNT_COL)
        .count()
        .select(RISKY_COUNT_COL, rank.alias("wallet_rank"))
    )
    return join_by_key(totals, F.broadcast(ranks), [RISKY_COUNT_COL])


def top_risky_wallets(
    counts: DataFrame, size: int, scope: Sequence[str] = ()
) -> DataFrame:
    """Return the top `size` wallets by `risky_tx_count`, with `wallet_rank`. Ties are broken by wallet hash."""
    order_by = [F.desc(RISKY_COUNT_COL), F.asc(WALLET)]
    return rank_top_k_per_group(counts, scope, order_by, size, "wallet_rank")


def watchlist(
    scored: DataFrame,
    threshold: float = HIGH_RISK_THRESHOLD,
    size: int = WATCHLIST_SIZE,
    scope: Sequence[str] = (),
) -> DataFrame:
    """Return `wallet_hash` and `risky_tx_count` for the wallets with the most high-risk events."""
    counts = risky_counts_by_role(scored, threshold, scope)
    return top_risky_wallets(counts, size, scope).select(
        *scope, WALLET, RISKY_COUNT_COL
    )


def with_risk_level(
    wallets: DataFrame, labels: Sequence[str] = RISK_LEVELS, scope: Sequence[str] = ()
) -> DataFrame:
    """Add `risk_level` to a watchlist that is already limited to its final size.

    The range of counts is divided into equal-width, right-closed buckets. If all counts are
    equal, every wallet is assigned to the middle bucket.
    """
    scope_window = Window.partitionBy(*scope)
    min_count = F.min(RISKY_COUNT_COL).over(scope_window)
    count_range = F.max(RISKY_COUNT_COL).over(scope_window) - min_count
    bucket = F.ceil(
        F.try_divide(len(labels) * (F.col(RISKY_COUNT_COL) - min_count), count_range)
    )
    label_index = F.greatest(
        F.coalesce(bucket, F.lit((len(labels) + 1) // 2)), F.lit(1)
    )
    return wallets.withColumn(
        "risk_level", F.element_at(F.lit(list(labels)), label_index.cast("int"))
    )


def clean_watchlist(raw_watchlist: DataFrame) -> DataFrame:
    """Deduplicate a saved, possibly hand-edited watchlist, keeping each wallet's max count (0 if missing)."""
    max_count = (
        F.max(RISKY_COUNT_COL) if RISKY_COUNT_COL in raw_watchlist.columns else F.lit(0)
    )
    non_null_wallets = raw_watchlist.filter(F.col(WALLET).isNotNull())
    return non_null_wallets.groupBy(WALLET).agg(
        zero_if_null(max_count).cast("long").alias(RISKY_COUNT_COL)
    )


def deep_dive(
    transactions: DataFrame, wallets: DataFrame, scope: Sequence[str] = ()
) -> DataFrame:
    """Return each transaction whose sender or receiver is on the watchlist, exactly once.

    `direction` is `sent` if the sender is watchlisted, otherwise `received`. `risky_tx_count` is
    the sender's watchlist count, or 0. Joining each side separately allows two hash joins; a single
    join with an OR condition would require a nested loop join.
    """
    risky_count = zero_if_null(RISKY_COUNT_COL)
    senders = wallets.select(
        *scope, F.col(WALLET).alias(SENDER), risky_count.alias("_as_sender")
    )
    receivers = wallets.select(
        *scope, F.col(WALLET).alias(RECEIVER), risky_count.alias("_as_receiver")
    )
    joined = join_by_key(transactions, senders, [*scope, SENDER])
    joined = join_by_key(joined, receivers, [*scope, RECEIVER])
    is_sent = F.col("_as_sender").isNotNull()
    return (
        joined.filter(is_sent | F.col("_as_receiver").isNotNull())
        .withColumn("direction", F.when(is_sent, "sent").otherwise("received"))
        .withColumn(RISKY_COUNT_COL, zero_if_null("_as_sender"))
        .drop("_as_sender", "_as_receiver")
    )


def filter_by_sender(transactions: DataFrame, wallets: DataFrame) -> DataFrame:
    """Return transactions sent by watchlisted wallets, with the sender column renamed to `wallet_hash`."""
    sent = transactions.withColumnRenamed(SENDER, WALLET)
    return join_by_key(sent, wallets.select(WALLET), [WALLET], "inner")


def wallet_histories(scored: DataFrame, wallets: DataFrame) -> DataFrame:
    """Return the timestamp, value and score of every transaction sent by a watchlisted wallet."""
    return filter_by_sender(scored, wallets).select(WALLET, *HISTORY_COLUMNS)


def merge_watchlists(
    old_watchlist: DataFrame, counts: DataFrame, size: int = WATCHLIST_SIZE
) -> DataFrame:
    """Compare a watchlist with one rebuilt from `counts`, marking each wallet as added, kept or dropped."""
    new_watchlist = with_risk_level(top_risky_wallets(counts, size)).select(
        WALLET, "risk_level"
    )
    merged = (
        old_watchlist.select(WALLET, F.col(RISKY_COUNT_COL).alias("old_count"))
        .unionByName(new_watchlist, allowMissingColumns=True)
        .groupBy(WALLET)
        .agg(
            F.max("old_count").alias("old_count"),
            F.max("risk_level").alias("risk_level"),
        )
    )
    status = (
        F.when(F.col("old_count").isNull(), "added")
        .when(F.col("risk_level").isNull(), "dropped")
        .otherwise("kept")
    )
    return merged.join(counts, WALLET, "left").select(
        WALLET,
        status.alias("status"),
        "old_count",
        zero_if_null(RISKY_COUNT_COL).alias("new_count"),
        "risk_level",
    )


def active_dates(transactions: DataFrame, output_col: str) -> DataFrame:
    """Return the distinct UTC dates that have transactions. The result is small: at most one row per day."""
    timestamped = transactions.filter(F.col(BLOCK_TIMESTAMP).isNotNull())
    return timestamped.select(utc_date(BLOCK_TIMESTAMP).alias(output_col)).distinct()


def rolling_watchlist(
    scored: DataFrame,
    days: int = 7,
    threshold: float = HIGH_RISK_THRESHOLD,
    size: int = WATCHLIST_SIZE,
) -> DataFrame:
    """Build each date's watchlist over a trailing window of `days` days. `is_new` marks newly added wallets."""
    daily_counts = (
        explode_wallet_sides(
            filter_high_risk(scored, threshold).filter(
                F.col(BLOCK_TIMESTAMP).isNotNull()
            )
        )
        .groupBy(WALLET, utc_date(BLOCK_TIMESTAMP).alias("day"))
        .count()
    )
    previous_date = F.lag("list_date").over(Window.orderBy("list_date"))
    calendar = active_dates(scored, "list_date").withColumn(
        "previous_date", previous_date
    )
    rolling_counts = (
        daily_counts.withColumn("days_later", F.explode(F.lit(list(range(days)))))
        .groupBy(F.date_add("day", "days_later").alias("list_date"), WALLET)
        .agg(F.sum("count").alias(RISKY_COUNT_COL))
    )
    watchlists = top_risky_wallets(rolling_counts, size, ["list_date"]).join(
        calendar, "list_date"
    )
    last_listed_date = F.lag("list_date").over(
        Window.partitionBy(WALLET).orderBy("list_date")
    )
    is_new = F.coalesce(last_listed_date != F.col("previous_date"), F.lit(True))
    return watchlists.select(
        "list_date", WALLET, "wallet_rank", RISKY_COUNT_COL, is_new.alias("is_new")
    )
