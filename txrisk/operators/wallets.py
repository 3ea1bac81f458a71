"""Wallet views for the dashboard and for investigators.

`wallets` is always a cleaned watchlist with one row per wallet, as returned by `clean_watchlist`.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from txrisk.functions.numbers import zero_if_null
from txrisk.functions.text import normalize_text
from txrisk.functions.times import utc_date
from txrisk.functions.wallets import wallet_preview
from txrisk.operators.alerts import flag_risky, is_high_risk
from txrisk.operators.ends import (
    COUNTERPARTY_COL,
    SIDES,
    is_self_transfer,
    is_on_side,
    counterparty_unless_self,
    explode_wallet_sides,
)
from txrisk.operators.features import with_transaction_fee, with_value_eth
from txrisk.operators.groups import Groups
from txrisk.operators.joins import flag_members, join_by_key
from txrisk.operators.ordering import asc_nulls_last, rank_top_k, rank_top_k_per_group
from txrisk.operators.watchlist import (
    RISKY_COUNT_COL,
    active_dates,
    deep_dive,
    filter_by_sender,
)
from txrisk.schema import (
    HIGH_RISK_THRESHOLD,
    HISTORY_COLUMNS,
    RISK_SCORE,
    SENDER,
    BLOCK_TIMESTAMP,
    TX_HASH,
    WALLET,
)

_TIMELINE_ORDER = (BLOCK_TIMESTAMP, TX_HASH, RISK_SCORE, "value_eth")


def watchlisted_wallet_sides(
    transactions: DataFrame, wallets: DataFrame, scope: Sequence[str] = ()
) -> DataFrame:
    """Return the rows of `explode_wallet_sides` whose wallet is on the watchlist for their batch."""
    join_keys = [*scope, WALLET]
    return join_by_key(
        explode_wallet_sides(transactions),
        wallets.select(*join_keys),
        join_keys,
        "inner",
    )


def watchlist_listing(wallets: DataFrame) -> DataFrame:
    """Return each wallet with its `preview` and `alert_count`."""
    alert_count = F.col(RISKY_COUNT_COL).alias("alert_count")
    return wallets.select(WALLET, wallet_preview(WALLET).alias("preview"), alert_count)


def wallet_avg_risk(histories: DataFrame, wallets: DataFrame) -> DataFrame:
    """Add `sent_count` and `avg_risk` to each wallet. Both are 0 for wallets that sent nothing."""
    sent_stats = histories.groupBy(WALLET).agg(
        F.count("*").alias("sent_count"), F.avg(RISK_SCORE).alias("avg_risk")
    )
    return wallets.join(sent_stats, WALLET, "left").fillna(
        0, ["sent_count", "avg_risk"]
    )


def watchlist_panel(histories: DataFrame, wallets: DataFrame) -> DataFrame:
    """Build the dashboard's watchlist panel from the transactions each wallet sent."""
    panel = wallet_avg_risk(histories, watchlist_listing(wallets))
    return panel.withColumn("wallets_monitored", _row_count(wallets))


def overview_kpis(
    scored: DataFrame, wallets: DataFrame, threshold: float = HIGH_RISK_THRESHOLD
) -> DataFrame:
    """Return one row with the watchlist size and the deep dive's row count, mean score and alert count."""
    kpis = deep_dive(scored, wallets).agg(
        F.count("*").alias("deep_dive_count"),
        F.avg(RISK_SCORE).alias("avg_risk"),
        F.count_if(is_high_risk(threshold)).alias("high_risk_count"),
    )
    return kpis.select(_row_count(wallets).alias("watchlist_count"), "*")


def wallet_timeline(scored: DataFrame, wallet: str) -> DataFrame:
    """Return a wallet's sent transactions, oldest first. Case and padding in `wallet` are ignored."""
    sent = scored.filter(F.col(SENDER) == normalize_text(F.lit(wallet)))
    return sent.orderBy(*asc_nulls_last(*_TIMELINE_ORDER)).select(*HISTORY_COLUMNS)


def wallet_timelines(
    scored: DataFrame, wallets: DataFrame, threshold: float = HIGH_RISK_THRESHOLD
) -> DataFrame:
    """Return each watchlisted wallet's sent transactions with a chronological `seq` and a high-risk flag."""
    sent = filter_by_sender(scored, wallets).select(WALLET, TX_HASH, *HISTORY_COLUMNS)
    numbered = Groups.of(
        sent, [WALLET], asc_nulls_last(*_TIMELINE_ORDER)
    ).with_row_number("seq")
    return flag_risky(
        numbered.rows().select(WALLET, "seq", TX_HASH, *HISTORY_COLUMNS), threshold
    )


def with_history_sequence(
    histories: DataFrame, threshold: float = HIGH_RISK_THRESHOLD
) -> DataFrame:
    """Add a chronological row number (`seq`) per wallet and flag high-risk rows."""
    wallet_groups = Groups.of(
        histories, [WALLET], asc_nulls_last(BLOCK_TIMESTAMP, RISK_SCORE, "value_eth")
    )
    return flag_risky(wallet_groups.with_row_number("seq").rows(), threshold)


def wallet_activity(
    scored: DataFrame, wallets: DataFrame, side: str = "both", scope: Sequence[str] = ()
) -> DataFrame:
    """Return each watchlisted wallet's transactions on the given side, with its `role`, per `scope` batch."""
    role = (
        F.when(is_self_transfer(), "self")
        .when(is_on_side("sent"), "sent")
        .otherwise("received")
    )
    activity = watchlisted_wallet_sides(scored, wallets, scope).filter(is_on_side(side))
    return activity.select(
        *scope, WALLET, role.alias("role"), COUNTERPARTY_COL, TX_HASH, *HISTORY_COLUMNS
    )


def wallet_kpis(
    scored: DataFrame, wallets: DataFrame | None = None, scope: Sequence[str] = ()
) -> DataFrame:
    """Compute count, mean and max score and last activity per side, for all or the given wallets in each batch."""

    def build_side_kpis(side: str) -> Column:
        score = F.when(is_on_side(side), F.col(RISK_SCORE))
        return F.struct(
            F.lit(side).alias("side"),
            F.count_if(is_on_side(side)).alias("tx_count"),
            F.avg(score).alias("avg_risk"),
            F.max(score).alias("max_risk"),
            F.max(F.when(is_on_side(side), F.col(BLOCK_TIMESTAMP))).alias("last_seen"),
        )

    wallet_sides = (
        explode_wallet_sides(scored)
        if wallets is None
        else watchlisted_wallet_sides(scored, wallets, scope)
    )
    per_wallet = wallet_sides.groupBy(*scope, WALLET).agg(
        F.array(*map(build_side_kpis, SIDES)).alias("sides")
    )
    return per_wallet.select(*scope, WALLET, F.inline("sides")).filter(
        F.col("tx_count") > 0
    )


def search_wallets(
    scored: DataFrame, searches: DataFrame, wallets: DataFrame
) -> DataFrame:
    """Return the wallets that match each search (`search_id`, `hash_prefix`, `side`).

    Each wallet hash is truncated to every prefix length in use, which turns prefix matching into an
    equi-join whose cost does not grow with the number of searches.
    """
    normalized_searches = searches.select(
        "search_id",
        normalize_text("hash_prefix").alias("prefix"),
        normalize_text("side").alias("side"),
    )
    prefix_lengths = normalized_searches.agg(F.collect_set(F.length("prefix"))).scalar()
    by_wallet = explode_wallet_sides(scored).groupBy(WALLET)
    matches = (
        by_wallet.agg(*(F.count_if(is_on_side(side)).alias(side) for side in SIDES))
        .withColumn("lengths", prefix_lengths)
        .withColumn("length", F.explode("lengths"))
        .filter(F.col("length") <= F.length(WALLET))
        .withColumn("prefix", F.left(WALLET, "length"))
        .join(normalized_searches, "prefix")
    )
    tx_count = (
        F.when(F.col("side") == "sent", F.col("sent"))
        .when(F.col("side") == "received", F.col("received"))
        .otherwise(F.col("both"))
    )
    results = matches.select("search_id", WALLET, tx_count.alias("tx_count")).filter(
        "tx_count > 0"
    )
    return flag_members(results, WALLET, wallets.select(WALLET), "is_listed")


def top_senders_by_avg_risk(scored: DataFrame, k: int = 10) -> DataFrame:
    """Return the `k` senders with the highest mean score, with no minimum transaction count."""
    # Round so that equal means tie regardless of floating-point summation order.
    senders = (
        scored.filter(F.col(SENDER).isNotNull() & F.col(RISK_SCORE).isNotNull())
        .groupBy(F.col(SENDER).alias(WALLET))
        .agg(
            F.round(F.avg(RISK_SCORE), 9).alias("avg_risk"),
            F.count("*").alias("scored_count"),
        )
    )
    return rank_top_k(senders, [F.desc("avg_risk"), F.asc(WALLET)], k, "sender_rank")


def wallet_profiles(transactions: DataFrame) -> DataFrame:
    """Compute each wallet's volumes, fees, counterparty count and active period from a deduplicated ledger.

    Pre-aggregating by wallet pair spreads a hot wallet over many tasks and reduces the exact
    distinct count of counterparties to a plain count.
    """
    is_sent = is_on_side("sent")
    is_received = is_on_side("received")
    aggregations = {
        "sent_count": F.count_if(is_sent),
        "received_count": F.count_if(is_received),
        "sent_eth": _sum_where(is_sent, "value_eth"),
        "received_eth": _sum_where(is_received, "value_eth"),
        "fees_wei": _sum_where(is_sent, "tx_fee"),
    }
    pair_stats = (
        explode_wallet_sides(with_transaction_fee(with_value_eth(transactions)))
        .groupBy(WALLET, counterparty_unless_self().alias("other"))
        .agg(
            *(agg_expr.alias(name) for name, agg_expr in aggregations.items()),
            F.min(BLOCK_TIMESTAMP).alias("first_seen"),
            F.max(BLOCK_TIMESTAMP).alias("last_seen"),
        )
    )
    return pair_stats.groupBy(WALLET).agg(
        *(F.sum(name).alias(name) for name in aggregations),
        F.count("other").alias("counterparty_count"),
        F.min("first_seen").alias("first_seen"),
        F.max("last_seen").alias("last_seen"),
    )


def top_counterparties(scored: DataFrame, wallets: DataFrame, k: int = 10) -> DataFrame:
    """Return each watchlisted wallet's `k` most frequent counterparties, with ETH volumes and max score."""
    pair_stats = (
        watchlisted_wallet_sides(scored, wallets)
        .filter(counterparty_unless_self().isNotNull())
        .groupBy(WALLET, COUNTERPARTY_COL)
        .agg(
            F.count("*").alias("tx_count"),
            _sum_where(is_on_side("sent"), "value_eth").alias("sent_eth"),
            _sum_where(is_on_side("received"), "value_eth").alias("received_eth"),
            F.max(RISK_SCORE).alias("max_risk"),
        )
    )
    order_by = [F.desc("tx_count"), F.asc(COUNTERPARTY_COL)]
    top_pairs = rank_top_k_per_group(
        pair_stats, [WALLET], order_by, k, "counterparty_rank"
    )
    reordered = top_pairs.select(WALLET, "counterparty_rank", *pair_stats.columns[1:])
    return flag_members(
        reordered, COUNTERPARTY_COL, wallets.select(WALLET), "is_listed"
    )


def risk_sparklines(scored: DataFrame, wallets: DataFrame) -> DataFrame:
    """Compute each watchlisted wallet's daily and rolling seven-day mean score for every date in `scored`."""
    activity = (
        watchlisted_wallet_sides(
            scored.filter(
                F.col(BLOCK_TIMESTAMP).isNotNull() & F.col(RISK_SCORE).isNotNull()
            ),
            wallets,
        )
        .filter(is_on_side("both"))
        .select(WALLET, utc_date(BLOCK_TIMESTAMP).alias("tx_date"), RISK_SCORE)
    )
    all_dates = active_dates(scored, "tx_date").agg(F.collect_list("tx_date")).scalar()
    date_spine = wallets.withColumn("axis", all_dates).select(
        WALLET, F.explode("axis").alias("tx_date")
    )
    daily_stats = (
        activity.unionByName(date_spine, allowMissingColumns=True)
        .groupBy(WALLET, "tx_date")
        .agg(F.count(RISK_SCORE).alias("tx_count"), F.sum(RISK_SCORE).alias("total"))
    )
    window_7d = (
        Window.partitionBy(WALLET).orderBy(F.unix_date("tx_date")).rangeBetween(-6, 0)
    )
    return daily_stats.select(
        WALLET,
        "tx_date",
        "tx_count",
        F.try_divide("total", "tx_count").alias("avg_risk"),
        F.try_divide(
            F.sum("total").over(window_7d), F.sum("tx_count").over(window_7d)
        ).alias("avg_risk_7d"),
    )


def case_summaries(
    scored: DataFrame, wallets: DataFrame, threshold: float = HIGH_RISK_THRESHOLD
) -> DataFrame:
    """Return a case summary for each watchlisted wallet, including wallets with no transactions."""
    count_conditions = {
        "sent_count": is_on_side("sent"),
        "received_count": is_on_side("received"),
        "high_risk_count": is_on_side("both") & is_high_risk(threshold),
    }
    risk_sort_key = F.struct(
        (-F.col(RISK_SCORE)).alias("descending"), TX_HASH, RISK_SCORE
    )
    pair_stats = (
        watchlisted_wallet_sides(scored, wallets)
        .groupBy(WALLET, counterparty_unless_self().alias("other"))
        .agg(
            *(
                F.count_if(condition).alias(name)
                for name, condition in count_conditions.items()
            ),
            F.min(F.when(F.col(RISK_SCORE).isNotNull(), risk_sort_key)).alias("top"),
        )
    )
    wallet_stats = pair_stats.groupBy(WALLET).agg(
        *(F.sum(name).alias(name) for name in count_conditions),
        F.count("other").alias("counterparty_count"),
        F.min("top").alias("top"),
    )
    return wallets.join(wallet_stats, WALLET, "left").select(
        WALLET,
        *(
            zero_if_null(name).alias(name)
            for name in (*count_conditions, "counterparty_count")
        ),
        F.col("top")[RISK_SCORE].alias("max_risk"),
        F.col("top")[TX_HASH].alias("top_transaction_hash"),
    )


def _sum_where(condition: Column, col_name: str) -> Column:
    return zero_if_null(F.sum(F.when(condition, F.col(col_name))))


def _row_count(df: DataFrame) -> Column:
    return df.agg(F.count("*")).scalar()
