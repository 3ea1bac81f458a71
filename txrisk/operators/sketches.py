"""Approximate table statistics computed from bounded-size sketches."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from txrisk.functions.times import utc_date
from txrisk.operators.alerts import is_high_risk
from txrisk.schema import (
    FEATURES,
    HIGH_RISK_THRESHOLD,
    RECEIVER,
    SENDER,
    BLOCK_TIMESTAMP,
    WALLET,
)
from txrisk.sources.scratch import create_small_dataframe

DEFAULT_PERCENTILES = (1, 5, 25, 50, 75, 95, 99)

# The relative rank error of an approximate percentile is at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 5_000

# A distinct-count sketch retains 2 ** 14 hashes (128 KB), giving a standard error of 0.8%.
SKETCH_LOG_SIZE = 14


def feature_quantiles(
    df: DataFrame,
    features: Sequence[str] = FEATURES,
    percentiles: Sequence[int] = DEFAULT_PERCENTILES,
) -> DataFrame:
    """Compute approximate percentiles of each feature's non-null values in a single pass."""
    quantiles = [percentile / 100 for percentile in percentiles]

    def build_profile(feature: str) -> Column:
        estimates = F.percentile_approx(
            F.col(feature).cast("double"), quantiles, QUANTILE_ACCURACY
        )
        return F.struct(
            F.lit(feature).alias("feature"),
            F.count(feature).alias("value_count"),
            F.map_from_arrays(F.lit(list(percentiles)), estimates).alias("estimates"),
        )

    return (
        df.agg(F.array(*map(build_profile, features)).alias("profiles"))
        .select(F.inline("profiles"))
        .select("*", F.explode("estimates").alias("percent", "estimate"))
        .select("feature", "percent", "value_count", "estimate")
    )


def daily_wallet_sketches(
    scored: DataFrame, threshold: float = HIGH_RISK_THRESHOLD
) -> DataFrame:
    """Compute the transaction count and the `active` and `risky` wallet sketches for each UTC day.

    Theta sketches retain the smallest hashes, so they are unaffected by row order and duplicates.
    """
    wallet_sides = scored.filter(F.col(BLOCK_TIMESTAMP).isNotNull()).select(
        utc_date(BLOCK_TIMESTAMP).alias("day"),
        is_high_risk(threshold).alias("is_risky"),
        F.posexplode(F.array(SENDER, RECEIVER)).alias("end", WALLET),
    )
    risky_wallet = F.when(F.col("is_risky"), F.col(WALLET))
    return wallet_sides.groupBy("day").agg(
        F.count_if(F.col("end") == 0).alias("tx_count"),
        F.theta_sketch_agg(WALLET, SKETCH_LOG_SIZE).alias("active"),
        F.theta_sketch_agg(risky_wallet, SKETCH_LOG_SIZE).alias("risky"),
    )


def active_wallets(daily_sketches: DataFrame) -> DataFrame:
    """Estimate distinct wallets per day, per month and overall (`all`) by merging daily sketches."""
    day = F.col("day").cast("string")
    periods = F.array(day, F.substring_index(day, "-", 2), F.lit("all"))

    def estimate_distinct(sketch_col: str) -> Column:
        merged_sketch = F.theta_union_agg(sketch_col, SKETCH_LOG_SIZE)
        return F.theta_sketch_estimate(merged_sketch).alias(f"{sketch_col}_wallets")

    by_period = daily_sketches.withColumn("period", F.explode(periods)).groupBy(
        "period"
    )
    return by_period.agg(
        F.sum("tx_count").alias("tx_count"),
        estimate_distinct("active"),
        estimate_distinct("risky"),
    )


def find_hot_wallets(transactions: DataFrame, min_share: float = 0.005) -> DataFrame:
    """Return the senders and receivers that account for at least `min_share` of all rows, with counts.

    A frequent-items sketch yields at most `2 / min_share` candidates per role, with no false negatives.
    A second pass counts only those candidates, so the long tail of wallets is never shuffled.
    """
    frequent_items = transactions.freqItems([SENDER, RECEIVER], min_share / 2).first()
    candidate_rows = (
        {WALLET: wallet} for wallet in {*frequent_items[0], *frequent_items[1]}
    )
    candidates = create_small_dataframe(
        transactions.sparkSession, candidate_rows, f"{WALLET} string"
    )
    wallet_by_role = F.create_map(F.lit("sender"), SENDER, F.lit("receiver"), RECEIVER)
    wallet_sides = transactions.select(F.explode(wallet_by_role).alias("role", WALLET))
    row_count = transactions.agg(F.count("*")).scalar()
    return (
        wallet_sides.join(F.broadcast(candidates), WALLET, "left_semi")
        .groupBy("role", WALLET)
        .agg(F.count("*").alias("estimated_count"))
        .filter(F.col("estimated_count") / row_count >= min_share)
    )
