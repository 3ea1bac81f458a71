"""Aggregations for the risk score charts, computed over all scored rows without sampling."""

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from txrisk.functions.numbers import equal_width_bin
from txrisk.functions.times import utc_hour_start
from txrisk.operators.alerts import is_high_risk
from txrisk.operators.features import with_hour_of_day
from txrisk.operators.groups import Groups
from txrisk.operators.quantiles import quantile, with_cumulative_counts, value_counts
from txrisk.schema import ALERT_COUNT, HIGH_RISK_THRESHOLD, RISK_SCORE, BLOCK_TIMESTAMP

# Scores this close to a box plot fence are not outliers, since the fence has rounding error.
FENCE_TOLERANCE = 1e-9


def risk_histogram(scored: DataFrame, bins: int = 30) -> DataFrame:
    """Count scores in equal-width bins from the minimum to the maximum, including empty bins."""
    scores = _filter_scored(scored)
    low, high = scores.agg(F.min(RISK_SCORE), F.max(RISK_SCORE)).first()
    num_output_bins = 0 if low is None else bins
    if low == high:
        low, high = (low or 0.0) - 0.5, (high or 0.0) + 0.5

    def bin_edge(bin_no: Column) -> Column:
        return F.when(bin_no == bins, high).otherwise(
            low + bin_no * (high - low) / bins
        )

    counts = _bin_counts(
        scores,
        equal_width_bin(F.col(RISK_SCORE), F.lit(low), F.lit(high), bins),
        num_output_bins,
    )
    return counts.select(
        "bin_no",
        bin_edge(F.col("bin_no")).alias("bin_start"),
        bin_edge(F.col("bin_no") + 1).alias("bin_end"),
        F.col("count").alias("tx_count"),
    )


def top_alert_distribution(
    scored: DataFrame, k: int = ALERT_COUNT, width: int = 10
) -> DataFrame:
    """Count the top `k` scores in bins of the given width from 0 to 100."""
    bins = math.ceil(100 / width)
    top_scores = (
        _filter_scored(scored).select(RISK_SCORE).orderBy(F.desc(RISK_SCORE)).limit(k)
    )
    bin_no = F.floor(
        F.greatest(F.least(F.col(RISK_SCORE) / width, F.lit(bins - 1)), F.lit(0))
    )
    return _bin_counts(top_scores, bin_no, bins).select(
        "bin_no",
        (F.col("bin_no") * width).alias("bin_start"),
        (F.col("bin_no") * width + width).alias("bin_end"),
        F.col("count").alias("alert_count"),
    )


def risk_density(scored: DataFrame, points: int = 200, cut: float = 3) -> DataFrame:
    """Estimate the score's Gaussian kernel density, extending `cut` bandwidths past its min and max."""
    return _kernel_density(scored, [], points, cut)


def risk_density_by_hour(
    scored: DataFrame, points: int = 100, cut: float = 2
) -> DataFrame:
    """Estimate one density per UTC hour of day, each with its own bandwidth, for a violin plot."""
    return _kernel_density(_with_hour(scored), ["hour"], points, cut)


def risk_box_by_hour(scored: DataFrame, whisker: float = 1.5) -> DataFrame:
    """Compute exact quartiles, whiskers and the outlier count for each UTC hour of day."""
    counts = value_counts(_with_hour(scored), RISK_SCORE, ["hour"])
    quartiles = {"q1": 0.25, "median": 0.5, "q3": 0.75}
    box_stats = (
        with_cumulative_counts(counts, RISK_SCORE, ["hour"])
        .groupBy("hour")
        .agg(
            F.sum("frequency").alias("tx_count"),
            *(
                quantile(RISK_SCORE, probability).alias(name)
                for name, probability in quartiles.items()
            ),
        )
    )
    fence_offset = whisker * (F.col("q3") - F.col("q1")) + FENCE_TOLERANCE
    is_inlier = F.col(RISK_SCORE).between(
        F.col("q1") - fence_offset, F.col("q3") + fence_offset
    )
    inlier_score = F.when(is_inlier, F.col(RISK_SCORE))
    return (
        counts.join(F.broadcast(box_stats), "hour")
        .groupBy(*box_stats.columns)
        .agg(
            F.least("q1", F.min(inlier_score)).alias("whisker_low"),
            F.greatest("q3", F.max(inlier_score)).alias("whisker_high"),
            F.sum(F.when(is_inlier, 0).otherwise(F.col("frequency"))).alias(
                "outlier_count"
            ),
        )
    )


def value_risk_points(scored: DataFrame) -> DataFrame:
    """Return the non-null (value, risk score) pairs for a scatter plot."""
    return scored.select("value_eth", RISK_SCORE).dropna()


def value_vs_risk(scored: DataFrame, bins: int = 30) -> DataFrame:
    """Bin value and risk into a 2D grid and return the count and centroid of each non-empty cell."""
    points = value_risk_points(scored)
    ranges = points.agg(
        *(F.array(F.min(axis), F.max(axis)) for axis in points.columns)
    ).first()
    value_bin, risk_bin = (
        equal_width_bin(
            F.col(axis), F.lit(low).cast("double"), F.lit(high).cast("double"), bins
        )
        for axis, (low, high) in zip(points.columns, ranges)
    )
    return points.groupBy(value_bin.alias("value_bin"), risk_bin.alias("risk_bin")).agg(
        F.count("*").alias("tx_count"),
        F.avg("value_eth").alias("avg_value_eth"),
        F.avg(RISK_SCORE).alias("avg_risk"),
    )


def risk_series(scored: DataFrame) -> DataFrame:
    """Return the non-null (timestamp, risk score) pairs, ordered by timestamp."""
    return (
        scored.select(BLOCK_TIMESTAMP, RISK_SCORE)
        .dropna()
        .orderBy(BLOCK_TIMESTAMP, RISK_SCORE)
    )


def risk_over_time(
    scored: DataFrame, threshold: float = HIGH_RISK_THRESHOLD
) -> DataFrame:
    """Aggregate scores into hourly UTC buckets, omitting hours with no scores."""
    return (
        scored.dropna(subset=[BLOCK_TIMESTAMP, RISK_SCORE])
        .groupBy(utc_hour_start(BLOCK_TIMESTAMP).alias("hour_start"))
        .agg(
            F.count("*").alias("tx_count"),
            F.avg(RISK_SCORE).alias("avg_risk"),
            F.min(RISK_SCORE).alias("min_risk"),
            F.max(RISK_SCORE).alias("max_risk"),
            F.count_if(is_high_risk(threshold)).alias("high_risk_count"),
        )
    )


def _filter_scored(scored: DataFrame) -> DataFrame:
    return scored.filter(F.col(RISK_SCORE).isNotNull())


def _with_hour(scored: DataFrame) -> DataFrame:
    return with_hour_of_day(scored.filter(F.col(BLOCK_TIMESTAMP).isNotNull()))


def _bin_counts(rows: DataFrame, bin_no: Column, bins: int) -> DataFrame:
    """Return the `count` for every bin from 0 to `bins` - 1, ordered by bin."""
    binned = rows.select(bin_no.cast("int").alias("bin_no"), F.lit(1).alias("count"))
    zero_counts = rows.sparkSession.range(0, bins, 1, 1).select(
        F.col("id").cast("int"), F.lit(0)
    )
    counts = (
        binned.union(zero_counts).groupBy("bin_no").agg(F.sum("count").alias("count"))
    )
    return counts.orderBy("bin_no").limit(bins)


def _kernel_density(
    rows: DataFrame, group_cols: Sequence[str], points: int, cut: float
) -> DataFrame:
    """Estimate a density with Scott's bandwidth for each group with more than one distinct score.

    The kernel is evaluated once per distinct score and weighted by its frequency, so after the
    initial count the cost does not depend on the number of rows.
    """
    score, frequency, n, bandwidth = map(
        F.col, (RISK_SCORE, "frequency", "n", "bandwidth")
    )
    min_max_aggs = {"low": F.min(score), "high": F.max(score)}
    counts_with_stats = (
        Groups.of(value_counts(rows, RISK_SCORE, group_cols), group_cols, [RISK_SCORE])
        .with_totals(
            {"n": F.sum(frequency), "sum": F.sum(frequency * score), **min_max_aggs}
        )
        .with_totals({"squares": F.sum(frequency * (score - F.col("sum") / n) ** 2)})
    )
    grid_start = F.col("low") - cut * bandwidth
    grid_end = F.col("high") + cut * bandwidth
    distance = (F.col("grid_score") - score) / bandwidth
    kernel_sum = F.sum(frequency * F.exp(-distance * distance / 2))
    return (
        counts_with_stats.rows()
        .filter("low < high")
        .withColumn("bandwidth", F.sqrt(F.col("squares") / (n - 1)) * n**-0.2)
        .withColumn("point_no", F.explode(F.sequence(F.lit(0), F.lit(points - 1))))
        .withColumn(
            "grid_score",
            grid_start + F.col("point_no") * (grid_end - grid_start) / (points - 1),
        )
        .groupBy(*group_cols, "point_no")
        .agg(
            F.max("grid_score").alias("grid_score"),
            (kernel_sum / (F.max(n * bandwidth) * math.sqrt(2 * math.pi))).alias(
                "density"
            ),
            F.max(bandwidth).alias("bandwidth"),
        )
    )
