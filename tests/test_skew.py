"""Tests for the skew-handling operators that spread hot keys across tasks."""

from collections import Counter

import numpy as np
import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from tests.comparison import assert_same_rows
from tests.frames import column, executed_plan, rows
from txrisk.operators import ordering, quantiles, sampling
from txrisk.operators.groups import Groups, Running
from txrisk.operators.joins import join_by_key, salted_join
from txrisk.operators.skew import HOT_ROWS_SETTING, find_hot_keys

HOT_KEY_ROWS = 500


@pytest.fixture
def skewed(spark, configured):
    """9,000 rows: a third are copies of one row, a third have a null key, the rest are spread."""
    bucket = F.col("id") % 3
    key = F.when(bucket == 0, -1).when(bucket == 1, F.col("id") % 100)
    time = F.when(bucket == 0, 5).when(
        F.col("id") % 50 > 0, F.col("id") * 7_919 % 9_001
    )
    conf = {
        HOT_ROWS_SETTING: HOT_KEY_ROWS,
        "spark.sql.autoBroadcastJoinThreshold": -1,
        "spark.sql.shuffle.partitions": 32,
        "spark.sql.adaptive.coalescePartitions.enabled": False,
    }
    with configured(conf):
        yield spark.range(0, 9_000, 1, 12).select(key.alias("key"), time.alias("time"))


def max_partition_size(df):
    return max(
        Counter(column(df.withColumn("task", F.spark_partition_id()), "task")).values()
    )


def test_detects_hot_keys(skewed):
    assert rows(find_hot_keys(skewed, ["key"]).table, "key") == [(None,), (-1,)]
    assert find_hot_keys(skewed.filter("key >= 0"), ["key"]) is None


@pytest.mark.parametrize("keys", [["key"], []])
def test_sliced_groups_match_plain_window_without_partition_skew(skewed, keys):
    order = ordering.asc_nulls_last("time", "key")
    time = F.col("time")
    sliced_df = (
        Groups.of(skewed, keys, order)
        .with_totals({"mean": F.avg(time)})
        .with_preceding({"before": Running.max(time), "total": Running.sum(time)})
        .with_preceding({"shortest": Running.min(time - F.col("before"))})
        .with_row_number("number")
        .rows()
    )
    window = Window.partitionBy(*keys).orderBy(*order)
    preceding_window = window.rowsBetween(Window.unboundedPreceding, -1)
    plain_df = (
        skewed.withColumn("mean", F.avg(time).over(Window.partitionBy(*keys)))
        .withColumns(
            {
                "before": F.max(time).over(preceding_window),
                "total": F.sum(time).over(preceding_window),
            }
        )
        .withColumn("shortest", F.min(time - F.col("before")).over(preceding_window))
        .withColumn("number", F.row_number().over(window).cast("long"))
    )
    assert_same_rows(sliced_df, plain_df)
    assert max_partition_size(sliced_df) < 2_000 < max_partition_size(plain_df)


def test_salted_join_matches_plain_join_without_partition_skew(skewed):
    key_counts_df = skewed.groupBy("key").count()
    salted_df = salted_join(skewed, key_counts_df, ["key"], "time")
    plain_df = join_by_key(skewed, key_counts_df, ["key"])
    assert_same_rows(salted_df, plain_df)
    assert max_partition_size(salted_df) < 2_000 < max_partition_size(plain_df)


def test_aqe_splits_skewed_join_with_aggregate(skewed, configured):
    conf = {
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1k",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "1k",
    }
    with configured(conf):
        joined_df = join_by_key(skewed, skewed.groupBy("key").count(), ["key"])
        assert "skew=true" in executed_plan(joined_df)


def test_global_row_numbers_are_contiguous_across_partitions(skewed):
    numbered_rows = rows(
        ordering.with_global_row_number(skewed, ordering.asc_nulls_last("time")),
        "position",
        "time",
    )
    assert [position for position, _ in numbered_rows] == list(range(9_000))
    times = [time for _, time in numbered_rows]
    assert times == sorted(times, key=lambda time: (time is None, time))


def test_top_k_per_group_matches_plain_window(skewed):
    order = [F.desc_nulls_last("time")]
    rank = F.row_number().over(Window.partitionBy("key").orderBy(*order))
    expected_df = skewed.withColumn("rank", rank).filter("rank <= 3")
    assert_same_rows(
        ordering.rank_top_k_per_group(skewed, ["key"], order, 3, "rank"), expected_df
    )


def test_exact_sample_is_unbiased_for_duplicates_and_deterministic_across_code_paths(
    skewed, configured
):
    sampled_rows = rows(sampling.sample_exactly(skewed, 900, seed=1))
    assert len(sampled_rows) == 900
    assert sampled_rows.count((-1, 5)) == pytest.approx(300, abs=50)
    assert rows(sampling.sample_exactly(skewed, 900, seed=2)) != sampled_rows
    with configured({HOT_ROWS_SETTING: 1_000_000}):
        assert (
            rows(sampling.sample_exactly(skewed.repartition(5), 900, seed=1))
            == sampled_rows
        )


def test_sample_larger_than_input_returns_all_rows(skewed):
    assert sampling.sample_exactly(skewed, 10_000, seed=1).count() == 9_000
    assert sampling.sample_exactly(skewed, 0, seed=1).count() == 0


def test_undersized_sample_is_retried_with_wider_margin(skewed, monkeypatch):
    expected = rows(sampling.sample_exactly(skewed, 900, seed=1))
    monkeypatch.setattr(sampling, "with_margin", lambda size: 0.7 * size)
    assert rows(sampling.sample_exactly(skewed, 900, seed=1)) == expected


def test_detects_hot_keys_in_highly_compressed_input(spark, tmp_path):
    spark.range(0, 5_000_000, 1, 1).selectExpr("'same' AS key").write.parquet(
        f"{tmp_path}/copies"
    )
    assert (
        find_hot_keys(spark.read.parquet(f"{tmp_path}/copies"), ["key"]).total_parts > 1
    )


@pytest.mark.parametrize("share", [0.0, 0.01, 0.5])
def test_bracketed_quantile_is_exact_and_ranks_few_values(spark, share):
    group_key = F.when(F.col("id") < 100, F.floor(F.sqrt("id"))).otherwise(-1)
    df = spark.range(40_000).select(group_key.alias("key"), F.sin("id").alias("x"))
    counts_df = quantiles.value_counts_near_quantiles(df, "x", [share], ["key"])
    actual_df = (
        quantiles.with_cumulative_counts(counts_df, "x", ["key"])
        .groupBy("key")
        .agg(quantiles.quantile("x", share))
    )
    expected = {
        key: np.quantile(values, share)
        for key, values in rows(df.groupBy("key").agg(F.collect_list("x")))
    }
    assert (
        dict(rows(actual_df)) == pytest.approx(expected, abs=1e-15)
        and counts_df.count() < 100
    )
