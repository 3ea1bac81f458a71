"""Tests that salted operations spread a hot key, holding a third of the rows, across partitions."""

from collections import Counter

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from tests.frames import column, rows
from txrisk.llm.salting import salted_lookup, with_group_index, with_group_totals


@pytest.fixture
def skewed(spark, configured):
    settings = {
        "spark.sql.autoBroadcastJoinThreshold": -1,
        "spark.sql.shuffle.partitions": 32,
        "spark.sql.adaptive.enabled": False,
    }
    with configured(settings):
        yield spark.range(9_000).selectExpr("id", "if(id % 3 = 0, -1, id % 500) AS key")


def max_partition_size(df):
    return max(
        Counter(
            column(df.select("*", F.spark_partition_id().alias("task")), "task")
        ).values()
    )


def test_group_totals_match_window_aggregates(skewed):
    totals_df = with_group_totals(
        skewed, "key", "id", {"size": (F.sum, F.lit(1)), "first": (F.min, "id")}
    )
    window = Window.partitionBy("key")
    expected_df = skewed.select(
        "id", F.count("*").over(window), F.min("id").over(window)
    )
    assert (
        rows(totals_df, "id", "size", "first") == rows(expected_df)
        and max_partition_size(totals_df) < 1_000
    )


def test_group_indexes_are_contiguous(skewed):
    indexed_df = with_group_index(skewed, "key", ["id"], "index")
    expected_df = skewed.select(
        "key", F.row_number().over(Window.partitionBy("key").orderBy("id")) - 1
    )
    assert (
        rows(indexed_df, "key", "index") == rows(expected_df)
        and max_partition_size(indexed_df) < 1_000
    )


def test_salted_lookup_matches_left_join(spark, skewed):
    lookup_df = spark.range(-1, 400).selectExpr("id AS key", "id * 2 AS value")
    joined_df = salted_lookup(skewed, F.col("key"), lookup_df, "value", "id")
    assert rows(joined_df, "id", "value") == rows(
        skewed.join(lookup_df, "key", "left"), "id", "value"
    )
    assert max_partition_size(joined_df) < 1_000
