"""Tests for joins and deduplication that prefilter by key to avoid shuffling unmatched rows. All data is synthetic."""

import pytest
from pyspark.sql import functions as F

from tests.frames import rows
from tests.test_costs import ledger
from txrisk.operators import matching
from txrisk.operators.features import with_sender_time_gap
from txrisk.sources.scratch import materialize


@pytest.mark.parametrize("slots", [matching.FILTER_SLOTS, 1])
def test_results_are_exact_regardless_of_filter_saturation(
    spark, as_if_large, monkeypatch, slots
):
    monkeypatch.setattr(matching, "FILTER_SLOTS", slots)
    df = spark.range(500).selectExpr("string(nullif(id % 400, 7)) AS key")
    is_match = F.coalesce(F.col("key").cast("int") % 3 == 0, F.lit(True))
    keys_df = materialize(df.filter(is_match))
    assert rows(matching.semi_join(df, keys_df)) == rows(keys_df)
    assert rows(matching.anti_join(df, keys_df)) == rows(df.filter(~is_match))
    assert rows(matching.deduplicate_by_key(df, ["key"])) == rows(df.distinct())


def test_semi_join_matches_keys_of_narrower_type(spark, as_if_large):
    keys_df = spark.range(2).selectExpr("int(id) AS id")
    assert rows(matching.semi_join(spark.range(50), keys_df)) == [(0,), (1,)]
