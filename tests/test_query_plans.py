"""Tests for the physical plans that matter most at scale."""

from tests.frames import executed_plan
from txrisk.queries import features, scoring, watchlists


def test_build_features_shuffles_rows_twice_and_uses_no_python_udfs(
    spark, configured, small_dir
):
    conf = {
        "spark.sql.autoBroadcastJoinThreshold": -1,
        "spark.sql.maxMetadataStringLength": 999,
    }
    with configured(conf):
        plan = executed_plan(features.build_features(spark, small_dir))
    assert plan.count("Exchange hashpartitioning(from_address_hashed") == 1
    assert plan.count("Exchange hashpartitioning(coalesce(to_address_hashed") == 1
    assert not any(
        token in plan for token in ("SinglePartition", "Python", "call_data")
    )


def test_forest_is_evaluated_once_per_row_in_arrow_batches(spark, small_dir):
    plan = executed_plan(scoring.anomaly_scores(spark, small_dir))
    assert plan.count("ArrowEvalPython") == plan.count("anomaly_score(") == 1


def test_risk_threshold_is_pushed_down_to_scan(spark, configured, small_dir):
    with configured({"spark.sql.maxMetadataStringLength": 999}):
        plan = executed_plan(watchlists.watchlist(spark, small_dir))
    assert "GreaterThanOrEqual(risk_score,95.0)" in plan
    assert "value_eth" not in plan


def test_top_alerts_avoids_shuffle(spark, small_dir):
    plan = executed_plan(watchlists.top_alerts(spark, small_dir))
    assert "TakeOrderedAndProject" in plan and "Exchange" not in plan
