"""Tests for scan and shuffle volume, measured as multiples of the input row count. All data is synthetic."""

import pytest
from pyspark.sql import functions as F

from tests.frames import rows
from tests.samples import write_table
from txrisk.operators import graph
from txrisk.operators.features import build_features, with_sender_time_gap
from txrisk.operators.sampling import sample_by_hash, sample_exactly
from txrisk.operators.skew import HOT_ROWS_SETTING
from txrisk.sources.scratch import materialize
from txrisk.streaming.transactions import sender_bursts

NUM_ROWS = 30_000


@pytest.fixture
def large_routes(configured):
    with configured(
        {HOT_ROWS_SETTING: 1_000, "spark.sql.autoBroadcastJoinThreshold": -1}
    ):
        yield


def ledger(spark, sender_expr, receiver_expr):
    """Return `NUM_ROWS` scored transactions, with sender and receiver given as SQL expressions over `id`."""
    address_exprs = (
        f"string({sender_expr}) AS from_address_hashed",
        f"string({receiver_expr}) AS to_address_hashed",
    )
    numeric_exprs = (
        f"double(id % 100 + 1) AS {name}"
        for name in ("value", "value_eth", "gas", "gas_price", "risk_score")
    )
    tx_exprs = (
        "string(id) AS transaction_hash",
        "timestamp_seconds(id) AS block_timestamp",
    )
    return materialize(
        spark.range(NUM_ROWS).selectExpr(*tx_exprs, *address_exprs, *numeric_exprs)
    )


def count_table_scans(df, job):
    """Return how many times `job` scans `df`, as rows read divided by `NUM_ROWS`."""
    rows_scanned = df.sparkSession.sparkContext.accumulator(0)

    def count_rows(batches):
        for batch in batches:
            rows_scanned.add(len(batch))
            yield batch

    job(df.mapInArrow(count_rows, df.schema)).write.format("noop").mode(
        "overwrite"
    ).save()
    return rows_scanned.value / NUM_ROWS


def test_build_features_scans_ledger_at_most_four_times(spark, large_routes):
    ledger_df = ledger(
        spark, "if(id % 3 = 0, -1, id % 500)", "if(id % 3 = 1, -1, id % 700)"
    )
    assert count_table_scans(ledger_df, build_features) <= 4


def test_sample_by_hash_scans_input_twice(spark, configured):
    input_df = materialize(
        spark.range(NUM_ROWS).selectExpr("if(id % 3 = 0, -1, id) AS value")
    )
    with configured({HOT_ROWS_SETTING: 1_000}):
        assert (
            count_table_scans(
                input_df, lambda df: sample_by_hash(df, F.lit(0.1), seed=1)
            )
            == 2
        )


def test_graph_iterations_do_not_reshuffle_edges(spark, large_routes, traffic):
    dense_df = ledger(spark, "if(id < 3000, -1, id % 173)", "id div 173")
    with traffic() as one_step_metrics:
        graph.propagate_risk(dense_df, steps=1).count()
    with traffic() as seven_step_metrics:
        graph.propagate_risk(dense_df, steps=7).count()
    assert (
        seven_step_metrics["shuffled"] - one_step_metrics["shuffled"] < 0.5 * NUM_ROWS
    )

    layered_df = ledger(spark, "id div 50", "id div 2500 * 50 + 50 + id % 50")
    with traffic() as metrics:
        exposure_df = graph.compute_exposure_hops(
            layered_df, spark.sql("SELECT '0' AS wallet_hash")
        )
    assert exposure_df.agg(F.max("hops")).first()[0] == 12
    assert metrics["shuffled"] < 2.5 * NUM_ROWS
