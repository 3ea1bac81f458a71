"""Tests for result invariants that hold regardless of the input values."""

import pytest
from pyspark.sql import functions as F

from tests.comparison import assert_same_rows
from tests.frames import rows
from tests.samples import SALT, at
from txrisk.operators import watchlist
from txrisk.operators.alerts import filter_high_risk
from txrisk.plans.reporting import analyze
from txrisk.queries.dataset import LEDGER, Dataset
from txrisk.schema import ADDRESS_COLUMNS, RECEIVER, RISK_SCORE, SENDER, TX_HASH


@pytest.fixture
def data(spark, awkward_dir):
    return Dataset(spark, awkward_dir)


@pytest.mark.parametrize("with_model", [True, False])
def test_scores_cover_all_rows_and_are_invariant_to_row_order_and_address_format(
    data, with_model
):
    raw_df = data.raw(LEDGER)
    model = data.model() if with_model else None
    reformatted_addresses = {
        name: F.concat(F.upper(name), F.lit("\n")) for name in ADDRESS_COLUMNS
    }
    perturbed_df = (
        raw_df.withColumns(reformatted_addresses)
        .repartition(5)
        .sortWithinPartitions(F.desc(TX_HASH))
    )

    scored_df = analyze(raw_df, SALT, model).scored
    assert rows(
        scored_df.agg(F.count(RISK_SCORE), F.min(RISK_SCORE), F.max(RISK_SCORE))
    ) == [(raw_df.count(), 0, 100)]
    assert_same_rows(analyze(perturbed_df, SALT, model).scored, scored_df)


def test_wallet_totals_count_non_null_senders_and_receivers_of_high_risk_rows(data):
    expected_df = filter_high_risk(data.archive()).agg(
        F.count(SENDER) + F.count(RECEIVER)
    )
    assert rows(
        watchlist.wallet_risk_totals(data.archive()).agg(F.sum("risky_tx_count"))
    ) == rows(expected_df)
