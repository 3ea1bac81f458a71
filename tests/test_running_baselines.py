"""Tests for the cost and results of adaptive scoring and arrival-order replay. All data is synthetic."""

import numpy as np
import pytest

from tests.frames import rows
from tests.test_costs import NUM_ROWS, ledger
from txrisk.operators import quantiles
from txrisk.operators.features import build_features
from txrisk.sources.scratch import materialize


@pytest.mark.parametrize("size", [1, 2, 7, NUM_ROWS])
def test_multiple_quantiles_are_exact(spark, size):
    df = spark.range(size).selectExpr("id * id % 1000003 AS x")
    probabilities = [1 / 3, 2 / 3, 1.0]
    cumulative_df = quantiles.with_cumulative_counts(
        quantiles.value_counts_near_quantiles(df, "x", probabilities), "x"
    )
    actual = cumulative_df.agg(
        *(quantiles.quantile("x", probability) for probability in probabilities)
    ).first()
    assert list(actual) == pytest.approx(
        np.quantile(np.arange(size) ** 2 % 1000003, probabilities), rel=1e-12
    )
