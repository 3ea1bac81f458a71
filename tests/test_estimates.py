"""Tests for randomized and sketch-based queries, checked against brute-force results and held-out labels."""

import math
from collections import Counter

import numpy as np
import pytest

from tests import brute_force
from tests.comparison import run_sql
from tests.frames import make_df, rows
from txrisk.ml.calibration import apply_calibration
from txrisk.ml.segments import PROFILE_FEATURES, segment_wallets
from txrisk.operators import sketches
from txrisk.queries import common_sql as sql
from txrisk.queries import (
    evaluation,
    evaluation_sql,
    features,
    features_sql,
    wallets,
)
from txrisk.schema import FEATURES, TX_HASH

pytestmark = pytest.mark.filterwarnings("ignore:Downcasting")


def table(query, data_dir):
    return run_sql(query, data_dir).to_pandas()


def to_feature_matrix(features_pdf):
    return features_pdf[list(FEATURES)].fillna(0).to_numpy(dtype=float)


def labelled_features(data_dir, batch="0"):
    return table(
        f"""WITH {sql.LEDGER_CTE}, {sql.LABELS_CTE}, once AS (SELECT DISTINCT * FROM ledger),
        {sql.features("once", batch)}
        SELECT * FROM features LEFT JOIN labels USING (transaction_hash) ORDER BY transaction_hash""",
        data_dir,
    )


def to_pandas_sorted_by_hash(df):
    return df.toArrow().to_pandas().sort_values(TX_HASH, ignore_index=True)


@pytest.fixture(params=["small_dir", "awkward_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)


@pytest.mark.parametrize("kinds", [1, 2, 3])
def test_few_distinct_profiles_get_one_segment_each(spark, kinds):
    schema = "wallet_hash string, " + ", ".join(
        f"{name} double" for name in PROFILE_FEATURES
    )
    profiles_df = make_df(
        spark,
        schema,
        *((f"w{i}", *[i % kinds] * len(PROFILE_FEATURES)) for i in range(9)),
    )
    segmented_df = segment_wallets(profiles_df, starts=1).wallets
    assert len(set(rows(segmented_df, "segment"))) == kinds
    assert max(rows(segmented_df, "distance")) == pytest.approx([0], abs=1e-12)


def test_feature_quantiles_are_within_rank_error(spark, data_dir):
    features_pdf = table(features_sql.BUILD_FEATURES, data_dir)
    estimates = features.approx_feature_quantiles(spark, data_dir).collect()
    assert len(estimates) == len(FEATURES) * len(sketches.DEFAULT_PERCENTILES)
    for feature, percentile, count, estimate in estimates:
        assert count == features_pdf[feature].count()
        assert_is_quantile(features_pdf[feature].dropna(), percentile / 100, estimate)


def assert_is_quantile(values, probability, estimate):
    assert (values < estimate - 1e-9).sum() <= (probability + 0.001) * len(values) + 1
    assert (values <= estimate + 1e-9).sum() >= (probability - 0.001) * len(values) - 1


def test_active_wallet_counts_are_exact_at_low_cardinality(spark, data_dir):
    exact_query = f"""WITH {sql.ARCHIVE_CTE}
        SELECT period, count(*) // 2, count(DISTINCT wallet),
            count(DISTINCT wallet) FILTER (risk_score >= 95)
        FROM archive, unnest([from_address_hashed, to_address_hashed]) w(wallet), unnest(
            [strftime(block_timestamp, '%Y-%m-%d'), strftime(block_timestamp, '%Y-%m'), 'all']) p(period)
        WHERE block_timestamp IS NOT NULL GROUP BY period ORDER BY period"""
    expected = list(zip(*run_sql(exact_query, data_dir).to_pydict().values()))
    assert rows(wallets.approx_active_wallets(spark, data_dir)) == expected


def test_active_wallet_estimates_are_accurate_at_high_cardinality_and_ignore_duplicates(
    spark,
):
    scored_df = spark.range(120_000).selectExpr(
        "timestamp_seconds(id % 2 * 86400) AS block_timestamp",
        "string(id) AS from_address_hashed",
        "string(id + 1) AS to_address_hashed",
        "99D AS risk_score",
    )

    def collect_estimates(df):
        estimates_df = sketches.active_wallets(sketches.daily_wallet_sketches(df))
        return rows(estimates_df, "period", "active_wallets")

    baseline = collect_estimates(scored_df)
    assert [count for _, count in baseline] == pytest.approx([120_000] * 4, rel=0.05)
    assert collect_estimates(scored_df.union(scored_df).repartition(3)) == baseline


def test_evaluation_sample_keeps_all_anomalies_and_samples_normal_rows_uniformly(
    spark, medium_dir
):
    population_pdf = run_sql(evaluation_sql.PSEUDO_LABELS, medium_dir).to_pandas()
    sample_pdf = evaluation.evaluation_sample(spark, medium_dir).toArrow().to_pandas()
    columns = [TX_HASH, "risk_score", "is_simulated_anomaly"]
    num_anomalies = population_pdf.is_simulated_anomaly.sum()

    assert Counter(sample_pdf.is_simulated_anomaly) == {
        1: num_anomalies,
        0: 5 * num_anomalies,
    }
    assert Counter(sample_pdf[columns].itertuples(False)) <= Counter(
        population_pdf[columns].itertuples(False)
    )
    normal_scores, sampled_scores = (
        pdf.risk_score[pdf.is_simulated_anomaly == 0]
        for pdf in (population_pdf, sample_pdf)
    )
    cdf_diffs = [
        abs((sampled_scores <= score).mean() - (normal_scores <= score).mean())
        for score in sampled_scores
    ]
    assert max(cdf_diffs) <= 2.5 / math.sqrt(len(sampled_scores))


def test_saved_calibration_applies_to_unseen_scores(spark):
    calibration_df = make_df(
        spark, "risk_score double, illicit_probability double", (10.0, 0.1), (50.0, 0.6)
    )
    unseen_df = make_df(
        spark, "risk_score double", (None,), (1.0,), (49.9,), (50.0,), (99.0,)
    )
    assert [prob for _, prob in rows(apply_calibration(unseen_df, calibration_df))] == [
        None,
        0.1,
        0.1,
        0.6,
        0.6,
    ]
