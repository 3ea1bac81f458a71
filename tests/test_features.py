"""Tests for features, scores and reports, using inputs small enough to verify by hand."""

import pytest
from pyspark.sql import functions as F

from tests.frames import column, make_df, rows, make_scored_df
from tests.samples import SALT, at, scored_row, hash_address
from txrisk.operators import distributions, features, scoring, wallets, watchlist
from txrisk.operators.cleaning import prepare_transactions
from txrisk.plans.reporting import Reports, analyze
from txrisk.schema import SENDER_TX_GAP, RECEIVED_COUNT, SENDER, SENT_COUNT
from txrisk.sources.readers import read_transactions

# Synthetic transactions with whitespace padding, ties, a time zone offset, missing receivers and malformed values.
DIRTY_CSV = """transaction_hash,block_timestamp,from_address,to_address,value,gas,gas_price,a.note
t1,2024-03-01 00:00:00+00:00," 0xAA ",0xbb,1e18,21000,1000000000,kept
t2,2024-03-01 00:00:12+00:00,0xaa,0xcc,2e18,21000,2000000000,
t3,2024-03-01 00:00:12+00:00,0xAa,0xbb,3e18,21000,1000000000,
t4,2024-03-01 07:30:00+02:00,0xbb,,0E-9,500000,4000000000,
t5,2024-03-01 23:59:59+00:00,0xcc,0xcc,400000000000000000000,21000,1000000000,
t6,2024-03-02 00:00:59+00:00,0xcc,0xaa,4e20,21000,1000000000,
t7,junk,0xaa,0xbb,abc,,1000000000,
t8,2024-03-02 01:00:00+00:00,0xdd,,5e17,21000,1000000000,
"""


@pytest.fixture(scope="module")
def raw(spark, tmp_path_factory):
    path = tmp_path_factory.mktemp("input") / "dirty.csv"
    path.write_text(DIRTY_CSV)
    return read_transactions(spark, path)


@pytest.fixture(scope="module")
def scored(raw):
    return analyze(raw, SALT).scored


def test_computes_features_and_heuristic_scores_for_dirty_input(scored):
    feature_cols = (
        "value_eth",
        "tx_fee",
        "hour",
        SENT_COUNT,
        RECEIVED_COUNT,
        "value_z_score",
        SENDER_TX_GAP,
    )
    expected = [
        ("t1", 1, 2.1e13, 0, 3, 2, -1, 0, 100.0),
        ("t2", 2, 4.2e13, 0, 3, 2, 0, 12, 1.39),
        ("t3", 3, 2.1e13, 0, 3, 2, 1, 0, 100.0),
        ("t4", 0, 2e15, 5, 1, 2, 0, 0, 66.2),
        ("t5", 400, 2.1e13, 23, 2, 2, 0, 0, 0.7),
        ("t6", 400, 2.1e13, 0, 2, 1, 0, 60, 0.7),
        ("t7", None, None, None, 3, 2, 0, 0, 0.0),
        ("t8", 0.5, 2.1e13, 1, 1, 2, 0, 0, 0.7),
    ]
    assert rows(scored, "transaction_hash", *feature_cols, "risk_score") == list(
        map(pytest.approx, expected)
    )


def test_preserves_extra_columns_and_drops_plaintext_addresses(scored):
    assert "kept" in column(scored, "a.note")
    assert not {"from_address", "to_address"} & set(scored.columns)


def test_equal_counts_all_get_medium_risk_level(scored):
    reports = Reports(scored)
    assert set(rows(reports.watchlist)) == {
        (hash_address(address), 2, "Medium") for address in ("0xaa", "0xbb")
    }
    expected_sent = [(tx_hash, "sent", 2) for tx_hash in ("t1", "t2", "t3", "t4", "t7")]
    deep_dive_rows = rows(
        reports.deep_dive, "transaction_hash", "direction", "risky_tx_count"
    )
    assert deep_dive_rows == sorted([*expected_sent, ("t6", "received", 0)])


def test_placeholder_wallet_for_missing_addresses_can_be_watchlisted(scored):
    assert set(rows(Reports(scored, threshold=60).watchlist)) == {
        (hash_address("0xbb"), 3, "High"),
        (hash_address("0xaa"), 2, "Medium"),
        (hash_address("nan"), 1, "Low"),
    }


def test_missing_addresses_are_not_pooled_in_training(raw):
    blank_sender_df = raw.withColumn("from_address", F.lit(" "))
    features_df = features.build_features(
        prepare_transactions(blank_sender_df, SALT, pool_missing=False)
    )
    assert set(
        rows(features_df, SENT_COUNT, "sender_mean", "value_z_score", SENDER_TX_GAP)
    ) == {(None, None, 0, 0)}
    assert dict(rows(features_df, "transaction_hash", RECEIVED_COUNT))["t4"] is None


def test_constant_amounts_have_zero_stddev_regardless_of_partitioning(spark):
    sender = F.col("id") % 1_000
    sent_df = spark.range(0, 21_000, 1, 7).select(
        sender.alias(SENDER), ((sender + 1) / 10).alias("value_eth")
    )
    z_score_df = features.value_z_score(
        features.attach_sender_stats(sent_df, features.compute_sender_stats(sent_df))
    )
    assert rows(z_score_df.select("sender_std", "value_z_score").distinct()) == [(0, 0)]


def test_model_risk_is_normalized_per_batch(spark):
    raw_scores_df = make_df(
        spark,
        "batch int, raw_score double",
        (1, -0.2),
        (1, 0.0),
        (1, 0.2),
        (2, 0.1),
        (2, 0.1),
    )
    risk_rows = rows(scoring.with_model_risk(raw_scores_df, ["batch"]))
    assert [risk for *_, risk in risk_rows] == [100, 50, 0, 100, 100]


def test_risk_level_bins_are_right_inclusive(spark):
    counts_df = make_df(spark, "risky_tx_count long", (1,), (2,), (3,), (4,))
    assert rows(watchlist.with_risk_level(counts_df)) == [
        (1, "Low"),
        (2, "Low"),
        (3, "Medium"),
        (4, "High"),
    ]


def test_risky_self_transfer_counts_twice_but_yields_one_activity_row(spark):
    scored_df = make_scored_df(spark, scored_row("t", 0, "a", "a", 99.0))
    watchlist_df = watchlist.watchlist(scored_df)
    assert rows(watchlist_df) == [("a", 2)]
    for side in ("sent", "received", "both"):
        assert rows(wallets.wallet_activity(scored_df, watchlist_df, side), "role") == [
            ("self",)
        ]
    with pytest.raises(ValueError, match="side"):
        wallets.wallet_activity(scored_df, watchlist_df, "sideways")


def test_wallet_timeline_is_sorted_oldest_first(spark):
    scored_df = make_scored_df(
        spark,
        scored_row("untimed", None, "ab", "c", 1.0),
        scored_row("late", 9, "ab", "c", 2.0),
        scored_row("received", 1, "c", "ab", 3.0),
        scored_row("early", 2, "ab", "c", 4.0),
    )
    assert column(wallets.wallet_timeline(scored_df, " AB\t"), "risk_score") == [
        4,
        2,
        1,
    ]


def test_risk_series_without_downsampling_returns_all_timestamped_scores_in_order(
    spark,
):
    times_and_scores = [(9, 1.0), (None, 2.0), (3, None), (1, 4.0), (9, 1.0)]
    scored_df = make_scored_df(
        spark,
        *(scored_row("t", time, "a", "b", risk) for time, risk in times_and_scores),
    )
    assert column(distributions.risk_series(scored_df), "risk_score") == [4, 1, 1]
