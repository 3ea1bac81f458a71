"""Hand-computed cases for bin edges, outlier fences, ties and boundaries. All test data is synthetic."""

from datetime import date

import pytest
from pytest import approx

from tests.frames import column, make_df, rows, make_scored_df
from tests.samples import SECONDS_PER_DAY, at, scored_row
from txrisk.ml.calibration import fit_calibration
from txrisk.operators import alerts, distributions, graph, wallets
from txrisk.operators.correlation import feature_correlation
from txrisk.operators.ordering import sort_chronologically
from txrisk.operators.watchlist import rolling_watchlist

SECONDS_PER_HOUR = 3_600


@pytest.fixture
def table(spark):
    """Return a factory for scored DataFrames from (hash, seconds, sender, receiver, score[, ETH]) tuples."""
    return lambda *records: make_scored_df(
        spark, *(scored_row(*record) for record in records)
    )


@pytest.fixture
def scores(table):
    return lambda *values: table(
        *((f"t{i}", 0, "a", "b", value) for i, value in enumerate(values))
    )


def make_wallet_list_df(spark, *wallet_hashes):
    return make_df(
        spark,
        "wallet_hash string, risky_tx_count long",
        *((wallet, 1) for wallet in wallet_hashes),
    )


def labels(spark, **labels_by_hash):
    return make_df(
        spark, "transaction_hash string, is_illicit boolean", *labels_by_hash.items()
    )


def test_histogram_bins_are_left_closed_and_last_bin_includes_max(scores):
    bins = rows(
        distributions.risk_histogram(scores(10.0, 19.99, 20.0, 50.0, None), bins=4)
    )
    assert bins == [(0, 10, 20, 2), (1, 20, 30, 1), (2, 30, 40, 0), (3, 40, 50, 1)]
    assert rows(distributions.risk_histogram(scores(7.0, 7.0), bins=2)) == [
        (0, 6.5, 7, 0),
        (1, 7, 7.5, 2),
    ]


def test_alert_distribution_uses_top_k_scores_and_clamps_to_outer_bins(scores):
    counts = column(
        distributions.top_alert_distribution(
            scores(100.0, 90.0, 89.99, -1.0, -2.0), k=4
        ),
        "alert_count",
    )
    assert counts == [1, 0, 0, 0, 0, 0, 0, 0, 1, 2]


def test_kernel_density_of_two_scores(scores):
    # The bandwidth is sqrt(2) * 2 ** -0.2, so each score is 1 / 1.231144 bandwidths from the midpoint.
    first, middle, last = rows(distributions.risk_density(scores(0.0, 2.0), points=3))
    assert middle == approx((1, 1.0, 0.232990, 1.231144), abs=1e-6)
    assert (first[1], last[1], first[2]) == approx(
        (-3.693433, 5.693433, last[2]), abs=1e-6
    )


def test_box_plot_fences_are_inclusive(scores):
    box_df = distributions.risk_box_by_hour(
        scores(9.99, 10.0, 40.0, 45.0, 50.0, 55.0, 60.0, 90.0, 90.01)
    )
    assert rows(box_df) == [(0, 9, 40, 50, 60, 10, 90, 2)]
    assert rows(distributions.risk_box_by_hour(scores(0.0, 10.0))) == [
        (0, 2, 2.5, 5, 7.5, 0, 10, 0)
    ]


def test_value_vs_risk_bins_points_into_grid(table):
    points = [(0.0, 0.0), (10.0, 4.0), (50.0, 5.0), (100.0, 10.0), (None, 99.0)]
    grid_df = distributions.value_vs_risk(
        table(*(("t", 0, "a", "b", *point) for point in points)), bins=2
    )
    assert rows(grid_df) == [(0, 0, 2, 2, 5), (1, 1, 2, 7.5, 75)]


def test_risk_over_time_skips_empty_hours(table):
    scored_df = table(
        *(
            ("t", seconds, "a", "b", score)
            for seconds, score in [
                (0, 95.0),
                (SECONDS_PER_HOUR - 1, 5.0),
                (2 * SECONDS_PER_HOUR, 94.99),
            ]
        )
    )
    assert rows(distributions.risk_over_time(scored_df)) == [
        (at(0), 2, 50, 5, 95, 1),
        (at(2 * SECONDS_PER_HOUR), 1, *[94.99] * 3, 0),
    ]


def test_correlation_uses_pairwise_complete_rows(spark):
    df = make_df(
        spark, "x int, y int, c int", (1, 1, 7), (2, 3, 7), (3, 2, 7), (9, None, 8)
    )
    matrix = {row[:2]: row[2:] for row in rows(feature_correlation(df, df.columns))}
    assert (matrix["x", "y"], matrix["y", "c"], matrix["c", "c"]) == (
        (3, approx(0.5)),
        (3, None),
        (4, 1),
    )


def test_overview_counts_transaction_between_watchlisted_wallets_once(spark, table):
    scored_df = table(
        *(
            ("t", 0, *endpoints, score)
            for endpoints, score in {
                "ab": 95.0,
                "xb": 5.0,
                "ax": None,
                "xy": 99.0,
            }.items()
        )
    )
    assert rows(
        wallets.overview_kpis(scored_df, make_wallet_list_df(spark, "a", "b", "idle"))
    ) == [(3, 3, 50, 1)]


def test_search_matches_literal_prefix_and_filters_by_side(spark, table):
    scored_df = table(("t", 0, "ab", "ab", 1.0), ("t", 0, "ab", "ac", 1.0))
    search_rows = [
        (1, " A", None),
        (2, "a", "SENT"),
        (3, "a%", "both"),
        (4, None, "both"),
        (5, "abc", "both"),
    ]
    searches_df = make_df(
        spark, "search_id long, hash_prefix string, side string", *search_rows
    )
    matches = rows(
        wallets.search_wallets(scored_df, searches_df, make_wallet_list_df(spark, "ac"))
    )
    assert matches == [(1, "ab", 2, False), (1, "ac", 1, True), (2, "ab", 2, False)]


def test_self_transfer_appears_on_both_sides_but_counts_once(table):
    scored_df = table(
        ("t", 1, "a", "a", 90.0),
        ("t", 2, "a", None, 10.0),
        ("t", None, None, "a", None),
    )
    assert rows(wallets.wallet_kpis(scored_df)) == [
        ("a", "both", 3, 50, 90, at(2)),
        ("a", "received", 2, 90, 90, at(1)),
        ("a", "sent", 2, 50, 90, at(2)),
    ]


def test_chronological_sort_breaks_ties_by_hash_and_puts_null_timestamps_last(table):
    ledger_df = table(
        *(
            (tx_hash, seconds, "a", "b", 1.0)
            for tx_hash, seconds in {"a": None, "c": 1, "b": 1, "d": 0}.items()
        )
    )
    assert (
        column(sort_chronologically(ledger_df, first=4))
        == column(sort_chronologically(ledger_df))
        == ["d", "b", "c", "a"]
    )


def test_top_senders_breaks_equal_mean_ties_by_hash(table):
    scored_df = table(
        ("t", 0, "b", "x", 0.1),
        ("t", 0, "b", "x", 0.2),
        ("t", 0, "a", "x", 0.15),
        ("t", 0, None, "a", 9.0),
    )
    assert rows(wallets.top_senders_by_avg_risk(scored_df)) == [
        (1, "a", 0.15, 1),
        (2, "b", 0.15, 2),
    ]


def test_rolling_watchlist_retains_alert_for_seven_days(table):
    scored_df = table(
        *(
            ("t", day * SECONDS_PER_DAY, "a", None, score)
            for day, score in {0: 95.0, 6: 1.0, 7: 1.0, 9: 99.0}.items()
        )
    )
    assert rows(
        rolling_watchlist(scored_df), "list_date", "risky_tx_count", "is_new"
    ) == [
        (date(2025, 1, 30), 1, True),
        (date(2025, 2, 5), 1, False),
        (date(2025, 2, 8), 1, True),
    ]


def test_risk_propagation_after_two_steps(table):
    scored_df = table(
        ("t", 0, "a", None, 99.0),
        *[("t", 0, "a", "b", None)] * 3,
        ("t", 0, "a", "c", None),
    )
    # After one step, a has 0.15 and b and c share 0.85. Both are dangling nodes, so their mass returns to a.
    expected = [
        ("a", 1, approx(0.8725)),
        ("b", 0, approx(0.095625)),
        ("c", 0, approx(0.031875)),
    ]
    assert rows(graph.propagate_risk(scored_df, steps=2)) == expected


def test_funding_source_is_latest_nonzero_external_transfer_strictly_before_alert(
    table,
):
    scored_df = table(
        ("alert", 10, "a", "x", 95.0),
        ("same instant", 10, "f", "a", None),
        ("to itself", 9, "a", "a", None),
        ("free", 8, "f", "a", None, 0.0),
        ("tied b", 3, "f", "a", None),
        ("tied a", 3, "g", "a", None, 2.0),
    )
    assert rows(alerts.find_funding_sources(scored_df)) == [
        ("alert", "a", 95, "tied a", "g", 2, 7)
    ]


def test_calibration_pools_scores_with_decreasing_illicit_rates(spark, scores):
    labels_df = labels(spark, t1=True, t2=False, t3=False, t5=True)
    calibration_df = fit_calibration(
        scores(5.0, 10.0, 20.0, 20.0, 25.0, 30.0), labels_df
    )
    assert [
        probability
        for _, probability in rows(calibration_df, "risk_score", "illicit_probability")
    ] == approx([1 / 3] * 4 + [1])


def test_triage_assigns_severity_and_queue_rank(spark, scores):
    scored_df = scores(94.99, 96.66, 96.67, 98.33, 98.34, 98.34)
    labels_df = labels(spark, t2=True, t3=False)
    assert rows(
        alerts.triage_alerts(scored_df, labels_df),
        "transaction_hash",
        "severity",
        "status",
        "queue_rank",
    ) == [
        ("t1", "High", "open", 3),
        ("t2", "Severe", "illicit", None),
        ("t3", "Severe", "cleared", None),
        ("t4", "Critical", "open", 1),
        ("t5", "Critical", "open", 2),
    ]
    custom_triage_df = alerts.triage_alerts(
        scored_df, labels_df, 90, severe_above=94.99, critical_above=99
    )
    assert rows(custom_triage_df.groupBy("severity").count()) == [
        ("High", 1),
        ("Severe", 5),
    ]
