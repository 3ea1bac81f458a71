"""Tests for reporting job output, validation and resumption. All addresses, hashes and malformed data are synthetic."""

import json
import logging

import pytest

from tests.comparison import assert_same_rows
from tests.frames import rows
from tests.samples import (
    SECONDS_PER_DAY,
    SALT,
    at,
    read_csv_rows,
    scored_row,
    hash_address,
    write_table,
)
from txrisk.errors import MissingInputError, ModelError
from txrisk.ml.store import load_model
from txrisk.plans import exploration, investigation, learning, reporting, watchlists
from txrisk.schema import HISTORY_COLUMNS
from txrisk.sources.readers import read_transactions

SCORED_ROWS = [
    scored_row("t1", 1.5, "aa", "bb", 99.0),
    scored_row("t2", 0, "aa", "cc", 51.0),
    scored_row("t3", 2, "cc", "bb", 10.0),
]


@pytest.fixture
def ledger(awkward_dir):
    return f"{awkward_dir}/chain_transactions.parquet"


@pytest.fixture
def scored(tmp_path):
    return write_table(tmp_path / "scored.parquet", "scored_archive", SCORED_ROWS)


def write_wallet_list(path, *wallets):
    path.write_text("\n".join(["wallet_hash", *wallets]) + "\n")
    return path


def test_risk_report_writes_nothing_when_input_or_model_is_missing(
    spark, ledger, model_dir, tmp_path
):
    with pytest.raises(MissingInputError):
        reporting.risk_report(
            spark, tmp_path / "absent", model_dir, tmp_path / "out", SALT
        )
    with pytest.raises(ModelError):
        reporting.risk_report(
            spark, ledger, tmp_path / "absent", tmp_path / "out", SALT
        )
    assert not (tmp_path / "out").exists()


def test_analyze_uploads_falls_back_to_heuristic_and_reports_per_upload(
    spark, tmp_path
):
    uploads = {
        1: ["a,0x1,0x2,1,1", "b,0x3,0x4,9,1"],
        2: ["c,0x1,0x2,9,1", "d,0x3,0x4,1,1", "e,0x5,0x2,1,1"],
    }
    lines = [
        (upload_id, *line)
        for upload_id, records in uploads.items()
        for line in enumerate(["hash,from,to,gas,gas_price", *records])
    ]
    path = write_table(tmp_path / "lines.parquet", "upload_lines", lines)
    with pytest.warns(RuntimeWarning, match="heuristic"):
        reports = reporting.analyze_uploads(spark, path, tmp_path / "no model", SALT)
    assert set(rows(reports.alerts, "score_method")) == {("heuristic",)}
    assert rows(reports.watchlist.groupBy("upload_id").count()) == [(1, 2), (2, 2)]
    assert rows(reports.deep_dive, "upload_id", "transaction_hash", "direction") == [
        (1, "b", "sent"),
        (2, "c", "sent"),
        (2, "e", "received"),
    ]


def test_held_out_verdicts_do_not_leak_into_training(spark, ledger, tmp_path):
    timestamps_by_hash = dict(
        rows(spark.read.parquet(ledger), "transaction_hash", "block_timestamp")
    )

    def train_and_predict(flip_held_out):
        verdicts = [
            (
                i,
                tx_hash,
                (i % 3 == 0)
                != (
                    flip_held_out
                    and not (timestamp and timestamp < at(SECONDS_PER_DAY))
                ),
                None,
            )
            for i, (tx_hash, timestamp) in enumerate(timestamps_by_hash.items())
        ]
        path = write_table(
            tmp_path / f"{flip_held_out}.parquet", "analyst_verdicts", verdicts
        )
        return learning.train_verdict_classifier(
            spark, ledger, path, tmp_path / "out", SALT, at(SECONDS_PER_DAY).date()
        )

    assert_same_rows(train_and_predict(False), train_and_predict(True))
    (original_auc,), (flipped_auc,) = rows(
        spark.read.parquet(f"{tmp_path}/out/v*/test_metrics"), "roc_auc"
    )
    assert original_auc + flipped_auc == pytest.approx(1)


def test_segmentation_saves_centroids_and_standardization_params(
    spark, ledger, tmp_path
):
    learning.segment_wallets(spark, ledger, tmp_path, SALT, segment_count=3)
    assert rows(spark.read.parquet(f"{tmp_path}/v*/segment_means"), "segment") == [
        (0,),
        (1,),
        (2,),
    ]
    assert spark.read.parquet(f"{tmp_path}/v*/standardization").count() == 5


def test_generate_watchlist_overwrites_both_reports(spark, scored, tmp_path):
    with pytest.raises(MissingInputError, match="scored report"):
        watchlists.generate_watchlist(spark, tmp_path / "absent", tmp_path)
    watchlists.generate_watchlist(spark, scored, tmp_path, threshold=50, list_size=2)
    counts = {
        row["transaction_hash"]: row["risky_tx_count"]
        for row in read_csv_rows(tmp_path / "deep_dive")[1]
    }
    assert counts == {"t1": "2", "t2": "2", "t3": "0"}

    watchlists.generate_watchlist(spark, scored, tmp_path, threshold=100)
    assert read_csv_rows(tmp_path / "watchlist") == (
        ["wallet_hash", "risky_tx_count", "risk_level"],
        [],
    )
    assert read_csv_rows(tmp_path / "deep_dive")[1] == []


def test_refresh_watchlist_is_idempotent_and_incremental(spark, scored, tmp_path):
    def refresh(report_path):
        watchlist_path = write_wallet_list(tmp_path / "saved.csv", " AA", "cc")
        merged_df = watchlists.refresh_watchlist(
            spark, watchlist_path, report_path, tmp_path / "store"
        )
        return rows(merged_df, "wallet_hash", "status", "old_count")

    expected_first = [("aa", "kept", 0), ("bb", "added", None), ("cc", "dropped", 0)]
    reordered_path = write_table(
        tmp_path / "rewritten.parquet", "scored_archive", SCORED_ROWS[::-1]
    )
    assert (
        refresh(scored) == refresh(scored) == refresh(reordered_path) == expected_first
    )
    next_report_path = write_table(
        tmp_path / "later.parquet",
        "scored_archive",
        [scored_row("t", 0, "bb", None, 96.0)],
    )
    assert refresh(next_report_path) == [
        ("aa", "dropped", 1),
        ("bb", "kept", 1),
        ("cc", "dropped", 0),
    ]
    assert refresh(scored) == [
        ("aa", "added", None),
        ("bb", "kept", 1),
        ("cc", "dropped", 0),
    ]


def test_exports_histories_for_exactly_the_watchlisted_wallets(spark, scored, tmp_path):
    for wallets in (["cc"], ["aa", "bb"]):
        watchlist_path = write_wallet_list(tmp_path / "saved.csv", *wallets)
        manifest_df = investigation.export_wallet_histories(
            spark, watchlist_path, scored, tmp_path / "out"
        )
    file_names = dict(rows(manifest_df, "wallet_hash", "file_name"))
    history_dirs = {
        wallet: tmp_path / "out" / f"file_name={name}"
        for wallet, name in file_names.items()
    }
    assert set((tmp_path / "out").glob("file_name=*")) == set(history_dirs.values())
    assert read_csv_rows(history_dirs["bb"]) == (list(HISTORY_COLUMNS), [])
    timestamps = [
        row["block_timestamp"] for row in read_csv_rows(history_dirs["aa"])[1]
    ]
    assert timestamps == ["2025-01-30 00:00:00+0000", "2025-01-30 00:00:01+0000"]


def test_watchlist_panel_prefers_saved_histories_even_when_empty(
    spark, scored, tmp_path
):
    export_list_path = write_wallet_list(tmp_path / "exported.csv", "aa", "bb")
    investigation.export_wallet_histories(
        spark, export_list_path, scored, tmp_path / "histories"
    )
    report_path = tmp_path / "report.csv"
    report_path.write_text(
        "from_address_hashed,risk_score\naa,1\nbb,1\nCC,4\ncc,junk\n"
    )
    watchlist_path = write_wallet_list(tmp_path / "saved.csv", "aa", "bb", "cc")

    panel_df = investigation.dashboard_watchlist_panel(
        spark, watchlist_path, report_path, tmp_path / "histories"
    )
    wallet_stats = rows(
        panel_df, "wallet_hash", "alert_count", "sent_count", "avg_risk"
    )
    assert wallet_stats == [("aa", 0, 2, 75), ("bb", 0, 0, 0), ("cc", 0, 2, 4)]
    with pytest.raises(MissingInputError, match="watchlist"):
        investigation.dashboard_watchlist_panel(spark, tmp_path / "absent", report_path)


def test_export_wallet_activity_filters_by_side(spark, scored, tmp_path):
    watchlist_path = write_wallet_list(tmp_path / "saved.csv", "cc")
    investigation.export_wallet_activity(
        spark, watchlist_path, scored, tmp_path / "out", "received"
    )
    assert [row["transaction_hash"] for row in read_csv_rows(tmp_path / "out")[1]] == [
        "t2"
    ]


def test_case_bundles_are_complete_path_safe_and_overwritten(spark, scored, tmp_path):
    for wallets in (["cc"], ["aa", "../../up"]):
        watchlist_path = write_wallet_list(tmp_path / "saved.csv", *wallets)
        investigation.export_case_bundles(
            spark, watchlist_path, scored, tmp_path / "out"
        )
    case_stats = {}
    for case_dir in (tmp_path / "out").glob("case=*"):
        (summary,) = (
            json.loads(path.read_text())
            for path in case_dir.glob("part=summary/*.json")
        )
        exports = [
            read_csv_rows(case_dir / f"part={part}") for part in ("sent", "received")
        ]
        assert all(header for header, _ in exports)
        case_stats[summary["wallet_hash"]] = [
            *(len(records) for _, records in exports),
            summary["max_risk"],
        ]
    assert case_stats == {"aa": [2, 0, 99], "../../up": [0, 0, None]}


def test_csv_alert_ties_are_broken_by_numeric_row_id(spark, tmp_path):
    (tmp_path / "export.csv").write_text(
        "row_id,hash\n" + "".join(f"{row_id},t\n" for row_id in range(1, 151))
    )
    reports = reporting.analyze(read_transactions(spark, tmp_path / "export.csv"), SALT)
    assert rows(reports.alerts, "alert_rank", "row_id") == [
        (rank, str(rank)) for rank in range(1, 101)
    ]


def test_drilldown_prefers_history_even_when_empty_and_falls_back_to_deep_dive(
    spark, scored, tmp_path
):
    def collect_drilldown(*wallets):
        return rows(investigation.dashboard_wallet_drilldown(spark, tmp_path, wallets))

    write_wallet_list(tmp_path / "watchlist", "aa", "bb", "CC")
    with pytest.raises(MissingInputError, match="deep dive"):
        collect_drilldown()
    header = "from_address_hashed,block_timestamp,value_eth,risk_score\n"
    (tmp_path / "deep_dive").write_text(
        header + "bb,,,1\ncc,junk,1d,95\n Cc,2025-01-30 00:00:02.9,2,\n"
    )
    assert collect_drilldown(" BB") == [("bb", 1, "deep_dive", None, None, 1, False)]

    export_list_path = write_wallet_list(tmp_path / "exported.csv", "aa", "bb")
    investigation.export_wallet_histories(
        spark, export_list_path, scored, tmp_path / "wallet_histories"
    )
    assert collect_drilldown() == [
        ("aa", 1, "history", at(0), 1, 51, False),
        ("aa", 2, "history", at(1), 1, 99, True),
        ("cc", 1, "deep_dive", at(2), 2, None, False),
        ("cc", 2, "deep_dive", None, None, 95, True),
    ]


@pytest.mark.filterwarnings("ignore:scoring with the heuristic")
def test_explorer_search_and_export_are_scoped_to_one_upload(spark, tmp_path):
    records = ["hash,from,to,gas,gas_price", "a,0x1,0x1,9,1", "b,0x2,0x1,1,1"]
    lines = [(upload_id, *line) for upload_id in (1, 2) for line in enumerate(records)]
    path = write_table(tmp_path / "lines.parquet", "upload_lines", lines)
    wallet_hash = hash_address("0x1")
    matches_df = exploration.explore_upload_wallets(
        spark, path, None, SALT, 2, wallet_hash[:9].upper()
    )
    assert rows(
        matches_df, "upload_id", "side", "tx_count", "avg_risk", "is_listed"
    ) == [
        (2, "both", 2, 50, True),
        (2, "received", 2, 50, True),
        (2, "sent", 1, 100, True),
    ]
    exploration.upload_wallet_activity(
        spark, path, None, SALT, 2, wallet_hash, "sent", tmp_path / "out"
    )
    assert [
        (row["transaction_hash"], row["role"])
        for row in read_csv_rows(tmp_path / "out")[1]
    ] == [("a", "self")]
