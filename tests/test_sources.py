"""Tests for reading, writing and versioning. All test data is synthetic."""

import csv
import io
import random
from pathlib import Path
from types import SimpleNamespace

import pyarrow as pa
import pytest
from pyspark.errors import SparkRuntimeException

from tests.frames import make_df, rows
from tests.samples import at, read_csv_rows
from txrisk.errors import (
    InvalidInputError,
    MissingInputError,
    TxRiskError,
    UnsafeOutputError,
)
from txrisk.sources import files, readers, scratch, writers
from txrisk.sources.csv_files import (
    MALFORMED_COLUMN,
    MULTI_LINE_SETTING,
    read_csv,
    with_file_position,
)

LINES_SCHEMA = "upload_id long, line_no int, line_text string"


def test_missing_or_empty_input_raises_clear_error(spark, tmp_path):
    with pytest.raises(MissingInputError, match="transaction input not found"):
        readers.read_transactions(spark, tmp_path / "absent.csv")
    with pytest.raises(MissingInputError, match="no data files"):
        readers.read_transactions(spark, tmp_path)


@pytest.mark.parametrize("first_header", ["hash", '"hash"'])
def test_reads_csv_with_bom_and_crlf(spark, tmp_path, first_header):
    (tmp_path / "export.csv").write_bytes(
        f"{first_header},gas\r\nt1,5\r\n".encode("utf-8-sig")
    )
    assert rows(
        readers.read_transactions(spark, tmp_path / "export.csv"), "hash", "gas"
    ) == [("t1", "5")]


def test_report_csv_round_trip(spark, configured, tmp_path):
    report_df = make_df(
        spark,
        "memo string, block_timestamp timestamp, value_eth double, risky_tx_count long",
        (' a "b", c\\\nd ', at(0), 3.6e-10, 2**40),
        (None, at(0.000001), None, None),
    )
    writers.write_report(report_df, tmp_path / "report")
    with configured({MULTI_LINE_SETTING: True}):
        assert rows(readers.read_report(spark, tmp_path / "report")) == rows(report_df)
    timestamps = {
        row["block_timestamp"] for row in read_csv_rows(tmp_path / "report")[1]
    }
    assert timestamps == {
        "2025-01-30 00:00:00+00:00",
        "2025-01-30 00:00:00.000001+00:00",
    }


def test_reports_drop_plaintext_addresses_unless_requested(spark, tmp_path):
    report_df = make_df(
        spark, "from_address string, To string, tags array<int>", ("0xa", "0xb", [1])
    )
    writers.write_reports({"default": report_df}, tmp_path)
    writers.write_reports({"plain": report_df}, tmp_path, keep_plain=True)
    assert read_csv_rows(tmp_path / "default")[1] == [{"tags": "[1]"}]
    assert read_csv_rows(tmp_path / "plain")[0] == report_df.columns


@pytest.mark.parametrize("write", [writers.write_table, writers.write_report])
def test_write_refuses_to_overwrite_unrelated_files_or_own_input(
    spark, tmp_path, write
):
    (tmp_path / "notes.txt").write_text("keep me")
    df = writers.write_table(spark.range(3), tmp_path / "a table")
    for path in (tmp_path, tmp_path / "notes.txt", tmp_path / "a table"):
        with pytest.raises(UnsafeOutputError):
            write(df, path)
    assert (tmp_path / "notes.txt").exists() and df.count() == 3


@pytest.mark.parametrize(
    ("memo", "multi_line"), [('"one, line"', False), ('"two\nlines"', True)]
)
def test_csv_is_split_into_partitions_unless_multi_line(
    spark, configured, tmp_path, memo, multi_line
):
    path = tmp_path / "large.csv"
    path.write_text("id,memo\n" + "".join(f"{i},{memo}\n" for i in range(500)))
    with configured({"spark.sql.files.maxPartitionBytes": 2_000}):
        df = read_csv(spark, path, multi_line)
        indexed_rows = rows(with_file_position(df), "position", "id", "memo")
        assert indexed_rows == [(i, str(i), memo.strip('"')) for i in range(500)]
        assert (
            len(set(rows(df.selectExpr("spark_partition_id()")))) == 1
        ) == multi_line


@pytest.mark.parametrize(
    ("broken", "reason"),
    [
        (['0,"oops'], "unclosed quote"),
        (['0,"oops', '0,"again'], "unclosed quote"),
        (["0,a,b"], "more cells"),
    ],
)
def test_malformed_records_are_detected_without_losing_valid_rows(
    spark, tmp_path, broken, reason
):
    path = tmp_path / "broken.csv"
    path.write_text(
        "\n".join(["id,memo", *broken, *(f"{i},fine" for i in range(1_000))])
    )
    with pytest.raises(SparkRuntimeException, match=reason):
        read_csv(spark, path).count()
    with pytest.raises(InvalidInputError, match=reason):
        read_csv(spark, path, multi_line=True)
    (_, num_valid), (actual_reason, num_malformed) = rows(
        read_csv(spark, path, keep_malformed=True).groupBy(MALFORMED_COLUMN).count()
    )
    assert (num_valid, num_malformed) == (
        1_000,
        len(broken),
    ) and reason in actual_reason


def test_csv_header_and_line_edge_cases(spark, tmp_path):
    (tmp_path / "a.csv").write_text('a.b,,"x,y",A.B\n\n  \n#1,"", 5" \na.b,,"x,y",z\n')
    df = read_csv(spark, tmp_path)
    assert df.columns == ["a.b", "_1", "x,y", "A.B_3"]
    assert rows(df) == [("#1", "", ' 5" ', None), ("a.b", None, "x,y", "z")]
    (tmp_path / "b.csv").write_text("another,header\n1,2\n")
    with pytest.raises(Exception, match="header"):
        read_csv(spark, tmp_path).collect()


def test_scratch_files_use_checkpoint_dir_and_are_deleted_on_scope_exit(spark):
    with scratch.scratch_scope(spark):
        staged_path = Path(
            scratch.materialize(spark.range(3)).inputFiles()[0].removeprefix("file:")
        )
        assert staged_path.exists()
        assert staged_path.is_relative_to(
            scratch.get_checkpoint_dir(spark).removeprefix("file:")
        )
    assert not staged_path.exists()


def test_from_arrow_keeps_all_rows_with_empty_chunk(spark):
    arrow_table = pa.table({"id": pa.chunked_array([[1], [], [2]], pa.int64())})
    assert rows(scratch.from_arrow(spark, arrow_table, spark.range(0).schema)) == [
        (1,),
        (2,),
    ]


def test_cluster_requires_checkpoint_dir():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    configured_session = SimpleNamespace(
        sparkContext=context, conf={scratch.CHECKPOINT_SETTING: "/shared"}
    )
    assert scratch.get_checkpoint_dir(configured_session) == "/shared"
    with pytest.raises(TxRiskError, match=scratch.CHECKPOINT_SETTING):
        scratch.get_checkpoint_dir(SimpleNamespace(sparkContext=context, conf={}))


def make_key_value_df(spark, **values):
    return make_df(spark, "key string, value int", *values.items())


def test_iteration_keeps_only_latest_checkpoint(spark):
    with scratch.scratch_scope(spark):
        checkpoint, df = scratch.IterationCheckpoint(spark), spark.range(1)
        for _ in range(3):
            df = checkpoint.advance(
                lambda: scratch.materialize(df).selectExpr("id + 1 AS id")
            )
        scope_dir = Path(df.inputFiles()[0].removeprefix("file:")).parents[2]
        assert rows(df) == [(3,)] and len(list(scope_dir.iterdir())) == 1
