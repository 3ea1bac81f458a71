"""Tests for assigning row numbers to CSV records on read. All data is synthetic."""

import pytest

from tests.frames import rows
from txrisk.sources.csv_files import read_csv


@pytest.mark.parametrize("multi_line", [False, True])
def test_row_numbers_need_no_materialization_and_are_stable_across_scans(
    spark, configured, traffic, tmp_path, multi_line
):
    for file_stem, row_ids in {
        "b": range(300, 700),
        "a": range(300),
        "ab": [],
        "c": [700],
    }.items():
        (tmp_path / f"{file_stem}.csv").write_text(
            "id,memo\n" + "".join(f'{row_id}," a,""b"" "\n' for row_id in row_ids)
        )
    expected = [(str(row_id), ' a,"b" ', row_id) for row_id in range(701)]
    with traffic() as metrics:
        numbered_df = read_csv(spark, tmp_path, multi_line, position="position")
        assert rows(numbered_df) == sorted(expected)
    assert metrics["wrote"] == 0
    with configured(
        {
            "spark.sql.files.maxPartitionBytes": 500,
            "spark.sql.execution.arrow.maxRecordsPerBatch": 64,
        }
    ):
        assert rows(numbered_df.filter("int(id) % 7 = 0")) == sorted(expected[::7])
