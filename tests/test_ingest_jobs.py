"""Tests for ingestion job output, validation and resumption. All addresses, salts and malformed data are synthetic."""

import logging
from datetime import date

import pyarrow.parquet as pq
import pytest
from pyspark.errors import AnalysisException

from tests.comparison import assert_matches_sql
from tests.frames import rows
from tests.samples import (
    SECONDS_PER_DAY,
    SALT,
    at,
    export_row,
    transaction_row,
    hash_address,
    write_dataset,
    write_table,
)
from txrisk.plans import backfill, privacy
from txrisk.queries import scoring_sql
from txrisk.schema import TX_HASH

LEDGER_ROWS = [
    transaction_row("a", 0, "0x1", eth=1.0),
    transaction_row("b", 100, "0x1", eth=2.0),
    transaction_row("c", SECONDS_PER_DAY, "0x1", eth=6.0),
    transaction_row("d", 2 * SECONDS_PER_DAY, "0x2", eth=1.0),
    transaction_row("untimed", None, "0x2"),
]
EXPORT_ROWS = [
    export_row(1, 1, "late", 40, "0x1"),
    export_row(2, 1, None, 41, "0x1"),
    export_row(3, 2, "b", 50, "0x3"),
    export_row(4, 2, "next", 3 * SECONDS_PER_DAY, "0x1", wei="9e18"),
    export_row(5, 2, "late", 45, "0x1"),
]


@pytest.fixture
def folder(tmp_path):
    return write_dataset(
        tmp_path / "data",
        {"chain_transactions": LEDGER_ROWS, "export_rows": EXPORT_ROWS},
    )


def input_paths(data_dir):
    return f"{data_dir}/chain_transactions.parquet", f"{data_dir}/export_rows.parquet"


def test_pseudonymized_ledger_excludes_addresses_call_data_and_salt(
    spark, folder, tmp_path
):
    privacy.pseudonymize_transactions(
        spark, input_paths(folder)[0], tmp_path / "copy", SALT
    )
    assert "0x" not in str(pq.read_table(tmp_path / "copy").to_pylist())
    assert not any(
        SALT.encode() in path.read_bytes() for path in (tmp_path / "copy").iterdir()
    )


def test_rotate_salt_rejects_same_salt_and_existing_output_path(
    spark, folder, tmp_path
):
    paths = (f"{folder}/scored_archive.parquet", input_paths(folder)[0])
    with pytest.raises(ValueError, match="must differ"):
        privacy.rotate_salt(spark, *paths, tmp_path / "new", SALT, SALT)
    with pytest.raises(AnalysisException, match="already exists"):
        privacy.rotate_salt(spark, *paths, paths[0], SALT, "other")


def test_backfill_resumes_and_overwrites_only_requested_partitions(
    spark, folder, tmp_path, stop_before_publishing
):
    def run_backfill(ledger_path, **options):
        return backfill.backfill_daily_scores(
            spark, ledger_path, tmp_path / "out", SALT, **options
        )

    def list_partition_files(tx_date):
        return set(
            (tmp_path / "out" / "scores" / f"tx_date={tx_date}").glob("*.parquet")
        )

    with stop_before_publishing("step_1"):
        run_backfill(input_paths(folder)[0], dates_per_step=2)
    committed_files = list_partition_files("2025-01-30")
    assert_matches_sql(
        run_backfill(input_paths(folder)[0], resume=True),
        scoring_sql.BACKFILL_DAILY_SCORES,
        folder,
    )

    late_rows = [
        transaction_row("late", SECONDS_PER_DAY + 1, "0x1"),
        transaction_row("not asked for", 1, "0x1"),
    ]
    corrected_path = write_table(
        tmp_path / "corrected.parquet", "chain_transactions", LEDGER_ROWS + late_rows
    )
    summary_df = run_backfill(
        corrected_path, first_date=date(2025, 1, 31), last_date=date(2025, 1, 31)
    )
    assert [count for _, count in rows(summary_df, "tx_date", "tx_count")] == [2, 2, 1]
    assert pq.read_table(tmp_path / "out" / "scores").num_rows == 5
    assert committed_files and list_partition_files("2025-01-30") == committed_files
    assert pq.read_table(tmp_path / "out" / "quarantine")[TX_HASH].to_pylist() == [
        "untimed"
    ]


def test_backfill_drops_partition_with_no_remaining_rows(spark, tmp_path):
    for run_index, time in enumerate((SECONDS_PER_DAY, 5, 5)):
        records = [
            transaction_row("a", 0, "0x1"),
            transaction_row("corrected", time, "0x1"),
        ]
        ledger_path = write_table(
            tmp_path / f"{run_index}.parquet", "chain_transactions", records
        )
        summary_df = backfill.backfill_daily_scores(
            spark, ledger_path, tmp_path / "out", SALT
        )
    assert rows(summary_df, "tx_date", "tx_count") == [(date(2025, 1, 30), 2)]
    assert spark.read.parquet(f"{tmp_path}/out/scores").count() == 2


def test_redacts_known_addresses_at_every_offset(spark, tmp_path, as_if_large):
    known_hex = "0123456789abcdef" * 2 + "00c0ffee"
    periodic_hex = "ab" * 20
    unknown_hex = "1" * 40
    call_data = {
        f"at {offset:02d}": "é" * offset + known_hex.upper() for offset in range(35)
    }
    call_data |= {
        "null": None,
        "near miss": known_hex[:-1] + unknown_hex,
        "overlapping": f"0x{periodic_hex}AB-{known_hex}{known_hex}!",
    }
    records = [
        (
            *transaction_row(tx_hash, 0, f" 0X{known_hex}", f"0x{periodic_hex}")[:8],
            text,
            at(0),
        )
        for tx_hash, text in call_data.items()
    ]
    ledger_path = write_table(
        tmp_path / "ledger.parquet", "chain_transactions", records
    )
    redacted_df = privacy.redact_embedded_addresses(
        spark, ledger_path, tmp_path / "copy", SALT
    )
    exposed_wallets = ",".join(
        sorted(hash_address(f"0x{digits}") for digits in (known_hex, periodic_hex))
    )
    assert rows(
        redacted_df,
        TX_HASH,
        "redacted_call_data",
        "occurrence_count",
        "exposed_wallets",
    ) == [
        *(
            (
                f"at {offset:02d}",
                "é" * offset + "*" * 40,
                1,
                hash_address(f"0x{known_hex}"),
            )
            for offset in range(35)
        ),
        ("near miss", call_data["near miss"], 0, None),
        ("null", None, 0, None),
        ("overlapping", f"0x{'*' * 42}-{'*' * 80}!", 4, exposed_wallets),
    ]
    assert known_hex not in str(redacted_df.collect()).lower()
