"""Tests for header mapping, type coercion and address hashing. All malformed values and addresses are synthetic."""

from datetime import UTC, datetime

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from tests.frames import column, make_df, rows
from tests.samples import hash_address
from txrisk.errors import InvalidInputError
from txrisk.functions import times
from txrisk.functions.numbers import round_two_decimals
from txrisk.functions.text import trim_whitespace
from txrisk.functions.wallets import history_file_name
from txrisk.operators import cleaning, privacy


def utc_datetime(*fields):
    return datetime(*fields, tzinfo=UTC)


def test_map_headers_uses_first_alias_and_keeps_original_columns(spark):
    raw_df = make_df(
        spark,
        "time string, timestamp string, amount string, To string",
        ("a", "b", "c", "d"),
    )
    mapped = cleaning.map_headers(raw_df).first().asDict()
    assert mapped == {**raw_df.first().asDict(), "block_timestamp": "b", "value": "c"}


def test_case_mismatched_headers_are_ignored_and_do_not_leak_addresses(spark):
    raw_df = make_df(
        spark,
        "hash string, To string, From_Address string, Gas string",
        ("t", "0xb", "0xa", "5"),
    )
    prepared = cleaning.prepare_transactions(raw_df, "test-salt").first().asDict()
    assert (
        prepared["from_address_hashed"]
        == prepared["to_address_hashed"]
        == hash_address("nan")
    )
    assert prepared["gas"] is None
    assert not {"0xa", "0xb"} & set(prepared.values())


def test_rejects_input_without_transaction_columns(spark):
    with pytest.raises(InvalidInputError):
        cleaning.coerce_transactions(spark.range(1))


def test_coerce_timestamps(spark):
    expected = {
        "2024-03-10 02:30:00": utc_datetime(2024, 3, 10, 2, 30),
        "\xa02024-03-01T07:30:00+02:00\t": utc_datetime(2024, 3, 1, 5, 30),
        "2024-03-01 07:30:00.1234567-0530": utc_datetime(2024, 3, 1, 13, 0, 0, 123456),
        "2024-03-01 07:30:00 UTC": utc_datetime(2024, 3, 1, 7, 30),
        "2024-03-01T07:30:00.5Z": utc_datetime(2024, 3, 1, 7, 30, 0, 500000),
        "2024-02-29": utc_datetime(2024, 2, 29),
        **dict.fromkeys(
            ["2023-02-29", "2024-3-1", "2024", "2024-03-01 07:30", "1709278200"]
        ),
        **dict.fromkeys(
            ["2024-03-01 07:30:60", "2024-03-01 07:30:00 CET", "0000-01-01", "now"]
        ),
    }
    raw_df = make_df(spark, "block_timestamp string", *zip(expected))
    assert column(cleaning.coerce_timestamps(raw_df)) == list(expected.values())


def test_extra_timestamp_formats_are_parsed_as_utc(spark):
    raw_df = make_df(spark, "block_timestamp string", ("11/22/2025 05:54",), ("junk",))
    parsed_df = cleaning.coerce_timestamps(raw_df, extra_formats=["MM/dd/yyyy HH:mm"])
    assert column(parsed_df) == [utc_datetime(2025, 11, 22, 5, 54), None]


def test_timestamp_ntz_is_treated_as_utc(spark):
    ntz_df = spark.sql("SELECT TIMESTAMP_NTZ '2024-03-10 02:30:00' AS block_timestamp")
    assert column(cleaning.coerce_timestamps(ntz_df)) == [
        utc_datetime(2024, 3, 10, 2, 30)
    ]


def test_coerce_numbers(spark):
    expected = {"0E-9": 0.0, " 4e20 ": 4e20, "-1.5": -1.5, "+.5": 0.5, "7.": 7.0}
    expected |= dict.fromkeys(
        ["1d", "2f", "0x1f", "inf", "NaN", "1e999", "1,000", ".", "N/A", "١"]
    )
    raw_df = make_df(spark, "value string", *zip(expected))
    assert column(cleaning.coerce_numbers(raw_df, ["value"])) == list(expected.values())


@pytest.mark.parametrize(
    "coerce", [cleaning.coerce_numbers, cleaning.coerce_timestamps]
)
def test_strict_coercion_rejects_malformed_values_but_allows_missing_values(
    spark, coerce
):
    assert column(
        coerce(make_df(spark, "cell string", ("NA",)), ["cell"], strict=True)
    ) == [None]
    with pytest.raises(PySparkException, match="cannot parse cell: junk"):
        coerce(
            make_df(spark, "cell string", ("junk",)), ["cell"], strict=True
        ).collect()


def test_calendar_fields_before_unix_epoch(spark):
    timestamp_df = make_df(
        spark, "t timestamp", (utc_datetime(1969, 12, 31, 23, 59, 59, 999999),)
    )
    time_funcs = (
        times.utc_hour,
        times.utc_date,
        times.utc_week_start,
        times.format_utc_timestamp,
    )
    assert rows(
        timestamp_df.select(*(func("t").cast("string") for func in time_funcs))
    ) == [("23", "1969-12-31", "1969-12-29", "1969-12-31 23:59:59.999999")]


def test_round_two_decimals_scales_by_100_before_rounding(spark):
    numbers_df = make_df(spark, "x double", (0.125,), (0.575,), (1.015,), (8.345,))
    assert column(numbers_df.select(round_two_decimals(F.col("x")))) == [
        0.12,
        0.57,
        1.01,
        8.35,
    ]


@pytest.mark.parametrize("pool_missing", [True, False])
def test_address_hash_ignores_case_and_surrounding_whitespace(spark, pool_missing):
    raw_df = make_df(
        spark,
        "from_address string, to_address string",
        ("\x850xAA\n", "0xaa"),
        (" ", None),
    )
    known_hash = "7e01e5be8a744a3bf7f48595dadc6745bd188317e01b7b656e376249f6b6ba49"
    missing_hash = hash_address("nan") if pool_missing else None
    assert set(rows(privacy.pseudonymize(raw_df, "test-salt", pool_missing))) == {
        (known_hash, known_hash),
        (missing_hash, missing_hash),
    }


def test_ingested_table_can_be_reprocessed_for_scoring_or_training(spark):
    ingested_df = cleaning.prepare_transactions(
        make_df(spark, "`from` string", ("0xaa",)), "test-salt"
    )
    for pool_missing, receiver_hash in ((True, hash_address("nan")), (False, None)):
        reprocessed_df = cleaning.prepare_transactions(
            ingested_df, "test-salt", pool_missing
        )
        assert rows(reprocessed_df, "from_address_hashed", "to_address_hashed") == [
            (hash_address("0xaa"), receiver_hash)
        ]


def test_raw_address_takes_precedence_over_existing_hash(spark):
    raw_df = make_df(
        spark,
        "from_address string, from_address_hashed string",
        ("0xaa", "of another salt"),
    )
    assert column(
        cleaning.prepare_transactions(raw_df, "test-salt"), "from_address_hashed"
    ) == [hash_address("0xaa")]


def test_trim_removes_exactly_unicode_whitespace(spark):
    characters = [chr(code) for code in range(0x3100)] + [chr(0xFEFF)]
    padded_df = make_df(
        spark, "text string", *((f"{char}a{char}",) for char in characters)
    )
    trimmed_chars = {
        text[0] for text in column(padded_df.filter(trim_whitespace("text") == "a"))
    }
    separators = set(map(chr, range(0x1C, 0x20)))
    assert trimmed_chars == {char for char in characters if char.isspace()} - separators


def test_hashing_requires_salt(spark):
    with pytest.raises(ValueError, match="salt"):
        privacy.hash_addresses(
            make_df(spark, "from_address string, to_address string"), ""
        )


def test_history_file_name(spark):
    assert column(
        spark.range(1).select(history_file_name(F.lit(hash_address("0xaa"))))
    ) == ["7e01e5be8a744a3b_e8694d89009fa181e4b7ef9a8da95a185e184b73_sent.csv"]
