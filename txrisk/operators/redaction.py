"""Find and mask known wallet addresses embedded at any offset in call data.

Looking up all 40 hex digits at every offset would shuffle one row per character. However, every
occurrence contains a 25-digit n-gram that starts at a multiple of 16. Only those n-grams are joined
against the n-grams of known addresses, and the 16 possible offsets are checked in full only on a match.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from txrisk.functions.text import normalize_text
from txrisk.functions.wallets import wallet_hash
from txrisk.operators.joins import SaltedJoin
from txrisk.schema import ADDRESS_COLUMNS, CALL_DATA, TX_HASH
from txrisk.sources.scratch import materialize

REDACTED_COL = "redacted_call_data"

_ADDRESS_HEX_LENGTH = 40
_STRIDE = 16
_NGRAM_LENGTH = _ADDRESS_HEX_LENGTH - _STRIDE + 1


def redact_call_data(transactions: DataFrame, salt: str) -> DataFrame:
    """Replace `call_data` with a copy that masks every sender and receiver address in the table with asterisks.

    Also adds `occurrence_count`, which includes overlapping matches, and `exposed_wallets`,
    a sorted, comma-separated list of the matched wallets' hashes.
    """
    df = transactions.withColumn("_text_id", F.unhex(F.sha1(CALL_DATA)))
    occurrences = _find_address_occurrences(
        df, materialize(_known_address_digits(transactions))
    )
    hashed_wallet = wallet_hash(F.concat(F.lit("0x"), "digits"), salt)
    matches_by_text = occurrences.groupBy("_text_id").agg(
        F.sort_array(F.collect_set("start")).alias("_starts"),
        F.array_join(F.sort_array(F.collect_set(hashed_wallet)), ",").alias(
            "exposed_wallets"
        ),
    )
    start_offsets = F.col("_starts")
    text = F.col(CALL_DATA)
    output_columns = {
        REDACTED_COL: F.when(start_offsets.isNull(), text).otherwise(
            _mask_addresses(text, start_offsets)
        ),
        "occurrence_count": F.coalesce(F.array_size(start_offsets), F.lit(0)),
    }
    joined = SaltedJoin(df, ["_text_id"], TX_HASH).join(
        df, materialize(matches_by_text)
    )
    return joined.withColumns(output_columns).drop(CALL_DATA, "_text_id", "_starts")


def _known_address_digits(transactions: DataFrame) -> DataFrame:
    addresses = transactions.select(
        F.explode(F.array(*map(normalize_text, ADDRESS_COLUMNS))).alias("address")
    )
    valid_addresses = addresses.filter(
        F.col("address").rlike(rf"^0x[0-9a-f]{{{_ADDRESS_HEX_LENGTH}}}\z")
    )
    return valid_addresses.select(
        F.substring("address", 3, _ADDRESS_HEX_LENGTH).alias("digits")
    ).distinct()


def _find_address_occurrences(df: DataFrame, known_addresses: DataFrame) -> DataFrame:
    """Return the `digits` and 0-based `start` offset of each known address found in the call data."""
    shift = F.col("shift")
    exploded_shifts = F.explode(F.sequence(F.lit(0), F.lit(_STRIDE - 1)))
    ngram_hash = F.xxhash64(F.substring("digits", shift + 1, _NGRAM_LENGTH)).alias(
        "stretch"
    )
    known_ngrams = materialize(
        known_addresses.withColumn("shift", exploded_shifts)
        .select(ngram_hash)
        .distinct()
    )

    padded_text = F.concat(
        F.lit(" " * (_STRIDE - 1)), F.translate(CALL_DATA, "ABCDEF", "abcdef")
    )
    window_pattern = F.lit(
        f"(?s)(?=(.{{{_ADDRESS_HEX_LENGTH},{_ADDRESS_HEX_LENGTH + _STRIDE - 1}}})).{{{_STRIDE}}}"
    )
    exploded_windows = F.posexplode(F.regexp_extract_all(padded_text, window_pattern))
    windows = df.select("_text_id", exploded_windows.alias("step", "window"))
    windows = windows.withColumn(
        "stretch", F.xxhash64(F.substring("window", _STRIDE, _NGRAM_LENGTH))
    )
    matched_windows = materialize(
        SaltedJoin(windows, ["stretch"], "_text_id").join(
            windows, known_ngrams, "left_semi"
        )
    )

    candidates = matched_windows.withColumn("shift", exploded_shifts).select(
        "_text_id",
        ((F.col("step") - 1) * _STRIDE + shift + 1).alias("start"),
        F.substring("window", shift + 1, _ADDRESS_HEX_LENGTH).alias("digits"),
    )
    return SaltedJoin(candidates, ["digits"], "_text_id").join(
        candidates, known_addresses, "left_semi"
    )


def _mask_addresses(text: Column, start_offsets: Column) -> Column:
    def mask_segment(start: Column, index: Column) -> Column:
        previous_end = F.coalesce(
            F.get(start_offsets, index - 1) + _ADDRESS_HEX_LENGTH, F.lit(0)
        )
        mask = F.repeat(
            F.lit("*"), start + _ADDRESS_HEX_LENGTH - F.greatest(start, previous_end)
        )
        return F.concat(F.substring(text, previous_end + 1, start - previous_end), mask)

    suffix = F.substr(text, F.element_at(start_offsets, -1) + _ADDRESS_HEX_LENGTH + 1)
    return F.concat(F.array_join(F.transform(start_offsets, mask_segment), ""), suffix)
