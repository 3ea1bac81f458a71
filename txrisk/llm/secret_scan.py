"""Detect and mask credentials in text, using only built-in functions and no shuffle.

Three regexes match well-known formats. In addition, every long token is scored by the two Markov chains
in `string_models`, and reported if it is far more likely to be random than an ordinary identifier.
"""

import operator
from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from txrisk.llm.columns import let, prefix_scan, text_or_empty
from txrisk.llm.string_models import ALPHABET, StringModels

SECRET_KINDS = ("assign", "access", "hex", "random")

_ASSIGNMENT_PATTERN = r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
_MIN_ASSIGNED_LENGTH = 12
_ACCESS_KEY_PATTERN = r"AKIA[A-Z0-9]{14,}"
_HEX_STRING_PATTERN = r"[0-9a-f]{16,}"

MIN_LENGTH = 20
MIN_BITS = 12.0
MASK = "[REDACTED]"

_SPANS_TYPE = "array<struct<start: int, kind_no: int, end: int>>"
_UTF32_BOM = b"\x00\x00\xfe\xff"


def find_secrets(
    docs: DataFrame,
    models: StringModels,
    min_length: int = MIN_LENGTH,
    min_bits: float = MIN_BITS,
) -> DataFrame:
    """Add `secrets`: the `kind`, `start` and `end` of each finding, sorted by start, then in `SECRET_KINDS` order.

    - `assign`: a value of 12 or more characters assigned to a password, secret, token or API key. The
      span runs from the name to the end of the value.
    - `access`: `AKIA` followed by at least 14 uppercase letters or digits.
    - `hex`: at least 16 lowercase hexadecimal digits.
    - `random`: a token of at least `min_length` characters with a log-likelihood ratio of at least `min_bits`.

    Offsets are zero-based code point positions, and ends are exclusive. Spans of different kinds may overlap.
    Each row is scanned independently and in full, so duplicates are preserved. Null or empty text has no findings.
    """
    text = text_or_empty()

    def has_long_value(assignment: Column) -> Column:
        return (
            F.length(F.regexp_extract(assignment, _ASSIGNMENT_PATTERN, 2))
            >= _MIN_ASSIGNED_LENGTH
        )

    token_pattern = f"(?<![{ALPHABET}])[{ALPHABET}]{{{min_length},}}+={{0,2}}"
    spans = F.concat(
        _find_match_spans(text, "assign", _ASSIGNMENT_PATTERN, has_long_value),
        _find_match_spans(text, "access", _ACCESS_KEY_PATTERN),
        _find_match_spans(text, "hex", _HEX_STRING_PATTERN),
        _find_match_spans(
            text,
            "random",
            token_pattern,
            lambda token: models.log_likelihood_ratio(token) >= min_bits,
        ),
    )

    def to_finding(span: Column) -> Column:
        kind = F.lit(list(SECRET_KINDS))[span.kind_no]
        return F.struct(
            kind.alias("kind"), span.start.alias("start"), span.end.alias("end")
        )

    return docs.withColumn("secrets", F.transform(F.sort_array(spans), to_finding))


def mask_secrets(scanned_df: DataFrame, mask: str = MASK) -> DataFrame:
    """Replace each range of `text` covered by `secrets` with `mask`. Other texts, including nulls, are unchanged."""
    spans = F.col("secrets")

    def apply_mask(utf32_text: Column) -> Column:
        # UTF-32 is fixed-width, so the cost of a substring does not depend on its offset.
        def slice_text(start: Column, end: Column) -> Column:
            return F.decode(
                F.concat(
                    F.lit(_UTF32_BOM),
                    utf32_text.substr(4 * start + 1, 4 * (end - start)),
                ),
                "UTF-32",
            )

        def build_segment(masked_end: Column, index: Column) -> Column:
            start = F.get(spans, index).start
            return (
                F.when(
                    start.isNull(),
                    slice_text(masked_end, (F.length(utf32_text) / 4).cast("int")),
                )
                .when(
                    (index == 0) | (start > masked_end),
                    F.concat(slice_text(masked_end, start), F.lit(mask)),
                )
                .otherwise("")
            )

        return F.array_join(
            F.transform(prefix_scan(spans.end, F.greatest), build_segment), ""
        )

    masked_text = let(F.encode(text_or_empty(), "UTF-32"), apply_mask)
    return scanned_df.withColumn(
        "text", F.when(F.size(spans) > 0, masked_text).otherwise(F.col("text"))
    )


def _find_match_spans(
    text: Column,
    kind: str,
    pattern: str,
    predicate: Callable[[Column], Column] = lambda _: F.lit(True),
) -> Column:
    """Return spans of leftmost matches that satisfy `predicate`. Offsets are prefix sums of gap and match lengths."""

    def compute_spans(matches: Column) -> Column:
        num_matches = F.size(matches)
        gaps = F.slice(F.split(text, pattern), 1, num_matches)
        segment_lengths = F.zip_with(
            gaps, matches, lambda gap, match: F.length(gap) + F.length(match)
        )

        def to_span(match: Column, end: Column) -> Column:
            return F.when(
                predicate(match),
                F.struct(end - F.length(match), F.lit(SECRET_KINDS.index(kind)), end),
            )

        spans = F.array_compact(
            F.zip_with(
                matches,
                F.slice(prefix_scan(segment_lengths, operator.add), 2, num_matches),
                to_span,
            )
        )
        return F.when(num_matches > 0, spans.cast(_SPANS_TYPE)).otherwise(
            F.array().cast(_SPANS_TYPE)
        )

    return let(F.regexp_extract_all(text, F.lit(pattern), 0), compute_spans)
