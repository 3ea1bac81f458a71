"""Tests for secret detection and masking. All credentials are fake."""

import hashlib
import random
import re
import string

import pytest
from pyspark.sql import functions as F

from tests.frames import column, executed_plan, make_df, rows
from tests.llm.corpus import (
    DOCS_SCHEMA,
    EDGE_CASE_TEXTS,
    make_documents_df,
    read_column_by_id,
    with_conflicting_columns,
)
from txrisk.llm import queries
from txrisk.llm.secret_scan import MASK, find_secrets, mask_secrets
from txrisk.llm.string_models import generate_training_samples, train_string_models

PATTERNS = {
    "assign": (
        r"""(?ai)(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""",
        2,
        12,
    ),
    "access": ("AKIA[A-Z0-9]+", 0, 18),
    "hex": ("[0-9a-f]+", 0, 16),
}

IDENTIFIERS = """
    AbstractSingletonProxyFactoryBean getElementsByTagNameAndType internationalization_and_localization
    MAXIMUM_RETRY_INTERVAL_SECONDS src/main/resources/templates/header state-of-the-art-performance
    pneumonoultramicroscopicsilicovolcanoconiosis quarterly_revenue_report_2024 CustomerAddressValidator
""".split()


def reference_spans(text):
    matches = [
        (match.start(), pattern_index, kind, match.end())
        for pattern_index, (kind, (pattern, group, min_length)) in enumerate(
            PATTERNS.items()
        )
        for match in re.finditer(pattern, text or "")
        if len(match[group]) >= min_length
    ]
    return [(kind, start, end) for start, _, kind, end in sorted(matches)]


@pytest.fixture(scope="module")
def models(spark):
    return train_string_models(generate_training_samples(make_documents_df(spark, [])))


def scan_texts(spark, texts, models):
    result_rows = rows(
        find_secrets(make_documents_df(spark, texts), models), "doc_id", "secrets"
    )
    return [[tuple(span.values()) for span in spans] for _, spans in result_rows]


def test_pattern_spans_match_reference_regexes(spark, models):
    rng = random.Random(1)
    fragments = [
        "token",
        "Api_Key",
        "PASSWD",
        "toKen",
        "=",
        " : ",
        '"',
        "AKIA",
        "ABCDEFG",
        "0123abcd",
        "😀",
        "é ",
        "\n",
    ]
    texts = [
        "".join(rng.choices(fragments, [1] * 9 + [4, 1, 1, 1], k=60))
        for _ in range(300)
    ] + EDGE_CASE_TEXTS
    texts += ["token=" + "x" * length for length in (11, 12)] + [
        "AKIA" + "X" * length for length in (13, 14)
    ]
    texts += ["f" * 15, "f" * 16, 'token=token = "swallowed_by_a_short_match"']
    pattern_spans = [
        [span for span in spans if span[0] != "random"]
        for spans in scan_texts(spark, texts, models)
    ]
    assert pattern_spans == list(map(reference_spans, texts))
    assert {kind for spans in pattern_spans for kind, _, _ in spans} == set(PATTERNS)


def test_markov_models_distinguish_unseen_random_keys_from_identifiers(spark, models):
    rng = random.Random(2)
    alphabets = [
        string.digits + extra_chars
        for extra_chars in (
            string.ascii_letters + "+/",
            string.ascii_uppercase,
            "ABCDEF",
        )
    ]
    keys = [
        "".join(rng.choices(alphabet, k=32))
        for alphabet in alphabets
        for _ in range(70)
    ]
    detected = [
        ("random", 4, 36) in spans
        for spans in scan_texts(spark, [f"use {key} here" for key in keys], models)
    ]
    assert sum(detected) >= 0.97 * len(keys)
    assert scan_texts(spark, IDENTIFIERS, models) == [[]] * len(IDENTIFIERS)


def test_markov_models_learn_from_training_labels(spark):
    samples = [
        ("abababab", True),
        ("aaaabbbb", False),
        (None, True),
        ("zz", None),
        ("é!", True),
        ("", False),
    ] * 50
    models = train_string_models(
        make_df(spark, "value string, is_random boolean", *samples)
    )
    scores_df = make_documents_df(spark, ["bababa", "bbbaaa", ""]).select(
        models.log_likelihood_ratio(F.col("text"))
    )
    alternating_score, repeating_score, empty_score = column(scores_df)
    assert alternating_score > empty_score == 0 > repeating_score


def test_duplicate_rows_do_not_add_training_samples(spark):
    single_df, duplicated_df = (
        make_df(spark, DOCS_SCHEMA, *[(1, "some plain words")] * num_copies)
        for num_copies in (1, 500)
    )
    assert rows(generate_training_samples(duplicated_df)) == rows(
        generate_training_samples(single_df)
    )


def test_masking_merges_overlapping_spans_and_preserves_other_text(spark, models):
    key = "0123456789abcdef01"
    texts = [
        None,
        "",
        "clean 😀",
        key,
        f'😀 token = "{key}"\ufeff é {key}\ufeff AKIA{"X" * 16}.',
    ]
    masked_df = mask_secrets(find_secrets(make_documents_df(spark, texts), models))
    assert column(masked_df.orderBy("doc_id"), "text") == [
        *texts[:3],
        MASK,
        f'😀 {MASK}"\ufeff é {MASK}\ufeff {MASK}.',
    ]


def test_masks_very_long_text_with_many_secrets(spark, models):
    docs = make_documents_df(spark, ["é 0123456789abcdef " * 40_000 + "x" * 300_000])
    (row,) = (
        mask_secrets(find_secrets(docs, models))
        .select(F.size("secrets"), "text")
        .collect()
    )
    assert row[0] >= 40_000 and row.text.startswith(f"é {MASK} " * 40_000)


def test_handles_null_ids_duplicate_rows_extra_columns_and_empty_input(spark):
    docs = with_conflicting_columns(
        make_df(spark, DOCS_SCHEMA, *[(None, "a" * 16)] * 2)
    )
    models = train_string_models(generate_training_samples(docs))
    assert (
        rows(mask_secrets(find_secrets(docs, models)), "text", "draw")
        == [(MASK, "extra")] * 2
    )
    assert find_secrets(docs.limit(0), models).count() == 0


def test_query_reports_pattern_spans_without_flagging_prose(spark, medium_dir):
    texts = read_column_by_id(medium_dir, "documents", "text")
    result = queries.secret_scan(spark, medium_dir)
    assert not any(
        keyword in executed_plan(result) for keyword in ("Python", "Arrow", "Exchange")
    )
    for row in result.collect():
        spans = reference_spans(texts.pop(row.doc_id))
        serialized_spans = [":".join(map(str, span)) for span in spans]
        counts = [
            sum(kind == pattern_name for kind, _, _ in spans)
            for pattern_name in PATTERNS
        ]
        assert row[1:5] == (
            *counts,
            hashlib.sha256(",".join(serialized_spans).encode()).hexdigest(),
        )
        assert [
            span
            for span in row.spans.split(",")
            if span and not span.startswith("random")
        ] == serialized_spans
        assert spans or not row.n_random
    assert not texts
