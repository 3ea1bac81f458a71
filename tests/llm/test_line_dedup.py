"""Tests for line deduplication against a brute-force reference. All texts are synthetic."""

import random

import pytest

from tests.frames import executed_plan, make_df, rows
from tests.llm.corpus import (
    DOCS_SCHEMA,
    EDGE_CASE_TEXTS,
    make_documents_df,
    random_text,
    read_column_by_id,
    with_conflicting_columns,
)
from txrisk.llm import queries
from txrisk.llm.columns import WHITE_SPACE
from txrisk.llm.line_dedup import _RunThreshold, _winnow, remove_repeated_runs


def brute_force(texts, min_lines=3, min_words=50):
    """Deduplicate by checking every run of consecutive non-blank lines, at every length."""
    seen, results = set(), []
    for text in texts:
        lines = (text or "").split("\n")
        non_blank_lines = [
            (line_no, line.strip(WHITE_SPACE))
            for line_no, line in enumerate(lines)
            if line.strip(WHITE_SPACE)
        ]
        removed = set()
        for start in range(len(non_blank_lines)):
            run, word_count = (), 0
            for line_no, line in non_blank_lines[start:]:
                run = (*run, line)
                word_count = word_count + len(line.encode().split())
                if (len(run) >= min_lines or word_count >= min_words) and run in seen:
                    removed.update(range(non_blank_lines[start][0], line_no + 1))
                seen.add(run)
        results.append(
            text
            and "\n".join(
                line for line_no, line in enumerate(lines) if line_no not in removed
            )
        )
    return results


def dedup_texts(docs, **kwargs):
    return [
        text for _, text in rows(remove_repeated_runs(docs, **kwargs), "doc_id", "text")
    ]


def test_removes_later_duplicate_runs_and_keeps_short_repeats(spark):
    texts = ["a\nb\nc\nd", "x\n a\r\n\nb\nc\nd\ny", "a\nb\nz\nc\nd", "a\nb\nc\nd"]
    result = rows(remove_repeated_runs(make_documents_df(spark, texts)))
    assert result == [
        (0, texts[0], []),
        (1, "x\ny", [1, 2, 3, 4, 5]),
        (2, texts[2], []),
        (3, "", [0, 1, 2, 3]),
    ]


def test_single_line_counts_as_run_at_fifty_words(spark):
    long_line = random_text(1, 50)
    short_line = random_text(2, 49)
    texts = [f"{long_line}\na\n{short_line}", f"{short_line}\nb\n{long_line}\nc"]
    assert dedup_texts(make_documents_df(spark, texts)) == [
        texts[0],
        f"{short_line}\nb\nc",
    ]


@pytest.mark.parametrize(
    ("min_lines", "min_words"), [(3, 50), (1, 50), (4, 7), (6, 1_000)]
)
def test_random_corpora_with_few_distinct_lines_match_brute_force(
    spark, min_lines, min_words
):
    rng = random.Random(min_lines)
    lines = ["", "  ", *(random_text(seed, seed + 1) for seed in range(7))]
    texts = [
        "\n".join(rng.choices(lines, k=rng.randrange(25))) for _ in range(60)
    ] + EDGE_CASE_TEXTS
    result = dedup_texts(
        make_documents_df(spark, texts).repartition(5),
        min_lines=min_lines,
        min_words=min_words,
    )
    assert result == brute_force(texts, min_lines, min_words)


def test_winnowing_covers_every_window_at_expected_density(spark):
    docs = make_documents_df(spark, ["\n".join(map(str, range(900)))])
    selected = sorted(
        row.around[row.before].number
        for row in _winnow(docs, _RunThreshold(8, 1_000)).collect()
    )
    assert (
        max(
            current - previous
            for previous, current in zip([-1, *selected], [*selected, 900])
        )
        <= 8
    )
    assert len(selected) == pytest.approx(900 * 2 / 9, rel=0.2)


def test_handles_null_and_duplicate_ids(spark):
    run = "a\nb\nc"
    docs = make_df(
        spark,
        DOCS_SCHEMA,
        (None, run),
        (7, run),
        (7, run),
        (8, f"{run}\nx"),
        (8, f"y\n{run}"),
        (None, None),
    )
    expected = [(None, None), (None, ""), (7, run), (7, run), (8, "x"), (8, "y")]
    assert rows(remove_repeated_runs(docs), "doc_id", "text") == expected


def test_deduplicates_very_long_text(spark):
    text = "\n".join(f"line {line_no}" for line_no in range(60_000))
    assert dedup_texts(make_documents_df(spark, [text, text + "\nend"])) == [
        text,
        "end",
    ]


def test_preserves_extra_columns_and_handles_empty_input(spark):
    docs = with_conflicting_columns(make_documents_df(spark, ["a\nb\nc"] * 2))
    result = remove_repeated_runs(docs)
    assert result.columns == docs.columns
    assert rows(result, "text", "owner", "numbers") == [
        ("", "extra", "extra"),
        ("a\nb\nc", "extra", "extra"),
    ]
    assert remove_repeated_runs(docs.limit(0)).count() == 0


def test_query_matches_brute_force_without_python_udfs(spark, small_dir):
    texts = dict(sorted(read_column_by_id(small_dir, "documents", "text").items()))
    result = queries.line_dedup(spark, small_dir)
    assert rows(result, "doc_id", "text") == list(
        zip(texts, brute_force(texts.values()))
    )
    assert not any(
        keyword in executed_plan(result) for keyword in ("Python", "Arrow", "Pandas")
    )
