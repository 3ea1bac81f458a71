"""Tests for ordinal regression and toxicity grading. The toxic words are synthetic."""

import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from tests.frames import make_df, rows
from tests.llm.corpus import (
    DOCS_SCHEMA,
    EDGE_CASE_TEXTS,
    make_documents_df,
    random_text,
    with_conflicting_columns,
)
from txrisk.llm import queries
from txrisk.llm.ordinal import SparseRows, fit_cumulative_link
from txrisk.llm.toxicity import grades_from_flags, score_toxicity, train_toxicity_model

GRADES_SCHEMA = "doc_id long, grade int"
TOXIC_STEMS_BY_GRADE = {1: "grumpl", 2: "snarkl", 3: "vilifr"}


def make_graded_text(seed, grade):
    suffix = "".join(random.Random(seed).choices("aeiou", k=3))
    insult = f' "{TOXIC_STEMS_BY_GRADE[grade].title()}{suffix}!" ' if grade else " "
    return random_text(seed, 20, 200) + insult + random_text(-seed, 20, 200)


@pytest.fixture(scope="module")
def model(spark):
    docs_df = make_documents_df(spark, [make_graded_text(i, i % 4) for i in range(400)])
    labels = [(i, i % 4) for i in range(400)] + [(None, 3), (0, None), (3, 0), (999, 9)]
    return train_toxicity_model(
        with_conflicting_columns(docs_df),
        make_df(spark, GRADES_SCHEMA, *labels),
        documents_per_grade=80,
    )


def test_fit_recovers_known_weights_and_thresholds():
    rng = np.random.default_rng(1)
    dense = (rng.random((30_000, 4)) < 0.3) * rng.uniform(0.5, 2, (30_000, 4))
    levels = np.searchsorted(
        [0.5, 2.0, 4.0], dense @ [2.0, 1.0, 0.5, 0.0] + rng.logistic(size=len(dense))
    )
    weights, thresholds = fit_cumulative_link(
        SparseRows(*dense.nonzero(), dense[dense > 0], dense.shape), levels, 0.1
    )
    assert weights == pytest.approx([2.0, 1.0, 0.5, 0.0], abs=0.06)
    assert thresholds == pytest.approx([0.5, 2.0, 4.0], abs=0.08)


def test_predicts_grade_and_severity_for_unseen_texts(spark, model):
    assert (
        model.grades.tolist() == [0, 1, 2, 3] and (np.diff(model.thresholds) > 0).all()
    )
    docs_df = make_documents_df(
        spark, [make_graded_text(1_000 + i, i % 4) for i in range(40)]
    )
    scored = rows(
        score_toxicity(docs_df, model), "doc_id", "severity", "grade", "is_toxic"
    )
    for doc_id, severity, grade, is_toxic in scored:
        assert (severity, grade, is_toxic) == (
            pytest.approx(doc_id % 4, abs=0.3),
            doc_id % 4,
            doc_id % 4 > 0,
        )


def test_edge_case_texts_are_non_toxic_and_long_text_is_not_truncated(spark, model):
    texts = [*EDGE_CASE_TEXTS, "?!", "filler " * 500_000 + make_graded_text(1, 3)]
    predictions = rows(
        score_toxicity(make_documents_df(spark, texts), model), "doc_id", "is_toxic"
    )
    assert [is_toxic for _, is_toxic in predictions] == [False] * (len(texts) - 1) + [
        True
    ]


def test_handles_null_ids_duplicates_extra_columns_and_empty_input(spark, model):
    docs_df = with_conflicting_columns(
        make_df(spark, DOCS_SCHEMA, *[(None, make_graded_text(1, 2))] * 2)
    )
    assert rows(score_toxicity(docs_df, model), "grade", "fields") == [(2, "extra")] * 2
    assert score_toxicity(docs_df.limit(0), model).count() == 0


@pytest.mark.parametrize(
    ("labels", "severity"),
    [([], 0), ([(0, 0)], 0), ([(0, 2)], 2), ([(0, 0), (1, 0), (2, 0), (3, 1)], 0.25)],
)
def test_predicts_mean_grade_when_labels_are_uninformative(spark, labels, severity):
    docs_df = make_documents_df(spark, ["a", "b", None, "d"])
    scored_df = score_toxicity(
        docs_df, train_toxicity_model(docs_df, make_df(spark, GRADES_SCHEMA, *labels))
    )
    assert rows(scored_df, "severity") == [(pytest.approx(severity),)] * 4


@pytest.mark.parametrize("documents_per_grade", [50, 200])
def test_downsampling_preserves_toxic_base_rate(spark, documents_per_grade):
    docs_df = make_documents_df(spark, [str(i) for i in range(1_000)])
    labels_df = make_df(
        spark, GRADES_SCHEMA, *((i, int(i % 10 == 0)) for i in range(1_000))
    )
    scored_df = score_toxicity(
        make_documents_df(spark, ["plain"]),
        train_toxicity_model(docs_df, labels_df, documents_per_grade),
    )
    assert rows(scored_df, "toxic_probability", "is_toxic") == [
        (pytest.approx(0.1), False)
    ]


def test_duplicate_doc_ids_count_as_one_sample(spark):
    duplicate_ids_df = spark.range(3_000).select(
        F.lit(3).cast("long"), F.format_string("text %d", "id")
    )
    docs_df = make_documents_df(spark, ["a", "b", "c"])
    model = train_toxicity_model(
        docs_df.union(duplicate_ids_df),
        make_df(spark, GRADES_SCHEMA, (0, 0), (1, 0), (2, 0), (3, 1)),
    )
    assert model.terms == []
    assert (
        rows(score_toxicity(docs_df, model), "severity") == [(pytest.approx(0.25),)] * 3
    )


def test_flags_yield_three_grades_that_generalize_to_held_out_documents(
    spark, medium_dir
):
    docs_df, labels_df = (
        queries.read(spark, medium_dir, table) for table in ("documents", "labels")
    )
    is_held_out = F.col("doc_id") % 3 == 0
    model = train_toxicity_model(
        docs_df, grades_from_flags(labels_df.filter(~is_held_out))
    )
    eval_df = score_toxicity(docs_df, model).join(
        labels_df.filter(is_held_out), "doc_id"
    )
    flagged_rate_by_label = dict(
        rows(eval_df.groupBy("toxic").agg(F.avg(F.col("is_toxic").cast("int"))))
    )
    assert model.grades.tolist() == [0, 1, 2]
    assert flagged_rate_by_label[1] >= 0.65 and flagged_rate_by_label[0] <= 0.02


def test_query_scores_every_document(spark, small_dir):
    docs_df = queries.read(spark, small_dir, "documents")
    assert rows(queries.toxicity(spark, small_dir), "doc_id") == rows(docs_df, "doc_id")
