"""Tests for the pipeline stages on a corpus with injected cases. The insults and the credential are fake."""

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from tests.frames import make_df, rows
from tests.llm.corpus import DOCS_SCHEMA, random_text, with_conflicting_columns
from txrisk.llm.secret_scan import MASK
from txrisk.sources.scratch import materialize

PASSAGE = random_text(100, 60)
LONG = random_text(101, 30_000)
CLEAN_DOCS = [(doc_id, random_text(doc_id, 40)) for doc_id in range(20)]
TOXIC_DOCS = [
    (doc_id, f"{random_text(doc_id, 40)} you grumple, grumple")
    for doc_id in range(20, 31)
]
INJECTED_DOCS = [
    (40, f"first\n{PASSAGE}"),
    (41, f"{PASSAGE}\nsecond"),
    (42, LONG),
    (43, LONG + " more"),
    (44, 'set token = "made-up-for-the-test" here'),
    (45, None),
    (46, ""),
    (47, "twice"),
    (47, "twice"),
    (None, "without an id"),
]


def write_corpus(spark, data_dir, records):
    docs = make_df(spark, DOCS_SCHEMA, *records).withColumns(
        {"lang": F.lit("en"), "n_chars": F.length("text").cast("long")}
    )
    with_conflicting_columns(docs).write.parquet(f"{data_dir}/documents.parquet")
    labels = make_df(
        spark,
        "doc_id long, toxic int",
        *((doc_id, int(doc_id >= 20)) for doc_id in range(30)),
    )
    labels.write.parquet(f"{data_dir}/labels.parquet")
    return str(data_dir)


def test_each_stage_changes_only_its_target_rows(spark, tmp_path):
    data_dir = write_corpus(spark, tmp_path, CLEAN_DOCS + TOXIC_DOCS + INJECTED_DOCS)
    docs, changes = spark.read.parquet(f"{data_dir}/documents.parquet"), []
    for _, stage in corpus_pipeline.STAGES[:-1]:
        result = materialize(stage(spark, docs, data_dir))
        before, after = (set(rows(df, "doc_id", "text")) for df in (docs, result))
        changes.append(({doc_id for doc_id, _ in before - after}, after - before))
        assert result.dtypes == docs.dtypes
        assert result.filter(
            "NOT n_chars <=> length(text) OR is_toxic != 'extra' OR secrets != 'extra'"
        ).isEmpty()
        docs = result
    assert changes == [
        ({doc_id for doc_id, _ in TOXIC_DOCS}, set()),
        ({41}, {(41, "second")}),
        ({43, 46}, set()),
        ({44}, {(44, f'set {MASK}" here')}),
    ]
    packed_df = corpus_pipeline.run(spark, data_dir)
    assert rows(packed_df.filter("piece = 0"), "doc_id") == rows(
        docs.select("doc_id").distinct()
    )


def test_filters_toxic_documents_from_unlabelled_batch(spark, tmp_path):
    batch_df = make_df(
        spark,
        DOCS_SCHEMA,
        (900, random_text(900, 40)),
        (901, f"{random_text(901, 40)} you grumple, grumple"),
    )
    filtered_df = corpus_pipeline.filter_toxic_documents(
        spark, batch_df, write_corpus(spark, tmp_path, CLEAN_DOCS + TOXIC_DOCS)
    )
    assert rows(filtered_df, "doc_id") == [(900,)]


@pytest.mark.parametrize("records", [[], [(None, None)]])
def test_handles_empty_or_all_null_corpus(spark, tmp_path, records):
    assert corpus_pipeline.run(
        spark, write_corpus(spark, tmp_path, records)
    ).count() == len(records)
