"""Five-stage pipeline that turns raw documents into packed training sequences.

Each stage takes `(spark, docs, sf_dir)`: the session, the previous stage's output, and the input
table directory. All stages except the last preserve the input columns.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from txrisk.llm.line_dedup import remove_repeated_runs
from txrisk.llm.queries import build_packing_manifest, read
from txrisk.llm.secret_scan import find_secrets, mask_secrets
from txrisk.llm.simhash import drop_near_duplicates
from txrisk.llm.string_models import generate_training_samples, train_string_models
from txrisk.llm.toxicity import grades_from_flags, score_toxicity, train_toxicity_model
from txrisk.sources.scratch import IterationCheckpoint


def filter_toxic_documents(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents flagged by a model trained on the labelled data in `sf_dir`. Keep all if no label is toxic."""
    model = train_toxicity_model(
        read(spark, sf_dir, "documents"),
        grades_from_flags(read(spark, sf_dir, "labels")),
    )
    return (
        score_toxicity(_nest_original_row(docs), model)
        .filter(~F.col("is_toxic"))
        .select("original.*")
    )


def dedup_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove later occurrences of repeated line runs. All rows are kept, even if emptied; null text stays null."""
    return _restore_rows_with_text(
        remove_repeated_runs(_nest_original_row(docs, "text")), docs
    )


def dedup_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one row per near-duplicate group. Null and empty texts form a single group."""
    return drop_near_duplicates(docs)


def redact_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Mask all detected secrets. All rows are kept; null texts and texts without secrets are unchanged."""
    models = train_string_models(generate_training_samples(docs))
    return _restore_rows_with_text(
        mask_secrets(find_secrets(_nest_original_row(docs, "text"), models)), docs
    )


def pack_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Assign each document chunk a sequence and offset. Null text is encoded as a single EOS token."""
    return build_packing_manifest(docs)


STAGES = [
    ("toxicity", filter_toxic_documents),
    ("line_dedup", dedup_lines),
    ("simhash_near_dedup", dedup_documents),
    ("secret_scan", redact_secrets),
    ("sequence_packing", pack_documents),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in `sf_dir` and return the packing manifest, which is empty for empty input.

    Each stage's output is written as Parquet to the shared checkpoint directory, so losing an executor
    only reruns its own tasks. A checkpoint is released once the next one has been written.
    """
    docs, checkpoint = read(spark, sf_dir, "documents"), IterationCheckpoint(spark)
    for _, stage in STAGES:
        docs = checkpoint.advance(lambda: stage(spark, docs, sf_dir))
    return docs


def _nest_original_row(docs: DataFrame, *cleared_columns: str) -> DataFrame:
    """Select the ID and text, nesting the row in an `original` struct to avoid name collisions with operator output."""
    original = F.struct("*")
    for name in cleared_columns:
        original = original.withField(name, F.lit(""))
    return docs.select("doc_id", "text", original.alias("original"))


def _restore_rows_with_text(edited_df: DataFrame, docs: DataFrame) -> DataFrame:
    """Return the original rows with the edited text, recomputing `n_chars` if that column exists."""
    restored_df = edited_df.select(
        F.col("original").withField("text", F.col("text")).alias("row")
    ).select("row.*")
    return (
        restored_df.withColumn("n_chars", F.length("text").cast("long"))
        if "n_chars" in docs.columns
        else restored_df
    )
