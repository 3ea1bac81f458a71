"""Entry points `(spark, data_dir)` that run each operator with production settings on a directory of Parquet tables.

Tokenizer files are loaded from the directory set in the TOKENIZER_DIR environment variable.
"""

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from txrisk.errors import MissingInputError
from txrisk.llm.line_dedup import remove_repeated_runs
from txrisk.llm.nearest import nearest_neighbours
from txrisk.llm.nn_descent import find_embedding_duplicates
from txrisk.llm.packing import tokenize_and_chunk, pack_pieces
from txrisk.llm.secret_scan import find_secrets
from txrisk.llm.sentence_pieces import encode_pieces
from txrisk.llm.simhash import find_near_duplicates
from txrisk.llm.site_templates import extract_main_text
from txrisk.llm.string_models import generate_training_samples, train_string_models
from txrisk.llm.suffix_tree import score_texts, train_suffix_tree
from txrisk.llm.toxicity import grades_from_flags, score_toxicity, train_toxicity_model
from txrisk.sources import files

PACKING_TOKENIZER = "word_bpe_49k.json"
SENTENCE_PIECE_MODEL = "piece_bpe_32k.model"


def read(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    """Read a Parquet table from `data_dir`."""
    return spark.read.parquet(files.join_path(data_dir, f"{table}.parquet"))


def tokenizer_path(name: str) -> str:
    """Return the path of a tokenizer file under TOKENIZER_DIR."""
    if "TOKENIZER_DIR" not in os.environ:
        raise MissingInputError(f"set TOKENIZER_DIR to the folder that holds {name}")
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def line_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove from each document the runs of lines that occur earlier in the corpus."""
    deduplicated_df = remove_repeated_runs(
        read(spark, data_dir, "documents").select("doc_id", "text")
    )
    return deduplicated_df.select(
        "doc_id", "text", F.size("removed_lines").cast("long").alias("n_removed_lines")
    )


def simhash_near_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's hex SimHash fingerprint and the smallest id among its near duplicates."""
    clustered_df = find_near_duplicates(read(spark, data_dir, "documents"))
    return clustered_df.withColumns(
        {
            "fingerprint": F.lower(F.lpad(F.hex("fingerprint"), 16, "0")),
            "kept": F.col("doc_id").eqNullSafe(F.col("component_id")),
        }
    )


def html_extraction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main text from each HTML page."""
    extracted_df = extract_main_text(
        read(spark, data_dir, "pages").select("page_id", "url", "html")
    )
    return extracted_df.drop("html")


def lm_scoring(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each document's log10 probability under a suffix tree trained with one seventh of them held out."""
    docs = read(spark, data_dir, "documents")
    is_held_out = (F.crc32(F.col("doc_id").cast("string")) % 7).eqNullSafe(2)
    tree = train_suffix_tree(docs.filter(~is_held_out))
    train_tokens = F.lit(tree.tokens).cast("long").alias("train_tokens")
    return score_texts(docs, tree).select(
        "doc_id",
        is_held_out.alias("held_out"),
        "n_tokens",
        "n_known",
        train_tokens,
        "base_score",
        "score",
        "mean_depth",
    )


def secret_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Scan each document for secrets and return counts by kind, a hash of the regex findings, and all spans."""
    docs = read(spark, data_dir, "documents")

    def count_findings(kind: str) -> Column:
        return (
            F.size(F.filter("secrets", lambda span: span.kind == kind))
            .cast("long")
            .alias(f"n_{kind}")
        )

    def format_spans(spans: Column | str) -> Column:
        return F.array_join(
            F.transform(
                spans, lambda span: F.concat_ws(":", span.kind, span.start, span.end)
            ),
            ",",
        )

    return find_secrets(
        docs, train_string_models(generate_training_samples(docs))
    ).select(
        "doc_id",
        *map(count_findings, ("assign", "access", "hex")),
        F.sha2(
            format_spans(F.filter("secrets", lambda span: span.kind != "random")), 256
        ).alias("base_sha256"),
        format_spans("secrets").alias("spans"),
        count_findings("random"),
    )


def toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a toxicity model on the labelled documents and return each document's expected severity and prediction."""
    docs = read(spark, data_dir, "documents").select("doc_id", "text")
    model = train_toxicity_model(
        docs, grades_from_flags(read(spark, data_dir, "labels"))
    )
    return score_toxicity(docs, model).drop("text")


def embedding_near_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each vector's near-duplicate count and the representative kept for its cluster."""
    return find_embedding_duplicates(read(spark, data_dir, "embeddings"))


def nearest_neighbour_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the 20 nearest neighbours of each vector whose id is divisible by 20."""
    embeddings = read(spark, data_dir, "embeddings")
    return nearest_neighbours(embeddings, embeddings.filter(F.col("vec_id") % 20 == 0))


def sequence_packing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack documents into 2,048-token sequences and return each piece's sequence and offset."""
    return build_packing_manifest(read(spark, data_dir, "documents"))


def build_packing_manifest(docs: DataFrame) -> DataFrame:
    """Pack documents, replacing each piece's token ids with a CRC32 checksum."""
    pieces = tokenize_and_chunk(docs, tokenizer_path(PACKING_TOKENIZER))
    return pack_pieces(pieces.withColumn("ids_crc32", F.crc32("ids")).drop("ids"))


def sentence_piece_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return hashes of each document's token ids and decoded text, and the number of bytes its pieces span."""
    encoded_df = encode_pieces(
        read(spark, data_dir, "documents"),
        tokenizer_path(SENTENCE_PIECE_MODEL),
        decode=True,
    )
    spanned_bytes = F.coalesce(
        F.try_element_at("ends", F.lit(-1)) - F.get("starts", 0), F.lit(0)
    ).cast("long")
    return encoded_df.select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.btrim(F.to_json("ids").cast("binary"), F.lit(b"[]")), 256).alias(
            "ids_sha256"
        ),
        F.sha2("decoded", 256).alias("decoded_sha256"),
        spanned_bytes.alias("n_spanned_bytes"),
    )
