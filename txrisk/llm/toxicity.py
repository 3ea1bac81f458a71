"""Toxicity grading with an ordinal regression on words and word stems.

Spark takes a bounded sample of the labelled documents and selects the terms that occur mostly in the
toxic ones. `ordinal` fits their weights. Scoring is a single pass over the full texts with no shuffle.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from txrisk.errors import InvalidInputError
from txrisk.llm.batches import block_bounds, list_array, map_texts, struct_array
from txrisk.llm.columns import text_or_empty, with_struct_fields
from txrisk.llm.ordinal import SparseRows, exceedance_probabilities, fit_cumulative_link
from txrisk.operators.sampling import with_margin
from txrisk.sources.scratch import materialize, scratch_scope

DOCUMENTS_PER_GRADE = 10_000
MAX_GRADES = 12
MAX_TERMS = 4_096
L1_PENALTY = 0.3
REJECT_THRESHOLD = 0.5

# A word's terms are the word itself and its prefixes of these lengths, so inflected forms share terms.
_STEM_LENGTHS = (3, 4, 5, 6, 7, 8)

# A candidate term must be at least this many times as frequent in toxic documents as in the others.
_MIN_LIFT = 4.0

_COUNTING_BLOCK_BYTES = 1 << 20


@dataclass(frozen=True)
class ToxicityModel:
    """Ordinal regression model with one weight per term and a threshold between adjacent grades."""

    terms: list[str]
    weights: np.ndarray
    thresholds: np.ndarray
    grades: np.ndarray


def grades_from_flags(labels: DataFrame) -> DataFrame:
    """Convert boolean `toxic` labels to grades 0 and 1."""
    return labels.select("doc_id", F.col("toxic").cast("int").alias("grade"))


def train_toxicity_model(
    docs: DataFrame,
    grades: DataFrame,
    documents_per_grade: int = DOCUMENTS_PER_GRADE,
    max_terms: int = MAX_TERMS,
    l1_penalty: float = L1_PENALTY,
) -> ToxicityModel:
    """Train on up to `documents_per_grade` documents of each grade, with up to `max_terms` features.

    `grades` maps each `doc_id` to an integer `grade` (0 is harmless), with at most `MAX_GRADES` distinct
    values. Labels with a null or no matching document are ignored. Duplicate ids and texts are
    deduplicated, keeping the highest grade; if an id has several texts, the longest is used. With only one
    grade, the model always predicts it; with none, it predicts 0. Sampled documents are weighted by the
    inverse sampling rate of their grade, so the model learns the class priors of the full label set.

    Binary labels (only grades 0 and 1) carry no severity information. In that case an initial fit
    identifies the toxic terms, and toxic documents scoring above their median are relabelled as grade 2.
    """
    with scratch_scope(docs.sparkSession):
        sample, weight_by_grade = _sample_labelled_docs(
            docs, grades, documents_per_grade
        )
        grade_counts = dict(sample.groupBy("grade").count().collect())
        distinct_grades = np.array(sorted(grade_counts) or [0])
        if len(distinct_grades) == 1:
            return ToxicityModel([], np.zeros(0), np.zeros(0), distinct_grades)
        terms = _select_top_terms(sample, grade_counts, max_terms)
        features, sample_grades = _collect_features(sample, terms)
    sample_weights = np.array([weight_by_grade[grade] for grade in sample_grades])
    if distinct_grades.tolist() == [0, 1]:
        binary_weights, _ = fit_cumulative_link(
            features, sample_grades, l1_penalty, sample_weights
        )
        features, scores = features.only(binary_weights > 0), features.times(
            binary_weights
        )
        sample_grades = sample_grades * (
            1 + (scores > np.median(scores[sample_grades == 1]))
        )
    distinct_grades, levels = np.unique(sample_grades, return_inverse=True)
    weights, thresholds = fit_cumulative_link(
        features, levels, l1_penalty, sample_weights
    )
    nonzero_indices = np.flatnonzero(weights)
    return ToxicityModel(
        [terms[i] for i in nonzero_indices],
        weights[nonzero_indices],
        thresholds,
        distinct_grades,
    )


def score_toxicity(
    docs: DataFrame, model: ToxicityModel, reject_threshold: float = REJECT_THRESHOLD
) -> DataFrame:
    """Add `severity` (expected grade), `grade` (most likely grade), `toxic_probability` and `is_toxic`.

    `toxic_probability` is P(grade > 0), and a document is toxic if it is at least `reject_threshold`.
    Each row is scored independently on its full text, so duplicate rows are preserved. A null or empty
    text has no features and gets the lowest possible severity. Ties between grades go to the lower one.
    """

    def score_blocks(blocks: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in blocks:
            exceedance = exceedance_probabilities(
                _build_log_count_features(texts, model.terms).times(model.weights),
                model.thresholds,
            )
            grade_probs = -np.diff(exceedance, prepend=1.0, append=0.0)
            toxic_probs = grade_probs[:, model.grades > 0].sum(axis=1)
            yield struct_array(
                severity=(grade_probs * model.grades).sum(axis=1),
                grade=model.grades[grade_probs.argmax(axis=1)].astype(np.int32),
                toxic_probability=toxic_probs,
                is_toxic=toxic_probs >= reject_threshold,
            )

    output_schema = (
        "severity double, grade int, toxic_probability double, is_toxic boolean"
    )
    return with_struct_fields(
        docs, map_texts(F.make_valid_utf8(text_or_empty()), score_blocks, output_schema)
    )


def _sample_labelled_docs(
    docs: DataFrame, grades: DataFrame, documents_per_grade: int
) -> tuple[DataFrame, dict[int, float]]:
    """Return a materialised stratified sample of `text` and `grade`, and each grade's sample weight."""
    labels = materialize(
        grades.select("doc_id", "grade")
        .dropna()
        .groupBy("doc_id")
        .agg(F.max("grade").alias("grade"))
    )
    grade_counts = labels.groupBy("grade").count().take(MAX_GRADES + 1)
    if len(grade_counts) > MAX_GRADES:
        raise InvalidInputError(
            f"labels may have at most {MAX_GRADES} different grades"
        )
    sample_key = F.pmod(F.xxhash64("doc_id"), F.lit(1 << 53)) / 2.0**53
    sampled_labels = labels.limit(0)
    for grade, count in grade_counts:
        candidates = labels.filter(
            (F.col("grade") == grade)
            & (sample_key < with_margin(documents_per_grade) / count)
        )
        sampled_labels = sampled_labels.union(
            candidates.orderBy(sample_key).limit(documents_per_grade)
        )
    texts = docs.select(
        "doc_id", F.make_valid_utf8(text_or_empty()).alias("text")
    ).join(F.broadcast(sampled_labels), "doc_id")
    # An id can have any number of texts, so keep one per id to bound the sample size.
    row_number = F.row_number().over(
        Window.partitionBy("doc_id").orderBy(F.desc(F.length("text")), "text")
    )
    sample = (
        texts.withColumn("place", row_number)
        .filter("place = 1")
        .groupBy("text")
        .agg(F.max("grade").alias("grade"))
    )
    return materialize(sample), {
        grade: max(count / documents_per_grade, 1.0) for grade, count in grade_counts
    }


def _select_top_terms(
    sample: DataFrame, grade_counts: dict[int, int], max_terms: int
) -> list[str]:
    """Return the terms most strongly associated with grades above the lowest, ranked by G statistic."""
    min_grade = min(grade_counts)

    def count_documents(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start, end in block_bounds(batch["text"], _COUNTING_BLOCK_BYTES):
                terms, doc_indices, term_indices, _ = _count_terms(
                    batch["text"][start:end]
                )
                is_toxic = (batch["grade"][start:end].to_numpy() > min_grade)[
                    doc_indices
                ]
                toxic, harmless = (
                    np.bincount(term_indices[mask], minlength=len(terms))
                    for mask in (is_toxic, ~is_toxic)
                )
                yield pa.record_batch(
                    {"term": terms, "toxic": toxic, "harmless": harmless}
                )

    partial_counts = sample.mapInArrow(
        count_documents, "term string, toxic long, harmless long"
    )
    counts = partial_counts.groupBy("term").agg(
        F.sum("toxic").alias("toxic"), F.sum("harmless").alias("harmless")
    )
    toxic = F.col("toxic")
    harmless = F.col("harmless")
    harmless_prior = grade_counts[min_grade] / sum(grade_counts.values())
    g_statistic = sum(
        F.when(
            observed > 0, observed * F.log(observed / ((toxic + harmless) * prior))
        ).otherwise(0.0)
        for observed, prior in ((toxic, 1 - harmless_prior), (harmless, harmless_prior))
    )
    candidates = counts.filter(
        (toxic > 1)
        & (toxic * harmless_prior >= _MIN_LIFT * harmless * (1 - harmless_prior))
    )
    return [
        row.term
        for row in candidates.orderBy(g_statistic.desc(), "term")
        .limit(max_terms)
        .collect()
    ]


def _collect_features(
    sample: DataFrame, terms: list[str]
) -> tuple[SparseRows, np.ndarray]:
    def featurize_blocks(blocks: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in blocks:
            features = _build_log_count_features(texts, terms)
            lengths = np.bincount(features.rows, minlength=len(texts))
            yield struct_array(
                columns=list_array(features.columns, lengths),
                values=list_array(features.values, lengths),
            )

    featurized = with_struct_fields(
        sample,
        map_texts(
            F.col("text"), featurize_blocks, "columns array<long>, values array<double>"
        ),
    )
    table = featurized.withColumn("text", F.xxhash64("text")).toArrow().sort_by("text")
    columns = table["columns"].combine_chunks()
    values = table["values"].combine_chunks()
    coo_arrays = (
        array.to_numpy()
        for array in (
            columns.value_parent_indices(),
            columns.flatten(),
            values.flatten(),
        )
    )
    return SparseRows(*coo_arrays, (len(table), len(terms))), table["grade"].to_numpy()


def _build_log_count_features(texts: pa.Array, terms: list[str]) -> SparseRows:
    """Return a sparse document-term matrix of log(1 + count)."""
    _, doc_indices, term_indices, counts = _count_terms(
        texts, pa.array(terms, pa.string())
    )
    return SparseRows(
        doc_indices, term_indices, np.log1p(counts), (len(texts), len(terms))
    )


def _count_terms(
    texts: pa.Array, terms: pa.Array | None = None
) -> tuple[pa.Array, np.ndarray, np.ndarray, np.ndarray]:
    """Return the vocabulary (all terms by default) and COO arrays of document index, term index and count."""
    tokens = pc.ascii_split_whitespace(texts)
    encoded = tokens.flatten().dictionary_encode()
    # Lowercase and split on punctuation only once per distinct token.
    words_by_token = pc.split_pattern_regex(
        pc.utf8_lower(encoded.dictionary), r"[^\pL\pM\pN]+"
    )
    words = words_by_token.flatten()
    terminated_words = pc.binary_join_element_wise(words, "", " ")
    stems = [pc.utf8_slice_codeunits(words, 0, length) for length in _STEM_LENGTHS]
    candidates = pa.concat_arrays([terminated_words, *stems])
    terms = candidates.unique() if terms is None else terms

    term_indices = (
        pc.index_in(candidates, terms)
        .fill_null(-1)
        .to_numpy()
        .reshape(1 + len(stems), len(words))
        .T
    )
    is_valid = (term_indices >= 0) & (
        pc.utf8_length(words).to_numpy()[:, None] >= (1, *_STEM_LENGTHS)
    )
    token_indices = np.repeat(
        words_by_token.value_parent_indices().to_numpy(), is_valid.sum(axis=1)
    )
    terms_by_token = list_array(
        term_indices[is_valid],
        np.bincount(token_indices, minlength=len(encoded.dictionary)),
    )
    occurrences = terms_by_token.take(encoded.indices)
    doc_indices = tokens.value_parent_indices().to_numpy()[
        occurrences.value_parent_indices().to_numpy()
    ]
    flat_indices, counts = np.unique(
        doc_indices * len(terms) + occurrences.flatten().to_numpy(), return_counts=True
    )
    return terms, *np.divmod(flat_indices, max(len(terms), 1)), counts
