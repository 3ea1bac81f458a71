"""Language-model scoring with a probabilistic suffix tree (Ron, Singer and Tishby, 1996).

Each node is a context: the last few tokens. The root is the empty context, a unigram model with add-one
smoothing. Any other context is a candidate if it meets a fixed minimum count, and is retained if its
next-token distribution diverges from that of its parent, which is one token shorter. Each token is
predicted from the longest retained suffix of the preceding tokens.

Distributions are smoothed by discounting with backoff: successors that meet the minimum count keep their
discounted frequency, and all other words share the remaining mass in proportion to the parent's distribution.

Counts cover the full training corpus, and the tree has no size limit. It is stored as a table of n-grams
keyed by 64-bit hashes; a text's score is a sum over its n-grams. The most frequent n-grams (the head) are
broadcast. The rest (the tail) are sharded and looked up with one batched request per shard and block of texts.
"""

import math
from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass
from functools import partial, reduce

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from xxhash import xxh3_64_intdigest

from txrisk.llm.batches import (
    list_array,
    map_texts,
    run_bounds,
    struct_array,
    iter_text_blocks,
)
from txrisk.llm.columns import text_or_empty
from txrisk.llm.key_filter import KeyFilter
from txrisk.operators.joins import join_by_key
from txrisk.operators.skew import get_shuffle_task_count
from txrisk.sources.scratch import (
    materialize,
    materialize_result,
    create_small_dataframe,
)

MAX_BROADCAST_GRAMS = 1_500_000

_ROOT_GRAM = 0
_COUNTING_BLOCK_BYTES = 4 << 20
_TOKENS_PER_BUCKET = 1 << 19

# Few bigrams can be pruned in advance, so they are counted in multiple passes to limit peak shuffle file usage.
_BIGRAM_PASSES = 2

# Approximate number of tree n-grams, and of lookups against them, handled by one task.
_GRAMS_PER_SHARD = 1 << 19
_SHARD_LOOKUPS = 1 << 21

_SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


@dataclass(frozen=True)
class TreeSettings:
    """Hyperparameters for growing, pruning and smoothing the tree.

    Contexts and successors need at least `min_count` occurrences, regardless of corpus size.
    `min_divergence` is in nats per token.
    """

    max_depth: int = 4
    min_count: int = 4
    min_divergence: float = 0.02
    discount: float = 0.75


@dataclass(frozen=True)
class SuffixTree:
    """A fitted tree, materialized as a table of each `gram`'s contribution to a text's log10 probability.

    `count` is the n-gram's number of occurrences in training. `weight` is the root-level term, set for every
    training word and null for longer n-grams. `correction` sums two log terms: the n-gram's backoff weight,
    if it `is_state`, and the gain over the backoff estimate for its last word as a successor.
    """

    settings: TreeSettings
    grams: DataFrame
    tokens: int
    distinct_tokens: int

    @property
    def states(self) -> DataFrame:
        """The retained contexts, excluding the root."""
        return self.grams.where("is_state")


def train_suffix_tree(
    docs: DataFrame, settings: TreeSettings = TreeSettings()
) -> SuffixTree:
    """Fit a tree on full texts. Duplicate rows are all counted, and empty input yields an empty tree.

    Texts are split on ASCII whitespace and ASCII-lowercased, with one end token appended per text.
    A null or empty text consists of only the end token. Contexts never cross text boundaries.
    """
    spark = docs.sparkSession
    texts = docs.select(F.make_valid_utf8(text_or_empty()).alias("text"))
    count = F.col("count")

    def build() -> DataFrame:
        vocabulary = materialize(_count_words(texts))
        num_tokens, vocab_size = _token_totals(vocabulary)
        root = F.lit(_ROOT_GRAM).cast("long")
        root_columns = {
            "context": root,
            "stem": root,
            "chance": (count + 1) / (num_tokens + vocab_size + 1),
        }
        level = vocabulary.where(count >= settings.min_count).withColumns(root_columns)
        levels = []
        for depth in range(1, settings.max_depth + 1):
            gram_counts = _count_successors(
                texts,
                depth,
                KeyFilter.of(level, "gram"),
                num_tokens,
                settings.min_count,
            )
            level = materialize(_with_parent_stats(gram_counts, level))
            level = level.withColumn(
                "chance", (count - settings.discount) / F.col("total")
            )
            levels.append(level)
        return _prune_grams(vocabulary, levels, settings)

    with _eager_shuffle_cleanup(spark):
        grams = materialize_result(spark, build)
    return SuffixTree(
        settings, grams, *_token_totals(grams.where(F.col("weight").isNotNull()))
    )


def score_texts(
    docs: DataFrame, tree: SuffixTree, broadcast_grams: int = MAX_BROADCAST_GRAMS
) -> DataFrame:
    """Return `doc_id`, `n_tokens`, `n_known`, `base_score`, `score` and `mean_depth` for every row.

    `score` is the log10 probability of the whole text under the tree, and `base_score` is that under the
    root's unigram model. `n_known` counts in-vocabulary tokens, and `mean_depth` is the average length of
    the contexts used. Out-of-vocabulary words share one entry in the root's distribution. Null texts are
    scored as empty. Rows with duplicate or null ids are scored like any other.

    Up to `broadcast_grams` n-grams are broadcast and the rest are looked up by shard; the result is the same.
    """
    spark = docs.sparkSession
    max_depth = tree.settings.max_depth
    terms = {
        "n_known": F.col("weight").isNotNull().cast("byte"),
        "weight": F.coalesce("weight", F.lit(0.0)),
        "correction": F.col("correction"),
        # Every suffix of a state is a state, so a context's length equals the number of its suffixes that are states.
        "depth": F.col("is_state").cast("byte"),
    }
    term_names = list(terms)
    in_head = _top_frequency_condition(tree.grams, broadcast_grams)
    head, tail = (
        tree.grams.where(cond).withColumns(terms).select("gram", *term_names)
        for cond in (in_head, ~in_head)
    )

    def build() -> DataFrame:
        head_columns = [column.to_numpy() for column in head.toArrow().columns]
        broadcast_model = spark.sparkContext.broadcast(
            (head_columns, KeyFilter.of(tail, "gram"))
        )

        def score_blocks(blocks: Iterator[pa.Array]) -> Iterator[pa.Array]:
            (keys, *values), tail_filter = broadcast_model.value
            head_index = pd.Index(keys)
            head_terms = dict(zip(term_names, values))
            for texts in blocks:
                yield _score_tokens(
                    _Tokens(texts), max_depth, head_index, head_terms, tail_filter
                )

        schema = ", ".join(
            [
                *(f"{name} double" for name in term_names),
                "n_tokens long",
                "rare array<long>",
            ]
        )
        scored = docs.select(
            "doc_id",
            map_texts(F.make_valid_utf8(text_or_empty()), score_blocks, schema).alias(
                "walk"
            ),
        )
        head_scores = materialize(
            scored.select(
                "doc_id", "walk.*", F.monotonically_increasing_id().alias("row")
            )
        )
        partials = [
            head_scores.drop("rare"),
            _sum_rare_gram_terms(head_scores.select("row", "rare"), tail),
        ]
        sums = [F.sum(name).alias(name) for name in term_names]
        totals = (
            _union_by_name(partials)
            .groupBy("row")
            .agg(*(F.max(col).alias(col) for col in ("doc_id", "n_tokens")), *sums)
        )
        base_score = F.col("weight") - F.col("n_tokens") * math.log10(
            tree.tokens + tree.distinct_tokens + 1
        )
        return totals.select(
            "doc_id",
            "n_tokens",
            F.col("n_known").cast("long"),
            base_score.alias("base_score"),
            (base_score + F.col("correction")).alias("score"),
            (F.col("depth") / F.col("n_tokens")).alias("mean_depth"),
        )

    with _eager_shuffle_cleanup(spark):
        return materialize_result(spark, build)


def _sum_rare_gram_terms(texts: DataFrame, tail: DataFrame) -> DataFrame:
    """Look up the `rare` n-grams of the materialized `texts` in `tail` and sum their terms per `row`.

    With one row per occurrence, per-row shuffle and sort overhead would exceed the payload. Instead, each block
    of texts sends one batched request to each n-gram shard and receives one response with a sum per text.
    """
    spark = texts.sparkSession
    term_names = tail.drop("gram").columns
    output_schema = ", ".join(["row long", *(f"{name} double" for name in term_names)])
    num_lookups = texts.agg(F.sum(F.size("rare"))).first()[0]
    if not num_lookups:
        return create_small_dataframe(spark, [], output_schema)
    num_shards = max(
        spark.sparkContext.defaultParallelism,
        num_lookups // _SHARD_LOOKUPS,
        tail.count() // _GRAMS_PER_SHARD,
    )

    def build_requests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            row_ids = batch["row"].to_numpy()
            grams = batch["rare"].flatten().to_numpy()
            end_offsets = np.cumsum(batch["rare"].value_lengths().to_numpy())
            shard_ids = (grams % num_shards).astype(np.min_scalar_type(num_shards))
            order = np.argsort(shard_ids, kind="stable")
            for start, end in run_bounds(shard_ids[order]):
                positions = order[start:end]
                row_idx, sizes = np.unique(
                    np.searchsorted(end_offsets, positions, "right"), return_counts=True
                )
                payload = _to_single_row_lists(
                    row=row_ids[row_idx],
                    sizes=sizes.astype(np.int32),
                    grams=grams[positions],
                )
                yield pa.record_batch(
                    {
                        "shard": [int(shard_ids[positions[0]])],
                        "block": row_ids[:1],
                        **payload,
                    }
                )

    def lookup_terms(shard_requests: pa.Table, shard_grams: pa.Table) -> pa.Table:
        index = pd.Index(shard_grams["gram"].to_numpy())
        # Missing n-grams get index -1, so append a zero for them to contribute nothing.
        terms = {
            name: np.append(shard_grams[name].to_numpy(), 0) for name in term_names
        }
        sums = {name: [] for name in term_names}
        for sizes, grams in zip(shard_requests["sizes"], shard_requests["grams"]):
            indices = index.get_indexer(grams.values.to_numpy())
            sizes = sizes.values.to_numpy()
            for name, values in terms.items():
                sums[name].append(
                    np.add.reduceat(
                        values[indices], np.cumsum(sizes) - sizes, dtype=np.float64
                    )
                )
        payload = {
            name: pa.array(term_sums, pa.list_(pa.float64()))
            for name, term_sums in sums.items()
        }
        return pa.table(
            {"block": shard_requests["block"], "row": shard_requests["row"], **payload}
        )

    def sum_by_row(responses: pa.Table) -> pa.Table:
        codes, row_ids = pd.factorize(pc.list_flatten(responses["row"]).to_numpy())
        sums = {
            name: np.bincount(codes, pc.list_flatten(responses[name]).to_numpy())
            for name in term_names
        }
        return pa.table({"row": row_ids, **sums})

    requests = texts.mapInArrow(
        build_requests,
        "shard long, block long, row array<long>, sizes array<int>, grams array<long>",
    )
    # An n-gram that was rare in training can still be a hot key during scoring, so salt and replicate skewed shards.
    salt_counts = requests.groupBy("shard").agg(
        F.ceil(F.sum(F.size("grams")) / (2 * _SHARD_LOOKUPS)).alias("parts")
    )
    salt_counts = F.broadcast(materialize(salt_counts))
    salted_requests = requests.join(salt_counts, "shard").withColumn(
        "part", F.pmod(F.xxhash64("block"), "parts")
    )
    shards = tail.withColumn("shard", F.pmod("gram", F.lit(num_shards))).join(
        salt_counts, "shard"
    )
    shards = shards.withColumn(
        "part", F.explode(F.sequence(F.lit(0), F.col("parts") - 1))
    )
    salted_requests, shards = (
        df.drop("parts").groupBy("shard", "part") for df in (salted_requests, shards)
    )
    response_schema = ", ".join(
        [
            "block long, row array<long>",
            *(f"{name} array<double>" for name in term_names),
        ]
    )
    return (
        salted_requests.cogroup(shards)
        .applyInArrow(lookup_terms, response_schema)
        .groupBy("block")
        .applyInArrow(sum_by_row, output_schema)
    )


def _to_single_row_lists(**arrays: np.ndarray) -> dict[str, pa.ListArray]:
    return {name: list_array(values, [len(values)]) for name, values in arrays.items()}


@contextmanager
def _eager_shuffle_cleanup(spark: SparkSession) -> Iterator[None]:
    """Make Spark delete a query's shuffle files once its result is materialized, without waiting for GC."""
    previous_value = spark.conf.get(_SHUFFLE_CLEANUP_CONF)
    spark.conf.set(_SHUFFLE_CLEANUP_CONF, "true")
    try:
        yield
    finally:
        spark.conf.set(_SHUFFLE_CLEANUP_CONF, previous_value)


def _count_words(texts: DataFrame) -> DataFrame:
    def count_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for tokens in _iter_token_blocks(batches):
            yield pa.record_batch(
                list(np.unique(tokens.words, return_counts=True)), ["gram", "count"]
            )

    return (
        texts.mapInArrow(count_blocks, "gram long, count long")
        .groupBy("gram")
        .agg(F.sum("count").alias("count"))
    )


def _token_totals(vocabulary: DataFrame) -> tuple[int, int]:
    num_tokens, vocab_size = vocabulary.agg(F.sum("count"), F.count("*")).first()
    return num_tokens or 0, vocab_size


def _count_successors(
    texts: DataFrame, depth: int, gram_filter: KeyFilter, n_tokens: int, min_count: int
) -> DataFrame:
    """Count each `gram` (a `depth`-token `context` plus a `word`) and keep those with `count` >= `min_count`.

    An n-gram's context and its suffix (all but the first token) occur at least as often as it does, so both are
    in `gram_filter`, built from the previous level. Most counts are 1 and per-row shuffle overhead would far
    exceed the payload, so each block of texts sends one packed array per hash bucket. Suffixes are not shuffled:
    XORing an n-gram's `stem` with any next word gives the suffix of the extended n-gram.
    """
    spark = texts.sparkSession
    broadcast_filter = spark.sparkContext.broadcast(gram_filter)
    num_passes = _BIGRAM_PASSES if depth == 1 else 1
    num_buckets = num_passes * max(
        get_shuffle_task_count(spark), n_tokens // _TOKENS_PER_BUCKET // num_passes
    )

    def count_blocks(
        pass_idx: int, batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        for tokens in _iter_token_blocks(batches):
            suffixes = tokens.words
            for _ in range(depth - 1):
                suffixes = tokens.lengthen(suffixes)
            maybe_frequent = broadcast_filter.value.may_hold(suffixes)
            positions = np.flatnonzero(
                maybe_frequent & np.roll(maybe_frequent, 1) & tokens.reach(depth)
            )
            grams = _extend_grams(suffixes[positions - 1], tokens.words[positions])
            if num_passes > 1:
                in_pass = np.flatnonzero(grams % num_passes == pass_idx)
                positions = positions[in_pass]
                grams = grams[in_pass]
            grams, occurrence_idx, counts = _count_by_key(grams)
            bucket_ids = (grams % num_buckets).astype(np.min_scalar_type(num_buckets))
            order = np.argsort(bucket_ids, kind="stable")
            bucket_ids = bucket_ids[order]
            positions = positions[occurrence_idx[order]]
            payload = np.stack(
                [suffixes[positions - 1], tokens.words[positions], counts[order]]
            )
            if runs := list(run_bounds(bucket_ids)):
                buckets = bucket_ids[[start for start, _ in runs]].astype(np.int64)
                yield pa.record_batch(
                    {
                        "bucket": buckets,
                        "cells": [payload[:, slice(*run)].tobytes() for run in runs],
                    }
                )

    def merge_counts(packed: pa.Table) -> pa.Table:
        blocks = [
            np.frombuffer(payload, np.int64).reshape(3, -1)
            for payload in packed["cells"].to_pylist()
        ]
        contexts, words, counts = np.hstack(blocks)
        grams, occurrence_idx, counts = _count_by_key(
            _extend_grams(contexts, words), counts
        )
        is_frequent = counts >= min_count
        idx = occurrence_idx[is_frequent]
        return pa.table(
            {
                "gram": grams[is_frequent],
                "context": contexts[idx],
                "word": words[idx],
                "count": counts[is_frequent],
            }
        )

    def run_pass(pass_idx: int) -> DataFrame:
        packed = texts.mapInArrow(
            partial(count_blocks, pass_idx), "bucket long, cells binary"
        )
        return packed.groupBy("bucket").applyInArrow(
            merge_counts, "gram long, context long, word long, count long"
        )

    return (
        _union_by_name([materialize(run_pass(i)) for i in range(num_passes)])
        if num_passes > 1
        else run_pass(0)
    )


def _count_by_key(
    keys: np.ndarray, weights: np.ndarray | None = None
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the distinct keys, the index of one occurrence of each, and their (optionally weighted) counts."""
    codes, distinct_keys = pd.factorize(keys)
    occurrence_idx = np.empty(len(distinct_keys), np.int64)
    occurrence_idx[codes] = np.arange(len(keys))
    return distinct_keys, occurrence_idx, np.bincount(codes, weights).astype(np.int64)


def _with_parent_stats(gram_counts: DataFrame, prev_level: DataFrame) -> DataFrame:
    """Add the context's count (`total`), its `parent`, and the word's probability under it (`parent_chance`)."""

    @F.arrow_udf("long")
    def compute_stem(suffixes: pa.Array) -> pa.Array:
        return pa.array(_extend_grams(suffixes.to_numpy(), np.int64(0)))

    totals = prev_level.select("gram", "count", "stem").toDF("context", "total", "stem")
    parent_stats = prev_level.select("gram", "context", "chance").toDF(
        "suffix", "parent", "parent_chance"
    )
    with_suffix = join_by_key(gram_counts, totals, ["context"]).withColumn(
        "suffix", F.col("stem").bitwiseXOR(F.col("word"))
    )
    with_parent = join_by_key(
        with_suffix.drop("stem", "word"), parent_stats, ["suffix"]
    )
    return with_parent.withColumn("stem", compute_stem("suffix")).drop("suffix")


def _prune_grams(
    vocabulary: DataFrame, levels: list[DataFrame], settings: TreeSettings
) -> DataFrame:
    """Keep all words, the contexts that pass the divergence test, their ancestors, and the successors of both.

    The test uses the Kullback-Leibler divergence from the parent, minus a penalty for sampling noise:
    one nat per fitted successor, as in the Akaike information criterion (AIC).
    """
    prob = F.col("chance")
    parent_prob = F.col("parent_chance")
    residual = 1 - F.sum(prob)
    parent_residual = 1 - F.sum(parent_prob)
    divergence = F.sum(prob * F.log(prob / parent_prob)) + residual * F.log(
        residual / parent_residual
    )
    is_divergent = divergence - F.count("*") / F.max("total") >= settings.min_divergence
    stats = [
        *(F.max(name).alias(name) for name in ("parent", "total")),
        F.log10(residual / parent_residual).alias("factor"),
    ]
    correction = (F.log10(prob / parent_prob) - F.col("factor")).alias("correction")

    unigram_columns = {
        "weight": F.log10(F.col("count") + 1),
        "correction": F.lit(0.0),
        "is_state": F.lit(False),
    }
    parts = [vocabulary.withColumns(unigram_columns)]
    states = None
    for level in reversed(levels):
        nodes = level.groupBy("context").agg(*stats, is_divergent.alias("kept"))
        if states is not None:
            ancestors = (
                states.select(F.col("parent").alias("context"))
                .distinct()
                .withColumn("needed", F.lit(True))
            )
            nodes = nodes.join(ancestors, "context", "left").withColumn(
                "kept", F.coalesce("needed", "kept")
            )
        states = materialize(
            nodes.where("kept").select("context", "parent", "total", "factor")
        )
        successors = join_by_key(
            level, states.select("context", "factor"), ["context"], "inner"
        )
        state_grams = states.select("context", "total", "factor", F.lit(True))
        parts.append(
            successors.select(
                "gram", "count", correction, F.lit(False).alias("is_state")
            )
        )
        parts.append(state_grams.toDF("gram", "count", "correction", "is_state"))
    max_aggs = (F.max(name).alias(name) for name in ("count", "weight", "is_state"))
    return (
        _union_by_name(parts)
        .groupBy("gram")
        .agg(*max_aggs, F.sum("correction").alias("correction"))
    )


def _union_by_name(dfs: list[DataFrame]) -> DataFrame:
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def _top_frequency_condition(grams: DataFrame, limit: int) -> Column:
    """Return a predicate on `count` that selects at most `limit` of the most frequent n-grams."""
    for count, num_grams in sorted(
        grams.groupBy("count").agg(F.count("*")).collect(), reverse=True
    ):
        limit -= num_grams
        if limit < 0:
            return F.col("count") > count
    return F.lit(True)


def _score_tokens(
    tokens: "_Tokens",
    max_depth: int,
    head_index: pd.Index,
    terms: dict[str, np.ndarray],
    tail_filter: KeyFilter,
) -> pa.StructArray:
    """Sum the `terms` of each text's head n-grams, and collect the `rare` n-grams that may be in the tail.

    The tree contains every suffix of its n-grams, so a position is dropped at its first definitely absent n-gram.
    """
    num_texts = len(tokens.lengths)
    token_to_text = np.repeat(np.arange(num_texts), tokens.lengths)
    sums = {name: np.zeros(num_texts) for name in terms}
    positions = np.arange(len(token_to_text))
    grams = tokens.words
    rare_grams = []
    for depth in range(max_depth + 1):
        if depth:
            positions = positions[tokens.reach(depth)[positions]]
            grams = tokens.lengthen(grams)
        indices = head_index.get_indexer(grams[positions])
        is_active = indices >= 0
        indices = indices[is_active]
        text_idx = token_to_text[positions[is_active]]
        misses = positions[~is_active]
        for name, values in terms.items():
            sums[name] += np.bincount(text_idx, values[indices], num_texts)
        is_active[~is_active] = is_rare = tail_filter.may_hold(grams[misses])
        rare_grams.append((token_to_text[misses[is_rare]], grams[misses[is_rare]]))
        positions = positions[is_active]
    text_idx, grams = map(np.concatenate, zip(*rare_grams))
    rare_by_text = list_array(
        grams[np.argsort(text_idx, kind="stable")],
        np.bincount(text_idx, minlength=num_texts),
    )
    return struct_array(**sums, n_tokens=tokens.lengths, rare=rare_by_text)


def _extend_grams(contexts: np.ndarray, words: np.ndarray) -> np.ndarray:
    """Hash each context followed by a word into an n-gram key. For the root context, this is the word's own hash."""
    mixed = contexts.view(np.uint64)
    for multiplier in (0xBF58476D1CE4E5B9, 0x94D049BB133111EB):
        mixed = (mixed ^ (mixed >> 31)) * np.uint64(multiplier)
    return mixed.view(np.int64) ^ words


class _Tokens:
    """The token hashes of a block of texts, concatenated into one flat array."""

    def __init__(self, texts: pa.Array):
        # Appending a space produces a trailing empty string, which serves as the end token.
        padded = pc.ascii_ltrim_whitespace(
            pc.binary_join_element_wise(pc.ascii_lower(texts), "", " ")
        )
        token_lists = pc.ascii_split_whitespace(padded)
        encoded = token_lists.flatten().dictionary_encode()
        distinct_words = encoded.dictionary.cast(pa.binary()).to_numpy(
            zero_copy_only=False
        )
        word_hashes = np.fromiter(
            map(xxh3_64_intdigest, distinct_words), np.uint64
        ).view(np.int64)
        self.words = word_hashes[encoded.indices.to_numpy()]
        self.lengths = token_lists.value_lengths().to_numpy().astype(np.int64)
        self._starts = np.cumsum(self.lengths) - self.lengths
        self._position = np.arange(len(self.words)) - np.repeat(
            self._starts, self.lengths
        )

    def lengthen(self, grams: np.ndarray) -> np.ndarray:
        """Given the n-grams ending at each position, return the (n+1)-grams ending at each position.

        Each text is preceded by an end token (the first by wraparound), which doubles as its start marker.
        """
        return _extend_grams(np.roll(grams, 1), self.words)

    def reach(self, depth: int) -> np.ndarray:
        """Return a mask of the positions that have `depth` tokens of context within their own text."""
        return self._position >= depth - 1


def _iter_token_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[_Tokens]:
    return map(
        _Tokens,
        iter_text_blocks((batch["text"] for batch in batches), _COUNTING_BLOCK_BYTES),
    )
