"""Tests for the suffix tree against a dict-based reference implementation. All texts are synthetic."""

import math
import random
import zlib
from collections import Counter, defaultdict
from functools import cache

import pytest

from tests.frames import make_df, rows
from tests.llm.corpus import (
    DOCS_SCHEMA,
    EDGE_CASE_TEXTS,
    make_documents_df,
    random_text,
    read_column_by_id,
    with_conflicting_columns,
)
from txrisk.llm import key_filter, queries
from txrisk.llm.suffix_tree import TreeSettings, score_texts, train_suffix_tree

END_TOKEN = b""


def tokenize(text):
    return [*(text or "").encode().lower().split(), END_TOKEN]


class ReferenceSuffixTree:
    def __init__(self, texts, settings):
        self.settings = settings
        self.after = defaultdict(Counter)
        for text in texts:
            for history, token in self.steps(text):
                for start in range(len(history) + 1):
                    self.after[history[start:]][token] += 1
        self.total = self.after[()].total()
        self.fitted = cache(self._fitted)
        divergent_contexts = [
            context for context in self.after if context and self._diverges(context)
        ]
        self.states = {
            context[start:]
            for context in divergent_contexts
            for start in range(len(context))
        }

    def steps(self, text):
        tokens = [END_TOKEN, *tokenize(text)]
        return [
            (tuple(tokens[max(i - self.settings.max_depth, 0) : i]), tokens[i])
            for i in range(1, len(tokens))
        ]

    def chance(self, context, token):
        if not context:
            return (self.after[()][token] + 1) / (self.total + len(self.after[()]) + 1)
        probs, backoff_weight = self.fitted(context)
        return probs.get(token) or backoff_weight * self.chance(context[1:], token)

    def state(self, history):
        return (
            history
            if not history or history in self.states
            else self.state(history[1:])
        )

    def scores(self, text):
        steps = self.steps(text)
        return (
            len(steps),
            sum(token in self.after[()] for _, token in steps),
            sum(math.log10(self.chance((), token)) for _, token in steps),
            sum(
                math.log10(self.chance(self.state(history), token))
                for history, token in steps
            ),
            sum(len(self.state(history)) for history, _ in steps) / len(steps),
        )

    def _fitted(self, context):
        counts = self.after[context]
        total = self.after[context].total()
        min_count = self.settings.min_count
        probs = {
            token: (count - self.settings.discount) / total
            for token, count in counts.items()
            if count >= min_count
        }
        return probs, (1 - sum(probs.values())) / (
            1 - sum(self.chance(context[1:], token) for token in probs)
        )

    def _diverges(self, context):
        total = self.after[context].total()
        if total < self.settings.min_count:
            return False
        probs, backoff_weight = self.fitted(context)
        divergence = sum(
            prob * math.log(prob / self.chance(context[1:], token))
            for token, prob in probs.items()
        )
        divergence += (1 - sum(probs.values())) * math.log(backoff_weight)
        return divergence - len(probs) / total >= self.settings.min_divergence


def random_phrases(seed, count):
    rng = random.Random(seed)
    phrases = ["new york city", "new york times", "old york road", "a", "b", "c"]
    return " ".join(
        rng.choice([*phrases, f"rare{rng.randrange(300)}"]) for _ in range(count)
    )


@pytest.mark.parametrize(
    "settings", [TreeSettings(), TreeSettings(max_depth=2, min_count=23)]
)
def test_scores_match_reference_and_probabilities_sum_to_one(spark, settings):
    train_texts = [random_phrases(seed, 40) for seed in range(60)] + EDGE_CASE_TEXTS
    texts = [
        *train_texts[50:],
        random_phrases(99, 50),
        "unseen words only",
        random_phrases(100, 30_000),
    ]
    reference = ReferenceSuffixTree(train_texts, settings)
    tree = train_suffix_tree(
        make_documents_df(spark, train_texts).repartition(7), settings
    )
    assert (tree.tokens, tree.states.count()) == (
        reference.total,
        len(reference.states),
    )
    for (_, *scores), text in zip(
        rows(score_texts(make_documents_df(spark, texts), tree)), texts, strict=True
    ):
        assert scores == pytest.approx(reference.scores(text))
    for state in reference.states:
        assert sum(
            reference.chance(state, token)
            for token in [*reference.after[()], b"unknown"]
        ) == pytest.approx(1)


def test_learns_rare_passage_in_large_corpus(spark):
    passage = random_text(1, 30)
    train_texts = [passage] * 5 + ["filler " * 10_000] * 40
    tree = train_suffix_tree(make_documents_df(spark, train_texts))
    [(_, *scores)] = rows(score_texts(make_documents_df(spark, [passage]), tree))
    assert scores == pytest.approx(
        ReferenceSuffixTree(train_texts, TreeSettings()).scores(passage)
    )
    assert scores[-1] >= 1


@pytest.mark.parametrize(
    ("broadcast_grams", "filter_slots"), [(0, key_filter.MAX_SLOTS), (25, 1)]
)
def test_scores_are_independent_of_broadcast_limits(
    spark, as_if_large, monkeypatch, broadcast_grams, filter_slots
):
    monkeypatch.setattr(key_filter, "MAX_SLOTS", filter_slots)
    train_texts = [random_phrases(seed, 40) for seed in range(60)] + EDGE_CASE_TEXTS * 4
    texts = [
        *train_texts[50:],
        random_phrases(99, 50),
        "unseen words only",
        "new york " * 500,
    ]
    reference = ReferenceSuffixTree(train_texts, TreeSettings())
    tree = train_suffix_tree(make_documents_df(spark, train_texts))
    scored = rows(score_texts(make_documents_df(spark, texts), tree, broadcast_grams))
    for (_, *scores), text in zip(scored, texts, strict=True):
        assert scores == pytest.approx(reference.scores(text))


def test_retains_only_contexts_that_change_the_prediction(spark):
    iid_tree = train_suffix_tree(
        make_documents_df(spark, [random_text(1, 100_000, vocabulary=4)]),
        TreeSettings(max_depth=3),
    )
    assert iid_tree.states.count() == 0
    tree = train_suffix_tree(make_documents_df(spark, [random_phrases(1, 5_000)]))
    likely, unlikely = sorted(
        score_texts(
            make_documents_df(spark, ["old york road", "old york city"]), tree
        ).collect()
    )
    assert likely.score > unlikely.score + 2 and likely.base_score == pytest.approx(
        unlikely.base_score, abs=0.1
    )


def test_handles_null_ids_duplicates_extra_columns_and_empty_input(spark):
    docs_df = with_conflicting_columns(
        make_df(spark, DOCS_SCHEMA, (None, "a b"), (1, None), (1, None))
    )
    empty_tree = train_suffix_tree(docs_df.limit(0))
    assert rows(score_texts(docs_df, empty_tree)) == [
        (None, 3, 0, 0, 0, 0),
        (1, 1, 0, 0, 0, 0),
        (1, 1, 0, 0, 0, 0),
    ]
    tree = train_suffix_tree(docs_df)
    assert (tree.tokens, tree.distinct_tokens) == (5, 3)
    assert score_texts(docs_df.limit(0), tree).count() == 0


def test_query_has_exact_counts_and_beats_unigram_baseline_on_held_out_documents(
    spark, medium_dir
):
    tokens = {
        doc_id: tokenize(text)
        for doc_id, text in read_column_by_id(medium_dir, "documents", "text").items()
    }
    held_out_ids = {
        doc_id for doc_id in tokens if zlib.crc32(str(doc_id).encode()) % 7 == 2
    }
    counts = Counter(
        token for doc_id in tokens.keys() - held_out_ids for token in tokens[doc_id]
    )
    total = counts.total()
    result = queries.lm_scoring(spark, medium_dir).collect()
    assert sorted(row.doc_id for row in result) == sorted(tokens)
    for row in result:
        train_counts = [counts[token] for token in tokens[row.doc_id]]
        base_score = sum(
            math.log10((count + 1) / (total + len(counts) + 1))
            for count in train_counts
        )
        assert row[1:6] == (
            row.doc_id in held_out_ids,
            len(train_counts),
            sum(map(bool, train_counts)),
            total,
            pytest.approx(base_score),
        )
    assert sum(row.score - row.base_score for row in result if row.held_out) > 0


@pytest.mark.parametrize("shard_lookups", [1 << 21, 2_000])
def test_non_broadcast_ngrams_do_not_shuffle_one_row_per_token(
    spark, configured, traffic, monkeypatch, shard_lookups
):
    monkeypatch.setattr(
        "txrisk.llm.suffix_tree._SHARD_LOOKUPS", shard_lookups, raising=False
    )
    train_texts = [random_phrases(seed, 40) for seed in range(60)]
    texts = [random_phrases(seed, 1_000) + " york" * 2_000 for seed in range(8)]
    reference = ReferenceSuffixTree(train_texts, TreeSettings())
    tree = train_suffix_tree(make_documents_df(spark, train_texts))
    with configured({"spark.sql.autoBroadcastJoinThreshold": -1}), traffic() as metrics:
        scored = rows(
            score_texts(make_documents_df(spark, texts), tree, broadcast_grams=0)
        )
    for (_, *scores), text in zip(scored, texts, strict=True):
        assert scores == pytest.approx(reference.scores(text))
    assert metrics["shuffled"] < sum(n_tokens for _, n_tokens, *_ in scored) / 10
