"""Character Markov chains that tell random strings from ordinary identifiers.

One chain is counted from samples labelled random and one from the others. A string's score is the
log-likelihood ratio of the two. Counting and scoring use built-in functions only.
"""

import math
import string
from collections import Counter
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from txrisk.llm.columns import let, text_or_empty

_START_STATE = "^"
_CHAR_CLASSES = (
    _START_STATE,
    string.ascii_lowercase,
    string.ascii_uppercase,
    string.digits,
    "+/_-",
)
_STATES = "".join(_CHAR_CLASSES)
_CHAR_CLASS_BY_STATE = {
    state: members for members in _CHAR_CLASSES for state in members
}

# The characters that the chains know, as the inside of a regular expression's class.
ALPHABET = "A-Za-z0-9+/_-"

# This much of each transition's probability comes from the transitions between character classes.
_CLASS_WEIGHT = 0.2

SAMPLE_DOCUMENTS = 4_000
_SAMPLES_PER_TEXT = 4

# Words that are frequent in source code. They keep the ordinary chain general in any corpus.
_CODE_WORDS = """
    access account add application array async auth buffer build cache callback check class client column
    config connection context count create data default delete document download element error event
    exception export factory field file filter format function get handler header http image index input
    item json key layout length library list load manager map max message method model module name
    network node number object option output package parse path project property provider public query
    queue read request response result schema server service session set size source start status string
    system table task test thread time type update user utils value version view window with worker write
"""
_NUM_CODE_TEXTS = 1_000


@dataclass(frozen=True)
class StringModels:
    """For every pair of states, log2 of the transition's probability if random over that if ordinary."""

    log_ratios: tuple[float, ...]

    def log_likelihood_ratio(self, value: Column) -> Column:
        """In bits; positive if the string looks random. Characters outside `ALPHABET` are skipped."""
        table = F.split(
            F.lit(",".join(f"{ratio:.4f}" for ratio in self.log_ratios)), ","
        ).cast("array<double>")

        def walk(state: Column, bits: Column) -> Column:
            return F.struct(state.alias("state"), bits.alias("bits"))

        def total(ratios: Column) -> Column:
            def step(so_far: Column, state: Column) -> Column:
                return walk(
                    state, so_far.bits + ratios[so_far.state * len(_STATES) + state]
                )

            return F.aggregate(
                _to_state_indices(value), walk(F.lit(0), F.lit(0.0)), step
            ).bits

        return let(table, total)


def train_string_models(samples: DataFrame) -> StringModels:
    """Count both chains over a table of `value` and `is_random`. Rows with a null are ignored.

    A chain without samples treats all character classes alike.
    """

    def transitions(states: Column) -> Column:
        before = F.slice(F.array_prepend(states, 0), 1, F.size(states))
        return F.zip_with(
            before,
            states,
            lambda left, right: F.struct(left.alias("left"), right.alias("right")),
        )

    labelled = samples.select("value", "is_random").dropna()
    steps = labelled.select(
        "is_random", F.inline(let(_to_state_indices(F.col("value")), transitions))
    )
    counts = {True: Counter(), False: Counter()}
    for is_random, left, right, count in (
        steps.groupBy(*steps.columns).count().collect()
    ):
        counts[is_random][_STATES[left], _STATES[right]] = count
    ratios = zip(
        _smoothed_transition_probabilities(counts[True]),
        _smoothed_transition_probabilities(counts[False]),
    )
    return StringModels(
        tuple(math.log2(if_random / if_ordinary) for if_random, if_ordinary in ratios)
    )


def generate_training_samples(
    docs: DataFrame, sample_documents: int = SAMPLE_DOCUMENTS
) -> DataFrame:
    """Training samples, `value` and `is_random`, for a corpus that comes without any.

    Ordinary ones join words in the usual naming styles. The words come from about `sample_documents`
    documents and from a list of code words. Random ones are digests in the usual encodings of keys.
    A repeated row counts once, so that a flood of copies neither swells the sample nor decides the chains.
    """
    draw = F.xxhash64("doc_id", text_or_empty())
    sampled = docs.filter(F.pmod(draw, F.lit(max(docs.count(), 1))) < sample_documents)
    texts = sampled.select(draw.alias("draw"), text_or_empty().alias("text")).distinct()
    texts = texts.union(
        docs.sparkSession.range(_NUM_CODE_TEXTS).select("id", F.lit(_CODE_WORDS))
    )

    def samples(words: Column) -> Column:
        def pair(number: Column) -> Column:
            seed = F.xxhash64("draw", number)
            ordinary = F.struct(
                _generate_identifier(words, seed).alias("value"),
                F.lit(False).alias("is_random"),
            )
            return F.array(
                ordinary,
                F.struct(
                    _generate_random_string(seed).alias("value"),
                    F.lit(True).alias("is_random"),
                ),
            )

        return F.when(
            F.size(words) > 0,
            F.flatten(
                F.transform(F.sequence(F.lit(1), F.lit(_SAMPLES_PER_TEXT)), pair)
            ),
        )

    words = F.regexp_extract_all(
        F.lower("text"), F.lit(r"(?<![\p{L}\d])[a-z]{2,}+(?![\p{L}\d])"), 0
    )
    return texts.select(F.inline(let(F.array_distinct(words), samples)))


def _hash_choice(options: Column, seed: Column, purpose: str) -> Column:
    return let(
        options,
        lambda each: each[
            F.pmod(F.xxhash64(seed, F.lit(purpose)), F.size(each)).cast("int")
        ],
    )


def _generate_identifier(words: Column, seed: Column) -> Column:
    def styled(phrase: Column) -> Column:
        number = F.pmod(seed, F.lit(3000)).cast("string")
        snake = F.translate(phrase, " ", "_")
        pascal = F.translate(F.initcap(phrase), " ", "")
        joined = [F.translate(phrase, " ", separator) for separator in ("", "-", "/")]
        numbered = [
            F.concat_ws("_", snake, number),
            F.concat(pascal, number),
            F.concat_ws("/", number, joined[1]),
        ]
        return _hash_choice(
            F.array(snake, F.upper(snake), pascal, *joined, *numbered), seed, "style"
        )

    return let(
        F.concat_ws(
            " ",
            *(
                _hash_choice(words, seed, place)
                for place in ("first", "second", "third")
            ),
        ),
        styled,
    )


def _generate_random_string(seed: Column) -> Column:
    digest = F.sha1(seed.cast("string"))
    base64 = F.base64(F.unhex(digest))
    alphanumeric = F.translate(base64, "+/", "")
    mixed_case = [base64, F.translate(base64, "+/", "-_"), alphanumeric]
    single_case = [
        digest,
        F.upper(digest),
        F.lower(alphanumeric),
        F.upper(alphanumeric),
    ]
    return _hash_choice(F.array(*mixed_case, *single_case), seed, "encoding")


def _to_state_indices(value: Column) -> Column:
    numbers = F.transform(
        F.split(value, ""), lambda character: F.instr(F.lit(_STATES), character) - 1
    )
    return F.filter(numbers, lambda number: number > 0)


def _smoothed_transition_probabilities(counts: Counter) -> list[float]:
    """The transition probabilities, row by row. Rare pairs fall back on their character classes."""
    chain, class_counts = [], Counter()
    for (left, right), count in counts.items():
        class_counts[_CHAR_CLASS_BY_STATE[left], _CHAR_CLASS_BY_STATE[right]] += count
    for left in _STATES:
        from_class = {
            members: class_counts[_CHAR_CLASS_BY_STATE[left], members] + 1
            for members in _CHAR_CLASSES
        }
        total = sum(counts[left, right] for right in _STATES)
        for right in _STATES:
            by_class = (
                from_class[_CHAR_CLASS_BY_STATE[right]]
                / sum(from_class.values())
                / len(_CHAR_CLASS_BY_STATE[right])
            )
            by_pair = (counts[left, right] + len(_STATES) * by_class) / (
                total + len(_STATES)
            )
            chain.append((1 - _CLASS_WEIGHT) * by_pair + _CLASS_WEIGHT * by_class)
    return chain
