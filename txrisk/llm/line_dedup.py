"""Deleting repeated runs of lines, found by winnowing (Schleimer, Wilkerson and Aiken, SIGMOD 2003).

A window slides over each document's line hashes, and the line with the smallest hash in each window
becomes a fingerprint. A window is the shortest stretch that counts as a run, so two copies of a run
are guaranteed to select the same line of it. Positions with equal fingerprints are then joined, and
their matches extended to the left and right. Overlapping matches add up to runs of any length.

Everything is a built-in function. Positions are matched against the earliest of their group, never
in pairs, and the texts take part in one join only, which applies the deletions.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from txrisk.llm.columns import (
    WHITE_SPACE,
    WORD_PATTERN,
    document_key,
    let,
    text_or_empty,
    unique_column_name,
)
from txrisk.llm.salting import with_group_totals
from txrisk.sources.scratch import materialize, materialize_result

MIN_LINES = 3
MIN_WORDS = 50


@dataclass(frozen=True)
class _RunThreshold:
    lines: int
    words: int

    @property
    def reach(self) -> int:
        """By how many lines a fingerprint is extended. One at least, to span the blank lines inside a run."""
        return max(self.lines - 1, 1)

    def reached_by(self, lines: Column, words: Column) -> Column:
        return (lines >= self.lines) | (words >= self.words)


def remove_repeated_runs(
    docs: DataFrame, min_lines: int = MIN_LINES, min_words: int = MIN_WORDS
) -> DataFrame:
    """Delete from `text` every run of whole lines that also starts at an earlier place in the corpus.

    A run has at least `min_lines` lines or at least `min_words` words. Places are ordered by `doc_id`
    and line, so repeats within a document go too, and the first copy of every line stays. Lines are
    compared without surrounding white space. Blank lines are skipped, and go only from inside a run.

    Returns every row, with the shortened `text` and `removed_lines`, the deleted line numbers from 0.
    A null text stays null, and a text that loses all lines becomes empty. Null ids come last.
    Different texts under one id are ordered by their hash. Rows equal in id and text are one document
    and get the same result.
    """
    if min(min_lines, min_words) < 1:
        raise ValueError("a run needs at least one line and one word")
    size = _RunThreshold(min_lines, min_words)
    owner = unique_column_name(docs, "owner")
    numbers = unique_column_name(docs, "numbers")
    repeats = materialize_result(
        docs.sparkSession, lambda: _find_repeated_lines(docs, size)
    ).toDF(owner, numbers)

    removed = F.col(numbers)
    edits = {
        "text": F.when(removed.isNull(), F.col("text")).otherwise(
            _remove_lines(text_or_empty(), removed)
        ),
        "removed_lines": F.coalesce(removed, F.array().cast("array<int>")),
    }
    # The lists grow with the corpus and compress too well for their file size to justify a broadcast.
    joined = docs.join(
        repeats.hint("shuffle_hash"), document_key() == F.col(owner), "left"
    )
    return joined.withColumns(edits).drop(owner, numbers)


def _find_repeated_lines(docs: DataFrame, size: _RunThreshold) -> DataFrame:
    """For each document that loses lines, their numbers."""
    fingerprints = materialize(_winnow(docs, size))
    count = {"positions": (F.sum, F.lit(1))}
    shared = with_group_totals(
        fingerprints, "fingerprint", "doc", count, having=F.col("positions") > 1
    )

    extents = {"earliest": (F.min, "place"), "latest": (F.max, "place")}
    recurs = F.col("earliest") != F.col("latest")
    matches = with_group_totals(
        materialize(_expand_to_candidate_runs(shared, size)),
        "run",
        "place",
        extents,
        having=recurs,
    )
    later = matches.filter(F.col("place") != F.col("earliest"))
    lines = later.select(
        "place.doc", F.explode(F.sequence("place.line", "last_line")).alias("line")
    )
    return lines.groupBy("doc").agg(F.sort_array(F.collect_set("line")).alias("lines"))


def _hash_lines(text: Column) -> Column:
    """Number, hash and word count of each line that is not blank."""

    def describe(line: Column, number: Column) -> Column:
        return F.struct(
            number.alias("number"),
            F.xxhash64(F.btrim(line, F.lit(WHITE_SPACE))).alias("hash"),
            F.regexp_count(line, F.lit(WORD_PATTERN)).alias("words"),
        )

    return F.filter(
        F.transform(F.split(text, "\n"), describe), lambda line: line.words > 0
    )


def _winnow(docs: DataFrame, size: _RunThreshold) -> DataFrame:
    """One row per fingerprint, with the lines `around` it, of which so many come `before` it."""

    def window(lines: Column, words: Column, smallest: Column, at: Column) -> Column:
        return F.struct(
            lines.alias("lines"),
            words.alias("words"),
            smallest.alias("smallest"),
            at.alias("at"),
        )

    def grow(so_far: Column, line: Column) -> Column:
        smallest = F.least(so_far.smallest, line.hash)
        at = F.when(line.hash == smallest, so_far.lines).otherwise(so_far.at)
        grown = window(so_far.lines + 1, so_far.words + line.words, smallest, at)
        return F.when(size.reached_by(so_far.lines, so_far.words), so_far).otherwise(
            grown
        )

    def fingerprints(lines: Column) -> Column:
        def window_minimum(_: Column, start: Column) -> Column:
            return F.aggregate(
                F.slice(lines, start + 1, size.lines),
                window(F.lit(0), F.lit(0), F.lit(None).cast("long"), F.lit(0)),
                grow,
                lambda whole: F.when(
                    size.reached_by(whole.lines, whole.words), start + whole.at
                ),
            )

        def with_surroundings(at: Column) -> Column:
            before = F.least(at, F.lit(size.reach))
            around = F.slice(lines, at - before + 1, before + 1 + size.reach)
            return F.struct(
                lines[at].hash.alias("fingerprint"),
                before.alias("before"),
                around.alias("around"),
            )

        selected = F.array_distinct(F.array_compact(F.transform(lines, window_minimum)))
        return F.transform(selected, with_surroundings)

    keyed = docs.select(document_key().alias("doc"), text_or_empty().alias("text"))
    return keyed.select("doc", F.inline(let(_hash_lines(F.col("text")), fingerprints)))


def _expand_to_candidate_runs(positions: DataFrame, size: _RunThreshold) -> DataFrame:
    """Grow each position both ways, line by line, into the runs of up to one window that hold it.

    Two positions of a fingerprint match as far as they yield the same `run` hashes. Beyond one
    window, the next fingerprint of the run carries the match on.
    """
    after = F.size("around") - F.col("before") - 1
    grown = positions.withColumn("left", F.explode(F.sequence(F.lit(0), "before")))
    rightmost = F.least(after, size.reach - F.col("left"))
    grown = grown.withColumn("right", F.explode(F.sequence(F.lit(0), rightmost)))
    stretch = F.slice(
        "around",
        F.col("before") - F.col("left") + 1,
        F.col("left") + F.col("right") + 1,
    )

    lines = F.col("lines")
    words = F.aggregate(lines.words, F.lit(0), lambda total, count: total + count)
    runs = grown.select("doc", stretch.alias("lines")).filter(
        size.reached_by(F.size(lines), words)
    )
    return runs.select(
        F.xxhash64(lines.hash).alias("run"),
        F.struct("doc", lines[0].number.alias("line")).alias("place"),
        F.element_at(lines, -1).number.alias("last_line"),
    )


def _remove_lines(text: Column, numbers: Column) -> Column:
    def rejoin(lines: Column) -> Column:
        kept = F.array_except(F.sequence(F.lit(0), F.size(lines) - 1), numbers)
        return F.array_join(F.transform(kept, lambda number: lines[number]), "\n")

    return let(F.split(text, "\n"), rejoin)
