"""Near-duplicate detection with SimHash fingerprints (Charikar, STOC 2002).

Each fingerprint is split into segments and embedded as a vector of their popcounts. Flipping a bit changes
one count by one, so the Manhattan distance of two embeddings is a lower bound on their Hamming distance.

The range join partitions the embedding space with several grids. Points within distance `d` differ on at
most `d` axes. So with the axes split into `d + 2` blocks, they share a cell in some grid that has unit
width on two blocks (the fixed axes) and ignores the others (the free axes). Oversized cells are recursively
subdivided on their free axes, and finally on single bits, until every cell is within the size limit. No edge
is lost that way, and the grids get finer as the corpus grows. Within a cell, the Manhattan bound filters
candidate pairs before the exact Hamming distance check.
"""

import json
from collections.abc import Iterator
from itertools import combinations, repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from txrisk.llm.batches import map_texts, align_batches_to_groups
from txrisk.llm.columns import document_key, text_or_empty, unique_column_name
from txrisk.llm.salting import salted_lookup, with_group_totals
from txrisk.operators.components import connected_components, contract_to_stars
from txrisk.sources.scratch import materialize, materialize_result

SHINGLE_WORDS = 3
MAX_DISTANCE = 2
SEGMENT_BITS = 2
CELL_SIZE = 256

_FINGERPRINT_BITS = 64
_SEED = 42
_SHINGLES_PER_STEP = 1 << 16
_GRIDS_BY_PARENT_TYPE = "map<string, array<struct<grid: string, fixed: array<long>>>>"

# A grid's free embedding axes, each represented by the bitmask of its segment.
_Axes = tuple[int, ...]


def simhash_fingerprint(text: Column, shingle_words: int = SHINGLE_WORDS) -> Column:
    """Compute the 64-bit SimHash of a non-null text by bitwise majority vote over its word shingles' XXH64 hashes.

    Lowercasing and whitespace tokenization are ASCII-only. Every occurrence of a shingle counts. A text with
    fewer than `shingle_words` words is a single shingle, and a text with no words has fingerprint 0.
    """

    def hash_text(text_bytes: bytes) -> bytes:
        words = text_bytes.lower().split()
        bit_counts = np.zeros(_FINGERPRINT_BITS, np.int64)
        num_shingles = 0
        width = min(shingle_words, len(words))
        for start in range(0, len(words), _SHINGLES_PER_STEP):
            shifted = (
                words[start + shift : start + shift + _SHINGLES_PER_STEP]
                for shift in range(width)
            )
            hashes = np.fromiter(
                map(xxh64_intdigest, map(b" ".join, zip(*shifted)), repeat(_SEED)),
                "<u8",
            )
            bit_counts += (
                np.unpackbits(hashes.view(np.uint8))
                .reshape(-1, _FINGERPRINT_BITS)
                .sum(axis=0, dtype=np.int32)
            )
            num_shingles += len(hashes)
        return np.packbits(2 * bit_counts > num_shingles).tobytes()

    def hash_blocks(blocks: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in blocks:
            yield pa.array(
                np.frombuffer(
                    b"".join(map(hash_text, texts.cast(pa.binary()).to_pylist())), "<i8"
                )
            )

    return map_texts(text, hash_blocks, "long")


def find_near_duplicates(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Return each row's `doc_id`, `fingerprint` and `component_id`, the smallest id in its connected component.

    Fingerprints are connected if their Hamming distance is at most `max_distance`, and grouping is transitive.
    Null texts are treated as empty, and all empty texts share a component. Duplicate rows are preserved, and rows
    that only share an id are distinct documents. `component_id` is null if every id in the component is null.
    """
    grouped = _with_group_representative(docs, shingle_words, max_distance)
    return grouped.select(
        F.col("doc.id").alias("doc_id"),
        "fingerprint",
        F.col("first.id").alias("component_id"),
    )


def drop_near_duplicates(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Keep exactly one row of each group of `near_duplicates`, one with the smallest id."""
    key_col = unique_column_name(docs, "key")
    row_num_col = unique_column_name(docs, "copy")
    grouped = _with_group_representative(docs, shingle_words, max_distance)
    representatives = grouped.filter("doc = first").select(F.col("doc").alias(key_col))
    # Spark also applies the one-row window limit before the shuffle, and the join needs no second shuffle.
    ranked = docs.withColumn(key_col, document_key())
    ranked = ranked.withColumn(
        row_num_col, F.row_number().over(Window.partitionBy(key_col).orderBy("doc_id"))
    )
    return (
        ranked.filter(F.col(row_num_col) == 1)
        .join(representatives.distinct(), key_col, "semi")
        .drop(key_col, row_num_col)
    )


def link_fingerprints(
    fingerprints: DataFrame,
    max_distance: int = MAX_DISTANCE,
    segment_bits: int = SEGMENT_BITS,
    cell_size: int = CELL_SIZE,
) -> DataFrame:
    """Return edges (`left`, `right`) with the same connected components as all pairs within `max_distance` bits.

    `fingerprints` must be a materialized table of distinct `fingerprint` values.
    `segment_bits` and `cell_size` only affect performance.
    """
    if not 0 <= max_distance < _FINGERPRINT_BITS or _FINGERPRINT_BITS % segment_bits:
        raise ValueError(
            f"max_distance must be below {_FINGERPRINT_BITS}, and segment_bits must divide it"
        )
    size = F.col("size")
    # A cell with only `max_distance` free bits cannot be split further and holds at most 2 ** max_distance rows.
    cell_size = max(cell_size, 1 << max_distance)
    oversized = fingerprints.select(
        "fingerprint", F.lit(0).cast("long").alias("cell"), F.lit("").alias("parent")
    )
    parents, free_axes, leaf_cells = (
        [""],
        {"": _segment_masks(segment_bits)},
        oversized.drop("parent").limit(0),
    )
    while parents:
        grids_by_parent = {parent: [] for parent in parents}
        for parent in parents:
            for grid_idx, (fixed_axes, remaining_axes) in enumerate(
                _refine_grids(free_axes[parent], max_distance)
            ):
                free_axes[f"{parent}.{grid_idx}"] = remaining_axes
                grids_by_parent[parent].append(
                    {"grid": f"{parent}.{grid_idx}", "fixed": fixed_axes}
                )
        grids = F.inline(
            F.from_json(F.lit(json.dumps(grids_by_parent)), _GRIDS_BY_PARENT_TYPE)[
                F.col("parent")
            ]
        )
        popcounts = F.transform(
            "fixed", lambda mask: F.bit_count(F.col("fingerprint").bitwiseAND(mask))
        )
        cell = F.xxhash64("cell", "grid", popcounts).alias("cell")
        assigned = oversized.select("*", grids).select("fingerprint", cell, "grid")
        cells = materialize(
            with_group_totals(
                assigned, "cell", "fingerprint", {"size": (F.sum, F.lit(1))}, size > 1
            )
        )

        leaf_cells = leaf_cells.union(
            cells.filter(size <= cell_size).select("fingerprint", "cell")
        )
        oversized = cells.filter(size > cell_size).select(
            "fingerprint", "cell", F.col("grid").alias("parent")
        )
        parents = [
            row.parent for row in oversized.select("parent").distinct().collect()
        ]

    def find_edges(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in align_batches_to_groups(batches, "cell"):
            yield contract_to_stars(_find_near_pairs(batch, max_distance, segment_bits))

    return (
        leaf_cells.repartition("cell")
        .sortWithinPartitions("cell")
        .mapInArrow(find_edges, "left long, right long")
    )


def _with_group_representative(
    docs: DataFrame, shingle_words: int, max_distance: int
) -> DataFrame:
    """Return each row's `doc` key, its `fingerprint`, and the smallest document key in its component as `first`."""

    def build() -> DataFrame:
        fingerprint = simhash_fingerprint(text_or_empty(), shingle_words)
        hashed_docs = materialize(
            docs.select(document_key().alias("doc"), fingerprint.alias("fingerprint"))
        )
        distinct_fingerprints = materialize(
            hashed_docs.groupBy("fingerprint").agg(F.min("doc").alias("doc"))
        )
        components = connected_components(
            link_fingerprints(distinct_fingerprints, max_distance)
        )
        with_root = distinct_fingerprints.join(
            components, F.col("fingerprint") == F.col("member"), "left"
        )
        with_root = with_root.select(
            "fingerprint", "doc", F.coalesce("root", "fingerprint").alias("root")
        )
        min_keys = with_group_totals(
            with_root, "root", "fingerprint", {"first": (F.min, "doc")}
        )
        return salted_lookup(
            hashed_docs,
            F.col("fingerprint"),
            min_keys.select("fingerprint", "first"),
            "first",
            "doc",
        )

    return materialize_result(docs.sparkSession, build)


def _segment_masks(segment_bits: int) -> _Axes:
    masks = np.uint64((1 << segment_bits) - 1) << np.arange(
        0, _FINGERPRINT_BITS, segment_bits, dtype=np.uint64
    )
    return tuple(masks.view(np.int64).tolist())


def _refine_grids(axes: _Axes, max_distance: int) -> Iterator[tuple[_Axes, _Axes]]:
    """Yield (fixed, free) splits of `axes` such that any `max_distance` axes are all free in at least one split."""
    if len(axes) <= max_distance:
        axes = _segment_masks(1)
    num_blocks = min(max_distance + 2, len(axes))
    for free_blocks in combinations(range(num_blocks), max_distance):
        free_axes = tuple(
            axis for i, axis in enumerate(axes) if i % num_blocks in free_blocks
        )
        yield tuple(axis for axis in axes if axis not in free_axes), free_axes


def _find_near_pairs(
    batch: pa.RecordBatch, max_distance: int, segment_bits: int
) -> pa.RecordBatch:
    """Return same-cell pairs within `max_distance` bits. Cells must be complete and contiguous in the batch."""
    cells = batch["cell"].to_numpy()
    fingerprints = batch["fingerprint"].to_numpy()
    vectors = np.bitwise_count(
        (fingerprints[:, None] & _segment_masks(segment_bits)).view(np.uint64)
    ).astype(np.int8)
    pairs = []
    left_idx = np.arange(len(cells))
    offset = 0
    while len(left_idx):
        offset += 1
        left_idx = left_idx[left_idx + offset < len(cells)]
        left_idx = left_idx[cells[left_idx] == cells[left_idx + offset]]
        candidate_idx = left_idx[
            np.abs(vectors[left_idx] - vectors[left_idx + offset]).sum(axis=1)
            <= max_distance
        ]
        candidates = fingerprints[[candidate_idx, candidate_idx + offset]]
        pairs.append(
            candidates[
                :,
                np.bitwise_count((candidates[0] ^ candidates[1]).view(np.uint64))
                <= max_distance,
            ]
        )
    return pa.record_batch(list(np.concatenate(pairs, axis=1)), ["left", "right"])
