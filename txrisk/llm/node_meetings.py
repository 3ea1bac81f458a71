"""Two candidate generation strategies for a nearest-neighbour graph: sorted blocks and pools.

A node has an `id`, a `vector`, a duplicate count (`copies`), the similarity that a new neighbour must
exceed (`floor`), and a nullable `ball`. Nodes in the same ball are known to be linked and are not compared.
A candidate is an edge from `id` to `other`, with the target's `copies` and `ball`, and their `cosine`.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from txrisk.llm.batches import run_bounds, align_batches_to_groups
from txrisk.llm.salting import with_group_totals
from txrisk.llm.vectors import (
    ROUNDING_TOLERANCE,
    to_padded_matrix,
    rowwise_dot,
    rescale_rows,
)
from txrisk.sources.scratch import materialize

CANDIDATES_SCHEMA = "id long, other long, copies long, ball long, cosine double"

_SORTED_BLOCK_SIZE = 128
_SCAN_BLOCK_SIZE = 1_024
_CODE_BITS = 64


@dataclass(frozen=True)
class CandidateGenerator:
    """Emits each node's matches at or above `threshold`, plus any of its top `nearest` that exceed its `floor`."""

    width: int
    threshold: float
    nearest: int

    def in_sort_orders(
        self, nodes: DataFrame, num_orders: int, rng: np.random.Generator
    ) -> DataFrame:
        """Sort nodes by random-projection sign codes and compare each block with itself and adjacent blocks."""
        make_block = self._block_maker()
        width = self.width
        top_k = (self.nearest + 1) // 2
        hyperplanes = rng.standard_normal((width, num_orders * _CODE_BITS))

        def compute_sign_codes(vectors: pa.Array) -> pa.Array:
            codes = (
                np.packbits(
                    rescale_rows(to_padded_matrix(vectors, width)) @ hyperplanes > 0
                )
                .view(">i8")
                .astype(np.int64)
            )
            return pa.FixedSizeListArray.from_arrays(codes, num_orders).cast(
                pa.list_(pa.int64())
            )

        def compare_blocks(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                slice_pairs = [
                    (
                        slice(start, start + _SORTED_BLOCK_SIZE),
                        slice(
                            max(start - _SORTED_BLOCK_SIZE, 0),
                            start + 2 * _SORTED_BLOCK_SIZE,
                        ),
                    )
                    for start in range(0, len(batch), _SORTED_BLOCK_SIZE)
                ]
                yield from make_block(batch).proposals(slice_pairs, top_k)

        hashed_df = materialize(
            nodes.withColumn(
                "codes", F.arrow_udf(compute_sign_codes, "array<long>")("vector")
            )
        )
        exploded_df = hashed_df.select(
            *nodes.columns, F.posexplode("codes").alias("order", "code")
        )
        sort_keys = ["order", "code", F.xxhash64("id", "order", "code")]
        return (
            exploded_df.repartitionByRange(*sort_keys)
            .sortWithinPartitions(*sort_keys)
            .mapInArrow(compare_blocks, CANDIDATES_SCHEMA)
        )

    def in_pools(
        self, nodes: DataFrame, members: DataFrame, tile_size: int
    ) -> DataFrame:
        """Compare all pairs within each `pool`, skipping pairs where both nodes are in its `core` ball.

        Each pool is hashed into buckets, with the core buckets numbered last. A tile pairs one
        non-core bucket with itself or with any other bucket.
        """
        make_block = self._block_maker()
        top_k = self.nearest
        is_core = F.col("core")

        def compare_tiles(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in align_batches_to_groups(batches, "tile"):
                is_second = batch["is_second"].to_numpy(zero_copy_only=False)
                slice_pairs = []
                for start, end in run_bounds(batch["tile"].to_numpy()):
                    split = end - np.count_nonzero(is_second[start:end])
                    first = slice(start, split)
                    second = slice(split, end)
                    slice_pairs += (
                        [(first, second), (second, first)]
                        if split < end
                        else [(first, first)]
                    )
                yield from make_block(batch).proposals(slice_pairs, top_k)

        size_aggs = {
            "inner": (F.sum, is_core.cast("int")),
            "outer": (F.sum, (~is_core).cast("int")),
        }
        num_core_buckets, num_outer_buckets = (
            F.ceil(F.col(size_col) / tile_size) for size_col in size_aggs
        )
        member_hash = F.xxhash64("id", "pool")
        paired_bucket = F.col("met")
        bucket = F.when(
            is_core, num_outer_buckets + F.pmod(member_hash, num_core_buckets)
        ).otherwise(F.pmod(member_hash, num_outer_buckets))
        num_paired_buckets = F.when(is_core, num_outer_buckets).otherwise(
            num_outer_buckets + num_core_buckets
        )
        tile = F.xxhash64(
            "pool", F.least(bucket, paired_bucket), F.greatest(bucket, paired_bucket)
        )
        return (
            with_group_totals(
                members, "pool", "id", size_aggs, having=num_outer_buckets > 0
            )
            .withColumn("met", F.explode(F.sequence(F.lit(0), num_paired_buckets - 1)))
            .select(
                "id", tile.alias("tile"), (bucket > paired_bucket).alias("is_second")
            )
            .join(nodes, "id")
            .repartition("tile")
            .sortWithinPartitions("tile", "is_second")
            .mapInArrow(compare_tiles, CANDIDATES_SCHEMA)
        )

    def true_degrees(self, nodes: DataFrame, sample: pa.RecordBatch) -> DataFrame:
        """Compute `true_degree` by brute force for each sampled node that has an edge outside its ball."""
        make_block = self._block_maker()
        threshold = self.threshold
        all_rows = slice(None)

        def count_neighbours(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            sample_block = make_block(sample)
            degrees = np.zeros(len(sample), np.int64)
            for batch in batches:
                for start in range(0, len(batch), _SCAN_BLOCK_SIZE):
                    cosines = sample_block.cosines(
                        all_rows,
                        make_block(batch[start : start + _SCAN_BLOCK_SIZE]),
                        all_rows,
                    )
                    degrees += (cosines >= threshold).sum(axis=1)
            yield pa.record_batch({"id": sample["id"], "degree": degrees}).filter(
                degrees > 0
            )

        partial_degrees_df = nodes.mapInArrow(count_neighbours, "id long, degree long")
        return partial_degrees_df.groupBy("id").agg(
            F.sum("degree").alias("true_degree")
        )

    def _block_maker(self) -> partial:
        return partial(_Block, width=self.width, threshold=self.threshold)


class _Block:
    """A batch of nodes with norms and unit vectors precomputed for cosine similarity."""

    def __init__(self, batch: pa.RecordBatch, width: int, threshold: float):
        self._batch, self._threshold = batch, threshold
        self._ids = batch["id"].to_numpy()
        self._circles = batch["ball"].fill_null(batch["id"]).to_numpy()
        self._vectors = rescale_rows(to_padded_matrix(batch["vector"], width))
        self._lengths = np.sqrt(rowwise_dot(self._vectors, self._vectors))
        self._units = self._vectors / self._lengths[:, None]

    def cosines(self, rows: slice, other: "_Block", columns: slice) -> np.ndarray:
        """Return cosine similarities of `rows` against `columns` of `other`; -inf for self and same-ball pairs."""
        cosines = self._units[rows] @ other._units[columns].T
        row_idx, col_idx = np.nonzero(
            np.abs(cosines - self._threshold) < ROUNDING_TOLERANCE
        )
        if len(row_idx):
            dot_products = rowwise_dot(
                self._vectors[rows][row_idx], other._vectors[columns][col_idx]
            )
            cosines[row_idx, col_idx] = dot_products / (
                self._lengths[rows][row_idx] * other._lengths[columns][col_idx]
            )
        cosines[self._circles[rows, None] == other._circles[columns]] = -np.inf
        return cosines

    def proposals(
        self, slice_pairs: list[tuple[slice, slice]], top_k: int
    ) -> Iterator[pa.RecordBatch]:
        """Yield candidate edges from the first slice of each pair to the second."""
        lower_bounds = self._batch["floor"].to_numpy() + ROUNDING_TOLERANCE
        pending, num_pending = [], 0
        for pair_number, (rows, columns) in enumerate(slice_pairs, 1):
            cosines = self.cosines(rows, self, columns)
            is_candidate = cosines > lower_bounds[rows, None]
            if cosines.shape[1] > top_k:
                np.put_along_axis(
                    is_candidate,
                    np.argpartition(cosines, -top_k)[:, :-top_k],
                    False,
                    axis=1,
                )
            row_idx, col_idx = np.nonzero(is_candidate | (cosines >= self._threshold))
            pending.append(
                (
                    row_idx + rows.start,
                    col_idx + columns.start,
                    cosines[row_idx, col_idx],
                )
            )
            num_pending += len(row_idx)
            if num_pending >= len(self._batch) or pair_number == len(slice_pairs):
                row_idx, col_idx, similarities = map(np.concatenate, zip(*pending))
                target_columns = (
                    self._batch.select(["id", "copies", "ball"]).take(col_idx).columns
                )
                yield pa.record_batch(
                    [self._ids[row_idx], *target_columns, similarities],
                    ["id", "other", "copies", "ball", "cosine"],
                )
                pending, num_pending = [], 0
