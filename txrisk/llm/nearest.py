"""Approximate maximum inner product search, implemented as a join on cross-polytope LSH buckets.

Each row is assigned to one bucket per hash table, and each query probes several. Rows and queries are
joined by bucket, where their inner products are computed exactly. Neither side is broadcast, and a
bucket that is skewed on either side is split into tiles.

The number of probes is calibrated on a sample of queries answered by brute force: it is the smallest
that reaches the target recall on half of the sample. The full sample is used to audit the final recall.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from txrisk.llm.batches import run_bounds, align_batches_to_groups
from txrisk.llm.cross_polytope import CrossPolytopeHash
from txrisk.llm.salting import with_group_totals
from txrisk.llm.vectors import (
    ROUNDING_TOLERANCE,
    to_padded_matrix,
    get_count_and_dimension,
    sample_vectors,
    rowwise_dot,
    deduplicate_vectors,
    l2_normalize_rows,
    vector_digest,
)
from txrisk.sources.scratch import (
    materialize,
    materialize_result,
    create_small_dataframe,
)

NUM_NEIGHBOURS = 20
NUM_HASH_TABLES = 10
BUCKET_ROWS = 512
TARGET_RECALL = 0.96
AUDIT_QUERIES = 400

_TILE_ROWS = 1_024
_PAIRS_PER_STEP = 1 << 15
_PROBES_PER_STEP = 1 << 17
_MATCHES_SCHEMA = "query_id long, vec_id long, score double"
_RESULT_SCHEMA = (
    "query_id long, rank int, vec_id long, score double, audited_recall double"
)


def nearest_neighbours(
    embeddings: DataFrame,
    queries: DataFrame,
    k: int = NUM_NEIGHBOURS,
    num_tables: int = NUM_HASH_TABLES,
    bucket_rows: int = BUCKET_ROWS,
    target_recall: float = TARGET_RECALL,
    audit_queries: int = AUDIT_QUERIES,
    seed: int = 42,
) -> DataFrame:
    """Return each query's approximate `k` nearest neighbours as `query_id`, 1-based `rank`, `vec_id` and `score`.

    Both inputs have `vec_id` and `embedding` columns. The score is the inner product in double
    precision, and ties are broken by the smaller id. A query never matches the row with its own id,
    and gets fewer than `k` rows only if no more exist. `audited_recall` is the fraction of true
    neighbours found for a sample of up to `audit_queries` queries.

    Rows with a null id, and vectors that are null, empty, zero or contain non-finite values, are
    ignored. Rows are deduplicated by id, and shorter vectors are zero-padded. If either input is
    empty, the result is empty.
    """
    spark = embeddings.sparkSession

    def build() -> DataFrame:
        valid_queries = materialize(deduplicate_vectors(queries).dropna())
        rows = materialize(
            _limit_duplicate_vectors(deduplicate_vectors(embeddings).dropna(), k + 1)
        )
        (row_count, row_dim), (query_count, query_dim) = get_count_and_dimension(
            rows
        ), get_count_and_dimension(valid_queries)
        if not row_count or not query_count:
            return create_small_dataframe(spark, [], _RESULT_SCHEMA)
        search = _NeighbourSearch(rows, valid_queries, max(row_dim, query_dim), k)
        lsh = CrossPolytopeHash.create(
            search.width, row_count / bucket_rows, num_tables, seed
        )

        sample = sample_vectors(valid_queries, audit_queries)
        ground_truth = search.brute_force(sample)
        num_probes = search.probes_needed(
            lsh, sample[: (audit_queries + 1) // 2], ground_truth, target_recall
        )
        neighbours = materialize(
            search.rerank(
                search.file(rows, lsh, 1), search.file(valid_queries, lsh, num_probes)
            )
        )
        neighbours = search.completed(neighbours)

        hits = neighbours.join(
            F.broadcast(ground_truth), ["query_id", "vec_id"], "semi"
        ).count()
        return neighbours.withColumn(
            "audited_recall",
            F.lit(hits / total if (total := ground_truth.count()) else 1.0),
        )

    return materialize_result(spark, build)


def _limit_duplicate_vectors(vectors: DataFrame, max_copies: int) -> DataFrame:
    """Keep the `max_copies` smallest ids per distinct vector. Duplicates always tie, so the rest cannot be returned."""
    row_number = F.row_number().over(Window.partitionBy(vector_digest()).orderBy("id"))
    return (
        vectors.withColumn("copy", row_number)
        .filter(F.col("copy") <= max_copies)
        .drop("copy")
    )


class _NeighbourSearch:
    """The stages of a single search over materialized DataFrames with `id` and `vector` columns."""

    def __init__(self, rows: DataFrame, queries: DataFrame, width: int, k: int):
        self.rows = rows
        self.queries = queries
        self.width = width
        self.k = k

    def brute_force(self, sample: pa.RecordBatch) -> DataFrame:
        """Return the exact neighbours of a small query sample by scoring it against every batch of rows."""
        width, k = self.width, self.k

        def score_batches(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            return (
                _top_k_matches(sample, batch, width, k)
                for batch in filter(len, batches)
            )

        return materialize(
            self._ranked(self.rows.mapInArrow(score_batches, _MATCHES_SCHEMA))
        )

    def probes_needed(
        self,
        lsh: CrossPolytopeHash,
        sample: pa.RecordBatch,
        ground_truth: DataFrame,
        target_recall: float,
    ) -> int:
        """Return the minimum number of probes per table that reaches `target_recall` on the sample."""
        true_neighbours = ground_truth.filter(
            F.col("query_id").isin(sample["id"].to_pylist())
        )
        pairs = self.rows.join(
            F.broadcast(true_neighbours), F.col("id") == F.col("vec_id")
        ).toArrow()
        if not len(pairs):
            return 1
        row_buckets = lsh.nearest_buckets(
            l2_normalize_rows(
                to_padded_matrix(pairs["vector"].combine_chunks(), self.width)
            ),
            1,
        )
        buckets_by_query = [
            row_buckets[pairs["query_id"].to_numpy() == query_id]
            for query_id in sample["id"].to_numpy()
        ]
        unit_vectors = l2_normalize_rows(to_padded_matrix(sample["vector"], self.width))
        num_probes = 1
        while True:
            probe_sequences = lsh.nearest_buckets(unit_vectors, num_probes)
            collisions = (
                (buckets == probed).any(axis=1)
                for buckets, probed in zip(buckets_by_query, probe_sequences)
            )
            cumulative_hits = sum(
                np.logical_or.accumulate(mask, axis=1).sum(axis=0)
                for mask in collisions
            )
            if (
                cumulative_hits[-1] >= target_recall * len(pairs)
                or num_probes >= lsh.buckets_per_table
            ):
                return min(
                    int(np.searchsorted(cumulative_hits, target_recall * len(pairs)))
                    + 1,
                    len(cumulative_hits),
                )
            num_probes *= 4

    def file(
        self, vectors: DataFrame, lsh: CrossPolytopeHash, num_probes: int
    ) -> DataFrame:
        """Return one (`id`, `bucket`) row for each bucket that a vector is assigned to or probes."""
        width = self.width
        chunk_size = max(1, _PROBES_PER_STEP // (num_probes * len(lsh.signs)))

        def assign_buckets(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for chunk in (
                batch[i : i + chunk_size]
                for batch in batches
                for i in range(0, len(batch), chunk_size)
            ):
                buckets = lsh.nearest_buckets(
                    l2_normalize_rows(to_padded_matrix(chunk["vector"], width)),
                    num_probes,
                )
                yield pa.record_batch(
                    {
                        "id": np.repeat(chunk["id"], buckets[0].size),
                        "bucket": buckets.ravel(),
                    }
                )

        return vectors.mapInArrow(assign_buckets, "id long, bucket long")

    def rerank(self, row_buckets: DataFrame, query_buckets: DataFrame) -> DataFrame:
        """Return the top `k` rows for each query from the buckets it probes."""
        width = self.width
        k = self.k
        is_query = F.col("is_query")

        def union_sides(rows: DataFrame, queries: DataFrame) -> DataFrame:
            return rows.withColumn("is_query", F.lit(False)).unionByName(
                queries.withColumn("is_query", F.lit(True))
            )

        def explode_salts(size_col: str, is_own_side: Column) -> Column:
            """Hash a bucket member to one salt on its own side, or replicate it to every salt on the other side."""
            num_salts = F.ceil(F.col(size_col) / _TILE_ROWS)
            own_salt = F.array(F.pmod(F.xxhash64("id", "bucket"), num_salts))
            return F.explode(
                F.when(is_own_side, own_salt).otherwise(
                    F.sequence(F.lit(0), num_salts - 1)
                )
            )

        def score_tiles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in align_batches_to_groups(batches, "tile"):
                query_mask = batch["is_query"].to_numpy(zero_copy_only=False)
                for start, end in run_bounds(batch["tile"].to_numpy()):
                    first_query = end - int(query_mask[start:end].sum())
                    if start < first_query < end:
                        yield _top_k_matches(
                            batch[first_query:end], batch[start:first_query], width, k
                        )

        size_aggs = {
            "queries": (F.sum, is_query.cast("int")),
            "rows": (F.sum, (~is_query).cast("int")),
        }
        members = materialize(union_sides(row_buckets, query_buckets))
        members = with_group_totals(
            members, "bucket", "id", size_aggs, F.least("queries", "rows") > 0
        )
        members = members.withColumn(
            "across", explode_salts("queries", is_query)
        ).withColumn("down", explode_salts("rows", ~is_query))
        tiles = members.select(
            "id", "is_query", F.xxhash64("bucket", "across", "down").alias("tile")
        )
        tiles = tiles.join(
            union_sides(self.rows, self.queries), ["id", "is_query"]
        ).repartition("tile")
        return self._ranked(
            tiles.sortWithinPartitions("tile", "is_query").mapInArrow(
                score_tiles, _MATCHES_SCHEMA
            )
        )

    def completed(self, neighbours: DataFrame) -> DataFrame:
        """Fall back to a tiled exact search for queries whose buckets returned fewer than `k` rows."""
        complete_ids = neighbours.filter(F.col("rank") == self.k).select("query_id")
        incomplete_queries = self.queries.join(
            complete_ids, F.col("id") == F.col("query_id"), "anti"
        )
        if complete_ids.count() == self.queries.count():
            return neighbours
        exact = self.rerank(
            *(
                side.select("id", F.lit(0).alias("bucket"))
                for side in (self.rows, incomplete_queries)
            )
        )
        return materialize(
            neighbours.join(complete_ids, "query_id", "semi").unionByName(exact)
        )

    def _ranked(self, matches: DataFrame) -> DataFrame:
        """Return the top `k` matches per query, deduplicated across hash tables.

        Each task shuffles only its local top `k`.
        """
        rank = F.dense_rank().over(
            Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
        )
        ranked = matches.select("query_id", rank.alias("rank"), "vec_id", "score")
        return ranked.filter(F.col("rank") <= self.k).distinct()


def _top_k_matches(
    queries: pa.RecordBatch, rows: pa.RecordBatch, width: int, k: int
) -> pa.RecordBatch:
    """Return each query's top `k` rows. Candidates are selected with a matrix product, then rescored exactly."""
    query_ids = queries["id"].to_numpy()
    row_ids = rows["id"].to_numpy()
    query_matrix = to_padded_matrix(queries["vector"], width)
    row_matrix = to_padded_matrix(rows["vector"], width)
    approx_scores = l2_normalize_rows(query_matrix) @ row_matrix.T
    not_self = query_ids[:, None] != row_ids
    effective_k = min(k, len(rows))
    cutoff = np.partition(
        np.where(not_self, approx_scores, -np.inf), -effective_k, axis=1
    )[:, [-effective_k]]
    query_idx, row_idx = np.nonzero(
        not_self
        & (
            approx_scores
            >= cutoff - ROUNDING_TOLERANCE * width * np.abs(row_matrix).max()
        )
    )

    scores = np.empty(len(query_idx))
    for start in range(0, len(query_idx), _PAIRS_PER_STEP):
        chunk = slice(start, start + _PAIRS_PER_STEP)
        scores[chunk] = rowwise_dot(
            query_matrix[query_idx[chunk]], row_matrix[row_idx[chunk]]
        )
    order = np.lexsort((row_ids[row_idx], -scores, query_idx))
    top_k = order[np.arange(len(query_idx)) - np.searchsorted(query_idx, query_idx) < k]
    return pa.record_batch(
        {
            "query_id": query_ids[query_idx[top_k]],
            "vec_id": row_ids[row_idx[top_k]],
            "score": scores[top_k],
        }
    )
