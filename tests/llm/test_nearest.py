"""Tests for cross-polytope LSH nearest-neighbour search against brute force. All vectors are synthetic."""

from functools import reduce

import numpy as np
import pytest

from tests.frames import make_df, rows
from tests.llm.corpus import (
    INVALID_VECTORS,
    VECTORS_SCHEMA,
    read_column_by_id,
    make_vectors_df,
    with_conflicting_columns,
)
from txrisk.llm import queries
from txrisk.llm.cross_polytope import CrossPolytopeHash, hadamard_transform
from txrisk.llm.nearest import nearest_neighbours

RESULT_COLUMNS = ("query_id", "rank", "vec_id", "score")


def validate_and_compute_recall(result, matrix, k=20):
    """Validate ranks, ordering and exact scores for each query (every 20th vector) and return recall@k."""
    result_rows = rows(result, *RESULT_COLUMNS)
    query_ids = range(0, len(matrix), 20)
    hits = 0
    assert [row[:2] for row in result_rows] == [
        (query_id, rank + 1) for query_id in query_ids for rank in range(k)
    ]
    for i, query_id in enumerate(query_ids):
        scores = np.cumsum(matrix * matrix[query_id], axis=1)[:, -1]
        exact_ranking = [
            vec_id
            for vec_id in np.argsort(-scores, kind="stable").tolist()
            if vec_id != query_id
        ]
        neighbour_scores = {row[2]: row[3] for row in result_rows[i * k : (i + 1) * k]}
        assert list(neighbour_scores.items()) == [
            (vec_id, scores[vec_id])
            for vec_id in exact_ranking
            if vec_id in neighbour_scores
        ]
        hits += len(neighbour_scores.keys() & exact_ranking[:k])
    return hits / len(result_rows)


def test_fast_hadamard_transform_matches_matrix_product():
    matrix = reduce(np.kron, [np.array([[1, 1], [1, -1]])] * 4) / 4
    column_vectors = np.random.default_rng(1).normal(size=(16, 5))
    assert hadamard_transform(column_vectors) == pytest.approx(matrix @ column_vectors)


def test_probe_sequence_starts_at_own_bucket_and_covers_all_buckets():
    hasher = CrossPolytopeHash.create(width=3, buckets=256, tables=2, seed=1)
    vectors = np.random.default_rng(1).normal(size=(20, 3))
    all_probes = hasher.nearest_buckets(vectors, 1_000)
    assert hasher.axes == (4, 4, 2)
    assert (np.sort(all_probes.reshape(20, -1)) == np.arange(512)).all()
    assert (hasher.nearest_buckets(vectors, 1) == all_probes[:, :, :1]).all()


@pytest.mark.parametrize(
    "shape",
    ["uniform", "uneven lengths", "a third are near copies", "a third are copies"],
)
def test_recall_is_at_least_90_percent_and_matches_audit(spark, shape):
    rng = np.random.default_rng(2)
    matrix = rng.normal(size=(4_500, 24))
    if shape == "uneven lengths":
        matrix *= rng.lognormal(size=(len(matrix), 1))
    elif shape != "uniform":
        matrix[::3] = matrix[0] + ("near" in shape) * 0.01 * matrix[::3]
    vectors_df = make_vectors_df(spark, matrix)
    result = nearest_neighbours(
        vectors_df,
        vectors_df.filter("vec_id % 20 = 0"),
        bucket_rows=16,
        audit_queries=200,
    )
    recall = validate_and_compute_recall(result, matrix)
    assert recall >= 0.9 and result.first().audited_recall == pytest.approx(
        recall, abs=0.02
    )


def test_small_input_returns_all_neighbours_and_skips_invalid_rows(spark):
    records = [(0, [1.0, 2.0]), (0, [1.0, 2.0]), (1, [-1.0, -2.0]), (3, [3.0])]
    records += [(2, [1.0, 1.0, 9.0]), (None, [9.0, 9.0])]
    vectors_df = with_conflicting_columns(
        make_df(spark, VECTORS_SCHEMA, *records, *enumerate(INVALID_VECTORS, 10))
    )
    result = nearest_neighbours(
        vectors_df, vectors_df.filter("vec_id IS NULL OR vec_id = 0 OR vec_id >= 10")
    )
    assert rows(result, *RESULT_COLUMNS) == [
        (0, 1, 2, 3.0),
        (0, 2, 3, 3.0),
        (0, 3, 1, -5.0),
    ]


def test_returns_no_rows_without_candidates_or_queries(spark):
    single_df = make_vectors_df(spark, [[1, 2]])
    for vectors_df, query_df in (
        (single_df, single_df),
        (single_df.limit(0), single_df),
        (single_df, single_df.limit(0)),
    ):
        assert rows(nearest_neighbours(vectors_df, query_df), *RESULT_COLUMNS) == []


def test_query_meets_recall_target(spark, small_dir):
    embeddings = read_column_by_id(small_dir, "embeddings", "embedding")
    matrix = np.array([embeddings[vec_id] for vec_id in range(len(embeddings))])
    assert (
        validate_and_compute_recall(
            queries.nearest_neighbour_search(spark, small_dir), matrix
        )
        >= 0.9
    )
