"""Tests for embedding near-duplicate detection against an all-pairs reference. All vectors are synthetic."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from tests.frames import make_df, rows
from tests.llm.corpus import (
    INVALID_VECTORS,
    VECTORS_SCHEMA,
    reference_connected_components,
    read_column_by_id,
    make_vectors_df,
    with_conflicting_columns,
)
from txrisk.llm import queries
from txrisk.llm.nn_descent import DescentSettings, find_embedding_duplicates

RESULT_COLUMNS = ("vec_id", "n_links", "component_id", "kept")


def brute_force(matrix, threshold=0.9):
    unit_vectors = matrix / np.linalg.norm(matrix, axis=1, keepdims=True)
    adjacency = unit_vectors @ unit_vectors.T >= threshold
    roots = reference_connected_components(
        range(len(matrix)), np.argwhere(np.triu(adjacency)).tolist()
    )
    return [
        (vec_id, int(adjacency[vec_id].sum()) - 1, root, vec_id == root)
        for vec_id, root in roots.items()
    ]


def test_finds_all_pairs_exact_duplicates_chains_and_dense_clusters(spark):
    rng = np.random.default_rng(1)
    base_vectors = rng.normal(size=(1_500, 32))
    angles = np.arange(8)[:, None] * 0.35
    matrix = rng.permutation(
        np.vstack(
            [
                base_vectors,
                3 * base_vectors[:100] + rng.normal(size=(100, 32)),
                np.repeat(base_vectors[:3], 40, axis=0),
                np.cos(angles) * np.eye(32)[0] + np.sin(angles) * np.eye(32)[1],
                base_vectors[200] + 0.05 * rng.normal(size=(700, 32)),
                base_vectors[200] + 0.45 * rng.normal(size=(30, 32)),
                base_vectors[201] + 0.33 * rng.normal(size=(200, 32)),
            ]
        )
    )
    result = find_embedding_duplicates(
        make_vectors_df(spark, matrix), settings=DescentSettings(tile_nodes=100)
    )
    assert rows(result, *RESULT_COLUMNS) == brute_force(matrix)
    assert result.first().audited_recall == 1


def test_large_near_duplicate_cluster_is_not_expanded_into_pairs(spark, traffic):
    matrix = np.random.default_rng(3).normal(size=(9_000, 32))
    matrix[::3] = matrix[0] + 0.1 * matrix[::3]
    with traffic() as record_counts:
        result = find_embedding_duplicates(
            make_vectors_df(spark, matrix), settings=DescentSettings(projections=2)
        )
    group_counts = rows(result.groupBy("n_links", "kept").count())
    assert group_counts == [(0, True, 6_000), (2_999, False, 2_999), (2_999, True, 1)]
    assert record_counts["shuffled"] < 3_000**2 / 4


def test_descent_finds_edges_missed_by_seeding_and_audit_reports_recall(spark):
    rng = np.random.default_rng(2)
    matrix = rng.normal(size=(3_000, 7))
    total_degree = sum(degree for _, degree, _, _ in brute_force(matrix))

    def measure_recall(max_passes):
        settings = DescentSettings(projections=1, max_passes=max_passes)
        result = find_embedding_duplicates(
            make_vectors_df(spark, matrix), settings=settings
        )
        return (
            result.groupBy().sum("n_links").first()[0] / total_degree,
            result.first().audited_recall,
        )

    with pytest.warns(UserWarning, match="audit"):
        initial_recall, audited_recall = measure_recall(0)
    assert initial_recall < 0.95 and audited_recall == pytest.approx(
        initial_recall, abs=0.03
    )
    assert min(measure_recall(5)) >= 0.99


def make_vectors_with_late_audited_pairs(spark, num_vectors, num_pairs):
    """Generate random vectors, including a few pairs with cosine similarity just above the threshold."""
    matrix = np.random.default_rng(4).normal(size=(num_vectors, 64))
    last_audited_ids = [
        row.id
        for row in spark.range(num_vectors)
        .orderBy(F.xxhash64("id").desc())
        .take(2 * num_pairs)
    ]
    for left_id, right_id in zip(last_audited_ids[::2], last_audited_ids[1::2]):
        basis = np.linalg.qr(matrix[[left_id, right_id]].T).Q.T
        matrix[left_id], matrix[right_id] = (
            basis[0],
            [np.cos(0.45), np.sin(0.45)] @ basis,
        )
    return matrix


def test_audit_expands_sample_until_it_finds_rare_edges(spark):
    vectors_df = make_vectors_df(
        spark, make_vectors_with_late_audited_pairs(spark, 3_000, 30)
    )
    with pytest.warns(UserWarning, match="audit found only"):
        result = find_embedding_duplicates(
            vectors_df, settings=DescentSettings(projections=1, max_passes=0)
        )
    assert result.first().audited_recall == pytest.approx(
        result.filter("n_links > 0").count() / 60
    )


def test_finds_edges_too_rare_to_audit_and_reports_null_recall(spark):
    matrix = make_vectors_with_late_audited_pairs(spark, 600, 5)
    result = find_embedding_duplicates(
        make_vectors_df(spark, matrix),
        settings=DescentSettings(audit_nodes=50, max_audit_blocks=2),
    )
    assert rows(result, *RESULT_COLUMNS) == brute_force(matrix)
    assert (
        result.first().audited_recall is None
        and dict(result.dtypes)["audited_recall"] == "double"
    )


def test_handles_edge_case_vectors_and_ids(spark, as_if_large):
    records = [
        (1, [3.0, 4.0]),
        (1, [3.0, 4.0]),
        (2, [3e200, 4e200, 0.0]),
        (3, [3e-200, 4e-200]),
        (3, None),
    ]
    records += [
        (4, [-3.0, -4.0]),
        (None, [3.0, 4.0]),
        *enumerate(INVALID_VECTORS * 2, 10),
    ]
    result = rows(
        find_embedding_duplicates(
            with_conflicting_columns(make_df(spark, VECTORS_SCHEMA, *records))
        ),
        *RESULT_COLUMNS,
    )
    assert result[:5] == [
        (None, 0, None, True),
        (1, 2, 1, True),
        (2, 2, 1, False),
        (3, 2, 1, False),
        (4, 0, 4, True),
    ]
    assert result[5:] == [(vec_id, 0, vec_id, True) for vec_id in range(10, 22)]


def test_cosine_threshold_is_inclusive(spark):
    result = find_embedding_duplicates(
        make_vectors_df(spark, [[5, 0], [4, 3], [4, -3.0000001]]), threshold=0.8
    )
    assert rows(result, "vec_id", "n_links") == [(0, 1), (1, 1), (2, 0)]


def test_handles_all_duplicate_and_empty_input(spark):
    assert rows(
        find_embedding_duplicates(make_vectors_df(spark, [[1, 2]] * 2)), *RESULT_COLUMNS
    ) == [(0, 1, 0, True), (1, 1, 0, False)]
    assert find_embedding_duplicates(make_df(spark, VECTORS_SCHEMA)).count() == 0


def test_query_matches_brute_force(spark, small_dir):
    embeddings = read_column_by_id(small_dir, "embeddings", "embedding")
    matrix = np.array([embeddings[vec_id] for vec_id in range(len(embeddings))])
    assert rows(
        queries.embedding_near_dedup(spark, small_dir), *RESULT_COLUMNS
    ) == brute_force(matrix)
