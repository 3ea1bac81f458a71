"""Tests for isolation forest scoring, fitting and persistence."""

from dataclasses import replace

import numpy as np
import pytest

from tests import brute_force, samples
from tests.frames import column, make_df, rows
from txrisk.errors import ModelError, ModelTooLargeError
from txrisk.ml import store, trees
from txrisk.ml.scaler import fit_scaler
from txrisk.schema import FEATURES

SCHEMA = "id long, " + ", ".join(f"{name} double" for name in FEATURES)
NUM_OUTLIERS = 5


def make_node(*fields):
    return dict(zip(("node_no", "feature", "threshold", "node_size"), fields))


@pytest.fixture(scope="module")
def table(spark):
    """Return more feature rows than the forest needs. The first `NUM_OUTLIERS` are injected outliers."""
    values = np.random.default_rng(3).normal(size=(4_000, len(FEATURES)))
    values[:NUM_OUTLIERS] += 8
    return make_df(
        spark, SCHEMA, *((row_id, *row) for row_id, row in enumerate(values))
    )


def test_hand_built_tree_returns_expected_scores():
    tree = [
        make_node(1, "x", 0.5, 4),
        make_node(2, None, None, 1),
        make_node(3, None, None, 3),
    ]
    scores = trees.LeafIndex([tree], ["x"], 4).anomaly_scores(
        [np.array([-np.inf, 0.5, 0.6, np.inf])]
    )
    assert scores == pytest.approx([0.687744, 0.687744, 0.437660, 0.437660], abs=1e-6)
    assert trees.expected_depth(256) == pytest.approx(10.244771)


@pytest.mark.parametrize("sample_size", [2, 37, 2_048])
def test_leaf_index_matches_tree_traversal(sample_size):
    rng = np.random.default_rng(sample_size)
    feature_names = ["a", "b", "c"]
    forest = [
        trees.grow_tree(rng.random((sample_size, 3)), feature_names, [seed])
        for seed in range(70)
    ]
    forest.append([make_node(1, None, None, sample_size)])
    boundary_points = [[tree[0]["threshold"]] * 3 for tree in forest[:-1]]
    points = np.vstack([rng.random((600, 3)), boundary_points])
    path_lengths = [
        [brute_force.path_length(tree, dict(zip(feature_names, row))) for row in points]
        for tree in forest
    ]
    scores = trees.LeafIndex(forest, feature_names, sample_size).anomaly_scores(
        points.T
    )
    assert scores == pytest.approx(
        brute_force.anomaly_score(path_lengths, sample_size), abs=1e-12
    )


def test_scaler_uses_population_stddev_and_unit_scale_for_constant_features(spark):
    df = make_df(spark, "a double, b double", (1.0, 5.0), (2.0, 5.0), (3.0, 5.0))
    assert rows(fit_scaler(df, ["a", "b"])) == [
        ("a", 1, 2, pytest.approx(0.816497)),
        ("b", 2, 5, 1),
    ]


def _invalid_model_cases():
    *params, scaler = samples.make_model_tables()["model_params"][0]
    leaves = [(2, None, None, 1), (3, None, None, 1)]
    yield "no trees", {"model_trees": []}
    yield "no root", {"model_trees": [(1, leaves)]}
    yield "lacks a child", {"model_trees": [(1, [(1, "gas", 0.0, 2), leaves[0]])]}
    yield "unknown feature", {"model_trees": [(1, [(1, "colour", 0.0, 2), *leaves])]}
    yield "exactly one row", {"model_params": [(*params, scaler)] * 2}
    yield "nine features", {"model_params": [(*params, scaler[1:])]}
    yield "positive scale", {
        "model_params": [(*params, [("value_eth", 0.0, 0.0), *scaler[1:]])]
    }


@pytest.mark.parametrize(("problem", "tables"), list(_invalid_model_cases()))
def test_load_model_rejects_malformed_model(spark, tmp_path, problem, tables):
    with pytest.raises(ModelError, match=problem):
        store.load_model(spark, samples.write_dataset(tmp_path, tables))


def test_unreadable_model_falls_back_with_warning(spark, tmp_path):
    samples.write_dataset(tmp_path, {})
    # Simulate corruption by writing plain text in place of a Parquet file.
    (tmp_path / store.TREES_TABLE).write_text("this is not a table")
    with pytest.warns(RuntimeWarning, match="cannot be read"):
        assert store.load_model_or_warn(spark, tmp_path) is None


def test_oversized_model_raises_instead_of_falling_back_to_heuristic(
    spark, configured, model_dir
):
    with configured({store.MAX_NODES_SETTING: 3}), pytest.raises(
        ModelTooLargeError, match=store.MAX_NODES_SETTING
    ):
        store.load_model_or_warn(spark, model_dir)
