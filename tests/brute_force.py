"""Single-machine reference implementations used to validate the Spark models and metrics."""

import math

import numpy as np
import pandas as pd


def _expected_path_length(size):
    if size <= 2:
        return max(size - 1, 0)
    return 2 * (math.log(size - 1) + 0.5772156649) - 2 * (size - 1) / size


def path_length(tree, row):
    """Return the path length of `row`, a mapping of scaled features, in a saved isolation tree."""
    nodes = {node["node_no"]: node for node in tree}
    node, depth = nodes[1], 0
    while node["feature"] is not None:
        node = nodes[2 * node["node_no"] + (row[node["feature"]] > node["threshold"])]
        depth += 1
    return depth + _expected_path_length(node["node_size"])


def anomaly_score(path_lengths, sample_size):
    return 2 ** (-np.mean(path_lengths, axis=0) / _expected_path_length(sample_size))


def reference_anomaly_scores(
    train_points, test_points, num_trees=200, sample_size=256, seed=1
):
    """Score `test_points` with an independent isolation forest trained on `train_points`."""
    rng = np.random.default_rng(seed)
    size = min(sample_size, len(train_points))

    def compute_path_lengths(sample, points, depth):
        splittable_features = (
            np.flatnonzero(np.ptp(sample, axis=0) > 0) if len(sample) > 1 else []
        )
        if len(splittable_features) == 0 or depth >= math.ceil(math.log2(size)):
            return depth + _expected_path_length(len(sample))
        feature = rng.choice(splittable_features)
        threshold = rng.uniform(sample[:, feature].min(), sample[:, feature].max())
        result = np.empty(len(points))
        for compare in (np.less_equal, np.greater):
            mask = compare(points[:, feature], threshold)
            result[mask] = compute_path_lengths(
                sample[compare(sample[:, feature], threshold)], points[mask], depth + 1
            )
        return result

    samples = (
        train_points[rng.choice(len(train_points), size, replace=False)]
        for _ in range(num_trees)
    )
    return anomaly_score(
        [compute_path_lengths(sample, test_points, 0) for sample in samples], size
    )


def rank_correlation(left, right):
    return np.corrcoef(pd.Series(left).rank(), pd.Series(right).rank())[0, 1]


def roc_auc(labels, scores):
    labels = np.asarray(labels, dtype=bool)
    scores = np.asarray(scores)
    return (np.sign(scores[labels][:, None] - scores[~labels]).mean() + 1) / 2


def squared_distances(points, centroids):
    return ((points[:, None] - centroids) ** 2).sum(axis=2)


def k_means_cost(points, k, seed):
    rng = np.random.default_rng(seed)
    centroids = points[rng.choice(len(points), 1)]
    while len(centroids) < k:
        weights = squared_distances(points, centroids).min(axis=1)
        centroids = np.vstack(
            [centroids, rng.choice(points, p=weights / weights.sum())]
        )
    for _ in range(50):
        assignments = squared_distances(points, centroids).argmin(axis=1)
        centroids = np.array(
            [
                points[assignments == cluster].mean(axis=0)
                for cluster in np.unique(assignments)
            ]
        )
    return squared_distances(points, centroids).min(axis=1).sum()
