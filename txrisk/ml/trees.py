"""NumPy kernels that run on executors: building one isolation tree and scoring one batch of rows.

Implements Liu, Ting and Zhou, "Isolation Forest" (ICDM 2008). A tree is a list of nodes with
binary heap indexing: node 1 is the root and node k has children 2k and 2k + 1.

This module is serialised with the tasks, so it must not import anything from the package.
"""

import math
from collections.abc import Iterator, Sequence

import numpy as np

EULER_GAMMA = 0.5772156649

# Standardised values closer than this differ only by rounding error and are not split.
MIN_SPLIT_RANGE = 1e-12

_WORD_BITS = 64
_WORDS_PER_BLOCK = 64
_ROWS_PER_STEP = 512


def expected_depth(size: int) -> float:
    """Return the average number of additional splits needed to isolate one of `size` rows."""
    if size <= 2:
        return float(size == 2)
    return 2 * (math.log(size - 1) + EULER_GAMMA) - 2 * (size - 1) / size


def grow_tree(
    sample: np.ndarray, features: Sequence[str], seed: Sequence[int]
) -> list[dict]:
    """Build a tree by splitting the sample randomly until rows are isolated or max depth is reached."""
    last_level_start = 1 << math.ceil(math.log2(len(sample)))
    random_draws = np.random.default_rng(seed).random((last_level_start, 2))
    nodes, queue = [], [(1, sample)]
    for node_no, rows in queue:
        node = {
            "node_no": node_no,
            "feature": None,
            "threshold": None,
            "node_size": len(rows),
        }
        nodes.append(node)
        if len(rows) < 2 or node_no >= last_level_start:
            continue
        low, high = rows.min(axis=0), rows.max(axis=0)
        splittable = np.flatnonzero(high - low > MIN_SPLIT_RANGE)
        if splittable.size:
            column = splittable[int(random_draws[node_no, 0] * splittable.size)]
            threshold = low[column] + random_draws[node_no, 1] * (
                high[column] - low[column]
            )
            threshold = min(threshold, math.nextafter(high[column], -math.inf))
            node.update(feature=features[column], threshold=float(threshold))
            left_mask = rows[:, column] <= threshold
            queue += [
                (2 * node_no, rows[left_mask]),
                (2 * node_no + 1, rows[~left_mask]),
            ]
    return nodes


def _iter_leaves(
    tree: list[dict], features: Sequence[str]
) -> Iterator[tuple[list, list, float]]:
    """Yield each leaf's feature bounds (`low < x <= high`) and path length."""
    nodes = {node["node_no"]: node for node in tree}
    queue = [(1, [-math.inf] * len(features), [math.inf] * len(features))]
    for node_no, low, high in queue:
        node = nodes[node_no]
        if node["feature"] is None:
            yield low, high, node_no.bit_length() - 1 + expected_depth(
                node["node_size"]
            )
            continue
        column = features.index(node["feature"])
        left_high, right_low = list(high), list(low)
        left_high[column] = min(high[column], node["threshold"])
        right_low[column] = max(low[column], node["threshold"])
        queue += [(2 * node_no, low, left_high), (2 * node_no + 1, right_low, high)]


class LeafIndex:
    """Bitmask index that finds a row's leaf in every tree without tree traversal.

    For each feature and each interval between two thresholds, a bitmask marks the reachable
    leaves. A bitwise AND across a row's features leaves one set bit per tree. This follows Lucchese
    et al., "QuickScorer" (SIGIR 2015), and is several times faster than traversal in NumPy.
    """

    def __init__(
        self, trees: Sequence[list[dict]], features: Sequence[str], sample_size: int
    ):
        words = []
        for tree in trees:
            leaves = list(_iter_leaves(tree, features))
            words += [
                leaves[i : i + _WORD_BITS] for i in range(0, len(leaves), _WORD_BITS)
            ]
        self._blocks = [
            _Block(words[i : i + _WORDS_PER_BLOCK], len(features))
            for i in range(0, len(words), _WORDS_PER_BLOCK)
        ]
        # Binary search each value once across all edges; a lookup table then gives its interval in each block.
        self._edges = [
            np.unique(np.concatenate(edges))
            for edges in zip(*(b.edges for b in self._blocks))
        ]
        self._stretches = [
            list(map(np.searchsorted, block.edges, self._edges))
            for block in self._blocks
        ]
        self._normal_total = len(trees) * expected_depth(sample_size)

    def anomaly_scores(self, columns: Sequence[np.ndarray]) -> np.ndarray:
        """Return scores in (0, 1] for standardised feature columns. Shorter paths score higher."""
        positions = list(map(np.searchsorted, self._edges, columns))
        total_path_length = sum(
            block.path_lengths(list(map(np.take, intervals, positions)))
            for block, intervals in zip(self._blocks, self._stretches)
        )
        return np.exp2(-total_path_length / self._normal_total)


class _Block:
    """Leaf bitmasks for a few trees, sized to fit the CPU cache. A word never spans two trees."""

    def __init__(self, words: list[list[tuple]], feature_count: int):
        low = np.full((len(words), _WORD_BITS, feature_count), np.inf)
        high = np.full_like(low, np.inf)
        self._lengths = np.zeros((len(words), _WORD_BITS + 1))
        for word_idx, leaves in enumerate(words):
            leaf_slots = (word_idx, slice(len(leaves)))
            low[leaf_slots], high[leaf_slots], self._lengths[leaf_slots] = zip(*leaves)

        self.edges, self._masks = [], []
        for lows, highs in zip(
            low.reshape(-1, feature_count).T, high.reshape(-1, feature_count).T
        ):
            edges = np.unique(np.concatenate([lows[lows > -np.inf], highs, [np.inf]]))
            reachable = (lows < edges[:, None]) & (edges[:, None] <= highs)
            self.edges.append(edges)
            self._masks.append(
                np.packbits(reachable, axis=1, bitorder="little").view("<u8")
            )

    def path_lengths(self, intervals: Sequence[np.ndarray]) -> np.ndarray:
        word_offsets = np.arange(0, self._lengths.size, _WORD_BITS + 1)
        totals = np.empty(len(intervals[0]))
        for start in range(0, len(totals), _ROWS_PER_STEP):
            chunk = slice(start, start + _ROWS_PER_STEP)
            leaf_mask = self._masks[0].take(intervals[0][chunk], axis=0)
            for masks, feature_intervals in zip(self._masks[1:], intervals[1:]):
                leaf_mask &= masks.take(feature_intervals[chunk], axis=0)
            # Index of the single set bit. A zero word gives 64, where the path length is 0.
            leaf_idx = np.bitwise_count(leaf_mask - np.uint64(1))
            totals[chunk] = self._lengths.take(word_offsets + leaf_idx).sum(axis=1)
        return totals
