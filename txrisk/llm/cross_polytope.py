"""Multiprobe cross-polytope LSH (Andoni, Indyk, Laarhoven, Razenshteyn and Schmidt, 2015).

A unit vector is rotated pseudo-randomly and hashed to the nearest signed axis. A bucket id combines
the hashes of several such polytopes, and each hash table uses independent rotations.
"""

import math
from dataclasses import dataclass

import numpy as np

_ROTATION_STEPS = 3


def hadamard_transform(columns: np.ndarray) -> np.ndarray:
    """Apply the normalised Walsh-Hadamard transform to each column. Column length must be a power of two."""
    dim, stride = len(columns), 1
    while stride < dim:
        pairs = columns.reshape(dim // (2 * stride), 2, -1)
        columns = np.stack(
            [pairs[:, 0] + pairs[:, 1], pairs[:, 0] - pairs[:, 1]], axis=1
        ).reshape(columns.shape)
        stride *= 2
    return columns / math.sqrt(dim)


@dataclass(frozen=True)
class CrossPolytopeHash:
    """Cross-polytope hash functions for a set of LSH tables.

    `signs` holds random sign flips indexed by table, polytope, rotation step and coordinate.
    `axes` holds the number of axes each polytope uses.
    """

    signs: np.ndarray
    axes: tuple[int, ...]

    @classmethod
    def create(
        cls, width: int, buckets: float, tables: int, seed: int
    ) -> "CrossPolytopeHash":
        """Create hash tables with about `buckets` buckets each, using at least one full polytope."""
        padded_dim = 1 << (width - 1).bit_length()
        bits_per_polytope = padded_dim.bit_length()
        num_polytopes, remaining_bits = divmod(
            max(round(math.log2(max(buckets, 1))), bits_per_polytope), bits_per_polytope
        )
        axes = (padded_dim,) * num_polytopes + (
            (1 << remaining_bits - 1,) if remaining_bits else ()
        )
        shape = (tables, len(axes), _ROTATION_STEPS, padded_dim, 1)
        return cls(np.random.default_rng(seed).choice(np.float32([-1, 1]), shape), axes)

    @property
    def buckets_per_table(self) -> int:
        return math.prod(2 * num_axes for num_axes in self.axes)

    def nearest_buckets(self, unit_vectors: np.ndarray, num_probes: int) -> np.ndarray:
        """Return the top `num_probes` buckets per vector and table, starting with the vector's own bucket.

        Bucket ids are unique across tables.
        """
        columns = np.zeros((self.signs.shape[3], len(unit_vectors)), np.float32)
        columns[: unit_vectors.shape[1]] = unit_vectors.T
        return np.stack(
            [
                self._probe(columns, table_index, num_probes)
                for table_index in range(len(self.signs))
            ],
            axis=1,
        )

    def _probe(
        self, columns: np.ndarray, table_index: int, num_probes: int
    ) -> np.ndarray:
        buckets = np.full((columns.shape[1], 1), table_index)
        scores = np.zeros((columns.shape[1], 1))
        for signs, num_axes in zip(self.signs[table_index], self.axes):
            rotated = columns
            for sign_flips in signs:
                rotated = hadamard_transform(rotated * sign_flips)
            vertices, similarities = _top_k(
                np.concatenate([rotated[:num_axes], -rotated[:num_axes]]).T, num_probes
            )
            # Prune candidates: the i-th best partial bucket with the j-th best vertex has i * j combinations at least as good.
            rank_bounds = np.outer(
                np.arange(buckets.shape[1]) + 1, np.arange(vertices.shape[1]) + 1
            )
            bucket_indices, vertex_indices = np.nonzero(rank_bounds <= num_probes)
            top_indices, scores = _top_k(
                scores[:, bucket_indices] + similarities[:, vertex_indices], num_probes
            )
            buckets = np.take_along_axis(
                buckets[:, bucket_indices] * 2 * num_axes + vertices[:, vertex_indices],
                top_indices,
                axis=1,
            )
        return buckets


def _top_k(values: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the indices and values of each row's `k` largest entries, in descending order."""
    indices = (
        values.argmax(axis=1)[:, None]
        if k == 1
        else np.argsort(-values, kind="stable")[:, :k]
    )
    return indices, np.take_along_axis(values, indices, axis=1)
