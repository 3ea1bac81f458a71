"""Shared helpers for embedding operators: vector validation, sampling and reproducible arithmetic."""

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Error tolerance of matrix products, relative to the vector norms. Comparisons within it are recomputed.
ROUNDING_TOLERANCE = 1e-12


def deduplicate_vectors(embeddings: DataFrame) -> DataFrame:
    """Return one row per `vec_id` (as `id`) with its `vector`, or null if it has no valid vector.

    A vector is invalid if it is null, empty or all zeros, has a null or non-finite component, or has no
    id. If an id has several valid vectors, the lexicographically smallest is kept.
    """
    is_float32 = (
        dict(embeddings.select("embedding").dtypes)["embedding"] == "array<float>"
    )
    vector = (
        F.col("embedding") if is_float32 else F.col("embedding").cast("array<double>")
    )
    is_finite = F.forall(vector, lambda component: F.abs(component) < float("inf"))
    is_valid = (
        F.col("vec_id").isNotNull()
        & is_finite
        & F.exists(vector, lambda component: component != 0)
    )
    vectors = embeddings.select(
        F.col("vec_id").cast("long").alias("id"),
        F.when(is_valid, vector).alias("vector"),
    )
    return vectors.groupBy("id").agg(F.min("vector").alias("vector"))


def vector_digest() -> Column:
    """Return a 128-bit hash of `vector` for identifying exact duplicates."""
    return F.struct(
        F.xxhash64("vector").alias("forward"),
        F.xxhash64(F.lit(1), F.reverse("vector")).alias("backward"),
    )


def get_count_and_dimension(vectors: DataFrame) -> tuple[int, int]:
    """Return the number of vectors and their maximum dimension."""
    count, width = vectors.agg(F.count("*"), F.max(F.size("vector"))).first()
    return count, width or 1


def sample_vectors(vectors: DataFrame, sample_size: int) -> pa.RecordBatch:
    """Deterministically sample up to `sample_size` rows, ordered by id hash. The input must not be empty."""
    return (
        vectors.orderBy(F.xxhash64("id"), "id")
        .limit(sample_size)
        .toArrow()
        .combine_chunks()
        .to_batches()[0]
    )


def exclude_sampled(vectors: DataFrame, sample: pa.RecordBatch) -> DataFrame:
    """Return the rows that come after `sample` in the ordering used by `sample_vectors`."""
    last_id = F.lit(sample["id"][-1].as_py()).cast("long")
    return vectors.filter(
        F.array(F.xxhash64("id"), "id") > F.array(F.xxhash64(last_id), last_id)
    )


def to_padded_matrix(vectors: pa.ListArray, width: int) -> np.ndarray:
    """Convert vectors to the rows of a float64 matrix, zero-padding shorter ones to `width`."""
    matrix = np.zeros((len(vectors), width))
    matrix[np.arange(width) < vectors.value_lengths().to_numpy()[:, None]] = (
        vectors.flatten().to_numpy()
    )
    return matrix


def rescale_rows(matrix: np.ndarray) -> np.ndarray:
    """Scale each row by a power of two (an exact operation) to avoid overflow and underflow when squaring."""
    return np.ldexp(matrix, -np.frexp(np.abs(matrix).max(axis=1, keepdims=True))[1])


def l2_normalize_rows(matrix: np.ndarray) -> np.ndarray:
    scaled = rescale_rows(matrix)
    return scaled / np.linalg.norm(scaled, axis=1, keepdims=True)


def rowwise_dot(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Compute row-wise dot products, summing sequentially so equal inputs always give identical results."""
    return np.cumsum(left * right, axis=1)[:, -1]
