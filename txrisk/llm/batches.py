"""Utilities for splitting Arrow batches into blocks with bounded memory usage."""

from collections.abc import Callable, Iterable, Iterator, Sequence
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql import functions as F

BLOCK_BYTES = 2 << 20


def block_bounds(
    texts: pa.Array, block_bytes: int = BLOCK_BYTES
) -> Iterator[tuple[int, int]]:
    """Yield index ranges of about `block_bytes` of whole texts, releasing unused Arrow memory after each."""
    for bounds in run_bounds(
        np.cumsum(pc.binary_length(texts).to_numpy(), dtype=np.int64) // block_bytes
    ):
        yield bounds
        pa.default_memory_pool().release_unused()


def iter_text_blocks(
    arrays: Iterable[pa.Array], block_bytes: int = BLOCK_BYTES
) -> Iterator[pa.Array]:
    """Split text arrays into blocks of about `block_bytes`."""
    for texts in arrays:
        for start, end in block_bounds(texts, block_bytes):
            yield texts[start:end]


def map_texts(
    text: Column,
    func: Callable[[Iterator[pa.Array]], Iterator[pa.Array]],
    return_type: str,
    block_bytes: int = BLOCK_BYTES,
) -> Column:
    """Apply `func` to blocks of non-null texts as an Arrow UDF, producing one value per text."""

    def apply(arrays: Iterator[pa.Array]) -> Iterator[pa.Array]:
        yield from func(iter_text_blocks(arrays, block_bytes))

    return F.arrow_udf(apply, return_type)(text)


def run_bounds(keys: np.ndarray) -> Iterator[tuple[int, int]]:
    """Return the start and end indices of each run of equal keys."""
    boundaries = np.flatnonzero(keys[1:] != keys[:-1]) + 1
    return pairwise([0, *boundaries.tolist(), len(keys)] if len(keys) else [])


def align_batches_to_groups(
    batches: Iterable[pa.RecordBatch], key: str
) -> Iterator[pa.RecordBatch]:
    """Rechunk batches sorted by `key` so that no group spans two batches. Group size must be bounded."""
    pending = []
    for batch in filter(len, batches):
        batch = pa.concat_batches([*pending, batch])
        keys = batch[key].to_numpy()
        last_group_start = int(np.searchsorted(keys, keys[-1]))
        if last_group_start:
            yield batch[:last_group_start]
        pending = [batch[last_group_start:]]
    yield from pending


def list_array(values: np.ndarray, lengths: Sequence[int] | np.ndarray) -> pa.ListArray:
    """Build a list array by splitting `values` into consecutive slices of the given lengths."""
    return pa.ListArray.from_arrays(
        np.cumulative_sum(lengths, dtype=np.int32, include_initial=True), values
    )


def struct_array(**fields: pa.Array | np.ndarray) -> pa.StructArray:
    return pa.StructArray.from_arrays(list(fields.values()), list(fields))
