"""Memoize a function's results within a single task."""

from collections.abc import Callable

import pyarrow as pa

MAX_CACHED_STRINGS = 1_000_000


class Memo:
    """A memoized string-to-bytes function, cached in Arrow arrays that use a fifth of the memory of a dict.

    The function takes and returns an array. The first `limit` distinct strings are cached, which tends
    to include the frequent ones; any other string is computed once per call in which it appears.
    """

    def __init__(
        self, function: Callable[[pa.Array], pa.Array], limit: int = MAX_CACHED_STRINGS
    ):
        self._function, self._limit = function, limit
        self._strings = pa.array([], pa.string())
        self._results = pa.array([], pa.binary())

    @classmethod
    def of_each(cls, function: Callable[[str], bytes]) -> "Memo":
        """Memoize a scalar function that takes one string at a time."""
        return cls(
            lambda strings: pa.array(
                map(function, strings.to_numpy(zero_copy_only=False)), pa.binary()
            )
        )

    def get(self, strings: pa.Array) -> pa.Array:
        num_cached = min(len(self._strings), self._limit)
        encoded = pa.concat_arrays(
            [self._strings[:num_cached], strings]
        ).dictionary_encode()
        new_results = self._function(encoded.dictionary[num_cached:])
        self._strings, self._results = encoded.dictionary, pa.concat_arrays(
            [self._results[:num_cached], new_results]
        )
        return self._results.take(encoded.indices[num_cached:])
