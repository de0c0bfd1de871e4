"""A per-worker cache of values computed for words, since most words recur across batches."""

from collections.abc import Callable

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from filinglake.sizing import MIB

MAX_CACHE_BYTES = 40 * MIB


class WordCache:
    """A size-bounded cache of values by word. Eviction affects performance but never results."""

    def __init__(self, value_type: pa.DataType, max_bytes: int = MAX_CACHE_BYTES):
        self._words = pa.array([], pa.large_binary())
        self._values = pa.array([], value_type)
        self._max_bytes = max_bytes

    def values(
        self, words: pa.Array, compute: Callable[[pa.Array], pa.Array]
    ) -> pa.Array:
        """Return the values of distinct ``words``, passing only cache misses to ``compute``."""
        query_indices = pc.index_in(self._words, words).fill_null(-1).to_numpy()
        cache_indices = np.full(len(words), -1)
        cache_indices[query_indices[query_indices >= 0]] = np.flatnonzero(
            query_indices >= 0
        )
        misses = words.filter(cache_indices < 0)
        cache_indices[cache_indices < 0] = len(query_indices) + np.arange(len(misses))

        keys = pa.concat_arrays([self._words, misses])
        values = pa.concat_arrays([self._values, compute(misses)])
        # Frequent words tend to be cached first, so retain the older half when evicting.
        n_retained = (
            len(keys)
            if keys.nbytes + values.nbytes <= self._max_bytes
            else len(query_indices) // 2
        )
        self._words, self._values = keys[:n_retained], values[:n_retained]
        return values.take(cache_indices)
