"""Size-limited caching of expensive per-word results across batches in a Python worker."""

from collections.abc import Callable
from typing import TypeVar

import numpy as np
import pyarrow as pa
from pyspark.sql import SparkSession

from stacktide.llm.arrays import lookup_indices, to_python_list

Kept = TypeVar("Kept")

MAX_CACHE_BYTES = 40 << 20


def cache_per_worker(
    spark: SparkSession, factory: Callable[[], Kept]
) -> Callable[[], Kept]:
    """Return a getter that calls `factory` once per Python worker and reuses the result across tasks.

    Workers retain broadcast values for the duration of a job, so an empty broadcast list is used as
    the cache.
    """
    cache = spark.sparkContext.broadcast([])

    def get_or_create() -> Kept:
        if not cache.value:
            cache.value.append(factory())
        return cache.value[0]

    return get_or_create


class MemoCache:
    """Memoize a function from strings to integer lists, caching the first `limit` bytes of entries.

    Entries are never evicted, since the first strings seen in a corpus tend to be the most frequent.
    """

    def __init__(
        self, compute: Callable[[list[str]], pa.ListArray], limit: int = MAX_CACHE_BYTES
    ):
        self._compute, self._limit = compute, limit
        self._keys = pa.array([], pa.string())
        self._values = pa.array([], pa.list_(pa.int32()))

    def __call__(self, distinct_keys: pa.Array) -> pa.ListArray:
        # The cache is larger, so hashing the batch and scanning the cache is faster than the reverse.
        batch_indices = lookup_indices(self._keys, distinct_keys)
        cache_indices = np.full(len(distinct_keys), -1)
        cache_indices[batch_indices[batch_indices >= 0]] = np.flatnonzero(
            batch_indices >= 0
        )
        missing_keys = distinct_keys.filter(cache_indices < 0)
        cache_indices[cache_indices < 0] = len(self._keys) + np.arange(
            len(missing_keys)
        )
        values = pa.concat_arrays(
            [self._values, self._compute(to_python_list(missing_keys))]
        )
        if self._keys.nbytes + missing_keys.nbytes + values.nbytes <= self._limit:
            self._keys, self._values = (
                pa.concat_arrays([self._keys, missing_keys]),
                values,
            )
        return values.take(cache_indices)
