"""Utilities for running vectorized code in Spark tasks with bounded memory."""

import weakref
from collections.abc import Callable, Iterator
from itertools import pairwise
from types import MethodType

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, SparkSession
from pyspark.sql.functions import arrow_udf

from tipoff.llm.columns import sanitize_utf8

# Process texts in slices of this size, since intermediate arrays are many times larger.
SLICE_BYTES = 2 << 20

_BATCH_BYTES_CONF = "spark.sql.execution.arrow.maxBytesPerBatch"


def limit_arrow_batch_size(spark: SparkSession) -> None:
    """Cap the size of the Arrow batches executors buffer for Python, unless already configured."""
    if spark.conf.get(_BATCH_BYTES_CONF, None) is None:
        spark.conf.set(_BATCH_BYTES_CONF, str(4 * SLICE_BYTES))


def iter_text_slices(texts: pa.Array) -> Iterator[pa.Array]:
    """Yield consecutive slices of about `SLICE_BYTES`. A text is never split, even if longer."""
    ends = np.cumsum(pc.binary_length(texts).to_numpy(), dtype=np.int64)
    starts = np.flatnonzero(np.diff(ends // SLICE_BYTES, prepend=-1))
    for start, stop in pairwise([*starts, len(texts)]):
        yield texts[start:stop]


def map_texts(
    spark: SparkSession,
    text: Column | str,
    function: Callable[[pa.Array], pa.Array],
    return_type: str,
) -> Column:
    """Apply `function` to a text column as an Arrow UDF. Its input arrays never contain nulls."""

    def map_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            yield from map(function, iter_text_slices(batch))
            pa.default_memory_pool().release_unused()

    limit_arrow_batch_size(spark)
    return arrow_udf(map_batches, return_type)(sanitize_utf8(text))


class WorkerSingleton:
    """An object that is lazily created once per Python worker and reused across tasks.

    The arguments to `factory` are broadcast, so they must be plain data of bounded size.
    """

    def __init__(self, spark: SparkSession, factory: Callable, *arguments):
        self._build = factory
        self._shared = spark.sparkContext.broadcast({"arguments": arguments})

    def get(self):
        """Return this worker's instance, creating it on first use."""
        state = self._shared.value
        if "built" not in state:
            state["built"] = self._build(*state["arguments"])
        return state["built"]


class BoundedCache(dict):
    """A size-limited cache that memoizes a function's results for short keys.

    When full, it evicts the newest half: frequent words appear early and so are in the oldest half.
    """

    def __init__(
        self, function: Callable, max_entries: int = 500_000, max_key_length: int = 64
    ):
        # Bind methods weakly so the cache does not keep its owner alive after a worker is done.
        if isinstance(function, MethodType):
            function = MethodType(function.__func__, weakref.proxy(function.__self__))
        self.function = function
        self.max_entries = max_entries
        self.max_key_length = max_key_length

    def __missing__(self, key):
        value = self.function(key)
        if len(self) >= self.max_entries:
            for _ in range(len(self) // 2):
                self.popitem()
        if len(key) <= self.max_key_length:
            self[key] = value
        return value

    def of_each(self, keys: pa.Array) -> list:
        """Return the result for each string in `keys`, computing it on a cache miss."""
        return list(map(self.__getitem__, keys.to_numpy(zero_copy_only=False)))
