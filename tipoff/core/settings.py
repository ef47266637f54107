"""Temporary Spark config defaults that never override values set explicitly on the session."""

import threading
from collections import Counter
from collections.abc import Iterator
from contextlib import AbstractContextManager, contextmanager

from pyspark.sql import SparkSession

_REF_COUNT_LOCK = threading.Lock()
_ref_counts: Counter[tuple[SparkSession, str]] = Counter()


@contextmanager
def preferring(spark: SparkSession, key: str, value: str) -> Iterator[None]:
    """Apply a default to an unset config key for as long as any thread is inside this context."""
    with _REF_COUNT_LOCK:
        is_managed = _ref_counts[spark, key] > 0 or spark.conf.get(key, None) is None
        if is_managed:
            _ref_counts[spark, key] += 1
            spark.conf.set(key, value)
    try:
        yield
    finally:
        with _REF_COUNT_LOCK:
            if is_managed:
                _ref_counts[spark, key] -= 1
                if _ref_counts[spark, key] == 0:
                    del _ref_counts[spark, key]
                    spark.conf.unset(key)


def small_partitions(spark: SparkSession) -> AbstractContextManager[None]:
    """Default to a small advisory partition size while sorting repetitive rows, such as forecasts.

    Adaptive query execution coalesces partitions by compressed size, which for such rows is a
    small fraction of what a task holds in memory.
    """
    return preferring(spark, "spark.sql.adaptive.advisoryPartitionSizeInBytes", "8m")
