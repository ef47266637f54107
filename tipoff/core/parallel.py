"""Concurrent job submission and repartitioning to improve cluster utilization."""

from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor

from pyspark import inheritable_thread_target
from pyspark.sql import Column, DataFrame, SparkSession

MAX_CONCURRENT_JOBS = 8


def run_concurrently(
    spark: SparkSession, *jobs: Callable, at_once: int = MAX_CONCURRENT_JOBS
) -> list:
    """Run independent Spark jobs concurrently and return their results once all have finished."""
    with ThreadPoolExecutor(at_once) as pool:
        futures = [pool.submit(inheritable_thread_target(spark)(job)) for job in jobs]
    return [future.result() for future in futures]


def get_core_count(spark: SparkSession) -> int:
    """Return the number of tasks that the cluster can run in parallel."""
    return spark.sparkContext.defaultParallelism


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the session's configured number of shuffle partitions."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def repartition_by_key(df: DataFrame, *key_cols: Column | str) -> DataFrame:
    """Repartition by `key_cols` so compute-heavy work uses every core, regardless of data size."""
    spark = df.sparkSession
    return df.repartition(
        max(get_core_count(spark), get_shuffle_partitions(spark)), *key_cols
    )


def ensure_min_partitions(df: DataFrame) -> DataFrame:
    """Ensure a freshly read table has at least one partition per core, for compute-heavy work."""
    n_cores = get_core_count(df.sparkSession)
    return df if df.rdd.getNumPartitions() >= n_cores else df.repartition(n_cores)
