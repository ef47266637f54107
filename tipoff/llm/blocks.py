"""Block partitioning for multi-pass corpus processing, with data exchanged between passes."""

import math
from collections.abc import Callable
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import DataFrame, GroupedData
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, octet_length, pmod, xxhash64

from tipoff.core.parallel import get_core_count, get_shuffle_partitions
from tipoff.llm.columns import sanitize_utf8

# Target blocks per task, so that a larger corpus increases task count rather than task duration.
_BLOCKS_PER_TASK = 32


@dataclass(frozen=True)
class TaskSizes:
    """Task sizing parameters. These do not affect results.

    A task needs memory of about 30 times `block_bytes`, or 2 bytes per counter in a shard. A shard
    holds one to four times `shard_counters` counters. A task emits at most `fan_out` sketch rows.
    """

    block_bytes: int = 4 << 20
    shard_counters: int = 1 << 24
    fan_out: int = 2048

    def __post_init__(self):
        if min(self.block_bytes, self.shard_counters) < 1 or self.fan_out < 2:
            raise ValueError("sizes must be at least 1, and fan_out at least 2")


DEFAULT_SIZES = TaskSizes()


def grouped(rows: DataFrame, *key: str, min_tasks: int = 1) -> GroupedData:
    """Group compute-heavy rows using an explicit partition count to prevent AQE coalescing."""
    spark = rows.sparkSession
    n_partitions = max(min_tasks, get_core_count(spark), get_shuffle_partitions(spark))
    return rows.repartition(n_partitions, *key).groupBy(*key)


class DocumentBlocks:
    """Documents hash-partitioned by id and text into blocks of roughly equal size.

    Block assignment is deterministic across recomputation, and a query shuffles the text only once
    for all its passes. Tasks receive `block`, `doc_id`, `text` and the columns listed in `carry`.
    Each pass runs at least `min_tasks` tasks, which scales with the total text size.
    """

    def __init__(self, docs: DataFrame, block_bytes: int, carry: tuple[str, ...] = ()):
        self.n_bytes = (
            docs.agg(F.sum(octet_length(sanitize_utf8("text")) + 8)).first()[0] or 1
        )
        n_blocks = max(
            math.ceil(self.n_bytes / block_bytes), 2 * get_core_count(docs.sparkSession)
        )
        blocked_docs = docs.select(
            pmod(xxhash64("doc_id", "text"), lit(n_blocks)).alias("block"),
            col("doc_id").cast("bigint"),
            sanitize_utf8("text").alias("text"),
            *carry,
        )
        self.min_tasks = math.ceil(n_blocks / _BLOCKS_PER_TASK)
        self._blocks = grouped(blocked_docs, "block", min_tasks=self.min_tasks)

    def apply(self, function: Callable[[pa.Table], pa.Table], schema: str) -> DataFrame:
        """Apply `function` to each block."""
        return self._blocks.applyInArrow(function, schema)

    def apply_with(
        self,
        replies: DataFrame,
        function: Callable[[pa.Table, pa.Table], pa.Table],
        schema: str,
    ) -> DataFrame:
        """Cogroup the blocks with `replies` on `block` and apply `function` to each pair."""
        replies_by_block = grouped(replies, "block", min_tasks=self.min_tasks)
        return self._blocks.cogroup(replies_by_block).applyInArrow(function, schema)
