"""Base class for streaming jobs: output folder, checkpointing and versioned, idempotent updates."""

from abc import ABC, abstractmethod

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from tipoff.core.files import join_path, read_text_file, write_note
from tipoff.core.keyed_table import BucketSpec, KeyedTable
from tipoff.core.parallel import get_core_count
from tipoff.core.settings import preferring

# Late reports are never dropped, so streaming state is unbounded and must be kept off-heap.
_STATE_STORE_SETTING = "spark.sql.streaming.stateStore.providerClass"
_ROCKSDB_PROVIDER = (
    "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
)

_BUCKETS_PER_CORE = 2


class LiveTable(ABC):
    """A materialized table updated incrementally from a stream.

    `reduce` computes the current row per `key` in Spark's streaming state. Each micro-batch
    upserts the changed rows into `self.reduced`, and `update` propagates them to downstream
    tables. Upserts are versioned by micro-batch, so replaying a batch after a restart is
    idempotent. There is no watermark, because a correction can arrive years late.

    Tables are bucketed, and a micro-batch reads only the affected buckets. A small batch reads
    only the pages containing its keys. The bucket count is derived from the cluster size on the
    job's first run and is fixed afterwards.
    """

    key: list[str]

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder
        bucket_count_path = join_path(folder, "buckets.txt")
        if not read_text_file(spark, bucket_count_path):
            write_note(
                spark, bucket_count_path, str(_BUCKETS_PER_CORE * get_core_count(spark))
            )
        self.n_buckets = int(read_text_file(spark, bucket_count_path))
        self.reduced = self.table("reduced", self.key)

    def table(
        self, name: str, key: list[str], bucket_by: list[str] | None = None
    ) -> KeyedTable:
        """Return a table in this job's folder, bucketed by `key` or by its subset `bucket_by`."""
        bucket_spec = BucketSpec(bucket_by or key, self.n_buckets)
        return KeyedTable(
            self.spark, join_path(self.folder, name), key, buckets=bucket_spec
        )

    @abstractmethod
    def reduce(self, feed: DataFrame) -> DataFrame:
        """Reduce the feed to one row per `key`, regardless of row order or batching; see `merge`."""

    def merge(self, batch_df: DataFrame, version: int) -> DataFrame:
        """Return the rows to upsert. Jobs that use `self.reduced` as state reduce the feed here."""
        return batch_df

    def update(self, updates: DataFrame, version: int) -> None:
        """Propagate changed rows of `self.reduced` downstream. Version 0 means no input yet."""

    def read(self) -> DataFrame:
        """Return the current result."""
        return self.reduced.read()

    def start(self, feed: DataFrame, **trigger_options) -> StreamingQuery:
        """Start streaming `feed` from the last checkpoint, passing `trigger_options` to Spark."""
        writer = (
            self.reduce(feed)
            .writeStream.outputMode("update")
            .option("checkpointLocation", join_path(self.folder, "checkpoint"))
            .foreachBatch(
                lambda batch_df, batch_id: self._apply(batch_df, batch_id + 1)
            )
        )
        with preferring(self.spark, _STATE_STORE_SETTING, _ROCKSDB_PROVIDER):
            return (
                writer.trigger(**trigger_options) if trigger_options else writer
            ).start()

    def catch_up(self, feed: DataFrame) -> DataFrame:
        """Process all available data, stop, and return the result."""
        self.start(feed, availableNow=True).awaitTermination()
        self.store_opening_state(feed)
        return self.read()

    def store_opening_state(self, feed: DataFrame) -> None:
        """Write the initial state from an empty feed, unless a batch has already been processed."""
        if self.reduced.versions() in ([], [0]):
            self._apply(
                self.reduce(self.spark.createDataFrame([], feed.schema).limit(0)), 0
            )

    def _apply(self, batch_df: DataFrame, version: int) -> None:
        self.update(
            self.reduced.upsert(self.merge(batch_df, version), version), version
        )


def read_previous_rows(table: KeyedTable, df: DataFrame, version: int) -> DataFrame:
    """Read the rows for `df`'s keys as they were before `version`. `table` must have `df`'s columns."""
    if not any(stored_version < version for stored_version in table.versions()):
        return df.limit(0)
    previous_df = table.read(
        version - 1, table.buckets.of(df), table.buckets.narrowing(df)
    )
    return previous_df.join(df.select(*table.key), table.key, "left_semi").select(
        df.columns
    )
