"""Job-scoped intermediate tables in shared storage, with automatic cleanup."""

from collections.abc import Sequence
from typing import Self

from pyspark.sql import DataFrame, SparkSession

from tipoff.core.files import resolve_hadoop_path
from tipoff.core.settings import preferring, small_partitions
from tipoff.core.storage import save_table, new_scratch_dir

# Makes Spark delete a query's shuffle files as soon as its result is written.
_SHUFFLE_CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


class Workspace:
    """The intermediate tables of one job, each in a new folder below `spark.checkpoint.dir`.

    A stored table cuts the lineage, survives lost executors and has a size that the optimizer can
    see. Leaving the `with` block removes the tables that `store` made, and nothing else.
    """

    def __init__(self, spark: SparkSession):
        self.spark = spark
        self._folders: dict[DataFrame, str] = {}

    def __enter__(self) -> Self:
        return self

    def __exit__(self, *_) -> None:
        self.discard(*self._folders)

    def store(self, df: DataFrame, partition_by: Sequence[str] = ()) -> DataFrame:
        """Materialize `df` for reuse until the workspace exits."""
        scratch_dir = new_scratch_dir(self.spark, "table")
        with preferring(self.spark, _SHUFFLE_CLEANUP, "true"):
            stored_df = save_table(df, scratch_dir, partition_by)
        self._folders[stored_df] = scratch_dir
        return stored_df

    def store_in_buckets(
        self, df: DataFrame, key_cols: Sequence[str], n_buckets: int
    ) -> DataFrame:
        """Like `store`, but bucket by `key_cols` so later joins on them do not shuffle the table.

        Spark supports bucketing only for catalog tables, so this registers an external table and
        immediately drops it from the catalog.
        """
        scratch_dir = new_scratch_dir(self.spark, "buckets")
        table_name = scratch_dir.rpartition("/")[2].replace("-", "_")
        writer = df.repartition(n_buckets, *key_cols).write.bucketBy(
            n_buckets, *key_cols
        )
        with small_partitions(self.spark):
            writer.saveAsTable(table_name, format="parquet", path=scratch_dir)
        stored_df = self.spark.table(table_name).select(*df.columns)
        self.spark.sql(f"DROP TABLE {table_name}")
        self._folders[stored_df] = scratch_dir
        return stored_df

    def keep(self, df: DataFrame) -> DataFrame:
        """Materialize `df` if needed and exclude it from cleanup so that it outlives the job."""
        stored_df = df if df in self._folders else self.store(df)
        del self._folders[stored_df]
        return stored_df

    def discard(self, *dfs: DataFrame) -> None:
        """Delete tables returned by `store`. They must not be read afterwards."""
        for df in dfs:
            fs, hadoop_path = resolve_hadoop_path(self.spark, self._folders.pop(df))
            fs.delete(hadoop_path, True)
