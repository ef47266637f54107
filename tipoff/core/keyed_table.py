"""A versioned table with one current row per key, supporting upserts without full rewrites."""

import re
from collections import defaultdict
from collections.abc import Iterable
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import lit, pmod, xxhash64

from tipoff.core.files import (
    glob_paths,
    join_path,
    read_text_file,
    resolve_hadoop_path,
    write_note,
)
from tipoff.core.relational import no_broadcast, latest_per_key
from tipoff.core.storage import SUCCESS_MARKER, get_overwrite_writer

# Column holding the version of the upsert that wrote each row.
VERSION = "table_version"

_SNAPSHOT, _CHANGES = "snapshot", "changes"
_PART_PATH = re.compile(rf"/({_SNAPSHOT}|{_CHANGES})-(\d+)(?:/bucket=(\d+))?$")

# Each bucket's files are sorted and store the bucket ID in this column, so a lookup of up to
# `_MAX_KEYS` keys with their bucket IDs decodes only one Parquet page per key.
_ROW_BUCKET_COLUMN = "own_bucket"
_ROWS_PER_PAGE = 1024
_MAX_KEYS = 256

# Broadcasting the changed keys avoids shuffling the unchanged rows. Limit it by key count, because
# sorted keys compress so well that file size is a poor estimate of memory use.
_MOST_KEYS_BROADCAST = 100_000


class BucketSpec(NamedTuple):
    """Hash bucketing of rows into `count` buckets on the `by` columns."""

    by: list[str]
    count: int

    def number(self) -> Column:
        """Return an expression for each row's bucket ID."""
        return pmod(xxhash64(*self.by), lit(self.count)).alias("bucket")

    def of(self, df: DataFrame) -> list[int]:
        """Return the distinct bucket IDs of the rows in `df`."""
        return [row.bucket for row in df.select(self.number()).distinct().collect()]

    def narrowing(self, df: DataFrame) -> str:
        """Build a pushdown predicate on the keys in `df` for `KeyedTable.read`.

        Returns "true" if there are more than `_MAX_KEYS` keys or any key value is not an integer.
        """
        keys = df.select(self.number(), *self.by).distinct().take(_MAX_KEYS + 1)
        if len(keys) > _MAX_KEYS or any(
            type(value) is not int for key in keys for value in key
        ):
            return "true"
        # Parquet skips pages on equality predicates, but treats an IN list only as a range.
        predicates = (
            " AND ".join(map("{} = {}L".format, [_ROW_BUCKET_COLUMN, *self.by], key))
            for key in keys
        )
        return " OR ".join([f"{_ROW_BUCKET_COLUMN} IS NULL", *predicates])


class _Part(NamedTuple):
    """The directory holding one bucket's rows from a single write."""

    version: int
    is_snapshot: bool
    bucket: int
    path: str


class KeyedTable:
    """A merge-on-read table that supports upserts on plain Parquet.

    Each upsert writes only its own rows to a versioned directory that becomes visible on commit.
    Cost is therefore proportional to the change, an interrupted write leaves the previous state
    readable, and retrying a version is idempotent. Reads return the latest row per key.

    With `buckets`, defined on a subset of the key columns, reads can be pruned to specific buckets.
    Each bucket is compacted into a snapshot after `snapshot_every` changes, independently of the
    others. The current and previous versions stay readable. Directories that neither needs are
    deleted if this instance wrote them; those from earlier runs are never cleaned up.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        key: list[str],
        snapshot_every: int = 20,
        buckets: BucketSpec | None = None,
    ):
        self.spark = spark
        self.path = path
        self.key = key
        self.snapshot_every = snapshot_every
        self.buckets = buckets
        self._written: set[tuple[int, bool]] = set()

    def versions(self) -> list[int]:
        """Return the committed versions still in storage, in ascending order."""
        return sorted({part.version for part in self._finished()})

    def upsert(self, df: DataFrame, version: int) -> DataFrame:
        """Upsert `df` and return its rows as stored. Keys must be unique and non-null."""
        versions = self.versions()
        if versions and version < versions[-1]:
            raise ValueError(
                f"{self.path} is already at version {versions[-1]}, past {version}"
            )
        is_first = not versions or version == versions[0]
        versioned_df = df.selectExpr("*", f"{version}L AS {VERSION}")
        if is_first:
            write_note(
                self.spark,
                join_path(self.path, "schema.sql"),
                versioned_df.schema.toDDL(),
            )
        self._write(versioned_df, version, is_snapshot=is_first)
        if len(versions) >= self.snapshot_every:
            self._compact(version)
        return self._scan(
            p for p in self._parts() if p[:2] == (version, is_first)
        ).drop(VERSION)

    def read(
        self,
        as_of: int | None = None,
        buckets: Iterable[int] | None = None,
        only: str = "true",
    ) -> DataFrame:
        """Read the table at version `as_of` (default: latest), optionally limited to `buckets`.

        `only` is a predicate from `BucketSpec.narrowing` that skips most rows with other keys.
        """
        return self.read_versioned(as_of, buckets, only).drop(VERSION)

    def read_versioned(
        self,
        as_of: int | None = None,
        buckets: Iterable[int] | None = None,
        only: str = "true",
    ) -> DataFrame:
        """Like `read`, but include the `table_version` that wrote each row."""
        active_parts = _get_active_parts(self._parts(), as_of)
        selected_buckets = active_parts if buckets is None else buckets
        parts = [part for bucket in selected_buckets for part in active_parts[bucket]]
        snapshot_df = self._scan([part for part in parts if part.is_snapshot], only)
        change_parts = [part for part in parts if not part.is_snapshot]
        if not change_parts:
            return snapshot_df
        changes_df = self._scan(change_parts, only)
        changed_keys_df = changes_df.select(*self.key)
        if changed_keys_df.count() > _MOST_KEYS_BROADCAST:
            changed_keys_df = no_broadcast(changed_keys_df)
        unchanged_df = snapshot_df.join(changed_keys_df, self.key, "left_anti")
        if len({part.version for part in change_parts}) > 1:
            changes_df = latest_per_key(changes_df, self.key, [VERSION])
        return changes_df.unionByName(unchanged_df)

    def _compact(self, version: int) -> None:
        buckets_to_compact = [
            bucket
            for bucket, parts in _get_active_parts(self._parts(), None).items()
            if sum(not part.is_snapshot for part in parts) >= self.snapshot_every
        ]
        if buckets_to_compact:
            self._write(
                self.read_versioned(buckets=buckets_to_compact),
                version,
                is_snapshot=True,
            )

        # Retain the previous version: the last upsert is retried after an interruption and needs it.
        previous_version = self.versions()[-2:][0]
        retained = {
            part[:2]
            for parts in _get_active_parts(self._parts(), previous_version).values()
            for part in parts
        }
        for write in [
            write for write in self._written - retained if write[0] < previous_version
        ]:
            fs, hadoop_path = resolve_hadoop_path(self.spark, self._folder(*write))
            fs.delete(hadoop_path, True)
            self._written.remove(write)

    def _write(self, df: DataFrame, version: int, is_snapshot: bool) -> None:
        output_dir = self._folder(version, is_snapshot)
        partition_by = None
        if self.buckets:
            df = df.select("*", self.buckets.number()).hint("rebalance", "bucket")
            df = df.selectExpr("*", f"bucket AS {_ROW_BUCKET_COLUMN}")
            df = df.sortWithinPartitions("bucket", *self.buckets.by)
            partition_by = "bucket"
        writer = get_overwrite_writer(df, output_dir)
        writer.option("parquet.page.row.count.limit", _ROWS_PER_PAGE)
        writer.parquet(output_dir, partitionBy=partition_by)
        self._written.add((version, is_snapshot))

    def _scan(self, parts: Iterable[_Part], only: str = "true") -> DataFrame:
        schema = read_text_file(self.spark, join_path(self.path, "schema.sql"))
        if not schema:
            raise FileNotFoundError(f"nothing has been stored in {self.path}")
        reader = self.spark.read.schema(f"{schema}, {_ROW_BUCKET_COLUMN} bigint")
        df = reader.parquet(*(part.path for part in parts), recursiveFileLookup=True)
        return df.where(only).drop(_ROW_BUCKET_COLUMN)

    def _folder(self, version: int, is_snapshot: bool) -> str:
        return join_path(
            self.path, f"{_SNAPSHOT if is_snapshot else _CHANGES}-{version:010d}"
        )

    def _finished(self) -> list[_Part]:
        markers = glob_paths(self.spark, join_path(self.path, "*-*", SUCCESS_MARKER))
        return [
            _parse_part_path(marker.removesuffix(f"/{SUCCESS_MARKER}"))
            for marker in markers
        ]

    def _parts(self) -> list[_Part]:
        if not self.buckets:
            return self._finished()
        committed_writes = {part[:2] for part in self._finished()}
        parts = map(
            _parse_part_path,
            glob_paths(self.spark, join_path(self.path, "*-*", "bucket=*")),
        )
        return [part for part in parts if part[:2] in committed_writes]


def _parse_part_path(path: str) -> _Part:
    part_type, version, bucket = _PART_PATH.search(path).groups()
    return _Part(int(version), part_type == _SNAPSHOT, int(bucket or 0), path)


def _get_active_parts(parts: list[_Part], as_of: int | None) -> dict[int, list[_Part]]:
    """Return each bucket's latest snapshot and subsequent changes, up to version `as_of`."""
    active_parts = defaultdict(list)
    for part in sorted(parts):
        if as_of is None or part.version <= as_of:
            active_parts[part.bucket] = (
                [part] if part.is_snapshot else [*active_parts[part.bucket], part]
            )
    return active_parts
