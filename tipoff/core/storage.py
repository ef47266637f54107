"""Table storage and checkpointing of intermediate results to survive executor loss."""

import atexit
import re
import shutil
import tempfile
import threading
import uuid
from collections.abc import Iterator, Sequence
from contextlib import contextmanager, nullcontext
from datetime import UTC, datetime

from pyspark.sql import DataFrame, DataFrameWriter, SparkSession

from tipoff.core.files import (
    exists,
    glob_paths,
    qualify_path,
    is_subpath,
    is_missing_or_empty,
    join_path,
    read_text_file,
    rename,
    resolve_hadoop_path,
    write_note,
)

SHARED_FOLDER_SETTING = "spark.checkpoint.dir"

# Spark writes this file to an output directory once every task's output is committed.
SUCCESS_MARKER = "_SUCCESS"

_SIGNS_OF_SPARK_OUTPUT = f"{{{SUCCESS_MARKER},_temporary,part-[0-9]*}}"
_MOVED_NOTE = "being-replaced"
_CHOOSING_FOLDER = threading.Lock()


def get_shared_dir(spark: SparkSession) -> str:
    """This application's folder below the one that `spark.checkpoint.dir` names.

    Only a local session may leave the setting out. It then gets a temporary folder that lasts as
    long as the Python process.
    """
    sc = spark.sparkContext
    configured_dir = spark.conf.get(SHARED_FOLDER_SETTING, None)
    with _CHOOSING_FOLDER:
        current_dir = sc.getCheckpointDir()
        if configured_dir and not (
            current_dir and is_subpath(spark, current_dir, configured_dir)
        ):
            sc.setCheckpointDir(configured_dir)
        elif current_dir is None:
            if not re.fullmatch(r"local(\[.*\])?", sc.master):
                raise RuntimeError(
                    f"set {SHARED_FOLDER_SETTING} to a folder that executors share"
                )
            temp_dir = tempfile.mkdtemp(prefix="tipoff-")
            atexit.register(shutil.rmtree, temp_dir, ignore_errors=True)
            sc.setCheckpointDir(temp_dir)
        return sc.getCheckpointDir()


def new_scratch_dir(spark: SparkSession, label: str) -> str:
    """Return a unique scratch path under the shared directory."""
    return join_path(get_shared_dir(spark), f"{label}-{uuid.uuid4().hex}")


def checkpoint(frame: DataFrame) -> DataFrame:
    """Materialize `frame` in the shared directory and truncate its lineage."""
    get_shared_dir(frame.sparkSession)
    return frame.checkpoint()


def measured(frame: DataFrame) -> DataFrame:
    """Like `checkpoint`, but write a Parquet table so the optimizer has accurate size statistics.

    Use it for the side of a join that is usually small. Spark broadcasts the table only if it is
    below the session's broadcast threshold, and decides before the other side is shuffled.
    """
    return save_table(frame, new_scratch_dir(frame.sparkSession, "table"))


def check_replaceable(spark: SparkSession, path: str) -> None:
    """Raise if `path` is non-empty but has no complete or partial Spark output (likely a typo)."""
    if not (
        is_missing_or_empty(spark, path)
        or glob_paths(spark, join_path(path, _SIGNS_OF_SPARK_OUTPUT))
    ):
        raise FileExistsError(f"{path} holds something other than an earlier output")


def get_overwrite_writer(frame: DataFrame, path: str) -> DataFrameWriter:
    """Return a writer to overwrite `path`. Use `staged` if existing output must stay readable."""
    check_replaceable(frame.sparkSession, path)
    writer = frame.write.option(
        "mapreduce.fileoutputcommitter.marksuccessfuljobs", "true"
    )
    return writer.mode("overwrite")


def _history(spark: SparkSession, path: str) -> str:
    """Return the hidden sibling directory that holds an output's previous versions."""
    parent, _, name = qualify_path(spark, path).rpartition("/")
    return join_path(parent, f".{name}.history")


@contextmanager
def staging_folder(spark: SparkSession, parent: str) -> Iterator[str]:
    """Yield a unique hidden staging path under `parent` and delete it recursively on exit."""
    staging_dir = join_path(parent, f".staging-{uuid.uuid4().hex}")
    try:
        yield staging_dir
    finally:
        fs, hadoop_path = resolve_hadoop_path(spark, staging_dir)
        fs.delete(hadoop_path, True)


def commit_output(spark: SparkSession, finished: str, path: str) -> None:
    """Move the `finished` directory to `path`, archiving old output in the sibling `.NAME.history`.

    Between the two renames, a pointer file directs `find_committed_path` to the previous output,
    so an interruption loses no data.
    """
    write_note(spark, join_path(finished, SUCCESS_MARKER), "")
    history_dir = _history(spark, path)
    pointer_file = join_path(history_dir, _MOVED_NOTE)
    if exists(spark, path):
        archive_path = join_path(history_dir, f"{datetime.now(UTC):%Y%m%dT%H%M%S%f}")
        if find_committed_path(spark, path) == path:
            write_note(spark, pointer_file, archive_path)
        rename(spark, path, archive_path)
    rename(spark, finished, path)
    if exists(spark, pointer_file):
        write_note(spark, pointer_file, "")
        spark.catalog.refreshByPath(path)


@contextmanager
def staged(spark: SparkSession, path: str) -> Iterator[str]:
    """Yield a staging path to write to, and commit it to `path` only if the block succeeds."""
    check_replaceable(spark, path)
    with staging_folder(
        spark, qualify_path(spark, path).rpartition("/")[0]
    ) as staging_dir:
        yield join_path(staging_dir, "new")
        commit_output(spark, join_path(staging_dir, "new"), path)


def save_table(
    frame: DataFrame, path: str, partition_by: Sequence[str] = ()
) -> DataFrame:
    """Write `frame` as Parquet and return a DataFrame that reads it back.

    An existing table is replaced only after the write completes, so `frame` may be derived from it.
    """
    spark = frame.sparkSession
    is_new = is_missing_or_empty(spark, path) and not is_committed(spark, path)
    with nullcontext(path) if is_new else staged(spark, path) as output_dir:
        get_overwrite_writer(frame, output_dir).parquet(
            output_dir, partitionBy=list(partition_by) or None
        )
    saved_df = spark.read.schema(frame.schema).parquet(path)
    return saved_df.select(*frame.columns) if partition_by else saved_df


def find_committed_path(spark: SparkSession, path: str) -> str | None:
    """Return the location of the latest committed output for `path`, or None if there is none.

    This is `path` itself, or the archived version if an overwrite was interrupted.
    """
    if exists(spark, join_path(path, SUCCESS_MARKER)):
        return path
    archive_path = read_text_file(spark, join_path(_history(spark, path), _MOVED_NOTE))
    return (
        archive_path
        if archive_path and exists(spark, join_path(archive_path, SUCCESS_MARKER))
        else None
    )


def list_committed_outputs(spark: SparkSession, folder: str, pattern: str) -> list[str]:
    """Return the path of each committed output in `folder` whose name matches a glob pattern."""
    entries = glob_paths(spark, join_path(folder, f"{{{pattern},.{pattern}.history}}"))
    names = {
        re.sub(r"\A\.(.*)\.history\Z", r"\1", entry.rpartition("/")[2])
        for entry in entries
    }
    return list(
        filter(
            None,
            (
                find_committed_path(spark, join_path(folder, name))
                for name in sorted(names)
            ),
        )
    )


def is_committed(spark: SparkSession, path: str) -> bool:
    """Return whether a committed output exists for `path`."""
    return find_committed_path(spark, path) is not None


def load_table(spark: SparkSession, path: str) -> DataFrame:
    """Read a table written by `save_table`, raising if it has no committed version."""
    committed_path = find_committed_path(spark, path)
    if committed_path is None:
        raise FileNotFoundError(f"no finished table at {path}")
    return spark.read.parquet(committed_path)
