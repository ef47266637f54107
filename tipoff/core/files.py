"""File utilities that work on any Hadoop-compatible file system."""

import hashlib
from collections.abc import Iterator

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import regexp_replace


def join_path(directory: str, *names: str) -> str:
    """Append path components to a directory path or URI."""
    return "/".join([str(directory).rstrip("/"), *names])


def resolve_hadoop_path(spark: SparkSession, path: str):
    """Return the Hadoop `FileSystem` and `Path` objects for `path`."""
    hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(str(path))
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or directory exists at `path`."""
    fs, hadoop_path = resolve_hadoop_path(spark, path)
    return fs.exists(hadoop_path)


def is_directory(spark: SparkSession, path: str) -> bool:
    """Return whether `path` is a directory."""
    fs, hadoop_path = resolve_hadoop_path(spark, path)
    return fs.isDirectory(hadoop_path)


def is_missing_or_empty(spark: SparkSession, path: str) -> bool:
    """Return whether `path` does not exist or is an empty directory."""
    fs, hadoop_path = resolve_hadoop_path(spark, path)
    return not (fs.exists(hadoop_path) and len(fs.listStatus(hadoop_path)))


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return the fully qualified path, including the scheme."""
    fs, hadoop_path = resolve_hadoop_path(spark, path)
    return fs.makeQualified(hadoop_path).toString().rstrip("/")


def is_subpath(spark: SparkSession, path: str, directory: str) -> bool:
    """Return whether `path` is under `directory`, comparing fully qualified paths."""
    return qualify_path(spark, path).startswith(qualify_path(spark, directory) + "/")


def glob_paths(spark: SparkSession, pattern: str) -> list[str]:
    """Return the sorted paths that match a glob pattern."""
    fs, hadoop_path = resolve_hadoop_path(spark, pattern)
    return sorted(
        status.getPath().toString() for status in fs.globStatus(hadoop_path) or []
    )


def list_empty_files(spark: SparkSession, directory: str) -> DataFrame:
    """Recursively find empty files and return their URIs in a `path` column.

    Empty files are those that Spark lists but reads no rows from. Large directory trees are
    listed by a Spark job, and the paths never pass through Python.
    """
    files_df = spark.read.load(directory, "binaryFile", recursiveFileLookup=True)
    string_encoder = getattr(spark._jvm, "org.apache.spark.sql.Encoders").STRING()
    array_seq = getattr(spark._jvm, "scala.collection.immutable.ArraySeq")
    paths = array_seq.unsafeWrapArray(files_df._jdf.inputFiles())
    listed_df = DataFrame(
        spark._jsparkSession.createDataset(paths, string_encoder).toDF(), spark
    )
    listed_df, non_empty_df = (
        df.select(regexp_replace(path_col, r"\A(\w+):///", "$1:/").alias("path"))
        for df, path_col in ((listed_df, "value"), (files_df, "_metadata.file_path"))
    )
    return listed_df.join(non_empty_df, "path", "left_anti")


def list_hidden_files(spark: SparkSession, directory: str) -> Iterator[tuple[str, int]]:
    """Yield the path and size of each file named `.*` or `_*`, using two glob calls per level."""

    def glob_statuses(*patterns: str):
        fs, hadoop_path = resolve_hadoop_path(spark, join_path(directory, *patterns))
        return fs.globStatus(hadoop_path) or []

    wildcards = []
    while glob_statuses(*wildcards, "*"):
        for status in glob_statuses(*wildcards, "[._]*"):
            if status.isFile():
                yield status.getPath().toString(), status.getLen()
        wildcards.append("*")


def copy_file(spark: SparkSession, src: str, dst: str) -> None:
    """Copy a file to a destination that must not already exist."""
    copy = getattr(spark._jvm, "org.apache.hadoop.fs.FileUtil").copy
    hadoop_conf = spark._jsc.hadoopConfiguration()
    copy(
        *resolve_hadoop_path(spark, src),
        *resolve_hadoop_path(spark, dst),
        False,
        False,
        hadoop_conf,
    )


def rename(spark: SparkSession, src: str, dst: str) -> None:
    """Move a file or directory within one file system. The destination must not already exist."""
    (fs, src_path), (_, dst_path) = resolve_hadoop_path(
        spark, src
    ), resolve_hadoop_path(spark, dst)
    fs.mkdirs(dst_path.getParent())
    if fs.exists(dst_path) or not fs.rename(src_path, dst_path):
        raise OSError(f"cannot move {src} to {dst}")


def fingerprint_directory(spark: SparkSession, directory: str) -> str:
    """Hash the paths, sizes and modification times of a directory's entries to detect changes."""
    fs, hadoop_path = resolve_hadoop_path(spark, directory)
    entries = [
        (
            status.getPath().toString(),
            status.getModificationTime(),
            fs.getContentSummary(status.getPath()).getLength(),
        )
        for status in fs.listStatus(hadoop_path)
    ]
    return hashlib.sha256(repr(sorted(entries)).encode()).hexdigest()[:32]


def write_note(spark: SparkSession, path: str, text: str) -> None:
    """Write a small text file, such as a stage marker or model metadata."""
    fs, hadoop_path = resolve_hadoop_path(spark, path)
    stream = fs.create(hadoop_path, True)
    try:
        stream.write(text.encode())
    finally:
        stream.close()


def read_text_file(spark: SparkSession, path: str) -> str | None:
    """Return the contents of a small text file, or None if it does not exist."""
    fs, hadoop_path = resolve_hadoop_path(spark, path)
    if not fs.exists(hadoop_path):
        return None
    stream = fs.open(hadoop_path)
    try:
        return bytes(stream.readAllBytes()).decode()
    finally:
        stream.close()
