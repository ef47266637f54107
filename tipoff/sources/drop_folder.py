"""Read delivered text files into a DataFrame of numbered lines.

Each row has `file_id`, `file_name`, `line_no` (1-based, counting empty lines) and `line`, plus the
file's first non-empty line as `header`, with its line number `header_no` and parsed `header_names`.
"""

import re
from collections.abc import Iterator
from pathlib import Path

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    lit,
    md5,
    monotonically_increasing_id,
    regexp_extract,
    regexp_substr,
    substring_index,
    xxhash64,
)

from tipoff.core.files import (
    copy_file,
    list_empty_files,
    exists,
    list_hidden_files,
    qualify_path,
    join_path,
    write_note,
)
from tipoff.core.parallel import ensure_min_partitions, repartition_by_key
from tipoff.core.relational import aggregate, union_all
from tipoff.core.settings import preferring
from tipoff.core.storage import (
    is_committed,
    load_table,
    measured,
    save_table,
    new_scratch_dir,
)
from tipoff.functions.csv_fields import split_quoted_fields

_FILE_COLUMNS = ["file_id", "file_name"]
_BLOCK_KEY = ["path", "block"]
_HEADER_COLUMNS = ["header_no", "header", "header_names"]
_FILE_NAME_EXPR = (
    "url_decode(replace(substring_index(path, '/', -1), '+', '%2B')) AS file_name"
)
_LINES_PER_CHUNK = 2000
_BYTE_ORDER_MARK = "\ufeff"

# Spark's writer appends a line separator. CRLF cannot combine with the text's last character.
_LAST_LINE_END = "\r\n"

# Subfolders created by `write_drop_folder`: files partitioned by name hash, and the name lookup.
_LAID_OUT_FILES = "laid-out-files"
_LAID_OUT_NAMES = "laid-out-names"

# Spark's default file open cost is 4 MB, which creates one task for every 32 small files.
_OPEN_COST_SETTING = "spark.sql.files.openCostInBytes", "64k"

# File and folder names that Spark's readers skip.
_HIDDEN_NAME_PATTERN = re.compile(r"\..*|_[^=]*", re.DOTALL)


def split_files_into_lines(files_df: DataFrame) -> DataFrame:
    """Explode one row per file (`file_id`, `file_name`, `file_text`) into one row per line.

    Files are chunked and repartitioned so that a very large file is not parsed by a single task.
    """
    chunks = (
        files_df.selectExpr(
            *_FILE_COLUMNS, r"split(replace(file_text, '\r\n', '\n'), '\n') AS lines"
        )
        .selectExpr("*", "get(array_remove(lines, ''), 0) AS header")
        .selectExpr("*", "array_position(lines, header) AS header_no")
        .selectExpr(
            "*", f"explode(sequence(1, size(lines), {_LINES_PER_CHUNK})) AS first_no"
        )
        .withColumn("lines", F.slice("lines", col("first_no"), _LINES_PER_CHUNK))
    )
    return (
        repartition_by_key(chunks, "file_id", "first_no")
        .withColumn("header_names", split_quoted_fields("header"))
        .selectExpr("*", "posexplode(lines) AS (place, line)")
        .selectExpr(
            *_FILE_COLUMNS,
            *_HEADER_COLUMNS,
            "bigint(first_no + place) AS line_no",
            "line",
        )
    )


def _write_to_mount(texts: DataFrame, root: str) -> None:
    """Write each `text` to its own file, in Hive-style partition folders for the other columns.

    On a mounted file system, Hadoop's writer may spawn two processes per file, and the driver then
    moves every file. Here each task commits its own files, under names that are stable on retry.
    """

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        task_context = TaskContext.get()
        for row_index, row in enumerate(
            row for batch in batches for row in batch.to_pylist()
        ):
            text = row.pop("text") or b""
            partition_dir = Path(
                root, *(f"{name}={value}" for name, value in row.items())
            )
            partition_dir.mkdir(parents=True, exist_ok=True)
            temp_path = partition_dir / f".attempt-{task_context.taskAttemptId()}"
            temp_path.write_bytes(text + _LAST_LINE_END.encode())
            temp_path.replace(
                partition_dir / f"part-{task_context.partitionId():05}-{row_index}.txt"
            )
        yield from ()

    binary_df = texts.withColumn("text", col("text").cast("binary"))
    binary_df.sortWithinPartitions(*texts.columns).mapInArrow(
        write_partition, "nothing int"
    ).collect()


def write_drop_folder(files_df: DataFrame, folder: str) -> None:
    """Write each (`file_id`, `file_name`, `file_text`) row as a file in a new folder for `read_lines`.

    The `file_id` column is optional. Omitting it avoids creating a partition folder per file.
    """
    id_columns = [column for column in files_df.columns if column == "file_id"]
    # The reader strips one byte-order mark (BOM), so prepend another to text that starts with one.
    extra_bom_expr = (
        f"IF(startswith(file_text, '{_BYTE_ORDER_MARK}'), '{_BYTE_ORDER_MARK}', '')"
    )
    keyed_files = files_df.withColumn("name_key", md5("file_name"))
    texts = ensure_min_partitions(
        keyed_files.selectExpr(
            "name_key", *id_columns, f"{extra_bom_expr} || file_text AS text"
        )
    )
    output_path = qualify_path(
        files_df.sparkSession, join_path(folder, _LAID_OUT_FILES)
    )
    if output_path.startswith("file:") and not exists(
        files_df.sparkSession, output_path
    ):
        root = output_path.removeprefix("file:")
        Path(root).mkdir(parents=True)
        _write_to_mount(texts, root)
    else:
        writer = texts.write.partitionBy("name_key", *id_columns).option(
            "maxRecordsPerFile", 1
        )
        writer.text(output_path, lineSep=_LAST_LINE_END)
    save_table(
        keyed_files.select("name_key", "file_name").distinct(),
        join_path(folder, _LAID_OUT_NAMES),
    )


def _read_raw_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Read each `line` with its file's `path` and `file_name`, and its split's offset as `block`."""
    return spark.read.text(folder, lineSep="\n", recursiveFileLookup=True).selectExpr(
        "_metadata.file_path AS path",
        "_metadata.file_block_start AS block",
        r"IF(endswith(value, '\r'), left(value, length(value) - 1), value) AS line",
        _FILE_NAME_EXPR,
    )


def _add_row_numbers(lines: DataFrame) -> DataFrame:
    """Add a `row_no` column that is consecutive within each block."""
    return lines.withColumn("row_no", monotonically_increasing_id())


def _file_id(path_column: str, pattern: str = "(?<=/)[0-9]{1,18}(?=/[^/]*$)") -> Column:
    return coalesce(
        regexp_substr(path_column, lit(pattern)).cast("bigint"), xxhash64(path_column)
    )


def _scan_partitioned_folder(
    spark: SparkSession, folder: str, name_like: str
) -> DataFrame:
    lines = _add_row_numbers(
        _read_raw_lines(spark, join_path(folder, _LAID_OUT_FILES)).drop("file_name")
    )
    name_lookup = load_table(spark, join_path(folder, _LAID_OUT_NAMES))
    return (
        lines.withColumn("name_key", regexp_extract("path", r".*/name_key=(\w+)/", 1))
        .join(name_lookup.where(col("file_name").like(name_like)), "name_key")
        .withColumn("file_id", _file_id("path", "(?<=/file_id=)-?[0-9]+(?=/[^/]*$)"))
        .drop("name_key")
    )


def _read_hidden_files(
    spark: SparkSession, folder: str, name_like: str
) -> list[DataFrame]:
    """Read any hidden files outside hidden folders, using temporary copies as Spark skips them."""
    wildcards = {"%": ".*", "_": "."}
    name_pattern = re.compile(
        "".join(wildcards.get(c, re.escape(c)) for c in name_like), re.DOTALL
    )
    root = qualify_path(spark, folder)
    staging_dir = new_scratch_dir(spark, "copies")
    source_paths = []
    for path, size in list_hidden_files(spark, root):
        *parent_dirs, name = path.removeprefix(root).split("/")
        is_hidden_in_visible_dir = _HIDDEN_NAME_PATTERN.fullmatch(name) and not any(
            map(_HIDDEN_NAME_PATTERN.fullmatch, parent_dirs)
        )
        if is_hidden_in_visible_dir and name_pattern.fullmatch(name):
            staged_path = join_path(staging_dir, str(len(source_paths)))
            source_paths.append(path)
            if size:
                copy_file(spark, path, staged_path)
            else:
                write_note(spark, staged_path, "\n")
    if not source_paths:
        return []
    path_lookup = pa.table(
        {"file_name": list(map(str, range(len(source_paths)))), "origin": source_paths}
    )
    return [
        _add_row_numbers(_read_raw_lines(spark, staging_dir))
        .join(spark.createDataFrame(path_lookup), "file_name")
        .withColumn("file_name", substring_index("origin", "/", -1))
        .withColumn("file_id", _file_id("origin"))
        .drop("origin")
    ]


def _scan_plain_folder(spark: SparkSession, folder: str, name_like: str) -> DataFrame:
    """Read the lines of matching files, treating an empty file as a single empty line."""
    empty_file_lines = list_empty_files(spark, folder).selectExpr(
        "path", "0L AS block", "'' AS line", _FILE_NAME_EXPR
    )
    visible_lines = union_all([_read_raw_lines(spark, folder), empty_file_lines])
    matching_lines = visible_lines.where(col("file_name").like(name_like))
    lines = _add_row_numbers(matching_lines).withColumn("file_id", _file_id("path"))
    return union_all([lines, *_read_hidden_files(spark, folder, name_like)])


def read_lines(spark: SparkSession, folder: str, name_like: str = "%") -> DataFrame:
    """Read the lines of all files under `folder` whose names match a SQL `LIKE` pattern.

    The folder is either `write_drop_folder` output or contains plain files at any depth. A plain
    file's ID is its parent folder's name if numeric (`1042/games.csv`), otherwise a hash of its path.

    Large files are read in blocks by multiple tasks, each numbering its own lines. One summary row
    per block is enough to convert those numbers to file line numbers and to find the header.
    """
    is_partitioned = is_committed(spark, join_path(folder, _LAID_OUT_NAMES))
    scan_folder = _scan_partitioned_folder if is_partitioned else _scan_plain_folder
    with preferring(spark, *_OPEN_COST_SETTING):
        lines = measured(scan_folder(spark, folder, name_like))
    file_window = "PARTITION BY path"
    block_metadata = (
        aggregate(
            lines,
            _BLOCK_KEY,
            "count(1) AS n_lines",
            "max(row_no) AS last_row_no",
            "min(IF(line != '', struct(row_no, line), NULL)) AS opening",
        )
        .selectExpr(
            "*",
            f"sum(n_lines) OVER ({file_window} ORDER BY block) - last_row_no AS shift",
        )
        .selectExpr(
            *_BLOCK_KEY,
            "shift",
            f"min(opening.row_no + shift) OVER ({file_window}) AS header_no",
            f"min_by(opening.line, opening.row_no + shift) OVER ({file_window}) AS header",
        )
        .withColumn("header_names", split_quoted_fields("header"))
    )
    lines_with_metadata = lines.join(block_metadata, _BLOCK_KEY, "left")
    return lines_with_metadata.selectExpr(
        *_FILE_COLUMNS, *_HEADER_COLUMNS, "row_no + shift AS line_no", "line"
    )
