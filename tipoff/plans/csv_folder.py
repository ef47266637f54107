"""Load a folder of schemaless CSV files as typed, named tables, and profile them."""

import json
import threading
from collections.abc import Iterable
from functools import partial
from itertools import batched

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    concat,
    length,
    lit,
    md5,
    pmod,
    regexp_replace,
    substring,
    to_json,
    translate,
    url_encode,
    when,
    xxhash64,
)
from pyspark.sql.types import StructType

from tipoff.core.files import join_path, read_text_file, write_note
from tipoff.core.parallel import run_concurrently
from tipoff.core.relational import aggregate, union_all
from tipoff.core.settings import preferring
from tipoff.core.storage import (
    check_replaceable,
    load_table,
    commit_output,
    save_table,
    staging_folder,
    list_committed_outputs,
)
from tipoff.core.workspace import Workspace
from tipoff.operators import csv_tables, profiles
from tipoff.sources.drop_folder import read_lines

# A table's folder name is this prefix plus its `table_key`. The folder also contains a metadata
# file with the table's name and schema.
_FOLDER_PREFIX = "csv_table="
_METADATA_FILE = "_table.json"

# Headers cannot contain a newline, so this partition column never collides with a data column.
_KEY_COLUMN = "table\nkey"
_KEY_FOLDER = "table%0Akey"

_STAGING_BUCKETS = 1024
_JOBS_PER_BATCH = 256
_TABLES_PER_PROFILE = 64

# File systems limit file names to 255 bytes.
_MAX_KEY_LENGTH = 200

# The JVM does not JIT-compile larger methods, such as one that casts all columns of a wide table.
_HUGE_METHOD_LIMIT_CONF = "spark.sql.codegen.hugeMethodLimit", "8000"

_VIEW_REGISTRATION_LOCK = threading.Lock()


def table_key(table_name: Column) -> Column:
    """Encode a table name as a length-limited ASCII folder key that needs no escaping."""
    escaped = regexp_replace(url_encode(table_name), r"\*", "%2A")
    key = concat(translate(escaped, "%", "~"), lit(".parquet"))
    hashed_key = concat(
        substring(key, 1, _MAX_KEY_LENGTH - 40), lit("~~"), md5(table_name)
    )
    return when(length(key) > _MAX_KEY_LENGTH, hashed_key).otherwise(key)


def _is_case_sensitive(spark: SparkSession) -> bool:
    return spark.conf.get("spark.sql.caseSensitive").lower() == "true"


def _run_job_per_row(df: DataFrame, job) -> None:
    for batch in batched(df.toLocalIterator(), _JOBS_PER_BATCH):
        run_concurrently(df.sparkSession, *(partial(job, *row) for row in batch))


def _store_tables(records: DataFrame, tables: DataFrame, output: str) -> None:
    """Write all tables to a staging folder before committing any of them to `output`."""
    spark = records.sparkSession
    cast_columns = partial(
        csv_tables.typed_columns, minds_case=_is_case_sensitive(spark)
    )
    with staging_folder(spark, output) as staging, preferring(
        spark, *_HUGE_METHOD_LIMIT_CONF
    ):

        def write_schema_group(
            schema_hash: str, columns: list, buckets: list[int]
        ) -> None:
            bucket_records = records.where(
                col("bucket").isin(buckets) & col("fields").isNotNull()
            )
            group_records = bucket_records.join(
                tables.where(col("shape") == schema_hash), "table_name", "left_semi"
            )
            typed_records = group_records.select(
                *cast_columns(columns), table_key(col("table_name")).alias(_KEY_COLUMN)
            )
            typed_records.write.parquet(
                join_path(staging, schema_hash), partitionBy=_KEY_COLUMN
            )

        def finalize_table(
            table_name: str, key: str, schema_hash: str, columns: list, n_rows: int
        ) -> None:
            check_replaceable(spark, join_path(output, _FOLDER_PREFIX + key))
            folder = join_path(staging, schema_hash, f"{_KEY_FOLDER}={key}")
            schema = csv_tables.build_storage_schema(columns, _is_case_sensitive(spark))
            if not n_rows:
                save_table(records.limit(0).select(*cast_columns(columns)), folder)
            metadata = {"table_name": table_name, "schema": schema.jsonValue()}
            write_note(spark, join_path(folder, _METADATA_FILE), json.dumps(metadata))

        def commit_table(key: str, schema_hash: str) -> None:
            folder = join_path(staging, schema_hash, f"{_KEY_FOLDER}={key}")
            commit_output(spark, folder, join_path(output, _FOLDER_PREFIX + key))

        non_empty_tables = tables.where("n_rows > 0")
        _run_job_per_row(
            aggregate(non_empty_tables, ["shape", "columns"], "collect_set(bucket)"),
            write_schema_group,
        )
        _run_job_per_row(
            tables.select("table_name", "key", "shape", "columns", "n_rows"),
            finalize_table,
        )
        _run_job_per_row(tables.select("key", "shape"), commit_table)


def store_csv_folder(spark: SparkSession, drop_folder: str, output: str) -> DataFrame:
    """Write the folder's `NAME.csv` files as typed tables, overwriting tables of the same name.

    Each table is written to `csv_table=NAME.parquet`. Tables that share a schema are written by one
    job, and no table is overwritten until all are staged. Returns the catalog: each table's file
    count, row count and columns.
    """
    lines = read_lines(spark, drop_folder, f"%{csv_tables.CSV_SUFFIX}")
    bucket = pmod(xxhash64("table_name"), _STAGING_BUCKETS)
    staging_columns = {
        "bucket": bucket,
        "key": table_key(col("table_name")),
        "shape": md5(to_json("columns")),
    }
    with Workspace(spark) as workspace:
        # Parse the files once and partition by table bucket, so each write prunes most other rows.
        parsed = csv_tables.parse_csv_records(lines).withColumn("bucket", bucket)
        records = workspace.store(parsed, partition_by=["bucket"])
        column_types = workspace.store(csv_tables.infer_column_types(records))
        catalog = workspace.keep(csv_tables.catalog(records, column_types))
        tables = csv_tables.infer_table_schemas(records, column_types).join(
            catalog, "table_name"
        )
        _store_tables(
            records, workspace.store(tables.withColumns(staging_columns)), output
        )
    return catalog


def read_loaded_table(spark: SparkSession, output: str, table_name: str) -> DataFrame:
    """Read a table that `store_csv_folder` wrote under `output`."""
    [key] = spark.sql("SELECT 1").select(table_key(lit(table_name))).first()
    return load_table(spark, join_path(output, _FOLDER_PREFIX + key))


def iter_loaded_tables(
    spark: SparkSession, output: str
) -> Iterable[tuple[str, DataFrame]]:
    """Yield `(name, DataFrame)` for every table under `output`, including earlier loads."""
    for folder in list_committed_outputs(spark, output, f"{_FOLDER_PREFIX}*"):
        metadata = json.loads(read_text_file(spark, join_path(folder, _METADATA_FILE)))
        reader = spark.read.schema(StructType.fromJson(metadata["schema"]))
        yield metadata["table_name"], reader.parquet(folder)


def register_table_views(spark: SparkSession, output: str) -> dict[str, DataFrame]:
    """Register each table under `output` as a temp view, and return the views by table name.

    Existing views of the same name are replaced. If two names collide in a case-insensitive
    session, the lowercase name is kept and the other gets an extra underscore.
    """
    tables = dict(iter_loaded_tables(spark, output))
    names = sorted(tables, key=lambda name: (name != name.lower(), name))
    views = {}
    with _VIEW_REGISTRATION_LOCK:
        for name, view_name in zip(
            names, csv_tables.deduplicate_column_names(names, _is_case_sensitive(spark))
        ):
            identifier = "`{}`".format(view_name.replace("`", "``"))
            tables[name].createOrReplaceTempView(identifier)
            views[name] = spark.table(identifier)
    return views


def load_csv_folder(spark: SparkSession, drop_folder: str, output: str) -> DataFrame:
    """Write the folder's CSV files as typed tables and register them as temp views.

    Returns the catalog from `store_csv_folder`. See also `register_table_views`.
    """
    catalog = store_csv_folder(spark, drop_folder, output)
    register_table_views(spark, output)
    return catalog


def run_sql(spark: SparkSession, output: str, statement: str) -> DataFrame:
    """Run a SQL statement against the tables loaded under `output`."""
    register_table_views(spark, output)
    return spark.sql(statement)


def profile_loaded_tables(
    spark: SparkSession, drop_folder: str, output: str, preview_rows: int = 6
) -> DataFrame:
    """Load the folder's CSV files, and profile every column of every table under `output`.

    Overwrites `profile`, which is returned, and `preview`, which holds each table's first rows with
    one row per cell. Columns are identified by header name; for duplicate names, the first is used.
    """
    store_csv_folder(spark, drop_folder, output)
    named_tables = (
        (name, csv_tables.restore_header_names(table))
        for name, table in iter_loaded_tables(spark, output)
    )
    # Fall back to a table with no columns: it adds no rows but gives both outputs their schemas.
    batches = list(batched(named_tables, _TABLES_PER_PROFILE)) or [
        [("", spark.range(0).select())]
    ]
    with Workspace(spark) as workspace:
        batch_previews, batch_profiles = [], []
        for tables in map(dict, batches):
            preview, profile = run_concurrently(
                spark,
                lambda: workspace.store(profiles.previews(tables, preview_rows)),
                lambda: workspace.store(profiles.profile_columns(tables)),
            )
            batch_previews.append(preview)
            batch_profiles.append(
                profile.withColumnRenamed("column_type", "inferred_type")
            )
        save_table(union_all(batch_previews), join_path(output, "preview"))
        return save_table(union_all(batch_profiles), join_path(output, "profile"))
