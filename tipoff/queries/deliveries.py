"""Ingestion queries for the drop folder, where each row of `inbox_files` is one file."""

from pyspark.sql import DataFrame, SparkSession

from tipoff.core.storage import new_scratch_dir
from tipoff.operators import csv_tables, deliveries
from tipoff.operators.coaches import compute_coach_records
from tipoff.plans import csv_folder
from tipoff.plans import deliveries as delivery_jobs
from tipoff.sources.drop_folder import write_drop_folder, split_files_into_lines
from tipoff.sources.tables import SourceTables


def _get_game_files(tables: SourceTables) -> DataFrame:
    return tables.inbox_files.where(f"file_name = '{deliveries.GAME_FILE_NAME}'")


def _get_csv_files(tables: SourceTables) -> DataFrame:
    return tables.inbox_files.where(f"endswith(file_name, '{csv_tables.CSV_SUFFIX}')")


def _get_accepted_games(tables: SourceTables) -> DataFrame:
    lines = split_files_into_lines(_get_game_files(tables))
    return deliveries.get_accepted_games(deliveries.parse_game_lines(lines))


def _write_drop_folder(files: DataFrame) -> str:
    drop_folder = new_scratch_dir(files.sparkSession, "drop-folder")
    write_drop_folder(files, drop_folder)
    return drop_folder


def _prepare_csv_folders(spark: SparkSession, folder: str) -> tuple[str, str]:
    """Write the CSV files to a drop folder and return its path and a new output directory."""
    files = _get_csv_files(SourceTables(spark, folder)).drop("file_id")
    return _write_drop_folder(files), new_scratch_dir(spark, "tables")


def load_csv_folder(spark: SparkSession, folder: str) -> DataFrame:
    """Load each CSV file into a table named after the file, and list the tables."""
    return csv_folder.load_csv_folder(spark, *_prepare_csv_folders(spark, folder))


def profile_loaded_tables(spark: SparkSession, folder: str) -> DataFrame:
    """Load the CSV tables and profile each column according to its inferred type."""
    return csv_folder.profile_loaded_tables(spark, *_prepare_csv_folders(spark, folder))


def query_loaded_tables(spark: SparkSession, folder: str) -> DataFrame:
    """Load the CSV tables, register them as SQL views, and count each coach's wins and losses."""
    drop_folder, output_dir = _prepare_csv_folders(spark, folder)
    csv_folder.store_csv_folder(spark, drop_folder, output_dir)
    views = csv_folder.register_table_views(spark, output_dir)
    empty_df = spark.range(0).select()
    return compute_coach_records(
        views.get("coaches", empty_df), views.get("games", empty_df)
    )


def infer_csv_column_types(spark: SparkSession, folder: str) -> DataFrame:
    """Infer each CSV column's type from all of its values across the table's files."""
    lines = split_files_into_lines(_get_csv_files(SourceTables(spark, folder)))
    return csv_tables.infer_column_types(csv_tables.parse_csv_records(lines))


def ingest_game_files(spark: SparkSession, folder: str) -> DataFrame:
    """Store valid game file lines, quarantine invalid ones, and return each line's status."""
    drop_folder = _write_drop_folder(_get_game_files(SourceTables(spark, folder)))
    return delivery_jobs.ingest_game_files(
        spark, drop_folder, new_scratch_dir(spark, "ingested")
    )


def patch_missing_box_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Fill nulls in the game log from the game files without overwriting existing values."""
    tables = SourceTables(spark, folder)
    return delivery_jobs.patch_missing_box_scores(
        tables.regular_games,
        _get_accepted_games(tables),
        new_scratch_dir(spark, "patched"),
    )


def merge_delivered_games(spark: SparkSession, folder: str) -> DataFrame:
    """Upsert valid records from the game files into the games table and return the result."""
    tables = SourceTables(spark, folder)
    return delivery_jobs.merge_delivered_games(
        tables.regular_games,
        _get_accepted_games(tables),
        new_scratch_dir(spark, "merged"),
    )
