"""Read source tables from a folder using their declared schemas."""

import re

from pyspark.sql import DataFrame, SparkSession

from tipoff.core.files import exists, is_directory, join_path
from tipoff.sources.schemas import GAME_REPORT_SCHEMA, MISSING_TEXT, SCHEMAS, to_ddl

# Reader options for each supported format, in order of preference.
_READER_OPTIONS = {
    "parquet": {},
    "csv": {
        "header": True,
        "nullValue": MISSING_TEXT,
        "escape": '"',
        "enforceSchema": False,
        "mode": "FAILFAST",
    },
}

# By default, a file stream skips new files that are over a week older than the latest file.
_MAX_FILE_AGE = "36500d"

_WINNER_LOSER_COLUMN_PATTERN = re.compile(r"[wl]_\w+", re.ASCII)


class SourceTables:
    """Reader for a folder of tables, each a file or directory named `NAME.parquet` or `NAME.csv`.

    Each table in `SCHEMAS` is exposed as an attribute, such as `tables.regular_games`. Game logs
    retain any extra `w_X` and `l_X` columns, so adding a statistic requires no code change.
    """

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder

    def __getattr__(self, name: str) -> DataFrame:
        if name not in SCHEMAS:
            raise AttributeError(f"unknown source table {name!r}")
        df = self.read(name)
        setattr(self, name, df)
        return df

    def read(self, name: str) -> DataFrame:
        """Read the current contents of the named table. CSV columns may be in any order."""
        file_format, path = self._locate(name)
        if file_format == "parquet" and SCHEMAS[name] != GAME_REPORT_SCHEMA:
            return self.spark.read.schema(to_ddl(SCHEMAS[name])).parquet(path)

        options = _READER_OPTIONS[file_format]
        file_columns = self.spark.read.load(path, file_format, **options).columns
        missing_columns = [
            column for column in SCHEMAS[name] if column not in file_columns
        ]
        if missing_columns:
            raise ValueError(f"{path} lacks the columns {missing_columns}")

        output_schema = dict(SCHEMAS[name])
        if output_schema == GAME_REPORT_SCHEMA:
            for column in filter(_WINNER_LOSER_COLUMN_PATTERN.fullmatch, file_columns):
                output_schema.setdefault(column, "bigint")
        read_schema = {
            column: output_schema.get(column, "string") for column in file_columns
        }
        df = self.spark.read.load(path, file_format, to_ddl(read_schema), **options)
        return (
            df if file_columns == list(output_schema) else df.selectExpr(*output_schema)
        )

    def stream(self, name: str, **options) -> DataFrame:
        """Read a table's declared columns as a stream that picks up new files as they arrive.

        `options`, such as `maxFilesPerTrigger`, are passed to Spark's file source.
        """
        file_format, path = self._locate(name)
        if not is_directory(self.spark, path):
            # File streams accept a folder or a glob pattern, but not the path of a single file.
            path = f"{path[:-1]}[{path[-1]}]"
        options = {
            "maxFileAge": _MAX_FILE_AGE,
            **_READER_OPTIONS[file_format],
            **options,
        }
        reader = self.spark.readStream.options(**options)
        return reader.load(path, file_format, to_ddl(SCHEMAS[name])).selectExpr(
            *SCHEMAS[name]
        )

    def _locate(self, name: str) -> tuple[str, str]:
        for file_format in _READER_OPTIONS:
            path = join_path(self.folder, f"{name}.{file_format}")
            if exists(self.spark, path):
                return file_format, path
        raise FileNotFoundError(
            f"{self.folder} has neither {name}.parquet nor {name}.csv"
        )
