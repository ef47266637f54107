"""Test helpers for building small tables and comparing results."""

import math
from contextlib import contextmanager
from datetime import datetime
from pathlib import Path

import duckdb
import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq

from tipoff.sources.schemas import BOX_SCORE, GAME_SCHEMA, SCHEMAS, to_ddl

_ARROW_TYPES = {
    "bigint": pa.int64(),
    "double": pa.float64(),
    "string": pa.string(),
    "timestamp_ntz": pa.timestamp("us"),
}

_SPARK_TYPES = {
    "BIGINT": "bigint",
    "INTEGER": "int",
    "DOUBLE": "double",
    "BOOLEAN": "boolean",
    "VARCHAR": "string",
    "VARCHAR[]": "array<string>",
    "DATE": "date",
    "TIMESTAMP": "timestamp_ntz",
}


def make_game(game_id, winner, loser, **overrides) -> dict:
    """Build a complete game report from default values and `overrides`."""
    return {
        "game_id": game_id,
        "league_id": 1,
        "season": 2021,
        "day_num": 10,
        "w_team_id": winner,
        "w_score": 70,
        "l_team_id": loser,
        "l_score": 60,
        "w_loc": "H",
        "num_ot": 0,
        **{f"{side}_{stat}": 10 for side in "wl" for stat in BOX_SCORE},
        "received_at": datetime(2021, 1, 1),
        **overrides,
    }


def game_line(report: dict) -> str:
    """Serialize a game report as a CSV line, writing nulls as NA."""
    return ",".join(
        "NA" if report[column] is None else str(report[column])
        for column in GAME_SCHEMA
    )


def make_arrow_table(name: str, rows: list) -> pa.Table:
    """Build an Arrow table with the named source schema from tuples or dicts."""
    schema = SCHEMAS[name]
    records = [row if isinstance(row, dict) else dict(zip(schema, row)) for row in rows]
    return pa.Table.from_pylist(
        records, pa.schema({c: _ARROW_TYPES[t] for c, t in schema.items()})
    )


def table(spark, name: str, rows: list):
    """Create a DataFrame with the named source schema."""
    return spark.createDataFrame(make_arrow_table(name, rows), to_ddl(SCHEMAS[name]))


def write_tables(folder: Path, **tables: list) -> str:
    """Write all source tables as Parquet; omitted tables are written empty."""
    folder.mkdir(parents=True, exist_ok=True)
    for name in SCHEMAS:
        arrow_table = make_arrow_table(name, tables.get(name, []))
        pq.write_table(arrow_table, folder / f"{name}.parquet", row_group_size=1000)
    return str(folder)


def drop(folder, files: dict[str, str]) -> str:
    """Populate a drop folder from a mapping of relative paths to file contents."""
    for path, text in files.items():
        (folder / path).parent.mkdir(parents=True, exist_ok=True)
        (folder / path).write_bytes(text.encode())
    return str(folder)


@contextmanager
def session_settings(spark, settings: dict):
    """Temporarily override the Spark session configuration within a `with` block."""
    original_settings = {key: spark.conf.get(key) for key in settings}
    try:
        for key, value in settings.items():
            spark.conf.set(key, value)
        yield
    finally:
        for key, value in original_settings.items():
            spark.conf.set(key, value)


def _sort_key(row: tuple) -> tuple:
    non_float_values = [repr(value) for value in row if not isinstance(value, float)]
    return non_float_values, [
        f"{value:.6e}" for value in row if isinstance(value, float)
    ]


def _values_match(left, right) -> bool:
    if isinstance(left, float) and isinstance(right, float):
        both_nan = math.isnan(left) and math.isnan(right)
        return both_nan or math.isclose(left, right, rel_tol=1e-10, abs_tol=1e-12)
    return left == right


def collect_sorted_rows(df) -> list[tuple]:
    """Collect a DataFrame's rows as tuples in a deterministic order."""
    return sorted(map(tuple, df.collect()), key=_sort_key)


def assert_rows(df, expected) -> None:
    """Assert that `df` has exactly the expected rows, in any order, within float tolerance."""
    actual = collect_sorted_rows(df)
    expected = sorted(map(tuple, expected), key=_sort_key)
    for actual_row, expected_row in zip(actual, expected):
        assert len(actual_row) == len(expected_row) and all(
            map(_values_match, actual_row, expected_row)
        ), f"{actual_row} != {expected_row}"
    assert len(actual) == len(expected), f"{len(actual)} rows, not {len(expected)}"


def get_executed_plan(df) -> str:
    """Execute the DataFrame and return its final physical plan."""
    df.collect()
    return (
        df._jdf.queryExecution().executedPlan().toString().split("== Initial Plan")[0]
    )


def simulate_executor_loss(spark) -> None:
    """Simulate executor loss by unregistering all shuffle outputs and removing cached blocks."""
    spark_env = spark._jsc.sc().env()
    spark_env.mapOutputTracker().removeOutputsOnExecutor(spark_env.executorId())
    for rdd_id in spark._jsc.getPersistentRDDs():
        spark_env.blockManager().master().removeRdd(rdd_id, True)


def log_loss(labels, probabilities) -> float:
    """Compute the mean log loss, clipping probabilities away from 0 and 1."""
    clipped = np.clip(np.asarray(probabilities, float), 1e-15, 1 - 1e-15)
    return -np.log(np.where(np.asarray(labels) == 1, clipped, 1 - clipped)).mean()


def assert_matches_sql(df, sql: str, folder: str) -> None:
    """Assert that `df` matches the schema and rows of `sql` run in DuckDB on the folder's tables."""
    with duckdb.connect() as connection:
        for path in Path(folder).glob("*.parquet"):
            connection.read_parquet(str(path)).create_view(path.stem)
        result = connection.sql(sql)
        expected_types = [
            _SPARK_TYPES[str(column_type)] for column_type in result.types
        ]
        assert df.dtypes == list(zip(result.columns, expected_types))
        assert_rows(df, result.fetchall())
