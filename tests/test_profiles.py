"""Tests for data profiling and row numbering, checked against NumPy and exact counts."""

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.functions import asc, desc

from tests.support import assert_rows, session_settings
from tipoff.core.ordering import with_position
from tipoff.queries import exploration
from tipoff.sources.tables import SourceTables


@pytest.fixture
def many_ranges(spark):
    """Spread small tables across many shuffle partitions to simulate large ones."""
    conf = {
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
        "spark.sql.shuffle.partitions": "23",
    }
    with session_settings(spark, conf):
        yield


def test_with_position_matches_row_number_across_partitions(spark, many_ranges):
    df = spark.range(3000).selectExpr(
        "id", "IF(id % 3 = 0, 0, id % 40) AS part", "id % 11 AS score"
    )
    order_by = [desc("score"), asc("id")]
    for partition_by, clause in [([], ""), (["part"], "PARTITION BY part")]:
        expected_df = df.selectExpr(
            "*", f"row_number() OVER ({clause} ORDER BY score DESC, id)"
        )
        assert_rows(with_position(df, order_by, partition_by), expected_df.collect())


@pytest.mark.parametrize("tables", ["ten_leagues", "messy", "empty"])
def test_approx_distinct_counts_are_within_tolerance(spark, request, tables):
    source_dir = request.getfixturevalue(tables)
    games_pdf = SourceTables(spark, source_dir).regular_games.toArrow().to_pandas()
    estimates = exploration.approx_distinct_matchups(spark, source_dir).collect()
    assert {row.season for row in estimates} == {None, *games_pdf.season}
    for row in estimates:
        group_pdf = (
            games_pdf
            if row.season is None
            else games_pdf[games_pdf.season == row.season]
        )
        matchups = set(map(frozenset, zip(group_pdf.w_team_id, group_pdf.l_team_id)))
        exact_counts = (
            group_pdf.game_id.nunique(),
            len(set().union(*matchups)),
            len(matchups),
        )
        assert row.n_rows == len(group_pdf)
        assert row[2:] == pytest.approx(exact_counts, rel=0.03, abs=1)
