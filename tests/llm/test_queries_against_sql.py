"""Tests that corpus queries expressible in SQL match brute-force DuckDB results."""

import duckdb
import pytest

from tests.support import assert_rows
from tipoff.llm import queries, queries_sql


@pytest.mark.parametrize(
    "name", ["repeated_passages", "jaccard_groups", "embedding_groups", "collocations"]
)
def test_query_matches_reference_sql(spark, ten_leagues, name):
    with duckdb.connect() as conn:
        for table in ("documents", "embeddings"):
            conn.read_parquet(f"{ten_leagues}/{table}.parquet").create_view(table)
        expected = conn.sql(getattr(queries_sql, name.upper()))
        result = getattr(queries, name)(spark, ten_leagues)
        assert result.columns == expected.columns
        assert_rows(result, expected.fetchall())
