"""Tests that results are unchanged after executor loss and intermediate tables are cleaned up."""

import pytest

from tests.support import assert_rows, simulate_executor_loss
from tipoff.core.files import glob_paths, join_path
from tipoff.core.storage import get_shared_dir
from tipoff.llm import queries


@pytest.mark.parametrize(
    "query, n_stored",
    [
        (queries.repeated_passages, 0),
        (queries.jaccard_groups, 1),
        (queries.embedding_groups, 1),
        (queries.token_alignments, 1),
        (queries.collocations, 2),
        (queries.nearest_vectors, 3),
    ],
)
def test_query_survives_executor_loss_and_cleans_up_intermediate_tables(
    spark, one_league, query, n_stored
):
    table_glob = join_path(get_shared_dir(spark), "table-*")
    existing_tables = glob_paths(spark, table_glob)
    result = query(spark, one_league)
    expected = result.collect()
    assert len(glob_paths(spark, table_glob)) == len(existing_tables) + n_stored
    simulate_executor_loss(spark)
    assert_rows(result, expected)
