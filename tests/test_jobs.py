"""End-to-end job tests: persisted output, reruns and recovery from interruption."""

import csv
import logging
from dataclasses import replace
from itertools import product

import pytest

from tests.support import assert_rows, make_game, log_loss, collect_sorted_rows, table
from tipoff.core.storage import load_table
from tipoff.forest import ForestSettings
from tipoff.operators.features import compute_team_features
from tipoff.plans.feature_store import FeatureStore
from tipoff.queries import features

# The first configuration can never split a node, so tuning must select the second.
GRID = [ForestSettings(n_trees=40, min_node_size=10**6), ForestSettings(n_trees=40)]


def read_csv_rows(directory) -> list[list[str]]:
    [path] = directory.glob("*.csv")
    with path.open(newline="") as file:
        return list(csv.reader(file))


def test_feature_store_loads_are_idempotent(spark, tmp_path):
    batches = [
        [make_game(1, 7, 8), make_game(2, 9, 8, w_ast=None)],
        [make_game(3, 9, 10)],
        [make_game(4, 11, 7, l_score=1)],
    ]
    store = FeatureStore(spark, str(tmp_path))
    for batch_id in (0, 1, 1, 2):
        store.add_load(table(spark, "regular_games", batches[batch_id]), batch_id)
    (tmp_path / "changes-0000000002" / "_SUCCESS").unlink()
    for batch_id in (0, 2, 2):
        FeatureStore(spark, str(tmp_path)).add_load(
            table(spark, "regular_games", batches[batch_id]), batch_id
        )

    all_games_df = table(
        spark, "regular_games", [record for batch in batches for record in batch]
    )
    assert collect_sorted_rows(
        store.features().drop("games", "action")
    ) == collect_sorted_rows(compute_team_features(all_games_df))
    assert_rows(
        store.features().select("team_id", "games", "action"),
        [
            (7, 2, "updated"),
            (8, 2, "kept"),
            (9, 2, "kept"),
            (10, 1, "kept"),
            (11, 1, "inserted"),
        ],
    )
