"""Tests for a five-team bracket with a play-in, and for bracket invariants in the sample data."""

import itertools
from collections import defaultdict

import pytest

from tests.support import assert_rows, table
from tipoff.operators import advancement, brackets, draws
from tipoff.queries import brackets as bracket_queries

SEEDS = {"W01": 1, "W02": 2, "W03": 3, "W04a": 4, "W04b": 5}
BRACKET = [
    ("W04", "W04a", "W04b"),
    ("R1W1", "W01", "W04"),
    ("R1W2", "W02", "W03"),
    ("R2W1", "R1W1", "R1W2"),
]
WIN_PROBABILITIES = {
    (4, 5): 0.3,
    (1, 5): 0.9,
    (2, 3): 0.4,
    (1, 3): 0.7,
    (1, 4): 1.0,
    (2, 5): 0.65,
}


def make_bracket_inputs(spark, probabilities, bracket=BRACKET):
    return (
        table(spark, "tourney_slots", [(1, 2021, *slot) for slot in bracket]),
        table(spark, "tourney_seedings", [(1, 2021, *seed) for seed in SEEDS.items()]),
        table(spark, "submissions", [(9, 1, 2021, None, None)]),
        spark.createDataFrame(
            [
                (9, f"2021_{low}_{high}", probability)
                for (low, high), probability in probabilities.items()
            ],
            "submission_id bigint, pair_id string, model_wp double",
        ),
    )


def run_bracket(spark, probabilities, bracket=BRACKET):
    result = brackets.build_submission_brackets(
        *make_bracket_inputs(spark, probabilities, bracket)
    )
    return result.select("slot", "strong_team_id", "weak_team_id", "winner_id")


def test_play_in_winner_advances_to_first_round(spark):
    expected = [
        ("W04", 4, 5, 5),
        ("R1W1", 1, 5, 1),
        ("R1W2", 2, 3, 3),
        ("R2W1", 1, 3, 1),
    ]
    assert_rows(run_bracket(spark, WIN_PROBABILITIES), expected)


@pytest.mark.parametrize("chance", [0.5, None])
def test_undecided_slot_propagates_nulls_to_final(spark, chance):
    expected = [
        ("W04", 4, 5, 5),
        ("R1W1", 1, 5, 1),
        ("R1W2", 2, 3, None),
        ("R2W1", 1, None, None),
    ]
    assert_rows(run_bracket(spark, {**WIN_PROBABILITIES, (2, 3): chance}), expected)


def test_winner_can_advance_to_multiple_slots_in_later_rounds_only(spark):
    bracket = [
        ("R1A", "W02", "W03"),
        ("R1B", "W01", "R1A"),
        ("R2A", "R1A", "R1A"),
        ("R9A", "W01", "R1A"),
        ("R3A", "R9A", "R3A"),
    ]
    expected = [
        ("R1A", 2, 3, 3),
        ("R1B", 1, None, None),
        ("R2A", 3, 3, None),
        ("R9A", 1, 3, 1),
        ("R3A", None, None, None),
    ]
    assert_rows(
        run_bracket(spark, {**WIN_PROBABILITIES, (3, 3): 0.9}, bracket), expected
    )


def test_play_in_adds_one_game_to_path_to_final(spark):
    paths = draws.paths_to_final(
        *make_bracket_inputs(spark, WIN_PROBABILITIES)[:2]
    ).where("slot = 'R2W1'")
    assert_rows(
        paths.select("team_id", "game_no"), [(1, 2), (2, 2), (3, 2), (4, 3), (5, 3)]
    )


def test_valid_bracket_has_no_slot_reference_errors(spark):
    assert draws.find_slot_reference_errors(
        *make_bracket_inputs(spark, WIN_PROBABILITIES)[:2]
    ).isEmpty()


def test_advancement_probabilities_match_brute_force_enumeration(spark):
    expected = defaultdict(float)
    for outcomes in itertools.product([True, False], repeat=len(BRACKET)):
        team_by_slot, likelihood = dict(SEEDS), 1.0
        for (slot, strong, weak), lower_won in zip(BRACKET, outcomes):
            low, high = sorted([team_by_slot[strong], team_by_slot[weak]])
            probability = WIN_PROBABILITIES.get((low, high), 0.5)
            team_by_slot[slot] = low if lower_won else high
            likelihood *= probability if lower_won else 1 - probability
        for slot, _, _ in BRACKET:
            expected[slot, team_by_slot[slot]] += likelihood

    result = advancement.compute_advancement_probabilities(
        *make_bracket_inputs(spark, {**WIN_PROBABILITIES, (1, 2): 55.0})
    )
    nonzero_rows = [
        (*key, probability) for key, probability in expected.items() if probability > 0
    ]
    assert_rows(result.select("slot", "team_id", "win_chance"), nonzero_rows)


def test_full_bracket_has_each_overall_seed_once(spark, ten_leagues):
    seeds = bracket_queries.overall_seeds(spark, ten_leagues).toPandas()
    seed_lists = [
        sorted(group) for _, group in seeds.groupby("submission_id").overall_seed
    ]
    full_seed_lists = [seed_list for seed_list in seed_lists if len(seed_list) == 64]
    assert full_seed_lists and all(
        seed_list == list(range(1, 65)) for seed_list in full_seed_lists
    )
