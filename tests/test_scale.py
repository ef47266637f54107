"""Tests for the executed plan properties that let jobs scale to very large tables."""

import re

import pytest

from tests.messy_tables import make_messy_tables
from tests.support import (
    assert_matches_sql,
    assert_rows,
    get_executed_plan,
    make_game,
    simulate_executor_loss,
    session_settings,
    write_tables,
)
from tipoff.operators import brackets as bracket_operators
from tipoff.queries import (
    baseline,
    baseline_sql,
    brackets,
    brackets_sql,
    contest,
    contest_sql,
    exploration,
    features,
    features_sql,
)
from tipoff.sources.tables import SourceTables

# Make the planner treat the test tables as large: disable automatic broadcast joins and lower
# the AQE thresholds so that skewed partitions are split.
LARGE_SCALE_CONF = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "2k",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "2k",
    "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2",
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "400b",
    "spark.sql.files.maxPartitionBytes": "8k",
}


@pytest.fixture(scope="module")
def hot_keys(tmp_path_factory) -> str:
    """Write skewed tables where one team, tournament and request key account for most rows."""
    tables = make_messy_tables(seed=2)
    row_ids = range(10_000, 16_000)
    for name in ("regular_games", "tourney_games"):
        tables[name] += [make_game(row_id, row_id, 99, day_num=3) for row_id in row_ids]
    tables["candidate_pairs"] += [
        (f"2021_99_{row_id}", 0.5, 1 + row_id % 2, 5) for row_id in row_ids
    ]
    tables["submissions"] += [(row_id, 1, 2021, "ID,Pred", None) for row_id in row_ids]
    tables["matchup_requests"] += [(row_id, 1, "Oak", "Elm") for row_id in row_ids]
    tables["slot_requests"] += [(row_id, 0, "R3CH", None, None) for row_id in row_ids]
    return write_tables(tmp_path_factory.mktemp("hot"), **tables)


@pytest.mark.parametrize(
    ("query", "sql"),
    [
        (features.training_matrix, features_sql.TRAINING_MATRIX),
        (features.scoring_matrix, features_sql.SCORING_MATRIX),
        (baseline.win_pct_baseline, baseline_sql.WIN_PCT_BASELINE),
        (baseline.season_to_date_baseline, baseline_sql.SEASON_TO_DATE_BASELINE),
        (contest.validate_submissions, contest_sql.VALIDATE_SUBMISSIONS),
        (contest.submission_log_loss, contest_sql.SUBMISSION_LOG_LOSS),
        (contest.who_wins, contest_sql.WHO_WINS),
        (brackets.slot_lookup, brackets_sql.SLOT_LOOKUP),
    ],
    ids=lambda value: getattr(value, "__name__", "sql"),
)
def test_skewed_join_key_is_split_across_tasks(spark, hot_keys, query, sql):
    with session_settings(spark, LARGE_SCALE_CONF):
        result_df = query(spark, hot_keys)
        assert "skew=true" in get_executed_plan(result_df)
        assert_matches_sql(result_df, sql, hot_keys)


def test_team_features_use_one_scan_and_one_shuffle(spark, one_league):
    plan = get_executed_plan(features.team_features(spark, one_league))
    assert (plan.count("FileScan"), plan.count("Exchange")) == (1, 1)
    assert "partial_sum" in plan


def test_matchup_queries_reuse_game_log_scan_for_both_teams(spark, one_league):
    with session_settings(spark, LARGE_SCALE_CONF):
        for query in (
            features.training_matrix,
            features.scoring_matrix,
            baseline.win_pct_baseline,
        ):
            assert get_executed_plan(query(spark, one_league)).count("FileScan") == 3


def test_season_records_prunes_unused_columns(spark, one_league):
    plan = get_executed_plan(features.season_records(spark, one_league))
    assert "struct<season:bigint,w_team_id:bigint,l_team_id:bigint>" in plan


def test_filters_are_pushed_down_to_scan(spark, one_league):
    assert "EqualTo(stage,2)" in get_executed_plan(
        features.scoring_matrix(spark, one_league)
    )
    assert "EqualTo(season,2015)" in get_executed_plan(
        exploration.preview_games(spark, one_league)
    )


def test_each_slot_is_joined_once_without_shuffling_forecasts(spark, one_league):
    tables = SourceTables(spark, one_league)
    bracket_inputs = tables.tourney_slots, tables.tourney_seedings, tables.submissions
    initial_brackets = bracket_operators.open_brackets(*bracket_inputs)
    plans = []
    game_counts = []
    probabilities_df = bracket_operators.get_latest_probabilities(tables.forecasts)

    def rule_spy(games_df):
        plans.append(get_executed_plan(rule(games_df)))
        game_counts.append(games_df.count())
        return rule(games_df)

    with session_settings(spark, LARGE_SCALE_CONF):
        with bracket_operators.forecast_rule(
            initial_brackets, probabilities_df
        ) as rule:
            resolved_df = bracket_operators.play(initial_brackets, rule_spy)
        result_df = brackets.resolve_brackets(spark, one_league)
    assert_matches_sql(result_df, brackets_sql.RESOLVE_BRACKETS, one_league)
    assert sum(game_counts) == resolved_df.count() == result_df.count()
    for plan in plans:
        # In the plan string, lines for the left side of a join start with a colon.
        join_subtree = plan.partition("ShuffledHashJoin")[2].splitlines()[1:]
        forecast_side = "".join(
            line for line in join_subtree if not line.strip().startswith(":")
        )
        assert "Bucketed: true" in forecast_side and not re.search(
            "Exchange|Sort", forecast_side
        )
    assert not spark.catalog.listTables(pattern="buckets*")


@pytest.mark.parametrize(
    "query",
    [
        exploration.wins_leaderboard,
        exploration.profile_game_numbers,
        brackets.resolve_brackets,
    ],
)
def test_recomputed_results_are_unchanged_after_executor_loss(spark, one_league, query):
    with session_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        result_df = query(spark, one_league)
        expected_rows = result_df.collect()
        simulate_executor_loss(spark)
        assert_rows(result_df, expected_rows)
