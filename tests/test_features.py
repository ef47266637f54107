"""Tests for features, the baseline and ratings, using a season small enough to verify by hand."""

import logging
import random
from collections import defaultdict

import pytest

from tests.support import assert_rows, make_game, collect_sorted_rows, table
from tipoff.operators import baseline, features, matrices, ratings, summaries
from tipoff.queries import features as feature_queries
from tipoff.sources.schemas import SHOT_COUNTS
from tipoff.sources.tables import SourceTables


def make_game_with_stats(
    game_id, day_num, winner, loser, scores, w_loc, winner_shots, loser_shots
):
    return make_game(
        game_id,
        winner,
        loser,
        day_num=day_num,
        w_loc=w_loc,
        w_score=scores[0],
        l_score=scores[1],
        **{f"w_{stat}": count for stat, count in zip(SHOT_COUNTS, winner_shots)},
        **{f"l_{stat}": count for stat, count in zip(SHOT_COUNTS, loser_shots)},
    )


SEASON = [
    make_game_with_stats(
        1, 10, 1, 2, (70, 60), "H", (25, 50, 5, 15, 15, 20), (22, 55, 4, 16, 12, 15)
    ),
    make_game_with_stats(
        2, 12, 1, 3, (80, 78), "A", (30, 60, 6, 20, 14, 20), (28, 56, 7, 21, 15, 20)
    ),
    make_game_with_stats(
        3, 15, 2, 4, (65, 50), "N", (24, 48, 5, 10, 12, 16), (23, 50, 4, 20, 0, 0)
    ),
    make_game_with_stats(
        4, 18, 3, 4, (72, 62), "H", (26, 52, 6, 18, 14, 16), (28, 60, 6, 20, 0, 0)
    ),
]


@pytest.fixture
def games(spark):
    return table(spark, "regular_games", SEASON)


def test_season_records_include_zero_counts_for_unbeaten_and_winless_teams(games):
    expected = [(1, 2, 0, 1.0), (2, 1, 1, 0.5), (3, 1, 1, 0.5), (4, 0, 2, 0.0)]
    assert_rows(features.compute_season_records(games).drop("season"), expected)


def test_shooting_rates_are_ratios_of_totals_and_null_without_attempts(games):
    columns = [
        "team_id",
        "pg_team_score",
        "pg_opp_score",
        "team_fgm_percent",
        "team_ft_percent",
    ]
    expected = [
        (1, 75.0, 69.0, 55 / 110, 29 / 40),
        (2, 62.5, 60.0, 46 / 103, 24 / 31),
        (3, 75.0, 71.0, 54 / 108, 29 / 36),
        (4, 56.0, 68.5, 51 / 110, None),
    ]
    assert_rows(features.compute_team_features(games).select(columns), expected)


def test_null_propagates_only_to_dependent_features(spark):
    games = table(
        spark, "regular_games", [make_game(1, 1, 2, w_ast=None), make_game(2, 1, 2)]
    )
    result = features.compute_team_features(games).select(
        "team_id", "pg_team_ast", "pg_opp_ast", "pg_team_to"
    )
    assert_rows(result, [(1, None, 10.0, 10.0), (2, 10.0, None, 10.0)])


def test_new_source_statistic_is_included_in_training_matrix(spark, games, tmp_path):
    extended_games = games.selectExpr(
        "*", "game_id AS w_dunks", "0L AS l_dunks", "1L AS w_unpaired"
    )
    extended_games.write.parquet(str(tmp_path / "regular_games.parquet"))
    profiles = matrices.team_profiles(
        SourceTables(spark, str(tmp_path)).regular_games,
        table(spark, "tourney_seedings", []),
    )
    training = matrices.training_matrix(
        table(spark, "tourney_games", [make_game(9, 4, 1)]), profiles
    )
    assert len(matrices.get_feature_names(training)) == 48 + 4
    assert_rows(
        training.select("pg_team_dunks_lower", "pg_opp_dunks_higher"), [(1.5, 3.5)]
    )


def test_nulls_are_tracked_for_any_number_of_statistics(games):
    extra_stat_exprs = [
        f"IF(game_id = 1 AND {i} % 7 = 0, NULL, 1L) AS {side}_extra{i}"
        for i in range(40)
        for side in "wl"
    ]
    totals = (
        features.compute_season_totals(games.selectExpr("*", *extra_stat_exprs))
        .where("team_id = 1")
        .first()
    )
    for role in ("team", "opp"):
        actual = [totals[f"ttl_{role}_extra{i}"] for i in range(40)]
        assert actual == [2 if i % 7 else None for i in range(40)]


def test_union_of_winner_and_loser_views_equals_team_games(games):
    winners, losers = (features.to_team_games_for_side(games, side) for side in "WL")
    assert collect_sorted_rows(winners.union(losers)) == collect_sorted_rows(
        features.to_team_games(games)
    )
    first_game_loser = losers.where("game_id = 1").select(
        "team_id", "team_won", "team_score", "w_loc"
    )
    assert_rows(first_game_loser, [(2, 0, 60, "H")])


@pytest.mark.parametrize("side", ["w", "X", "", None])
def test_invalid_side_is_rejected(games, side):
    with pytest.raises(ValueError):
        features.to_team_games_for_side(games, side)


def test_home_win_share_excludes_neutral_site_games(games):
    assert_rows(
        summaries.home_win_share(games), [(1, 2, 3, 2 / 3), (None, 2, 3, 2 / 3)]
    )


def test_baseline_predicts_higher_id_on_tie_and_null_without_season_record(
    spark, games
):
    tourney_games = [
        make_game(1, 1, 4),
        make_game(2, 2, 3),
        make_game(3, 2, 1),
        make_game(4, 1, 5),
        make_game(5, 3, 4),
    ]
    candidate_pairs = [
        (pair, 0.5, 1, 1) for pair in ("2021_1_4", "2021_2_3", "2021_1_2", "2021_1_5")
    ]
    picks = baseline.compute_baseline_picks(
        games,
        table(spark, "tourney_games", tourney_games),
        table(spark, "candidate_pairs", candidate_pairs),
    )
    expected = [(1, 1, 1), (2, 0, 1), (3, 1, 0), (4, None, 1)]
    assert_rows(picks.select("game_id", "pred", "actual"), expected)
    expected_metrics = (4, 1, 1, None, 1 / 3)
    assert_rows(
        baseline.compute_accuracy_by_season(picks),
        [(2021, *expected_metrics), (None, *expected_metrics)],
    )


def test_temporal_split_applies_cutoff_and_logs_dropped_columns(
    spark, one_league, caplog
):
    with caplog.at_level(logging.INFO, "tipoff"):
        split_df = feature_queries.temporal_split(spark, one_league, cutoff=2016)
    assert "['game_id', 'day_num', 'num_ot', 'spread']" in caplog.text
    assert "['pair_id', 'pred']" in caplog.text
    assert_rows(
        split_df.where("split = 'train'").select("season").distinct(),
        [(2015,), (2016,)],
    )


def assert_satisfies_rating_equations(ratings_df, games):
    row_by_team = {
        (row.league_id, row.season, row.team_id): row for row in ratings_df.collect()
    }
    opponent_ratings = defaultdict(list)
    net_wins = defaultdict(int)
    for report in games.where("w_team_id != l_team_id").collect():
        winner, loser = (
            (report.league_id, report.season, report[f"{side}_team_id"])
            for side in "wl"
        )
        for team, opponent, outcome in [(winner, loser, 1), (loser, winner, -1)]:
            opponent_ratings[team].append(row_by_team[opponent].rating)
            net_wins[team] += outcome
    assert row_by_team.keys() == opponent_ratings.keys()
    for team, row in row_by_team.items():
        n_games = len(opponent_ratings[team])
        assert (row.n_wins + row.n_losses, row.n_wins - row.n_losses) == (
            n_games,
            net_wins[team],
        )
        expected = 1 + net_wins[team] / 2 + sum(opponent_ratings[team])
        assert (2 + n_games) * row.rating == pytest.approx(expected, rel=0, abs=1e-10)


def test_single_game_shifts_both_ratings_by_one_eighth(spark):
    result = ratings.compute_schedule_adjusted_ratings(
        table(spark, "regular_games", [make_game(1, 7, 8)])
    )
    assert_rows(result.select("team_id", "rating"), [(7, 0.625), (8, 0.375)])


@pytest.mark.parametrize("tables", ["ten_leagues", "messy", "empty"])
def test_ratings_satisfy_equations(spark, request, tables):
    folder = request.getfixturevalue(tables)
    result = feature_queries.schedule_adjusted_ratings(spark, folder)
    assert_satisfies_rating_equations(result, SourceTables(spark, folder).regular_games)


def test_ratings_satisfy_equations_when_league_exceeds_max_pairs_per_task(spark):
    rng = random.Random(3)
    reports = [
        make_game(game_id, *rng.sample(range(n_teams), 2), league_id=n_teams)
        for n_teams in (3, 6, 12)
        for game_id in range(10 * n_teams)
    ]
    reports += [
        make_game(game_id, game_id % 12, 99, league_id=12) for game_id in range(2000)
    ]
    games = table(spark, "regular_games", reports)
    result = ratings.compute_schedule_adjusted_ratings(games, max_pairs_per_task=5)
    assert_satisfies_rating_equations(result, games)
