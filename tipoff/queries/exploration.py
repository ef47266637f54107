"""Exploratory queries on the source tables."""

from pyspark.sql import DataFrame, SparkSession

from tipoff.core.ordering import preview
from tipoff.operators import profiles, summaries
from tipoff.operators.features import get_stat_names
from tipoff.sources.tables import SourceTables

PREVIEW_ROWS = 6
RECENT_SEASON = 2020

_REGION_COLUMNS = ["region_w", "region_x", "region_y", "region_z"]


def preview_games(spark: SparkSession, folder: str) -> DataFrame:
    """Return the first rows of the game log in a deterministic order."""
    sort_keys = ["season", "day_num", "game_id", "received_at"]
    return preview(SourceTables(spark, folder).regular_games, sort_keys, PREVIEW_ROWS)


def profile_game_numbers(spark: SparkSession, folder: str) -> DataFrame:
    """Profile the game log's numeric columns: null count, mean, stddev and exact quartiles."""
    games = profiles.numeric_part(SourceTables(spark, folder).regular_games)
    return profiles.profile_numbers({"regular_games": games}).drop("table_name")


def profile_source_numbers(spark: SparkSession, folder: str) -> DataFrame:
    """Profile the numeric columns of the teams, seasons, seedings and submission templates."""
    tables = SourceTables(spark, folder)
    table_names = ("teams", "seasons", "tourney_seedings", "candidate_pairs")
    return profiles.profile_numbers(
        {name: profiles.numeric_part(tables.read(name)) for name in table_names}
    )


def profile_text_columns(spark: SparkSession, folder: str) -> DataFrame:
    """Profile the source text columns: lengths and null, empty, blank and distinct counts."""
    tables = SourceTables(spark, folder)
    return profiles.profile_text(
        {
            "teams": tables.teams.select("team_name"),
            "seasons": tables.seasons.select("day_zero", *_REGION_COLUMNS),
            "tourney_seedings": tables.tourney_seedings.select("seed_code"),
            "candidate_pairs": tables.candidate_pairs.select("pair_id"),
            "regular_games": tables.regular_games.select("w_loc"),
        }
    )


def category_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Rank game locations, overtime counts, seed codes and region names by frequency."""
    tables = SourceTables(spark, folder)
    return profiles.ranked_values(
        {
            "regular_games": tables.regular_games.select("w_loc", "num_ot"),
            "tourney_games": tables.tourney_games.select("w_loc"),
            "tourney_seedings": tables.tourney_seedings.select("seed_code"),
            "seasons": tables.seasons.select(*_REGION_COLUMNS),
        }
    )


def score_histograms(spark: SparkSession, folder: str) -> DataFrame:
    """Compute 30-bin histograms of winning score, losing score and margin."""
    games = SourceTables(spark, folder).regular_games
    return profiles.histograms(
        games.selectExpr("w_score", "l_score", "w_score - l_score AS margin")
    )


def home_win_share(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the home win rate per league and overall, excluding neutral-site games."""
    return summaries.home_win_share(SourceTables(spark, folder).regular_games)


def wins_leaderboard(spark: SparkSession, folder: str) -> DataFrame:
    """Rank teams by all-time regular-season wins."""
    tables = SourceTables(spark, folder)
    return summaries.build_wins_leaderboard(tables.regular_games, tables.teams)


def source_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Count recently active teams, and the seasons and teams covered by seedings and results."""
    tables = SourceTables(spark, folder)
    return summaries.compute_source_counts(
        tables.teams, tables.tourney_seedings, tables.tourney_games, RECENT_SEASON
    )


def approx_game_quartiles(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate quartiles per season and overall to profile a very large game log cheaply."""
    games = SourceTables(spark, folder).regular_games
    columns = [f"{side}_{name}" for side in "wl" for name in get_stat_names(games)]
    return profiles.estimate_quartiles(games, columns, by="season")


def approx_distinct_matchups(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate distinct counts of games, teams and matchups, per season and overall."""
    return summaries.estimate_distinct_counts(SourceTables(spark, folder).regular_games)
