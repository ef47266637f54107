"""Data quality checks to run on the source tables before downstream processing."""

import logging

from pyspark.sql import DataFrame, SparkSession

from tipoff.core.relational import union_all
from tipoff.operators import draws, quality
from tipoff.sources.tables import SourceTables

log = logging.getLogger(__name__)


def duplicate_team_names(spark: SparkSession, folder: str) -> DataFrame:
    """Return duplicate team names, and log counts of duplicate IDs and (ID, name) pairs."""
    teams = SourceTables(spark, folder).teams
    for row in quality.key_repeats(
        teams, [["team_id"], ["team_id", "team_name"]]
    ).collect():
        level = logging.WARNING if row.n_repeated else logging.INFO
        log.log(
            level,
            "teams: %d values of %s occur more than once",
            row.n_repeated,
            row.key,
        )
    return quality.shared_team_names(teams)


def team_key_check(spark: SparkSession, folder: str) -> DataFrame:
    """Check whether the ID, the name, or their combination is a unique key for teams."""
    candidate_keys = [["team_id"], ["team_name"], ["team_id", "team_name"]]
    return quality.key_repeats(SourceTables(spark, folder).teams, candidate_keys)


def season_contiguity(spark: SparkSession, folder: str) -> DataFrame:
    """Check that seasons are contiguous in the seasons table and in each league's game logs."""
    tables = SourceTables(spark, folder)
    seasons = union_all(
        tables.read(name).selectExpr(f"'{name}' AS table_name", "*")
        for name in ("seasons", "regular_games", "tourney_games")
    )
    return quality.season_gaps(seasons, ["table_name", "league_id"])


def season_start_range(spark: SparkSession, folder: str) -> DataFrame:
    """Return the earliest and latest season start dates by month and day."""
    return quality.season_start_range(SourceTables(spark, folder).seasons)


def game_key_check(spark: SparkSession, folder: str) -> DataFrame:
    """Find (season, day, winner) keys that do not uniquely identify a game row."""
    return quality.ambiguous_game_keys(SourceTables(spark, folder).regular_games)


def unmatched_teams(spark: SparkSession, folder: str) -> DataFrame:
    """Find team-seasons that would have null names, features or seed numbers in model inputs."""
    tables = SourceTables(spark, folder)
    return quality.unmatched_teams(
        tables.regular_games,
        tables.tourney_games,
        tables.tourney_seedings,
        tables.teams,
    )


def template_coverage(spark: SparkSession, folder: str) -> DataFrame:
    """Find missing matchups and unexpected pair IDs in the submission templates."""
    tables = SourceTables(spark, folder)
    return quality.template_faults(tables.tourney_seedings, tables.candidate_pairs)


def bracket_structure_check(spark: SparkSession, folder: str) -> DataFrame:
    """Find slot reference errors that would leave a bracket unresolved or advance a team twice."""
    tables = SourceTables(spark, folder)
    return draws.find_slot_reference_errors(
        tables.tourney_slots, tables.tourney_seedings
    )
