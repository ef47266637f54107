"""Queries for bracket structure, predicted brackets and actual results."""

from pyspark.sql import DataFrame, SparkSession

from tipoff.core.parallel import run_concurrently
from tipoff.core.storage import new_scratch_dir
from tipoff.functions.codes import parse_slot_round
from tipoff.operators import advancement, bracket_views, brackets, draws
from tipoff.plans import brackets as bracket_jobs
from tipoff.sources.schemas import TOURNAMENT_KEY
from tipoff.sources.tables import SourceTables


def _build_predicted_brackets(
    tables: SourceTables, last_round: int | None = None
) -> DataFrame:
    slots = tables.tourney_slots
    if last_round is not None:
        slots = slots.where(parse_slot_round() <= last_round)
    probabilities = brackets.get_latest_probabilities(tables.forecasts)
    return brackets.build_submission_brackets(
        slots, tables.tourney_seedings, tables.submissions, probabilities
    )


def _build_bracket_sides(
    tables: SourceTables, last_round: int | None = None
) -> DataFrame:
    predicted = _build_predicted_brackets(tables, last_round)
    return bracket_views.bracket_sides(predicted, tables.tourney_slots, tables.teams)


def slot_entries(spark: SparkSession, folder: str) -> DataFrame:
    """Return one row per bracket slot and side, with its round and any directly seeded team."""
    tables = SourceTables(spark, folder)
    return draws.get_slot_entries(tables.tourney_slots, tables.tourney_seedings)


def paths_to_final(spark: SparkSession, folder: str) -> DataFrame:
    """Return the slots on each seeded team's path to the final."""
    tables = SourceTables(spark, folder)
    return draws.paths_to_final(tables.tourney_slots, tables.tourney_seedings)


def resolve_brackets(spark: SparkSession, folder: str) -> DataFrame:
    """Resolve each submission's bracket using its picks, from the play-ins to the final."""
    return _build_predicted_brackets(SourceTables(spark, folder)).drop(*TOURNAMENT_KEY)


def predict_brackets(spark: SparkSession, folder: str) -> DataFrame:
    """Run the bracket job and return each predicted bracket by side with team names and regions."""
    return bracket_jobs.predict_brackets(
        spark, folder, new_scratch_dir(spark, "brackets")
    )


def overall_seeds(spark: SparkSession, folder: str) -> DataFrame:
    """Rank each predicted bracket's first-round teams in snake order across regions."""
    return bracket_views.overall_seeds(
        _build_bracket_sides(SourceTables(spark, folder), last_round=1)
    )


def round_participants(spark: SparkSession, folder: str) -> DataFrame:
    """Return each submission's predicted teams in every round after the first, in bracket order."""
    return bracket_views.round_participants(
        _build_bracket_sides(SourceTables(spark, folder))
    )


def bracket_champions(spark: SparkSession, folder: str) -> DataFrame:
    """Return each submission's predicted champion and two finalists."""
    tables = SourceTables(spark, folder)
    return bracket_views.champions(
        _build_predicted_brackets(tables),
        tables.submissions,
        tables.tourney_slots,
        tables.teams,
    )


def bracket_edges(spark: SparkSession, folder: str) -> DataFrame:
    """Return each predicted bracket as labelled edges from entrants to the slots they play in."""
    return bracket_views.bracket_edges(
        _build_bracket_sides(SourceTables(spark, folder))
    )


def slot_lookup(spark: SparkSession, folder: str) -> DataFrame:
    """Look up the predicted slot winner or the seeded team for each slot request."""
    tables = SourceTables(spark, folder)
    responses = bracket_views.answer_slot_requests(
        tables.slot_requests, _build_bracket_sides(tables)
    )
    return responses.select("request_id", "code", "team_id", "label")


def actual_brackets(spark: SparkSession, folder: str) -> DataFrame:
    """Build each tournament's actual bracket by matching played games to slots."""
    tables = SourceTables(spark, folder)
    results = brackets.get_latest_matchup_results(tables.tourney_games)
    return brackets.actual_brackets(
        tables.tourney_slots, tables.tourney_seedings, results
    )


def baseline_brackets(spark: SparkSession, folder: str) -> DataFrame:
    """Build each tournament's bracket by advancing the team with the higher win percentage."""
    tables = SourceTables(spark, folder)
    return brackets.build_baseline_brackets(
        tables.tourney_slots, tables.tourney_seedings, tables.regular_games
    )


def bracket_accuracy_by_round(spark: SparkSession, folder: str) -> DataFrame:
    """Compute each submission's per-round accuracy against the actual bracket."""
    tables = SourceTables(spark, folder)
    predicted, actual = run_concurrently(
        spark,
        lambda: _build_predicted_brackets(tables),
        lambda: actual_brackets(spark, folder),
    )
    return bracket_views.accuracy_by_round(predicted, actual)


def advancement_probabilities(spark: SparkSession, folder: str) -> DataFrame:
    """Compute each team's exact win probability per slot from a submission's pairwise forecasts."""
    tables = SourceTables(spark, folder)
    probabilities = brackets.get_latest_probabilities(tables.forecasts)
    return advancement.compute_advancement_probabilities(
        tables.tourney_slots, tables.tourney_seedings, tables.submissions, probabilities
    )
