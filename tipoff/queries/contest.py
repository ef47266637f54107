"""Queries that validate contest submissions, extract their predictions and score them."""

from pyspark.sql import DataFrame, SparkSession

from tipoff.core.storage import new_scratch_dir
from tipoff.operators import contest, validation, winners
from tipoff.plans import brackets, publish
from tipoff.sources.schemas import TOURNAMENT_KEY
from tipoff.sources.tables import SourceTables


def _get_probabilities(tables: SourceTables) -> DataFrame:
    return winners.get_submission_probabilities(tables.submissions, tables.forecasts)


def _get_winners(tables: SourceTables) -> DataFrame:
    return winners.with_winner_names(
        _get_probabilities(tables), tables.teams, keep=["submission_id"]
    )


def _get_scored_games(tables: SourceTables, results: DataFrame) -> DataFrame:
    active_forecasts = contest.get_active_forecasts(
        tables.submissions, tables.forecasts
    )
    return contest.join_forecasts_to_results(active_forecasts, results)


def _compute_losses(tables: SourceTables) -> DataFrame:
    results = contest.get_latest_results(tables.tourney_games)
    return contest.compute_submission_losses(
        tables.submissions, _get_scored_games(tables, results), results
    )


def validate_submissions(spark: SparkSession, folder: str) -> DataFrame:
    """Check each submission's header, row count and missing or extra IDs against its template."""
    tables = SourceTables(spark, folder)
    return validation.validate_submissions(
        tables.submissions, tables.forecasts, tables.candidate_pairs
    )


def submission_id_differences(spark: SparkSession, folder: str) -> DataFrame:
    """Return the missing, extra and duplicate pair IDs of each submission."""
    tables = SourceTables(spark, folder)
    return validation.id_differences(
        tables.submissions, tables.forecasts, tables.candidate_pairs
    )


def publish_submissions(spark: SparkSession, folder: str) -> DataFrame:
    """Write the submissions that match their template as CSV, and read them back."""
    return publish.publish_submissions(
        spark, folder, new_scratch_dir(spark, "submissions")
    )


def standing_forecasts(spark: SparkSession, folder: str) -> DataFrame:
    """Deduplicate forecasts, keeping the latest for each submission and pair."""
    return winners.get_latest_forecasts(SourceTables(spark, folder).forecasts)


def pick_winners(spark: SparkSession, folder: str) -> DataFrame:
    """Write and return the predicted winner, with team names, for each submission and pair."""
    return brackets.store_winners(spark, folder, new_scratch_dir(spark, "winners"))


def symmetric_winners(spark: SparkSession, folder: str) -> DataFrame:
    """Return each predicted matchup in both team orders, so either team can be the lookup key."""
    return winners.symmetrize_pairs(_get_probabilities(SourceTables(spark, folder)))


def who_wins(spark: SparkSession, folder: str) -> DataFrame:
    """Look up the predicted winner between the two teams named in each matchup request."""
    tables = SourceTables(spark, folder)
    responses = winners.answer_matchup_requests(
        tables.matchup_requests, _get_winners(tables)
    )
    return responses.select("request_id", "pair_id", "winner_id", "winner")


def matchup_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Return the full prediction and request count for each requested matchup."""
    tables = SourceTables(spark, folder)
    return winners.count_matchup_requests(tables.matchup_requests, _get_winners(tables))


def consensus_forecast(spark: SparkSession, folder: str) -> DataFrame:
    """Aggregate all submissions into a mean win probability and a majority pick per pair."""
    return winners.compute_consensus(_get_probabilities(SourceTables(spark, folder)))


def submission_log_loss(spark: SparkSession, folder: str) -> DataFrame:
    """Compute each submission's log loss over the played games of its tournament."""
    return _compute_losses(SourceTables(spark, folder)).drop(*TOURNAMENT_KEY)


def submission_leaderboard(spark: SparkSession, folder: str) -> DataFrame:
    """Return the top ten complete submissions by log loss, with their gain over a coin flip."""
    return contest.build_leaderboard(_compute_losses(SourceTables(spark, folder)))


def forecast_calibration(spark: SparkSession, folder: str) -> DataFrame:
    """Compare predicted win probabilities with observed win rates."""
    tables = SourceTables(spark, folder)
    return contest.compute_calibration(
        _get_scored_games(tables, contest.get_latest_results(tables.tourney_games))
    )


def submissions_versus_baseline(spark: SparkSession, folder: str) -> DataFrame:
    """Compare each submission's picks with the win percentage baseline on the same games."""
    tables = SourceTables(spark, folder)
    results = contest.get_latest_results(tables.tourney_games)
    scored_games = _get_scored_games(
        tables, contest.with_baseline_pick(results, tables.regular_games)
    )
    return contest.compare_to_baseline(tables.submissions, scored_games)
