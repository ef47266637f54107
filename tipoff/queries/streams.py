"""Streaming queries that process a feed from the beginning and stop once caught up."""

from pyspark.sql import DataFrame, SparkSession

from tipoff.core.storage import new_scratch_dir
from tipoff.plans.live import follow


def stream_latest_games(spark: SparkSession, folder: str) -> DataFrame:
    """Return the latest version of each game in the results feed."""
    return follow(spark, "games", folder, new_scratch_dir(spark, "live"))


def stream_season_records(spark: SparkSession, folder: str) -> DataFrame:
    """Compute live standings, deduplicating games and applying corrections."""
    return follow(spark, "standings", folder, new_scratch_dir(spark, "live"))


def stream_feed_lateness(spark: SparkSession, folder: str) -> DataFrame:
    """Count total and late-arriving reports per arrival date."""
    return follow(spark, "lateness", folder, new_scratch_dir(spark, "live"))


def stream_submission_log_loss(spark: SparkSession, folder: str) -> DataFrame:
    """Update each tournament's log loss leaderboard as results arrive."""
    return follow(spark, "contest", folder, new_scratch_dir(spark, "live"))


def stream_live_brackets(spark: SparkSession, folder: str) -> DataFrame:
    """Update each submission's bracket, replacing picks with actual results as they arrive."""
    return follow(spark, "brackets", folder, new_scratch_dir(spark, "live"))


def stream_score_pairs(spark: SparkSession, folder: str) -> DataFrame:
    """Score upcoming tournament matchups as they arrive, using a random forest fitted once."""
    return follow(spark, "scores", folder, new_scratch_dir(spark, "live"))
