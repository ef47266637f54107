"""Queries that evaluate the baseline of always picking the team with the higher win percentage."""

from pyspark.sql import DataFrame, SparkSession

from tipoff.operators import baseline
from tipoff.operators.matrices import PAST_STAGE, filter_pairs_by_stage
from tipoff.sources.tables import SourceTables


def win_pct_baseline(spark: SparkSession, folder: str) -> DataFrame:
    """Return the baseline pick for each played game of the past stage and whether it is correct."""
    tables = SourceTables(spark, folder)
    pairs = filter_pairs_by_stage(tables.candidate_pairs, PAST_STAGE)
    return baseline.compute_baseline_picks(
        tables.regular_games, tables.tourney_games, pairs
    )


def baseline_confusion(spark: SparkSession, folder: str) -> DataFrame:
    """Count games for each combination of baseline prediction and actual outcome."""
    return baseline.compute_confusion_counts(win_pct_baseline(spark, folder))


def baseline_confusion_table(spark: SparkSession, folder: str) -> DataFrame:
    """Return the confusion matrix, with one row per prediction and one column per outcome."""
    return baseline.pivot_confusion_counts(baseline_confusion(spark, folder))


def baseline_accuracy(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the baseline's accuracy on tournament games, by season and overall."""
    return baseline.compute_accuracy_by_season(win_pct_baseline(spark, folder))


def season_to_date_baseline(spark: SparkSession, folder: str) -> DataFrame:
    """Backtest the baseline on every regular-season game, using only results from earlier days."""
    return baseline.compute_season_to_date_picks(
        SourceTables(spark, folder).regular_games
    )
