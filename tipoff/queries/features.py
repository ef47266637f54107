"""Queries for team features and the model's training and scoring matrices."""

from pyspark.sql import DataFrame, SparkSession

from tipoff.core.storage import measured, new_scratch_dir
from tipoff.operators import features, matrices, profiles, ratings
from tipoff.plans import prepare
from tipoff.plans.feature_store import FeatureStore
from tipoff.sources.tables import SourceTables

# Last training season; the two most recent tournaments are held out.
CUTOFF_SEASON = 2018

# Cutoff for the feature table's initial load; reports from then on form the incremental load.
FIRST_LOAD_END = "2022-02-01 00:00:00"


def _get_team_profiles(tables: SourceTables) -> DataFrame:
    return matrices.team_profiles(tables.regular_games, tables.tourney_seedings)


def _get_upcoming_pairs(tables: SourceTables) -> DataFrame:
    return matrices.filter_pairs_by_stage(
        tables.candidate_pairs, matrices.UPCOMING_STAGE
    )


def season_records(spark: SparkSession, folder: str) -> DataFrame:
    """Compute regular-season wins, losses and win rate per team and season."""
    return features.compute_season_records(SourceTables(spark, folder).regular_games)


def canonical_outcomes(spark: SparkSession, folder: str) -> DataFrame:
    """Return each tournament game as a pair ordered by team ID, with its pair ID and label."""
    outcomes = matrices.with_outcome(SourceTables(spark, folder).tourney_games)
    game_cols = ["game_id", "season", "day_num", "num_ot"]
    return outcomes.select(
        *game_cols, "pair_id", "lower_id", "higher_id", matrices.LABEL, "spread"
    )


def team_games(spark: SparkSession, folder: str) -> DataFrame:
    """Return one row per team and game, with team/opponent columns instead of winner/loser."""
    games = SourceTables(spark, folder).regular_games.drop("received_at")
    return features.to_team_games(features.with_game_key(games))


def season_totals(spark: SparkSession, folder: str) -> DataFrame:
    """Aggregate games, wins, last game day, and team and opponent stat totals per team-season."""
    return features.compute_season_totals(SourceTables(spark, folder).regular_games)


def team_features(spark: SparkSession, folder: str) -> DataFrame:
    """Compute win rate, shooting percentages and per-game averages per team and season."""
    return features.compute_team_features(SourceTables(spark, folder).regular_games)


def training_matrix(spark: SparkSession, folder: str) -> DataFrame:
    """Build one labelled row per tournament game, with both teams' features and seed numbers."""
    tables = SourceTables(spark, folder)
    return matrices.training_matrix(tables.tourney_games, _get_team_profiles(tables))


def scoring_matrix(spark: SparkSession, folder: str) -> DataFrame:
    """Build one unlabelled row per possible upcoming matchup, with the training feature set."""
    tables = SourceTables(spark, folder)
    return matrices.build_scoring_matrix(
        _get_upcoming_pairs(tables), _get_team_profiles(tables)
    )


def temporal_split(
    spark: SparkSession, folder: str, cutoff: int = CUTOFF_SEASON
) -> DataFrame:
    """Split the training matrix by season, dropping post-game columns to avoid leakage."""
    tables = SourceTables(spark, folder)
    team_profiles = _get_team_profiles(tables)
    training = matrices.training_matrix(tables.tourney_games, team_profiles)
    scoring = matrices.build_scoring_matrix(_get_upcoming_pairs(tables), team_profiles)
    return matrices.with_split(
        matrices.align_columns(training, scoring.columns), cutoff
    )


def profile_model_matrices(spark: SparkSession, folder: str) -> DataFrame:
    """Profile training and scoring features to detect missing values and drift before fitting."""
    tables = SourceTables(spark, folder)
    team_profiles = measured(_get_team_profiles(tables))
    training = matrices.training_matrix(tables.tourney_games, team_profiles)
    scoring = matrices.build_scoring_matrix(_get_upcoming_pairs(tables), team_profiles)
    columns = matrices.get_feature_names(training)
    profile = profiles.profile_numbers(
        {
            "training": training.selectExpr(*columns),
            "scoring": scoring.selectExpr(*columns),
        }
    )
    return profile.withColumnsRenamed(
        {"table_name": "matrix", "column_name": "feature"}
    )


def prepare_model_inputs(spark: SparkSession, folder: str) -> DataFrame:
    """Run the preparation job, and summarise the stored matrices per season."""
    return prepare.prepare_model_inputs(
        spark, folder, new_scratch_dir(spark, "model-inputs")
    )


def refresh_features_after_late_games(
    spark: SparkSession, folder: str, first_load_end: str = FIRST_LOAD_END
) -> DataFrame:
    """Store features from reports received before `first_load_end`, then merge in later ones."""
    games = SourceTables(spark, folder).regular_games
    store = FeatureStore(spark, new_scratch_dir(spark, "features"))
    store.add_load(games.where(f"received_at < TIMESTAMP_NTZ '{first_load_end}'"), 1)
    store.add_load(games.where(f"received_at >= TIMESTAMP_NTZ '{first_load_end}'"), 2)
    return store.features()


def seed_matchup_history(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the historical upset rate for each pair of seed numbers."""
    tables = SourceTables(spark, folder)
    return matrices.summarize_seed_matchups(
        tables.tourney_games, tables.tourney_seedings
    )


def schedule_adjusted_ratings(spark: SparkSession, folder: str) -> DataFrame:
    """Compute each team's win rate per league and season, adjusted for strength of schedule."""
    return ratings.compute_schedule_adjusted_ratings(
        SourceTables(spark, folder).regular_games
    )
