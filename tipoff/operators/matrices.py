"""Build training and scoring matrices: one row per matchup with the features of both teams."""

import logging
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import expr

from tipoff.core.relational import aggregate, allow_skew_join
from tipoff.functions.codes import parse_seed_number
from tipoff.functions.pairs import ordered_pair, pair_id, parse_pair_id
from tipoff.operators.features import TEAM_SEASON, compute_team_features
from tipoff.operators.lookups import join_both_teams

log = logging.getLogger(__name__)

LABEL = "lower_id_won"

# Contest stages: pairs from past tournaments and pairs from the upcoming tournament.
PAST_STAGE = 1
UPCOMING_STAGE = 2


def with_outcome(games: DataFrame) -> DataFrame:
    """Add each game's ordered pair (`lower_id`, `higher_id`, `pair_id`) and `lower_id_won` label.

    The added `spread` is the winner's margin, not the lower id's.
    """
    return games.withColumns(ordered_pair("w_team_id", "l_team_id")).withColumns(
        {
            "pair_id": pair_id(),
            LABEL: expr("int(lower_id = w_team_id)"),
            "spread": expr("w_score - l_score"),
        }
    )


def filter_pairs_by_stage(candidate_pairs: DataFrame, stage: int) -> DataFrame:
    """Return the candidate pairs that form the submission template for one contest stage."""
    return candidate_pairs.where(f"stage = {stage}").drop("stage")


def get_seed_numbers(seedings: DataFrame) -> DataFrame:
    """Return `seed_num` per season and team, taking the lowest if a team has multiple seeds."""
    return seedings.groupBy(*TEAM_SEASON).agg(
        F.min(parse_seed_number()).alias("seed_num")
    )


def team_profiles(regular_games: DataFrame, seedings: DataFrame) -> DataFrame:
    """Build each team's pre-tournament profile from its regular-season features and seed number.

    Joining the two here, at one row per team, halves the joins on the far larger pair tables.
    """
    return compute_team_features(regular_games).join(
        get_seed_numbers(seedings), TEAM_SEASON, "full"
    )


def _with_profiles(pairs: DataFrame, profiles: DataFrame) -> DataFrame:
    joined = join_both_teams(pairs, profiles, on=["season"])
    ordered_columns = sorted(
        joined.columns, key=lambda name: name.startswith("seed_num")
    )
    return joined.selectExpr(*ordered_columns)


def training_matrix(tourney_games: DataFrame, profiles: DataFrame) -> DataFrame:
    """Build one labelled row per tournament game. Teams without a profile get null features."""
    metadata_columns = ["game_id", "league_id", "season", "day_num", "num_ot", "spread"]
    games = with_outcome(tourney_games).selectExpr(
        *metadata_columns, "lower_id", "higher_id", LABEL
    )
    return _with_profiles(games, profiles)


def build_scoring_matrix(pairs: DataFrame, profiles: DataFrame) -> DataFrame:
    """Build one unlabelled row per candidate pair, preserving the team order in its `pair_id`."""
    return _with_profiles(pairs.withColumns(parse_pair_id()), profiles)


def get_feature_names(matrix: DataFrame) -> list[str]:
    """Return the names of the per-team feature columns, which are the model's only inputs."""
    return [name for name in matrix.columns if name.endswith(("_lower", "_higher"))]


def is_complete(features: Sequence[str]) -> Column:
    """Return a boolean column that is true when all of the features are non-null."""
    null_checks = ", ".join(f"{name} IS NULL" for name in features)
    return expr(f"NOT array_contains(array({null_checks}), true)")


def align_columns(training: DataFrame, scoring_columns: Sequence[str]) -> DataFrame:
    """Keep only the label and the columns available at scoring time, to prevent target leakage."""
    retained_columns = [
        name for name in training.columns if name == LABEL or name in scoring_columns
    ]
    log.info(
        "dropped from training: %s",
        [name for name in training.columns if name not in retained_columns],
    )
    log.info(
        "only in scoring rows: %s",
        [name for name in scoring_columns if name not in retained_columns],
    )
    return training.selectExpr(*retained_columns)


def with_split(training: DataFrame, cutoff: int | None) -> DataFrame:
    """Mark seasons after `cutoff` as `test` and all others as `train`, and flag complete rows."""
    split_expr = (
        "'train'" if cutoff is None else f"IF(season <= {cutoff}, 'train', 'test')"
    )
    complete = is_complete(get_feature_names(training))
    return training.select(
        expr(f"{split_expr} AS split"), complete.alias("complete"), "*"
    )


def summarize_matrix(matrix: DataFrame) -> DataFrame:
    """Count rows, complete rows and lower-id wins per season, with the mean absolute win rate gap."""
    return aggregate(
        matrix.withColumn("complete", is_complete(get_feature_names(matrix))),
        ["season"],
        "count(1) AS n_rows",
        "count_if(complete) AS n_complete",
        f"sum({LABEL if LABEL in matrix.columns else 'bigint(NULL)'}) AS n_lower_won",
        "avg(abs(win_pct_lower - win_pct_higher)) AS mean_win_pct_gap",
    )


def summarize_seed_matchups(tourney_games: DataFrame, seedings: DataFrame) -> DataFrame:
    """Compute game and upset counts, upset rate and mean margin for each pair of seed numbers."""
    games = with_outcome(tourney_games).select(
        "season", "lower_id", "higher_id", LABEL, "spread"
    )
    seeded_games = join_both_teams(
        games, allow_skew_join(get_seed_numbers(seedings)), on=["season"]
    ).where("seed_num_lower IS NOT NULL AND seed_num_higher IS NOT NULL")
    matchups = seeded_games.selectExpr(
        "least(seed_num_lower, seed_num_higher) AS better_seed",
        "greatest(seed_num_lower, seed_num_higher) AS worse_seed",
        f"IF({LABEL} = 1, seed_num_lower, seed_num_higher) AS winning_seed",
        "spread",
    )
    return aggregate(
        matchups,
        ["better_seed", "worse_seed"],
        "count(1) AS n_games",
        "count_if(winning_seed > better_seed) AS n_upsets",
        "count_if(winning_seed > better_seed) / count(1) AS upset_rate",
        "avg(spread) AS mean_spread",
    )
