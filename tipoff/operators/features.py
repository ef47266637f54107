"""Aggregate winner/loser game logs into one row of features per team and season.

A statistic is any X for which the log has both `w_X` and `l_X`. Every row counts as a game.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from tipoff.core.relational import aggregate, sum_propagating_nulls
from tipoff.sources.schemas import SHOT_COUNTS

TEAM_SEASON = ["season", "team_id"]

# Maps each shooting rate to its (made, attempted) statistics.
SHOOTING_RATES = {
    "fgm3_percent": ("fgm3", "fga3"),
    "fgm_percent": ("fgm", "fga"),
    "ft_percent": ("ftm", "fta"),
}

GAME_KEY = "concat(season, '_', day_num, '_', w_team_id)"

_ROLES = ("team", "opp")
_TOTAL_PREFIX = "ttl_"


def get_stat_names(games: DataFrame) -> list[str]:
    """Return the names of the statistics that a game log records for both sides."""
    columns = games.columns
    winner_stats = [
        name[2:] for name in columns if name.startswith("w_") and name != "w_team_id"
    ]
    return [name for name in winner_stats if f"l_{name}" in columns]


def with_game_key(games: DataFrame) -> DataFrame:
    """Add the natural key `game_key` (season, day and winning team) after `game_id`."""
    return games.selectExpr("game_id", f"{GAME_KEY} AS game_key", "* EXCEPT (game_id)")


def to_team_games(games: DataFrame) -> DataFrame:
    """Explode each game into two rows, one from each team's perspective, in a single scan.

    Winner and loser columns become `team_id`, `opp_id`, `team_won`, `team_X` and `opp_X`. Other
    columns pass through unchanged, so `w_loc` still describes the winner.
    """
    return _select_team_perspective(games, "explode(array(1, 0))")


def to_team_games_for_side(games: DataFrame, side: str) -> DataFrame:
    """Return only the winner (`W`) or loser (`L`) rows of `to_team_games`."""
    if side not in ("W", "L"):
        raise ValueError(f"side must be 'W' or 'L', not {side!r}")
    return _select_team_perspective(games, "1" if side == "W" else "0")


def _select_team_perspective(games: DataFrame, team_won_expr: str) -> DataFrame:
    stat_names = get_stat_names(games)
    side_columns = {
        f"{side}_{name}" for side in "wl" for name in ("team_id", *stat_names)
    }
    return games.selectExpr("*", f"{team_won_expr} AS team_won").selectExpr(
        *(name for name in games.columns if name not in side_columns),
        "IF(team_won = 1, w_team_id, l_team_id) AS team_id",
        "IF(team_won = 1, l_team_id, w_team_id) AS opp_id",
        "team_won",
        *(
            f"IF(team_won = 1, w_{name}, l_{name}) AS team_{name}"
            for name in stat_names
        ),
        *(f"IF(team_won = 1, l_{name}, w_{name}) AS opp_{name}" for name in stat_names),
    )


def aggregate_wins_and_losses(
    games: DataFrame, by: Sequence[str], *agg_exprs: str
) -> DataFrame:
    """Compute `n_wins`, `n_losses` and any extra SQL aggregates per group of `to_team_games` rows."""
    box_score_columns = [
        f"{side}_{name}" for side in "wl" for name in get_stat_names(games)
    ]
    results = games.selectExpr(
        *(name for name in games.columns if name not in box_score_columns)
    )
    return aggregate(
        to_team_games(results),
        by,
        "sum(team_won) AS n_wins",
        "sum(1 - team_won) AS n_losses",
        *agg_exprs,
    )


def compute_season_records(games: DataFrame) -> DataFrame:
    """Compute wins, losses and win rate per season and team; no wins or no losses counts as zero."""
    records = aggregate_wins_and_losses(games, TEAM_SEASON)
    return records.selectExpr("*", "n_wins / (n_wins + n_losses) AS win_pct")


def compute_season_totals(games: DataFrame) -> DataFrame:
    """Compute `games`, `last_game`, `wins`, `ttl_team_X` and `ttl_opp_X` per season and team.

    Any null value makes its total null, since skipping it would understate the per-game average.
    """
    stat_columns = [
        f"{role}_{name}" for role in _ROLES for name in get_stat_names(games)
    ]
    totals = sum_propagating_nulls(
        to_team_games(games),
        TEAM_SEASON,
        stat_columns,
        "count(1) AS games",
        "max(day_num) AS last_game",
        "sum(team_won) AS wins",
    )
    return totals.withColumnsRenamed(
        {name: _TOTAL_PREFIX + name for name in stat_columns}
    )


def merge_season_totals(totals: DataFrame, *agg_exprs: str) -> DataFrame:
    """Merge `compute_season_totals` rows from separate loads into one row per season and team."""
    return sum_propagating_nulls(
        totals,
        TEAM_SEASON,
        [name for name in totals.columns if name.startswith(_TOTAL_PREFIX)],
        "sum(games) AS games",
        "max(last_game) AS last_game",
        "sum(wins) AS wins",
        *agg_exprs,
    )


def derive_features_from_totals(
    totals: DataFrame, keep: Sequence[str] = ()
) -> DataFrame:
    """Compute the win rate, shooting rates and per-game averages (`pg_`) of all other statistics.

    A shooting rate is a ratio of season totals, not a mean of per-game ratios; it is null if there
    are no attempts. `keep` lists columns of `totals` to pass through.
    """
    rate_exprs = [
        f"try_divide({_TOTAL_PREFIX}{role}_{made}, {_TOTAL_PREFIX}{role}_{attempted}) AS {role}_{rate}"
        for role in _ROLES
        for rate, (made, attempted) in SHOOTING_RATES.items()
    ]
    shot_columns = {
        f"{_TOTAL_PREFIX}{role}_{name}" for role in _ROLES for name in SHOT_COUNTS
    }
    per_game_exprs = [
        f"{name} / games AS pg_{name.removeprefix(_TOTAL_PREFIX)}"
        for name in totals.columns
        if name.startswith(_TOTAL_PREFIX) and name not in shot_columns
    ]
    return totals.selectExpr(
        *TEAM_SEASON, *keep, "wins / games AS win_pct", *rate_exprs, *per_game_exprs
    )


def compute_team_features(games: DataFrame) -> DataFrame:
    """Compute the model features per season and team in one scan and one shuffle."""
    return derive_features_from_totals(compute_season_totals(games))
