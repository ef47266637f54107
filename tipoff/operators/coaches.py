"""Compute coaches' win-loss records from source tables with missing or arbitrarily typed columns."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from tipoff.core.relational import aggregate, allow_skew_join
from tipoff.operators.csv_tables import text_field, whole_field

TENURE_COLUMNS = ["season", "team_id", "coach_name", "first_day_num", "last_day_num"]


def compute_coach_records(coaches: DataFrame, games: DataFrame) -> DataFrame:
    """Compute the team's `n_wins` and `n_losses` for each distinct coaching tenure.

    Tenure bounds are inclusive, and a null bound is open-ended. Every row of `games` counts toward
    each tenure it matches. A game's null season, team or day never matches a tenure.
    """
    tenures = coaches.select(
        [
            (text_field if name == "coach_name" else whole_field)(coaches, name)
            for name in TENURE_COLUMNS
        ]
    ).distinct()
    game_columns = [
        whole_field(games, name)
        for name in ("season", "day_num", "w_team_id", "l_team_id")
    ]
    team_games = games.select(game_columns).selectExpr(
        "season AS game_season",
        "day_num",
        "stack(2, w_team_id, 1, l_team_id, 0) AS (team, won)",
    )
    # Pre-aggregate so each tenure joins to one row per day, however many games the team plays.
    daily_totals = aggregate(
        team_games.dropna(),
        ["game_season", "team", "day_num"],
        "sum(won) AS wins",
        "sum(1 - won) AS losses",
    )
    join_condition = expr(
        "season = game_season AND team_id = team AND day_num"
        " BETWEEN coalesce(first_day_num, day_num) AND coalesce(last_day_num, day_num)"
    )
    return aggregate(
        tenures.join(allow_skew_join(daily_totals), join_condition, "left"),
        TENURE_COLUMNS,
        "coalesce(sum(wins), 0) AS n_wins",
        "coalesce(sum(losses), 0) AS n_losses",
    )
