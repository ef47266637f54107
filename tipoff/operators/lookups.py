"""Lookup joins that enrich rows with team attributes by team id."""

from collections.abc import Sequence

from pyspark.sql import DataFrame


def join_both_teams(
    pairs: DataFrame, team_lookup: DataFrame, on: Sequence[str] = ()
) -> DataFrame:
    """Left join `team_lookup` on `lower_id` and `higher_id`, adding `X_lower` and `X_higher`.

    `team_lookup` must have at most one row per `on` and `team_id`. Unmatched teams get nulls.
    """
    value_columns = [
        name for name in team_lookup.columns if name not in (*on, "team_id")
    ]
    output_columns = list(pairs.columns)
    for role in ("lower", "higher"):
        renamed = team_lookup.selectExpr(
            *on,
            f"team_id AS {role}_id",
            *(f"{name} AS {name}_{role}" for name in value_columns),
        )
        pairs = pairs.join(renamed, [*on, f"{role}_id"], "left")
        output_columns += [f"{name}_{role}" for name in value_columns]
    return pairs.selectExpr(*output_columns)


def with_team_names(df: DataFrame, teams: DataFrame, **id_columns: str) -> DataFrame:
    """Add a team name for each id column, e.g. `winner_name="winner_id"`; unknown ids get null."""
    output_columns = [*df.columns, *id_columns]
    for name_column, id_column in id_columns.items():
        name_lookup = teams.selectExpr(
            f"team_id AS {id_column}", f"team_name AS {name_column}"
        )
        df = df.join(name_lookup, id_column, "left")
    return df.selectExpr(*output_columns)
