"""Matchups as ordered pairs, with the lower team ID first regardless of result or seeding."""

from pyspark.sql import Column
from pyspark.sql.functions import expr, get, split, trim

from tipoff.functions.text import parse_bigint

PAIR_ID_PARTS = ("season", "lower_id", "higher_id")


def ordered_pair(team: str, opponent: str) -> dict[str, Column]:
    """Order two team columns into `lower_id` and `higher_id`. Both are null if either team is."""
    both_not_null = f"{team} IS NOT NULL AND {opponent} IS NOT NULL"
    return {
        "lower_id": expr(f"IF({both_not_null}, least({team}, {opponent}), NULL)"),
        "higher_id": expr(f"IF({both_not_null}, greatest({team}, {opponent}), NULL)"),
    }


def composite_key(*columns: str) -> Column:
    """Concatenate the named columns with underscores. The key is null if any of them is null."""
    return expr("concat({})".format(", '_', ".join(columns)))


def pair_id() -> Column:
    """Build the contest's matchup ID, formatted as `season_lowerid_higherid`."""
    return composite_key(*PAIR_ID_PARTS)


def parse_pair_id(id_col: str = "pair_id") -> dict[str, Column]:
    """Parse an ID into `season`, `lower_id` and `higher_id`. Missing or invalid parts are null."""
    parts = split(id_col, "_")
    return {
        name: parse_bigint(trim(get(parts, index)))
        for index, name in enumerate(PAIR_ID_PARTS)
    }


def pair_id_season_text(id_col: str = "pair_id") -> Column:
    """Return the text before an ID's first underscore, or null if it has no underscore."""
    return expr(f"IF(contains({id_col}, '_'), substring_index({id_col}, '_', 1), NULL)")
