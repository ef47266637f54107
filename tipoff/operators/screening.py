"""Data quality checks for missing and invalid values in game results and box scores."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import array, array_compact, expr, size, when

from tipoff.core.relational import with_computed_once
from tipoff.sources.schemas import BOX_SCORE

_COUNT_COLUMNS = [f"{side}_{name}" for side in "wl" for name in ("score", *BOX_SCORE)]

# Pairs of shot counts where the first is included in the second, so cannot exceed it.
_PART_TOTAL_PAIRS = [
    ("fgm", "fga"),
    ("fgm3", "fga3"),
    ("fgm3", "fgm"),
    ("fga3", "fga"),
    ("ftm", "fta"),
]

# A rule is violated if any of its SQL conditions is true. Decimal arithmetic avoids overflow.
VALIDATION_RULES = {
    "missing_count": [f"{column} IS NULL" for column in _COUNT_COLUMNS],
    "negative_count": [f"{column} < 0" for column in _COUNT_COLUMNS],
    "same_team": ["w_team_id = l_team_id"],
    "winner_not_ahead": ["w_score <= l_score"],
    "impossible_shots": [
        f"{s}_{part} > {s}_{total}" for s in "wl" for part, total in _PART_TOTAL_PAIRS
    ],
    "points_mismatch": [
        f"{s}_score != 2BD * {s}_fgm + {s}_fgm3 + {s}_ftm" for s in "wl"
    ],
}


def with_validation_results(games: DataFrame) -> DataFrame:
    """Add a `problems` array of violated rules and a `passed` flag that is true when it is empty.

    Comparisons with null do not trigger a rule; null counts are reported as `missing_count`.
    """
    violations = [
        when(expr(" OR ".join(conditions)), name)
        for name, conditions in VALIDATION_RULES.items()
    ]
    validated = with_computed_once(
        games, {"problems": array_compact(array(*violations))}
    )
    return validated.withColumn("passed", size("problems") == 0)
