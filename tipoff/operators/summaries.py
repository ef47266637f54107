"""Summary statistics for game logs, teams and seedings."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import asc, desc

from tipoff.core.ordering import with_position
from tipoff.core.relational import aggregate, union_all, with_grand_total
from tipoff.operators.lookups import with_team_names

# HyperLogLog sketches with 2^14 registers estimate distinct counts with a standard error below 1%.
SKETCH_BITS = 14


def home_win_share(games: DataFrame) -> DataFrame:
    """Compute the home win share of non-neutral games, per league and overall (null `league_id`)."""
    counts = aggregate(
        games,
        ["league_id"],
        "count_if(w_loc = 'H') AS n_home_wins",
        "count_if(w_loc != 'N') AS n_non_neutral",
    )
    return with_grand_total(counts, "league_id").selectExpr(
        "*", "try_divide(n_home_wins, n_non_neutral) AS home_win_share"
    )


def build_wins_leaderboard(games: DataFrame, teams: DataFrame) -> DataFrame:
    """Rank teams with at least one win by descending win count, and add their names."""
    wins = aggregate(
        games.selectExpr("w_team_id AS team_id"), ["team_id"], "count(1) AS n_wins"
    )
    ranked = with_position(wins, [desc("n_wins"), asc("team_id")])
    leaderboard = with_team_names(ranked, teams, team_name="team_id")
    return leaderboard.selectExpr("team_id", "position", "team_name", "n_wins")


def compute_source_counts(
    teams: DataFrame, seedings: DataFrame, tourney_games: DataFrame, recent_season: int
) -> DataFrame:
    """Return one row of source table counts. Recent teams were in D1 in `recent_season` or later."""
    facts = union_all(
        [
            teams.selectExpr("'team' AS fact", "last_d1_season AS value"),
            seedings.selectExpr(
                "stack(2, 'seeded_season', season, 'seeded_team', team_id) AS (fact, value)"
            ),
            tourney_games.selectExpr("'tourney_season' AS fact", "season AS value"),
        ]
    )

    def build_count_expr(condition: str) -> str:
        return f"coalesce(sum(n) FILTER (WHERE {condition}), 0)"

    return aggregate(
        aggregate(facts, ["fact", "value"], "count(1) AS n"),
        [],
        build_count_expr("fact = 'team'") + " AS n_teams",
        build_count_expr(f"fact = 'team' AND value >= {recent_season}")
        + " AS n_recent_teams",
        build_count_expr("fact = 'seeded_season'") + " AS n_seedings",
        "count_if(fact = 'seeded_season') AS n_seeded_seasons",
        "count_if(fact = 'seeded_team') AS n_seeded_teams",
        "count_if(fact = 'tourney_season') AS n_tourney_seasons",
    )


def estimate_distinct_counts(games: DataFrame) -> DataFrame:
    """Estimate distinct games, teams and matchups, per season and overall (null `season`).

    The game log is scanned once; the grand total row merges the per-season sketches.
    """
    matchup_hash = (
        "xxhash64(least(w_team_id, l_team_id), greatest(w_team_id, l_team_id))"
    )
    sketches = aggregate(
        games,
        ["season"],
        "count(1) AS n_rows",
        f"hll_sketch_agg(game_id, {SKETCH_BITS}) AS games",
        f"hll_union(hll_sketch_agg(w_team_id, {SKETCH_BITS}),"
        f" hll_sketch_agg(l_team_id, {SKETCH_BITS})) AS teams",
        f"hll_sketch_agg({matchup_hash}, {SKETCH_BITS}) AS matchups",
    )
    estimate_exprs = [
        f"hll_sketch_estimate(hll_union_agg({name})) AS n_{name}"
        for name in ("games", "teams", "matchups")
    ]
    return with_grand_total(
        sketches, "season", "coalesce(sum(n_rows), 0) AS n_rows", *estimate_exprs
    )
