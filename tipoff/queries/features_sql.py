"""DuckDB SQL equivalents of the `features` queries."""

from tipoff.sources.schemas import BOX_SCORE


def _total_sql(column: str) -> str:
    return f"IF(bool_or({column} IS NULL), NULL, sum({column}))::BIGINT"


def _rate_sql(made: str, attempted: str) -> str:
    return f"{_total_sql(made)} / nullif({_total_sql(attempted)}, 0)"


_STATISTICS = ("score", *BOX_SCORE)
_SHOTS = [("fgm3", "fgm3", "fga3"), ("fgm", "fgm", "fga"), ("ft", "ftm", "fta")]
_TEAM_FEATURES = {
    "win_pct": "avg(team_won)",
    **{
        f"{role}_{name}_percent": _rate_sql(f"{role}_{made}", f"{role}_{attempted}")
        for role in ("team", "opp")
        for name, made, attempted in _SHOTS
    },
    **{
        f"pg_{role}_{name}": f"{_total_sql(f'{role}_{name}')} / count(*)"
        for role in ("team", "opp")
        for name in ("score", "or", "dr", "ast", "to", "stl", "blk", "pf")
    },
}
_FEATURES = [
    f"{name}_{role}"
    for role in ("lower", "higher")
    for name in (*_TEAM_FEATURES, "seed_num")
]
_COMPLETE = f"({' + '.join(_FEATURES)}) IS NOT NULL"

TEAM_GAMES = " UNION ALL ".join(f"""
    SELECT game_id, concat_ws('_', season, day_num, w_team_id) AS game_key, league_id, season,
           day_num, w_loc, num_ot, {side}_team_id AS team_id, {opp_side}_team_id AS opp_id,
           {won} AS team_won, {", ".join(f"{side}_{name} AS team_{name}" for name in _STATISTICS)},
           {", ".join(f"{opp_side}_{name} AS opp_{name}" for name in _STATISTICS)}
    FROM regular_games""" for side, opp_side, won in [("w", "l", 1), ("l", "w", 0)])

SEASON_RECORDS = """
SELECT season, team_id, coalesce(w.n, 0) AS n_wins, coalesce(l.n, 0) AS n_losses,
       n_wins / (n_wins + n_losses) AS win_pct
FROM (SELECT season, w_team_id AS team_id, count(*) AS n FROM regular_games GROUP BY ALL) w
FULL JOIN (SELECT season, l_team_id AS team_id, count(*) AS n FROM regular_games GROUP BY ALL) l
USING (season, team_id)
"""

OUTCOMES = """
SELECT *, least(w_team_id, l_team_id) AS lower_id, greatest(w_team_id, l_team_id) AS higher_id,
       concat_ws('_', season, lower_id, higher_id) AS pair_id,
       (lower_id = w_team_id)::INT AS lower_id_won, w_score - l_score AS spread
FROM tourney_games
"""

CANONICAL_OUTCOMES = f"""
SELECT game_id, season, day_num, num_ot, pair_id, lower_id, higher_id, lower_id_won, spread
FROM ({OUTCOMES})
"""

_TOTALS = ", ".join(
    f"{_total_sql(f'{role}_{name}')} AS ttl_{role}_{name}"
    for role in ("team", "opp")
    for name in _STATISTICS
)

SEASON_TOTALS = f"""
SELECT season, team_id, count(*) AS games, max(day_num) AS last_game,
       sum(team_won)::BIGINT AS wins, {_TOTALS}
FROM ({TEAM_GAMES}) GROUP BY season, team_id
"""

TEAM_FEATURES = f"""
SELECT season, team_id, {", ".join(f"{expr} AS {name}" for name, expr in _TEAM_FEATURES.items())}
FROM ({TEAM_GAMES}) GROUP BY season, team_id
"""


def _build_feature_join_sql(pairs_sql: str) -> str:
    return f"""
    WITH features AS ({TEAM_FEATURES}),
    seeds AS (
        SELECT season, team_id,
               min(TRY_CAST(regexp_replace(seed_code, '[^0-9.-]', '', 'g') AS DOUBLE)) AS seed_num
        FROM tourney_seedings GROUP BY ALL)
    SELECT p.*, {", ".join(f"fl.{name} AS {name}_lower" for name in _TEAM_FEATURES)},
           {", ".join(f"fh.{name} AS {name}_higher" for name in _TEAM_FEATURES)},
           sl.seed_num AS seed_num_lower, sh.seed_num AS seed_num_higher
    FROM ({pairs_sql}) p
    LEFT JOIN features fl ON fl.season = p.season AND fl.team_id = lower_id
    LEFT JOIN features fh ON fh.season = p.season AND fh.team_id = higher_id
    LEFT JOIN seeds sl ON sl.season = p.season AND sl.team_id = lower_id
    LEFT JOIN seeds sh ON sh.season = p.season AND sh.team_id = higher_id"""


def _pair_id_part_sql(position: int) -> str:
    digits = f"regexp_extract(split_part(pair_id, '_', {position}), '^ *([+-]?[0-9]+) *$', 1)"
    return f"TRY_CAST({digits} AS BIGINT)"


TRAINING_MATRIX = _build_feature_join_sql(f"""
SELECT game_id, league_id, season, day_num, num_ot, spread, lower_id, higher_id, lower_id_won
FROM ({OUTCOMES})
""")

SCORING_MATRIX = _build_feature_join_sql(f"""
SELECT pair_id, pred, league_id, {_pair_id_part_sql(1)} AS season, {_pair_id_part_sql(2)} AS lower_id,
       {_pair_id_part_sql(3)} AS higher_id
FROM candidate_pairs WHERE stage = 2
""")

TEMPORAL_SPLIT = f"""
SELECT IF(season <= 2018, 'train', 'test') AS split, {_COMPLETE} AS complete,
       * EXCLUDE (game_id, day_num, num_ot, spread)
FROM ({TRAINING_MATRIX})
"""

_COMBINED_MATRICES = f"""
SELECT 'training' AS matrix, * FROM ({TRAINING_MATRIX})
UNION ALL BY NAME SELECT 'scoring' AS matrix, * FROM ({SCORING_MATRIX})
"""

PROFILE_MODEL_MATRICES = f"""
WITH cells AS (
    SELECT matrix, unnest({_FEATURES}) AS feature, unnest([{", ".join(_FEATURES)}]) AS v, 1 AS one
    FROM ({_COMBINED_MATRICES})),
expected AS (
    SELECT matrix, unnest({_FEATURES}) AS feature
    FROM (VALUES ('training'), ('scoring')) m(matrix))
SELECT matrix, feature, count(one) - count(v) AS n_missing,
       count(v) / nullif(count(one), 0) AS complete_rate, avg(v) AS mean, stddev_samp(v) AS sd,
       min(v) AS p0, quantile_cont(v, 0.25) AS p25, quantile_cont(v, 0.5) AS p50,
       quantile_cont(v, 0.75) AS p75, max(v) AS p100
FROM expected LEFT JOIN cells USING (matrix, feature) GROUP BY matrix, feature
"""

PREPARE_MODEL_INPUTS = f"""
SELECT matrix, season, count(*) AS n_rows, count(*) FILTER ({_COMPLETE}) AS n_complete,
       sum(lower_id_won)::BIGINT AS n_lower_won,
       avg(abs(win_pct_lower - win_pct_higher)) AS mean_win_pct_gap
FROM ({_COMBINED_MATRICES}) GROUP BY matrix, season
"""

REFRESH_FEATURES_AFTER_LATE_GAMES = f"""
FROM (SELECT season, team_id, count(*) AS games,
             CASE WHEN max(received_at) < TIMESTAMP '2022-02-01' THEN 'kept'
                  WHEN min(received_at) < TIMESTAMP '2022-02-01' THEN 'updated'
                  ELSE 'inserted' END AS action
      FROM (SELECT season, received_at, unnest([w_team_id, l_team_id]) AS team_id
            FROM regular_games)
      GROUP BY season, team_id)
JOIN ({TEAM_FEATURES}) USING (season, team_id)
"""

SEED_MATCHUP_HISTORY = f"""
SELECT least(seed_num_lower, seed_num_higher) AS better_seed,
       greatest(seed_num_lower, seed_num_higher) AS worse_seed, count(*) AS n_games,
       count(*) FILTER (sign(seed_num_lower - seed_num_higher) = 2 * lower_id_won - 1) AS n_upsets,
       n_upsets / n_games AS upset_rate, avg(spread) AS mean_spread
FROM ({TRAINING_MATRIX}) WHERE seed_num_lower + seed_num_higher IS NOT NULL GROUP BY 1, 2
"""
