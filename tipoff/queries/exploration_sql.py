"""DuckDB SQL equivalents of the `exploration` queries."""

from tipoff.sources.schemas import SCHEMAS

_REGION_COLUMNS = [("seasons", f"region_{region}") for region in "wxyz"]


def _per_column_sql(query: str, columns: list[tuple[str, str]]) -> str:
    """Build a UNION ALL of `query` over each (table, column), exposing the column as `cells.v`."""
    return " UNION ALL ".join(
        f"SELECT '{table}' AS table_name, '{column}' AS column_name, *"
        f" FROM (WITH cells AS (SELECT {column} AS v FROM {table}) {query})"
        for table, column in columns
    )


def _numeric_profiles_sql(*tables: str) -> str:
    query = """
        SELECT count(*) - count(v) AS n_missing, count(v) / nullif(count(*), 0) AS complete_rate,
               avg(v) AS mean, stddev_samp(v) AS sd, min(v)::DOUBLE AS p0,
               quantile_cont(v::DOUBLE, 0.25) AS p25, quantile_cont(v::DOUBLE, 0.5) AS p50,
               quantile_cont(v::DOUBLE, 0.75) AS p75, max(v)::DOUBLE AS p100
        FROM cells"""
    numeric_columns = [
        (table, column)
        for table in tables
        for column, sql_type in SCHEMAS[table].items()
        if sql_type in ("bigint", "double")
    ]
    return _per_column_sql(query, numeric_columns)


PREVIEW_GAMES = """
SELECT (row_number() OVER (ORDER BY season, day_num, game_id, received_at))::INT AS position, *
FROM regular_games QUALIFY position <= 6
"""

PROFILE_GAME_NUMBERS = (
    f"SELECT * EXCLUDE (table_name) FROM ({_numeric_profiles_sql('regular_games')})"
)

PROFILE_SOURCE_NUMBERS = _numeric_profiles_sql(
    "teams", "seasons", "tourney_seedings", "candidate_pairs"
)

PROFILE_TEXT_COLUMNS = _per_column_sql(
    r"""
    SELECT count(*) - count(v) AS n_missing, count(v) / nullif(count(*), 0) AS complete_rate,
           min(length(v))::INT AS min_length, max(length(v))::INT AS max_length,
           count(*) FILTER (v = '') AS n_empty, count(DISTINCT v) AS n_unique,
           count(*) FILTER (regexp_full_match(v, '[ \t\r\n]+')) AS n_whitespace
    FROM cells""",
    [
        ("teams", "team_name"),
        ("seasons", "day_zero"),
        *_REGION_COLUMNS,
        ("tourney_seedings", "seed_code"),
        ("candidate_pairs", "pair_id"),
        ("regular_games", "w_loc"),
    ],
)

CATEGORY_COUNTS = _per_column_sql(
    """
    SELECT row_number() OVER (ORDER BY count(*) DESC, v::VARCHAR NULLS LAST) AS position,
           v::VARCHAR AS value, count(*) AS n
    FROM cells GROUP BY v""",
    [
        ("regular_games", "w_loc"),
        ("regular_games", "num_ot"),
        ("tourney_games", "w_loc"),
        ("tourney_seedings", "seed_code"),
        *_REGION_COLUMNS,
    ],
)

SCORE_HISTOGRAMS = """
WITH cells AS (
    SELECT 'w_score' AS measure, w_score::HUGEINT AS v FROM regular_games
    UNION ALL SELECT 'l_score', l_score FROM regular_games
    UNION ALL SELECT 'margin', w_score - l_score FROM regular_games),
bounds AS (SELECT measure, min(v) AS lo, max(v) AS hi FROM cells WHERE v IS NOT NULL GROUP BY 1),
counts AS (
    SELECT measure, IF(hi = lo, 1, least(30, 1 + 30 * (v - lo) // (hi - lo))) AS bin, count(*) AS n
    FROM cells JOIN bounds USING (measure) WHERE v IS NOT NULL GROUP BY ALL),
bins AS (SELECT *, unnest(generate_series(1, IF(hi = lo, 1, 30))) AS bin FROM bounds)
SELECT measure, bin::INT AS bin, lo + (bin - 1) * (hi - lo) / 30 AS bin_low,
       lo + bin * (hi - lo) / 30 AS bin_high, coalesce(n, 0) AS n
FROM bins LEFT JOIN counts USING (measure, bin)
"""

HOME_WIN_SHARE = """
SELECT league_id, count(*) FILTER (w_loc = 'H') AS n_home_wins,
       count(*) FILTER (w_loc != 'N') AS n_non_neutral,
       n_home_wins / nullif(n_non_neutral, 0) AS home_win_share
FROM regular_games GROUP BY ROLLUP (league_id)
"""

WINS_LEADERBOARD = """
SELECT team_id, row_number() OVER (ORDER BY n_wins DESC, team_id) AS position, team_name, n_wins
FROM (SELECT w_team_id AS team_id, count(*) AS n_wins FROM regular_games GROUP BY 1)
LEFT JOIN teams USING (team_id)
"""

SOURCE_COUNTS = """
SELECT (SELECT count(*) FROM teams) AS n_teams,
       (SELECT count(*) FROM teams WHERE last_d1_season >= 2020) AS n_recent_teams,
       count(*) AS n_seedings, count(DISTINCT season) AS n_seeded_seasons,
       count(DISTINCT team_id) AS n_seeded_teams,
       (SELECT count(DISTINCT season) FROM tourney_games) AS n_tourney_seasons
FROM tourney_seedings
"""
