"""DuckDB SQL equivalents of the reports that do not require a model."""

from tipoff.sources.schemas import BOX_SCORE, SCHEMAS

_SOURCES = {
    "teams": ("teams", "true", "team_id"),
    "seasons": ("seasons", "true", "season"),
    "tourney_seedings": ("tourney_seedings", "true", "league_id, season, seed_code"),
    "stage1": ("candidate_pairs", "stage = 1", "pair_id"),
    "stage2": ("candidate_pairs", "stage = 2", "pair_id"),
}

EXPLORE_SOURCES = " UNION ALL ".join(
    f"""(
    SELECT '{source}' AS source, row_number() OVER (ORDER BY {sort_keys})::INTEGER AS position,
        '{column}' AS column_name,
        {column if sql_type == "bigint" else "NULL"}::BIGINT AS int_value,
        {column if sql_type == "double" else "NULL"}::DOUBLE AS float_value,
        {column if sql_type == "string" else "NULL"}::VARCHAR AS text_value,
        count(*) OVER () AS n_rows, count(*) OVER () - count({column}) OVER () AS n_missing
    FROM {table} WHERE {condition} QUALIFY position <= 6
    )"""
    for source, (table, condition, sort_keys) in _SOURCES.items()
    for column, sql_type in SCHEMAS[table].items()
)

_COUNT_COLUMNS = ", ".join(
    f"{side}_{name}" for side in "wl" for name in ("score", *BOX_SCORE)
)

SCREEN_BOX_SCORES = f"""
WITH reports AS (
    SELECT 'regular_games' AS table_name, * FROM regular_games
    UNION ALL SELECT 'tourney_games', * FROM tourney_games
),
games AS (
    SELECT *, [{_COUNT_COLUMNS}] AS counts FROM reports
    QUALIFY row_number() OVER (PARTITION BY table_name, game_id ORDER BY received_at DESC) = 1
)
SELECT table_name, game_id, league_id, season,
    [problem FOR problem IN [
        CASE WHEN list_count(counts) < 28 THEN 'missing_count' END,
        CASE WHEN list_min(counts) < 0 THEN 'negative_count' END,
        CASE WHEN w_team_id = l_team_id THEN 'same_team' END,
        CASE WHEN NOT w_score > l_score THEN 'winner_not_ahead' END,
        CASE WHEN greatest(w_fgm, w_fga3) > w_fga OR w_fgm3 > least(w_fga3, w_fgm) OR w_ftm > w_fta
            OR greatest(l_fgm, l_fga3) > l_fga OR l_fgm3 > least(l_fga3, l_fgm) OR l_ftm > l_fta
            THEN 'impossible_shots' END,
        CASE WHEN w_score != 2 * w_fgm::HUGEINT + w_fgm3 + w_ftm
            OR l_score != 2 * l_fgm::HUGEINT + l_fgm3 + l_ftm THEN 'points_mismatch' END
    ] IF problem IS NOT NULL] AS problems,
    len(problems) = 0 AS passed
FROM games
"""
