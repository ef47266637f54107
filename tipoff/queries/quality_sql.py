"""DuckDB SQL equivalents of the `quality` queries."""

from tipoff.queries.brackets_sql import SLOT_ENTRIES, SLOTS

DUPLICATE_TEAM_NAMES = """
SELECT min(team_id) AS first_team_id, team_name, count(*) AS n_teams,
       count(DISTINCT league_id) AS n_leagues,
       row_number() OVER (ORDER BY count(*) DESC, min(team_id)) AS position
FROM teams GROUP BY team_name HAVING count(*) > 1
"""

TEAM_KEY_CHECK = " UNION ALL ".join(
    f"""
    SELECT '{key}' AS key, count(*) AS n_values, count(*) FILTER (n > 1) AS n_repeated,
           max(n) AS most_rows
    FROM (SELECT count(*) AS n FROM teams GROUP BY {key})"""
    for key in ("team_id", "team_name", "team_id, team_name")
)

SEASON_CONTIGUITY = """
SELECT table_name, league_id, min(season) AS first_season, max(season) AS last_season,
       count(DISTINCT season) AS n_seasons,
       last_season - first_season + 1 - n_seasons AS n_absent, n_absent = 0 AS contiguous
FROM (SELECT 'seasons' AS table_name, NULL::BIGINT AS league_id, season FROM seasons
      UNION ALL SELECT 'regular_games', league_id, season FROM regular_games
      UNION ALL SELECT 'tourney_games', league_id, season FROM tourney_games)
GROUP BY table_name, league_id
"""

SEASON_STARTS = """
SELECT season,
       CASE WHEN regexp_full_match(day_zero, ' *[0-9]{1,2}[/-][0-9]{1,2}[/-][0-9]{4} *')
            THEN try_strptime(replace(trim(day_zero), '-', '/'), '%m/%d/%Y')::DATE END AS start
FROM seasons
"""

SEASON_START_RANGE = f"""
SELECT min(mmdd) AS earliest_mmdd, max(mmdd) AS latest_mmdd, count(mmdd) AS n_parsed,
       count(*) - count(mmdd) AS n_unparsed
FROM (SELECT strftime(start, '%m%d')::INT AS mmdd FROM ({SEASON_STARTS}))
"""

GAME_KEY_CHECK = """
SELECT concat_ws('_', season, day_num, w_team_id) AS game_key, count(*) AS n_team_rows,
       count(DISTINCT game_id) AS n_game_ids
FROM (FROM regular_games UNION ALL FROM regular_games) GROUP BY 1 HAVING count(*) != 2
"""

UNMATCHED_TEAMS = """
WITH regular AS (SELECT season, unnest([w_team_id, l_team_id]) AS team_id FROM regular_games),
tourney AS (SELECT season, unnest([w_team_id, l_team_id]) AS team_id FROM tourney_games),
seeded AS (SELECT season, team_id FROM tourney_seedings)
SELECT 'not_in_teams' AS problem, *
FROM (FROM regular UNION FROM tourney UNION FROM seeded) ANTI JOIN teams USING (team_id)
UNION ALL SELECT 'no_regular_games', * FROM ((FROM tourney UNION FROM seeded) EXCEPT FROM regular)
UNION ALL SELECT 'not_seeded', * FROM (FROM tourney EXCEPT FROM seeded)
"""

TEMPLATE_COVERAGE = """
WITH covered AS (
    FROM (SELECT DISTINCT league_id, season FROM tourney_seedings) t SEMI JOIN candidate_pairs c
        ON c.league_id = t.league_id AND starts_with(c.pair_id, t.season || '_')),
expected AS (
    SELECT league_id, concat_ws('_', season, a.team_id, b.team_id) AS pair_id
    FROM covered JOIN tourney_seedings a USING (league_id, season)
    JOIN tourney_seedings b USING (league_id, season) WHERE a.team_id < b.team_id),
listed AS (SELECT league_id, pair_id FROM candidate_pairs)
SELECT *, 'missing' AS problem FROM (FROM expected EXCEPT FROM listed)
UNION ALL SELECT *, 'extra' FROM (FROM listed EXCEPT FROM expected)
"""

BRACKET_STRUCTURE_CHECK = f"""
WITH slots AS ({SLOTS}), sides AS ({SLOT_ENTRIES})
SELECT league_id, season, 'unknown_source' AS problem, seed_code AS code
FROM sides e ANTI JOIN slots s ON s.league_id = e.league_id AND s.season = e.season
    AND s.slot = seed_code AND s.round < e.round
WHERE team_id IS NULL
UNION SELECT league_id, season, 'used_twice', seed_code FROM sides GROUP BY ALL HAVING count(*) > 1
UNION SELECT league_id, season, 'unused', seed_code
FROM (SELECT league_id, season, seed_code FROM tourney_seedings
      UNION SELECT league_id, season, slot FROM slots WHERE round < final_round)
ANTI JOIN sides USING (league_id, season, seed_code)
UNION SELECT league_id, season, 'team_twice', seed_code FROM tourney_seedings
QUALIFY count(*) OVER (PARTITION BY league_id, season, team_id) > 1
"""
