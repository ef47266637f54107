"""DuckDB reference SQL for the `baseline` queries."""

from tipoff.queries.features_sql import OUTCOMES, SEASON_RECORDS, TEAM_GAMES

WIN_PCT_BASELINE = f"""
WITH records AS ({SEASON_RECORDS})
SELECT game_id, pair_id, g.season, lower_id, higher_id, l.win_pct AS win_pct_lower,
       h.win_pct AS win_pct_higher, (l.win_pct > h.win_pct)::INT AS pred, lower_id_won AS actual,
       pred = actual AS correct
FROM ({OUTCOMES}) g
LEFT JOIN records l ON l.season = g.season AND l.team_id = lower_id
LEFT JOIN records h ON h.season = g.season AND h.team_id = higher_id
WHERE pair_id IN (SELECT pair_id FROM candidate_pairs WHERE stage = 1)
"""

BASELINE_CONFUSION = f"""
SELECT pred, actual, count(game_id) AS n
FROM (VALUES (0, 0), (0, 1), (1, 0), (1, 1)) cells(pred, actual)
LEFT JOIN ({WIN_PCT_BASELINE}) USING (pred, actual) GROUP BY pred, actual
"""

BASELINE_CONFUSION_TABLE = f"""
SELECT pred, max(n) FILTER (actual = 0) AS actual_0, max(n) FILTER (actual = 1) AS actual_1
FROM ({BASELINE_CONFUSION}) GROUP BY pred
"""

BASELINE_ACCURACY = f"""
SELECT season, count(*) AS n_games, count(*) - count(pred) AS n_unpicked,
       count(*) FILTER (correct) AS n_correct,
       IF(n_unpicked > 0, NULL, avg(correct::INT)) AS accuracy, avg(correct::INT) AS accuracy_picked
FROM ({WIN_PCT_BASELINE}) GROUP BY ROLLUP (season)
"""

SEASON_TO_DATE_BASELINE = f"""
WITH rates AS (
    SELECT DISTINCT season, team_id, day_num, avg(team_won) OVER (
        PARTITION BY season, team_id ORDER BY day_num
        RANGE BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS win_pct
    FROM ({TEAM_GAMES}))
SELECT game_id, season, day_num, l.team_id AS lower_id, h.team_id AS higher_id,
       l.win_pct AS win_pct_lower, h.win_pct AS win_pct_higher,
       (l.win_pct > h.win_pct)::INT AS pred, (l.team_id = w_team_id)::INT AS actual
FROM regular_games JOIN rates l USING (season, day_num) JOIN rates h USING (season, day_num)
WHERE l.team_id = least(w_team_id, l_team_id) AND h.team_id = greatest(w_team_id, l_team_id)
"""
