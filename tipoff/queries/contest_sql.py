"""DuckDB reference SQL for the `contest` queries."""

from tipoff.queries.features_sql import OUTCOMES, SEASON_RECORDS

_ID_COUNTS = """
SELECT submission_id, pair_id, due IS NOT NULL AS listed, coalesce(n, 0) AS n_rows
FROM (SELECT submission_id, pair_id, true AS due FROM submissions JOIN candidate_pairs
      USING (league_id) WHERE starts_with(pair_id, season || '_'))
FULL JOIN (SELECT submission_id, pair_id, count(*) AS n FROM forecasts
           SEMI JOIN submissions USING (submission_id) GROUP BY ALL)
USING (submission_id, pair_id)
"""

VALIDATE_SUBMISSIONS = f"""
SELECT *, header_ok AND n_rows = n_template AND n_missing = 0 AND n_extra = 0 AS passed
FROM (SELECT submission_id, coalesce(header_line = 'ID,Pred', false) AS header_ok,
             count(*) FILTER (listed) AS n_template, coalesce(sum(c.n_rows), 0)::BIGINT AS n_rows,
             count(*) FILTER (c.n_rows = 0) AS n_missing,
             coalesce(sum(c.n_rows) FILTER (NOT listed), 0)::BIGINT AS n_extra
      FROM submissions LEFT JOIN ({_ID_COUNTS}) c USING (submission_id) GROUP BY 1, 2)
"""

SUBMISSION_ID_DIFFERENCES = f"""
SELECT submission_id, pair_id,
       CASE WHEN NOT listed THEN 'extra' WHEN n_rows = 0 THEN 'missing' ELSE 'repeated' END
           AS problem, n_rows
FROM ({_ID_COUNTS}) WHERE NOT listed OR n_rows != 1
"""

PUBLISH_SUBMISSIONS = f"""
SELECT submission_id, pair_id, pred
FROM forecasts JOIN ({VALIDATE_SUBMISSIONS}) USING (submission_id) WHERE passed
"""

STANDING_FORECASTS = """
SELECT *, count(*) OVER (PARTITION BY submission_id, pair_id) AS n_rows
FROM (SELECT * REPLACE (IF(isnan(pred), NULL, pred) AS pred) FROM forecasts)
QUALIFY row_number() OVER (
    PARTITION BY submission_id, pair_id ORDER BY sent_at DESC, pred DESC NULLS LAST) = 1
"""

PICK_WINNERS = f"""
WITH pairs AS (
    SELECT *, TRY_CAST(split_part(pair_id, '_', 2) AS BIGINT) AS lower_id,
           TRY_CAST(split_part(pair_id, '_', 3) AS BIGINT) AS higher_id,
           CASE WHEN pred > 0.5 THEN lower_id WHEN pred < 0.5 THEN higher_id END AS winner_id
    FROM ({STANDING_FORECASTS}) JOIN submissions USING (submission_id))
SELECT submission_id, pair_id, lower_id, higher_id, pred AS model_wp,
       l.team_name AS team_name_lower, h.team_name AS team_name_higher, winner_id,
       w.team_name AS winner
FROM pairs LEFT JOIN teams l ON l.team_id = lower_id LEFT JOIN teams h ON h.team_id = higher_id
LEFT JOIN teams w ON w.team_id = winner_id
WHERE lower_id < higher_id AND pair_id = concat_ws('_', season, lower_id, higher_id)
"""

SYMMETRIC_WINNERS = f"""
SELECT submission_id, unnest([lower_id, higher_id]) AS team_id,
       unnest([higher_id, lower_id]) AS opp_id, winner_id
FROM ({PICK_WINNERS})
"""

_MATCHES = f"""
SELECT w.*, request_id FROM matchup_requests JOIN ({PICK_WINNERS}) w USING (submission_id)
WHERE team_name_lower IN (team_a, team_b) AND team_name_higher IN (team_a, team_b)
"""

WHO_WINS = f"SELECT request_id, pair_id, winner_id, winner FROM ({_MATCHES})"

MATCHUP_ROWS = f"""
SELECT * EXCLUDE (request_id), count(*) AS n_requests FROM ({_MATCHES}) GROUP BY ALL
"""

CONSENSUS_FORECAST = f"""
SELECT league_id, pair_id, count(*) AS n_submissions, avg(model_wp) AS mean_wp,
       min(model_wp) AS min_wp, max(model_wp) AS max_wp,
       count(*) FILTER (model_wp > 0.5) AS n_lower, count(*) FILTER (model_wp < 0.5) AS n_higher,
       CASE WHEN n_lower > n_higher THEN min(lower_id)
            WHEN n_lower < n_higher THEN min(higher_id) END AS winner_id
FROM ({PICK_WINNERS}) JOIN submissions USING (submission_id)
WHERE model_wp BETWEEN 0 AND 1 GROUP BY league_id, pair_id
"""

_SUBMISSION_GAMES = f"""
SELECT submission_id, season, game_id, lower_id, higher_id, lower_id_won AS y, pred AS p
FROM submissions
LEFT JOIN (FROM ({OUTCOMES})
           QUALIFY row_number() OVER (PARTITION BY game_id ORDER BY received_at DESC) = 1)
USING (league_id, season)
LEFT JOIN ({STANDING_FORECASTS}) USING (submission_id, pair_id)
"""

SUBMISSION_LOG_LOSS = f"""
SELECT submission_id, count(game_id) AS n_games, count(p) AS n_scored,
       avg(-(y * ln(kept) + (1 - y) * ln(1 - kept))) FILTER (p IS NOT NULL) AS log_loss
FROM (SELECT *, least(greatest(p, 1e-15), 1 - 1e-15) AS kept FROM ({_SUBMISSION_GAMES}))
GROUP BY submission_id
"""

SUBMISSION_LEADERBOARD = f"""
SELECT (row_number() OVER (ORDER BY round(log_loss, 9), submission_id))::INT AS position,
       submission_id, league_id, season, n_games, log_loss,
       (0.693 - log_loss) / 0.693 * 100 AS perc_gain
FROM ({SUBMISSION_LOG_LOSS}) JOIN submissions USING (submission_id)
WHERE n_games > 0 AND n_games = n_scored QUALIFY position <= 10
"""

FORECAST_CALIBRATION = f"""
SELECT bin::INT AS bin, count(p) AS n, avg(p) AS mean_pred, avg(y) AS win_rate
FROM range(10) bins(bin)
LEFT JOIN ({_SUBMISSION_GAMES}) ON bin = least(9, floor(10 * p)) AND p BETWEEN 0 AND 1 GROUP BY 1
"""

SUBMISSIONS_VERSUS_BASELINE = f"""
WITH records AS ({SEASON_RECORDS}),
verdicts AS (
    SELECT submission_id, (nullif(p, 0.5) > 0.5)::INT = y AS own,
           (l.win_pct > h.win_pct)::INT = y AS baseline
    FROM ({_SUBMISSION_GAMES}) g
    LEFT JOIN records l ON l.season = g.season AND l.team_id = lower_id
    LEFT JOIN records h ON h.season = g.season AND h.team_id = higher_id)
SELECT submission_id, count(own = baseline) AS n_compared,
       count(*) FILTER (own AND baseline) AS n_both_right,
       count(*) FILTER (own AND NOT baseline) AS n_only_submission,
       count(*) FILTER (NOT own AND baseline) AS n_only_baseline,
       count(*) FILTER (NOT own AND NOT baseline) AS n_neither
FROM verdicts GROUP BY submission_id
"""
