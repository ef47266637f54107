"""DuckDB SQL equivalents of the `streams` query results after all input is processed."""

from tipoff.queries.brackets_sql import PICKS, RESULTS, SUBMISSIONS, build_bracket_sql
from tipoff.queries.contest_sql import SUBMISSION_LOG_LOSS
from tipoff.queries.quality_sql import SEASON_STARTS

STREAM_LATEST_GAMES = """
SELECT *, count(*) OVER (PARTITION BY game_id) AS n_versions
FROM (SELECT DISTINCT * FROM regular_games)
QUALIFY received_at = max(received_at) OVER (PARTITION BY game_id)
"""

STREAM_SEASON_RECORDS = f"""
SELECT season, team_id, count(*) FILTER (won) AS n_wins, count(*) FILTER (NOT won) AS n_losses,
       n_wins / count(*) AS win_pct, max(day_num) AS last_game
FROM (SELECT season, day_num, unnest([w_team_id, l_team_id]) AS team_id,
             unnest([true, false]) AS won FROM ({STREAM_LATEST_GAMES}))
GROUP BY season, team_id
"""

STREAM_FEED_LATENESS = f"""
SELECT received_at::DATE AS arrival_date, count(*) AS n_reports,
       count(*) FILTER (delay > 1) AS n_late, count(*) - count(delay) AS n_undated,
       max(delay) AS max_delay_days
FROM (SELECT received_at, received_at::DATE - (start + day_num::INT) AS delay
      FROM regular_games LEFT JOIN ({SEASON_STARTS}) USING (season))
GROUP BY 1
"""

STREAM_SUBMISSION_LOG_LOSS = f"""
SELECT submission_id, league_id, season, n_scored, log_loss,
       (row_number() OVER (PARTITION BY league_id, season
                           ORDER BY n_scored DESC, round(log_loss, 9), submission_id))::INT
           AS position
FROM ({SUBMISSION_LOG_LOSS}) JOIN submissions USING (submission_id) WHERE n_scored > 0
"""

STREAM_LIVE_BRACKETS = build_bracket_sql(
    SUBMISSIONS,
    f"picks AS MATERIALIZED ({PICKS}), results AS MATERIALIZED ({RESULTS})",
    """SELECT games.*, coalesce(w_team_id, picks.winner_id) AS winner_id,
              CASE WHEN w_team_id IS NOT NULL THEN 'result'
                   WHEN picks.winner_id IS NOT NULL THEN 'forecast' END AS decided_by
    FROM games LEFT JOIN results USING (league_id, season, lower_id, higher_id)
    LEFT JOIN picks USING (submission_id, lower_id, higher_id)""",
    "submission_id, slot, round, strong_team_id, weak_team_id, winner_id, decided_by",
)
