"""DuckDB reference SQL for the `brackets` queries, with all ten possible rounds unrolled."""

from tipoff.queries.contest_sql import PICK_WINNERS
from tipoff.queries.features_sql import OUTCOMES, SEASON_RECORDS

_ROUNDS = range(10)

SLOTS = """
SELECT *, max(round) OVER (PARTITION BY league_id, season) AS final_round
FROM (SELECT *, coalesce(TRY_CAST(regexp_extract(slot, '^R([0-9])', 1) AS INT), 0) AS round
      FROM tourney_slots)
"""

SLOT_ENTRIES = f"""
SELECT league_id, season, slot, seed_name, seed_code, team_id, round
FROM (SELECT *, unnest(['StrongSeed', 'WeakSeed']) AS seed_name,
             unnest([strong_seed, weak_seed]) AS seed_code FROM ({SLOTS}))
LEFT JOIN tourney_seedings USING (league_id, season, seed_code)
"""

PATHS_TO_FINAL = f"""
WITH RECURSIVE walks AS (
    SELECT league_id, season, seed_code, seed_code AS slot, team_id, -1 AS round, 0 AS game_no
    FROM tourney_seedings
    UNION
    SELECT league_id, season, seed_code, s.slot, team_id, s.round, game_no + 1
    FROM walks w JOIN ({SLOTS}) s USING (league_id, season)
    WHERE w.slot IN (strong_seed, weak_seed) AND w.round < s.round)
SELECT * EXCLUDE (game_no), min(game_no) AS game_no FROM walks WHERE game_no > 0 GROUP BY ALL
"""

SUBMISSIONS = "SELECT submission_id, league_id, season FROM submissions"
_TOURNAMENTS = (
    "SELECT DISTINCT 0 AS submission_id, league_id, season FROM tourney_slots"
)

PICKS = f"SELECT submission_id, lower_id, higher_id, model_wp, winner_id FROM ({PICK_WINNERS})"

RESULTS = f"""
SELECT league_id, season, lower_id, higher_id, game_id, w_team_id FROM ({OUTCOMES})
QUALIFY row_number() OVER (
    PARTITION BY league_id, pair_id ORDER BY received_at DESC, game_id DESC) = 1
"""


def build_bracket_sql(
    brackets: str, lookup_ctes: str, verdict: str, columns: str
) -> str:
    """Build SQL that resolves `brackets` round by round.

    `verdict` is a query that adds `winner_id` to the rows of the `games` CTE.
    """
    key = "submission_id, league_id, season"
    round_ctes = [
        f"""
        played_{round_num} AS MATERIALIZED (
            WITH games AS (
                SELECT {key}, slot, round, strong_team_id, weak_team_id,
                       IF(strong_team_id < weak_team_id, strong_team_id, weak_team_id) AS lower_id,
                       strong_team_id + weak_team_id - lower_id AS higher_id
                FROM open_slots
                LEFT JOIN known_{round_num} s({key}, strong_seed, strong_team_id)
                    USING ({key}, strong_seed)
                LEFT JOIN known_{round_num} w({key}, weak_seed, weak_team_id) USING ({key}, weak_seed)
                WHERE round = {round_num})
            {verdict}),
        known_{round_num + 1} AS MATERIALIZED (
            FROM known_{round_num} UNION ALL
            FROM (SELECT {key}, slot AS seed_code, winner_id FROM played_{round_num})
            ANTI JOIN known_{round_num} USING ({key}, seed_code))"""
        for round_num in _ROUNDS
    ]
    return f"""
    WITH {lookup_ctes}, brackets AS ({brackets}),
    open_slots AS MATERIALIZED (FROM brackets JOIN ({SLOTS}) USING (league_id, season)),
    known_0 AS MATERIALIZED (
        SELECT {key}, seed_code, team_id
        FROM brackets JOIN tourney_seedings USING (league_id, season)),
    {", ".join(round_ctes)}
    SELECT {columns} FROM ({" UNION ALL ".join(f"FROM played_{round_num}" for round_num in _ROUNDS)})"""


RESOLVE_BRACKETS = build_bracket_sql(
    SUBMISSIONS,
    f"picks AS MATERIALIZED ({PICKS})",
    "FROM games LEFT JOIN picks USING (submission_id, lower_id, higher_id)",
    "submission_id, slot, round, strong_team_id, weak_team_id, model_wp, winner_id",
)

ACTUAL_BRACKETS = build_bracket_sql(
    _TOURNAMENTS,
    f"results AS MATERIALIZED ({RESULTS})",
    """SELECT *, w_team_id AS winner_id
    FROM games LEFT JOIN results USING (league_id, season, lower_id, higher_id)""",
    "league_id, season, slot, round, strong_team_id, weak_team_id, game_id, winner_id",
)

BASELINE_BRACKETS = build_bracket_sql(
    _TOURNAMENTS,
    f"records AS MATERIALIZED ({SEASON_RECORDS})",
    """SELECT g.*, CASE WHEN l.win_pct > h.win_pct THEN lower_id
                        WHEN l.win_pct <= h.win_pct THEN higher_id END AS winner_id
    FROM games g LEFT JOIN records l ON l.season = g.season AND l.team_id = lower_id
    LEFT JOIN records h ON h.season = g.season AND h.team_id = higher_id""",
    "league_id, season, slot, round, strong_team_id, weak_team_id, winner_id",
)

PREDICT_BRACKETS = f"""
WITH sides AS (
    SELECT *, unnest(['StrongSeed', 'WeakSeed']) AS seed_name,
           unnest([strong_seed, weak_seed]) AS seed_code,
           unnest([strong_team_id, weak_team_id]) AS team_id,
           CASE WHEN round >= 1 AND round + 2 <= final_round AND length(slot) >= 3
                THEN slot[3] END AS region
    FROM ({RESOLVE_BRACKETS}) JOIN submissions USING (submission_id)
    JOIN ({SLOTS}) USING (league_id, season, slot, round))
SELECT submission_id, slot, seed_name, seed_code, sides.team_id, round, winner_id, t.team_name,
       w.team_name AS winner_name, sides.region,
       list_position(['Y', 'Z', 'W', 'X'], sides.region) AS region_num
FROM sides LEFT JOIN teams t ON t.team_id = sides.team_id LEFT JOIN teams w ON w.team_id = winner_id
"""

OVERALL_SEEDS = f"""
SELECT submission_id, slot, seed_name, team_id, team_name, region_num,
       TRY_CAST(regexp_extract(seed_code, '(?s)^.([0-9][0-9])', 1) AS INT) AS region_seed,
       4 * region_seed - IF(region_seed % 2 = 1, 4 - region_num, region_num - 1) AS overall_seed
FROM ({PREDICT_BRACKETS}) WHERE round = 1
"""

ROUND_PARTICIPANTS = f"""
SELECT submission_id, round,
       (row_number() OVER (PARTITION BY submission_id, round ORDER BY slot, seed_name))::INT
           AS position, slot, seed_name, team_id, team_name
FROM ({PREDICT_BRACKETS}) WHERE round >= 2
"""

BRACKET_CHAMPIONS = f"""
SELECT submission_id, submissions.league_id, season, slot AS final_slot,
       strong_team_id AS strong_finalist_id, s.team_name AS strong_finalist_name,
       weak_team_id AS weak_finalist_id, w.team_name AS weak_finalist_name,
       winner_id AS champion_id, c.team_name AS champion_name
FROM submissions
LEFT JOIN (FROM ({RESOLVE_BRACKETS})
           QUALIFY row_number() OVER (PARTITION BY submission_id ORDER BY round DESC, slot) = 1)
USING (submission_id)
LEFT JOIN teams s ON s.team_id = strong_team_id LEFT JOIN teams w ON w.team_id = weak_team_id
LEFT JOIN teams c ON c.team_id = winner_id
"""


def _label_sql(name: str) -> str:
    return f"regexp_replace(regexp_replace({name}, '''', ''), '[ &]', '', 'g')"


BRACKET_EDGES = f"""
SELECT submission_id, slot AS target, seed_name, seed_code AS source, round, region,
       {_label_sql("team_name")} AS source_label, {_label_sql("winner_name")} AS target_label
FROM ({PREDICT_BRACKETS})
"""

SLOT_LOOKUP = f"""
WITH sides AS ({PREDICT_BRACKETS}),
questions AS (
    SELECT *, CASE WHEN seed_suffix IS NOT NULL THEN region_code || seed_suffix
                   WHEN NOT contains(slot_pattern, '_') THEN slot_pattern
                   ELSE split_part(slot_pattern, '_', 1) || region_code
                        || substr(slot_pattern, instr(slot_pattern, '_') + 1) END AS code
    FROM slot_requests),
answers AS (
    SELECT request_id, code, IF(seed_suffix IS NULL,
        (SELECT max(winner_id) FROM sides WHERE submission_id = q.submission_id AND slot = code),
        (SELECT max(team_id) FROM sides WHERE submission_id = q.submission_id AND seed_code = code)
    ) AS team_id FROM questions q)
SELECT request_id, code, team_id, {_label_sql("team_name")} AS label
FROM answers LEFT JOIN teams USING (team_id)
"""

BRACKET_ACCURACY_BY_ROUND = f"""
SELECT submission_id, round, count(*) AS n_slots, count(p.winner_id) AS n_picked,
       count(a.winner_id) AS n_played, count(*) FILTER (p.winner_id = a.winner_id) AS n_correct,
       n_correct / nullif(n_played, 0) AS accuracy
FROM ({RESOLVE_BRACKETS}) p JOIN submissions USING (submission_id)
JOIN ({ACTUAL_BRACKETS}) a USING (league_id, season, slot, round) GROUP BY submission_id, round
"""

_ADVANCEMENT_STEPS = ", ".join(f"""
    contenders_{round_num} AS MATERIALIZED (
        SELECT s.submission_id, s.slot, seed_name, coalesce(s.team_id, w.team_id) AS team_id,
               coalesce(win_chance, 1) AS chance
        FROM sides s LEFT JOIN won_{round_num} w
            ON w.submission_id = s.submission_id AND w.slot = IF(s.team_id IS NULL, seed_code, NULL)
        WHERE s.round = {round_num} AND coalesce(s.team_id, w.team_id) IS NOT NULL),
    won_{round_num + 1} AS MATERIALIZED (
        FROM won_{round_num} UNION ALL
        SELECT submission_id, slot, team_id, {round_num},
               sum(both_there * coalesce(IF(team_id = lower_id, model_wp, 1 - model_wp), 0.5))
                   AS total
        FROM (SELECT submission_id, slot, t.team_id, t.chance * o.chance AS both_there,
                     least(t.team_id, o.team_id) AS lower_id,
                     greatest(t.team_id, o.team_id) AS higher_id
              FROM contenders_{round_num} t JOIN contenders_{round_num} o USING (submission_id, slot)
              WHERE t.seed_name != o.seed_name)
        LEFT JOIN picks USING (submission_id, lower_id, higher_id)
        GROUP BY 1, 2, 3 HAVING total > 0)""" for round_num in _ROUNDS)

ADVANCEMENT_PROBABILITIES = f"""
WITH picks AS MATERIALIZED ({PICKS} WHERE model_wp BETWEEN 0 AND 1),
sides AS MATERIALIZED (FROM ({SUBMISSIONS}) JOIN ({SLOT_ENTRIES}) USING (league_id, season)),
won_0 AS (SELECT submission_id, slot, team_id, round, 1::DOUBLE AS win_chance FROM sides LIMIT 0),
{_ADVANCEMENT_STEPS}
FROM won_{len(_ROUNDS)}
"""
