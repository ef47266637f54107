"""DuckDB SQL equivalents of the `deliveries` queries."""

from tipoff.sources.schemas import GAME_SCHEMA, REQUIRED_GAME_COLUMNS

_LINES = r"""
SELECT file_id, file_name, unnest(lines) AS line, generate_subscripts(lines, 1) AS line_no
FROM (SELECT *, regexp_split_to_array(file_text, '\r?\n') AS lines FROM inbox_files)
"""

_CSV_CELLS = f"""
WITH records AS (
    SELECT file_id, file_name, line_no, [
        IF(regexp_full_match(trim(f, ' '), '".*"'),
           replace(trim(f, ' ')[2:-2], '""', '"'), trim(f, ' '))
        FOR f IN regexp_extract_all(line || ',', '( *"(?:[^"]|"")*" *|[^,]*),', 1)] AS fields
    FROM ({_LINES}) WHERE ends_with(file_name, '.csv') AND line != ''),
headers AS (
    SELECT file_id, line_no AS header_no, unnest(fields) AS column_name,
           generate_subscripts(fields, 1) AS place
    FROM (FROM records QUALIFY line_no = min(line_no) OVER (PARTITION BY file_id)))
SELECT file_name, column_name, file_id, line_no, line_no > header_no AND place = 1 AS starts_row,
       place = min(place) OVER (PARTITION BY file_id, column_name) AS is_first_of_name,
       IF(line_no > header_no AND fields[place] NOT IN ('', 'NA'), fields[place], NULL) AS v
FROM records JOIN headers USING (file_id)
"""

LOAD_CSV_FOLDER = f"""
SELECT left(file_name, -4) AS table_name, n_files, count(*) FILTER (starts_row) AS n_rows,
       list_sort(list_distinct(list(column_name))) AS column_names
FROM (SELECT file_name, count(*) AS n_files FROM inbox_files
      WHERE ends_with(file_name, '.csv') GROUP BY 1)
LEFT JOIN ({_CSV_CELLS}) USING (file_name) GROUP BY file_name, n_files
"""


def _is_bigint_sql(expr: str) -> str:
    return f"(regexp_full_match({expr}, '[+-]?[0-9]+') AND TRY_CAST({expr} AS BIGINT) IS NOT NULL)"


INFER_CSV_COLUMN_TYPES = rf"""
SELECT left(file_name, -4) AS table_name, column_name,
       CASE WHEN bool_and(lower(v) IN ('true', 'false')) THEN 'boolean'
            WHEN bool_and({_is_bigint_sql("v")}) FILTER (v IS NOT NULL) THEN 'bigint'
            WHEN bool_and(regexp_full_match(v, '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?'))
                THEN 'double'
            WHEN bool_and(regexp_full_match(v, '\d\d\d\d-\d\d-\d\d')
                          AND TRY_CAST(v AS DATE) IS NOT NULL) FILTER (v IS NOT NULL) THEN 'date'
            ELSE 'string' END AS inferred_type,
       count(v) AS n_values
FROM ({_CSV_CELLS}) GROUP BY file_name, column_name
"""

PROFILE_LOADED_TABLES = f"""
WITH typed AS (
    SELECT table_name, column_name, inferred_type, n_rows, v,
           IF(inferred_type IN ('bigint', 'double'), TRY_CAST(v AS DOUBLE), NULL) AS number,
           IF(inferred_type = 'string', length(v), NULL)::INTEGER AS size,
           IF(inferred_type = 'date', TRY_CAST(v AS DATE), NULL) AS day
    FROM (SELECT *, left(file_name, -4) AS table_name FROM ({_CSV_CELLS}) WHERE is_first_of_name)
    JOIN ({INFER_CSV_COLUMN_TYPES}) USING (table_name, column_name)
    JOIN ({LOAD_CSV_FOLDER}) USING (table_name))
SELECT table_name, column_name, inferred_type, n_rows, n_rows - count(v) AS n_missing,
       count(v) / nullif(n_rows, 0) AS complete_rate,
       CASE inferred_type WHEN 'bigint' THEN count(DISTINCT TRY_CAST(v AS BIGINT))
            WHEN 'double' THEN count(DISTINCT number) WHEN 'boolean' THEN count(DISTINCT lower(v))
            ELSE count(DISTINCT v) END AS n_unique,
       avg(number) AS mean, stddev_samp(number) AS sd, min(number) AS p0,
       quantile_cont(number, 0.25) AS p25, quantile_cont(number, 0.5) AS p50,
       quantile_cont(number, 0.75) AS p75, max(number) AS p100,
       min(size) AS min_length, max(size) AS max_length, min(day) AS min_date, max(day) AS max_date,
       IF(inferred_type = 'boolean' AND count(v) > 0, count(*) FILTER (lower(v) = 'true'), NULL)
           AS n_true
FROM typed GROUP BY table_name, column_name, inferred_type, n_rows
"""


def _table_rows_sql(table_name: str, *int_columns: str) -> str:
    """Build SQL selecting `coach_name` and `int_columns` (null unless integral to 18 decimals)."""
    fields = ", ".join(
        f"max(whole) FILTER (column_name = '{c}') AS {c}" for c in int_columns
    )
    return rf"""
    SELECT max(v) FILTER (column_name = 'coach_name') AS coach_name, {fields}
    FROM (SELECT *, IF(regexp_full_match(v, '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?'),
                       TRY_CAST(v AS DECIMAL(38, 18)), NULL) AS number,
                 IF(number = floor(number), TRY_CAST(number AS BIGINT), NULL) AS whole
          FROM ({_CSV_CELLS}) WHERE file_name = '{table_name}.csv' AND is_first_of_name)
    GROUP BY file_id, line_no HAVING bool_or(starts_row)
    """


QUERY_LOADED_TABLES = f"""
WITH coaches AS ({_table_rows_sql("coaches", "season", "team_id", "first_day_num", "last_day_num")}),
games AS ({_table_rows_sql("games", "season", "day_num", "w_team_id", "l_team_id")})
SELECT c.season, team_id, c.coach_name, first_day_num, last_day_num,
       count(*) FILTER (w_team_id = team_id) AS n_wins,
       count(*) FILTER (l_team_id = team_id) AS n_losses
FROM (SELECT DISTINCT * FROM coaches) AS c LEFT JOIN games AS g
    ON g.season = c.season AND team_id IN (w_team_id, l_team_id)
    AND day_num >= coalesce(first_day_num, -9223372036854775808)
    AND day_num <= coalesce(last_day_num, 9223372036854775807)
GROUP BY ALL
"""

_FIELD = {name: f"fields[{position}]" for position, name in enumerate(GAME_SCHEMA, 1)}
_BAD_NUMBER = " OR ".join(
    f"{field} IS NOT NULL AND NOT {_is_bigint_sql(field)}"
    for name, field in _FIELD.items()
    if name != "w_loc"
)
_TYPED_FIELDS = ", ".join(
    f"IF(status = 'ok', TRY_CAST({field} AS {GAME_SCHEMA[name]}), NULL) AS {name}"
    for name, field in _FIELD.items()
)

INGEST_GAME_FILES = rf"""
WITH lines AS (
    SELECT *, first(line) OVER (PARTITION BY file_id ORDER BY line_no) AS first_line, [
        nullif(nullif(regexp_replace(trim(f, ' '), '(?s)^"(.*)"$', '\1'), ''), 'NA')
        FOR f IN string_split(line, ',')] AS fields
    FROM ({_LINES}) WHERE file_name = 'games.csv')
SELECT file_id, line_no,
       CASE WHEN first_line != '{",".join(GAME_SCHEMA)}' THEN 'bad_header'
            WHEN len(fields) != 36 THEN 'field_count'
            WHEN {_BAD_NUMBER} THEN 'bad_number'
            WHEN ({" || ".join(_FIELD[name] for name in REQUIRED_GAME_COLUMNS)}) IS NULL
                THEN 'missing_key'
            ELSE 'ok' END AS status,
       {_TYPED_FIELDS}
FROM lines WHERE line_no > 1 AND line != ''
"""


def _latest_delivery_sql(key: str) -> str:
    return f"""
    FROM ({INGEST_GAME_FILES}) WHERE status = 'ok'
    QUALIFY row_number() OVER (PARTITION BY {key} ORDER BY file_id DESC, line_no DESC) = 1"""


PATCH_MISSING_BOX_SCORES = f"""
SELECT {", ".join(f"coalesce(g.{name}, p.{name}) AS {name}" for name in GAME_SCHEMA)}, received_at,
       {" + ".join(f"(g.{name} IS NULL AND p.{name} IS NOT NULL)::INT" for name in GAME_SCHEMA)}
           AS n_filled
FROM regular_games g LEFT JOIN ({_latest_delivery_sql("game_id, w_team_id, l_team_id")}) p
USING (game_id, w_team_id, l_team_id)
"""

MERGE_DELIVERED_GAMES = f"""
SELECT {", ".join(f"IF(d.game_id IS NULL, g.{name}, d.{name}) AS {name}" for name in GAME_SCHEMA)},
       CASE WHEN d.game_id IS NULL THEN 'kept' WHEN g.game_id IS NULL THEN 'inserted'
            WHEN {" OR ".join(f"g.{name} IS DISTINCT FROM d.{name}" for name in GAME_SCHEMA)}
                THEN 'updated'
            ELSE 'confirmed' END AS action
FROM (FROM regular_games
      QUALIFY row_number() OVER (PARTITION BY game_id ORDER BY received_at DESC) = 1) g
FULL JOIN ({_latest_delivery_sql("game_id")}) d ON d.game_id = g.game_id
"""
