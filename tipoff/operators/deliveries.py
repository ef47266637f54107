"""Process game files delivered by league offices to patch or replace results feed records."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr, transform

from tipoff.core.relational import fill_nulls_from, latest_per_key, with_computed_once
from tipoff.core.storage import measured
from tipoff.functions.csv_fields import missing_as_null, split_plain_fields
from tipoff.functions.text import parse_bigint
from tipoff.sources.schemas import GAME_SCHEMA, MISSING_TEXT, REQUIRED_GAME_COLUMNS

GAME_FILE_NAME = "games.csv"

LINE_KEY = ["file_id", "line_no"]


def parse_game_lines(lines: DataFrame) -> DataFrame:
    """Parse and validate game file lines, skipping empty lines and each file's first line.

    `status` is the first applicable value among `bad_header`, `field_count`, `bad_number`,
    `missing_key` and `ok`. The game columns are null unless the status is `ok`.
    """
    column_index = {name: position for position, name in enumerate(GAME_SCHEMA)}
    string_indices = ", ".join(
        str(column_index[name]) for name in GAME_SCHEMA if GAME_SCHEMA[name] == "string"
    )
    missing_key = " OR ".join(
        f"numbers[{column_index[name]}] IS NULL" for name in REQUIRED_GAME_COLUMNS
    )
    status = f"""CASE
        WHEN header_no != 1 OR header != '{",".join(GAME_SCHEMA)}' THEN 'bad_header'
        WHEN size(fields) != {len(GAME_SCHEMA)} THEN 'field_count'
        WHEN size(filter(fields, (field, i) ->
            numbers[i] IS NULL AND field IS NOT NULL AND i NOT IN ({string_indices}))) > 0
            THEN 'bad_number'
        WHEN {missing_key} THEN 'missing_key'
        ELSE 'ok' END"""
    source_by_type = {"string": "fields", "bigint": "numbers"}
    parsed = (
        lines.where("line_no > 1 AND line != ''")
        .withColumn("fields", missing_as_null(split_plain_fields("line"), MISSING_TEXT))
        .withColumn("numbers", transform("fields", parse_bigint))
    )
    return with_computed_once(parsed, {"status": expr(status)}).selectExpr(
        *LINE_KEY,
        "status",
        "line",
        *(
            f"IF(status = 'ok', {source_by_type[sql_type]}[{column_index[name]}], NULL) AS {name}"
            for name, sql_type in GAME_SCHEMA.items()
        ),
    )


def get_accepted_games(parsed: DataFrame) -> DataFrame:
    """Return the valid games from `parse_game_lines`, with their `file_id` and `line_no`."""
    return parsed.where("status = 'ok'").selectExpr(*LINE_KEY, *GAME_SCHEMA)


def _get_latest_deliveries(accepted: DataFrame, key: list[str]) -> DataFrame:
    return measured(latest_per_key(accepted, key, LINE_KEY).drop(*LINE_KEY))


def patch_games(games: DataFrame, accepted: DataFrame) -> DataFrame:
    """Fill nulls from the latest delivery with the same game id, winner and loser."""
    join_key = ["game_id", "w_team_id", "l_team_id"]
    return fill_nulls_from(games, _get_latest_deliveries(accepted, join_key), join_key)


def get_latest_reports(reports: DataFrame) -> DataFrame:
    """Deduplicate the results feed, keeping the latest report for each game.

    Few games have multiple reports. Duplicates are detected from the ids alone, so as long as Spark
    can broadcast the duplicate ids, only the reports for those games are shuffled.
    """
    counts = reports.groupBy("game_id").count()
    duplicate_ids = measured(counts.where("count > 1").select("game_id"))
    unique_reports = reports.join(duplicate_ids, "game_id", "left_anti")
    duplicate_reports = reports.join(duplicate_ids, "game_id", "left_semi")
    return unique_reports.unionByName(
        latest_per_key(duplicate_reports, ["game_id"], ["received_at"])
    )


def current_games(reports: DataFrame) -> DataFrame:
    """Return the latest report for each game in the results feed, without `received_at`."""
    return get_latest_reports(reports).drop("received_at")


def classify_delivery_changes(target: DataFrame, accepted: DataFrame) -> DataFrame:
    """Return each game's latest delivery with its upsert `action` on `target` (one row per game)."""
    latest_deliveries = _get_latest_deliveries(accepted, ["game_id"])
    game_struct = f"struct({', '.join(GAME_SCHEMA)})"
    existing = target.join(latest_deliveries.select("game_id"), "game_id", "left_semi")
    return latest_deliveries.join(
        existing.selectExpr("game_id", f"{game_struct} AS earlier"), "game_id", "left"
    ).selectExpr(
        *GAME_SCHEMA,
        f"CASE WHEN earlier IS NULL THEN 'inserted' WHEN earlier <=> {game_struct} THEN 'confirmed'"
        " ELSE 'updated' END AS action",
    )
