"""Jobs that ingest and merge the game files delivered by league offices."""

from pyspark.sql import DataFrame, SparkSession

from tipoff.core.files import join_path
from tipoff.core.keyed_table import VERSION, KeyedTable
from tipoff.core.relational import union_all
from tipoff.core.storage import measured, save_table
from tipoff.operators import deliveries
from tipoff.sources.drop_folder import read_lines
from tipoff.sources.schemas import GAME_SCHEMA


def ingest_game_files(spark: SparkSession, drop_folder: str, output: str) -> DataFrame:
    """Parse a folder's game files, writing valid lines to `games` and the rest to `quarantine`.

    Both tables are overwritten, so reruns create no duplicates. Returns every line with its status.
    """
    lines = read_lines(spark, drop_folder, deliveries.GAME_FILE_NAME)
    parsed = measured(deliveries.parse_game_lines(lines))
    games = save_table(
        deliveries.get_accepted_games(parsed), join_path(output, "games")
    )
    quarantine = save_table(
        parsed.where("status != 'ok'").select(*deliveries.LINE_KEY, "status", "line"),
        join_path(output, "quarantine"),
    )
    return union_all([quarantine.drop("line"), games.selectExpr("*", "'ok' AS status")])


def patch_missing_box_scores(
    games: DataFrame, accepted: DataFrame, output: str
) -> DataFrame:
    """Fill nulls in `games` from the accepted deliveries and write it to `patched_games`."""
    return save_table(
        deliveries.patch_games(games, accepted), join_path(output, "patched_games")
    )


def merge_delivered_games(
    reports: DataFrame, accepted: DataFrame, output: str
) -> DataFrame:
    """Upsert each game's latest delivery into the `current_games` table under `output`.

    The first run initializes the table from the feed's `reports`. Only delivered games are written,
    and the merge is idempotent. Returns every game with the `action` this run applied to it.
    """
    table = KeyedTable(
        reports.sparkSession, join_path(output, "current_games"), ["game_id"]
    )
    if not table.versions():
        table.upsert(
            deliveries.current_games(reports).selectExpr("*", "'kept' AS action"), 0
        )
    version = table.versions()[-1] + 1
    table.upsert(deliveries.classify_delivery_changes(table.read(), accepted), version)
    return table.read_versioned().selectExpr(
        *GAME_SCHEMA, f"IF({VERSION} = {version}, action, 'kept') AS action"
    )
