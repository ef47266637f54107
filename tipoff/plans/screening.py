"""Box score validation job: keep valid games and quarantine the rest with their errors."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from tipoff.core.files import join_path
from tipoff.core.parallel import run_concurrently
from tipoff.core.relational import union_all
from tipoff.core.storage import save_table
from tipoff.operators.deliveries import get_latest_reports
from tipoff.operators.screening import with_validation_results
from tipoff.sources.tables import SourceTables

GAME_LOGS = ("regular_games", "tourney_games")


def screen_box_scores(spark: SparkSession, source: str, output: str) -> DataFrame:
    """Check the latest report of every game for missing and impossible values.

    Each table's valid games go to `sound/NAME.parquet`, and invalid games with their `problems` to
    `quarantined/NAME.parquet`, overwriting previous output. Returns every game's validation result.
    """
    tables = SourceTables(spark, source)
    id_columns = ["game_id", "league_id", "season"]

    def validate_table(name: str) -> DataFrame:
        validated = with_validation_results(get_latest_reports(tables.read(name)))
        valid_games, quarantined_games = run_concurrently(
            spark,
            lambda: save_table(
                validated.where("passed").drop("problems", "passed"),
                join_path(output, "sound", f"{name}.parquet"),
            ),
            lambda: save_table(
                validated.where("NOT passed").drop("passed"),
                join_path(output, "quarantined", f"{name}.parquet"),
            ),
        )
        results = quarantined_games.selectExpr(
            *id_columns, "problems", "false AS passed"
        ).union(valid_games.selectExpr(*id_columns, "array()", "true"))
        return results.selectExpr(f"'{name}' AS table_name", "*")

    return union_all(
        run_concurrently(spark, *(partial(validate_table, name) for name in GAME_LOGS))
    )
