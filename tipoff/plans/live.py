"""Run the streaming jobs against a folder of source tables."""

from pyspark.sql import DataFrame, SparkSession

from tipoff.sources.tables import SourceTables
from tipoff.streaming.contest import LiveBrackets, LiveContest
from tipoff.streaming.results_feed import FeedLateness, LatestGames, LiveStandings
from tipoff.streaming.scoring import LiveScoring

# Live table name -> (job class, streaming source, static sources).
LIVE_TABLES = {
    "games": (LatestGames, "regular_games", []),
    "standings": (LiveStandings, "regular_games", []),
    "lateness": (FeedLateness, "regular_games", ["seasons"]),
    "contest": (LiveContest, "tourney_games", ["submissions", "forecasts"]),
    "brackets": (
        LiveBrackets,
        "tourney_games",
        ["tourney_slots", "tourney_seedings", "submissions", "forecasts"],
    ),
    "scores": (
        LiveScoring,
        "candidate_pairs",
        ["regular_games", "tourney_games", "tourney_seedings"],
    ),
}

# Cap the micro-batch size so that little work is lost if a job stops partway through a backlog.
MAX_BATCH_BYTES = 256 * 2**30


def follow(spark: SparkSession, table: str, source: str, output: str) -> DataFrame:
    """Incrementally update a live table from the files that have arrived since its last run."""
    if table not in LIVE_TABLES:
        raise ValueError(
            f"unknown live table {table!r}; choose from {list(LIVE_TABLES)}"
        )
    job_class, stream_source, static_sources = LIVE_TABLES[table]
    tables = SourceTables(spark, source)
    live_table = job_class(spark, output, *map(tables.read, static_sources))
    return live_table.catch_up(
        tables.stream(stream_source, maxBytesPerTrigger=MAX_BATCH_BYTES)
    )
