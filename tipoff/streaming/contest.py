"""Contest leaderboards and brackets updated from streaming tournament results.

Entries close before a tournament starts, so submissions and forecasts are static. The first run
stores them bucketed by tournament, and each micro-batch recomputes only the affected tournaments.
"""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from tipoff.core.keyed_table import BucketSpec, KeyedTable
from tipoff.core.parallel import run_concurrently
from tipoff.core.relational import latest_per_key
from tipoff.core.settings import small_partitions
from tipoff.operators import brackets, contest
from tipoff.sources.schemas import TOURNAMENT_KEY
from tipoff.streaming.live_table import LiveTable, read_previous_rows


class _LiveTournamentTable(LiveTable):
    """A live table with static inputs, each passed as (DataFrame, key within a tournament)."""

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        **static_inputs: tuple[DataFrame, list[str]]
    ):
        super().__init__(spark, folder)
        self._sources = {
            self.by_tournament(name, key): df
            for name, (df, key) in static_inputs.items()
        }
        self.fixed = list(self._sources)

    def by_tournament(self, name: str, key: list[str]) -> KeyedTable:
        """Return a table bucketed by tournament."""
        return self.table(name, [*TOURNAMENT_KEY, *key], bucket_by=TOURNAMENT_KEY)

    def store_fixed_tables(self) -> None:
        """Write any static inputs not already stored by a previous run."""
        pending_writes = [
            (table, df) for table, df in self._sources.items() if not table.versions()
        ]
        with small_partitions(self.spark):
            run_concurrently(
                self.spark,
                *(partial(table.upsert, df, 0) for table, df in pending_writes)
            )

    def start(self, feed: DataFrame, **trigger_options) -> StreamingQuery:
        self.store_fixed_tables()
        return super().start(feed, **trigger_options)

    def tournaments_of(
        self, updates: DataFrame, *tables: KeyedTable
    ) -> list[DataFrame]:
        """Read each table's rows for the tournaments in `updates`, using bucket pruning."""
        bucket_spec = BucketSpec(TOURNAMENT_KEY, self.n_buckets)
        affected_tournaments = updates.select(*TOURNAMENT_KEY).distinct()
        bucket_ids = bucket_spec.of(updates)
        key_filter = bucket_spec.narrowing(updates)
        pruned_dfs = (
            table.read(buckets=bucket_ids, only=key_filter) for table in tables
        )
        return [
            df.join(affected_tournaments, TOURNAMENT_KEY, "semi") for df in pruned_dfs
        ]


class LiveContest(_LiveTournamentTable):
    """Each submission's running log loss and rank within its tournament."""

    key = ["game_id"]

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        submissions: DataFrame,
        forecasts: DataFrame,
    ):
        entries = submissions.select("submission_id", *TOURNAMENT_KEY)
        super().__init__(
            spark,
            folder,
            entries=(entries, ["submission_id"]),
            forecasts=(
                contest.get_active_forecasts(entries, forecasts),
                ["submission_id", "pair_id"],
            ),
        )
        self.results = self.by_tournament("results", self.key)
        self.losses = self.by_tournament("losses", ["submission_id"])

    def reduce(self, feed: DataFrame) -> DataFrame:
        return contest.get_latest_results(feed)

    def update(self, updates: DataFrame, version: int) -> None:
        # A correction can move a game to another tournament, so retract it from the previous one.
        retractions = read_previous_rows(self.reduced, updates, version).selectExpr(
            "*", "false AS stands"
        )
        reports = updates.selectExpr("*", "true AS stands").union(retractions)
        updated_results = self.results.upsert(
            latest_per_key(reports, self.results.key, ["stands"]), version
        )

        entries, forecasts, results = self.tournaments_of(
            updated_results, *self.fixed, self.results
        )
        log_losses = contest.aggregate_log_loss(
            contest.join_forecasts_to_results(forecasts, results.where("stands"))
        )
        # A correction can leave a submission with no scored games; its metrics are then set to null.
        standings = contest.rank_tournament_submissions(log_losses)
        self.losses.upsert(
            entries.join(standings, ["submission_id", *TOURNAMENT_KEY], "left"), version
        )

    def read(self) -> DataFrame:
        return self.losses.read().where("n_scored > 0")


class LiveBrackets(_LiveTournamentTable):
    """Each submission's bracket, using actual results where known and its predictions otherwise."""

    key = brackets.MATCHUP_KEY

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        slots: DataFrame,
        seedings: DataFrame,
        submissions: DataFrame,
        forecasts: DataFrame,
    ):
        entries = submissions.select("submission_id", *TOURNAMENT_KEY)
        probabilities = brackets.get_latest_probabilities(forecasts).join(
            entries, "submission_id"
        )
        super().__init__(
            spark,
            folder,
            slots=(slots, ["slot"]),
            seedings=(seedings, ["seed_code"]),
            entries=(entries, ["submission_id"]),
            chances=(probabilities, ["submission_id", "pair_id"]),
        )
        self.reduced = self.by_tournament("reduced", ["lower_id", "higher_id"])
        self.brackets = self.table(
            "brackets", ["submission_id", "slot"], ["submission_id"]
        )

    def start(self, feed: DataFrame, **trigger_options) -> StreamingQuery:
        if not self.brackets.versions():
            self.store_fixed_tables()
            self.store_opening_state(feed)
        return super().start(feed, **trigger_options)

    def reduce(self, feed: DataFrame) -> DataFrame:
        return brackets.get_latest_matchup_results(feed)

    def update(self, updates: DataFrame, version: int) -> None:
        tables = [*self.fixed, self.reduced]
        inputs = (
            self.tournaments_of(updates, *tables)
            if version
            else [table.read() for table in tables]
        )
        self.brackets.upsert(
            brackets.build_live_brackets(*inputs).drop(*TOURNAMENT_KEY), version
        )

    def read(self) -> DataFrame:
        return self.brackets.read()
