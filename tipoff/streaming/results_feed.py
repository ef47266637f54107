"""Live tables built from the regular-season results feed."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from tipoff.core.relational import aggregate, latest_per_key
from tipoff.functions.text import parse_month_day_year
from tipoff.operators.features import TEAM_SEASON, to_team_games
from tipoff.streaming.live_table import LiveTable, read_previous_rows

# A report is on time if it arrives by the end of the day after the game.
GRACE_DAYS = 1


class LatestGames(LiveTable):
    """The latest report for each game, with the number of distinct versions in `n_versions`.

    The stored table is the job's only state: `arrivals` lists when each version was received.
    Using streaming state would duplicate every game and require row-by-row writes.
    """

    key = ["game_id"]

    def reduce(self, feed: DataFrame) -> DataFrame:
        return feed

    def merge(self, batch_df: DataFrame, version: int) -> DataFrame:
        new_reports = batch_df.selectExpr("*", "array(struct(received_at)) AS arrivals")
        previous_reports = read_previous_rows(self.reduced, new_reports, version)
        reports = batch_df.selectExpr("*", "received_at AS arrival").union(
            previous_reports.selectExpr(
                *batch_df.columns, "explode(arrivals.received_at)"
            )
        )
        latest_first_window = "PARTITION BY game_id ORDER BY received_at DESC"
        ranked_reports = reports.selectExpr(
            *batch_df.columns,
            f"row_number() OVER ({latest_first_window}) AS place",
            f"collect_set(struct(arrival AS received_at)) OVER ({latest_first_window}"
            " ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING) AS arrivals",
        )
        n_versions_expr = "bigint(size(arrivals)) AS n_versions"
        return ranked_reports.where("place = 1").selectExpr(
            *batch_df.columns, n_versions_expr, "arrivals"
        )

    def read(self) -> DataFrame:
        return self.reduced.read().drop("arrivals")


def _compute_standings_deltas(games: DataFrame, sign: int) -> DataFrame:
    """Return each game's win/loss deltas by team and day. `sign` is 1 to add or -1 to retract."""
    delta_exprs = (
        f"{sign}L * team_won AS n_wins",
        f"{sign}L * (1 - team_won) AS n_losses",
    )
    return to_team_games(games).selectExpr(*TEAM_SEASON, "day_num", *delta_exprs)


class LiveStandings(LiveTable):
    """Wins and losses per season and team. A correction retracts the game's previous result.

    The day of a team's last game cannot be retracted by subtraction, so counts are stored per
    team and day, then summed to produce each team's record.
    """

    key = ["game_id"]

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(spark, folder)
        self.days = self.table("days", [*TEAM_SEASON, "day_num"], bucket_by=TEAM_SEASON)
        self.standings = self.table("standings", TEAM_SEASON)

    def reduce(self, feed: DataFrame) -> DataFrame:
        results = feed.select(
            "game_id", "season", "day_num", "w_team_id", "l_team_id", "received_at"
        )
        return latest_per_key(results, self.key, ["received_at"])

    def update(self, updates: DataFrame, version: int) -> None:
        sum_exprs = "sum(n_wins) AS n_wins", "sum(n_losses) AS n_losses"
        previous_games = read_previous_rows(self.reduced, updates, version)
        deltas = aggregate(
            _compute_standings_deltas(updates, 1).union(
                _compute_standings_deltas(previous_games, -1)
            ),
            self.days.key,
            *sum_exprs,
        )
        previous_counts = read_previous_rows(self.days, deltas, version)
        updated_counts = self.days.upsert(
            aggregate(deltas.union(previous_counts), self.days.key, *sum_exprs), version
        )

        bucket_spec = self.days.buckets
        daily_counts = self.days.read(
            buckets=bucket_spec.of(updated_counts),
            only=bucket_spec.narrowing(updated_counts),
        )
        team_records = aggregate(
            daily_counts.join(
                updated_counts.select(*TEAM_SEASON), TEAM_SEASON, "left_semi"
            ),
            TEAM_SEASON,
            *sum_exprs,
            "try_divide(sum(n_wins), sum(n_wins + n_losses)) AS win_pct",
            "max(IF(n_wins + n_losses > 0, day_num, NULL)) AS last_game",
        )
        self.standings.upsert(team_records, version)

    def read(self) -> DataFrame:
        return self.standings.read().where("n_wins + n_losses > 0")


class FeedLateness(LiveTable):
    """Report counts per arrival date, including how many were late relative to the game date."""

    key = ["arrival_date"]

    def __init__(self, spark: SparkSession, folder: str, seasons: DataFrame):
        super().__init__(spark, folder)
        self.seasons = seasons

    def reduce(self, feed: DataFrame) -> DataFrame:
        season_starts = self.seasons.select(
            "season", parse_month_day_year(col("day_zero")).alias("start")
        )
        delays = feed.join(season_starts, "season", "left").selectExpr(
            "date(received_at) AS arrival_date",
            "datediff(date(received_at), start) - day_num AS delay",
        )
        return aggregate(
            delays,
            self.key,
            "count(1) AS n_reports",
            f"count_if(delay > {GRACE_DAYS}) AS n_late",
            "count_if(delay IS NULL) AS n_undated",
            "max(delay) AS max_delay_days",
        )
