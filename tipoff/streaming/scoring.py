"""Score candidate pairs as they arrive."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from tipoff.core.files import join_path
from tipoff.core.storage import is_committed, load_table, save_table
from tipoff.forest import DEFAULT_SETTINGS, Forest, ForestSettings, fit_forest
from tipoff.functions.chances import pick_favourite
from tipoff.functions.pairs import PAIR_ID_PARTS
from tipoff.operators import matrices
from tipoff.operators.evaluation import split_holdout
from tipoff.streaming.live_table import LiveTable


class LiveScoring(LiveTable):
    """Score each pair in the upcoming stage once, using a saved forest model and team profiles.

    The first run with training data fits the model on all seasons. Later runs reuse it without
    retraining, even if new games have arrived.
    """

    key = ["pair_id"]

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        regular_games: DataFrame,
        tourney_games: DataFrame,
        seedings: DataFrame,
        settings: ForestSettings = DEFAULT_SETTINGS,
    ):
        super().__init__(spark, folder)
        self.profiles = matrices.team_profiles(regular_games, seedings)
        self.tourney_games = tourney_games
        self.settings = settings
        self.forest_folder = join_path(folder, "forest")
        self.profiles_folder = join_path(folder, "team_profiles")
        self.scored = self.table("scored", self.key)
        self.forest: Forest | None = None

    def start(self, feed: DataFrame, **trigger_options) -> StreamingQuery:
        if is_committed(self.spark, self.forest_folder):
            self.forest = Forest.load(self.spark, self.forest_folder)
        if not (self.forest and self.forest.model):
            profiles = save_table(self.profiles, self.profiles_folder)
            training_matrix = matrices.training_matrix(self.tourney_games, profiles)
            train_df, _, feature_columns = split_holdout(
                training_matrix, cutoff=None, allow_empty=True
            )
            self.forest = fit_forest(
                train_df, feature_columns, matrices.LABEL, self.settings
            )
            self.forest.save(self.forest_folder)
        return super().start(feed, **trigger_options)

    def reduce(self, feed: DataFrame) -> DataFrame:
        upcoming_pairs = matrices.filter_pairs_by_stage(feed, matrices.UPCOMING_STAGE)
        return upcoming_pairs.select(*self.key).dropDuplicates()

    def update(self, updates: DataFrame, version: int) -> None:
        scoring_matrix = matrices.build_scoring_matrix(
            updates, load_table(self.spark, self.profiles_folder)
        )
        predictions = self.forest.score(scoring_matrix, ["pair_id", *PAIR_ID_PARTS])
        self.scored.upsert(
            predictions.withColumn("winner_id", pick_favourite("model_wp")), version
        )

    def read(self) -> DataFrame:
        return self.scored.read()
