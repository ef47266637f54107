"""A team feature store, updated incrementally from new and late-arriving games."""

from pyspark.sql import DataFrame, SparkSession

from tipoff.core.keyed_table import VERSION, KeyedTable
from tipoff.core.storage import measured
from tipoff.operators.features import (
    TEAM_SEASON,
    merge_season_totals,
    derive_features_from_totals,
    compute_season_totals,
)


class FeatureStore:
    """Season totals per team, and the features derived from them.

    Rates are not additive, but their underlying totals are. Each load therefore reads only its own
    games and upserts only the teams that played in them.
    """

    def __init__(self, spark: SparkSession, folder: str):
        self.table = KeyedTable(spark, folder, TEAM_SEASON)

    def add_load(self, games: DataFrame, load_id: int) -> None:
        """Merge a batch of games. Load IDs must increase; an already applied ID is skipped."""
        applied_loads = self.table.versions()
        if load_id in applied_loads:
            return
        totals = compute_season_totals(games).selectExpr(
            "*", f"{load_id}L AS first_load"
        )
        if applied_loads:
            new_totals = measured(totals)
            existing_totals = (
                self.table.read()
                .join(new_totals, TEAM_SEASON, "left_semi")
                .select(new_totals.columns)
            )
            totals = merge_season_totals(
                existing_totals.union(new_totals), "min(first_load) AS first_load"
            )
        state_columns = [name for name in totals.columns if name not in TEAM_SEASON]
        self.table.upsert(
            derive_features_from_totals(totals, keep=state_columns), load_id
        )

    def features(self) -> DataFrame:
        """Return each team-season's `games`, its features and the latest load's `action` on it."""
        latest_version = self.table.versions()[-1]
        snapshot = self.table.read_versioned()
        feature_columns = (
            derive_features_from_totals(snapshot).drop(*TEAM_SEASON).columns
        )
        action_expr = (
            f"CASE WHEN {VERSION} < {latest_version} THEN 'kept'"
            f" WHEN first_load = {latest_version} THEN 'inserted' ELSE 'updated' END AS action"
        )
        return snapshot.selectExpr(*TEAM_SEASON, "games", action_expr, *feature_columns)
