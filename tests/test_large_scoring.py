"""Tests for scoring synthetic games with a large forest."""

import pytest
from pyspark.sql.functions import expr

from tests.support import get_executed_plan, collect_sorted_rows
from tests.test_forest import FEATURES, make_synthetic_games
from tipoff.forest import ForestSettings, fit_forest, points
from tipoff.forest.points import with_feature_vector


@pytest.fixture(autouse=True)
def every_forest_is_large(monkeypatch):
    monkeypatch.setattr(points, "SPARK_ML_ROW_TREES", 0)


@pytest.mark.parametrize("min_node_size", [1, 20, 5000])
def test_block_scoring_exactly_matches_aggregated_tree_votes(spark, min_node_size):
    settings = ForestSettings(45, min_node_size=min_node_size)
    forest = fit_forest(
        make_synthetic_games(spark, 3000, seed=1), FEATURES, "won", settings
    )
    weak_feature_sql = (
        "CASE WHEN row % 7 = 0 OR row BETWEEN 8000 AND 17000 THEN NULL"
        " WHEN row = 1 THEN double('NaN') WHEN row = 2 THEN double('inf')"
        f" WHEN row = 3 THEN {forest.model.edges[FEATURES.index('weak')][9]}D ELSE weak END"
    )
    games_df = (
        make_synthetic_games(spark, 25_001, seed=2)
        .withColumn("weak", expr(weak_feature_sql))
        .coalesce(1)
    )
    scored_df = forest.score(games_df, ["row", "group"])
    votes = forest.model.tally(expr("IF(has_gap, NULL, point)"))
    expected_df = with_feature_vector(games_df, FEATURES).select(
        "row", "group", votes["chance"]
    )
    assert scored_df.columns == ["row", "group", "model_wp"]
    assert sorted(map(tuple, scored_df.collect())) == sorted(
        map(tuple, expected_df.collect())
    )
    assert "EvalPython" not in get_executed_plan(scored_df)
    assert forest.score(games_df.where("row < 0"), ["row"]).collect() == []


def test_streaming_scores_match_batch_scores(spark, tmp_path):
    games_df = make_synthetic_games(spark, 500, seed=1)
    games_path = str(tmp_path / "games")
    games_df.write.parquet(games_path)
    forest = fit_forest(games_df, FEATURES, "won", ForestSettings(10))
    scored_df = forest.score(
        spark.readStream.schema(games_df.schema).parquet(games_path), ["row"]
    )
    writer = scored_df.writeStream.option(
        "checkpointLocation", str(tmp_path / "progress")
    )
    writer.trigger(availableNow=True).start(
        str(tmp_path / "scored"), "parquet"
    ).awaitTermination()
    assert collect_sorted_rows(
        spark.read.parquet(str(tmp_path / "scored"))
    ) == collect_sorted_rows(forest.score(games_df, ["row"]))
