"""Full-scale tests for forest queries: holdout accuracy, result completeness and data leakage."""

import logging

import numpy as np
import pytest
from pyspark.sql.functions import expr

from tests.support import log_loss, collect_sorted_rows
from tipoff.forest import ForestSettings
from tipoff.operators import evaluation
from tipoff.operators.evaluation import GAME_COLUMNS, EmptySplitError
from tipoff.queries import features

SMALL_FOREST_SETTINGS = ForestSettings(n_trees=20)


@pytest.fixture(scope="module")
def training(spark, ten_leagues):
    return features.training_matrix(spark, ten_leagues).cache()


def assert_same_games(actual_df, expected_df):
    assert collect_sorted_rows(actual_df.select(GAME_COLUMNS)) == collect_sorted_rows(
        expected_df.select(GAME_COLUMNS)
    )


def complete(training, condition):
    feature_names = [
        name for name in training.columns if name.endswith(("_lower", "_higher"))
    ]
    assert len(feature_names) == 48
    return training.dropna(subset=feature_names).where(condition)


def compute_result_log_loss(result, probability_col="model_wp") -> float:
    predictions = result.toPandas()
    assert predictions[probability_col].between(0, 1).all()
    return log_loss(predictions.lower_id_won, predictions[probability_col])


def with_flipped_labels(training, condition):
    flipped_label = expr(f"IF({condition}, 1 - lower_id_won, lower_id_won)")
    return training.withColumn("lower_id_won", flipped_label)


def test_league_forest_has_no_leakage_from_other_leagues_or_later_seasons(training):
    def predict_holdout(matrix):
        result = evaluation.predict_holdout_by_league(
            evaluation.split_holdout(matrix, 2018), SMALL_FOREST_SETTINGS
        )
        return result.select("league_id", "game_id", "n_train", "model_wp").cache()

    flipped_df = with_flipped_labels(training, "league_id != 1 OR season > 2018")
    after = predict_holdout(flipped_df.where("league_id != 2 OR season > 2018"))
    before = predict_holdout(training)
    assert collect_sorted_rows(after.where("league_id = 1")) == collect_sorted_rows(
        before.where("league_id = 1")
    )
    assert {row[2:] for row in after.where("league_id = 2").collect()} == {(0, None)}


def test_backtest_has_no_leakage_from_same_or_later_seasons(training):
    before, after = (
        evaluation.predict_walk_forward(matrix, SMALL_FOREST_SETTINGS).select(
            "season", "game_id", "model_wp"
        )
        for matrix in (training, with_flipped_labels(training, "season >= 2018"))
    )
    assert collect_sorted_rows(before.where("season <= 2018")) == collect_sorted_rows(
        after.where("season <= 2018")
    )
    assert collect_sorted_rows(before.where("season = 2019")) != collect_sorted_rows(
        after.where("season = 2019")
    )


@pytest.mark.parametrize("cutoff", [2000, 2030])
def test_holdout_split_raises_on_empty_train_or_test_set(training, cutoff):
    with pytest.raises(EmptySplitError):
        evaluation.split_holdout(training, cutoff)


def test_large_forest_backtest_has_no_leakage_from_later_seasons(training, monkeypatch):
    monkeypatch.setattr("tipoff.forest.points.SPARK_ML_ROW_TREES", 0)
    early_seasons_df = training.where("season <= 2017")
    before, after = (
        evaluation.predict_walk_forward(matrix, SMALL_FOREST_SETTINGS)
        for matrix in (
            early_seasons_df,
            with_flipped_labels(early_seasons_df, "season >= 2016"),
        )
    )
    assert_same_games(before, complete(early_seasons_df, "season > 2015"))
    assert collect_sorted_rows(
        before.where("season = 2016").drop("lower_id_won")
    ) == collect_sorted_rows(after.where("season = 2016").drop("lower_id_won"))
    assert collect_sorted_rows(before.select("model_wp")) != collect_sorted_rows(
        after.select("model_wp")
    )
