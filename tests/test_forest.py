"""Tests for random forests on Spark, using synthetic games with known win probabilities."""

from dataclasses import replace

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.functions import explode, expr, lit

from tests.support import assert_rows, get_executed_plan, log_loss, collect_sorted_rows
from tipoff.forest import (
    Forest,
    ForestSettings,
    fit_forest,
    model,
    settings_grid,
)
from tipoff.forest.settings import MAX_DEPTH

FEATURES = ["strong", "weak", "noise", "steps", "constant"]
SMALL_FOREST_SETTINGS = ForestSettings(n_trees=80, mtry=2, min_node_size=40)


def make_synthetic_games(spark, count, seed):
    rng = np.random.default_rng(seed)
    strong, weak, noise = rng.normal(size=(3, count))
    true_probabilities = 1 / (1 + np.exp(-1.5 * strong - 0.7 * weak))
    columns = {
        "row": np.arange(count),
        "group": np.arange(count) % 3,
        "strong": strong,
        "weak": weak,
        "noise": noise,
        "steps": rng.integers(3, size=count),
        "constant": np.ones(count),
        "truth": true_probabilities,
        "won": (rng.random(count) < true_probabilities).astype(np.int32),
    }
    return spark.createDataFrame(pa.table(columns))


@pytest.fixture(scope="module")
def train(spark):
    return make_synthetic_games(spark, 3000, seed=1)


@pytest.fixture(scope="module")
def test(spark):
    return make_synthetic_games(spark, 1000, seed=2)


def read_forest_nodes(forest, folder):
    """Save the Spark ML model and read its tree nodes into a pandas DataFrame."""
    forest.trees.save(str(folder))
    return (
        forest.spark.read.parquet(str(folder / "data")).select("nodeData.*").toPandas()
    )


def mean_absolute_error(forest, df) -> float:
    predictions = forest.score(df, ["truth"]).toPandas()
    assert len(predictions) == df.count() and predictions.model_wp.between(0, 1).all()
    return (predictions.model_wp - predictions.truth).abs().mean()


def test_forest_recovers_true_probabilities(train, test):
    forest = fit_forest(train, FEATURES, "won", SMALL_FOREST_SETTINGS)
    assert mean_absolute_error(forest, test) < 0.07
    plan = get_executed_plan(forest.score(test, ["row"]))
    assert "Exchange" not in plan and "EvalPython" not in plan


def test_tree_growth_is_limited_by_min_node_size_not_max_depth(train, tmp_path):
    settings = ForestSettings(
        n_trees=5, mtry=3, min_node_size=3, with_replacement=False
    )
    forest = fit_forest(train, FEATURES[:3], "won", settings)
    assert all(12 < tree.depth < MAX_DEPTH for tree in forest.trees.trees)
    leaves = read_forest_nodes(forest, tmp_path / "trees").query("leftChild < 0")
    assert leaves.rawCount.min() == 3
    # A leaf large enough to split stays impure only if binning or equal win rates prevent any gain.
    impure_leaf_sizes = leaves.query("0 < prediction < 1").rawCount
    assert (impure_leaf_sizes < 2 * 3).mean() > 0.85 and impure_leaf_sizes.max() < 20


def test_leaf_predictions_equal_observed_win_rates(spark):
    rows = [
        (value, int(game < wins))
        for value, wins in [(0, 60), (1, 90)]
        for game in range(100)
    ]
    games = spark.createDataFrame(rows * 30, "value int, won int")
    forest = fit_forest(
        games, ["value"], "won", ForestSettings(n_trees=1, with_replacement=False)
    )
    assert dict(forest.score(games, ["value"]).collect()) == pytest.approx(
        {0: 0.6, 1: 0.9}, 1e-9
    )


def test_forest_depends_on_seed_but_not_partitioning_or_row_order(train, test):
    baseline_rows = collect_sorted_rows(
        fit_forest(train, FEATURES, "won", SMALL_FOREST_SETTINGS).score(test, ["row"])
    )
    reordered_df = train.repartition(7).sortWithinPartitions("noise")
    reordered_forest = fit_forest(reordered_df, FEATURES, "won", SMALL_FOREST_SETTINGS)
    assert (
        collect_sorted_rows(reordered_forest.score(test.repartition(3), ["row"]))
        == baseline_rows
    )
    reseeded_forest = fit_forest(
        train, FEATURES, "won", replace(SMALL_FOREST_SETTINGS, seed=1)
    )
    assert collect_sorted_rows(reseeded_forest.score(test, ["row"])) != baseline_rows


def test_rows_with_missing_features_are_excluded_from_training_and_scored_as_null(
    train, test
):
    def with_missing_values(df):
        missing_value_expr = (
            "CASE row WHEN 0 THEN NULL WHEN 1 THEN double('NaN') ELSE weak END"
        )
        return df.withColumn("weak", expr(missing_value_expr))

    predictions = fit_forest(
        with_missing_values(train), FEATURES, "won", SMALL_FOREST_SETTINGS
    ).score(with_missing_values(test), ["row"])
    reference_forest = fit_forest(
        train.where("row > 1"), FEATURES, "won", SMALL_FOREST_SETTINGS
    )
    expected = collect_sorted_rows(
        reference_forest.score(test.where("row > 1"), ["row"])
    )
    assert_rows(predictions, [(0, None), (1, None), *expected])


def test_forest_supports_many_derived_features(train, test):
    feature_names = [f"scaled_{i}" for i in range(1, 61)]
    feature_exprs = [
        f"strong * {i} + weak AS {name}" for i, name in enumerate(feature_names, 1)
    ]
    forest = fit_forest(
        train.selectExpr("won", *feature_exprs),
        feature_names,
        "won",
        SMALL_FOREST_SETTINGS,
    )
    assert mean_absolute_error(forest, test.selectExpr("truth", *feature_exprs)) < 0.15


def test_forest_fit_on_empty_data_raises_when_scoring_complete_rows(
    spark, train, test, tmp_path
):
    fit_forest(train.limit(0), FEATURES, "won", SMALL_FOREST_SETTINGS).save(
        str(tmp_path / "forest")
    )
    forest = Forest.load(spark, str(tmp_path / "forest"))
    incomplete_df = test.where("row = 0").withColumn("weak", lit(None).cast("double"))
    assert_rows(forest.score(incomplete_df, ["row"]), [(0, None)])
    with pytest.raises(ValueError, match="no complete rows"):
        forest.score(test, ["row"])


def test_duplicate_rows_are_sampled_independently(train, tmp_path):
    duplicates_df = train.where("row = 0").withColumn(
        "row", explode(expr("sequence(1, 10000)"))
    )
    forest = fit_forest(
        duplicates_df,
        FEATURES,
        "won",
        replace(SMALL_FOREST_SETTINGS, sample_fraction=0.5),
    )
    sample_sizes = read_forest_nodes(forest, tmp_path / "trees").rawCount
    assert sample_sizes.tolist() == pytest.approx([5000] * 80, rel=0.1)


def test_loaded_forest_resolves_features_by_name(spark, train, test, tmp_path):
    fitted = replace(
        fit_forest(train, FEATURES, "won", SMALL_FOREST_SETTINGS),
        record={"n_train": 3000},
    )
    fitted.save(str(tmp_path / "forest"))
    loaded = Forest.load(spark, str(tmp_path / "forest"))
    assert (loaded.features, loaded.settings, loaded.record) == (
        FEATURES,
        SMALL_FOREST_SETTINGS,
        fitted.record,
    )
    reordered_df = test.select(*reversed(test.columns))
    assert collect_sorted_rows(
        loaded.score(reordered_df, ["row"])
    ) == collect_sorted_rows(fitted.score(test, ["row"]))

    features_field = loaded.model.transform(reordered_df).schema[
        loaded.trees.getFeaturesCol()
    ]
    assert [
        attr["name"] for attr in features_field.metadata["ml_attr"]["attrs"]["numeric"]
    ] == FEATURES
    with pytest.raises(ValueError, match="feature columns noise, weak$"):
        loaded.score(test.drop("weak", "noise"), ["row"])


def test_failed_save_leaves_previous_model_or_none(spark, train, tmp_path, monkeypatch):
    def raise_disk_full(*_):
        raise OSError("disk full")

    def simulate_failed_save():
        with monkeypatch.context() as patch, pytest.raises(OSError, match="disk full"):
            patch.setattr(model, "write_note", raise_disk_full)
            replace(forest, record={"is_new": True}).save(model_path)

    model_path = str(tmp_path / "forest")
    forest = fit_forest(
        train, FEATURES, "won", replace(SMALL_FOREST_SETTINGS, n_trees=3)
    )
    simulate_failed_save()
    with pytest.raises(FileNotFoundError):
        Forest.load(spark, model_path)
    forest.save(model_path)
    simulate_failed_save()
    assert Forest.load(spark, model_path).record == {}


def test_impurity_importance_ranks_informative_features_first(train):
    ranking = (
        fit_forest(train, FEATURES, "won", SMALL_FOREST_SETTINGS)
        .importance()
        .orderBy("position")
        .collect()
    )
    assert [row.feature for row in ranking] == FEATURES
    assert sum(row.importance for row in ranking) == pytest.approx(1)
    assert (ranking[-1].importance, ranking[-1].n_splits) == (0, 0)


def test_permutation_importance_recovers_true_shares_and_weights_noise_less_than_impurity(
    train,
):
    forest = fit_forest(train, FEATURES, "won", SMALL_FOREST_SETTINGS)
    permutation_importance, impurity_importance, repartitioned_importance = (
        dict(ranking.select("feature", "importance").collect())
        for ranking in (
            forest.reliance(train),
            forest.importance(),
            forest.reliance(train.union(train).repartition(5)),
        )
    )
    assert permutation_importance["strong"] == pytest.approx(
        1.5**2 / (1.5**2 + 0.7**2), abs=0.08
    )
    assert permutation_importance["noise"] < impurity_importance["noise"] / 2
    assert permutation_importance["constant"] == 0 and sum(
        permutation_importance.values()
    ) == pytest.approx(1)
    assert repartitioned_importance == pytest.approx(permutation_importance)


@pytest.mark.parametrize("n_trained, n_asked", [(0, 10), (200, 0), (200, 1)])
def test_permutation_importance_is_null_when_predictions_cannot_change(
    train, n_trained, n_asked
):
    forest = fit_forest(
        train.where(f"row < {n_trained}"), FEATURES, "won", SMALL_FOREST_SETTINGS
    )
    ranking = forest.reliance(train.where(f"row < {n_asked}"))
    assert_rows(
        ranking.select("feature", "importance"), [(name, None) for name in FEATURES]
    )


def test_settings_grid_varies_mtry_fastest_and_derives_it_from_feature_count():
    grid = settings_grid(48)
    assert len(set(grid)) == 120 and {settings.n_trees for settings in grid} == {1000}
    assert [settings.mtry for settings in grid[:6]] == [2, 7, 12, 15, 19, 2]
    assert [settings.min_node_size for settings in grid[:20:5]] == [1, 3, 5, 10]
    assert [settings.with_replacement for settings in grid[:40:20]] == [True, False]
    assert [settings.sample_fraction for settings in grid[::40]] == [0.5, 0.63, 0.8]
    assert settings_grid(4)[0].mtry == 1
    assert ForestSettings().features_per_split(48) == 6


@pytest.mark.parametrize(
    "wrong", [{"n_trees": 0}, {"mtry": 0}, {"sample_fraction": 1.5}]
)
def test_invalid_settings_are_rejected(wrong):
    with pytest.raises(ValueError):
        ForestSettings(**wrong)
