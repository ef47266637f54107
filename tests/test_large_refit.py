"""Tests for fitting the final trees of a large forest on synthetic games."""

import numpy as np
import pytest
from pyspark.sql.functions import col

from tests.test_forest import FEATURES, make_synthetic_games
from tipoff.forest import ForestSettings, points, task_trees
from tipoff.forest.binned import bin_sample, draw, trees_per_batch
from tipoff.forest.points import TrainingSample
from tipoff.forest.task_trees import TaskTrees
from tipoff.forest.trial_trees import grow_trees
from tipoff.forest.votes import TreeBatch


@pytest.fixture
def compiled(monkeypatch) -> list[str]:
    """Record the class names of the Java UDFs requested during model fitting."""
    original_java_udf = task_trees.java_udf
    class_names = []

    def java_udf_spy(spark, class_name, return_type):
        class_names.append(class_name)
        return original_java_udf(spark, class_name, return_type)

    monkeypatch.setattr(task_trees, "java_udf", java_udf_spy)
    return class_names


@pytest.mark.parametrize(
    "settings, copies",
    [
        (ForestSettings(25, mtry=2, min_node_size=1), 1),
        (
            ForestSettings(
                45, 3, 5, with_replacement=False, sample_fraction=0.5, seed=-3
            ),
            1,
        ),
        (ForestSettings(3, mtry=1, min_node_size=5000), 1),
        (ForestSettings(3, mtry=2, min_node_size=3), 40_001),
    ],
)
def test_java_udf_trees_match_numpy_trees(spark, compiled, settings, copies):
    games_df = make_synthetic_games(spark, 3000, seed=1)
    sample = TrainingSample.of(
        games_df.union(games_df.where("row < 900")), FEATURES, "won"
    )
    weighted_df = sample.points.withColumn("copies", col("copies") * copies)
    sample = TrainingSample(
        FEATURES, weighted_df, sample.n_rows * copies, sample.n_points
    )
    _, binned = bin_sample(sample.points.toArrow())
    batch_starts = range(0, settings.n_trees, trees_per_batch(binned, settings))
    for start, tree_batch in zip(
        batch_starts, TaskTrees.fit(sample, settings).clumps, strict=True
    ):
        tree_ids = np.arange(start, min(start + batch_starts.step, settings.n_trees))
        rng = np.random.default_rng([settings.seed % 2**64, start])
        sample_weights = np.stack(
            [draw(binned.copies, settings, rng) for _ in tree_ids]
        )
        levels = grow_trees(binned.bins, binned.won, sample_weights, settings, rng)
        assert all(
            map(
                np.array_equal,
                tree_batch,
                TreeBatch.of(tree_ids, levels, len(FEATURES)),
            )
        )
    assert compiled == ["tipoff.forest.TreeLevels"]
