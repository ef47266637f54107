"""Tests for hyperparameter tuning: learner parity, optimal trial tree splits and resuming."""

from dataclasses import replace
from fractions import Fraction

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.support import log_loss
from tests.test_forest import make_synthetic_games
from tipoff.forest import ForestSettings
from tipoff.forest.trial_trees import grow_trees, sum_tree_predictions

GRID = [
    ForestSettings(300, mtry=2, min_node_size=10, sample_fraction=0.5),
    ForestSettings(
        300, mtry=1, min_node_size=150, with_replacement=False, sample_fraction=0.8
    ),
    ForestSettings(1, mtry=5, min_node_size=400, with_replacement=False),
]


@pytest.fixture(scope="module")
def games(spark):
    holdout_df = make_synthetic_games(spark, 1000, seed=2)
    return make_synthetic_games(spark, 1000, seed=1), holdout_df.union(
        holdout_df.where("row < 200")
    )


# Each row is one game: three binned features, a label and a sample weight (bootstrap count).
samples = st.lists(
    st.tuples(
        *[st.integers(0, 7)] * 3, st.integers(0, 1), st.sampled_from([1, 1, 2, 9])
    ),
    min_size=1,
    max_size=30,
)


@settings(deadline=None, max_examples=150)
@given(samples, st.integers(1, 6))
def test_each_trial_tree_node_uses_best_split_or_is_leaf(rows, min_node_size):
    *bins, labels, weights = np.array(rows).T
    bins, forest_settings = np.array(bins, np.uint8), ForestSettings(
        mtry=3, min_node_size=min_node_size
    )
    levels = list(
        grow_trees(
            bins, labels, weights[None], forest_settings, np.random.default_rng(0)
        )
    )
    predictions = sum_tree_predictions(levels, 1, bins)

    def compute_impurity(*subsets) -> Fraction:
        counts = [
            (int(weights[subset] @ labels[subset]), int(weights[subset].sum()))
            for subset in subsets
        ]
        return sum(Fraction(wins * (size - wins), size) for wins, size in counts)

    def split_rows(indices, feature, threshold):
        return (
            indices[bins[feature, indices] <= threshold],
            indices[bins[feature, indices] > threshold],
        )

    def check_subtree(depth, node, indices):
        level = levels[depth]
        candidate_splits = [
            split_rows(indices, feature, threshold)
            for feature in range(3)
            for threshold in range(7)
        ]
        valid_splits = [
            subsets
            for subsets in candidate_splits
            if min(weights[s].sum() for s in subsets) >= min_node_size
        ]
        min_impurity = min(
            compute_impurity(*subsets) for subsets in [[indices], *valid_splits]
        )
        assert level.is_split[node] == (min_impurity < compute_impurity(indices))
        if not level.is_split[node]:
            assert predictions[indices] == pytest.approx(
                np.average(labels[indices], weights=weights[indices])
            )
            return
        split_index = level.is_split[:node].sum()
        subsets = split_rows(
            indices, level.feature[split_index], level.cut[split_index]
        )
        assert compute_impurity(*subsets) == pytest.approx(min_impurity)
        for child, subset in enumerate(subsets, 2 * split_index):
            check_subtree(depth + 1, child, subset)

    check_subtree(0, 0, np.arange(len(rows)))
