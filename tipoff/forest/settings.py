"""Random forest hyperparameters and the grid used to tune them."""

import itertools
import math
from dataclasses import dataclass

# Tuning grid: fraction of features considered per split, minimum node size, whether rows are
# sampled with replacement, and fraction of rows sampled per tree.
FEATURE_SHARES = (0.05, 0.15, 0.25, 0.333, 0.4)
MIN_NODE_SIZES = (1, 3, 5, 10)
REPLACEMENT = (True, False)
SAMPLE_FRACTIONS = (0.5, 0.63, 0.8)
TUNING_TREES = 1000

# The maximum depth that Spark ML's node IDs support, and its number of bins per feature.
MAX_DEPTH = 30
N_BINS = 32


@dataclass(frozen=True)
class ForestSettings:
    """Hyperparameters for training a random forest.

    `mtry` is the number of features considered per split, by default the square root of the
    feature count. A node becomes a leaf when it is pure, or when no split leaves at least
    `min_node_size` sampled rows in each child.
    """

    n_trees: int = 500
    mtry: int | None = None
    min_node_size: int = 10
    with_replacement: bool = True
    sample_fraction: float = 1.0
    seed: int = 2022

    def __post_init__(self):
        if (
            min(self.n_trees, self.min_node_size, 1 if self.mtry is None else self.mtry)
            < 1
        ):
            raise ValueError("n_trees, mtry and min_node_size must be at least 1")
        if not 0 < self.sample_fraction <= 1:
            raise ValueError("sample_fraction must be above 0 and at most 1")

    def features_per_split(self, n_features: int) -> int:
        """Return the effective `mtry`, capped at `n_features`."""
        return min(self.mtry or math.isqrt(n_features), n_features)


DEFAULT_SETTINGS = ForestSettings()


def settings_grid(n_features: int, n_trees: int = TUNING_TREES) -> list[ForestSettings]:
    """Return every combination in the tuning grid, with `mtry` varying fastest."""
    mtry_values = [max(1, math.floor(n_features * share)) for share in FEATURE_SHARES]
    return [
        ForestSettings(n_trees, mtry, min_node_size, with_replacement, sample_fraction)
        for sample_fraction, with_replacement, min_node_size, mtry in itertools.product(
            SAMPLE_FRACTIONS, REPLACEMENT, MIN_NODE_SIZES, mtry_values
        )
    ]
