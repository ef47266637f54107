"""Probability forests: regression trees on a 0/1 label, averaged to estimate a probability.

Spark ML fits small forests. For large forests, many groups and `tuning`, trees are distributed
across tasks that use the same algorithm. Fitted models are shipped to the executors, so scoring
is a projection.
"""

from tipoff.forest.model import Forest, fit_forest
from tipoff.forest.settings import DEFAULT_SETTINGS, ForestSettings, settings_grid

__all__ = [
    "DEFAULT_SETTINGS",
    "Forest",
    "ForestSettings",
    "fit_forest",
    "settings_grid",
]
