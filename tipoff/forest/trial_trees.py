"""NumPy routines to train a batch of trees in one task and predict without storing the trees.

Training follows the same rules as Spark ML. Features are quantile-binned, and each split is
chosen from a histogram of wins and losses. All active nodes of a level are split together.
"""

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np

from tipoff.forest.settings import MAX_DEPTH, N_BINS, ForestSettings


class TreeLevel(NamedTuple):
    """The nodes at one depth, each with a `win_rate`, `is_split` flag and `size` in sampled rows.

    The k-th split routes a row to node 2k of the next level if the bin of its `feature` is at most
    `cut`, and to node 2k + 1 otherwise.
    """

    win_rate: np.ndarray
    is_split: np.ndarray
    feature: np.ndarray
    cut: np.ndarray
    size: np.ndarray


def _filter_nodes(node_mask, node, *columns):
    """Keep the rows of the nodes selected by `node_mask`, and reindex those nodes from 0."""
    if node_mask.all():
        return node, *columns
    rows = np.flatnonzero(node_mask.take(node))
    return (np.cumsum(node_mask) - 1).take(node.take(rows)), *(
        col.take(rows) for col in columns
    )


def _route_to_children(level: TreeLevel, bins, node, row) -> np.ndarray:
    row_bin = bins.take((level.feature * bins.shape[1]).take(node) + row)
    return 2 * node + (row_bin > level.cut.take(node))


def _find_best_splits(bins, candidates, min_size, node, row, label, weight):
    """Find the split with the largest variance reduction among each node's candidate features.

    Returns each node's feature, its bin threshold, and whether the gain is positive.
    """
    histogram = np.zeros((N_BINS, 2, candidates.size), np.float32)
    offset_in_bin = label * candidates.size + node
    for candidate_idx, features in enumerate(candidates.T):
        flat_idx = bins.take((features * bins.shape[1]).take(node) + row).astype(
            np.int64
        )
        flat_idx *= 2 * candidates.size
        flat_idx += offset_in_bin
        np.add.at(
            histogram.ravel()[candidate_idx * len(candidates) :], flat_idx, weight
        )
    for previous_bin, current_bin in zip(histogram, histogram[1:]):
        current_bin += previous_bin
    losses, wins = histogram.swapaxes(0, 1)
    n_left = losses + wins
    n_right = n_left[-1] - n_left
    gain = wins * losses[-1] - losses * wins[-1]
    gain *= np.minimum(n_left, n_right) >= min_size
    gain *= gain / np.maximum(n_left * n_right, 1)

    nodes = np.arange(len(candidates))
    best_candidate = gain.max(axis=0).reshape(candidates.T.shape).argmax(axis=0)
    gain = gain[:, best_candidate * len(nodes) + nodes]
    return candidates[nodes, best_candidate], gain.argmax(axis=0), gain.max(axis=0) > 0


def grow_trees(
    bins, labels, sample_counts, settings: ForestSettings, rng
) -> Iterator[TreeLevel]:
    """Grow a batch of trees breadth-first, yielding one level at a time.

    `sample_counts` has shape (n_trees, n_rows) and holds how often each tree samples each row.
    `bins` has shape (n_features, n_rows).
    """
    node, row = np.nonzero(sample_counts)
    samples = (node, row, labels.take(row), sample_counts[node, row].astype(np.float32))
    n_nodes = len(sample_counts)
    mtry = settings.features_per_split(len(bins))
    min_size = settings.min_node_size
    for depth in range(MAX_DEPTH + 1):
        node, _, label, weight = samples
        losses, wins = (
            np.bincount(2 * node + label, weight, 2 * n_nodes).reshape(-1, 2).T
        )
        is_split = (
            (losses * wins > 0) & (losses + wins >= 2 * min_size) & (depth < MAX_DEPTH)
        )
        samples = _filter_nodes(is_split, *samples)
        sort_keys = rng.integers(2**32, size=(is_split.sum(), len(bins))) << 16
        candidates = np.sort(sort_keys + np.arange(len(bins)))[:, :mtry] & 0xFFFF
        feature, cut, has_gain = _find_best_splits(bins, candidates, min_size, *samples)
        is_split[is_split] = has_gain
        level = TreeLevel(
            wins / (losses + wins),
            is_split,
            feature[has_gain],
            cut[has_gain],
            losses + wins,
        )
        yield level
        if not (n_nodes := 2 * has_gain.sum()):
            return
        node, row, label, weight = _filter_nodes(has_gain, *samples)
        samples = _route_to_children(level, bins, node, row), row, label, weight


def sum_tree_predictions(
    levels: Iterator[TreeLevel], n_trees: int, bins: np.ndarray
) -> np.ndarray:
    """Sum the leaf win rates across all trees for each column of `bins`."""
    totals = np.zeros(bins.shape[1])
    node, row = np.indices((n_trees, len(totals))).reshape(2, -1)
    for level in levels:
        if not level.is_split.all():
            totals += np.bincount(
                row, (level.win_rate * ~level.is_split).take(node), len(totals)
            )
        node, row = _filter_nodes(level.is_split, node, row)
        node = _route_to_children(level, bins, node, row)
    return totals
