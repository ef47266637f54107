"""NumPy routines to score a batch of rows with a batch of fitted trees in one task.

Input rows are passed as `bins`, an array of shape (n_features, n_rows).
"""

from collections.abc import Callable, Iterable
from typing import NamedTuple, Self

import numpy as np

from tipoff.forest.settings import N_BINS
from tipoff.forest.trial_trees import TreeLevel

_BIN_BITS = (N_BINS - 1).bit_length()

# Steps between removals of finished traversals, which stay at their leaf in the meantime.
_STRIDE = 4


class TreeBatch(NamedTuple):
    """A batch of trees trained together, with tree IDs in `numbers` and nodes in level order.

    Split nodes have a `feature` and a `cut`, and leaves have a `win_rate`. `shares` holds each
    feature's normalised impurity decrease, summed over the trees.
    """

    numbers: np.ndarray
    is_split: np.ndarray
    feature: np.ndarray
    cut: np.ndarray
    win_rate: np.ndarray
    shares: np.ndarray

    @classmethod
    def of(
        cls, tree_ids: np.ndarray, levels: Iterable[TreeLevel], n_features: int
    ) -> Self:
        """Build a batch from `levels` in the format yielded by `grow_trees`."""
        levels = list(levels)
        tree = np.arange(len(tree_ids))
        gains = np.zeros((len(tree_ids), n_features))
        for level, children in zip(levels, levels[1:]):
            gain = (
                children.size
                * (children.win_rate - level.win_rate[level.is_split].repeat(2)) ** 2
            )
            tree = tree[level.is_split].repeat(2)
            np.add.at(gains, (tree, level.feature.repeat(2)), gain)
        gains = gains[gains.any(axis=1)]
        importances = (gains / gains.sum(axis=1, keepdims=True)).sum(axis=0)
        nodes = TreeLevel(*map(np.concatenate, zip(*levels)))
        leaf_values = nodes.win_rate[~nodes.is_split]
        return cls(
            tree_ids, nodes.is_split, nodes.feature, nodes.cut, leaf_values, importances
        )

    def votes(self, bins: np.ndarray, vote_mask: np.ndarray) -> np.ndarray:
        """Sum each row's predictions over the trees for which `vote_mask[tree, row]` is true."""
        offsets, transitions, leaf_values = self._routes(bins.shape[1])
        root, row = map(np.ascontiguousarray, np.nonzero(vote_mask))
        leaf = self._leaves(
            transitions,
            lambda node, row: bins.take(offsets.take(node) + row),
            root,
            row,
        )
        return np.bincount(row, leaf_values.take(leaf), bins.shape[1])

    def changes(self, bins: np.ndarray, donor_bins: np.ndarray) -> np.ndarray:
        """Return the change in summed predictions from replacing each cell of `bins` on its own.

        Replacement values come from `donor_bins`. A tree is traversed again only from the first
        node at which the donor value takes a different branch.
        """
        offsets, transitions, leaf_values = self._routes(bins.shape[1])
        stacked_bins = np.stack([bins, donor_bins])
        deltas = np.zeros(bins.size)

        def get_permuted_bin(node, row, permuted_cell):
            cell = offsets.take(node) + row
            return stacked_bins.take(cell + (cell == permuted_cell) * bins.size)

        for root in range(len(self.numbers)):
            row, has_diverged, divergences = (
                np.arange(bins.shape[1]),
                np.zeros(bins.size, bool),
                [],
            )
            node, baseline_leaf = np.full((2, len(row)), root)
            while len(row):
                cell, transition = offsets.take(node) + row, transitions.take(node)
                node, donor_node = (
                    (transition + arr.take(cell)) >> _BIN_BITS for arr in stacked_bins
                )
                diverging = np.flatnonzero(
                    (node != donor_node) & ~has_diverged.take(cell)
                )
                divergences.append(
                    [arr.take(diverging) for arr in (donor_node, row, cell)]
                )
                has_diverged[cell.take(diverging)], baseline_leaf[row] = True, node
                active = np.flatnonzero(self.is_split.take(node))
                node, row = node.take(active), row.take(active)
            node, row, cell = map(np.concatenate, zip(*divergences))
            leaf = self._leaves(transitions, get_permuted_bin, node, row, cell)
            deltas[cell] += leaf_values.take(leaf) - leaf_values.take(
                baseline_leaf.take(row)
            )
        return deltas.reshape(bins.shape)

    def _routes(self, n_rows: int):
        """Build per-node lookup arrays: feature offsets into the bins, transitions and leaf values.

        A row's next node is `(transition + bin) >> _BIN_BITS`.
        """
        splits = np.flatnonzero(self.is_split)
        transitions = np.arange(len(self.is_split)) << _BIN_BITS
        offsets = np.zeros_like(transitions)
        leaf_values = np.zeros(len(transitions))
        right_child = len(self.numbers) + 2 * np.arange(len(splits)) + 1
        transitions[splits] = (right_child << _BIN_BITS) - 1 - self.cut
        offsets[splits] = self.feature.astype(np.int64) * n_rows
        leaf_values[np.flatnonzero(~self.is_split)] = self.win_rate
        return offsets, transitions, leaf_values

    def _leaves(
        self,
        transitions: np.ndarray,
        get_bin: Callable,
        node: np.ndarray,
        *args: np.ndarray,
    ):
        """Return the leaf reached from each `node`, branching on `get_bin(node, *args)`."""
        leaf, indices = node.copy(), np.arange(len(node))
        while len(node):
            for _ in range(_STRIDE):
                node = (transitions.take(node) + get_bin(node, *args)) >> _BIN_BITS
            if not (is_active := self.is_split.take(node)).all():
                leaf[indices], active = node, np.flatnonzero(is_active)
                node, indices, *args = (
                    arr.take(active) for arr in (node, indices, *args)
                )
        return leaf
