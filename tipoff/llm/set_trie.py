"""A prefix tree over sorted sets for Jaccard similarity search."""

from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass, field
from itertools import pairwise

import numpy as np

from tipoff.llm.parts import lengths_to_offsets, unique_counts

# Memory budget in bytes for the membership matrix of each batch of probes.
_MEMBERSHIP_BYTES = 1 << 24


@dataclass(slots=True)
class _Node:
    """A run of elements shared by all sets in a subtree, with size bounds for pruning."""

    edge: np.ndarray
    members: np.ndarray
    smallest_size: int
    longest_rest: int
    children: list["_Node"] = field(default_factory=list)


def _common_prefix_length(left: np.ndarray, right: np.ndarray) -> int:
    min_length = min(len(left), len(right))
    return int(np.append(left[:min_length] != right[:min_length], True).argmax())


class SetTrie:
    """A path-compressed trie of `sets`, each sorted in ascending order.

    A set may omit elements that occur in no other set, but `sizes` must still count them.
    """

    def __init__(self, sets: Sequence[np.ndarray], sizes: np.ndarray):
        self._elements = unique_counts(np.concatenate(sets))[0]
        paths = [np.searchsorted(self._elements, elements) for elements in sets]
        order = np.array(
            sorted(range(len(sets)), key=lambda i: paths[i].astype(">u4").tobytes())
        )
        lengths = np.array([len(path) for path in paths])
        prefix_lengths = np.array(
            [_common_prefix_length(paths[a], paths[b]) for a, b in pairwise(order)], int
        )

        # Each node covers a range of sorted paths and branches after their longest common prefix.
        roots: list[_Node] = []
        stack = [(roots, 0, len(order), 0)]
        while stack:
            siblings, lo, hi, parent_depth = stack.pop()
            members = order[lo:hi]
            member_prefix_lengths = prefix_lengths[lo : hi - 1]
            depth = member_prefix_lengths.min(initial=lengths[members[0]])
            edge = paths[members[0]][parent_depth:depth]
            node = _Node(
                edge, members, sizes[members].min(), lengths[members].max() - depth
            )
            siblings.append(node)
            if len(members) > 1:
                boundaries = [
                    lo,
                    *(lo + 1 + np.flatnonzero(member_prefix_lengths == depth)),
                    hi,
                ]
                stack += [
                    (node.children, start, end, depth)
                    for start, end in pairwise(boundaries)
                ]
        self._root = roots[0]

    def matches(
        self,
        probes: Sequence[np.ndarray],
        sizes: np.ndarray,
        threshold_percent: int,
        candidate_filter: Callable[[np.ndarray, np.ndarray], np.ndarray],
    ) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
        """Yield (set index, probe indices, overlaps) for Jaccard similarity >= `threshold_percent`.

        Probes traverse the trie in batches, and each edge's overlap is computed once for its whole
        subtree. A probe is pruned from a subtree if its remaining elements cannot reach the
        threshold, or if `candidate_filter(probe_indices, members)` is false for it.
        """
        batch_size = max(1, _MEMBERSHIP_BYTES // len(self._elements))
        for offset in range(0, len(probes), batch_size):
            membership, count_remaining = self._membership(
                probes[offset : offset + batch_size]
            )
            probe_indices = np.arange(membership.shape[1])
            stack = [
                (
                    self._root,
                    probe_indices,
                    np.zeros_like(probe_indices),
                    count_remaining(probe_indices, -1),
                )
            ]
            while stack:
                node, active, overlaps, remaining = stack.pop()
                combined_sizes = sizes[offset + active] + node.smallest_size
                min_overlaps = -(
                    -threshold_percent * combined_sizes // (100 + threshold_percent)
                )
                max_overlaps = overlaps + np.minimum(
                    remaining, len(node.edge) + node.longest_rest
                )
                is_candidate = (max_overlaps >= min_overlaps) & candidate_filter(
                    offset + active, node.members
                )
                if not is_candidate.any():
                    continue
                active = active[is_candidate]
                overlaps = overlaps[is_candidate]
                remaining = remaining[is_candidate]
                if len(node.edge):
                    overlaps = overlaps + membership[node.edge].take(
                        active, axis=1
                    ).sum(axis=0)
                    remaining = count_remaining(active, node.edge[-1])
                is_candidate = (
                    overlaps + np.minimum(remaining, node.longest_rest)
                    >= min_overlaps[is_candidate]
                )
                if not is_candidate.any():
                    continue
                state = (
                    active[is_candidate],
                    overlaps[is_candidate],
                    remaining[is_candidate],
                )
                stack += [(child, *state) for child in node.children]
                if not node.children:
                    yield node.members[0], offset + active[is_candidate], overlaps[
                        is_candidate
                    ]

    def _membership(self, probes: Sequence[np.ndarray]) -> tuple[np.ndarray, Callable]:
        """Return an element-by-probe membership matrix and a function counting hits after a position."""
        n_elements = len(self._elements)
        elements = np.concatenate(probes)
        positions = np.searchsorted(self._elements, elements).clip(max=n_elements - 1)
        is_indexed = self._elements[positions] == elements
        probe_indices = np.repeat(
            np.arange(len(probes)), [len(probe) for probe in probes]
        )[is_indexed]
        membership = np.zeros((n_elements, len(probes)), bool)
        membership[positions[is_indexed], probe_indices] = True
        keys = probe_indices * n_elements + positions[is_indexed]
        ends = lengths_to_offsets(np.bincount(probe_indices, minlength=len(probes)))[1:]

        def count_remaining(active: np.ndarray, position: int) -> np.ndarray:
            return ends[active] - np.searchsorted(
                keys, active * n_elements + position, "right"
            )

        return membership, count_remaining
