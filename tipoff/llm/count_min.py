"""Distributed count-min sketch over a corpus. No machine holds more than one shard at a time.

Distinguishing one occurrence from two takes several counters per item, so the sketch grows with
the corpus and cannot be broadcast. Instead, each document block builds a sparse sketch containing
only the counters it updates. These are summed by shard (a range of counters), and each block gets
back the merged values of its own counters. This shuffles about two bytes per counter, and even an
item that occurs in every document is sent only once per block.

A very large corpus has so many shards that a block would send only a few bytes to each. In that
case, groups of blocks (the `team` column) pre-aggregate their sketches over wider ranges and are
then treated as single blocks. Each level of this tree aggregation multiplies the supported corpus
size by the fan-out, from about 70 GB of text with no intermediate level to 140 TB with one.
"""

import math
from collections.abc import Callable
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from pyspark.sql import DataFrame

from tipoff.llm.blocks import DEFAULT_SIZES, DocumentBlocks, TaskSizes, grouped
from tipoff.llm.parts import mixed, unique_counts

_SKETCH_SCHEMA = "block bigint, shard bigint, gaps binary, counts binary"
_RESPONSE_SCHEMA = "block bigint, shard bigint, counts binary"


def _pack(numbers: np.ndarray) -> bytes:
    """Downcast non-negative integers to the smallest dtype, then byte-shuffle and compress them."""
    downcast = numbers.astype(np.min_scalar_type(numbers.max()))
    byte_planes = downcast.view(np.uint8).reshape(-1, downcast.itemsize).T
    return bytes([downcast.itemsize]) + zstandard.compress(byte_planes.tobytes(), 1)


def _unpack(packed: bytes) -> np.ndarray:
    byte_planes = np.frombuffer(zstandard.decompress(packed[1:]), np.uint8).reshape(
        packed[0], -1
    )
    return np.stack(list(byte_planes), axis=1).view(f"u{packed[0]}").reshape(-1)


def _decode_counter_indices(sketches: pa.Table) -> list[np.ndarray]:
    """Decode each row's delta-encoded counter indices, relative to the start of its shard."""
    return [
        _unpack(deltas).cumsum(dtype=np.int64)
        for deltas in sketches["gaps"].to_pylist()
    ]


def _decode_counts(table: pa.Table) -> list[np.ndarray]:
    return list(map(_unpack, table["counts"].to_pylist()))


def _build_responses(sketches: pa.Table, counts) -> pa.Table:
    return sketches.select(["block", "shard"]).append_column(
        "counts", [list(map(_pack, counts))]
    )


def _fan_out_responses(sketches: pa.Table, replies: pa.Table) -> pa.Table:
    """Distribute a group's merged counts back to its member blocks."""
    row_indices = _decode_counter_indices(sketches)
    merged_indices = unique_counts(np.concatenate(row_indices))[0]
    counts = np.concatenate(_decode_counts(replies.sort_by("finer_shard")))
    return _build_responses(
        sketches,
        (counts[np.searchsorted(merged_indices, indices)] for indices in row_indices),
    )


class CountMinSketch:
    """Sketch of 64-bit hashes, with `depth` rows of `width` counters that saturate at `ceiling`."""

    def __init__(
        self,
        width: int,
        depth: int,
        ceiling: int = 2**16 - 1,
        sizes: TaskSizes = DEFAULT_SIZES,
    ):
        self.width = width
        self.depth = depth
        self.ceiling = ceiling
        single_level_size = math.ceil(depth * width / sizes.fan_out)
        self._shard_size = min(
            max(single_level_size, sizes.shard_counters), 4 * sizes.shard_counters
        )
        self.n_shards = math.ceil(depth * width / self._shard_size)
        self._n_relays = 0
        while sizes.fan_out ** (self._n_relays + 1) < self.n_shards:
            self._n_relays += 1
        self._team_size = math.ceil(self.n_shards ** (1 / (self._n_relays + 1)))

    def merged(
        self, blocks: DocumentBlocks, get_items: Callable[[pa.Table], np.ndarray]
    ) -> DataFrame:
        """Count items across all blocks and return the per-block responses used by `estimates`."""

        def sketch_block(block: pa.Table) -> pa.Table:
            indices_and_counts = unique_counts(self._counters_of(get_items(block)))
            return self._sketch(block["block"][0], *indices_and_counts, self._n_relays)

        return self._replies(
            blocks.apply(sketch_block, _SKETCH_SCHEMA), self._n_relays, blocks.min_tasks
        )

    def estimates(self, items: np.ndarray, replies: pa.Table) -> np.ndarray:
        """Estimate the corpus frequency of each item in a block.

        Estimates are capped at `ceiling` but otherwise never undercount. An item gets the same
        estimate in every block.
        """
        if len(items) == 0:
            return np.zeros(0, np.uint16)
        counter_indices = self._counters_of(items)
        counts = np.concatenate(
            _decode_counts(replies.sort_by("shard")), dtype=np.uint16
        )
        above_one = counts > 1
        positions = pc.index_in(
            counter_indices, pa.array(unique_counts(counter_indices)[0][above_one])
        )
        item_counts = (
            pa.array(counts[above_one]).take(positions).fill_null(1).to_numpy()
        )
        return item_counts.reshape(self.depth, -1).min(axis=0)

    def _counters_of(self, items: np.ndarray) -> np.ndarray:
        width = self.width
        row_indices = [
            (mixed(items, row) >> 8) % width + row * width for row in range(self.depth)
        ]
        return np.concatenate(row_indices).view(np.int64)

    def _span(self, n_levels: int) -> int:
        """Return the number of counters per shard when `n_levels` pre-aggregation levels remain."""
        return self._shard_size * self._team_size**n_levels

    def _sketch(
        self,
        block_id: pa.Scalar,
        counter_indices: np.ndarray,
        counts: np.ndarray,
        n_levels: int,
    ) -> pa.Table:
        """Build a sparse sketch with one row per shard: delta-encoded indices and their counts."""
        counts = np.minimum(counts, self.ceiling)
        shards, offsets = np.divmod(counter_indices, self._span(n_levels))
        starts = np.flatnonzero(np.diff(shards, prepend=-1))
        runs = [slice(*bounds) for bounds in pairwise([*starts, len(counter_indices)])]
        deltas = [_pack(np.diff(offsets[run], prepend=0)) for run in runs]
        return pa.table(
            {
                "block": pa.repeat(block_id, len(runs)),
                "shard": shards[starts],
                "gaps": pa.array(deltas, pa.binary()),
                "counts": pa.array([_pack(counts[run]) for run in runs], pa.binary()),
            }
        )

    def _replies(self, sketches: DataFrame, n_levels: int, min_tasks: int) -> DataFrame:
        group_by = partial(grouped, min_tasks=min_tasks)
        if n_levels == 0:
            shards = group_by(sketches, "shard")
            return shards.applyInArrow(
                lambda table: self._add_up(table), _RESPONSE_SCHEMA
            )

        def merge_group(group: pa.Table) -> pa.Table:
            offsets, inverse = np.unique(
                np.concatenate(_decode_counter_indices(group)), return_inverse=True
            )
            counts = np.bincount(inverse, np.concatenate(_decode_counts(group))).astype(
                np.int64
            )
            shard_start = group["shard"][0].as_py() * self._span(n_levels)
            return self._sketch(
                group["team"][0], shard_start + offsets, counts, n_levels - 1
            )

        group_size = self._team_size
        groups = group_by(
            sketches.selectExpr("*", f"block div {group_size} AS team"), "team", "shard"
        )
        group_sketches = groups.applyInArrow(merge_group, _SKETCH_SCHEMA)
        replies = self._replies(group_sketches, n_levels - 1, min_tasks).selectExpr(
            "block AS team",
            f"shard div {group_size} AS shard",
            "shard AS finer_shard",
            "counts",
        )
        return groups.cogroup(group_by(replies, "team", "shard")).applyInArrow(
            _fan_out_responses, _RESPONSE_SCHEMA
        )

    def _add_up(self, sketches: pa.Table) -> pa.Table:
        totals = np.zeros(min(self._shard_size, self.depth * self.width), np.uint16)
        row_indices = _decode_counter_indices(sketches)
        for indices, counts in zip(row_indices, _decode_counts(sketches)):
            totals[indices] = np.minimum(
                np.add(totals[indices], counts, dtype=np.uint32), self.ceiling
            )
        return _build_responses(sketches, (totals[indices] for indices in row_indices))
