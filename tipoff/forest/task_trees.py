"""A tree-parallel random forest for samples on which Spark ML trains too slowly.

Spark ML shuffles a histogram from every partition for every node, and collects each node to the
driver. Deep trees on a large sample have millions of nodes, most with a few dozen rows. Here each
task trains whole trees by the same rules, and the model takes a few bytes per node. Training and
scoring run in Java, because numpy needs several passes over the rows where a loop needs one.
"""

import math
from collections import Counter
from collections.abc import Callable, Iterator
from functools import cached_property
from itertools import accumulate
from typing import Self

import numpy as np
import pyarrow as pa
from py4j.java_gateway import JavaObject
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf, call_function, lit, struct, xxhash64
from pyspark.sql.types import StructType

from tipoff.core.files import join_path
from tipoff.core.java_udf import java_broadcast, java_udf, map_in_java
from tipoff.core.parallel import get_core_count
from tipoff.forest.binned import bin_sample, assign_bins, draw, trees_per_batch
from tipoff.forest.points import TrainingSample
from tipoff.forest.settings import MAX_DEPTH, N_BINS, ForestSettings
from tipoff.forest.trial_trees import TreeLevel
from tipoff.forest.votes import TreeBatch

_TASKS_PER_CORE = 2
_BIN_BITS = (N_BINS - 1).bit_length()

# Each tree batch is serialized as one row of binary columns holding arrays of these dtypes.
_STORED_AS = TreeBatch("<i8", "?", "<u2", "u1", "<f8", "<f8")
_CLUMPS = ", ".join(f"{name} binary" for name in TreeBatch._fields)

# Input schema for training a batch in TreeLevels.java, and the dtypes of its per-level output.
_DRAWS = "numbers array<long>, generator binary, drawn binary, words binary, won binary"
_GROWN_AS = TreeLevel(">f8", "?", ">u2", "u1", ">f8")


def sample_count_cdf(settings: ForestSettings) -> list[float]:
    """Return the cumulative distribution of the number of times a tree samples a row."""
    rate = settings.sample_fraction
    poisson_pmf = (math.exp(-rate) * rate**k / math.factorial(k) for k in range(12))
    return list(accumulate(poisson_pmf)) if settings.with_replacement else [1 - rate]


def _compute_sample_counts(
    keys: np.ndarray, numbers: np.ndarray, settings: ForestSettings
) -> np.ndarray:
    """Compute how often each tree samples each key's rows, from a SplitMix64 hash of the pair."""
    seeds = (
        np.random.SeedSequence([settings.seed % 2**64, tree_id])
        for tree_id in numbers.tolist()
    )
    bits = keys.view(np.uint64) + np.stack(
        [seed.generate_state(1, np.uint64) for seed in seeds]
    )
    bits = (bits ^ (bits >> 30)) * 0xBF58476D1CE4E5B9
    bits = (bits ^ (bits >> 27)) * 0x94D049BB133111EB
    return np.searchsorted(sample_count_cdf(settings), bits / 2.0**64, side="right")


def _pack_bins(bins: np.ndarray) -> bytes:
    """Bit-pack `bins` (one row per feature) into rows of 64-bit words, several features each."""
    per_word = 64 // _BIN_BITS
    words = np.zeros((math.ceil(len(bins) / per_word), bins.shape[1]), np.int64)
    for feature, bin_ids in enumerate(bins):
        words[feature // per_word] |= (
            bin_ids.astype(np.int64) << feature % per_word * _BIN_BITS
        )
    return words.astype(">i8").tobytes()


def _tree_batches_to_arrow(clumps: list[TreeBatch]) -> pa.Table:
    columns = (
        [array.astype(dtype).tobytes() for array in arrays]
        for dtype, *arrays in zip(_STORED_AS, *clumps)
    )
    return pa.table(list(columns), TreeBatch._fields)


def _tree_batches_from_arrow(rows: pa.Table) -> list[TreeBatch]:
    batches = (
        TreeBatch(*map(np.frombuffer, row.values(), _STORED_AS))
        for row in rows.to_pylist()
    )
    return sorted(batches, key=lambda clump: clump.numbers[0])


def _serialize_for_java(clump: TreeBatch) -> bytes:
    header = np.array([len(clump.numbers), len(clump.cut)], ">i4")
    splits = clump.is_split, clump.feature.astype(">u2"), clump.cut
    return b"".join(
        array.tobytes() for array in (header, *splits, clump.win_rate.astype(">f8"))
    )


class TaskTrees:
    """Fitted trees and per-feature bin `edges`, which are broadcast to executors for scoring."""

    def __init__(
        self, spark: SparkSession, edges: list[np.ndarray], clumps: list[TreeBatch]
    ):
        self.spark = spark
        self.edges = edges
        self.clumps = clumps

    @classmethod
    def fit(
        cls, sample: TrainingSample, settings: ForestSettings, by_key: bool = False
    ) -> Self:
        """Train the trees on the broadcast sample. The result is independent of the task count.

        With `by_key`, rows with identical features are sampled together, in a way that `tally`
        can reproduce for out-of-bag predictions.
        """
        spark, (edges, binned) = sample.points.sparkSession, bin_sample(
            sample.points.toArrow()
        )
        sample_bc = spark.sparkContext.broadcast(binned)
        batch_size = trees_per_batch(binned, settings)

        def sample_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            data = sample_bc.value
            shared_cols = {
                "words": [_pack_bins(data.bins)],
                "won": [data.won.astype("u1").tobytes()],
            }
            for start in (
                start for batch in batches for start in batch["id"].to_pylist()
            ):
                tree_ids = np.arange(start, min(start + batch_size, settings.n_trees))
                rng = np.random.default_rng([settings.seed % 2**64, start])
                if by_key:
                    sample_counts = (
                        _compute_sample_counts(data.key, tree_ids, settings)
                        * data.copies
                    )
                else:
                    sample_counts = np.stack(
                        [draw(data.copies, settings, rng) for _ in tree_ids]
                    )
                if (has_rows := sample_counts.any(axis=1)).any():
                    state = rng.bit_generator.state["state"]
                    batch_cols = {
                        "numbers": [tree_ids[has_rows]],
                        "generator": [
                            state["state"].to_bytes(16) + state["inc"].to_bytes(16)
                        ],
                        "drawn": [sample_counts[has_rows].astype(">f4").tobytes()],
                    }
                    yield pa.record_batch(batch_cols | shared_cols)

        def serialize_trees(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for row in (row for batch in batches for row in batch.to_pylist()):
                levels = (
                    TreeLevel(*map(np.frombuffer, level, _GROWN_AS))
                    for level in row["levels"]
                )
                tree_batch = TreeBatch.of(np.array(row["numbers"]), levels, len(edges))
                yield from _tree_batches_to_arrow([tree_batch]).to_batches()

        udf_args = struct(
            "*",
            lit(len(edges)).alias("n_features"),
            lit(settings.features_per_split(len(edges))).alias("mtry"),
            lit(settings.min_node_size).alias("min_node_size"),
            lit(MAX_DEPTH).alias("max_depth"),
        )
        grow_udf = java_udf(spark, "tipoff.forest.TreeLevels", "array<array<binary>>")
        batch_starts_df = spark.range(
            0, settings.n_trees, batch_size, _TASKS_PER_CORE * get_core_count(spark)
        )
        levels_df = batch_starts_df.mapInArrow(sample_rows, _DRAWS).select(
            "numbers", call_function(grow_udf, udf_args).alias("levels")
        )
        tree_batches = _tree_batches_from_arrow(
            levels_df.mapInArrow(serialize_trees, _CLUMPS).toArrow()
        )
        sample_bc.destroy()
        return cls(spark, edges, tree_batches)

    @cached_property
    def _shared(self) -> Broadcast:
        return self.spark.sparkContext.broadcast(self.clumps)

    @cached_property
    def _shared_in_java(self) -> tuple[JavaObject, JavaObject]:
        edge_bytes = (
            feature_edges.astype(">f8").tobytes() for feature_edges in self.edges
        )
        tree_bytes = map(_serialize_for_java, self.clumps)
        return java_broadcast(self.spark, edge_bytes), java_broadcast(
            self.spark, tree_bytes
        )

    def chances(self, kept: DataFrame, name: str) -> DataFrame:
        """Replace the last column, a nullable feature array, with the mean prediction as `name`."""
        schema = StructType(kept.schema.fields[:-1]).add(name, "double")
        return map_in_java(
            kept, "tipoff.forest.TreeChances", schema, *self._shared_in_java
        )

    def tally(
        self, point: Column, oob_settings: ForestSettings | None = None
    ) -> Column:
        """Return a struct of the vote count (`n_votes`) and mean probability (`chance`).

        A null point gets no votes. For out-of-bag predictions, pass the settings of a `by_key` fit
        as `oob_settings`; only trees that did not sample the point will vote.
        """
        edges, trees_bc = self.edges, self._shared

        def aggregate_votes(points: pa.Array, keys: pa.Array) -> pa.Array:
            is_valid = points.is_valid().to_numpy(zero_copy_only=False)
            bins = assign_bins(points.drop_null(), edges)
            keys = keys.to_numpy()[is_valid]
            sums, (n_votes, total) = np.zeros((2, len(keys))), np.zeros(
                (2, len(points))
            )
            for tree_batch in trees_bc.value:
                if oob_settings:
                    vote_mask = (
                        _compute_sample_counts(keys, tree_batch.numbers, oob_settings)
                        == 0
                    )
                else:
                    vote_mask = np.ones((len(tree_batch.numbers), len(keys)), bool)
                sums[0] += vote_mask.sum(axis=0)
                sums[1] += tree_batch.votes(bins, vote_mask)
            n_votes[is_valid], total[is_valid] = sums
            probs = pa.array(total / np.maximum(n_votes, 1), mask=n_votes == 0)
            return pa.StructArray.from_arrays(
                [n_votes.astype("i4"), probs], ["n_votes", "chance"]
            )

        return arrow_udf(aggregate_votes, "n_votes int, chance double")(
            point, xxhash64(point)
        )

    def changes(self, point: Column, donor: Column) -> Column:
        """Return, per feature, the change in probability when only its value comes from `donor`."""
        edges, trees_bc = self.edges, self._shared

        def compute_deltas(points: pa.Array, donors: pa.Array) -> pa.Array:
            bins = assign_bins(points, edges)
            donor_bins = assign_bins(donors, edges)
            deltas = np.zeros(bins.shape)
            for tree_batch in trees_bc.value:
                deltas += tree_batch.changes(bins, donor_bins)
            deltas /= sum(len(tree_batch.numbers) for tree_batch in trees_bc.value)
            return pa.array(list(deltas.T), pa.list_(pa.float64()))

        return arrow_udf(compute_deltas, "array<double>")(point, donor)

    def impurity_shares(self) -> np.ndarray:
        """Return each feature's normalised impurity decrease, averaged over trees with a split."""
        importances = sum(tree_batch.shares for tree_batch in self.clumps)
        return importances / (importances.sum() or 1)

    def split_counts(self) -> Counter[int]:
        """Return the number of splits on each feature, keyed by feature index."""
        counts = sum(
            np.bincount(batch.feature, minlength=len(self.edges))
            for batch in self.clumps
        )
        return Counter(dict(enumerate(counts.tolist())))

    def save(self, folder: str) -> None:
        """Write the bin edges and tree batches as two Parquet tables in a new folder."""
        edges = pa.table(
            {"edges": pa.array([self.edges], pa.list_(pa.list_(pa.float64())))}
        )
        for name, table in (
            ("edges", edges),
            ("clumps", _tree_batches_to_arrow(self.clumps)),
        ):
            self.spark.createDataFrame(table).write.parquet(join_path(folder, name))

    @classmethod
    def load(cls, spark: SparkSession, folder: str) -> Self:
        """Load the trees written by `save`."""
        edges = spark.read.parquet(join_path(folder, "edges")).first().edges
        tree_batches = _tree_batches_from_arrow(
            spark.read.parquet(join_path(folder, "clumps")).toArrow()
        )
        return cls(spark, list(map(np.array, edges)), tree_batches)
