"""Exact Jaccard similarity join on word n-grams, using prefix trees (tries).

Identical shingle sets are deduplicated and identified by their smallest `doc_id`. Each set is
assigned to one *cell*, a bounded-size bucket that usually also holds its near duplicates and is
indexed as one trie. A set probes its own cell, then *visits* (probes remotely) the earlier cells
that share a shingle with its prefix. Cells of large clusters are ordered first, so an outlier is
shuffled to the cluster rather than the cluster to the outlier.

Finding connected components does not require every edge. The first pass visits only the earliest
cell of each prefix shingle, which connects most of a cluster. The second pass visits only cells
with sets that are not yet connected to the probing set, so the cost of a near-duplicate cluster is
linear in its size. Second-pass visits are pruned with exact bounds; see `set_visits`.
"""

import math
from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col

from tipoff.core.parallel import get_shuffle_partitions
from tipoff.core.relational import aggregate, allow_skew_join
from tipoff.core.workspace import Workspace
from tipoff.llm.blocks import DEFAULT_SIZES, TaskSizes, grouped
from tipoff.llm.components import UnionFind, connected_components
from tipoff.llm.set_trie import SetTrie
from tipoff.llm.set_visits import visits_between_groups
from tipoff.llm.shingle_sets import build_ordered_shingle_sets

# Fixed weight added to each set's shingle count, so that cells of tiny sets are also bounded.
_SET_OVERHEAD = 64

# Cells shrink to one partition's share of the total weight, but going below this only adds visits.
_MIN_CELL_SIZE = 1 << 14


@dataclass(frozen=True)
class JaccardSettings:
    """Join settings. Sets of `shingle_words`-grams match at a similarity of at least `percent`.

    The other fields limit the data held per task and do not affect the result.
    """

    shingle_words: int = 5
    percent: int = 80
    cell_shingles: int = 1 << 18
    sizes: TaskSizes = DEFAULT_SIZES
    tile_rows: int = 2048

    def __post_init__(self):
        if self.shingle_words < 1 or not 0 < self.percent <= 100:
            raise ValueError(
                "shingle_words must be at least 1, and percent from 1 to 100"
            )
        if min(self.cell_shingles, self.tile_rows) < 1:
            raise ValueError("cell_shingles and tile_rows must be at least 1")


DEFAULT_SETTINGS = JaccardSettings()


class _Cell:
    """The sets in one task. Residents (the cell's own sets) come first and make up the trie."""

    def __init__(self, rows: pa.Table):
        rows = rows.sort_by([("visits", "ascending"), ("set_id", "ascending")])
        shared = rows["shared"].combine_chunks()
        end_offsets = shared.value_lengths().to_numpy().cumsum()
        self._sets = np.split(shared.flatten().to_numpy(), end_offsets[:-1])
        self.ids = rows["set_id"].to_numpy()
        self.sizes = rows["n_shingles"].to_numpy()
        self.n_residents = len(rows) - rows["visits"].to_numpy().sum()

    def matches(self, percent: int, probe_filter: Callable):
        """Probe the trie with every set in the task. See `SetTrie.matches`."""
        if len(self.ids) > 1:
            trie = SetTrie(
                self._sets[: self.n_residents], self.sizes[: self.n_residents]
            )
            yield from trie.matches(self._sets, self.sizes, percent, probe_filter)


def _find_spanning_edges(rows: pa.Table, percent: int) -> pa.Table:
    """Return an edge from each set to the first resident of its component within this task."""
    cell = _Cell(rows)
    union_find = UnionFind(len(cell.ids))

    def not_yet_connected(probes: np.ndarray, members: np.ndarray) -> np.ndarray:
        roots = union_find.roots[members]
        return (union_find.roots[probes] != roots[0]) | (roots != roots[0]).any()

    for resident, probes, _ in cell.matches(percent, not_yet_connected):
        union_find.link(resident, probes)
    roots = cell.ids[union_find.roots]
    edges = pa.table({"set_id": cell.ids, "root_id": roots, "cell": rows["cell"]})
    return edges.filter(roots != cell.ids)


def _find_all_edges(rows: pa.Table, percent: int) -> pa.Table:
    """Return all edges to residents. Only the cell's first task emits edges between residents."""
    cell = _Cell(rows)
    first_probe = 0 if rows["shift"][0].as_py() == 0 else cell.n_residents

    def is_later_probe(probes: np.ndarray, members: np.ndarray) -> np.ndarray:
        return (probes >= first_probe) & (probes > members.min())

    edge_batches = [np.zeros((3, 0), np.int64)]
    for resident, probes, overlaps in cell.matches(percent, is_later_probe):
        edge_batches.append(
            np.stack([np.full_like(probes, resident), probes, overlaps])
        )
    left, right, overlaps = np.concatenate(edge_batches, axis=1)
    return pa.table(
        {
            "set_id": np.minimum(cell.ids[left], cell.ids[right]),
            "other_set_id": np.maximum(cell.ids[left], cell.ids[right]),
            "jaccard": overlaps / (cell.sizes[left] + cell.sizes[right] - overlaps),
        }
    )


class _ShingleIndex:
    """Materialized shingle sets, cell assignments and cross-cell postings for a corpus."""

    def __init__(
        self, docs: DataFrame, settings: JaccardSettings, workspace: Workspace
    ):
        self.settings = settings
        self._workspace = workspace
        self.sets = workspace.store(
            build_ordered_shingle_sets(
                docs, settings.shingle_words, settings.percent, settings.sizes
            )
        )
        self._linkable = self.sets.where("digest IS NOT NULL")
        distinct_sets = workspace.store(
            aggregate(
                self._linkable,
                ["digest", "anchor"],
                "min(doc_id) AS set_id",
                f"min(n_shared) + {_SET_OVERHEAD} AS weight",
            )
        )
        total_weight = distinct_sets.agg(F.sum("weight")).first()[0] or 0
        partition_weight = math.ceil(
            total_weight / get_shuffle_partitions(docs.sparkSession)
        )
        self._cell_weight = min(
            max(partition_weight, _MIN_CELL_SIZE), settings.cell_shingles
        )
        self._homes = workspace.store(self._assign_cells(distinct_sets))
        self.crossings = workspace.store(self._find_crossings())

    def _assign_cells(self, distinct_sets: DataFrame) -> DataFrame:
        """Cluster sets by anchor and hash each cluster into as many cells as its weight needs."""
        clusters = aggregate(
            distinct_sets, ["anchor"], "sum(weight) AS load", "count(1) AS n_sets"
        )
        salt = f"pmod(xxhash64(set_id), ceil(load / {self._cell_weight}))"
        rank = "shiftleft(-floor(log2(n_sets)), 56)"
        return distinct_sets.join(allow_skew_join(clusters), "anchor").selectExpr(
            "digest",
            "set_id",
            "weight",
            f"{rank} + shiftrightunsigned(xxhash64(anchor, {salt}), 8) AS cell",
        )

    def _find_crossings(self) -> DataFrame:
        """Return postings of prefix shingles that span multiple cells, with their `first_cell`."""
        prefixes = self._linkable.selectExpr("doc_id AS set_id", "n_indexed", "prefix")
        postings = (
            prefixes.join(self._homes, "set_id")
            .selectExpr("*", "posexplode(prefix) AS (place, shingle)")
            .select("shingle", "set_id", "weight", "cell", "place", "n_indexed")
        )
        shingle_stats = aggregate(
            postings,
            ["shingle"],
            "min(cell) AS first_cell",
            "min(cell) < max(cell) AND bool_or(place < n_indexed) AS crosses",
        )
        cross_cell_shingles = allow_skew_join(
            shingle_stats.where("crosses").drop("crosses")
        )
        return postings.drop("n_indexed").join(cross_cell_shingles, "shingle")

    def visits_between_groups(self, crossings: DataFrame) -> DataFrame:
        """Materialize the visits that may match sets with different `group_id`s in `crossings`."""
        sets = self._linkable.withColumnRenamed("doc_id", "set_id")
        return visits_between_groups(
            crossings,
            sets,
            self.settings.percent,
            self.settings.tile_rows,
            self._workspace,
        )

    def membership(self) -> DataFrame:
        """Return the `set_id` of each `doc_id` that may have a match."""
        set_ids = self._homes.select("digest", "set_id")
        return (
            self._linkable.select("doc_id", "digest")
            .join(set_ids, "digest")
            .drop("digest")
        )

    def probe(
        self, visits: DataFrame, func: Callable, schema: str, every_cell: bool
    ) -> DataFrame:
        """Apply `func` to the visited cells, or all cells, with visits in bounded-size batches."""
        batch_counts = aggregate(
            visits, ["cell"], f"ceil(sum(weight) / {self._cell_weight}) AS n_shifts"
        )
        remote_probes = visits.join(allow_skew_join(batch_counts), "cell").selectExpr(
            "set_id",
            "cell",
            "pmod(xxhash64(set_id), n_shifts) AS shift",
            "true AS visits",
        )
        residents = self._homes.join(
            batch_counts, "cell", "left" if every_cell else "inner"
        ).selectExpr(
            "set_id",
            "cell",
            "explode(sequence(0L, coalesce(n_shifts, 1) - 1)) AS shift",
            "false AS visits",
        )
        sets = self._linkable.selectExpr("doc_id AS set_id", "n_shingles", "shared")
        cells = grouped(
            residents.union(remote_probes).join(sets, "set_id"), "cell", "shift"
        )
        percent = self.settings.percent
        return cells.applyInArrow(lambda cell: func(cell, percent), schema)


def find_near_duplicate_groups(
    docs: DataFrame, settings: JaccardSettings = DEFAULT_SETTINGS
) -> DataFrame:
    """Return each row's `doc_id`, `n_shingles` and `component_id` (its component's smallest id).

    Text is tokenized on ASCII whitespace, with A to Z lowercased. A text shorter than one shingle
    becomes a single shingle. Null or blank texts have no shingles and match nothing. The same goes
    for rows with a null id, whose component is null. Rows with the same id are treated as one node.
    Texts are never truncated, other columns are ignored, and empty input returns no rows. The
    result is persisted to the shared directory.
    """
    schema = "set_id bigint, root_id bigint, cell bigint"
    with Workspace(docs.sparkSession) as workspace:
        index = _ShingleIndex(docs, settings, workspace)
        remote_postings = index.crossings.where("cell > first_cell")
        first_visits = remote_postings.selectExpr(
            "set_id", "weight", "first_cell AS cell"
        ).distinct()
        visits = workspace.store(first_visits)
        edges = workspace.store(
            index.probe(visits, _find_spanning_edges, schema, every_cell=True)
        )

        initial_groups = aggregate(
            edges, ["set_id"], "min_by(root_id, cell) AS group_id"
        )
        group_id = coalesce("group_id", "set_id")
        labelled = remote_postings.join(initial_groups, "set_id", "left").withColumn(
            "group_id", group_id
        )
        visits = index.visits_between_groups(workspace.store(labelled))
        if not visits.isEmpty():
            edges = edges.union(
                index.probe(visits, _find_spanning_edges, schema, every_cell=False)
            )

        components = connected_components(
            edges.drop("cell").union(index.membership()), workspace
        )
        return workspace.keep(
            index.sets.join(
                components.withColumnRenamed("node", "doc_id"), "doc_id", "left"
            ).selectExpr(
                "doc_id", "n_shingles", "coalesce(component_id, doc_id) AS component_id"
            )
        )


def find_similar_pairs(
    docs: DataFrame, settings: JaccardSettings = DEFAULT_SETTINGS
) -> tuple[DataFrame, DataFrame]:
    """Return all similar pairs of distinct sets, and the exact duplicates of each set.

    The first DataFrame has `set_id`, a larger `other_set_id` and their `jaccard`. The second has
    the `set_id` of each `doc_id` whose set equals an earlier document's. Texts are handled as in
    `find_near_duplicate_groups`, which is much cheaper when near-duplicate clusters are large.
    """
    schema = "set_id bigint, other_set_id bigint, jaccard double"
    with Workspace(docs.sparkSession) as workspace:
        index = _ShingleIndex(docs, settings, workspace)
        singletons = index.crossings.withColumn("group_id", col("set_id"))
        pairs = index.probe(
            index.visits_between_groups(singletons),
            _find_all_edges,
            schema,
            every_cell=True,
        )
        duplicates = index.membership().where("doc_id != set_id")
        return workspace.keep(pairs.where("set_id != other_set_id")), workspace.keep(
            duplicates
        )
