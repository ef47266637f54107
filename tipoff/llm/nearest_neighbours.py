"""Approximate nearest neighbour search by Euclidean distance over balanced posting lists.

Each distinct vector is assigned to the posting list of its nearest centroid, and boundary vectors
are replicated to adjacent lists. A query traverses the centroid graph and probes the lists whose
centroid distance is within a pruning ratio of the nearest centroid's. The ratio is calibrated by
measuring recall against brute-force search. See Chen et al., "SPANN", NeurIPS 2021.

Only the centroids are held in memory. Lists are cogrouped with their queries in bounded tiles, and
vectors are deduplicated before searching, so neither long lists nor hot vectors cause task skew.
"""

import logging
import math
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from itertools import chain
from typing import NamedTuple, Self

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, col, dense_rank, lit, struct, xxhash64

from tipoff.core.parallel import get_core_count, repartition_by_key
from tipoff.core.relational import aggregate
from tipoff.core.workspace import Workspace
from tipoff.llm.centroid_graph import (
    CentroidGraph,
    fit_balanced_centroids,
    squared_distances,
)
from tipoff.llm.tasks import limit_arrow_batch_size

log = logging.getLogger(__name__)

_IS_VALID_VECTOR = """
    vec_id IS NOT NULL AND exists(embedding, x -> x != 0)
    AND forall(embedding, x -> x IS NOT NULL AND abs(x) < double('Infinity'))
"""
_DIGEST = (
    "struct(xxhash64(embedding) AS high, xxhash64(size(embedding), embedding) AS low)"
)
_LIST_KEY = ["n_dims", "list"]
_TILE_KEY = [*_LIST_KEY, "page", "batch"]

_QUERIES_PER_BATCH = 256
_SAMPLES_PER_LIST = 12
_TILES_PER_TASK = 8


@dataclass(frozen=True)
class IndexSettings:
    """Configuration for building a vector index.

    Centroids are fitted on at most `max_sample_rows` vectors and `max_sample_values` components,
    with at least 12 vectors per centroid, which also bounds the broadcast size. A vector is
    assigned to up to `max_replicas` posting lists whose centroid distance is within
    `boundary_ratio` of the nearest. Recall is measured on `n_pilots` sample queries. A task
    compares `tile_rows` queries with `tile_rows` vectors at a time.
    """

    max_sample_rows: int = 50_000
    max_sample_values: int = 16_000_000
    max_replicas: int = 3
    boundary_ratio: float = 1.02
    n_pilots: int = 256
    tile_rows: int = 4096

    def __post_init__(self):
        if min(vars(self).values()) < 1:
            raise ValueError("every setting must be at least 1")


DEFAULT_INDEX_SETTINGS = IndexSettings()


class Calibration(NamedTuple):
    """A pruning `ratio`, its measured `recall`, and the fraction of lists it probes (`share`)."""

    ratio: float
    recall: float
    share: float


def _filter_valid_vectors(embeddings: DataFrame) -> DataFrame:
    valid_df = embeddings.selectExpr("bigint(vec_id) AS vec_id", "embedding").where(
        _IS_VALID_VECTOR
    )
    return valid_df.selectExpr("*", f"{_DIGEST} AS digest")


def _group_by_dimension(
    vectors: pa.Array | pa.ChunkedArray,
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Group vectors by dimension, yielding each group's row indices and float64 matrix."""
    if isinstance(vectors, pa.ChunkedArray):
        vectors = vectors.combine_chunks()
    lengths = vectors.value_lengths().to_numpy()
    for n_dims in np.unique(lengths):
        indices = np.flatnonzero(lengths == n_dims)
        yield indices, vectors.take(indices).flatten().to_numpy().astype(float).reshape(
            -1, n_dims
        )


def _sample_vectors(
    vectors: DataFrame, n_vectors: int, sample_size: int, seed: int
) -> pa.Table:
    """Sample up to `sample_size` vectors by hash, prefiltering to avoid sorting most rows."""
    sample_hash = xxhash64("first_id", lit(seed))
    candidates_df = vectors.where(
        (sample_hash / 2.0**64 + 0.5) * n_vectors <= 2 * sample_size + 100
    )
    return candidates_df.orderBy(sample_hash).limit(sample_size).toArrow()


def _exact_knn(
    queries: np.ndarray, vectors: np.ndarray, ids: np.ndarray, k: int
) -> list:
    """Return each query's `k` nearest neighbours as query index, vector index and distance arrays.

    A matrix product selects candidates, allowing for rounding error, and their distances are then
    recomputed directly. Ties are broken by smallest id.
    """
    results, k = [], min(k, len(vectors))
    with np.errstate(over="ignore", invalid="ignore"):
        shifted_vectors = vectors - vectors[0]
        origin = vectors[0]
        max_sq_norm = np.square(shifted_vectors).sum(axis=1).max()
        for start in range(0, len(queries), _QUERIES_PER_BATCH):
            shifted_queries = queries[start : start + _QUERIES_PER_BATCH] - origin
            approx_sq_distances = squared_distances(shifted_queries, shifted_vectors)
            tolerance = 1e-12 * (max_sq_norm + np.square(shifted_queries).sum(axis=1))
            thresholds = (
                np.partition(approx_sq_distances, k - 1, axis=1)[:, k - 1] + tolerance
            )
            for query_idx, is_candidate in enumerate(
                approx_sq_distances <= thresholds[:, None], start
            ):
                candidates = np.flatnonzero(is_candidate)
                distances = np.sqrt(
                    np.square(vectors[candidates] - queries[query_idx]).cumsum(axis=1)[
                        :, -1
                    ]
                )
                top_k = np.lexsort((ids[candidates], distances))[:k]
                results.append(
                    (
                        np.full(len(top_k), query_idx),
                        candidates[top_k],
                        distances[top_k],
                    )
                )
    return list(map(np.concatenate, zip(*results)))


def _assign_inverted_lists(
    graphs: Broadcast, select_lists: Callable[[CentroidGraph, np.ndarray], list]
) -> Column:
    """Assign each `embedding` to lists with `select_lists`. Dimensions with no graph use list 0."""

    def assign_lists(embeddings: pa.Array) -> pa.Array:
        assignments = [[0]] * len(embeddings)
        for indices, matrix in _group_by_dimension(embeddings):
            if graph := graphs.value.get(matrix.shape[1]):
                for row_idx, list_ids in zip(indices, select_lists(graph, matrix)):
                    assignments[row_idx] = list_ids
        return pa.array(assignments, pa.list_(pa.int32()))

    return arrow_udf(assign_lists, "array<int>")("embedding")


def _top_k_per_group(
    df: DataFrame, group_col: str, order_cols: list[str], k: int
) -> DataFrame:
    """Keep each group's top `k` by dense `rank`. Tasks drop the other rows before the shuffle."""
    rank = dense_rank().over(Window.partitionBy(group_col).orderBy(*order_cols))
    return df.withColumn("rank", rank).where(col("rank") <= k)


@dataclass(frozen=True)
class VectorIndex:
    """An index over `vec_id` and `embedding` rows, backed by tables in the shared folder.

    `vectors` holds each distinct vector with its smallest id (`first_id`) and its posting `lists`,
    primary list first. `members` maps every id to its `first_id`. `graphs` holds one centroid graph
    per vector dimension.
    """

    settings: IndexSettings
    graphs: Broadcast
    vectors: DataFrame
    members: DataFrame

    @classmethod
    def build(
        cls, embeddings: DataFrame, settings: IndexSettings = DEFAULT_INDEX_SETTINGS
    ) -> Self:
        """Build an index with about 2 * sqrt(n) posting lists for n vectors.

        Rows are dropped if their id is null, or their vector is null, zero, or has a null or
        non-finite component. Repeated ids are deduplicated, keeping one vector chosen by hash.
        Other columns are ignored. Empty input produces an index that returns no results.
        """
        spark = embeddings.sparkSession
        valid_df = _filter_valid_vectors(embeddings)
        limit_arrow_batch_size(spark)
        with Workspace(spark) as workspace:
            id_digests_df = workspace.store(
                aggregate(valid_df, ["vec_id"], "max(digest) AS digest")
            )
            first_ids_df = workspace.store(
                aggregate(id_digests_df, ["digest"], "min(vec_id) AS first_id")
            )
            deduplicated_df = aggregate(
                valid_df, ["digest"], "any_value(embedding) AS embedding"
            )
            distinct_df = workspace.store(
                deduplicated_df.join(first_ids_df, "digest").drop("digest")
            )
            graphs = spark.sparkContext.broadcast(_fit_graphs(distinct_df, settings))
            ratio = settings.boundary_ratio
            max_replicas = settings.max_replicas
            list_ids = _assign_inverted_lists(
                graphs,
                lambda graph, matrix: graph.lists_of(matrix, ratio, max_replicas),
            )
            vectors_df = workspace.keep(distinct_df.withColumn("lists", list_ids))
            members_df = workspace.keep(
                id_digests_df.join(first_ids_df, "digest").drop("digest")
            )
        return cls(settings, graphs, vectors_df, members_df)

    def _home_sizes(self) -> dict[int, np.ndarray]:
        """Count the vectors in each posting list of each graph, excluding replicas."""
        list_sizes = {
            n: np.zeros(len(graph.centroids), int)
            for n, graph in self.graphs.value.items()
        }
        primary_lists_df = self.vectors.selectExpr(
            "size(embedding) AS n_dims", "lists[0] AS list"
        )
        counts_df = (
            primary_lists_df.where(col("n_dims").isin(list(list_sizes)))
            .groupBy(*_LIST_KEY)
            .count()
        )
        for n_dims, list_id, count in counts_df.collect():
            list_sizes[n_dims][list_id] = count
        return list_sizes

    def _true_neighbours(self, sample_queries: dict[int, np.ndarray], k: int) -> list:
        """Return the `lists` of each query's `k` brute-force neighbours, excluding itself."""
        broadcast_queries = self.vectors.sparkSession.sparkContext.broadcast(
            sample_queries
        )
        tile_rows = self.settings.tile_rows

        def scan_partition(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for tile in chain.from_iterable(
                pa.table(b).to_batches(tile_rows) for b in batches
            ):
                for indices, matrix in _group_by_dimension(tile["embedding"]):
                    if (
                        queries := broadcast_queries.value.get(matrix.shape[1])
                    ) is not None:
                        candidates = tile.select(["first_id", "lists"]).take(indices)
                        query_idx, vector_idx, distances = _exact_knn(
                            queries, matrix, candidates[0].to_numpy(), k + 1
                        )
                        extra_cols = {
                            "score": distances,
                            "n_dims": np.full(len(query_idx), queries.shape[1]),
                        }
                        yield pa.record_batch(
                            {
                                **candidates.take(vector_idx).to_pydict(),
                                **extra_cols,
                                "row": query_idx,
                            }
                        )

        schema = "first_id bigint, lists array<bigint>, score double, n_dims bigint, row bigint"
        candidates_df = self.vectors.mapInArrow(scan_partition, schema)
        candidates_df = candidates_df.withColumn("pilot", struct("n_dims", "row"))
        nearest_df = _top_k_per_group(
            candidates_df, "pilot", ["score", "first_id"], k + 1
        ).where("rank > 1")
        return aggregate(nearest_df, ["pilot"], "collect_list(lists)").collect()

    def calibrate(self, k: int, recall: float) -> Calibration:
        """Find a pruning ratio that reaches the target `recall` at `k` on sample queries.

        The queries are sampled from the indexed vectors by hash.
        """
        if not 0 < recall <= 1:
            raise ValueError("recall must be above 0 and at most 1")
        graphs = self.graphs.value
        list_sizes = self._home_sizes()
        sample = _sample_vectors(
            self.vectors, self.vectors.count(), self.settings.n_pilots, seed=1
        )
        sample_queries = {
            m.shape[1]: m
            for _, m in _group_by_dimension(sample["embedding"])
            if m.shape[1] in graphs
        }
        ground_truth = self._true_neighbours(sample_queries, k)
        if not ground_truth:
            return Calibration(1.0, 1.0, 1.0)

        def evaluate_ratio(ratio: float) -> Calibration:
            hits, probed_fractions = [], []
            for (n_dims, query_idx), neighbours in ground_truth:
                query = sample_queries[n_dims][query_idx]
                probed_lists = set(
                    graphs[n_dims].lists_for(query, ratio, list_sizes[n_dims], k + 1)
                )
                hits += [
                    not probed_lists.isdisjoint(list_ids) for list_ids in neighbours
                ]
                probed_fractions.append(len(probed_lists) / len(list_sizes[n_dims]))
            return Calibration(
                ratio, float(np.mean(hits)), float(np.mean(probed_fractions))
            )

        lower_bound, best = 1.0, evaluate_ratio(1.125)
        while best.recall < recall and best.ratio < 1e100:
            lower_bound = best.ratio
            best = evaluate_ratio(best.ratio**2)
        for _ in range(4):
            midpoint = evaluate_ratio(math.sqrt(lower_bound * best.ratio))
            if midpoint.recall >= recall:
                best = midpoint
            else:
                lower_bound = midpoint.ratio
        log.info(
            "pruning ratio %.3f: recall %.3f, from a share of %.3f of the lists", *best
        )
        return best

    def search(self, queries: DataFrame, k: int, ratio: float) -> DataFrame:
        """Find each query's `k` nearest ids, excluding its own, in the lists selected by `ratio`.

        `queries` are filtered and deduplicated by id as in `build`. Returns `query_id`, a 1-based
        `rank`, `vec_id` and `score`, the exact distance in double precision; ties are broken by
        smallest id. A query gets fewer rows only if too few vectors share its dimension. The result
        is stored in the shared folder.
        """
        if k < 1 or ratio < 1:
            raise ValueError("count and ratio must be at least 1")
        list_sizes = self._home_sizes()
        k_with_self = k + 1

        def select_lists(graph: CentroidGraph, matrix: np.ndarray) -> list:
            return [
                graph.lists_for(query, ratio, list_sizes[len(query)], k_with_self)
                for query in matrix
            ]

        valid_df = aggregate(
            _filter_valid_vectors(queries),
            ["vec_id"],
            "max_by(embedding, digest) AS embedding",
        )
        valid_df = repartition_by_key(valid_df, "vec_id").withColumnRenamed(
            "vec_id", "query_id"
        )
        with Workspace(queries.sparkSession) as workspace:
            probes_df = workspace.store(
                valid_df.withColumn(
                    "lists", _assign_inverted_lists(self.graphs, select_lists)
                )
            )
            candidates_df = self._search_tiles(probes_df, k_with_self, workspace)
            ranked_df = _top_k_per_group(
                candidates_df, "query_id", ["score", "first_id"], k_with_self
            )
            nearest_df = workspace.store(ranked_df.drop("rank").distinct())
            # Ties are broken by smallest id, so only a vector's first k + 1 duplicates can qualify.
            top_members_df = _top_k_per_group(
                self.members, "first_id", ["vec_id"], k_with_self
            ).drop("rank")
            neighbours_df = nearest_df.join(
                workspace.store(top_members_df), "first_id"
            ).where("vec_id != query_id")
            results_df = _top_k_per_group(
                neighbours_df, "query_id", ["score", "vec_id"], k
            )
            return workspace.keep(
                results_df.select("query_id", "rank", "vec_id", "score")
            )

    def _search_tiles(
        self, probes_df: DataFrame, k: int, workspace: Workspace
    ) -> DataFrame:
        """Split each list into pages and its queries into batches, then search every pair."""
        tile_rows = self.settings.tile_rows
        queries_df, postings_df = (
            df.selectExpr("*", "size(embedding) AS n_dims", "explode(lists) AS list")
            for df in (probes_df, self.vectors)
        )
        tile_plan_df = workspace.store(
            aggregate(queries_df, _LIST_KEY, "count(1) AS n_asked")
            .join(aggregate(postings_df, _LIST_KEY, "count(1) AS n_filed"), _LIST_KEY)
            .selectExpr(
                *_LIST_KEY,
                f"ceil(n_asked / {tile_rows}) AS n_batch",
                f"ceil(n_filed / {tile_rows}) AS n_page",
                "n_asked * n_page + n_filed * n_batch AS n_rows",
            )
        )
        n_rows = tile_plan_df.agg(F.sum("n_rows")).first()[0] or 0
        n_tasks = max(
            2 * get_core_count(workspace.spark),
            n_rows // (2 * tile_rows * _TILES_PER_TASK),
        )

        def group_by_tile(df: DataFrame, id_col: str, salt_col: str, replica_col: str):
            tiled_df = df.join(tile_plan_df, _LIST_KEY).selectExpr(
                "*",
                f"pmod(xxhash64({id_col}), n_{salt_col}) AS {salt_col}",
                f"explode(sequence(0L, n_{replica_col} - 1)) AS {replica_col}",
            )
            tiled_df = tiled_df.select(*_TILE_KEY, id_col, "embedding")
            return tiled_df.repartition(n_tasks, *_TILE_KEY).groupBy(*_TILE_KEY)

        def search_tile(batch: pa.Table, page: pa.Table) -> pa.Table:
            query_idx = np.zeros(0, int)
            vector_idx = np.zeros(0, int)
            distances = np.zeros(0)
            if len(batch) and len(page):
                [(_, queries)], [(_, vectors)] = (
                    _group_by_dimension(table["embedding"]) for table in (batch, page)
                )
                query_idx, vector_idx, distances = _exact_knn(
                    queries, vectors, page["first_id"].to_numpy(), k
                )
            ids = {
                "query_id": batch["query_id"].take(query_idx),
                "first_id": page["first_id"].take(vector_idx),
            }
            return pa.table({**ids, "score": distances})

        tiles = group_by_tile(queries_df, "query_id", "batch", "page").cogroup(
            group_by_tile(postings_df, "first_id", "page", "batch")
        )
        return tiles.applyInArrow(
            search_tile, "query_id bigint, first_id bigint, score double"
        )


def _fit_graphs(
    distinct_df: DataFrame, settings: IndexSettings
) -> dict[int, CentroidGraph]:
    """Fit a centroid graph for each vector dimension present in a bounded sample."""
    n_vectors, max_dims = aggregate(
        distinct_df, [], "count(1)", "max(size(embedding))"
    ).first()
    sample_size = min(
        settings.max_sample_rows, settings.max_sample_values // (max_dims or 1)
    )
    sample = _sample_vectors(distinct_df, n_vectors, sample_size, seed=0)
    graphs = {}
    for _, matrix in _group_by_dimension(sample["embedding"]):
        target_n_lists = 2 * math.isqrt(n_vectors * len(matrix) // len(sample))
        n_lists = max(1, min(target_n_lists, len(matrix) // _SAMPLES_PER_LIST))
        graphs[matrix.shape[1]] = CentroidGraph(fit_balanced_centroids(matrix, n_lists))
    return graphs


def find_nearest_neighbours(
    embeddings: DataFrame,
    queries: DataFrame,
    k: int = 10,
    recall: float = 0.98,
    settings: IndexSettings = DEFAULT_INDEX_SETTINGS,
) -> DataFrame:
    """Index `embeddings` and find each query's `k` nearest neighbours at the target `recall`.

    See `VectorIndex.build` and `VectorIndex.search` for the schemas and the handling of invalid or
    duplicate rows.
    """
    index = VectorIndex.build(embeddings, settings)
    return index.search(queries, k, index.calibrate(k, recall).ratio)
