"""Cluster near-duplicate embeddings using an exact range join.

On the unit sphere, a cosine threshold corresponds to a Euclidean distance, the *radius*. Each
vector's primary cell is the Voronoi cell of its nearest pivot. If two matching vectors are in
different cells, the segment between them crosses the boundary, so by the triangle inequality one
of them is within half the radius of it. Such vectors are replicated to the neighbouring cell, and
each cell is then joined independently.

Identical vectors are deduplicated before comparison. Vectors within half the radius of their pivot
form the cell's *core*. They all match each other, so they are only counted, and compared only with
outside vectors within the radius of the core. A tight cluster of near-duplicates therefore has
linear cost. Remaining large partitions are split into tiles of bounded size. Each tile emits one
count and one edge per vector rather than every matching pair.

More pivots give smaller cells but more replicas, and in high dimensions a vector is close to almost
every boundary. The replication rate is therefore estimated on a sample, and each label uses the
pivot count that minimizes its replication.
"""

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    array_compact,
    array_min,
    arrow_udf,
    ceil,
    coalesce,
    col,
    explode,
    expr,
    greatest,
    lit,
    posexplode,
    struct,
    when,
    xxhash64,
)

from tipoff.core.relational import aggregate, allow_skew_join
from tipoff.core.workspace import Workspace
from tipoff.llm.blocks import grouped
from tipoff.llm.components import UnionFind, connected_components
from tipoff.llm.parts import lists_of, lengths_to_offsets
from tipoff.llm.tasks import limit_arrow_batch_size

# Tolerance at every boundary, so rounding can cause an extra comparison but never a missed one.
_SLACK = 1e-6
_ROWS_AT_ONCE = 256

# Number of vectors sampled, in addition to the pivots, to estimate the replication rate.
_N_PROBES = 512
# Cell sizes are skewed, so planning scales the average size by this factor.
_HEADROOM = 1.25

_IS_COMPARABLE = """
    vec_id IS NOT NULL AND label IS NOT NULL AND exists(embedding, x -> x != 0)
    AND forall(embedding, x -> x IS NOT NULL AND abs(x) < double('Infinity'))
"""
_DIGEST = (
    "struct(xxhash64(label, embedding) AS high, xxhash64(1, embedding, label) AS low)"
)
_SPACE = ["label", "n_dims"]
_PART = [*_SPACE, "cell", "is_core"]
_STOPS = "array<struct<cell: bigint, distance: double>>"
_FOUND = "point bigint, first_id bigint, root_id bigint, n bigint"


def _to_scaled_matrix(vectors: pa.Array) -> np.ndarray:
    """Convert equal-length vectors to doubles, scaled by powers of two so no square overflows."""
    values = vectors.flatten().to_numpy().astype(np.float64).reshape(len(vectors), -1)
    return np.ldexp(values, -np.frexp(np.abs(values).max(axis=1, keepdims=True))[1])


def _l2_normalize(matrix: np.ndarray) -> np.ndarray:
    return matrix / np.linalg.norm(matrix, axis=1, keepdims=True)


def _pad_or_truncate(matrix: np.ndarray, n_dims: int) -> np.ndarray:
    return np.pad(matrix[:, :n_dims], [(0, 0), (0, max(0, n_dims - matrix.shape[1]))])


def _sample_unit_vectors(vectors: DataFrame, n_rows: int) -> np.ndarray:
    """Sample up to `n_rows` normalized vectors in random order, zero-padded to the longest."""
    sample = (
        vectors.orderBy(xxhash64("vec_id")).limit(n_rows).select("embedding").toArrow()
    )
    rows = [
        _l2_normalize(_to_scaled_matrix(sample[0].slice(i, 1).combine_chunks()))
        for i in range(len(sample))
    ]
    if not rows:
        return np.ones((1, 1))
    n_dims = max(map(np.size, rows))
    return np.vstack([_pad_or_truncate(row, n_dims) for row in rows])


def _choose_pivots(sample: np.ndarray, radius: float) -> np.ndarray:
    """Choose pivots by replacing each dense sample cluster with its centroid, largest first."""
    is_neighbour = 2 - 2 * sample @ sample.T < (2 * radius) ** 2 + _SLACK
    selected = []
    for index in np.argsort(-is_neighbour.sum(axis=1), kind="stable"):
        if not is_neighbour[index, selected].any():
            selected.append(index)
    return (
        is_neighbour[selected]
        @ sample
        / is_neighbour[selected].sum(axis=1, keepdims=True)
    )


def _assign_cells(
    points: np.ndarray, pivots: np.ndarray, n_pivots: np.ndarray, radius: float
) -> pa.ListArray:
    """Return each unit vector's primary cell, then its replica cells, among its first `n_pivots`."""
    sq_norms = np.square(pivots).sum(axis=1)
    sq_distances = np.maximum(1 + sq_norms - 2 * points @ pivots.T, 0)
    sq_distances[np.arange(len(pivots)) >= n_pivots[:, None]] = np.inf
    primary_cells = sq_distances.argmin(axis=1)
    pivot_distances = np.sqrt(
        np.maximum(
            sq_norms[primary_cells, None]
            + sq_norms
            - 2 * pivots[primary_cells] @ pivots.T,
            0,
        )
    )
    # Distance to a boundary = difference of squared distances / (2 * distance between the pivots).
    is_near = (
        sq_distances - sq_distances.min(axis=1, keepdims=True)
        <= radius * pivot_distances + _SLACK
    )
    rows, cells = np.nonzero(is_near)
    cells = cells[np.lexsort((cells != primary_cells[rows], rows))]
    assignments = pa.StructArray.from_arrays(
        [cells, np.sqrt(sq_distances[rows, cells])], ["cell", "distance"]
    )
    return lists_of(assignments, lengths_to_offsets(is_near.sum(axis=1)))


def _optimal_pivot_count(
    pivots: np.ndarray, probes: np.ndarray, radius: float, tile_rows: int
) -> Column:
    """Return the pivot count that minimizes rows shuffled to tiles, given a label's `n_vectors`."""
    candidates = []
    for n_pivots in np.unique(
        np.geomspace(1, len(pivots), 32).round().astype(int)
    ).tolist():
        assignments = _assign_cells(
            probes, pivots[:n_pivots], np.full(len(probes), n_pivots), radius
        )
        primary_distances = assignments.values.field("distance").to_numpy()[
            assignments.offsets.to_numpy()[:-1]
        ]
        non_core_rate = float(np.mean(primary_distances > radius / 2))
        replica_rate = len(assignments.values) / len(probes) - 1
        chunks_per_cell = col("n_vectors") * (_HEADROOM / n_pivots / tile_rows)
        primary_chunks, replica_chunks = (
            greatest(ceil(chunks_per_cell * rate), lit(1))
            for rate in (non_core_rate, replica_rate)
        )
        copies = (
            primary_chunks + replica_chunks - 1
        ) * non_core_rate + primary_chunks * replica_rate
        candidates.append(
            struct(copies.alias("copies"), lit(n_pivots).alias("n_pivots"))
        )
    return array_min(array(*candidates))["n_pivots"]


def _cell_assignments_column(
    spark: SparkSession, all_pivots: np.ndarray, radius: float
) -> Column:
    """Build a column listing each `cell` assigned to a row and the `distance` to its pivot.

    Any point is a valid pivot, so pivots are truncated or padded to match the row's dimension.
    """
    broadcast_pivots = spark.sparkContext.broadcast(all_pivots)

    def assign_batch(embeddings: pa.Array, n_pivots: pa.Array) -> pa.Array:
        lengths = embeddings.value_lengths().to_numpy()
        order = []
        assignments = []
        for n_dims in set(lengths):
            same_dim_rows = np.flatnonzero(lengths == n_dims)
            for rows in np.array_split(
                same_dim_rows, math.ceil(len(same_dim_rows) / _ROWS_AT_ONCE)
            ):
                points = _l2_normalize(_to_scaled_matrix(embeddings.take(rows)))
                pivot_counts = n_pivots.to_numpy()[rows]
                pivots = _pad_or_truncate(
                    broadcast_pivots.value[: pivot_counts.max()], n_dims
                )
                order.append(rows)
                assignments.append(_assign_cells(points, pivots, pivot_counts, radius))
        return pa.concat_arrays(assignments).take(np.concatenate(order).argsort())

    limit_arrow_batch_size(spark)
    return arrow_udf(assign_batch, _STOPS)("embedding", "n_pivots")


def _partition_points(points: DataFrame, radius: float) -> DataFrame:
    """Assign points to the core and non-core partitions of their cells.

    `resides` is true in a point's primary partition and false for its replicas.
    """
    assignment = col("stop")
    is_primary = col("place") == 0
    in_core = is_primary & (assignment.distance <= radius / 2 - _SLACK)
    near_core = assignment.distance <= radius / 2 + radius + _SLACK
    core_flags = array_compact(array(when(near_core, True), when(~in_core, False)))
    return (
        points.select("*", posexplode("stops").alias("place", "stop"))
        .withColumn("is_core", explode(core_flags))
        .withColumns(
            {
                "cell": assignment.cell,
                "resides": is_primary & (col("is_core") == in_core),
            }
        )
    )


def _get_core_edges(placed: DataFrame) -> DataFrame:
    """Compute the `_join_tile` output for each core's members without pairwise comparisons."""
    members = placed.where("is_core AND resides")
    core_stats = aggregate(
        members, _PART, "min(first_id) AS root_id", "sum(copies) AS n_rows"
    )
    matched = members.join(allow_skew_join(core_stats), _PART).where("n_rows > copies")
    return matched.selectExpr("point", "first_id", "root_id", "n_rows - copies AS n")


def _tiles(placed: DataFrame, tile_rows: int, workspace: Workspace) -> DataFrame:
    """Hash each partition's primary rows and replicas into separate chunks, paired into tiles.

    A tile pairs a `left` primary chunk with a `right` chunk, which is either a replica chunk or,
    outside a core, the same or a later primary chunk. Outside a core, the first replica chunk is
    added to the self-join tiles instead of getting its own. Chunk counts are computed without
    reading the vectors, and materialized so that Spark can decide whether to broadcast them.
    """
    chunk_counts = aggregate(
        placed,
        _PART,
        f"ceil(count_if(resides) / {tile_rows}) AS home_chunks",
        f"ceil(count_if(NOT resides) / {tile_rows}) AS guest_chunks",
    ).where("home_chunks > 0 AND (guest_chunks > 0 OR NOT is_core)")
    return (
        placed.join(workspace.store(chunk_counts), _PART)
        .selectExpr(
            "*",
            "IF(resides, pmod(digest.low, home_chunks),"
            " home_chunks + pmod(digest.low, guest_chunks)) AS chunk",
            "explode(sequence(IF(resides AND is_core, home_chunks, 0),"
            " home_chunks + IF(resides, guest_chunks, 0) - 1)) AS partner",
        )
        .where("is_core OR partner != home_chunks")
        .selectExpr(
            *_PART,
            "least(chunk, partner) AS left",
            "IF(is_core OR chunk != home_chunks, greatest(chunk, partner), partner) AS right",
            "chunk",
            "point",
            "first_id",
            "copies",
            "stops.cell AS cells",
            "embedding",
        )
    )


def _join_tile(tile: pa.Table, threshold: float) -> pa.Table:
    """Return the match count and local component root of each matched point in a tile."""
    tile = tile.sort_by(
        [("chunk", "ascending"), ("first_id", "ascending")]
    ).combine_chunks()
    cell, left, right = (tile[name][0].as_py() for name in ("cell", "left", "right"))
    chunks, copies, ids = (
        tile[name].to_numpy() for name in ("chunk", "copies", "first_id")
    )
    vectors = _to_scaled_matrix(tile["embedding"].chunk(0))
    cells = tile["cells"].to_numpy()
    norms = np.linalg.norm(vectors, axis=1)
    primary_cells = np.array([row_cells[0] for row_cells in cells])
    n_left = np.count_nonzero(chunks == left)
    right_start = np.count_nonzero(chunks < right)

    n_links = np.zeros(len(tile), np.int64)
    union_find = UnionFind(len(tile))
    for start in range(0, n_left, _ROWS_AT_ONCE):
        rows = slice(start, min(start + _ROWS_AT_ONCE, n_left))
        col_start = max(right_start, start)
        similarities = (
            vectors[rows]
            @ vectors[col_start:].T
            / np.outer(norms[rows], norms[col_start:])
        )
        is_match = np.triu(similarities >= threshold, start - col_start + 1)
        for row in start + np.flatnonzero(is_match.any(axis=1)):
            matches = col_start + np.flatnonzero(is_match[row - start])
            # Points replicated to each other's cells match twice; count only in the lower cell id.
            replica_cells = cells[row][1:]
            matches = matches[
                ~np.isin(primary_cells[matches], replica_cells[replica_cells < cell])
            ]
            n_links[row] += copies[matches].sum()
            n_links[matches] += copies[row]
            union_find.link(row, matches)
    columns = {
        "point": tile["point"],
        "first_id": ids,
        "root_id": ids[union_find.roots],
        "n": n_links,
    }
    return pa.table(columns).filter(n_links > 0)


def find_near_duplicate_vectors(
    embeddings: DataFrame,
    threshold: float = 0.98,
    max_pivots: int = 1024,
    tile_rows: int = 2048,
) -> DataFrame:
    """Match rows with the same `label` and an `embedding` cosine similarity of at least `threshold`.

    Returns each row's `vec_id`, `n_links` (the number of other rows it matches), `component_id`
    (the minimum id in its connected component) and `kept` (true for the row with that id).
    Similarities are computed in double precision. `max_pivots` and `tile_rows` control partitioning
    and do not affect the result. Runtime is quadratic, though distributed across many tasks, for a
    cluster too dispersed to form a core and for a label whose vectors are spread uniformly over
    hundreds of dimensions.

    A row has no matches if its id or label is null, or if its vector is null, zero, or has a null
    or non-finite component. Vectors of different dimensions never match. Duplicate rows match each
    other. Extra columns are ignored, and empty input returns no rows. The result is persisted to
    the shared directory.
    """
    if not -1 <= threshold <= 1:
        raise ValueError("threshold must be from -1 to 1")
    rows = embeddings.selectExpr("bigint(vec_id) AS vec_id", "label", "embedding")
    is_comparable = coalesce(expr(_IS_COMPARABLE), lit(False))
    vectors = rows.where(is_comparable).selectExpr("*", "size(embedding) AS n_dims")

    radius = math.sqrt(2 - 2 * threshold)
    sample = _sample_unit_vectors(vectors, max_pivots + _N_PROBES)
    n_candidates = min(max_pivots, math.ceil(len(sample) * 2 / 3))
    pivots = _choose_pivots(sample[:n_candidates], radius)
    probes = sample[min(n_candidates, len(sample) - 1) :]
    vector_counts = aggregate(
        vectors, _SPACE, "approx_count_distinct(xxhash64(embedding)) AS n_vectors"
    )
    n_pivots = _optimal_pivot_count(pivots, probes, radius, tile_rows).alias("n_pivots")
    distinct_vectors = aggregate(
        vectors, [*_SPACE, "embedding"], "min(vec_id) AS first_id", "count(1) AS copies"
    )
    with Workspace(embeddings.sparkSession) as workspace:
        points = workspace.store(
            distinct_vectors.join(
                workspace.store(vector_counts.select(*_SPACE, n_pivots)), _SPACE
            )
            .withColumn(
                "stops",
                _cell_assignments_column(embeddings.sparkSession, pivots, radius),
            )
            .selectExpr(
                "*", f"{_DIGEST} AS digest", "monotonically_increasing_id() AS point"
            )
        )
        partitioned_points = _partition_points(points, radius)
        tiles = grouped(
            _tiles(partitioned_points, tile_rows, workspace), *_PART, "left", "right"
        )
        tile_edges = tiles.applyInArrow(
            lambda tile: _join_tile(tile, threshold), _FOUND
        )
        edges = workspace.store(tile_edges.union(_get_core_edges(partitioned_points)))
        components = connected_components(
            edges.select("first_id", "root_id"), workspace
        )
        point_results = (
            points.join(aggregate(edges, ["point"], "sum(n) AS n"), "point", "left")
            .join(components.withColumnRenamed("node", "first_id"), "first_id", "left")
            .selectExpr(
                "digest",
                "copies - 1 + coalesce(n, 0) AS n_links",
                "coalesce(component_id, first_id) AS component_id",
            )
        )
        valid_rows = vectors.selectExpr("vec_id", f"{_DIGEST} AS digest").join(
            point_results, "digest"
        )
        invalid_rows = rows.where(~is_comparable).selectExpr("vec_id", "0L", "vec_id")
        result = valid_rows.drop("digest").union(invalid_rows)
        return workspace.keep(
            result.withColumn("kept", expr("vec_id <=> component_id"))
        )
