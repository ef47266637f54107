"""Find the cells each set must still probe in a Jaccard join, without shuffling the sets.

As the corpus grows, texts built from the same boilerplate share prefix shingles with more and more
cells without matching any of their sets. A shared shingle therefore triggers a probe only if it
passes three exact filters: set size, the number of shingles remaining from that position, and the
Hamming distance between the parity sketches (`outline`).

The filters compare *group summaries*: aggregated bounds for the sets in one connected component
that contain a shingle. A summary uses the loosest bound of its sets, so it never prunes a true
match, and a large group needs only one row per cell.
"""

from pyspark.sql import DataFrame

from tipoff.core.parallel import repartition_by_key
from tipoff.core.relational import aggregate, allow_skew_join
from tipoff.core.workspace import Workspace
from tipoff.llm.shingle_sets import PARITY_SKETCH_WORDS

_TILE_KEY = ["shingle", "guest_chunk", "host_chunk"]
_BOUND_AGGREGATES = [
    "min(n_shingles) AS size",
    "max(largest_partner) AS largest_partner",
    "max(slack) AS slack",
    *(f"bit_and(outline[{i}]) AS in_all_{i}" for i in range(PARITY_SKETCH_WORDS)),
    *(f"bit_or(outline[{i}]) AS in_any_{i}" for i in range(PARITY_SKETCH_WORDS)),
]
_MIN_HAMMING_DISTANCE = " + ".join(
    f"bit_count((guest.in_all_{i} & ~host.in_any_{i}) | (host.in_all_{i} & ~guest.in_any_{i}))"
    for i in range(PARITY_SKETCH_WORDS)
)


def _find_cross_group_shingles(
    prefix_shingles: DataFrame, sets: DataFrame, threshold_percent: int, tile_rows: int
) -> DataFrame:
    """Return the rows for shingles that span multiple groups and cells, with their filter bounds.

    Sets match if `(100 + t) * overlap >= t * (size + other_size)`, where `t` is `threshold_percent`.
    The overlap is at most the number of shingles remaining from the first common one, which gives
    `largest_partner`. It is also at most `(n_shared + other_n_shared - hamming_distance) / 2`, so
    the two sets' combined `slack` must be at least `(100 + t) * hamming_distance`.
    """
    shingle_stats = aggregate(
        prefix_shingles.select("shingle", "cell", "group_id").distinct(),
        ["shingle"],
        "min(group_id) < max(group_id) AND min(cell) < max(cell) AS is_disputed",
        f"ceil(count(1) / {tile_rows}) AS n_chunks",
    )
    return (
        prefix_shingles.join(
            allow_skew_join(shingle_stats.where("is_disputed").drop("is_disputed")),
            "shingle",
        )
        .join(sets.select("set_id", "n_shingles", "n_shared", "outline"), "set_id")
        .selectExpr(
            "*",
            f"{100 + threshold_percent}L * (n_shared - place) div {threshold_percent} - n_shingles AS largest_partner",
            f"{100 + threshold_percent}L * n_shared - {2 * threshold_percent}L * n_shingles AS slack",
        )
    )


def _find_candidate_cells(
    cross_group_shingles: DataFrame, threshold_percent: int
) -> DataFrame:
    """Return every `host_cell` that may contain a match for each `shingle` and `group_id`.

    A shingle's group summaries are hashed into chunks, and each pair of chunks is joined as a
    separate tile. This spreads skewed shingles, which occur in many groups, across the cluster.
    """
    group_keys = ["shingle", "n_chunks", "group_id"]
    explode_chunks = "explode(sequence(0L, n_chunks - 1))"
    probe_bounds = aggregate(
        cross_group_shingles, group_keys, "max(cell) AS last_cell", *_BOUND_AGGREGATES
    ).selectExpr(
        "*",
        "pmod(xxhash64(group_id), n_chunks) AS guest_chunk",
        f"{explode_chunks} AS host_chunk",
    )
    index_bounds = aggregate(
        cross_group_shingles, [*group_keys, "cell"], *_BOUND_AGGREGATES
    ).selectExpr(
        "*",
        f"{explode_chunks} AS guest_chunk",
        "pmod(xxhash64(group_id, cell), n_chunks) AS host_chunk",
    )
    candidate_condition = f"""
        host.cell < guest.last_cell AND guest.group_id != host.group_id
        AND guest.size <= host.largest_partner AND host.size <= guest.largest_partner
        AND {100 + threshold_percent}L * ({_MIN_HAMMING_DISTANCE}) <= guest.slack + host.slack
    """
    candidate_pairs = (
        repartition_by_key(probe_bounds, *_TILE_KEY)
        .alias("guest")
        .join(repartition_by_key(index_bounds, *_TILE_KEY).alias("host"), _TILE_KEY)
        .where(candidate_condition)
        .selectExpr(
            "shingle",
            "guest.group_id",
            "host.cell AS host_cell",
            "host.size",
            "host.largest_partner",
        )
    )
    return aggregate(
        candidate_pairs,
        ["shingle", "group_id", "host_cell"],
        "min(size) AS smallest_host",
        "max(largest_partner) AS largest_guest",
    )


def visits_between_groups(
    prefix_shingles: DataFrame,
    sets: DataFrame,
    threshold_percent: int,
    tile_rows: int,
    workspace: Workspace,
) -> DataFrame:
    """Return each `set_id` and `weight` with every earlier `cell` where it may match another group.

    `prefix_shingles` has one row per `shingle` and position (`place`) in a set's prefix, with that
    set's `set_id`, `weight`, `cell` and `group_id`. `sets` has `n_shingles`, `n_shared` and `outline`
    for each `set_id`. Each tile compares about `tile_rows` group summaries per side.
    """
    cross_group_shingles = workspace.store(
        _find_cross_group_shingles(prefix_shingles, sets, threshold_percent, tile_rows)
    )
    if cross_group_shingles.isEmpty():
        return cross_group_shingles.select("set_id", "weight", "cell")
    probes = workspace.store(
        cross_group_shingles.join(
            allow_skew_join(
                _find_candidate_cells(cross_group_shingles, threshold_percent)
            ),
            ["shingle", "group_id"],
        )
        .where("host_cell < cell")
        .where("smallest_host <= largest_partner AND n_shingles <= largest_guest")
        .selectExpr("set_id", "weight", "host_cell AS cell")
        .distinct()
    )
    workspace.discard(cross_group_shingles)
    return probes
