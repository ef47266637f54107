"""Tests that the Jaccard join, vector range join and connected components match brute force."""

import random

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import lit

from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    reference_jaccard_pairs,
    random_words,
    build_shingles,
    reference_components,
)
from tests.support import assert_rows
from tipoff.core.workspace import Workspace
from tipoff.llm import embedding_dedup, jaccard_join
from tipoff.llm.blocks import TaskSizes
from tipoff.llm.components import connected_components
from tipoff.llm.embedding_dedup import find_near_duplicate_vectors
from tipoff.llm.jaccard_join import (
    JaccardSettings,
    find_near_duplicate_groups,
    find_similar_pairs,
)
from tipoff.llm.set_trie import SetTrie

SETS = st.lists(st.frozensets(st.integers(0, 9), min_size=1), min_size=1, max_size=12)


@settings(max_examples=300, deadline=None)
@given(SETS, SETS, st.sampled_from([30, 50, 80, 100]))
def test_set_trie_matches_brute_force(indexed_sets, probe_sets, percent):
    def to_arrays(sets):
        return [np.array(sorted(elements)) for elements in sets], np.array(
            list(map(len, sets))
        )

    matches = SetTrie(*to_arrays(indexed_sets)).matches(
        *to_arrays(probe_sets), percent, lambda *_: True
    )
    assert sorted(
        (n, *match) for n, *match_arrays in matches for match in zip(*match_arrays)
    ) == [
        (n, k, len(a & b))
        for n, a in enumerate(indexed_sets)
        for k, b in enumerate(probe_sets)
        if 100 * len(a & b) >= percent * len(a | b)
    ]


def test_connected_components_of_long_chain_and_star_graph(spark):
    chain = random.Random(6).sample(range(-200, 200), 400)
    edges = [
        *zip(chain, chain[1:]),
        *((5000, n) for n in range(1000, 1500)),
        (7000, 7000),
    ]
    expected = reference_components({node for edge in edges for node in edge}, edges)
    with Workspace(spark) as workspace:
        components_df = connected_components(
            spark.createDataFrame(edges * 2), workspace
        )
        assert_rows(
            components_df,
            [(node, root) for node, root in expected.items() if node != root],
        )


def make_near_duplicate_texts(rng: random.Random) -> list[str]:
    """Generate clusters in which each text is a small edit of an earlier one, so matches chain."""
    texts = []
    for length in (6, 12, 30, 60, 90):
        cluster = [random_words(rng, length)]
        for _ in range(45):
            words = list(rng.choice(cluster))
            position = rng.randrange(len(words) + 1)
            words[position : position + rng.randrange(2)] = random_words(
                rng, rng.randrange(3), 3
            )
            cluster.append(words)
        texts += map(" ".join, cluster)
    return texts


@pytest.mark.parametrize("size, percent", [(5, 80), (2, 60)])
def test_groups_and_pairs_match_brute_force_when_clusters_span_many_cells(
    spark, size, percent
):
    rng = random.Random(size)
    texts = [
        *make_near_duplicate_texts(rng),
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS,
        "ONE",
        "one one",
        "école École école",
    ]
    rows = list(zip(rng.sample(range(-500, 500), len(texts)), texts))
    shingle_sets = {doc_id: build_shingles(text, size) for doc_id, text in rows}
    docs = documents(spark, rows)
    small_cell_settings = JaccardSettings(
        size, percent, cell_shingles=500, sizes=TaskSizes(3000, 2000, 4)
    )

    components = reference_components(
        shingle_sets, reference_jaccard_pairs(shingle_sets, percent)
    )
    expected = [
        (doc_id, len(shingles), components[doc_id])
        for doc_id, shingles in shingle_sets.items()
    ]
    assert_rows(find_near_duplicate_groups(docs, small_cell_settings), expected)

    canonical_ids = {
        shingles: doc_id
        for doc_id, shingles in sorted(shingle_sets.items(), reverse=True)
        if shingles
    }
    expected_pairs = reference_jaccard_pairs(
        {doc_id: shingles for shingles, doc_id in canonical_ids.items()}, percent
    )
    pairs_df, duplicates_df = find_similar_pairs(docs, small_cell_settings)
    assert_rows(
        pairs_df, [(*pair, similarity) for pair, similarity in expected_pairs.items()]
    )
    assert_rows(
        duplicates_df,
        [
            (n, canonical_ids[shingles])
            for n, shingles in shingle_sets.items()
            if shingles and n != canonical_ids[shingles]
        ],
    )


def test_threshold_is_inclusive_and_edge_case_rows_are_handled(spark):
    long_text = " ".join(random_words(random.Random(7), 100_000))
    rows = [
        (1, "a b c d e f g h"),
        (2, "A b c d e f g h i"),
        (3, "x y a b c d e f g h"),
    ]
    rows += [
        (2, rows[1][1]),
        (None, rows[0][1]),
        (4, long_text),
        (5, f"{long_text} more"),
    ]
    docs = documents(spark, rows).withColumns(
        {n: lit("x") for n in ("block", "component_id")}
    )
    assert_rows(
        find_near_duplicate_groups(docs),
        [(1, 4, 1), (2, 5, 1), (2, 5, 1), (3, 6, 3), (None, 4, None)]
        + [(4, 99_996, 4), (5, 99_997, 4)],
    )
    assert find_near_duplicate_groups(documents(spark, [])).collect() == []


def test_large_cluster_is_connected_with_few_probes_per_set(spark, monkeypatch):
    rng, probe_counts = random.Random(8), []
    base = random_words(rng, 200)
    texts = [
        " ".join([*base[: n % 200], f"own{n}", *base[n % 200 + 1 :]])
        for n in range(3000)
    ]
    original_probe = jaccard_join._ShingleIndex.probe

    def probe_spy(index, probes_df, *args, **kwargs):
        probe_counts.append(probes_df.count())
        return original_probe(index, probes_df, *args, **kwargs)

    monkeypatch.setattr(jaccard_join._ShingleIndex, "probe", probe_spy)
    eighty_cell_settings = JaccardSettings(cell_shingles=10_000)
    groups_df = find_near_duplicate_groups(
        documents(spark, enumerate(texts)), eighty_cell_settings
    )
    assert_rows(groups_df.select("component_id").distinct(), [(0,)])
    assert sum(probe_counts) < 2 * len(texts)


def vectors(spark, rows, element_type="float"):
    return spark.createDataFrame(
        rows, f"vec_id bigint, embedding array<{element_type}>, label int"
    )


def assert_equals_brute_force(spark, points, threshold):
    rng = np.random.default_rng(0)
    n_rows = len(points)
    ids = rng.permutation(n_rows)
    labels = rng.integers(0, 2, n_rows)
    points = points.astype(np.float32)
    unit_vectors = points / np.linalg.norm(points.astype(float), axis=1, keepdims=True)
    adjacency = (unit_vectors @ unit_vectors.T >= threshold) & (
        labels[:, None] == labels
    )
    np.fill_diagonal(adjacency, False)
    roots = reference_components(
        ids.tolist(), ids[np.argwhere(np.triu(adjacency))].tolist()
    )
    vectors_df = vectors(
        spark, list(zip(ids.tolist(), points.tolist(), labels.tolist()))
    )
    degrees = dict(zip(ids.tolist(), adjacency.sum(axis=1).tolist()))
    assert_rows(
        find_near_duplicate_vectors(vectors_df, threshold, tile_rows=60),
        [(n, degrees[n], root, n == root) for n, root in roots.items()],
    )


@pytest.mark.parametrize("n_dims, threshold", [(3, 0.98), (32, 0.9)])
def test_range_join_matches_brute_force_across_cells_and_tiles(
    spark, n_dims, threshold
):
    rng = np.random.default_rng(n_dims)
    centers = rng.normal(size=(60, n_dims))[np.maximum(rng.integers(-30, 60, 1500), 0)]
    points = centers + rng.normal(0, 0.33, centers.shape)
    points[::10] = points[1]
    assert_equals_brute_force(spark, points, threshold)


def test_dense_cores_and_surrounding_vectors_match_brute_force(spark):
    rng = np.random.default_rng(5)
    centers = rng.normal(size=(8, 5))[rng.integers(0, 8, 1200)]
    points = centers + rng.normal(size=centers.shape) * rng.uniform(0, 0.4, (1200, 1))
    points[::7] = points[3::7][0]
    assert_equals_brute_force(spark, points, 0.98)


@pytest.fixture
def n_tiled(monkeypatch) -> list[int]:
    """Record the number of rows that each range join in the test assigns to tiles."""
    counts = []
    original_tiles = embedding_dedup._tiles

    def tiles_spy(*args):
        tiled_df = original_tiles(*args)
        counts.append(tiled_df.count())
        return tiled_df

    monkeypatch.setattr(embedding_dedup, "_tiles", tiles_spy)
    return counts


def test_dense_cluster_is_counted_without_pairwise_comparisons(spark, n_tiled):
    rng = np.random.default_rng(6)
    points = rng.normal(size=32) + rng.normal(0, 0.03, (20_000, 32))
    vectors_df = vectors(
        spark, [(n, point, 1) for n, point in enumerate(points.tolist())]
    )
    groups_df = (
        find_near_duplicate_vectors(vectors_df)
        .groupBy("n_links", "component_id")
        .count()
    )
    assert_rows(groups_df, [(19_999, 0, 20_000)])
    assert n_tiled == [0]


@pytest.mark.parametrize("n_dims, most_copies", [(8, 4), (768, 11)])
def test_pivots_are_used_only_when_they_reduce_replication(
    spark, n_tiled, n_dims, most_copies
):
    # Without pivots, a label with about 600 vectors is split into up to 11 chunks, and each vector
    # is replicated once per chunk.
    rng = np.random.default_rng(n_dims)
    points = rng.normal(size=(1200, n_dims))
    points[:200] = points[200:400] + rng.normal(0, 0.2, (200, n_dims))
    assert_equals_brute_force(spark, points, 0.98)
    assert n_tiled[0] <= most_copies * len(points)


def test_invalid_and_incompatible_vectors_have_no_matches(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [1.0, float("nan")],
        [float("-inf"), 1.0],
    ]
    unmatched_rows = [(n, vector, 1) for n, vector in enumerate(invalid_vectors * 2)]
    unmatched_rows += [
        (20, [1.0, 0.0], None),
        (21, [1.0, 0.0], None),
        (22, [1.0, 0.0], 2),
    ]
    unmatched_rows += [
        (23, [1.0, 0.0, 0.0], 1),
        (24, [-1.0, 0.0], 1),
        (None, [1.0, 0.0], 1),
    ]
    similar_rows = [(30, [1e300, 0.0], 1), (31, [1e-300, -0.0], 1)] + [
        (32, [5.0, 1.0], 1)
    ] * 2
    vectors_df = vectors(spark, unmatched_rows + similar_rows, "double").withColumn(
        "n_links", lit("x")
    )
    assert_rows(
        find_near_duplicate_vectors(vectors_df),
        [(n, 0, n, True) for n, *_ in unmatched_rows]
        + [(n, 3, 30, n == 30) for n, *_ in similar_rows],
    )
    assert find_near_duplicate_vectors(vectors(spark, [])).collect() == []
