"""Tests that Jaccard join pruning keeps all similar pairs and limits probes on boilerplate."""

import random

import numpy as np
from hypothesis import given
from hypothesis import strategies as st

from tests.llm.corpus import (
    documents,
    reference_jaccard_pairs,
    build_shingles,
    reference_components,
)
from tests.support import assert_rows
from tipoff.llm import jaccard_join
from tipoff.llm.jaccard_join import (
    JaccardSettings,
    find_near_duplicate_groups,
    find_similar_pairs,
)
from tipoff.llm.shingle_sets import compute_parity_sketch

HASHES = st.frozensets(st.integers(0, 2000) | st.integers(0, 2**59 - 1))


@given(HASHES, HASHES, HASHES)
def test_parity_sketch_hamming_distance_is_at_most_symmetric_difference(
    common, left, right
):
    hash_sets = common | left, common | right
    left_sketch, right_sketch = (
        compute_parity_sketch(np.array(list(hashes), np.int64)) for hashes in hash_sets
    )
    assert np.bitwise_count((left_sketch ^ right_sketch).view(np.uint64)).sum() <= len(
        hash_sets[0] ^ hash_sets[1]
    )


def make_boilerplate_texts(rng: random.Random, n_texts: int) -> list[str]:
    """Generate texts of 8 sentences each, sampled in random order from a shared pool of 30."""
    sentences = [" ".join(f"s{n}w{k}" for k in range(12)) for n in range(30)]
    return [" ".join(rng.sample(sentences, 8)) for _ in range(n_texts)]


def test_boilerplate_needs_few_index_probes_per_text(spark, monkeypatch):
    texts, probe_counts, original_probe = (
        make_boilerplate_texts(random.Random(1), 1000),
        [],
        jaccard_join._ShingleIndex.probe,
    )
    texts += [text.partition(" ")[2] for text in texts[:50]]

    def spy_on_probe(index, visits, *args, **kwargs):
        probe_counts.append(visits.count())
        return original_probe(index, visits, *args, **kwargs)

    monkeypatch.setattr(jaccard_join._ShingleIndex, "probe", spy_on_probe)
    shingle_sets = {n: build_shingles(text, 5) for n, text in enumerate(texts)}
    components = reference_components(
        shingle_sets, reference_jaccard_pairs(shingle_sets, 80)
    )
    assert_rows(
        find_near_duplicate_groups(documents(spark, enumerate(texts))),
        [(n, len(shingles), components[n]) for n, shingles in shingle_sets.items()],
    )
    first_count, *later_counts = probe_counts
    assert first_count < 8 * len(texts) and sum(later_counts) < len(texts) / 10


def test_finds_pairs_at_exact_threshold_with_small_tiles(spark):
    # Sliding windows over one text: many are nested, with similarity exactly at the threshold.
    words = [f"w{n}" for n in range(60)]
    lengths = 20, 24, 29
    texts = [" ".join(words[start : start + n]) for start in range(30) for n in lengths]
    expected = reference_jaccard_pairs(
        {n: build_shingles(text, 5) for n, text in enumerate(texts)}, 80
    )
    assert 0.8 in expected.values()

    small_tile_settings = JaccardSettings(cell_shingles=100, tile_rows=3)
    pairs_df, _ = find_similar_pairs(
        documents(spark, enumerate(texts)), small_tile_settings
    )
    assert_rows(
        pairs_df, [(*pair, similarity) for pair, similarity in expected.items()]
    )
