"""Tests that quotient filters are lossless and collocations match a pure-Python reference."""

import random
import re
from collections import Counter

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import lit

from tests.llm.corpus import EDGE_CASE_TEXTS, documents
from tests.support import assert_rows
from tipoff.core.settings import preferring
from tipoff.llm.collocations import score_phrases, top_collocations
from tipoff.llm.phrase_counts import CountingSizes, find_frequent_phrases
from tipoff.llm.quotient_filter import FingerprintCounts, NgramCodec, QuotientFilter


def build_filters(n_grams, codec: NgramCodec, shard_bits: int, weight: int = 1):
    words = np.array(n_grams, np.int64).reshape(-1, codec.n_words).T
    counts = FingerprintCounts.summed(
        codec.fingerprints(words), np.full(len(n_grams), weight)
    )
    return list(QuotientFilter.per_shard(counts, codec, shard_bits))


@settings(max_examples=300, deadline=None)
@given(
    st.data(),
    st.integers(2, 5),
    st.sampled_from([1, 3, 16, 21, 32, 33]),
    st.integers(0, 12),
)
def test_merged_filters_preserve_all_n_grams_and_counts(
    data, n_words, id_bits, shard_bits
):
    ids = st.sampled_from(
        data.draw(st.lists(st.integers(0, 2**id_bits - 1), min_size=1))
    )
    partitions = data.draw(st.lists(st.lists(st.tuples(*[ids] * n_words)), max_size=4))
    weight = data.draw(st.sampled_from([1, 300, 2**40]))
    codec = NgramCodec(n_words, id_bits)
    filters = [
        qf
        for partition in partitions
        for qf in build_filters(partition, codec, shard_bits, weight)
    ]
    actual = []
    for shard in {qf.shard for qf in filters}:
        merged = FingerprintCounts.merged(
            qf.counts(codec) for qf in filters if qf.shard == shard
        )
        actual += zip(
            map(tuple, codec.n_grams(merged.fingerprints).tolist()), merged.counts
        )
    expected = Counter(n_gram for partition in partitions for n_gram in partition)
    assert sorted(actual) == sorted(
        (n_gram, n * weight) for n_gram, n in expected.items()
    )


def test_fingerprints_differing_only_in_a_later_limb_are_not_merged():
    fingerprints = np.array([[7, 7, 7, 1, 7], [2, 1, 2, 9, 1]], np.uint64)
    summed = FingerprintCounts.summed(fingerprints, np.arange(1, 6))
    assert summed.fingerprints.T.tolist() == [[1, 9], [7, 1], [7, 2]]
    assert summed.counts.tolist() == [4, 7, 4]


def test_similar_n_grams_shard_evenly_and_use_fewer_bytes_than_raw_ids():
    filters = build_filters(
        [(5, n) for n in range(2**16)], NgramCodec(2, 16), shard_bits=4
    )
    assert [qf.size for qf in filters] == pytest.approx([2**12] * 16, rel=0.1)
    filter_buffers = [
        [qf.occupied, qf.run_ends, *qf.remainders, qf.repeated, qf.counters]
        for qf in filters
    ]
    assert (
        sum(len(buffer) for buffers in filter_buffers for buffer in buffers) / 2**16
        < 2.6
    )


def reference_counts(rows, max_words: int = 4) -> Counter:
    counts = Counter()
    for _, text, lang in rows:
        for segment in re.split(
            r"[.,;:!?\x0A-\x0D]", (text or "").encode().lower().decode()
        ):
            words = re.findall(r"[^\x20\x09]+", segment)
            for size in range(1, max_words + 1):
                for start in range(len(words) - size + 1):
                    counts[
                        "und" if lang is None else lang, *words[start : start + size]
                    ] += 1
    return counts


def reference_collocations(rows, top: int, min_count: int):
    counts = reference_counts(rows)
    candidates = [
        key for key, count in counts.items() if len(key) > 2 and count >= min_count
    ]
    for lang in {key[0] for key in candidates}:
        lang_candidates, scored = [key[1:] for key in candidates if key[0] == lang], []
        for words in lang_candidates:
            freq, phrase = counts[lang, *words], " ".join(words)
            containing_phrases = [
                w
                for w in lang_candidates
                if w != words and f" {phrase} " in f" {' '.join(w)} "
            ]
            if not any(
                100 * counts[lang, *longer] >= 80 * freq
                for longer in containing_phrases
            ):
                split_counts = [
                    (counts[lang, *words[:k]], counts[lang, *words[k:]])
                    for k in range(1, len(words))
                ]
                weakest_split = min(
                    split_counts, key=lambda split: 2_000_000 * freq // sum(split)
                )
                scored.append(
                    (
                        2_000_000 * freq // sum(weakest_split),
                        freq,
                        phrase,
                        weakest_split,
                    )
                )
        scored.sort(key=lambda row: (-row[0], -row[1], row[2].encode()))
        total_words = sum(
            count for key, count in counts.items() if key[0] == lang and len(key) == 2
        )
        for rank, (score, freq, phrase, weakest_split) in enumerate(scored[:top], 1):
            yield lang, rank, phrase, freq, *weakest_split, total_words, score


@pytest.fixture(scope="module")
def rows():
    """Build synthetic rows with collocations, a hot-key phrase, ties, edge cases and duplicates."""
    rng = random.Random(3)
    fragments = [
        "New York City",
        "new\tyork",
        "É clair",
        "é clair",
        "😀 ｚ",
        "ｚ 😀",
        "a a a",
        ".",
        "\n",
    ]
    fragments += [f"w{number}" for number in range(40)]
    texts = [" ".join(rng.choices(fragments, k=rng.randrange(200))) for _ in range(60)]
    texts += [
        *EDGE_CASE_TEXTS,
        "spam and eggs " * 3000,
        "tie one. tie two! untie 😀; ｚ untie," * 5,
    ]
    base_rows = [
        (n, text, rng.choice(["en", "de x", "", "und", None]))
        for n, text in enumerate(texts)
    ]
    return [*base_rows, *base_rows[60:] * 4, (None, "without an id " * 9, "en")]


@pytest.mark.parametrize(
    "sizes",
    [
        CountingSizes(),
        CountingSizes(shard_words=2000, fan_out_bits=2, broadcast_bytes=0),
    ],
    ids=["broadcast", "joined_and_merged_in_teams"],
)
def test_collocations_match_reference(spark, rows, sizes):
    docs = documents(spark, rows).withColumns(
        {name: lit(1) for name in ("n", "f", "block")}
    )
    result_df = top_collocations(docs, top=2000, min_count=4, sizes=sizes)
    assert result_df.dtypes == [
        (name, "string" if name in ("lang", "phrase") else "bigint")
        for name in ("lang", "rank", "phrase", "a", "l", "r", "n", "score")
    ]
    assert_rows(result_df, reference_collocations(rows, top=2000, min_count=4))


@pytest.mark.parametrize("top", [7, 60])
def test_keeps_top_phrases_when_a_language_spans_many_partitions(spark, rows, top):
    with preferring(spark, "spark.sql.adaptive.coalescePartitions.enabled", "false"):
        result_df = top_collocations(documents(spark, rows), top=top, min_count=3)
        assert_rows(result_df, reference_collocations(rows, top=top, min_count=3))


def test_long_phrases_in_a_very_long_text_are_counted_exactly(spark):
    rng = random.Random(4)
    passage = " ".join(f"w{rng.randrange(10**6)}" for _ in range(9000))
    rows = [(1, f"{passage} " * 31, "en")]
    result_df = find_frequent_phrases(documents(spark, rows), min_count=31, max_words=6)
    counts = reference_counts(rows, max_words=6).items()
    assert_rows(
        result_df,
        [("en", list(key[1:]), freq, 9000 * 31) for key, freq in counts if freq >= 31],
    )


def test_scores_are_exact_when_products_exceed_64_bits(spark):
    bigram_count = 2**62 - 1
    unigram_count = 2**62 + 12345
    counts = {
        "x": unigram_count,
        "y": unigram_count,
        "z": unigram_count,
        "x y": bigram_count,
        "y z": bigram_count,
        "x y z": 4 * bigram_count // 5,
    }
    rows = [("en", phrase.split(), freq, 2**63 - 1) for phrase, freq in counts.items()]
    phrases_df = spark.createDataFrame(
        rows, "lang string, words array<string>, f long, n long"
    )
    assert dict(score_phrases(phrases_df).select("phrase", "score").collect()) == {
        "x y": 999_999,
        "y z": 999_999,
        "x y z": 2_000_000 * counts["x y z"] // (bigram_count + unigram_count),
    }


@pytest.mark.parametrize(
    "rows", [[], [(1, None, None)], [(1, "too rare to count", "en")]]
)
def test_corpus_without_frequent_phrases_returns_no_rows(spark, rows):
    assert top_collocations(documents(spark, rows)).collect() == []
