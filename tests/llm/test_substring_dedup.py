"""Tests that the count-min sketch never underestimates and substring deduplication is exact."""

import random
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.functions import col, lit

from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    random_words,
    duplicate_word_positions,
    split_words,
)
from tests.support import assert_rows, get_executed_plan
from tipoff.llm import queries
from tipoff.llm.blocks import DocumentBlocks, TaskSizes
from tipoff.llm.count_min import CountMinSketch
from tipoff.llm.parts import TextParts
from tipoff.llm.substring_dedup import remove_repeated_passages


def word_hashes(block: pa.Table) -> np.ndarray:
    words = TextParts.words(block["text"].combine_chunks())
    return words.fingerprints()[words.ids, 0]


@pytest.mark.parametrize(
    "width, fan_out, least_exact",
    [(50, 99, 0.0), (100_000, 99, 0.99), (100_000, 3, 0.99)],
)
def test_merged_sketches_never_underestimate(spark, width, fan_out, least_exact):
    rng = random.Random(5)
    texts = [" ".join(["hot"] * 9 + random_words(rng, 30, 4000)) for _ in range(100)]
    blocks = DocumentBlocks(documents(spark, enumerate(texts)), block_bytes=1000)
    sketch = CountMinSketch(
        width, depth=3, ceiling=500, sizes=TaskSizes(1000, width // 25, fan_out)
    )

    def estimate_word_counts(block: pa.Table, replies: pa.Table) -> pa.Table:
        words = " ".join(block["text"].to_pylist()).split()
        counts = sketch.estimates(word_hashes(block), replies)
        return pa.table({"word": words, "n": counts.tolist()})

    estimates_df = blocks.apply_with(
        sketch.merged(blocks, word_hashes),
        estimate_word_counts,
        "word string, n bigint",
    )
    estimates = estimates_df.distinct().collect()
    true_counts = Counter(" ".join(texts).split())
    assert len(estimates) == len(true_counts)
    assert all(min(true_counts[word], 500) <= n <= 500 for word, n in estimates)
    assert np.mean([n == true_counts[word] for word, n in estimates]) >= least_exact


@pytest.mark.parametrize("size, variety", [(1, 3000), (3, 12), (13, 2)])
def test_matches_brute_force_across_many_blocks_and_shards(spark, size, variety):
    rng = random.Random(size)
    passage = " ".join(random_words(rng, 20))
    texts = [*EDGE_CASE_TEXTS, *EDGE_CASE_TEXTS, "a " * 20_000]
    for _ in range(150):
        words = random_words(rng, rng.randrange(60), variety) + [
            passage
        ] * rng.randrange(3)
        rng.shuffle(words)
        texts.append("".join(word + rng.choice([" ", "\n", " \t "]) for word in words))
    rows = list(zip(rng.sample(range(-500, 500), len(texts)), texts))
    rows += rows[-5:]
    deduped_df = remove_repeated_passages(
        documents(spark, rows), size, TaskSizes(2000, 5000, 8)
    )

    actual = sorted(
        (
            r.doc_id,
            r.n_words,
            r.n_removed,
            [n for span in r.removed_spans for n in range(*span)],
        )
        + (split_words(r.text),)
        for r in deduped_df.collect()
    )
    assert actual == sorted(
        (doc_id, len(split_words(text)), len(removed), sorted(removed))
        + ([word for n, word in enumerate(split_words(text)) if n not in removed],)
        for (doc_id, text), removed in zip(rows, duplicate_word_positions(rows, size))
    )


def test_preserves_whitespace_nulls_and_extra_columns(spark):
    rows = [
        (1, " a b c\n"),
        (2, "x\n\ta b  c\ny z"),
        (3, None),
        (None, "a b c d"),
        (0, "b c"),
    ]
    docs = documents(spark, rows).withColumns(
        {"row": col("doc_id"), "block": lit("b"), "n_words": lit("x"), "a.b": lit(None)}
    )
    deduped_df = remove_repeated_passages(docs, window_words=3)
    assert_rows(
        deduped_df.select("row", "block", "text", "n_words", "`a.b`"),
        [
            (1, "b", " a b c\n", 3, None),
            (2, "b", "x\n\ty z", 6, None),
            (3, "b", None, 0, None),
            (None, "b", "d", 4, None),
            (0, "b", "b c", 2, None),
        ],
    )
    assert remove_repeated_passages(documents(spark, [])).collect() == []


def test_three_passes_reuse_one_text_shuffle(spark, one_league):
    plan = get_executed_plan(queries.repeated_passages(spark, one_league))
    assert plan.count("FileScan") == 1 and plan.count("ReusedExchange") == 2
