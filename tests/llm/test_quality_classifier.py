"""Tests that the quality classifier uses only text features and generalises to unseen texts."""

from dataclasses import replace

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
import xxhash
from pyspark.sql.functions import lit

from tests.llm.corpus import EDGE_CASE_TEXTS, documents, read_parquet_rows, split_words
from tests.support import assert_rows, collect_sorted_rows
from tipoff.llm import queries
from tipoff.llm.parts import mixed, window_hashes
from tipoff.llm.quality_classifier import (
    ClassifierSettings,
    QualityClassifier,
    fit_quality_classifier,
    sample_training_rows,
)

FAST_SETTINGS = ClassifierSettings(bucket_bits=12, steps=500)


def labels(spark, rows):
    return spark.createDataFrame(rows, "doc_id bigint, quality int")


@pytest.fixture(scope="module")
def scores(spark, ten_leagues):
    return collect_sorted_rows(queries.quality_scores(spark, ten_leagues))


def test_held_out_accuracy(scores, ten_leagues):
    true_labels = {
        row["doc_id"]: row["quality"]
        for row in read_parquet_rows(ten_leagues, "labels")
    }
    held_out_pairs = [
        (true_labels.get(n), predicted)
        for n, held_out, _, predicted in scores
        if held_out
    ]
    for label in (0, 1):
        assert (
            np.mean(
                [
                    prediction == label
                    for actual, prediction in held_out_pairs
                    if actual == label
                ]
            )
            > 0.9
        )
    assert len(scores) == len(read_parquet_rows(ten_leagues))
    assert all(
        0 <= score <= 1 and predicted == (score >= 0.3)
        for *_, score, predicted in scores
    )


def test_scores_are_independent_of_held_out_labels_metadata_and_row_order(
    spark, scores, ten_leagues, tmp_path
):
    held_out_ids = {doc_id for doc_id, is_held_out, *_ in scores if is_held_out}
    flipped_labels = [
        row | {"quality": 1 - row["quality"]} if row["doc_id"] in held_out_ids else row
        for row in read_parquet_rows(ten_leagues, "labels")
    ]
    masked_docs = [
        row | {"lang": "xx", "source": "any"} for row in read_parquet_rows(ten_leagues)
    ]
    pq.write_table(pa.Table.from_pylist(flipped_labels), tmp_path / "labels.parquet")
    pq.write_table(
        pa.Table.from_pylist(masked_docs[::-1]), tmp_path / "documents.parquet"
    )
    assert_rows(queries.quality_scores(spark, str(tmp_path)), scores)


def test_subwords_generalise_to_unseen_words_and_reloaded_model_matches(
    spark, tmp_path
):
    stems = ["walk", "talk", "jump", "read", "cook", "play"]
    rows = [(n, f"{stems[n % 6]}{'ing' if n < 6 else 'zzq'}") for n in range(12)]
    model = fit_quality_classifier(
        documents(spark, rows),
        labels(spark, [(n, int(n < 6)) for n in range(12)]),
        settings=FAST_SETTINGS,
    )
    model.save(spark, str(tmp_path / "model"))
    loaded_model = QualityClassifier.load(spark, str(tmp_path / "model"))
    unseen_df = documents(
        spark, enumerate(["fishing", "fishzzq", *EDGE_CASE_TEXTS, "ab " * 1_000_000])
    )
    scored_df = unseen_df.select(
        "doc_id", model.score(spark, "text"), loaded_model.score(spark, "text")
    )
    _, fitted_scores, loaded_scores = zip(*sorted(scored_df.collect()))
    assert (
        fitted_scores == loaded_scores
        and fitted_scores[0] > 0.7
        and fitted_scores[1] < 0.3
    )
    assert all(0 <= score <= 1 for score in fitted_scores)


def test_score_is_softmax_of_projected_mean_embedding(spark):
    rng = np.random.default_rng(1)
    shapes = [
        ((1 << FAST_SETTINGS.bucket_bits) + 1, FAST_SETTINGS.n_dims),
        (FAST_SETTINGS.n_dims, 2),
        (2,),
    ]
    model = QualityClassifier(FAST_SETTINGS, *map(rng.standard_normal, shapes))

    def iter_feature_hashes(word: str):
        yield int.from_bytes(xxhash.xxh3_128_digest(word.encode())[:8], "little")
        code_points = np.array(list(map(ord, f"<{word}>")), np.uint64)
        for size in range(FAST_SETTINGS.min_gram, FAST_SETTINGS.max_gram + 1):
            for start in range(len(code_points) - size + 1):
                yield int(
                    mixed(window_hashes(code_points[start : start + size], size), size)[
                        0
                    ]
                )

    def reference_score(text: str | None) -> float:
        words = split_words(text)
        buckets = [
            hash_value >> 64 - FAST_SETTINGS.bucket_bits
            for word in words
            for hash_value in iter_feature_hashes(word)
        ]
        buckets += [-1 for previous, word in zip(words, words[1:]) if word == previous]
        mean_embedding = model.vectors[buckets].sum(axis=0) / max(len(buckets), 1)
        exp_logits = np.exp(mean_embedding @ model.weights + model.bias)
        return float(exp_logits[1] / exp_logits.sum())

    texts = [*EDGE_CASE_TEXTS, "the the the cat sat", "I"]
    scored_df = documents(spark, enumerate(texts)).select(
        "doc_id", model.score(spark, "text")
    )
    assert_rows(scored_df, enumerate(map(reference_score, texts)))


def test_training_sample_respects_row_and_byte_limits_without_truncating_texts(spark):
    docs = documents(spark, [(n, "x" * 100) for n in range(50)] + [(50, "y" * 10_000)])
    labels_df = labels(spark, [(n, n % 2) for n in range(51)])
    row_limited_df = sample_training_rows(
        docs, labels_df, "quality", replace(FAST_SETTINGS, max_training_rows=7)
    )
    byte_limited_df = sample_training_rows(
        docs, labels_df, "quality", replace(FAST_SETTINGS, max_training_bytes=1050)
    )
    assert row_limited_df.count() == 7
    assert [len(row.text) for row in byte_limited_df.collect()] == [100] * 10


def test_handles_null_duplicate_and_missing_labels(spark):
    docs = documents(
        spark, [(1, "a"), (1, "a"), (2, None), (3, "c"), (4, "d"), (None, "e")]
    )
    docs = docs.withColumns({"label": lit(5), "draw": lit("x")})
    dirty_labels_df = labels(
        spark, [(1, 1), (1, 0), (2, 1), (3, None), (4, 7), (None, 1), (9, 1)]
    )
    assert_rows(
        sample_training_rows(docs, dirty_labels_df, "quality", FAST_SETTINGS).drop(
            "draw"
        ),
        [(0.5, "a"), (1.0, "")],
    )
    assert np.isfinite(
        fit_quality_classifier(docs, dirty_labels_df, settings=FAST_SETTINGS).vectors
    ).all()

    untrained_model = fit_quality_classifier(
        documents(spark, []), labels(spark, []), settings=FAST_SETTINGS
    )
    assert_rows(docs.select(untrained_model.score(spark, "text")), [(0.5,)] * 6)
