"""Tests for pipeline stage outputs, edge-case handling and resuming an interrupted run."""

import pytest
from pyspark.sql.functions import lit, xxhash64

import corpus_pipeline
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    reference_jaccard_pairs,
    load_sentencepiece_processor,
    duplicate_word_positions,
    build_shingles,
    reference_components,
    split_words,
)
from tests.llm.test_quality_rules import ENGLISH
from tests.support import assert_rows, get_executed_plan, collect_sorted_rows
from tipoff.llm import recipe

STAGE_NAMES = [name for name, _ in corpus_pipeline.STAGES]


@pytest.fixture(scope="module")
def output(spark, one_league, tmp_path_factory):
    output_dir = tmp_path_factory.mktemp("corpus")
    corpus_pipeline.run_pipeline(spark, one_league, str(output_dir))
    return output_dir


def test_each_stage_processes_previous_stage_output(spark, output):
    *stage_dfs, tokens_df = (
        spark.read.parquet(str(output / name)) for name in STAGE_NAMES
    )
    assert all(df.columns == corpus_pipeline.DOCUMENT_COLUMNS for df in stage_dfs)
    filtered, deduped, trimmed, mixture = (
        collect_sorted_rows(df.select("doc_id", "text")) for df in stage_dfs
    )
    assert 100 < len(deduped) < len(filtered) < 200

    shingle_sets = {doc_id: build_shingles(text) for doc_id, text in filtered}
    assert dict(deduped).keys() == set(
        reference_components(
            shingle_sets, reference_jaccard_pairs(shingle_sets)
        ).values()
    )

    remaining = {
        doc_id: [word for n, word in enumerate(split_words(text)) if n not in removed]
        for (doc_id, text), removed in zip(deduped, duplicate_word_positions(deduped))
    }
    assert (
        trimmed != deduped and stage_dfs[2].where("n_chars != length(text)").isEmpty()
    )
    assert {n: split_words(text) for n, text in trimmed} == {
        n: words for n, words in remaining.items() if words
    }

    assert set(mixture) < set(trimmed) and len(set(mixture)) < len(mixture)
    sp_processor = load_sentencepiece_processor()
    expected = [(doc_id, sp_processor.encode(text), True) for doc_id, text in mixture]
    assert_rows(tokens_df.select("doc_id", "token_ids", "round_trips"), expected)


def test_rerun_resumes_from_first_incomplete_stage(
    spark, one_league, output, monkeypatch
):
    expected = collect_sorted_rows(spark.read.parquet(str(output / STAGE_NAMES[-1])))
    executed = []
    (output / STAGE_NAMES[-2] / "_SUCCESS").unlink()

    def spy_on_stage(name, stage):
        return name, lambda *args: executed.append(name) or stage(*args)

    monkeypatch.setattr(
        corpus_pipeline, "STAGES", [spy_on_stage(*s) for s in corpus_pipeline.STAGES]
    )
    assert (
        collect_sorted_rows(
            corpus_pipeline.run_pipeline(spark, one_league, str(output))
        )
        == expected
    )
    assert executed == STAGE_NAMES[-2:]


EDGE_CASE_ROWS = [*enumerate([*EDGE_CASE_TEXTS, ENGLISH])] * 2 + [
    (None, "word " * 100_000)
]


def run_stage_on_edge_cases(spark, stage_name: str):
    stage = dict(corpus_pipeline.STAGES)[stage_name]
    assert stage(spark, documents(spark, []), "unused").collect() == []
    conflicting_cols = [
        "kept",
        "row",
        "component_id",
        "n_removed",
        "epoch",
        "token_ids",
        "leaf",
    ]
    docs = documents(spark, EDGE_CASE_ROWS).withColumns(
        {column: lit("x") for column in conflicting_cols}
    )
    return stage(spark, docs, "unused")


@pytest.mark.parametrize(
    "name, n_rows",
    [
        ("quality_rules", 2),
        ("near_duplicates", 17),
        ("repeated_passages", 35),
        ("token_ids", 35),
    ],
)
def test_stages_handle_edge_cases_conflicting_columns_and_empty_input(
    spark, name, n_rows
):
    assert len(run_stage_on_edge_cases(spark, name).collect()) == n_rows


def test_duplicate_id_keeps_one_row_unless_it_duplicates_an_earlier_document(spark):
    rows = [
        (1, "a"),
        (2, "A"),
        (2, "b"),
        (3, "c"),
        (3, "d"),
        (3, "d"),
        (4, "c"),
        (5, None),
    ]
    docs = documents(spark, [*rows, (None, "e")])
    deduped_df = corpus_pipeline.drop_near_duplicates(spark, docs, "unused")
    assert_rows(deduped_df.select("doc_id", "text"), [(1, "a"), (3, "d"), (5, None)])


def test_dropping_few_duplicates_does_not_shuffle_retained_texts(spark):
    docs = documents(spark, [(1, "a"), (2, "A"), (3, "b")])
    deduped_df = corpus_pipeline.drop_near_duplicates(spark, docs, "unused")
    assert_rows(deduped_df.select("doc_id", "text"), [(1, "a"), (3, "b")])
    assert "hashpartitioning" not in get_executed_plan(deduped_df)


def test_mixture_samples_edge_case_rows_in_hash_order_until_budget_is_met(spark):
    sample_key = xxhash64(lit(0), lit(0).cast("bigint"), "doc_id")
    sample_keys = dict(
        documents(spark, EDGE_CASE_ROWS).select("doc_id", sample_key).collect()
    )
    sp_processor = load_sentencepiece_processor()
    token_counts = [
        (sample_keys[doc_id], len(sp_processor.encode(text or "")))
        for doc_id, text in EDGE_CASE_ROWS
    ]
    budget = round(recipe.CORPUS_SHARE * sum(count for _, count in token_counts))
    expected = [
        row
        for row in EDGE_CASE_ROWS
        if sum(n for key, n in token_counts if key < sample_keys[row[0]]) < budget
    ]
    assert_rows(
        run_stage_on_edge_cases(spark, "mixture").select("doc_id", "text"), expected
    )
