"""Tests for cross-tokenizer alignment against byte ranges from both libraries on unsplit texts."""

import json
import os
import random
from collections import Counter
from functools import cache

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import lit
from tokenizers import Tokenizer

from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    load_sentencepiece_processor,
    sha256,
    read_parquet_rows,
)
from tests.support import assert_rows, get_executed_plan
from tipoff.llm import queries, token_alignment
from tipoff.llm.token_alignment import TokenAligner
from tipoff.llm.tokenizer_pair import (
    BYTE_MODEL,
    TokenizerPair,
    read_byte_model,
    map_equivalent_token_ids,
)
from tipoff.llm.vocabulary import read_piece_model

# Synthetic inputs covering contractions, special-token literals and consecutive whitespace.
TEXTS = [
    *EDGE_CASE_TEXTS,
    "don't we'll it's 's, I'M; x.y,z!?",
    "<|endoftext|> and<|endoftext|>",
    "a  b \n\nc　 \x85 d\x1c ᠎ ​ e ",
    "line;\r\nnext;\r\n\r\n    indented\t\ttabs \n",
    "aaaaaaa aaaaaaaaaaa zzzzzzz ========= the the the",
    "voilà é è à là",
]


@cache
def libraries():
    byte_bpe = Tokenizer.from_file(
        os.path.join(os.environ["TOKENIZER_DIR"], BYTE_MODEL)
    )
    byte_bpe.encode_special_tokens = True
    return byte_bpe, load_sentencepiece_processor()


def reference_alignment(text):
    """Align tokens by byte overlap and return both ID lists, the links and serialised groups."""
    byte_bpe, sp_processor = libraries()
    a_encoding = byte_bpe.encode(f" {text}", add_special_tokens=False)
    b_ids = sp_processor.encode(text or "")
    b_bytes = [
        (
            bytes.fromhex(piece[3:5])
            if sp_processor.is_byte(token_id)
            else piece.replace("▁", " ").encode()
        )
        for token_id, piece in zip(b_ids, map(sp_processor.id_to_piece, b_ids))
    ]
    if not text or b"".join(b_bytes) != f" {text}".encode():
        return [], [], [], []
    # A byte-level BPE token has one character per byte.
    a_ids = a_encoding.ids
    a_byte_to_token = [n for n, token in enumerate(a_encoding.tokens) for _ in token]
    b_byte_to_token = [n for n, token_bytes in enumerate(b_bytes) for _ in token_bytes]
    index_pairs = sorted(set(zip(a_byte_to_token, b_byte_to_token, strict=True)))
    groups = []
    for previous, (a_index, b_index) in zip([(-1, -1), *index_pairs], index_pairs):
        if a_index != previous[0] and b_index != previous[1]:
            groups.append(({}, {}))
        groups[-1][0][a_index], groups[-1][1][b_index] = str(a_ids[a_index]), str(
            b_ids[b_index]
        )
    group_strings = [
        "|".join(",".join(side.values()) for side in group) for group in groups
    ]
    return a_ids, b_ids, [(a_ids[i], b_ids[j]) for i, j in index_pairs], group_strings


def reference_counts(texts) -> Counter:
    return Counter(pair for text in texts for pair in set(reference_alignment(text)[2]))


def reference_rows(rows, counts: Counter):
    max_counts = Counter()
    for (a_id, _), count in counts.items():
        max_counts[a_id] = max(max_counts[a_id], count)
    for doc_id, text in rows:
        a_ids, b_ids, links, groups = reference_alignment(text)
        n_best = sum(0 < counts[link] == max_counts[link[0]] for link in links)
        sizes = map(len, (a_ids, b_ids, groups, links))
        yield doc_id, *sizes, n_best, sum(counts[link] for link in links), ";".join(
            groups
        )


@pytest.fixture(scope="module")
def aligner(spark):
    return TokenAligner(spark)


@pytest.fixture(scope="module")
def pair():
    models = read_byte_model(), read_piece_model()
    return TokenizerPair(*models, map_equivalent_token_ids(*models))


@settings(max_examples=300, deadline=None)
@given(st.lists(st.text(" \n\t\r  ab's.,;é中1▁") | st.text(), max_size=5))
def test_segmented_alignment_matches_whole_text_alignment(pair, texts):
    groups = pair.align(pa.array(texts, pa.string())).groups().to_pylist()
    assert groups == [";".join(reference_alignment(text)[3]) for text in texts]


def test_equivalent_tokens_represent_the_same_bytes(pair):
    byte_bpe, sp_processor = libraries()
    equivalent_ids = {
        token: pair.twins[byte_bpe.token_to_id(token)] for token in ("Ġthe", "A", "Ċ")
    }
    assert [
        sp_processor.id_to_piece(int(token_id)) for token_id in equivalent_ids.values()
    ] == ["▁the", "A", "<0x0A>"]
    assert pair.twins[byte_bpe.token_to_id("Ġsubreddit")] == -1


def test_task_emits_only_non_equivalent_pairs_as_rows(pair, monkeypatch):
    monkeypatch.setattr(token_alignment, "_PAIRS_PER_TASK", 5)
    texts = [text or "" for text in TEXTS * 2]
    batches = (pa.record_batch({"text": [text]}) for text in texts)
    *rows, last_row = pa.Table.from_batches(
        token_alignment._count_token_pairs(pair, batches)
    ).to_pylist()
    non_equivalent_counts = Counter()
    for row in rows:
        non_equivalent_counts[divmod(row["pair"], 2**32)] += row["n_docs"]
    equivalent_counts = Counter(
        {(a, pair.twins[a]): n for a, n in enumerate(last_row["twin_docs"]) if n}
    )
    assert all(pair.twins[a_id] != b_id for a_id, b_id in non_equivalent_counts)
    assert len(rows) > len(
        non_equivalent_counts
    ) and non_equivalent_counts + equivalent_counts == reference_counts(texts)


@pytest.mark.parametrize("max_broadcast_pairs", [1_000_000, 20, 0])
def test_edge_cases_and_duplicate_rows_match_reference_at_any_broadcast_limit(
    spark, aligner, max_broadcast_pairs
):
    rows = [*enumerate(TEXTS), *enumerate(TEXTS[-3:], 19), (None, "aaaaaaa tokenizers")]
    docs = documents(spark, rows).select("doc_id", "text").repartition(3)
    counts = aligner.count_links(docs)
    expected = reference_counts(text for _, text in rows)
    assert_rows(
        counts.select("a_id", "b_id", "n_docs"),
        [(*ids, n) for ids, n in expected.items()],
    )
    result = aligner.with_alignment(docs, counts, max_broadcast_pairs).drop("text")
    assert_rows(result, reference_rows(rows, expected))


def test_scores_long_text_using_counts_from_another_corpus(spark, aligner):
    rng = random.Random(1)
    rows = [
        (1, " ".join(rng.choices(["alpha,", "unheardof", "naïve\n", "42"], k=300_000)))
    ]
    counts = aligner.count_links(documents(spark, [(1, "alpha naïve")]))
    result = aligner.with_alignment(
        documents(spark, rows).select("doc_id", "text"), counts
    )
    assert_rows(
        result.drop("text"), reference_rows(rows, reference_counts(["alpha naïve"]))
    )
    assert "Exchange" not in get_executed_plan(result)


@pytest.mark.parametrize("max_broadcast_pairs", [1000, 0])
def test_preserves_extra_columns_and_replaces_conflicting_columns(
    spark, aligner, max_broadcast_pairs
):
    column_names = ["N_A", "groups", "row", "digest", "rare_sum", "a.b"]
    docs = documents(spark, [(1, "naïveté")]).withColumns(
        {name: lit("mine") for name in column_names}
    )
    row = aligner.with_alignment(
        docs, aligner.count_links(docs), max_broadcast_pairs
    ).first()
    assert [
        name for name, value in row.asDict().items() if value == "mine"
    ] == column_names[2:]
    assert row.count_sum == row.n_links == row.n_best > 0


@pytest.mark.parametrize("rows", [[], [(1, None), (2, "")]])
def test_input_without_tokens_has_no_links(spark, aligner, rows):
    docs = documents(spark, rows).select("doc_id", "text")
    counts = aligner.count_links(docs)
    assert counts.count() == 0
    assert_rows(
        aligner.with_alignment(docs, counts), [(*row, *[0] * 6, "") for row in rows]
    )


def test_rejects_tokenizer_that_normalises_input(tmp_path):
    model = {**json.loads(read_byte_model()), "normalizer": {"type": "Lowercase"}}
    (tmp_path / "lower.json").write_text(json.dumps(model))
    with pytest.raises(ValueError, match="unchanged"):
        read_byte_model(str(tmp_path / "lower.json"))


def test_query_matches_reference_on_sample_data(spark, one_league):
    rows = [(row["doc_id"], row["text"]) for row in read_parquet_rows(one_league)]
    expected = reference_rows(rows, reference_counts(text for _, text in rows))
    expected_hashed = [(*row[:-1], row[-1] and sha256(row[-1])) for row in expected]
    assert_rows(queries.token_alignments(spark, one_league), expected_hashed)
