"""Tests that the encoder, decoder and token counter match the reference tokenizer libraries."""

import weakref

import pyarrow as pa
import pytest
import sentencepiece
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import array, lit, unhex
from tokenizers.models import Unigram

from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    load_sentencepiece_processor,
    sha256,
    read_parquet_rows,
)
from tests.support import assert_rows, get_executed_plan
from tipoff.llm import queries
from tipoff.llm.piece_codec import PieceCodec, PieceDecoder, PrefixTableEncoder
from tipoff.llm.tasks import SLICE_BYTES, BoundedCache, iter_text_slices
from tipoff.llm.token_counts import ViterbiCounter, unigram_token_count
from tipoff.llm.vocabulary import SPACE_MARK, read_piece_model

SP_PROCESSOR = load_sentencepiece_processor()
MODEL = read_piece_model()
ENCODER = PrefixTableEncoder(MODEL)
DECODER = PieceDecoder(MODEL)
COUNTER = ViterbiCounter(MODEL)

# Small alphabets produce long chains of overlapping merges, and runs of spaces produce ties.
TEXTS = st.one_of(
    st.text(), st.text("aehnrst  "), st.text(" \n-=.*▁"), st.text("aé中😀\x00 ")
)


def build_unigram_model() -> Unigram:
    """Build a Hugging Face Unigram model from the SentencePiece vocabulary and scores."""
    regular_ids = [
        n for n in range(3, len(SP_PROCESSOR)) if not SP_PROCESSOR.is_byte(n)
    ]
    pieces = [
        (SP_PROCESSOR.id_to_piece(n), SP_PROCESSOR.get_score(n)) for n in regular_ids
    ]
    return Unigram([("\U000f0000" * 20, 0.0), *pieces], unk_id=0)


UNIGRAM = build_unigram_model()


def unigram_count(text: str | None) -> int:
    tokens = UNIGRAM.tokenize(f" {text}".replace(" ", SPACE_MARK)) if text else []
    return sum(len(token.value.encode()) if token.id == 0 else 1 for token in tokens)


@settings(max_examples=400, deadline=None)
@given(st.lists(TEXTS, min_size=1, max_size=5))
def test_prefix_table_encoder_matches_sentencepiece(texts):
    assert ENCODER.encode(pa.array(texts)).to_pylist() == SP_PROCESSOR.encode(texts)


def test_encoder_matches_sentencepiece_on_single_and_concatenated_pieces():
    pieces = [SP_PROCESSOR.id_to_piece(n) for n in range(len(SP_PROCESSOR))]
    texts = pieces + [a + b for a, b in zip(pieces, pieces[7919:] + pieces)]
    assert ENCODER.encode(pa.array(texts)).to_pylist() == SP_PROCESSOR.encode(texts)


@settings(max_examples=400, deadline=None)
@given(
    st.lists(
        st.integers(0, 270) | st.integers(0, 31_999) | st.sampled_from([0, 1, 28_705])
    )
)
def test_decoder_matches_sentencepiece_on_arbitrary_ids(ids):
    assert DECODER.decode(pa.array([ids], pa.list_(pa.int32())))[
        0
    ].as_py() == SP_PROCESSOR.decode(ids)


@settings(max_examples=400, deadline=None)
@given(st.lists(TEXTS, min_size=1, max_size=5))
def test_viterbi_counts_match_unigram_tokenizer(texts):
    assert COUNTER.count(pa.array(texts)).to_pylist() == list(map(unigram_count, texts))


def test_tie_breaking_matches_sentencepiece_unigram_encoder(one_league):
    # Keep the vocabulary, but set the model type to "unigram" and use three scores to force ties.
    model = MODEL.replace(b"\x18\x02 \x80\xfa\x01", b"\x18\x01 \x80\xfa\x01")
    model, offset = bytearray(model), 0
    for piece_id in range(259, len(SP_PROCESSOR)):
        piece = SP_PROCESSOR.id_to_piece(piece_id).encode()
        offset = (
            model.index(b"\n" + bytes([len(piece)]) + piece + b"\x15", offset)
            + len(piece)
            + 3
        )
        model[offset : offset + 4] = pa.array(
            [-1.0 - piece_id % 3], pa.float32()
        ).buffers()[1][:4]
    unigram_processor = sentencepiece.SentencePieceProcessor(model_proto=bytes(model))
    texts = [row["text"] for row in read_parquet_rows(one_league)] + EDGE_CASE_TEXTS[1:]
    counts = ViterbiCounter(bytes(model)).count(pa.array(texts)).to_pylist()
    assert counts == [len(ids) for ids in unigram_processor.encode(texts)]
    assert counts != [len(ids) for ids in SP_PROCESSOR.encode(texts)]


def test_handles_edge_case_duplicate_and_long_texts_in_spark(spark):
    texts = [
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS,
        "the quick brown foxes " * 120_000,
        "abc" * 30_000,
    ]
    codec = PieceCodec(spark)
    result = documents(spark, enumerate(texts)).select(
        "doc_id",
        codec.encode("text"),
        codec.count("text"),
        codec.decode(codec.encode("text")),
        unigram_token_count(spark, "text"),
    )
    encoded = enumerate(SP_PROCESSOR.encode([text or "" for text in texts]))
    assert sorted(map(tuple, result.collect())) == [
        (n, ids, len(ids), SP_PROCESSOR.decode(ids), unigram_count(texts[n]))
        for n, ids in encoded
    ]


def test_handles_null_ids_invalid_utf8_and_empty_input(spark):
    codec = PieceCodec(spark)
    # Synthetic input with deliberately invalid UTF-8.
    invalid_utf8 = unhex(lit("61FF62")).cast("string")
    result = spark.range(1).select(
        codec.decode(lit(None).cast("array<int>")),
        codec.decode(array(lit(None), lit(272))),
        codec.decode(codec.encode(invalid_utf8)),
    )
    assert_rows(result, [(None, "the", "a\ufffdb")])
    empty_df = documents(spark, []).select(
        codec.encode("text"), unigram_token_count(spark, "text")
    )
    assert empty_df.collect() == []


def test_workers_reuse_encoder_across_many_tasks(spark):
    texts_df = spark.range(40, numPartitions=40).selectExpr("repeat('ab', id) AS text")
    round_trip_col = PieceCodec(spark).round_trip("text")
    for text, (ids, decoded) in texts_df.select("text", round_trip_col).collect():
        assert (ids, decoded) == (SP_PROCESSOR.encode(text), text)


def test_unreferenced_encoder_is_freed_immediately():
    encoder_ref = weakref.ref(PrefixTableEncoder(MODEL))
    assert encoder_ref() is None


def test_tokenising_needs_no_shuffle(spark, one_league):
    codec = PieceCodec(spark)
    docs = queries.read_table(spark, one_league, "documents")
    assert "Exchange" not in get_executed_plan(
        docs.select(codec.decode(codec.encode("text")))
    )


def test_queries_match_reference_on_sample_data(spark, ten_leagues):
    rows = read_parquet_rows(ten_leagues)
    encoded = [(row["doc_id"], SP_PROCESSOR.encode(row["text"])) for row in rows]
    assert_rows(
        queries.piece_round_trip(spark, ten_leagues),
        [
            (
                doc_id,
                len(ids),
                sha256(",".join(map(str, ids))),
                sha256(SP_PROCESSOR.decode(ids)),
            )
            for doc_id, ids in encoded
        ],
    )
    assert_rows(
        queries.unigram_token_counts(spark, ten_leagues).select("doc_id", "n_tokens"),
        [(row["doc_id"], unigram_count(row["text"])) for row in rows],
    )


def test_rejects_model_that_normalises_input(tmp_path):
    (tmp_path / "model").write_bytes(
        MODEL.replace(b"\x18\x01 \x002\x00", b"\x18\x01 \x012\x00")
    )
    with pytest.raises(ValueError, match="change nothing else"):
        read_piece_model(str(tmp_path / "model"))


def test_text_slices_and_cache_respect_size_limits():
    texts = pa.array(["x" * (SLICE_BYTES // 3)] * 10 + [""])
    slices = list(iter_text_slices(texts))
    assert pa.concat_arrays(slices) == texts and max(map(len, slices)) <= 3
    cache = BoundedCache(str.upper, max_entries=4, max_key_length=2)
    assert cache.of_each(pa.array([*"abcdefg", "long"])) == [*"ABCDEFG", "LONG"]
    assert len(cache) <= 4 and "a" in cache and "long" not in cache
