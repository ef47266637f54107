"""Tests that quality metrics match a pure-Python reference and that prose passes the rules."""

import base64
import math
import random
from collections import Counter

import pytest
import tiktoken
from pyspark.sql.functions import avg, col, lit

from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    load_sentencepiece_processor,
    read_parquet_rows,
    split_words,
)
from tests.support import assert_rows, get_executed_plan
from tipoff.llm import queries
from tipoff.llm.quality_rules import (
    BYTE_RANKS,
    SHORT_TEXT_ENTROPY_SHARE,
    QualityThresholds,
    with_quality_verdict,
)
from tipoff.llm.vocabulary import read_tokenizer

SP_PROCESSOR = load_sentencepiece_processor()

ENGLISH = """The harbour town wakes slowly in winter. Fishermen check their nets before sunrise,
while the baker carries warm bread across the square to the only open cafe. Children walk to school
along the sea wall, counting boats and arguing about football. By noon the fog has usually lifted,
and visitors can see the lighthouse standing on its rock beyond the bay."""
RUSSIAN = """Зимой портовый город просыпается медленно. Рыбаки проверяют сети до восхода солнца, а
пекарь несёт тёплый хлеб через площадь в единственное открытое кафе. Дети идут в школу вдоль
набережной, считают лодки и спорят о футболе. К полудню туман обычно рассеивается, и гости могут
увидеть маяк, который стоит на своей скале далеко за бухтой, у самого выхода в море."""


def reference_metrics(text: str | None) -> tuple:
    words = split_words(text)
    lines = [line for line in (text or "").split("\n") if split_words(line)]
    trigrams = list(zip(words, words[1:], words[2:]))
    trigram_counts = Counter(trigrams)
    repeated_positions = {
        n + k
        for n, trigram in enumerate(trigrams)
        if trigram_counts[trigram] > 1
        for k in range(3)
    }
    n_chars = sum(map(len, words))
    tokens = [n for ids in SP_PROCESSOR.encode(words) for n in ids]
    token_probs = [count / len(tokens) for count in Counter(tokens).values()]
    return (
        len(words),
        n_chars,
        sum(character in "#*$%&|<>" for character in text or ""),
        len(lines) - len(set(lines)),
        len(repeated_positions),
        len(words) < 50 or 100 * len(repeated_positions) > 50 * len(words),
        n_chars / len(tokens) if words else None,
        sum(map(SP_PROCESSOR.is_byte, tokens)) / len(tokens) if words else None,
        -sum(prob * math.log2(prob) for prob in token_probs) if words else None,
    )


def assert_metrics_match(verdicts_df, rows) -> None:
    base_cols = (
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        "base_failed",
    )
    fertility_cols = "chars_per_token", "byte_fallback_share", "token_entropy"
    expected = [(doc_id, *reference_metrics(text)) for doc_id, text in rows]
    assert_rows(verdicts_df.select("doc_id", *base_cols, *fertility_cols), expected)


def test_metrics_match_reference_on_edge_case_duplicate_and_long_texts(spark):
    rng = random.Random(1)
    random_texts = [
        "".join(rng.choices("ab# \n", k=rng.randrange(60))) for _ in range(200)
    ]
    rows = [
        *enumerate([*EDGE_CASE_TEXTS, *random_texts, ENGLISH * 1500]),
        (4, "one"),
        (None, ENGLISH),
    ]
    assert_metrics_match(with_quality_verdict(documents(spark, rows)), rows)


def test_query_matches_reference_metrics_and_keeps_high_quality_texts(
    spark, ten_leagues
):
    verdicts_df = queries.quality_verdicts(spark, ten_leagues).cache()
    assert_metrics_match(
        verdicts_df,
        [(row["doc_id"], row["text"]) for row in read_parquet_rows(ten_leagues)],
    )
    labelled_df = verdicts_df.join(
        queries.read_table(spark, ten_leagues, "labels"), "doc_id"
    )
    assert (
        labelled_df.where("quality = 1 AND NOT base_failed AND NOT kept").count() == 0
    )
    assert (
        labelled_df.where("quality = 0").agg(avg(col("kept").cast("int"))).first()[0]
        < 0.25
    )
    assert verdicts_df.where("base_failed AND kept").count() == 0
    verdicts_df.unpersist()


def test_byte_level_fertility_matches_tiktoken_on_space_prefixed_words(spark):
    rows = map(bytes.split, read_tokenizer(None, BYTE_RANKS).splitlines())
    encoding = tiktoken.Encoding(
        "plain",
        pat_str=r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+",
        mergeable_ranks={base64.b64decode(token): int(rank) for token, rank in rows},
        special_tokens={},
    )
    texts = [ENGLISH, RUSSIAN, "internationally" * 200]
    for row in with_quality_verdict(documents(spark, enumerate(texts))).collect():
        n_tokens = sum(
            len(encoding.encode_ordinary(f" {word}")) for word in split_words(row.text)
        )
        assert row.chars_per_byte_token == pytest.approx(row.word_chars / n_tokens)


def test_low_quality_texts_get_expected_rejection_reason(spark):
    rng = random.Random(2)

    def generate_text(make_word) -> str:
        return " ".join(make_word() for _ in range(300))

    # Synthetic low-quality texts: base64 data, rare symbols and a few repeated keywords.
    base64_text = generate_text(lambda: base64.b64encode(rng.randbytes(9)).decode())
    cases = [
        (ENGLISH, "en", "Latin", None),
        (ENGLISH, None, "Latin", None),
        (RUSSIAN, "ru", "Cyrillic", None),
        (" ".join(split_words(ENGLISH)[:49]), "en", "Latin", "too_short"),
        (" ".join(split_words(ENGLISH)[:50]), "en", "Latin", None),
        (None, None, "none", "too_short"),
        (f"{ENGLISH} {ENGLISH}", "en", "Latin", "repetitive"),
        (base64_text, "en", "Latin", "short_tokens"),
        (
            generate_text(lambda: "a" + chr(rng.randrange(0x2A00, 0x2AFF))),
            "xx",
            "Latin",
            "byte_fallback",
        ),
        (
            generate_text(lambda: rng.choice(split_words(ENGLISH)[36:48])),
            "en",
            "Latin",
            "low_entropy",
        ),
    ]
    docs = documents(
        spark, [(n, text, lang) for n, (text, lang, *_) in enumerate(cases)]
    )
    assert_rows(
        with_quality_verdict(docs).select("doc_id", "script", "rejection", "kept"),
        [
            (n, script, reason, reason is None)
            for n, (*_, script, reason) in enumerate(cases)
        ],
    )


def test_short_keyword_list_fails_length_adjusted_entropy_threshold(spark):
    # Synthetic keyword list.
    keywords = " ".join(random.Random(3).choices(split_words(ENGLISH)[:30], k=90))
    rows = [(n, keywords, lang) for n, lang in enumerate(("de", "en", "es", "fr"))]
    for row in with_quality_verdict(documents(spark, rows)).collect():
        assert row.token_entropy > SHORT_TEXT_ENTROPY_SHARE * math.log2(row.n_tokens)
        assert row.rejection == "low_entropy"


def test_language_thresholds_override_script_thresholds(spark):
    docs = documents(spark, [(1, ENGLISH, "en"), (2, ENGLISH, "nl")])
    verdicts_df = with_quality_verdict(
        docs, language_bands={"nl": QualityThresholds(1, 1, 2, 1, 0)}
    )
    assert_rows(
        verdicts_df.select("doc_id", "rejection"), [(1, None), (2, "long_tokens")]
    )


def test_conflicting_columns_are_replaced_and_metrics_udf_runs_once(spark):
    docs = documents(spark, [(1, ENGLISH)]).withColumns(
        {"N_WORDS": lit("x"), "kept": lit(7), "a.b": lit(1)}
    )
    accepted_df = with_quality_verdict(docs).where("kept")
    assert_rows(accepted_df.select("n_words", "kept", "`a.b`"), [(61, True, 1)])
    assert get_executed_plan(accepted_df).count("ArrowEvalPython") == 1
    assert with_quality_verdict(documents(spark, [])).collect() == []
