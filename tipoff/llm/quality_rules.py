"""Heuristic quality filters for texts that are short, repetitive or do not tokenize like prose.

Public tokenizers are trained on natural text, so they encode it as a small number of varied tokens.
Encoded data, mojibake and noise produce many tokens or fall back to raw bytes, while padding and
keyword lists have low token diversity. The expected ranges depend on the language and script.
"""

from collections.abc import Mapping
from dataclasses import asdict, dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    greatest,
    least,
    lit,
    log2,
    sqrt,
    struct,
    try_divide,
    when,
)

from tipoff.llm.columns import map_lookup, with_struct_fields
from tipoff.llm.tasks import WorkerSingleton, map_texts
from tipoff.llm.text_measures import METRICS_SCHEMA, NO_SCRIPT, TextMetricsCalculator
from tipoff.llm.vocabulary import read_piece_model, read_tokenizer

BYTE_RANKS = "byte_bpe_multi_50k.tiktoken"

# Entropy is at most log2(n_tokens). Short texts must reach this fraction of that maximum.
SHORT_TEXT_ENTROPY_SHARE = 0.65

# For n tokens, the least diverse prose falls ENTROPY_SHORTFALL / sqrt(n) bits below `entropy_level`.
ENTROPY_SHORTFALL = 18.0


@dataclass(frozen=True)
class QualityThresholds:
    """Thresholds a text must meet to count as prose. Entropy is in bits per token.

    The required entropy increases with text length, as it does in prose. It approaches
    `entropy_level` when that is set, and is capped at `min_token_entropy`.
    """

    min_chars_per_token: float
    min_chars_per_byte_token: float
    max_chars_per_token: float
    max_byte_fallback_share: float
    min_token_entropy: float
    entropy_level: float = 0.0


# The thresholds are deliberately loose to allow for names, jargon and unusual spelling.
LANGUAGE_THRESHOLDS = {
    "de": QualityThresholds(1.6, 1.85, 8.0, 0.1, 6.0, 6.9),
    "en": QualityThresholds(1.5, 1.8, 8.0, 0.1, 6.0, 6.95),
    "es": QualityThresholds(1.4, 1.7, 8.0, 0.1, 6.0, 6.85),
    "fr": QualityThresholds(1.4, 1.65, 8.0, 0.1, 6.0, 6.8),
}
SCRIPT_THRESHOLDS = {
    "Latin": QualityThresholds(1.0, 1.4, 8.0, 0.2, 5.0),
    "Cyrillic": QualityThresholds(1.0, 1.1, 7.0, 0.2, 5.0),
    "Greek": QualityThresholds(0.6, 1.0, 4.0, 0.3, 4.0),
    "Arabic": QualityThresholds(0.6, 0.8, 4.0, 0.4, 3.5),
    "Hebrew": QualityThresholds(0.6, 0.8, 4.0, 0.4, 3.5),
    "Devanagari": QualityThresholds(0.5, 0.5, 4.0, 0.5, 4.0),
    "Thai": QualityThresholds(0.6, 0.7, 4.0, 0.4, 4.0),
    "CJK": QualityThresholds(0.45, 0.5, 4.0, 0.6, 5.0),
    "other": QualityThresholds(0.2, 0.2, 4.0, 1.0, 2.5),
    NO_SCRIPT: QualityThresholds(1.0, 1.4, 8.0, 0.2, 5.0),
}


def _lookup_thresholds(
    key_col: str, thresholds_by_key: Mapping[str, QualityThresholds]
) -> Column:
    def to_struct(thresholds: QualityThresholds) -> Column:
        return struct(
            *(
                lit(float(limit)).alias(name)
                for name, limit in asdict(thresholds).items()
            )
        )

    return map_lookup(
        key_col,
        {key: to_struct(thresholds) for key, thresholds in thresholds_by_key.items()},
    )


def with_quality_verdict(
    docs: DataFrame,
    min_words: int = 50,
    max_repeat_percent: int = 50,
    language_bands: Mapping[str, QualityThresholds] = LANGUAGE_THRESHOLDS,
    script_bands: Mapping[str, QualityThresholds] = SCRIPT_THRESHOLDS,
    piece_model_path: str | None = None,
    byte_ranks_path: str | None = None,
) -> DataFrame:
    """Add quality metrics and a verdict for each row's full `text`, without a shuffle:

    - `n_words`, `word_chars` and `n_symbols`; `n_dup_lines`, lines that contain a word and duplicate
      an earlier line; `n_repeat_words`, words in 3-word windows that occur more than once.
    - The dominant `script`; `n_tokens`, `chars_per_token`, `byte_fallback_share` and
      `token_entropy` from SentencePiece; `chars_per_byte_token` from the byte-level tokenizer.
    - `base_failed`, if the text is too short or repetitive; the first `rejection` reason; `kept`.

    Thresholds are looked up by `lang`, falling back to the script if `lang` is null or has no entry.
    Null texts have zero words and null ratios, and are rejected. Duplicate rows are evaluated
    independently, and existing columns with these names are overwritten. Texts and words are never
    truncated, and empty input produces empty output.
    """
    spark = docs.sparkSession
    vocabularies = read_piece_model(piece_model_path), read_tokenizer(
        byte_ranks_path, BYTE_RANKS
    )
    calculator = WorkerSingleton(spark, TextMetricsCalculator, *vocabularies)
    metrics = map_texts(
        spark, "text", lambda texts: calculator.get().measure(texts), METRICS_SCHEMA
    )

    thresholds = coalesce(
        _lookup_thresholds("lang", language_bands),
        _lookup_thresholds("script", {**SCRIPT_THRESHOLDS, **script_bands}),
    )
    length_adjusted_entropy = greatest(
        SHORT_TEXT_ENTROPY_SHARE * log2("n_tokens"),
        thresholds.entropy_level - try_divide(lit(ENTROPY_SHORTFALL), sqrt("n_tokens")),
    )
    rejection_rules = {
        "too_short": col("n_words") < min_words,
        "repetitive": 100 * col("n_repeat_words") > max_repeat_percent * col("n_words"),
        "byte_fallback": col("byte_fallback_share")
        > thresholds.max_byte_fallback_share,
        "short_tokens": (col("chars_per_token") < thresholds.min_chars_per_token)
        | (col("chars_per_byte_token") < thresholds.min_chars_per_byte_token),
        "long_tokens": col("chars_per_token") > thresholds.max_chars_per_token,
        "low_entropy": col("token_entropy")
        < least(thresholds.min_token_entropy, length_adjusted_entropy),
    }
    rejection = coalesce(
        *(when(condition, reason) for reason, condition in rejection_rules.items())
    )
    return with_struct_fields(docs, metrics).withColumns(
        {
            "base_failed": rejection_rules["too_short"] | rejection_rules["repetitive"],
            "rejection": rejection,
            "kept": rejection.isNull(),
        }
    )
