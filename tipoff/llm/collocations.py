"""Collocation mining: find phrases whose parts rarely occur separately."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import array_join, asc, col, desc

from tipoff.core.ordering import with_position
from tipoff.core.relational import aggregate
from tipoff.core.storage import measured
from tipoff.llm.phrase_counts import (
    DEFAULT_COUNTING_SIZES,
    CountingSizes,
    find_frequent_phrases,
)

# The score is the Dice coefficient 2a / (l + r) in millionths. Decimals keep the product exact.
_SCORE = "CAST(a AS DECIMAL(19)) * 2000000 DIV (CAST(l AS DECIMAL(19)) + r)"


def _drop_nested_phrases(candidates: DataFrame, percent: int) -> DataFrame:
    """Drop a candidate if one longer candidate contains at least `percent`% of its occurrences."""
    subphrases = (
        candidates.where("size(words) > 2")
        .selectExpr("*", "explode(sequence(2, size(words) - 1)) AS length")
        .selectExpr("*", "explode(sequence(1, size(words) - length + 1)) AS start")
        .selectExpr("lang", "slice(words, start, length) AS words", "a")
    )
    max_enclosing_counts = aggregate(subphrases, ["lang", "words"], "max(a) AS longer")
    is_nested = (
        f"CAST(longer AS DECIMAL(19)) * 100 >= CAST(a AS DECIMAL(19)) * {percent:d}"
    )
    joined = candidates.join(max_enclosing_counts, ["lang", "words"], "left")
    return joined.where(f"({is_nested}) IS NOT TRUE").drop("longer")


def score_phrases(phrases: DataFrame, nested_percent: int = 80) -> DataFrame:
    """Score the multi-word phrases returned by `find_frequent_phrases`.

    A phrase with count `a` is split into two parts with counts `l` and `r`. Its `score` is the
    minimum of floor(2,000,000 a / (l + r)) over all splits, with ties going to the earliest split.
    A phrase is dropped if one longer frequent phrase contains at least `nested_percent`% of its
    occurrences.
    """
    candidates = phrases.where("size(words) > 1").withColumnRenamed("f", "a")
    splits = _drop_nested_phrases(candidates, nested_percent).selectExpr(
        "*",
        "explode(sequence(1, size(words) - 1)) AS cut",
        "slice(words, 1, cut) AS l_words",
        "slice(words, cut + 1, size(words)) AS r_words",
    )
    for side in "lr":
        counts = phrases.selectExpr("lang", f"words AS {side}_words", f"f AS {side}")
        splits = splits.join(counts, ["lang", f"{side}_words"])
    min_score_expr = f"min(struct({_SCORE} AS score, cut, l, r)) AS weakest"
    scored = aggregate(splits, ["lang", "words", "a", "n"], min_score_expr).select(
        "*", "weakest.*"
    )
    phrase = array_join("words", " ").alias("phrase")
    return scored.select("lang", phrase, "a", "l", "r", "n", "score")


def top_collocations(
    docs: DataFrame,
    top: int = 2000,
    min_count: int = 30,
    max_words: int = 4,
    nested_percent: int = 80,
    sizes: CountingSizes = DEFAULT_COUNTING_SIZES,
) -> DataFrame:
    """Return the `top` highest-scoring phrases of 2 to `max_words` words for each language.

    Returns `lang`, `rank`, `phrase`, `a`, `l`, `r`, `n` and `score`; see `score_phrases`. Counts
    are exact. Ties are broken by descending frequency, then by UTF-8 byte order. See
    `find_frequent_phrases` for tokenization and the handling of nulls, long texts, duplicate rows,
    extra columns and empty input. Ranking uses range partitioning, so a large language is
    distributed across many tasks.
    """
    if top < 1:
        raise ValueError("top must be at least 1")
    phrases = find_frequent_phrases(docs, min_count, max_words, sizes)
    scored = measured(score_phrases(phrases, nested_percent))
    ranked = with_position(
        scored, [desc("score"), desc("a"), asc("phrase")], by=["lang"]
    )
    top_phrases = ranked.where(col("position") <= top)
    return top_phrases.selectExpr("lang", "position AS rank", *scored.columns[1:])
