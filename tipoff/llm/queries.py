"""Queries that run each corpus operator on a full table, given a session and an input folder.

`documents` has `doc_id`, `text`, `lang`, `source` and `n_chars`; `labels` has `doc_id` and
`quality`; `pages` has `page_id` and `url`; `embeddings` has `vec_id`, `embedding` and `label`.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    coalesce,
    col,
    concat_ws,
    crc32,
    lit,
    ltrim,
    regexp_replace,
    sha2,
    size,
    trim,
    when,
)

from tipoff.core.files import join_path
from tipoff.core.parallel import get_core_count
from tipoff.core.storage import measured
from tipoff.llm import recipe
from tipoff.llm.collocations import top_collocations
from tipoff.llm.columns import with_struct_fields
from tipoff.llm.embedding_dedup import find_near_duplicate_vectors
from tipoff.llm.jaccard_join import find_near_duplicate_groups
from tipoff.llm.nearest_neighbours import find_nearest_neighbours
from tipoff.llm.piece_codec import PieceCodec
from tipoff.llm.quality_classifier import fit_quality_classifier
from tipoff.llm.quality_rules import with_quality_verdict
from tipoff.llm.substring_dedup import remove_repeated_passages
from tipoff.llm.token_alignment import TokenAligner
from tipoff.llm.token_counts import unigram_token_count
from tipoff.llm.url_filters import with_url_verdict

N_FOLDS = 5
MIN_QUALITY_SCORE = 0.3

# Vectors whose id is a multiple of this value are used as nearest neighbour queries.
QUERY_EVERY = 100


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read `<name>.parquet` from `folder`."""
    return spark.read.parquet(join_path(folder, f"{name}.parquet"))


def repartition_if_small(docs: DataFrame) -> DataFrame:
    """Repartition a small single-file table across all cores. Return other tables unchanged."""
    is_single_small_file = (
        len(docs.inputFiles()) == 1 and docs.rdd.getNumPartitions() <= 4
    )
    return (
        docs.repartition(get_core_count(docs.sparkSession), "doc_id")
        if is_single_small_file
        else docs
    )


def _read_documents(spark: SparkSession, folder: str) -> DataFrame:
    return repartition_if_small(read_table(spark, folder, "documents"))


def _normalize_whitespace(text: Column) -> Column:
    return trim(
        regexp_replace(text, r"[\x09-\x0D][\x20\x09-\x0D]*|\x20[\x20\x09-\x0D]+", " ")
    )


def piece_round_trip(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's SentencePiece token count and hashes of its ids and decoded text."""
    encoded = with_struct_fields(
        _read_documents(spark, folder), PieceCodec(spark).round_trip("text")
    )
    return encoded.select(
        "doc_id",
        size("ids").cast("bigint").alias("n_tokens"),
        sha2(concat_ws(",", col("ids").cast("array<string>")), 256).alias("ids_sha256"),
        sha2("decoded", 256).alias("decoded_sha256"),
    )


def url_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Return each page's URL filter verdict and the matching site `rule` or content `pattern`."""
    rules = [*recipe.SITE_RULES, *recipe.CONTENT_RULES]
    verdicts = with_url_verdict(read_table(spark, folder, "pages"), rules)
    is_site_rule = col("pattern").isin([rule.pattern for rule in recipe.SITE_RULES])
    site = when(is_site_rule, ltrim("pattern", lit("|")))
    return verdicts.select(
        "page_id", "host", "path", site.alias("rule"), "verdict", "pattern"
    )


def quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Score each document with a quality classifier trained without the 20% `held_out` fold."""
    is_held_out = crc32(col("doc_id").cast("string")) % N_FOLDS == 0
    labels = read_table(spark, folder, "labels").where(~is_held_out)
    classifier = fit_quality_classifier(read_table(spark, folder, "documents"), labels)
    scored = _read_documents(spark, folder).select(
        "doc_id",
        is_held_out.alias("held_out"),
        classifier.score(spark, "text").alias("score"),
    )
    return scored.withColumn(
        "predicted", (col("score") >= MIN_QUALITY_SCORE).cast("int")
    )


def mixed_sources(spark: SparkSession, folder: str) -> DataFrame:
    """Return the training mixture: one row per sampled document and epoch, with the tokens used."""
    n_tokens = PieceCodec(spark).count("text").alias("n_tokens")
    token_counts = measured(
        _read_documents(spark, folder).select("doc_id", "lang", "source", n_tokens)
    )
    return recipe.build_training_mixture(token_counts, col("n_tokens")).select(
        token_counts
    )


def quality_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's length, repetition and tokenizer fertility metrics and `kept` flag."""
    docs = _read_documents(spark, folder).select("doc_id", "lang", "text")
    return with_quality_verdict(docs).drop("text")


def embedding_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Return each vector's near-duplicate count and group within its label."""
    return find_near_duplicate_vectors(read_table(spark, folder, "embeddings"))


def unigram_token_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Count the tokens in each document's best unigram segmentation."""
    n_tokens = unigram_token_count(spark, "text").alias("n_tokens")
    return _read_documents(spark, folder).select("doc_id", "lang", "source", n_tokens)


def repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """Count each document's words in passages seen in earlier documents, and hash the rest."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text")
    deduplicated = remove_repeated_passages(docs)
    normalized_text = _normalize_whitespace(coalesce("text", lit("")))
    return deduplicated.select(
        "doc_id",
        "n_words",
        "n_removed",
        sha2(normalized_text, 256).alias("kept_sha256"),
    )


def jaccard_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's distinct 5-word shingle count and near-duplicate group."""
    return find_near_duplicate_groups(read_table(spark, folder, "documents"))


def token_alignments(spark: SparkSession, folder: str) -> DataFrame:
    """Align each document's tokens across two tokenizers and score how common its id pairs are."""
    docs = _read_documents(spark, folder).select("doc_id", "text")
    aligner = TokenAligner(spark)
    aligned = aligner.with_alignment(docs, aligner.count_links(docs))
    digest = when(col("n_groups") > 0, sha2("groups", 256)).otherwise("")
    return aligned.withColumn("groups_sha256", digest).drop("text", "groups")


def collocations(spark: SparkSession, folder: str) -> DataFrame:
    """Return the top 2000 collocations of two to four words per language, with exact counts."""
    return top_collocations(_read_documents(spark, folder))


def nearest_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """Search all vectors for the ten nearest neighbours of each one whose id is a multiple of 100."""
    embeddings = read_table(spark, folder, "embeddings")
    return find_nearest_neighbours(
        embeddings, embeddings.where(col("vec_id") % QUERY_EVERY == 0)
    )
