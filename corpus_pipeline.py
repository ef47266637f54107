"""Transform raw documents into a tokenized training mixture.

    spark-submit --conf spark.checkpoint.dir=SHARED corpus_pipeline.py SOURCE OUTPUT

Each stage writes its output as Parquet, which the next stage reads. Rerun the command after an
interruption to resume from the first incomplete stage.
"""

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, length, lit, size, struct, when

from tipoff.core.files import join_path
from tipoff.core.relational import aggregate
from tipoff.core.storage import (
    is_committed,
    load_table,
    measured,
    save_table,
    new_scratch_dir,
)
from tipoff.llm.columns import with_struct_fields
from tipoff.llm.jaccard_join import find_near_duplicate_groups
from tipoff.llm.piece_codec import PieceCodec
from tipoff.llm.quality_rules import with_quality_verdict
from tipoff.llm.queries import repartition_if_small, read_table
from tipoff.llm.recipe import build_training_mixture
from tipoff.llm.substring_dedup import remove_repeated_passages
from tipoff.session import build_session

# Every stage reads these columns and ignores any others. All but the last also return them.
DOCUMENT_COLUMNS = ["doc_id", "text", "lang", "source", "n_chars"]


def drop_low_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the rows that pass the quality rules. Rows with null or empty text are dropped.

    Text is never truncated, and duplicate rows are evaluated independently. Empty input produces
    empty output.
    """
    evaluated_df = with_quality_verdict(
        repartition_if_small(docs.select(*DOCUMENT_COLUMNS))
    )
    return evaluated_df.where("kept").select(*DOCUMENT_COLUMNS)


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate to one row per near-duplicate group, keeping the smallest `doc_id`.

    A row with no words forms its own group. Rows with a null `doc_id` cannot be grouped and are
    dropped. Text is compared without truncation. Empty input produces empty output.

    The IDs to drop or merge are materialized so Spark has size statistics for them. As long as
    they are small enough to broadcast, the retained documents avoid another shuffle.
    """
    groups_df = find_near_duplicate_groups(docs).where("doc_id IS NOT NULL")
    id_stats_df = aggregate(
        groups_df,
        ["doc_id"],
        "count(1) AS n_rows",
        "min(component_id) = doc_id AS stays",
    )
    duplicate_ids_df = measured(
        id_stats_df.where("n_rows > 1 OR NOT stays").drop("n_rows")
    )
    valid_df = docs.select(*DOCUMENT_COLUMNS).where("doc_id IS NOT NULL")
    unique_df = valid_df.join(duplicate_ids_df, "doc_id", "left_anti")
    merge_ids_df = duplicate_ids_df.where("stays")
    if merge_ids_df.isEmpty():
        return unique_df
    max_row = F.max(struct(*DOCUMENT_COLUMNS[1:])).alias("row")
    merged_df = (
        valid_df.join(merge_ids_df, "doc_id", "left_semi")
        .groupBy("doc_id")
        .agg(max_row)
    )
    return unique_df.union(merged_df.select("doc_id", "row.*"))


def cut_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove passages that appear in an earlier document, dropping rows that lose all their words.

    Rows sharing a `doc_id` are not deduplicated against each other, and null or empty text passes
    through unchanged. Text is compared without truncation. Empty input produces empty output.
    """
    cleaned_df = remove_repeated_passages(docs.select(*DOCUMENT_COLUMNS))
    n_chars = when(col("n_removed") > 0, length("text")).otherwise(col("n_chars"))
    remaining_df = cleaned_df.where("n_removed = 0 OR n_removed < n_words")
    return remaining_df.withColumn("n_chars", n_chars).select(*DOCUMENT_COLUMNS)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return the training mixture, with each document appearing once per epoch that samples it.

    A null language or source is treated as one not listed in the recipe, and null text counts as
    zero tokens. Rows sharing a `doc_id` are sampled together. Text is never truncated. Empty input
    produces empty output.
    """
    docs = docs.select(*DOCUMENT_COLUMNS)
    mixture = build_training_mixture(docs, PieceCodec(spark).count("text"))
    return mixture.select(docs).select(*DOCUMENT_COLUMNS)


def encode_pieces(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize each row into `token_ids` and flag whether they decode back to the original text.

    Null text is treated as an empty string. Text is never truncated, and duplicate rows are encoded
    independently. Empty input produces empty output.
    """
    return with_struct_fields(docs, PieceCodec(spark).round_trip("text")).select(
        "doc_id",
        "lang",
        "source",
        col("ids").alias("token_ids"),
        size("ids").cast("bigint").alias("n_tokens"),
        (col("decoded") == coalesce("text", lit(""))).alias("round_trips"),
    )


STAGES = [
    ("quality_rules", drop_low_quality),
    ("near_duplicates", drop_near_duplicates),
    ("repeated_passages", cut_repeated_passages),
    ("mixture", mix_sources),
    ("token_ids", encode_pieces),
]


def run_pipeline(
    spark: SparkSession, sf_dir: str, output: str | None = None
) -> DataFrame:
    """Run all stages on the `documents` table in `sf_dir` and return the final stage's output.

    Stage outputs are written under `output`, which defaults to a new directory in
    `spark.checkpoint.dir`. Completed stages are skipped, so use a new `output` for new documents.
    """
    output = output or new_scratch_dir(spark, "corpus")
    docs = read_table(spark, sf_dir, "documents")
    resuming = True
    for name, stage in STAGES:
        path = join_path(output, name)
        resuming = resuming and is_committed(spark, path)
        docs = (
            load_table(spark, path)
            if resuming
            else save_table(stage(spark, docs, sf_dir), path)
        )
    return docs


if __name__ == "__main__":
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument("source", help="folder that holds documents.parquet")
    parser.add_argument("output", help="folder for the stages' tables")
    arguments = parser.parse_args()
    tokens = run_pipeline(build_session(), arguments.source, arguments.output)
    tokens.groupBy("lang").agg(
        count("*").alias("rows"), F.sum("n_tokens").alias("tokens")
    ).show()
