"""Align two tokenizers over a corpus to transfer data or embeddings between them.

The first pass computes the document frequency of each linked pair of ids. Most links are between
equivalent tokens (identical bytes), which each task counts in one vocabulary-sized vector. Only the
other pairs are shuffled, after partial aggregation in each task. The second pass adds each
document's alignment groups and scores its links by frequency. Texts are not shuffled as long as
the counts fit in a broadcast.
"""

from collections.abc import Iterator
from itertools import accumulate

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    expr,
    inline,
    length,
    lit,
    posexplode,
    sha2,
    struct,
    unhex,
)

from tipoff.core.relational import aggregate
from tipoff.core.storage import measured
from tipoff.core.workspace import Workspace
from tipoff.llm.columns import columns_except, sanitize_utf8
from tipoff.llm.tasks import (
    WorkerSingleton,
    limit_arrow_batch_size,
    map_texts,
    iter_text_slices,
)
from tipoff.llm.tokenizer_pair import (
    ID_BITS,
    TokenizerPair,
    read_byte_model,
    split_pairs,
    map_equivalent_token_ids,
)
from tipoff.llm.vocabulary import read_piece_model

# At 17 bytes per pair, this keeps the broadcast under 70 MB.
MAX_BROADCAST_PAIRS = 4_000_000

# A task flushes its partial counts of non-equivalent pairs once it exceeds this many pairs.
_PAIRS_PER_TASK = 500_000

_COUNTS = ["n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum"]
_TALLY = pa.schema(
    {"pair": pa.int64(), "n_docs": pa.int64(), "twin_docs": pa.list_(pa.int64())}
)


def _count_token_pairs(
    tokenizers: TokenizerPair, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Yield partial counts: rows of non-equivalent pairs, then one vector for equivalent pairs."""
    equivalent_counts = np.zeros(len(tokenizers.twins), np.int64)
    pairs = n_docs = np.zeros(0, np.int64)

    def build_counts_batch() -> pa.RecordBatch:
        columns = [pairs, n_docs, pa.nulls(len(pairs), _TALLY.types[2])]
        return pa.record_batch(columns, _TALLY).filter(n_docs > 0)

    for texts in (
        texts for batch in batches for texts in iter_text_slices(batch["text"])
    ):
        aligned = tokenizers.align(texts)
        a_ids, b_ids = split_pairs(aligned.pairs)
        is_equivalent = tokenizers.twins[a_ids] == b_ids
        equivalent_counts += aligned.texts_holding(
            a_ids, is_equivalent, len(equivalent_counts)
        )

        # Put previously seen pairs first so that their dictionary indices stay stable.
        encoded = pa.array(np.append(pairs, aligned.pairs)).dictionary_encode()
        indices, pairs = (
            encoded.indices.to_numpy()[len(pairs) :],
            encoded.dictionary.to_numpy(),
        )
        n_docs = np.pad(n_docs, (0, len(pairs) - len(n_docs)))
        n_docs += aligned.texts_holding(indices, ~is_equivalent, len(pairs))
        if len(pairs) > _PAIRS_PER_TASK:
            yield build_counts_batch()
            pairs, n_docs = pairs[:0], n_docs[:0]
        pa.default_memory_pool().release_unused()
    yield build_counts_batch()
    yield pa.record_batch([[None], [None], [equivalent_counts]], _TALLY)


def _lookup_pair_counts(
    table: dict[str, np.ndarray], pairs: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return each pair's count (0 if missing) and whether it is the highest for its A id."""
    indices = table["pair"].searchsorted(pairs)
    is_found = table["pair"][indices] == pairs
    return table["n_docs"][indices] * is_found, table["is_best"][indices] & is_found


def _is_frequent_pair(counts: DataFrame, max_pairs: int) -> Column:
    """Build a predicate for equivalent pairs and up to `max_pairs` of the most frequent others."""
    bit_length = length(F.bin("n_docs"))
    histogram = sorted(
        counts.where("NOT is_twin").groupBy(bit_length).count().collect(), reverse=True
    )
    running_totals = accumulate(n_pairs for _, n_pairs in histogram)
    cutoff = next(
        (
            n_bits
            for (n_bits, _), total in zip(histogram, running_totals)
            if total > max_pairs
        ),
        0,
    )
    return col("is_twin") | (bit_length > cutoff)


class TokenAligner:
    """Aligns a byte-level BPE (A) with a SentencePiece model (B) on space-prefixed texts.

    The paths default to `byte_bpe_50k.json` and `piece_bpe_32k.model` in `TOKENIZER_DIR`. Special
    token strings are treated as plain text, and texts are never truncated. A text has no tokens if
    it is null, empty or does not round-trip byte for byte through both tokenizers. Every row counts
    as a document, including duplicates.
    """

    def __init__(
        self, spark: SparkSession, a_path: str | None = None, b_path: str | None = None
    ):
        models = read_byte_model(a_path), read_piece_model(b_path)
        self._spark = spark
        self._twins = map_equivalent_token_ids(*models)
        self._tokenizers = WorkerSingleton(spark, TokenizerPair, *models, self._twins)

    def count_links(self, docs: DataFrame) -> DataFrame:
        """Build the id mapping table in shared storage, one row per linked `a_id` and `b_id`.

        `n_docs` counts the rows whose `text` links the pair. `is_best` flags each A id's highest
        count, including ties, and `is_twin` flags ids that decode to the same bytes. The result is
        empty if the input has no tokens.
        """
        tokenizers = self._tokenizers
        limit_arrow_batch_size(self._spark)
        with Workspace(self._spark) as workspace:
            partial_counts = workspace.store(
                docs.select(sanitize_utf8("text").alias("text")).mapInArrow(
                    lambda batches: _count_token_pairs(tokenizers.get(), batches),
                    "pair bigint, n_docs bigint, twin_docs array<bigint>",
                )
            )
            pair_counts = aggregate(
                partial_counts.where("pair IS NOT NULL"),
                ["pair"],
                "sum(n_docs) AS n_docs",
            )
            non_equivalent = pair_counts.selectExpr(
                f"int(pair >> {ID_BITS}) AS a_id",
                f"int(pair % {1 << ID_BITS}) AS b_id",
                "n_docs",
                "false AS is_twin",
            )
            # An A id has at most one row per B id, which bounds the window partition size.
            is_best = "n_docs = max(n_docs) OVER (PARTITION BY a_id) AS is_best"
            links = non_equivalent.union(self._twin_rows(partial_counts))
            return workspace.keep(links.selectExpr("*", is_best))

    def _twin_rows(self, partial_counts: DataFrame) -> DataFrame:
        """Sum the per-task count vectors of equivalent pairs into at most one row per A id."""
        entries = partial_counts.selectExpr("posexplode(twin_docs) AS (a_id, n)").where(
            "n > 0"
        )
        a_ids, n_docs = aggregate(entries, ["a_id"], "sum(n)").toArrow().columns
        rows = pa.table(
            {"a_id": a_ids, "b_id": self._twins[a_ids.to_numpy()], "n_docs": n_docs}
        )
        return self._spark.createDataFrame(rows).withColumn("is_twin", lit(True))

    def with_alignment(
        self,
        docs: DataFrame,
        counts: DataFrame,
        max_broadcast_pairs: int = MAX_BROADCAST_PAIRS,
    ) -> DataFrame:
        """Add each `text`'s alignment, scored against the `count_links` output of any corpus.

        `groups` lists the ids in order, such as `a1,a2|b1;a3|b2,b3`. `n_a`, `n_b`, `n_groups` and
        `n_links` count its tokens, groups and links. `n_best` counts the links that are the most
        frequent for their A id, and `count_sum` sums the links' `n_docs`, using 0 for unknown
        pairs. A text without tokens gets zeros and no groups, and empty input produces empty
        output. Existing columns with these names are replaced.

        Pairs outside the `max_broadcast_pairs` most frequent are looked up with a join, which has
        no hot keys. This costs an extra pass but does not change the result.
        """
        is_frequent = _is_frequent_pair(counts, max_broadcast_pairs)
        keyed_counts = counts.withColumn(
            "pair", expr(f"(bigint(a_id) << {ID_BITS}) + b_id")
        )
        frequent = (
            keyed_counts.where(is_frequent)
            .select("pair", "n_docs", "is_best")
            .toArrow()
        )
        # A sentinel larger than every pair keeps binary search results in bounds.
        sentinel = {"pair": np.iinfo(np.int64).max, "n_docs": 0, "is_best": False}
        frequent = frequent.sort_by("pair")
        table = {
            name: np.append(frequent[name].to_numpy(), value)
            for name, value in sentinel.items()
        }
        broadcast_table = self._spark.sparkContext.broadcast(table)
        tokenizers = self._tokenizers

        def score_alignments(texts: pa.Array) -> pa.Array:
            aligned = tokenizers.get().align(texts)
            n_docs, is_best = _lookup_pair_counts(broadcast_table.value, aligned.pairs)
            totals = [
                *aligned.sizes(),
                aligned.link_totals(is_best),
                aligned.link_totals(n_docs),
            ]
            return pa.StructArray.from_arrays(
                [*totals, aligned.groups()], [*_COUNTS, "groups"]
            )

        def find_rare_links(texts: pa.Array) -> pa.Array:
            aligned = tokenizers.get().align(texts)
            return aligned.link_lists(
                aligned.pairs,
                _lookup_pair_counts(broadcast_table.value, aligned.pairs)[0] == 0,
            )

        passthrough = struct(*columns_except(docs, [*_COUNTS, "groups"]))
        rows = docs.select(
            passthrough.alias("row"), sanitize_utf8("text").alias("text")
        )
        rare_pairs = map_texts(self._spark, "text", find_rare_links, "array<bigint>")
        rows = _with_rare_totals(rows, rare_pairs, keyed_counts.where(~is_frequent))
        schema = ", ".join([*(f"{name} bigint" for name in _COUNTS), "groups string"])
        scores = map_texts(self._spark, "text", score_alignments, schema)
        return rows.select(
            "row", "rare_best", "rare_sum", inline(array(scores))
        ).selectExpr(
            "row.*",
            *_COUNTS[:4],
            "n_best + coalesce(rare_best, 0) AS n_best",
            "count_sum + coalesce(rare_sum, 0) AS count_sum",
            "groups",
        )


def _with_rare_totals(
    rows: DataFrame, rare_pairs: Column, rare_counts: DataFrame
) -> DataFrame:
    """Add `rare_best` and `rare_sum`, each text's totals over the pairs that were not broadcast."""
    if rare_counts.isEmpty():
        return rows.selectExpr("*", "0L AS rare_best", "0L AS rare_sum")
    keyed_rows = rows.withColumn("digest", unhex(sha2("text", 256)))
    links = keyed_rows.select(
        "digest", posexplode(rare_pairs).alias("place", "pair")
    ).distinct()
    totals = aggregate(
        links.join(rare_counts, "pair"),
        ["digest"],
        "count_if(is_best) AS rare_best",
        "sum(n_docs) AS rare_sum",
    )
    return keyed_rows.join(measured(totals), "digest", "left")
