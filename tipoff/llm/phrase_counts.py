"""Exact counts of the frequent phrases in a corpus, per language.

The first pass counts words and assigns ids to the frequent ones. No phrase is more frequent than
its rarest word, so infrequent words need no id. The second pass counts each task's id n-grams in
quotient filters, one per fingerprint shard, and then merges the filters by shard. This map-side
aggregation emits a phrase about once per million words, whatever its frequency, avoiding hot keys.
"""

import math
from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    lit,
    make_valid_utf8,
    spark_partition_id,
)

from tipoff.core.ordering import with_position
from tipoff.core.parallel import get_core_count
from tipoff.core.relational import aggregate
from tipoff.core.workspace import Workspace
from tipoff.llm.blocks import DEFAULT_SIZES, DocumentBlocks
from tipoff.llm.columns import sanitize_utf8
from tipoff.llm.parts import (
    TextParts,
    lists_of,
    lengths_to_offsets,
    utf8_to_texts,
    texts_to_utf8,
)
from tipoff.llm.quotient_filter import FingerprintCounts, NgramCodec, QuotientFilter
from tipoff.llm.tasks import WorkerSingleton, limit_arrow_batch_size, iter_text_slices

UNKNOWN_LANGUAGE = "und"

# Punctuation and line breaks end a segment, which phrases cannot cross. Spaces and tabs split words.
_STOPS, _GAPS = b".,;:!?\n\v\f\r", b" \t"
_IS_STOP = np.isin(np.arange(256), list(_STOPS))
_IS_WORD_BYTE = ~np.isin(np.arange(256), list(_STOPS + _GAPS))

# Sentinel for an infrequent word or a segment boundary in a sequence of word ids.
_NO_ID = -1

_SHARDS_PER_TASK = 4
_FILTER_SCHEMA = (
    "n_words bigint, shard bigint, shard_bits bigint, size bigint, occupied binary,"
    " run_ends binary, remainders array<binary>, repeated binary, counters binary"
)


@dataclass(frozen=True)
class CountingSizes:
    """Sharding and broadcast settings for phrase counting. They do not affect the results.

    A task buffers the n-grams of about `shard_words` words, at roughly 150 bytes each, and
    partitions them into at most 2 ** `fan_out_bits` shards; more shards require extra merge rounds.
    The vocabulary is broadcast if it fits in `broadcast_bytes`, and otherwise joined to text blocks.
    """

    shard_words: int = 1 << 20
    fan_out_bits: int = 11
    broadcast_bytes: int = 32 << 20

    def __post_init__(self):
        if min(self.shard_words, self.fan_out_bits) < 1:
            raise ValueError("shard_words and fan_out_bits must be at least 1")


DEFAULT_COUNTING_SIZES = CountingSizes()


class _WordBatch:
    """Tokenized texts. `terms` holds distinct (`lang`, `word`) pairs; `places` indexes into it."""

    def __init__(self, texts: pa.Array, langs: pa.Array):
        terminated_texts = pc.binary_join_element_wise(
            pc.ascii_lower(texts.cast(pa.string())), ".", ""
        )
        data, offsets = texts_to_utf8(terminated_texts)
        in_word = _IS_WORD_BYTE[data]
        starts, ends = np.flatnonzero(np.diff(in_word, prepend=False)).reshape(-1, 2).T
        tokens = utf8_to_texts(data[in_word], lengths_to_offsets(ends - starts))
        words = TextParts(tokens, starts.searchsorted(offsets))
        self._piece_ends = starts.searchsorted(np.flatnonzero(_IS_STOP[data]))

        langs = langs.dictionary_encode()
        lang_ids = np.repeat(langs.indices.to_numpy().astype(np.int64), words.counts)
        terms = pa.array(lang_ids << 32 | words.ids).dictionary_encode()
        lang_ids, word_ids = np.divmod(terms.dictionary.to_numpy(), 1 << 32)
        self.terms = pa.record_batch(
            {
                "lang": langs.dictionary.take(lang_ids),
                "word": words.distinct.take(word_ids),
            }
        )
        self.places = terms.indices.to_numpy()

    def ids(self, id_lookup: dict[str, int]) -> np.ndarray:
        """Return a flat array of word ids, with `_NO_ID` after each segment."""
        term_ids = np.array(
            [id_lookup.get(key, _NO_ID) for key in _term_keys(self.terms)], np.int64
        )
        return np.insert(term_ids[self.places], self._piece_ends, _NO_ID)


def _term_keys(terms: pa.Table | pa.RecordBatch) -> np.ndarray:
    word, lang = (terms[name].cast(pa.string()) for name in ("word", "lang"))
    return pc.binary_join_element_wise(word, lang, " ").to_numpy(zero_copy_only=False)


def _build_id_lookup(vocabulary: pa.Table) -> dict[str, int]:
    return dict(zip(_term_keys(vocabulary), vocabulary["id"].to_numpy().tolist()))


def _tokenize_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[_WordBatch]:
    for batch in batches:
        start = 0
        for texts in iter_text_slices(batch["text"]):
            yield _WordBatch(texts, batch["lang"].slice(start, len(texts)))
            start += len(texts)


def _count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for words in _tokenize_batches(batches):
        yield words.terms.append_column("n", pa.array(np.bincount(words.places)))


def _build_filter_batch(
    counts: FingerprintCounts, codec: NgramCodec, shard_bits: int
) -> pa.RecordBatch:
    filters = list(QuotientFilter.per_shard(counts, codec, shard_bits))
    field_types = [
        *[pa.int64()] * 3,
        pa.binary(),
        pa.binary(),
        pa.list_(pa.binary()),
        *[pa.binary()] * 2,
    ]
    columns = {
        name: pa.array(
            [getattr(shard_filter, name) for shard_filter in filters], field_type
        )
        for name, field_type in zip(QuotientFilter._fields, field_types)
    }
    return pa.record_batch({"n_words": np.full(len(filters), codec.n_words), **columns})


@dataclass(frozen=True)
class _NGramCounter:
    """Counts n-grams of 2 to `max_words` word ids, using 2 ** `shard_bits` shards per length."""

    max_words: int
    id_bits: int
    shard_bits: int
    sizes: CountingSizes

    def filters(
        self, batches: Iterable[pa.RecordBatch], id_lookup: dict[str, int]
    ) -> Iterator[pa.RecordBatch]:
        """Yield a task's n-gram counts as quotient filters, flushing every `shard_words` words."""
        buffered_ids = [np.zeros(0, np.int64)]
        for words in _tokenize_batches(batches):
            buffered_ids.append(words.ids(id_lookup))
            if sum(map(len, buffered_ids)) >= self.sizes.shard_words:
                yield from self._filters_of(np.concatenate(buffered_ids))
                del buffered_ids[1:]
        yield from self._filters_of(np.concatenate(buffered_ids))

    def _filters_of(self, ids: np.ndarray) -> Iterator[pa.RecordBatch]:
        starts = np.flatnonzero(ids != _NO_ID)
        for n_words in range(2, self.max_words + 1):
            starts = starts[ids[starts + n_words - 1] != _NO_ID]
            codec = NgramCodec(n_words, self.id_bits)
            fingerprints = codec.fingerprints([ids[starts + n] for n in range(n_words)])
            counts = FingerprintCounts.summed(
                fingerprints, np.ones(len(starts), np.int64)
            )
            yield _build_filter_batch(
                counts, codec, min(self.shard_bits, self.sizes.fan_out_bits)
            )

    def _merged(self, rows: pa.Table) -> tuple[FingerprintCounts, NgramCodec]:
        codec = NgramCodec(rows["n_words"][0].as_py(), self.id_bits)
        filters = (
            QuotientFilter(**row)
            for row in rows.select(QuotientFilter._fields).to_pylist()
        )
        return (
            FingerprintCounts.merged(
                shard_filter.counts(codec) for shard_filter in filters
            ),
            codec,
        )

    def frequent(self, filters_df: DataFrame, min_count: int) -> DataFrame:
        """Merge the per-task filters and return the `ids` and count `f` of each frequent n-gram.

        Shards that are coarser than the final ones are salted with a `team` column, so that every
        merge is about the same size. The salt is derived from the task's partition id.
        """
        n_shards = (self.max_words - 1) << self.shard_bits
        n_tasks = max(
            get_core_count(filters_df.sparkSession), n_shards // _SHARDS_PER_TASK
        )

        def group_by_shard(df: DataFrame, bits: int):
            salt = spark_partition_id() % (1 << self.shard_bits - bits)
            group_cols = ["n_words", "shard", "team"]
            return (
                df.withColumn("team", salt)
                .repartition(n_tasks, *group_cols)
                .groupBy(*group_cols)
            )

        def merge_and_reshard(df: DataFrame, bits: int) -> DataFrame:
            next_bits = min(bits + self.sizes.fan_out_bits, self.shard_bits)
            return group_by_shard(df, bits).applyInArrow(
                lambda group: pa.table(
                    _build_filter_batch(*self._merged(group), next_bits)
                ),
                _FILTER_SCHEMA,
            )

        def extract_frequent_n_grams(group: pa.Table) -> pa.Table:
            (fingerprints, counts), codec = self._merged(group)
            ids = codec.n_grams(fingerprints[:, counts >= min_count])
            id_lists = lists_of(
                ids.reshape(-1), np.arange(len(ids) + 1) * codec.n_words
            )
            return pa.table({"ids": id_lists, "f": counts[counts >= min_count]})

        for bits in range(
            self.sizes.fan_out_bits, self.shard_bits, self.sizes.fan_out_bits
        ):
            filters_df = merge_and_reshard(filters_df, bits)
        shards = group_by_shard(filters_df, self.shard_bits)
        return shards.applyInArrow(
            extract_frequent_n_grams, "ids array<bigint>, f bigint"
        )


def _build_filters_by_broadcast(
    texts: DataFrame, vocabulary: DataFrame, counter: _NGramCounter
) -> DataFrame:
    id_lookup = WorkerSingleton(
        texts.sparkSession, _build_id_lookup, vocabulary.toArrow()
    )
    input_df = texts.select("text", "lang")
    return input_df.mapInArrow(
        lambda batches: counter.filters(batches, id_lookup.get()), _FILTER_SCHEMA
    )


def _build_filters_by_join(
    texts: DataFrame, vocabulary: DataFrame, counter: _NGramCounter
) -> DataFrame:
    """Join each block's distinct words to the vocabulary to get their ids, then count n-grams."""

    def get_distinct_terms(block: pa.Table) -> pa.Table:
        terms = pa.Table.from_batches(
            words.terms for words in _tokenize_batches(block.to_batches())
        )
        distinct_terms = terms.group_by(
            terms.column_names, use_threads=False
        ).aggregate([])
        return distinct_terms.append_column(
            "block", pa.repeat(block["block"][0], len(distinct_terms))
        )

    def count_n_grams(block: pa.Table, block_vocabulary: pa.Table) -> pa.Table:
        return pa.Table.from_batches(
            counter.filters(block.to_batches(), _build_id_lookup(block_vocabulary))
        )

    blocks = DocumentBlocks(texts, DEFAULT_SIZES.block_bytes, carry=("lang",))
    block_terms_df = blocks.apply(
        get_distinct_terms, "lang string, word string, block bigint"
    )
    return blocks.apply_with(
        block_terms_df.join(vocabulary, ["lang", "word"]), count_n_grams, _FILTER_SCHEMA
    )


def _decode_n_grams(n_grams_df: DataFrame, vocabulary: DataFrame) -> DataFrame:
    exploded_df = n_grams_df.selectExpr(
        "ids", "f", "posexplode(ids) AS (place, id)"
    ).join(vocabulary, "id")
    words_expr = "sort_array(collect_list(struct(place, word))).word"
    return aggregate(exploded_df, ["lang", "ids", "f"], f"{words_expr} AS words").drop(
        "ids"
    )


def find_frequent_phrases(
    docs: DataFrame,
    min_count: int = 30,
    max_words: int = 4,
    sizes: CountingSizes = DEFAULT_COUNTING_SIZES,
) -> DataFrame:
    """Find phrases of 1 to `max_words` words that occur at least `min_count` times in a language.

    `docs` has `doc_id`, `text` and `lang`; other columns are ignored. ASCII letters are lowercased,
    and texts are split into segments at `.,;:!?` and U+000A to U+000D, then into words at spaces
    and tabs. Returns `lang`, the phrase's `words`, its frequency `f` within segments, including
    overlaps, and the language's total word count `n`. The result is stored in the shared folder.

    Texts are never truncated, and rows are not deduplicated. A null text is treated as empty, a
    null language becomes `und`, and ids may be null. Empty input produces no rows.
    """
    if min_count < 1 or max_words < 2:
        raise ValueError("min_count must be at least 1, and max_words at least 2")
    spark = docs.sparkSession
    limit_arrow_batch_size(spark)
    lang = coalesce(make_valid_utf8("lang"), lit(UNKNOWN_LANGUAGE))
    texts = docs.select(
        "doc_id", sanitize_utf8("text").alias("text"), lang.alias("lang")
    )
    with Workspace(spark) as workspace:
        partial_counts_df = texts.drop("doc_id").mapInArrow(
            _count_words, "lang string, word string, n long"
        )
        word_counts_df = workspace.store(
            aggregate(partial_counts_df, ["lang", "word"], "sum(n) AS f")
        )
        lang_totals_df = workspace.store(
            aggregate(word_counts_df, ["lang"], "sum(f) AS n")
        )
        indexed_words_df = with_position(
            word_counts_df.where(col("f") >= min_count), ["word", "lang"]
        )
        frequent_words_df = workspace.store(
            indexed_words_df.selectExpr("lang", "word", "f", "position - 1 AS id")
        )

        n_ids, n_occurrences, n_bytes = aggregate(
            frequent_words_df,
            [],
            "count(1)",
            "sum(f)",
            "sum(octet_length(lang || word) + 16)",
        ).first()
        n_shards = max(
            math.ceil((n_occurrences or 0) / sizes.shard_words), get_core_count(spark)
        )
        id_bits = max(n_ids.bit_length(), 1)
        shard_bits = (n_shards - 1).bit_length()
        counter = _NGramCounter(max_words, id_bits, shard_bits, sizes)
        vocabulary = frequent_words_df.drop("f")
        can_broadcast = (n_bytes or 0) <= sizes.broadcast_bytes
        filters_df = (
            _build_filters_by_broadcast if can_broadcast else _build_filters_by_join
        )(texts, vocabulary, counter)
        n_grams_df = workspace.store(counter.frequent(filters_df, min_count))

        unigrams_df = frequent_words_df.selectExpr("lang", "array(word) AS words", "f")
        phrases_df = unigrams_df.unionByName(_decode_n_grams(n_grams_df, vocabulary))
        return workspace.keep(phrases_df.join(lang_totals_df, "lang"))
