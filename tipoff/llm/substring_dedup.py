"""Substring deduplication: remove passages that already occur in an earlier document.

Most word windows in a corpus are unique, and a count-min sketch filters out nearly all of those.
The remaining candidates are grouped by 128-bit fingerprint to find the first document containing
each. The sketch never underestimates, so no duplicate is missed. Each block emits a distinct
window only once, which prevents skew when a passage occurs in every document.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, struct, when
from pyspark.sql.types import StructType

from tipoff.llm.blocks import DEFAULT_SIZES, DocumentBlocks, TaskSizes, grouped
from tipoff.llm.columns import columns_except, quoted_col
from tipoff.llm.count_min import CountMinSketch
from tipoff.llm.parts import (
    TextParts,
    window_coverage_mask,
    first_occurrence_indices,
    lists_of,
    factorize_rows,
    lengths_to_offsets,
    unique_counts,
    utf8_to_texts,
    texts_to_utf8,
    window_hashes,
    window_starts,
)

_CANDIDATES_SCHEMA = """
    block bigint, shard bigint,
    windows array<int>, doc_ids array<bigint>, fingerprints array<bigint>
"""
_DUPLICATES_SCHEMA = "block bigint, windows array<int>"
_RESULT_SCHEMA = """
    doc_id bigint, text string, n_words bigint, n_removed bigint,
    removed_spans array<struct<start: bigint, stop: bigint>>
"""
_SENTINEL_DOC_ID = np.iinfo(np.int64).max


class _Windows:
    """A block's sliding word windows, sorted by document id so every pass sees the same order."""

    def __init__(self, block: pa.Table, size: int):
        self.docs = block.sort_by([("doc_id", "ascending"), ("text", "ascending")])
        self.texts = self.docs["text"].combine_chunks()
        self.words = TextParts.words(self.texts)
        self.owners = self.words.owners()
        self.starts = window_starts(self.owners, size)
        self.size = size
        self._word_hashes = self.words.fingerprints()

    def half_fingerprints(self, half: int) -> np.ndarray:
        """Return the first or second 64 bits of each window's fingerprint."""
        return window_hashes(self._word_hashes[:, half][self.words.ids], self.size)[
            self.starts
        ]

    def doc_ids(self) -> np.ndarray:
        """Return the document id of each window."""
        return (
            self.docs["doc_id"]
            .fill_null(_SENTINEL_DOC_ID)
            .to_numpy()[self.owners[self.starts]]
        )


def _find_candidate_windows(
    windows: _Windows, sketch: CountMinSketch, sketch_counts: pa.Table
) -> pa.Table:
    """Return the block's first occurrence of each possibly duplicated window, one row per shard."""
    halves = windows.half_fingerprints(0), windows.half_fingerprints(1)
    indices = np.flatnonzero(sketch.estimates(halves[0], sketch_counts) > 1)
    indices = indices[
        first_occurrence_indices(
            factorize_rows(np.column_stack([h[indices] for h in halves]))
        )
    ]
    shards = (halves[1][indices] >> 8).astype(np.int64) % sketch.n_shards
    indices = indices[np.argsort(shards, kind="stable")]
    shard_ids, shard_sizes = unique_counts(shards)
    offsets = lengths_to_offsets(shard_sizes)
    fingerprints = np.column_stack([half[indices] for half in halves]).view(np.int64)
    return pa.table(
        {
            "block": pa.repeat(windows.docs["block"][0], len(shard_ids)),
            "shard": shard_ids,
            "windows": lists_of(indices.astype(np.int32), offsets),
            "doc_ids": lists_of(windows.doc_ids()[indices], offsets),
            "fingerprints": lists_of(fingerprints.reshape(-1), 2 * offsets),
        }
    )


def _find_duplicate_windows(suspects: pa.Table) -> pa.Table:
    """Return, per block, the shard's candidate windows that also occur in an earlier document."""
    windows, doc_ids, fingerprints = (
        suspects[name].combine_chunks()
        for name in ("windows", "doc_ids", "fingerprints")
    )
    group_ids = factorize_rows(fingerprints.flatten().to_numpy().reshape(-1, 2))
    doc_ids = doc_ids.flatten().to_numpy()
    min_doc_ids = np.full(group_ids.max() + 1, _SENTINEL_DOC_ID)
    np.minimum.at(min_doc_ids, group_ids, doc_ids)
    is_duplicate = doc_ids > min_doc_ids[group_ids]
    offsets = lengths_to_offsets(is_duplicate)[
        lengths_to_offsets(windows.value_lengths().to_numpy())
    ]
    duplicates = lists_of(windows.flatten().filter(is_duplicate), offsets)
    return pa.table({"block": suspects["block"], "windows": duplicates}).filter(
        np.diff(offsets) > 0
    )


def _build_removal_mask(windows: _Windows, duplicates: pa.Table) -> np.ndarray:
    """Flag each word covered by a window that occurs in an earlier document in any block."""
    group_ids = factorize_rows(
        np.column_stack([windows.half_fingerprints(half) for half in (0, 1)])
    )
    first_indices = first_occurrence_indices(group_ids)
    doc_ids = windows.doc_ids()
    seen_in_other_block = np.zeros(len(first_indices), bool)
    seen_in_other_block[
        group_ids[duplicates["windows"].combine_chunks().flatten().to_numpy()]
    ] = True
    is_duplicate = seen_in_other_block[group_ids] | (
        doc_ids > doc_ids[first_indices][group_ids]
    )
    return window_coverage_mask(
        windows.starts[is_duplicate], windows.size, len(windows.owners)
    )


def _find_removed_spans(windows: _Windows, removed: np.ndarray) -> pa.ListArray:
    """Return each document's removed spans as zero-based, half-open ranges of word indices."""
    offsets = windows.words.offsets
    doc_indices = windows.owners
    continues_span = np.zeros(len(removed) + 1, bool)
    continues_span[1:-1] = removed[:-1] & removed[1:]
    continues_span[offsets] = False
    starts = np.flatnonzero(removed & ~continues_span[:-1])
    ends = np.flatnonzero(removed & ~continues_span[1:])
    doc_starts = offsets[doc_indices[starts]]
    spans = pa.StructArray.from_arrays(
        [starts - doc_starts, ends + 1 - doc_starts], ["start", "stop"]
    )
    return lists_of(spans, np.searchsorted(starts, offsets))


def _remove_words(texts: pa.Array, removed: np.ndarray) -> pa.Array:
    """Remove the flagged words and their trailing whitespace from each text."""
    data, offsets = texts_to_utf8(texts)
    is_space = (data == 0x20) | ((data >= 0x09) & (data <= 0x0D))
    is_text_start = np.zeros(len(data) + 1, bool)
    is_text_start[offsets] = True
    is_word_start = np.r_[~is_space, False] & (is_text_start | np.r_[False, is_space])
    boundaries = np.flatnonzero(is_text_start | is_word_start)
    keep_mask = np.ones(len(boundaries) - 1, bool)
    keep_mask[is_word_start[boundaries[:-1]]] = ~removed
    lengths = np.diff(boundaries)
    new_offsets = lengths_to_offsets(lengths * keep_mask)[
        np.searchsorted(boundaries, offsets)
    ]
    return utf8_to_texts(data[np.repeat(keep_mask, lengths)], new_offsets)


def remove_repeated_passages(
    docs: DataFrame, window_words: int = 13, sizes: TaskSizes = DEFAULT_SIZES
) -> DataFrame:
    """Remove from `text` every word in a window that also occurs under a smaller `doc_id`.

    A window is `window_words` consecutive words, matched against the original input without
    normalization. All rows are returned, with `n_words`, `n_removed` and `removed_spans` (word
    index ranges) added. The remaining text keeps its whitespace, so a text without duplicates is
    unchanged, and a null text stays null.

    Rows with the same id are not deduplicated against each other, and null ids sort last. Input
    columns with the same name as an added column are replaced. Each text is processed whole in a
    single task, regardless of length. Empty input produces empty output.
    """
    if window_words < 1:
        raise ValueError("window_words must be at least 1")
    result_schema = StructType.fromDDL(_RESULT_SCHEMA)
    added_cols = result_schema.names[2:]
    input_cols = docs.select(*columns_except(docs, added_cols)).columns
    has_text = col("text").isNotNull().alias("text")
    packed = docs.select(
        "doc_id",
        "text",
        struct(*columns_except(docs, ["text", *added_cols]), has_text).alias("row"),
    )
    blocks = DocumentBlocks(packed, sizes.block_bytes, carry=("row",))
    # One counter per input byte in each sketch row gives about 2% false positives on prose.
    sketch = CountMinSketch(blocks.n_bytes, depth=2, ceiling=2, sizes=sizes)

    def hash_windows(block: pa.Table) -> np.ndarray:
        return _Windows(block, window_words).half_fingerprints(0)

    def find_candidates(block: pa.Table, sketch_counts: pa.Table) -> pa.Table:
        return _find_candidate_windows(
            _Windows(block, window_words), sketch, sketch_counts
        )

    def remove_duplicates(block: pa.Table, duplicates: pa.Table) -> pa.Table:
        windows = _Windows(block, window_words)
        removed = _build_removal_mask(windows, duplicates)
        return pa.table(
            {
                "doc_id": windows.docs["doc_id"],
                "text": _remove_words(windows.texts, removed),
                "n_words": windows.words.counts,
                "n_removed": np.bincount(windows.owners[removed], minlength=len(block)),
                "removed_spans": _find_removed_spans(windows, removed),
                "row": windows.docs["row"],
            }
        )

    candidates = blocks.apply_with(
        sketch.merged(blocks, hash_windows), find_candidates, _CANDIDATES_SCHEMA
    )
    shards = grouped(candidates, "shard", min_tasks=blocks.min_tasks)
    duplicates = shards.applyInArrow(_find_duplicate_windows, _DUPLICATES_SCHEMA)
    deduplicated = blocks.apply_with(
        duplicates,
        remove_duplicates,
        StructType([*result_schema, packed.schema["row"]]),
    )
    row = col("row")
    restored_cols = [
        (
            when(row["text"], quoted_col("text"))
            if name.lower() == "text"
            else row[name]
        ).alias(name)
        for name in input_cols
    ]
    return deduplicated.select(*restored_cols, *added_cols)
