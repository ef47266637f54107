"""Build each document's set of word n-grams (shingles), ordered by ascending global frequency.

This supports prefix filtering: under any common ordering, two sets with Jaccard similarity t share
an element within the first `1 - t` fraction of each set. With the rarest shingles first, an
original document's prefix contains only unique shingles, so it is pruned before any join.
"""

from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import from_arrow_schema

from tipoff.llm.blocks import DocumentBlocks, TaskSizes
from tipoff.llm.count_min import CountMinSketch
from tipoff.llm.parts import TextParts, lengths_to_offsets, window_hashes, window_starts

# Parity sketch size in 64-bit words, enough to distinguish sets of up to about 1,000 shingles.
PARITY_SKETCH_WORDS = 8

_SETS_SCHEMA = pa.schema(
    {
        "doc_id": pa.int64(),
        "n_shingles": pa.int64(),
        "digest": pa.binary(),
        "anchor": pa.int64(),
        "n_shared": pa.int32(),
        "n_indexed": pa.int32(),
        "prefix": pa.list_(pa.int64()),
        "shared": pa.list_(pa.int64()),
        "outline": pa.list_(pa.int64()),
    }
)


def _hash_shingles(
    block: pa.Table, shingle_words: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the flattened 64-bit hashes of each text's distinct shingles, and per-text offsets."""
    words = TextParts.words(pc.ascii_lower(block["text"].combine_chunks()))
    # Pad short texts to a single shingle that represents the entire word sequence.
    padding = np.where(words.counts > 0, np.maximum(shingle_words - words.counts, 0), 0)
    padded = np.insert(
        words.fingerprints()[words.ids, 0], np.repeat(words.offsets[1:], padding), 0
    )
    doc_indices = np.repeat(np.arange(len(block)), words.counts + padding)
    starts = window_starts(doc_indices, shingle_words)
    hashes = window_hashes(padded, shingle_words)[starts]
    offsets = lengths_to_offsets(np.bincount(doc_indices[starts], minlength=len(block)))
    for start, stop in pairwise(offsets):
        hashes[start:stop].sort()
    is_first = np.ones(len(hashes) + 1, bool)
    is_first[1:-1] = hashes[1:] != hashes[:-1]
    is_first[offsets] = True
    return hashes[is_first[:-1]], lengths_to_offsets(is_first[:-1])[offsets]


def compute_parity_sketch(elements: np.ndarray) -> np.ndarray:
    """Assign hashes to bins and return a bitmap with one parity bit per bin.

    Common elements cancel out, so the Hamming distance between two sketches is a lower bound on
    the size of the sets' symmetric difference (Sandes et al., "Bitmap Filter", 2017).
    """
    n_bins = 64 * PARITY_SKETCH_WORDS
    return np.packbits(np.bincount(elements % n_bins, minlength=n_bins) % 2).view(
        np.int64
    )


def _build_ordered_sets(
    doc_ids: list,
    hashes: np.ndarray,
    offsets: np.ndarray,
    counts: np.ndarray,
    threshold_pct: int,
) -> pa.Table:
    sizes = np.diff(offsets)
    n_shared = np.diff(lengths_to_offsets(counts > 1)[offsets])
    # Minimum overlap needed to match a set of any size, and a set of equal or larger size.
    min_overlap = -(-threshold_pct * sizes // 100)
    min_index_overlap = -(-2 * threshold_pct * sizes // (100 + threshold_pct))
    rows = [
        {"doc_id": doc_id, "n_shingles": size} for doc_id, size in zip(doc_ids, sizes)
    ]
    seen = set()
    for i in np.flatnonzero((sizes > 0) & (n_shared >= min_overlap)):
        doc_slice = slice(offsets[i], offsets[i + 1])
        digest = xxhash.xxh3_128_digest(hashes[doc_slice].tobytes())
        if doc_ids[i] is None or (doc_ids[i], digest) in seen:
            continue
        seen.add((doc_ids[i], digest))
        is_shared = counts[doc_slice] > 1
        elements = (hashes[doc_slice][is_shared] >> 5).astype(np.int64)
        # Pack log2(frequency) into the high bits so that a numeric sort puts rare shingles first.
        shared = np.sort(
            np.log2(counts[doc_slice][is_shared]).astype(np.int64) << 59 | elements
        )
        rows[i] |= {
            "digest": digest,
            "anchor": elements.min(),
            "n_shared": len(shared),
            "n_indexed": max(0, len(shared) - min_index_overlap[i] + 1),
            "prefix": shared[: len(shared) - min_overlap[i] + 1],
            "shared": shared,
            "outline": compute_parity_sketch(elements),
        }
    return pa.Table.from_pylist(rows, _SETS_SCHEMA)


def build_ordered_shingle_sets(
    docs: DataFrame, shingle_words: int, threshold_pct: int, sizes: TaskSizes
) -> DataFrame:
    """Return `doc_id` and `n_shingles` for each row. Rows that could have a match also get:

    - `shared`: the `n_shared` shingles that may also occur in other documents, in global order.
    - `prefix`: the leading shingles of `shared`, one of which is in any matching set's prefix. For
      a match of equal or larger size, that shingle is among the first `n_indexed`.
    - `digest`, a hash of the whole set, and `anchor`, a MinHash that similar sets usually share.
    - `outline`: the parity sketch of the shared shingles, from `compute_parity_sketch`.

    Frequencies are estimated with a count-min sketch, which never reports a shared shingle as
    unique. Its errors affect only the ordering, and no result depends on that.
    """
    blocks = DocumentBlocks(docs, sizes.block_bytes)
    sketch = CountMinSketch(blocks.n_bytes, depth=1, sizes=sizes)

    def build_block_sets(block: pa.Table, sketch_counts: pa.Table) -> pa.Table:
        hashes, offsets = _hash_shingles(block, shingle_words)
        counts = sketch.estimates(hashes, sketch_counts)
        return _build_ordered_sets(
            block["doc_id"].to_pylist(), hashes, offsets, counts, threshold_pct
        )

    merged_counts = sketch.merged(
        blocks, lambda block: _hash_shingles(block, shingle_words)[0]
    )
    return blocks.apply_with(
        merged_counts, build_block_sets, from_arrow_schema(_SETS_SCHEMA)
    )
