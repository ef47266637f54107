"""Flat-array utilities for batches of texts split into words, lines or other parts."""

from typing import Self

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

# Odd multipliers with well-mixed bits, from the SplitMix64 generator.
_GOLDEN = 0x9E3779B97F4A7C15
_SCRAMBLER = 0xBF58476D1CE4E5B9


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Convert run lengths to start offsets, followed by the final end offset."""
    return np.cumulative_sum(lengths, dtype=np.int64, include_initial=True)


def texts_to_utf8(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated UTF-8 bytes of the texts and their byte offsets."""
    texts = texts.cast(pa.large_binary())
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64, len(texts) + 1, 8 * texts.offset)
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def utf8_to_texts(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build a string array from UTF-8 bytes and offsets. Inverse of `texts_to_utf8`."""
    return pa.LargeStringArray.from_buffers(
        len(offsets) - 1, pa.py_buffer(offsets), pa.py_buffer(data)
    ).cast(pa.string())


def texts_to_code_points(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated Unicode code points of the texts and the length of each text."""
    utf32_bytes = texts_to_utf8(texts)[0].tobytes().decode().encode("utf-32-le")
    return np.frombuffer(utf32_bytes, "<u4"), pc.utf8_length(texts).to_numpy()


def lists_of(values: np.ndarray | pa.Array, offsets: np.ndarray) -> pa.ListArray:
    """Build a list array by splitting `values` at `offsets`."""
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def unique_counts(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the distinct values in ascending order and their counts."""
    return np.unique(values, return_counts=True)


def factorize_rows(matrix: np.ndarray) -> np.ndarray:
    """Encode matrix rows as 0-based integer codes, assigned in order of first appearance."""
    row_type = pa.binary(matrix.shape[1] * matrix.itemsize)
    buffer = pa.py_buffer(np.ascontiguousarray(matrix).reshape(-1))
    rows = pa.Array.from_buffers(row_type, len(matrix), [None, buffer])
    return rows.dictionary_encode().indices.to_numpy()


def first_occurrence_indices(codes: np.ndarray) -> np.ndarray:
    """Return the index of the first occurrence of each code from `factorize_rows`."""
    return np.flatnonzero(np.diff(np.maximum.accumulate(codes), prepend=-1))


def mixed(left: np.ndarray, right: np.ndarray | int) -> np.ndarray:
    """Combine two unsigned 64-bit hashes. Changing exactly one input always changes the result."""
    hashes = left * _GOLDEN
    hashes += right
    hashes ^= hashes >> 32
    hashes *= _SCRAMBLER
    return hashes


def window_hashes(hashes: np.ndarray, window_size: int) -> np.ndarray:
    """Hash each sliding window of `window_size` hashes. Each step combines two shorter windows."""
    current_size = 1
    while current_size < window_size:
        step = min(current_size, window_size - current_size)
        hashes = mixed(hashes[:-step], hashes[step:])
        current_size = current_size + step
    return hashes


def window_starts(text_indices: np.ndarray, window_size: int) -> np.ndarray:
    """Return the start indices of the windows of `window_size` parts that lie within one text."""
    end_text_indices = text_indices[window_size - 1 :]
    return np.flatnonzero(text_indices[: len(end_text_indices)] == end_text_indices)


def window_coverage_mask(
    starts: np.ndarray, window_size: int, n_parts: int
) -> np.ndarray:
    """Return a mask of the parts covered by any window. The window `starts` must be distinct."""
    deltas = np.zeros(n_parts + 1, np.int32)
    deltas[starts] = 1
    deltas[starts + window_size] -= 1
    return np.cumsum(deltas[:-1], dtype=np.int32) > 0


class TextParts:
    """Dictionary-encoded parts of a batch of texts, so each distinct part is processed once.

    `distinct` holds the unique parts, and `ids` holds each occurrence's index into it. The parts
    of text `i` are `ids[offsets[i]:offsets[i + 1]]`.
    """

    def __init__(self, parts: pa.Array, offsets: np.ndarray):
        encoded = parts.dictionary_encode()
        self.distinct: pa.Array = encoded.dictionary
        self.ids: np.ndarray = encoded.indices.to_numpy()
        self.offsets = offsets
        self.counts = np.diff(offsets)

    @classmethod
    def from_lists(cls, lists: pa.Array) -> Self:
        """Build from texts that are already split. A null list is treated as empty."""
        return cls(
            lists.flatten(),
            lengths_to_offsets(lists.value_lengths().fill_null(0).to_numpy()),
        )

    @classmethod
    def words(cls, texts: pa.Array) -> Self:
        """Split texts into words on ASCII whitespace (space and U+0009 to U+000D)."""
        trimmed = pc.ascii_trim_whitespace(texts)
        trimmed_or_null = pc.if_else(
            pc.equal(pc.binary_length(trimmed), 0), None, trimmed
        )
        return cls.from_lists(pc.ascii_split_whitespace(trimmed_or_null))

    def owners(self) -> np.ndarray:
        """Return the index of the text that each occurrence belongs to."""
        return np.repeat(np.arange(len(self.counts), dtype=np.int32), self.counts)

    def totals(self, values) -> np.ndarray:
        """Sum `values` over each text, given one integer per distinct part."""
        return np.diff(
            lengths_to_offsets(np.asarray(values, np.int64)[self.ids])[self.offsets]
        )

    def chained(self, lists: pa.ListArray) -> pa.ListArray:
        """Concatenate `lists` over each text, given one list per distinct part."""
        occurrences = lists.take(self.ids)
        return lists_of(
            occurrences.values, occurrences.offsets.to_numpy()[self.offsets]
        )

    def fingerprints(self) -> np.ndarray:
        """Return a 128-bit hash of each distinct part as two uint64 columns."""
        parts = self.distinct.cast(pa.large_binary()).to_numpy(zero_copy_only=False)
        return np.frombuffer(
            b"".join(map(xxhash.xxh3_128_digest, parts)), np.uint64
        ).reshape(-1, 2)
