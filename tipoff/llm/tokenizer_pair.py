"""Align two tokenizers on the same texts: a byte-level BPE (A) and a SentencePiece model (B).

Token boundaries common to both split a text into *groups*. A *link* is an A token and a B token
whose byte ranges overlap. An A id's *equivalent* (`twins`) is the B id with identical bytes.
"""

import json
import os
import string
import sys

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import sentencepiece
import tokenizers

from tipoff.llm.parts import (
    TextParts,
    lists_of,
    lengths_to_offsets,
    unique_counts,
    utf8_to_texts,
    texts_to_utf8,
)
from tipoff.llm.vocabulary import Vocabulary, read_tokenizer

BYTE_MODEL = "byte_bpe_50k.json"

# An id pair is packed into one integer: the B id in this many low bits, and the A id above it.
ID_BITS = 32

# Byte-level BPE maps these bytes to themselves, and the rest to code points starting at U+0100.
_PRINTABLE = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
_BYTE_OF_CHARACTER = {
    **{chr(byte): byte for byte in _PRINTABLE},
    **{
        chr(0x100 + n): byte
        for n, byte in enumerate(sorted({*range(256)} - {*_PRINTABLE}))
    },
}

_LAST_WHITE_SPACE = 0x3000

# Size limit of each worker's segment alignment cache. Frequent words appear before it fills up.
_MAX_CACHE_BYTES = 32 << 20

# Limit the batch size, since the tokenizer libraries allocate several kilobytes per segment.
_SEGMENTS_PER_CALL = 8192


def read_byte_model(path: str | None = None) -> str:
    """Read a byte-level BPE model, which must use the standard split regex and not modify text."""
    model = read_tokenizer(path, BYTE_MODEL).decode()
    config = json.loads(model)
    expected = {"type": "ByteLevel", "add_prefix_space": False, "use_regex": True}
    pre_tokenizer = {"use_regex": True, **(config["pre_tokenizer"] or {})}
    if config["normalizer"] or any(
        pre_tokenizer.get(key) != value for key, value in expected.items()
    ):
        raise ValueError(
            "the tokenizer must be a byte-level BPE that leaves its input unchanged"
        )
    return model


def _byte_surfaces(model: str) -> list[bytes]:
    vocab = json.loads(model)["model"]["vocab"]
    surfaces = [b""] * (max(vocab.values()) + 1)
    for token, token_id in vocab.items():
        surfaces[token_id] = bytes(map(_BYTE_OF_CHARACTER.__getitem__, token))
    return surfaces


def map_equivalent_token_ids(byte_model: str, piece_model: bytes) -> np.ndarray:
    """Map each A id to its equivalent B id, or -1. Prefer regular pieces to byte fallback ids."""
    vocab = Vocabulary(piece_model)
    b_ids = {
        vocab.surfaces[b_id]: b_id for b_id in [*vocab.byte_ids, *vocab.ids.values()]
    }
    return np.array(
        [b_ids.get(surface, -1) for surface in _byte_surfaces(byte_model)], np.int32
    )


def split_pairs(pairs: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Split packed pairs into their A ids and B ids."""
    return (pairs >> ID_BITS).astype(np.int32), pairs.astype(np.int32)


class AlignedTexts:
    """Alignment groups and links for a text batch. `pairs` holds each distinct segment's links."""

    def __init__(self, segments: TextParts, aligned: pa.Table):
        self._segments, self._aligned = segments, aligned
        links = aligned["pairs"].combine_chunks()
        self.pairs = links.flatten().to_numpy()
        self._offsets = lengths_to_offsets(links.value_lengths().to_numpy())
        self._has_tokens = segments.totals(np.diff(self._offsets) == 0) == 0

    def _totals(self, per_segment) -> np.ndarray:
        return self._segments.totals(per_segment) * self._has_tokens

    def sizes(self) -> list[np.ndarray]:
        """Return the per-text counts of A tokens, B tokens, groups and links."""
        sizes = [self._aligned[name].to_numpy() for name in ("n_a", "n_b", "n_groups")]
        return [self._totals(size) for size in [*sizes, np.diff(self._offsets)]]

    def groups(self) -> pa.Array:
        """Return each text's groups, formatted like `a1,a2|b1;a3|b2,b3`."""
        segment_groups = (
            self._aligned["groups"].combine_chunks().take(self._segments.ids)
        )
        joined = pc.binary_join(lists_of(segment_groups, self._segments.offsets), ";")
        return pc.if_else(self._has_tokens, joined, "")

    def link_totals(self, values: np.ndarray) -> np.ndarray:
        """Sum `values`, one integer per entry in `pairs`, over each text's links."""
        return self._totals(np.diff(lengths_to_offsets(values)[self._offsets]))

    def link_lists(self, values: np.ndarray, mask: np.ndarray) -> pa.ListArray:
        """Filter `values`, one per entry in `pairs`, by `mask` and collect them per text."""
        per_segment = lists_of(values[mask], lengths_to_offsets(mask)[self._offsets])
        per_text = self._segments.chained(per_segment)
        return pc.if_else(self._has_tokens, per_text, pa.scalar([], per_text.type))

    def texts_holding(
        self, ids: np.ndarray, mask: np.ndarray, n_ids: int
    ) -> np.ndarray:
        """Return each id's document frequency over the links selected by `mask`.

        `ids` holds one integer below `n_ids` per entry in `pairs`.
        """
        id_lists = self.link_lists(ids.astype(np.int64), mask)
        keys = np.sort(
            pc.list_parent_indices(id_lists).to_numpy() * n_ids
            + id_lists.flatten().to_numpy()
        )
        return np.bincount(keys[np.diff(keys, prepend=-1) > 0] % n_ids, minlength=n_ids)


class _TokenSequence:
    """One tokenizer's `ids` across concatenated segments, with each token's end byte offset."""

    def __init__(self, id_lists: pa.ListArray, surfaces: pa.Array):
        self.counts = id_lists.value_lengths()
        self.ids = id_lists.flatten().to_numpy()
        self.ends = np.cumsum(
            pc.binary_length(surfaces).to_numpy()[self.ids], dtype=np.int64
        )

    def ids_before(self, offsets: np.ndarray) -> np.ndarray:
        return self.ids[self.ends.searchsorted(offsets)].astype(np.int64)

    def written(self, group_ends: np.ndarray) -> pa.Array:
        bounds = np.append(0, self.ends.searchsorted(group_ends, "right"))
        return pc.binary_join(
            lists_of(pa.array(self.ids).cast(pa.string()), bounds), ","
        )


class TokenizerPair:
    """Aligns batches of texts, tokenizing each distinct segment once and caching the result."""

    def __init__(self, byte_model: str, piece_model: bytes, equivalent_ids: np.ndarray):
        # Disable tokenizer parallelism, since Spark already runs one task per core.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self.twins = equivalent_ids
        self._a = tokenizers.Tokenizer.from_str(byte_model)
        self._a.no_truncation()
        self._a.no_padding()
        self._a.encode_special_tokens = True
        self._b = sentencepiece.SentencePieceProcessor(model_proto=piece_model)
        vocab = Vocabulary(piece_model)
        self._surfaces = [
            pa.array(surfaces)
            for surfaces in (_byte_surfaces(byte_model), vocab.surfaces)
        ]

        # B prepends a space to its input. An out-of-vocabulary prefix isolates it from the segment.
        vocab_chars = set("".join(vocab.ids))
        self._barrier = next(
            c for c in map(chr, range(1, sys.maxunicode)) if c not in vocab_chars
        )
        self._n_barrier_ids = len(self._b.encode(self._barrier))

        # A's pre-tokenizer splits where whitespace begins and at punctuation following a letter.
        a_boundaries = np.zeros((256, 256), bool)
        a_boundaries[:, list(string.whitespace.encode())] = True
        a_boundaries[np.ix_(list(string.ascii_letters.encode()), list(b".,;:!?"))] = (
            True
        )
        self._may_cut = a_boundaries.reshape(-1) & vocab.may_cut
        ends_space = np.zeros((256, 256), bool)
        for space in filter(str.isspace, map(chr, range(_LAST_WHITE_SPACE + 1))):
            *leading_bytes, last_byte = space.encode()
            ends_space[
                leading_bytes[-1] if leading_bytes else slice(None), last_byte
            ] = True
        self._ends_space = ends_space.reshape(-1)
        self._known = self._align_segments(pa.array([], pa.string()))

    def align(self, texts: pa.Array) -> AlignedTexts:
        """Align each text after prepending a space. Empty texts have no tokens."""
        prefix = pc.if_else(pc.equal(pc.binary_length(texts), 0), "", " ")
        data, offsets = texts_to_utf8(
            pc.binary_join_element_wise(prefix, texts.cast(pa.string()), "")
        )
        byte_pairs = data[:-1].astype(np.uint16) << 8 | data[1:]
        is_boundary = np.zeros(len(data) + 1, bool)
        is_boundary[2:-1] = (
            self._may_cut[byte_pairs[1:]] & ~self._ends_space[byte_pairs[:-1]]
        )
        is_boundary[offsets] = True
        boundaries = np.flatnonzero(is_boundary)
        segments = TextParts(
            utf8_to_texts(data, boundaries), np.searchsorted(boundaries, offsets)
        )
        return AlignedTexts(segments, self._recalled(segments.distinct))

    def _recalled(self, segments: pa.Array) -> pa.Table:
        """Return segment alignments, calling `_align_segments` only for cache misses."""
        indices = pc.index_in(self._known["segment"], segments)
        cached = self._known.filter(indices.is_valid())
        hit_indices = indices.drop_null().to_numpy()
        miss_indices = np.delete(np.arange(len(segments)), hit_indices)
        batches = np.array_split(
            miss_indices, len(miss_indices) // _SEGMENTS_PER_CALL + 1
        )
        computed = pa.concat_tables(
            self._align_segments(segments.take(batch)) for batch in batches
        )
        if self._known.nbytes + computed.nbytes <= _MAX_CACHE_BYTES:
            # Compact only the most recent rows, to keep the chunk count low with little copying.
            n_compacted = len(self._known) >> 16 << 16
            tail = pa.concat_tables(
                [self._known[n_compacted:], computed]
            ).combine_chunks()
            self._known = pa.concat_tables([self._known[:n_compacted], tail])
        return pa.concat_tables([cached, computed]).take(
            np.append(hit_indices, miss_indices).argsort()
        )

    def _tokenized(self, segments: pa.Array) -> tuple[_TokenSequence, _TokenSequence]:
        """Tokenize with A and B. A segment gets no tokens unless it round-trips through both."""
        texts = segments.to_pylist()
        a_ids = [
            encoding.ids
            for encoding in self._a.encode_batch_fast(texts, add_special_tokens=False)
        ]
        b_ids = self._b.encode([self._barrier + text for text in texts], num_threads=1)
        b_ids = [ids[self._n_barrier_ids :] for ids in b_ids]
        encoded, is_lossless = [
            pa.array(ids, pa.list_(pa.int32())) for ids in (a_ids, b_ids)
        ], True
        for id_lists, surfaces in zip(encoded, self._surfaces):
            decoded = pc.binary_join(
                lists_of(surfaces.take(id_lists.values), id_lists.offsets), b""
            )
            is_lossless = pc.and_(
                is_lossless, pc.equal(decoded, segments.cast(pa.binary()))
            )
        valid_ids = [
            pc.if_else(is_lossless, id_lists, pa.scalar([], id_lists.type))
            for id_lists in encoded
        ]
        return tuple(map(_TokenSequence, valid_ids, self._surfaces))

    def _align_segments(self, segments: pa.Array) -> pa.Table:
        """Align segments, ending a link at every token boundary and a group at every shared one."""
        a, b = self._tokenized(segments)
        link_ends, boundary_counts = unique_counts(np.append(a.ends, b.ends))
        group_ends = link_ends[boundary_counts == 2]
        pairs = a.ids_before(link_ends) << ID_BITS | b.ids_before(link_ends)
        groups = pc.binary_join_element_wise(
            a.written(group_ends), b.written(group_ends), "|"
        )

        bounds = np.append(0, a.ends)[lengths_to_offsets(a.counts.to_numpy())]
        groups = lists_of(groups, group_ends.searchsorted(bounds, "right"))
        return pa.table(
            {
                "segment": segments,
                "n_a": a.counts,
                "n_b": b.counts,
                "n_groups": groups.value_lengths(),
                "groups": pc.binary_join(groups, ";"),
                "pairs": lists_of(pairs, link_ends.searchsorted(bounds, "right")),
            }
        )
