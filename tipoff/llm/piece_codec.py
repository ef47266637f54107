"""SentencePiece encoding and decoding for BPE models, using a prefix table.

A token sequence is the BPE encoding of its text if and only if each adjacent pair is the BPE
encoding of that pair's text. Every prefix of a text therefore has one possible last token: the
piece that ends there and is compatible with the last token of the preceding prefix. One pass over
the automaton's matches fills the table, and the ids are recovered by backtracking through it.
"""

import math
import re
from array import array
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, SparkSession
from pyspark.sql.functions import arrow_udf

from tipoff.llm.parts import lists_of, lengths_to_offsets, texts_to_utf8
from tipoff.llm.tasks import (
    BoundedCache,
    WorkerSingleton,
    limit_arrow_batch_size,
    map_texts,
)
from tipoff.llm.vocabulary import Vocabulary, build_automaton, read_piece_model

_NO_MERGE = -math.inf
_ESCAPED_BYTE_PATTERN = re.compile("[\udc80-\udcff]")


class PrefixTableEncoder:
    """Encodes batches of texts inside a task."""

    def __init__(self, model: bytes):
        self.vocabulary = Vocabulary(model)
        self._scores = self.vocabulary.scores
        self._merged_pieces = build_automaton(
            piece for piece in self._scores if len(piece) > 1
        )
        self._histories = BoundedCache(self._history)
        self._compatible = BoundedCache(self._is_compatible, max_entries=150_000)
        self._segment_ids = BoundedCache(self._encode_segment)

    def encode(self, texts: pa.Array) -> pa.ListArray:
        """Return the token ids of each text."""
        segments = self.vocabulary.segments(texts)
        return segments.chained(self._ids_of(segments.distinct))

    def count(self, texts: pa.Array) -> pa.Array:
        """Return the token count of each text."""
        segments = self.vocabulary.segments(texts)
        return pa.array(
            segments.totals(self._ids_of(segments.distinct).value_lengths())
        )

    def _ids_of(self, segments: pa.Array) -> pa.ListArray:
        data, offsets = texts_to_utf8(
            pa.array(self._segment_ids.of_each(segments), pa.large_binary())
        )
        return lists_of(data.view(np.int32), offsets // 4)

    def _encode_segment(self, segment: str) -> bytes:
        # A prefix's last token defaults to its last character unless a longer piece is compatible.
        last_token = ["", *segment]
        resolved_end = -1
        for end, piece in self._merged_pieces.iter(segment):
            if (
                end != resolved_end
                and self._compatible[last_token[end + 1 - len(piece)], piece]
            ):
                last_token[end + 1], resolved_end = piece, end

        ids, prefix_length = array("i"), len(segment)
        while prefix_length:
            token = last_token[prefix_length]
            prefix_length -= len(token)
            if token in self.vocabulary.ids:
                ids.append(self.vocabulary.ids[token])
            else:
                ids.extend(
                    self.vocabulary.byte_ids[byte] for byte in reversed(token.encode())
                )
        return ids[::-1].tobytes()

    def _history(self, token: str) -> list[tuple[str, str, float]]:
        """Return a token's merge history as (first symbol, last symbol, next merge score) states."""
        symbols, states = list(token), []
        while True:
            merge_scores = [
                self._scores.get(a + b, _NO_MERGE) for a, b in pairwise(symbols)
            ]
            best_score = max(merge_scores, default=_NO_MERGE)
            states.append((symbols[0], symbols[-1], best_score))
            if best_score == _NO_MERGE:
                return states
            merge_idx = merge_scores.index(best_score)
            symbols[merge_idx : merge_idx + 2] = [
                symbols[merge_idx] + symbols[merge_idx + 1]
            ]

    def _is_compatible(self, pair: tuple[str, str]) -> bool:
        """Check whether BPE encodes a token pair's text as that pair. The left token may be empty.

        Both merge histories are replayed in score order, with ties going to the leftmost merge.
        The pair is rejected as soon as a merge across the token boundary would take priority.
        """
        left, right = pair
        if self._histories[right][-1][0] != right:
            return False
        if not left:
            return True
        left_states = iter(self._histories[left])
        right_states = iter(self._histories[right])
        _, left_symbol, left_score = next(left_states)
        right_symbol, _, right_score = next(right_states)
        while True:
            boundary_score = self._scores.get(left_symbol + right_symbol, _NO_MERGE)
            best_score = max(left_score, boundary_score, right_score)
            if best_score == _NO_MERGE:
                return True
            if left_score == best_score:
                _, left_symbol, left_score = next(left_states)
            elif boundary_score == best_score:
                return False
            else:
                right_symbol, _, right_score = next(right_states)


class PieceDecoder:
    """Decodes batches of token id lists inside a task."""

    def __init__(self, model: bytes):
        vocabulary = Vocabulary(model)
        self._surfaces = pa.array(vocabulary.surfaces, pa.large_binary())
        leading_space_ids = [
            token_id for piece, token_id in vocabulary.ids.items() if piece[0] == " "
        ]
        self._has_leading_space = np.isin(np.arange(vocabulary.size), leading_space_ids)

    def decode(self, id_lists: pa.Array) -> pa.Array:
        """Decode each list of token ids to text."""
        flat_ids = id_lists.flatten()
        list_offsets = lengths_to_offsets(
            id_lists.value_lengths().fill_null(0).to_numpy()
        )
        data, byte_offsets = texts_to_utf8(self._surfaces.take(flat_ids))
        starts = byte_offsets[list_offsets[:-1]]
        ends = byte_offsets[list_offsets[1:]]

        # Encoding prepends a space, so strip it from the first non-empty piece.
        is_non_empty = ends > starts
        first_ids = flat_ids.take(
            np.searchsorted(byte_offsets, starts[is_non_empty], "right") - 1
        )
        starts[is_non_empty] += self._has_leading_space[first_ids.to_numpy()]

        # Control ids produce no text, but bytes on either side must not combine into one character.
        control_offsets = byte_offsets[:-1][np.diff(byte_offsets) == 0]
        texts = []
        for start, end in zip(starts, ends):
            split_offsets = [
                start,
                *control_offsets[slice(*control_offsets.searchsorted([start, end]))],
                end,
            ]
            texts.append(
                "".join(
                    self._text(data[a:b].tobytes()) for a, b in pairwise(split_offsets)
                )
            )
        return pc.if_else(id_lists.is_valid(), pa.array(texts, pa.string()), None)

    @staticmethod
    def _text(data: bytes) -> str:
        try:
            return data.decode()
        except UnicodeDecodeError:
            return _ESCAPED_BYTE_PATTERN.sub("�", data.decode(errors="surrogateescape"))


class PieceCodec:
    """Shuffle-free column functions whose token ids exactly match the sentencepiece library.

    `model_path` defaults to `piece_bpe_32k.model` in `TOKENIZER_DIR`. The model is read on the
    driver and sent to the executors. Texts are never truncated and rows are encoded independently,
    so duplicate rows get the same ids and empty input produces empty output.
    """

    def __init__(self, spark: SparkSession, model_path: str | None = None):
        model = read_piece_model(model_path)
        self._spark = spark
        self._encoder = WorkerSingleton(spark, PrefixTableEncoder, model)
        self._decoder = WorkerSingleton(spark, PieceDecoder, model)

    def encode(self, text: Column | str) -> Column:
        """Encode text as token ids, without truncation or BOS/EOS ids. Null is treated as empty."""
        encoder = self._encoder
        return map_texts(
            self._spark, text, lambda texts: encoder.get().encode(texts), "array<int>"
        )

    def count(self, text: Column | str) -> Column:
        """Return the number of token ids that `encode` produces."""
        encoder = self._encoder
        return map_texts(
            self._spark, text, lambda texts: encoder.get().count(texts), "bigint"
        )

    def decode(self, ids: Column | str) -> Column:
        """Decode a list of token ids to text, returning null for a null list.

        Control ids and null ids produce no text, each invalid UTF-8 byte becomes U+FFFD, and an
        out-of-vocabulary id raises an error. Round trips are lossless, except that U+2581 decodes
        to a space.
        """
        decoder = self._decoder

        def decode(id_lists: pa.Array) -> pa.Array:
            return decoder.get().decode(id_lists)

        limit_arrow_batch_size(self._spark)
        return arrow_udf(decode, "string")(ids)

    def round_trip(self, text: Column | str) -> Column:
        """Return a struct of token `ids` and `decoded` text, using one Python worker, not two."""
        encoder, decoder = self._encoder, self._decoder

        def encode_and_decode(texts: pa.Array) -> pa.Array:
            ids = encoder.get().encode(texts)
            return pa.StructArray.from_arrays(
                [ids, decoder.get().decode(ids)], ["ids", "decoded"]
            )

        return map_texts(
            self._spark, text, encode_and_decode, "ids array<int>, decoded string"
        )
