"""Load a SentencePiece vocabulary and split text at boundaries that no piece can span."""

import os
from collections.abc import Iterable
from pathlib import Path

import ahocorasick
import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import sentencepiece

from tipoff.llm.parts import TextParts, utf8_to_texts, texts_to_utf8

PIECE_MODEL = "piece_bpe_32k.model"

# The marker SentencePiece uses for a space within a piece.
SPACE_MARK = "▁"

# Text that other normalisers would modify: repeated spaces, a tab, a capital and a ligature.
_NORMALISER_PROBE = " A  ﬁ\t"


def read_tokenizer(path: str | None, default_name: str) -> bytes:
    """Read the tokenizer file at `path`, defaulting to `default_name` in `TOKENIZER_DIR`."""
    return Path(path or Path(os.environ["TOKENIZER_DIR"], default_name)).read_bytes()


def read_piece_model(path: str | None = None) -> bytes:
    """Read a SentencePiece model and validate that it has byte fallback and no normalisation."""
    model = read_tokenizer(path, PIECE_MODEL)
    processor = sentencepiece.SentencePieceProcessor(model_proto=model)
    if not processor.is_byte(processor.piece_to_id("<0x00>")):
        raise ValueError("the SentencePiece model has no byte fallback")
    if processor.normalize(_NORMALISER_PROBE) != f" {_NORMALISER_PROBE}".replace(
        " ", SPACE_MARK
    ):
        raise ValueError(
            "the SentencePiece model must add a leading space and change nothing else"
        )
    return model


def build_automaton(pieces: Iterable[str]) -> ahocorasick.Automaton:
    """Build an Aho-Corasick automaton whose `iter` yields (end index, piece) for each match."""
    automaton = ahocorasick.Automaton()
    for piece in pieces:
        automaton.add_word(piece, piece)
    automaton.make_automaton()
    return automaton


class Vocabulary:
    """Lookup tables for a SentencePiece model.

    `ids` and `scores` cover the pieces that can match text, with space markers replaced by plain
    spaces. `surfaces` holds the decoded bytes for each id. `may_cut` is indexed by a byte pair
    packed into 16 bits, and is true if there is always a token boundary between those bytes.
    """

    def __init__(self, model: bytes):
        processor = sentencepiece.SentencePieceProcessor(model_proto=model)
        self.size = len(processor)
        self.byte_ids = [
            processor.piece_to_id(f"<0x{byte:02X}>") for byte in range(256)
        ]
        self.ids: dict[str, int] = {}
        self.scores: dict[str, float] = {}
        self.surfaces: list[bytes] = []
        for piece_id in range(self.size):
            if processor.is_byte(piece_id):
                self.surfaces.append(bytes([self.byte_ids.index(piece_id)]))
            elif processor.is_control(piece_id) or processor.is_unknown(piece_id):
                self.surfaces.append(processor.decode([piece_id]).encode())
            else:
                piece = processor.id_to_piece(piece_id).replace(SPACE_MARK, " ")
                self.ids[piece], self.scores[piece] = piece_id, processor.get_score(
                    piece_id
                )
                self.surfaces.append(piece.encode())

        # 0xFF never occurs in valid UTF-8, so it is a safe delimiter between pieces.
        piece_bytes = np.frombuffer(b"\xff".join(map(str.encode, self.ids)), np.uint8)
        can_split = np.ones((256, 256), bool)
        can_split[piece_bytes[:-1], piece_bytes[1:]] = False
        can_split[:, 0x80:0xC0] = False
        self.may_cut = can_split.reshape(-1)

    def segments(self, texts: pa.Array) -> TextParts:
        """Add the leading space and split between characters that are never adjacent in a piece.

        No token can span these boundaries, so concatenating the segments' tokens gives the tokens
        of the full text. Segments are mostly words, which repeat frequently.
        """
        prefix = pc.if_else(pc.equal(pc.binary_length(texts), 0), "", " ")
        normalised = pc.replace_substring(texts.cast(pa.string()), SPACE_MARK, " ")
        data, offsets = texts_to_utf8(
            pc.binary_join_element_wise(prefix, normalised, "")
        )
        is_boundary = np.zeros(len(data) + 1, bool)
        is_boundary[1:-1] = self.may_cut[data[:-1].astype(np.uint16) << 8 | data[1:]]
        is_boundary[offsets] = True
        boundaries = np.flatnonzero(is_boundary)
        return TextParts(
            utf8_to_texts(data, boundaries), np.searchsorted(boundaries, offsets)
        )
