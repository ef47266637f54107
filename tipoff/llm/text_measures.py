"""Text metrics used by the quality rules: length, repetition and tokenization efficiency."""

import base64
import sys

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
import tiktoken

from tipoff.llm.parts import (
    TextParts,
    texts_to_code_points,
    window_coverage_mask,
    factorize_rows,
    lengths_to_offsets,
    unique_counts,
    texts_to_utf8,
    window_starts,
)
from tipoff.llm.piece_codec import PrefixTableEncoder

METRICS_SCHEMA = """
    n_words bigint, word_chars bigint, n_symbols bigint, n_dup_lines bigint, n_repeat_words bigint,
    script string, n_tokens bigint, chars_per_token double, chars_per_byte_token double,
    byte_fallback_share double, token_entropy double
"""

SYMBOLS = r"[#*$%&|<>]"
REPEAT_WINDOW = 3

# Detectable Unicode scripts, each mapped to a regex that matches its letters.
SCRIPTS = {
    "Latin": r"\p{Latin}",
    "Cyrillic": r"\p{Cyrillic}",
    "Greek": r"\p{Greek}",
    "Arabic": r"\p{Arabic}",
    "Hebrew": r"\p{Hebrew}",
    "Devanagari": r"\p{Devanagari}",
    "Thai": r"\p{Thai}",
    "CJK": r"[\p{Han}\p{Hiragana}\p{Katakana}\p{Hangul}]",
    "other": r"\p{L}",
}
NO_SCRIPT = "none"

# Pre-tokenization pattern that byte-level BPE applies before merging.
_BYTE_BPE_SPLIT = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s"


def count_repetitions(texts: pa.Array, words: TextParts) -> dict[str, np.ndarray]:
    """Compute each text's length, symbol and repetition counts, which need no tokenizer."""
    lines = TextParts.from_lists(pc.split_pattern(texts, "\n"))
    has_word = pc.binary_length(pc.ascii_trim_whitespace(lines.distinct)).to_numpy() > 0
    line_keys = lines.owners().astype(np.int64) << 32 | lines.ids
    distinct_keys, line_counts = unique_counts(line_keys[has_word[lines.ids]])

    text_indices = words.owners()
    starts = window_starts(text_indices, REPEAT_WINDOW)
    window_word_ids = [words.ids[starts + offset] for offset in range(REPEAT_WINDOW)]
    window_ids = factorize_rows(
        np.column_stack([text_indices[starts], *window_word_ids])
    )
    is_repeated = window_coverage_mask(
        starts[np.bincount(window_ids)[window_ids] > 1],
        REPEAT_WINDOW,
        len(text_indices),
    )
    return {
        "n_words": words.counts,
        "word_chars": words.totals(pc.utf8_length(words.distinct)),
        "n_symbols": words.totals(pc.count_substring_regex(words.distinct, SYMBOLS)),
        "n_dup_lines": np.bincount(
            distinct_keys >> 32, line_counts - 1, len(texts)
        ).astype(np.int64),
        "n_repeat_words": np.bincount(text_indices[is_repeated], minlength=len(texts)),
    }


def _safe_divide(totals: np.ndarray, counts: np.ndarray) -> pa.Array:
    return pa.array(totals / np.maximum(counts, 1), mask=counts == 0)


class TextMetricsCalculator:
    """Computes metrics for text batches in a task, using SentencePiece and byte-level vocabularies.

    Each word is tokenized as if preceded by a space, so whitespace does not affect token metrics.
    """

    def __init__(self, piece_model: bytes, byte_ranks: bytes):
        self._pieces = PrefixTableEncoder(piece_model)
        self._is_byte = np.zeros(self._pieces.vocabulary.size, bool)
        self._is_byte[self._pieces.vocabulary.byte_ids] = True
        rows = map(bytes.split, byte_ranks.splitlines())
        ranks = {base64.b64decode(token): int(rank) for token, rank in rows}
        self._byte_bpe = tiktoken.Encoding(
            "bytes", pat_str=_BYTE_BPE_SPLIT, mergeable_ranks=ranks, special_tokens={}
        )
        self._byte_token_sizes = np.zeros(max(ranks.values()) + 1, np.int64)
        self._byte_token_sizes[list(ranks.values())] = list(map(len, ranks))

        # Map code points to 1-based `SCRIPTS` indices. Earlier entries overwrite the catch-all.
        code_points = np.arange(sys.maxunicode + 1, dtype="<u4")
        all_chars = code_points.tobytes().decode("utf-32-le", "surrogatepass")
        self._script_of = np.zeros(len(all_chars), np.uint8)
        for script_id, pattern in reversed(list(enumerate(SCRIPTS.values(), 1))):
            for match in regex.finditer(f"{pattern}+", all_chars):
                self._script_of[match.start() : match.end()] = script_id

    def measure(self, texts: pa.Array) -> pa.StructArray:
        """Return a struct matching `METRICS_SCHEMA` for each text."""
        words = TextParts.words(texts)
        metrics = count_repetitions(texts, words)
        metrics |= self._fertility(words, metrics["word_chars"])
        return pa.StructArray.from_arrays(list(metrics.values()), list(metrics))

    def _fertility(self, words: TextParts, n_chars: np.ndarray) -> dict[str, pa.Array]:
        n_texts = len(words.counts)
        vocab_size = len(self._is_byte)
        tokens = words.chained(self._pieces.encode(words.distinct))
        n_tokens = tokens.value_lengths().to_numpy().astype(np.int64)
        key_offsets = np.repeat(np.arange(n_texts) * vocab_size, n_tokens)
        keys, counts = unique_counts(key_offsets + tokens.values.to_numpy())
        text_indices, token_ids = np.divmod(keys, vocab_size)
        surprisal = np.bincount(
            text_indices, counts * np.log2(n_tokens[text_indices] / counts), n_texts
        )
        n_fallbacks = np.bincount(
            text_indices, counts * self._is_byte[token_ids], n_texts
        )
        n_byte_tokens = words.totals(self._byte_tokens(words.distinct))
        return {
            "script": self._main_scripts(words),
            "n_tokens": pa.array(n_tokens),
            "chars_per_token": _safe_divide(n_chars, n_tokens),
            "chars_per_byte_token": _safe_divide(n_chars, n_byte_tokens),
            "byte_fallback_share": _safe_divide(n_fallbacks, n_tokens),
            "token_entropy": _safe_divide(surprisal, n_tokens),
        }

    def _byte_tokens(self, words: pa.Array) -> np.ndarray:
        """Count the byte-level tokens in each word, using a single encoder call for all words."""
        data, offsets = texts_to_utf8(
            pc.binary_join_element_wise(" ", words.cast(pa.string()), "")
        )
        tokens = self._byte_bpe.encode_to_numpy(data.tobytes().decode())
        return np.diff(
            np.searchsorted(lengths_to_offsets(self._byte_token_sizes[tokens]), offsets)
        )

    def _main_scripts(self, words: TextParts) -> pa.Array:
        """Return each text's dominant script, weighting words by their length in characters.

        A mixed-script word counts toward whichever of its scripts is listed last in `SCRIPTS`.
        """
        names = [NO_SCRIPT, *SCRIPTS]
        code_points, lengths = texts_to_code_points(words.distinct)
        script_ids = np.maximum.reduceat(
            self._script_of[code_points], lengths_to_offsets(lengths)[:-1]
        )
        bin_indices = (
            words.owners().astype(np.int64) * len(names) + script_ids[words.ids]
        )
        weights = (lengths * (script_ids > 0))[words.ids]
        totals = np.bincount(bin_indices, weights, len(words.counts) * len(names))
        return pa.array(names).take(totals.reshape(-1, len(names)).argmax(axis=1))
