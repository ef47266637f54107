"""Count a unigram tokenizer's tokens without materializing them.

An Aho-Corasick automaton finds the pieces that end at each position. The Viterbi recurrence tracks
only the best score and its token count, so it needs no lattice or backtracking.
"""

from itertools import groupby
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import Column, SparkSession

from tipoff.llm.tasks import BoundedCache, WorkerSingleton, map_texts
from tipoff.llm.vocabulary import Vocabulary, build_automaton, read_piece_model

# Unigram tokenizers score an out-of-vocabulary character this far below the lowest piece score.
UNKNOWN_PENALTY = 10.0


class ViterbiCounter:
    """Counts tokens for batches of texts within a task."""

    def __init__(self, model: bytes):
        self._vocabulary = Vocabulary(model)
        self._scores = self._vocabulary.scores
        self._unknown_score = min(self._scores.values()) - UNKNOWN_PENALTY
        self._longer_pieces = build_automaton(
            piece for piece in self._scores if len(piece) > 1
        )
        self._segment_counts = BoundedCache(self._count_segment)

    def count(self, texts: pa.Array) -> pa.Array:
        """Return the number of tokens in each text."""
        segments = self._vocabulary.segments(texts)
        return pa.array(
            segments.totals(self._segment_counts.of_each(segments.distinct))
        )

    def _count_segment(self, segment: str) -> int:
        scores = self._scores
        best_scores = [0.0]
        best_counts = [0]
        matches = groupby(self._longer_pieces.iter(segment), key=itemgetter(0))
        match_end, matches_at_end = next(matches, (None, None))
        for end, character in enumerate(segment):
            n_char_tokens = 1 if character in scores else len(character.encode())
            char_score = scores.get(character, self._unknown_score)
            # Tuple comparison breaks score ties in favor of the longer final piece.
            best = (best_scores[-1] + char_score, 1, best_counts[-1] + n_char_tokens)
            if end == match_end:
                for _, piece in matches_at_end:
                    size = len(piece)
                    candidate = (
                        best_scores[-size] + scores[piece],
                        size,
                        best_counts[-size] + 1,
                    )
                    best = max(best, candidate)
                match_end, matches_at_end = next(matches, (None, None))
            best_scores.append(best[0])
            best_counts.append(best[2])
        return best_counts[-1]


def unigram_token_count(
    spark: SparkSession, text: Column | str, model_path: str | None = None
) -> Column:
    """Count the pieces in the highest-scoring segmentation of each full text, without a shuffle.

    Pieces and scores come from the SentencePiece model at `model_path`, regardless of its type.
    The default is `piece_bpe_32k.model` in `TOKENIZER_DIR`. As in unigram tokenizers, ties go to
    the segmentation with the longest final piece, and an out-of-vocabulary character counts as one
    token per byte. Null and empty texts have 0 tokens, and empty input produces empty output.
    The default model is a BPE, whose own merges produce about an eighth fewer tokens than this;
    use `PieceCodec.count` for that count.

    Single-precision scores are summed in double precision, matching the tokenizers library.
    These sums are exact, so a segment's best path does not depend on the preceding text.
    """
    counter = WorkerSingleton(spark, ViterbiCounter, read_piece_model(model_path))
    return map_texts(spark, text, lambda texts: counter.get().count(texts), "bigint")
