"""Small test corpora and pure-Python reference implementations of the operators."""

import hashlib
import os
import random
import re
from itertools import combinations

import pyarrow as pa
import pyarrow.parquet as pq
import sentencepiece

from tipoff.llm.vocabulary import PIECE_MODEL

DOCUMENT_SCHEMA = pa.schema(
    {
        "doc_id": pa.int64(),
        "text": pa.string(),
        "lang": pa.string(),
        "source": pa.string(),
        "n_chars": pa.int64(),
    }
)

# Synthetic texts with unusual whitespace, scripts, control characters and special tokens.
EDGE_CASE_TEXTS = [
    None,
    "",
    " ",
    " \t\r\n\x0b\x0c ",
    "one",
    "  leading and   trailing  ",
    "tab\tseparated\nlines\r\nhere\n\nhere\nhere",
    "no\u00a0break\u2003spaces \x1c\x85 stay in words",
    "a\u2581b \u2581\u2581 \u2581",
    "<s> </s> <unk> <0x41>",
    "nul\x00inside \ufffd \U0010ffff",
    "ÉCOLE École école İstanbul ß",
    "人人生而自由，在尊严和权利上一律平等。😀🧬",
    "x" * 3000,
    " " * 100 + "a" + " " * 37,
    "ab" * 500 + " 1234567890 ... !!!!!!! ------- #$%&|<>*",
]


def split_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def sha256(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()


def load_sentencepiece_processor() -> sentencepiece.SentencePieceProcessor:
    path = os.path.join(os.environ["TOKENIZER_DIR"], PIECE_MODEL)
    return sentencepiece.SentencePieceProcessor(model_file=path)


def random_words(
    rng: random.Random, count: int, vocab_size: int = 100_000
) -> list[str]:
    return [f"w{rng.randrange(vocab_size)}" for _ in range(count)]


def documents(spark, rows):
    """Create a documents DataFrame from tuples that begin with `doc_id` and `text`."""
    records = [dict(zip(DOCUMENT_SCHEMA.names, row)) for row in rows]
    return spark.createDataFrame(pa.Table.from_pylist(records, DOCUMENT_SCHEMA))


def read_parquet_rows(directory: str, name: str = "documents") -> list[dict]:
    return pq.read_table(f"{directory}/{name}.parquet").to_pylist()


def reference_components(nodes, edges) -> dict:
    """Map each node to the smallest node in its connected component."""
    parents = {node: node for node in nodes}

    def find_root(node):
        while parents[node] != node:
            node = parents[node]
        return node

    for edge in edges:
        low, high = sorted(map(find_root, edge))
        parents[high] = low
    return {node: find_root(node) for node in parents}


def build_shingles(text: str | None, size: int = 5) -> frozenset:
    words = [word.encode().lower() for word in split_words(text)]
    starts = range(max(len(words) - size + 1, 1) if words else 0)
    return frozenset(tuple(words[start : start + size]) for start in starts)


def reference_jaccard_pairs(sets: dict, threshold_percent: int = 80) -> dict:
    """Return the Jaccard similarity of every pair of ids that meets the threshold."""
    return {
        (id_a, id_b): len(a & b) / len(a | b)
        for (id_a, a), (id_b, b) in combinations(sorted(sets.items()), 2)
        if a and b and 100 * len(a & b) >= threshold_percent * len(a | b)
    }


def duplicate_word_positions(rows, size: int = 13) -> list[set]:
    """For each (doc_id, text), return the word positions in windows seen in an earlier document."""

    def sliding_windows(text):
        words = split_words(text)
        return [
            tuple(words[start : start + size]) for start in range(len(words) - size + 1)
        ]

    first_ids = {}
    for doc_id, text in sorted(rows, key=lambda row: row[0]):
        for window in sliding_windows(text):
            first_ids.setdefault(window, doc_id)
    return [
        {
            position
            for start, window in enumerate(sliding_windows(text))
            if first_ids[window] < doc_id
            for position in range(start, start + size)
        }
        for doc_id, text in rows
    ]
