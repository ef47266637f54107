"""A text classifier over averaged subword embeddings, based on Joulin et al., "Bag of Tricks
for Efficient Text Classification" (2017).

Each word and its character n-grams are hashed to learned embeddings. A document is represented by
its mean embedding, which a softmax layer maps to class probabilities. The model is trained with
stochastic gradient descent on a bounded sample, then broadcast to score texts without a shuffle.
"""

import json
from dataclasses import asdict, dataclass
from typing import Self

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, lit, xxhash64

from tipoff.core.relational import aggregate
from tipoff.core.storage import load_table, save_table
from tipoff.llm.columns import sanitize_utf8
from tipoff.llm.parts import (
    TextParts,
    texts_to_code_points,
    lists_of,
    mixed,
    lengths_to_offsets,
    unique_counts,
    window_hashes,
    window_starts,
)
from tipoff.llm.tasks import map_texts, iter_text_slices

N_CLASSES = 2


@dataclass(frozen=True)
class ClassifierSettings:
    """Model and training hyperparameters.

    Training samples up to `max_training_rows` labelled texts by id hash, then keeps as many whole
    texts as fit in `max_training_bytes`. It runs `steps` SGD updates of one text each, with
    `learning_rate` decaying linearly to zero.
    """

    bucket_bits: int = 18
    n_dims: int = 8
    min_gram: int = 3
    max_gram: int = 4
    steps: int = 20_000
    learning_rate: float = 0.5
    max_training_rows: int = 5_000
    max_training_bytes: int = 16 << 20
    seed: int = 0


DEFAULT_SETTINGS = ClassifierSettings()


def _hash_subwords(
    words: TextParts, settings: ClassifierSettings
) -> tuple[np.ndarray, np.ndarray]:
    """Return the word index and hash bucket for each feature of the distinct words."""
    padded_words = pc.binary_join_element_wise(
        "<", words.distinct.cast(pa.string()), ">", ""
    )
    code_points, lengths = texts_to_code_points(padded_words)
    char_word_ids = np.repeat(np.arange(len(lengths)), lengths)
    char_codes = code_points.astype(np.uint64)
    word_ids = [np.arange(len(lengths))]
    hashes = [words.fingerprints()[:, 0]]
    for size in range(settings.min_gram, settings.max_gram + 1):
        starts = window_starts(char_word_ids, size)
        word_ids.append(char_word_ids[starts])
        hashes.append(mixed(window_hashes(char_codes, size)[starts], size))
    buckets = np.concatenate(hashes) >> (64 - settings.bucket_bits)
    return np.concatenate(word_ids), buckets.astype(np.int32)


def _count_consecutive_repeats(words: TextParts) -> np.ndarray:
    """Count the words in each text that repeat the previous word. These share an extra last bucket.

    A bag of subwords ignores word order, so it needs this feature to tell such repeats from prose.
    """
    text_indices = words.owners()
    bigram_starts = window_starts(text_indices, 2)
    repeat_starts = bigram_starts[
        words.ids[bigram_starts] == words.ids[bigram_starts + 1]
    ]
    return np.bincount(text_indices[repeat_starts], minlength=len(words.counts))


def _build_feature_bags(
    texts: pa.Array, settings: ClassifierSettings
) -> list[tuple[np.ndarray, np.ndarray]]:
    """Return each text's distinct feature buckets and their relative frequencies."""
    words, bags = TextParts.words(texts), []
    word_ids, buckets = _hash_subwords(words, settings)
    buckets_by_word = lists_of(
        buckets[np.argsort(word_ids, kind="stable")],
        lengths_to_offsets(np.bincount(word_ids)),
    )
    for features, n_repeats in zip(
        words.chained(buckets_by_word), _count_consecutive_repeats(words)
    ):
        repeat_features = np.full(n_repeats, 1 << settings.bucket_bits, np.int32)
        unique_buckets, counts = unique_counts(
            np.append(features.values.to_numpy(), repeat_features)
        )
        bags.append((unique_buckets, (counts / counts.sum()).astype(np.float32)))
    return bags


def _softmax(logits: np.ndarray) -> np.ndarray:
    exp_logits = np.exp(logits - logits.max(axis=0))
    return exp_logits / exp_logits.sum(axis=0)


@dataclass(frozen=True)
class QualityClassifier:
    """A trained model: one embedding per bucket, plus the softmax layer's `weights` and `bias`."""

    settings: ClassifierSettings
    vectors: np.ndarray
    weights: np.ndarray
    bias: np.ndarray

    def score(self, spark: SparkSession, text: Column | str) -> Column:
        """Return the probability of label 1 for the full text. Null or blank texts use only the bias."""
        settings, bias = self.settings, self.bias
        # The layer is linear, so precompute logits per bucket instead of per document embedding.
        logits = spark.sparkContext.broadcast(
            np.ascontiguousarray((self.vectors @ self.weights).T)
        )

        def predict_proba(texts: pa.Array) -> pa.Array:
            words = TextParts.words(texts)
            word_ids, buckets = _hash_subwords(words, settings)
            text_indices = words.owners()
            n_repeats = _count_consecutive_repeats(words)
            n_features = np.maximum(words.totals(np.bincount(word_ids)) + n_repeats, 1)
            mean_logits = []
            for bucket_logits in logits.value:
                word_logits = np.bincount(word_ids, bucket_logits[buckets])
                text_logits = np.bincount(
                    text_indices, word_logits[words.ids], len(texts)
                )
                mean_logits.append(
                    (text_logits + n_repeats * bucket_logits[-1]) / n_features
                )
            return pa.array(_softmax(np.array(mean_logits) + bias[:, None])[1])

        return map_texts(spark, text, predict_proba, "double")

    def save(self, spark: SparkSession, path: str) -> None:
        """Save the model as a single-row table, overwriting any existing model."""
        arrays = {
            name: [getattr(self, name).ravel()]
            for name in ("vectors", "weights", "bias")
        }
        row = pa.table({"settings": [json.dumps(asdict(self.settings))], **arrays})
        save_table(spark.createDataFrame(row), path)

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> Self:
        """Load a model written by `save`."""
        settings_json, *arrays = (
            column[0] for column in load_table(spark, path).toArrow().columns
        )
        settings = ClassifierSettings(**json.loads(settings_json.as_py()))
        vectors, weights, bias = (array.values.to_numpy() for array in arrays)
        vectors = vectors.reshape(-1, settings.n_dims)
        weights = weights.reshape(-1, N_CLASSES)
        return cls(settings, vectors, weights, bias)


def sample_training_rows(
    docs: DataFrame, labels: DataFrame, label_col: str, settings: ClassifierSettings
) -> DataFrame:
    """Return the training sample's `draw`, `text` and `label`. Only sampled texts are shuffled."""
    valid_labels = labels.select("doc_id", col(label_col).alias("label")).where(
        "label IN (0, 1)"
    )
    mean_labels = aggregate(valid_labels, ["doc_id"], "avg(label) AS label")
    texts = docs.select("doc_id", sanitize_utf8("text").alias("text"))
    text_sizes = aggregate(texts, ["doc_id"], "max(octet_length(text)) AS n_bytes")
    sampled_ids = (
        text_sizes.where(col("n_bytes") <= settings.max_training_bytes)
        .join(mean_labels, "doc_id")
        .withColumn("draw", xxhash64(lit(settings.seed), "doc_id"))
        .orderBy("draw")
        .limit(settings.max_training_rows)
        .withColumn("bytes_so_far", F.sum("n_bytes").over(Window.orderBy("draw")))
        .where(col("bytes_so_far") <= settings.max_training_bytes)
    )
    sampled_texts = texts.join(broadcast(sampled_ids), "doc_id")
    return aggregate(sampled_texts, ["draw", "label"], "min(text) AS text")


def fit_quality_classifier(
    docs: DataFrame,
    labels: DataFrame,
    label_col: str = "quality",
    settings: ClassifierSettings = DEFAULT_SETTINGS,
) -> QualityClassifier:
    """Train a classifier to predict the 0/1 `label_col` from `text` alone, joining on `doc_id`.

    Non-binary labels, null labels and null ids are ignored. For duplicate ids, labels are averaged
    and a single text is used. With no labelled texts, every score is 0.5. The model is independent
    of row order and partitioning.
    """
    sample = (
        sample_training_rows(docs, labels, label_col, settings)
        .toArrow()
        .sort_by("draw")
    )
    texts = sample["text"].combine_chunks()
    label_values = sample["label"].to_numpy()
    bags = [
        bag
        for batch in iter_text_slices(texts)
        for bag in _build_feature_bags(batch, settings)
    ]
    targets = np.column_stack([1 - label_values, label_values]).astype(np.float32)

    rng = np.random.default_rng(settings.seed)
    vectors = np.zeros(((1 << settings.bucket_bits) + 1, settings.n_dims), np.float32)
    weights = rng.standard_normal((settings.n_dims, N_CLASSES), np.float32)
    weights /= settings.n_dims**0.5
    bias = np.zeros(N_CLASSES, np.float32)
    for step in range(settings.steps if bags else 0):
        if step % len(bags) == 0:
            order = rng.permutation(len(bags))
        sample_index = order[step % len(bags)]
        buckets, frequencies = bags[sample_index]
        learning_rate = settings.learning_rate * (1 - step / settings.steps)
        bucket_vectors = vectors.take(buckets, axis=0)
        doc_vector = frequencies @ bucket_vectors
        error = learning_rate * (
            targets[sample_index] - _softmax(doc_vector @ weights + bias)
        )
        if len(buckets):
            # Normalize the update so its effect on the mean embedding is independent of text length.
            vectors[buckets] = bucket_vectors + np.outer(
                frequencies / (frequencies @ frequencies), weights @ error
            )
        weights += np.outer(doc_vector, error) / (1 + doc_vector @ doc_vector)
        bias += error / settings.n_dims
    return QualityClassifier(settings, vectors, weights, bias)
