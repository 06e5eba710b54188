"""Document quality classifier using logistic regression on hashed word n-grams.

Trained with follow-the-regularised-leader (FTRL) updates (McMahan et al., "Ad Click Prediction: a
View from the Trenches", 2013). Shards are trained in parallel and their weights are averaged.

Features include n-grams of both words and word shapes, such as "uppercase with an exclamation mark"
or "repeated word". Shape features help the model generalise to unseen words and languages.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, broadcast, col

from postpulse.llm.batches import (
    balanced_slices,
    make_group_function,
    ship_library,
    make_text_udf,
)
from postpulse.llm.sampling import bounded_sample, random_bits
from postpulse.llm.words import GOLDEN_GAMMA, Words, mix64, window_hashes
from postpulse.plans.workspace import release, stage_to_parquet

DEFAULT_THRESHOLD = 0.7


@dataclass(frozen=True)
class TrainingConfig:
    """Training hyperparameters. At most ``max_examples`` labelled documents are used."""

    max_examples: int = 16_000
    shard_examples: int = 2_000
    epochs: int = 5
    hash_bits: int = 20
    max_ngram: int = 2
    learning_rate: float = 2.0
    smoothing: float = 0.1
    l1: float = 1e-4
    l2: float = 1e-3
    seed: int = 0


def _logistic(margins: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(margins / 2)


def _extract_sparse_features(
    texts: pa.Array, config: TrainingConfig
) -> tuple[np.ndarray, ...]:
    """Return sparse features as ``(text index, feature index, value)`` arrays.

    Feature 0 is the bias. Each n-gram occurrence has a value of 1 / word count.
    """
    words = Words.of(texts)
    shapes = words.shapes().astype(np.uint64) << 1 | words.is_stutter()
    text_idx = [np.arange(len(texts))]
    indices = [np.zeros(len(texts), np.int64)]
    for hashes in (words.hashes(), mix64(shapes + GOLDEN_GAMMA)):
        for width in range(1, config.max_ngram + 1):
            ngrams = window_hashes(hashes, width)
            start_text_idx = words.owners[: len(ngrams)]
            is_same_text = start_text_idx == words.owners[width - 1 :]
            text_idx.append(start_text_idx[is_same_text])
            indices.append(
                (ngrams[is_same_text] >> 64 - config.hash_bits).astype(np.int64) + 1
            )
    text_idx = np.concatenate(text_idx)
    values = (1 / np.maximum(words.counts, 1))[text_idx]
    values[: len(texts)] = 1.0
    return text_idx, np.concatenate(indices), values


def _vectorize(
    texts: pa.Array, config: TrainingConfig
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield a sparse ``(indices, values)`` vector per text, summing duplicate features."""
    n_features = 2**config.hash_bits + 1
    for rows in balanced_slices(texts):
        text_idx, indices, values = _extract_sparse_features(texts[rows], config)
        keys, key_idx = np.unique(text_idx * n_features + indices, return_inverse=True)
        sums = np.bincount(key_idx, values).astype(np.float32)
        indices = (keys % n_features).astype(np.int32)
        # Each text's entries start with its bias feature.
        for start, end in pairwise([*np.flatnonzero(indices == 0), len(indices)]):
            yield indices[start:end], sums[start:end]


def train_weights(
    texts: pa.Array, labels: np.ndarray, config: TrainingConfig
) -> np.ndarray:
    """Fit weights with online FTRL updates, one example at a time."""
    z_sums, sq_grad_sums = np.zeros((2, 2**config.hash_bits + 1))

    def compute_weights(z: np.ndarray, grad_norm: np.ndarray) -> np.ndarray:
        thresholded = z - np.clip(z, -config.l1, config.l1)
        return -thresholded / (
            (config.smoothing + grad_norm) / config.learning_rate + config.l2
        )

    examples = list(zip(_vectorize(texts, config), labels))
    for _ in range(config.epochs):
        for (indices, values), label in examples:
            z, sq_grad_sum = z_sums[indices], sq_grad_sums[indices]
            grad_norm = np.sqrt(sq_grad_sum)
            weights = compute_weights(z, grad_norm)
            gradient = (_logistic((weights * values).sum()) - label) * values
            sq_grad_sums[indices] = sq_grad_sum = sq_grad_sum + gradient**2
            sigma = (np.sqrt(sq_grad_sum) - grad_norm) / config.learning_rate
            z_sums[indices] = z + gradient - sigma * weights
    return compute_weights(z_sums, np.sqrt(sq_grad_sums))


@dataclass(frozen=True)
class QualityClassifier:
    """A trained model. ``training.hash_bits`` determines the size of the weight vector."""

    weights: np.ndarray
    training: TrainingConfig

    def _score(self, docs: DataFrame, text: str) -> Column:
        weights = docs.sparkSession.sparkContext.broadcast(self.weights)
        config = self.training

        def score(texts: pa.Array) -> pa.Array:
            text_idx, indices, values = _extract_sparse_features(texts, config)
            return pa.array(
                _logistic(np.bincount(text_idx, weights.value[indices] * values))
            )

        return make_text_udf(docs.sparkSession, score, pa.float64())(text)

    def with_scores(self, docs: DataFrame, text: str = "text") -> DataFrame:
        """Add ``score``, the probability that the full text is high quality, without a shuffle.

        The score depends only on the text, so duplicate rows score the same. Null or empty texts
        are scored on the bias alone. Other columns pass through; an existing ``score`` is replaced.
        """
        return docs.withColumn("score", self._score(docs, text))

    def keep_good(
        self, docs: DataFrame, threshold: float = DEFAULT_THRESHOLD, text: str = "text"
    ) -> DataFrame:
        """Filter to rows that score at least ``threshold``, leaving the schema unchanged."""
        return docs.filter(self._score(docs, text) >= threshold)


def fit_quality_classifier(
    docs: DataFrame,
    labels: DataFrame,
    config: TrainingConfig = TrainingConfig(),
    label: str = "quality",
    text: str = "text",
    id_column: str = "doc_id",
) -> QualityClassifier:
    """Train on a bounded sample of the documents that ``labels`` marks as good (1) or bad (0).

    Other label values, null ids and labels with no matching document are ignored. Examples are
    deduplicated by id, using the mean label and the minimum text in code point order. With no
    training examples, every text scores 0.5.
    """
    ship_library(docs.sparkSession)
    texts = docs.select(
        col(id_column).alias("id"), col(text).cast("string").alias("text")
    )
    raw_labels = labels.select(
        col(id_column).alias("id"), col(label).cast("double").alias("label")
    )
    mean_labels = (
        raw_labels.filter(col("label").isin(0, 1))
        .groupBy("id")
        .agg(avg("label").alias("label"))
    )
    matched = mean_labels.join(texts.select("id").distinct(), "id", "semi")
    sample = stage_to_parquet(
        bounded_sample(matched, config.max_examples, config.seed, "id")
    )
    n_shards = max(1, math.ceil(sample.count() / config.shard_examples))

    def train_shard(examples: pa.Table) -> pa.Table:
        examples = examples.sort_by("order")
        shard_texts = examples["text"].combine_chunks().fill_null("")
        weights = train_weights(shard_texts, examples["label"].to_numpy(), config)
        serialized = weights.astype(np.float32).tobytes()
        return pa.table({"shard": examples["shard"][:1], "weights": [serialized]})

    shard_weights = (
        texts.join(broadcast(sample), "id")
        .groupBy("id", "label")
        .agg(F.min("text").alias("text"))
        .withColumn("order", random_bits(63, config.seed + 1, "id"))
        .withColumn("shard", col("order") % n_shards)
        .repartition(4 * n_shards, "shard")
        .groupBy("shard")
        .applyInArrow(make_group_function(train_shard), "shard bigint, weights binary")
        .collect()
    )
    release(sample)
    mean_weights = np.zeros(2**config.hash_bits + 1, np.float32)
    for _, weights in sorted(shard_weights):
        mean_weights += np.frombuffer(weights, np.float32) / len(shard_weights)
    return QualityClassifier(mean_weights, config)
