"""The E-step of topic model training, computed by each task over its partition of documents.

The functions that run in tasks don't depend on this library, so executors don't need it installed.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame

Batches = Iterator[pa.RecordBatch]


def encode_documents(docs: DataFrame, vocabulary: Broadcast) -> DataFrame:
    """Encode each document's ``words`` as indices (``places``) into the common-word ``vocabulary``.

    Out-of-vocabulary words are kept as strings in ``others`` and share the index one past the end.
    """

    def encode_batches(batches: Batches) -> Batches:
        for batch in batches:
            words = batch["words"].flatten()
            word_ids = pc.index_in(words, vocabulary.value)
            is_oov = word_ids.is_null().to_numpy(zero_copy_only=False)
            offsets = np.r_[0, np.cumsum(batch["words"].value_lengths())]
            oov_words = pa.ListArray.from_arrays(
                np.r_[0, np.cumsum(is_oov)][offsets], words.filter(is_oov)
            )
            word_ids = pa.ListArray.from_arrays(
                offsets, word_ids.fill_null(len(vocabulary.value))
            )
            yield pa.record_batch(
                {"wording": batch["wording"], "places": word_ids, "others": oov_words}
            )

    return docs.mapInArrow(
        encode_batches, "wording bigint, places array<int>, others array<string>"
    )


def build_weight_matrix(
    model: DataFrame, vocabulary: pa.Array, n_topics: int
) -> np.ndarray:
    """Collect the model into a topic-by-word matrix. The last, out-of-vocabulary column is 0."""
    table = model.select("word", "weights").toArrow()
    word_ids = pc.index_in(table["word"], vocabulary).to_numpy()
    matrix = np.zeros((n_topics, len(vocabulary) + 1))
    matrix[:, word_ids] = (
        pc.list_flatten(table["weights"]).to_numpy().reshape(-1, n_topics).T
    )
    return matrix


def compute_expected_counts(
    docs: DataFrame, vocabulary: Broadcast, weights: Broadcast, n_topics: int
) -> DataFrame:
    """Return ``(word, uses, gain)``: per-word partial sums of weighted document-topic posteriors.

    Documents are encoded by ``encode_documents`` and may have ``rare`` words, whose ``fit`` is added
    to the vocabulary words' ``weights``. If the weights are None, each document gets one arbitrary
    topic. Rows with a null word hold the documents' log-likelihood ``gain`` from the topics.
    """

    def to_record_batch(
        words: pa.Array, counts: np.ndarray, gain: float = 0.0
    ) -> pa.RecordBatch:
        count_lists = pa.ListArray.from_arrays(
            np.arange(len(words) + 1) * n_topics, counts.T.ravel()
        )
        return pa.record_batch(
            {"word": words, "uses": count_lists, "gain": np.full(len(words), gain)}
        )

    def add_counts(
        counts: np.ndarray,
        word_ids: np.ndarray,
        word_lists: pa.Array,
        posteriors: np.ndarray,
    ) -> None:
        doc_indices = pc.list_parent_indices(word_lists).to_numpy()
        for topic_counts, topic_posteriors in zip(counts, posteriors):
            np.add.at(topic_counts, word_ids, topic_posteriors[doc_indices])

    def compute_posteriors(
        batch: pa.RecordBatch, word_ids: np.ndarray, lengths: np.ndarray
    ) -> tuple:
        if weights.value is None:
            return (
                batch["wording"].to_numpy() % n_topics == np.arange(n_topics)[:, None],
                np.nan,
            )
        starts = np.cumsum(lengths) - lengths
        scores = np.stack(
            [np.add.reduceat(topic[word_ids], starts) for topic in weights.value]
        )
        has_rare = batch["fit"].value_lengths().to_numpy() > 0
        scores[:, has_rare] += batch["fit"].flatten().to_numpy().reshape(-1, n_topics).T
        max_score = scores.max(axis=0)
        gain = max_score + np.log(np.exp(scores - max_score).sum(axis=0) / n_topics)
        return np.exp(scores - gain) / n_topics, gain

    def aggregate_partition(batches: Batches) -> Batches:
        counts = np.zeros((n_topics, len(vocabulary.value) + 1))
        total_gain = 0.0
        for batch in batches:
            lengths = batch["places"].value_lengths().to_numpy()
            word_ids = batch["places"].flatten().to_numpy().astype(np.intp)
            posteriors, gain = compute_posteriors(batch, word_ids, lengths)
            doc_weight = lengths**-0.5
            posteriors = doc_weight * posteriors
            total_gain = total_gain + np.sum(doc_weight * gain)
            add_counts(counts, word_ids, batch["places"], posteriors)
            if len(rare_words := batch["rare"].flatten().dictionary_encode()):
                rare_counts = np.zeros((n_topics, len(rare_words.dictionary)))
                add_counts(
                    rare_counts,
                    rare_words.indices.to_numpy(),
                    batch["rare"],
                    posteriors,
                )
                yield to_record_batch(rare_words.dictionary, rare_counts)
        seen_ids = np.flatnonzero(counts[:, :-1].any(axis=0))
        for chunk in np.array_split(seen_ids, len(seen_ids) // 10_000 + 1):
            yield to_record_batch(vocabulary.value.take(chunk), counts[:, chunk])
        yield to_record_batch(
            pa.nulls(1, pa.string()), np.zeros((n_topics, 1)), total_gain
        )

    input_df = docs.select("wording", "places", "rare", "fit")
    return input_df.mapInArrow(
        aggregate_partition, "word string, uses array<double>, gain double"
    )
