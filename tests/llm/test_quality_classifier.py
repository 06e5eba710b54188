"""Test the classifier's held-out accuracy, and its weight updates against a reference FTRL."""

import math
import zlib
from collections import defaultdict

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.functions import lit

from postpulse.llm import quality_classifier, queries
from postpulse.llm.quality_classifier import TrainingConfig, fit_quality_classifier
from tests.llm import corpus

LABELS_SCHEMA = "doc_id bigint, quality int"


def test_weight_updates_match_ftrl_reference():
    config = TrainingConfig(hash_bits=8, epochs=2, l1=0.01, l2=0.1)
    texts = pa.array([corpus.prose(0, 9), "A!! B!!", "", "x x x"])
    labels = [1, 0, 1, 0]
    z, n = defaultdict(float), defaultdict(float)

    def compute_weight(index):
        if abs(z[index]) <= config.l1:
            return 0.0
        denominator = (
            config.smoothing + math.sqrt(n[index])
        ) / config.learning_rate + config.l2
        return (math.copysign(config.l1, z[index]) - z[index]) / denominator

    examples = list(zip(quality_classifier._vectorize(texts, config), labels))
    for (indices, values), label in examples * config.epochs:
        weights = [compute_weight(index) for index in indices]
        error = 1 / (1 + math.exp(-np.dot(weights, values))) - label
        for index, value, weight in zip(indices, values.tolist(), weights):
            gradient = error * value
            sigma = (
                math.sqrt(n[index] + gradient**2) - math.sqrt(n[index])
            ) / config.learning_rate
            z[index] += gradient - sigma * weight
            n[index] += gradient**2
    trained_weights = quality_classifier.train_weights(texts, np.array(labels), config)
    assert trained_weights == pytest.approx(
        [compute_weight(index) for index in range(257)]
    )


def test_held_out_accuracy(spark, sample_dir):
    scores = queries.quality_scores(spark, sample_dir)
    labels = spark.read.parquet(f"{sample_dir}/labels.parquet")
    rows = scores.join(labels, "doc_id", "left").collect()
    assert all(
        row.held_out == (zlib.crc32(str(row.doc_id).encode()) % 4 == 2) for row in rows
    )
    assert all(
        0 <= row.score <= 1 and row.predicted == (row.score >= 0.7) for row in rows
    )
    for label in (0, 1):
        held_out_rows = [row for row in rows if row.held_out and row.quality == label]
        assert np.mean([row.predicted == label for row in held_out_rows]) >= 0.97


def test_sharded_model_is_partition_independent_and_scores_edge_cases(spark):
    texts = [*map(corpus.prose, range(100)), *map(corpus.junk, range(100, 200)), None]
    docs = corpus.make_documents_df(spark, texts * 2, ids=[*range(201)] * 2).withColumn(
        "quality", lit(9)
    )
    label_rows = [(n, int(n < 100)) for n in range(201)]
    labels = spark.createDataFrame(
        [*label_rows, (5, 1), (None, 1), (6, None), (7, 3), (999, 0)], LABELS_SCHEMA
    )
    config = TrainingConfig(max_examples=150, shard_examples=50)
    model = fit_quality_classifier(docs, labels, config)
    repartitioned_model = fit_quality_classifier(docs.repartition(3), labels, config)
    assert np.array_equal(model.weights, repartitioned_model.weights)

    unseen_texts = [
        *[corpus.prose(500)] * 2,
        corpus.LONG_TEXT,
        *map(corpus.junk, range(4)),
        None,
        "",
    ]
    unseen_df = corpus.make_documents_df(spark, unseen_texts).withColumn(
        "score", lit("mine")
    )
    scored_df = model.with_scores(unseen_df).select("doc_id", "score")
    scores = [score for _, score in sorted(scored_df.collect())]
    assert scores[0] == scores[1] and scores[-1] == scores[-2]
    assert min(scores[:3]) > 0.9 and max(scores[3:7]) < 0.3
    accepted_rows = (
        model.keep_good(unseen_df.filter("doc_id < 7"))
        .select("doc_id", "score")
        .collect()
    )
    assert accepted_rows == [(0, "mine"), (1, "mine"), (2, "mine")]


def test_scores_are_one_half_without_training_examples(spark):
    docs = corpus.make_documents_df(spark, ["some text", None])
    model = fit_quality_classifier(docs, spark.createDataFrame([], LABELS_SCHEMA))
    assert [row.score for row in model.with_scores(docs).collect()] == [0.5, 0.5]
