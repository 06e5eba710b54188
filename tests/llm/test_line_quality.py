"""Test the conditional random field against brute-force enumeration and known quality labels."""

from itertools import pairwise, product

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.functions import avg, col, lit

from postpulse.llm import line_quality, queries
from postpulse.llm.crf import UNKNOWN_LABEL, ChainModel, Chains
from postpulse.llm.line_quality import PRIOR_MODEL, QualityRules
from tests.compare import physical_plan
from tests.llm import corpus

# Navigation boilerplate for a synthetic web page.
MENU = [
    "Home",
    "About us",
    "Products | Prices | Contact",
    "https://shop.example.com/cart",
    "LOG IN",
]


def compute_path_scores(model, features):
    emissions = features @ model.weights
    return {
        path: emissions @ path
        + sum(model.transitions[transition] for transition in pairwise(path))
        for path in product((0, 1), repeat=len(features))
    }


def evaluate_texts(*texts):
    return line_quality.judge_texts(
        pa.array(texts), PRIOR_MODEL, QualityRules()
    ).to_pylist()


@pytest.mark.parametrize("seed", range(10))
def test_viterbi_finds_the_best_path(seed):
    rng = np.random.default_rng(seed)
    model = ChainModel(rng.normal(size=3), rng.normal(size=(2, 2)))
    features = rng.normal(size=(14, 3))
    offsets = np.array([0, 1, 1, 8, 14])
    scores = [
        compute_path_scores(model, features[start:end])
        for start, end in pairwise(offsets)
    ]
    expected = [
        label
        for path_scores in scores
        for label in max(path_scores, key=path_scores.get)
    ]
    assert model.decode(features, offsets).tolist() == expected


def test_gradient_matches_finite_differences():
    rng = np.random.default_rng(0)
    model = ChainModel(rng.normal(size=3), rng.normal(size=(2, 2)))
    labels = [
        np.array(chain)
        for chain in ([1], [0, UNKNOWN_LABEL, 1, 1, UNKNOWN_LABEL], [UNKNOWN_LABEL, 0])
    ]
    features = [rng.normal(size=(len(chain), 3)) for chain in labels]

    def log_likelihood(candidate):
        total = 0.0
        for rows, observed in zip(features, labels):
            weights = {
                path: np.exp(score)
                for path, score in compute_path_scores(candidate, rows).items()
            }
            consistent = [
                weights[path]
                for path in weights
                if ((observed == path) | (observed == UNKNOWN_LABEL)).all()
            ]
            total += np.log(sum(consistent) / sum(weights.values()))
        return total

    steps = 1e-6 * np.eye(7)
    numerical_gradient = [
        (log_likelihood(model.moved(step)) - log_likelihood(model)) / 1e-6
        for step in steps
    ]
    assert model.gradient(Chains.of(features, labels)) == pytest.approx(
        numerical_gradient, abs=1e-4
    )


def test_trained_model_outperforms_per_line_baseline():
    rng = np.random.default_rng(0)
    labels = (rng.random((400, 20)) < 0.08).cumsum(axis=1) + np.arange(400)[:, None] & 1
    noisy_signal = 2 * labels - 1 + rng.normal(0, 1.3, labels.shape)
    features = np.stack([np.ones(labels.shape), noisy_signal], axis=2)
    untrained = ChainModel(np.zeros(2), np.zeros((2, 2)))
    model = untrained.fitted(
        Chains.of(features[:300], labels[:300]), prior_strength=1.0
    )
    test_features = features[300:].reshape(-1, 2)
    test_labels = labels[300:].ravel()
    accuracy = (
        model.decode(test_features, np.arange(0, 2001, 20)) == test_labels
    ).mean()
    assert accuracy > ((test_features[:, 1] > 0) == test_labels).mean() + 0.08


def test_short_line_inherits_label_of_adjacent_lines():
    paragraphs = corpus.prose(0).split("\n")
    (page,) = evaluate_texts(
        "\n".join([*MENU, "", *paragraphs[:3], "Further reading", *paragraphs[3:]])
    )
    assert page["content_lines"] == [False] * 6 + [True] * 7
    (menu,) = evaluate_texts("\n".join([*MENU[:3], "Further reading", *MENU[3:]]))
    assert not any(menu["content_lines"])


def test_base_rule_thresholds_are_inclusive():
    words = [f"word{n}" for n in range(100)]
    texts = [
        words[:49],
        words[:50],
        [*words[:75], *words[:25]],
        [*words[:74], *words[:25]],
    ]
    results = evaluate_texts(*map(" ".join, texts))
    assert [result["base_failed"] for result in results] == [True, False, False, True]


def test_columns_and_cleaned_text_for_edge_cases(spark):
    page = "\n".join([*MENU, corpus.prose(0), MENU[2]])
    texts = [page, page, None, "", corpus.junk(0), corpus.LONG_TEXT]
    conflicting_columns = {"kept": lit("x"), "computed": lit("mine")}
    docs_df = corpus.make_documents_df(spark, texts).withColumns(conflicting_columns)
    model = line_quality.fit_line_model(docs_df)
    quality_df = line_quality.with_line_quality(docs_df, model)
    assert "Exchange" not in physical_plan(quality_df)
    rows = (
        quality_df.withColumn("text", line_quality.strip_boilerplate())
        .orderBy("doc_id")
        .collect()
    )
    assert [row.kept for row in rows] == [True, True, False, False, False, False]
    expected_texts = [
        corpus.prose(0),
        corpus.prose(0),
        None,
        "",
        "",
        corpus.prose(2, 2000),
    ]
    assert [row.text for row in rows] == expected_texts
    assert (rows[-1].n_words, rows[-1].n_dup_lines, rows[-1].computed) == (
        400_000,
        19_900,
        "mine",
    )
    assert line_quality.filter_by_line_quality(
        docs_df, model
    ).collect() == docs_df.take(2)


def test_predictions_match_held_out_labels(spark, sample_dir):
    predictions_df = queries.quality_verdicts(spark, sample_dir).filter(
        ~col("base_failed")
    )
    labeled_df = predictions_df.join(
        spark.read.parquet(f"{sample_dir}/labels.parquet"), "doc_id"
    )
    keep_rates = dict(
        labeled_df.groupBy("quality").agg(avg(col("kept").cast("int"))).collect()
    )
    assert keep_rates[1] >= 0.99 and keep_rates[0] <= 0.05
