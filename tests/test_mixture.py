"""Test the topic model against a reference implementation at several broadcast limits."""

import math
from random import Random

import numpy as np
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import array_size, size, sort_array, xxhash64

from postpulse.models.mixture import fit_mixture, predict_topics
from postpulse.plans.joins import BROADCAST_LIMIT_SETTING
from tests.builders import make_df
from tests.traffic import capture_shuffle_row_counts

N_TOPICS, TOLERANCE = 3, 0.2
COMMON_WORDS_BUDGET = 14_000


def synthetic_posts(spark):
    """Generate posts with 60 of 200 common words. Some add rare words or have only rare words."""
    rng = Random(37)
    docs = [None, [], ["alone"], ["rare0", "rare1"]]
    for n in range(1000):
        words = rng.sample([f"{'ab'[n % 2]}{index}" for index in range(100)], 60)
        docs.append(words + [f"rare{n // 2}", f"single{n}"] * (n < 100))
    return make_df(
        spark, list(enumerate(docs + docs[:10])), "post_id bigint, words array<string>"
    )


def compute_reference_weights(posts_df):
    nonempty_df = posts_df.filter(size("words") > 0)
    docs_by_hash = dict(
        nonempty_df.select(xxhash64(sort_array("words")), "words").collect()
    )
    vocabulary = sorted(set().union(*docs_by_hash.values()))
    doc_term = np.array(
        [np.isin(vocabulary, words) for words in docs_by_hash.values()], dtype=float
    )
    doc_freq = doc_term.sum(axis=0)
    doc_weight = doc_term.sum(axis=1) ** -0.5
    idf = np.log((len(doc_term) + 1) / doc_freq)
    importance = (
        idf / np.average(idf, weights=doc_freq) * (doc_freq - 1) / (doc_freq + 1)
    )[:, None]
    weighted_terms = (
        importance
        * doc_term.T
        * doc_weight
        * doc_freq.sum()
        / (doc_weight @ doc_term).sum()
    )
    responsibilities = np.eye(N_TOPICS)[
        [doc_hash % N_TOPICS for doc_hash in docs_by_hash]
    ]
    objective = prev_objective = math.nan
    while True:
        topic_counts = weighted_terms @ responsibilities
        baseline = (
            np.outer(topic_counts.sum(axis=1), topic_counts.sum(axis=0))
            / topic_counts.sum()
        )
        weights = (
            np.rint(importance * np.log((topic_counts + 1) / (baseline + 1)) * 2**20)
            / 2**20
        )
        if math.isclose(objective, prev_objective, rel_tol=TOLERANCE):
            return {
                word: row
                for word, row, count in zip(vocabulary, weights, doc_freq)
                if count > 1
            }
        odds = np.exp(doc_term @ weights)
        responsibilities = odds / odds.sum(axis=1, keepdims=True)
        prev_objective = objective
        objective = doc_weight @ np.log(odds.mean(axis=1))


@pytest.mark.parametrize("limit", [0, COMMON_WORDS_BUDGET, 1 << 26])
def test_weights_and_topics_match_reference_implementation(spark, configure, limit):
    configure({BROADCAST_LIMIT_SETTING: str(limit)})
    df = synthetic_posts(spark)
    model = fit_mixture(df, N_TOPICS, TOLERANCE)
    expected = compute_reference_weights(df)
    actual = sorted(model.select("word", "weights").collect())
    assert [row.word for row in actual] == list(expected)
    np.testing.assert_allclose(
        [row.weights for row in actual], list(expected.values()), atol=1e-5
    )
    post_weights = {
        post_id: [expected[word] for word in words or [] if word in expected]
        for post_id, words in df.collect()
    }
    topics = {
        post_id: sum(weights).argmax() + 1
        for post_id, weights in post_weights.items()
        if weights
    }
    assert dict(predict_topics(model, df).collect()) == topics


def test_common_words_are_not_shuffled_when_vocabulary_exceeds_broadcast_limit(
    spark, configure, tmp_path
):
    configure({BROADCAST_LIMIT_SETTING: str(COMMON_WORDS_BUDGET)})
    df = synthetic_posts(spark)
    (n_tokens,) = df.agg(F.sum(array_size("words"))).first()
    with capture_shuffle_row_counts(spark, tmp_path) as shuffle_counts:
        predict_topics(fit_mixture(df, N_TOPICS, TOLERANCE), df).collect()
    assert 0 < sum(shuffle_counts) < n_tokens
