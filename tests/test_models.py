"""Test models on held-out data, on data with planted structure and against exact solutions."""

import json
from collections import Counter
from datetime import timedelta
from random import Random

import numpy as np
import pytest
from pyspark.sql.functions import col, udf, when

from postpulse import schemas
from postpulse.jobs import training
from postpulse.models import (
    classifiers,
    communities,
    forecast,
    markers,
    mixture,
    topics,
)
from postpulse.models.suggestions import Suggester
from postpulse.models.word_weights import learn_word_weights
from postpulse.operators.scoring import build_word_lookup
from postpulse.plans.joins import BROADCAST_LIMIT_SETTING
from postpulse.queries.catalog import QUERIES
from postpulse.queries.tables import Tables, table_path
from tests.builders import at, make_df, make_post, posts
from tests.compare import assert_rows, collect_rows, fetch_sql_rows

ORIGINAL_ENGLISH_FILTER = (
    "is_first AND lang = 'en' AND text IS NOT NULL AND NOT is_retweet"
)
POINT_SCHEMA = "lon double, lat double, score double"
EDGE_SCHEMA = "source bigint, target bigint, weight bigint"


def read_evaluation(output_dir):
    return json.loads((output_dir / "evaluation.json").read_text())


def assert_depends_on_text_alone(outputs, texts):
    output_by_text = {}
    for post_id, output in outputs.items():
        assert output_by_text.setdefault(texts[post_id], output) == output


def two_word_lookup(spark):
    return build_word_lookup(
        make_df(spark, [("good", 60.0), ("bad", -60.0)], "word string, score double")
    )


def test_sentiment_classifier_beats_baseline_on_held_out_posts(
    spark, sample_dir, tmp_path
):
    input_paths = [table_path(sample_dir, name) for name in ("posts", "post_labels")]
    rows = collect_rows(training.classify_sentiment(spark, *input_paths, str(tmp_path)))
    english_posts = fetch_sql_rows(
        sample_dir,
        "deliveries",
        """SELECT post_id, text, if(held_out, label, NULL) FROM t LEFT JOIN post_labels
           USING (post_id) WHERE is_first AND lang = 'en' AND text IS NOT NULL""",
    )
    assert [row[0] for row in rows] == [row[0] for row in english_posts]
    assert all(1 / 3 <= confidence <= 1 for _, _, confidence in rows)
    assert_depends_on_text_alone(
        {r[0]: r[1:] for r in rows}, {r[0]: r[1] for r in english_posts}
    )
    accuracy = np.mean(
        [row[1] == post[2] for row, post in zip(rows, english_posts) if post[2]]
    )
    assert read_evaluation(tmp_path)["accuracy"] == pytest.approx(accuracy)
    assert accuracy > read_evaluation(tmp_path)["baseline_accuracy"] + 0.2


def test_held_out_labels_do_not_leak_into_training(spark, awkward_dir):
    tables = Tables(spark, awkward_dir)
    relabelled = when(col("held_out"), "neutral").otherwise(col("label"))
    original_df, relabelled_df = (
        classifiers.predict_sentiment(
            classifiers.train_sentiment(tables.posts(), labels_df), tables.posts()
        )
        for labels_df in (
            tables.post_labels(),
            tables.post_labels().withColumn("label", relabelled),
        )
    )
    assert_rows(original_df, relabelled_df)


def test_predicts_neutral_without_training_labels(spark, empty_dir):
    df = posts(spark, make_post("good", post_id=1))
    model = classifiers.train_sentiment(df, Tables(spark, empty_dir).post_labels())
    assert_rows(classifiers.predict_sentiment(model, df), [(1, "neutral", 1 / 3)])


@pytest.mark.parametrize(
    ("folder", "min_gain"), [("sample_dir", 0.1), ("awkward_dir", None)]
)
def test_state_classifier_labels_posts_outside_training_set(
    spark, request, tmp_path, folder, min_gain
):
    data_dir = request.getfixturevalue(folder)
    table_names = ("posts", "state_shapes", "state_codes")
    source, shapes, codes = (table_path(data_dir, name) for name in table_names)
    rows = collect_rows(
        training.classify_states(spark, source, shapes, str(tmp_path), codes)
    )
    from_clause = f"FROM t WHERE {ORIGINAL_ENGLISH_FILTER}"
    originals = fetch_sql_rows(
        data_dir, "deliveries", f"SELECT post_id, created_at, text {from_clause}"
    )
    labels = dict(
        fetch_sql_rows(
            data_dir, "state_posts", f"SELECT post_id, state_code {from_clause}"
        )
    )
    cutoff = max(row[1] for row in originals) - timedelta(hours=3)
    assert [row[0] for row in rows] == [
        r[0] for r in originals if r[0] not in labels or r[1] >= cutoff
    ]
    assert_depends_on_text_alone(
        {r[0]: r[1:] for r in rows}, {r[0]: r[2] for r in originals}
    )
    accuracy = np.mean(
        [labels[post_id] == state for post_id, state, _ in rows if post_id in labels]
    )
    assert read_evaluation(tmp_path)["accuracy"] == pytest.approx(accuracy)
    assert (
        min_gain is None
        or accuracy > read_evaluation(tmp_path)["baseline_accuracy"] + min_gain
    )


def test_suggestions_beat_popularity_baseline(spark, sample_dir, tmp_path):
    rows = collect_rows(
        training.suggest_hashtags(spark, table_path(sample_dir, "posts"), str(tmp_path))
    )
    posts_sql = (
        f"SELECT post_id, created_at, text, tags FROM t WHERE {ORIGINAL_ENGLISH_FILTER}"
    )
    originals = fetch_sql_rows(sample_dir, "tagged_posts", posts_sql)
    cutoff = max(row[1] for row in originals) - timedelta(hours=3)
    held_out = {
        post_id: set(tags) for post_id, ts, _, tags in originals if ts >= cutoff
    }
    suggested = {post_id: [] for post_id in held_out}
    for post_id, _, tag in rows:
        suggested[post_id].append(tag)
    assert {len(set(tags)) for tags in suggested.values()} == {3}
    assert_depends_on_text_alone(suggested, {row[0]: row[2] for row in originals})
    train_counts = Counter(
        tag for _, ts, _, tags in originals if ts < cutoff for tag in set(tags) - {""}
    )
    top_tags = {tag for tag, _ in train_counts.most_common(3)}
    hits = sum(
        bool(tags & set(suggested[post_id])) for post_id, tags in held_out.items()
    )
    baseline = sum(bool(tags & top_tags) for tags in held_out.values())
    assert hits >= 1.5 * baseline
    assert (
        read_evaluation(tmp_path)["hits"],
        read_evaluation(tmp_path)["baseline_hits"],
    ) == (hits, baseline)


def test_out_of_vocabulary_post_gets_all_tags_when_few_are_known(spark):
    model = Suggester.train(
        posts(spark, make_post("rain #wet #"), make_post("#wet"), make_post("sun #dry"))
    )
    suggestions_df = model.suggest(posts(spark, make_post("!!!", post_id=1)))
    assert_rows(suggestions_df, [(1, 1, "wet"), (1, 2, "dry")])


def test_staged_row_count_is_linear_in_words_plus_tags(spark, monkeypatch):
    row_counts = []
    staged_after = mixture.staged_after

    def stage_and_count(*dfs):
        staged_df = staged_after(*dfs)
        row_counts.append(staged_df.count())
        return staged_df

    monkeypatch.setattr(mixture, "staged_after", stage_and_count)
    text = " ".join(f"word{n} #tag{n}" for n in range(2000))
    model = Suggester.train(
        posts(spark, make_post(text), make_post("word1999 #tag1999")), 1, n_topics=2
    )
    assert max(row_counts) == 4000
    assert_rows(
        model.suggest(posts(spark, make_post("word1999", post_id=1))),
        [(1, 1, "tag1999")],
    )


@pytest.mark.parametrize(
    ("folder", "limit"), [("sample_dir", 1 << 26), ("awkward_dir", 0)]
)
def test_word_weights_match_exact_ridge_solution(
    spark, request, configure, folder, limit
):
    configure({BROADCAST_LIMIT_SETTING: str(limit)})
    data_dir = request.getfixturevalue(folder)
    tokens = dict(fetch_sql_rows(data_dir, "text_tokens"))
    train_rows = fetch_sql_rows(
        data_dir,
        "deliveries",
        """SELECT text, list_position(['negative', 'neutral', 'positive'], label) - 2 AS target
           FROM t JOIN post_labels USING (post_id)
           WHERE is_first AND NOT held_out AND text IS NOT NULL AND target IS NOT NULL""",
    )
    docs = [set(tokens[text]) - {""} for text, _ in train_rows]
    doc_freq = {
        w: n for w, n in Counter(w for words in docs for w in words).items() if n >= 5
    }
    design = np.array(
        [[word in words for word in doc_freq] for words in docs], dtype=float
    )
    targets = np.array([target for _, target in train_rows], dtype=float)
    exact = np.linalg.solve(
        design.T @ design + 10 * np.eye(len(doc_freq)), design.T @ targets
    )
    actual = QUERIES["learned_word_scores"](spark, data_dir).collect()
    assert {row.word: row.n_posts for row in actual} == doc_freq
    assert {r.word: r.weight for r in actual} == pytest.approx(
        dict(zip(doc_freq, exact)), abs=0.01
    )


def test_word_weights_converge_immediately_for_identical_posts(spark, monkeypatch):
    monkeypatch.setattr("postpulse.models.word_weights.MAX_STEPS", 1)
    df = posts(spark, *(make_post("only here", post_id=n) for n in range(20)))
    labels_df = make_df(
        spark, [(n, "positive", False) for n in range(20)], schemas.POST_LABELS_SCHEMA
    )
    assert_rows(
        learn_word_weights(df, labels_df), [("only", 20, 0.4), ("here", 20, 0.4)]
    )


def test_forecast_beats_naive_baseline(spark, sample_dir, tmp_path):
    source = table_path(sample_dir, "posts")
    rows = collect_rows(training.forecast_hashtags(spark, source, str(tmp_path)))
    counts_sql = "SELECT tag, time_bucket(INTERVAL 5 MINUTE, created_at), count(*) FROM t GROUP BY ALL"
    counts = Counter(
        {row[:2]: row[2] for row in fetch_sql_rows(sample_dir, "tag_uses", counts_sql)}
    )
    assert len(rows) == 25 * 36
    assert all(
        actual == counts[tag, start] and pred >= 0 for tag, start, actual, pred in rows
    )
    error = sum((pred - actual) ** 2 for _, _, actual, pred in rows)
    baseline = sum(
        (counts[r[0], r[1] - timedelta(minutes=5)] - r[2]) ** 2 for r in rows
    )
    assert error <= 0.9 * baseline
    expected = {
        "n_tested": 900,
        "squared_error": error,
        "baseline_squared_error": baseline,
    }
    assert read_evaluation(tmp_path) == pytest.approx(expected)


def test_forecast_tracks_burst_far_above_noise_level(spark):
    rows = [
        make_post("#a " * (3000 if 10 <= period < 16 else 50), 5 * period)
        for period in range(24)
    ]
    errors = forecast.errors(
        forecast.backtest(posts(spark, *rows), test_periods=18)
    ).first()
    assert errors.squared_error <= 1.01 * errors.baseline_squared_error


def test_target_period_does_not_leak_into_forecast(spark):
    history = [make_post("#a " * (1 + period % 3), 5 * period) for period in range(8)]
    baseline_df, spike_df = (
        forecast.backtest(posts(spark, *history, *extra_posts), test_periods=3).drop(
            "actual"
        )
        for extra_posts in ([], [make_post("#a #b " * 50, 35)])
    )
    assert_rows(baseline_df, spike_df)


def test_forecast_matches_exponential_smoothing_over_full_history(spark):
    counts = Counter({0: 900, 1: 40, 30: 3, 158: 2, 162: 1})
    rows = [make_post("#a " * n, 5 * period) for period, n in counts.items()]
    rates = np.array(forecast.SMOOTHING_RATES)
    levels = np.zeros_like(rates)
    errors = np.zeros_like(rates)
    expected = []
    for period in range(163):
        count = counts[period]
        pred = np.average(levels, weights=(errors + 1) ** -3)
        expected.append(("a", at(5 * period), count, float(pred), counts[period - 1]))
        residuals = count - levels
        noise = 2 * np.sqrt(count + 1)
        levels = count - np.clip((1 - rates) * residuals, -noise, noise)
        errors = 0.85 * errors + residuals**2
    actual = collect_rows(forecast.backtest(posts(spark, *rows), test_periods=8))
    assert_rows(actual, expected[-8:])


def test_marker_clusters_use_nearest_center_and_beat_grid_baseline(spark, sample_dir):
    points_sql = """SELECT lon, lat, score FROM t
                WHERE lat BETWEEN 25.5 AND 49 AND lon BETWEEN -125 AND -67"""
    points = np.array(fetch_sql_rows(sample_dir, "score_lines_load", points_sql))
    coords, scores = points[:, :2], points[:, 2]
    actual = sorted(QUERIES["map_marker_clusters"](spark, sample_dir).collect())
    centers = [(row.center_lon, row.center_lat) for row in actual]
    assert [row.marker_no for row in actual] == list(range(1, 51))
    assert centers == sorted(set(centers))
    distances = ((coords[:, None] - np.array(centers)) ** 2).sum(axis=2)
    nearest = distances.argmin(axis=1)
    assert [row.n_points for row in actual] == list(np.bincount(nearest))
    means = np.bincount(nearest, scores) / np.bincount(nearest)
    assert [row.mean_score for row in actual] == pytest.approx(list(means), abs=1e-9)
    cells = np.minimum((coords - (-125, 25.5)) // (5.8, 4.7), (9, 4)) @ (5, 1)
    grid_cost = sum(
        coords[cells == c].var(axis=0).sum() * (cells == c).sum() for c in set(cells)
    )
    assert distances.min(axis=1).sum() <= grid_cost


def test_few_locations_get_one_marker_each(spark):
    coords = [(-100.1 - step / 1000, 33.3) for step in range(7)]
    markers_df = markers.marker_clusters(
        make_df(spark, [(*p, 1.0) for p in coords] * 3, POINT_SCHEMA)
    )
    expected = [
        (n, lat, lon, 3, 1.0) for n, (lon, lat) in enumerate(sorted(coords), start=1)
    ]
    assert_rows(markers_df, expected)


@pytest.mark.parametrize("folder", ["sample_dir", "awkward_dir"])
def test_influence_matches_exact_pagerank_solution(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    edges = fetch_sql_rows(
        data_dir,
        "deliveries",
        """SELECT user_id, original_user_id, count(DISTINCT post_id) FROM t
           WHERE user_id <> original_user_id GROUP BY ALL""",
    )
    accounts = sorted({account for edge in edges for account in edge[:2]})
    size = len(accounts)
    account_index = {account: index for index, account in enumerate(accounts)}
    matrix = np.zeros((size, size))
    for source, target, weight in edges:
        matrix[account_index[source], account_index[target]] = weight
    n_retweeters = np.count_nonzero(matrix, axis=0)
    matrix[matrix.sum(axis=1) == 0] = 1
    matrix /= matrix.sum(axis=1, keepdims=True)
    exact = np.linalg.solve(np.eye(size) - 0.85 * matrix.T, np.full(size, 0.15 / size))
    actual = sorted(QUERIES["author_influence"](spark, data_dir).collect())
    assert [(row.user_id, row.n_retweeters) for row in actual] == list(
        zip(accounts, n_retweeters)
    )
    assert [row.influence for row in actual] == pytest.approx(list(exact), rel=1e-3)


def test_recovers_planted_communities_despite_viral_account(spark):
    rng, rows = Random(29), []
    for first_id, text in (
        (100, "good #red"),
        (200, "bad #blue"),
        (300, "plain #green"),
    ):
        members = range(first_id, first_id + 12)
        for user in members:
            rows.append(make_post(text, user_id=user))
            for author in [*rng.sample(members, 6), 999]:
                rows.append(
                    make_post(
                        "RT #viral", retweets=1, user_id=user, original_user_id=author
                    )
                )
    actual = sorted(
        communities.retweet_communities(
            posts(spark, *rows), two_word_lookup(spark)
        ).collect()
    )
    assert [
        (row.community_id, row.top_tags, row.n_posts, row.mean_score) for row in actual
    ] == [
        (100, ["red"], 12, 60.0),
        (200, ["blue"], 12, -60.0),
        (300, ["green"], 12, 0.0),
    ]
    assert sum(row.n_accounts for row in actual) == 37
    assert all(row.internal_share > 0.8 for row in actual)


def compute_modularity(edges, membership):
    volumes, n_internal = Counter(), 0
    for source, target, _ in edges:
        volumes.update([membership[source], membership[target]])
        n_internal += membership[source] == membership[target]
    return n_internal / len(edges) - sum(
        (volume / len(edges) / 2) ** 2 for volume in volumes.values()
    )


def test_communities_merge_until_modularity_stops_improving(spark):
    ring = [(node, (node + 1) % 64, 1) for node in range(64)]
    members_df, _ = communities.find_communities(
        make_df(spark, ring, EDGE_SCHEMA), tolerance=0.005
    )
    labels = dict(members_df.collect())
    for source, target, _ in ring:
        merged = labels | {
            node: labels[source] for node in labels if labels[node] == labels[target]
        }
        assert (
            compute_modularity(ring, merged) < compute_modularity(ring, labels) + 0.01
        )
    assert compute_modularity(ring, labels) > 0.72


def two_topic_posts(spark):
    """Generate 100 posts for each of two topics, plus two posts with no words."""
    rng = Random(31)
    rows = [make_post("!!!", 120), make_post(None)]
    for minute, prefix, sentiment_word in ((0, "sun", "good"), (60, "rain", "bad")):
        for _ in range(100):
            words = rng.sample([f"{prefix}{n}" for n in range(20)], 4)
            rows.append(make_post(" ".join([*words, "the", sentiment_word]), minute))
    return posts(spark, *rows)


def test_recovers_planted_topics_and_their_sentiment(spark, either_join):
    actual = collect_rows(
        topics.post_topics(two_topic_posts(spark), two_word_lookup(spark), n_topics=2)
    )
    topics_by_hour = {hour: (words, n, score) for _, words, hour, n, score in actual}
    assert len(actual) == 3 and topics_by_hour[at(120)] == (None, 1, 0.0)
    for minute, prefix, score in ((0, "sun", 10.0), (60, "rain", -10.0)):
        assert all(word.startswith(prefix) for word in topics_by_hour[at(minute)][0])
        assert topics_by_hour[at(minute)][1:] == pytest.approx((100, score))


def test_default_settings_separate_topics_in_small_corpus(spark):
    actual = collect_rows(
        topics.post_topics(two_topic_posts(spark), two_word_lookup(spark))
    )
    sun_topics, rain_topics = (
        {row[0] for row in actual if row[2] == at(minute)} for minute in (0, 60)
    )
    assert sun_topics.isdisjoint(rain_topics) and None not in sun_topics | rain_topics


def test_topic_model_raises_on_non_convergence(spark, monkeypatch):
    monkeypatch.setattr(mixture, "MAX_STEPS", 2)
    with pytest.raises(ArithmeticError, match="converge"):
        topics.post_topics(two_topic_posts(spark), two_word_lookup(spark), n_topics=2)


def test_topic_model_tokenizes_each_text_once(spark, monkeypatch):
    n_calls = spark.sparkContext.accumulator(0)
    folded_words = topics.text.folded_words

    @udf("string")
    def count_calls(text):
        n_calls.add(1)
        return text

    monkeypatch.setattr(
        topics.text, "folded_words", lambda text: folded_words(count_calls(text))
    )
    df = posts(
        spark, make_post("good sun"), make_post("good rain"), make_post("bad rain")
    )
    actual = topics.post_topics(df, two_word_lookup(spark), n_topics=1).collect()
    assert [(row.topic, row.n_posts) for row in actual] == [(1, 3)]
    assert n_calls.value == 3
