"""Naive Bayes classifiers that predict a post's sentiment or state of origin from its text."""

from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array_distinct, col, lit, unix_micros, when

from postpulse.functions import text
from postpulse.functions.geometry import in_box
from postpulse.functions.numbers import POLARITIES
from postpulse.functions.times import timestamp_literal, duration_micros
from postpulse.models.naive_bayes import NaiveBayes
from postpulse.operators.posts import (
    deduplicate_posts,
    has_text_in,
    is_mappable,
    is_original_english_post,
    get_labelled_posts,
)
from postpulse.operators.regions import RegionIndex
from postpulse.operators.scoring import NEGATIONS
from postpulse.plans.rows import empty_dataframe
from postpulse.settings import MAINLAND_BOUNDS

TEST_PERIOD = timedelta(hours=3)


def is_before_test_period(
    posts: DataFrame, test_period: timedelta = TEST_PERIOD
) -> Column:
    """Flag posts created more than ``test_period`` before the latest original English post."""
    original_posts = deduplicate_posts(
        posts, "created_at", where=is_original_english_post()
    )
    latest_micros = original_posts.agg(unix_micros(F.max("created_at"))).first()[0] or 0
    return col("created_at") < timestamp_literal(
        latest_micros - duration_micros(test_period)
    )


def _sentiment_terms() -> Column:
    """Extract distinct lowercase terms, joining each negation with the word after it."""
    return array_distinct(text.folded_words("text", joined_to_next=NEGATIONS)).alias(
        "terms"
    )


def train_sentiment(posts: DataFrame, labels: DataFrame) -> NaiveBayes:
    """Train a sentiment classifier on the labelled English posts that aren't held out."""
    labelled_posts = get_labelled_posts(
        posts, labels.filter(~col("held_out")), has_text_in()
    )
    return NaiveBayes.train(labelled_posts.select("label", _sentiment_terms()))


def predict_sentiment(model: NaiveBayes, posts: DataFrame) -> DataFrame:
    """Return ``(post_id, predicted, confidence)`` for every English post; neutral if untrained."""
    english_posts = deduplicate_posts(posts, "text", where=has_text_in())
    if not model.class_sizes:
        uniform_prior = lit(1 / len(POLARITIES)).alias("confidence")
        return english_posts.select(
            "post_id", lit("neutral").alias("predicted"), uniform_prior
        )
    return model.predict(english_posts.select("post_id", _sentiment_terms()))


def _regional_terms() -> Column:
    return array_distinct(text.folded_words("text")).alias("terms")


def train_states(
    posts: DataFrame, states: RegionIndex, in_train_period: Column
) -> NaiveBayes:
    """Train a state classifier on the training period's original English posts with a state."""
    is_candidate = is_original_english_post() & is_mappable() & in_train_period
    located_posts = states.in_states(
        deduplicate_posts(posts, "text", "lat", "lon", where=is_candidate)
    )
    return NaiveBayes.train(
        located_posts.select(col("state_code").alias("label"), _regional_terms())
    )


def predict_states(
    model: NaiveBayes, posts: DataFrame, states: RegionIndex, in_train_period: Column
) -> DataFrame:
    """Return ``(post_id, truth, predicted, confidence)`` for original English posts not trained on."""
    if not model.class_sizes:
        schema = "post_id bigint, truth string, predicted string, confidence double"
        return empty_dataframe(posts.sparkSession, schema)
    original_posts = deduplicate_posts(
        posts, "created_at", "text", "lat", "lon", where=is_original_english_post()
    )
    true_state = when(
        in_box(col("lat"), col("lon"), MAINLAND_BOUNDS), col("state_code")
    )
    unseen_posts = states.locate(original_posts).filter(
        true_state.isNull() | ~in_train_period
    )
    return model.predict(
        unseen_posts.select("post_id", true_state.alias("truth"), _regional_terms())
    )
