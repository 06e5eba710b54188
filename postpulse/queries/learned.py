"""Queries backed by models trained on the tables in the data directory."""

from pyspark.sql import DataFrame, SparkSession

from postpulse.jobs import training
from postpulse.models import communities, markers, topics
from postpulse.plans.workspace import new_scratch_path
from postpulse.queries.tables import Tables, table_path


def sentiment_classifier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each English post's sentiment by training on human labels, without the lexicon."""
    posts_path = table_path(data_dir, "posts")
    labels_path = table_path(data_dir, "post_labels")
    return training.classify_sentiment(
        spark, posts_path, labels_path, new_scratch_path(spark, "sentiment")
    )


def learned_word_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Learn word weights from human labels, including slang missing from the lexicon."""
    posts_path = table_path(data_dir, "posts")
    labels_path = table_path(data_dir, "post_labels")
    return training.learn_word_table(
        spark, posts_path, labels_path, new_scratch_path(spark, "word-weights")
    )


def hashtag_suggestions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Suggest three hashtags for each English post from the last three hours."""
    posts_path = table_path(data_dir, "posts")
    return training.suggest_hashtags(
        spark, posts_path, new_scratch_path(spark, "suggestions")
    )


def hashtag_volume_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return five-minute volume forecasts and actual counts for the top 25 hashtags."""
    posts_path = table_path(data_dir, "posts")
    return training.forecast_hashtags(
        spark, posts_path, new_scratch_path(spark, "forecast")
    )


def post_state_classifier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each English post's state from its text."""
    return training.classify_states(
        spark,
        posts=table_path(data_dir, "posts"),
        shapes=table_path(data_dir, "state_shapes"),
        codes=table_path(data_dir, "state_codes"),
        output=new_scratch_path(spark, "state-classifier"),
    )


def map_marker_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster scored points into 50 map markers, each with its mean sentiment."""
    return markers.marker_clusters(Tables(spark, data_dir).points())


def retweet_communities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect communities of accounts in the retweet graph, with their hashtags and sentiment."""
    tables = Tables(spark, data_dir)
    return communities.retweet_communities(tables.posts(), tables.words())


def post_topics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract topics from English posts, with their terms and hourly volume and sentiment."""
    tables = Tables(spark, data_dir)
    return topics.post_topics(tables.posts(), tables.words())
