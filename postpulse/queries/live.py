"""Queries that run a streaming job over all posts in a data directory and return its output."""

from datetime import timedelta
from typing import Any

from pyspark.sql import DataFrame, SparkSession

from postpulse.functions.times import EPOCH
from postpulse.jobs.state_means import export_from_outlines
from postpulse.plans.workspace import new_scratch_path
from postpulse.queries.tables import Tables, table_path
from postpulse.streaming import (
    deliveries,
    hashtags,
    outages,
    retweets,
    sentiment,
    trends,
)
from postpulse.streaming.job import StreamJob
from postpulse.streaming.panes import get_time_range
from postpulse.streaming.replay import replay

_STATE_INPUTS = {
    "lexicon": "lexicon_lines",
    "shapes": "state_shapes",
    "codes": "state_codes",
}


def _run_available_now(
    spark: SparkSession, data_dir: str, job: type[StreamJob], **tables: str
) -> DataFrame:
    """Run an order-independent job directly on the posts table's files."""
    input_paths = {name: table_path(data_dir, table) for name, table in tables.items()}
    source_path = table_path(data_dir, "posts")
    output_path = new_scratch_path(spark, job.__name__)
    return job(spark, source=source_path, output=output_path, **input_paths).catch_up()


def _replay(
    spark: SparkSession, data_dir: str, job: type[StreamJob], **options: Any
) -> DataFrame:
    """Run an order-dependent job by replaying posts in arrival order."""
    posts_path = table_path(data_dir, "posts")
    output_path = new_scratch_path(spark, job.__name__)
    return replay(
        spark, posts_path, lambda source: job(spark, source, output_path, **options)
    )


def stream_trend_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the per-minute report lines for the top 25 hashtags and top three retweets."""
    return _run_available_now(spark, data_dir, trends.TrendReport)


def stream_outage_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return feed outage minutes and their blocks, up to ten minutes after the last record."""
    arrival_range = get_time_range(Tables(spark, data_dir).posts(), "received_at")
    until = EPOCH + timedelta(
        minutes=10, microseconds=arrival_range.last if arrival_range else 0
    )
    return _replay(spark, data_dir, outages.OutageReport, until=until)


def stream_top_hashtags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 25 hashtags per window, finalized after allowing ten minutes for late posts."""
    return _replay(spark, data_dir, trends.TopHashtags)


def stream_top_hashtags_by_arrival(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 25 hashtags for each closed arrival-time window."""
    return _replay(spark, data_dir, trends.TopHashtagsByArrival)


def stream_top_retweets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top three retweets per window, with past windows updated for late posts."""
    return _run_available_now(spark, data_dir, trends.TopRetweets)


def stream_hashtag_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the running totals for all hashtags."""
    return _run_available_now(spark, data_dir, hashtags.HashtagTotals)


def stream_hashtag_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each hashtag's sessions, using a five-minute inactivity gap."""
    return _run_available_now(spark, data_dir, hashtags.HashtagSessions)


def stream_approx_top_hashtags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the heavy hitters: hashtags with about 0.5% or more of an hour's occurrences."""
    return _run_available_now(spark, data_dir, hashtags.HeavyHashtags)


def stream_post_sentiment(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ``score,lat,lon`` lines of the English posts located inside the mainland box."""
    return _run_available_now(
        spark, data_dir, sentiment.PostScores, lexicon="lexicon_lines"
    )


def scores_csv_roundtrip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the scoring job, then build the per-state map export from its CSV output."""
    posts_path = table_path(data_dir, "posts")
    lexicon_path = table_path(data_dir, "lexicon_lines")
    scoring_job = sentiment.PostScores(
        spark, posts_path, lexicon_path, new_scratch_path(spark, "scores")
    )
    scoring_job.catch_up()
    return export_from_outlines(
        spark,
        scores=scoring_job.scores,
        shapes=table_path(data_dir, "state_shapes"),
        codes=table_path(data_dir, "state_codes"),
        output=new_scratch_path(spark, "state-export"),
    )


def stream_state_sentiment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the running mean sentiment per state."""
    return _run_available_now(
        spark, data_dir, sentiment.StateSentiment, **_STATE_INPUTS
    )


def stream_sentiment_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return hourly sentiment per state, flagging large hour-over-hour changes."""
    return _run_available_now(
        spark, data_dir, sentiment.SentimentAlerts, **_STATE_INPUTS
    )


def stream_first_deliveries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the flattened, deduplicated posts."""
    return _run_available_now(spark, data_dir, deliveries.FirstDeliveries)


def stream_retweet_pickup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each post's retweet reach and speed during its first hour."""
    return _run_available_now(spark, data_dir, retweets.RetweetPickup)


def stream_retweet_milestones(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return alerts for posts first seen reaching 100, 1,000, 10,000 and 100,000 retweets."""
    return _replay(spark, data_dir, retweets.RetweetMilestones)
