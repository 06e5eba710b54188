"""Trend queries for hashtags, mentions and links."""

from pyspark.sql import DataFrame, SparkSession

from postpulse.jobs.reach import store_hashtag_reach
from postpulse.jobs.trend_backfill import backfill_trend_reports
from postpulse.operators import cooccurrence, estimates, hashtags, links, trend_changes
from postpulse.plans.workspace import new_scratch_path
from postpulse.queries.tables import Tables, table_path
from postpulse.settings import LAST_FIVE_MINUTES, MINUTE


def hashtag_extract(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract every hashtag occurrence from each post, numbered in text order."""
    return hashtags.tag_uses(Tables(spark, data_dir).posts(), "post_id", "created_at")


def hashtag_counts_per_minute(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each hashtag's occurrences per minute, the base series for trend charts."""
    counts = hashtags.count_tags_per_pane(Tables(spark, data_dir).posts(), MINUTE)
    return counts.withColumnRenamed("pane_start", "minute_start")


def hashtag_counts_sliding(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each hashtag's occurrences per five-minute window, sliding every minute."""
    pane_counts = hashtags.count_tags_per_pane(
        Tables(spark, data_dir).posts(), LAST_FIVE_MINUTES.pane
    )
    return hashtags.count_tags_per_window(pane_counts, LAST_FIVE_MINUTES)


def top_hashtags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 25 most used hashtags per five-minute window, sliding every minute."""
    return hashtags.top_hashtags(Tables(spark, data_dir).posts())


def top_hashtags_by_language(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 25 hashtags per hour and language, ranked by distinct accounts."""
    return hashtags.top_by_language(Tables(spark, data_dir).posts())


def top_mentions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 25 most mentioned accounts per hour."""
    return links.top_mentions(Tables(spark, data_dir).posts())


def top_link_hosts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 25 most linked hosts per hour."""
    return links.top_link_hosts(Tables(spark, data_dir).posts())


def hashtag_bursts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect five-minute windows where a hashtag reaches four times its trailing-hour baseline."""
    return trend_changes.detect_bursts(Tables(spark, data_dir).posts())


def hashtag_rank_moves(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the hashtags that entered, left, rose or fell in the top 25 each minute."""
    return trend_changes.compute_rank_changes(top_hashtags(spark, data_dir))


def hashtag_trend_spells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each hashtag's streaks of consecutive windows in the top 25."""
    return trend_changes.find_leaderboard_streaks(top_hashtags(spark, data_dir))


def hashtag_spelling_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group case and punctuation variants of hashtags, which the leaderboard counts separately."""
    return hashtags.group_spelling_variants(Tables(spark, data_dir).posts())


def hashtag_cooccurrence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return hashtag pairs that co-occur in at least two posts, with their association strength."""
    return cooccurrence.tag_pairs(Tables(spark, data_dir).posts())


def hashtag_topic_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group hashtags into topics, the connected components of strongly co-occurring pairs."""
    return cooccurrence.topic_groups(hashtag_cooccurrence(spark, data_dir))


def approx_hashtag_reach(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the number of distinct accounts using each hashtag per hour and per day."""
    posts_path = table_path(data_dir, "posts")
    return store_hashtag_reach(
        spark, posts_path, new_scratch_path(spark, "hashtag-reach")
    )


def approx_audience_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the number of accounts shared by each pair of the top 25 hashtags."""
    return estimates.estimate_audience_overlap(Tables(spark, data_dir).posts())


def trend_report_backfill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill a trend report block for every minute of stored history, partitioned by day."""
    posts_path = table_path(data_dir, "posts")
    return backfill_trend_reports(
        spark, posts_path, new_scratch_path(spark, "trend-backfill")
    )
