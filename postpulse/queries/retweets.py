"""Queries on retweet rankings, velocity, account influence and coordinated activity."""

from pyspark.sql import DataFrame, SparkSession

from postpulse.operators import accounts, coordination, retweets
from postpulse.queries.tables import Tables


def retweet_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each retweet's single-line text and the original post's retweet count at the time."""
    return retweets.extract_retweet_pairs(
        Tables(spark, data_dir).posts(), "post_id", "created_at"
    )


def retweet_distinct_windowed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the distinct (count, text) pairs per five-minute window, sliding every minute."""
    return retweets.distinct_pairs_per_window(Tables(spark, data_dir).posts())


def top_retweets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top three retweets by count per 300-minute window, sliding every minute."""
    return retweets.top_retweets(Tables(spark, data_dir).posts())


def top_recent_retweets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top three retweets by count per five-minute window, sliding every minute."""
    return retweets.top_retweets(
        Tables(spark, data_dir).posts(), retweets.RECENT_RETWEET_LEADERBOARD
    )


def top_original_posts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the three most retweeted distinct original posts per five-minute window."""
    return retweets.top_originals(Tables(spark, data_dir).posts())


def retweet_velocity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each original's retweet growth rate, to separate trending from long-popular posts."""
    return retweets.compute_retweet_velocity(Tables(spark, data_dir).posts())


def author_influence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each account's influence, giving more weight to retweets by influential accounts."""
    return accounts.influence(Tables(spark, data_dir).posts())


def coordinated_retweeters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find account pairs that repeatedly retweet the same posts within a minute of each other."""
    return coordination.coordinated_retweeters(Tables(spark, data_dir).posts())
