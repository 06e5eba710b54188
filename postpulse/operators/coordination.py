"""Detect pairs of accounts that repeatedly retweet the same posts at about the same time.

If two accounts co-retweet two originals, at least one of those is neither account's most popular
original. Candidate generation therefore skips each account's most popular original, and the one
co-retweet this can miss is looked up afterwards. As a result, neither the most viral post nor an
account with a single retweet generates any candidate pairs.
"""

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, count, explode, least, struct, when

from postpulse.functions.times import floor_time, seconds_between, shift_time
from postpulse.plans.joins import join_skewed
from postpulse.plans.workspace import stage_to_parquet
from postpulse.settings import MINUTE


def _get_non_top_retweets(retweets: DataFrame) -> DataFrame:
    """Return each account's retweets, excluding that of its most popular (``top``) original.

    ``n`` is the total number of originals the account retweeted.
    """
    audience_sizes = retweets.groupBy("original").agg(count("*").alias("audience"))
    user_stats = (
        join_skewed(retweets, audience_sizes, ["original"])
        .groupBy("user")
        .agg(count("*").alias("n"), F.max(struct("audience", "original")).alias("top"))
    )
    enriched = join_skewed(retweets, user_stats.filter(col("n") > 1), ["user"])
    return enriched.filter(col("original") != col("top.original"))


def _count_co_retweets(retweets: DataFrame, max_gap: timedelta) -> DataFrame:
    """Count co-retweets per account pair; ``original`` is the skipped post still to be checked."""
    retweet = struct("user", "time", "n", "top")
    bucket = floor_time("time", max_gap)
    nearby_buckets = array(
        *(shift_time(bucket, offset * max_gap) for offset in (-1, 0, 1))
    )
    left = retweets.select(
        "original", explode(nearby_buckets).alias("slot"), retweet.alias("a")
    )
    right = retweets.select("original", bucket.alias("slot"), retweet.alias("b"))
    gap = F.abs(seconds_between("a.time", "b.time"))
    keys = [
        col(f"{side}.{name}").alias(f"{name}_{side}")
        for name in ("user", "n")
        for side in "ab"
    ]
    return (
        left.join(right, ["original", "slot"])
        .filter((col("a.user") < col("b.user")) & (gap <= max_gap.total_seconds()))
        .groupBy(*keys, least("a.top", "b.top")["original"].alias("original"))
        .agg(count("*").alias("n_met"), F.sum(gap).alias("gaps"))
    )


def coordinated_retweeters(posts: DataFrame, max_gap: timedelta = MINUTE) -> DataFrame:
    """Find account pairs whose first retweets of two or more originals are within ``max_gap``.

    ``n_together`` counts those originals and ``mean_gap_seconds`` is the mean gap over them.
    ``n_a`` and ``n_b`` count all the originals that each account retweeted.
    """
    if max_gap <= timedelta(0):
        raise ValueError("max_gap must be positive")
    first_retweets = stage_to_parquet(
        posts.filter(col("original_post_id").isNotNull())
        .groupBy(
            col("user_id").alias("user"), col("original_post_id").alias("original")
        )
        .agg(F.min("created_at").alias("time"))
    )
    pairs = _count_co_retweets(
        stage_to_parquet(_get_non_top_retweets(first_retweets)), max_gap
    )
    for side in "ab":
        retweet_times = first_retweets.toDF(f"user_{side}", "original", f"time_{side}")
        pairs = join_skewed(pairs, retweet_times, [f"user_{side}", "original"], "left")
    gap = F.abs(seconds_between("time_a", "time_b"))
    is_within_gap = gap <= max_gap.total_seconds()
    n_together = col("n_met") + when(is_within_gap, 1).otherwise(0)
    mean_gap = (col("gaps") + when(is_within_gap, gap).otherwise(0)) / n_together
    return pairs.filter(n_together >= 2).select(
        "user_a",
        "user_b",
        n_together.alias("n_together"),
        mean_gap.alias("mean_gap_seconds"),
        "n_a",
        "n_b",
    )
