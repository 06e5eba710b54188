"""Leaderboards and growth metrics for retweeted posts.

Each retweet carries a snapshot of the original's retweet count, so one post appears with many
counts. A viral post can account for a large share of all rows and skew the data.
"""

from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_distinct, desc, floor, lag

from postpulse.functions.text import to_single_line
from postpulse.functions.times import floor_time, seconds_between, shift_time
from postpulse.plans.joins import Lookup, join_skewed
from postpulse.plans.ranking import top_distinct_per_group, top_per_group
from postpulse.plans.rows import repartition_across_cores
from postpulse.plans.windows import panes_to_windows, windows_to_panes
from postpulse.settings import (
    FIVE_MINUTES,
    HOUR,
    LAST_FIVE_MINUTES,
    RETWEET_LEADERBOARD,
    Leaderboard,
    SlidingWindow,
)

RECENT_RETWEET_LEADERBOARD = Leaderboard(LAST_FIVE_MINUTES, RETWEET_LEADERBOARD.size)


def extract_retweet_pairs(posts: DataFrame, *columns: Column | str) -> DataFrame:
    """Select ``columns``, the original's ``retweet_count`` and the retweet's single-line ``text``."""
    retweets = posts.filter(col("retweet_count").isNotNull() & col("text").isNotNull())
    return retweets.select(
        *columns, "retweet_count", to_single_line("text").alias("text")
    )


def distinct_pairs_per_window(
    posts: DataFrame, window: SlidingWindow = LAST_FIVE_MINUTES
) -> DataFrame:
    """Return the distinct ``(window_end, retweet_count, text)`` rows."""
    pairs = extract_retweet_pairs(
        posts, floor_time("created_at", window.pane).alias("pane_start")
    )
    panes = pairs.distinct().repartition("retweet_count", "text")
    return (
        panes_to_windows(panes, window)
        .select("window_end", "retweet_count", "text")
        .distinct()
    )


def top_pairs_per_group(pairs: DataFrame, group_col: str, top_n: int) -> DataFrame:
    """Return the ``top_n`` distinct pairs per group by retweet count, breaking ties by text."""
    order_by = [desc("retweet_count"), col("text")]
    candidates = pairs.select(group_col, "retweet_count", "text")
    top_pairs = top_distinct_per_group(candidates, [group_col], order_by, top_n)
    return top_pairs.select(group_col, "rank", "retweet_count", "text")


def top_pairs_per_pane(
    posts: DataFrame, leaderboard: Leaderboard, time_col: str = "created_at"
) -> DataFrame:
    """Return each pane's top N pairs as ``(pane_start, rank, retweet_count, text)``.

    A pair in a window's top N is also in its own pane's top N, so pruning the rest is exact, and a
    long window replicates only a few rows per pane instead of every retweet.
    """
    pairs = extract_retweet_pairs(
        posts, floor_time(time_col, leaderboard.window.pane).alias("pane_start")
    )
    return top_pairs_per_group(pairs, "pane_start", leaderboard.size)


def top_retweets(
    posts: DataFrame,
    leaderboard: Leaderboard = RETWEET_LEADERBOARD,
    time_col: str = "created_at",
) -> DataFrame:
    """Return the retweet leaderboard of each non-empty window. A text can hold several ranks."""
    candidates = repartition_across_cores(
        top_pairs_per_pane(posts, leaderboard, time_col), "retweet_count", "text"
    )
    return top_pairs_per_group(
        panes_to_windows(candidates, leaderboard.window), "window_end", leaderboard.size
    )


def filter_retweets_with_counts(posts: DataFrame) -> DataFrame:
    """Return the rows with a non-null ``original_post_id`` and ``retweet_count``."""
    return posts.filter(
        col("original_post_id").isNotNull() & col("retweet_count").isNotNull()
    )


def top_originals(
    posts: DataFrame, leaderboard: Leaderboard = RECENT_RETWEET_LEADERBOARD
) -> DataFrame:
    """Return each window's top originals by peak count, with ``n_seen`` distinct retweets of each.

    Ranking runs first, so that the distinct count is computed only for the top posts.
    """

    def rank_originals(df: DataFrame, group_col: str) -> DataFrame:
        peak_counts = df.groupBy(group_col, "original_post_id").agg(
            F.max("retweet_count").alias("retweet_count")
        )
        order_by = [desc("retweet_count"), "original_post_id"]
        return top_per_group(peak_counts, [group_col], order_by, leaderboard.size)

    pane_start = floor_time("created_at", leaderboard.window.pane)
    retweets = filter_retweets_with_counts(posts).withColumn("pane_start", pane_start)
    candidates = panes_to_windows(
        rank_originals(retweets, "pane_start"), leaderboard.window
    )
    top_post_lookup = Lookup(
        windows_to_panes(rank_originals(candidates, "window_end"), leaderboard.window),
        ["pane_start", "original_post_id"],
    )
    return (
        top_post_lookup.attach(
            retweets.select("pane_start", "original_post_id", "post_id"), "inner"
        )
        .groupBy("window_end", "rank", "original_post_id", "retweet_count")
        .agg(count_distinct("post_id").alias("n_seen"))
    )


def compute_retweet_velocity(
    posts: DataFrame, period: timedelta = FIVE_MINUTES
) -> DataFrame:
    """Compute each original's peak count per period and its gain since the last observed period."""
    period_counts = (
        filter_retweets_with_counts(posts)
        .groupBy(
            "original_post_id", floor_time("created_at", period).alias("period_start")
        )
        .agg(
            F.max("retweet_count").alias("retweet_count"),
            count_distinct("post_id").alias("n_seen"),
        )
    )
    post_window = Window.partitionBy("original_post_id").orderBy("period_start")
    gain = col("retweet_count").cast("bigint") - lag("retweet_count").over(post_window)
    elapsed_minutes = (
        seconds_between(lag("period_start").over(post_window), "period_start") / 60
    )
    return period_counts.withColumns(
        {"gain": gain, "gain_per_minute": gain / elapsed_minutes}
    )


def compute_early_engagement(
    originals: DataFrame, retweets: DataFrame, horizon: timedelta = HOUR
) -> DataFrame:
    """Compute each original's retweet reach and time to first retweet within ``horizon`` of posting.

    Both inputs must have one row per post.
    """
    original_times = originals.select(
        col("post_id").alias("original_post_id"), col("created_at").alias("posted_at")
    )
    retweet_events = retweets.select(
        "original_post_id", "created_at", "user_id", "retweet_count"
    )
    # The originals are the left side of both joins, so they are shuffled only once.
    early_retweets = join_skewed(
        original_times, retweet_events, ["original_post_id"]
    ).filter(
        col("created_at").between(col("posted_at"), shift_time("posted_at", horizon))
    )
    engagement = early_retweets.groupBy("original_post_id").agg(
        count("*").alias("n_retweets"),
        count_distinct("user_id").alias("n_users"),
        F.min(floor(seconds_between("posted_at", "created_at"))).alias(
            "first_delay_seconds"
        ),
        F.max("retweet_count").alias("peak_count"),
    )
    return (
        original_times.join(engagement, "original_post_id", "left")
        .fillna(0, ["n_retweets", "n_users"])
        .withColumnsRenamed({"original_post_id": "post_id", "posted_at": "created_at"})
    )
