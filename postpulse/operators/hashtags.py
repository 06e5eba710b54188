"""Hashtag counts and leaderboards.

Tags are case-sensitive and may be empty. Every occurrence counts, including repeats within a text,
retweets and duplicate deliveries. Ties are broken by tag in code point order.
"""

from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_distinct,
    desc,
    lit,
    posexplode,
    struct,
)

from postpulse.functions import text
from postpulse.functions.times import floor_time
from postpulse.plans.ranking import top_per_group
from postpulse.plans.rows import evaluate_once
from postpulse.plans.windows import panes_to_windows
from postpulse.settings import HASHTAG_LEADERBOARD, HOUR, Leaderboard, SlidingWindow

UNDETERMINED_LANGUAGE = "und"


def prefilter_tagged_posts(posts: DataFrame) -> DataFrame:
    """Keep posts whose text contains ``#``, as a cheap filter before more expensive work."""
    return posts.filter(col("text").contains("#"))


def tag_uses(posts: DataFrame, *columns: Column | str) -> DataFrame:
    """Return one row per hashtag occurrence: ``columns``, 1-based position ``tag_no``, ``tag``."""
    tokens = posexplode(text.extract_hashtag_tokens("text")).alias("tag_no", "tag")
    return (
        prefilter_tagged_posts(posts)
        .select(*columns, tokens)
        .withColumns({"tag_no": col("tag_no") + 1, "tag": text.tag_name(col("tag"))})
    )


def count_tags_per_pane(
    posts: DataFrame, pane: timedelta, time_col: str = "created_at"
) -> DataFrame:
    """Return ``(pane_start, tag, n)``: occurrences per tag and period of length ``pane``."""
    occurrences = tag_uses(posts, floor_time(time_col, pane).alias("pane_start"))
    return occurrences.groupBy("pane_start", "tag").agg(count("*").alias("n"))


def count_tags_per_window(panes: DataFrame, window: SlidingWindow) -> DataFrame:
    """Return ``(window_end, tag, n)``: pane counts summed per sliding window.

    Panes are repartitioned by tag before being expanded into windows, so the expanded rows are
    never shuffled. Even the hottest tag has only one row per pane at that point.
    """
    expanded = panes_to_windows(panes.repartition("tag"), window)
    return expanded.groupBy("window_end", "tag").agg(F.sum("n").alias("n"))


def rank_tags(counts: DataFrame, size: int) -> DataFrame:
    """Return ``(window_end, rank, tag, n)`` for the ``size`` most used tags of each window."""
    top_tags = top_per_group(counts, ["window_end"], [desc("n"), "tag"], size)
    return top_tags.select("window_end", "rank", "tag", "n")


def top_hashtags(
    posts: DataFrame,
    board: Leaderboard = HASHTAG_LEADERBOARD,
    time_col: str = "created_at",
) -> DataFrame:
    """Return the hashtag leaderboard for every window with a tag, including partial windows."""
    panes = count_tags_per_pane(posts, board.window.pane, time_col)
    return rank_tags(count_tags_per_window(panes, board.window), board.size)


def language_code() -> Column:
    """Return a post's raw language code, defaulting to undetermined when it is null."""
    return coalesce("lang", lit(UNDETERMINED_LANGUAGE)).alias("lang")


def top_by_language(
    posts: DataFrame, size: int = HASHTAG_LEADERBOARD.size
) -> DataFrame:
    """Rank tags per hour and language by distinct users, so one account can't inflate a rank."""
    occurrences = tag_uses(
        posts,
        floor_time("created_at", HOUR).alias("hour_start"),
        language_code(),
        "user_id",
    )
    counts = occurrences.groupBy("hour_start", "lang", "tag").agg(
        count_distinct("user_id").alias("n_users"), count("*").alias("n")
    )
    top_tags = top_per_group(
        counts, ["hour_start", "lang"], [desc("n_users"), "tag"], size
    )
    return top_tags.select("hour_start", "lang", "rank", "tag", "n_users", "n")


def group_spelling_variants(posts: DataFrame) -> DataFrame:
    """Group tags that differ only in case or punctuation and report their most common spelling."""
    spellings = tag_uses(posts).groupBy("tag").agg(count("*").alias("uses"))
    normalized = evaluate_once(
        spellings.withColumn("folded_tag", text.folded_tag("tag")), "folded_tag"
    )
    return (
        normalized.filter(col("folded_tag") != "")
        .groupBy("folded_tag")
        .agg(
            F.sum("uses").alias("n"),
            count("*").alias("n_spellings"),
            F.min(struct(-col("uses"), "tag"))["tag"].alias("top_spelling"),
            F.max("uses").alias("top_n"),
        )
    )
