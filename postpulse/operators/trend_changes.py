"""Hashtag trends over time: bursts, rank changes, leaderboard streaks and sessions."""

from datetime import timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    lit,
    sqrt,
    struct,
    unix_micros,
    when,
)

from postpulse.functions.times import floor_time, duration_micros, shift_time
from postpulse.operators.hashtags import count_tags_per_pane, tag_uses
from postpulse.settings import FIVE_MINUTES, MINUTE


def detect_bursts(
    posts: DataFrame,
    period: timedelta = FIVE_MINUTES,
    baseline_periods: int = 12,
    min_count: int = 5,
    min_ratio: int = 4,
) -> DataFrame:
    """Return the periods in which a tag's count is at least ``min_ratio`` times its baseline.

    The baseline is the mean count of the previous ``baseline_periods``; empty periods count as zero.
    """
    counts = count_tags_per_pane(posts, period).withColumnRenamed(
        "pane_start", "period_start"
    )
    baseline_window = (
        Window.partitionBy("tag")
        .orderBy(unix_micros("period_start"))
        .rangeBetween(-baseline_periods * duration_micros(period), -1)
    )
    n, baseline_total = col("n"), col("earlier")
    baseline = baseline_total / baseline_periods
    return (
        counts.withColumn("earlier", coalesce(F.sum("n").over(baseline_window), lit(0)))
        .filter((n >= min_count) & (n * baseline_periods >= baseline_total * min_ratio))
        .select(
            "period_start",
            "tag",
            "n",
            baseline.alias("baseline"),
            ((n - baseline) / sqrt(baseline + 1)).alias("strength"),
        )
    )


def compute_rank_changes(
    leaderboard: DataFrame, slide: timedelta = MINUTE
) -> DataFrame:
    """Classify each tag's rank change between consecutive leaderboard windows."""
    previous_ranks = leaderboard.select(
        shift_time("window_end", slide).alias("window_end"),
        "tag",
        col("rank").alias("previous_rank"),
    )
    rank = col("rank")
    previous_rank = col("previous_rank")
    rank_change = (
        when(previous_rank.isNull(), "new")
        .when(rank.isNull(), "out")
        .when(rank < previous_rank, "up")
        .when(rank > previous_rank, "down")
        .otherwise("same")
    )
    joined = leaderboard.join(previous_ranks, ["window_end", "tag"], "full")
    return joined.select(
        "window_end", "tag", "rank", "previous_rank", rank_change.alias("move")
    )


def find_leaderboard_streaks(
    leaderboard: DataFrame, slide: timedelta = MINUTE
) -> DataFrame:
    """Return each tag's streaks of consecutive leaderboard windows, with their length and peak."""
    # Gaps and islands: window_end - row_number * slide is constant across consecutive windows.
    row_number = F.row_number().over(Window.partitionBy("tag").orderBy("window_end"))
    streak_id = unix_micros("window_end") - row_number.cast("bigint") * duration_micros(
        slide
    )
    return (
        leaderboard.withColumn("spell", streak_id)
        .groupBy("tag", "spell")
        .agg(
            F.min("window_end").alias("first_window_end"),
            F.max("window_end").alias("last_window_end"),
            count("*").alias("n_windows"),
            F.min("rank").alias("best_rank"),
            F.max("n").alias("peak_n"),
            F.min(struct(-col("n"), "window_end"))["window_end"].alias(
                "peak_window_end"
            ),
        )
        .drop("spell")
    )


def compute_activity_spans(
    posts: DataFrame, gap: timedelta = FIVE_MINUTES
) -> DataFrame:
    """Aggregate tag occurrences to ``(tag, first_at, last_at, n)`` per period of length ``gap``.

    No session break fits within such a period, so sessions can be merged from these spans. A hot
    tag then contributes one row per period instead of one per occurrence.
    """
    return (
        tag_uses(posts, "created_at")
        .groupBy("tag", floor_time("created_at", gap).alias("period"))
        .agg(
            F.min("created_at").alias("first_at"),
            F.max("created_at").alias("last_at"),
            count("*").alias("n"),
        )
        .drop("period")
    )


def merge_sessions(spans: DataFrame, gap: timedelta = FIVE_MINUTES) -> DataFrame:
    """Merge each tag's spans into sessions where they overlap or are at most ``gap`` apart."""
    tag_window = Window.partitionBy("tag").orderBy("first_at")
    previous_end = F.max("last_at").over(
        tag_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        spans.withColumn("is_break", col("first_at") > shift_time(previous_end, gap))
        .withColumn("session", count_if("is_break").over(tag_window))
        .groupBy("tag", "session")
        .agg(
            F.min("first_at").alias("first_at"),
            F.max("last_at").alias("last_at"),
            F.sum("n").alias("n"),
        )
        .drop("session")
    )
