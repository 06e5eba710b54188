"""Backfill trend reports from stored posts."""

from collections.abc import Sequence
from datetime import date
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col

from postpulse import files
from postpulse.functions.times import local_date, shift_time, start_of_day
from postpulse.operators import hashtags, reports, retweets
from postpulse.plans.workspace import materialize_checkpoint
from postpulse.settings import DAY, DEFAULT_REPORT_SETTINGS, ReportSettings
from postpulse.sources import readers, writers


def _is_in_report_range(day: date, report: ReportSettings) -> Column:
    """Return a predicate for posts that can fall in a window ending on ``day``."""
    lookback_start = shift_time(start_of_day(day, report.zone), -report.longest_window)
    created_at = col("created_at")
    return (created_at >= lookback_start) & (
        created_at < start_of_day(day + DAY, report.zone)
    )


def _get_report_windows(
    day: date, posts_df: DataFrame, report: ReportSettings
) -> DataFrame:
    """Return the window end times for ``day``. Posts on other days only need an existence check."""
    start, end = (start_of_day(bound, report.zone) for bound in (day, day + DAY))
    created_at = col("created_at")
    timestamps_df = posts_df.select("created_at")
    day_timestamps_df = timestamps_df.filter((created_at >= start) & (created_at < end))
    boundary_checks = (created_at < start, shift_time(start, -report.slide)), (
        created_at >= end,
        end,
    )
    for is_outside_day, boundary in boundary_checks:
        if not timestamps_df.filter(is_outside_day).isEmpty():
            day_timestamps_df = day_timestamps_df.union(
                posts_df.sparkSession.range(1).select(boundary)
            )
    return reports.build_report_windows(day_timestamps_df, report).filter(
        local_date("window_end", report.zone) == day
    )


def backfill_trend_reports(
    spark: SparkSession,
    posts: str,
    output: str,
    dates: Sequence[date] = (),
    report: ReportSettings = DEFAULT_REPORT_SETTINGS,
) -> DataFrame:
    """Rebuild the trend report by event time, writing one text file per day under ``reports``.

    If ``dates`` is given, only those days are read and overwritten. Returns the written blocks.
    """
    files.validate_paths(spark, output, posts=posts)
    posts_df = readers.read_posts(spark, posts)
    report_date = local_date("window_end", report.zone)
    windows_df = reports.build_report_windows(posts_df, report)
    if dates:
        daily_window_dfs = [
            _get_report_windows(day, posts_df, report) for day in set(dates)
        ]
        windows_df = reduce(DataFrame.union, daily_window_dfs)
        posts_df = posts_df.filter(
            reduce(or_, (_is_in_report_range(day, report) for day in dates))
        )
    blocks_df = reports.build_report_blocks(
        windows_df,
        hashtags.top_hashtags(posts_df, report.hashtags),
        retweets.top_retweets(posts_df, report.retweets),
        report,
    )
    report_df = materialize_checkpoint(
        blocks_df.select(
            "window_end", report_date.alias("report_date"), reports.block_text()
        )
    )
    writers.write_report_text(report_df, f"{output}/reports", "report_date")
    return report_df
