"""Trend report formatting: one text block per window, listing hashtags and then retweets."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_join,
    coalesce,
    col,
    collect_list,
    concat,
    format_string,
    lit,
    posexplode,
    sort_array,
    struct,
)

from postpulse.functions.times import format_time, next_boundary, shift_time
from postpulse.plans.windows import build_time_grid
from postpulse.settings import DEFAULT_REPORT_SETTINGS, ReportSettings

# Format templates for the lines of a report block.
TIME_FORMAT = "MM/dd/yyyy HH:mm:ss"
HASHTAG_HEADER = "Top %d hashtags captured from %s to %s (%s):"
HASHTAG_LINE = "(%d,%s)"
RETWEET_HEADER = "%d most retweeted Tweets in this time window:"
RETWEET_LINE = "%s (retweeted %d times)"
SEPARATOR_LINE = "-" * 46


def build_report_windows(
    posts: DataFrame,
    settings: ReportSettings = DEFAULT_REPORT_SETTINGS,
    time_col: str = "created_at",
) -> DataFrame:
    """Return each ``window_end`` from the first after the earliest post to the first after the latest."""
    return build_time_grid(
        posts, next_boundary(time_col, settings.slide), settings.slide, "window_end"
    )


def build_report_blocks(
    windows: DataFrame,
    top_hashtags: DataFrame,
    top_retweets: DataFrame,
    settings: ReportSettings = DEFAULT_REPORT_SETTINGS,
) -> DataFrame:
    """Return ``(window_end, lines)`` per window; empty windows have headers but no entries."""

    def build_section(entries: DataFrame, line: Column, output_col: str) -> DataFrame:
        ranked = sort_array(collect_list(struct("rank", line.alias("line"))))
        return entries.groupBy("window_end").agg(ranked["line"].alias(output_col))

    hashtag_lines = build_section(
        top_hashtags, format_string(HASHTAG_LINE, "n", "tag"), "tags"
    )
    retweet_lines = build_section(
        top_retweets, format_string(RETWEET_LINE, "text", "retweet_count"), "texts"
    )
    window_start = shift_time("window_end", -settings.hashtags.window.length)
    header = format_string(
        HASHTAG_HEADER,
        lit(settings.hashtags.size),
        format_time(window_start, TIME_FORMAT, settings.zone),
        format_time("window_end", TIME_FORMAT, settings.zone),
        lit(settings.zone_label),
    )
    lines = concat(
        array(header),
        coalesce("tags", array()),
        array(lit(RETWEET_HEADER % settings.retweets.size)),
        coalesce("texts", array()),
        array(lit(SEPARATOR_LINE)),
    )
    sections = windows.join(hashtag_lines, "window_end", "left").join(
        retweet_lines, "window_end", "left"
    )
    return sections.select("window_end", lines.alias("lines"))


def block_text() -> Column:
    """Join a block's ``lines`` into one string with no trailing newline."""
    return array_join("lines", "\n").alias("block")


def explode_block_lines(blocks: DataFrame) -> DataFrame:
    """Explode blocks into ``(window_end, line_no, line)`` rows."""
    lines = blocks.select("window_end", posexplode("lines").alias("line_no", "line"))
    return lines.withColumn("line_no", col("line_no") + 1)
