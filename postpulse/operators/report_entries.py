"""Parsing of trend report text into leaderboard entries.

Each block has three marker lines: two headers and a closing separator. An entry ends in a
parenthesis, so it cannot be mistaken for a marker. Only the markers are processed in order; every
other line is matched to the preceding marker with an as-of join.
"""

import re
from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    floor,
    lag,
    last,
    lit,
    regexp_extract,
    try_to_timestamp,
    when,
)

from postpulse.functions.times import format_time, shift_time
from postpulse.operators import reports
from postpulse.plans.as_of import join_as_of
from postpulse.plans.rows import evaluate_once
from postpulse.settings import HOUR, PACIFIC

# Amounts by which clocks fall back at the end of DST, across time zones.
_DST_SHIFTS = (HOUR, timedelta(minutes=30), 2 * HOUR)
_LINES_PER_TASK = 10_000


def _template_to_regex(template: str) -> str:
    """Convert a format template to a full-line regex with one capture group per placeholder."""
    pattern = re.escape(template).replace("%d", r"(-?\d+)").replace("%s", "(.*)")
    return rf"(?s)\A{pattern}\z"


def _extract_field(template: str, group_index: int) -> Column:
    return regexp_extract("line", _template_to_regex(template), group_index)


def _parse_markers(lines: DataFrame, timezone: str) -> DataFrame:
    """Return each marker with the ``board`` it starts and its block's ``window_end``, if any."""
    line, board, earlier, later = map(col, ("line", "board", "earlier", "later"))
    board_type = when(
        line.rlike(_template_to_regex(reports.HASHTAG_HEADER)), "hashtag"
    ).when(line.rlike(_template_to_regex(reports.RETWEET_HEADER)), "retweet")
    time_label = regexp_extract(
        _extract_field(reports.HASHTAG_HEADER, 3), r"\A[\d/]{10} [\d:]{8}\z", 0
    )
    parsed_time = try_to_timestamp(
        concat("label", lit(f" {timezone}")), lit(f"{reports.TIME_FORMAT} VV")
    )
    dst_candidates = [
        when(
            format_time(timestamp, reports.TIME_FORMAT, timezone) == col("label"),
            timestamp,
        )
        for timestamp in (shift_time(earlier, shift) for shift in _DST_SHIFTS)
    ]
    file_window = Window.partitionBy("file").orderBy("line_no")
    preceding_rows = file_window.rowsBetween(Window.unboundedPreceding, -1)
    # A timestamp between the previous block's two DST candidates inherits that block's resolution.
    is_later = when(earlier <= last(earlier, True).over(preceding_rows), True).when(
        earlier > last(later, True).over(preceding_rows), False
    )
    block_end = when(last("is_later", True).over(file_window), later).otherwise(earlier)
    inherited_end = when(board == "retweet", lag("block_end").over(file_window))
    markers = (
        evaluate_once(lines.withColumn("board", board_type), "board")
        .filter(board.isNotNull() | (line == reports.SEPARATOR_LINE))
        .withColumn("label", time_label)
    )
    return (
        evaluate_once(markers.withColumn("earlier", parsed_time), "earlier")
        .withColumn("later", coalesce(*dst_candidates, earlier))
        .withColumn("is_later", is_later)
        .withColumn("block_end", block_end)
        .select(
            "file",
            "line_no",
            board,
            coalesce("block_end", inherited_end).alias("window_end"),
        )
    )


def parse_report_lines(lines: DataFrame, timezone: str = PACIFIC) -> DataFrame:
    """Parse ``(file, line_no, line)`` rows into leaderboard entries, retaining malformed lines.

    An entry has a ``window_end``, ``board``, ``rank``, ``item`` and count ``n``. Valid markers are
    dropped. All other lines, including those under a malformed header, have a null ``n``.

    A local time that is ambiguous at the end of DST in ``timezone`` resolves to the earlier
    instant, unless that is at or before the end of the file's previous block.
    """
    line_bucket = floor(col("line_no") / _LINES_PER_TASK)
    joined = join_as_of(
        lines, _parse_markers(lines, timezone), "file", "line_no", line_bucket
    )
    window_end = col("latest.window_end")
    board = col("latest.board")
    rank = col("line_no") - col("latest.line_no")

    def extract_value(hashtag_group: int, retweet_group: int) -> Column:
        value = when(
            board == "hashtag", _extract_field(reports.HASHTAG_LINE, hashtag_group)
        )
        value = value.otherwise(_extract_field(reports.RETWEET_LINE, retweet_group))
        return when(window_end.isNotNull(), value)

    is_valid_marker = rank.eqNullSafe(0) & (board.isNull() | window_end.isNotNull())
    return joined.filter(~is_valid_marker).select(
        "file",
        "line_no",
        "line",
        window_end,
        board,
        rank.try_cast("int").alias("rank"),
        extract_value(2, 1).alias("item"),
        extract_value(1, 2).try_cast("bigint").alias("n"),
    )
