"""Persisted per-pane aggregates that allow any window of a stream to be ranked on demand.

A watermark would delay the latest windows and silently drop late rows. Instead, the leaderboard
jobs store each batch's pane aggregates and rank only the windows affected by that batch.
"""

from datetime import timedelta
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    greatest,
    least,
    lit,
    timestamp_micros,
    unix_micros,
)

from postpulse import files
from postpulse.functions.times import (
    timestamp_literal,
    duration_micros,
    next_boundary,
    shift_time,
)
from postpulse.operators import hashtags, retweets
from postpulse.plans.rows import repartition_across_cores
from postpulse.plans.windows import STEPS_PER_TASK, explode_times
from postpulse.settings import Leaderboard, SlidingWindow
from postpulse.sources.keyed_table import KeyedTable

_PROGRESS_FILES = ("_progress_a.json", "_progress_b.json")


class TimeRange(NamedTuple):
    """An inclusive time range in epoch microseconds."""

    first: int
    last: int

    def holds(self, time_col: str) -> Column:
        """Return a predicate that checks whether ``time_col`` is within the range."""
        return col(time_col).between(
            timestamp_literal(self.first), timestamp_literal(self.last)
        )


def get_time_range(df: DataFrame, time_col: str) -> TimeRange | None:
    """Return the min-to-max range of a timestamp column, or None if it has no values."""
    min_micros, max_micros = df.agg(
        unix_micros(F.min(time_col)), unix_micros(F.max(time_col))
    ).first()
    return None if min_micros is None else TimeRange(min_micros, max_micros)


def boundary_at_or_before(time_micros: int, slide: timedelta) -> int:
    """Return the last window end at or before ``time_micros``."""
    return time_micros - time_micros % duration_micros(slide)


def boundary_after(time_micros: int, slide: timedelta) -> int:
    """Return the first window end strictly after ``time_micros``."""
    return boundary_at_or_before(time_micros, slide) + duration_micros(slide)


def record_progress(
    spark: SparkSession, output: str, batch_id: int, batch_range: TimeRange
) -> TimeRange:
    """Record a batch's time range and return the range covered by all previous batches.

    For the first batch, return its own range. Writes alternate between two files and never
    overwrite the one the current batch depends on, so a retry returns the same result.
    """
    records = [
        (files.read_json(spark, output, filename), filename)
        for filename in _PROGRESS_FILES
    ]
    previous_records = [
        (record, filename)
        for record, filename in records
        if record and record["batch_id"] < batch_id
    ]
    record, previous_file = max(
        previous_records, key=lambda pair: pair[0]["batch_id"], default=(None, None)
    )
    previous_range = TimeRange(*record["seen"]) if record else batch_range
    cumulative_range = TimeRange(
        min(previous_range.first, batch_range.first),
        max(previous_range.last, batch_range.last),
    )
    target_file = next(
        filename for filename in _PROGRESS_FILES if filename != previous_file
    )
    files.write_json(
        spark, output, target_file, {"batch_id": batch_id, "seen": cumulative_range}
    )
    return previous_range


def get_affected_windows(
    previous_range: TimeRange, batch_range: TimeRange, window: SlidingWindow
) -> TimeRange:
    """Return the window ends to rank after a batch, capped at the first end after the latest row.

    Includes windows that contain rows from the batch and those in any gap between it and prior data.
    """
    latest_end = boundary_after(
        max(previous_range.last, batch_range.last), window.slide
    )
    upper_bound = max(
        batch_range.last + duration_micros(window.length), previous_range.first
    )
    first_end = boundary_after(
        min(batch_range.first, previous_range.last + duration_micros(window.slide)),
        window.slide,
    )
    return TimeRange(
        first_end, min(latest_end, boundary_at_or_before(upper_bound, window.slide))
    )


def generate_window_ends(
    spark: SparkSession, window_ends: TimeRange, slide: timedelta
) -> DataFrame:
    """Generate one row per ``window_end`` in the range."""
    num_partitions = (window_ends.last - window_ends.first) // (
        duration_micros(slide) * STEPS_PER_TASK
    ) + 1
    range_df = spark.range(
        window_ends.first,
        window_ends.last + 1,
        duration_micros(slide),
        max(num_partitions, 1),
    )
    return range_df.select(timestamp_micros("id").alias("window_end"))


def _to_stored_panes(panes_df: DataFrame, batch_id: int) -> DataFrame:
    """Add the batch ID and a numeric copy of ``pane_start`` that enables data skipping.

    Spark's default Parquet timestamp type (INT96) has no statistics, so in a session with that
    default, filtering on ``pane_start`` alone scans the full history.
    """
    start_micros = unix_micros("pane_start")
    return panes_df.withColumns(
        {"batch_id": lit(batch_id), "start_micros": start_micros}
    )


def _filter_panes_for_windows(
    panes_df: DataFrame, window: SlidingWindow, window_ends: TimeRange
) -> DataFrame:
    """Filter stored panes to those in the given windows. Older files may lack ``start_micros``."""
    pane_range = TimeRange(
        window_ends.first - duration_micros(window.length), window_ends.last - 1
    )
    start_micros = col("start_micros")
    candidates_df = panes_df.filter(
        start_micros.isNull() | start_micros.between(*pane_range)
    ).drop("start_micros")
    return candidates_df.filter(pane_range.holds("pane_start"))


def _explode_to_windows(
    panes_df: DataFrame, window: SlidingWindow, window_ends: TimeRange
) -> DataFrame:
    """Explode each pane row into one row per window in ``window_ends`` that contains it."""
    first_end = greatest(
        next_boundary("pane_start", window.slide), timestamp_literal(window_ends.first)
    )
    last_end = least(
        shift_time("pane_start", window.length), timestamp_literal(window_ends.last)
    )
    return explode_times(panes_df, "window_end", first_end, last_end, window.slide)


class TagPanes:
    """Persisted hashtag counts per pane and batch."""

    def __init__(self, spark: SparkSession, output: str, board: Leaderboard) -> None:
        self._board = board
        self._table = KeyedTable(
            spark,
            f"{output}/tag_panes",
            "pane_start timestamp, tag string, batch_id bigint, n bigint, start_micros bigint",
            ["pane_start", "tag", "batch_id"],
            is_append_only=True,
        )

    def add(self, batch_id: int, posts_df: DataFrame, time_col: str) -> None:
        """Store the per-pane hashtag counts for one batch."""
        counts_df = hashtags.count_tags_per_pane(
            posts_df, self._board.window.pane, time_col
        )
        self._table.upsert(batch_id, _to_stored_panes(counts_df, batch_id))

    def leaders(self, window_ends: TimeRange) -> DataFrame:
        """Return the top hashtags for each window in ``window_ends``."""
        panes_df = _filter_panes_for_windows(
            self._table.read(), self._board.window, window_ends
        )
        exploded_df = _explode_to_windows(
            panes_df.repartition("tag"), self._board.window, window_ends
        )
        counts_df = exploded_df.groupBy("window_end", "tag").agg(F.sum("n").alias("n"))
        return hashtags.rank_tags(counts_df, self._board.size)


class RetweetPanes:
    """Persisted top retweets per pane and batch."""

    def __init__(self, spark: SparkSession, output: str, board: Leaderboard) -> None:
        self._board = board
        self._table = KeyedTable(
            spark,
            f"{output}/retweet_panes",
            """pane_start timestamp, rank int, batch_id bigint, retweet_count int, text string,
               start_micros bigint""",
            ["pane_start", "rank", "batch_id"],
            is_append_only=True,
        )

    def add(self, batch_id: int, posts_df: DataFrame, time_col: str) -> None:
        """Store the per-pane top retweets for one batch."""
        top_retweets_df = retweets.top_pairs_per_pane(posts_df, self._board, time_col)
        self._table.upsert(batch_id, _to_stored_panes(top_retweets_df, batch_id))

    def leaders(self, window_ends: TimeRange) -> DataFrame:
        """Return the top retweets for each window in ``window_ends``."""
        panes_df = _filter_panes_for_windows(
            self._table.read(), self._board.window, window_ends
        )
        exploded_df = _explode_to_windows(
            repartition_across_cores(panes_df, "retweet_count", "text"),
            self._board.window,
            window_ends,
        )
        return retweets.top_pairs_per_group(exploded_df, "window_end", self._board.size)
