"""Streaming hashtag and retweet leaderboards."""

from abc import abstractmethod
from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession

from postpulse.functions.times import hour_label, duration_micros
from postpulse.operators import reports
from postpulse.operators.feed import MAX_DELAY, is_late
from postpulse.plans.workspace import run_concurrently
from postpulse.settings import (
    HASHTAG_LEADERBOARD,
    HOUR,
    MINUTE,
    RETWEET_LEADERBOARD,
    DEFAULT_REPORT_SETTINGS,
    Leaderboard,
    ReportSettings,
    SlidingWindow,
)
from postpulse.sources import writers
from postpulse.sources.keyed_table import KeyedTable
from postpulse.streaming import panes
from postpulse.streaming.job import StreamJob
from postpulse.streaming.panes import RetweetPanes, TimeRange, TagPanes

_TOP_HASHTAGS_SCHEMA = "window_end timestamp, rank int, tag string, n bigint"
_TOP_RETWEETS_SCHEMA = "window_end timestamp, rank int, retweet_count int, text string"
_LEADERBOARD_KEY = ["window_end", "rank"]


class TrendReport(StreamJob):
    """Write a text report of the top hashtags and retweets for every minute of arrival time.

    Report blocks are written to one file per UTC hour under ``report``. The latest block is written
    immediately and updated by later batches. Minutes with no input are backfilled when the feed
    resumes; ``OutageReport`` writes them on schedule instead.
    """

    reads = ("received_at", "text", "retweeted_status")

    def __init__(
        self,
        spark: SparkSession,
        source: str,
        output: str,
        report: ReportSettings = DEFAULT_REPORT_SETTINGS,
    ) -> None:
        super().__init__(spark, source, output)
        self.report = report
        self.blocks = KeyedTable(
            spark,
            f"{output}/blocks",
            "window_end timestamp, lines array<string>",
            ["window_end"],
        )
        self._tags = TagPanes(spark, output, report.hashtags)
        self._retweets = RetweetPanes(spark, output, report.retweets)

    def parameters(self) -> tuple:
        return (self.report,)

    def transform(self, df: DataFrame) -> DataFrame:
        return df.select("received_at", "text", "retweet_count")

    def write_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        arrival_range = self._add_panes(batch_df, batch_id)
        if arrival_range is not None:
            previous_range = panes.record_progress(
                self.spark, self.output, batch_id, arrival_range
            )
            longest_window = SlidingWindow(
                self.report.longest_window, self.report.slide
            )
            self._publish(
                batch_id,
                panes.get_affected_windows(
                    previous_range, arrival_range, longest_window
                ),
            )

    def _add_panes(self, batch_df: DataFrame, batch_id: int) -> TimeRange | None:
        """Store a batch's pane aggregates and return its arrival time range."""
        arrival_range, _, _ = run_concurrently(
            self.spark,
            lambda: self._note_arrivals(batch_df, batch_id),
            lambda: self._tags.add(batch_id, batch_df, "received_at"),
            lambda: self._retweets.add(batch_id, batch_df, "received_at"),
        )
        return arrival_range

    def _note_arrivals(self, batch_df: DataFrame, batch_id: int) -> TimeRange | None:
        """Return a time range from an arrival in the batch's first slide to its last arrival."""
        return panes.get_time_range(batch_df, "received_at")

    def _publish(self, version: int, window_ends: TimeRange) -> None:
        """Upsert the report blocks for ``window_ends`` and rewrite the affected hourly text files."""
        blocks_df = reports.build_report_blocks(
            panes.generate_window_ends(self.spark, window_ends, self.report.slide),
            self._tags.leaders(window_ends),
            self._retweets.leaders(window_ends),
            self.report,
        )
        self.blocks.upsert(version, blocks_df)
        self._write_hours(window_ends)

    def _write_hours(self, window_ends: TimeRange) -> None:
        hour_aligned_range = TimeRange(
            panes.boundary_at_or_before(window_ends.first, HOUR),
            panes.boundary_after(window_ends.last, HOUR) - 1,
        )
        hour = hour_label("window_end").alias("hour")
        blocks_df = self.blocks.read().filter(hour_aligned_range.holds("window_end"))
        text_df = blocks_df.select(hour, "window_end", reports.block_text())
        writers.write_report_text(text_df, f"{self.output}/report", "hour")

    def result(self) -> DataFrame:
        return reports.explode_block_lines(self.blocks.read())


class TopRetweets(StreamJob):
    """Maintain a retweet leaderboard by event time, updating past windows when late posts arrive."""

    def __init__(
        self,
        spark: SparkSession,
        source: str,
        output: str,
        board: Leaderboard = RETWEET_LEADERBOARD,
    ) -> None:
        super().__init__(spark, source, output)
        self.board = board
        self.table = KeyedTable(
            spark, f"{output}/top_retweets", _TOP_RETWEETS_SCHEMA, _LEADERBOARD_KEY
        )
        self._retweets = RetweetPanes(spark, output, board)

    def parameters(self) -> tuple:
        return (self.board,)

    def transform(self, df: DataFrame) -> DataFrame:
        return df.select("created_at", "text", "retweet_count")

    def write_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        event_time_range, _ = run_concurrently(
            self.spark,
            lambda: panes.get_time_range(batch_df, "created_at"),
            lambda: self._retweets.add(batch_id, batch_df, "created_at"),
        )
        if event_time_range is not None:
            previous_range = panes.record_progress(
                self.spark, self.output, batch_id, event_time_range
            )
            window_ends = panes.get_affected_windows(
                previous_range, event_time_range, self.board.window
            )
            self.table.upsert(batch_id, self._retweets.leaders(window_ends))

    def result(self) -> DataFrame:
        return self.table.read()


class _FinalizedHashtagsJob(StreamJob):
    """Base job that appends a window's leaderboard once arrival time is ``wait`` past its end.

    If files still arrive out of order, published windows are corrected and no rows are dropped.
    """

    def __init__(
        self,
        spark: SparkSession,
        source: str,
        output: str,
        board: Leaderboard,
        grace_period: timedelta,
    ) -> None:
        super().__init__(spark, source, output)
        self.board = board
        self.wait = grace_period
        self.table = KeyedTable(
            spark, f"{output}/top_hashtags", _TOP_HASHTAGS_SCHEMA, _LEADERBOARD_KEY
        )
        self._tags = TagPanes(spark, output, board)

    @abstractmethod
    def _store(self, batch_df: DataFrame, batch_id: int) -> None:
        """Store the per-pane hashtag counts for one batch."""

    def parameters(self) -> tuple:
        return (self.board, self.wait)

    def transform(self, df: DataFrame) -> DataFrame:
        return df.select(*self.reads)

    def write_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        arrival_range, _ = run_concurrently(
            self.spark,
            lambda: panes.get_time_range(batch_df, "received_at"),
            lambda: self._store(batch_df, batch_id),
        )
        if arrival_range is None:
            return
        previous_range = panes.record_progress(
            self.spark, self.output, batch_id, arrival_range
        )
        grace_micros = duration_micros(self.wait)
        slide = self.board.window.slide
        finalized_ends = TimeRange(
            panes.boundary_after(
                min(previous_range.last, arrival_range.first) - grace_micros, slide
            ),
            panes.boundary_at_or_before(
                max(previous_range.last, arrival_range.last) - grace_micros, slide
            ),
        )
        if finalized_ends.first <= finalized_ends.last:
            self.table.upsert(batch_id, self._tags.leaders(finalized_ends))

    def result(self) -> DataFrame:
        return self.table.read()


class TopHashtags(_FinalizedHashtagsJob):
    """Publish final hashtag leaderboards by event time, waiting ``max_delay`` for late posts.

    Rows that arrive more than ``max_delay`` after their event time are routed to the ``late_posts``
    table instead. A window is final once arrival time has passed its end by that delay.
    """

    reads = ("post_id", "created_at", "received_at", "user_id", "text")

    def __init__(
        self,
        spark: SparkSession,
        source: str,
        output: str,
        board: Leaderboard = HASHTAG_LEADERBOARD,
        max_delay: timedelta = MAX_DELAY,
    ) -> None:
        super().__init__(spark, source, output, board, max_delay)

    def _store(self, batch_df: DataFrame, batch_id: int) -> None:
        is_late_post = is_late(self.wait)
        run_concurrently(
            self.spark,
            lambda: self._tags.add(
                batch_id, batch_df.filter(~is_late_post), "created_at"
            ),
            lambda: writers.append_batch(
                batch_df.filter(is_late_post), f"{self.output}/late_posts", batch_id
            ),
        )


class TopHashtagsByArrival(_FinalizedHashtagsJob):
    """Publish hashtag leaderboards by arrival time, counting every row received.

    A window is published once any post arrives at least ``grace_period`` after its end. Files that
    arrive later correct the published window.
    """

    reads = ("received_at", "text")

    def __init__(
        self,
        spark: SparkSession,
        source: str,
        output: str,
        board: Leaderboard = HASHTAG_LEADERBOARD,
        grace_period: timedelta = MINUTE,
    ) -> None:
        super().__init__(spark, source, output, board, grace_period)

    def _store(self, batch_df: DataFrame, batch_id: int) -> None:
        self._tags.add(batch_id, batch_df, "received_at")
