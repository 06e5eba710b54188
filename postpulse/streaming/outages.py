"""A clock-driven trend report that keeps producing output during a feed outage."""

from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import ceil, col, greatest, lit

from postpulse import files
from postpulse.functions.times import (
    epoch_micros,
    timestamp_literal,
    duration_micros,
    next_boundary,
    seconds_between,
)
from postpulse.operators import reports
from postpulse.plans.as_of import join_as_of
from postpulse.plans.workspace import materialize_checkpoint, run_concurrently
from postpulse.settings import MINUTE, DEFAULT_REPORT_SETTINGS, ReportSettings
from postpulse.sources.keyed_table import KeyedTable
from postpulse.streaming import panes
from postpulse.streaming.panes import TimeRange
from postpulse.streaming.trends import TrendReport

_NEXT_DUE_FILE = "_next_due.json"


def wall_clock() -> datetime:
    """Return the current UTC time, which drives live runs."""
    return datetime.now(timezone.utc)


class OutageReport(TrendReport):
    """Write the trend report every minute, even during feed outages, and log the outage minutes.

    Once the first row has arrived, each report block is written on schedule. Minutes with no input
    are also recorded in the ``silences`` table, so consumers can distinguish a feed outage from a
    failed job. Late-arriving files correct both outputs.

    Live runs use the wall clock. Setting ``until`` makes the run a replay: the clock follows the
    rows' arrival times, then advances to ``until`` once all input has been processed.
    """

    def __init__(
        self,
        spark: SparkSession,
        source: str,
        output: str,
        report: ReportSettings = DEFAULT_REPORT_SETTINGS,
        until: datetime | None = None,
    ) -> None:
        super().__init__(spark, source, output, report)
        self.until = until
        self.silences = KeyedTable(
            spark,
            f"{output}/silences",
            "window_end timestamp, last_received_at timestamp, silent_minutes int",
            ["window_end"],
        )
        self._arrivals = KeyedTable(
            spark,
            f"{output}/arrivals",
            "window_end timestamp, batch_id bigint, last_received_at timestamp",
            ["window_end", "batch_id"],
            is_append_only=True,
        )

    def transform(self, df: DataFrame) -> DataFrame:
        # Spark skips batches with no new input, so add an all-null heartbeat row on every trigger.
        rate_reader = self.spark.readStream.format("rate-micro-batch")
        rate_df = rate_reader.load(rowsPerBatch=1, numPartitions=1)
        heartbeat_df = rate_df.select(lit(None).cast("timestamp").alias("received_at"))
        return super().transform(df).unionByName(heartbeat_df, allowMissingColumns=True)

    def write_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        arrival_range = self._add_panes(batch_df, batch_id)
        if self.until is None:
            self._report_until(epoch_micros(wall_clock()), arrival_range)
        elif arrival_range is not None:
            self._report_until(
                min(arrival_range.last, epoch_micros(self.until)), arrival_range
            )

    def finish(self) -> None:
        self._report_until(epoch_micros(self.until or wall_clock()), None)

    def _note_arrivals(self, batch_df: DataFrame, batch_id: int) -> TimeRange | None:
        """Store the latest arrival per slide and return their range, which spans the batch's windows."""
        arrivals_df = (
            batch_df.filter(col("received_at").isNotNull())
            .groupBy(
                next_boundary("received_at", self.report.slide).alias("window_end")
            )
            .agg(
                F.max("received_at").alias("last_received_at"),
                lit(batch_id).alias("batch_id"),
            )
        )
        self._arrivals.upsert(batch_id, arrivals_df)
        stored_df = self._arrivals.read().filter(col("batch_id") == batch_id)
        return panes.get_time_range(stored_df, "last_received_at")

    def _report_until(self, clock_micros: int, arrival_range: TimeRange | None) -> None:
        """Write the windows due by ``clock_micros`` and rewrite those affected by ``arrival_range``.

        Both are derived only from the stored panes, so retrying after a crash is idempotent.
        """
        slide = self.report.slide
        next_due = first_end = files.read_json(self.spark, self.output, _NEXT_DUE_FILE)
        if arrival_range is not None:
            first_end = panes.boundary_after(arrival_range.first, slide)
            next_due = first_end if next_due is None else next_due
        if next_due is None:
            return
        window_ends = TimeRange(
            min(first_end, next_due),
            max(
                panes.boundary_at_or_before(clock_micros, slide),
                next_due - duration_micros(slide),
            ),
        )
        if window_ends.first <= window_ends.last:
            run_concurrently(
                self.spark,
                lambda: self._publish(self.blocks.next_batch_id(), window_ends),
                lambda: self._log_silences(window_ends),
            )
        files.write_json(
            self.spark,
            self.output,
            _NEXT_DUE_FILE,
            window_ends.last + duration_micros(slide),
        )

    def _log_silences(self, window_ends: TimeRange) -> None:
        join_key = lit(0).alias("feed")
        window_end = col("window_end")
        # Only the latest arrival before this range matters, so clamp older ones to the first window.
        arrivals_df = (
            self._arrivals.read()
            .filter(window_end <= timestamp_literal(window_ends.last))
            .withColumn(
                "window_end", greatest(window_end, timestamp_literal(window_ends.first))
            )
            .select(join_key, window_end, "last_received_at")
        )
        windows_df = panes.generate_window_ends(
            self.spark, window_ends, self.report.slide
        ).select(join_key, window_end)
        outage_start = next_boundary("latest.last_received_at", self.report.slide)
        outage_minutes = ceil(
            seconds_between(outage_start, window_end) / MINUTE.total_seconds()
        )
        feed_status_df = materialize_checkpoint(
            join_as_of(windows_df, arrivals_df, "feed", "window_end").select(
                window_end,
                "latest.last_received_at",
                outage_minutes.cast("int").alias("silent_minutes"),
            )
        )
        is_outage = col("silent_minutes") > 0
        version = self.silences.next_batch_id()
        self.silences.upsert(
            version,
            feed_status_df.filter(is_outage),
            removed=feed_status_df.filter(~is_outage),
        )

    def result(self) -> DataFrame:
        """Return each outage minute with its last arrival time, outage duration and report block."""
        blocks_df = self.blocks.read().select("window_end", reports.block_text())
        return self.silences.read().join(blocks_df, "window_end")
