"""Streaming hashtag totals, sessions and heavy hitters. Late data is never dropped."""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, struct

from postpulse.functions.times import (
    floor_time,
    timestamp_literal,
    duration_micros,
    shift_time,
)
from postpulse.operators import estimates, trend_changes
from postpulse.operators.hashtags import prefilter_tagged_posts, tag_uses
from postpulse.plans.workspace import materialize_checkpoint
from postpulse.settings import FIVE_MINUTES, HOUR
from postpulse.sources.keyed_table import KeyedTable
from postpulse.streaming.job import StreamJob
from postpulse.streaming.panes import get_time_range


class HashtagTotals(StreamJob):
    """Maintain each hashtag's running count, first and last event times, and first post id."""

    output_mode = "update"

    def __init__(self, spark: SparkSession, source: str, output: str) -> None:
        super().__init__(spark, source, output)
        self.table = KeyedTable(
            spark,
            f"{output}/hashtags",
            "tag string, n bigint, first_at timestamp, last_at timestamp, first_post_id bigint",
            ["tag"],
        )

    def transform(self, df: DataFrame) -> DataFrame:
        return (
            tag_uses(df, "created_at", "post_id")
            .groupBy("tag")
            .agg(
                count("*").alias("n"),
                F.min("created_at").alias("first_at"),
                F.max("created_at").alias("last_at"),
                F.min(struct("created_at", "post_id"))["post_id"].alias(
                    "first_post_id"
                ),
            )
        )

    def write_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        self.table.upsert(batch_id, batch_df)

    def result(self) -> DataFrame:
        return self.table.read()


class HashtagSessions(StreamJob):
    """Sessionize each hashtag's activity, starting a new session after more than ``gap`` of inactivity.

    Each batch is merged with the stored sessions within ``gap`` of it, so a late row can extend an
    old session or merge two. ``session_window`` would require a watermark and drop such rows.
    """

    def __init__(
        self,
        spark: SparkSession,
        source: str,
        output: str,
        gap: timedelta = FIVE_MINUTES,
    ) -> None:
        super().__init__(spark, source, output)
        self.gap = gap
        # Key by end time so predicate pushdown skips sessions that ended long ago.
        self.table = KeyedTable(
            spark,
            f"{output}/sessions",
            "tag string, first_at timestamp, last_at timestamp, n bigint",
            ["last_at", "tag"],
        )

    def parameters(self) -> tuple:
        return (self.gap,)

    def transform(self, df: DataFrame) -> DataFrame:
        return prefilter_tagged_posts(df).select("created_at", "text")

    def write_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        spans = materialize_checkpoint(
            trend_changes.compute_activity_spans(batch_df, self.gap)
        )
        start_range = get_time_range(spans, "first_at")
        if start_range is None:
            return
        merge_bounds = spans.groupBy("tag").agg(
            shift_time(F.min("first_at"), -self.gap).alias("since"),
            shift_time(F.max("last_at"), self.gap).alias("until"),
        )
        overlapping = (
            self.table.read(before=batch_id)
            .filter(
                col("last_at")
                >= timestamp_literal(start_range.first - duration_micros(self.gap))
            )
            .join(merge_bounds, "tag")
            .filter(
                (col("last_at") >= col("since")) & (col("first_at") <= col("until"))
            )
            .select(*spans.columns)
        )
        sessions = trend_changes.merge_sessions(spans.union(overlapping), self.gap)
        self.table.upsert(
            batch_id, sessions, overlapping.join(sessions, self.table.key, "anti")
        )

    def result(self) -> DataFrame:
        return self.table.read()


class HeavyHashtags(StreamJob):
    """Track hourly heavy-hitter hashtags using sketches with a fixed number of counters."""

    def __init__(
        self,
        spark: SparkSession,
        source: str,
        output: str,
        counters: int = estimates.TAG_COUNTERS,
    ) -> None:
        super().__init__(spark, source, output)
        self.counters = counters
        self.table = KeyedTable(
            spark,
            f"{output}/hourly_summaries",
            estimates.TAG_SUMMARY_SCHEMA,
            ["hour_start"],
        )

    def parameters(self) -> tuple:
        return (self.counters,)

    def transform(self, df: DataFrame) -> DataFrame:
        return tag_uses(df, floor_time("created_at", HOUR).alias("hour_start")).drop(
            "tag_no"
        )

    def write_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        new_sketches = materialize_checkpoint(
            estimates.build_tag_sketches(batch_df, self.counters)
        )
        stored_sketches = self.table.read(before=batch_id).join(
            new_sketches, "hour_start", "semi"
        )
        merged = estimates.merge_tag_sketches(
            stored_sketches.unionByName(new_sketches), self.counters
        )
        self.table.upsert(batch_id, merged)

    def result(self) -> DataFrame:
        return estimates.find_heavy_hitters(self.table.read(), self.counters)
