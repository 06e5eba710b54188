"""Streaming jobs for retweet engagement metrics and milestone alerts."""

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, current_timestamp, explode, lit, struct

from postpulse.functions.times import shift_time
from postpulse.operators import retweets
from postpulse.plans.joins import join_skewed
from postpulse.plans.workspace import materialize_checkpoint
from postpulse.settings import HOUR
from postpulse.sources.keyed_table import KeyedTable
from postpulse.streaming.deliveries import select_deliveries_to_upsert
from postpulse.streaming.job import StreamJob

MILESTONES = (100, 1_000, 10_000, 100_000)


class RetweetPickup(StreamJob):
    """Join posts to their retweets to measure early engagement (the first hour by default).

    Either side may arrive first and be arbitrarily late, which rules out a watermarked stream-stream
    join. Each post's earliest delivery is stored by thread ID (the original post's ID). A batch
    recomputes a thread only if it changes the original or a retweet within its ``horizon``.
    """

    def __init__(
        self, spark: SparkSession, source: str, output: str, horizon: timedelta = HOUR
    ) -> None:
        super().__init__(spark, source, output)
        self.horizon = horizon
        self.table = KeyedTable(
            spark,
            f"{output}/pickup",
            """post_id bigint, created_at timestamp, n_retweets bigint, n_users bigint,
               first_delay_seconds bigint, peak_count int""",
            ["post_id"],
        )
        self._threads = KeyedTable(
            spark,
            f"{output}/threads",
            """thread_id bigint, post_id bigint, received_at timestamp, created_at timestamp,
               user_id bigint, original_post_id bigint, retweet_count int""",
            ["post_id", "thread_id"],
        )

    def parameters(self) -> tuple:
        return (self.horizon,)

    def transform(self, df: DataFrame) -> DataFrame:
        threads_df = df.withColumn("thread_id", coalesce("original_post_id", "post_id"))
        return threads_df.select(*self._threads.columns)

    def write_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        stored_df = self._threads.read_keys(batch_df.select("post_id"), before=batch_id)
        upserts_df = materialize_checkpoint(
            select_deliveries_to_upsert(batch_df, stored_df)
        )
        new_values_df = upserts_df.select(
            "post_id", struct("thread_id", "original_post_id").alias("new")
        )
        replaced_df = materialize_checkpoint(stored_df.join(new_values_df, "post_id"))
        stale_keys_df = replaced_df.filter(col("thread_id") != col("new.thread_id"))
        self._threads.upsert(batch_id, upserts_df, stale_keys_df)

        is_original = col("original_post_id").isNull()
        affected_df = self._affected_originals(upserts_df, replaced_df, batch_id)
        unchanged_df = self._kept(
            affected_df.select("thread_id"), replaced_df, batch_id
        )
        retweets_df = unchanged_df.unionByName(upserts_df).filter(~is_original)
        engagement_df = retweets.compute_early_engagement(
            affected_df, retweets_df, self.horizon
        )
        # An earlier delivery can reclassify a stored original as a retweet.
        reclassified_df = replaced_df.filter(
            is_original & col("new.original_post_id").isNotNull()
        )
        self.table.upsert(batch_id, engagement_df, reclassified_df)

    def _kept(
        self, keys_df: DataFrame, replaced_df: DataFrame, batch_id: int
    ) -> DataFrame:
        """Return previously stored posts matching ``keys_df`` that this batch does not replace."""
        return self._threads.read_keys(keys_df, before=batch_id).join(
            replaced_df, "post_id", "anti"
        )

    def _affected_originals(
        self, upserts_df: DataFrame, replaced_df: DataFrame, batch_id: int
    ) -> DataFrame:
        """Return upserted originals, plus stored ones that gain or lose a retweet in their horizon."""
        is_original = col("original_post_id").isNull()
        columns = "thread_id", "post_id", "created_at"
        changed_retweets_df = upserts_df.unionByName(
            replaced_df.select(*upserts_df.columns)
        ).filter(~is_original)
        retweet_times_df = changed_retweets_df.select(
            "thread_id", col("created_at").alias("made_at")
        )
        referenced_df = self._kept(
            retweet_times_df.select(col("thread_id").alias("post_id")),
            replaced_df,
            batch_id,
        )
        horizon_bounds = col("created_at"), shift_time("created_at", self.horizon)
        joined_df = join_skewed(
            retweet_times_df,
            referenced_df.filter(is_original).select(*columns),
            ["thread_id"],
        )
        stored_originals_df = (
            joined_df.filter(col("made_at").between(*horizon_bounds))
            .drop("made_at")
            .distinct()
        )
        originals_df = (
            upserts_df.filter(is_original)
            .select(*columns)
            .unionByName(materialize_checkpoint(stored_originals_df))
        )
        return originals_df.filter(
            col("post_id").isNotNull() & col("created_at").isNotNull()
        )

    def result(self) -> DataFrame:
        return self.table.read()


class RetweetMilestones(StreamJob):
    """Emit one alert the first time a post's observed retweet count reaches each of ``milestones``."""

    output_mode = "update"
    reads = ("post_id", "received_at", "original_post_id", "retweeted_status")

    def __init__(
        self,
        spark: SparkSession,
        source: str,
        output: str,
        milestones: Sequence[int] = MILESTONES,
    ) -> None:
        super().__init__(spark, source, output)
        self.milestones = list(milestones)
        self.table = KeyedTable(
            spark,
            f"{output}/alerts",
            """original_post_id bigint, milestone int, reached_at timestamp, post_id bigint,
               retweet_count int""",
            ["original_post_id", "milestone"],
        )

    def parameters(self) -> tuple:
        return tuple(self.milestones)

    def transform(self, df: DataFrame) -> DataFrame:
        # In streaming, current_timestamp() is fixed per batch and stable across retries. Storing it
        # with the earliest event distinguishes that batch from later ones that update the same key.
        reached_at = col("received_at").alias("reached_at")
        milestone_event = struct(reached_at, "post_id", "retweet_count", "batch_time")
        return (
            retweets.filter_retweets_with_counts(df)
            .withColumn("milestone", explode(lit(self.milestones)))
            .filter(col("retweet_count") >= col("milestone"))
            .withColumn("batch_time", current_timestamp())
            .groupBy("original_post_id", "milestone")
            .agg(F.min(milestone_event).alias("first"))
            .filter(col("first.batch_time") == current_timestamp())
            .select("original_post_id", "milestone", "first.*")
        )

    def write_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        self.table.upsert(batch_id, batch_df)

    def result(self) -> DataFrame:
        return self.table.read()
