"""Feed ingestion: parse raw lines into typed posts and deduplicate repeated deliveries."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from postpulse import files, schemas
from postpulse.functions.times import utc_date
from postpulse.operators import feed
from postpulse.plans.ranking import first_per_group
from postpulse.plans.workspace import cached
from postpulse.sources import readers, writers
from postpulse.sources.keyed_table import KeyedTable
from postpulse.streaming.job import StreamJob

_FLAT_POSTS_SCHEMA = """
    post_id bigint, created_at timestamp, received_at timestamp, user_id bigint,
    text string, lang string, lat double, lon double, retweet_count int
"""


def select_deliveries_to_upsert(batch_df: DataFrame, stored_df: DataFrame) -> DataFrame:
    """Return each post's earliest delivery in the batch if it is new or predates the stored one."""
    stored_times = stored_df.select("post_id", col("received_at").alias("known_at"))
    earliest = first_per_group(batch_df, ["post_id"], ["received_at"]).join(
        stored_times, "post_id", "left"
    )
    known_at = col("known_at")
    return earliest.filter(known_at.isNull() | (col("received_at") < known_at)).drop(
        "known_at"
    )


class FeedIngest(StreamJob):
    """Route raw JSON feed lines to the ``posts``, ``notices`` and ``quarantine`` tables.

    ``posts`` is partitioned by UTC day and has the schema that downstream jobs read. ``notices`` holds
    deletes, rate limits and keep-alives. ``quarantine`` holds malformed lines with their payload.
    """

    read_source = staticmethod(readers.stream_feed_lines)

    def __init__(self, spark: SparkSession, source: str, output: str) -> None:
        super().__init__(spark, source, output)
        for table in ("posts", "notices", "quarantine"):
            files.make_folder(spark, f"{output}/{table}")

    def transform(self, df: DataFrame) -> DataFrame:
        return df

    def write_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        with cached(feed.parse_lines(readers.normalize_feed_batch(batch_df))) as parsed:
            posts = feed.select_nested_posts(parsed).withColumn(
                "day", utc_date("created_at")
            )
            writers.append_batch(
                posts, f"{self.output}/posts", batch_id, partitions=["day"]
            )
            writers.append_batch(
                feed.select_notices(parsed), f"{self.output}/notices", batch_id
            )
            writers.append_batch(
                feed.select_invalid_lines(parsed), f"{self.output}/quarantine", batch_id
            )

    def result(self) -> DataFrame:
        """Return every ingested line with its kind and parsed values."""

        def read_output(table: str, schema: str) -> DataFrame:
            return self.spark.read.schema(schema).parquet(f"{self.output}/{table}")

        nested_posts = read_output("posts", f"{schemas.POSTS_SCHEMA}, line_id bigint")
        posts = readers.flatten_posts(nested_posts, "line_id").withColumn(
            "kind", lit("post")
        )
        notices = read_output("notices", "line_id bigint, kind string, post_id bigint")
        invalid = read_output("quarantine", "line_id bigint").withColumn(
            "kind", lit("invalid")
        )
        non_posts = notices.unionByName(invalid, allowMissingColumns=True)
        value_cols = (
            "post_id",
            "created_at",
            "user_id",
            "text",
            "lang",
            "lat",
            "lon",
            "retweet_count",
        )
        lines = posts.unionByName(non_posts, allowMissingColumns=True)
        return lines.select("line_id", "kind", *value_cols)


class FirstDeliveries(StreamJob):
    """Deduplicate the post stream into the flat ``posts`` table, keeping the earliest delivery.

    Each batch is checked against the table itself, so duplicates are detected however late they
    arrive, without an unbounded state store.
    """

    def __init__(self, spark: SparkSession, source: str, output: str) -> None:
        super().__init__(spark, source, output)
        self.table = KeyedTable(
            spark, f"{output}/posts", _FLAT_POSTS_SCHEMA, ["post_id"]
        )

    def transform(self, df: DataFrame) -> DataFrame:
        return df.select(*self.table.columns)

    def write_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        stored_df = self.table.read_keys(batch_df.select("post_id"), before=batch_id)
        self.table.upsert(batch_id, select_deliveries_to_upsert(batch_df, stored_df))

    def result(self) -> DataFrame:
        return self.table.read()
