"""An archive with the latest version of every post that hasn't been deleted."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, lit, struct

from postpulse import files
from postpulse.operators.feed import select_invalid_lines, parse_lines
from postpulse.plans.ranking import first_per_group
from postpulse.plans.workspace import cached
from postpulse.sources import readers
from postpulse.sources.keyed_table import KeyedTable

_VERSIONS_SCHEMA = """
    post_id bigint, created_at timestamp, received_at timestamp, user_id bigint, text string,
    lang string, lat double, lon double, retweet_count int, origin string,
    line_id bigint, is_deleted boolean
"""
_INVALID_LINES_SCHEMA = "line_id bigint, received_at timestamp, payload string"


def _version_precedence() -> Column:
    """Return a version's precedence key: deletes rank highest, then later arrival, then later line.

    Stored posts have a null ``line_id``, so the feed takes precedence on ties.
    """
    return struct("is_deleted", "received_at", "line_id")


class PostArchive:
    """Stores the highest-precedence version of each post, keeping deletes as permanent tombstones.

    Taking a maximum is idempotent and commutative, so loads can be rerun or applied in any order.
    Each load writes only the posts that it changes.
    """

    def __init__(self, spark: SparkSession, output: str) -> None:
        self.versions = KeyedTable(
            spark,
            f"{output}/archive",
            _VERSIONS_SCHEMA,
            ["post_id"],
            has_distinct_batches=True,
        )
        self.quarantine = KeyedTable(
            spark,
            f"{output}/quarantine",
            _INVALID_LINES_SCHEMA,
            ["line_id", "received_at", "payload"],
        )

    def merge_posts(self, posts: DataFrame) -> None:
        """Merge stored posts into the archive."""
        metadata_cols = {
            "origin": lit("posts"),
            "line_id": lit(None).cast("bigint"),
            "is_deleted": lit(False),
        }
        self._merge(posts.withColumns(metadata_cols))

    def merge_feed(self, lines: DataFrame) -> None:
        """Merge posts and delete events from raw feed lines, and quarantine invalid lines."""
        metadata_cols = {
            "origin": lit("feed_lines"),
            "is_deleted": col("kind") == "delete",
        }
        with cached(parse_lines(lines)) as parsed:
            self.quarantine.upsert(
                self.quarantine.next_batch_id(), select_invalid_lines(parsed)
            )
            self._merge(
                parsed.filter(col("kind").isin("post", "delete")).withColumns(
                    metadata_cols
                )
            )

    def read(self) -> DataFrame:
        """Return the current version of each non-deleted post, with its ``origin``."""
        return (
            self.versions.read()
            .filter(~col("is_deleted"))
            .drop("line_id", "is_deleted")
        )

    def _merge(self, versions: DataFrame) -> None:
        incoming = first_per_group(
            versions, ["post_id"], [_version_precedence().desc()]
        )
        existing = self.versions.read_keys(versions.select("post_id"))
        joined = incoming.join(
            existing.select("post_id", _version_precedence().alias("held")),
            "post_id",
            "left",
        )
        updates = joined.filter(
            col("held").isNull() | (_version_precedence() > col("held"))
        )
        self.versions.upsert(self.versions.next_batch_id(), updates)


def update_archive(
    spark: SparkSession, output: str, posts: str | None = None, feed: str | None = None
) -> DataFrame:
    """Merge stored posts, raw feed lines or both into the post archive."""
    if posts is None and feed is None:
        raise ValueError("give posts, feed lines or both")
    files.validate_paths(spark, output, posts=posts, feed=feed)
    archive = PostArchive(spark, output)
    if posts is not None:
        archive.merge_posts(readers.read_posts(spark, posts))
    if feed is not None:
        archive.merge_feed(readers.read_feed_lines(spark, feed))
    return archive.read()
