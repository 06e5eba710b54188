"""Post-level reconciliation of the data ingested by two collectors of the same feed."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import array, array_compact, col, size, struct, when

from postpulse.functions.times import seconds_between
from postpulse.operators.posts import deduplicate_posts
from postpulse.plans.ranking import first_per_group

COMPARED_COLUMNS = (
    "created_at",
    "user_id",
    "text",
    "lang",
    "lat",
    "lon",
    "retweet_count",
)
STATUSES = ("same", "different", "only_posts", "only_feed")


def compare_collectors(posts: DataFrame, parsed_lines: DataFrame) -> DataFrame:
    """Compare each collector's earliest record of a post, returning one row per post in either.

    Each row has one of the ``STATUSES``, the ``differing`` column names, and the ``lag_seconds``
    of the feed lines behind the posts. Comparisons are null-safe. Unless the records match, they
    are included as the structs ``in_posts`` and ``in_feed``.
    """
    record = struct("received_at", *COMPARED_COLUMNS)
    post_records = deduplicate_posts(posts, *COMPARED_COLUMNS).select(
        "post_id", record.alias("in_posts")
    )
    post_lines = parsed_lines.filter(col("kind") == "post")
    earliest_lines = first_per_group(
        post_lines, ["post_id"], ["received_at", "line_id"]
    )
    feed_records = earliest_lines.select("post_id", record.alias("in_feed"))

    in_posts = col("in_posts")
    in_feed = col("in_feed")
    has_both = in_posts.isNotNull() & in_feed.isNotNull()
    differing_cols = [
        when(has_both & ~in_posts[name].eqNullSafe(in_feed[name]), name)
        for name in COMPARED_COLUMNS
    ]
    status = (
        when(in_feed.isNull(), "only_posts")
        .when(in_posts.isNull(), "only_feed")
        .when(size("differing") > 0, "different")
        .otherwise("same")
    )
    return (
        post_records.join(feed_records, "post_id", "full")
        .withColumn("differing", array_compact(array(*differing_cols)))
        .withColumn("status", status)
        .select(
            "post_id",
            "status",
            "differing",
            seconds_between(in_posts["received_at"], in_feed["received_at"]).alias(
                "lag_seconds"
            ),
            when(col("status") != "same", in_posts).alias("in_posts"),
            when(col("status") != "same", in_feed).alias("in_feed"),
        )
    )
