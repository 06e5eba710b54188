"""Reconciliation job that compares two feed collectors."""

from pyspark.sql import DataFrame, SparkSession

from postpulse import files
from postpulse.operators.feed import select_invalid_lines, parse_lines
from postpulse.operators.reconciliation import STATUSES, compare_collectors
from postpulse.plans.workspace import cached
from postpulse.sources import readers, writers


def reconcile_collectors(
    spark: SparkSession, posts: str, feed: str, output: str
) -> DataFrame:
    """Reconcile stored posts with raw feed lines and record missing and mismatched posts.

    The ``comparison`` table is partitioned by status and includes both sides' values for every post
    that differs. ``status_counts.json`` contains the post count per status, and ``quarantine``
    contains the invalid lines. Returns each post's status, differences and lag.
    """
    files.validate_paths(spark, output, posts=posts, feed=feed)
    with cached(parse_lines(readers.read_feed_lines(spark, feed))) as parsed:
        writers.write_table(select_invalid_lines(parsed), output, "quarantine")
        comparison = compare_collectors(readers.read_posts(spark, posts), parsed)
        stored_df = writers.write_table(
            comparison, output, "comparison", partitions=["status"]
        )
    counts = dict.fromkeys(STATUSES, 0) | dict(
        stored_df.groupBy("status").count().collect()
    )
    files.write_json(spark, output, "status_counts.json", counts)
    return stored_df.drop("in_posts", "in_feed")
