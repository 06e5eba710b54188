"""Hourly leaderboards of mentioned accounts and linked hosts."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_distinct, desc, explode, lower

from postpulse.functions import text
from postpulse.functions.times import floor_time
from postpulse.plans.ranking import top_per_group
from postpulse.settings import HOUR


def top_mentions(posts: DataFrame, size: int = 25) -> DataFrame:
    """Return each hour's most mentioned handles (case-insensitive), with distinct user counts."""
    mentions = posts.filter(col("text").contains("@")).select(
        floor_time("created_at", HOUR).alias("hour_start"),
        "user_id",
        explode(text.extract_mentions("text")).alias("mention"),
    )
    counts = mentions.groupBy("hour_start", lower("mention").alias("handle")).agg(
        count("*").alias("n"), count_distinct("user_id").alias("n_users")
    )
    top_handles = top_per_group(counts, ["hour_start"], [desc("n"), "handle"], size)
    return top_handles.select("hour_start", "rank", "handle", "n", "n_users")


def top_link_hosts(posts: DataFrame, size: int = 25) -> DataFrame:
    """Return each hour's most linked hosts and their share of the hour's links that have a host."""
    links = posts.filter(col("text").contains("://")).select(
        floor_time("created_at", HOUR).alias("hour_start"),
        explode(text.extract_link_targets("text")).alias("target"),
    )
    counts = (
        links.groupBy("hour_start", text.extract_link_host("target").alias("host"))
        .agg(count("*").alias("n"))
        .filter(col("host") != "")
    )
    totals = counts.groupBy("hour_start").agg(F.sum("n").alias("total"))
    top_hosts = top_per_group(counts, ["hour_start"], [desc("n"), "host"], size)
    return top_hosts.join(totals, "hour_start").select(
        "hour_start", "rank", "host", "n", (col("n") / col("total")).alias("share")
    )
