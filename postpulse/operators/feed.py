"""Parse the feed's raw JSON lines into typed posts and notices, and compute feed health metrics."""

from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    lit,
    regexp_extract,
    struct,
    try_to_timestamp,
    when,
)

from postpulse.functions.json_values import json_string, parse_object
from postpulse.functions.numbers import is_finite
from postpulse.functions.times import floor_time, seconds_between, shift_time
from postpulse.plans.rows import evaluate_once
from postpulse.plans.windows import build_time_grid
from postpulse.settings import MINUTE

PAYLOAD_SCHEMA = """
    id bigint, created_at variant, text variant, lang variant,
    user struct<id: bigint>,
    geo struct<latitude: double, longitude: double>,
    retweeted_status struct<id: bigint, user: struct<id: bigint>, retweet_count: int>,
    delete struct<status: struct<id: bigint>>,
    limit struct<track: bigint>
"""
MAX_DELAY = timedelta(minutes=10)

# Matches timestamps like "Sat Nov 02 20:00:01 +0000 2024"; the capture group excludes the weekday.
_FEED_TIME_PATTERN = r"\A[A-Za-z]{3} ([A-Za-z]{3} \d\d \d\d:\d\d:\d\d [+-](?:0\d{3}|1[0-7]\d\d|1800) \d{4})\z"
_FEED_TIME_FORMAT = "MMM dd HH:mm:ss Z yyyy"


def _parse_feed_time(value: Column) -> Column:
    timestamp_str = regexp_extract(json_string(value), _FEED_TIME_PATTERN, 1)
    return try_to_timestamp(timestamp_str, lit(_FEED_TIME_FORMAT))


def parse_lines(lines: DataFrame) -> DataFrame:
    """Parse feed lines into a ``kind`` and flattened post columns.

    The kind is ``blank`` (a keep-alive), ``delete``, ``limit``, ``post`` or ``invalid``. Post
    columns are null for non-posts, except that a delete has the deleted ``post_id``. Values that
    have the wrong JSON type or overflow their column become null. Only invalid lines keep their
    payload.
    """
    latitude = col("json.geo.latitude")
    longitude = col("json.geo.longitude")
    post_cols = {
        "post_id": col("json.id"),
        "created_at": _parse_feed_time(col("json.created_at")),
        "user_id": col("json.user.id"),
        "text": json_string(col("json.text")),
        "lang": json_string(col("json.lang")),
        "lat": when(is_finite(latitude), latitude),
        "lon": when(is_finite(longitude), longitude),
        "is_retweet": col("json.retweeted_status").isNotNull(),
        "retweet_count": col("json.retweeted_status.retweet_count"),
        "original_post_id": col("json.retweeted_status.id"),
        "original_user_id": col("json.retweeted_status.user.id"),
    }
    notice_cols = {
        "deleted_id": col("json.delete.status.id"),
        "n_withheld": col("json.limit.track"),
    }
    parsed = lines.withColumn("json", parse_object(col("payload"), PAYLOAD_SCHEMA))
    typed = evaluate_once(
        parsed.withColumns(post_cols | notice_cols).drop("json"),
        *post_cols,
        *notice_cols
    )
    has_ids = col("post_id").isNotNull() & col("user_id").isNotNull()
    kind = (
        when(col("payload").rlike(r"\A[ \t\r\n]*+\z"), "blank")
        .when(col("deleted_id").isNotNull(), "delete")
        .when(col("n_withheld").isNotNull(), "limit")
        .when(has_ids & col("created_at").isNotNull(), "post")
        .otherwise("invalid")
    )
    output_cols = {name: when(col("kind") == "post", col(name)) for name in post_cols}
    output_cols["post_id"] = coalesce("deleted_id", output_cols["post_id"])
    output_cols["payload"] = when(col("kind") == "invalid", col("payload"))
    return typed.withColumn("kind", kind).withColumns(output_cols).drop("deleted_id")


def select_invalid_lines(parsed: DataFrame) -> DataFrame:
    """Select the invalid ``parse_lines`` rows and their payloads for quarantine."""
    return parsed.filter(col("kind") == "invalid").select(
        "line_id", "received_at", "payload"
    )


def select_notices(parsed: DataFrame) -> DataFrame:
    """Select the deletes, rate limits and keep-alives from ``parse_lines`` rows."""
    is_notice = col("kind").isin("delete", "limit", "blank")
    return parsed.filter(is_notice).select(
        "line_id", "received_at", "kind", "post_id", "n_withheld"
    )


def select_nested_posts(parsed: DataFrame) -> DataFrame:
    """Select posts from ``parse_lines`` rows in the nested storage schema that other jobs read."""
    has_location = col("lat").isNotNull() | col("lon").isNotNull()
    geo = struct(col("lat").alias("latitude"), col("lon").alias("longitude"))
    return parsed.filter(col("kind") == "post").select(
        "post_id",
        "created_at",
        "received_at",
        "user_id",
        "text",
        "lang",
        when(has_location, geo).alias("geo"),
        when(col("is_retweet"), struct("retweet_count")).alias("retweeted_status"),
        "original_post_id",
        "original_user_id",
        "line_id",
    )


def is_late(max_delay: timedelta = MAX_DELAY) -> Column:
    """Return whether a post was received more than ``max_delay`` after it was created."""
    return col("received_at") > shift_time("created_at", max_delay)


def compute_feed_health(
    posts: DataFrame, max_delay: timedelta = MAX_DELAY
) -> DataFrame:
    """Compute row counts, duplicates and delay per arrival minute; outages show as zero counts."""
    minute_start = floor_time("received_at", MINUTE).alias("minute_start")
    volume = posts.groupBy(minute_start).agg(
        count("*").alias("n_rows"),
        count_if(is_late(max_delay)).alias("n_late"),
        F.max(seconds_between("created_at", "received_at")).alias("max_delay_seconds"),
    )
    first_arrivals = posts.groupBy("post_id").agg(
        F.min("received_at").alias("received_at")
    )
    new_posts = first_arrivals.groupBy(minute_start).agg(count("*").alias("n_new"))
    return (
        build_time_grid(posts, minute_start, MINUTE, "minute_start")
        .join(volume, "minute_start", "left")
        .join(new_posts, "minute_start", "left")
        .fillna(0, ["n_rows", "n_new", "n_late"])
        .select(
            "minute_start",
            "n_rows",
            (col("n_rows") - col("n_new")).alias("n_repeats"),
            "n_late",
            "max_delay_seconds",
        )
    )
