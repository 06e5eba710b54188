"""State-level hashtag usage and user locations, across all languages."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_distinct, desc, floor, row_number

from postpulse.functions.times import seconds_between
from postpulse.operators.hashtags import prefilter_tagged_posts, tag_uses
from postpulse.operators.posts import deduplicate_posts
from postpulse.operators.regions import RegionIndex
from postpulse.plans.as_of import join_as_of
from postpulse.plans.ranking import top_per_group
from postpulse.plans.workspace import stage_to_parquet
from postpulse.settings import HASHTAG_LEADERBOARD


def _explode_hashtags_with_state(
    posts: DataFrame, state_index: RegionIndex, *columns: str
) -> DataFrame:
    located_posts = prefilter_tagged_posts(posts).filter(col("lat").isNotNull())
    return tag_uses(state_index.in_states(located_posts), "state_code", *columns)


def top_hashtags_by_state(
    posts: DataFrame, state_index: RegionIndex, top_n: int = HASHTAG_LEADERBOARD.size
) -> DataFrame:
    """Return each state's top hashtags. ``lift`` is the in-state share over the all-state share."""
    counts = stage_to_parquet(
        _explode_hashtags_with_state(posts, state_index)
        .groupBy("state_code", "tag")
        .agg(count("*").alias("n"))
    )
    state_totals = counts.groupBy("state_code").agg(F.sum("n").alias("state_n"))
    with_tag_totals = counts.withColumn(
        "tag_n", F.sum("n").over(Window.partitionBy("tag"))
    )
    top_tags = top_per_group(with_tag_totals, ["state_code"], [desc("n"), "tag"], top_n)
    overall_share = col("tag_n") / counts.agg(F.sum("n")).scalar()
    lift = col("n") / col("state_n") / overall_share
    return top_tags.join(state_totals, "state_code").select(
        "state_code", "rank", "tag", "n", lift.alias("lift")
    )


def compute_hashtag_spread(posts: DataFrame, state_index: RegionIndex) -> DataFrame:
    """Compute the order and lag of first use per state for hashtags seen in multiple states."""
    first_uses = (
        _explode_hashtags_with_state(posts, state_index, "post_id", "created_at")
        .filter(col("tag") != "")
        .groupBy("tag", "state_code")
        .agg(
            F.min("created_at").alias("first_at"),
            count_distinct("post_id").alias("n_posts"),
        )
    )
    tag_window = Window.partitionBy("tag")
    lag_seconds = seconds_between(F.min("first_at").over(tag_window), "first_at")
    ranked = first_uses.select(
        "tag",
        "state_code",
        row_number()
        .over(tag_window.orderBy("first_at", "state_code"))
        .alias("arrival_no"),
        "first_at",
        floor(lag_seconds).alias("lag_seconds"),
        "n_posts",
        count("*").over(tag_window).alias("n_states"),
    )
    return ranked.filter(col("n_states") > 1).drop("n_states")


def infer_states_from_history(posts: DataFrame, state_index: RegionIndex) -> DataFrame:
    """Assign each post without coordinates to the user's last known state at the time of posting."""
    deduplicated = stage_to_parquet(
        deduplicate_posts(posts, "user_id", "created_at", "lat", "lon")
    )
    has_location = col("lat").isNotNull() & col("lon").isNotNull()
    location_history = state_index.in_states(deduplicated.filter(has_location)).select(
        "user_id", "created_at", "post_id", "state_code"
    )
    unlocated_posts = deduplicated.filter(~has_location).select(
        "post_id", "user_id", "created_at"
    )
    return join_as_of(
        unlocated_posts, location_history, "user_id", "created_at"
    ).select(
        "post_id",
        "user_id",
        col("latest.post_id").alias("anchor_post_id"),
        "latest.state_code",
        floor(seconds_between("latest.created_at", "created_at")).alias("age_seconds"),
    )
