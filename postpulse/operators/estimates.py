"""Approximate aggregations using fixed-size sketches that are built per task and then merged."""

from collections.abc import Sequence
from datetime import timedelta
from fractions import Fraction

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    call_function,
    col,
    count,
    desc,
    explode,
    greatest,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    least,
    lit,
    map_from_arrays,
    percentile_approx,
    row_number,
    sequence,
    theta_intersection,
    theta_sketch_agg,
    theta_sketch_estimate,
    theta_union,
    xxhash64,
)

from postpulse.functions.times import floor_time
from postpulse.operators.hashtags import tag_uses
from postpulse.plans.joins import Lookup
from postpulse.plans.ranking import top_overall, top_per_group
from postpulse.plans.workspace import materialize_checkpoint
from postpulse.settings import HASHTAG_LEADERBOARD, HOUR

# 2^14 registers or retained hashes give a standard error of about 0.8%.
SKETCH_BITS = 14
QUANTILE_ACCURACY = 2_000
PERCENTS = (5, 25, 50, 75, 95)
# With this many counters, counts are overestimated by less than 0.1% of the total.
TAG_COUNTERS = 3_072
TAG_SUMMARY_SCHEMA = """
    hour_start timestamp, total bigint,
    tags struct<sketch: binary, maxItemsTracked: int, itemDataType: string, itemDataTypeDDL: string>
"""


def hourly_audiences(posts: DataFrame, *extra_keys: str) -> DataFrame:
    """Return the exact count ``n`` and a HyperLogLog sketch of ``users`` per hour and tag.

    ``extra_keys`` are additional grouping columns, which ``estimate_reach`` later rolls up.
    """
    hour_start = floor_time("created_at", HOUR).alias("hour_start")
    occurrences = tag_uses(posts, hour_start, *extra_keys, "user_id")
    return occurrences.groupBy("hour_start", *extra_keys, "tag").agg(
        count("*").alias("n"), hll_sketch_agg("user_id", SKETCH_BITS).alias("users")
    )


def estimate_reach(audiences: DataFrame, period: timedelta) -> DataFrame:
    """Roll up ``hourly_audiences`` into counts and estimated distinct users per tag and period.

    ``period`` must be a whole number of hours.
    """
    if period < HOUR or period % HOUR:
        raise ValueError("the period must be a whole number of hours")
    periods = audiences.groupBy(
        floor_time("hour_start", period).alias("period_start"), "tag"
    ).agg(F.sum("n").alias("n"), hll_union_agg("users").alias("users"))
    approx_users = least(greatest(hll_sketch_estimate("users"), lit(1)), col("n"))
    return periods.select(
        "period_start", "tag", "n", approx_users.alias("approx_users")
    )


def estimate_audience_overlap(
    posts: DataFrame, size: int = HASHTAG_LEADERBOARD.size
) -> DataFrame:
    """Estimate the audience intersection and union sizes for each pair of the top ``size`` tags.

    Each audience is one theta sketch, so the self-join runs on only ``size`` small rows.
    """
    occurrences = tag_uses(posts, "user_id").filter(col("tag") != "")
    top_tags = top_overall(
        occurrences.groupBy("tag").count(), [desc("count"), "tag"], size
    )
    audiences = materialize_checkpoint(
        Lookup(top_tags.select("tag", "rank"), ["tag"])
        .attach(occurrences, "inner")
        .groupBy("rank", "tag")
        .agg(theta_sketch_agg("user_id", SKETCH_BITS).alias("users"))
    )
    ranks_above = sequence(lit(1), col("rank") - 1)
    pairs = (
        audiences.filter(col("rank") > 1)
        .withColumn("other_rank", explode(ranks_above))
        .join(audiences.toDF("other_rank", "other_tag", "other_users"), "other_rank")
    )
    union_size = theta_sketch_estimate(theta_union("users", "other_users", SKETCH_BITS))
    intersection_size = theta_sketch_estimate(
        theta_intersection("users", "other_users")
    )
    return pairs.select(
        least("tag", "other_tag").alias("tag_a"),
        greatest("tag", "other_tag").alias("tag_b"),
        least(intersection_size, union_size).alias("approx_both"),
        union_size.alias("approx_either"),
    )


def state_quantiles(scored: DataFrame, percents: Sequence[int] = PERCENTS) -> DataFrame:
    """Return approximate score percentiles per state, with a rank error of at most 0.05%."""
    fractions = [percent / 100 for percent in percents]
    states = scored.groupBy("state_code").agg(
        count("*").alias("n_points"),
        percentile_approx("score", fractions, QUANTILE_ACCURACY).alias("scores"),
    )
    by_percent = map_from_arrays(lit(list(percents)), "scores")
    exploded = states.select("*", explode(by_percent).alias("percent", "score"))
    return exploded.select("state_code", "percent", "n_points", "score")


def sample_points_by_state(
    points: DataFrame, size: int = 200, seed: int = 0
) -> DataFrame:
    """Uniformly sample up to ``size`` points per state, weighted by the inverse sampling fraction.

    The points with the lowest ``line_id`` hashes are selected, so the sample is deterministic
    regardless of row order or task retries.
    """
    hashed = points.withColumn("lot", xxhash64("line_id", lit(seed)))
    sampled = top_per_group(hashed, ["state_code"], ["lot", "line_id"], size)
    totals = points.groupBy("state_code").agg(count("*").alias("n_points"))
    return sampled.join(totals, "state_code").select(
        "state_code",
        row_number()
        .over(Window.partitionBy("state_code").orderBy("line_id"))
        .alias("slot"),
        "line_id",
        "score",
        "lat",
        "lon",
        "n_points",
        (col("n_points") / least("n_points", lit(size))).alias("weight"),
    )


def build_tag_sketches(
    occurrences: DataFrame, counters: int = TAG_COUNTERS
) -> DataFrame:
    """Return the exact ``total`` and a frequent-items sketch of ``tags`` per ``hour_start``.

    Each task builds a sketch of its own rows, so neither task memory nor shuffle size grows with
    tag cardinality (Anderson et al., "A High-Performance Algorithm for Identifying Frequent Items
    in Data Streams", 2017).
    """
    sketch = call_function("approx_top_k_accumulate", col("tag"), lit(counters))
    return occurrences.groupBy("hour_start").agg(
        count("*").alias("total"), sketch.alias("tags")
    )


def merge_tag_sketches(sketches: DataFrame, counters: int = TAG_COUNTERS) -> DataFrame:
    """Merge ``build_tag_sketches`` rows per hour. The error bound holds across repeated merges."""
    merged = call_function("approx_top_k_combine", col("tags"), lit(counters))
    return sketches.groupBy("hour_start").agg(
        F.sum("total").alias("total"), merged.alias("tags")
    )


def find_heavy_hitters(
    sketches: DataFrame,
    counters: int = TAG_COUNTERS,
    min_share: Fraction = Fraction(1, 200),
) -> DataFrame:
    """Return the tags whose estimated count reaches ``min_share`` of their hour's total.

    No estimate is below the true count, and all are exact in an hour with at most ``counters``
    distinct tags.
    """
    top_k = call_function("approx_top_k_estimate", col("tags"), lit(counters))
    tags = sketches.select(
        "hour_start", inline(top_k).alias("tag", "approx_n"), "total"
    )
    scaled_threshold = col("total") * min_share.numerator
    return tags.filter(col("approx_n") * min_share.denominator >= scaled_threshold)
