"""Test sketches and samples against exact results."""

import re
import statistics
from collections import Counter, defaultdict
from itertools import combinations
from random import Random

import pytest
from pyspark.sql.functions import (
    avg,
    col,
    concat_ws,
    count,
    lit,
    timestamp_seconds,
    when,
)

from postpulse import schemas
from postpulse.operators import estimates
from postpulse.queries.catalog import QUERIES
from postpulse.settings import DAY
from postpulse.streaming.hashtags import HeavyHashtags
from tests.builders import at, parquet, make_post
from tests.compare import assert_rows, physical_plan, collect_rows, fetch_sql_rows

# A serialized counter holds a count, a length and a tag (at most 12 bytes in these tests).
COUNTER_BYTES = 24


@pytest.fixture(params=["sample_dir", "awkward_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)


def assert_heavy_hitters(actual, exact_counts):
    totals = Counter()
    for (hour, _), n in exact_counts.items():
        totals[hour] += n
    reported_keys = {(hour, tag) for hour, tag, _, _ in actual}
    assert len(reported_keys) == len(actual)
    assert reported_keys >= {
        key for key, n in exact_counts.items() if 200 * n >= totals[key[0]]
    }
    for hour, tag, estimate, total in actual:
        assert total == totals[hour]
        assert 250 * exact_counts[hour, tag] >= total
        assert 1000 * abs(estimate - exact_counts[hour, tag]) <= total


def test_hashtag_reach(spark, data_dir):
    exact = fetch_sql_rows(
        data_dir,
        "tag_uses",
        """SELECT grain, date_trunc(grain, created_at), tag, count(*), count(DISTINCT user_id)
           FROM (SELECT *, unnest(['hour', 'day']) AS grain FROM t) GROUP BY ALL""",
    )
    actual = collect_rows(QUERIES["approx_hashtag_reach"](spark, data_dir))
    assert [row[:4] for row in actual] == [row[:4] for row in exact]
    assert [row[4] for row in actual] == pytest.approx(
        [row[4] for row in exact], rel=0.05, abs=1
    )


def test_audience_overlap(spark, data_dir):
    top_sql = """SELECT tag, list(user_id) FROM t WHERE tag <> ''
                 GROUP BY tag ORDER BY count(*) DESC, tag LIMIT 25"""
    users = {
        tag: set(ids) for tag, ids in fetch_sql_rows(data_dir, "tag_uses", top_sql)
    }
    actual = sorted(collect_rows(QUERIES["approx_audience_overlap"](spark, data_dir)))
    assert [row[:2] for row in actual] == list(combinations(sorted(users), 2))
    for a, b, intersection_size, union_size in actual:
        exact = (len(users[a] & users[b]), len(users[a] | users[b]))
        assert (intersection_size, union_size) == pytest.approx(
            exact, abs=max(2, 0.05 * exact[1])
        )


def test_sketches_stay_accurate_in_estimation_mode(spark):
    user_id = col("id") % 200_000
    df = spark.range(400_000).select(
        user_id.alias("user_id"),
        timestamp_seconds(col("id") % 7 * 3600).alias("created_at"),
        concat_ws(
            " ", when(user_id < 120_000, "#a"), when(user_id >= 80_000, "#b")
        ).alias("text"),
    )
    daily = estimates.estimate_reach(estimates.hourly_audiences(df), DAY).collect()
    assert [row.approx_users for row in daily] == pytest.approx([120_000] * 2, rel=0.03)
    (overlap,) = estimates.estimate_audience_overlap(df).collect()
    assert overlap[2:] == pytest.approx((40_000, 200_000), abs=6_000)


def test_quantiles_and_samples_by_state(spark, data_dir):
    points_by_state = defaultdict(dict)
    for line_id, score, lat, lon, state in fetch_sql_rows(data_dir, "state_points"):
        points_by_state[state][line_id] = (score, lat, lon)

    quantiles = QUERIES["approx_state_score_quantiles"](spark, data_dir).collect()
    assert len(quantiles) == 5 * len(points_by_state)
    for state, percentile, n_points, score in quantiles:
        scores = [point[0] for point in points_by_state[state].values()]
        assert n_points == len(scores) and score in scores
        assert (
            100 * sum(value < score for value in scores) <= (percentile + 1) * n_points
        )
        assert (
            100 * sum(value <= score for value in scores) >= (percentile - 1) * n_points
        )

    sample = QUERIES["state_point_sample"](spark, data_dir).collect()
    for state, points in points_by_state.items():
        sampled = sorted(
            (row for row in sample if row.state_code == state), key=lambda r: r.line_id
        )
        assert [row.slot for row in sampled] == list(
            range(1, min(200, len(points)) + 1)
        )
        for row in sampled:
            assert row[3:] == (
                *points[row.line_id],
                len(points),
                len(points) / len(sampled),
            )


def test_sample_is_unbiased_and_independent_of_row_order(spark):
    points_df = spark.range(30_000).selectExpr(
        "string(id % 3) AS state_code",
        "id AS line_id",
        "double(id) AS score",
        "0 lat",
        "0 lon",
    )
    sample_df = estimates.sample_points_by_state(points_df)
    assert_rows(sample_df, estimates.sample_points_by_state(points_df.repartition(5)))
    stddev = statistics.pstdev(range(30_000))
    for _, size, mean in (
        sample_df.groupBy("state_code").agg(count("*"), avg("score")).collect()
    ):
        assert size == 200 and abs(mean - 15_000) < 0.4 * stddev


def test_hashtag_heavy_hitters(spark, data_dir):
    hourly_sql = (
        "SELECT date_trunc('hour', created_at), tag, count(*) FROM t GROUP BY ALL"
    )
    exact_counts = {
        row[:2]: row[2] for row in fetch_sql_rows(data_dir, "tag_uses", hourly_sql)
    }
    assert_heavy_hitters(
        collect_rows(QUERIES["stream_approx_top_hashtags"](spark, data_dir)),
        exact_counts,
    )


def test_heavy_hitter_error_bounds_hold_when_sketch_is_full(spark, tmp_path):
    rng, exact_counts = Random(23), Counter()
    for batch in range(3):
        tags = [f"rare{rng.randrange(30_000)}" for _ in range(9000)]
        tags += [f"near{n}" for n in range(35, 65) for _ in range(n)] + [
            f"burst{batch}"
        ] * 170
        exact_counts.update((at(), tag) for tag in tags)
        rows = [make_post(f"#{tag}", 59 - batch) for tag in tags]
        parquet(tmp_path / "source" / f"{batch}.parquet", rows, schemas.POSTS_SCHEMA)
        job = HeavyHashtags(spark, str(tmp_path / "source"), str(tmp_path / "out"))
        assert_heavy_hitters(collect_rows(job.catch_up()), exact_counts)
    assert any(
        n > exact_counts[hour, tag] for hour, tag, n, _ in collect_rows(job.result())
    )
    (summary,) = job.table.read().collect()
    assert len(summary.tags.sketch) <= COUNTER_BYTES * estimates.TAG_COUNTERS


def test_tag_sketches_are_built_without_shuffling_by_tag(spark):
    tag = when(col("id") % 200 == 0, "").when(col("id") % 400 == 1, "light")
    tags_df = spark.range(0, 400_000, 1, 4).select(
        lit(at()).alias("hour_start"),
        tag.otherwise(col("id").cast("string")).alias("tag"),
    )
    sketches_df = estimates.build_tag_sketches(tags_df)
    (exchange,) = re.findall(r"hashpartitioning\(.*?\)", physical_plan(sketches_df))
    assert "tag" not in exchange
    assert (
        len(sketches_df.first().tags.sketch) <= COUNTER_BYTES * estimates.TAG_COUNTERS
    )
    (row,) = estimates.find_heavy_hitters(sketches_df).collect()
    assert (row.tag, row.total) == ("", 400_000) and 2_000 <= row.approx_n <= 2_400
