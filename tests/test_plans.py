"""Tests for shared DataFrame patterns, checking brute-force equivalence and physical plans."""

import re
import statistics
from random import Random
from types import SimpleNamespace

import numpy as np
import pytest
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    lit,
    nullif,
    spark_partition_id,
    when,
    xxhash64,
)

from postpulse import files
from postpulse.functions.times import epoch_micros, timestamp_literal
from postpulse.operators.retweets import compute_early_engagement
from postpulse.plans import graphs, workspace
from postpulse.plans.as_of import join_as_of
from postpulse.plans.joins import BROADCAST_LIMIT_SETTING, Lookup, join_skewed
from postpulse.plans.medians import exact_medians
from postpulse.plans.windows import STEPS_PER_TASK, build_time_grid
from postpulse.queries.catalog import QUERIES
from postpulse.settings import MINUTE
from tests.builders import at, make_df
from tests.compare import assert_rows, physical_plan


@pytest.mark.parametrize("how", ["left", "inner", "semi", "anti"])
def test_lookup_falls_back_to_shuffle_join_above_broadcast_limit(spark, configure, how):
    df = spark.range(200).select("id", nullif(col("id") % 7, lit(6)).alias("key"))
    lookup_df = make_df(
        spark, [(0, ["x" * 500]), (1, None), (1, [])], "key bigint, value array<string>"
    )
    expected_df = df.join(lookup_df, "key", how)
    for limit, is_broadcast in (("1000", True), ("500", False)):
        configure({BROADCAST_LIMIT_SETTING: limit})
        joined_df = Lookup(lookup_df, ["key"]).attach(df, how)
        assert ("Broadcast" in physical_plan(joined_df)) == is_broadcast
        assert_rows(joined_df, expected_df)


def test_join_skewed_splits_hot_key_when_joining_to_aggregate(spark, configure):
    configure(
        {
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.adaptive.forceOptimizeSkewedJoin": "false",
            "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "10k",
            "spark.sql.adaptive.advisoryPartitionSizeInBytes": "10k",
            "spark.sql.shuffle.partitions": "32",
        }
    )
    skewed_key = when(col("id") % 3 == 0, 0).otherwise(col("id") % 1000)
    df = spark.range(90_000, numPartitions=8).select(
        skewed_key.alias("key"), xxhash64("id")
    )
    joined_df = join_skewed(df, df.groupBy("key").count(), ["key"])
    assert len(joined_df.collect()) == 90_000
    assert "skew=true" in physical_plan(joined_df)


def test_early_engagement_uses_skew_join_for_viral_post(spark, configure):
    configure(
        {
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.adaptive.forceOptimizeSkewedJoin": "false",
            "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "10k",
            "spark.sql.adaptive.advisoryPartitionSizeInBytes": "10k",
            "spark.sql.shuffle.partitions": "32",
        }
    )
    originals_df = make_df(
        spark, [(n, at()) for n in range(99)], "post_id bigint, created_at timestamp"
    )
    row_id = col("id")
    retweets_df = spark.range(90_000, numPartitions=8).select(
        when(row_id % 3 == 0, 0).otherwise(row_id % 1000 + 1).alias("original_post_id"),
        timestamp_literal(epoch_micros(at(1))).alias("created_at"),
        xxhash64(row_id % 45_000).alias("user_id"),
        row_id.cast("int").alias("retweet_count"),
    )
    engagement_df = compute_early_engagement(originals_df, retweets_df).drop(
        "created_at"
    )
    assert min(engagement_df.collect()) == (0, 30_000, 15_000, 60, 89_997)
    assert "skew=true" in physical_plan(engagement_df)


@pytest.mark.parametrize("max_sorted", [2, 10_000])
def test_exact_medians(spark, max_sorted):
    rng = Random(7)
    groups = {
        "odd": [rng.gauss(0, 1) for _ in range(501)],
        "even": [rng.expovariate(1) ** 9 for _ in range(640)],
        "mostly zero": [0.0] * 300 + [rng.uniform(-1, 9) for _ in range(200)],
        "two camps": [-5.0] * 40 + [7.0] * 40,
        "single": [3.0],
    }
    rows = [
        (name, value) for name, values in groups.items() for value in [*values, None]
    ]
    df = make_df(spark, [*rows, ("only null", None)], "name string, x double")
    medians_df = exact_medians(df, "name", "x", max_sorted=max_sorted)
    assert_rows(
        medians_df,
        [(name, statistics.median(values)) for name, values in groups.items()],
    )


def test_as_of_join_matches_across_time_buckets(spark):
    rng = Random(11)
    events = [(rng.randrange(4), at(30 * rng.randrange(40)), n) for n in range(40)]
    probe_rows = [(rng.randrange(5), at(30 * rng.randrange(40)), n) for n in range(300)]
    joined_df = join_as_of(
        make_df(spark, probe_rows, "key int, time timestamp, ask int"),
        make_df(spark, events, "key int, time timestamp, event_id int"),
        "key",
        "time",
    )

    def get_latest_event(key, time):
        return max(
            (e[1:] for e in events if e[0] == key and e[1] <= time), default=None
        )

    assert_rows(
        joined_df.select("ask", "latest"),
        [(n, get_latest_event(key, time)) for key, time, n in probe_rows],
    )


def test_connected_components_of_long_chain_star_and_cycle(spark):
    chain = Random(13).sample(range(300), 300)
    components = [chain, list(range(1000, 1050)), [2002, 2000, 2001]]
    edges = [*zip(chain, chain[1:]), *((1049, leaf) for leaf in components[1])]
    edges += [(2000, 2001), (2001, 2000), (2001, 2002), (2002, 2000)]
    result_df = graphs.connected_components(
        make_df(spark, edges, "source int, target int")
    )
    assert_rows(
        result_df,
        [(node, min(component)) for component in components for node in component],
    )


def test_page_rank_matches_exact_solution_within_tolerance(spark):
    rng, n_nodes = Random(17), 60
    weights = {(node, 0): 1 for node in range(1, 40)}
    weights |= {
        tuple(rng.sample(range(1, 45), 2)): rng.randint(1, 9) for _ in range(90)
    }
    weights |= {(5, 45): 1, (45, 46): 1, (46, 45): 1, (6, 47): 1, (51, 47): 1}
    weights |= {
        (node, node + 1): 1 for node in [*range(40, 44), *range(47, 51), *range(52, 59)]
    }
    transition_matrix = np.zeros((n_nodes, n_nodes))
    for edge, weight in weights.items():
        transition_matrix[edge] = weight
    transition_matrix[transition_matrix.sum(axis=1) == 0] = 1
    transition_matrix /= transition_matrix.sum(axis=1, keepdims=True)
    expected = np.linalg.solve(
        np.eye(n_nodes) - 0.85 * transition_matrix.T, np.full(n_nodes, 0.15 / n_nodes)
    )
    edges = [(*edge, weight) for edge, weight in weights.items()]
    edges_df = make_df(spark, edges, "source int, target int, weight int")
    ranks = dict(graphs.page_rank(edges_df).collect())
    assert [ranks[node] for node in range(n_nodes)] == pytest.approx(
        list(expected), rel=1e-3
    )
    assert sum(ranks.values()) == pytest.approx(1, abs=1e-12)


def test_page_rank_of_a_single_edge(spark):
    ranks_df = graphs.page_rank(
        make_df(spark, [(1, 2, 5)], "source int, target int, weight int")
    )
    assert dict(ranks_df.collect()) == pytest.approx(
        {1: 1 / 2.85, 2: 1.85 / 2.85}, rel=1e-3
    )


def test_staging_writes_to_configured_checkpoint_dir(spark):
    checkpoint_dir = spark.conf.get(workspace.CHECKPOINT_SETTING)
    assert checkpoint_dir in workspace.stage_to_parquet(spark.range(3)).inputFiles()[0]


def test_staging_deletes_previous_iteration_after_writing_next(spark):
    previous_df = workspace.stage_to_parquet(spark.range(3))
    previous_file = previous_df.inputFiles()[0]
    next_df = workspace.staged_after(previous_df.filter("id > 0"), previous_df)
    assert not files.is_file(spark, previous_file) and next_df.count() == 2


def test_long_time_grid_spans_multiple_partitions(spark):
    n_minutes = 5 * STEPS_PER_TASK
    bounds_df = make_df(spark, [(at(-n_minutes),), (at(),)], "time timestamp")
    grid_df = build_time_grid(bounds_df, col("time"), MINUTE, "time").withColumn(
        "task", spark_partition_id()
    )
    *counts, n_partitions = grid_df.agg(
        count("*"), *map(count_distinct, grid_df.columns)
    ).first()
    assert counts == [n_minutes + 1] * 2 and n_partitions > 1


def test_cluster_requires_shared_checkpoint_dir():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(ValueError, match="spark.checkpoint.dir"):
        workspace.ensure_checkpoint_dir(SimpleNamespace(sparkContext=context, conf={}))


def simulate_map_output_loss(spark) -> int:
    """Unregister one map output from each recent shuffle to simulate executor loss."""
    spark_env = spark._jvm.org.apache.spark.SparkEnv.get()
    tracker = spark_env.mapOutputTracker()
    block_manager_id = spark_env.blockManager().blockManagerId()
    shuffle_ids = tracker.shuffleStatuses().keys().mkString(" ").split()
    n_removed = 0
    for shuffle_id in sorted(map(int, shuffle_ids))[-12:]:
        status = tracker.shuffleStatuses().get(shuffle_id)
        if status.isDefined() and status.get().numAvailableMapOutputs() > 0:
            status.get().removeMapOutput(0, block_manager_id)
            n_removed += 1
    tracker.incrementEpoch()
    return n_removed


@pytest.mark.parametrize(
    "name", ["point_region_join", "hashtag_extract", "address_state_codes"]
)
def test_lookups_and_extraction_need_no_shuffle(spark, sample_dir, name):
    assert " Exchange" not in physical_plan(QUERIES[name](spark, sample_dir))


@pytest.mark.parametrize("name", ["top_hashtags", "top_retweets", "state_point_sample"])
def test_rankings_apply_window_group_limit_before_shuffle(spark, sample_dir, name):
    plan = physical_plan(QUERIES[name](spark, sample_dir))
    limit_modes = re.findall(r"WindowGroupLimit .*, (Partial|Final)", plan)
    assert limit_modes and limit_modes.count("Partial") == limit_modes.count("Final")
    assert "SinglePartition" not in plan
