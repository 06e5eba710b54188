"""Test community detection against a reference implementation and check its shuffle volume."""

from collections import Counter, defaultdict
from itertools import combinations, count
from random import Random

import pytest
from pyspark.sql.functions import lit, pmod, xxhash64

from postpulse.models import communities
from tests.builders import make_df
from tests.traffic import capture_shuffle_row_counts

EDGE_SCHEMA = "source bigint, target bigint, weight bigint"
N_NODES, TOLERANCE = 40, 0.1


def run_reference_local_moves(spark, links, level):
    total_weight = sum(links.values())
    degrees = Counter()
    for (source, _), weight in links.items():
        degrees[source] += weight
    membership, total_gain = {node: node for node in degrees}, 0.0
    for sweep in count():
        bucket = pmod(xxhash64("id", lit(level), lit(sweep // 2)), lit(2))
        active = {
            row.id for row in spark.range(N_NODES).filter(bucket == sweep % 2).collect()
        }
        volumes, link_weights = Counter(), defaultdict(Counter)
        for (source, target), weight in links.items():
            volumes[membership[source]] += weight
            link_weights[source][membership[target]] += weight * (source != target)

        def gain(
            node,
            community,
            membership=membership,
            volumes=volumes,
            link_weights=link_weights,
        ):
            other_volume = volumes[community] - degrees[node] * (
                community == membership[node]
            )
            return (
                link_weights[node][community]
                - other_volume / total_weight * degrees[node]
            )

        if sweep and sweep % 2 == 0:
            prev_gain = total_gain
            total_gain = sum(gain(*pair) for pair in membership.items()) / total_weight
            if total_gain - prev_gain < TOLERANCE:
                return membership, total_gain
        next_membership = dict(membership)
        for node in active & set(membership):
            current = membership[node]
            candidates = [
                current,
                *(c for c in link_weights[node] if c < current or c not in active),
            ]
            next_membership[node] = min(
                (-gain(node, c), c != current, c) for c in candidates
            )[2]
        membership = next_membership


def find_reference_communities(spark, edges):
    symmetric_edges = edges + [
        (target, source, weight) for source, target, weight in edges
    ]
    members, total_gain = {node: node for node, _, _ in symmetric_edges}, TOLERANCE
    for level in count():
        links = Counter()
        for source, target, weight in symmetric_edges:
            links[members[source], members[target]] += weight
        if total_gain < TOLERANCE:
            return sorted(members.items()), sorted(
                (*endpoints, n) for endpoints, n in links.items()
            )
        level_membership, total_gain = run_reference_local_moves(spark, links, level)
        if total_gain > 0:
            members = {
                node: level_membership[community] for node, community in members.items()
            }


@pytest.mark.parametrize("links_per_part", [7, 1000])
def test_communities_match_reference_implementation(spark, monkeypatch, links_per_part):
    monkeypatch.setattr(communities, "LINKS_PER_PART", links_per_part, raising=False)
    rng = Random(41)
    edges = [(N_NODES - 1, N_NODES - 1, 2)]
    for node in range(36):
        cluster = range(node // 6 * 6, node // 6 * 6 + 6)
        edges += [
            (node, target, rng.randint(1, 3))
            for target in [*rng.sample(cluster, 3), 37]
        ]
    result_dfs = communities.find_communities(
        make_df(spark, edges, EDGE_SCHEMA), TOLERANCE
    )
    members, links = (sorted(map(tuple, df.collect())) for df in result_dfs)
    assert (members, links) == find_reference_communities(spark, edges)


def test_sweeps_do_not_reshuffle_all_links(spark, configure, tmp_path):
    configure({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    cliques = [range(start, start + 60) for start in range(0, 240, 60)]
    edges = [(*pair, 1) for clique in cliques for pair in combinations(clique, 2)]
    with capture_shuffle_row_counts(spark, tmp_path) as shuffle_counts:
        members_df, _ = communities.find_communities(make_df(spark, edges, EDGE_SCHEMA))
    assert [
        row["count"] for row in members_df.groupBy("community").count().collect()
    ] == [60] * 4
    # Shuffled rows per edge: 1.5 per sweep, plus 2 each for partitioning and graph contraction.
    assert 0 < sum(shuffle_counts) < 18 * len(edges)
