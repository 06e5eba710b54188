"""Louvain community detection on the retweet graph.

Accounts move to the neighbouring community that raises modularity most, then whole communities do
the same (Blondel et al., "Fast unfolding of communities in large networks", 2008). Unlike plain
label propagation, this doesn't collapse the graph into one community around a viral account.

Links are partitioned once per level. Each sweep shuffles only the messages that carry a node's
community to its active neighbours; the links themselves are not reshuffled.
"""

import math
from dataclasses import dataclass
from itertools import count

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    coalesce,
    col,
    collect_list,
    desc,
    explode,
    greatest,
    least,
    lit,
    pmod,
    sequence,
    sort_array,
    struct,
    when,
    xxhash64,
)

from postpulse.functions.text import distinct_hashtags
from postpulse.operators import scoring
from postpulse.operators.accounts import retweet_edges
from postpulse.operators.posts import deduplicate_posts, has_text_in
from postpulse.plans.joins import Lookup, join_skewed, with_group_total
from postpulse.plans.ranking import top_per_group
from postpulse.plans.workspace import cached, release, stage_to_parquet, staged_after

# A node with more links than this is a hub. Hubs are salted into parts to spread them across tasks.
LINKS_PER_PART = 100_000
_LINKS_PER_TASK = 1_000_000
_PARTITION_KEYS = ["node", "part"]


def _salt(key: str) -> Column:
    """Hash ``key`` into one of a node's ``n_parts`` salt buckets."""
    return pmod(xxhash64(key), col("n_parts")).alias("part")


def _repartition_by_node_part(df: DataFrame, n_tasks: int) -> DataFrame:
    """Partition and sort by ``node`` and ``part``, so joins between the results need no shuffle."""
    return df.repartition(n_tasks, *_PARTITION_KEYS).sortWithinPartitions(
        *_PARTITION_KEYS
    )


@dataclass(frozen=True)
class _Graph:
    """A graph whose ``links`` are partitioned by source ``node`` and salt bucket ``part``.

    In ``links``, ``n_parts`` is the number of salt buckets of the ``target`` node.
    """

    links: DataFrame
    total_weight: int
    n_tasks: int
    has_hubs: bool

    @classmethod
    def of(cls, links: DataFrame, nodes: DataFrame, total_weight: int) -> "_Graph":
        """Build a salted graph, deriving the partition count from the number of links."""
        n_links = links.count()
        n_cores = links.sparkSession.sparkContext.defaultParallelism
        n_tasks = math.ceil(
            max(n_links / _LINKS_PER_TASK, min(n_links / LINKS_PER_PART, n_cores))
        )
        hubs = Lookup(
            nodes.filter(col("n_parts") > 1).select("node", "n_parts"), ["node"]
        )

        def with_n_parts(df: DataFrame, endpoint: str) -> DataFrame:
            return hubs.renamed(node=endpoint).attach(df).fillna(1, ["n_parts"])

        outgoing = with_n_parts(links.filter(col("source") != col("target")), "source")
        salted = outgoing.select(
            col("source").alias("node"), _salt("target"), "target", "weight"
        )
        partitioned = _repartition_by_node_part(with_n_parts(salted, "target"), n_tasks)
        return cls(partitioned, total_weight, n_tasks, hubs.n_rows > 0)

    def parts(self, nodes: DataFrame) -> DataFrame:
        """Return one row per node and ``part``, with the ``volume`` of the node's community."""
        with_volume = with_group_total(nodes, ["community"], "degree", "volume")
        part = explode(sequence(lit(0), col("n_parts") - 1))
        return _repartition_by_node_part(
            with_volume.withColumn("part", part), self.n_tasks
        )

    def _offers(self, parts: DataFrame, where: Column, salt_key: str) -> DataFrame:
        """Send each matching link's source community to its target as a candidate ``option``."""
        candidates = parts.select(*_PARTITION_KEYS, "community", "volume").toDF(
            *_PARTITION_KEYS, "option", "size"
        )
        messages = self.links.filter(where).join(
            candidates.hint("merge"), _PARTITION_KEYS
        )
        node = col("target").alias("node")
        return messages.select(node, _salt(salt_key), "option", "size", "weight")

    def modularity_gain(self, parts: DataFrame) -> float:
        """Return the modularity gain relative to singleton communities."""
        messages = self._offers(parts, col("node") < col("target"), "node").drop("size")
        joined = _repartition_by_node_part(messages, self.n_tasks).join(
            parts.hint("merge"), _PARTITION_KEYS
        )
        internal = joined.select(
            when(col("option") == col("community"), 2.0 * col("weight"))
        )
        degree = col("degree")
        expected = (col("volume") - degree) / self.total_weight * degree
        gains = internal.union(parts.filter(col("part") == 0).select(-expected)).toDF(
            "gain"
        )
        return (gains.agg(F.sum("gain")).first()[0] or 0.0) / self.total_weight

    def move(self, parts: DataFrame, level: int, sweep: int) -> DataFrame:
        """Move half of the nodes to their best community.

        The other half moves in the next sweep; neighbours moving at once would just swap
        communities. Returns ``(node, degree, n_parts, community)``.
        """
        degree = col("degree")
        community = col("community")
        candidate = col("option")

        def is_active(node: str) -> Column:
            return (
                pmod(xxhash64(node, lit(level), lit(sweep // 2)), lit(2)) == sweep % 2
            )

        def score_move(destination: Column, volume: str, weight: Column) -> Column:
            is_current = destination == community
            other_volume = col(volume) - when(is_current, degree).otherwise(0)
            loss = other_volume / self.total_weight * degree - weight
            return struct(
                loss.alias("loss"),
                (~is_current).alias("moves"),
                destination.alias("community"),
            )

        # Active nodes that prefer each other's community both take the lower ID, avoiding a swap.
        is_eligible = candidate.isNotNull() & (
            (candidate <= community) | ~is_active("option")
        )
        candidate_score = when(
            is_eligible, score_move(candidate, "size", col("weight"))
        )
        best = least(candidate_score, score_move(community, "volume", lit(0)))
        min_aggs = [F.min(name).alias(name) for name in ("degree", "n_parts", "best")]

        def sum_weights(messages: DataFrame) -> DataFrame:
            return messages.groupBy(*_PARTITION_KEYS, "option", "size").agg(
                F.sum("weight").alias("weight")
            )

        def select_moves(for_hubs: bool) -> DataFrame:
            node_filter = (col("n_parts") > 1) == for_hubs
            messages = self._offers(parts, is_active("target") & node_filter, "option")
            # Pre-aggregate hubs to avoid skew: most neighbours may share one community and bucket.
            totals = sum_weights(
                (sum_weights(messages) if for_hubs else messages).repartition(
                    self.n_tasks, *_PARTITION_KEYS
                )
            )
            joined = parts.filter(node_filter).join(
                totals.hint("merge"), _PARTITION_KEYS, "left"
            )
            best_per_part = (
                joined.withColumn("best", best).groupBy(*_PARTITION_KEYS).agg(*min_aggs)
            )
            best_per_node = (
                best_per_part.groupBy("node").agg(*min_aggs)
                if for_hubs
                else best_per_part
            )
            return best_per_node.select("node", "degree", "n_parts", "best.community")

        return (
            select_moves(False).union(select_moves(True))
            if self.has_hubs
            else select_moves(False)
        )


def _optimize_modularity(
    links: DataFrame, total_weight: int, level: int, tolerance: float
) -> tuple[DataFrame, float]:
    """Move nodes until a full pass (two sweeps) raises modularity by less than ``tolerance``.

    Returns the staged nodes with their ``community``, and the total modularity gain.
    """
    degrees = links.groupBy(col("source").alias("node")).agg(
        F.sum("weight").alias("degree"),
        ceil(F.count("*") / LINKS_PER_PART).alias("n_parts"),
    )
    nodes = stage_to_parquet(degrees.withColumn("community", col("node")))
    gain = 0.0
    graph = _Graph.of(links, nodes, total_weight)
    with cached(graph.links):
        for sweep in count():
            with cached(graph.parts(nodes)) as parts:
                if sweep and sweep % 2 == 0:
                    previous_gain, gain = gain, graph.modularity_gain(parts)
                    if gain - previous_gain < tolerance:
                        return nodes, gain
                nodes = staged_after(graph.move(parts, level, sweep), nodes)


def _symmetrize_edges(edges: DataFrame) -> DataFrame:
    return edges.union(edges.select("target", "source", "weight"))


def _contract_edges(edges: DataFrame, members: DataFrame) -> DataFrame:
    """Replace each endpoint with its community and sum the weights per undirected pair."""
    endpoints = ("source", "target")
    for endpoint in endpoints:
        mapping = members.select(col("node").alias(endpoint), "community")
        edges = (
            join_skewed(edges, mapping, [endpoint])
            .drop(endpoint)
            .withColumnRenamed("community", endpoint)
        )
    pairs = edges.groupBy(
        least(*endpoints).alias("source"), greatest(*endpoints).alias("target")
    )
    return pairs.agg(F.sum("weight").alias("weight"))


def find_communities(
    edges: DataFrame, tolerance: float = 0.005
) -> tuple[DataFrame, DataFrame]:
    """Return ``(node, community)`` and the weighted links between and within communities.

    The graph is contracted and optimized again until the modularity gain is below ``tolerance``.
    """
    if tolerance <= 0:
        raise ValueError("tolerance must be positive")
    staged_edges = stage_to_parquet(edges)
    links = _symmetrize_edges(staged_edges)
    total_weight = links.agg(F.sum("weight")).first()[0]
    members = links.select("source", "source").toDF("node", "community").distinct()
    levels = count()
    gain = tolerance if total_weight else 0.0
    while gain >= tolerance:
        nodes, gain = _optimize_modularity(links, total_weight, next(levels), tolerance)
        if gain > 0:
            assignments = nodes.select("node", "community")
            relabeled = join_skewed(
                members.toDF("member", "node"), assignments, ["node"]
            ).drop("node")
            members = staged_after(relabeled.toDF("node", "community"), members)
            staged_edges = staged_after(
                _contract_edges(staged_edges, assignments), staged_edges
            )
            links = _symmetrize_edges(staged_edges)
        release(nodes)
    return members, links.groupBy("source", "target").agg(
        F.sum("weight").alias("weight")
    )


def retweet_communities(
    posts: DataFrame, word_scores: Lookup, n_tags: int = 5
) -> DataFrame:
    """Return one summary row per community, identified by its lowest ``user_id``.

    ``internal_share`` is the share of the retweets made or received by its members that stay within
    the community. ``top_tags`` are the tags used by the most members, and ``n_posts`` and
    ``mean_score`` cover their English posts; both exclude retweets, which would only reflect viral
    content.
    """
    members, links = find_communities(retweet_edges(posts))
    sizes = members.groupBy("community").agg(
        F.min("node").alias("community_id"), F.count("*").alias("n_accounts")
    )
    internal_weight = F.sum(
        when(col("source") == col("target"), col("weight")).otherwise(0)
    )
    cohesion = links.groupBy(col("source").alias("community")).agg(
        (internal_weight / F.sum("weight")).alias("internal_share")
    )
    original_posts = deduplicate_posts(
        posts, "user_id", "text", "lang", where=~col("is_retweet")
    )
    accounts = members.withColumnRenamed("node", "user_id")

    user_tags = original_posts.select(
        "user_id", explode(distinct_hashtags("text")).alias("tag")
    ).distinct()
    user_counts = (
        join_skewed(user_tags, accounts, ["user_id"])
        .groupBy("community", "tag")
        .count()
    )
    tags = (
        top_per_group(user_counts, ["community"], [desc("count"), "tag"], n_tags)
        .groupBy("community")
        .agg(sort_array(collect_list(struct("rank", "tag")))["tag"].alias("top_tags"))
    )
    user_scores = scoring.aggregate_scores(
        scoring.with_tokens(original_posts.filter(has_text_in())),
        word_scores,
        "user_id",
    )
    community_scores = scoring.merge_score_aggregates(
        user_scores.join(accounts, "user_id"), "community"
    )
    summary = sizes.join(cohesion, "community").join(tags, "community", "left")
    return summary.join(community_scores, "community", "left").select(
        "community_id",
        "n_accounts",
        "internal_share",
        coalesce("top_tags", array()).alias("top_tags"),
        coalesce("n_posts", lit(0)).alias("n_posts"),
        "mean_score",
    )
