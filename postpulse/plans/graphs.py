"""Graph algorithms implemented as iterative joins and aggregations over an edge table.

Adjacency lists are never collected, and lineage is truncated by staging to shared storage.
"""

from itertools import count

from pyspark.sql import DataFrame, GroupedData
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    explode,
    greatest,
    least,
    lit,
    when,
)

from postpulse.plans.joins import has_hot_key, join_skewed, with_group_total
from postpulse.plans.workspace import (
    release,
    stage_to_parquet,
    staged_after,
    drop_staged_columns,
)

_STEPS_PER_CHECKPOINT = 6
_EXTRAPOLATE_AT_CHECKPOINT = 2


def _min_neighbours(edges: DataFrame, node_col: str) -> DataFrame:
    return edges.groupBy(col("high").alias(node_col)).agg(F.min("low").alias("least"))


def _run_star_steps(edges: DataFrame) -> DataFrame:
    """Run one large-star step followed by one small-star step."""
    large_star = join_skewed(
        edges, _min_neighbours(edges, "low"), ["low"], "left"
    ).select("high", coalesce("least", "low").alias("low"))
    node = when(col("low") == col("least"), col("high")).otherwise(col("low"))
    return (
        join_skewed(large_star, _min_neighbours(large_star, "high"), ["high"])
        .select(node.alias("high"), col("least").alias("low"))
        .distinct()
    )


def _find_star_centres(edges: DataFrame) -> DataFrame:
    """Label each node with the minimum of itself and its neighbours.

    ``is_torn`` flags nodes that still belong to more than one star.
    """
    endpoints = edges.select(explode(array("high", "low")).alias("node"), "low")
    in_multiple_stars = F.min("low") != F.max("low")
    return endpoints.groupBy("node").agg(
        F.min("low").alias("component"), in_multiple_stars.alias("is_torn")
    )


def connected_components(edges: DataFrame) -> DataFrame:
    """Return ``(node, component)`` for ``(source, target)`` edges, ignoring self-loops.

    A component's ID is its minimum node. Each component is contracted to a star around that node,
    in a number of iterations that grows with the logarithm of its size (Kiveris et al.,
    "Connected Components in MapReduce and Beyond", 2014). The result is staged to Parquet.
    """
    undirected_edges = stage_to_parquet(
        edges.filter(col("source") != col("target")).select(
            greatest("source", "target").alias("high"),
            least("source", "target").alias("low"),
        )
    )
    centres = stage_to_parquet(_find_star_centres(undirected_edges))
    while not centres.filter("is_torn").isEmpty():
        undirected_edges = staged_after(
            _run_star_steps(undirected_edges), undirected_edges, centres
        )
        centres = stage_to_parquet(_find_star_centres(undirected_edges))
    release(undirected_edges)
    return drop_staged_columns(centres, "is_torn")


def _group_incoming_ranks(
    transitions: DataFrame, ranks: DataFrame, is_skewed: bool = True
) -> GroupedData:
    """Join each edge to its source's ``rank`` and group by target node."""
    source_ranks = ranks.withColumnRenamed("node", "source")
    if is_skewed:
        joined = join_skewed(transitions, source_ranks, ["source"], "left")
    else:
        joined = transitions.join(source_ranks, "source", "left")
    return joined.groupBy(col("target").alias("node"))


def _build_inner_graph(transitions: DataFrame, damping: float) -> DataFrame:
    """Build the subgraph of inner nodes, which have both incoming and outgoing edges.

    Only their ranks are interdependent. Each also gets a self-loop with a null ``share`` and a
    ``boost``: its own base rank plus the contributions of nodes without incoming edges, as a
    multiple of the base rank.
    """
    nodes_with_outgoing = transitions.select(col("source").alias("target")).distinct()
    nodes_with_incoming = transitions.select(
        col("target").alias("source"), lit(True).alias("is_inner")
    )
    edges_to_inner = join_skewed(transitions, nodes_with_outgoing, ["target"], "semi")
    flagged_edges = join_skewed(
        edges_to_inner, nodes_with_incoming.distinct(), ["source"], "left"
    )
    outer_share = F.sum(when(col("is_inner").isNull(), col("share")).otherwise(0.0))
    boosts = flagged_edges.groupBy("target").agg(
        (1 + damping * outer_share).alias("boost")
    )
    inner_edges = flagged_edges.filter("is_inner").select("source", "target", "share")
    return inner_edges.unionByName(
        boosts.withColumn("source", col("target")), allowMissingColumns=True
    )


def _solve_inner_ranks(
    inner_graph: DataFrame, damping: float, tolerance: float
) -> DataFrame:
    """Solve ``rank = boost + damping * incoming`` and return ``(node, rank)`` in base-rank units.

    Ranks scale linearly with ``base``, the multiplier applied to boosts. If one more iteration
    changes every rank by between ``min_delta`` and ``max_delta`` times its boost, the ranks are
    therefore bounded by the exact solutions for ``base - max_delta`` and ``base - min_delta``.
    The convergence check uses these bounds to guarantee the tolerance.

    Short cycles cause an error that decays by exactly ``damping`` per iteration. One extrapolation
    removes it and halves the iteration count (Haveliwala et al., "Computing PageRank using Power
    Extrapolation", 2003).
    """
    rank = col("rank")
    boost = col("boost")
    previous_rank = col("previous")
    incoming = damping * coalesce(F.sum(rank * col("share")), lit(0.0))
    # Self-loops propagate each node's previous ranks, which avoids a second join per iteration.
    state_aggs = [
        F.max(boost).alias("own_boost"),
        F.max(when(boost.isNotNull(), rank)).alias("previous"),
        F.max(when(boost.isNotNull(), col("start"))).alias("start"),
    ]
    ranks = (
        inner_graph.filter(boost.isNotNull())
        .select("source", "boost")
        .toDF("node", "rank")
    )
    is_skewed = has_hot_key(inner_graph, ["source"])
    base = 1 - damping
    staged_ranks = ranks
    for checkpoint_no in count(1):
        ranks = ranks.select("node", rank, rank.alias("start"))
        next_rank = (base * F.max(boost) + incoming).alias("rank")
        for _ in range(_STEPS_PER_CHECKPOINT):
            ranks = _group_incoming_ranks(inner_graph, ranks, is_skewed).agg(
                next_rank, *state_aggs
            )
        ranks = staged_ranks = staged_after(ranks, staged_ranks)
        delta = (rank - previous_rank) / col("own_boost")
        mean_delta = F.sum(rank - previous_rank) / F.sum("own_boost")
        delta_stats = ranks.agg(F.min(delta), F.max(delta), mean_delta).first()
        min_delta, max_delta, drift = (value or 0.0 for value in delta_stats)
        if max_delta - min_delta < tolerance * (base - max_delta):
            return ranks.select("node", (previous_rank / (base - drift)).alias("rank"))
        # With this base an iteration preserves the sum of ranks, so the sum need not converge.
        base -= drift
        if checkpoint_no == _EXTRAPOLATE_AT_CHECKPOINT:
            decay = damping**_STEPS_PER_CHECKPOINT
            ranks = ranks.withColumn(
                "rank", (rank - decay * col("start")) / (1 - decay)
            )


def page_rank(
    edges: DataFrame, damping: float = 0.85, tolerance: float = 1e-3
) -> DataFrame:
    """Compute PageRank over ``(source, target, weight)`` edges, within a relative ``tolerance``.

    Returns ``(node, rank)``. Dangling nodes distribute their rank uniformly. Since this and
    teleportation give every node the same base rank, ranks are computed as multiples of it and
    then normalized to sum to 1.
    """
    if not (0 < damping < 1 and tolerance > 0):
        raise ValueError(
            "damping must lie between 0 and 1, and tolerance must be positive"
        )
    transition_prob = (col("weight") / col("total")).alias("share")
    edges_with_totals = with_group_total(edges, ["source"], "weight", "total")
    transitions = stage_to_parquet(
        edges_with_totals.select("source", "target", transition_prob)
    )
    inner_ranks = _solve_inner_ranks(
        stage_to_parquet(_build_inner_graph(transitions, damping)), damping, tolerance
    )
    with_self_loops = transitions.union(
        transitions.select("source", "source", lit(0.0)).distinct()
    )
    incoming = F.sum(coalesce("rank", lit(1.0)) * col("share"))
    ranks = stage_to_parquet(
        _group_incoming_ranks(with_self_loops, inner_ranks).agg(
            (1 + damping * incoming).alias("rank")
        )
    )
    return ranks.withColumn("rank", col("rank") / ranks.agg(F.sum("rank")).scalar())
