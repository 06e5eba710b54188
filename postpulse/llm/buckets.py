"""Connect all similar pairs in each LSH bucket, without emitting pairs or collecting a bucket.

Buckets that share a centre (initially their minimum id) are grouped into a family, so a text is
shuffled once for all the bands that need it. Each pass splits a family into blocks, some of which
hold probe documents. A task verifies one tile (a probe block paired with another block) and returns
at most one edge per text.

A family is resolved once every document outside its main component has been a probe. This takes one
pass for all but the largest families, which continue without their probes and shrink quickly:

- A bucket stays unresolved only while its members belong to different components.
- An exact bound prunes documents with too many unique shingles to match anything.
- The probe budget grows with each pass.
"""

from itertools import count

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    explode,
    greatest,
    least,
    lit,
    sequence,
    struct,
    when,
)

from postpulse.llm.batches import make_group_function
from postpulse.llm.sampling import random_bits, uniform
from postpulse.llm.shared_shingles import shared_shingle_bounds
from postpulse.llm.similarity import SimilarityConfig
from postpulse.plans.graphs import connected_components
from postpulse.plans.joins import join_skewed
from postpulse.plans.workspace import release, stage_to_parquet, staged_after

# A document's weight is its shingle count. This minimum caps the number of documents per block.
_MIN_WEIGHT = 400
# Growth factor of the probe budget between passes. A family is resolved in the current pass if
# that takes at most this multiple of the budget.
_PROBE_GROWTH = 4
_LINKS_SCHEMA = "source bigint, target bigint"


def with_components(df: DataFrame, components_df: DataFrame) -> DataFrame:
    """Add the ``component`` of each ``id``, defaulting to the id itself if it has no edges."""
    joined_df = df.drop("component").join(
        components_df.toDF("id", "component"), "id", "left"
    )
    return joined_df.withColumn("component", coalesce("component", "id"))


def _build_bucket_groups(members_df: DataFrame) -> DataFrame:
    """Return a row per family and document, with the ``main`` component and weight outside it."""
    weight = greatest(F.max("size"), lit(_MIN_WEIGHT)).alias("weight")
    documents_df = members_df.groupBy("centre", "component", "id").agg(weight)
    component_stats_df = documents_df.groupBy("centre", "component").agg(
        F.sum("weight").alias("weight"), F.count("*").alias("n")
    )
    main_component = F.max(struct("weight", "component", "n"))
    family_stats_df = component_stats_df.groupBy("centre").agg(
        main_component.alias("main"),
        (F.sum("weight") - main_component["weight"]).alias("stray_weight"),
        (F.sum("n") - main_component["n"]).alias("n_strays"),
    )
    return join_skewed(documents_df, family_stats_df.filter("n_strays > 0"), ["centre"])


def _with_probe_flags(families: DataFrame, probe_weight: int, seed: int) -> DataFrame:
    """Flag probe documents (``is_probe``) and families that need another pass (``goes_on``)."""
    needs_next_pass = col("stray_weight") > _PROBE_GROWTH * probe_weight
    is_outside_main = col("component") != col("main.component")
    is_sampled = is_outside_main & (
        uniform(seed, "id") * col("stray_weight") < probe_weight
    )
    is_probe = when(
        needs_next_pass, is_sampled | (col("id") == col("centre"))
    ).otherwise(is_outside_main)
    family_probe_weight = when(needs_next_pass, probe_weight).otherwise(
        col("stray_weight")
    )
    return families.withColumns(
        {
            "goes_on": needs_next_pass,
            "is_probe": is_probe,
            "probe_weight": family_probe_weight,
        }
    )


def _tiles(
    families: DataFrame, texts: DataFrame, block_weight: float, seed: int
) -> DataFrame:
    """Replicate each text to every block pair (``low``, ``high``) that needs to compare it."""

    def count_blocks(weight: Column, n_documents: Column) -> Column:
        return least(ceil(weight / block_weight), n_documents)

    n_outside_main, is_probe, block, other_block = map(
        col, ("n_strays", "is_probe", "block", "other")
    )
    n_probe_blocks = count_blocks(col("probe_weight"), n_outside_main)
    n_other_blocks = count_blocks(
        col("main.weight") + col("stray_weight") - col("probe_weight"),
        col("main.n") + when(col("goes_on"), n_outside_main).otherwise(0),
    )
    salt = random_bits(63, seed, "id", "centre")
    assigned_block = when(is_probe, salt % n_probe_blocks).otherwise(
        n_probe_blocks + salt % n_other_blocks
    )
    n_candidate_blocks = n_probe_blocks + when(is_probe, n_other_blocks).otherwise(0)
    return (
        families.withColumn("block", assigned_block)
        .join(texts, "id")
        .withColumn("other", explode(sequence(lit(0), n_candidate_blocks - 1)))
        .filter(other_block != block)
        .withColumns(
            {"low": least(block, other_block), "high": greatest(block, other_block)}
        )
        .select("centre", "low", "high", "component", "text")
    )


def _get_unresolved_buckets(
    members_df: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Return members that could still connect two components, with their bucket's new ``centre``.

    ``shared`` is an upper bound on a member's shingle overlap with any member of another component.
    The centre has the highest bound for its size, making it the most likely match for the others.
    """
    size, max_overlap = col("size"), col("shared")
    margin = 100 * max_overlap - similarity.min_percent * (size - max_overlap)
    members_df = members_df.select("bucket", "id", size, max_overlap, "component")
    members_df = members_df.filter(
        similarity.is_reached(max_overlap, size + max_overlap)
    )
    buckets_df = members_df.groupBy("bucket").agg(
        (F.min("component") != F.max("component")).alias("is_open"),
        F.min(struct((-margin).alias("deficit"), "id"))["id"].alias("centre"),
        F.min(size).alias("least_size"),
    )
    can_reach_threshold = similarity.is_reached(max_overlap, size + col("least_size"))
    candidates_df = join_skewed(
        members_df, buckets_df.filter("is_open"), ["bucket"]
    ).filter(can_reach_threshold)
    return candidates_df.select(*members_df.columns, "centre")


def _prune_members(
    members_df: DataFrame, texts: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Recompute the ``shared`` bound, drop members that cannot match and stage the result."""
    documents_df = members_df.groupBy("id", "component").agg(
        F.max("size").alias("size")
    )
    n_shingles = documents_df.agg(F.sum("size")).first()[0]
    if n_shingles is None:
        return members_df
    shingle_words = similarity.shingle_words
    bounds_df = shared_shingle_bounds(
        documents_df.join(texts, "id"), shingle_words, n_shingles
    )
    joined_df = members_df.join(bounds_df.toDF("id", "bound"), "id")
    tightened_df = joined_df.withColumn("shared", least("shared", "bound"))
    return staged_after(_get_unresolved_buckets(tightened_df, similarity), members_df)


def find_connected_components(
    members_df: DataFrame,
    texts: DataFrame,
    known_edges_df: DataFrame,
    similarity: SimilarityConfig,
) -> DataFrame:
    """Return ``(node, component)`` for ids connected by known edges or similar pairs in a bucket.

    ``members_df`` has the columns ``bucket``, ``id``, ``size`` (of the shingle set) and ``centre``
    (the bucket's minimum id). ``texts`` has the ``id`` and ``text`` of each member.
    """
    n_partitions = int(members_df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    texts = stage_to_parquet(texts)
    components_df = known_edges_df
    members_df = members_df.withColumns({"shared": col("size"), "component": col("id")})
    for pass_no in count():
        probe_weight = similarity.block_shingles * _PROBE_GROWTH**pass_no
        families = stage_to_parquet(
            _with_probe_flags(_build_bucket_groups(members_df), probe_weight, pass_no)
        )
        total_weight, needs_next_pass = families.agg(
            F.sum("weight"), F.max("goes_on")
        ).first()
        # For small workloads, shrink blocks to one partition's share so that every task has work.
        block_weight = min(
            similarity.block_shingles, (total_weight or 1) / n_partitions
        )
        tiles = _tiles(families, texts, block_weight, pass_no).groupBy(
            "centre", "low", "high"
        )
        edges_df = stage_to_parquet(
            tiles.applyInArrow(make_group_function(similarity.links), _LINKS_SCHEMA)
        )
        previous_components_df = components_df
        components_df = connected_components(edges_df.union(components_df))
        release(previous_components_df, edges_df)
        if needs_next_pass:
            pending_df = families.filter(col("goes_on") & ~col("is_probe"))
            remaining_df = with_components(
                members_df.join(pending_df, ["centre", "id"], "semi"), components_df
            )
            members_df = staged_after(
                _get_unresolved_buckets(remaining_df, similarity), members_df
            )
            texts = staged_after(
                texts.join(members_df.select("id").distinct(), "id", "semi"), texts
            )
            members_df = _prune_members(members_df, texts, similarity)
        release(families)
        if not needs_next_pass or members_df.isEmpty():
            release(members_df, texts)
            return components_df
