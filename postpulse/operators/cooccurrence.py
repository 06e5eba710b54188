"""Hashtag co-occurrence counts and topic grouping by connected components."""

from fractions import Fraction

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    col,
    collect_list,
    count,
    create_map,
    explode,
    lit,
    sequence,
    sha2,
    size,
    sort_array,
)

from postpulse.functions.text import distinct_hashtags
from postpulse.operators.posts import deduplicate_posts
from postpulse.plans.graphs import connected_components
from postpulse.plans.joins import join_skewed, with_group_total
from postpulse.plans.rows import repartition_across_cores
from postpulse.plans.workspace import stage_to_parquet

BLOCK_TAGS = 128


def _tag_sets(posts: DataFrame) -> DataFrame:
    """Return ``(tags, n)``: each distinct tag set and its number of original posts."""
    is_tagged_original = ~col("is_retweet") & col("text").contains("#")
    tags = distinct_hashtags("text").alias("tags")
    tagged = deduplicate_posts(posts, tags, where=is_tagged_original)
    return tagged.groupBy("tags").agg(count("*").alias("n"))


def _sum_per_pair(pairs: DataFrame) -> DataFrame:
    return pairs.groupBy("tag_a", "tag_b").agg(F.sum("n").alias("n"))


def _generate_pairs(
    tag_sets: DataFrame, heads: Column | str, tails: Column | str
) -> DataFrame:
    pairs = tag_sets.withColumn("tag_a", explode(heads)).withColumn(
        "tag_b", explode(tails)
    )
    return pairs.filter(col("tag_a") < col("tag_b")).select("tag_a", "tag_b", "n")


def _long_set_pairs(
    tag_sets: DataFrame, short_pairs: DataFrame, min_posts: int, block_tags: int
) -> DataFrame:
    """Return ``(tag_a, tag_b, n)`` for pairs in long tag sets that could reach ``min_posts``.

    Tags that occur in at least ``min_posts`` long posts are paired in blocks distributed across
    tasks. Any other pair can only be frequent if it also occurs in a short post, so it is looked up
    in ``short_pairs``. This avoids quadratic work for spam posts with thousands of tags.
    """
    keyed_sets = tag_sets.withColumn("set_id", sha2(array_join("tags", " "), 256))
    members = keyed_sets.select("set_id", "n", explode("tags").alias("tag"))
    members = stage_to_parquet(with_group_total(members, ["tag"], "n", "n_long"))
    is_frequent = col("n_long") >= min_posts
    blocks = (
        members.filter(is_frequent)
        .groupBy("set_id", "n")
        .agg(sort_array(collect_list("tag")).alias("tags"))
        .withColumn("start", explode(sequence(lit(1), size("tags"), lit(block_tags))))
    )
    frequent_tag_pairs = _generate_pairs(
        repartition_across_cores(blocks, "set_id", "start"),
        heads=F.slice("tags", "start", block_tags),
        tails=F.slice("tags", "start", size("tags")),
    )
    endpoints = explode(create_map("tag_a", "tag_b", "tag_b", "tag_a")).alias(
        "tag", "partner"
    )
    candidate_pairs = short_pairs.select("tag_a", "tag_b", endpoints)
    partners = members.select("set_id", col("tag").alias("partner"))
    matched_pairs = (
        join_skewed(candidate_pairs, members.filter(~is_frequent), ["tag"])
        .join(partners, ["set_id", "partner"], "semi")
        .select("set_id", "tag_a", "tag_b", "n")
        .distinct()
    )
    return frequent_tag_pairs.union(matched_pairs.drop("set_id"))


def tag_pairs(
    posts: DataFrame, min_posts: int = 2, block_tags: int = BLOCK_TAGS
) -> DataFrame:
    """Return tag pairs that co-occur in at least ``min_posts`` posts, with their Jaccard index.

    Posts are deduplicated and retweets are excluded. Pairs are generated once per distinct tag set,
    and only sets of up to ``block_tags`` tags are expanded directly, so hot tags, duplicate texts
    and very long texts don't multiply the work.
    """
    tag_sets = stage_to_parquet(_tag_sets(posts))
    frequent_tags = stage_to_parquet(
        tag_sets.select(explode("tags").alias("tag"), "n")
        .groupBy("tag")
        .agg(F.sum("n").alias("n_posts"))
        .filter(col("n_posts") >= min_posts)
    )
    is_long = size("tags") > block_tags
    pairs = _sum_per_pair(_generate_pairs(tag_sets.filter(~is_long), "tags", "tags"))
    if not tag_sets.filter(is_long).isEmpty():
        pairs = stage_to_parquet(pairs)
        long_pairs = _long_set_pairs(
            tag_sets.filter(is_long), pairs, min_posts, block_tags
        )
        pairs = _sum_per_pair(pairs.union(long_pairs))
    pairs = pairs.filter(col("n") >= min_posts).withColumnRenamed("n", "n_both")
    pairs = join_skewed(pairs, frequent_tags.toDF("tag_a", "n_a"), ["tag_a"])
    pairs = join_skewed(pairs, frequent_tags.toDF("tag_b", "n_b"), ["tag_b"])
    jaccard = col("n_both") / (col("n_a") + col("n_b") - col("n_both"))
    return pairs.select(
        "tag_a", "tag_b", "n_both", "n_a", "n_b", jaccard.alias("jaccard")
    )


def topic_groups(
    pairs: DataFrame, min_jaccard: Fraction = Fraction(1, 10)
) -> DataFrame:
    """Group tags into connected components, using pairs that reach ``min_jaccard`` as edges.

    Each group is labelled with its first tag.
    """
    union_size = col("n_a") + col("n_b") - col("n_both")
    is_similar = (
        col("n_both") * min_jaccard.denominator >= union_size * min_jaccard.numerator
    )
    edges = stage_to_parquet(
        pairs.filter(is_similar).select("tag_a", "tag_b").toDF("source", "target")
    )
    degrees = (
        edges.select(explode(array("source", "target")).alias("tag"))
        .groupBy("tag")
        .agg(count("*").alias("n_links"))
    )
    components = connected_components(edges).toDF("tag", "group_tag")
    sizes = components.groupBy("group_tag").agg(count("*").alias("group_size"))
    return join_skewed(components.join(degrees, "tag"), sizes, ["group_tag"]).select(
        "tag", "group_tag", "group_size", "n_links"
    )
