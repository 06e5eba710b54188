"""Filtering and deduplication of posts.

Each row of the post table is one delivery. The feed may deliver a post several times; rows with the
same ``post_id`` and ``received_at`` are exact duplicates.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, struct, when

from postpulse.functions.geometry import in_box
from postpulse.functions.numbers import POLARITIES
from postpulse.plans.ranking import first_per_group
from postpulse.settings import ENGLISH, MAINLAND_BOUNDS, BoundingBox


def has_text_in(lang: str = ENGLISH) -> Column:
    """Check that a post has text and exactly this language code; language is never inferred."""
    return (col("lang") == lang) & col("text").isNotNull()


def is_original_english_post() -> Column:
    """Check that a post has English text and is not a retweet."""
    return has_text_in(ENGLISH) & ~col("is_retweet")


def is_mappable(lang: str = ENGLISH, bounds: BoundingBox = MAINLAND_BOUNDS) -> Column:
    """Check that a post has text in ``lang`` and is located within ``bounds``."""
    return has_text_in(lang) & in_box(col("lat"), col("lon"), bounds)


def filter_mappable_posts(
    posts: DataFrame, lang: str = ENGLISH, bounds: BoundingBox = MAINLAND_BOUNDS
) -> DataFrame:
    """Return the posts eligible for the sentiment map."""
    return posts.filter(is_mappable(lang, bounds))


def deduplicate_posts(
    posts: DataFrame, *columns: Column | str, where: Column | None = None
) -> DataFrame:
    """Return ``post_id``, ``received_at`` and ``columns`` from each post's earliest delivery.

    With ``where``, a post is kept only if its earliest delivery matches the predicate. Non-matching
    rows still take part in deduplication, but their payload is set to null before the shuffle.
    """
    payload = struct(*columns) if where is None else when(where, struct(*columns))
    deliveries = posts.select("post_id", "received_at", payload.alias("content"))
    earliest = first_per_group(deliveries, ["post_id"], ["received_at"])
    return earliest.filter(col("content").isNotNull()).select(
        "post_id", "received_at", "content.*"
    )


def get_labelled_posts(
    posts: DataFrame, labels: DataFrame, where: Column | None = None
) -> DataFrame:
    """Return deduplicated posts with ``text``, a polarity ``label`` and the ``held_out`` flag."""
    polarity_labels = labels.filter(col("label").isin(*POLARITIES))
    has_text = col("text").isNotNull()
    deduplicated = deduplicate_posts(
        posts, "text", where=has_text if where is None else has_text & where
    )
    return deduplicated.join(polarity_labels, "post_id")
