"""Hashtag suggestions based on a post's words.

The model predicts a post's topic and suggests that topic's most frequent tags. Words are never
joined directly to tags, so the cost per post is O(words + tags) rather than O(words * tags).
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_remove,
    col,
    concat,
    count,
    desc,
    explode,
    lit,
    lower,
    sequence,
    size,
    split,
    transform,
)

from postpulse.functions import text
from postpulse.models.mixture import fit_mixture, predict_topics
from postpulse.plans.joins import Lookup
from postpulse.plans.ranking import top_overall, top_per_group
from postpulse.plans.workspace import stage_to_parquet
from postpulse.sources import writers

# Fallback topic for posts with no in-vocabulary words. It maps to the most frequent tags overall.
NO_TOPIC = 0


def _words() -> Column:
    tokens = split(lower(text.clean_text("text")), " ")
    return array_distinct(array_remove(tokens, "")).alias("words")


@dataclass(frozen=True)
class Suggester:
    """A hashtag recommender: per-topic weights in ``words``, ranked tags per topic in ``tags``."""

    words: DataFrame
    tags: DataFrame

    @classmethod
    def train(
        cls,
        posts: DataFrame,
        n_tags: int = 3,
        n_topics: int = 32,
        tolerance: float = 0.01,
    ) -> "Suggester":
        """Train on one row per post to suggest ``n_tags`` tags. Tags are also topic features."""
        tags = text.distinct_hashtags("text").alias("tags")
        parsed = stage_to_parquet(
            posts.filter(col("text").contains("#")).select("post_id", _words(), tags)
        )
        tagged = parsed.filter(size("tags") > 0)
        terms = concat("words", transform("tags", lambda tag: concat(lit("#"), tag)))
        model = fit_mixture(tagged.select(terms.alias("words")), n_topics, tolerance)
        word_weights = model.filter(~col("word").startswith("#")).drop("uses")

        post_tags = tagged.select("post_id", explode("tags").alias("tag"))
        top_tags = top_overall(
            post_tags.groupBy("tag").count(), [desc("count"), "tag"], n_tags
        )
        # Give the overall top tags a pseudocount below 1 in every topic, to fill any empty slots.
        all_topics = explode(sequence(lit(NO_TOPIC), lit(n_topics))).alias("topic")
        counts = (
            post_tags.join(predict_topics(word_weights, tagged), "post_id")
            .select("topic", "tag", lit(1.0).alias("n"))
            .union(top_tags.select(all_topics, "tag", 1 / (col("rank") + 1)))
            .groupBy("topic", "tag")
            .agg(F.sum("n").alias("n"))
        )
        return cls(
            word_weights,
            top_per_group(counts, ["topic"], [desc("n"), "tag"], n_tags).drop("n"),
        )

    def saved(self, model_dir: str) -> "Suggester":
        """Write the model to ``model_dir`` and return the stored copy."""
        word_weights = writers.write_table(self.words, model_dir, "words")
        return Suggester(
            word_weights, writers.write_table(self.tags, model_dir, "tags")
        )

    def suggest(self, posts: DataFrame) -> DataFrame:
        """Return ``(post_id, rank, tag)`` with the tags of each post's most likely topic."""
        topics = predict_topics(self.words, posts.select("post_id", _words()))
        assigned = (
            posts.select("post_id")
            .join(topics, "post_id", "left")
            .fillna(NO_TOPIC, ["topic"])
        )
        return (
            Lookup(self.tags, ["topic"])
            .attach(assigned, "inner")
            .select("post_id", "rank", "tag")
        )

    def hits(self, suggestions: DataFrame, posts: DataFrame) -> DataFrame:
        """Count tagged posts with a suggested tag, for the model and for a popularity baseline."""
        actual_tags = posts.select(
            "post_id", explode(text.distinct_hashtags("text")).alias("tag")
        )
        baseline_tags = Lookup(
            self.tags.filter(col("topic") == NO_TOPIC).drop("rank"), ["tag"]
        )
        per_post = (
            baseline_tags.attach(actual_tags)
            .join(suggestions, ["post_id", "tag"], "left")
            .groupBy("post_id")
            .agg(F.min("rank").alias("rank"), F.min("topic").alias("topic"))
        )
        return per_post.agg(
            count("*").alias("n_tested"),
            count("rank").alias("hits"),
            count("topic").alias("baseline_hits"),
        )
