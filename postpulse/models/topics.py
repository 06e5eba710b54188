"""Topic modeling of English posts, based on their words and excluding hashtags."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    col,
    collect_list,
    desc,
    posexplode,
    sort_array,
    struct,
    zip_with,
)

from postpulse.functions import text
from postpulse.functions.numbers import mean_score
from postpulse.functions.times import floor_time
from postpulse.models.mixture import fit_mixture, predict_topics
from postpulse.operators import scoring
from postpulse.operators.posts import deduplicate_posts, is_original_english_post
from postpulse.plans.joins import Lookup
from postpulse.plans.ranking import top_per_group
from postpulse.plans.workspace import stage_to_parquet
from postpulse.settings import HOUR


def post_topics(
    posts: DataFrame,
    word_scores: Lookup,
    n_topics: int = 20,
    n_words: int = 10,
    tolerance: float = 0.005,
) -> DataFrame:
    """Return ``(topic, words, hour_start, n_posts, mean_score)`` for original English posts.

    ``words`` lists a topic's most distinctive words. Posts that share no word with a differently
    worded post are reported under a null topic. For ``tolerance``, see ``fit_mixture``.
    """
    original_posts = deduplicate_posts(
        posts, "created_at", "text", where=is_original_english_post()
    )
    words = array_distinct(text.folded_words("text")).alias("words")
    tokenized = stage_to_parquet(original_posts.select("post_id", words))
    model = fit_mixture(tokenized, n_topics, tolerance)

    relevance = zip_with("uses", "weights", lambda count, weight: count * weight)
    candidates = model.select("word", posexplode(relevance).alias("place", "strength"))
    top_words = (
        top_per_group(candidates, ["place"], [desc("strength"), "word"], n_words)
        .groupBy((col("place") + 1).alias("topic"))
        .agg(sort_array(collect_list(struct("rank", "word")))["word"].alias("words"))
    )
    hourly_stats = (
        scoring.score_posts(original_posts, word_scores, "post_id", "created_at")
        .join(predict_topics(model, tokenized).hint("merge"), "post_id", "left")
        .groupBy("topic", floor_time("created_at", HOUR).alias("hour_start"))
        .agg(F.count("*").alias("n_posts"), mean_score("score"))
    )
    summary = hourly_stats.join(top_words, "topic", "left")
    return summary.select("topic", "words", "hour_start", "n_posts", "mean_score")
