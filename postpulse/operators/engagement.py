"""Sentiment metrics for trending hashtags and retweeted posts."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    coalesce,
    col,
    count,
    explode,
    lit,
    try_divide,
    when,
)

from postpulse.functions import text
from postpulse.functions.numbers import polarity
from postpulse.functions.times import floor_time
from postpulse.operators import hashtags, scoring
from postpulse.operators.posts import (
    deduplicate_posts,
    has_text_in,
    is_original_english_post,
)
from postpulse.operators.retweets import filter_retweets_with_counts
from postpulse.plans.joins import Lookup
from postpulse.plans.medians import exact_medians
from postpulse.plans.windows import panes_to_windows, windows_to_panes
from postpulse.plans.workspace import materialize_checkpoint
from postpulse.settings import HASHTAG_LEADERBOARD, Leaderboard


def trending_sentiment(
    posts: DataFrame, words: Lookup, board: Leaderboard = HASHTAG_LEADERBOARD
) -> DataFrame:
    """Return the hashtag leaderboard with the count and mean score of each entry's English posts.

    A post counts once per tag, and only for tags ranked in a window that contains the post.
    """
    top_tags = materialize_checkpoint(hashtags.top_hashtags(posts, board))
    keys = ["pane_start", "tag"]
    trending = Lookup(
        windows_to_panes(top_tags, board.window).select(*keys).distinct(), keys
    )
    post_tags = hashtags.prefilter_tagged_posts(posts.filter(has_text_in())).select(
        floor_time("created_at", board.window.pane).alias("pane_start"),
        explode(array_distinct(text.hashtags("text"))).alias("tag"),
        "text",
    )
    panes = scoring.aggregate_scores(
        scoring.with_tokens(trending.attach(post_tags, "semi")), words, *keys
    )
    scores = scoring.merge_score_aggregates(
        panes_to_windows(panes, board.window), "window_end", "tag"
    )
    return top_tags.join(scores, ["window_end", "tag"], "left").select(
        *top_tags.columns, coalesce("n_posts", lit(0)).alias("n_scored"), "mean_score"
    )


def retweets_by_polarity(posts: DataFrame, words: Lookup) -> DataFrame:
    """Summarize by polarity how many English posts are retweeted and their peak retweet counts."""
    originals = deduplicate_posts(posts, "text", where=is_original_english_post())
    peaks = (
        filter_retweets_with_counts(posts)
        .groupBy(col("original_post_id").alias("post_id"))
        .agg(F.max("retweet_count").alias("peak"))
    )
    counts = materialize_checkpoint(
        scoring.score_posts(originals, words, "post_id")
        .join(peaks, "post_id", "left")
        .groupBy(polarity(col("score")).alias("polarity"), "peak")
        .agg(count("*").alias("n"))
    )
    n_retweeted = F.sum(when(col("peak").isNotNull(), col("n")).otherwise(0))
    peak_sum = F.sum(col("peak").cast("double") * col("n"))
    totals = counts.groupBy("polarity").agg(
        F.sum("n").alias("n_posts"),
        n_retweeted.alias("n_retweeted"),
        try_divide(peak_sum, n_retweeted).alias("mean_peak"),
    )
    medians = exact_medians(counts, "polarity", "peak", weight="n")
    return totals.join(medians, "polarity", "left").withColumnRenamed(
        "median", "median_peak"
    )
