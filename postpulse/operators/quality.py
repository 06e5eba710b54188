"""Data quality metrics for the post filters and the sentiment lexicon."""

from itertools import product

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    desc,
    lit,
    lower,
    struct,
    try_divide,
    when,
)

from postpulse.functions.geometry import in_box
from postpulse.functions.numbers import POLARITIES, polarity
from postpulse.functions.times import floor_time
from postpulse.operators import scoring
from postpulse.operators.hashtags import language_code
from postpulse.operators.posts import get_labelled_posts
from postpulse.operators.regions import RegionIndex
from postpulse.plans.joins import Lookup
from postpulse.plans.ranking import top_overall
from postpulse.settings import ENGLISH, HOME_COUNTRY, HOUR, MAINLAND_BOUNDS


def compute_filter_funnel(posts: DataFrame, state_index: RegionIndex) -> DataFrame:
    """Count hourly deliveries by outcome: kept for the state map, or the first filter failed."""
    lat, lon = col("lat"), col("lon")
    drop_reason = (
        when(lat.isNull() | lon.isNull(), "no_location")
        .when(~in_box(lat, lon, MAINLAND_BOUNDS), "outside_box")
        .when(~col("lang").eqNullSafe(ENGLISH), "not_english")
        .when(col("text").isNull(), "no_text")
    )
    # Null out the latitude of rejected rows so they skip the point-in-polygon test.
    flagged = posts.select(
        floor_time("created_at", HOUR).alias("hour_start"),
        drop_reason.alias("dropped"),
        when(drop_reason.isNull(), lat).alias("lat"),
        "lon",
    )
    region_outcome = (
        when(col("region_id").isNull(), "no_shape")
        .when(col("country") != HOME_COUNTRY, "foreign")
        .when(col("state_code").isNull(), "no_code")
        .otherwise("kept")
    )
    counts = (
        state_index.locate(flagged)
        .groupBy("hour_start", coalesce("dropped", region_outcome).alias("outcome"))
        .agg(count("*").alias("n_rows"))
    )
    hourly_total = F.sum("n_rows").over(Window.partitionBy("hour_start"))
    return counts.withColumn("share", col("n_rows") / hourly_total)


def _with_lower_case_score(df: DataFrame, word_lookup: Lookup) -> DataFrame:
    """Add ``lower_case_score`` for each word that has no case-sensitive ``score``."""
    lowercased = df.withColumn("lowered", when(col("score").isNull(), lower("word")))
    return word_lookup.renamed(word="lowered", score="lower_case_score").attach(
        lowercased
    )


def compute_lexicon_coverage(posts: DataFrame, word_lookup: Lookup) -> DataFrame:
    """Compute lexicon token coverage per language, including misses due to case sensitivity."""
    text_posts = posts.filter(col("text").isNotNull()).withColumn(
        "lang", language_code()
    )
    tokens = scoring.score_tokens(scoring.with_tokens(text_posts), word_lookup)
    count_exprs = {
        "n_posts": count_if("is_first"),
        "n_tokens": count("*"),
        "n_empty": count_if(col("word") == ""),
        "n_known": count("score"),
        "n_case_misses": count("lower_case_score"),
    }
    delivery_counts = (
        _with_lower_case_score(tokens, word_lookup)
        .groupBy(*scoring.DELIVERY_KEY, "lang")
        .agg(*(expr.alias(name) for name, expr in count_exprs.items()))
    )
    n_unmatched = when(col("n_known") == 0, col("n_posts")).otherwise(0)
    return delivery_counts.groupBy("lang").agg(
        *(F.sum(name).alias(name) for name in count_exprs),
        F.sum(n_unmatched).alias("n_unmatched_posts"),
        (F.sum("n_known") / F.sum("n_tokens")).alias("coverage"),
    )


def top_unknown_words(
    posts: DataFrame, word_lookup: Lookup, top_n: int = 1000
) -> DataFrame:
    """Return the most frequent out-of-vocabulary words as candidates for the lexicon."""
    tokens = scoring.score_tokens(scoring.with_tokens(posts), word_lookup)
    counts = (
        tokens.filter(col("score").isNull() & (col("word") != ""))
        .groupBy("word")
        .agg(count("*").alias("n"), count_distinct("user_id").alias("n_users"))
    )
    top_words = top_overall(counts, [desc("n"), "word"], top_n).withColumn(
        "score", lit(None)
    )
    return _with_lower_case_score(top_words, word_lookup).select(
        "rank", "word", "n", "n_users", "lower_case_score"
    )


def compute_label_confusion_matrix(
    posts: DataFrame, labels: DataFrame, word_lookup: Lookup
) -> DataFrame:
    """Return the zero-filled 3x3 confusion matrix of human labels against lexicon predictions."""
    scored = scoring.score_posts(
        get_labelled_posts(posts, labels), word_lookup, "label"
    )
    predictions = scored.select("label", polarity(col("score")), lit(1))
    zero_counts = [
        struct(*map(lit, (*pair, 0))) for pair in product(POLARITIES, repeat=2)
    ]
    counts = (
        predictions.union(posts.sparkSession.tvf.inline(array(*zero_counts)))
        .toDF("label", "predicted", "n")
        .groupBy("label", "predicted")
        .agg(F.sum("n").alias("n_posts"))
    )
    label_total = F.sum("n_posts").over(Window.partitionBy("label"))
    return counts.withColumn("share_of_label", try_divide("n_posts", label_total))
