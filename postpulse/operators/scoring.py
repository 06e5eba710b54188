"""Lexicon-based sentiment scoring of posts.

A post's score is the sum of its tokens' word scores divided by the token count. Matching is exact
and case-sensitive; unknown and empty tokens score zero but count towards the denominator.

Tokens are joined to the word table map-side and partially aggregated per post before any shuffle.
Neither texts nor tokens are shuffled, so common words do not become hot keys.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count_if,
    explode,
    get,
    greatest,
    lit,
    posexplode_outer,
    sequence,
    size,
    spark_partition_id,
    when,
    xxhash64,
)

from postpulse.functions import text
from postpulse.functions.numbers import snap_to_zero
from postpulse.plans.joins import Lookup

NEGATIONS = ("not", "no", "never")
DELIVERY_KEY = ("post_id", "received_at")


def build_word_lookup(word_scores: DataFrame) -> Lookup:
    """Build a lookup from ``word`` to ``score``."""
    return Lookup(word_scores.select("word", "score"), ["word"])


def with_tokens(posts: DataFrame, tokens: Column | None = None) -> DataFrame:
    """Add ``tokens`` and their count ``n_tokens``, using the standard tokenizer by default."""
    tokenized = posts.withColumn(
        "tokens", text.tokens("text") if tokens is None else tokens
    )
    return tokenized.withColumn("n_tokens", size("tokens"))


def _explode_tokens(tokenized: DataFrame) -> DataFrame:
    # A non-outer explode would add a filter on the array, tokenizing every text twice.
    tokens = tokenized.select("*", posexplode_outer("tokens").alias("position", "word"))
    return tokens.withColumn("is_first", coalesce("position", lit(0)) == 0)


def score_tokens(tokenized: DataFrame, word_lookup: Lookup) -> DataFrame:
    """Explode ``with_tokens`` output into token rows with ``position``, ``word`` and lookup columns.

    ``is_first`` flags one row per post; a post without tokens gets one row with a null word.
    """
    return word_lookup.attach(_explode_tokens(tokenized))


def aggregate_scores(
    tokenized: DataFrame, word_lookup: Lookup, *group_cols: str, **extra_aggs: Column
) -> DataFrame:
    """Compute ``n_posts``, ``mean_score`` and ``extra_aggs`` per group of ``with_tokens`` rows.

    The mean over posts is linear in their token scores, so it needs no per-post aggregation and
    runs as a single aggregation on a stream.
    """
    n_posts = count_if("is_first")
    score_sum = F.sum(coalesce("score", lit(0.0)) / col("n_tokens"))
    return (
        score_tokens(tokenized, word_lookup)
        .groupBy(*group_cols)
        .agg(
            n_posts.alias("n_posts"),
            snap_to_zero(score_sum / n_posts).alias("mean_score"),
            *(aggregate.alias(name) for name, aggregate in extra_aggs.items()),
        )
    )


def merge_score_aggregates(aggregates: DataFrame, *group_cols: str) -> DataFrame:
    """Roll up ``aggregate_scores`` rows into coarser groups, weighting each by its post count."""
    n_posts = F.sum("n_posts")
    mean_score = snap_to_zero(F.sum(col("mean_score") * col("n_posts")) / n_posts)
    return aggregates.groupBy(*group_cols).agg(
        n_posts.alias("n_posts"), mean_score.alias("mean_score")
    )


def _explode_tokens_with_keys(
    posts: DataFrame, tokens: Column | None = None
) -> DataFrame:
    """Explode tokens, adding the text ``digest`` and input ``partition`` so they survive a join."""
    key_exprs = {"digest": xxhash64("text"), "partition": spark_partition_id()}
    return _explode_tokens(with_tokens(posts, tokens).withColumns(key_exprs))


def _mean_per_post(
    tokens: DataFrame, columns: Sequence[str], score_cols: Sequence[str]
) -> DataFrame:
    """Aggregate tokens to one row per input post, with ``columns`` and the means of ``score_cols``.

    Rows are keyed by delivery and text hash rather than by a generated id, which could change on a
    task retry. Exact duplicates share a group and are re-expanded afterwards; the input partition
    is part of the key, so that a single task doesn't have to expand a heavily duplicated row.
    """
    group_cols = dict.fromkeys(
        [*DELIVERY_KEY, "digest", "partition", "n_tokens", *columns]
    )
    score_sums = (
        tokens.filter(col("is_first") | coalesce(*score_cols).isNotNull())
        .groupBy(*group_cols)
        .agg(
            count_if("is_first").alias("copies"),
            *(F.sum(coalesce(name, lit(0.0))).alias(name) for name in score_cols),
        )
    )
    divisor = col("copies") * greatest("n_tokens", lit(1))
    expanded = score_sums.withColumn(
        "copy", explode(sequence(lit(1), col("copies").cast("int")))
    )
    return expanded.select(
        *columns,
        *(snap_to_zero(col(name) / divisor).alias(name) for name in score_cols),
    )


def score_posts(posts: DataFrame, word_lookup: Lookup, *columns: str) -> DataFrame:
    """Return ``columns`` and ``score`` for each input row, including duplicate deliveries.

    A lookup with several score columns produces one output column for each.
    """
    return _mean_per_post(
        word_lookup.attach(_explode_tokens_with_keys(posts)),
        columns,
        word_lookup.values,
    )


def score_posts_normalized(
    posts: DataFrame, word_lookup: Lookup, *columns: str
) -> DataFrame:
    """Return ``columns``, ``n_tokens`` and a ``score`` using case folding, word breaks and negation.

    A negation word scores zero and flips the sign of the next word's score.
    """
    previous_token = get("tokens", col("position") - 1)
    sign = when(col("word").isin(*NEGATIONS), 0).when(
        previous_token.isin(*NEGATIONS), -1
    )
    tokens = _explode_tokens_with_keys(posts, text.folded_words("text"))
    signed_tokens = word_lookup.attach(tokens.withColumn("sign", sign.otherwise(1)))
    scored_tokens = signed_tokens.withColumn("score", col("sign") * col("score"))
    return _mean_per_post(scored_tokens, [*columns, "n_tokens"], ["score"])
