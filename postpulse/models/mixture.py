"""A topic model for short texts, stored as a DataFrame to support any vocabulary size.

A post is too short to mix topics, so the model gives each post one: a mixture of unigrams, fitted
by expectation maximization (Nigam et al., "Text Classification from Labeled and Unlabeled Documents
using EM", 2000).

Word frequencies are heavily skewed. The most frequent words are broadcast, up to the size limit, so
they are weighted and aggregated map-side. Only occurrences of the remaining rare words are joined.
"""

import math
from contextlib import ExitStack

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_max,
    array_position,
    array_repeat,
    broadcast,
    coalesce,
    col,
    collect_list,
    count,
    explode,
    explode_outer,
    expr,
    lit,
    log,
    octet_length,
    rint,
    sort_array,
    sqrt,
    xxhash64,
    zip_with,
)

from postpulse.functions.json_values import nested_literal
from postpulse.models.beliefs import (
    compute_expected_counts,
    encode_documents,
    build_weight_matrix,
)
from postpulse.plans.joins import Lookup, get_broadcast_limit, join_skewed
from postpulse.plans.rows import empty_dataframe, repartition_across_cores
from postpulse.plans.workspace import release, staged_after

MAX_STEPS = 1_000
# Weights are quantized to multiples of this, so their sums don't depend on summation order.
_WEIGHT_UNIT = 2.0**-20
_MODEL_SCHEMA = "word string, uses array<double>, weights array<double>"


def _per_topic(template: str, n_topics: int) -> Column:
    """Build an array from a SQL template, substituting each topic index for ``{0}``."""
    return expr(f"array({', '.join(map(template.format, range(n_topics)))})")


def _topic_scores(n_topics: int) -> Column:
    """Sum the ``weights`` of a group of words into an array of per-topic scores, ``fit``."""
    return _per_topic("sum(weights[{0}])", n_topics).alias("fit")


def _find_rare_word_threshold(vocabulary: DataFrame, n_topics: int) -> int:
    """Return the lowest count such that all words with a higher ``n`` fit in a weight broadcast."""
    remaining_bytes = get_broadcast_limit(vocabulary.sparkSession)
    histogram = vocabulary.groupBy("n").agg(
        F.sum(octet_length("word") + 8 * (n_topics + 4))
    )
    for n, n_bytes in sorted(histogram.collect(), reverse=True):
        if (remaining_bytes := remaining_bytes - n_bytes) < 0:
            return n
    return 0


def _build_vocabulary(documents: DataFrame) -> DataFrame:
    """Return each word's document frequency ``n`` and length-normalized ``weight``, ``share``."""
    tokens = documents.withColumn("size", F.size("words")).withColumn(
        "word", explode("words")
    )
    return tokens.groupBy("word").agg(
        count("*").alias("n"),
        F.sum(1 / sqrt("size")).alias("weight"),
        F.sum(1 / col("size")).alias("share"),
    )


def _compute_scaling_factors(vocabulary: DataFrame) -> tuple[float, Column] | None:
    """Return the mean token weight and a word importance expression, or None if there are no words.

    Importance is the inverse document frequency, normalized to a mean of 1 over all tokens. It is
    discounted for rare words, down to zero for a word that occurs in only one document.
    """
    n = col("n")
    totals = vocabulary.agg(
        F.sum(n), F.sum("share"), F.sum("weight"), F.sum(n * log(n))
    )
    n_tokens, n_documents, total_weight, log_frequency_sum = totals.first()
    if n_tokens is None:
        return None
    log_corpus_size = math.log(n_documents + 1)
    idf = (log_corpus_size - log(n)) / (log_corpus_size - log_frequency_sum / n_tokens)
    return total_weight / n_tokens, idf * (n - 1) / (n + 1)


def _compute_word_weights(counts: DataFrame, topic_sizes: list[float]) -> DataFrame:
    """Compute per-topic word weights from the log ratio of observed to expected counts."""
    shares = nested_literal(
        [size / (sum(topic_sizes) or 1) for size in topic_sizes], "array<double>"
    )

    def compute_weight(observed: Column, share: Column) -> Column:
        log_ratio = log((observed + 1) / (col("total") * share + 1))
        return rint(col("importance") * log_ratio / _WEIGHT_UNIT) * _WEIGHT_UNIT

    weights = zip_with("uses", shares, compute_weight).alias("weights")
    return counts.filter(col("importance") > 0).select("word", "uses", weights)


def _with_rare_words(
    documents: DataFrame, rare_tokens: DataFrame | None, model: DataFrame, n_topics: int
) -> DataFrame:
    """Add each encoded document's ``rare`` words, if any, and their per-topic scores ``fit``."""
    # Converting consecutive null arrays to Arrow takes quadratic time, so use empty arrays instead.
    defaults = {
        "rare": array().cast("array<string>"),
        "fit": array().cast("array<double>"),
    }
    with_defaults = documents.withColumns(defaults)
    if rare_tokens is None:
        return with_defaults
    scores = (
        join_skewed(rare_tokens, model.select("word", "weights"), ["word"])
        .groupBy("wording")
        .agg(collect_list("word").alias("rare"), _topic_scores(n_topics))
    )
    has_other_words = F.size("others") > 0
    joined = documents.filter(has_other_words).join(
        scores.hint("merge"), "wording", "left"
    )
    filled = joined.withColumns(
        {name: coalesce(name, defaults[name]) for name in defaults}
    )
    return with_defaults.filter(~has_other_words).unionByName(filled)


def fit_mixture(texts: DataFrame, n_topics: int, tolerance: float) -> DataFrame:
    """Fit on rows of distinct ``words``; return ``(word, uses, weights)`` with per-topic arrays.

    Documents are deduplicated by word set, so that bots don't create topics, and each word is
    weighted by ``1 / sqrt(document length)``. Training stops when the relative change in log
    likelihood, measured against a single-topic model, is within ``tolerance``.
    """
    if n_topics < 1 or tolerance <= 0:
        raise ValueError("n_topics and tolerance must be positive")
    spark, n = texts.sparkSession, col("n")
    hashed = texts.select(xxhash64(sort_array("words")).alias("wording"), "words")
    deduplicated = staged_after(hashed.dropDuplicates(["wording"]))
    documents = deduplicated.filter(F.size("words") > 0)
    counts = staged_after(_build_vocabulary(documents))
    if (scaling_factors := _compute_scaling_factors(counts)) is None:
        release(deduplicated, counts)
        return empty_dataframe(spark, _MODEL_SCHEMA)
    mean_weight, importance = scaling_factors
    scale = col("importance") / mean_weight
    scaled_counts = _per_topic(f"importance / {mean_weight}d * uses[{{0}}]", n_topics)
    scaled_columns = {"uses": scaled_counts, "total": scale * col("weight")}

    rare_threshold = _find_rare_word_threshold(counts.filter(n > 1), n_topics)
    is_common = n > max(rare_threshold, 1)
    is_rare = n.between(2, rare_threshold)
    common_words = (
        counts.filter(is_common).select("word", "n").toArrow().sort_by("n")["word"]
    )
    with ExitStack() as cleanup:
        broadcast_words = spark.sparkContext.broadcast(common_words.combine_chunks())
        cleanup.callback(broadcast_words.destroy)
        documents = staged_after(
            repartition_across_cores(
                encode_documents(documents, broadcast_words), "wording"
            ),
            deduplicated,
        )
        cleanup.callback(release, documents)
        rare_tokens = None
        if rare_threshold:
            other_tokens = documents.select("wording", explode("others").alias("word"))
            rare_tokens = staged_after(
                join_skewed(other_tokens, counts.filter(is_rare), ["word"], "semi")
            )
            cleanup.callback(release, rare_tokens)
        rare_weights = counts.filter(is_rare).withColumn(
            "weights", array_repeat(lit(0.0), n_topics)
        )
        weight_matrix, previous_gain = None, math.nan
        for _ in range(MAX_STEPS):
            broadcast_weights = spark.sparkContext.broadcast(weight_matrix)
            enriched_documents = _with_rare_words(
                documents, rare_tokens, rare_weights, n_topics
            )
            expected_counts = (
                compute_expected_counts(
                    enriched_documents, broadcast_words, broadcast_weights, n_topics
                )
                .groupBy("word")
                .agg(_per_topic("sum(uses[{0}])", n_topics), F.sum("gain"))
                .toDF("word", "uses", "gain")
                .join(
                    counts.filter(n > 1).select("word", "n", "weight"), "word", "left"
                )
            )
            expected_counts = expected_counts.withColumn(
                "importance", importance
            ).withColumns(scaled_columns)
            counts = staged_after(expected_counts, counts)
            broadcast_weights.destroy()
            topic_sizes_expr = _per_topic("coalesce(sum(uses[{0}]), 0)", n_topics)
            topic_sizes, gain = counts.agg(topic_sizes_expr, F.sum("gain")).first()
            if math.isclose(
                gain, previous_gain, rel_tol=tolerance, abs_tol=_WEIGHT_UNIT
            ):
                return _compute_word_weights(counts, topic_sizes)
            common_weights, rare_weights = (
                _compute_word_weights(counts.filter(c), topic_sizes)
                for c in (is_common, is_rare)
            )
            weight_matrix, previous_gain = (
                build_weight_matrix(common_weights, broadcast_words.value, n_topics),
                gain,
            )
    raise ArithmeticError(f"the topics did not converge in {MAX_STEPS} steps")


def _with_weights(tokens: DataFrame, word_weights: Lookup, n_topics: int) -> DataFrame:
    """Inner join tokens to their ``weights``, broadcasting common words to avoid shuffling them."""
    if word_weights.is_small:
        return word_weights.attach(tokens, "inner")
    counts = tokens.groupBy("word").agg(count("*").alias("n"))
    matched_weights = staged_after(word_weights.table.join(counts, "word"))
    is_common = col("n") > _find_rare_word_threshold(matched_weights, n_topics)
    common_weights = broadcast(matched_weights.filter(is_common))
    rare_tokens = join_skewed(
        tokens.join(common_weights, "word", "anti"),
        matched_weights.filter(~is_common),
        ["word"],
    )
    return tokens.join(common_weights, "word").unionByName(rare_tokens)


def predict_topics(model: DataFrame, posts: DataFrame) -> DataFrame:
    """Return ``(post_id, topic)`` for posts with in-vocabulary ``words``. Topics are 1-based."""
    word_weights = Lookup(model.select("word", "weights"), ["word"])
    (n_topics,) = word_weights.table.select(F.size("weights")).first() or (1,)
    tokens = posts.select("post_id", explode_outer("words").alias("word"))
    scores = (
        _with_weights(tokens, word_weights, n_topics)
        .groupBy("post_id")
        .agg(_topic_scores(n_topics))
    )
    topic = array_position("fit", array_max("fit")).cast("int").alias("topic")
    return scores.select("post_id", topic)
