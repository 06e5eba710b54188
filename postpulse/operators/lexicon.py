"""Parse a sentiment lexicon and compute one score per word.

A line describes one synonym set in tab-separated fields: part of speech, set id, positive score,
negative score, and terms such as ``good#1 fine#2``. The number is the rank of this sense among the
word's senses, 1 being the most common.
"""

from collections.abc import Callable
from itertools import count

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_insert,
    avg,
    coalesce,
    col,
    collect_list,
    element_at,
    get,
    lit,
    posexplode,
    sequence,
    size,
    sort_array,
    split,
    struct,
    substring_index,
    transform,
    when,
)

from postpulse.functions.numbers import is_finite, parse_decimal, snap_to_zero
from postpulse.plans.rows import evaluate_once, repartition_across_cores
from postpulse.plans.workspace import stage_to_parquet

# The parts of speech that count towards a word's score: noun, adjective, adverb and verb.
SCORED_CLASSES = ("n", "a", "r", "v")
SCORE_SCALE = 100

_TERM_PATTERN = r"[^# ]++#0*+[1-9]\d{0,2}+"
_TERM_LIST_PATTERN = rf"\A{_TERM_PATTERN}(?: {_TERM_PATTERN})*+\z"


def _parse(lines: DataFrame) -> DataFrame:
    """Split non-empty, non-comment lines into fields and add an ``is_valid`` flag."""
    entries = lines.filter((col("line") != "") & ~col("line").startswith("#"))
    fields = entries.withColumn("fields", split("line", "\t", 6)).select(
        "line_no",
        "line",
        get("fields", 0).alias("pos"),
        parse_decimal(get("fields", 2)).alias("positive"),
        parse_decimal(get("fields", 3)).alias("negative"),
        get("fields", 4).alias("terms"),
    )
    is_valid = (
        is_finite("positive")
        & is_finite("negative")
        & col("terms").rlike(_TERM_LIST_PATTERN)
    )
    parsed = evaluate_once(fields, "pos", "positive", "negative", "terms")
    return parsed.withColumn("is_valid", coalesce(is_valid, lit(False)))


def find_malformed_lines(lines: DataFrame) -> DataFrame:
    """Return ``(line_no, line)`` for non-empty, non-comment lines that fail validation."""
    return _parse(lines).filter(~col("is_valid")).select("line_no", "line")


def parse_senses(lines: DataFrame) -> DataFrame:
    """Return one row per term of each valid line, scored as positive minus negative."""
    terms = (
        _parse(lines)
        .filter("is_valid")
        .select("*", posexplode(split("terms", " ")).alias("place", "term"))
    )
    return terms.select(
        "line_no",
        (col("place") + 1).alias("term_no"),
        substring_index("term", "#", 1).alias("word"),
        "pos",
        substring_index("term", "#", -1).cast("int").alias("sense_rank"),
        (col("positive") - col("negative")).alias("score"),
    )


def _rank_weighted_sum(
    max_rank: Column, value_fn: Callable[[Column], Column]
) -> Column:
    """Return ``value_fn(1)/1 + value_fn(2)/2 + ...`` up to ``max_rank``."""
    ranks = sequence(lit(1), max_rank)
    return aggregate(ranks, lit(0.0), lambda acc, rank: acc + value_fn(rank) / rank)


def _harmonic_number(max_rank: Column) -> Column:
    return _rank_weighted_sum(max_rank, lambda _: lit(1.0))


def class_scores_in_file_order(word_senses: DataFrame) -> DataFrame:
    """Return ``(word, pos, senses, score)`` using the standard, line-order-dependent weighting.

    Each sense is inserted into its word's list at its rank, padding with zeros and shifting later
    entries right. The score is the mean of that list with weight ``1/i`` for position ``i``.
    """
    in_file_order = sort_array(
        collect_list(struct("line_no", "term_no", "sense_rank", "score"))
    )
    ranked_scores = aggregate(
        in_file_order,
        array().cast("array<double>"),
        lambda scores, sense: array_insert(scores, sense["sense_rank"], sense["score"]),
        lambda scores: transform(scores, lambda score: coalesce(score, lit(0.0))),
    )
    length = size("senses")
    weighted_sum = _rank_weighted_sum(length, lambda rank: element_at("senses", rank))
    return (
        repartition_across_cores(word_senses, "word")
        .groupBy("word", "pos")
        .agg(ranked_scores.alias("senses"))
        .withColumn("score", weighted_sum / _harmonic_number(length))
        .withColumn("score", snap_to_zero(col("score")))
    )


def class_scores_by_rank(word_senses: DataFrame) -> DataFrame:
    """Return ``(word, pos, score)``, weighting senses by ``1/rank`` regardless of line order."""
    sums = word_senses.groupBy("word", "pos").agg(
        F.sum(col("score") / col("sense_rank")).alias("weighted"),
        F.max("sense_rank").alias("last_rank"),
    )
    score = col("weighted") / _harmonic_number(col("last_rank"))
    return sums.select("word", "pos", snap_to_zero(score).alias("score"))


def compute_word_scores(lines: DataFrame, by_rank: bool = False) -> DataFrame:
    """Return ``(word, n_pos, score)``, averaged over parts of speech and scaled to [-100, 100]."""
    score_fn = class_scores_by_rank if by_rank else class_scores_in_file_order
    class_scores = score_fn(
        parse_senses(lines).filter(col("pos").isin(*SCORED_CLASSES))
    )
    return class_scores.groupBy("word").agg(
        F.count("*").cast("int").alias("n_pos"),
        snap_to_zero(SCORE_SCALE * avg("score")).alias("score"),
    )


def propagate_scores(lines: DataFrame, decay: float = 0.5) -> DataFrame:
    """Return ``(word, hops, score)``, scoring neutral words from their nearest scored synonyms.

    A word ``hops`` synonym edges from a scored word gets ``decay`` times the mean score of its
    synonyms that are one hop closer. The breadth-first search joins words through their shared
    lines, so only the edges between consecutive levels are ever generated.
    """
    hops = when(col("score") != 0, 0).alias("hops")
    words = compute_word_scores(lines).select("word", hops, "score")
    members = stage_to_parquet(
        parse_senses(lines).select("line_no", "word").distinct().join(words, "word")
    )
    for level in count(1):
        frontier = members.filter(col("hops") == level - 1)
        if frontier.isEmpty():
            break
        unvisited = members.filter(col("hops").isNull()).select("line_no", "word")
        synonym_scores = frontier.select(
            "line_no", col("word").alias("synonym"), "score"
        )
        updates = (
            unvisited.join(synonym_scores, "line_no")
            .select("word", "synonym", "score")
            .distinct()
            .groupBy("word")
            .agg(
                lit(level).alias("new_hops"), (decay * avg("score")).alias("new_score")
            )
        )
        members = stage_to_parquet(
            members.join(updates, "word", "left").select(
                "line_no",
                "word",
                coalesce("new_hops", "hops").alias("hops"),
                coalesce("new_score", "score").alias("score"),
            )
        )
    return members.select(
        "word", "hops", snap_to_zero(col("score")).alias("score")
    ).distinct()
