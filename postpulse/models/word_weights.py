"""Word scores learned from human ratings by ridge regression.

The normal equations are solved with the single-reduction variant of the preconditioned conjugate
gradient method (Chronopoulos and Gear, 1989). Both the posts and the weights stay in DataFrames,
and the Gram matrix is never materialized.

Convergence is slowed most by words that occur in only one distinct word set (``is_private``), since
they are perfectly collinear within that set. Their weights have a closed form, so they are
eliminated from the system before solving.
"""

import math

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_position,
    coalesce,
    col,
    count,
    count_if,
    explode,
    lit,
    sort_array,
)

from postpulse.functions import text
from postpulse.functions.numbers import POLARITIES
from postpulse.operators.posts import get_labelled_posts
from postpulse.plans.joins import Lookup
from postpulse.plans.workspace import cached, stage_to_parquet, staged_after

MAX_STEPS = 5_000

_SOLVER_STATE_COLUMNS = (
    "n_posts",
    "diagonal",
    "weight",
    "residual",
    "direction",
    "direction_image",
)


def _solve(
    features: DataFrame, words: Lookup, penalty: float, tolerance: float
) -> DataFrame:
    """Solve for each word's ``weight``, given its ``diagonal`` and initial ``residual``.

    Every eigenvalue of the system is at least ``penalty``, so the error in any weight is bounded by
    the residual norm divided by ``penalty``. Iteration stops once that is within ``tolerance``.
    """
    residual = col("residual")
    preconditioned = residual / (col("diagonal") + penalty)
    matvec = col("shared") + penalty * preconditioned
    post_sum = col("copies") * F.sum("probe").over(Window.partitionBy("post_id"))
    state = staged = words.table.withColumns(
        {name: lit(0.0) for name in _SOLVER_STATE_COLUMNS if name not in words.values}
    )
    prev_gamma, alpha = math.inf, 1.0
    for _ in range(MAX_STEPS):
        residual_lookup = words.with_values(
            state.select("word", preconditioned.alias("probe"))
        )
        gram_terms = residual_lookup.attach(features, "inner").select(
            "word", post_sum.alias("shared")
        )
        sums = [F.sum(name).alias(name) for name in (*_SOLVER_STATE_COLUMNS, "shared")]
        by_word = state.unionByName(gram_terms, allowMissingColumns=True).groupBy(
            "word"
        )
        state = staged = staged_after(by_word.agg(*sums), staged)
        gamma, delta, squared_residual = state.agg(
            F.sum(residual * preconditioned),
            F.sum(matvec * preconditioned),
            F.sum(residual * residual),
        ).first()
        if math.sqrt(squared_residual or 0.0) <= tolerance * penalty:
            return state
        beta = gamma / prev_gamma
        alpha = gamma / (delta - beta * gamma / alpha)
        prev_gamma = gamma
        direction = preconditioned + beta * col("direction")
        direction_image = matvec + beta * col("direction_image")
        state = state.select(
            "word",
            "n_posts",
            "diagonal",
            (col("weight") + alpha * direction).alias("weight"),
            (residual - alpha * direction_image).alias("residual"),
            direction.alias("direction"),
            direction_image.alias("direction_image"),
        )
    raise ArithmeticError(f"the word weights did not converge in {MAX_STEPS} steps")


def learn_word_weights(
    posts: DataFrame,
    labels: DataFrame,
    min_posts: int = 5,
    penalty: float = 10.0,
    tolerance: float = 0.009,
) -> DataFrame:
    """Return ``(word, n_posts, weight)`` for words in at least ``min_posts`` training posts.

    A post's prediction is the sum of the weights of its distinct words, and its target is its label
    encoded as -1, 0 or 1. The weights minimize the squared error plus ``penalty`` times their
    squared L2 norm.
    """
    if penalty <= 0 or tolerance <= 0:
        raise ValueError("penalty and tolerance must be positive")
    target = array_position(lit(list(POLARITIES)), col("label")) - 2.0
    # Collapse posts with the same word set into one row, keyed by the lowest post_id.
    word_sets = stage_to_parquet(
        get_labelled_posts(posts, labels.filter(~col("held_out")))
        .groupBy(sort_array(array_distinct(text.words("text"))).alias("words"))
        .agg(
            F.min("post_id").alias("post_id"),
            count("*").alias("copies"),
            F.sum(target).alias("target"),
        )
    )
    features = word_sets.select(
        "post_id", "copies", "target", explode("words").alias("word")
    )
    counts = features.groupBy("word").agg(
        F.sum("copies").alias("n_posts"), (count("*") == 1).alias("is_private")
    )
    vocabulary = Lookup(counts.filter(col("n_posts") >= min_posts), ["word"])
    # Words unique to a word set absorb part of its error, which is equivalent to down-weighting it.
    post_window = Window.partitionBy("post_id")
    copies = col("copies")
    shrinkage = penalty / (penalty + copies * count_if("is_private").over(post_window))
    scaled_columns = {"copies": shrinkage * copies, "target": shrinkage * col("target")}
    # Cache the features in post order so each iteration sums per post without a shuffle or a sort.
    with cached(
        vocabulary.attach(features, "inner").withColumns(scaled_columns)
    ) as features:
        shared_features = features.filter(~col("is_private"))
        equations = shared_features.groupBy("word", "n_posts").agg(
            F.sum(copies).alias("diagonal"), F.sum("target").alias("residual")
        )
        solved = _solve(
            shared_features, Lookup(equations, ["word"], salts=1), penalty, tolerance
        )
        error = col("target") - copies * F.sum(coalesce("weight", lit(0.0))).over(
            post_window
        )
        closed_form = (
            vocabulary.with_values(solved.select("word", "weight"))
            .attach(features)
            .withColumn("weight", error / penalty)
            .filter("is_private")
        )
        columns = ["word", "n_posts", "weight"]
        return staged_after(
            solved.select(columns).union(closed_form.select(columns)), solved, word_sets
        )
