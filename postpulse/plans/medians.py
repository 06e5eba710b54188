"""Exact medians of groups that are too large for one task.

Spark's ``median`` collects all distinct values of a group in one buffer. This module uses bucket
counts to narrow each group to the candidates around its median, and sorts only those.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, floor, lit, percentile_approx, size, when

from postpulse.plans.joins import MAX_ROWS_PER_KEY, Lookup, has_hot_key
from postpulse.plans.workspace import stage_to_parquet

_BUCKETS = 64


def _find_median_rows(counts: DataFrame, group_col: str, order_col: str) -> DataFrame:
    """Return the one or two rows that contain each group's median, weighting rows by ``n``.

    ``n_below`` and ``n_above`` count the values dropped on either side; adding them back as
    weights preserves the median's position.
    """
    group_window = Window.partitionBy(group_col)
    cumulative_counts = counts.withColumns(
        {
            "total": F.sum("n").over(group_window),
            "through": F.sum("n").over(group_window.orderBy(order_col)),
        }
    )
    total = col("total")
    running_total = col("through")
    n_preceding = running_total - col("n")
    lower_pos = floor((total + 1) / 2)
    upper_pos = floor(total / 2) + 1
    return cumulative_counts.filter(
        (running_total >= lower_pos) & (n_preceding < upper_pos)
    ).select(
        *counts.columns,
        when(n_preceding < lower_pos, n_preceding).otherwise(0).alias("n_below"),
        when(running_total >= upper_pos, total - running_total)
        .otherwise(0)
        .alias("n_above"),
    )


def _narrow_median_candidates(counts: DataFrame, group_col: str) -> DataFrame:
    """Reduce value counts to far fewer distinct values while preserving each group's median.

    Values are bucketed by approximate quantiles. Those outside the median buckets are clamped to
    the minimum or maximum value inside them, which leaves the median unchanged.
    """
    quantiles = [i / _BUCKETS for i in range(1, _BUCKETS)]
    boundaries = counts.groupBy(group_col).agg(
        percentile_approx("value", quantiles).alias("cuts")
    )
    bucket = size(F.filter("cuts", lambda boundary: boundary < col("value")))
    bucketed = (
        Lookup(boundaries, [group_col])
        .attach(counts, "inner")
        .withColumn("bucket", bucket)
    )
    bucket_stats = bucketed.groupBy(group_col, "bucket").agg(
        F.sum("n").alias("n"), F.min("value").alias("low"), F.max("value").alias("high")
    )
    median_buckets = Lookup(
        _find_median_rows(bucket_stats, group_col, "bucket").drop("n"),
        [group_col, "bucket"],
    )
    n_below = when(col("value") == col("low"), col("n_below")).otherwise(0)
    n_above = when(col("value") == col("high"), col("n_above")).otherwise(0)
    candidates = median_buckets.attach(bucketed, "inner")
    return candidates.select(
        group_col, "value", (col("n") + n_below + n_above).alias("n")
    )


def exact_medians(
    df: DataFrame,
    group_col: str,
    value_col: str,
    weight: str | None = None,
    max_sorted: int = MAX_ROWS_PER_KEY,
) -> DataFrame:
    """Return each group's exact ``median``, ignoring nulls; even counts average the middle two.

    ``weight`` optionally names a column of frequency weights. No task sorts more than
    ``max_sorted`` values of one group.
    """
    if max_sorted < 2:
        raise ValueError("a median can depend on two values")
    counts = stage_to_parquet(
        df.dropna(subset=[group_col, value_col])
        .groupBy(group_col, col(value_col).cast("double").alias("value"))
        .agg(F.sum(weight or lit(1)).alias("n"))
    )
    while has_hot_key(counts, [group_col], max_sorted):
        counts = stage_to_parquet(_narrow_median_candidates(counts, group_col))
    return (
        _find_median_rows(counts, group_col, "value")
        .groupBy(group_col)
        .agg(avg("value").alias("median"))
    )
