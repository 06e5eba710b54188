"""Top-k selection, per group and overall.

Spark rewrites a rank filter as a limit that every task applies before the shuffle (for ``k`` up
to ``spark.sql.optimizer.windowGroupLimitThreshold``), so each task shuffles at most ``k`` rows
per group, regardless of the group's size.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, dense_rank, spark_partition_id

Order = Sequence[Column | str]


def top_per_group(
    df: DataFrame, group_cols: Sequence[str], order_by: Order, k: int
) -> DataFrame:
    """Return the top ``k`` rows of each group, with a 1-based ``rank`` column."""
    rank = F.row_number().over(Window.partitionBy(*group_cols).orderBy(*order_by))
    return df.withColumn("rank", rank).filter(col("rank") <= k)


def top_overall(df: DataFrame, order_by: Order, k: int) -> DataFrame:
    """Return the top ``k`` rows overall, with a 1-based ``rank`` column."""
    top_k = df.orderBy(*order_by).limit(k)
    return top_k.withColumn("rank", F.row_number().over(Window.orderBy(*order_by)))


def first_per_group(
    df: DataFrame, group_cols: Sequence[str], order_by: Order
) -> DataFrame:
    """Return the first row of each group."""
    row_number = F.row_number().over(Window.partitionBy(*group_cols).orderBy(*order_by))
    return df.withColumn("_place", row_number).filter(col("_place") == 1).drop("_place")


def top_distinct_per_group(
    df: DataFrame, group_cols: Sequence[str], order_by: Order, k: int
) -> DataFrame:
    """Return the top ``k`` distinct rows per group. Only identical rows may tie on ``order_by``.

    Deduplicating first would shuffle nearly every row. Instead, each input partition keeps its
    local top ``k`` values, and only those are deduplicated and ranked.
    """
    partition_window = Window.partitionBy(*group_cols, "_partition").orderBy(*order_by)
    candidates = (
        df.withColumn("_partition", spark_partition_id())
        .withColumn("_place", dense_rank().over(partition_window))
        .filter(col("_place") <= k)
    )
    return top_per_group(
        candidates.select(*df.columns).distinct(), group_cols, order_by, k
    )
