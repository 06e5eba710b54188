"""DataFrame helpers for building query plans."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array, inline_outer, lit, struct
from pyspark.sql.types import StructType


def empty_dataframe(spark: SparkSession, schema: str) -> DataFrame:
    """Create a DataFrame that the optimizer knows is empty, so it can prune joins and unions."""
    fields = StructType.fromDDL(schema).fields
    null_cols = [lit(None).cast(field.dataType).alias(field.name) for field in fields]
    return spark.range(1).select(*null_cols).limit(0)


def repartition_across_cores(df: DataFrame, *key: str) -> DataFrame:
    """Repartition a small but compute-heavy DataFrame by ``key`` across all cores.

    Adaptive query execution sizes partitions by bytes and would coalesce it into a single task.
    """
    return df.repartition(df.sparkSession.sparkContext.defaultParallelism, *key)


def evaluate_once(df: DataFrame, *columns: str) -> DataFrame:
    """Add an optimization barrier so that expensive ``columns`` are evaluated only once.

    Predicate pushdown inlines projected expressions into the filter, which reruns a parser for
    every reference to its result. Filters on a generator's output are not pushed below it.
    """
    other_cols = [name for name in df.columns if name not in columns]
    return df.select(*other_cols, inline_outer(array(struct(*columns)))).select(
        *df.columns
    )
