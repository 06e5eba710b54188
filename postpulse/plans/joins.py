"""Join strategies for skewed keys."""

from collections.abc import Sequence
from copy import copy

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    broadcast,
    coalesce,
    col,
    count,
    explode,
    lit,
    octet_length,
    sequence,
    spark_partition_id,
    struct,
)
from pyspark.sql.types import ArrayType, BinaryType, DataType, StringType, StructType

from postpulse.plans.rows import evaluate_once
from postpulse.plans.workspace import materialize_checkpoint

BROADCAST_LIMIT_SETTING = "spark.postpulse.maxBroadcastBytes"
DEFAULT_BROADCAST_LIMIT = 64 * 1024 * 1024
SALT_BUCKETS = 32
# A single task can process this many narrow rows in a few seconds.
MAX_ROWS_PER_KEY = 1_000_000
_SLOT_BYTES = 8


def _estimate_size_bytes(value: Column, data_type: DataType) -> Column:
    """Estimate a value's size in a row: one fixed-width slot plus any variable-length data."""
    slot = lit(_SLOT_BYTES).cast("bigint")
    if isinstance(data_type, StructType):
        return sum(
            (_estimate_size_bytes(value[f.name], f.dataType) for f in data_type.fields),
            slot,
        )
    if isinstance(data_type, ArrayType):
        element_type = data_type.elementType
        array_bytes = aggregate(
            value, slot, lambda acc, x: acc + _estimate_size_bytes(x, element_type)
        )
        return slot + coalesce(array_bytes, lit(0))
    if isinstance(data_type, (StringType, BinaryType)):
        return slot + coalesce(octet_length(value), lit(0))
    return slot


def get_broadcast_limit(spark: SparkSession) -> int:
    """Return the maximum in-memory size of a broadcast table, in bytes."""
    return int(spark.conf.get(BROADCAST_LIMIT_SETTING, str(DEFAULT_BROADCAST_LIMIT)))


class Lookup:
    """A lookup table that is materialized and sized once, then joined to large DataFrames.

    Tables up to ``spark.postpulse.maxBroadcastBytes`` are broadcast to avoid a shuffle. Larger
    tables use a salted sort-merge join that spreads each key over ``salts`` partitions. Both
    strategies support streaming. The table is replicated once per salt, so batch jobs that join it
    repeatedly should pass ``salts=1`` and leave skew to adaptive query execution (AQE).
    """

    def __init__(
        self, table: DataFrame, key: Sequence[str], salts: int = SALT_BUCKETS
    ) -> None:
        self.key = list(key)
        self.salts = salts
        self.values = [name for name in table.columns if name not in self.key]
        self.table = materialize_checkpoint(table)
        row_bytes = _estimate_size_bytes(struct(*table.columns), table.schema)
        self.n_rows, n_bytes = self.table.agg(count("*"), F.sum(row_bytes)).first()
        self.is_small = (n_bytes or 0) <= get_broadcast_limit(table.sparkSession)

    def renamed(self, **renames: str) -> "Lookup":
        """Return a copy with renamed columns, so it can be joined to the same DataFrame again."""
        lookup = copy(self)
        lookup.table = self.table.withColumnsRenamed(renames)
        lookup.key = [renames.get(name, name) for name in self.key]
        lookup.values = [renames.get(name, name) for name in self.values]
        return lookup

    def with_values(self, table: DataFrame) -> "Lookup":
        """Return a copy backed by ``table``, reusing the existing size estimate.

        ``table`` must have the same keys, and values no wider than the current ones.
        """
        lookup = copy(self)
        lookup.table = table
        lookup.values = [name for name in table.columns if name not in self.key]
        return lookup

    def attach(self, df: DataFrame, how: str = "left") -> DataFrame:
        """Join ``df`` on the lookup key with a ``left``, ``inner``, ``semi`` or ``anti`` join."""
        if self.is_small:
            return df.join(broadcast(self.table), self.key, how)
        # The table is replicated for every salt, so salt assignment can't affect the result.
        salted = df.withColumn("_salt", spark_partition_id() % self.salts + 1)
        replicated = self.table.withColumn(
            "_salt", explode(sequence(lit(1), lit(self.salts)))
        )
        return salted.join(replicated.hint("merge"), [*self.key, "_salt"], how).drop(
            "_salt"
        )


def has_hot_key(
    df: DataFrame, key: Sequence[str], max_rows: int = MAX_ROWS_PER_KEY
) -> bool:
    """Return whether any key has more than ``max_rows`` rows."""
    return not df.groupBy(*key).count().filter(col("count") > max_rows).isEmpty()


def join_skewed(
    skewed_df: DataFrame, lookup_df: DataFrame, key: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join a possibly skewed DataFrame to a table that scales with it but has few rows per key.

    AQE splits a skewed join partition across several tasks, but only if both sides read directly
    from a shuffle and the next operator doesn't rely on the join's output partitioning.
    Regenerating the key columns before and after the join satisfies both conditions.
    """
    return evaluate_once(
        skewed_df.join(evaluate_once(lookup_df, *key), list(key), how), *key
    )


def with_group_total(
    df: DataFrame, group_cols: Sequence[str], value_col: str, output_col: str
) -> DataFrame:
    """Add each group's sum of ``value_col`` to its rows, without moving a group to a single task."""
    return join_skewed(
        df, df.groupBy(*group_cols).agg(F.sum(value_col).alias(output_col)), group_cols
    )
