"""Mix sources to target weights, with a cap on how often a document is repeated.

Target sizes are computed by capped water-filling. Each source is repeated for a number of full
epochs, and the remainder is sampled from the documents with the lowest seeded hashes.
"""

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass
from fractions import Fraction
from itertools import cycle

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_repeat,
    broadcast,
    coalesce,
    col,
    explode,
    lit,
    regexp_count,
    shiftright,
)

from postpulse.llm.batches import unique_column_name
from postpulse.llm.sampling import random_bits
from postpulse.llm.words import WORD
from postpulse.plans.workspace import stage_to_parquet

Source = str | None
Weights = Mapping[Source, float]

# A source is a named subset of a corpus. This limit bounds the per-source broadcast tables.
MAX_SOURCES = 100_000
_HASH_BITS = 56
_BITS_PER_PASS = 8


def round_robin_weights(*pattern: float) -> Callable[[Sequence[Source]], Weights]:
    """Return a function assigning weights round-robin to sources in code point order, null last."""
    return lambda sources: dict(
        zip(sorted(sources, key=lambda s: (s is None, s)), cycle(pattern))
    )


def water_fill(
    sizes: Mapping[Source, int],
    weights: Weights,
    budget: Fraction,
    max_epochs: Fraction,
) -> dict[Source, Fraction]:
    """Allocate a budget by weight, capping each source at ``max_epochs`` times its size.

    The excess from capped sources is redistributed to the others in proportion to their weights.
    Sources without a weight get zero. If every source is capped, the remaining budget is unused.
    """
    if any(weight < 0 for weight in weights.values()):
        raise ValueError("weights must not be negative")
    active_weights = {
        source: Fraction(weights[source]) for source in sizes if weights.get(source)
    }
    targets = dict.fromkeys(sizes, Fraction(0))
    remaining_weight = sum(active_weights.values())
    # Sources reach their caps in this order, so a single pass is enough.
    for source in sorted(
        active_weights, key=lambda source: sizes[source] / active_weights[source]
    ):
        targets[source] = min(
            budget * active_weights[source] / remaining_weight,
            max_epochs * sizes[source],
        )
        budget -= targets[source]
        remaining_weight -= active_weights[source]
    return targets


def _build_source_lookup(
    spark: SparkSession, values: Mapping[Source, tuple], **fields: str
) -> DataFrame:
    """Build a broadcast lookup table with one ``plan`` struct per source."""
    types = {"source": "string", **fields}
    struct_type = pa.struct(
        {name: pa.type_for_alias(alias) for name, alias in types.items()}
    )
    plans = pa.array(
        [(source, *value) for source, value in values.items()], struct_type
    )
    return broadcast(spark.createDataFrame(pa.table({"plan": plans})))


def _find_sampling_thresholds(
    sizes: DataFrame, targets: Mapping[Source, int]
) -> dict[Source, int]:
    """Find, per source, the hash threshold below which the total size is closest to the target.

    Uses radix selection: each pass sums sizes by the next digit of the hash and narrows to the
    bucket where the running total reaches the target. This avoids sorting a source or moving it
    into a single task.
    """
    thresholds = {}
    pending = {source: (0, target) for source, target in targets.items() if target > 0}
    sample_hash = col("draw")
    size = col("size")
    shift = _HASH_BITS
    while pending:
        pending_lookup = _build_source_lookup(
            sizes.sparkSession, pending, prefix="int64", missing="int64"
        )
        preceding_size = (
            F.sum(size).over(Window.partitionBy("source").orderBy("prefix")) - size
        )
        boundary_buckets = (
            sizes.join(pending_lookup, col("source").eqNullSafe(col("plan.source")))
            .filter((shiftright(sample_hash, shift) == col("plan.prefix")) & (size > 0))
            .groupBy(
                "source",
                "plan.missing",
                shiftright(sample_hash, shift - _BITS_PER_PASS),
            )
            .agg(F.sum(size), F.min(sample_hash), F.max(sample_hash))
            .toDF("source", "missing", "prefix", "size", "low", "high")
            .withColumn("missing", col("missing") - preceding_size)
            .filter(col("missing").between(1, size))
            .collect()
        )
        pending = {
            b.source: (b.prefix, b.missing) for b in boundary_buckets if b.low != b.high
        }
        thresholds |= {
            b.source: b.low + (2 * b.missing >= b.size) for b in boundary_buckets
        }
        shift -= _BITS_PER_PASS
    return thresholds


def _repeats(plan: Column, sample_hash: Column) -> Column:
    return coalesce(plan["whole"] + (sample_hash < plan["cutoff"]).cast("int"), lit(0))


@dataclass(frozen=True)
class MixPlan:
    """A sampling plan giving the repeat count of each document in the corpus it was built for."""

    _sizes: DataFrame
    _plans: DataFrame
    _source: Column
    _draw: Column

    def report(self) -> DataFrame:
        """Return ``id``, ``source``, ``size``, ``source_size``, ``target`` and ``repeats`` per row."""
        plan = col("plan")
        joined = self._sizes.join(self._plans, col("source").eqNullSafe(plan["source"]))
        repeats = _repeats(plan, col("draw")).alias("repeats")
        return joined.select(
            "id", "source", "size", "plan.source_size", "plan.target", repeats
        )

    def apply(self, docs: DataFrame) -> DataFrame:
        """Emit each row the planned number of times, with the schema unchanged and no shuffle."""
        plan_col = unique_column_name(docs, "plan")
        copy_col = unique_column_name(docs, "copy")
        join_condition = self._source.eqNullSafe(col(plan_col)["source"])
        copies = array_repeat(lit(True), _repeats(col(plan_col), self._draw))
        joined = docs.join(self._plans.toDF(plan_col), join_condition)
        return joined.withColumn(copy_col, explode(copies)).drop(plan_col, copy_col)


def plan_mix(
    docs: DataFrame,
    weights: Weights | Callable[[Sequence[Source]], Weights],
    budget_share: float = 1.0,
    max_epochs: int = 3,
    seed: int = 0,
    source: str = "source",
    text: str = "text",
    id_column: str = "doc_id",
) -> MixPlan:
    """Plan a mix of ``budget_share`` times the corpus word count, in one pass over the texts.

    ``weights`` maps sources to weights, or is a function that builds that mapping from the sources
    found. Each source ends up within half a document of its target, and no document appears more
    than ``max_epochs`` times. The mix is deterministic for a ``seed``, regardless of partitioning.

    Null is treated as a regular source. Null or empty texts have size 0, and a source with only
    such texts is excluded. Rows with the same id and text get the same repeat count and act as one
    document of their combined size. Null ids are allowed, and empty input produces an empty mix.
    """
    if budget_share < 0 or max_epochs < 1:
        raise ValueError(
            "budget_share must not be negative, and max_epochs must be at least 1"
        )
    source_expr = col(source).cast("string")
    text_expr = col(text).cast("string")
    sample_hash = random_bits(_HASH_BITS, seed, id_column, text_expr)
    size = coalesce(regexp_count(text_expr, lit(WORD)), lit(0)).cast("bigint")
    doc_stats = docs.select(id_column, source_expr, size, sample_hash).toDF(
        "id", "source", "size", "draw"
    )
    sizes = stage_to_parquet(doc_stats)
    totals = dict(sizes.groupBy("source").sum("size").limit(MAX_SOURCES + 1).collect())
    if len(totals) > MAX_SOURCES:
        raise ValueError(f"there are more than {MAX_SOURCES} sources; group them first")
    weights = weights(list(totals)) if callable(weights) else weights
    budget = Fraction(budget_share) * sum(totals.values())
    targets = water_fill(totals, weights, budget, Fraction(max_epochs))
    epochs = {
        name: divmod(round(targets[name]), total or 1) for name, total in totals.items()
    }
    thresholds = _find_sampling_thresholds(
        sizes, {name: remainder for name, (_, remainder) in epochs.items()}
    )
    plans = {
        name: (totals[name], float(targets[name]), full_epochs, thresholds.get(name, 0))
        for name, (full_epochs, _) in epochs.items()
    }
    fields = {
        "source_size": "int64",
        "target": "double",
        "whole": "int32",
        "cutoff": "int64",
    }
    return MixPlan(
        sizes,
        _build_source_lookup(docs.sparkSession, plans, **fields),
        source_expr,
        sample_hash,
    )
