"""Partition a corpus into shards of nearly equal byte size using histogram sort.

Splitters come from exact counts rather than a sample. Each pass sums the bytes between candidate
boundaries across all partitions, and adds candidates only where a splitter is still outside the
tolerance (Kale and Krishnan, "A Comparison Based Parallel Sorting Algorithm", 1993). The passes
scan a table of keys and sizes, and the documents themselves are shuffled only once.
"""

from bisect import bisect_right
from collections import Counter
from collections.abc import Callable, Mapping
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    coalesce,
    col,
    count,
    get,
    lit,
    octet_length,
    row_number,
    shiftleft,
    split,
    when,
)

from postpulse.llm.batches import unique_column_name
from postpulse.llm.sampling import random_bits
from postpulse.llm.words import sizes_to_offsets
from postpulse.plans.workspace import release, stage_to_parquet

# The sort key is a text hash followed by an id hash, so identical texts sort next to each other.
_TEXT_BITS, _ID_BITS = 42, 21
_PROBES_PER_SPLITTER = 32


@dataclass(frozen=True)
class Sharding:
    """Sharding settings. A splitter may deviate by ``tolerance`` times the mean shard size.

    Rows are numbered and written in key ranges of at most ``cell_bytes``, one task per range.
    """

    n_shards: int = 16
    tolerance: float = 0.001
    cell_bytes: int = 1 << 30
    seed: int = 0

    def __post_init__(self) -> None:
        if self.n_shards < 1 or self.tolerance < 0 or self.cell_bytes < 1:
            raise ValueError(
                "n_shards and cell_bytes must be positive, and tolerance not negative"
            )


class _KeyRange(NamedTuple):
    """Statistics for the rows between two probes: min key, max key, total bytes and row count."""

    low: int
    high: int
    size: int
    n_rows: int

    @property
    def is_one_text(self) -> bool:
        return self.low >> _ID_BITS == self.high >> _ID_BITS

    def probes(self, n_parts: int) -> range:
        """Return evenly spaced split keys, on text boundaries if the range spans several texts."""
        unit = 1 if self.is_one_text else 1 << _ID_BITS
        first, last = self.low // unit, self.high // unit
        step = max(1, (last - first + 1) // n_parts)
        return range((first + step) * unit, self.high + 1, step * unit)


def text_size(text: str = "text") -> Column:
    """Return the UTF-8 byte length of a text (0 if null), plus one byte for a terminator."""
    return coalesce(octet_length(text), lit(0)).cast("bigint") + 1


def _array_literal(values: list[int]) -> Column:
    """Build an array literal from a single string to avoid one JVM call per element."""
    return split(lit(",".join(map(str, values or [0]))), ",").cast("array<bigint>")


def _find_range_index(key: Column, starts: list[int]) -> Column:
    """Binary search the sorted ``starts`` for the index of the last value <= ``key``."""
    bounds = _array_literal(starts)
    steps = [1 << bit for bit in reversed(range(len(starts).bit_length()))]

    def advance(idx: Column, step: Column) -> Column:
        return when(get(bounds, idx + step) <= key, idx + step).otherwise(idx)

    return aggregate(_array_literal(steps).cast("array<int>"), lit(0), advance)


def _compute_histogram(keys: DataFrame, probes: list[int]) -> list[_KeyRange]:
    """Return statistics for each non-empty key range, sorted by key."""
    grouped = keys.groupBy(_find_range_index(col("key"), probes).alias("cell"))
    stats = grouped.agg(F.min("key"), F.max("key"), F.sum("size"), count("*")).drop(
        "cell"
    )
    return sorted(_KeyRange(*row) for row in stats.collect())


def _refine_ranges(
    keys: DataFrame,
    ranges: list[_KeyRange],
    plan_splits: Callable[[list[_KeyRange]], Mapping[_KeyRange, int]],
) -> list[_KeyRange]:
    """Split ranges and recompute the histogram until no more splits are needed or possible."""
    while probes := [
        probe for r, n in plan_splits(ranges).items() for probe in r.probes(n)
    ]:
        ranges = _compute_histogram(keys, sorted([*probes, *(r.low for r in ranges)]))
    return ranges


def _plan_ranges(
    keys: DataFrame, config: Sharding
) -> tuple[list[_KeyRange], list[int]]:
    """Return key ranges that meet the splitter tolerance and task size limit, and their shards."""
    total_bytes, max_doc_bytes = keys.agg(F.sum("size"), F.max("size")).first()
    if total_bytes is None:
        return [], []
    targets = np.arange(1, config.n_shards) * (total_bytes / config.n_shards)
    tolerance_bytes = config.tolerance * total_bytes / config.n_shards
    n_tasks = int(keys.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    max_range_bytes = max(
        max_doc_bytes, min(config.cell_bytes, total_bytes // (2 * n_tasks))
    )

    def plan_boundary_splits(ranges: list[_KeyRange]) -> Counter[_KeyRange]:
        bounds = sizes_to_offsets([r.size for r in ranges])
        n_parts = Counter()
        for target, idx in zip(targets, np.searchsorted(bounds, targets, "right") - 1):
            # Split identical texts only if the error exceeds what a single document could cause.
            max_error = max(
                tolerance_bytes, max_doc_bytes / 2 if ranges[idx].is_one_text else 0
            )
            if min(target - bounds[idx], bounds[idx + 1] - target) > max_error:
                n_parts[ranges[idx]] += _PROBES_PER_SPLITTER
        return n_parts

    def plan_size_splits(ranges: list[_KeyRange]) -> dict[_KeyRange, int]:
        return {
            r: 4 * r.size // max_range_bytes for r in ranges if r.size > max_range_bytes
        }

    full_range = _KeyRange(0, (1 << _TEXT_BITS + _ID_BITS) - 1, total_bytes, 0)
    initial_probes = [0, *full_range.probes(_PROBES_PER_SPLITTER * config.n_shards)]
    coarse = _refine_ranges(
        keys, _compute_histogram(keys, initial_probes), plan_boundary_splits
    )
    bounds = sizes_to_offsets([r.size for r in coarse])
    shards = np.searchsorted(targets, (bounds[:-1] + bounds[1:]) / 2)
    # Splitting for task size never moves a splitter, so shards don't depend on the cluster config.
    ranges = _refine_ranges(keys, coarse, plan_size_splits)
    starts = [r.low for r in coarse]
    return ranges, [int(shards[bisect_right(starts, r.low) - 1]) for r in ranges]


def with_shards(
    docs: DataFrame,
    config: Sharding = Sharding(),
    text: str = "text",
    id_column: str = "doc_id",
) -> DataFrame:
    """Add ``shard`` and ``slot``, a contiguous 0-based index per shard, in seeded random order.

    Each shard boundary deviates from its target by at most the tolerance or half the largest
    document, as measured by ``text_size``. Identical texts share a shard unless that would violate
    this bound. Rows with the same text and id always share a shard, in consecutive slots.

    Null texts and ids are sharded like any other value. Very small inputs leave some shards empty.
    Other columns pass through, and an existing ``shard`` or ``slot`` is replaced.
    """
    text_hash = random_bits(_TEXT_BITS, config.seed, text)
    key = shiftleft(text_hash, _ID_BITS) + random_bits(_ID_BITS, config.seed, id_column)
    keys = stage_to_parquet(
        docs.select(key.alias("key"), text_size(text).alias("size"))
    )
    ranges, shards = _plan_ranges(keys, config)
    release(keys)
    slot_offsets = []
    row_counts = [0] * config.n_shards
    for key_range, shard in zip(ranges, shards):
        slot_offsets.append(row_counts[shard])
        row_counts[shard] += key_range.n_rows

    key_col = unique_column_name(docs, "key")
    range_col = unique_column_name(docs, "cell")
    range_idx = _find_range_index(col(key_col), [r.low for r in ranges])
    row_idx = (
        row_number().over(Window.partitionBy(range_col).orderBy(key_col, id_column)) - 1
    )
    output_columns = {
        "shard": get(_array_literal(shards), range_col).cast("int"),
        "slot": get(_array_literal(slot_offsets), range_col) + row_idx,
    }
    keyed = docs.withColumn(key_col, key).withColumn(range_col, range_idx)
    return keyed.withColumns(output_columns).drop(key_col, range_col)


def write_shards(
    docs: DataFrame, path: str, config: Sharding = Sharding(), **columns: str
) -> None:
    """Write ``with_shards`` output as Parquet partitioned by ``shard``. ``path`` must not exist."""
    sharded = with_shards(docs, config, **columns).sortWithinPartitions("shard", "slot")
    sharded.write.partitionBy("shard").parquet(path)
