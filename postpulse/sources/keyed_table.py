"""Merge-on-read upserts on plain Parquet, for jobs that update a table incrementally.

Each batch writes only its changed rows to a separate folder. The folder is committed once Spark
writes its ``_SUCCESS`` marker, so a failed batch leaves the previous version readable and retries
are idempotent. Reads return each key's row from the latest batch that contains it.
"""

import re
from collections.abc import Sequence
from functools import reduce
from itertools import pairwise
from operator import or_
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, lit, shiftright
from pyspark.sql.types import StructType

from postpulse import files
from postpulse.plans.joins import Lookup
from postpulse.plans.ranking import first_per_group
from postpulse.plans.rows import empty_dataframe
from postpulse.sources.writers import SUCCESS_MARKER_OPTIONS

MAX_FOLDERS = 16
# Lookup keys are grouped into up to about 2**_CELL_BITS buckets and read in at most _MAX_RANGES ranges.
_CELL_BITS, _MAX_RANGES = 12, 16


class _BatchRange(NamedTuple):
    """The inclusive range of batch ids stored in one folder."""

    first: int
    last: int

    @property
    def length(self) -> int:
        return self.last - self.first + 1


def compute_covering_ranges(keys_df: DataFrame) -> list[tuple[int, int]]:
    """Return a few inclusive ranges that cover an integer column, split at its widest gaps."""
    (key_col,) = keys_df.columns
    bounds = F.min(key_col).alias("low"), F.max(key_col).alias("high")
    low, high = keys_df.agg(*bounds).first()
    if low is None:
        return []
    bucket = shiftright(key_col, max(0, (high - low).bit_length() - _CELL_BITS))
    buckets = sorted(
        keys_df.groupBy(bucket).agg(*bounds).select("low", "high").collect()
    )
    indices_by_gap = sorted(
        range(1, len(buckets)), key=lambda i: buckets[i - 1].high - buckets[i].low
    )
    split_points = [0, *sorted(indices_by_gap[: _MAX_RANGES - 1]), len(buckets)]
    return [
        (buckets[start].low, buckets[end - 1].high)
        for start, end in pairwise(split_points)
    ]


class KeyedTable:
    """A single-writer Parquet table with one row per non-null key.

    Set ``is_append_only`` if no key appears in more than one batch; reads are then a plain scan.
    Set ``has_distinct_batches`` if keys are unique within each batch; changes are then deduplicated
    only when they span multiple folders.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: str,
        key: Sequence[str],
        is_append_only: bool = False,
        has_distinct_batches: bool = False,
    ) -> None:
        self.spark = spark
        self.path = path
        self.key = list(key)
        self.is_append_only = is_append_only
        self.has_distinct_batches = has_distinct_batches
        self.schema = StructType.fromDDL(schema)
        self.columns = self.schema.fieldNames()
        self._file_schema = f"{schema}, _batch bigint, _removed boolean"
        self._own = files.ManagedFolders(spark)
        self._merged_away: list[_BatchRange] = []

    def next_batch_id(self) -> int:
        """Return the last committed batch id plus one, or 0 if no batch is committed."""
        folders = self._folders()
        return folders[-1].last + 1 if folders else 0

    def read(self, before: int | None = None) -> DataFrame:
        """Read the current snapshot, or the snapshot preceding batch ``before``.

        A batch that depends on existing rows passes its own id, so a retry doesn't read the
        previous attempt's output. Filters on key columns are pushed down to the Parquet scans.
        """
        return (
            self._latest(self._folders(before))
            .filter(~col("_removed"))
            .select(*self.columns)
        )

    def read_keys(self, keys_df: DataFrame, before: int | None = None) -> DataFrame:
        """Read the rows matching ``keys_df``, which must hold a single integer key column.

        Files are sorted by key, so row groups outside ``compute_covering_ranges`` are skipped. Ids
        increase over time, so a live batch scans little history even if it includes some old ids.
        """
        snapshot = self.read(before)
        if not self._folders(before):
            return snapshot
        (key_col,) = keys_df.columns
        key_lookup = Lookup(keys_df.distinct(), [key_col], salts=1)
        predicates = [
            col(key_col).between(*bounds)
            for bounds in compute_covering_ranges(key_lookup.table)
        ]
        return key_lookup.attach(
            snapshot.filter(reduce(or_, predicates, lit(False))), "semi"
        )

    def upsert(
        self, batch_id: int, df: DataFrame, removed: DataFrame | None = None
    ) -> None:
        """Commit one batch: upsert ``df`` and delete the keys in ``removed``, which must not be in ``df``."""
        self._merge_folders(self._folders(before=batch_id))
        changes = (
            df.select(*self.columns).to(self.schema).withColumn("_removed", lit(False))
        )
        # Sort upserts and tombstones separately so rows already in key order aren't sorted again.
        changes = changes.sortWithinPartitions(*self.key)
        if removed is not None:
            tombstones = removed.select(*self.key, lit(True).alias("_removed"))
            tombstones = tombstones.sortWithinPartitions(*self.key)
            changes = changes.unionByName(tombstones, allowMissingColumns=True)
        changes = changes.withColumn("_batch", lit(batch_id).cast("bigint"))
        self._write(changes, _BatchRange(batch_id, batch_id))

    def _location(self, batch_range: _BatchRange) -> str:
        return f"{self.path}/batches-{batch_range.first:010d}-{batch_range.last:010d}"

    def _write(self, changes: DataFrame, batch_range: _BatchRange) -> None:
        location = self._location(batch_range)
        self._own.create(location)
        changes.write.mode("overwrite").options(**SUCCESS_MARKER_OPTIONS).parquet(
            location
        )

    def _folders(self, before: int | None = None) -> list[_BatchRange]:
        """List the committed folders not superseded by compaction, oldest first."""
        markers = files.matching(self.spark, f"{self.path}/batches-*/_SUCCESS")
        matches = (re.search(r"(\d+)-(\d+)/_SUCCESS$", marker) for marker in markers)
        committed = [_BatchRange(int(match[1]), int(match[2])) for match in matches]
        folders: list[_BatchRange] = []
        for batch_range in sorted(committed, key=lambda r: (r.first, -r.last)):
            is_superseded = bool(folders) and batch_range.last <= folders[-1].last
            if not is_superseded and (before is None or batch_range.last < before):
                folders.append(batch_range)
        return folders

    def _latest(self, folders: Sequence[_BatchRange]) -> DataFrame:
        """Return the latest change per key. The oldest (largest) folder is anti-joined, not ranked."""
        if not folders:
            return empty_dataframe(self.spark, self._file_schema)
        reader = self.spark.read.schema(self._file_schema)
        if len(folders) == 1 or self.is_append_only:
            return reader.parquet(*map(self._location, folders))
        base = reader.parquet(self._location(folders[0]))
        deltas = reader.parquet(*map(self._location, folders[1:]))
        unchanged = base.join(deltas.select(*self.key), self.key, "left_anti")
        if self.has_distinct_batches and len(folders) == 2:
            return unchanged.unionByName(deltas)
        return unchanged.unionByName(
            first_per_group(deltas, self.key, [desc("_batch")])
        )

    def _merge_folders(self, folders: list[_BatchRange]) -> None:
        """Compact the newest folders into one to limit the folder count.

        A folder is compacted only once later folders cover at least as many batches, so each row is
        rewritten a logarithmic number of times. Superseded folders are retained for in-flight
        readers until the next compaction, which deletes those created in this run.
        """
        if len(folders) < MAX_FOLDERS:
            return
        for i, batch_range in enumerate(folders):
            if batch_range.length <= folders[-1].last - batch_range.last:
                compacted = self._latest(folders[i:]).repartitionByRange(*self.key)
                compacted = compacted.sortWithinPartitions(*self.key)
                self._write(compacted, _BatchRange(batch_range.first, folders[-1].last))
                for stale_range in self._merged_away:
                    self._own.discard(self._location(stale_range))
                self._merged_away = folders[i:]
                return
