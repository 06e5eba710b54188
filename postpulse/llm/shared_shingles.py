"""A guaranteed upper bound on a document's shingle overlap with any outside its component.

Documents that quote the same passage can have sketch collisions without being near duplicates.
Their remaining shingles are unique, so this bound prunes them without pairwise comparisons.
"""

import math
from collections.abc import Iterator
from itertools import chain, pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from postpulse.llm.batches import balanced_slices
from postpulse.llm.shingles import ShingleSets
from postpulse.llm.words import mix64

# If an entry's shingle is shared, its weight is added to the bound for its id.
_ENTRY_DTYPE = np.dtype(
    [
        ("shingle", "u8"),
        ("id", "i8"),
        ("component", "i8"),
        ("weight", "i4"),
        ("is_shared", "?"),
    ]
)
# Shingles found in more texts than this per batch are marked shared up front, to avoid skew.
_MAX_ENTRIES_PER_SHINGLE = 4
_ENTRIES_PER_RANGE = 1_000_000
_MAX_RANGE_BYTES = 3 * _ENTRIES_PER_RANGE * _ENTRY_DTYPE.itemsize


def _build_entries(
    sets: ShingleSets, ids: np.ndarray, components: np.ndarray
) -> np.ndarray:
    """Build the shingle entries for a batch of texts.

    Emits one entry per rare shingle occurrence, one per distinct frequent shingle, and one per text
    with its total count of frequent shingles.
    """
    shingles, shingle_idx, counts = np.unique(
        sets.hashes, return_inverse=True, return_counts=True
    )
    is_frequent = counts > _MAX_ENTRIES_PER_SHINGLE
    is_rare = ~is_frequent[shingle_idx]
    rare = np.zeros(is_rare.sum(), _ENTRY_DTYPE)
    rare["shingle"], rare["weight"] = sets.hashes[is_rare], 1
    rare["id"], rare["component"] = (
        ids[sets.owners[is_rare]],
        components[sets.owners[is_rare]],
    )
    frequent = np.zeros(is_frequent.sum(), _ENTRY_DTYPE)
    frequent["shingle"], frequent["is_shared"] = shingles[is_frequent], True
    totals = np.zeros(len(ids), _ENTRY_DTYPE)
    totals["shingle"], totals["id"], totals["is_shared"] = (
        mix64(ids.view("u8")),
        ids,
        True,
    )
    totals["weight"] = np.bincount(sets.owners[~is_rare], minlength=len(ids))
    return np.concatenate([rare, frequent, totals])


def _weights_by_id(entries: np.ndarray) -> pa.RecordBatch:
    entries = entries[entries["weight"] > 0]
    ids, id_idx = np.unique(entries["id"], return_inverse=True)
    weights = np.bincount(id_idx, entries["weight"]).astype(np.int64)
    return pa.record_batch({"id": ids, "shared": weights})


def _count_shared(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Sum the weights of shared entries per id within one hash bucket of shingles.

    If the bucket exceeds ``_MAX_RANGE_BYTES``, all of its entries count as shared, which only
    loosens the bound slightly.
    """
    blocks = (b"".join(batch["entries"].to_pylist()) for batch in batches)
    buffer = bytearray()
    for block in blocks:
        buffer += block
        if len(buffer) > _MAX_RANGE_BYTES:
            yield from (
                _weights_by_id(np.frombuffer(b, _ENTRY_DTYPE))
                for b in chain([buffer], blocks)
            )
            return
    entries = np.frombuffer(buffer, _ENTRY_DTYPE)
    _, first, shingle_idx = np.unique(
        entries["shingle"], return_index=True, return_inverse=True
    )
    components = entries["component"]
    is_shared = entries["is_shared"] | (components != components[first][shingle_idx])
    yield _weights_by_id(entries[np.bincount(shingle_idx, is_shared)[shingle_idx] > 0])


def shared_shingle_bounds(docs: DataFrame, width: int, n_shingles: int) -> DataFrame:
    """Return ``(id, shared)`` for ``(id, component, text)`` rows with ``n_shingles`` in total.

    ``shared`` is an upper bound on the shingles that any text of that id has in common with a text
    in another component. Ids with no shared shingles are omitted. Shingles are shuffled as binary
    blocks, bucketed by hash.
    """
    parallelism = docs.sparkSession.sparkContext.defaultParallelism
    n_buckets = max(parallelism, math.ceil(n_shingles / _ENTRIES_PER_RANGE))

    def partition_entries(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows in balanced_slices(batch["text"]):
                ids, components, texts = batch[rows].columns
                sets = ShingleSets.of(texts.fill_null(""), width)
                entries = _build_entries(sets, ids.to_numpy(), components.to_numpy())
                entries = entries[
                    np.argsort(entries["shingle"] % n_buckets, kind="stable")
                ]
                buckets, starts = np.unique(
                    entries["shingle"] % n_buckets, return_index=True
                )
                blocks = [
                    entries[a:b].tobytes() for a, b in pairwise([*starts, len(entries)])
                ]
                yield pa.record_batch(
                    {"range": buckets.astype(np.int64), "entries": blocks}
                )

    return (
        docs.select("id", "component", "text")
        .mapInArrow(partition_entries, "range bigint, entries binary")
        .groupBy("range")
        .applyInArrow(_count_shared, "id bigint, shared bigint")
        .groupBy("id")
        .agg(F.sum("shared").alias("shared"))
    )
