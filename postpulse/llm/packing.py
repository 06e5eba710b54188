"""Pack tokenized documents into as few fixed-capacity sequences as possible.

A single packing plan is built from the histogram of chunk lengths across the corpus. Chunks of equal
length are interchangeable in the plan, so a chunk's rank within its length determines its placement.
"""

import math
from collections import Counter
from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql.functions import (
    aggregate,
    broadcast,
    call_function,
    coalesce,
    col,
    collect_list,
    concat,
    lit,
    row_number,
    sort_array,
    struct,
    when,
)
from pyspark.sql.types import StructType

from postpulse.llm.batches import (
    balanced_slices,
    release_free_memory,
    ship_library,
    unique_column_name,
)
from postpulse.llm.packing_plan import SequenceRun, plan_packing
from postpulse.llm.sampling import random_bits
from postpulse.llm.tokens import TEXT_BATCH_BYTES, SharedTokenizer
from postpulse.llm.words import sizes_to_offsets
from postpulse.plans.workspace import stage_to_parquet

CAPACITY = 2048
# Token ids are stored contiguously in this dtype, which is compact and maps directly to an array.
ID_TYPE = np.dtype("<u4")

_CHUNK_SCHEMA = "piece int, start bigint, length bigint, ids binary"
_MAX_TOKENS_PER_CELL = 128 << 20


def _split_into_chunks(
    doc_ids: pa.Array, token_ids: np.ndarray, bounds: np.ndarray, capacity: int
) -> list[pa.Array]:
    """Chunk the documents delimited by ``bounds`` in ``token_ids`` and return the output columns."""
    n_chunks = -(-np.diff(bounds) // capacity)
    doc_indices = np.repeat(np.arange(len(doc_ids)), n_chunks)
    chunk_indices = (
        np.arange(len(doc_indices)) - sizes_to_offsets(n_chunks)[doc_indices]
    )
    chunk_bounds = np.append(
        0,
        bounds[doc_indices + 1]
        - (n_chunks[doc_indices] - 1 - chunk_indices) * capacity,
    )
    byte_offsets = chunk_bounds * ID_TYPE.itemsize
    data = token_ids.astype(ID_TYPE, copy=False)
    buffers = [None, pa.py_buffer(byte_offsets), pa.py_buffer(data)]
    return [
        doc_ids.take(doc_indices),
        pa.array(chunk_indices, pa.int32()),
        pa.array(chunk_bounds[:-1] - bounds[doc_indices]),
        pa.array(np.diff(chunk_bounds)),
        pa.Array.from_buffers(pa.large_binary(), len(doc_indices), buffers).cast(
            pa.binary()
        ),
    ]


def tokenize_and_chunk(
    docs: DataFrame,
    tokenizer_file: str,
    capacity: int = CAPACITY,
    end_id: int = 0,
    text: str = "text",
    id_column: str = "doc_id",
) -> DataFrame:
    """Tokenize full documents, append ``end_id`` and split into chunks of up to ``capacity`` tokens.

    Each row has the document id, the zero-based chunk index ``piece``, the chunk's ``start`` offset
    in the document, its ``length`` and its token ``ids`` encoded as ``ID_TYPE``. Only a document's
    first chunk can be shorter than ``capacity``.

    Null or empty texts produce only ``end_id``. Null ids pass through, duplicate rows produce
    duplicate chunks, other columns are ignored, and empty input returns no rows.
    """
    ship_library(docs.sparkSession)
    tokenizer = SharedTokenizer.read(docs.sparkSession, tokenizer_file)
    texts = docs.select(id_column, coalesce(col(text).cast("string"), lit("")))
    schema = StructType([texts.schema[0], *StructType.fromDDL(_CHUNK_SCHEMA)])

    def tokenize_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row_slice in balanced_slices(batch[1], limit=TEXT_BATCH_BYTES):
                token_ids, bounds = tokenizer.encoder().ids(batch[1][row_slice])
                token_ids = np.insert(token_ids, bounds[1:], end_id)
                bounds = bounds + np.arange(len(bounds))
                yield pa.record_batch(
                    _split_into_chunks(
                        batch[0][row_slice], token_ids, bounds, capacity
                    ),
                    schema.names,
                )
            release_free_memory()

    return texts.mapInArrow(tokenize_batches, schema)


def _build_broadcast_table(
    spark: SparkSession, name: str, fields: str, rows: Sequence[tuple]
) -> DataFrame:
    """Build a table of integer fields, nested in one struct to avoid column name collisions.

    These tables have only a few rows per possible length or per task, so they are broadcast.
    """
    struct_type = pa.struct(dict.fromkeys(fields.split(), pa.int64()))
    return broadcast(
        spark.createDataFrame(pa.table({name: pa.array(rows, struct_type)}))
    )


def _iter_slots(runs: Sequence[SequenceRun]) -> Iterator[tuple]:
    """Yield the rank range, copies per sequence and first placement for each length in each run."""
    next_rank, sequence_id = Counter(), 0
    for run in runs:
        offset = 0
        for length, copies in run.contents:
            first_rank = next_rank[length]
            next_rank[length] += copies * run.n_sequences
            yield length, first_rank, next_rank[length] - 1, copies, sequence_id, offset
            offset += copies * length
        sequence_id += run.n_sequences


def _with_ranks(
    chunks: DataFrame,
    length_counts: dict[int, int],
    order_cols: Sequence[str],
    rank_col: str,
) -> DataFrame:
    """Add a zero-based rank within each chunk length, salting to avoid skew on common lengths.

    Each length gets one salt bucket, plus more in proportion to the task count or as needed to
    keep buckets within about 128 million tokens.
    """
    spark = chunks.sparkSession
    length = col("length")
    n_partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    rows_per_bucket = sum(length_counts.values()) / (4 * n_partitions)
    salt_counts = [
        (size, math.ceil(n / min(rows_per_bucket, _MAX_TOKENS_PER_CELL / size)))
        for size, n in length_counts.items()
    ]
    salt_count_col, salt_col, start_col = (
        unique_column_name(chunks, name) for name in ("spread", "cell", "first")
    )
    salts_per_length = _build_broadcast_table(
        spark, salt_count_col, "length n", salt_counts
    )
    salted = (
        chunks.join(salts_per_length, length == col(salt_count_col)["length"])
        .withColumn(
            salt_col, random_bits(63, 0, *order_cols) % col(salt_count_col)["n"]
        )
        .drop(salt_count_col)
    )
    start_ranks, next_rank = [], Counter()
    for size, salt, n in sorted(salted.groupBy(length, salt_col).count().collect()):
        start_ranks.append((size, salt, next_rank[size]))
        next_rank[size] += n
    bucket_window = Window.partitionBy(length, salt_col).orderBy(
        random_bits(63, 1, *order_cols), *order_cols
    )
    join_condition = (length == col(start_col)["length"]) & (
        col(salt_col) == col(start_col)["cell"]
    )
    return (
        salted.withColumn(rank_col, row_number().over(bucket_window))
        .join(
            _build_broadcast_table(spark, start_col, "length cell rank", start_ranks),
            join_condition,
        )
        .withColumn(rank_col, col(start_col)["rank"] + col(rank_col) - 1)
        .drop(salt_col, start_col)
    )


def with_placements(
    chunks: DataFrame,
    capacity: int = CAPACITY,
    n_groups: int = 128,
    key: Sequence[str] = ("doc_id", "piece"),
) -> DataFrame:
    """Assign each row a ``sequence_id`` and ``offset`` by ``length``, both contiguous from 0.

    Ties between chunks of equal length are broken by a hash of ``key``, so the packing doesn't
    depend on row order. Duplicate rows each get their own placement. Other columns pass through the
    single shuffle, and existing result columns are overwritten. Empty input returns no rows. A null
    or out-of-range length, which ``tokenize_and_chunk`` never produces, raises an error.
    """
    chunks = stage_to_parquet(chunks)
    length = col("length")
    length_or_zero = when(length.between(1, capacity), length).otherwise(0)
    length_counts = dict(chunks.groupBy(length_or_zero).count().collect())
    slots = list(_iter_slots(plan_packing(length_counts, capacity, n_groups)))
    rank_col = unique_column_name(chunks, "rank")
    slot_col = unique_column_name(chunks, "slot")
    fields = "length first_rank last_rank copies sequence offset"
    slot = col(slot_col)
    join_condition = (length == slot["length"]) & col(rank_col).between(
        slot["first_rank"], slot["last_rank"]
    )
    rank_in_slot = col(rank_col) - slot["first_rank"]
    # Assign ranks to sequences round-robin to keep duplicates of a document apart.
    n_sequences = call_function(
        "div", slot["last_rank"] - slot["first_rank"] + 1, slot["copies"]
    )
    placement = {
        "sequence_id": slot["sequence"] + rank_in_slot % n_sequences,
        "offset": slot["offset"]
        + call_function("div", rank_in_slot, n_sequences) * length,
    }
    return (
        _with_ranks(chunks, length_counts, key, rank_col)
        .join(
            _build_broadcast_table(chunks.sparkSession, slot_col, fields, slots),
            join_condition,
        )
        .withColumns(placement)
        .drop(rank_col, slot_col)
    )


def build_packed_sequences(
    placed_chunks: DataFrame, id_column: str = "doc_id"
) -> DataFrame:
    """Return one row per sequence, with its token ``ids``, ``documents`` and their ``offsets``."""
    sorted_chunks = sort_array(
        collect_list(struct("offset", col(id_column).alias("id"), "ids"))
    )
    empty_bytes = lit(b"")
    return (
        placed_chunks.groupBy("sequence_id")
        .agg(sorted_chunks.alias("parts"))
        .select(
            "sequence_id",
            aggregate(
                "parts.ids", empty_bytes, lambda acc, ids: concat(acc, ids)
            ).alias("ids"),
            col("parts.id").alias("documents"),
            col("parts.offset").alias("offsets"),
        )
    )
