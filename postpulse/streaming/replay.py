"""Replay historical posts through a streaming job in their original arrival order."""

import math
import sys
from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, lit, percentile_approx, unix_micros, when

from postpulse import files, schemas
from postpulse.plans.workspace import new_scratch_path
from postpulse.sources import readers
from postpulse.streaming.job import StreamJob, StreamOptions

# Replay even small datasets in multiple batches, so they behave like large ones.
MIN_SLICES = 2
# Files within a slice are unordered, so they must be processed in a single batch.
_SINGLE_BATCH_OPTIONS = StreamOptions(interval=None, max_bytes=sys.maxsize)


def _find_slice_number(
    value: Column, upper_bounds: Sequence[int], offset: int = 0
) -> Column:
    """Build a binary search expression for the index of the first sorted bound >= ``value``."""
    if not upper_bounds:
        return lit(offset)
    mid = len(upper_bounds) // 2
    right_branch = _find_slice_number(value, upper_bounds[mid + 1 :], offset + mid + 1)
    return when(
        value <= upper_bounds[mid],
        _find_slice_number(value, upper_bounds[:mid], offset),
    ).otherwise(right_branch)


def replay(
    spark: SparkSession,
    posts_path: str,
    job_factory: Callable[[str], StreamJob],
    slice_bytes: int = StreamOptions.max_bytes,
) -> DataFrame:
    """Replay stored posts through the job from ``job_factory(source_path)`` and return its result.

    Stored tables are unordered, so the columns the job reads are copied once and range-partitioned
    by ``received_at``, with each slice covering at most roughly ``slice_bytes`` of the table. The
    slices are moved into the job's source directory one at a time, and the job runs after each.
    """
    if slice_bytes < 1:
        raise ValueError("slice_bytes must be positive")
    posts_df = readers.read_table(spark, posts_path, schemas.POSTS_SCHEMA)
    arrival_micros = unix_micros("received_at")
    num_slices = max(
        MIN_SLICES, math.ceil(files.get_total_bytes(spark, posts_path) / slice_bytes)
    )
    quantiles = [slice_number / num_slices for slice_number in range(1, num_slices)]
    upper_bounds = (
        posts_df.agg(
            percentile_approx(arrival_micros, quantiles, 100 * num_slices)
        ).first()[0]
        or []
    )
    landing_dir = new_scratch_path(spark, "replay")
    remove_landing_dir = files.make_temporary_folder(spark, landing_dir)
    try:
        job = job_factory(landing_dir)
        sliced_df = posts_df.select(
            *job.reads, _find_slice_number(arrival_micros, upper_bounds).alias("slice")
        )
        writer = sliced_df.hint("rebalance", col("slice")).write.partitionBy("slice")
        writer.parquet(f"{landing_dir}/_waiting")
        for slice_number in range(num_slices):
            for partition_dir in files.matching(
                spark, f"{landing_dir}/_waiting/slice={slice_number}"
            ):
                files.move(spark, partition_dir, f"{landing_dir}/{slice_number}")
                job.start(_SINGLE_BATCH_OPTIONS).awaitTermination()
        job.finish()
        return job.result()
    finally:
        remove_landing_dir()
