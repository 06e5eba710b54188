"""Checkpointing and staging of intermediate results in shared storage, to survive executor loss."""

import tempfile
from collections.abc import Callable, Iterator
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from pathlib import Path
from threading import Lock
from typing import Any
from uuid import uuid4
from weakref import WeakKeyDictionary

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

from postpulse import files

CHECKPOINT_SETTING = "spark.checkpoint.dir"

_setup_lock = Lock()
_cleanup_callbacks: WeakKeyDictionary[DataFrame, Callable[[], object]] = (
    WeakKeyDictionary()
)


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """The folder named by ``spark.checkpoint.dir``, made the session's checkpoint folder.

    Only a local session may leave it unset; it then gets a folder that goes when it ends.
    """
    sc = spark.sparkContext
    with _setup_lock:
        configured_dir = spark.conf.get(CHECKPOINT_SETTING, None)
        if sc.getCheckpointDir() is None:
            if not configured_dir and not sc.master.startswith("local"):
                raise ValueError(
                    f"set {CHECKPOINT_SETTING} to a folder that all executors share"
                )
            fallback_dir = Path(
                tempfile.gettempdir(), f"postpulse-{uuid4().hex}"
            ).as_uri()
            if not configured_dir:
                files.make_temporary_folder(spark, fallback_dir)
            sc.setCheckpointDir(configured_dir or fallback_dir)
        return configured_dir or sc.getCheckpointDir()


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path under the checkpoint directory."""
    return f"{ensure_checkpoint_dir(spark).rstrip('/')}/{prefix}-{uuid4().hex}"


def materialize_checkpoint(rows: DataFrame) -> DataFrame:
    """Materialize ``rows`` as a reliable checkpoint. Best suited to small results."""
    ensure_checkpoint_dir(rows.sparkSession)
    return rows.checkpoint()


def stage_to_parquet(rows: DataFrame) -> DataFrame:
    """Write ``rows`` to Parquet and read them back. Files are deleted on ``release`` or on exit.

    This suits results that scale with the input, since Parquet is compressed and columnar. It also
    suits iterative algorithms: a checkpoint inherits its plan's size estimate, which every join
    multiplies, whereas Spark knows the actual size of a file.
    """
    spark = rows.sparkSession
    path = new_scratch_path(spark, "staged")
    cleanup = files.make_temporary_folder(spark, path)
    rows.write.mode("append").parquet(path)
    staged_df = spark.read.schema(rows.schema).parquet(path)
    _cleanup_callbacks[staged_df] = cleanup
    return staged_df


def release(*tables: DataFrame) -> None:
    """Delete the files backing ``stage_to_parquet`` results. Other DataFrames are ignored."""
    for table in tables:
        if cleanup := _cleanup_callbacks.pop(table, None):
            cleanup()


def drop_staged_columns(staged_df: DataFrame, *columns: str) -> DataFrame:
    """Drop columns from a staged DataFrame and transfer its cleanup callback to the result."""
    projected_df = staged_df.drop(*columns)
    _cleanup_callbacks[projected_df] = _cleanup_callbacks.pop(staged_df)
    return projected_df


def staged_after(rows: DataFrame, *earlier: DataFrame) -> DataFrame:
    """Stage an iteration's result, then release the ``earlier`` results that it replaces."""
    staged_df = stage_to_parquet(rows)
    release(*earlier)
    return staged_df


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Persist ``rows`` for the duration of a ``with`` block. Lost partitions are recomputed."""
    rows.persist()
    try:
        yield rows
    finally:
        rows.unpersist()


def run_concurrently(spark: SparkSession, *steps: Callable[[], Any]) -> tuple[Any, ...]:
    """Run the Spark jobs of independent steps concurrently and return their results in order."""
    with ThreadPoolExecutor(len(steps)) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(step)) for step in steps
        ]
        return tuple(future.result() for future in futures)
