"""Helpers for running Arrow code on executors, in batches bounded by bytes instead of rows."""

from collections.abc import Callable, Iterator
from io import BytesIO
from pathlib import Path
from threading import Lock
from zipfile import ZIP_DEFLATED, ZipFile

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import array, arrow_udf, col, explode_outer
from pyspark.sql.pandas.types import from_arrow_type

from postpulse import files
from postpulse.plans.workspace import new_scratch_path

# Intermediate arrays use tens of bytes of memory per byte of text.
BATCH_BYTES = 1 << 20
# Fixed per-row overhead, so that batches of empty strings are also bounded.
_ROW_BYTES = 16

_ship_lock = Lock()
_shipped_app_ids: set[str] = set()


def ship_library(spark: SparkSession) -> None:
    """Make this library importable on the executors, once per application."""
    sc = spark.sparkContext
    package_dir = Path(files.__file__).parent
    with _ship_lock:
        # If the library was imported from an archive, --py-files has already distributed it.
        if sc.applicationId in _shipped_app_ids or not package_dir.is_dir():
            return
        buffer = BytesIO()
        with ZipFile(buffer, "w", ZIP_DEFLATED, strict_timestamps=False) as archive:
            for source in package_dir.rglob("*.py"):
                archive.write(source, source.relative_to(package_dir.parent))
        scratch_dir = new_scratch_path(spark, "code")
        archive_name = f"{package_dir.name}-for-executors.zip"
        files.make_temporary_folder(spark, scratch_dir)
        files.write_bytes(spark, scratch_dir, archive_name, buffer.getvalue())
        sc.addPyFile(files.qualify_path(spark, f"{scratch_dir}/{archive_name}"))
        _shipped_app_ids.add(sc.applicationId)


def balanced_slices(*texts: pa.Array, limit: int = BATCH_BYTES) -> Iterator[slice]:
    """Yield consecutive row slices of at most ``limit`` bytes; an oversized row gets its own."""
    sizes = sum(pc.binary_length(column).fill_null(0).to_numpy() for column in texts)
    end_offsets = np.cumsum(sizes + _ROW_BYTES, dtype=np.int64)
    start = 0
    while start < len(end_offsets):
        start_offset = end_offsets[start - 1] if start else 0
        stop = max(
            start + 1, int(np.searchsorted(end_offsets, start_offset + limit, "right"))
        )
        yield slice(start, stop)
        start = stop


def release_free_memory() -> None:
    """Release memory freed by Arrow and NumPy to the operating system.

    Python workers are reused across tasks, and both allocators would otherwise retain their peak
    allocation.
    """
    for pool in (pa.default_memory_pool(), pa.system_memory_pool()):
        pool.release_unused()


def make_group_function(
    func: Callable[[pa.Table], pa.Table],
) -> Callable[[pa.Table], pa.Table]:
    """Wrap ``func`` for ``applyInArrow``, releasing unused memory after each large group."""

    def process_group(group: pa.Table) -> pa.Table:
        result = func(group)
        if group.nbytes > BATCH_BYTES:
            release_free_memory()
        return result

    return process_group


def make_text_udf(
    spark: SparkSession,
    func: Callable[..., pa.Array],
    result_type: pa.DataType,
    batch_bytes: int = BATCH_BYTES,
) -> Callable[..., Column]:
    """Create a UDF that applies ``func`` to size-bounded text batches, treating nulls as empty."""
    ship_library(spark)

    def process_batch(*columns: pa.Array) -> pa.Array:
        texts = [column.fill_null("") for column in columns]
        chunks = [
            func(*(column[row_slice] for column in texts)).cast(result_type)
            for row_slice in balanced_slices(*texts, limit=batch_bytes)
        ]
        release_free_memory()
        return pa.concat_arrays(chunks or [pa.array([], result_type)])

    text_udf = arrow_udf(process_batch, from_arrow_type(result_type))
    return lambda *names: text_udf(*(col(name).cast("string") for name in names))


def to_struct_array(**fields: np.ndarray | pa.Array) -> pa.StructArray:
    """Build an Arrow struct array from the given fields."""
    return pa.record_batch(fields).to_struct_array()


def unique_column_name(df: DataFrame, name: str) -> str:
    """Return ``name``, appending underscores until it collides with no column of ``df``."""
    existing_names = {column.lower() for column in df.columns}
    while name.lower() in existing_names:
        name += "_"
    return name


def with_struct_fields(df: DataFrame, struct: Column) -> DataFrame:
    """Flatten an expensive struct expression into columns, replacing any with the same names.

    The struct is wrapped in a generator so that filter pushdown can't make Spark evaluate it twice.
    """
    temp_column = unique_column_name(df, "computed")
    struct_df = df.select("*", explode_outer(array(struct)).alias(temp_column))
    field_names = struct_df.schema[temp_column].dataType.names
    return struct_df.withColumns(
        {name: col(temp_column)[name] for name in field_names}
    ).drop(temp_column)
