"""Idempotent writers for job outputs. Retrying after a failure does not duplicate rows."""

from collections.abc import Sequence
from posixpath import basename, dirname

from pyspark.sql import DataFrame, DataFrameWriter, SparkSession
from pyspark.sql.functions import col, from_json, lit, posexplode

from postpulse import files

# Jobs rely on the _SUCCESS marker of a completed table, which the cluster config may disable.
SUCCESS_MARKER_OPTIONS = {"mapreduce.fileoutputcommitter.marksuccessfuljobs": "true"}
STATE_EXPORT_NAME = "state_sentiment.json"
# The map chart expects this header as the first row of its data.
STATE_EXPORT_HEADER = ["State", "Sentiment Score"]

_LAST_BATCH_FILE = "_last_batch.json"


def _table_overwrite_writer(df: DataFrame, *partitions: str) -> DataFrameWriter:
    writer = df.write.mode("overwrite").options(
        partitionOverwriteMode="static", **SUCCESS_MARKER_OPTIONS
    )
    return writer.partitionBy(*partitions)


def write_table(
    df: DataFrame, output_dir: str, name: str, partitions: Sequence[str] = ()
) -> DataFrame:
    """Overwrite the Parquet table ``name`` in ``output_dir`` with ``df`` and read it back."""
    path = f"{output_dir}/{name}"
    _table_overwrite_writer(df, *partitions).parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path).select(*df.columns)


def partition_overwrite_writer(df: DataFrame, *partitions: str) -> DataFrameWriter:
    """Return a writer that overwrites only the partitions present in ``df``."""
    writer = df.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
    return writer.partitionBy(*partitions)


def append_batch(
    df: DataFrame,
    path: str,
    batch_id: int,
    file_format: str = "parquet",
    partitions: Sequence[str] = (),
) -> None:
    """Append a micro-batch of a stateless stream to a table, unless it is already committed.

    The batch is staged in a hidden folder and then moved into the table. A retry that finds it fully
    staged only completes the move, so downstream consumers see each row in exactly one file.
    """
    spark = df.sparkSession
    if files.read_json(spark, path, _LAST_BATCH_FILE) == batch_id:
        return
    staging_path = f"{path}/_pending-{batch_id}"
    managed_folders = files.ManagedFolders(spark)
    managed_folders.create(staging_path)
    if not files.is_file(spark, f"{staging_path}/_SUCCESS"):
        with_batch_id = df.withColumn("batch", lit(batch_id))
        _table_overwrite_writer(with_batch_id, *partitions, "batch").save(
            staging_path, file_format
        )
    files.move_data(spark, staging_path, path)
    files.write_json(spark, path, _LAST_BATCH_FILE, batch_id)
    managed_folders.discard(staging_path)


def overwrite_day_partitions(
    df: DataFrame, target_days: DataFrame, path: str
) -> DataFrame:
    """Write ``df`` to a table partitioned by ``day`` and return the full table.

    Every ``day`` in ``target_days`` is overwritten, so days with no rows in ``df`` are emptied.
    """
    spark = df.sparkSession
    existing = {
        basename(folder): folder for folder in files.matching(spark, f"{path}/day=*")
    }
    target_names = (
        {f"day={row.day}" for row in target_days.distinct().collect()}
        if existing
        else set()
    )
    old_files = [
        files.find_first_data_file(spark, existing[name])
        for name in target_names & existing.keys()
    ]
    partition_overwrite_writer(df, "day").parquet(path)
    for file in old_files:
        if file and files.is_file(spark, file):
            df.drop("day").limit(0).write.mode("overwrite").parquet(dirname(file))
    return spark.read.schema(df.schema).parquet(path)


def write_report_text(blocks: DataFrame, path: str, period_col: str) -> None:
    """Write ``(period_col, window_end, block)`` rows as one text file per period, in time order.

    A file holds one block per window of its period, so its size doesn't depend on the post rate.
    """
    sorted_blocks = blocks.repartition(period_col).sortWithinPartitions(
        period_col, "window_end"
    )
    partition_overwrite_writer(
        sorted_blocks.select(period_col, "block"), period_col
    ).text(path)


def write_state_export(state_means: DataFrame, output_dir: str) -> None:
    """Export one row per state as JSON ``[header, [state_code, mean_score], ...]``, sorted by code."""
    pairs = sorted(state_means.select("state_code", "mean_score").collect())
    files.write_json(
        state_means.sparkSession,
        output_dir,
        STATE_EXPORT_NAME,
        [STATE_EXPORT_HEADER, *pairs],
    )


def read_state_export(spark: SparkSession, output_dir: str) -> DataFrame:
    """Read a state export as ``(position, state_code, mean_score)`` rows, skipping the header."""
    document = spark.read.text(f"{output_dir}/{STATE_EXPORT_NAME}", wholetext=True)
    pairs = from_json("value", "array<array<string>>")
    return (
        document.select(posexplode(pairs).alias("position", "pair"))
        .filter(col("position") > 0)
        .select(
            "position",
            col("pair")[0].alias("state_code"),
            col("pair")[1].cast("double").alias("mean_score"),
        )
    )


def write_evaluation(metrics: DataFrame, output_dir: str) -> None:
    """Write a model's one row of test figures to ``evaluation.json``."""
    files.write_json(
        metrics.sparkSession, output_dir, "evaluation.json", metrics.first().asDict()
    )
