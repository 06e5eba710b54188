"""Batch and streaming readers. A path may be a file, a folder or a glob pattern.

Tables are Parquet or JSON Lines. The lexicon, score lines and feed lines may also be raw text
files from their producers. Parquet is detected by extension or magic bytes, and JSON by extension.
"""

import re

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    lit,
    monotonically_increasing_id,
    shiftrightunsigned,
    timestamp_micros,
    unix_micros,
    xxhash64,
)

from postpulse import files, schemas
from postpulse.plans.joins import Lookup
from postpulse.plans.workspace import stage_to_parquet
from postpulse.sources.us_states import us_state_codes

_PARQUET_MAGIC = b"PAR1"


def detect_file_format(spark: SparkSession, path: str) -> str:
    """Return ``parquet``, ``json`` or ``text``. A folder with no data files defaults to Parquet."""
    first_file = files.find_first_data_file(spark, path)
    assume_parquet = (
        first_file is None
        or first_file.endswith(".parquet")
        or path.endswith(".parquet")
    )
    if assume_parquet or files.file_starts_with(spark, first_file, _PARQUET_MAGIC):
        return "parquet"
    return (
        "json" if re.search(r"\.(json|jsonl|ndjson)(\.\w+)?$", first_file) else "text"
    )


def read_table(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """Read a Parquet or JSON Lines table, failing fast on lines that don't match the schema."""
    reader = spark.read.schema(schema)
    if detect_file_format(spark, path) == "parquet":
        return reader.parquet(path)
    return reader.json(path, mode="FAILFAST")


def flatten_posts(posts: DataFrame, *extra_cols: str) -> DataFrame:
    """Flatten nested post fields into the top-level columns that all operators expect."""
    return posts.select(
        "post_id",
        "created_at",
        "received_at",
        "user_id",
        "text",
        "lang",
        col("geo.latitude").alias("lat"),
        col("geo.longitude").alias("lon"),
        col("retweeted_status").isNotNull().alias("is_retweet"),
        col("retweeted_status.retweet_count").alias("retweet_count"),
        "original_post_id",
        "original_user_id",
        *extra_cols,
    )


def read_posts(spark: SparkSession, path: str) -> DataFrame:
    """Read and flatten stored posts."""
    return flatten_posts(read_table(spark, path, schemas.POSTS_SCHEMA))


def _with_file_metadata(text_df: DataFrame) -> DataFrame:
    """Select each text ``line`` with its file path, split offset and file modification time."""
    return text_df.select(
        col("_metadata.file_path").alias("file"),
        col("_metadata.file_block_start").alias("split_start"),
        col("_metadata.file_modification_time").alias("written_at"),
        col("value").alias("line"),
    )


def _read_text_lines(spark: SparkSession, path: str, **options: str) -> DataFrame:
    return _with_file_metadata(
        spark.read.text(path, recursiveFileLookup=True, **options)
    )


def _with_scan_id(lines: DataFrame) -> DataFrame:
    return lines.withColumn("scan_id", monotonically_increasing_id())


def _with_line_numbers(lines: DataFrame, *partition_cols: str) -> DataFrame:
    """Add a 1-based ``line_no`` per ``partition_cols`` group, or else across files in name order.

    The running total uses one row per file split, which avoids sorting the lines themselves.
    """
    split_key = ["file", "split_start"]
    split_stats = lines.groupBy(*split_key).agg(
        count("*").alias("n"), F.max("scan_id").alias("last_id")
    )
    last_line_no = F.sum("n").over(
        Window.partitionBy(*partition_cols).orderBy(*split_key)
    )
    offsets = split_stats.select(
        *split_key, (last_line_no - col("last_id")).alias("offset")
    )
    with_offsets = Lookup(offsets, split_key, salts=1).attach(lines, "inner")
    return with_offsets.withColumn("line_no", col("scan_id") + col("offset"))


def _stage_and_number_lines(lines: DataFrame, *partition_cols: str) -> DataFrame:
    """Add line numbers, staging the scan first because a rescan could split the files differently."""
    return _with_line_numbers(stage_to_parquet(_with_scan_id(lines)), *partition_cols)


def _line_id() -> Column:
    """Build a deterministic id from the file path and line number, increasing within each file."""
    return (shiftrightunsigned(xxhash64("file"), 2) + col("line_no")).alias("line_id")


def _as_feed_lines(lines: DataFrame) -> DataFrame:
    """Convert to feed lines, with ``received_at`` as the file's mtime plus a microsecond per prior line."""
    received_at = timestamp_micros(unix_micros("written_at") + col("line_no") - 1)
    return lines.select(
        _line_id(), received_at.alias("received_at"), col("line").alias("payload")
    )


def read_lexicon_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read ``(line_no, line)`` from a tab-separated lexicon file or a Parquet table of its lines."""
    if detect_file_format(spark, path) == "parquet":
        return spark.read.schema(schemas.LEXICON_LINES_SCHEMA).parquet(path)
    return _stage_and_number_lines(_read_text_lines(spark, path)).select(
        "line_no", "line"
    )


def read_score_lines(
    spark: SparkSession, path: str, time_filter: Column | None = None
) -> DataFrame:
    """Read ``(line_id, written_at, line)`` from score CSV files or a Parquet table of their lines.

    CSV input also yields ``file`` and ``line_no``. ``time_filter`` is a predicate on
    ``written_at``; files that don't match are skipped.
    """
    time_filter = lit(True) if time_filter is None else time_filter
    if detect_file_format(spark, path) == "parquet":
        return (
            spark.read.schema(schemas.SCORE_LINES_SCHEMA)
            .parquet(path)
            .filter(time_filter)
        )
    lines = _stage_and_number_lines(
        _read_text_lines(spark, path).filter(time_filter), "file"
    )
    return lines.select(_line_id(), "written_at", "line", "file", "line_no")


def read_feed_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read ``(line_id, received_at, payload)`` from raw feed files or a Parquet table of their lines."""
    if detect_file_format(spark, path) == "parquet":
        return spark.read.schema(schemas.FEED_LINES_SCHEMA).parquet(path)
    return _as_feed_lines(
        _stage_and_number_lines(_read_text_lines(spark, path, lineSep="\n"), "file")
    )


def read_report_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read ``(file, line_no, line)`` from trend reports, with LF as the only line separator."""
    lines = _stage_and_number_lines(_read_text_lines(spark, path, lineSep="\n"), "file")
    return lines.select("file", "line_no", "line")


def read_state_codes(spark: SparkSession, path: str | None) -> DataFrame:
    """Read ``(state_name, state_code)`` from a table, or use the built-in US codes if ``path`` is None."""
    return (
        us_state_codes(spark)
        if path is None
        else read_table(spark, path, schemas.STATE_CODES_SCHEMA)
    )


def _to_stream_path(spark: SparkSession, path: str) -> str:
    """Convert a single-file path to a glob, since file streams only accept folders and globs."""
    if not files.is_file(spark, path):
        return path
    folder, _, name = files.qualify_path(spark, path).rpartition("/")
    return f"{folder}/{{{name}}}"


def stream_posts(
    spark: SparkSession, path: str, source_format: str | None = None, **options: str
) -> DataFrame:
    """Stream flattened posts from the Parquet or JSON files arriving at ``path``."""
    reader = spark.readStream.schema(schemas.POSTS_SCHEMA).options(
        recursiveFileLookup=True, **options
    )
    if (source_format or detect_file_format(spark, path)) == "parquet":
        return flatten_posts(reader.parquet(_to_stream_path(spark, path)))
    return flatten_posts(reader.json(_to_stream_path(spark, path), mode="FAILFAST"))


def stream_feed_lines(
    spark: SparkSession, path: str, source_format: str | None = None, **options: str
) -> DataFrame:
    """Stream feed lines from ``path``. Each micro-batch must go through ``normalize_feed_batch``."""
    reader = spark.readStream.options(recursiveFileLookup=True, **options)
    if (source_format or detect_file_format(spark, path)) == "parquet":
        return reader.schema(schemas.FEED_LINES_SCHEMA).parquet(
            _to_stream_path(spark, path)
        )
    return _with_file_metadata(reader.text(_to_stream_path(spark, path), lineSep="\n"))


def normalize_feed_batch(batch_df: DataFrame) -> DataFrame:
    """Convert a ``stream_feed_lines`` micro-batch to match the output of ``read_feed_lines``.

    A micro-batch has fixed file splits, so raw lines can be numbered without staging.
    """
    if "payload" in batch_df.columns:
        return batch_df
    return _as_feed_lines(_with_line_numbers(_with_scan_id(batch_df), "file"))
