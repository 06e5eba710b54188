"""Base class and lifecycle helpers for streaming jobs: start, catch-up and graceful shutdown.

Spark may retry a micro-batch if a failure occurs between the job's writes and the checkpoint
commit. To stay idempotent, every job keys its writes by batch ID and depends only on earlier
batches, so a retry overwrites the previous attempt.
"""

from abc import ABC, abstractmethod
from collections.abc import Callable
from contextlib import nullcontext
from dataclasses import dataclass, replace
from datetime import timedelta
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from postpulse import files
from postpulse.functions.times import format_interval
from postpulse.plans.workspace import cached
from postpulse.settings import MINUTE
from postpulse.sources import readers

_POLL_SECONDS = 0.5
_STOP_REQUESTS_DIR = "_stop_requests"
_PARAMETERS_FILE = "_parameters.json"


@dataclass(frozen=True)
class StreamOptions:
    """Trigger and batch size options for a job's file source.

    ``interval`` is the trigger interval; None processes all available files and then stops. Batches
    are limited to ``max_files`` files if set, otherwise to ``max_bytes``. ``source_format`` is
    required only if the source directory is still empty and will receive non-Parquet files.
    """

    interval: timedelta | None = MINUTE
    max_files: int | None = None
    max_bytes: int = 256 * 1024**3
    source_format: str | None = None

    def __post_init__(self) -> None:
        if self.interval is not None and self.interval < timedelta(0):
            raise ValueError("the interval must not be negative")
        if self.max_bytes < 1 or (self.max_files is not None and self.max_files < 1):
            raise ValueError("the size of a batch must be positive")


class StreamJob(ABC):
    """Base class for jobs that stream from ``source`` and write and checkpoint to ``output``."""

    output_mode = "append"
    # Columns the job requires from the posts table. A replay copies only these.
    reads: tuple[str, ...] = ("*",)
    read_source = staticmethod(readers.stream_posts)

    def __init__(
        self, spark: SparkSession, source: str, output: str, **input_paths: str | None
    ) -> None:
        files.validate_paths(spark, output, source=source, **input_paths)
        self.spark = spark
        self.source = source
        self.output = output

    @abstractmethod
    def transform(self, df: DataFrame) -> DataFrame:
        """Apply the streaming transformations, keeping only what ``write_batch`` needs."""

    @abstractmethod
    def write_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        """Write one micro-batch of ``transform`` output. An exception here fails the query."""

    @abstractmethod
    def result(self) -> DataFrame:
        """Return the output written so far."""

    def parameters(self) -> tuple:
        """Return the settings that affect stored results and must not change across restarts."""
        return ()

    def finish(self) -> None:
        """Flush pending output when a run ends after processing all available input."""

    def _claim_output(self) -> None:
        job_signature = f"{type(self).__name__}{self.parameters()!r}"
        stored_signature = files.read_json(self.spark, self.output, _PARAMETERS_FILE)
        if stored_signature is None:
            files.write_json(self.spark, self.output, _PARAMETERS_FILE, job_signature)
        elif stored_signature != job_signature:
            raise ValueError(
                f"{self.output} belongs to {stored_signature}; choose another output folder"
            )

    def start(self, options: StreamOptions = StreamOptions()) -> StreamingQuery:
        """Start the query, resuming from the checkpoint in the output directory if one exists."""
        self._claim_output()
        if options.max_files is None:
            rate_limit = {"maxBytesPerTrigger": str(options.max_bytes)}
        else:
            rate_limit = {"maxFilesPerTrigger": str(options.max_files)}
        source_format = options.source_format or readers.detect_file_format(
            self.spark, self.source
        )
        source_df = self.read_source(
            self.spark, self.source, source_format, **rate_limit
        )

        def process_batch(batch_df: DataFrame, batch_id: int) -> None:
            # Jobs may scan a batch several times. Only JSON is costly enough to parse to need caching.
            with cached(batch_df) if source_format == "json" else nullcontext():
                self.write_batch(batch_df, batch_id)

        writer = (
            self.transform(source_df)
            .writeStream.outputMode(self.output_mode)
            .option("checkpointLocation", f"{self.output}/_checkpoint")
            .foreachBatch(process_batch)
        )
        if options.interval is None:
            return writer.trigger(availableNow=True).start()
        return writer.trigger(processingTime=format_interval(options.interval)).start()

    def catch_up(self, options: StreamOptions = StreamOptions()) -> DataFrame:
        """Process all available files, stop, and return the ``result``."""
        self.start(replace(options, interval=None)).awaitTermination()
        self.finish()
        return self.result()


def stop_gracefully(query: StreamingQuery) -> None:
    """Wait for the in-progress batch to commit, then stop the query."""

    def get_last_progress_timestamp() -> str | None:
        progress = query.lastProgress
        return progress and progress["timestamp"]

    initial_timestamp = get_last_progress_timestamp()
    while (
        query.status["isTriggerActive"]
        and get_last_progress_timestamp() == initial_timestamp
    ):
        if query.awaitTermination(_POLL_SECONDS):
            return
    query.stop()


def request_stop(spark: SparkSession, output: str) -> None:
    """Request a graceful shutdown of the streaming job that writes to ``output``.

    The request is a marker in that directory, so any machine can create it. Later runs ignore it.
    """
    if files.read_json(spark, output, _PARAMETERS_FILE) is None:
        raise ValueError(f"no streaming job writes to {output}")
    files.make_folder(spark, f"{output}/{_STOP_REQUESTS_DIR}/{uuid4().hex}")


def run_until_stopped(
    job: StreamJob,
    options: StreamOptions,
    is_interrupted: Callable[[], bool] = lambda: False,
) -> None:
    """Run a job until it ends, is interrupted or receives a ``request_stop``; raise on failure."""

    def list_stop_requests() -> list[str]:
        return files.matching(job.spark, f"{job.output}/{_STOP_REQUESTS_DIR}/*")

    stale_requests = list_stop_requests()
    query = job.start(options)
    while not query.awaitTermination(_POLL_SECONDS):
        if is_interrupted() or list_stop_requests() != stale_requests:
            stop_gracefully(query)
            return
    if options.interval is None:
        job.finish()
