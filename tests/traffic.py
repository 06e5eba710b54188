"""Helpers for capturing input and shuffle task metrics from the Spark event log."""

import json
from collections.abc import Iterator
from contextlib import AbstractContextManager, contextmanager
from pathlib import Path

from pyspark.sql import SparkSession


def capture_shuffle_row_counts(
    spark: SparkSession, folder: Path
) -> AbstractContextManager[list[int]]:
    """Capture shuffle rows written per task. The list is populated when the block exits."""
    return _capture_task_metric(
        spark, folder, "Shuffle Write Metrics", "Shuffle Records Written"
    )


def capture_input_row_counts(
    spark: SparkSession, folder: Path
) -> AbstractContextManager[list[int]]:
    """Capture input rows read per task. The list is populated when the block exits."""
    return _capture_task_metric(spark, folder, "Input Metrics", "Records Read")


@contextmanager
def _capture_task_metric(
    spark: SparkSession, folder: Path, group: str, name: str
) -> Iterator[list[int]]:
    jvm = spark._jvm
    context = spark.sparkContext._jsc.sc()
    counts = []
    conf = context.getConf()
    for option in ("compress", "rolling.enabled"):
        conf.set(f"spark.eventLog.{option}", "false")
    listener = jvm.org.apache.spark.scheduler.EventLoggingListener(
        "events", jvm.scala.Option.empty(), jvm.java.net.URI(folder.as_uri()), conf
    )
    listener.start()
    context.listenerBus().waitUntilEmpty()
    context.addSparkListener(listener)
    try:
        yield counts
    finally:
        context.listenerBus().waitUntilEmpty()
        context.removeSparkListener(listener)
        listener.stop()
    with (folder / "events").open() as event_log:
        for event in map(json.loads, event_log):
            if task_metrics := event.get("Task Metrics"):
                counts.append(task_metrics[group][name])
