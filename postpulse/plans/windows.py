"""Sliding windows built from panes.

Rows are pre-aggregated per pane, an interval that crosses no window boundary. Only the partial
aggregates are replicated to the windows containing them (Li et al., "No Pane, No Gain", 2005).
"""

from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    explode,
    least,
    lit,
    sequence,
    timestamp_micros,
    unix_micros,
)

from postpulse.functions.times import duration_micros, next_boundary, shift_time
from postpulse.plans.rows import repartition_across_cores
from postpulse.settings import SlidingWindow

# One outlier timestamp can extend a grid over decades, so tasks generate it in chunks of this size.
STEPS_PER_TASK = 50_000


def explode_times(
    df: DataFrame,
    output_col: str,
    start: Column | str,
    end: Column | str,
    step: timedelta,
) -> DataFrame:
    """Repeat each row for every ``step`` from ``start`` to ``end`` inclusive, in ``output_col``."""
    epoch_micros = sequence(
        unix_micros(start), unix_micros(end), lit(duration_micros(step))
    )
    return df.withColumn(output_col, explode(epoch_micros)).withColumn(
        output_col, timestamp_micros(output_col)
    )


def build_time_grid(
    df: DataFrame, timestamp: Column, step: timedelta, output_col: str
) -> DataFrame:
    """Generate one row per ``step`` from the minimum to the maximum ``timestamp`` in ``df``."""
    bounds = df.agg(F.min(timestamp).alias("first"), F.max(timestamp).alias("last"))
    chunk_duration = STEPS_PER_TASK * step
    chunks = repartition_across_cores(
        explode_times(bounds, "start", "first", "last", chunk_duration), "start"
    )
    chunk_end = least("last", shift_time("start", chunk_duration - step))
    return explode_times(chunks, output_col, "start", chunk_end, step).select(
        output_col
    )


def panes_to_windows(panes: DataFrame, window: SlidingWindow) -> DataFrame:
    """Replace ``pane_start`` with the ``window_end`` of each window that contains the pane."""
    first_window_end = next_boundary("pane_start", window.slide)
    max_window_end = shift_time("pane_start", window.length)
    return explode_times(
        panes, "window_end", first_window_end, max_window_end, window.slide
    ).drop("pane_start")


def windows_to_panes(windows: DataFrame, window: SlidingWindow) -> DataFrame:
    """Explode each row into one row per ``pane_start`` in the window ending at ``window_end``."""
    first_pane_start = shift_time("window_end", -window.length)
    last_pane_start = shift_time("window_end", -window.pane)
    return explode_times(
        windows, "pane_start", first_pane_start, last_pane_start, window.pane
    )
