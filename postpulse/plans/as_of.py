"""An as-of join that partitions each key's history by time period."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import asc_nulls_first, struct

from postpulse.functions.times import floor_time
from postpulse.plans.joins import join_skewed
from postpulse.settings import HOUR


def join_as_of(
    df: DataFrame,
    events: DataFrame,
    key: str,
    time_col: str,
    period: Column | None = None,
) -> DataFrame:
    """Join each row to its key's latest event at or before its timestamp, as the struct ``latest``.

    Ties go to the greatest event, comparing the remaining columns in order. ``latest`` is null if
    no event matches. Both sides are first reduced to one row per key and timestamp, then
    forward-filled per key and ``period``, starting from the last event of the preceding periods.
    ``period`` defaults to the hour; a custom expression must be non-decreasing in time.
    """
    payload_cols = [name for name in events.columns if name not in (key, time_col)]
    event_structs = events.select(
        key, time_col, struct(time_col, *payload_cols).alias("event")
    )
    timeline = (
        event_structs.unionByName(df.select(key, time_col), allowMissingColumns=True)
        .groupBy(key, time_col)
        .agg(F.max("event").alias("event"))
        .withColumn("period", floor_time(time_col, HOUR) if period is None else period)
    )
    prior_window = (
        Window.partitionBy(key)
        .orderBy("period")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    seed_events = (
        timeline.groupBy(key, "period")
        .agg(F.max("event").alias("event"))
        .select(key, "period", F.max("event").over(prior_window).alias("event"))
    )
    # A seed row has a null timestamp, so it sorts first in its period.
    fill_window = Window.partitionBy(key, "period").orderBy(asc_nulls_first(time_col))
    latest_events = timeline.unionByName(seed_events, allowMissingColumns=True).select(
        key, time_col, F.max("event").over(fill_window).alias("latest")
    )
    return join_skewed(df, latest_events, [key, time_col], "left")
