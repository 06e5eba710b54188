"""Running sentiment totals per state, updated by daily incremental loads of score lines."""

import re
from datetime import date
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit

from postpulse import files
from postpulse.functions.numbers import snap_to_zero
from postpulse.functions.times import start_of_day, utc_date
from postpulse.jobs import lookups
from postpulse.operators import score_lines
from postpulse.plans.rows import empty_dataframe
from postpulse.plans.workspace import materialize_checkpoint
from postpulse.settings import DAY
from postpulse.sources import readers, writers

_SCHEMA = (
    "state_code string, n_new bigint, n_points bigint, score_sum double, load_date date"
)
_LINE_COUNT_FILE = "_n_lines.json"


def _written_between(start: date | None, end: date | None) -> Column:
    """Check whether ``written_at`` is in the UTC date range ``[start, end)``; None is unbounded."""
    written_at = col("written_at")
    start_filter = lit(True) if start is None else written_at >= start_of_day(start)
    return (
        start_filter if end is None else start_filter & (written_at < start_of_day(end))
    )


class StateTotals:
    """Snapshots of the running totals after each load, one partition per day under ``totals``.

    A partition is complete once it has Spark's ``_SUCCESS`` marker. The same marker records that
    the day is loaded, so the totals and the load status are always consistent.
    """

    def __init__(self, spark: SparkSession, output: str) -> None:
        self.spark = spark
        self.output = output

    def loaded_days(self) -> list[date]:
        """Return the loaded days, oldest first."""
        markers = files.matching(
            self.spark, f"{self.output}/totals/load_date=*/_SUCCESS"
        )
        return [
            date.fromisoformat(re.search(r"=([\d-]+)/_SUCCESS$", path)[1])
            for path in markers
        ]

    def is_pending(self) -> Column:
        """Return a filter for lines written on a day not yet loaded or on the latest loaded day."""
        finalized_days = self.loaded_days()[:-1]
        gaps = zip(
            [None, *(day + DAY for day in finalized_days)], [*finalized_days, None]
        )
        filters = [
            _written_between(start, end)
            for start, end in gaps
            if not start or start != end
        ]
        return reduce(or_, filters)

    def has_grown(self, day: date, n_lines: int) -> bool:
        """Return whether a day has more lines than were previously loaded.

        Raises ValueError if it has fewer, because the new lines can't be identified.
        """
        n_loaded = files.read_json(self.spark, self._folder(day), _LINE_COUNT_FILE) or 0
        if n_lines < n_loaded:
            raise ValueError(
                f"{day} was loaded with {n_loaded} lines; give all of it or none"
            )
        return n_lines > n_loaded

    def load(self, day: date, daily_totals: DataFrame, n_lines: int) -> None:
        """Add one day's ``(state_code, n_new, score_sum)`` to the previous snapshot's totals.

        The latest loaded day can be reloaded, which overwrites its partition.
        """
        other_days = [
            loaded_day for loaded_day in self.loaded_days() if loaded_day != day
        ]
        if other_days and day < other_days[-1]:
            raise ValueError(
                f"cannot load {day}, because the later day {other_days[-1]} is loaded"
            )
        previous_totals = (
            self._read(other_days[-1:]).drop("load_date").withColumn("n_new", lit(0))
        )
        totals = (
            previous_totals.unionByName(
                daily_totals.withColumn("n_points", col("n_new"))
            )
            .groupBy("state_code")
            .agg(
                *(
                    F.sum(name).alias(name)
                    for name in ("n_new", "n_points", "score_sum")
                )
            )
        )
        writers.write_table(totals, self.output, f"totals/load_date={day}")
        files.write_json(self.spark, self._folder(day), _LINE_COUNT_FILE, n_lines)

    def history(self) -> DataFrame:
        """Return the new and cumulative point counts and running mean score per state and load."""
        mean_score = snap_to_zero(col("score_sum") / col("n_points")).alias(
            "mean_score"
        )
        snapshots = self._read(self.loaded_days())
        return snapshots.select(
            "load_date", "state_code", "n_new", "n_points", mean_score
        )

    def _folder(self, day: date) -> str:
        return f"{self.output}/totals/load_date={day}"

    def _read(self, days: list[date]) -> DataFrame:
        if not days:
            return empty_dataframe(self.spark, _SCHEMA)
        reader = self.spark.read.schema(_SCHEMA).option(
            "basePath", f"{self.output}/totals"
        )
        return reader.parquet(*map(self._folder, days))


def merge_state_totals(
    spark: SparkSession,
    scores: str,
    shapes: str,
    output: str,
    codes: str | None = None,
    through: date | None = None,
) -> DataFrame:
    """Incrementally merge each pending day of score lines into the stored totals per state.

    The latest loaded day is reloaded if its line count grew; earlier loaded days are never reread.
    All pending days are aggregated in a single pass, then committed oldest first.
    """
    files.validate_paths(spark, output, scores=scores, shapes=shapes, codes=codes)
    totals = StateTotals(spark, output)
    pending_filter = totals.is_pending() & _written_between(
        None, through and through + DAY
    )
    lines = readers.read_score_lines(spark, scores, pending_filter)
    lines = lines.withColumn("load_date", utc_date("written_at"))
    line_counts = dict(lines.groupBy("load_date").count().collect())
    pending_days = [
        day for day in sorted(line_counts) if totals.has_grown(day, line_counts[day])
    ]
    if not pending_days:
        return totals.history()
    lines = lines.filter(_written_between(pending_days[0], None))
    malformed = score_lines.find_malformed_lines(lines, "load_date")
    writers.partition_overwrite_writer(malformed, "load_date").parquet(
        f"{output}/quarantine"
    )
    daily_totals = materialize_checkpoint(
        lookups.load_states(spark, shapes, codes)
        .in_states(score_lines.points(lines, "load_date"))
        .groupBy("load_date", "state_code")
        .agg(count("*").alias("n_new"), F.sum("score").alias("score_sum"))
    )
    for day in pending_days:
        totals.load(
            day,
            daily_totals.filter(col("load_date") == day).drop("load_date"),
            line_counts[day],
        )
    return totals.history()
