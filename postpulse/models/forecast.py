"""One-step-ahead forecasts of hashtag counts.

Each tag is exponentially smoothed at several rates, from low rates that suit stationary noise to
one that repeats the last count and suits bursts. The forecast is an average of the smoothed levels,
weighted inversely by their recent errors.
"""

from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    coalesce,
    col,
    collect_list,
    desc,
    explode,
    floor,
    greatest,
    least,
    lit,
    posexplode,
    sequence,
    size,
    sort_array,
    sqrt,
    struct,
    timestamp_micros,
    unix_micros,
)

from postpulse.functions.times import duration_micros
from postpulse.operators.hashtags import count_tags_per_pane
from postpulse.plans.joins import Lookup
from postpulse.plans.ranking import top_overall
from postpulse.plans.workspace import stage_to_parquet
from postpulse.settings import FIVE_MINUTES, HASHTAG_LEADERBOARD

SMOOTHING_RATES = (0.05, 0.1, 0.2, 0.35, 0.6, 1.0)
# Levels are clamped to this many standard deviations from the last count, so they track bursts.
NOISE_DEVIATIONS = 2.0
ERROR_DECAY = 0.85
# A level with twice the error of another gets about an eighth of its weight.
ERROR_POWER = 3


def _smoothing_state(
    period_no: Column, actual: Column, level: Column, error: Column
) -> Column:
    """Build the state struct: last period, its count, updated level and decayed squared error."""
    fields = {"period_no": period_no, "actual": actual, "level": level, "error": error}
    return struct(*(value.alias(name) for name, value in fields.items()))


def _smooth(initial_state: Column, series: Column, rate: Column) -> Column:
    """Exponentially smooth a ``(period_no, actual)`` series and return the final state.

    Any gap must follow a zero count. The level decays geometrically over a gap, so a gap of any
    length is computed in one step.
    """

    def update(state: Column, period: Column) -> Column:
        gap = coalesce(period["period_no"] - state["period_no"] - 1, lit(0))
        level_decay_sq = (1 - rate) ** 2
        gap_decay = lit(ERROR_DECAY) ** gap
        gap_error = (
            state["level"] ** 2
            * (gap_decay - level_decay_sq**gap)
            / (ERROR_DECAY - level_decay_sq)
        )
        count = period["actual"]
        error = gap_decay * state["error"] + gap_error
        residual = count - state["level"] * (1 - rate) ** gap
        noise_bound = NOISE_DEVIATIONS * sqrt(count + 1)
        lag = least(greatest((1 - rate) * residual, -noise_bound), noise_bound)
        return _smoothing_state(
            period["period_no"],
            count,
            count - lag,
            ERROR_DECAY * error + residual * residual,
        )

    return aggregate(series, initial_state, update)


def _build_series(
    counts: DataFrame, top_tags: Lookup, first_period: int, last_period: int
) -> DataFrame:
    """Build a sparse ``series`` of counts for each top tag.

    It covers the nonzero periods, the period after each, and every period in the inclusive range.
    """
    observed = top_tags.attach(counts, "semi").select("tag", "period_no", "actual")
    next_periods = observed.select(
        "tag", least(col("period_no") + 1, lit(last_period)), lit(0)
    )
    test_range = top_tags.table.select(
        "tag", explode(sequence(lit(first_period), lit(last_period))), lit(0)
    )
    return (
        observed.union(next_periods)
        .union(test_range)
        .groupBy("tag", "period_no")
        .agg(F.sum("actual").alias("actual"))
        .groupBy("tag")
        .agg(sort_array(collect_list(struct("period_no", "actual"))).alias("series"))
    )


def backtest(
    posts: DataFrame,
    period: timedelta = FIVE_MINUTES,
    test_periods: int = 36,
    n_tags: int = HASHTAG_LEADERBOARD.size,
) -> DataFrame:
    """Return ``(tag, period_start, actual, forecast, baseline)`` for the last ``test_periods``.

    Covers the ``n_tags`` most used tags before the test window. Each forecast uses all earlier
    periods and no others; the baseline repeats the previous count.
    """

    def to_period_no(timestamp: Column | str) -> Column:
        return floor(unix_micros(timestamp) / duration_micros(period)).alias(
            "period_no"
        )

    last_period = posts.agg(to_period_no(F.max("created_at"))).first()[0] or 0
    first_period = last_period - test_periods + 1
    panes = count_tags_per_pane(posts, period)
    counts = stage_to_parquet(
        panes.select("tag", to_period_no("pane_start"), col("n").alias("actual"))
    )
    totals = (
        counts.filter(col("period_no") < first_period)
        .groupBy("tag")
        .agg(F.sum("actual").alias("n"))
    )
    top_tags = Lookup(
        top_overall(totals, [desc("n"), "tag"], n_tags).select("tag"), ["tag"]
    )

    rate = col("rate")
    null_bigint = lit(None).cast("bigint")
    history = F.slice("series", 1, size("series") - test_periods)
    fitted_state = _smooth(
        _smoothing_state(null_bigint, null_bigint, lit(0.0), lit(0.0)), history, rate
    )
    test_series = F.slice("series", -test_periods, test_periods)
    states = (
        _build_series(counts, top_tags, first_period - 1, last_period)
        .withColumn("rate", explode(lit(list(SMOOTHING_RATES))))
        .select("tag", rate, fitted_state.alias("learned"), test_series.alias("tested"))
        .select("*", posexplode("tested").alias("n_before", "period"))
        .withColumn(
            "state", _smooth(col("learned"), F.slice("tested", 1, "n_before"), rate)
        )
    )
    weight = (col("state.error") + 1) ** -ERROR_POWER
    period_start = timestamp_micros(col("period.period_no") * duration_micros(period))
    return states.groupBy(
        "tag", period_start.alias("period_start"), "period.actual"
    ).agg(
        (F.sum(weight * col("state.level")) / F.sum(weight)).alias("forecast"),
        F.max("state.actual").alias("baseline"),
    )


def errors(forecasts: DataFrame) -> DataFrame:
    """Return the sum of squared errors for the forecast and baseline of a ``backtest``."""
    actual = col("actual")
    return forecasts.agg(
        F.count("*").alias("n_tested"),
        F.sum((col("forecast") - actual) ** 2).alias("squared_error"),
        F.sum((col("baseline") - actual) ** 2).alias("baseline_squared_error"),
    )
