"""Parse states from a log of reverse-geocoder replies.

Addresses have the format ``street, town, ..., state, postcode, country``. The postcode may be
missing, and the address is null when the call timed out.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    lit,
    size,
    split,
    struct,
    substr,
    try_element_at,
    when,
)

from postpulse.functions.numbers import snap_to_zero
from postpulse.operators.regions import RegionIndex
from postpulse.plans.joins import Lookup
from postpulse.plans.rows import evaluate_once
from postpulse.settings import HOME_COUNTRY

NO_STATE = "none"
# Matches digits after the separating space, alone or first in a list such as "78701;78702".
_POSTCODE = r"(?s)\A[^;]\d+(?:;|\z)"
_LOCATION_KEYS = ["lat", "lon"]


def with_address_states(
    df: DataFrame, codes: DataFrame, country: str = HOME_COUNTRY
) -> DataFrame:
    """Parse ``address`` and add ``status``, ``state_name`` and ``state_code`` columns.

    The status is ``ok`` or the reason the code is missing: ``timeout``, ``short``, ``foreign`` or
    ``unknown_state``. An extended postcode like ``78701-1234`` is parsed as an unknown state.
    """
    last, second_last, third_last = (
        try_element_at("parts", lit(index)) for index in (-1, -2, -3)
    )
    failure_reason = (
        when(col("address").isNull(), "timeout")
        .when(size("parts") <= 3, "short")
        .when(last != f" {country}", "foreign")
    )
    raw_state = when(second_last.rlike(_POSTCODE), third_last).otherwise(second_last)
    parsed = (
        df.withColumn("parts", split("address", ","))
        .withColumn("problem", failure_reason)
        .withColumn(
            "state_name", when(col("problem").isNull(), substr(raw_state, lit(2)))
        )
        .drop("parts")
    )
    joined = Lookup(codes, ["state_name"]).attach(
        evaluate_once(parsed, "problem", "state_name")
    )
    lookup_status = when(col("state_code").isNull(), "unknown_state").otherwise("ok")
    status = coalesce("problem", lookup_status).alias("status")
    return joined.select(*df.columns, status, "state_name", "state_code")


def get_geocoded_locations(points: DataFrame, replies: DataFrame) -> DataFrame:
    """Return one row per distinct location in ``points``, joined with its geocoder result.

    ``address`` is the latest non-null address and ``n_timeouts`` counts the calls that timed out.
    Both sides are aggregated to one row per location first, so hot locations don't skew the join.
    """
    locations = points.groupBy(*_LOCATION_KEYS).agg(
        F.min("line_id").alias("first_line_id"),
        count("*").alias("n_points"),
        F.sum("score").alias("score_sum"),
    )
    has_address = col("address").isNotNull()
    latest_reply = F.max(when(has_address, struct("asked_at", "reply_id", "address")))
    addresses = replies.groupBy(*_LOCATION_KEYS).agg(
        latest_reply["address"].alias("address"),
        count_if(~has_address).alias("n_timeouts"),
    )
    return locations.join(addresses, _LOCATION_KEYS, "left").fillna(0, ["n_timeouts"])


def filter_pending_locations(locations: DataFrame) -> DataFrame:
    """Return the ``get_geocoded_locations`` rows that still need a geocoder call."""
    return locations.filter(col("address").isNull()).select(
        "first_line_id", "lat", "lon", "n_points", "n_timeouts"
    )


def state_means(locations: DataFrame, codes: DataFrame) -> DataFrame:
    """Aggregate ``get_geocoded_locations`` rows into ``(state_code, n_points, mean_score)``.

    Locations without a state are dropped.
    """
    n_points = F.sum("n_points")
    return (
        with_address_states(locations, codes)
        .filter(col("state_code").isNotNull())
        .groupBy("state_code")
        .agg(
            n_points.alias("n_points"),
            snap_to_zero(F.sum("score_sum") / n_points).alias("mean_score"),
        )
    )


def compute_state_agreement(
    replies: DataFrame, codes: DataFrame, states: RegionIndex
) -> DataFrame:
    """Cross-tabulate states parsed from addresses against states found from boundary polygons."""
    geocoded = with_address_states(replies.filter(col("address").isNotNull()), codes)
    located = states.locate(
        geocoded.select("lat", "lon", col("state_code").alias("address_code"))
    )
    counts = (
        located.select("address_code", col("state_code").alias("shape_code"))
        .fillna(NO_STATE)
        .groupBy("address_code", "shape_code")
        .agg(count("*").alias("n_replies"))
    )
    total = F.sum("n_replies").over(Window.partitionBy("address_code"))
    return counts.withColumn("share", col("n_replies") / total)
