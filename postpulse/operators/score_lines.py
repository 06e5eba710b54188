"""Parsing of headerless ``score,latitude,longitude`` lines into scored points."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import btrim, coalesce, col, get, lit, split

from postpulse.functions.geometry import in_box
from postpulse.functions.numbers import is_finite, parse_decimal
from postpulse.plans.rows import evaluate_once
from postpulse.settings import BoundingBox

FIELDS = ("score", "lat", "lon")
WORLD_BOUNDS = BoundingBox(south=-90.0, north=90.0, west=-180.0, east=180.0)


def _parse(lines: DataFrame) -> DataFrame:
    field_exprs = {
        name: parse_decimal(btrim(get("fields", index), lit(" \t\r")))
        for index, name in enumerate(FIELDS)
    }
    split_lines = lines.withColumn("fields", split("line", ",", len(FIELDS) + 1))
    parsed = evaluate_once(split_lines.withColumns(field_exprs).drop("fields"), *FIELDS)
    is_valid = is_finite("score") & in_box(col("lat"), col("lon"), WORLD_BOUNDS)
    return parsed.withColumn("is_valid", coalesce(is_valid, lit(False)))


def points(lines: DataFrame, *extra_cols: str) -> DataFrame:
    """``(line_id, score, lat, lon)`` for each line that starts with a score and a place on earth.

    Further fields are ignored, and equal lines stay separate observations.
    """
    return _parse(lines).filter("is_valid").select("line_id", *FIELDS, *extra_cols)


def find_malformed_lines(lines: DataFrame, *extra_cols: str) -> DataFrame:
    """Return ``(line_id, line)`` for every invalid line, including blank lines and headers.

    The ``file`` and ``line_no`` columns are preserved when present.
    """
    source_cols = [name for name in ("file", "line_no") if name in lines.columns]
    return (
        _parse(lines)
        .filter(~col("is_valid"))
        .select("line_id", "line", *source_cols, *extra_cols)
    )
