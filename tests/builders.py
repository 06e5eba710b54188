"""Builders for small test inputs."""

from collections.abc import Iterable, Mapping, Sequence
from datetime import datetime, timedelta
from itertools import count
from pathlib import Path
from typing import Any

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from postpulse import schemas
from postpulse.settings import HOME_COUNTRY
from postpulse.sources.readers import flatten_posts

START = datetime(2024, 11, 3, 8, 0)
TABLE_SCHEMAS = {
    "posts": schemas.POSTS_SCHEMA,
    "feed_lines": schemas.FEED_LINES_SCHEMA,
    "lexicon_lines": schemas.LEXICON_LINES_SCHEMA,
    "score_lines": schemas.SCORE_LINES_SCHEMA,
    "geocoder_replies": schemas.GEOCODER_REPLIES_SCHEMA,
    "state_shapes": schemas.STATE_SHAPES_SCHEMA,
    "state_codes": schemas.STATE_CODES_SCHEMA,
    "post_labels": schemas.POST_LABELS_SCHEMA,
}

Rows = Iterable[Mapping[str, Any] | Sequence[Any]]

_post_ids = count(1_000_000)


def at(minutes: float = 0, seconds: float = 0) -> datetime:
    """Return a timestamp offset from 08:00 UTC, one hour before Pacific daylight time ends."""
    return START + timedelta(minutes=minutes, seconds=seconds)


def make_post(
    text: str | None = "",
    minute: float = 0,
    place: tuple[float | None, float | None] | None = None,
    retweets: int | None = None,
    **overrides: Any,
) -> dict[str, Any]:
    """Build an English post with no ingestion delay; ``place`` is ``(lat, lon)``."""
    return {
        "post_id": next(_post_ids),
        "created_at": at(minute),
        "received_at": at(minute),
        "user_id": 1,
        "text": text,
        "lang": "en",
        "geo": place,
        "retweeted_status": None if retweets is None else (retweets,),
    } | overrides


def rectangle(
    west: float, south: float, east: float, north: float
) -> list[tuple[float, float]]:
    """Return a rectangle as a closed ring of ``(lon, lat)`` vertices."""
    return [(west, south), (east, south), (east, north), (west, north), (west, south)]


def shape(
    region_id: int, name: str, *rings: list, country: str = HOME_COUNTRY
) -> tuple:
    """Build a ``state_shapes`` row."""
    return (region_id, name, country, list(rings))


def lexicon_lines(*lines: str) -> list[tuple[int, str]]:
    """Build ``lexicon_lines`` rows with line numbers starting at 1."""
    return list(enumerate(lines, start=1))


def _to_arrow_table(rows: Rows, schema: str) -> pa.Table:
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))
    records = [
        row if isinstance(row, Mapping) else dict(zip(arrow_schema.names, row))
        for row in rows
    ]
    return pa.Table.from_pylist(records, arrow_schema)


def make_df(spark: SparkSession, rows: Rows, schema: str) -> DataFrame:
    """Create a DataFrame from tuples or dicts, treating naive datetimes as UTC."""
    return spark.createDataFrame(_to_arrow_table(rows, schema))


def posts(spark: SparkSession, *rows: Mapping[str, Any]) -> DataFrame:
    """Create a DataFrame of flattened posts."""
    return flatten_posts(make_df(spark, rows, schemas.POSTS_SCHEMA))


def parquet(path: Path, rows: Rows, schema: str) -> str:
    """Write a single Parquet file atomically and return its path."""
    path.parent.mkdir(parents=True, exist_ok=True)
    temp_path = path.with_name(f"_{path.name}")
    pq.write_table(_to_arrow_table(rows, schema), temp_path)
    return str(temp_path.replace(path))


def write_data_dir(data_dir: Path, **tables: Rows) -> str:
    """Write all input tables to a directory; omitted tables are written empty."""
    for name, schema in TABLE_SCHEMAS.items():
        parquet(data_dir / f"{name}.parquet", tables.get(name, ()), schema)
    return str(data_dir)
