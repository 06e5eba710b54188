"""Grid-based sentiment aggregation for maps below state level.

Points are partially aggregated per cell before any shuffle. The number of cells is bounded, so the
cost of downstream steps does not depend on the number of points.
"""

from collections.abc import Sequence
from itertools import product

from pyspark.sql import Column, DataFrame, GroupedData
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_or,
    coalesce,
    col,
    count,
    explode,
    floor,
    lit,
    posexplode,
    sqrt,
    struct,
    var_pop,
    when,
)

from postpulse.functions.geometry import grid_cell
from postpulse.functions.numbers import Z_95, snap_to_zero
from postpulse.plans.graphs import connected_components
from postpulse.plans.workspace import materialize_checkpoint

# Cell sizes in degrees by zoom level. Each is an integer multiple of the finest size.
ZOOM_SIZES = (4.0, 1.0, 0.25, 0.0625)

_NEIGHBOURHOOD_OFFSETS = tuple(product((-1, 0, 1), repeat=2))
_FORWARD_OFFSETS = tuple(offset for offset in _NEIGHBOURHOOD_OFFSETS if offset > (0, 0))


def _group_by_cell(points: DataFrame, cell_size: float) -> GroupedData:
    return points.groupBy(
        grid_cell(col("lon"), cell_size).cast("int").alias("cell_x"),
        grid_cell(col("lat"), cell_size).cast("int").alias("cell_y"),
    )


def _score_aggregates() -> list[Column]:
    return [
        count("*").alias("n"),
        F.sum("score").alias("score_sum"),
        F.min("score").alias("low"),
        F.max("score").alias("high"),
    ]


def _mean(sum_col: str) -> Column:
    return snap_to_zero(F.sum(sum_col) / F.sum("n"))


def _offset_cell(dx: int = 0, dy: int = 0) -> Column:
    return struct(
        (col("cell_x") + dx).alias("cell_x"), (col("cell_y") + dy).alias("cell_y")
    )


def _explode_offset_cells(offsets: Sequence[tuple[int, ...]]) -> Column:
    return explode(array(*(_offset_cell(*offset) for offset in offsets)))


def build_map_tiles(
    points: DataFrame, cell_sizes: Sequence[float] = ZOOM_SIZES
) -> DataFrame:
    """Roll up score count, mean, min and max per cell from the finest to every zoom level."""
    finest_size = min(cell_sizes)
    scales = lit([int(size / finest_size) for size in cell_sizes])
    cells = _group_by_cell(points, finest_size).agg(*_score_aggregates())
    return (
        cells.select("*", posexplode(scales).alias("zoom", "scale"))
        .groupBy(
            "zoom",
            floor(col("cell_x") / col("scale")).cast("int").alias("cell_x"),
            floor(col("cell_y") / col("scale")).cast("int").alias("cell_y"),
        )
        .agg(
            F.sum("n").alias("n_points"),
            _mean("score_sum").alias("mean_score"),
            F.min("low").alias("min_score"),
            F.max("high").alias("max_score"),
        )
    )


def find_hotspots(
    points: DataFrame, cell_size: float = 0.5, z_threshold: float = Z_95
) -> DataFrame:
    """Classify each cell by the z-score of its 3x3 neighbourhood mean against the overall mean."""
    cells = materialize_checkpoint(
        _group_by_cell(points, cell_size).agg(
            *_score_aggregates(), var_pop("score").alias("variance")
        )
    )
    n = col("n")
    overall_mean, has_variance = cells.agg(
        F.sum("score_sum") / F.sum(n), F.min("low") < F.max("high")
    ).first()
    z_score = lit(0.0)
    if has_variance:
        sum_of_squares = n * (
            col("variance") + (col("score_sum") / n - overall_mean) ** 2
        )
        stddev = cells.agg(sqrt(F.sum(sum_of_squares) / F.sum(n))).first()[0]
        z_score = snap_to_zero(
            (col("mean_score") - overall_mean) * sqrt("n_points") / stddev
        )
    neighbourhoods = (
        cells.withColumn("centre", _explode_offset_cells(_NEIGHBOURHOOD_OFFSETS))
        .groupBy("centre")
        .agg(
            F.sum(n).alias("n_points"),
            _mean("score_sum").alias("mean_score"),
            bool_or(col("centre") == _offset_cell()).alias("has_points"),
        )
        .filter("has_points")
        .select("centre.*", "n_points", "mean_score", z_score.alias("z"))
    )
    kind = when(col("z") > z_threshold, "hot").when(col("z") < -z_threshold, "cold")
    return neighbourhoods.withColumn("kind", kind.otherwise("plain"))


def find_dense_areas(
    points: DataFrame,
    cell_size: float = 1 / 16,
    min_points: int = 2,
    share_denominator: int = 20_000,
) -> DataFrame:
    """Cluster adjacent dense cells and return each cluster's centroid and mean score.

    A dense cell has at least ``min_points`` points and at least ``1 / share_denominator`` of all
    points. A cluster is identified by its westernmost cell, with ties going to the southernmost.
    """
    cells = materialize_checkpoint(
        _group_by_cell(points, cell_size).agg(
            count("*").alias("n"),
            *(F.sum(name).alias(f"{name}_sum") for name in ("lat", "lon", "score")),
        )
    )
    n = col("n")
    total_points = cells.agg(F.sum("n")).first()[0] or 0
    dense_cells = cells.filter(
        (n >= min_points) & (n * share_denominator >= total_points)
    ).withColumn("node", _offset_cell())
    neighbours = dense_cells.select(
        col("node").alias("source"),
        _explode_offset_cells(_FORWARD_OFFSETS).alias("target"),
    )
    edges = neighbours.join(
        dense_cells.select(col("node").alias("target")), "target", "semi"
    )
    return (
        dense_cells.join(connected_components(edges), "node", "left")
        .groupBy(coalesce("component", "node").alias("area"))
        .agg(
            count("*").alias("n_cells"),
            F.sum(n).alias("n_points"),
            _mean("lat_sum").alias("center_lat"),
            _mean("lon_sum").alias("center_lon"),
            _mean("score_sum").alias("mean_score"),
        )
        .select(
            "area.*", "n_cells", "n_points", "center_lat", "center_lon", "mean_score"
        )
    )
