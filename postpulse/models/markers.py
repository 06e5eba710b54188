"""K-means clustering of scored points into map markers.

Centers are initialized to the cell means of a regular grid, and no iteration increases the sum of
squared distances, so the markers are never worse than that grid. K-means runs on a fine subgrid
whose size doesn't depend on the number of points; the points are usually scanned only twice.
"""

import math

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_min,
    array_position,
    col,
    count,
    desc,
    expr,
    first,
    floor,
    least,
    lit,
    when,
)

from postpulse.functions.geometry import grid_cell, in_box
from postpulse.functions.json_values import nested_literal
from postpulse.functions.numbers import mean_score
from postpulse.plans.ranking import first_per_group
from postpulse.plans.workspace import materialize_checkpoint
from postpulse.settings import MAINLAND_BOUNDS, BoundingBox

SUBDIVISIONS = 64
MIN_IMPROVEMENT = 0.02

Center = tuple[float, float]


def _centroid() -> list[Column]:
    return [
        (F.sum(col(name) * col("n")) / F.sum("n")).alias(name)
        for name in ("lon", "lat")
    ]


def _extract_centers(clusters: list[Row]) -> list[Center]:
    return sorted({(row.lon, row.lat) for row in clusters})


def _aggregate_to_grid(
    points: DataFrame, box: BoundingBox, n_columns: int, n_rows: int
) -> DataFrame:
    """Return the point count ``n`` and centroid of each subgrid cell ``(x, y)``."""

    def subcell_index(name: str, low: float, high: float, n_cells: int) -> Column:
        n_subcells = n_cells * SUBDIVISIONS
        return least(
            grid_cell(col(name) - low, (high - low) / n_subcells), lit(n_subcells - 1)
        )

    x = subcell_index("lon", box.west, box.east, n_columns)
    y = subcell_index("lat", box.south, box.north, n_rows)
    return points.groupBy(x.alias("x"), y.alias("y")).agg(
        *_centroid(), F.sum("n").alias("n")
    )


def _assign_nearest_center(points: DataFrame, centers: list[Center]) -> DataFrame:
    """Add the nearest ``center``, its ``marker_no``, and the weighted squared distance ``cost``."""
    centers_array = nested_literal(centers, "array<array<double>>")
    # Inline the distances for code generation; a lambda over the centers would be interpreted.
    distances = ", ".join(
        f"pow(lon - ({x!r}D), 2) + pow(lat - ({y!r}D), 2)" for x, y in centers
    )
    min_distance = array_min("distances")
    return (
        points.withColumn(
            "distances", expr(f"cast(array({distances}) AS array<double>)")
        )
        .withColumn("marker_no", array_position("distances", min_distance).cast("int"))
        .withColumns(
            {
                "cost": col("n") * min_distance,
                "center": centers_array[col("marker_no") - 1],
            }
        )
    )


def _k_means(subcells: DataFrame) -> list[Center]:
    """Run k-means from the grid's cell means until cost improves by at most ``MIN_IMPROVEMENT``."""
    cell_keys = [floor(col(name) / SUBDIVISIONS) for name in ("x", "y")]
    clusters, previous_cost = (
        subcells.groupBy(*cell_keys).agg(*_centroid()).collect(),
        math.inf,
    )
    while True:
        assigned = _assign_nearest_center(subcells, _extract_centers(clusters)).groupBy(
            "marker_no"
        )
        clusters = assigned.agg(*_centroid(), F.sum("cost").alias("cost")).collect()
        cost = sum(row.cost for row in clusters)
        if cost >= (1 - MIN_IMPROVEMENT) * previous_cost:
            return _extract_centers(clusters)
        previous_cost = cost


def _fill_missing_clusters(
    points: DataFrame, centers: list[Center], n_clusters: int
) -> DataFrame:
    """Split clusters until ``n_clusters`` are non-empty or every location has its own.

    Returns one row per marker. Empty clusters are dropped, single-location clusters are centered on
    that location, and the highest-cost clusters get a new center at their farthest location. The
    loop terminates because a location that coincides with a center stays assigned to it.
    """
    can_split = (F.min("lon") < F.max("lon")) | (F.min("lat") < F.max("lat"))

    def center_coordinate(name: str, index: int) -> Column:
        return (
            when(can_split, first(col("center")[index]))
            .otherwise(F.min(name))
            .alias(name)
        )

    while True:
        assigned = _assign_nearest_center(points, centers)
        markers = materialize_checkpoint(
            assigned.groupBy("marker_no").agg(
                center_coordinate("lat", 1),
                center_coordinate("lon", 0),
                count("*").alias("n_points"),
                mean_score("score"),
                F.sum("cost").alias("cost"),
                can_split.alias("can_split"),
            )
        )
        clusters = sorted(markers.collect(), key=lambda row: (-row.cost, row.marker_no))
        to_split = [row.marker_no for row in clusters if row.can_split][
            : n_clusters - len(clusters)
        ]
        if to_split:
            members = assigned.filter(col("marker_no").isin(to_split))
            farthest = first_per_group(
                members, ["marker_no"], [desc("cost"), "lon", "lat"]
            )
            clusters += farthest.select("lon", "lat").collect()
        if _extract_centers(clusters) == centers:
            return markers
        centers = _extract_centers(clusters)


def marker_clusters(
    points: DataFrame,
    box: BoundingBox = MAINLAND_BOUNDS,
    n_columns: int = 10,
    n_rows: int = 5,
) -> DataFrame:
    """Cluster the points in ``box`` into ``n_columns * n_rows`` markers with their mean scores."""
    in_bounds = points.filter(in_box(col("lat"), col("lon"), box)).withColumn(
        "n", lit(1)
    )
    centers = _k_means(
        materialize_checkpoint(_aggregate_to_grid(in_bounds, box, n_columns, n_rows))
    )
    markers = _fill_missing_clusters(in_bounds, centers, n_columns * n_rows).drop(
        "cost", "can_split"
    )
    return markers.withColumnsRenamed({"lat": "center_lat", "lon": "center_lon"})
