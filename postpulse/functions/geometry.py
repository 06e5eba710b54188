"""Planar geometry on longitudes (x) and latitudes (y).

An edge is a struct ``(x1, y1, x2, y2)`` with its southern endpoint first. Two polygons that share
a boundary therefore compute exactly the same intersection, regardless of ring winding order.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    floor,
    greatest,
    hypot,
    least,
    lit,
    sequence,
    size,
    struct,
    transform,
    try_divide,
    when,
)

from postpulse.settings import BoundingBox


def in_box(lat: Column, lon: Column, bbox: BoundingBox) -> Column:
    """Check whether a point is within a bounding box (inclusive). NaN is treated as outside."""
    return lat.between(bbox.south, bbox.north) & lon.between(bbox.west, bbox.east)


def make_edge(start: Column, end: Column) -> Column:
    """Build the edge between two ``(lon, lat)`` vertices, southern endpoint first."""

    def to_struct(south: Column, north: Column) -> Column:
        return struct(
            south["lon"].alias("x1"),
            south["lat"].alias("y1"),
            north["lon"].alias("x2"),
            north["lat"].alias("y2"),
        )

    return when(start["lat"] <= end["lat"], to_struct(start, end)).otherwise(
        to_struct(end, start)
    )


def ring_edges(ring: Column) -> Column:
    """Return the edges between a ring's consecutive vertices, including the closing edge."""
    return transform(
        ring, lambda vertex, i: make_edge(vertex, ring[(i + 1) % size(ring)])
    )


def contains_point(edges: Column, lat: Column, lon: Column) -> Column:
    """Test point-in-polygon by casting a ray east across ``edges`` (even-odd rule).

    An edge includes only its southern endpoint, so a point on a boundary belongs to the polygon to
    its east, or to its north where the boundary is horizontal.
    """

    def intersects_ray(edge: Column) -> Column:
        x1, y1, x2, y2 = (edge[name] for name in ("x1", "y1", "x2", "y2"))
        return (
            (y1 <= lat) & (lat < y2) & (lon < x1 + (lat - y1) * (x2 - x1) / (y2 - y1))
        )

    return size(F.filter(edges, intersects_ray)) % 2 == 1


def distance_to_edge(edge: Column, lat: Column, lon: Column) -> Column:
    """Return the distance in degrees from a point to the nearest point on an edge."""
    edge_dx = edge["x2"] - edge["x1"]
    edge_dy = edge["y2"] - edge["y1"]
    dx, dy = lon - edge["x1"], lat - edge["y1"]
    projection = try_divide(
        dx * edge_dx + dy * edge_dy, edge_dx * edge_dx + edge_dy * edge_dy
    )
    clamped_projection = least(greatest(projection, lit(0.0)), lit(1.0))
    return hypot(dx - clamped_projection * edge_dx, dy - clamped_projection * edge_dy)


def grid_cell(degrees: Column, cell_size: float) -> Column:
    """Return the index of the grid cell containing a coordinate, counted from zero degrees."""
    return floor(degrees / cell_size)


def grid_cells(low: Column, high: Column, cell_size: float) -> Column:
    """Return the indices of all grid cells that a coordinate range overlaps."""
    return sequence(grid_cell(low, cell_size), grid_cell(high, cell_size))
