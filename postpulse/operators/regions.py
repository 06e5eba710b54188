"""Spatial joins of points to state polygons.

Polygons are indexed on a grid with one row per cell, holding only the edges relevant to that cell.
Locating a point is an equi-join on its cell plus a point-in-polygon test against a few edges. The
join never fans out or regroups points, so it needs no shuffle, is unaffected by spatial skew and
works on streams.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_min,
    col,
    collect_list,
    explode,
    get,
    greatest,
    least,
    sequence,
    sort_array,
    struct,
    when,
)

from postpulse.functions import geometry
from postpulse.functions.numbers import ZERO_TOLERANCE, is_finite, snap_to_zero
from postpulse.plans.joins import Lookup
from postpulse.plans.ranking import first_per_group
from postpulse.plans.rows import evaluate_once, repartition_across_cores
from postpulse.settings import HOME_COUNTRY

# A point is tested against the edges at its latitude, so a small cell height means fewer edges.
CELL_WIDTH = 1.0
CELL_HEIGHT = 0.25

_CELL_COLUMNS = ("cell_x", "cell_y")


def with_state_codes(
    shapes: DataFrame, state_codes: DataFrame, country: str = HOME_COUNTRY
) -> DataFrame:
    """Add ``state_code`` to polygons; it is null outside ``country`` and for unmatched names."""
    joined = shapes.join(state_codes, "state_name", "left")
    return joined.withColumn(
        "state_code", when(col("country") == country, col("state_code"))
    )


def _explode_edges(shapes: DataFrame) -> DataFrame:
    """Return one row per ``edge``, with the polygon's attributes in a ``region`` struct, id first."""
    attribute_cols = [
        name for name in shapes.columns if name not in ("region_id", "rings")
    ]
    rings = shapes.select(
        struct("region_id", *attribute_cols).alias("region"),
        explode("rings").alias("ring"),
    )
    return rings.select(
        "region", explode(geometry.ring_edges(col("ring"))).alias("edge")
    )


def _edge_min_lon(edge: Column) -> Column:
    return least(edge["x1"], edge["x2"])


def _edge_max_lon(edge: Column) -> Column:
    return greatest(edge["x1"], edge["x2"])


def _with_cell(points: DataFrame, width: float, height: float) -> DataFrame:
    def cell_index(col_name: str, cell_size: float) -> Column:
        return when(is_finite(col_name), geometry.grid_cell(col(col_name), cell_size))

    return points.withColumns(
        {"cell_x": cell_index("lon", width), "cell_y": cell_index("lat", height)}
    )


def _index_polygons_by_cell(
    shapes: DataFrame, width: float, height: float
) -> DataFrame:
    """List the polygons that intersect each cell, with the edges needed for ray casting.

    A cell that no edge of a polygon crosses is entirely inside or outside it. The polygon is then
    listed with null edges or omitted, respectively, so most points need no point-in-polygon test.
    """
    edge, cell_x = col("edge"), col("cell_x")
    edges_by_grid_row = _explode_edges(shapes).select(
        "region",
        struct(
            edge,
            geometry.grid_cell(_edge_min_lon(edge), width).alias("first_x"),
            geometry.grid_cell(_edge_max_lon(edge), width).alias("last_x"),
        ).alias("piece"),
        explode(geometry.grid_cells(edge["y1"], edge["y2"], height)).alias("cell_y"),
    )
    cells = (
        repartition_across_cores(edges_by_grid_row, "cell_y")
        .groupBy("cell_y", "region")
        .agg(
            collect_list("piece").alias("pieces"),
            sequence(F.min("piece.first_x"), F.max("piece.last_x")).alias("xs"),
        )
        .withColumn("cell_x", explode("xs"))
        .withColumn(
            "pieces", F.filter("pieces", lambda segment: segment["last_x"] >= cell_x)
        )
    )
    edges = col("pieces.edge")
    is_boundary = array_min("pieces.first_x") <= cell_x
    is_inside = geometry.contains_point(
        edges, (col("cell_y") + 0.5) * height, (cell_x + 0.5) * width
    )
    polygon = struct("region", when(is_boundary, edges).alias("edges"))
    polygons = collect_list(when(is_boundary | is_inside, polygon))
    return cells.groupBy(*_CELL_COLUMNS).agg(sort_array(polygons).alias("outlines"))


class RegionIndex:
    """Spatial grid index for point-in-polygon lookups.

    ``shapes`` has a ``region_id``, ``rings`` of ``(lon, lat)`` vertices and any additional columns.
    Holes are excluded and islands included. Overlaps resolve to the lowest ``region_id``.
    """

    def __init__(
        self,
        shapes: DataFrame,
        cell_width: float = CELL_WIDTH,
        cell_height: float = CELL_HEIGHT,
    ) -> None:
        self._cell_size = (cell_width, cell_height)
        self._cells = Lookup(
            _index_polygons_by_cell(shapes, *self._cell_size), _CELL_COLUMNS
        )

    def locate(self, points: DataFrame) -> DataFrame:
        """Add the columns of the polygon containing each row's ``lat`` and ``lon``; null if none."""
        lat, lon = col("lat"), col("lon")
        containing_polygons = F.filter(
            "outlines",
            lambda polygon: polygon["edges"].isNull()
            | geometry.contains_point(polygon["edges"], lat, lon),
        )
        candidates = self._cells.attach(_with_cell(points, *self._cell_size))
        located = candidates.select(
            *points.columns, get(containing_polygons, 0)["region"].alias("region")
        )
        return evaluate_once(located, "region").select(*points.columns, "region.*")

    def in_states(self, points: DataFrame) -> DataFrame:
        """Return the rows inside a state, with its ``state_code``; see ``with_state_codes``."""
        located = self.locate(points).filter(col("state_code").isNotNull())
        return located.select(*points.columns, "state_code")


def build_state_index(shapes: DataFrame, state_codes: DataFrame) -> RegionIndex:
    """Build a spatial index of all polygons, enriched with state codes."""
    return RegionIndex(with_state_codes(shapes, state_codes))


def find_nearest_regions(
    points: DataFrame, shapes: DataFrame, max_degrees: float = 0.5
) -> DataFrame:
    """Return the rows within ``max_degrees`` of a polygon edge, with the nearest polygon's columns.

    Input rows must be unique, for example by including an id. Distances that differ only by
    rounding error are ties, which resolve to the lowest ``region_id``.
    """
    if max_degrees <= 0:
        raise ValueError("max_degrees must be positive")
    edge = col("edge")
    radius = max_degrees + ZERO_TOLERANCE
    cell_size = max(max_degrees, CELL_HEIGHT)
    x_cells = geometry.grid_cells(
        _edge_min_lon(edge) - radius, _edge_max_lon(edge) + radius, cell_size
    )
    y_cells = geometry.grid_cells(edge["y1"] - radius, edge["y2"] + radius, cell_size)
    edges_by_grid_column = _explode_edges(shapes).withColumn("cell_x", explode(x_cells))
    cells = (
        repartition_across_cores(edges_by_grid_column, "cell_x")
        .withColumn("cell_y", explode(y_cells))
        .groupBy(*_CELL_COLUMNS, "region")
        .agg(collect_list(edge).alias("edges"))
    )
    joined = Lookup(cells, _CELL_COLUMNS).attach(
        _with_cell(points, cell_size, cell_size), "inner"
    )
    distance = col("distance")
    candidates = (
        joined.withColumn("edge", explode("edges"))
        .withColumn("distance", geometry.distance_to_edge(edge, col("lat"), col("lon")))
        .filter(distance <= max_degrees)
        .groupBy(*points.columns, "region")
        .agg(F.min(distance).alias("distance"))
        .withColumn("least", F.min(distance).over(Window.partitionBy(*points.columns)))
    )
    nearest = candidates.filter(distance <= col("least") + ZERO_TOLERANCE)
    return first_per_group(nearest, points.columns, ["region"]).select(
        *points.columns, "region.*", snap_to_zero(distance).alias("distance_degrees")
    )


def find_nearest_states(
    points: DataFrame,
    shapes: DataFrame,
    state_codes: DataFrame,
    max_degrees: float = 0.5,
) -> DataFrame:
    """Match points outside all polygons, such as just offshore or on a lake, to the nearest state."""
    located = RegionIndex(shapes.select("region_id", "rings")).locate(points)
    unmatched = located.filter(col("region_id").isNull()).select(*points.columns)
    states = with_state_codes(shapes, state_codes).filter(col("state_code").isNotNull())
    return find_nearest_regions(
        unmatched, states.select("region_id", "state_code", "rings"), max_degrees
    )
