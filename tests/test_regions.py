"""Tests for point-in-polygon and nearest-region lookups."""

import math
from random import Random

import pytest

from postpulse import schemas
from postpulse.operators import regions
from tests.builders import make_df, rectangle, shape
from tests.compare import assert_rows

POINT_SCHEMA = "lon double, lat double"


def locate(spark, shapes, points, *cell_size):
    index = regions.RegionIndex(
        make_df(spark, shapes, schemas.STATE_SHAPES_SCHEMA), *cell_size
    )
    return index.locate(make_df(spark, points, POINT_SCHEMA)).select(
        "lon", "lat", "region_id"
    )


def contains(rings, lon, lat):
    edges = [
        sorted(edge, key=lambda v: v[1])
        for ring in rings
        for edge in zip(ring, ring[1:])
    ]
    return (
        sum(
            y1 <= lat < y2 and lon < x1 + (lat - y1) * (x2 - x1) / (y2 - y1)
            for (x1, y1), (x2, y2) in edges
        )
        % 2
    )


def test_locate_handles_holes_islands_boundaries_and_overlaps(spark, either_join):
    hole = rectangle(2, 2, 8, 8)
    island = rectangle(4, 4, 6, 6)
    shapes = [
        shape(3, "West", rectangle(0, 0, 10, 10), hole, island),
        shape(4, "East", rectangle(10, 0, 20, 10)[::-1]),
        shape(5, "North", rectangle(0, 10, 10, 20)),
        shape(1, "Claim", rectangle(18, 8, 22, 12), country="Elsewhere"),
    ]
    cases = [
        (1.0, 1.0, 3),
        (3.0, 3.0, None),
        (5.0, 5.0, 3),
        (10.0, 5.0, 4),
        (5.0, 10.0, 5),
        (0.0, 0.0, 3),
        (20.0, 5.0, None),
        (19.0, 9.0, 1),
        (None, 1.0, None),
        (0.5, math.nan, None),
        (math.inf, 1.0, None),
    ]
    assert_rows(locate(spark, shapes, [case[:2] for case in cases]), cases)


def test_nan_coordinates_do_not_match_polygon_containing_origin(spark):
    points = [(math.nan, 0.1), (0.5, math.nan)]
    located_df = locate(spark, [shape(1, "Around", rectangle(-5, -5, 5, 5))], points)
    assert [row.region_id for row in located_df.collect()] == [None, None]


@pytest.mark.parametrize("cell_size", [(1.0, 0.25), (0.3, 0.7), (50.0, 50.0)])
def test_grid_index_matches_brute_force_ray_casting(spark, cell_size):
    rng = Random(5)

    def generate_vertex():
        return rng.randrange(-20, 20) / 2, rng.randrange(-8, 8) * 0.6

    def generate_ring():
        vertices = [generate_vertex() for _ in range(rng.randint(3, 9))]
        return vertices + vertices[:1]

    shapes = [
        shape(region_id, "Any", generate_ring(), generate_ring())
        for region_id in range(4)
    ]
    points = [generate_vertex() for _ in range(1000)]
    points += [(rng.uniform(-11, 11), rng.uniform(-6, 6)) for _ in range(3000)]
    expected = [
        (*point, next((row[0] for row in shapes if contains(row[3], *point)), None))
        for point in points
    ]
    assert_rows(locate(spark, shapes, points, *cell_size), expected)


def test_nearest_region_uses_edge_distance_and_breaks_ties_by_lowest_id(spark):
    shapes = [
        shape(2, "A", rectangle(0, 0, 10, 10)),
        shape(1, "B", rectangle(10.6, 0, 20, 9)),
    ]
    cases = [
        (5.0, -0.5, 2, 0.5),
        (10.3, 5.0, 1, 0.3),
        (10.2, 5.0, 2, 0.2),
        (-0.15, -0.2, 2, 0.25),
    ]
    points_df = make_df(
        spark, [*(case[:2] for case in cases), (-0.4, -0.4)], POINT_SCHEMA
    )
    nearest_df = regions.find_nearest_regions(
        points_df, make_df(spark, shapes, schemas.STATE_SHAPES_SCHEMA)
    )
    assert_rows(nearest_df.select("lon", "lat", "region_id", "distance_degrees"), cases)
