"""Compare spatial joins with brute-force results under broadcast and shuffle join strategies."""

import math
import random
from itertools import pairwise, permutations

import pytest

from gridlapse.operators import spatial
from tests.sample_tables import create_df, create_input_df, make_square_ring


@pytest.fixture(params=["10MB", "-1"], ids=["broadcast", "shuffled"], autouse=True)
def join_strategy(request, setting):
    setting("spark.sql.autoBroadcastJoinThreshold", request.param)


def _create_points_df(spark, rows, key="id"):
    return create_df(spark, rows, **{key: "int"}, lat="double", lon="double")


def _generate_grid_points(seed, count, extent):
    """Generate random points on a 1/8-degree grid so distance ties and cell boundary hits are common."""
    rng = random.Random(seed)
    return [
        (i, *(rng.randint(-8 * extent, 8 * extent) / 8 for _ in "xy"))
        for i in range(count)
    ]


def _distance(a, b):
    return math.sqrt((a[1] - b[1]) ** 2 + (a[2] - b[2]) ** 2)


def _polygon_contains(rings, lat, lon):
    edges = [
        pair for ring in rings for pair in pairwise(ring or []) if None not in pair
    ]
    crossing_edges = [(a, b) for a, b in edges if (a[1] > lat) != (b[1] > lat)]
    return (
        sum(
            lon < x1 + (lat - y1) * (x2 - x1) / (y2 - y1)
            for (x1, y1), (x2, y2) in crossing_edges
        )
        % 2
    )


@pytest.mark.parametrize("sites_per_array", [7, 100])
def test_finds_nearest_site_at_any_distance(spark, sites_per_array):
    sites = _generate_grid_points(1, 40, 3)
    distant_points = [
        (1000 + i, lat * 7, lon * 40) for i, lat, lon in _generate_grid_points(3, 50, 8)
    ]
    points = _generate_grid_points(2, 500, 8) + distant_points
    result_df = spatial.with_nearest_site(
        _create_points_df(spark, points),
        _create_points_df(spark, sites, "tag"),
        ["tag"],
        True,
        sites_per_array,
    )
    expected = {
        p[0]: min((_distance(p, site), site[0]) for site in sites) for p in points
    }
    assert dict(result_df.select("id", "nearest").collect()) == expected


def test_neighbor_pairs_radius_is_inclusive(spark):
    sites = _generate_grid_points(4, 120, 3)
    pairs = spatial.neighbor_pairs(_create_points_df(spark, sites), "id", 1.0).collect()
    expected = [(a[0], b[0]) for a, b in permutations(sites, 2) if _distance(a, b) <= 1]
    assert sorted(pairs) == expected


def test_containing_polygon_with_holes_overlaps_and_gaps(spark):
    rng = random.Random(5)

    def make_star_ring(lon, lat):
        polar_coords = [
            (rng.uniform(0.3, 2), math.radians(angle)) for angle in range(0, 360, 12)
        ]
        ring = [
            (lon + r * math.cos(angle), lat + r * math.sin(angle))
            for r, angle in polar_coords
        ]
        return [*ring, ring[0]]

    shapes = [
        [make_star_ring(x, y), make_square_ring(x - 0.125, y - 0.125, 0.25)]
        for _, x, y in _generate_grid_points(6, 8, 3)
    ]
    null_vertex_ring = make_star_ring(2, 2)
    null_vertex_ring[3] = None
    shapes += [
        [make_square_ring(0, 0)],
        [make_square_ring(1, 0)],
        [null_vertex_ring],
        [make_star_ring(-1, -3)[:-4]],
    ]
    polygons = [(f"{i:05d}", "name", rings) for i, rings in enumerate(shapes)]
    polygons += [polygons[0], ("00008", "name", [make_square_ring(0.5, 0.5)])]
    # Add near-duplicate rows for one county that differ only by a null ring, empty ring or null vertex.
    base_rings = [make_square_ring(x, 3.5) for x in (-5, -3.5, 3.5)]
    near_duplicates = [
        [base_rings[0], None],
        [base_rings[1], []],
        [[*base_rings[2], None]],
    ]
    polygons += [
        ("", "name", rings)
        for rings in [*near_duplicates, *([ring] for ring in base_rings)]
    ]
    points = _generate_grid_points(7, 1500, 5)

    result_df = spatial.with_containing_polygon(
        _create_points_df(spark, points * 2),
        create_input_df(spark, "county_polygons", polygons),
        ["fips_code"],
    )
    expected = {
        i: min(
            (fips for fips, _, rings in polygons if _polygon_contains(rings, lat, lon)),
            default=None,
        )
        for i, lat, lon in points
    }
    assert dict(result_df.select("id", "fips_code").collect()) == expected
