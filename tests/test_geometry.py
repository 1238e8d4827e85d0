"""Tests for the geometry operators on shapes and site clusters not covered by the sample tables."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from halfmile.functions import shapes
from halfmile.functions.geodesy import ellipsoid_area, to_lonlat, to_utm
from halfmile.functions.vertices import POINT, POLYGONS
from halfmile.operators import layers, overlay, planar, territories
from tests.support import geometry
from tests.support.compare import assert_rows, rows_of
from tests.support.world import HALF_MILE, Layer

ORIGIN = complex(380_000, 3_730_000)


def closed(ring):
    return [(float(point.real), float(point.imag)) for point in [*ring, ring[0]]]


def make_zones_df(spark, layer):
    rows = [
        (code, [[closed(ring) for _, ring in shape]]) for code, shape in layer.items()
    ]
    return spark.createDataFrame(rows, f"zone int, polygons {POLYGONS}")


def make_sites_df(spark, centres):
    rows = [
        (site_id, (float(centre.real), float(centre.imag)))
        for site_id, centre in enumerate(centres)
    ]
    return spark.createDataFrame(rows, f"site_id bigint, centre {POINT}")


def random_points(rng, count, stddev):
    return rng.normal(0, stddev, count) + 1j * rng.normal(0, stddev, count)


def make_star_with_hole(rng, centre, size):
    """Build a star-shaped polygon with one hole, giving each ring a random winding order."""
    directions = np.exp(2j * np.pi * np.arange(24) / 24)
    radius_ranges = ((0.4, 1), (0.1, 0.35))
    shell, hole = (
        centre + size * rng.uniform(*r, 24) * directions[:: rng.choice([1, -1])]
        for r in radius_ranges
    )
    return [(1, shell), (-1, hole)]


def make_clustered_sites():
    """Generate a dense cluster of sites, a lattice, a ring around a tile corner, outliers and duplicates."""
    rng = np.random.default_rng(5)
    lattice = [complex(3000 + 64 * i, 64 * j) for i in range(4) for j in range(4)]
    ring = (
        complex(384_000, 3_732_480)
        - ORIGIN
        + 300 * np.exp(2j * np.pi * np.arange(12) / 12)
    )
    return list(
        ORIGIN
        + np.concatenate(
            [
                random_points(rng, 40, 2),
                lattice,
                ring,
                random_points(rng, 8, 4000),
                lattice[:2],
            ]
        )
    )


def test_projection_far_from_the_central_meridian(spark):
    points = [complex(lon, lat) for lon in (-130, -117, -104) for lat in (0, 34, 84)]
    result_df = (
        make_sites_df(spark, points)
        .withColumn("utm", to_utm("centre"))
        .withColumn("back", to_lonlat("utm"))
    )
    expected = geometry.project(np.array(points))
    assert_rows(
        result_df.select("site_id", "utm.*"),
        [(n, p.real, p.imag) for n, p in enumerate(expected)],
        0,
        1e-5,
    )
    assert_rows(
        result_df.select("site_id", "back.*"),
        [(n, p.real, p.imag) for n, p in enumerate(points)],
        0,
        1e-10,
    )


def test_area_of_large_and_thin_zones(spark):
    rings = [
        [-120 + 60j, -119 + 60j, -119 + 60.5j, -120 + 60.5j],
        [-118 + 34j, -117.9 + 34.1j, -117.95 + 34.051j],
    ]
    layer = Layer({code: [(1, np.array(ring))] for code, ring in enumerate(rings)})
    assert_rows(
        make_zones_df(spark, layer).select("zone", ellipsoid_area("polygons")),
        layer.areas.items(),
        rel=1e-6,
    )


@pytest.mark.parametrize(
    ("place", "radius", "cell_size"),
    [
        (-118 + 34j, HALF_MILE, 1 / 64),
        (-129 + 5j, 50, 0.0002),
        (-110 + 82j, 20_000, 0.7),
    ],
)
def test_clips_random_star_polygons(spark, place, radius, cell_size):
    rng = np.random.default_rng(3)
    origin = geometry.project(place)
    star_centres = origin + random_points(rng, 60, radius)
    stars = [
        make_star_with_hole(rng, centre, radius * rng.choice([0.05, 1, 4, 12]))
        for centre in star_centres
    ]
    layer = Layer(
        {
            code: [(sign, geometry.unproject(ring)) for sign, ring in star]
            for code, star in enumerate(stars)
        }
    )
    site_centres = origin + random_points(rng, 12, radius)
    buffers_df = layers.buffer_sites(make_sites_df(spark, site_centres), radius).select(
        "site_id", "outline"
    )
    clipped_df = overlay.clip_overlay(
        make_zones_df(spark, layer), buffers_df, cell_size
    )
    pieces = rows_of(clipped_df.select("site_id", "zone", "inside", "polygons"))
    pairs = [
        (piece.site, piece.zone, piece.inside)
        for piece in layer.cut_by(dict(enumerate(site_centres)), radius)
    ]
    assert_rows([row[:3] for row in pieces], pairs)
    for site_id, zone, _, polygons in pieces:
        geometry.assert_valid(polygons)
        expected = geometry.clip(
            layer[zone],
            geometry.unproject(geometry.buffer(site_centres[site_id], radius)),
        )
        area = geometry.planar_area(geometry.as_shape(polygons))
        assert area == pytest.approx(geometry.planar_area(expected), rel=1e-5)


def test_clips_zones_sharing_vertices_and_edges_with_buffer(spark):
    buffers_df = layers.buffer_sites(make_sites_df(spark, [ORIGIN])).select(
        "site_id", "outline"
    )
    [(_, outline)] = geometry.as_shape([[buffers_df.first().outline]])
    east_vertex = outline[0]
    rings = {
        0: [east_vertex, east_vertex + 0.01 - 0.001j, east_vertex + 0.01 + 0.001j],
        1: [outline[3], outline[4], outline[4] + 0.01, outline[3] + 0.01],
        2: outline,
        3: outline[:17],
    }
    df = overlay.clip_overlay(
        make_zones_df(spark, {code: [(1, ring)] for code, ring in rings.items()}),
        buffers_df,
    )
    summary_df = df.selectExpr(
        "zone", "inside", "area_proportion", "size(flatten(flatten(polygons)))"
    )
    assert_rows(
        summary_df,
        [
            (0, False, 0.0, 0),
            (1, False, 0.0, 0),
            (2, True, 1.0, 33),
            (3, True, 1.0, 18),
        ],
        within=1e-12,
    )


def test_planar_intersection_areas_of_random_star_polygons(spark):
    rng = np.random.default_rng(4)
    stars = {
        code: make_star_with_hole(rng, offset, 900)
        for code, offset in enumerate(random_points(rng, 6, 500))
    }
    trapezoids_df = planar.zone_trapezoids(make_zones_df(spark, stars), 130, 370)
    df = planar.intersection_areas(
        trapezoids_df,
        trapezoids_df.withColumnRenamed("zone", "other"),
        ["zone", "other"],
    )
    expected = [
        (a, b, geometry.intersection_area(stars[a], stars[b]))
        for a in stars
        for b in stars
    ]
    assert_rows(df, [row for row in expected if row[2] > 1e-3])


def test_nearest_sites_with_repeated_tile_subdivision(spark):
    sites = np.array(make_clustered_sites())
    rng = np.random.default_rng(6)
    points = ORIGIN + np.concatenate(
        [random_points(rng, 60, stddev) for stddev in (3, 3000, 300_000)]
    )
    query_points_df = make_sites_df(spark, points).toDF("point", "centre")
    nearest_df = territories.nearest_sites(
        query_points_df, make_sites_df(spark, sites), max_rivals=6
    )
    expected = [
        (n, abs(sites - point).argmin(), abs(sites - point).min())
        for n, point in enumerate(points)
    ]
    assert_rows(nearest_df, expected, within=1e-8)


def test_catchments_of_clustered_sites(spark):
    sites = make_clustered_sites()
    rings_df = territories.exclusive_catchments(
        make_sites_df(spark, sites), HALF_MILE, max_rivals=10
    )
    expected = [
        (n, abs(geometry.signed_area(geometry.catchment(site, sites))))
        for n, site in enumerate(sites[:-2])
    ]
    areas_df = rings_df.groupBy("site_id").agg(
        F.expr(f"sum({shapes.ring_area('ring')})")
    )
    assert_rows(areas_df, expected, rel=1e-7, within=1e-3)


def test_buffer_union_area_of_clustered_sites(spark):
    sites, expected = make_clustered_sites(), 0
    for i, site in enumerate(sites[:-2]):
        new_coverage = [(1, geometry.buffer(site))]
        for previous_site in (
            other for other in sites[:i] if abs(other - site) < 2 * HALF_MILE
        ):
            new_coverage = geometry.subtract(
                new_coverage, geometry.buffer(previous_site)
            )
        expected += geometry.planar_area(new_coverage)
    rings_df = territories.covered_ground(
        make_sites_df(spark, sites), HALF_MILE, max_rivals=6
    )
    assert_rows(rings_df.selectExpr(f"sum({shapes.ring_area('ring')})"), [(expected,)])
