"""Tests for layer union and difference operations. The standalone geometries are synthetic."""

import random
from functools import reduce

import numpy as np
import pytest

from halfmile.functions.vertices import POLYGONS
from halfmile.operators.layer_overlay import subtract_layers, union_tiles
from halfmile.plans import layer_overlays, service_areas
from tests.conftest import also_on_sample_tables
from tests.support import geometry
from tests.support.compare import assert_rows, rows_of
from tests.support.world import Layer, group_by_key, sum_by_key
from tests.test_layer_overlays import (
    ORIGIN,
    assert_valid_shapes,
    polygon,
    expected_overlaps,
    square,
    star,
)


def area_outside(shape, convex_rings):
    candidates = Layer(enumerate([(1, ring)] for ring in convex_rings)).near(shape)
    return float(
        geometry.planar_area(
            reduce(geometry.subtract, (mask[0][1] for _, mask in candidates), shape)
        )
    )


def union_area(convex_rings):
    return sum(
        area_outside([(1, ring)], convex_rings[:n])
        for n, ring in enumerate(convex_rings)
    )


def make_layer_df(spark, shapes):
    return spark.createDataFrame(
        list(enumerate(shapes)), f"code int, polygons {POLYGONS}"
    )


@also_on_sample_tables
def test_service_gaps_equal_block_groups_minus_site_buffers(spark, world, out):
    buffers = [geometry.buffer(centre) for centre in set(world.site_metres.values())]
    population_rows, expected = world.survey("acs_population"), []
    for geoid, shape in world.groups(2013).in_metres.items():
        gap_area, counts = area_outside(shape, buffers), [
            row["pop_tot"] for row in population_rows.get(geoid, [])
        ]
        share = gap_area / geometry.planar_area(shape)
        population = (
            None
            if all(count is None for count in counts)
            else sum(filter(None, counts))
        )
        expected += [
            (geoid, gap_area, share, population, population and population * share)
        ] * (gap_area > 1)
    rows = rows_of(service_areas.service_gap_shapes(spark, world.folder, out))
    assert_rows([row[:2] for row in rows], [row[:2] for row in expected], within=0.2)
    assert_rows(
        [(row[0], *row[2:5]) for row in rows],
        [(row[0], *row[2:]) for row in expected],
        within=1e-3,
    )
    assert_valid_shapes((row[1], row[-1]) for row in rows)
    assert any(row[2] < 0.99 for row in rows)


def test_service_areas_do_not_double_count_overlaps(spark, awkward):
    networks = group_by_key(
        (awkward.sites[site]["name"], centre)
        for site, centre in awkward.site_metres.items()
    )
    expected = [
        (name, union_area([*map(geometry.buffer, set(centres))]))
        for name, centres in networks.items()
    ]
    rows = rows_of(
        service_areas.service_area_shapes(spark, awkward.folder, by_name=True)
    )
    assert_rows(
        sum_by_key((row[0], row[-2]) for row in rows).items(), expected, within=0.2
    )
    combined_rows = rows_of(service_areas.service_area_shapes(spark, awkward.folder))
    assert_valid_shapes(rows + combined_rows)
    total_area = union_area([*map(geometry.buffer, set(awkward.site_metres.values()))])
    assert sum(row[-2] for row in combined_rows) == pytest.approx(total_area, abs=0.2)


def test_layer_difference_finds_gaps_in_block_coverage(spark, awkward):
    expected = []
    for vintage in (2010, 2013):
        groups = awkward.groups(vintage).in_metres
        covered = sum_by_key(
            (group, area)
            for _, group, area in expected_overlaps(awkward.blocks.in_metres, groups, 0)
        )
        expected += [
            (
                geoid,
                vintage,
                geometry.planar_area(groups[geoid]) - covered.get(geoid, 0),
            )
            for geoid in groups
        ]
    rows = rows_of(layer_overlays.layer_difference_shapes(spark, awkward.folder))
    assert_rows(
        [row[:3] for row in rows], [row for row in expected if row[2] > 1], within=0.2
    )
    assert_valid_shapes(rows)
    assert rows


def test_tiled_difference_and_union_handle_heavily_overlapping_layers(spark):
    rng = random.Random(5)
    masks = [
        square(complex(rng.uniform(0, 150), rng.uniform(0, 150)), 25) for _ in range(25)
    ]
    masks += [square(40 + 40j, 30)] * 150
    zones = [
        [polygon(star(rng, 80 + 80j, 120, 9), star(rng, 80 + 80j, 15, 5))]
        for _ in range(12)
    ]
    mask_df = make_layer_df(spark, [[polygon(mask)] for mask in masks])
    rows = rows_of(
        subtract_layers(make_layer_df(spark, zones), mask_df, edges_per_cell=40)
    )
    expected = [
        (code, area_outside(geometry.as_shape(shape), masks[:26]))
        for code, shape in enumerate(zones)
    ]
    assert_rows([row[:2] for row in rows], expected, within=0.02)
    tiles = rows_of(union_tiles(mask_df, edges_per_cell=40))
    assert_valid_shapes(rows + tiles)
    for point in ORIGIN + np.array(
        [complex(rng.uniform(0, 180), rng.uniform(0, 180)) for _ in range(200)]
    ):
        in_mask = any(
            geometry.contains_point([(1, mask)], point) for mask in masks[:26]
        )
        assert (
            sum(
                geometry.contains_point(geometry.as_shape(tile[-1]), point)
                for tile in tiles
            )
            == in_mask
        )
        for code, _, polygons in rows:
            in_zone = geometry.contains_point(geometry.as_shape(zones[code]), point)
            assert geometry.contains_point(geometry.as_shape(polygons), point) == (
                in_zone and not in_mask
            )


def test_subtract_layers_handles_holes_splits_full_overlap_and_disjoint_zones(spark):
    zones_df = make_layer_df(
        spark, [[polygon(square(100 * n + 10 + 10j, 30))] for n in range(4)]
    )
    strip = ORIGIN + np.array([120, 130, 130 + 50j, 120 + 50j])
    masks = (square(20 + 20j, 5), strip, square(210 + 10j, 30), square(340, 50))
    mask_df = make_layer_df(spark, [[polygon(mask)] for mask in masks])
    rows = rows_of(subtract_layers(zones_df, mask_df))
    actual = [
        (code, area, [len(rings) for rings in polygons])
        for code, area, polygons in rows
    ]
    assert_rows(actual, [(0, 875.0, [2]), (1, 600.0, [1, 1]), (3, 900.0, [1])])
    assert_rows(
        subtract_layers(zones_df, mask_df.limit(0)).select("sqmeters"), [(900.0,)] * 4
    )
    assert subtract_layers(zones_df.limit(0), mask_df).collect() == []
