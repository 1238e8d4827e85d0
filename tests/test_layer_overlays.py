"""Tests for layer overlays and the topology audit. The invalid geometries are synthetic."""

import random
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from halfmile import runtime
from halfmile.functions import arrangements, vertices
from halfmile.functions.outlines import build_polygons
from halfmile.functions.vertices import POLYGONS, Edges, edges_of
from halfmile.operators import layer_overlay
from halfmile.operators.layer_overlay import (
    cell_pieces,
    assign_cell_lanes,
    intersect_layers,
    find_overlaps,
)
from halfmile.operators.layers import LayerError
from halfmile.plans import layer_overlays, map_layers
from halfmile.sources.store import TableStore
from tests.conftest import also_on_sample_tables
from tests.support import geometry
from tests.support.awkward import write_tables, zone
from tests.support.compare import assert_rows, rows_of
from tests.support.memory import limit_unpacked_shape_bytes, record_batches
from tests.support.topology import find_crossings, expected_audit, overlaps_of
from tests.support.world import Layer

ORIGIN = 393_216 + 3_727_360j


def polygon(*rings):
    return [
        [{"x": float(z.real), "y": float(z.imag)} for z in (*ring, ring[0])]
        for ring in rings
    ]


def square(corner, width):
    return ORIGIN + corner + width * np.array([0, 1, 1 + 1j, 1j])


def star(rng, centre, radius, num_vertices):
    angles = (
        (np.arange(num_vertices) + [rng.uniform(0, 0.8) for _ in range(num_vertices)])
        * 2
        * np.pi
        / num_vertices
    )
    return (
        ORIGIN
        + centre
        + radius * np.array([rng.uniform(0.5, 1) for _ in angles]) * np.exp(1j * angles)
    )


def expected_overlaps(left, right, min_area=1):
    pairs = (
        (a, b, geometry.intersection_area(shape, other))
        for a, shape in left.items()
        for b, other in right.near(shape)
    )
    return [pair for pair in pairs if pair[2] > min_area]


def assert_valid_shapes(rows):
    for *_, sqmeters, polygons in rows:
        geometry.assert_valid(polygons, near=1e-9)
        assert geometry.planar_area(geometry.as_shape(polygons)) == pytest.approx(
            sqmeters, abs=1e-3
        )


def intersection_in_cells(a, b, cell_size_m):
    scale = arrangements.GRID_UNITS_PER_METRE
    snapped_edges, corners = arrangements.snap_to_grid(
        edges_of(pa.array([a, b]))
    ), np.zeros(2, complex)
    pieces, shape_ids, corners = arrangements.split_into_cells(
        snapped_edges, corners, scale << 23, scale * cell_size_m
    )
    cells = (pieces.take(corners[pieces.row] == corner) for corner in set(corners))
    boundaries = (
        arrangements.intersection_edges(cell._replace(row=shape_ids[cell.row]), 1)[2]
        for cell in cells
    )
    row, start, end = arrangements.dissolve_cell_borders(Edges.of_all(*boundaries))
    return build_polygons(Edges(row, start / scale, end / scale), 1).to_pylist()[0]


@pytest.mark.parametrize("jitter", [0, 1e-5, 1e-4, 1e-2, 5])
def test_coincident_and_near_coincident_boundaries_give_valid_shapes_with_correct_area(
    jitter,
):
    rng = random.Random(1)
    for _ in range(25):
        shell, hole = star(rng, 0, 100, 14), star(rng, 0, 30, 6)
        densified = np.column_stack(
            [shell, (shell + geometry.next_vertices(shell)) / 2]
        ).ravel()
        noisy = [
            ring + jitter * np.exp([1j * rng.uniform(0, 7) for _ in ring])
            for ring in (densified, hole)
        ]
        filled = [polygon(noisy[0] if jitter < 1 else shell + jitter)]
        inverse = [
            polygon(square(-150 - 150j, 300), shell[::-1]),
            polygon(noisy[1] if jitter < 1 else hole + jitter),
        ]
        for a, b in combinations([[polygon(shell, hole)], filled, inverse], 2):
            intersection = intersection_in_cells(a, b, rng.choice([64, 8192]))
            expected_area = geometry.intersection_area(
                geometry.as_shape(a), geometry.as_shape(b)
            )
            assert geometry.planar_area(
                geometry.as_shape(intersection)
            ) == pytest.approx(expected_area, abs=0.02)
            if intersection:
                geometry.assert_valid(intersection, near=1e-9)


def test_intersection_excludes_boundary_contact_and_separates_touching_polygons():
    assert (
        intersection_in_cells(
            [polygon(square(0, 8))],
            [polygon(square(8, 8)), polygon(square(-8 - 8j, 8))],
            4,
        )
        == []
    )
    checkerboard = [polygon(square(corner, 8)) for corner in (0, 8 + 8j, 16)]
    assert (
        len(intersection_in_cells(checkerboard, [polygon(square(4 + 4j, 16))], 4)) == 3
    )
    hole_touching_shell = polygon(
        square(0, 16), ORIGIN + np.array([8, 12 + 4j, 4 + 4j])
    )
    assert [
        len(rings)
        for rings in intersection_in_cells(
            [hole_touching_shell], [polygon(square(0, 32))], 8
        )
    ] == [2]


@also_on_sample_tables
def test_vintage_overlay_shapes_are_valid_and_match_area_shares(spark, world, out):
    rows = rows_of(layer_overlays.vintage_overlay_shapes(spark, world.folder, out))
    assert_valid_shapes(rows)
    areas = {
        code: geometry.planar_area(shape)
        for code, shape in world.groups(2010).in_metres.items()
    }
    shares = rows_of(map_layers.vintage_overlay(spark, world.folder, min_share=0))
    expected = [
        (old, new, share * areas[old])
        for old, new, share, _ in shares
        if share * areas[old] > 1
    ]
    assert_rows([row[:3] for row in rows], expected, within=0.2)
    assert (
        TableStore(spark, out).read("vintage_overlay_shapes").count() == len(rows) > 0
    )


def test_overlay_accepts_custom_table_with_geometry_column(spark, awkward, tmp_path):
    folder = awkward.copy_to(tmp_path / "in")
    districts_df = spark.read.parquet(f"{folder}/block_groups.parquet").filter(
        "vintage = 2013"
    )
    districts_df.selectExpr("geoid AS district", "bg_geom AS border").write.parquet(
        f"{folder}/districts.parquet"
    )
    result_df = layer_overlays.layer_overlay_shapes(spark, folder, right="districts")
    assert result_df.columns == [
        "left_geoid10",
        "right_district",
        "sqmeters",
        "polygons",
    ]
    assert_valid_shapes(rows_of(result_df))
    expected = expected_overlaps(
        awkward.blocks.in_metres, awkward.groups(2013).in_metres
    )
    assert_rows(result_df.drop("polygons"), expected, within=0.2)
    districts_df.drop("geoid").write.parquet(f"{folder}/unnamed.parquet")
    with pytest.raises(LayerError, match="apart"):
        layer_overlays.layer_overlay_shapes(spark, folder, right="unnamed")


def test_large_zone_is_split_into_cells_with_bounded_edge_count(spark):
    rng = random.Random(2)
    schema = f"code int, polygons {POLYGONS}"
    large_ring = ORIGIN + (3000 + 40 * np.sin(np.arange(6000) / 3)) * np.exp(
        2j * np.pi * np.arange(6000) / 6000
    )
    other_zones = {
        n: [polygon(star(rng, 3000 * np.exp(1j * n), 200, 7))] for n in range(12)
    }
    other_zones |= {
        20: [polygon(square(5, 50))],
        21: [polygon(square(-9000 - 9000j, 20_000))],
    }
    large_df = spark.createDataFrame([(0, [polygon(large_ring)])], schema).toDF(
        "mainland", "polygons"
    )
    rows = rows_of(
        intersect_layers(
            large_df,
            spark.createDataFrame(other_zones.items(), schema),
            edges_per_cell=200,
        )
    )
    shapes = Layer(
        {code: geometry.as_shape(polygons) for code, polygons in other_zones.items()}
    )
    assert_rows(
        [row[:3] for row in rows],
        expected_overlaps({0: [(1, large_ring)]}, shapes),
        within=0.05,
    )
    assert_valid_shapes(row for row in rows if row[1] != 21)
    assert [len(rings) for row in rows if row[1] == 21 for rings in row[3]] == [1]
    pieces_df = cell_pieces(large_df.withColumn("scope", F.lit(0)), edges_per_cell=200)
    assert pieces_df.agg(F.max("inner_edges")).first()[0] <= 200


def test_skewed_cells_are_partitioned_without_losing_overlapping_pairs(spark):
    overlapping_zones = {
        n: [polygon(square(100 + 50j + n % 7 * (1 + 2j), 60))] for n in range(90)
    }
    zones_df = spark.createDataFrame(
        overlapping_zones.items(), f"code int, polygons {POLYGONS}"
    )
    shapes = Layer(
        {
            code: geometry.as_shape(polygons)
            for code, polygons in overlapping_zones.items()
        }
    )
    expected = expected_overlaps(shapes, shapes)
    rows = rows_of(
        intersect_layers(
            zones_df,
            zones_df.filter("code < 30").toDF("other", "polygons"),
            edges_per_cell=40,
        )
    )
    assert_rows([row[:3] for row in rows], [pair for pair in expected if pair[1] < 30])
    assert_valid_shapes(rows[::9])
    overlaps_df = find_overlaps(zones_df, edges_per_cell=40).select(
        "a.code", "b.code", "sqmeters"
    )
    assert_rows(overlaps_df, [pair for pair in expected if pair[0] < pair[1]])
    pieces_df = cell_pieces(
        zones_df.selectExpr(
            "0 AS scope", "false AS second", "code AS zone", "polygons"
        ),
        40,
    )
    lane_counts_df = (
        assign_cell_lanes(pieces_df, 40, two_layers=False)
        .groupBy("west", "south", "lane")
        .count()
    )
    assert lane_counts_df.agg(F.max("count")).first()[0] < 40


def test_topology_audit_reports_no_errors_for_valid_layers(spark, world):
    layers = {
        "blocks": world.blocks,
        "groups_2010": world.groups(2010),
        "groups_2013": world.groups(2013),
    }
    expected = [
        (name, code, 0, 0, 0.0) for name, layer in layers.items() for code in layer
    ]
    assert_rows(layer_overlays.layer_topology_audit(spark, world.folder), expected)


def test_topology_audit_matches_brute_force_on_injected_errors(spark, out):
    rng = random.Random(3)
    rings = [
        star(rng, complex(rng.uniform(-400, 400), rng.uniform(-400, 400)), 120, 9)
        for _ in range(30)
    ]
    zones = {
        f"star {n}": [polygon(ring if n % 4 else rng.sample(list(ring), 9))]
        for n, ring in enumerate(rings)
    }
    zones |= {
        "bow tie": [polygon(square(2000, 100)[[0, 2, 1, 1, 3]])],
        "hole through its shell": [polygon(square(2000, 100), square(2090 + 10j, 20))],
        "hole half a millimetre out": [
            polygon(square(3000, 100), square(3080.0005 + 10j, 20))
        ],
        "county": [polygon(square(20_000, 30_000))],
        "enclave": [polygon(square(35_000 + 15_000j, 10))],
        "enclave again": [polygon(square(35_000 + 15_000j, 10)[::-1])],
        "sliver": [polygon(square(19_990.05, 10))],
    }
    layers = {"first": zones, "second": {"county": zones["county"]}}
    rows = [
        (name, code, polygons)
        for name, layer in layers.items()
        for code, polygons in layer.items()
    ]
    store = TableStore(spark, out)
    shapes = Layer(
        {code: geometry.as_shape(polygons) for code, polygons in zones.items()}
    )
    df = spark.createDataFrame(rows, f"layer string, geoid string, polygons {POLYGONS}")
    expected = expected_audit("first", shapes)
    assert ("first", "county", 0, 2, pytest.approx(200)) in expected and (
        "first",
        "bow tie",
        1,
        None,
        None,
    ) in expected
    assert_rows(
        layer_overlays.audit_topology(df, store),
        [*expected, ("second", "county", 0, 0, 0.0)],
        within=0.05,
    )
    assert_rows(
        store.read("zone_overlaps").drop("layer"), overlaps_of(shapes), within=0.02
    )
    crossings = [
        (code, round(z.real, 3), round(z.imag, 3))
        for code in shapes
        for z in find_crossings(shapes[code])
    ]
    assert_rows(
        store.read("ring_crossings").selectExpr("geoid", "round(x, 3)", "round(y, 3)"),
        crossings,
    )


def test_overlay_is_unchanged_when_shapes_are_unpacked_in_small_batches(
    spark, awkward, monkeypatch
):
    def run_overlay():
        overlay_df = layer_overlays.layer_overlay_shapes(spark, awkward.folder)
        return rows_of(
            overlay_df.selectExpr(
                "* EXCEPT (polygons)", "to_json(array_sort(flatten(flatten(polygons))))"
            )
        )

    expected = run_overlay()
    limit_unpacked_shape_bytes(monkeypatch, layer_overlay)
    assert_rows(run_overlay(), expected)


@pytest.mark.parametrize(
    "job", [layer_overlays.layer_overlay_shapes, layer_overlays.layer_difference_shapes]
)
def test_complex_shapes_use_bounded_batches_and_one_worker_per_task(
    spark, tmp_path, monkeypatch, job
):
    def make_circles(radius):
        ring = ORIGIN + radius * np.exp(2j * np.pi * np.arange(250) / 250)
        return enumerate(
            zone(polygon(geometry.unproject(ring + 1000 * n))) for n in range(80)
        )

    blocks = [
        {"geoid10": str(n), "blk_geom": circle} for n, circle in make_circles(100)
    ]
    groups = [
        {"geoid": str(n), "vintage": 2010, "bg_geom": circle}
        for n, circle in make_circles(100 * 2**0.5)
    ]
    folder = write_tables(tmp_path / "in", census_blocks=blocks, block_groups=groups)
    monkeypatch.setattr(runtime, "BYTES_PER_BATCH", 20_000, raising=False)
    get_batches = record_batches(
        monkeypatch, tmp_path / "batches", vertices, layer_overlay
    )
    half_group_area = 250 * 100**2 * np.sin(2 * np.pi / 250) / 2
    assert_rows(
        job(spark, folder).select("sqmeters"), [(half_group_area,)] * 80, within=0.01
    )
    assert max(b.nbytes for b in get_batches()) < 40_000
    assert len({(b.task, b.worker) for b in get_batches()}) == len(
        {b.task for b in get_batches()}
    )
