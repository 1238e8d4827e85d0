from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from halfmile.functions.shapes import BOUNDS
from halfmile.operators import kd_join, layers
from halfmile.plans import map_layers, site_reach, site_totals
from halfmile.sources.store import TableStore
from halfmile.sources.tables import read_table
from tests.conftest import also_on_sample_tables
from tests.support import geometry
from tests.support.awkward import point
from tests.support.compare import assert_rows, rows_of
from tests.support.world import (
    SIDES,
    Layer,
    World,
    group_by_key,
    matches,
    share,
    sum_by_key,
)


def make_clustered_boxes(seed, count, width):
    """Generate square bounding boxes (in metres) over a 400 km extent, with half clustered around the origin."""
    rng = np.random.default_rng(seed)
    centres = np.vstack(
        [
            rng.normal(0, 8_000, (count // 2, 2)),
            rng.uniform(-2e5, 2e5, (count - count // 2, 2)),
        ]
    )
    return np.hstack([centres - width / 2, centres + width / 2])


def make_boxes_df(spark, boxes, name):
    table = pa.table({name: np.arange(len(boxes)), **dict(zip(BOUNDS, boxes.T.copy()))})
    return spark.createDataFrame(table).select(
        name, F.struct(*BOUNDS).alias(f"{name}_box")
    )


def meeting(probes, zones):
    return (probes[:, None, :2] <= zones[:, 2:]).all(2) & (
        zones[:, :2] <= probes[:, None, 2:]
    ).all(2)


@pytest.mark.parametrize(
    "sample_rows", [50_000, 40], ids=["whole sample", "thin sample"]
)
def test_adaptive_box_join_returns_each_pair_once(spark, monkeypatch, sample_rows):
    monkeypatch.setattr(kd_join, "SAMPLE_ROWS", sample_rows)
    probes = np.vstack(
        [
            make_clustered_boxes(1, 1_500, 900),
            make_clustered_boxes(2, 6, 40_000),
            np.zeros((700, 4)),
        ]
    ).round(-2)
    zones = np.vstack(
        [
            make_clustered_boxes(3, 5_000, 400),
            [[-3e5, -3e5, 3e5, 3e5]],
            np.zeros((50, 4)),
        ]
    ).round(-2)
    zones_with_null_df = make_boxes_df(spark, zones, "zone").unionByName(
        spark.range(-1, 0).toDF("zone"), allowMissingColumns=True
    )
    pairs_df = kd_join.adaptive_box_join(
        make_boxes_df(spark, probes, "probe"), zones_with_null_df, pairs_per_lane=10_000
    )
    assert sorted(rows_of(pairs_df.select("probe", "zone"))) == list(
        zip(*np.nonzero(meeting(probes, zones)))
    )


@pytest.mark.parametrize("radius_m", [100, 2_000, 20_000])
def test_replication_and_task_sizes_are_bounded_at_any_radius(spark, radius_m):
    probes = make_clustered_boxes(1, 3_000, 2 * radius_m)
    zones = make_clustered_boxes(2, 60_000, 300)
    probes[:1_000] = probes[0]
    partitioned = kd_join.partition_sides(
        make_boxes_df(spark, probes, "probe"), make_boxes_df(spark, zones, "zone")
    )
    probe_counts, zone_counts = (
        Counter(rows_of(side.select("cell", "lane"))) for side in partitioned[:2]
    )
    assert probe_counts.total() < 16 * len(probes) and zone_counts.total() < 2 * len(
        zones
    )
    assert (
        max(probe_counts[key] * zone_counts[key] for key in probe_counts)
        < 1.3 * kd_join.PAIRS_PER_LANE
    )


def test_cell_sizes_are_bounded_with_small_sample_fraction():
    zones = make_clustered_boxes(1, 1_000_000, 50)
    probes = make_clustered_boxes(2, 100_000, 200)
    cells = kd_join.KdCells(
        [kd_join.BoxSample(boxes[::200], 200) for boxes in (probes, zones)]
    )
    sizes = np.bincount(cells.place(zones)[1])
    assert sizes.max() < 8 * kd_join.ROWS_PER_CELL and len(
        cells.place(probes)[0]
    ) < 2 * len(probes)


@pytest.mark.parametrize("radius_m", [100, 20_000])
def test_block_pieces_with_small_and_large_buffers(spark, awkward, radius_m):
    pieces_df = map_layers.block_pieces(spark, awkward.folder, radius_m=radius_m)
    expected = [
        (piece.site, piece.zone, piece.proportion)
        for piece in awkward.pieces(radius=radius_m)
    ]
    assert_rows(
        pieces_df.select("site_id", "geoid10", "area_proportion"), expected, within=1e-6
    )


def test_reach_profile(spark, world):
    radii = (100.0, 2_000.0, 20_000.0)
    expected = []
    side_counts = [world.positive(side) for side in SIDES]
    for radius in radii:
        pieces_by_site = group_by_key(
            (piece.site, piece) for piece in world.pieces(radius=radius)
        )
        for site in world.sites:
            pieces = pieces_by_site.get(site, [])
            sums = (
                float(sum(counts[piece.zone] * piece.proportion for piece in pieces))
                for counts in side_counts
            )
            expected.append((site, radius, len(pieces), *sums))
    assert_rows(
        site_reach.site_reach_profile(spark, world.folder, radii_m=radii),
        expected,
        rel=1e-6,
        within=0.01,
    )


def assert_minimal_radii(spark, world, targets):
    jobs = world.positive("employees")
    blocks = world.blocks.in_metres
    densities = {
        geoid: jobs[geoid] / geometry.planar_area(shape)
        for geoid, shape in blocks.items()
        if jobs[geoid]
    }

    def estimate_jobs(site, radius):
        buffer = geometry.buffer(world.site_metres[site], max(radius, 1e-6))
        candidates = (
            (densities[geoid], shape)
            for geoid, shape in blocks.near([(1, buffer)])
            if geoid in densities
        )
        return sum(
            density * geometry.planar_area(geometry.clip(shape, buffer))
            for density, shape in candidates
        )

    rows = rows_of(
        site_reach.site_threshold_radius(spark, world.folder, target_jobs=targets)
    )
    assert sorted(row[:2] for row in rows) == [
        (site, target) for site in world.sites for target in targets
    ]
    for site, target, radius in rows:
        assert (radius is None) == (sum(jobs[geoid] for geoid in blocks) < target)
        assert radius is None or estimate_jobs(
            site, radius + 0.001
        ) + 0.01 > target > estimate_jobs(site, radius - 0.02)


@also_on_sample_tables
def test_threshold_radius_is_smallest_that_reaches_target(spark, world):
    assert_minimal_radii(spark, world, (100, 1_000, 10_000))


def test_threshold_radius_with_remote_site_and_extreme_targets(
    spark, awkward, tmp_path
):
    sites = [
        *awkward.rows("site_points")[:8],
        {"site_id": -1, "site_geom": point(0, 0, x=-129.0, y=5.0)},
    ]
    world = World(awkward.copy_to(tmp_path / "in", site_points=sites))
    total_jobs = sum(world.positive("employees")[geoid] for geoid in world.blocks)
    assert_minimal_radii(spark, world, (1, total_jobs, total_jobs + 1))


def expected_shifted_totals(world, shift):
    """Yield each site's UTM zone, projected position and totals after translating the map `shift` degrees east."""
    blocks = Layer(
        {
            geoid: [(sign, ring + shift) for sign, ring in shape]
            for geoid, shape in world.blocks.items()
        }
    )
    for site, position in world.site_degrees.items():
        zone = int((position.real + shift + 180) // 6) + 1
        centre = complex(geometry.project(position + shift, 6 * zone - 183))
        pieces = blocks.cut_by({site: centre}, meridian=6 * zone - 183)
        sums = (
            sum(
                share(piece, row["c000"] or 0)
                for piece, row in matches(pieces, world.counts(s))
            )
            for s in SIDES
        )
        yield (site, zone, centre.real, centre.imag, *sums)


@pytest.fixture(scope="module")
def nationwide(awkward, tmp_path_factory):
    """Replicate the map in UTM zone 1, across the zone 17/18 boundary, and across the eastern edge of zone 23."""
    shifts = (-60.0, 40.29, 76.29)
    blocks = []
    sites = []
    for i, shift in enumerate(shifts):
        for row in (
            row
            for row in awkward.rows("census_blocks")
            if row["geoid10"] in awkward.blocks
        ):
            shape = row["blk_geom"]
            shifted = [
                [[v | {"x": v["x"] + shift} for v in ring] for ring in part]
                for part in shape["polygons"]
            ]
            blocks.append(row | {"blk_geom": shape | {"polygons": shifted}})
        for site, row in awkward.sites.items():
            position = row["site_geom"] | {"x": row["site_geom"]["x"] + shift}
            sites.append(
                {
                    "site_id": 3 * site + i,
                    "name": str(3 * site + i),
                    "site_geom": position,
                }
            )
    input_dir = awkward.copy_to(
        tmp_path_factory.mktemp("maps") / "in", census_blocks=blocks, site_points=sites
    )
    rows = [
        (3 * site + i, *rest)
        for i, shift in enumerate(shifts)
        for site, *rest in expected_shifted_totals(awkward, shift)
    ]
    assert {row[1] for row in rows} == {1, 17, 18, 23, 24}
    return input_dir, [row for row in rows if row[1] < 24]


def test_buffers_use_per_site_utm_zone(spark, nationwide, out):
    input_dir, expected = nationwide
    assert_rows(
        site_reach.nationwide_site_totals(spark, input_dir, out), expected, within=1e-3
    )
    buffers_df = (
        TableStore(spark, out)
        .read("zoned_site_buffers")
        .select("site_id", "utm_zone", "buff_geom.srid")
    )
    assert_rows(buffers_df, [(site, zone, 26900 + zone) for site, zone, *_ in expected])


def test_multi_zone_run_matches_per_zone_runs(spark, nationwide):
    input_dir, expected = nationwide
    zone_by_name, per_zone_totals = {str(site): zone for site, zone, *_ in expected}, []
    for zone in set(zone_by_name.values()):
        totals = rows_of(
            site_totals.residents_per_site(spark, input_dir, utm_zone=zone)
        )
        per_zone_totals += [
            (total, name) for total, name in totals if zone_by_name.get(name) == zone
        ]
    assert_rows(
        site_totals.residents_per_site(spark, input_dir, utm_zone=None), per_zone_totals
    )
    assert sum_by_key((None, total) for total, _ in per_zone_totals)[None] == sum(
        row[4] for row in expected
    )


def test_layer_reprojection_round_trips_with_inferred_utm_zones(spark, nationwide):
    blocks_df = read_table(spark, nationwide[0], "census_blocks")
    projected_df = layers.layer_to_utm(blocks_df, "blk_geom", utm_zone=None)
    vertex_exprs = (
        "geoid10",
        "blk_geom.srid",
        "blk_geom.polygons[0][0][0].x",
        "blk_geom.polygons[0][0][0].y",
    )
    projected_rows = rows_of(projected_df.selectExpr(*vertex_exprs))
    assert {row[1] for row in projected_rows} == {26901, 26917, 26918, 26923, 4269}
    assert all(
        srid == 4269 or abs(easting - 500_000) < 300_000
        for _, srid, easting, _ in projected_rows
    )
    round_trip_df = layers.layer_to_lonlat(projected_df, "blk_geom", utm_zone=None)
    assert_rows(
        round_trip_df.selectExpr(*vertex_exprs),
        blocks_df.selectExpr(*vertex_exprs),
        rel=1e-11,
    )
