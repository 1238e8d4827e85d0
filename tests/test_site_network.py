from itertools import combinations

import numpy as np

from halfmile.plans import site_network
from tests.support import geometry
from tests.support.compare import assert_rows, rows_of
from tests.support.world import HALF_MILE, Layer, group_by_key, sum_by_key


def test_site_buffer_overlaps(spark, world):
    buffer, expected = [(1, geometry.buffer(0))], []
    for (site_a, centre_a), (site_b, centre_b) in combinations(
        world.site_metres.items(), 2
    ):
        if abs(centre_b - centre_a) < 2 * HALF_MILE:
            area = geometry.planar_area(
                geometry.clip(buffer, geometry.buffer(centre_b - centre_a))
            )
            if area > 1:
                expected.append(
                    (
                        site_a,
                        site_b,
                        abs(centre_b - centre_a),
                        area,
                        area / geometry.planar_area(buffer),
                    )
                )
    assert_rows(
        site_network.site_buffer_overlaps(spark, world.folder),
        expected,
        rel=1e-8,
        within=1e-5,
    )


def test_network_coverage(spark, world):
    buffers = Layer(
        {
            site: [(1, geometry.buffer(centre))]
            for site, centre in world.site_metres.items()
        }
    )
    residents = world.positive("residents")
    block_coverage = []
    for geoid, shape in world.blocks.in_metres.items():
        uncovered = shape
        for _, [(_, ring)] in buffers.near(shape):
            uncovered = geometry.subtract(uncovered, ring)
        covered_share = 1 - geometry.planar_area(uncovered) / geometry.planar_area(
            shape
        )
        block_coverage.append(
            (geoid[:5], (residents[geoid], residents[geoid] * covered_share))
        )
    expected = [
        (county, *map(sum, zip(*rows)))
        for county, rows in group_by_key(block_coverage).items()
    ]
    assert_rows(
        site_network.network_coverage(spark, world.folder),
        expected,
        rel=1e-8,
        within=1e-6,
    )


def test_site_exclusive_catchments(spark, world):
    residents = world.positive("residents")
    positions = world.site_metres.values()
    seen = set()
    expected = []
    for site, centre in world.site_metres.items():
        ring = geometry.catchment(centre, positions)
        population = sum(
            residents[geoid]
            * geometry.planar_area(geometry.clip(shape, ring))
            / geometry.planar_area(shape)
            for geoid, shape in world.blocks.in_metres.near([(1, ring)])
        )
        expected.append(
            (site, 0.0, 0.0)
            if centre in seen
            else (site, abs(geometry.signed_area(ring)), population)
        )
        seen.add(centre)
    assert_rows(
        site_network.site_exclusive_catchments(spark, world.folder),
        expected,
        rel=1e-7,
        within=1e-5,
    )


def test_block_nearest_site(spark, world):
    sites = list(world.site_metres)
    positions = np.array(list(world.site_metres.values()))
    distances_by_block = {
        geoid: abs(positions - centre) for geoid, centre in world.block_centres.items()
    }
    expected = [
        (geoid, sites[distances.argmin()], distances.min())
        for geoid, distances in distances_by_block.items()
    ]
    assert_rows(
        site_network.block_nearest_site(spark, world.folder), expected, within=1e-5
    )


def test_best_candidate_sites(spark, world):
    activity = world.positive("residents", "employees")
    pieces = world.blocks.cut_by(world.block_centres)
    scores = sum_by_key(
        (piece.site, activity[piece.zone] * piece.proportion) for piece in pieces
    )
    candidates = group_by_key(
        (geoid[:5], (geoid, geoid[:5], scores.get(geoid, 0.0)))
        for geoid in sorted(world.blocks)
    )
    for limit in (30, 3):
        ranked = (
            sorted(rows, key=lambda row: -round(row[2], 7))
            for rows in candidates.values()
        )
        expected = [row for rows in ranked for row in rows[:limit]]
        assert_rows(
            site_network.best_candidate_sites(spark, world.folder, limit=limit),
            expected,
            rel=1e-6,
        )


def test_choose_sites(spark, world):
    geoids = np.array(list(world.block_centres))
    centres = np.array(list(world.block_centres.values()))
    coverage = {
        site: geoids[abs(centres - point) <= HALF_MILE].tolist()
        for site, point in world.site_metres.items()
    }
    uncovered = world.positive("residents")
    expected = []
    total = 0
    while len(expected) < 30:
        site = max(
            coverage,
            key=lambda candidate: sum(
                uncovered[geoid] for geoid in coverage[candidate]
            ),
        )
        gain = sum(uncovered.pop(geoid, 0) for geoid in coverage[site])
        if not gain:
            break
        total += gain
        expected.append((len(expected) + 1, site, gain, total))
    assert_rows(site_network.choose_sites(spark, world.folder), expected)


def test_approximate_resident_counts_are_within_tolerance_and_deterministic(
    spark, world
):
    residents = world.positive("residents")
    exact = sum_by_key(
        (piece.site, residents[piece.zone] * piece.proportion)
        for piece in world.pieces()
    )
    estimates = dict(
        rows_of(site_network.quick_residents_per_site(spark, world.folder))
    )
    assert_rows(
        estimates.items(),
        [(site, exact.get(site, 0.0)) for site in world.sites],
        rel=2e-4,
        within=0.05,
    )
    by_position = group_by_key(
        (world.site_degrees[site], value) for site, value in estimates.items()
    )
    assert all(
        len(set(values)) == 1 and values[0] >= 0 for values in by_position.values()
    )
    assert (
        dict(rows_of(site_network.quick_residents_per_site(spark, world.folder)))
        == estimates
    )
