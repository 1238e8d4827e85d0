import heapq
from collections import Counter, defaultdict
from itertools import permutations

import numpy as np
import pytest

from halfmile.operators import routes
from halfmile.plans import travel
from tests.conftest import also_on_sample_tables
from tests.support import geometry
from tests.support.compare import assert_rows
from tests.support.world import HALF_MILE, group_by_key, sum_by_key


def lengths_by_cell(start, end, size):
    """Split a line at each grid crossing and return (cell, length) pairs, assigning segments to cells by midpoint."""
    splits = {0.0, 1.0}
    for a, b in ((start.real, end.real), (start.imag, end.imag)):
        splits.update(
            (k * size - a) / (b - a)
            for k in range(int(min(a, b) // size) + 1, int(max(a, b) // size) + 1)
        )
    points = start + (end - start) * np.array(sorted(splits))
    segments = zip((points[1:] + points[:-1]) / 2, abs(np.diff(points)))
    return [
        ((int(midpoint.real // size), int(midpoint.imag // size)), length)
        for midpoint, length in segments
        if length
    ]


def test_commute_corridors(spark, world):
    centroids, contributions = world.block_centres, []
    for home, work, _, jobs in world.commutes(2013):
        if home in centroids and work in centroids:
            segments = lengths_by_cell(centroids[home], centroids[work], 1000)
            contributions += [
                (cell, np.array([jobs, jobs * length_m / 1000]))
                for cell, length_m in segments
            ]
    expected = [
        (*cell, int(jobs), job_km)
        for cell, (jobs, job_km) in sum_by_key(contributions).items()
    ]
    assert_rows(travel.commute_corridors(spark, world.folder), expected, within=1e-3)


def test_lines_on_cell_boundaries_are_assigned_to_east_or_north_cell(spark):
    lines = [
        (1, (0.0, -5.0), (0.0, 10.0)),
        (2, (10.0, 10.0), (-3.0, 10.0)),
        (3, (0.0, 20.0), (20.0, 0.0)),
        (4, (1.0, 1.0), (1.0, 1.0)),
    ]
    df = spark.createDataFrame(
        lines,
        "id int, start struct<x: double, y: double>, end struct<x: double, y: double>",
    )
    axis_aligned = [(1, 0, -1, 5.0), (1, 0, 0, 10.0), (2, -1, 1, 3.0), (2, 0, 1, 10.0)]
    assert_rows(
        routes.split_lines_by_cell(df, 10),
        [*axis_aligned, (3, 0, 1, 200**0.5), (3, 1, 0, 200**0.5)],
    )


@pytest.mark.parametrize("seed", range(20))
def test_min_transport_cost_matches_brute_force(seed):
    rng = np.random.default_rng(seed)
    points, (homes, jobs) = rng.integers(0, 5, 9) + 1j * rng.integers(
        0, 5, 9
    ), rng.integers(0, 9, (2, 7))
    expected = abs(points[homes] - points[list(permutations(jobs))]).sum(1).min()
    surplus = np.bincount(homes, minlength=9) - np.bincount(jobs, minlength=9)
    assert routes.min_transport_cost(points, surplus) == pytest.approx(expected)


def test_min_transport_cost_converges_quickly_for_large_county(monkeypatch):
    """For collinear points, the minimum cost is the sum of absolute cumulative surplus times each gap's length."""
    monkeypatch.setattr(routes, "_MAX_TRANSPORT_STEPS", 80)
    rng = np.random.default_rng(0)
    positions, (homes, jobs) = np.sort(rng.uniform(0, 1e5, 800)), rng.integers(
        0, 800, (2, 50_000)
    )
    surplus = np.bincount(homes, minlength=800) - np.bincount(jobs, minlength=800)
    expected = abs(np.cumsum(surplus)[:-1]) @ np.diff(positions)
    assert routes.min_transport_cost(
        positions * (0.6 + 0.8j), surplus
    ) == pytest.approx(expected, rel=1e-7)


def min_cost_reassignment(flows, centroids):
    """Return the minimum total commute distance, reassigning jobs between tracts by cancelling negative cycles."""
    tracts = sorted({tract for pair in flows for tract in pair})
    points = np.array([centroids[tract] for tract in tracts])
    num_tracts = len(tracts)
    distances = abs(points[:, None] - points)
    flow_matrix = np.array(
        [[flows.get((home, work), 0) for work in tracts] for home in tracts]
    )
    while True:
        cost_deltas = np.where(
            flow_matrix[:, :, None] > 0,
            distances[:, None, :] - distances[:, :, None],
            np.inf,
        )
        best_home, edge_costs = cost_deltas.argmin(0), cost_deltas.min(0) + 1e-7
        cost, parent = np.zeros(num_tracts), np.arange(num_tracts)
        for _ in range(num_tracts + 1):
            candidates = cost[:, None] + edge_costs
            relaxed = candidates.min(0) < cost
            cost, parent = np.minimum(cost, candidates.min(0)), np.where(
                relaxed, candidates.argmin(0), parent
            )
        if not relaxed.any():
            return (flow_matrix * distances).sum()
        path = [relaxed.argmax()]
        while parent[path[-1]] not in path:
            path.append(parent[path[-1]])
        cycle = [
            (best_home[parent[dst], dst], parent[dst], dst)
            for dst in path[path.index(parent[path[-1]]) :]
        ]
        bottleneck = min(flow_matrix[home, src] for home, src, _ in cycle)
        for home, src, dst in cycle:
            flow_matrix[home, [src, dst]] += [-bottleneck, bottleneck]


@also_on_sample_tables
def test_excess_commuting(spark, world):
    rings = group_by_key(
        (geoid[:11], ring)
        for geoid, shape in world.blocks.in_metres.items()
        for ring in shape
    )
    centroids = {tract: geometry.centroid(shape) for tract, shape in rings.items()}
    county_flows, expected = defaultdict(Counter), []
    for home, work, year, jobs in world.commutes():
        if home in world.blocks and work in world.blocks and home[:5] == work[:5]:
            county_flows[home[:5], year][home[:11], work[:11]] += jobs
    for key, flows in county_flows.items():
        actual = sum(
            jobs * abs(centroids[home] - centroids[work])
            for (home, work), jobs in flows.items()
        )
        minimum, jobs = min_cost_reassignment(flows, centroids), flows.total()
        expected.append(
            (
                *key,
                jobs,
                actual / jobs,
                minimum / jobs,
                1 - minimum / actual if actual else None,
            )
        )
    assert_rows(travel.excess_commuting(spark, world.folder), expected, within=1e-3)


@also_on_sample_tables
def test_site_walksheds(spark, world, monkeypatch):
    monkeypatch.setattr(routes, "_STARTS_PER_TASK", 5)
    side_counts = [world.positive(side) for side in ("residents", "employees")]
    coords = {}
    graph = defaultdict(dict)
    for geoid, shape in world.blocks.items():
        for (_, ring), (_, projected) in zip(shape, world.blocks.in_metres[geoid]):
            coords.update(zip(zip(ring.real, ring.imag), projected))
        rings = [list(zip(ring.real, ring.imag)) for _, ring in shape]
        edges = [
            (a, b)
            for ring in rings
            for a, b in zip(ring, ring[1:] + ring[:1])
            if a != b
        ]
        densities = np.array([0, *(counts[geoid] for counts in side_counts)]) / sum(
            abs(coords[a] - coords[b]) for a, b in edges
        )
        for a, b in edges:
            graph[a][b] = graph[b][a] = (
                graph[a].get(b, np.array([1.0, 0, 0])) + densities
            )
    vertices, expected = sorted(coords), []
    positions = np.array([coords[vertex] for vertex in vertices])
    for site, centre in world.site_metres.items():
        snap_distances, remaining_m, sums = abs(positions - centre), {}, np.zeros(3)
        queue = [(snap_distances.min(), vertices[snap_distances.argmin()])]
        while queue and queue[0][0] < HALF_MILE:
            distance, a = heapq.heappop(queue)
            if a not in remaining_m:
                remaining_m[a] = HALF_MILE - distance
                for b in graph[a]:
                    heapq.heappush(queue, (distance + abs(coords[a] - coords[b]), b))
        for a, b in {tuple(sorted((a, b))) for a in remaining_m for b in graph[a]}:
            sums += graph[a][b] * min(
                abs(coords[a] - coords[b]),
                remaining_m.get(a, 0) + remaining_m.get(b, 0),
            )
        expected.append((site, *sums))
    assert_rows(travel.site_walksheds(spark, world.folder), expected, within=0.01)
