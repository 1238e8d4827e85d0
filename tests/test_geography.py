import math
from itertools import product

import numpy as np

from halfmile.operators.smoothing import smooth_within_totals
from halfmile.plans import geography
from halfmile.sources.layouts import INDUSTRIES
from tests.support import geometry
from tests.support.awkward import box, write_tables, zone
from tests.support.compare import assert_rows, rows_of
from tests.support.world import group_by_key, sum_by_key


def neighbours(world):
    return group_by_key([*world.borders, *(pair[::-1] for pair in world.borders)])


def test_county_shift_share(spark, world):
    def sum_jobs_by_county(year):
        rows = (
            (code, row)
            for code, rows in world.counts("employees", year).items()
            if code
            for row in rows
        )
        return sum_by_key(
            (code[:5], np.array([max(row[name] or 0, 0) for name in INDUSTRIES]))
            for code, row in rows
        )

    start_jobs = sum_jobs_by_county(2009)
    end_jobs = sum_jobs_by_county(2013)
    expected = []
    start_totals = sum(start_jobs.values())
    end_totals = sum(end_jobs.values())
    for county in {*start_jobs, *end_jobs}:
        before, after = (
            counts.get(county, np.zeros(20, int)) for counts in (start_jobs, end_jobs)
        )
        growth_effect = before.sum() * (end_totals.sum() / start_totals.sum() - 1)
        industry_effect = (
            before @ (end_totals / np.maximum(start_totals, 1) - 1) - growth_effect
        )
        local_effect = (after - before).sum() - growth_effect - industry_effect
        expected.append(
            (
                county,
                before.sum(),
                after.sum(),
                growth_effect,
                industry_effect,
                local_effect,
            )
        )
    assert_rows(
        geography.county_shift_share(spark, world.folder), expected, within=1e-8
    )


def test_block_job_access(spark, world):
    counts = world.counts("employees")
    centres = np.array(list(world.block_centres.values()))
    jobs = np.array(
        [
            [
                sum(row[name] or 0 for row in counts.get(code, []))
                for name in ("c000", "ce01")
            ]
            for code in world.blocks
        ]
    )
    expected = [
        (code, *jobs[abs(centres - xy) <= 3218.688].sum(axis=0))
        for code, xy in world.block_centres.items()
    ]
    assert_rows(geography.block_job_access(spark, world.folder), expected)


def test_job_hot_spots(spark, world):
    jobs = world.positive("employees")
    adjacency = neighbours(world)
    density = {
        code: jobs[code] * 1e6 / area for code, area in world.blocks.areas.items()
    }
    n = len(density)
    mean = np.mean(list(density.values()))
    stddev = np.std(list(density.values()))
    expected = []
    for code in density:
        values = [density[block] for block in [code, *adjacency.get(code, [])]]
        k = len(values)
        z_score = (sum(values) - k * mean) / (stddev * math.sqrt(k * (n - k) / (n - 1)))
        expected.append((code, density[code], k, z_score))
    assert_rows(
        geography.job_hot_spots(spark, world.folder), expected, rel=1e-8, within=1e-7
    )


def test_activity_centres(spark, world):
    activity = world.positive("residents", "employees")
    adjacency = neighbours(world)
    areas = {
        code: geometry.planar_area(shape)
        for code, shape in world.blocks.in_metres.items()
    }
    dense_blocks = {
        code for code, area in areas.items() if activity[code] * 1e6 / area >= 200
    }
    expected = []
    while dense_blocks:
        component = [dense_blocks.pop()]
        for code in component:
            dense_neighbours = dense_blocks.intersection(adjacency.get(code, []))
            dense_blocks -= dense_neighbours
            component.extend(dense_neighbours)
        summary = (
            min(component),
            len(component),
            sum(activity[code] for code in component),
        )
        expected += [(code, *summary) for code in component]
    assert_rows(geography.activity_centres(spark, world.folder), expected)


def test_grid_job_surface(spark, world):
    residents = world.positive("residents")
    employees = world.positive("employees")
    allocations = []
    for code, shape in world.blocks.in_metres.items():
        west, south, east, north = (
            math.floor(bound / 1000) for bound in geometry.bounds(shape)
        )
        for cell in product(range(west, east + 1), range(south, north + 1)):
            clipped = geometry.clip(
                shape, 1000 * (complex(*cell) + np.array([0, 1, 1 + 1j, 1j]))
            )
            area_share = geometry.planar_area(clipped) / geometry.planar_area(shape)
            allocations.append(
                (cell, area_share * np.array([residents[code], employees[code]]))
            )
    expected = [
        (*cell, *sums)
        for cell, sums in sum_by_key(allocations).items()
        if sums.sum() >= 0.5
    ]
    assert_rows(
        geography.grid_job_surface(spark, world.folder), expected, rel=1e-7, within=1e-5
    )


def test_smooth_surface_preserves_block_group_population_and_area(spark, world):
    counts = world.survey("acs_population")
    groups = world.groups(2013).in_metres
    rows = ((code, row["pop_tot"]) for code in groups for row in counts.get(code, []))
    population = sum_by_key(
        (code, count) for code, count in rows if count is not None and count >= 0
    )
    expected = [
        (code, geometry.planar_area(groups[code]), total)
        for code, total in population.items()
    ]
    surface_df = geography.smooth_population_surface(spark, world.folder)
    assert_rows(
        surface_df.groupBy("geoid").sum("sqmeters", "population"), expected, rel=1e-8
    )
    assert surface_df.filter("NOT population >= 0").isEmpty()


def test_smooth_surface_reduces_density_gradient_at_boundary(spark, tmp_path):
    shapes = {"030010001001": box(0, 0, 5, 5), "030010001002": box(5, 0, 10, 5)}
    folder = write_tables(
        tmp_path,
        block_groups=[
            {"geoid": code, "vintage": 2013, "bg_geom": zone([ring])}
            for code, ring in shapes.items()
        ],
        acs_population=[
            {"acs_geoid": code, "pop_tot": total}
            for code, total in zip(shapes, (1000, 5000))
        ],
    )

    def compute_max_gradient(**options):
        by_cell = geography.smooth_population_surface(spark, folder, **options).groupBy(
            "cell_x", "cell_y"
        )
        density = {
            (x, y): total / area
            for x, y, total, area in rows_of(by_cell.sum("population", "sqmeters"))
        }
        return max(
            abs(value - density.get((x + 1, y), value))
            for (x, y), value in density.items()
        )

    assert compute_max_gradient() < compute_max_gradient(tolerance=1) / 2


def test_smoothing_converges_to_same_surface_regardless_of_tile_size(spark):
    x, y = np.indices((48, 16))
    zones = x // 16
    totals = np.array([100.0, 9_000.0, 2_000.0])
    density = initial = (totals / 256)[zones]

    def sum_neighbourhood(grid):
        return sum(
            np.pad(grid, 1)[i : i + 48, j : j + 16] for i in range(3) for j in range(3)
        )

    for _ in range(5_000):
        focal_mean = sum_neighbourhood(density) / sum_neighbourhood(
            np.ones_like(density)
        )
        density = (
            focal_mean
            * (totals / np.bincount(zones.ravel(), focal_mean.ravel()))[zones]
        )
    rows = zip(
        *(
            grid.ravel().tolist()
            for grid in (zones, x, y, totals[zones], np.ones_like(initial), initial)
        )
    )
    schema = "zone int, cell_x bigint, cell_y bigint, total double, sqmeters double, density double"
    pieces_df = spark.createDataFrame(rows, schema)
    expected = list(
        zip(x.ravel().tolist(), y.ravel().tolist(), density.ravel().tolist())
    )
    for tile_cells in (128, 24):
        smoothed_df = smooth_within_totals(pieces_df, "zone", 1e-5, tile_cells)
        assert_rows(
            smoothed_df.select("cell_x", "cell_y", "density"),
            expected,
            rel=0.02,
            within=0.01,
        )
