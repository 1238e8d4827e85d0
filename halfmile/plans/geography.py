"""Regional employment and population metrics by administrative area, grid cell and neighbourhood."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from halfmile.functions.buffers import MILE_M
from halfmile.functions.counts import ratio, total
from halfmile.functions.geocodes import county_geoid
from halfmile.functions.geodesy import ellipsoid_area
from halfmile.operators import planar
from halfmile.operators.graph import connected_components, relabel
from halfmile.operators.merging import union_all
from halfmile.operators.skew import lookup_join
from halfmile.operators.smoothing import smooth_within_totals
from halfmile.operators.spatial_join import CELL_KEY, sum_within
from halfmile.plans.inputs import EMPLOYEES, POPULATION_2013, SIDES, STUDY_YEAR, Inputs
from halfmile.plans.map_layers import neighbouring_blocks
from halfmile.runtime import (
    run_concurrently,
    materialize,
    materialize_and_measure,
    repartition_if_small,
)
from halfmile.sources.layouts import INDUSTRIES
from halfmile.sources.store import TableStore

# Maps each census hierarchy level to the SQL expression for a block's area code at that level.
_LEVELS = {
    "group": "bgrp",
    "tract": "trct",
    "county": "lpad(cty, 5, '0')",
    "state": "lpad(st, 2, '0')",
    "all": "'all'",
}
# Crosswalk columns for geographies that do not nest within the census hierarchy.
_DISTRICTS = (
    "cbsa",
    "zcta",
    "stplc",
    "stcd114",
    "stsldl",
    "stsldu",
    "stschool",
    "stwib",
)


def geography_rollup(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write yearly resident and employee totals by block group, tract, county and state, plus a grand total."""
    inputs = Inputs(spark, data_dir)
    agg_exprs = [total(side.name).alias(side.name) for side in SIDES]
    by_block = (
        inputs.both_counts("year", year=None)
        .filter("year IS NOT NULL")
        .groupBy("geoid10", "year")
        .agg(*agg_exprs)
    )
    levels_sql = ", ".join(
        f"struct('{level}' AS level, {code_sql} AS area_code)"
        for level, code_sql in _LEVELS.items()
    )
    rollup = (
        by_block.join(
            inputs.areas("bgrp", "trct", "cty", "st").hint("merge"), "geoid10"
        )
        .selectExpr("*", f"inline(array({levels_sql}))")
        .groupBy("level", "area_code", "year")
        .agg(*agg_exprs)
    )
    return TableStore(spark, out_dir).replace("geography_rollup", rollup)


def district_job_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate jobs and low-wage jobs by year for metro areas, postal areas, places and districts."""
    inputs = Inputs(spark, data_dir)
    agg_exprs = [total(name).alias(name) for name in ("jobs", "low_wage_jobs")]
    counts = inputs.counts(
        EMPLOYEES, "year", "c000 AS jobs", "ce01 AS low_wage_jobs", year=None
    )
    counts = counts.filter("year IS NOT NULL")
    return (
        counts.groupBy("geoid10", "year")
        .agg(*agg_exprs)
        .join(inputs.areas(*_DISTRICTS).hint("merge"), "geoid10")
        .unpivot(
            ["year", "jobs", "low_wage_jobs"],
            list(_DISTRICTS),
            "area_type",
            "area_code",
        )
        .groupBy("area_type", "area_code", "year")
        .agg(*agg_exprs)
        .withColumn("low_wage_share", ratio("low_wage_jobs", "jobs"))
    )


def industry_location_quotients(
    spark: SparkSession, data_dir: str, *, year: int | None = STUDY_YEAR
) -> DataFrame:
    """Compute the location quotient of each industry in each tract, relative to the tract's state."""
    inputs = Inputs(spark, data_dir)
    agg_exprs = [
        F.expr(f"sum(greatest({industry}, 0)) AS {industry}") for industry in INDUSTRIES
    ]
    by_block = (
        inputs.counts(EMPLOYEES, *INDUSTRIES, year=year)
        .groupBy("geoid10")
        .agg(*agg_exprs)
    )
    by_tract = (
        by_block.join(inputs.areas("st", "trct").hint("merge"), "geoid10")
        .groupBy("st", "trct")
        .agg(*agg_exprs)
    )
    tracts = materialize(by_tract).selectExpr(
        "*", f"{' + '.join(INDUSTRIES)} AS tract_jobs"
    )
    tracts = tracts.unpivot(
        ["st", "trct", "tract_jobs"], None, "industry", "jobs"
    ).filter("jobs > 0")
    state_shares = (
        tracts.groupBy("st", "industry")
        .agg(F.sum("jobs").alias("state_jobs"))
        .selectExpr(
            "st",
            "industry",
            "state_jobs / sum(state_jobs) OVER (PARTITION BY st) AS state_share",
        )
    )
    # Safe to broadcast: state codes have two digits, so there are at most 2,000 (state, industry) rows.
    joined = tracts.join(F.broadcast(state_shares), ["st", "industry"])
    return joined.selectExpr(
        "trct", "industry", "jobs", "jobs / tract_jobs / state_share AS quotient"
    )


def county_shift_share(
    spark: SparkSession, data_dir: str, *, since: int = 2009, year: int = STUDY_YEAR
) -> DataFrame:
    """Decompose each county's job growth from `since` to `year` using shift-share analysis.

    The change is the sum of `overall_effect` (growth at the all-county rate), `industry_effect`
    (additional growth due to the county's industry mix) and `local_effect` (the residual).
    """
    counts = Inputs(spark, data_dir).counts(EMPLOYEES, "year", *INDUSTRIES, year=None)
    agg_exprs = [total(name).alias(name) for name in ("start_jobs", "end_jobs")]
    industry_jobs = materialize(
        counts.filter(F.col("year").isin(since, year) & F.col("geoid10").isNotNull())
        .groupBy(county_geoid("geoid10").alias("county"), "year")
        .agg(
            *(
                F.expr(f"sum(greatest({industry}, 0)) AS {industry}")
                for industry in INDUSTRIES
            )
        )
        .unpivot(["county", "year"], None, "industry", "jobs")
        .selectExpr(
            "*",
            f"IF(year = {since}, jobs, 0) AS start_jobs",
            f"IF(year = {year}, jobs, 0) AS end_jobs",
        )
    )
    growth_rate = F.coalesce(
        ratio("sum(end_jobs - start_jobs)", "sum(start_jobs)"), F.lit(0.0)
    )
    overall_effect = F.col("start_jobs") * industry_jobs.agg(growth_rate).scalar()
    return (
        industry_jobs.join(
            F.broadcast(
                industry_jobs.groupBy("industry").agg(growth_rate.alias("growth"))
            ),
            "industry",
        )
        .groupBy("county")
        .agg(*agg_exprs, F.expr("sum(start_jobs * growth) AS expected"))
        .withColumn("overall_effect", overall_effect)
        .selectExpr(
            "* EXCEPT (expected)",
            "expected - overall_effect AS industry_effect",
            "end_jobs - start_jobs - expected AS local_effect",
        )
    )


def block_job_access(
    spark: SparkSession,
    data_dir: str,
    *,
    reach_m: float = 2 * MILE_M,
    year: int | None = STUDY_YEAR,
) -> DataFrame:
    """For each block, sum jobs and low-wage jobs over all blocks within `reach_m`, measured centre to centre."""
    inputs = Inputs(spark, data_dir)
    metrics = {"jobs": "c000", "low_wage_jobs": "ce01"}
    counts = inputs.counts(EMPLOYEES, *metrics.values(), year=year).groupBy("geoid10")
    counts = counts.agg(
        *(total(column).alias(name) for name, column in metrics.items())
    )
    blocks = materialize(inputs.block_centres().join(counts, "geoid10", "left"))
    nearby_jobs = sum_within(
        blocks.select("geoid10", "centre"),
        blocks.filter("jobs IS NOT NULL"),
        list(metrics),
        reach_m,
    )
    return blocks.select("geoid10").join(nearby_jobs, "geoid10", "left").fillna(0)


def job_hot_spots(
    spark: SparkSession, data_dir: str, *, year: int | None = STUDY_YEAR
) -> DataFrame:
    """Compute the Getis-Ord Gi* z-score of employment density over each block and its neighbours."""
    inputs = Inputs(spark, data_dir)
    density = (
        inputs.blocks()
        .select("geoid10", ellipsoid_area("polygons").alias("sqmeters"))
        .join(inputs.block_totals(EMPLOYEES, year=year), "geoid10", "left")
        .selectExpr("geoid10", "nvl(employees, 0) / (sqmeters / 1e6) AS density")
    )
    stat_exprs = {
        "n": F.count("*"),
        "mean": F.avg("density"),
        "deviation": F.stddev_pop("density"),
    }
    adjacency = neighbouring_blocks(
        repartition_if_small(inputs.blocks(), "geoid10")
    ).drop("border_m")
    (density, global_stats), adjacency = run_concurrently(
        spark,
        [
            partial(materialize_and_measure, density, **stat_exprs),
            partial(materialize, adjacency),
        ],
    )
    neighbours = adjacency.selectExpr(
        "stack(2, geoid_a, geoid_b, geoid_b, geoid_a) AS (around, geoid10)"
    )
    neighbour_density = neighbours.join(density, "geoid10").selectExpr(
        "around AS geoid10", "density"
    )
    local_stats = (
        union_all([density.selectExpr("*", "density AS own"), neighbour_density])
        .groupBy("geoid10")
        .agg(
            F.max("own").alias("own"),
            F.count("*").alias("k"),
            F.sum("density").alias("total"),
        )
        .withColumns(
            {name: F.lit(value).cast("double") for name, value in global_stats.items()}
        )
    )
    z_score = "IF(deviation > 0 AND k < n, (total - k * mean) / (deviation * sqrt(k * (n - k) / (n - 1))), NULL)"
    return local_stats.selectExpr(
        "geoid10",
        "own AS density",
        "int(k) AS neighbourhood_size",
        f"{z_score} AS z_score",
    )


def activity_centres(
    spark: SparkSession,
    data_dir: str,
    *,
    min_per_sqkm: float = 200,
    year: int | None = STUDY_YEAR,
) -> DataFrame:
    """Cluster adjacent blocks with a high combined resident and employee density into activity centres."""
    inputs = Inputs(spark, data_dir)
    activity = inputs.block_totals(*SIDES, year=year).selectExpr(
        "geoid10", "residents + employees AS activity"
    )
    blocks = planar.projected(
        repartition_if_small(
            inputs.blocks().join(activity, "geoid10", "left").fillna(0), "geoid10"
        )
    )
    dense_blocks = materialize(
        blocks.filter(F.expr("activity / (zone_sqmeters / 1e6)") >= min_per_sqkm)
    )
    components = connected_components(
        neighbouring_blocks(dense_blocks).selectExpr("geoid_a AS a", "geoid_b AS b")
    )
    members = relabel(
        dense_blocks.selectExpr("geoid10", "activity", "geoid10 AS centre"),
        "centre",
        components,
    )
    centres = members.groupBy("centre").agg(
        F.min("geoid10").alias("centre_id"),
        F.count("*").alias("centre_blocks"),
        F.sum("activity").alias("centre_activity"),
    )
    return lookup_join(members, materialize(centres), ["centre"]).drop(
        "centre", "activity"
    )


def grid_job_surface(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    cell_m: float = 1000,
    min_total: float = 0.5,
    year: int | None = STUDY_YEAR,
) -> DataFrame:
    """Write area-weighted resident and employee counts on a UTM grid, for maps independent of zone boundaries."""
    inputs = Inputs(spark, data_dir)
    blocks = planar.projected(
        repartition_if_small(
            inputs.blocks().join(inputs.block_totals(*SIDES, year=year), "geoid10"),
            "geoid10",
        )
    )
    densities = blocks.selectExpr(
        "polygons", *(f"{side.name} / zone_sqmeters AS {side.name}" for side in SIDES)
    )
    grid = (
        planar.zone_trapezoids(densities, cell_m, cell_m)
        .groupBy(*(F.col(axis).cast("int") for axis in CELL_KEY))
        .agg(
            *(
                F.expr(
                    f"greatest(sum({side.name} * {planar.SIGNED_AREA}), 0) AS {side.name}"
                )
                for side in SIDES
            )
        )
        .filter(F.expr("residents + employees") >= min_total)
    )
    return TableStore(spark, out_dir).replace("job_grid", grid)


def smooth_population_surface(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    cell_m: float = 250,
    tolerance: float = 1e-4,
) -> DataFrame:
    """Write the 2013 population on a fine UTM grid, smoothed across zone boundaries.

    The output has one row per block group and cell, with the area (`sqmeters`) and `population` of
    their intersection. Block group totals are preserved; aggregate by cell for mapping. Smoothing
    converges when another iteration would move at most a `tolerance` fraction of any group's population.
    """
    inputs = Inputs(spark, data_dir)
    counts = (
        inputs.survey(POPULATION_2013)
        .filter("pop_tot >= 0")
        .groupBy("geoid")
        .agg(F.sum("pop_tot").alias("total"))
    )
    groups = planar.projected(
        repartition_if_small(
            inputs.groups(POPULATION_2013.vintage).join(counts, "geoid"), "geoid"
        )
    )
    groups = groups.selectExpr(
        "geoid", "total", "total / zone_sqmeters AS density", "polygons"
    )
    intersections = materialize(
        planar.cell_areas(planar.zone_trapezoids(groups, cell_m, cell_m))
    )
    surface = smooth_within_totals(intersections, "geoid", tolerance).selectExpr(
        "geoid",
        "int(cell_x)",
        "int(cell_y)",
        "sqmeters",
        "density * sqmeters AS population",
    )
    return TableStore(spark, out_dir).replace("population_surface", surface)
