"""Spatial analysis of travel: commute corridors, excess commuting and site walksheds."""

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from halfmile.functions.buffers import HALF_MILE_M
from halfmile.functions.geocodes import county_geoid, tract_geoid
from halfmile.operators import layers
from halfmile.operators.flows import join_endpoints, sum_between_areas
from halfmile.operators.routes import (
    split_lines_by_cell,
    min_transport_cost,
    sum_within_network_distance,
)
from halfmile.operators.skew import lookup_join
from halfmile.operators.spatial_join import CELL_KEY
from halfmile.plans.inputs import SIDES, STUDY_YEAR, Inputs
from halfmile.runtime import materialize, release_materialized, repartition_if_small


def commute_corridors(
    spark: SparkSession, data_dir: str, *, year: int = STUDY_YEAR, cell_m: float = 1000
) -> DataFrame:
    """Aggregate the jobs and job kilometres of home-to-work lines by UTM grid cell.

    Each line runs straight between the centres of two valid blocks. Commutes within one block are excluded.
    """
    data = Inputs(spark, data_dir)
    endpoint_cols = ("h_geocode", "w_geocode")
    undirected_key = (
        F.least(*endpoint_cols).alias("h_geocode"),
        F.greatest(*endpoint_cols).alias("w_geocode"),
    )
    pairs = (
        data.commutes(year)
        .filter("h_geocode != w_geocode")
        .groupBy(*undirected_key)
        .agg(F.sum("s000").alias("jobs"))
    )
    trips = join_endpoints(
        repartition_if_small(pairs, "h_geocode"),
        materialize(data.block_centres().select("geoid10", "centre")),
    )
    return (
        split_lines_by_cell(
            trips.selectExpr("jobs", "home_centre AS start", "work_centre AS end"),
            cell_m,
        )
        .groupBy(*(F.col(axis).cast("int") for axis in CELL_KEY))
        .agg(
            F.sum("jobs").alias("jobs"), F.expr("sum(jobs * length_m) / 1000 AS job_km")
        )
    )


def excess_commuting(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each county's mean commute distance with its theoretical minimum, by year.

    Only intra-county commutes are included, measured between tract centres. `minimum_m` is the mean under
    an optimal assignment of workers to jobs, and `excess_share` is the fraction of distance it would save.
    """
    data = Inputs(spark, data_dir)
    blocks = materialize(
        data.block_centres().withColumn("tract", tract_geoid("geoid10"))
    )
    weighted_means = (
        F.expr(f"sum(centre.{axis} * sqmeters) / sum(sqmeters) AS {axis}")
        for axis in "xy"
    )
    centres = materialize(blocks.groupBy("tract").agg(*weighted_means))
    intra_county = data.commutes(year=None).filter(
        county_geoid("h_geocode") == county_geoid("w_geocode")
    )
    flows = sum_between_areas(
        intra_county, blocks.select("geoid10", "tract"), ["year"], {"jobs": "s000"}
    )
    for endpoint in ("home", "work"):
        flows = lookup_join(
            flows,
            centres.toDF(f"{endpoint}_tract", f"{endpoint}_x", f"{endpoint}_y"),
            [f"{endpoint}_tract"],
        )
    unpivot_expr = """stack(2,
        home_tract, home_x, home_y, jobs, jobs, jobs * hypot(home_x - work_x, home_y - work_y),
        work_tract, work_x, work_y, -jobs, 0L, 0d) AS (tract, x, y, surplus, jobs, metres)"""
    agg_exprs = (F.sum(name).alias(name) for name in ("surplus", "jobs", "metres"))
    # Pre-aggregate so each county's task receives one row per tract, regardless of the number of flows.
    tracts = (
        flows.selectExpr("year", unpivot_expr)
        .groupBy("year", "tract", "x", "y")
        .agg(*agg_exprs)
    )
    county_groups = tracts.withColumn("county", county_geoid("tract")).groupBy(
        "county", "year"
    )
    return county_groups.applyInArrow(
        _compute_county_distances,
        "county string, year int, jobs bigint, actual_m double, minimum_m double",
    ).selectExpr("*", "1 - try_divide(minimum_m, actual_m) AS excess_share")


def _compute_county_distances(tracts: pa.Table) -> pa.Table:
    """Compute the actual and minimum mean commute distance for one county and year.

    Distance is a metric, so it is optimal to fill jobs within each tract first and transport only the surplus.
    """
    tracts = tracts.sort_by("tract")
    x, y, surplus, jobs, metres = (
        tracts[name].to_numpy() for name in ("x", "y", "surplus", "jobs", "metres")
    )
    min_cost = min(min_transport_cost(x + 1j * y, surplus), metres.sum())
    metrics = {
        "jobs": [jobs.sum()],
        "actual_m": [metres.sum() / jobs.sum()],
        "minimum_m": [min_cost / jobs.sum()],
    }
    return pa.table(
        {"county": tracts["county"][:1], "year": tracts["year"][:1], **metrics}
    )


def site_walksheds(
    spark: SparkSession,
    data_dir: str,
    *,
    walk_m: float = HALF_MILE_M,
    year: int | None = STUDY_YEAR,
) -> DataFrame:
    """Estimate residents and employees within walking distance of each site, using block edges as a proxy for streets.

    A block's counts are distributed evenly along its perimeter. `street_m` is the street length reachable from a site.
    """
    if not walk_m > 0:
        raise ValueError(f"The length of a walk must be positive, not {walk_m}")
    data = Inputs(spark, data_dir)
    count_cols = [side.name for side in SIDES]
    blocks = repartition_if_small(
        data.blocks().join(data.block_totals(*SIDES, year=year), "geoid10", "left"),
        "geoid10",
    )
    edges = materialize(
        layers.measure_edges(layers.zone_edges(blocks.fillna(0, count_cols)))
    )
    perimeters = edges.groupBy("geoid10").agg(F.sum("length_m").alias("perimeter_m"))
    streets = materialize(
        edges.join(perimeters, "geoid10")
        .groupBy("start", "end")
        .agg(
            *(F.min(name).alias(name) for name in ("from_m", "to_m", "length_m")),
            *(F.expr(f"sum({name} / perimeter_m) AS {name}") for name in count_cols),
        )
    )
    release_materialized(edges)
    sites = data.sites().selectExpr("site_id AS id", "centre")
    totals = sum_within_network_distance(
        sites,
        streets.withColumn("street_m", F.lit(1.0)),
        ["street_m", *count_cols],
        walk_m,
    )
    return totals.withColumnRenamed("id", "site_id")
