"""Commuting flows between counties, towns and tracts, and commute distances."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from halfmile.functions.buffers import MILE_M
from halfmile.functions.counts import ratio
from halfmile.functions.geocodes import county_geoid, tract_geoid
from halfmile.functions.shapes import distance
from halfmile.operators import graph
from halfmile.operators.flows import join_endpoints, sum_between_areas
from halfmile.operators.skew import top_per_group
from halfmile.operators.statistics import weighted_quantiles
from halfmile.plans.inputs import (
    ALL_JOB_TYPES,
    EMPLOYEES,
    RESIDENTS,
    STUDY_YEAR,
    Inputs,
    Side,
)
from halfmile.runtime import materialize

NO_PLACE = 9999999
DISTANCE_BANDS_MILES = (0, 1, 5, 10, 25, 50)

# 2 ** 14 registers give a standard error of 0.8%.
_SKETCH_BITS = 14


def county_flow_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum the flows into a county-to-county matrix per year and job type. Unknown blocks have a null county."""
    inputs = Inputs(spark, data_dir)
    flows = inputs.table("od_flows").filter("year IS NOT NULL AND job_type IS NOT NULL")
    sum_cols = {
        "jobs": "s000",
        "low_wage_jobs": "se01",
        "mid_wage_jobs": "se02",
        "high_wage_jobs": "se03",
    }
    return sum_between_areas(
        flows, inputs.areas("cty"), ["year", "job_type"], sum_cols, "left"
    )


def place_inflow_outflow(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count internal, inbound and outbound commuters for each town and year."""
    inputs = Inputs(spark, data_dir)
    flows = inputs.table("od_flows").filter(
        f"job_type = {ALL_JOB_TYPES} AND year IS NOT NULL"
    )
    places = inputs.areas("stplc").filter(F.col("stplc") != NO_PLACE)
    unpivot_sql = """stack(2,
        home_stplc, IF(stays, jobs, 0), 0L, IF(stays, 0, jobs),
        work_stplc, 0L, IF(stays, 0, jobs), 0L) AS (stplc, live_and_work, inflow, outflow)"""
    return (
        sum_between_areas(flows, places, ["year"], {"jobs": "s000"}, "left")
        .selectExpr("*", "home_stplc <=> work_stplc AS stays")
        .selectExpr("year", unpivot_sql)
        .filter("stplc IS NOT NULL")
        .groupBy("stplc", "year")
        .agg(
            *(
                F.sum(name).alias(name)
                for name in ("live_and_work", "inflow", "outflow")
            )
        )
        .withColumn(
            "self_containment", ratio("live_and_work", "live_and_work + outflow")
        )
    )


def tract_flows(inputs: Inputs, year: int) -> DataFrame:
    """Sum `jobs` by `home_tract` and `work_tract` for flows with both blocks in the crosswalk."""
    return sum_between_areas(
        inputs.commutes(year), inputs.areas("trct AS tract"), [], {"jobs": "s000"}
    )


def top_work_tracts(
    spark: SparkSession, data_dir: str, *, limit: int = 5, year: int = STUDY_YEAR
) -> DataFrame:
    """List the top work tracts for each home tract, with their share of all its commuters."""
    flows = tract_flows(Inputs(spark, data_dir), year)
    return (
        top_per_group(flows, "home_tract", [F.desc("jobs"), "work_tract"], limit)
        .join(
            flows.groupBy("home_tract").agg(F.sum("jobs").alias("commuters")),
            "home_tract",
        )
        .selectExpr(
            "home_tract", "position", "work_tract", "jobs", "jobs / commuters AS share"
        )
    )


def commutes_with_distance(
    inputs: Inputs, year: int | None = None, how: str = "inner"
) -> DataFrame:
    """Return commutes between valid blocks with centre-to-centre `metres`. A 'left' join also keeps unmatched rows."""
    centres = materialize(inputs.block_centres().select("geoid10", "centre"))
    return join_endpoints(inputs.commutes(year), centres, how).withColumn(
        "metres", distance("home_centre", "work_centre")
    )


def commute_distance_bands(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute job counts and mean commute distance by home county, year and distance band."""
    band_cases = " ".join(
        f"WHEN metres >= {miles * MILE_M}d THEN {miles}"
        for miles in reversed(DISTANCE_BANDS_MILES)
    )
    return (
        commutes_with_distance(Inputs(spark, data_dir))
        .groupBy(
            county_geoid("h_geocode").alias("county"),
            "year",
            F.expr(f"CASE {band_cases} END AS band_miles"),
        )
        .agg(
            F.sum("s000").alias("jobs"),
            F.expr("sum(s000 * metres) / sum(s000) AS mean_m"),
        )
    )


def commute_distance_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the median and 90th percentile commute distance per work county and year, to the nearest centimetre."""
    commutes = commutes_with_distance(Inputs(spark, data_dir)).withColumnRenamed(
        "s000", "jobs"
    )
    commutes = commutes.withColumn("county", county_geoid("w_geocode"))
    return weighted_quantiles(
        commutes,
        ["county", "year"],
        "metres",
        "jobs",
        {"median_m": 0.5, "p90_m": 0.9},
        0.01,
    )


def approx_distinct_origins(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the number of distinct home blocks per work tract and county, by year and overall (null year).

    The flows are scanned once into a HyperLogLog sketch per tract and year; rollups merge those sketches.
    """
    flows = Inputs(spark, data_dir).table("od_flows")
    flows = flows.filter(
        "s000 > 0 AND h_geocode IS NOT NULL AND w_geocode IS NOT NULL AND year IS NOT NULL"
    )
    rollups = """stack(4, 'tract', tract, year, 'tract', tract, NULL, 'county', county, year, 'county', county, NULL)
        AS (level, area_code, year)"""
    return (
        flows.groupBy(tract_geoid("w_geocode").alias("tract"), "year")
        .agg(F.hll_sketch_agg(F.xxhash64("h_geocode"), _SKETCH_BITS).alias("sketch"))
        .withColumn("county", county_geoid("tract"))
        .selectExpr(rollups, "sketch")
        .groupBy("level", "area_code", "year")
        .agg(F.hll_union_agg("sketch").alias("sketch"))
        # Union each sketch with itself for determinism: an unmerged sketch's estimate depends on row order.
        .selectExpr(
            "level",
            "area_code",
            "year",
            "hll_sketch_estimate(hll_union(sketch, sketch)) AS home_blocks",
        )
    )


def balance_flows(
    spark: SparkSession, data_dir: str, *, year: int = STUDY_YEAR, iterations: int = 20
) -> DataFrame:
    """Fit the previous year's tract commuting matrix to the residence and workplace totals of `year`."""
    inputs = Inputs(spark, data_dir)

    def get_marginals(side: Side, margin: str) -> DataFrame:
        counts = inputs.counts(side, "c000", year=year).filter("c000 > 0")
        return counts.groupBy(tract_geoid("geoid10").alias(margin)).agg(
            F.sum("c000").alias("target")
        )

    pairs = inputs.commutes(year - 1).groupBy(
        tract_geoid("h_geocode").alias("row"), tract_geoid("w_geocode").alias("column")
    )
    seed = pairs.agg(F.sum("s000").alias("start"))
    fitted = graph.fit_margins(
        seed,
        get_marginals(RESIDENTS, "row"),
        get_marginals(EMPLOYEES, "column"),
        iterations,
    )
    return fitted.toDF("home_tract", "work_tract", "start_jobs", "jobs")


def tract_centrality(
    spark: SparkSession, data_dir: str, *, year: int = STUDY_YEAR
) -> DataFrame:
    """Score each tract's centrality in the commuting network using PageRank weighted by inter-tract flows."""
    edges = tract_flows(Inputs(spark, data_dir), year).filter(
        "home_tract != work_tract"
    )
    return graph.pagerank(edges.toDF("source", "target", "weight")).toDF(
        "trct", "score"
    )
