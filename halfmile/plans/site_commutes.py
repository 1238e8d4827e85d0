"""Analyse the commutes that start or end within half a mile of each site.

Each flow is weighted by the fraction of its block's area inside the site's buffer, without rounding.
"""

import math
from functools import partial

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from halfmile.functions.counts import total
from halfmile.operators.apportion import expand_to_sites
from halfmile.operators.merging import union_all
from halfmile.operators.skew import lookup_join, salted_join
from halfmile.plans.commuting import commutes_with_distance
from halfmile.plans.inputs import STUDY_YEAR, Inputs
from halfmile.runtime import run_concurrently, materialize, estimate_num_partitions

COMPASS = ("N", "NE", "E", "SE", "S", "SW", "W", "NW")
_FLOWS_PER_TASK = 100_000
# About four buffers wide, so that most blocks belong to a single patch.
_PATCH_DEGREES = 1 / 16
_SPOTS_PER_PATCH = 256


def _join_flows_to_pieces(
    flows: DataFrame, pieces: DataFrame, block_col: str, commutes: DataFrame
) -> DataFrame:
    """Join `flows`, aggregated from `commutes`, to the block-buffer intersections on the home or work block."""
    weights = pieces.withColumnRenamed("geoid10", block_col)
    return salted_join(
        flows, weights, [block_col], rows_per_task=_FLOWS_PER_TASK, key_source=commutes
    )


def site_commute_shed(
    spark: SparkSession, data_dir: str, *, year: int = STUDY_YEAR
) -> DataFrame:
    """Aggregate the jobs near each site by the workers' home tract. Unmatched home blocks have a null tract."""
    data = Inputs(spark, data_dir)
    commutes, (pieces, site_mapping) = data.commutes(year), data.spot_pieces()
    commutes_with_tract = lookup_join(
        commutes,
        data.areas("trct").toDF("h_geocode", "home_tract"),
        ["h_geocode"],
        "left",
    )
    inbound_flows = commutes_with_tract.groupBy("w_geocode", "home_tract").agg(
        F.sum("s000").alias("jobs")
    )
    grouped = _join_flows_to_pieces(
        inbound_flows, pieces, "w_geocode", commutes
    ).groupBy("spot", "home_tract")
    return expand_to_sites(
        grouped.agg(F.expr("sum(jobs * area_proportion) AS jobs")), site_mapping
    )


def site_commute_directions(
    spark: SparkSession, data_dir: str, *, year: int = STUDY_YEAR
) -> DataFrame:
    """Compute each site's inbound jobs and mean commute distance by compass direction.

    `direction` points from the work block to the home block, and is null if they are the same. Home blocks with
    no geometry get 'unknown' and a null distance, so a site's rows still sum to its commute shed total.
    """
    data = Inputs(spark, data_dir)
    pieces, site_mapping = data.spot_pieces()
    bearing = "atan2(home_centre.x - work_centre.x, home_centre.y - work_centre.y)"
    sector = f"pmod(int(rint({bearing} / {math.tau / len(COMPASS)}d)), {len(COMPASS)})"
    direction = f"CASE WHEN metres IS NULL THEN 'unknown' WHEN metres > 0 THEN array{COMPASS}[{sector}] END"
    inbound_flows = (
        commutes_with_distance(data, year, "left")
        .groupBy("w_geocode", F.expr(direction).alias("direction"))
        .agg(F.sum("s000").alias("arriving"), F.expr("sum(s000 * metres) AS metres"))
    )
    directions = (
        _join_flows_to_pieces(inbound_flows, pieces, "w_geocode", data.commutes(year))
        .groupBy("spot", "direction")
        .agg(
            F.expr("sum(arriving * area_proportion) AS jobs"),
            F.expr("sum(metres * area_proportion) AS metres"),
        )
        .selectExpr("spot", "direction", "jobs", "try_divide(metres, jobs) AS mean_m")
    )
    return expand_to_sites(directions, site_mapping)


def site_inflow_outflow(
    spark: SparkSession, data_dir: str, *, year: int = STUDY_YEAR
) -> DataFrame:
    """Estimate how many people both live and work in each site's buffer, commute into it and commute out of it."""
    data = Inputs(spark, data_dir)
    commutes, (pieces, site_mapping) = data.commutes(year), data.spot_pieces()
    pieces = materialize(pieces)

    def apportion_jobs(block_col: str, *group_cols: str) -> DataFrame:
        flows = commutes.groupBy(block_col, *group_cols).agg(
            F.sum("s000").alias("jobs")
        )
        return _join_flows_to_pieces(flows, pieces, block_col, commutes).selectExpr(
            "spot", *group_cols, "jobs * area_proportion AS jobs"
        )

    resident_flows = apportion_jobs("h_geocode", "w_geocode").withColumnRenamed(
        "w_geocode", "geoid10"
    )
    metric_dfs = [
        apportion_jobs("h_geocode").toDF("spot", "living"),
        apportion_jobs("w_geocode").toDF("spot", "working"),
        resident_flows.join(pieces, ["spot", "geoid10"]).selectExpr(
            "spot", "jobs * area_proportion AS live_and_work"
        ),
        site_mapping.select("spot"),
    ]
    agg_exprs = (
        total(name).alias(name) for name in ("living", "working", "live_and_work")
    )
    flow_exprs = (
        "greatest(working - live_and_work, 0) AS inflow",
        "greatest(living - live_and_work, 0) AS outflow",
    )
    flow_totals = (
        union_all(metric_dfs)
        .groupBy("spot")
        .agg(*agg_exprs)
        .selectExpr("spot", "live_and_work", *flow_exprs)
    )
    return expand_to_sites(flow_totals, site_mapping)


def site_to_site_flows(
    spark: SparkSession, data_dir: str, *, min_jobs: float = 10, year: int = STUDY_YEAR
) -> DataFrame:
    """Estimate travel demand between sites as the number of people who live near one and work near another.

    One end of the flows is aggregated by site before the other is expanded, which avoids a per-flow
    cross join of home and work sites. The links from each patch of neighbouring sites are aggregated
    in one task, so only those that meet `min_jobs` are shuffled.
    """
    data = Inputs(spark, data_dir)
    pieces, site_mapping = run_concurrently(
        spark, (partial(materialize, df) for df in data.spot_pieces())
    )
    commutes = data.commutes(year)
    home_pieces = lookup_join(
        pieces, materialize(_assign_patches(data, site_mapping)), ["spot"]
    )
    flows = commutes.groupBy("h_geocode", "w_geocode").agg(F.sum("s000").alias("jobs"))
    outbound_flows = materialize(
        _join_flows_to_pieces(
            flows,
            home_pieces.select("geoid10", "patch").distinct(),
            "h_geocode",
            commutes,
        )
    )
    inbound_flows = _join_flows_to_pieces(
        outbound_flows, pieces, "w_geocode", outbound_flows
    )
    endpoints = [
        home_pieces.selectExpr(
            "patch",
            "geoid10 AS h_geocode",
            "true AS at_home",
            "spot",
            "area_proportion AS weight",
        ),
        inbound_flows.selectExpr(
            "patch",
            "h_geocode",
            "false AS at_home",
            "spot",
            "jobs * area_proportion AS weight",
        ),
    ]
    links = _sum_jobs_by_spot_pair(
        union_all(endpoints),
        estimate_num_partitions(
            pieces, pieces.count() + outbound_flows.count(), _FLOWS_PER_TASK
        ),
    )
    links = expand_to_sites(
        links.filter(F.col("jobs") >= min_jobs), site_mapping, "work", "work_site_id"
    )
    return expand_to_sites(links, site_mapping, "home", "home_site_id")


def _assign_patches(data: Inputs, site_mapping: DataFrame) -> DataFrame:
    """Assign each `spot` to a `patch`: a size-limited group of nearby spots, identified by its lowest spot id."""
    sites = (
        data.sites()
        .groupBy(F.col("site_id").alias("spot"))
        .agg(F.min("lonlat").alias("position"))
    )
    cell = F.struct(
        *(
            F.floor(F.col(f"position.{axis}") / _PATCH_DEGREES).alias(axis)
            for axis in "xy"
        )
    )
    rank = F.row_number().over(Window.partitionBy("cell").orderBy("position", "spot"))
    spots = sites.join(site_mapping, "spot", "left_semi").withColumn("cell", cell)
    bucketed_spots = spots.withColumn("part", F.ceil(rank / _SPOTS_PER_PATCH))
    return bucketed_spots.select(
        "spot", F.min("spot").over(Window.partitionBy("cell", "part")).alias("patch")
    )


def _sum_jobs_by_spot_pair(endpoints: DataFrame, num_partitions: int) -> DataFrame:
    """Multiply each home block's shares in `home` spots by its jobs at `work` spots, and sum the `jobs` by pair.

    Every grouping key includes the patch, so the initial repartition is the only shuffle.
    """
    grouped = endpoints.repartition(num_partitions, "patch").groupBy(
        "patch", "h_geocode", "at_home", "spot"
    )
    blocks = (
        grouped.agg(F.sum("weight").alias("weight"))
        .groupBy("patch", "h_geocode")
        .agg(
            F.expr(
                "collect_list(struct(spot AS home, weight AS share)) FILTER (WHERE at_home) AS homes"
            ),
            F.expr(
                "collect_list(struct(spot AS work, weight AS jobs)) FILTER (WHERE NOT at_home) AS workplaces"
            ),
        )
    )
    pairs = blocks.selectExpr("patch", "homes", "inline(workplaces)").selectExpr(
        "* EXCEPT (homes)", "inline(homes)"
    )
    return (
        pairs.groupBy("patch", "home", "work")
        .agg(F.expr("sum(jobs * share) AS jobs"))
        .drop("patch")
    )
