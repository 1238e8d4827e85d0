"""Analyse the sites as a network: buffer overlaps, population coverage and site selection."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from halfmile.functions import shapes
from halfmile.functions.buffers import HALF_MILE_M, buffer_area, shared_buffer_area
from halfmile.functions.counts import total
from halfmile.functions.geocodes import county_geoid
from halfmile.operators import planar, territories
from halfmile.operators.graph import greedy_cover
from halfmile.operators.layers import buffer_sites
from halfmile.operators.merging import union_all
from halfmile.operators.overlay import spatial_join
from halfmile.operators.screening import sum_in_buffers_planar
from halfmile.operators.skew import top_per_group
from halfmile.operators.spatial_join import distance_join
from halfmile.plans.inputs import RESIDENTS, SIDES, STUDY_YEAR, Inputs
from halfmile.runtime import materialize, repartition_if_small

# Narrow cells limit the number of edge pairs; a height of one tile keeps each ring within one grid row.
_OVERLAY_CELL_M = (territories.TILE_M / 2, territories.TILE_M)


def site_buffer_overlaps(
    spark: SparkSession,
    data_dir: str,
    *,
    radius_m: float = HALF_MILE_M,
    min_sqmeters: float = 1.0,
) -> DataFrame:
    """Find the pairs of sites whose buffers overlap and therefore double-count people."""
    sites = Inputs(spark, data_dir).sites().select("site_id", "centre")
    nearby_pairs = distance_join(
        sites.toDF("site_a", "a"), "a", sites.toDF("site_b", "b"), "b", 2 * radius_m
    )
    partial_overlap_area = shared_buffer_area("(b.x - a.x)", "(b.y - a.y)", radius_m)
    overlap_area = F.explode(
        F.array(
            F.when(F.col("distance_m") > 0, partial_overlap_area).otherwise(
                buffer_area(radius_m)
            )
        )
    )
    return (
        nearby_pairs.filter("site_a < site_b")
        .select(
            "site_a", "site_b", "distance_m", overlap_area.alias("overlap_sqmeters")
        )
        .filter(F.col("overlap_sqmeters") > min_sqmeters)
        .withColumn(
            "overlap_share",
            F.least(F.col("overlap_sqmeters") / buffer_area(radius_m), F.lit(1.0)),
        )
    )


def _inhabited_trapezoids(
    data: Inputs, year: int | None, *columns: Column
) -> DataFrame:
    """Decompose the blocks with residents into trapezoids, with `density` in residents per square metre."""
    blocks = repartition_if_small(
        data.blocks().join(data.block_totals(RESIDENTS, year=year), "geoid10"),
        "geoid10",
    )
    blocks = planar.projected(blocks).select(
        *columns, F.expr("residents / zone_sqmeters AS density"), "polygons"
    )
    return planar.zone_trapezoids(blocks, *_OVERLAY_CELL_M)


def network_coverage(
    spark: SparkSession,
    data_dir: str,
    *,
    radius_m: float = HALF_MILE_M,
    year: int | None = STUDY_YEAR,
) -> DataFrame:
    """Count each county's residents within any site's buffer, without double-counting overlaps."""
    data = Inputs(spark, data_dir)
    county = county_geoid("geoid10").alias("county")
    coverage_rings = materialize(territories.covered_ground(data.sites(), radius_m))
    intersections = planar.intersection_areas(
        planar.ring_trapezoids(coverage_rings, *_OVERLAY_CELL_M),
        _inhabited_trapezoids(data, year, county),
        by=["county", "density"],
    )
    blocks = data.blocks().join(
        data.block_totals(RESIDENTS, year=year), "geoid10", "left"
    )
    all_residents = blocks.select(county, "residents")
    return (
        union_all([all_residents, intersections])
        .groupBy("county")
        .agg(
            total("residents").alias("residents"),
            total(F.expr("density * sqmeters")).alias("covered"),
        )
        .selectExpr(
            "county", "residents", "least(covered, residents) AS covered_residents"
        )
    )


def site_exclusive_catchments(
    spark: SparkSession,
    data_dir: str,
    *,
    radius_m: float = HALF_MILE_M,
    year: int | None = STUDY_YEAR,
) -> DataFrame:
    """Split overlapping buffers so that each resident counts only for the nearest site."""
    data = Inputs(spark, data_dir)
    rings = materialize(territories.exclusive_catchments(data.sites(), radius_m))
    areas = rings.selectExpr("site_id", f"{shapes.ring_area('ring')} AS ground")
    intersections = planar.intersection_areas(
        planar.ring_trapezoids(rings, *_OVERLAY_CELL_M),
        _inhabited_trapezoids(data, year),
        ["site_id", "density"],
    )
    return (
        union_all([data.sites().select("site_id"), areas, intersections])
        .groupBy("site_id")
        .agg(
            total("ground").alias("catchment_sqmeters"),
            total(F.expr("density * sqmeters")).alias("residents"),
        )
    )


def block_nearest_site(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the nearest site to each block's centre and the distance to it, with no distance limit."""
    data = Inputs(spark, data_dir)
    return territories.nearest_sites(
        data.block_centres().select("geoid10", "centre"), data.sites()
    )


def best_candidate_sites(
    spark: SparkSession,
    data_dir: str,
    *,
    limit: int = 30,
    radius_m: float = HALF_MILE_M,
    year: int | None = STUDY_YEAR,
) -> DataFrame:
    """Return each county's top block centres for a new site, ranked by residents plus employees in the buffer."""
    data = Inputs(spark, data_dir)
    activity = data.block_totals(*SIDES, year=year).selectExpr(
        "geoid10", "residents + employees AS activity"
    )
    zones = data.blocks().join(activity, "geoid10").select("activity", "polygons")
    candidates = materialize(data.block_centres().select("geoid10", "centre"))
    pieces = spatial_join(
        zones,
        buffer_sites(repartition_if_small(candidates, "geoid10"), radius_m).select(
            "geoid10", "outline"
        ),
    )
    scores = (
        union_all(
            [
                candidates.select("geoid10"),
                pieces.selectExpr("geoid10", "activity * area_proportion AS score"),
            ]
        )
        .groupBy("geoid10", county_geoid("geoid10").alias("county"))
        .agg(F.round(total("score"), 7).alias("score"))
    )
    return top_per_group(scores, "county", [F.desc("score"), "geoid10"], limit).drop(
        "position"
    )


def choose_sites(
    spark: SparkSession,
    data_dir: str,
    *,
    num_sites: int = 30,
    radius_m: float = HALF_MILE_M,
    year: int | None = STUDY_YEAR,
) -> DataFrame:
    """Select sites by greedy maximum coverage: each step picks the site that adds the most uncovered residents.

    A site covers an entire block if the block's centre is within `radius_m` of it.
    """
    data = Inputs(spark, data_dir)
    # Deduplicate sites by position, since only the one with the lowest id can add coverage.
    sites = (
        data.sites()
        .groupBy(F.col("centre").alias("position"))
        .agg(F.min("site_id").alias("candidate"))
    )
    populated_blocks = data.block_centres().join(
        data.block_totals(RESIDENTS, year=year), "geoid10"
    )
    coverage = distance_join(sites, "position", populated_blocks, "centre", radius_m)
    selected = greedy_cover(
        coverage.selectExpr("candidate", "geoid10 AS item", "residents AS weight"),
        num_sites,
    )
    return selected.toDF("pick_no", "site_id", "added_residents", "total_residents")


def quick_residents_per_site(
    spark: SparkSession,
    data_dir: str,
    *,
    radius_m: float = HALF_MILE_M,
    year: int | None = STUDY_YEAR,
) -> DataFrame:
    """Compute a fast approximate resident count per site, for screening large numbers of sites.

    Uses a local planar approximation around each site, which avoids projection, clipping and Python UDFs.
    This shifts a half-mile buffer's edge by under 0.1 m at mid latitudes and 1 m at 84
    degrees, and only residents within that margin can be miscounted.
    """
    data = Inputs(spark, data_dir)
    populated_blocks = data.blocks().join(
        data.block_totals(RESIDENTS, year=year), "geoid10"
    )
    return sum_in_buffers_planar(
        data.sites().select("site_id", "lonlat"),
        populated_blocks,
        "residents",
        radius_m,
    )
