"""Build the service areas and coverage gaps of a network of sites. Geometries are in UTM metres."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from halfmile.functions.buffers import HALF_MILE_M
from halfmile.functions.geodesy import DEFAULT_UTM_ZONE
from halfmile.functions.shapes import polygons_area
from halfmile.operators.layer_overlay import subtract_layers, union_tiles
from halfmile.operators.layers import buffer_sites
from halfmile.operators.skew import lookup_join
from halfmile.plans.inputs import POPULATION_2013, Inputs
from halfmile.plans.layer_overlays import MIN_SQMETERS, in_metres
from halfmile.runtime import small_batches, repartition_if_small
from halfmile.sources.store import TableStore


def service_area_shapes(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    radius_m: float = HALF_MILE_M,
    by_name: bool = False,
    utm_zone: int = DEFAULT_UTM_ZONE,
) -> DataFrame:
    """Dissolve the site buffers into a service area and write it as map tiles.

    Summing the tiles' `sqmeters` does not double-count overlaps. With `by_name`, buffers are dissolved
    separately for each site name, and unnamed sites form one group.
    """
    group_cols = ["name"] if by_name else []
    tiles = union_tiles(
        _distinct_buffers(Inputs(spark, data_dir, utm_zone), radius_m, group_cols),
        group_cols,
    )
    with small_batches(spark):
        return TableStore(spark, out_dir).replace("service_areas", tiles)


def service_gap_shapes(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    radius_m: float = HALF_MILE_M,
    min_sqmeters: float = MIN_SQMETERS,
    utm_zone: int = DEFAULT_UTM_ZONE,
) -> DataFrame:
    """Write the part of each 2013 block group outside all site buffers, with its estimated population.

    `unserved_population` is the group's survey `population` (summed over all its rows) times the `gap_share` of
    its area. It is unrounded, and null if the group has no count. Fully covered groups are omitted.
    """
    data = Inputs(spark, data_dir, utm_zone)
    block_groups = in_metres(
        data.groups(POPULATION_2013.vintage).drop("vintage"), utm_zone
    )
    gaps = subtract_layers(
        block_groups.withColumn("whole", polygons_area()),
        _distinct_buffers(data, radius_m),
        min_sqmeters,
    )
    population = (
        data.survey(POPULATION_2013)
        .groupBy("geoid")
        .agg(F.sum(POPULATION_2013.count).alias("population"))
    )
    gap_shares = lookup_join(gaps, population, ["geoid"], "left").withColumn(
        "gap_share", F.expr("least(sqmeters / whole, 1)")
    )
    result = gap_shares.selectExpr(
        "geoid",
        "sqmeters",
        "gap_share",
        "population",
        "population * gap_share AS unserved_population",
        "polygons",
    )
    with small_batches(spark):
        return TableStore(spark, out_dir).replace("service_gaps", result)


def _distinct_buffers(
    data: Inputs, radius_m: float, group_cols: Sequence[str] = ()
) -> DataFrame:
    """Return the buffer `polygons`, deduplicating sites by position within each group before buffering."""
    centres = repartition_if_small(
        data.sites().select(*group_cols, "centre").distinct()
    )
    return buffer_sites(centres, radius_m, data.utm_zone).select(
        *group_cols, "buff_geom.polygons"
    )
