"""Analyse site buffers of arbitrary radius, from metres to many kilometres, and across UTM zones."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from halfmile.functions.buffers import HALF_MILE_M
from halfmile.functions.counts import total
from halfmile.functions.geodesy import DEFAULT_UTM_ZONE, to_utm
from halfmile.functions.vertices import POLYGONS
from halfmile.operators.apportion import apportion, attach_counts
from halfmile.operators.layers import buffer_sites
from halfmile.operators.merging import union_all
from halfmile.operators.overlay import spatial_join
from halfmile.operators.reach import threshold_radii
from halfmile.operators.skew import prefilter_by_join_keys, lookup_join
from halfmile.operators.spatial_join import cell_size_for
from halfmile.plans.inputs import EMPLOYEES, SIDES, STUDY_YEAR, Inputs
from halfmile.runtime import materialize, release_materialized
from halfmile.sources.store import TableStore


def site_reach_profile(
    spark: SparkSession,
    data_dir: str,
    *,
    radii_m: Sequence[float] = (100, 500, 2_000, 20_000),
    year: int | None = STUDY_YEAR,
    utm_zone: int | None = DEFAULT_UTM_ZONE,
    index_dir: str | None = None,
) -> DataFrame:
    """Count the blocks, residents and employees around each site at each radius in `radii_m`.

    Returns one row per valid site and radius. A block's positive counts are summed and apportioned by area, unrounded.
    Counts are joined to blocks first, so the spatial join can pre-aggregate the many pairs a large buffer produces.
    """
    if not radii_m or min(radii_m) <= 0:
        raise ValueError(f"The radii must be positive, not {radii_m}")
    data = Inputs(spark, data_dir, utm_zone, index_dir)
    key_cols = ["site_id", "radius_m"]
    sites = data.sites().withColumn(
        "radius_m", F.explode(F.lit(sorted({float(radius) for radius in radii_m})))
    )
    buffers = materialize(
        buffer_sites(sites, F.col("radius_m"), utm_zone).select(*key_cols, "outline")
    )
    blocks = lookup_join(
        data.blocks(near=buffers),
        materialize(data.block_totals(*SIDES, year=year)),
        ["geoid10"],
        "left",
    )
    subtotals = spatial_join(
        blocks.drop("geoid10"),
        buffers,
        cell_size=None,
        summing=[side.name for side in SIDES],
    )
    by_buffer = union_all([buffers.select(key_cols), subtotals]).groupBy(*key_cols)
    return by_buffer.agg(
        total("zones").alias("blocks"),
        *(total(side.name).alias(side.name) for side in SIDES),
    )


def site_threshold_radius(
    spark: SparkSession,
    data_dir: str,
    *,
    target_jobs: Sequence[int] = (100, 1_000, 10_000),
    year: int | None = STUDY_YEAR,
    utm_zone: int = DEFAULT_UTM_ZONE,
) -> DataFrame:
    """Find the radius, to within a centimetre, at which each site's buffer contains each of the `target_jobs` counts.

    A block's positive counts are distributed uniformly over it in the UTM plane. The radius is unbounded:
    `radius_m` is null only if all blocks combined have fewer jobs than the target.
    """
    if not target_jobs or min(target_jobs) <= 0:
        raise ValueError(f"The targets must be positive, not {target_jobs}")
    data = Inputs(spark, data_dir, utm_zone)
    site_targets = data.sites().withColumn(
        "target_jobs", F.explode(F.lit(sorted(set(target_jobs))))
    )
    searches = site_targets.selectExpr(
        "struct(site_id, target_jobs) AS search", "centre", "target_jobs AS needed"
    )
    blocks = lookup_join(
        data.blocks(), materialize(data.block_totals(EMPLOYEES, year=year)), ["geoid10"]
    )
    zones = blocks.select(
        "geoid10", "employees", to_utm("polygons", utm_zone, POLYGONS)
    )
    radii = threshold_radii(searches, zones.toDF("zone", "count", "polygons"))
    return searches.join(radii, "search", "left").select("search.*", "radius_m")


def nationwide_site_totals(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    year: int | None = STUDY_YEAR,
    radius_m: float = HALF_MILE_M,
    index_dir: str | None = None,
) -> DataFrame:
    """Estimate the residents and employees near sites anywhere in UTM zones 1N to 23N, in one run."""
    data = Inputs(spark, data_dir, utm_zone=None, index_dir=index_dir)
    return totals_across_zones(
        data, TableStore(spark, out_dir), ["site_id"], year, radius_m
    )


def totals_across_zones(
    data: Inputs,
    store: TableStore,
    key_cols: list[str],
    year: int | None = STUDY_YEAR,
    radius_m: float = HALF_MILE_M,
) -> DataFrame:
    """Write each site's buffer, built in its `utm_zone`, and its UTM coordinates with resident and employee totals.

    Buffers and blocks are intersected in degrees, so zone boundaries need no special handling. Every count row
    is included and rounded per piece; sites with no counts get 0. `key_cols` uniquely identifies a site.
    """
    sites = data.sites().selectExpr(
        *key_cols, "utm_zone", "centre.x AS easting", "centre.y AS northing", "centre"
    )
    buffers = store.replace(
        "zoned_site_buffers", buffer_sites(sites, radius_m, utm_zone=None)
    )
    outlines = buffers.select(*key_cols, "outline")
    pieces = materialize(
        spatial_join(data.blocks(near=buffers), outlines, cell_size_for(radius_m)).drop(
            "inside"
        )
    )
    joined = attach_counts(
        pieces,
        prefilter_by_join_keys(data.both_counts(year=year), pieces, ["geoid10"]),
        ["geoid10"],
    )
    sums = joined.groupBy(*key_cols).agg(
        *(
            total(apportion(side.name) * F.col("copies")).alias(side.name)
            for side in SIDES
        )
    )
    totals = (
        buffers.drop("buff_geom", "outline")
        .join(sums, key_cols, "left")
        .fillna(0, [side.name for side in SIDES])
    )
    totals = store.replace("nationwide_site_totals", totals)
    release_materialized(pieces)
    return totals
