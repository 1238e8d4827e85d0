"""Build spatial indexes of the zone layers so that site lookups avoid a full scan.

An index built in the data directory is used by every analysis of that directory. An index built elsewhere
is available to jobs that accept an `index_dir`.
"""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from halfmile.functions import shapes
from halfmile.functions.buffers import HALF_MILE_M
from halfmile.functions.counts import total
from halfmile.functions.geodesy import DEFAULT_UTM_ZONE
from halfmile.operators.merging import union_all
from halfmile.operators.overlay import box_hits
from halfmile.operators.spatial_join import cell_size_for
from halfmile.plans.inputs import Inputs
from halfmile.runtime import (
    run_concurrently,
    materialize,
    release_materialized,
    small_batches,
)
from halfmile.sources.store import TableStore
from halfmile.sources.tables import ZONE_TABLES
from halfmile.sources.zone_index import ZONES_PER_ROW_GROUP, ZoneIndex


def build_zone_index(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    utm_zone: int | None = DEFAULT_UTM_ZONE,
    zones_per_row_group: int = ZONES_PER_ROW_GROUP,
) -> DataFrame:
    """Validate, measure and index the zone layers that have changed, and return each layer's counts and bounds."""
    indexes = _refresh_indexes(
        TableStore(spark, out_dir), data_dir, utm_zone, zones_per_row_group
    )
    return union_all([index.layers() for index in indexes])


def refresh_zone_index(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Incrementally update the index in `out_dir` from the source layers and return the changed zones.

    Only changed zones are recomputed and only their tiles are rewritten. `change` is 'added', 'removed' or
    'revised'. The before and after areas are null where the zone was missing or invalid, and `problem` gives the
    reason it is now invalid in every UTM zone. The first run reports all zones as added; a rerun returns no rows.
    """
    indexes = _get_indexes(TableStore(spark, out_dir), data_dir, DEFAULT_UTM_ZONE)
    old_entries = [
        index.entries().withColumn("now", F.lit(False))
        for index in indexes
        if index.exists()
    ]
    refreshed_indexes = run_concurrently(spark, (index.refreshed for index in indexes))
    new_entries = [
        index.entries().withColumn("now", F.lit(True)) for index in refreshed_indexes
    ]
    zone_diff = (
        union_all([*old_entries, *new_entries])
        .groupBy("layer", "geoid")
        .agg(
            F.expr(
                "CASE WHEN every(now) THEN 'added' WHEN any(now) THEN 'revised' ELSE 'removed' END AS change"
            ),
            F.expr("sum(zone_sqmeters) FILTER (WHERE NOT now) AS sqmeters_before"),
            F.expr("sum(zone_sqmeters) FILTER (WHERE now) AS sqmeters_after"),
            F.expr("min(problem) FILTER (WHERE now) AS problem"),
            F.expr(
                "sum(IF(now, 1, -1) * cast(source_hash AS decimal(20))) != 0 AS differs"
            ),
        )
    )
    return zone_diff.filter("differs").drop("differs")


def indexed_zone_lookup(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    radius_m: float = HALF_MILE_M,
    utm_zone: int | None = DEFAULT_UTM_ZONE,
) -> DataFrame:
    """Compute zone counts and intersection area per site buffer and layer, using a persistent spatial index.

    The index is stored in `out_dir`. Later runs need only `site_points` in `data_dir`; any zone tables that are
    present and have changed are reindexed. `box_hits` counts zones whose bounding box intersects the buffer's,
    `zones` counts those that intersect the buffer itself, and `piece_sqmeters` is the total intersection area.
    """
    indexes = _refresh_indexes(TableStore(spark, out_dir), data_dir, utm_zone)
    with small_batches(spark):
        buffers = materialize(
            Inputs(spark, data_dir, utm_zone)
            .buffered_sites(radius_m)
            .select("site_id", "outline")
        )
    query_boxes = buffers.select(shapes.ring_box("outline").alias("probe_box"))
    zones = union_all(
        run_concurrently(
            spark, (partial(index.zones, query_boxes) for index in indexes)
        )
    )
    bbox_matches = box_hits(zones.drop("vintage"), buffers, cell_size_for(radius_m))
    layer_names = (
        union_all([index.layers() for index in indexes])
        .filter("zones > 0")
        .agg(F.collect_list("layer"))
    )
    site_layer_pairs = buffers.select(
        "site_id", F.explode(layer_names.scalar()).alias("layer")
    )
    totals = (
        union_all([site_layer_pairs, bbox_matches])
        .groupBy("site_id", "layer")
        .agg(
            F.count("geoid").alias("box_hits"),
            F.count("piece_sqmeters").alias("zones"),
            total("piece_sqmeters").alias("piece_sqmeters"),
        )
    )
    # Keep batches small: each site-zone pair copies the geometry, so complex zones matching many sites use a lot of memory.
    with small_batches(spark):
        totals = materialize(totals)
    release_materialized(buffers)
    return totals


def _refresh_indexes(
    store: TableStore,
    data_dir: str,
    utm_zone: int | None,
    zones_per_row_group: int = ZONES_PER_ROW_GROUP,
) -> list[ZoneIndex]:
    indexes = _get_indexes(store, data_dir, utm_zone)
    return run_concurrently(
        store.spark,
        (partial(index.refreshed, zones_per_row_group) for index in indexes),
    )


def _get_indexes(
    store: TableStore, data_dir: str, utm_zone: int | None
) -> list[ZoneIndex]:
    candidates = (ZoneIndex(store, data_dir, table, utm_zone) for table in ZONE_TABLES)
    indexes = [index for index in candidates if index.exists() or index.source_files()]
    if not indexes:
        raise FileNotFoundError(
            f"No zone table in {data_dir}, and no index in {store.root.uri}"
        )
    return indexes
