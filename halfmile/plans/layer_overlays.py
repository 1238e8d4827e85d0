"""Polygon layer overlays (intersection and difference) and topology audits, computed in UTM coordinates."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from halfmile.functions.counts import total
from halfmile.functions.geodesy import DEFAULT_UTM_ZONE, to_utm
from halfmile.functions.vertices import POLYGONS
from halfmile.operators.layer_overlay import (
    intersect_layers,
    find_overlaps,
    self_crossings,
    subtract_layers,
)
from halfmile.operators.layers import LayerError, usable_zones
from halfmile.operators.merging import union_all
from halfmile.operators.skew import lookup_join
from halfmile.plans.inputs import Inputs, group_layer_name
from halfmile.runtime import (
    materialize,
    release_materialized,
    small_batches,
    repartition_if_small,
)
from halfmile.sources.store import TableStore
from halfmile.sources.tables import ZONE_TABLES, table_path

# Areas below this threshold are treated as slivers caused by slightly misaligned boundaries.
MIN_SQMETERS = 1.0


def in_metres(zones: DataFrame, utm_zone: int = DEFAULT_UTM_ZONE) -> DataFrame:
    return repartition_if_small(zones).withColumn(
        "polygons", to_utm("polygons", utm_zone, POLYGONS)
    )


def vintage_overlay_shapes(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    vintages: tuple[int, int] = (2010, 2013),
    min_sqmeters: float = MIN_SQMETERS,
    utm_zone: int = DEFAULT_UTM_ZONE,
) -> DataFrame:
    """Write the intersections of two block group vintages, in UTM metres, for mapping boundary changes."""
    inputs = Inputs(spark, data_dir, utm_zone)
    layers = (
        inputs.groups(vintage).selectExpr(f"geoid AS geoid_{vintage}", "polygons")
        for vintage in vintages
    )
    intersections = intersect_layers(
        *(in_metres(groups, utm_zone) for groups in layers), min_sqmeters
    )
    with small_batches(spark):
        return TableStore(spark, out_dir).replace(
            "vintage_overlay_shapes", intersections
        )


def layer_overlay_shapes(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    left: str = "census_blocks",
    right: str = "block_groups",
    min_sqmeters: float = MIN_SQMETERS,
    utm_zone: int = DEFAULT_UTM_ZONE,
) -> DataFrame:
    """Intersect any two polygon tables in `data_dir` and write the resulting geometries in UTM metres.

    A custom table, such as school districts, must be `<name>.parquet` with one geometry column in the same format
    as the blocks'. Its other columns must form a unique key, and are kept with a `left_` or `right_` prefix.
    """
    inputs = Inputs(spark, data_dir, utm_zone)

    def load_layer(prefix: str, table: str) -> DataFrame:
        zones = read_polygon_table(inputs, table)
        rename_map = {
            name: f"{prefix}_{name}" for name in zones.columns if name != "polygons"
        }
        return in_metres(zones.withColumnsRenamed(rename_map), utm_zone)

    intersections = intersect_layers(
        load_layer("left", left), load_layer("right", right), min_sqmeters
    )
    with small_batches(spark):
        return TableStore(spark, out_dir).replace(f"{left}_by_{right}", intersections)


def layer_difference_shapes(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    left: str = "block_groups",
    right: str = "census_blocks",
    min_sqmeters: float = MIN_SQMETERS,
    utm_zone: int = DEFAULT_UTM_ZONE,
) -> DataFrame:
    """Subtract all `right` geometries from each `left` geometry and write the differences in UTM metres.

    Tables are specified as in `layer_overlay_shapes`. The defaults give the parts of each block group that no
    valid block covers. Every block-based estimate counts zero people in these coverage gaps.
    """
    inputs = Inputs(spark, data_dir, utm_zone)
    differences = subtract_layers(
        *(
            in_metres(read_polygon_table(inputs, table), utm_zone)
            for table in (left, right)
        ),
        min_sqmeters,
    )
    with small_batches(spark):
        return TableStore(spark, out_dir).replace(
            f"{left}_without_{right}", differences
        )


def read_polygon_table(inputs: Inputs, table: str) -> DataFrame:
    """Read valid `polygons` and their attributes from a zone table or any table with exactly one geometry column."""
    if table in ZONE_TABLES:
        return inputs.zones(table).drop("zone_box", "zone_sqmeters")
    df = inputs.spark.read.parquet(table_path(inputs.folder, table))
    struct_fields = (
        field for field in df.schema if isinstance(field.dataType, StructType)
    )
    geom_cols = [
        field.name for field in struct_fields if "polygons" in field.dataType.names
    ]
    if len(geom_cols) != 1:
        raise LayerError(
            f"Table {table} must have one shape column, not {len(geom_cols)}"
        )
    attributes = df.drop(*geom_cols)
    if not attributes.columns or attributes.distinct().count() < attributes.count():
        raise LayerError(
            f"The other columns of table {table} must tell its shapes apart"
        )
    return usable_zones(df, geom_cols[0], inputs.utm_zone)


def layer_topology_audit(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    utm_zone: int = DEFAULT_UTM_ZONE,
) -> DataFrame:
    """Check zones for self-intersections and overlaps within their layer, which would cause double counting."""
    return audit_topology(
        planar_layers(Inputs(spark, data_dir, utm_zone)), TableStore(spark, out_dir)
    )


def planar_layers(inputs: Inputs) -> DataFrame:
    """Return the `layer`, `geoid` and `polygons` (in UTM metres) of all valid zones."""
    blocks = inputs.blocks().selectExpr(
        "'blocks' AS layer", "geoid10 AS geoid", "polygons"
    )
    return in_metres(
        blocks.union(inputs.groups().select(group_layer_name(), "geoid", "polygons")),
        inputs.utm_zone,
    )


def audit_topology(
    zones: DataFrame, store: TableStore, min_sqmeters: float = MIN_SQMETERS
) -> DataFrame:
    """Write `ring_crossings`, `zone_overlaps` and `topology_report` for projected zones, and return the report.

    For each zone, the report counts self-intersections (`self_crossings`) and same-layer zones that overlap it by
    more than `min_sqmeters` (`overlapping_zones`), and sums the overlap area (`overlap_sqmeters`). A self-intersecting
    zone has no well-defined interior, so it is excluded from overlap detection and both overlap columns are null.
    """
    key_cols = ["layer", "geoid"]
    zones = materialize(zones)
    crossings = store.replace("ring_crossings", self_crossings(zones))
    crossing_counts = crossings.groupBy(*key_cols).agg(F.count("*").alias("crossings"))
    overlap_pairs = find_overlaps(
        lookup_join(zones, crossing_counts, key_cols, "left_anti"),
        ["layer"],
        min_sqmeters,
    )
    overlap_pairs = overlap_pairs.selectExpr(
        "a.layer", "a.geoid AS geoid_a", "b.geoid AS geoid_b", "sqmeters"
    )
    zone_overlaps = store.replace("zone_overlaps", overlap_pairs).selectExpr(
        "*", "explode(array(geoid_a, geoid_b)) AS geoid"
    )
    has_no_crossings = F.count("crossings") == 0
    report = (
        union_all([zones.select(key_cols), crossing_counts, zone_overlaps])
        .groupBy(*key_cols)
        .agg(
            total("crossings").alias("self_crossings"),
            F.when(has_no_crossings, F.count("sqmeters")).alias("overlapping_zones"),
            F.when(has_no_crossings, total("sqmeters")).alias("overlap_sqmeters"),
        )
    )
    report = store.replace("topology_report", report)
    release_materialized(zones)
    return report
