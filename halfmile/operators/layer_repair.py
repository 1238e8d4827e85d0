"""Repair features that are rejected by validation or flagged by the topology audit.

Features have a `layer`, a `feature_id` that is unique within the layer, and a `geometry`; other columns are
passed through. The output adds `repairs`, the names of the repairs in the order they were applied, and any
remaining `problem`. A feature that still has a problem is returned unchanged.

Results are materialized because a filter pushed down through all the steps would grow exponentially.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from halfmile.functions import shapes
from halfmile.functions.geodesy import DEFAULT_UTM_ZONE, LONLAT_SRID, ellipsoid_area
from halfmile.operators.layer_overlay import (
    EDGES_PER_CELL,
    scale_to_plane,
    trimmed_zones,
    scale_to_degrees,
    repair_self_intersections,
)
from halfmile.operators.layers import layer_to_lonlat
from halfmile.operators.skew import lookup_join
from halfmile.runtime import materialize, repartition_if_small

# WGS 84, whose coordinates are within about two metres of NAD83's.
LONLAT_ALIASES = (4326,)

_FEATURE_KEY = ["layer", "feature_id"]
_POINT_KINDS = ("Point", "PointZ", "PointM")


def repair_sites(
    sites: DataFrame,
    lonlat_srids: Sequence[int] = LONLAT_ALIASES,
    utm_zone: int | None = DEFAULT_UTM_ZONE,
) -> DataFrame:
    """Accept points that lack a Z or M value ('kind'), convert them to NAD83 degrees ('srid'), and swap
    latitude and longitude where that makes an invalid position valid ('axes').
    """
    point = F.col("geometry")
    problem = shapes.site_problem("geometry", utm_zone)
    promoted_point = point.withField("kind", F.lit(shapes.SITE_KIND))
    kind_fixed = _apply_repair(
        _init_repair_columns(sites),
        "kind",
        point["kind"].isin(*_POINT_KINDS),
        promoted_point,
    )
    srid_fixed = _normalize_to_lonlat(kind_fixed, lonlat_srids, point["x"])
    with_swapped = srid_fixed.withColumn(
        "turned", point.withField("x", point["y"]).withField("y", point["x"])
    )
    needs_swap = problem.isNotNull() & shapes.site_problem("turned", utm_zone).isNull()
    axes_fixed = _apply_repair(with_swapped, "axes", needs_swap, F.col("turned")).drop(
        "turned"
    )
    return _finished(materialize(axes_fixed.withColumn("problem", problem)))


def repair_zones(
    zones: DataFrame,
    lonlat_srids: Sequence[int] = LONLAT_ALIASES,
    utm_zone: int | None = DEFAULT_UTM_ZONE,
    min_sqmeters: float = 1.0,
    edges_per_cell: int = EDGES_PER_CELL,
) -> DataFrame:
    """Make every zone valid, and the zones of each layer disjoint.

    - 'kind': polygons are promoted to multipolygons.
    - 'srid': UTM metres are reprojected to NAD83 degrees, and geometries in `lonlat_srids` are relabelled as NAD83.
    - 'rings': open rings are closed. Rings with too few vertices are dropped, and dropping a shell drops its holes.
    - 'crossings': self-intersecting shapes are rebuilt using the even-odd rule.
    - 'overlap': shared area is assigned first to a zone that needed no other repair, then to the smallest,
      to preserve enclaves, and then to the lowest id. Losses of about `min_sqmeters` or less are ignored.
      A zone that would be left with no more than that gets the problem 'covered' and needs manual review.

    Retained vertices keep their exact coordinates, so unmodified boundaries still match their neighbours'.
    """
    shape = F.col("geometry")
    problem = shapes.zone_problem("geometry", utm_zone)
    multipolygon = shape.withField("kind", F.lit(shapes.ZONE_KIND))
    kind_fixed = _apply_repair(
        _init_repair_columns(repartition_if_small(zones)),
        "kind",
        shape["kind"] == shapes.BUFFER_KIND,
        multipolygon,
    )
    srid_fixed = _normalize_to_lonlat(
        kind_fixed, lonlat_srids, shapes.polygons_box("geometry.polygons")["xmin"]
    )
    rings_fixed = _apply_repair(
        srid_fixed,
        "rings",
        problem.isin("empty", "ring"),
        shape.withField("polygons", _close_rings()),
    )
    validated = rings_fixed.withColumn("problem", problem)
    with_simple = validated.withColumn(
        "simple",
        repair_self_intersections(F.when(F.isnull("problem"), _planar_polygons())),
    )
    crossings_fixed = _apply_repair(
        with_simple,
        "crossings",
        F.size("simple") > 0,
        shape.withField("polygons", scale_to_degrees("simple")),
    )
    with_area = crossings_fixed.withColumn(
        "sqmeters", ellipsoid_area(F.when(F.isnull("problem"), shape["polygons"]))
    )
    return _remove_overlaps(
        materialize(with_area.drop("simple")), min_sqmeters, edges_per_cell
    )


def _remove_overlaps(
    zones: DataFrame, min_sqmeters: float, edges_per_cell: int
) -> DataFrame:
    """Remove overlaps within each layer. Only zones that lose area are rebuilt; the rest pass through without a shuffle."""
    priority_cols = [F.expr("size(repairs) > 0 AS mended"), "sqmeters", *_FEATURE_KEY]
    valid_zones = zones.filter("problem IS NULL").select(
        *priority_cols, _planar_polygons().alias("polygons")
    )
    remainders = trimmed_zones(
        valid_zones, ["layer"], min_sqmeters, edges_per_cell
    ).select(*_FEATURE_KEY, scale_to_degrees().alias("rest"))
    remainders = materialize(
        remainders.withColumn(
            "survives", F.nvl(ellipsoid_area("rest") > min_sqmeters, F.lit(False))
        )
    )
    affected, unaffected = (
        lookup_join(zones, remainders.select(_FEATURE_KEY), _FEATURE_KEY, how)
        for how in ("left_semi", "left_anti")
    )
    has_remainder = F.col("survives")
    remainder = F.col("geometry").withField("polygons", F.col("rest"))
    trimmed = _apply_repair(
        affected.join(remainders.hint("merge"), _FEATURE_KEY),
        "overlap",
        has_remainder,
        remainder,
    )
    validated = trimmed.withColumn("problem", F.when(~has_remainder, "covered")).drop(
        "rest", "survives"
    )
    return _finished(unaffected.unionByName(validated).drop("sqmeters"))


def _planar_polygons() -> Column:
    return scale_to_plane("geometry.polygons")


def _close_rings() -> Column:
    closed_ring = "IF(size(ring) > 0 AND NOT ring[0] <=> element_at(ring, -1), array_append(ring, ring[0]), ring)"
    polygons = f"transform(geometry.polygons, polygon -> transform(polygon, ring -> {closed_ring}))"
    with_shells = f"filter({polygons}, polygon -> size(get(polygon, 0)) >= 4)"
    return F.expr(
        f"transform({with_shells}, polygon -> filter(polygon, ring -> size(ring) >= 4))"
    )


def _normalize_to_lonlat(
    features: DataFrame, lonlat_srids: Sequence[int], min_x: Column
) -> DataFrame:
    """Convert to NAD83 degrees. Values that could be longitudes are never treated as metres, regardless of SRID."""
    geometry = F.col("geometry")
    has_alias_srid = geometry["srid"].isin(*lonlat_srids) & (
        geometry["srid"] != LONLAT_SRID
    )
    relabelled = _apply_repair(
        features, "srid", has_alias_srid, geometry.withField("srid", F.lit(LONLAT_SRID))
    )
    in_metres = F.when((geometry["srid"] != LONLAT_SRID) & (min_x > 180), geometry)
    projected = layer_to_lonlat(
        relabelled.withColumn("projected", in_metres), "projected", utm_zone=None
    )
    return _apply_repair(
        projected, "srid", F.col("projected.srid") == LONLAT_SRID, F.col("projected")
    ).drop("projected")


def _init_repair_columns(features: DataFrame) -> DataFrame:
    """Add `original` and `repairs`. `original` is null until the first repair, so valid geometry is not stored twice."""
    null_geometry = F.lit(None).cast(features.schema["geometry"].dataType)
    return features.withColumns(
        {"original": null_geometry, "repairs": F.array().cast("array<string>")}
    )


def _apply_repair(
    features: DataFrame, name: str, condition: Column, repaired_geometry: Column
) -> DataFrame:
    updated_repairs = F.array_append("repairs", name)
    new_values = {
        "geometry": repaired_geometry,
        "original": F.nvl("original", "geometry"),
        "repairs": updated_repairs,
    }
    updates = {
        column: F.when(F.col("needed"), value).otherwise(F.col(column))
        for column, value in new_values.items()
    }
    return features.withColumn("needed", condition).withColumns(updates).drop("needed")


def _finished(features: DataFrame) -> DataFrame:
    """Roll back the repairs of features that still have a `problem`."""
    rollback_exprs = {"geometry": "nvl(original, geometry)", "repairs": "array()"}
    updates = {
        name: F.expr(f"IF(problem IS NULL, {name}, {value})")
        for name, value in rollback_exprs.items()
    }
    return features.withColumns(updates).drop("original")
