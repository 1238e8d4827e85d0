"""Layer-level operations: validation, reprojection, buffering and exploding zones into edges.

Where `utm_zone` accepts None, passing None uses the UTM zone that each feature lies in.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from halfmile.functions import shapes
from halfmile.functions.buffers import HALF_MILE_M, buffer_ring
from halfmile.functions.geodesy import (
    DEFAULT_UTM_ZONE,
    LONLAT_SRID,
    UTM_ZONES,
    to_lonlat,
    to_utm,
    utm_centre,
    utm_srid,
    utm_zone_of,
)
from halfmile.functions.vertices import POLYGONS, RING


class LayerError(ValueError):
    """Raised when a layer contains geometry of the wrong type or in the wrong coordinate system."""


def usable_zones(
    layer: DataFrame, geometry_col: str, utm_zone: int | None = DEFAULT_UTM_ZONE
) -> DataFrame:
    """Return the valid zones, with `polygons` in place of the geometry column."""
    valid_zones = layer.filter(shapes.zone_problem(geometry_col, utm_zone).isNull())
    return valid_zones.withColumn("polygons", F.col(f"{geometry_col}.polygons")).drop(
        geometry_col
    )


def usable_sites(
    layer: DataFrame, utm_zone: int | None = DEFAULT_UTM_ZONE
) -> DataFrame:
    """Return the valid sites, with their position in degrees (`lonlat`) and in metres in their `utm_zone` (`centre`)."""
    return (
        layer.filter(shapes.site_problem("site_geom", utm_zone).isNull())
        .withColumn("lonlat", F.expr("struct(site_geom.x AS x, site_geom.y AS y)"))
        .drop("site_geom")
        .withColumn(
            "utm_zone", utm_zone_of("lonlat") if utm_zone is None else F.lit(utm_zone)
        )
        .withColumn("centre", to_utm("lonlat", F.col("utm_zone")))
    )


def unusable_features(
    layer: DataFrame, layer_name: Column, id_col: str, problem: Column
) -> DataFrame:
    """Return the `layer`, `feature_id` and `problem` of each invalid feature."""
    return layer.select(
        layer_name.alias("layer"),
        F.col(id_col).cast("string").alias("feature_id"),
        problem.alias("problem"),
    ).filter("problem IS NOT NULL")


def validate_layer(invalid_features: DataFrame) -> None:
    """Raise `LayerError` if any of the invalid features has the wrong geometry type or coordinate system."""
    violation = invalid_features.filter("problem IN ('kind', 'srid')").first()
    if violation:
        raise LayerError(
            f"Feature {violation.feature_id} of layer {violation.layer} has the wrong {violation.problem}"
        )


def layer_to_utm(
    layer: DataFrame, geometry_col: str, utm_zone: int | None = DEFAULT_UTM_ZONE
) -> DataFrame:
    """Project a layer's points or polygons from degrees to UTM metres. Other geometry is unchanged.

    A polygon's inferred UTM zone is that of its bounding box centre, and `srid` records the zone used.
    """
    zone = _infer_utm_zone(layer, geometry_col) if utm_zone is None else utm_zone
    return _reproject(layer, geometry_col, to_utm, zone, LONLAT_SRID, utm_srid(zone))


def layer_to_lonlat(
    layer: DataFrame, geometry_col: str, utm_zone: int | None = DEFAULT_UTM_ZONE
) -> DataFrame:
    """Project a layer's points or polygons from UTM metres to degrees. Other geometry is unchanged."""
    zone = F.col(geometry_col)["srid"] % 100 if utm_zone is None else utm_zone
    return _reproject(layer, geometry_col, to_lonlat, zone, utm_srid(zone), LONLAT_SRID)


def _has_polygons(layer: DataFrame, geometry_col: str) -> bool:
    return "polygons" in layer.schema[geometry_col].dataType.names


def _infer_utm_zone(layer: DataFrame, geometry_col: str) -> Column:
    xs = f"flatten(flatten({geometry_col}.polygons)).x"
    x = (
        f"(array_min({xs}) + array_max({xs})) / 2"
        if _has_polygons(layer, geometry_col)
        else f"{geometry_col}.x"
    )
    return utm_zone_of(f"struct(IF(abs({x}) <= 180, {x}, NULL) AS x)")


def _reproject(
    layer: DataFrame,
    geometry_col: str,
    project_fn,
    zone: int | Column,
    source_srid: int | Column,
    target_srid: int | Column,
) -> DataFrame:
    shape = F.col(geometry_col)
    should_project = (shape["srid"] == source_srid) & F.lit(zone).between(
        UTM_ZONES[0], UTM_ZONES[-1]
    )
    if _has_polygons(layer, geometry_col):
        projected = project_fn(
            F.when(should_project, shape["polygons"]), zone, POLYGONS
        )
        updated = shape.withField("polygons", F.col("moved"))
    else:
        projected = project_fn(
            F.when(
                should_project, F.struct(shape["x"].alias("x"), shape["y"].alias("y"))
            ),
            zone,
        )
        updated = shape.withField("x", F.col("moved.x")).withField(
            "y", F.col("moved.y")
        )
    result = F.when(
        should_project, updated.withField("srid", F.lit(target_srid))
    ).otherwise(shape)
    return (
        layer.withColumn("moved", projected)
        .withColumn(geometry_col, result)
        .drop("moved")
    )


def buffer_sites(
    sites: DataFrame,
    radius_m: float | Column = HALF_MILE_M,
    utm_zone: int | None = DEFAULT_UTM_ZONE,
) -> DataFrame:
    """Replace each `centre` with a regular 32-gon whose vertices are `radius_m` grid metres from it.

    `buff_geom` is that polygon in UTM metres, and `outline` is its ring in degrees. If `utm_zone`
    is None, each site's zone is read from its `utm_zone` column.
    """
    if not isinstance(radius_m, Column) and not radius_m > 0:
        raise ValueError(f"The buffer radius must be positive, not {radius_m}")
    zone = F.col("utm_zone") if utm_zone is None else utm_zone
    kind = F.lit(shapes.BUFFER_KIND).alias("kind")
    srid = F.lit(utm_srid(zone)).alias("srid")
    polygon = F.struct(kind, srid, F.expr("array(array(ring))").alias("polygons"))
    return (
        sites.withColumn("reach", F.lit(radius_m))
        .withColumn("ring", buffer_ring("centre", "reach"))
        .withColumns({"buff_geom": polygon, "outline": to_lonlat("ring", zone, RING)})
        .drop("centre", "reach", "ring")
    )


def zone_centres(zones: DataFrame, utm_zone: int = DEFAULT_UTM_ZONE) -> DataFrame:
    """Replace `polygons` with their area centroid (`centre`) and area (`sqmeters`) in the UTM plane."""
    return (
        zones.withColumn("centre", utm_centre("polygons", utm_zone))
        .withColumns(
            {
                "centre": F.col("centre").dropFields("sqmeters"),
                "sqmeters": F.col("centre.sqmeters"),
            }
        )
        .drop("polygons")
    )


def zone_edges(zones: DataFrame) -> DataFrame:
    """Explode `polygons` into one row per edge, including holes, with endpoints ordered so that `start` < `end`.

    Zones that share a boundary therefore produce the same `start` and `end`. `side` is 1 if the zone
    lies to the left of the edge and -1 if it lies to the right.
    """
    passthrough_cols = [name for name in zones.columns if name != "polygons"]
    rings = zones.selectExpr(
        *passthrough_cols, "explode(polygons) AS polygon"
    ).selectExpr(*passthrough_cols, "posexplode(polygon) AS (ring_no, ring)")
    side_expr = f"IF(({shapes.ring_area('ring')} > 0) = (ring_no = 0), 1, -1) AS side"
    return ring_edges(rings.selectExpr(*passthrough_cols, "ring", side_expr))


def measure_edges(edges: DataFrame) -> DataFrame:
    """Add each edge's endpoints (`from_m`, `to_m`) and length (`length_m`) in the UTM plane."""
    projected = edges.withColumns({"from_m": to_utm("start"), "to_m": to_utm("end")})
    return projected.withColumn("length_m", shapes.distance("from_m", "to_m"))


def ring_edges(rings: DataFrame) -> DataFrame:
    """Explode each closed `ring`, whose interior lies on the given `side`, into edges as in `zone_edges`."""
    passthrough_cols = [name for name in rings.columns if name not in ("ring", "side")]
    return (
        rings.selectExpr(
            *passthrough_cols, "side", f"inline({shapes.ring_edges('ring')})"
        )
        .filter("start != end")
        .selectExpr(
            *passthrough_cols,
            "least(start, end) AS start",
            "greatest(start, end) AS end",
            "IF(start < end, side, -side) AS side",
        )
    )
