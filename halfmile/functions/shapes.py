"""Spark SQL expressions for geometry validation, bounding boxes, areas and containment.

Polygons are nested as polygon, ring, vertex; a polygon's first ring is its shell and rings are closed.
Arguments are column names or SQL expressions. A `utm_zone` of None means all NAD83 zones.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

from halfmile.functions.geodesy import (
    DEFAULT_UTM_ZONE,
    LONLAT_SRID,
    UTM_ZONES,
    central_meridian,
)
from halfmile.functions.vertices import POINT

ZONE_KIND = "MultiPolygon"
SITE_KIND = "PointZM"
BUFFER_KIND = "Polygon"
BOUNDS = ("xmin", "ymin", "xmax", "ymax")

# Maximum distance of a valid coordinate from the UTM zone's central meridian and from the equator.
_MAX_DEGREES_FROM_MERIDIAN = 13
_MAX_LATITUDE = 84


def longitude_range(
    utm_zone: int | None, reach: int = _MAX_DEGREES_FROM_MERIDIAN
) -> tuple[int, int]:
    zones = UTM_ZONES if utm_zone is None else [utm_zone]
    return central_meridian(zones[0]) - reach, central_meridian(zones[-1]) + reach


def _out_of_range(
    vertex: str, utm_zone: int | None, reach: int = _MAX_DEGREES_FROM_MERIDIAN
) -> str:
    west, east = longitude_range(utm_zone, reach)
    return f"({vertex}.x BETWEEN {west} AND {east} AND {vertex}.y BETWEEN 0 AND {_MAX_LATITUDE}) IS NOT TRUE"


def _type_error_cases(geometry: str, kind: str) -> str:
    return f"""
        WHEN {geometry} IS NULL THEN 'null'
        WHEN NOT {geometry}.kind <=> '{kind}' THEN 'kind'
        WHEN NOT {geometry}.srid <=> {LONLAT_SRID} THEN 'srid'"""


def zone_problem(geometry: str, utm_zone: int | None = DEFAULT_UTM_ZONE) -> Column:
    """Return the first validation error for a zone geometry, or null if it is valid."""
    polygons = f"{geometry}.polygons"
    rings = f"flatten({geometry}.polygons)"
    return F.expr(f"""
        CASE {_type_error_cases(geometry, ZONE_KIND)}
        WHEN (size({polygons}) > 0
              AND forall({polygons}, polygon -> size(polygon) > 0)
              AND forall({rings}, ring -> size(ring) > 0)) IS NOT TRUE THEN 'empty'
        WHEN exists({rings}, ring -> exists(ring, v -> {_out_of_range("v", utm_zone)})) THEN 'coordinate'
        WHEN exists({rings}, ring -> size(ring) < 4 OR ring[0] != element_at(ring, -1)) THEN 'ring'
        END""")


def site_problem(geometry: str, utm_zone: int | None = DEFAULT_UTM_ZONE) -> Column:
    """Return the first validation error for a site geometry, or null if it is valid."""
    is_out_of_range = _out_of_range(geometry, utm_zone)
    if utm_zone is None:
        is_out_of_range = f"{_out_of_range(geometry, None, reach=3)} OR {geometry}.x = {central_meridian(UTM_ZONES[-1]) + 3}"
    return F.expr(
        f"CASE {_type_error_cases(geometry, SITE_KIND)} WHEN {is_out_of_range} THEN 'coordinate' END"
    )


def ring_box(vertices: str) -> Column:
    """Return the bounding box (`xmin`, `ymin`, `xmax`, `ymax`) of an array of vertices."""
    # Make the bounds non-nullable so joins don't add null checks that would recompute them.
    bounds = (
        f"coalesce(array_{agg}({vertices}.{axis}), double('NaN')) AS {axis}{agg}"
        for agg in ("min", "max")
        for axis in "xy"
    )
    return F.expr(f"struct({', '.join(bounds)})")


def polygons_box(polygons: str = "polygons") -> Column:
    return ring_box(f"flatten(flatten({polygons}))")


def point_box(point: str, reach: float = 0.0) -> Column:
    """Return the bounding box that extends `reach` from a point in each direction."""
    return F.expr(f"""struct(
        {point}.x - {reach}d AS xmin, {point}.y - {reach}d AS ymin,
        {point}.x + {reach}d AS xmax, {point}.y + {reach}d AS ymax)""")


def distance(a: str, b: str) -> Column:
    """Return the planar distance between two points."""
    return F.expr(
        f"sqrt(({a}.x - {b}.x) * ({a}.x - {b}.x) + ({a}.y - {b}.y) * ({a}.y - {b}.y))"
    )


def box_distances(
    bbox: str, x: str, y: str, x_unit: str = "1", y_unit: str = "1"
) -> tuple[Column, Column]:
    """Return the minimum and maximum distances from a point to a bounding box, in the given units."""

    def norm(dx: str, dy: str) -> Column:
        return F.expr(
            f"sqrt({dx} * {dx} / ({x_unit} * {x_unit}) + {dy} * {dy} / ({y_unit} * {y_unit}))"
        )

    axes = (("x", x), ("y", y))
    nearest = (
        f"greatest({bbox}.{axis}min - {coord}, {coord} - {bbox}.{axis}max, 0)"
        for axis, coord in axes
    )
    farthest = (
        f"greatest({bbox}.{axis}max - {coord}, {coord} - {bbox}.{axis}min)"
        for axis, coord in axes
    )
    return norm(*nearest), norm(*farthest)


def ring_edges(ring: str) -> str:
    """Return SQL for the array of a closed ring's edges (`start`, `end`)."""
    return f"""cast(arrays_zip(slice({ring}, 1, size({ring}) - 1), slice({ring}, 2, size({ring}) - 1))
        AS array<struct<start: {POINT}, end: {POINT}>>)"""


def ring_area(ring: str) -> str:
    """Return SQL for a closed ring's signed planar area, positive if the ring is anticlockwise."""
    return f"""aggregate({ring_edges(ring)}, 0d,
        (area, edge) -> area + (edge.start.x - edge.end.x) * (edge.start.y + edge.end.y) / 2)"""


def polygons_area(polygons: str = "polygons") -> Column:
    """Return the total planar area of the shells minus their holes."""
    return F.expr(f"""aggregate(
        flatten(transform({polygons}, polygon ->
            transform(polygon, (ring, ring_no) -> IF(ring_no = 0, 1, -1) * abs({ring_area("ring")})))),
        0d, (total, part) -> total + part)""")


def covers(polygons: str, point: str) -> Column:
    """Return whether a point is inside the polygons or on their boundary. Points inside holes are excluded."""
    x, y = f"{point}.x", f"{point}.y"
    cross_product = f"((e.end.x - e.start.x) * ({y} - e.start.y) - (e.end.y - e.start.y) * ({x} - e.start.x))"
    candidate_edges = f"""flatten(transform(flatten({polygons}), ring ->
        filter({ring_edges("ring")}, e -> (e.start.y - {y}) * (e.end.y - {y}) <= 0)))"""
    # Ray casting: count crossings east of the point. If the point is on an edge, the count becomes and stays null.
    return F.expr(f"""aggregate({candidate_edges}, 0,
        (crossings, e) -> CASE
            WHEN {cross_product} = 0 AND (e.start.x - {x}) * (e.end.x - {x}) <= 0 THEN NULL
            WHEN (e.start.y > {y}) != (e.end.y > {y}) AND ({cross_product} > 0) = (e.end.y > {y}) THEN crossings + 1
            ELSE crossings END,
        crossings -> crossings IS NULL OR crossings % 2 = 1)""")
