"""Column functions for UTM projection, areas and centroids on the GRS80 ellipsoid."""

from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

from halfmile.functions.vertices import (
    POINT,
    Edges,
    make_arrow_udf,
    edges_of,
    from_complex,
    list_lengths,
    nest,
    to_complex,
)

LONLAT_SRID = 4269
DEFAULT_UTM_ZONE = 11
# The northern zones for which NAD83 is defined.
UTM_ZONES = range(1, 24)

# GRS80 ellipsoid and UTM grid parameters.
_SEMI_MAJOR_M = 6378137.0
_FLATTENING = 1 / 298.257222101
_GRID_SCALE = 0.9996
_FALSE_EASTING_M = 500000.0

_E2 = _FLATTENING * (2 - _FLATTENING)
_N = _FLATTENING / (2 - _FLATTENING)
_GRID_RADIUS_M = _GRID_SCALE * _SEMI_MAJOR_M / (1 + _N) * (1 + _N**2 / 4 + _N**4 / 64)

# Krüger's sine series to fourth order, accurate to a micrometre (Karney, Journal of Geodesy, 2011).
_SPHERE_TO_GRID = (
    _N / 2 - 2 * _N**2 / 3 + 5 * _N**3 / 16 + 41 * _N**4 / 180,
    13 * _N**2 / 48 - 3 * _N**3 / 5 + 557 * _N**4 / 1440,
    61 * _N**3 / 240 - 103 * _N**4 / 140,
    49561 * _N**4 / 161280,
)
_GRID_TO_SPHERE = (
    -_N / 2 + 2 * _N**2 / 3 - 37 * _N**3 / 96 + _N**4 / 360,
    -(_N**2) / 48 - _N**3 / 15 + 437 * _N**4 / 1440,
    -17 * _N**3 / 480 + 37 * _N**4 / 840,
    -4397 * _N**4 / 161280,
)
_CONFORMAL_TO_LATITUDE = (
    2 * _N - 2 * _N**2 / 3 - 2 * _N**3 + 116 * _N**4 / 45,
    7 * _N**2 / 3 - 8 * _N**3 / 5 - 227 * _N**4 / 45,
    56 * _N**3 / 15 - 136 * _N**4 / 35,
    4279 * _N**4 / 630,
)


def utm_srid(zone: int | Column) -> int | Column:
    """Return the EPSG code of a northern NAD83 UTM zone."""
    if not isinstance(zone, Column) and zone not in UTM_ZONES:
        raise ValueError(f"NAD83 has UTM zones 1 to 23, not {zone}")
    return 26900 + zone


def central_meridian(zone: int | np.ndarray) -> int | np.ndarray:
    return 6 * zone - 183


def utm_zone_of(point: str) -> Column:
    """Return the UTM zone of a point in degrees. A point on a boundary belongs to the zone to its east."""
    return F.expr(f"int(floor(({point}.x + 180) / 6)) + 1")


def to_utm(
    geometry: Column | str,
    zone: int | Column = DEFAULT_UTM_ZONE,
    data_type: str = POINT,
) -> Column:
    """Project a point, ring or polygons (per `data_type`) from degrees to metres in a fixed or per-row UTM zone."""

    def project(values: pa.Array, zones: pa.Array) -> pa.Array:
        return _transform_points(values, _forward, zones.to_numpy(zero_copy_only=False))

    return make_arrow_udf(project, data_type)(geometry, F.lit(zone))


def to_lonlat(
    geometry: Column | str,
    zone: int | Column = DEFAULT_UTM_ZONE,
    data_type: str = POINT,
) -> Column:
    """Convert UTM coordinates to longitude and latitude. The inverse of `to_utm`."""

    def unproject(values: pa.Array, zones: pa.Array) -> pa.Array:
        return _transform_points(values, _inverse, zones.to_numpy(zero_copy_only=False))

    return make_arrow_udf(unproject, data_type)(geometry, F.lit(zone))


def ellipsoid_area(polygons: Column | str) -> Column:
    """Return the area in square metres of lon/lat polygons, treating their edges as geodesics."""

    def measure_area(shapes: pa.Array) -> pa.Array:
        return pa.array(
            enclosed_areas(edges_of(shapes), len(shapes)),
            mask=list_lengths(shapes) == 0,
        )

    return make_arrow_udf(measure_area, "double")(polygons)


def utm_centre(polygons: Column | str, zone: int = DEFAULT_UTM_ZONE) -> Column:
    """Return the centroid (`x`, `y`) and area (`sqmeters`) of lon/lat polygons in the UTM plane."""

    def locate_centre(shapes: pa.Array) -> pa.Array:
        row, start, end = edges_of(
            _transform_points(shapes, _forward, np.full(len(shapes), zone))
        )
        # Use one of the shape's vertices as the origin to keep the products small and preserve precision.
        origin = start[np.searchsorted(row, np.arange(len(shapes)))]
        start = start - origin[row]
        end = end - origin[row]
        signed_area = (start.real * end.imag - start.imag * end.real) / 2
        moment = signed_area * (start + end) / 3
        area, x, y = (
            np.bincount(row, weights, len(shapes))
            for weights in (signed_area, moment.real, moment.imag)
        )
        columns = [origin.real + x / area, origin.imag + y / area, area]
        return pa.StructArray.from_arrays(columns, ["x", "y", "sqmeters"])

    return make_arrow_udf(
        locate_centre, "struct<x: double, y: double, sqmeters: double>"
    )(polygons)


def local_grid(point: str, zone: int = DEFAULT_UTM_ZONE) -> Column:
    """Return UTM metres per degree (`x`, `y`) and the grid angle of true east (`turn`) at a lon/lat point."""
    lat = f"radians({point}.y)"
    lon = f"radians({point}.x - ({central_meridian(zone)}))"
    w = f"(1 - {_E2}d * pow(sin({lat}), 2))"
    scale = f"radians({_GRID_SCALE * _SEMI_MAJOR_M}d) / sqrt({w} * (1 - pow(cos({lat}) * sin({lon}), 2)))"
    return F.expr(
        f"""struct(
        {scale} * cos({lat}) AS x, {scale} * {1 - _E2}d / {w} AS y, atan(tan({lon}) * sin({lat})) AS turn)"""
    )


def enclosed_areas(edges: Edges, rows: int) -> np.ndarray:
    """Sum the signed areas between each geodesic edge and the equator, per row.

    The integral is expanded to third order about the edge's mid-latitude. The truncation error
    is under 0.01 square metres for a 10 km edge.
    """
    delta = (edges.start - edges.end) * (np.pi / 180)
    sine = np.sin((edges.start.imag + edges.end.imag) * (np.pi / 360))
    cos2, w = 1 - sine**2, 1 - _E2 * sine**2
    band_area = (1 - _E2) / 2 * (sine / w + np.arctanh(_E2**0.5 * sine) / _E2**0.5)
    correction = cos2 * delta.real**2 / (12 * w) + (1 - _E2) * (
        1 + 2 * _E2 * cos2 / w
    ) * delta.imag**2 / (8 * w**2)
    return _SEMI_MAJOR_M**2 * np.bincount(
        edges.row, delta.real * (band_area + sine * correction), rows
    )


def _transform_points(
    values: pa.Array,
    transform: Callable[[np.ndarray, np.ndarray], np.ndarray],
    zones: np.ndarray,
) -> pa.Array:
    if pa.types.is_struct(values.type):
        return from_complex(transform(to_complex(values), zones), values.is_null())
    return nest(
        _transform_points(
            values.flatten(), transform, np.repeat(zones, list_lengths(values))
        ),
        list_lengths(values),
        values.is_null(),
    )


def _sine_series(angle: np.ndarray, coefficients: tuple[float, ...]) -> np.ndarray:
    return angle + sum(
        weight * np.sin(2 * order * angle)
        for order, weight in enumerate(coefficients, 1)
    )


def _forward(lonlat: np.ndarray, zone: np.ndarray) -> np.ndarray:
    lon = np.radians(lonlat.real - central_meridian(zone))
    sine = np.sin(np.radians(lonlat.imag))
    tan_conformal = np.sinh(np.arctanh(sine) - _E2**0.5 * np.arctanh(_E2**0.5 * sine))
    sphere = np.arctan2(tan_conformal, np.cos(lon)) + 1j * np.arctanh(
        np.sin(lon) / np.sqrt(1 + tan_conformal**2)
    )
    grid = _GRID_RADIUS_M * _sine_series(sphere, _SPHERE_TO_GRID)
    return grid.imag + _FALSE_EASTING_M + 1j * grid.real


def _inverse(metres: np.ndarray, zone: np.ndarray) -> np.ndarray:
    sphere = _sine_series(
        (metres.imag + 1j * (metres.real - _FALSE_EASTING_M)) / _GRID_RADIUS_M,
        _GRID_TO_SPHERE,
    )
    lon = np.arctan2(np.sinh(sphere.imag), np.cos(sphere.real))
    lat = _sine_series(
        np.arcsin(np.sin(sphere.real) / np.cosh(sphere.imag)), _CONFORMAL_TO_LATITUDE
    )
    return np.degrees(lon) + central_meridian(zone) + 1j * np.degrees(lat)
