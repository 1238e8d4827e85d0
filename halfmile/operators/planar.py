"""Exact planar intersection areas, computed with joins and aggregations.

A shape is the signed sum of the trapezoids under its edges: positive under its upper edges and
negative under its lower edges. Clipping the trapezoids to a grid reduces every area to a simple
sum within each cell. No step needs a complete geometry, so concave shapes, shapes with holes,
very large shapes and coincident boundaries need no special handling.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from halfmile.functions.geodesy import DEFAULT_UTM_ZONE, to_utm
from halfmile.functions.shapes import polygons_area
from halfmile.functions.vertices import POLYGONS
from halfmile.operators.layers import ring_edges, zone_edges
from halfmile.operators.skew import salted_join
from halfmile.operators.spatial_join import CELL_KEY

SIGNED_AREA = "(trapezoid.sign * (trapezoid.x1 - trapezoid.x0) * (trapezoid.h0 + trapezoid.h1) / 2)"

# Sums below this threshold are floating-point error left over when trapezoids cancel.
_NOISE_SQMETERS = 1e-6
_TRAPEZOIDS_PER_TASK = 100_000


def projected(zones: DataFrame, utm_zone: int = DEFAULT_UTM_ZONE) -> DataFrame:
    """Project `polygons` from degrees to UTM and add the projected area as `zone_sqmeters`."""
    zones = zones.withColumn("polygons", to_utm("polygons", utm_zone, POLYGONS))
    return zones.withColumn("zone_sqmeters", polygons_area())


def zone_trapezoids(
    zones: DataFrame, cell_width: float, cell_height: float
) -> DataFrame:
    """Decompose planar `polygons` into trapezoids on a grid with the given cell size."""
    edges = zone_edges(
        zones.selectExpr("*", "array_min(flatten(flatten(polygons)).y) AS bottom")
    )
    return _decompose_into_trapezoids(edges, cell_width, cell_height)


def ring_trapezoids(
    rings: DataFrame, cell_width: float, cell_height: float
) -> DataFrame:
    """Decompose closed, anticlockwise planar rings (`ring`) into trapezoids on a grid."""
    return _decompose_into_trapezoids(
        ring_edges(rings.selectExpr("*", "1 AS side", "array_min(ring.y) AS bottom")),
        cell_width,
        cell_height,
    )


def _decompose_into_trapezoids(
    edges: DataFrame, cell_width: float, cell_height: float
) -> DataFrame:
    """Split the area between each edge and its shape's `bottom` grid row into per-cell trapezoids.

    A `trapezoid` spans `x0` to `x1`, with heights `h0` and `h1` above the bottom of the cell.
    """
    passthrough_cols = [
        name for name in edges.columns if name not in ("start", "end", "side", "bottom")
    ]
    w = f"{float(cell_width)}d"
    h = f"{float(cell_height)}d"
    column_segments = (
        edges.filter("start.x < end.x")
        .selectExpr(
            "*",
            f"explode(sequence(floor(start.x / {w}), floor(end.x / {w}))) AS cell_x",
        )
        .selectExpr(
            "*",
            f"greatest(start.x, cell_x * {w}) AS x0",
            f"least(end.x, (cell_x + 1) * {w}) AS x1",
        )
        .selectExpr(
            "*",
            *(
                f"start.y + (x{i} - start.x) / (end.x - start.x) * (end.y - start.y) AS y{i}"
                for i in "01"
            ),
        )
    )
    # Clamp the edge to the cell: it is horizontal where it passes above or below, and sloped in between.
    x_at_bottom, x_at_top = (
        f"IF(y0 = y1, x0, least(greatest(x0 + ({boundary_y} - y0) / (y1 - y0) * (x1 - x0), x0), x1))"
        for boundary_y in (f"cell_y * {h}", f"(cell_y + 1) * {h}")
    )
    grid_rows_sql = (
        f"sequence(floor(bottom / {h}), floor(greatest(y0, y1, bottom) / {h}))"
    )
    cells = column_segments.selectExpr(
        "*", f"explode({grid_rows_sql}) AS cell_y"
    ).selectExpr(
        "*",
        f"least({x_at_bottom}, {x_at_top}) AS slope_start",
        f"greatest({x_at_bottom}, {x_at_top}) AS slope_end",
        *(f"least(greatest(y{i} - cell_y * {h}, 0), {h}) AS h{i}" for i in "01"),
    )
    parts = (
        ("x0", "slope_start", "h0", "h0"),
        ("slope_start", "slope_end", "h0", "h1"),
        ("slope_end", "x1", "h1", "h1"),
    )
    structs = ", ".join(
        "struct({} AS x0, {} AS x1, {} AS h0, {} AS h1, -side AS sign)".format(*part)
        for part in parts
    )
    return cells.selectExpr(
        *passthrough_cols, *CELL_KEY, f"explode(array({structs})) AS trapezoid"
    ).filter("trapezoid.x0 < trapezoid.x1 AND trapezoid.h0 + trapezoid.h1 > 0")


def cell_areas(trapezoids: DataFrame) -> DataFrame:
    """Return each shape's area (`sqmeters`) in every grid cell it overlaps."""
    return _sum_areas(
        trapezoids,
        [name for name in trapezoids.columns if name != "trapezoid"],
        SIGNED_AREA,
    )


def intersection_areas(
    left: DataFrame, right: DataFrame, by: Sequence[str]
) -> DataFrame:
    """Sum the intersection area (`sqmeters`) of two sets of trapezoids on the same grid for each `by` group."""
    a = left.withColumnRenamed("trapezoid", "a")
    b = right.withColumnRenamed("trapezoid", "b")
    heights = (
        f"{t}.h0 + ({t}.h1 - {t}.h0) * (x{i} - {t}.x0) / ({t}.x1 - {t}.x0) AS {t}{i}"
        for t in "ab"
        for i in "01"
    )
    pairs = (
        salted_join(a, b, CELL_KEY, rows_per_task=_TRAPEZOIDS_PER_TASK)
        .filter("a.x0 < b.x1 AND b.x0 < a.x1")
        .selectExpr("*", "greatest(a.x0, b.x0) AS x0", "least(a.x1, b.x1) AS x1")
        .selectExpr("*", *heights)
        .selectExpr("*", "greatest(a0 - b0, 0) + greatest(a1 - b1, 0) AS excess")
    )
    # The intersection's mean height is the mean height of `a` minus the mean excess of `a` over `b`.
    mean_height = "(a0 + a1) / 2 - IF(excess = 0, 0, excess * excess / (2 * (abs(a0 - b0) + abs(a1 - b1))))"
    return _sum_areas(pairs, by, f"a.sign * b.sign * (x1 - x0) * ({mean_height})")


def _sum_areas(df: DataFrame, by: Sequence[str], area_sql: str) -> DataFrame:
    return (
        df.groupBy(*by)
        .agg(F.expr(f"sum({area_sql}) AS sqmeters"))
        .filter(F.col("sqmeters") > _NOISE_SQMETERS)
    )
