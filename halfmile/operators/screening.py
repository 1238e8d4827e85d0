"""A fast approximation of the buffer overlay for screening large numbers of sites."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from halfmile.functions import shapes
from halfmile.functions.buffers import SIDE_ANGLE, apothem
from halfmile.functions.counts import total
from halfmile.functions.geodesy import DEFAULT_UTM_ZONE, local_grid
from halfmile.operators.merging import union_all
from halfmile.operators.spatial_join import CELL_DEGREES, box_join

# Contributions are summed as integer millionths so that the result does not depend on row order.
_UNITS = 1_000_000


def sum_in_buffers_planar(
    sites: DataFrame,
    zones: DataFrame,
    count_col: str,
    radius_m: float,
    utm_zone: int = DEFAULT_UTM_ZONE,
) -> DataFrame:
    """For each site (`site_id`, `lonlat`), return the area-weighted sum of the zones' `count_col` within its buffer.

    Uses a local planar approximation at each site, so no buffer geometry is built and no shape is clipped.
    Zones well inside the buffer count in full. For zones on its boundary, each edge contributes the
    intersection of the buffer with the triangle formed by the site and that edge.
    """
    radius_degrees = {axis: f"({radius_m}d / grid.{axis})" for axis in "xy"}
    bbox_exprs = (
        f"lonlat.{a} {sign} {radius_degrees[a]} AS {a}{bound}"
        for sign, bound in (("-", "min"), ("+", "max"))
        for a in "xy"
    )
    probes = sites.withColumn("grid", local_grid("lonlat", utm_zone))
    rings_sql = f"""flatten(transform(polygons, polygon -> transform(polygon, (ring, ring_no) ->
        struct(ring, IF(({shapes.ring_area("ring")} > 0) = (ring_no = 0), 1, -1) AS side))))"""
    zones = zones.select(
        count_col,
        (F.col(count_col) / shapes.polygons_area()).alias("density"),
        shapes.polygons_box().alias("zone_box"),
        F.expr(rings_sql).alias("rings"),
    )
    nearest, farthest = shapes.box_distances(
        "zone_box", "lonlat.x", "lonlat.y", *radius_degrees.values()
    )
    edges = (
        box_join(
            probes.selectExpr("*", f"struct({', '.join(bbox_exprs)}) AS probe_box"),
            zones,
            CELL_DEGREES,
        )
        .filter(nearest < 1)
        .select("*", F.inline_outer(F.when(farthest > apothem(1), F.col("rings"))))
        .selectExpr("*", "explode_outer(sequence(1, array_size(ring) - 1)) AS i")
    )
    contribution_sql = (
        f"IF(i IS NULL, {count_col}, side * density * sqmeters / (grid.x * grid.y))"
    )
    contributions = _signed_area_by_sector(edges, apothem(radius_m)).selectExpr(
        "site_id", f"bigint(rint({contribution_sql} * {_UNITS})) AS units"
    )
    by_site = union_all([sites.select("site_id"), contributions]).groupBy("site_id")
    return by_site.agg((F.greatest(total("units"), F.lit(0)) / _UNITS).alias(count_col))


def _signed_area_by_sector(edges: DataFrame, apothem_m: float) -> DataFrame:
    """Compute the signed area (`sqmeters`) of edge `i`'s triangle within each buffer sector it spans.

    Relative to the site, the edge runs from `a` to `a + d`, and from angle `first` to `last`.
    """
    offsets = (
        f"(ring[{vertex}].{axis} - {origin}.{axis}) * grid.{axis} AS {name}{axis}"
        for axis in "xy"
        for name, vertex, origin in (
            ("a", "i - 1", "lonlat"),
            ("d", "i", "ring[i - 1]"),
        )
    )
    sector_angle = f"{SIDE_ANGLE}d"
    half_angle = f"{SIDE_ANGLE / 2}d"
    sectors = (
        edges.selectExpr("*", *offsets)
        .selectExpr(
            "*", "ax * dy - ay * dx AS sweep", "atan2(ay, ax) + grid.turn AS first"
        )
        .selectExpr(
            "*", "first + atan2(sweep, ax * (ax + dx) + ay * (ay + dy)) AS last"
        )
        .selectExpr(
            "*",
            f"explode_outer(sequence(floor(first / {sector_angle}), floor(last / {sector_angle}))) AS sector",
        )
        .selectExpr("*", f"(sector + 0.5d) * {sector_angle} AS normal")
    )
    # Along a ray at `slope` to the buffer side's normal, `room` is (distance to the side) / (distance to the edge).
    slopes = (
        f"tan(least(greatest({end} - normal, -{half_angle}), {half_angle}))"
        for end in ("first", "last")
    )
    cos = "cos(normal - grid.turn)"
    sin = "sin(normal - grid.turn)"
    d_tangent = f"(dy * {cos} - dx * {sin})"
    d_normal = f"(dx * {cos} + dy * {sin})"
    distance_ratios = (
        f"IF(sweep = 0, 1e100, {apothem_m}d * ({d_tangent} - slope{k} * {d_normal}) / sweep) AS room{k}"
        for k in "01"
    )
    fraction_inside = "IF(room0 = room1, 1, (greatest(room0, 1) - greatest(room1, 1)) / (room0 - room1))"
    area_fraction = (
        f"1 - {fraction_inside} * (1 - 1 / (greatest(room0, 1) * greatest(room1, 1)))"
    )
    return (
        sectors.selectExpr(
            "*", *(f"{slope} AS slope{k}" for k, slope in enumerate(slopes))
        )
        .selectExpr("*", *distance_ratios)
        .selectExpr(
            "*",
            f"{apothem_m**2 / 2}d * (slope1 - slope0) * ({area_fraction}) AS sqmeters",
        )
    )
