"""Find the smallest buffer radius that contains a target count, without testing radii against every zone.

Zones are aggregated into a grid pyramid, which is searched top-down. At each level, the cells' minimum
and maximum distances bound the radius: cells fully inside are counted, cells fully outside are pruned,
and only the frontier (`rim`) is expanded. A search therefore processes about as many rows in dense
areas as in empty ones, and only the few zones on its final frontier are clipped.
"""

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from halfmile.functions import shapes
from halfmile.functions.buffers import SIDE_ANGLE, apothem, side_distance
from halfmile.functions.sweeps import concat_pairs, spans
from halfmile.functions.vertices import make_arrow_udf, edges_of, to_complex, unnest
from halfmile.operators.skew import fits_broadcast, salted_join
from halfmile.runtime import (
    materialize,
    materialize_and_measure,
    release_materialized,
    estimate_num_partitions,
)

_FINEST_CELL_M = 256
# A cell is four times as wide as those of the level below.
_BITS_PER_LEVEL = 2
_PRECISION_M = 0.01
# Rounding tolerance: a count at most this far below the target is treated as reaching it.
_EPSILON = 1e-4
_SEARCH_BATCH_SIZE = 64
# Each frontier row either expands into sixteen cells that must be sorted, or is joined to a zone's geometry.
_RIM_ROWS_PER_TASK = 50_000


def threshold_radii(searches: DataFrame, zones: DataFrame) -> DataFrame:
    """For each `search`, return the smallest `radius_m` whose buffer around `centre` contains the `needed` count.

    Zones must have a unique `zone`, a positive `count` assumed to be uniformly distributed, and planar `polygons`.
    Searches whose target exceeds the total count of all zones are omitted.
    """
    zones_with_bbox = zones.withColumn("box", shapes.polygons_box())
    cell_exprs = (
        f"floor((box.{axis}min + box.{axis}max) / {2 * _FINEST_CELL_M}) AS {axis}"
        for axis in "xy"
    )
    extent = F.expr("greatest(max(x) - min(x), max(y) - min(y))")
    zones, metrics = materialize_and_measure(
        zones_with_bbox.selectExpr("*", *cell_exprs), extent=extent
    )
    num_levels = max(
        1, math.ceil((metrics["extent"] or 0).bit_length() / _BITS_PER_LEVEL)
    )
    pyramid = materialize(_build_pyramid(zones, num_levels))
    level_dfs = [
        pyramid.filter(F.col("level") == level).drop("level")
        for level in reversed(range(num_levels))
    ]
    level_dfs.append(
        zones.selectExpr(
            f"{_cell_sql('x', 'y')} AS parent", "zone AS cell", "count", "box"
        )
    )
    rim, tasks = _materialize_frontier(
        searches.selectExpr(
            "search", "centre", "needed", f"{_cell_sql('0L', '0L')} AS cell"
        )
    )
    for children in level_dfs:
        previous_rim = rim
        rim, tasks = _materialize_frontier(_narrowed(previous_rim, children, tasks))
        release_materialized(previous_rim)
    release_materialized(pyramid)
    rim = rim.withColumnRenamed("cell", "zone")
    candidate_zones = salted_join(
        rim, zones.select("zone", "count", "polygons"), ["zone"], rows_per_task=10_000
    )
    grouped = candidate_zones.repartition(tasks, "search").groupBy(
        "search", "centre", "needed", "low", "high"
    )
    zones_by_search = grouped.agg(
        F.expr("array_sort(collect_list(struct(zone, count, polygons))) AS zones")
    )
    return zones_by_search.select("search", _solve_radius().alias("radius_m"))


def _cell_sql(x: str, y: str) -> str:
    return f"struct({x} AS x, {y} AS y)"


def _build_pyramid(zones: DataFrame, num_levels: int) -> DataFrame:
    """Aggregate the `count` and bounding `box` of the zones centred in each `cell` per `level`, and add its `parent`."""
    zone_levels = zones.selectExpr(
        "count", "box.*", "x", "y", f"explode(sequence(0, {num_levels - 1})) AS level"
    )
    cell = F.expr(
        _cell_sql(*(f"shiftright({axis}, level * {_BITS_PER_LEVEL})" for axis in "xy"))
    ).alias("cell")
    box = F.struct(
        *(F.expr(f"{bound[1:]}({bound}) AS {bound}") for bound in shapes.BOUNDS)
    )
    parent_coords = (
        f"IF(level = {num_levels - 1}, 0L, shiftright(cell.{axis}, {_BITS_PER_LEVEL}))"
        for axis in "xy"
    )
    cell_totals = zone_levels.groupBy("level", cell).agg(
        F.sum("count").alias("count"), box.alias("box")
    )
    return cell_totals.withColumn("parent", F.expr(_cell_sql(*parent_coords)))


def _materialize_frontier(rim: DataFrame) -> tuple[DataFrame, int]:
    """Return the materialized frontier and its task count. Unmaterialized, one task would hold every level's sorts."""
    rim, metrics = materialize_and_measure(rim, rows=F.count("*"))
    return rim, estimate_num_partitions(rim, metrics["rows"], _RIM_ROWS_PER_TASK)


def _narrowed(rim: DataFrame, children: DataFrame, tasks: int) -> DataFrame:
    """Expand each search's frontier and keep the child cells between its updated `low` and `high` bounds."""
    parents = rim.selectExpr("search", "centre", "needed", "cell AS parent")
    if fits_broadcast(children):
        expanded = parents.repartition(tasks, "search").join(
            F.broadcast(children), "parent"
        )
    else:
        expanded = salted_join(parents, children, ["parent"]).repartition(
            tasks, "search"
        )
    # Spark sorts much faster when the leading sort key is numeric rather than a struct.
    search_window, (near, far) = Window.partitionBy(
        "search_hash", "search"
    ), _radius_bounds("box", "centre")

    def min_distance_meeting_target(distance_col: str) -> Column:
        return F.min(
            F.expr(f"IF(up_to_{distance_col} >= needed, {distance_col}, NULL)")
        ).over(search_window)

    return (
        expanded.select(
            "search",
            "centre",
            "needed",
            "cell",
            "count",
            near.alias("near"),
            far.alias("far"),
        )
        .withColumn("search_hash", F.xxhash64("search"))
        .withColumns(
            {
                f"up_to_{bound}": F.sum("count").over(search_window.orderBy(bound))
                for bound in ("near", "far")
            }
        )
        .withColumns(
            {
                "low": min_distance_meeting_target("near"),
                "high": min_distance_meeting_target("far"),
            }
        )
        .filter("near <= high")
        .withColumn(
            "needed",
            F.col("needed")
            - F.sum(F.expr("IF(far < low, count, 0)")).over(search_window),
        )
        .filter("far >= low")
        .select("search", "centre", "needed", "cell", "low", "high")
    )


def _radius_bounds(box: str, centre: str) -> tuple[Column, Column]:
    """Return a radius below which the buffer is disjoint from `box`, and one at which it fully contains it."""
    nearest, farthest = shapes.box_distances(box, f"{centre}.x", f"{centre}.y")
    midpoint_distance = F.expr(
        side_distance(
            *(f"(({box}.{a}min + {box}.{a}max) / 2 - {centre}.{a})" for a in "xy")
        )
    )
    half_diagonal = F.expr(
        f"hypot({box}.xmax - {box}.xmin, {box}.ymax - {box}.ymin) / 2"
    )
    unit_apothem = apothem(1)
    return (
        F.greatest(nearest, (midpoint_distance - half_diagonal) / unit_apothem),
        F.least(farthest, midpoint_distance + half_diagonal) / unit_apothem,
    )


def _solve_radius() -> Column:
    def bisect_radius(*columns: pa.Array) -> pa.Array:
        offsets = range(0, len(columns[0]), _SEARCH_BATCH_SIZE)
        batch_radii = (
            _bisect(*(column.slice(offset, _SEARCH_BATCH_SIZE) for column in columns))
            for offset in offsets
        )
        return pa.array(np.concatenate([[], *batch_radii]))

    return make_arrow_udf(bisect_radius, "double")(
        "zones", "centre", "needed", "low", "high"
    )


def _bisect(
    zones_by_search: pa.Array,
    centres: pa.Array,
    target_count: pa.Array,
    low: pa.Array,
    high: pa.Array,
) -> np.ndarray:
    search_idx, count, near, far = _decompose_into_triangles(
        zones_by_search, to_complex(centres)
    )
    target_count, low, high = (
        column.to_numpy() for column in (target_count, low, high)
    )
    while (unconverged := high - low > _PRECISION_M).any():
        mid = (low + high) / 2
        radius = mid[search_idx]
        clamped_radius = np.clip(radius, near, far)
        fraction_inside = (clamped_radius - near) / (far - near)
        buffer_count = np.bincount(
            search_idx,
            count
            * (
                fraction_inside
                + (1 - fraction_inside) * radius**2 / (clamped_radius * far)
            ),
            len(mid),
        )
        meets_target = buffer_count >= target_count - _EPSILON
        low, high = np.where(unconverged & ~meets_target, mid, low), np.where(
            unconverged & meets_target, mid, high
        )
    return high


def _decompose_into_triangles(
    zones_by_search: pa.Array, centres: np.ndarray
) -> tuple[np.ndarray, ...]:
    """Split each search's zones into a fan of signed triangles around its centre, each facing one buffer side.

    Returns each triangle's search index, its share of the count, and the buffer radii at its two outer vertices.
    """
    zones, search_idx = unnest(zones_by_search)
    zone_idx, start, end = edges_of(zones.field("polygons"))
    start, end = (
        start - centres[search_idx[zone_idx]],
        end - centres[search_idx[zone_idx]],
    )
    area = (np.conj(start) * (end - start)).imag
    zone_area = np.bincount(zone_idx, area, len(zones))[zone_idx]
    count = np.divide(
        zones.field("count").to_numpy()[zone_idx] * area,
        zone_area,
        out=0 * area,
        where=zone_area > 0,
    )
    start, end = np.where(area > 0, start, end), np.where(area > 0, end, start)
    start_angle = np.angle(start)
    first_side = np.floor(start_angle / SIDE_ANGLE).astype(np.int64)
    last_side = np.floor(
        (start_angle + np.abs(np.angle(end * np.conj(start)))) / SIDE_ANGLE
    ).astype(np.int64)
    edge_idx, side = concat_pairs(
        spans(first_side, np.where(count != 0, last_side + 1, first_side))
    )
    start, edge_vector = start[edge_idx], (end - start)[edge_idx]

    def intersect_ray(vertex: np.ndarray) -> np.ndarray:
        """Return the fraction along each edge at which it intersects the ray through a buffer vertex."""
        rotation = np.exp(-1j * SIDE_ANGLE * vertex)
        fraction = -(start * rotation).imag / np.maximum(
            (edge_vector * rotation).imag, 1e-100
        )
        return np.where(
            vertex > last_side[edge_idx],
            1,
            np.where(vertex > first_side[edge_idx], np.clip(fraction, 0, 1), 0),
        )

    fractions = np.array([intersect_ray(side), intersect_ray(side + 1)])
    radii = (
        (start + fractions * edge_vector) * np.exp(-1j * SIDE_ANGLE * (side + 0.5))
    ).real / apothem(1)
    near = np.maximum(radii.min(0), 1e-6)
    return (
        search_idx[zone_idx[edge_idx]],
        count[edge_idx] * (fractions[1] - fractions[0]),
        near,
        np.maximum(radii.max(0), near + 1e-6),
    )
