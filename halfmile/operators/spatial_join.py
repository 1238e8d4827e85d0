"""Spatial joins as equi-joins on grid cells."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from halfmile.functions import shapes
from halfmile.operators.kd_join import adaptive_box_join
from halfmile.operators.skew import fits_broadcast, lookup_join, salted_join
from halfmile.runtime import leaves_cores_idle

# About the width of a half-mile buffer.
CELL_DEGREES = 1 / 64
CELL_KEY = ["cell_x", "cell_y"]

_GRID_RADII_M = (200, 1700)
# A zone more than this many cells across is joined on cells that are `_COARSE_SCALE` times as wide.
_MAX_CELLS_ACROSS = 8
_COARSE_SCALE = 16
# About 20 MB when each row carries a buffer's outline.
_MAX_BROADCAST_PROBE_CELLS = 25_000
_PROBES_PER_TASK = 2_000
_POINTS_PER_BUNDLE = 1_000
# Cell sizes of the anchor grids, in degrees. The last is wider than any zone.
ANCHOR_DEGREES = (CELL_DEGREES, 1 / 8, 1, 360)


def cell_size_for(radius_m: float) -> float | None:
    """Return the fixed cell size for buffers about one cell wide, or None to use adaptive partitioning."""
    return CELL_DEGREES if _GRID_RADII_M[0] <= radius_m <= _GRID_RADII_M[1] else None


def anchor_of(box_col: str, cell_sizes: Sequence[float] = ANCHOR_DEGREES) -> Column:
    """Return a box's anchor key: the cell of its lower left corner in the finest grid with cells at least its size."""
    extent = (
        f"greatest({box_col}.xmax - {box_col}.xmin, {box_col}.ymax - {box_col}.ymin)"
    )

    def build_when_clause(level: int, size: float) -> str:
        x, y = (f"floor({box_col}.{axis}min / {size}d)" for axis in "xy")
        return f"WHEN {extent} <= {size}d THEN {_anchor_sql(level, x, y)}"

    return F.expr(
        f"CASE {' '.join(build_when_clause(level, size) for level, size in enumerate(cell_sizes))} END"
    )


def anchors_near(
    probes: DataFrame, cell_sizes: Sequence[float] = ANCHOR_DEGREES
) -> DataFrame:
    """Return the distinct `anchor` keys that a box intersecting any `probe_box` could have."""

    def build_anchors_sql(level: int, size: float) -> str:
        xs, ys = (
            f"sequence(floor(probe_box.{a}min / {size}d) - 1, floor(probe_box.{a}max / {size}d))"
            for a in "xy"
        )
        return f"flatten(transform({xs}, x -> transform({ys}, y -> {_anchor_sql(level, 'x', 'y')})))"

    anchor_arrays = ", ".join(
        build_anchors_sql(level, size) for level, size in enumerate(cell_sizes)
    )
    return probes.selectExpr(f"explode(concat({anchor_arrays})) AS anchor").distinct()


def anchored_within(anchor_col: str, west: int, east: int) -> Column:
    """Check whether an anchor guarantees that its northern-hemisphere box lies between two lines of the finest grid."""
    start, end = (_anchor_sql(0, f"{cell_x}L", "0") for cell_x in (west, east - 1))
    return F.expr(
        f"pmod({anchor_col}, 10) = 0 AND {anchor_col} >= {start} AND {anchor_col} < {end}"
    )


def prefilter_zones(
    zones: DataFrame, probes: DataFrame, cell_sizes: Sequence[float] = ANCHOR_DEGREES
) -> DataFrame:
    """Filter zones to those whose `zone_box` may intersect a `probe_box`, without duplicating rows."""
    # A non-nullable join key avoids a null check, which would recompute the bounding boxes.
    keyed_zones = zones.withColumn(
        "anchor", F.coalesce(anchor_of("zone_box", cell_sizes), F.lit(0))
    )
    return lookup_join(
        keyed_zones, anchors_near(probes, cell_sizes), ["anchor"], "left_semi"
    ).drop("anchor")


def _anchor_sql(level: int, x: str, y: str) -> str:
    return f"(({x} * 1000000 + {y}) * 10 + {level})"


def explode_to_cells(df: DataFrame, box_col: str, cell_size: float | str) -> DataFrame:
    """Explode each row to one row per grid cell (`cell_x`, `cell_y`) its box intersects, boundaries included."""
    size_sql = cell_size if isinstance(cell_size, str) else f"{cell_size}d"
    for axis in "xy":
        cells = f"sequence(floor({box_col}.{axis}min / ({size_sql})), floor({box_col}.{axis}max / ({size_sql})))"
        df = df.selectExpr("*", f"explode({cells}) AS cell_{axis}")
    return df


def box_join(probes: DataFrame, zones: DataFrame, cell_size: float | None) -> DataFrame:
    """Join rows whose `probe_box` and `zone_box` intersect, once per pair. Probes should be at most a few cells wide.

    A pair that shares several cells is kept only in the cell containing the lower left corner of
    the boxes' intersection (the reference point method; Dittrich and Seeger, ICDE 2000), so no
    deduplication is needed. Very large zones use a coarser grid to limit geometry replication, and
    cells with many probes are salted. A small probe side is broadcast instead, to avoid shuffling
    a large zone table.

    For probes of other or mixed widths, pass a `cell_size` of None to partition adaptively based on both sides.
    """
    if cell_size is None:
        return adaptive_box_join(probes, zones)
    size_sql = f"cell_scale * {cell_size}d"
    extent = "greatest(zone_box.xmax - zone_box.xmin, zone_box.ymax - zone_box.ymin)"
    zones = zones.selectExpr(
        "*",
        f"IF({extent} > {_MAX_CELLS_ACROSS * cell_size}d, {_COARSE_SCALE}, 1) AS cell_scale",
    )
    probes = probes.selectExpr("*", f"explode(array(1, {_COARSE_SCALE})) AS cell_scale")
    join_keys = [*CELL_KEY, "cell_scale"]
    probes = explode_to_cells(probes, "probe_box", size_sql)
    zones = explode_to_cells(zones, "zone_box", size_sql)
    only_probes_are_small = leaves_cores_idle(probes) and not leaves_cores_idle(zones)
    if only_probes_are_small and fits_broadcast(probes, _MAX_BROADCAST_PROBE_CELLS):
        pairs = F.broadcast(probes).join(zones, join_keys)
    else:
        pairs = salted_join(probes, zones, join_keys, rows_per_task=_PROBES_PER_TASK)
    match_predicates = (
        f"""probe_box.{axis}min <= zone_box.{axis}max AND zone_box.{axis}min <= probe_box.{axis}max
            AND cell_{axis} = floor(greatest(probe_box.{axis}min, zone_box.{axis}min) / ({size_sql}))"""
        for axis in "xy"
    )
    return pairs.filter(" AND ".join(match_predicates)).drop(*join_keys)


def distance_join(
    left: DataFrame,
    left_point: str,
    right: DataFrame,
    right_point: str,
    radius_m: float,
) -> DataFrame:
    """Join rows whose planar points are at most `radius_m` apart, adding their `distance_m`."""
    pairs = box_join(
        left.withColumn("probe_box", shapes.point_box(left_point, radius_m)),
        right.withColumn("zone_box", shapes.point_box(right_point)),
        radius_m,
    )
    with_distance = pairs.withColumn(
        "distance_m", shapes.distance(left_point, right_point)
    )
    return with_distance.filter(F.col("distance_m") <= radius_m).drop(
        "probe_box", "zone_box"
    )


def containing_zones(
    points: DataFrame, point_col: str, zones: DataFrame, cell_size: float = CELL_DEGREES
) -> DataFrame:
    """Join each point to the zones whose `polygons` cover it, boundaries included."""
    pairs = box_join(
        points.withColumn("probe_box", shapes.point_box(point_col)),
        zones.withColumn("zone_box", shapes.polygons_box()),
        cell_size,
    )
    return pairs.filter(shapes.covers("polygons", point_col)).drop(
        "probe_box", "zone_box", "polygons"
    )


def sum_within(
    targets: DataFrame, sources: DataFrame, value_cols: Sequence[str], radius_m: float
) -> DataFrame:
    """Sum `value_cols` over the sources within `radius_m` of each target, omitting targets with no such source.

    Both sides need a planar `centre`. Nearby sources are pre-aggregated into bundles. A bundle
    entirely within the radius contributes its totals directly, and only bundles that cross the
    boundary are exploded, which avoids generating every pair in dense areas.
    """
    keys = [name for name in targets.columns if name != "centre"]
    min_distance, max_distance = shapes.box_distances(
        "zone_box", "centre.x", "centre.y"
    )
    bundle_totals = F.array(F.struct(F.col("centre").alias("source"), *value_cols))
    probes = targets.withColumn("probe_box", shapes.point_box("centre", radius_m))
    return (
        box_join(probes, _bundle_sources(sources, value_cols, radius_m / 8), radius_m)
        .filter(min_distance <= radius_m)
        .select(
            *keys,
            "centre",
            F.inline(
                F.when(max_distance <= radius_m, bundle_totals).otherwise(
                    F.col("members")
                )
            ),
        )
        .filter(shapes.distance("centre", "source") <= radius_m)
        .groupBy(*keys)
        .agg(*(F.sum(name).alias(name) for name in value_cols))
    )


def _bundle_sources(
    sources: DataFrame, value_cols: Sequence[str], cell_size: float
) -> DataFrame:
    """Group distinct positions by grid cell, splitting dense cells by hash to limit bundle size."""
    sums = [F.sum(name).alias(name) for name in value_cols]
    points = sources.groupBy(F.col("centre").alias("source")).agg(*sums)
    points = points.selectExpr(
        "*", *(f"floor(source.{axis} / {cell_size}d) AS cell_{axis}" for axis in "xy")
    )
    bundle_counts = points.groupBy(*CELL_KEY).agg(
        F.ceil(F.count("*") / _POINTS_PER_BUNDLE).alias("parts")
    )
    return (
        salted_join(points, bundle_counts, CELL_KEY)
        .groupBy(*CELL_KEY, F.pmod(F.xxhash64("source"), F.col("parts")))
        .agg(F.collect_list(F.struct("source", *value_cols)).alias("members"), *sums)
        .select(
            "members", *value_cols, shapes.ring_box("members.source").alias("zone_box")
        )
    )
