"""Overlay site buffers on zones.

`buffers` have an `outline` and `zones` have `polygons`, both in degrees. All other columns are passed
through to the result, so select only the ones you need. Zones may include a precomputed `zone_box`.
`cell_size` is passed to the `box_join` that finds candidate pairs; see `cell_size_for`.
"""

from collections.abc import Callable, Sequence
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from halfmile.functions import shapes
from halfmile.functions.buffer_sums import sums_in_buffers
from halfmile.functions.clipping import clipped_shape, clipped_share, pack_ring
from halfmile.functions.geodesy import ellipsoid_area
from halfmile.operators.kd_join import join_by_lane
from halfmile.operators.spatial_join import (
    ANCHOR_DEGREES,
    CELL_DEGREES,
    box_join,
    prefilter_zones,
)


def spatial_join(
    zones: DataFrame,
    buffers: DataFrame,
    cell_size: float | None = CELL_DEGREES,
    summing: Sequence[str] = (),
) -> DataFrame:
    """Return one row per intersecting zone and buffer.

    `area_proportion` is the fraction of the zone's ellipsoidal area within the buffer, or 0 if they
    only touch. `inside` is true if the buffer fully covers the zone.

    Large buffers have too many pairs to emit a row for each. Pass zone columns as `summing` to get subtotals to
    sum by buffer instead: the buffer's columns, a `zones` count, and the values times `area_proportion` (null as 0).
    """
    if summing and cell_size is None:
        return _sum_by_lane(*_add_bounding_boxes(zones, buffers), summing)
    pairs = _find_intersecting_pairs(
        *_add_bounding_boxes(zones, buffers), cell_size, clipped_share
    ).drop("polygons", "share")
    if not summing:
        return pairs
    weighted_values = (
        (F.zeroifnull(name) * F.col("area_proportion")).alias(name) for name in summing
    )
    return pairs.select(
        *buffers.drop("outline").columns, F.expr("1L AS zones"), *weighted_values
    )


def spatial_join_with_areas(
    zones: DataFrame,
    buffers: DataFrame,
    zone_area: str,
    piece_area: str,
    cell_size: float | None = CELL_DEGREES,
) -> DataFrame:
    """Like `spatial_join`, with zone and intersection square metres in the columns named by `zone_area` and `piece_area`.

    Areas are computed once per zone, only for zones near a buffer, and not at all if `zone_sqmeters` is
    provided. `buffers` is read twice, so pass a materialized DataFrame.
    """
    zones, buffers = _add_bounding_boxes(zones, buffers)
    candidates = _add_zone_area(
        prefilter_zones(
            zones, buffers, ANCHOR_DEGREES if cell_size else ANCHOR_DEGREES[1:]
        )
    )
    area = F.col("zone_sqmeters")
    pairs = _find_intersecting_pairs(
        candidates, buffers, cell_size, partial(clipped_share, zone_area=area)
    )
    pieces = pairs.withColumn(piece_area, area * F.col("area_proportion")).drop(
        "polygons", "share", "inside"
    )
    return pieces.withColumnRenamed("zone_sqmeters", zone_area)


def box_hits(
    zones: DataFrame, buffers: DataFrame, cell_size: float | None = CELL_DEGREES
) -> DataFrame:
    """Return one row per zone and buffer whose bounding boxes intersect. `piece_sqmeters` is null for disjoint shapes."""
    zones, buffers = _add_bounding_boxes(zones, buffers)
    known_disjoint, known_inside = _classify_by_bounding_box()
    clip_fn = partial(clipped_share, zone_area=F.col("zone_sqmeters"))
    piece_area = F.when(
        ~known_disjoint & F.expr("share.meets IS NOT FALSE"),
        F.expr("zone_sqmeters * nvl(share.proportion, 1)"),
    )
    pairs = _clip_unless(
        known_disjoint | known_inside,
        box_join(buffers, _add_zone_area(zones), cell_size),
        clip_fn,
    )
    return pairs.withColumn("piece_sqmeters", piece_area).drop(
        "outline", "probe_box", "zone_box", "polygons", "share"
    )


def clip_overlay(
    zones: DataFrame, buffers: DataFrame, cell_size: float | None = CELL_DEGREES
) -> DataFrame:
    """Like `spatial_join`, with the intersection geometry as `polygons`."""
    pairs = _find_intersecting_pairs(
        *_add_bounding_boxes(zones, buffers), cell_size, clipped_shape
    )
    return pairs.withColumn(
        "polygons", F.expr("IF(inside, polygons, share.polygons)")
    ).drop("share")


def _add_bounding_boxes(
    zones: DataFrame, buffers: DataFrame
) -> tuple[DataFrame, DataFrame]:
    probes = buffers.withColumns(
        {"probe_box": shapes.ring_box("outline"), "outline": pack_ring("outline")}
    )
    return (
        zones
        if "zone_box" in zones.columns
        else zones.withColumn("zone_box", shapes.polygons_box())
    ), probes


def _add_zone_area(zones: DataFrame) -> DataFrame:
    return (
        zones
        if "zone_sqmeters" in zones.columns
        else zones.withColumn("zone_sqmeters", ellipsoid_area("polygons"))
    )


def _find_intersecting_pairs(
    zones: DataFrame,
    buffers: DataFrame,
    cell_size: float | None,
    clip_fn: Callable[[Column, Column], Column],
) -> DataFrame:
    """Return intersecting pairs with the result of `clip_fn` as `share`, which is null for zones well inside the buffer."""
    known_disjoint, known_inside = _classify_by_bounding_box()
    candidates = box_join(buffers, zones, cell_size).filter(~known_disjoint)
    return (
        _clip_unless(known_inside, candidates, clip_fn)
        .filter("share.meets IS NOT FALSE")
        .selectExpr(
            "*",
            "share.inside IS NOT FALSE AS inside",
            "coalesce(share.proportion, 1d) AS area_proportion",
        )
        .drop("outline", "probe_box", "zone_box")
    )


def _sum_by_lane(
    zones: DataFrame, buffers: DataFrame, value_cols: Sequence[str]
) -> DataFrame:
    """Return per-lane subtotals for each buffer that intersects a zone. Each shape is sent to Python once per lane."""
    passthrough_cols = buffers.drop("outline", "probe_box").columns

    def extract_geometry(
        table: pa.Table, geometry_col: str, side: str
    ) -> tuple[pa.Array, np.ndarray, np.ndarray]:
        boxes = table[f"{side}_box"].combine_chunks()
        bounds = np.array([boxes.field(bound).to_numpy() for bound in shapes.BOUNDS])
        return (
            table[geometry_col].combine_chunks(),
            bounds,
            table[f"{side}_starts"].to_numpy(),
        )

    def sum_lane(probes: pa.Table, candidates: pa.Table) -> pa.Table:
        zone_counts = np.zeros(len(probes), np.int64)
        sums = np.zeros((len(value_cols), len(probes)))
        if len(probes) and len(candidates):
            values = np.array([candidates[name].to_numpy() for name in value_cols])
            geometry_args = (
                *extract_geometry(probes, "outline", "probe"),
                *extract_geometry(candidates, "polygons", "zone"),
            )
            zone_counts, sums = sums_in_buffers(*geometry_args, values)
        return pa.table(
            [*probes.select(passthrough_cols).columns, zone_counts, *sums],
            [*passthrough_cols, "zones", *value_cols],
        ).filter(zone_counts > 0)

    zones = zones.select(
        "polygons",
        "zone_box",
        *(F.zeroifnull(name).cast("double").alias(name) for name in value_cols),
    )
    subtotals = buffers.select(
        *passthrough_cols,
        F.expr("0L AS zones"),
        *(F.lit(0.0).alias(name) for name in value_cols),
    )
    return join_by_lane(buffers, zones, sum_lane, subtotals.schema.toNullable())


def _classify_by_bounding_box() -> tuple[Column, Column]:
    """Classify most pairs as disjoint or inside by approximating the buffer as the ellipse inscribed in its bounding box.

    The tolerance accounts for the buffer's straight edges and for degrees of longitude narrowing towards the north.
    """
    centre = (f"((probe_box.{axis}min + probe_box.{axis}max) / 2)" for axis in "xy")
    radii = (f"((probe_box.{axis}max - probe_box.{axis}min) / 2)" for axis in "xy")
    min_distance, max_distance = shapes.box_distances("zone_box", *centre, *radii)
    tolerance = F.expr(
        "0.01d + (probe_box.ymax - probe_box.ymin) / (90 - probe_box.ymax)"
    )
    return min_distance > 1 + tolerance, max_distance < 1 - tolerance


def _clip_unless(
    skip_clip: Column, pairs: DataFrame, clip_fn: Callable[[Column, Column], Column]
) -> DataFrame:
    """Add `share`. Rows are queued while the Python UDF runs, and skipped rows only drop their geometry after a generator."""
    geometry = F.struct(
        F.col("polygons").alias("clipped"), F.col("outline").alias("window")
    )
    udf_input = pairs.select("*", F.inline_outer(F.when(~skip_clip, F.array(geometry))))
    return udf_input.withColumn(
        "share", clip_fn(F.col("clipped"), F.col("window"))
    ).drop("clipped", "window")
