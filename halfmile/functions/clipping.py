"""Clip zones to site buffers in longitude and latitude, processing (zone, buffer) pairs in batches.

Buffers are convex, so a zone is clipped against each side's half-plane in turn. Each pass drops the edges
outside the half-plane and closes the gaps along the clip line. Concave zones, zones with holes and multipart
zones need no special handling, and the remaining edges are exactly the boundary of the intersection.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

from halfmile.functions.geodesy import enclosed_areas
from halfmile.functions.outlines import build_polygons
from halfmile.functions.sweeps import spans
from halfmile.functions.vertices import (
    POLYGONS,
    Edges,
    make_arrow_udf,
    edges_of,
    list_lengths,
)

# A vertex within this many degrees (about 0.1 micrometres) of a side is treated as lying on it.
_BOUNDARY_TOLERANCE = 1e-12
_OVERLAP_SCHEMA = "meets: boolean, inside: boolean, proportion: double"


def pack_ring(ring: str) -> Column:
    """Pack a buffer's closed, clockwise ring into two flat arrays, which transfer to Python ten times as fast."""
    return F.expr(f"struct({ring}.x AS x, {ring}.y AS y)")


def clipped_share(
    polygons: Column, outline: Column, zone_area: Column | None = None
) -> Column:
    """Compute the overlap between a zone and a buffer outline produced by `pack_ring`.

    Returns a struct of `meets` (they intersect), `inside` (the buffer covers the zone) and `proportion`
    (the fraction of the zone's ellipsoidal area in the buffer), or null if both inputs are null. Pass a
    precomputed `zone_area` to avoid recalculating it.
    """

    def compute_overlap(
        zones: pa.Array, outlines: pa.Array, areas: pa.Array
    ) -> pa.Array:
        zone_edges = edges_of(zones)
        clipped, was_clipped, _ = _clip(
            zone_edges, outlines, margin=-_BOUNDARY_TOLERANCE
        )
        areas = (
            enclosed_areas(zone_edges, len(zones))
            if areas.null_count
            else areas.to_numpy()
        )
        columns = [
            _has_edges(clipped, len(zones)),
            ~was_clipped,
            _proportions(clipped, areas, was_clipped),
        ]
        return pa.StructArray.from_arrays(
            columns, ["meets", "inside", "proportion"], mask=zones.is_null()
        )

    return make_arrow_udf(compute_overlap, f"struct<{_OVERLAP_SCHEMA}>")(
        polygons, outline, F.lit(zone_area).cast("double")
    )


def clipped_shape(polygons: Column, outline: Column) -> Column:
    """Like `clipped_share`, but also return the intersection as valid `polygons` (none if the shapes only touch)."""

    def compute_intersection(zones: pa.Array, outlines: pa.Array) -> pa.Array:
        zone_edges, rows = edges_of(zones), len(zones)
        clipped, was_clipped, on_boundary = _clip(
            zone_edges, outlines, margin=_BOUNDARY_TOLERANCE
        )
        intersects = _has_edges(clipped, rows)
        inside = ~was_clipped
        proportion = _proportions(
            clipped, enclosed_areas(zone_edges, rows), was_clipped
        )
        if on_boundary.any():
            # The geometry excludes boundary contact, but touching counts as intersecting. Re-clip these few pairs.
            reclipped, was_reclipped, _ = _clip(
                edges_of(zones.filter(on_boundary)),
                outlines.filter(on_boundary),
                -_BOUNDARY_TOLERANCE,
            )
            intersects[on_boundary], inside[on_boundary] = (
                _has_edges(reclipped, on_boundary.sum()),
                ~was_reclipped,
            )
        columns = [intersects, inside, proportion, build_polygons(clipped, rows)]
        return pa.StructArray.from_arrays(
            columns, ["meets", "inside", "proportion", "polygons"], mask=zones.is_null()
        )

    return make_arrow_udf(
        compute_intersection, f"struct<{_OVERLAP_SCHEMA}, polygons: {POLYGONS}>"
    )(polygons, outline)


def clip_pairs(
    edges: Edges,
    areas: np.ndarray,
    outlines: pa.StructArray,
    zone: np.ndarray,
    buffer: np.ndarray,
) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Clip the given row pairs of `edges` and `outlines`, yielding batches of intersecting pairs and proportions."""
    for pair, edge in spans(*np.searchsorted(edges.row, [zone, zone + 1])):
        batch = slice(pair[0], pair[-1] + 1)
        zone_edges = Edges(pair - pair[0], edges.start[edge], edges.end[edge])
        clipped, was_clipped, _ = _clip(
            zone_edges, outlines.take(buffer[batch]), margin=-_BOUNDARY_TOLERANCE
        )
        intersects = _has_edges(clipped, len(was_clipped))
        yield zone[batch][intersects], buffer[batch][intersects], _proportions(
            clipped, areas[zone[batch]], was_clipped
        )[intersects]


def _has_edges(edges: Edges, rows: int) -> np.ndarray:
    return np.bincount(edges.row, minlength=rows) > 0


def _proportions(
    clipped: Edges, zone_areas: np.ndarray, was_clipped: np.ndarray
) -> np.ndarray:
    rows = len(zone_areas)
    return np.divide(
        np.abs(enclosed_areas(clipped, rows)),
        zone_areas,
        out=np.ones(rows),
        where=was_clipped,
    )


def _clip(
    edges: Edges, outlines: pa.StructArray, margin: float
) -> tuple[Edges, np.ndarray, np.ndarray]:
    """Return the edges more than `margin` inside each outline, and masks of rows clipped or with a vertex on it."""
    was_clipped, on_boundary = np.zeros((2, len(outlines)), bool)
    if not len(edges.row):
        return edges, was_clipped, on_boundary
    sides = _candidate_sides(edges, outlines)
    direction = (sides.end - sides.start) / np.abs(sides.end - sides.start)
    side_count = np.bincount(sides.row, minlength=len(outlines))
    first_side = np.cumsum(side_count) - side_count
    finished = []
    for step in range(side_count.max()):
        pending = side_count[edges.row] > step
        finished.append(edges.take(~pending))
        edges = edges.take(pending)
        side = first_side[edges.row] + step
        edges, clipped_rows, boundary_rows = _clip_to_half_plane(
            edges, sides.start[side], direction[side], margin
        )
        was_clipped[clipped_rows] = on_boundary[boundary_rows] = True
    return Edges.of_all(*finished, edges), was_clipped, on_boundary


def _candidate_sides(edges: Edges, outlines: pa.StructArray) -> Edges:
    """Return the sides of each outline that the zone's bounding box extends beyond, oriented anticlockwise."""
    x, y = outlines.flatten()
    rows = np.flatnonzero(list_lengths(x))
    vertices = (x.flatten().to_numpy() + 1j * y.flatten().to_numpy()).reshape(
        len(rows), -1
    )
    start, end = vertices[:, 1:], vertices[:, :-1]
    first_edge = np.searchsorted(edges.row, rows)
    axes = (edges.start.real, edges.start.imag)
    west, south = (np.minimum.reduceat(axis, first_edge)[:, None] for axis in axes)
    east, north = (np.maximum.reduceat(axis, first_edge)[:, None] for axis in axes)
    dx = end.real - start.real
    dy = end.imag - start.imag
    far_x = np.where(dy > 0, east, west)
    far_y = np.where(dx > 0, south, north)
    is_candidate = dx * (far_y - start.imag) < dy * (far_x - start.real)
    return Edges(
        rows[np.nonzero(is_candidate)[0]], start[is_candidate], end[is_candidate]
    )


def _clip_to_half_plane(
    edges: Edges, origin: np.ndarray, direction: np.ndarray, margin: float
) -> tuple[Edges, np.ndarray, np.ndarray]:
    """Clip each shape to its half-plane, then connect each exit point to the next entry point on the clip line."""
    start_distance, end_distance = (
        direction.real * (point.imag - origin.imag)
        - direction.imag * (point.real - origin.real)
        for point in (edges.start, edges.end)
    )
    start_inside = start_distance > margin
    end_inside = end_distance > margin

    def find_intersections(crosses: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        idx = np.flatnonzero(crosses)
        fraction = np.clip(
            start_distance[idx] / (start_distance[idx] - end_distance[idx]), 0, 1
        )
        point = edges.start[idx] + fraction * (edges.end[idx] - edges.start[idx])
        order = np.lexsort(
            (((point - origin[idx]) / direction[idx]).real, edges.row[idx])
        )
        return idx[order], point[order]

    exit_idx, exits = find_intersections(start_inside & ~end_inside)
    entry_idx, entries = find_intersections(end_inside & ~start_inside)
    edges.end[exit_idx], edges.start[entry_idx] = exits, entries
    closed = Edges.of_all(
        edges.take(start_inside | end_inside),
        Edges(edges.row[exit_idx], exits, entries),
    )
    return (
        closed,
        edges.row[~start_inside],
        edges.row[np.abs(start_distance) <= _BOUNDARY_TOLERANCE],
    )
