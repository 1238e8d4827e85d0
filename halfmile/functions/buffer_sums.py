"""Aggregate zone values per buffer within a task, without materializing a row for each (zone, buffer) pair.

Nearby zones are grouped into spatial index nodes. A node fully inside a buffer contributes its precomputed sums.
Only nodes on the buffer's boundary are expanded, and only zones whose bounding boxes cross it are clipped.
Bounding boxes are arrays whose first axis holds `xmin`, `ymin`, `xmax` and `ymax`.
"""

import math

import numpy as np
import pyarrow as pa

from halfmile.functions.clipping import clip_pairs
from halfmile.functions.geodesy import enclosed_areas
from halfmile.functions.sweeps import Pairs, spans
from halfmile.functions.vertices import edges_of

_ZONES_PER_NODE = 16
_NODE_PAIR_BATCH_SIZE = 1 << 16
_BOUNDARY_PAIR_BATCH_SIZE = 1 << 11
# Bounding boxes within this many degrees (about 0.1 mm) of a side fall back to exact clipping.
_TOLERANCE = 1e-9


def sums_in_buffers(
    outlines: pa.StructArray,
    buffer_boxes: np.ndarray,
    buffer_start_flags: np.ndarray,
    polygons: pa.ListArray,
    zone_boxes: np.ndarray,
    zone_start_flags: np.ndarray,
    values: np.ndarray,
) -> tuple[np.ndarray, np.ndarray]:
    """Return each buffer's count of intersecting zones and its area-weighted sum of each row of `values`.

    To avoid double counting, a pair counts only if its overlap starts in this cell: its ORed flags have both bits set.
    """
    order = _sort_tile_order(zone_boxes)
    node_offsets = np.arange(0, len(polygons), _ZONES_PER_NODE)
    node_sizes = np.diff(node_offsets, append=len(polygons))
    low = zone_boxes[:2, order]
    high = zone_boxes[2:, order]
    node_boxes = np.vstack(
        [
            np.minimum.reduceat(low, node_offsets, 1),
            np.maximum.reduceat(high, node_offsets, 1),
        ]
    )
    node_start_flags = np.bitwise_and.reduceat(zone_start_flags[order], node_offsets)
    node_values = np.add.reduceat(values[:, order], node_offsets, 1)
    edges = edges_of(polygons)
    sides = _side_coefficients(outlines)
    areas = enclosed_areas(edges, len(polygons))
    sums = np.zeros((1 + len(values), len(outlines)))

    def accumulate(
        buffer: np.ndarray,
        contributions: np.ndarray,
        zone_counts: np.ndarray | None = None,
    ) -> None:
        for acc, weights in zip(sums, [zone_counts, *contributions]):
            acc += np.bincount(buffer, weights, len(outlines))

    def accumulate_zones(buffer: np.ndarray, zone: np.ndarray) -> None:
        excluded, inside = _classify_by_ellipse(
            buffer_boxes.take(buffer, 1), zone_boxes.take(zone, 1)
        )
        excluded |= (buffer_start_flags[buffer] | zone_start_flags[zone]) != 3
        boundary_idx = np.flatnonzero(~excluded & ~inside)
        for batch in np.array_split(
            boundary_idx, 1 + len(boundary_idx) // _BOUNDARY_PAIR_BATCH_SIZE
        ):
            excluded[batch], inside[batch] = _classify_by_sides(
                sides.take(buffer[batch], 1), zone_boxes.take(zone[batch], 1)
            )
        contained = ~excluded & inside
        needs_clipping = ~excluded & ~inside
        accumulate(buffer[contained], values.take(zone[contained], 1))
        for matched_zone, matched_buffer, proportion in clip_pairs(
            edges, areas, outlines, zone[needs_clipping], buffer[needs_clipping]
        ):
            accumulate(matched_buffer, values.take(matched_zone, 1) * proportion)

    for batch in np.array_split(
        np.arange(len(outlines)),
        1 + len(outlines) * len(node_offsets) // _NODE_PAIR_BATCH_SIZE,
    ):
        disjoint, inside = _classify_by_ellipse(
            buffer_boxes[:, batch, None], node_boxes[:, None]
        )
        inside &= (buffer_start_flags[batch, None] | node_start_flags) == 3
        buffer, node = np.nonzero(inside)
        accumulate(batch[buffer], node_values.take(node, 1), node_sizes[node])
        buffer, node = np.nonzero(~disjoint & ~inside)
        for pair, member in spans(
            node_offsets[node], node_offsets[node] + node_sizes[node]
        ):
            accumulate_zones(batch[buffer][pair], order[member])
    return sums[0].astype(np.int64), sums[1:]


def _sort_tile_order(boxes: np.ndarray) -> np.ndarray:
    """Return the Sort-Tile-Recursive order that keeps nodes compact: west-to-east strips, each south to north."""
    x, y = boxes[:2] + boxes[2:]
    zones_per_strip = _ZONES_PER_NODE * math.ceil(math.sqrt(len(x) / _ZONES_PER_NODE))
    return np.lexsort((y, np.argsort(np.argsort(x)) // zones_per_strip))


def _classify_by_ellipse(buffer_boxes: np.ndarray, boxes: np.ndarray) -> Pairs:
    """Return conservative (disjoint, inside) masks, approximating each buffer by the ellipse inscribed in its box."""
    centre = (buffer_boxes[:2] + buffer_boxes[2:]) / 2
    radius = (buffer_boxes[2:] - buffer_boxes[:2]) / 2
    low_offset = (boxes[:2] - centre) / radius
    high_offset = (centre - boxes[2:]) / radius
    nearest = np.maximum(np.maximum(low_offset, high_offset), 0)
    farthest = np.minimum(low_offset, high_offset)
    margin = 0.01 + 2 * radius[1] / (90 - buffer_boxes[3])
    return (
        np.sqrt((nearest**2).sum(0)) > 1 + margin,
        np.sqrt((farthest**2).sum(0)) < 1 - margin,
    )


def _side_coefficients(outlines: pa.StructArray) -> np.ndarray:
    """Return a, b and c for each outline side, where ax + by + c is a point's signed distance (positive inside)."""
    x, y = (
        axis.flatten().to_numpy().reshape(len(outlines), -1)
        for axis in outlines.flatten()
    )
    a, b = np.array([np.diff(y), -np.diff(x)]) / np.hypot(np.diff(x), np.diff(y))
    return np.array([a, b, -a * x[:, 1:] - b * y[:, 1:]])


def _classify_by_sides(sides: np.ndarray, boxes: np.ndarray) -> Pairs:
    """Return masks for the boxes entirely outside any side of their buffer, and for those inside all sides."""
    (a, b, c), low, high = sides, boxes[:2, :, None], boxes[2:, :, None]
    (x, y), (half_width, half_height) = (low + high) / 2, (high - low) / 2 + _TOLERANCE
    distance = a * x + b * y + c
    projected_radius = np.abs(a) * half_width + np.abs(b) * half_height
    return (distance < -projected_radius).any(1), (distance > projected_radius).all(1)
