"""Polygon overlay steps that run within a task: splitting, noding, labelling and dissolving.

Boundaries in real layers are often coincident or nearly so, which makes floating-point overlays produce
invalid rings. Vertices are therefore snapped to a fine grid, where all predicates are exact, and edges
are routed through every hot pixel they intersect (snap rounding; Hobby, 1999). Any two edges are then
identical or share at most an endpoint. Points are complex numbers with integer components, in grid units.
"""

import numpy as np

from halfmile.functions.sweeps import (
    candidate_edge_pairs,
    corners,
    concat_pairs,
    points_in_boxes,
    spans,
)
from halfmile.functions.vertices import Edges

# One grid unit is 0.015 mm.
GRID_UNITS_PER_METRE = 1 << 16


def snap_to_grid(edges: Edges) -> Edges:
    """Convert edges from metres to grid units, snapping each vertex to the nearest grid point."""
    return Edges(
        edges.row,
        np.rint(edges.start * GRID_UNITS_PER_METRE),
        np.rint(edges.end * GRID_UNITS_PER_METRE),
    )


def restore_from_grid(edges: Edges, original: Edges) -> Edges:
    """Convert edges back to metres, restoring the exact coordinates of vertices snapped from the row's `original`."""
    points = np.concatenate(
        [
            original.start,
            edges.start / GRID_UNITS_PER_METRE,
            edges.end / GRID_UNITS_PER_METRE,
        ]
    )
    row = np.concatenate([original.row, edges.row, edges.row])
    snapped = np.rint(points * GRID_UNITS_PER_METRE)
    _, first_idx, inverse = np.unique(
        row << 32 | np.unique_inverse(snapped)[1],
        return_index=True,
        return_inverse=True,
    )
    return Edges(
        edges.row, *np.split(points[first_idx[inverse]][len(original.row) :], 2)
    )


def split_into_cells(
    edges: Edges, origin: np.ndarray, width: int, cell_width: int
) -> tuple[Edges, np.ndarray, np.ndarray]:
    """Repeatedly bisect shapes into closed per-cell pieces. Each shape lies in the `width` square at its `origin`.

    Returns the edges of the pieces, and the source shape index and cell origin of each piece.
    """
    shape = np.arange(len(origin))
    while width > cell_width:
        width //= 2
        for _ in "xy":
            edges = _split_at_x(edges, origin.real + width)
            non_empty = np.bincount(edges.row, minlength=2 * len(origin)) > 0
            parent, east = np.divmod(np.flatnonzero(non_empty), 2)
            edges = _swap_edge_axes(
                edges._replace(row=(np.cumsum(non_empty) - 1)[edges.row])
            )
            shape = shape[parent]
            origin = _swap_point_axes(origin[parent] + east * width)
    return edges, shape, origin


def intersection_edges(
    edges: Edges, num_left_shapes: int | None
) -> tuple[np.ndarray, np.ndarray, Edges]:
    """Return the pairs of shapes that overlap with positive area, and the edges of each intersection.

    The first `num_left_shapes` shapes are paired with the rest. If it is None, all pairs are considered.
    """
    noded = _node_edges(edges.take(edges.start != edges.end))
    low, high, edge_to_segment = _deduplicate_segments(noded)
    segment, shape, on_left, on_right = _covering_shapes(
        noded, low, high, edge_to_segment
    )
    is_secondary = (
        on_left == on_right if num_left_shapes is None else shape >= num_left_shapes
    )
    order = np.argsort(2 * segment + is_secondary)
    sort_key = (2 * segment + is_secondary)[order]
    primary = np.flatnonzero(~is_secondary[order])
    first_match = (
        primary + 1
        if num_left_shapes is None
        else np.searchsorted(sort_key, sort_key[primary] + 1)
    )
    i, j = concat_pairs(
        spans(first_match, np.searchsorted(sort_key, sort_key[primary] + 2))
    )
    i, j = order[primary[i]], order[j]
    is_boundary = (on_left[i] & on_left[j]) != (on_right[i] & on_right[j])
    i, j = i[is_boundary], j[is_boundary]
    pairs, pair_idx = np.unique(
        np.minimum(shape[i], shape[j]) << 32 | np.maximum(shape[i], shape[j]),
        return_inverse=True,
    )
    forward = on_left[i] & on_left[j]
    low = low[segment[i]]
    high = high[segment[i]]
    return (
        pairs >> 32,
        pairs & 0xFFFFFFFF,
        Edges(pair_idx, np.where(forward, low, high), np.where(forward, high, low)),
    )


def resolve_overlaps(edges: Edges) -> Edges:
    """Return each shape's edges after assigning every overlapping area to the first shape that covers it."""
    noded = _node_edges(edges.take(edges.start != edges.end))
    low, high, edge_to_segment = _deduplicate_segments(noded)
    segment, shape, *covered = _covering_shapes(noded, low, high, edge_to_segment)
    no_owner = np.iinfo(np.int64).max
    left, right = owners = np.full((2, len(low)), no_owner)
    for owner, on_side in zip(owners, covered):
        np.minimum.at(owner, segment[on_side], shape[on_side])
    half_edges = Edges.of_all(Edges(left, low, high), Edges(right, high, low))
    return half_edges.take(np.tile(left != right, 2) & (half_edges.row != no_owner))


def union_edges(edges: Edges) -> Edges:
    """Return the edges of the union of all shapes, as row 0."""
    noded = _node_edges(edges.take(edges.start != edges.end))
    low, high, edge_to_segment = _deduplicate_segments(noded)
    segment, _, *covered = _covering_shapes(noded, low, high, edge_to_segment)
    left, right = (
        np.bincount(segment[on_side], minlength=len(low)) > 0 for on_side in covered
    )
    return _boundary_edges(np.zeros(len(low), np.int64), low, high, left, right)


def difference_edges(edges: Edges, num_left_shapes: int) -> Edges:
    """Return the edges of each of the first `num_left_shapes` shapes after subtracting all the remaining shapes."""
    noded = _node_edges(edges.take(edges.start != edges.end))
    low, high, edge_to_segment = _deduplicate_segments(noded)
    segment, shape, *covered = _covering_shapes(noded, low, high, edge_to_segment)
    left, right = (
        on_side & ~np.isin(segment, segment[on_side & (shape >= num_left_shapes)])
        for on_side in covered
    )
    return _boundary_edges(shape, low[segment], high[segment], left, right)


def even_odd_edges(edges: Edges) -> Edges:
    """Return the boundary edges of a single shape under the even-odd fill rule. Its rings may cross."""
    noded = _node_edges(edges.take(edges.start != edges.end))
    low, high, edge_to_segment = _deduplicate_segments(noded)
    segment, shape, left, right = _winding_numbers(noded, low, high, edge_to_segment)
    forward = left % 2 == 1
    low = low[segment]
    high = high[segment]
    return Edges(
        shape, np.where(forward, low, high), np.where(forward, high, low)
    ).take((left - right) % 2 == 1)


def dissolve_cell_borders(edges: Edges) -> Edges:
    """Merge each row's pieces from adjacent cells by cancelling the edges they share along cell borders."""
    for _ in "xy":
        is_vertical = edges.start.real == edges.end.real
        row = np.tile(edges.row, 2)
        point = np.concatenate([edges.start, edges.end])
        order = np.lexsort((point.imag, point.real, row))
        row = row[order]
        point = point[order]
        net_northward = np.cumsum(
            np.concatenate([is_vertical, -1 * is_vertical])[order]
        )
        idx = np.flatnonzero((net_northward[:-1] != 0) & (point[1:] != point[:-1]))
        remaining = Edges(
            row[idx],
            point[idx + (net_northward[idx] < 0)],
            point[idx + (net_northward[idx] > 0)],
        )
        edges = _swap_edge_axes(Edges.of_all(edges.take(~is_vertical), remaining))
    return edges


def _boundary_edges(
    row: np.ndarray,
    low: np.ndarray,
    high: np.ndarray,
    left: np.ndarray,
    right: np.ndarray,
) -> Edges:
    """Return the segments with the interior on exactly one side, oriented so that it is on the left."""
    return Edges(row, np.where(left, low, high), np.where(left, high, low)).take(
        left != right
    )


def _swap_point_axes(points: np.ndarray) -> np.ndarray:
    return 1j * np.conj(points)


def _swap_edge_axes(edges: Edges) -> Edges:
    """Swap x and y so that logic written for one axis can be reused for the other."""
    return Edges(edges.row, _swap_point_axes(edges.start), _swap_point_axes(edges.end))


def _split_at_x(edges: Edges, split_x: np.ndarray) -> Edges:
    """Split each row at its `split_x` into two closed shapes: rows `2 * row` (west) and `2 * row + 1` (east)."""
    row, start, end = edges
    start_east = start.real >= split_x[row]
    end_east = end.real >= split_x[row]

    def find_intersections(crosses: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        idx = np.flatnonzero(crosses)
        # Interpolate from the western endpoint so that a shared edge splits at the same point in every shape.
        west = np.minimum(start[idx], end[idx])
        east = np.maximum(start[idx], end[idx])
        x = split_x[row[idx]]
        y = np.rint(
            west.imag + (east - west).imag * ((x - west.real) / (east - west).real)
        )
        order = np.lexsort((y, row[idx]))
        return idx[order], (x + 1j * y)[order]

    (exit_idx, exits), (entry_idx, entries) = find_intersections(
        end_east & ~start_east
    ), find_intersections(start_east & ~end_east)
    clipped_end = end.copy()
    west_row = 2 * row[exit_idx]
    clipped_end[exit_idx], clipped_end[entry_idx] = exits, entries
    return Edges.of_all(
        Edges(2 * row + start_east, start, clipped_end),
        Edges(west_row + 1, exits, end[exit_idx]),
        Edges(west_row, entries, end[entry_idx]),
        Edges(west_row, exits, entries),
        Edges(west_row + 1, entries, exits),
    )


def _cross(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Return the cross product with an exact sign. For small results, int64 overflow in the two terms cancels out."""
    ax, ay, bx, by = (
        coord.astype(np.int64) for coord in (a.real, a.imag, b.real, b.imag)
    )
    approx = a.real * b.imag - a.imag * b.real
    return np.where(np.abs(approx) < 2.0**61, ax * by - ay * bx, approx)


def _deduplicate_segments(edges: Edges) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the low and high endpoints of each distinct segment, and the segment index of each edge."""
    endpoints = np.concatenate(
        [np.minimum(edges.start, edges.end), np.maximum(edges.start, edges.end)]
    )
    points, point_ids = np.unique(endpoints, return_inverse=True)
    low, high = point_ids.reshape(2, -1)
    segments, edge_to_segment = np.unique(low << 32 | high, return_inverse=True)
    return points[segments >> 32], points[segments & 0xFFFFFFFF], edge_to_segment


def _node_edges(edges: Edges) -> Edges:
    """Split each edge at every hot pixel (the grid square of a vertex or intersection) that it passes through."""
    low, high, edge_to_segment = _deduplicate_segments(edges)
    nodes = np.unique(np.concatenate([low, high, _snapped_intersections(low, high)]))
    delta = high - low

    def filter_hot_pixel_hits(
        segment: np.ndarray, node: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        direction = delta[segment]
        # Pixels are half-open, including only their west and south sides. The sign breaks ties at corners.
        intersects = np.abs(
            4 * _cross(direction, nodes[node] - low[segment]) + np.sign(direction.imag)
        ) < 2 * _manhattan(direction)
        return segment[intersects], node[intersects]

    segment, node = concat_pairs(
        filter_hot_pixel_hits(*pairs)
        for pairs in points_in_boxes(*corners(low, high), nodes)
    )
    order = np.lexsort((_manhattan(nodes[node] - low[segment]), segment))
    path = nodes[node[order]]
    offsets = np.searchsorted(segment[order], np.arange(len(low) + 1))
    edge, idx = concat_pairs(
        spans(offsets[edge_to_segment], offsets[edge_to_segment + 1] - 1)
    )
    forward = (edges.start < edges.end)[edge]
    return Edges(edges.row[edge], path[idx + ~forward], path[idx + forward])


def _manhattan(delta: np.ndarray) -> np.ndarray:
    return np.abs(delta.real) + np.abs(delta.imag)


def _snapped_intersections(low: np.ndarray, high: np.ndarray) -> np.ndarray:
    """Return the nearest grid point to each proper segment intersection, using arbitrary-precision integers."""
    delta = high - low

    def filter_crossing_pairs(
        i: np.ndarray, j: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        for _ in range(2):
            straddles = (
                _cross(delta[i], low[j] - low[i]) * _cross(delta[i], high[j] - low[i])
                < 0
            )
            i, j = j[straddles], i[straddles]
        return i, j

    i, j = concat_pairs(
        filter_crossing_pairs(*pairs)
        for pairs in candidate_edge_pairs(
            Edges(np.zeros(len(low), np.int64), low, high)
        )
    )
    vectors = (delta[i], delta[j], low[j] - low[i])
    ax, ay, bx, by, cx, cy = (
        coord.astype(np.int64).astype(object)
        for v in vectors
        for coord in (v.real, v.imag)
    )
    numerator = cx * by - cy * bx
    denominator = ax * by - ay * bx
    x, y = (
        ((2 * coord * numerator + denominator) // (2 * denominator)).astype(float)
        for coord in (ax, ay)
    )
    return low[i] + x + 1j * y


def _covering_shapes(
    noded: Edges, low: np.ndarray, high: np.ndarray, edge_to_segment: np.ndarray
) -> tuple[np.ndarray, ...]:
    """Return the (segment, shape) pairs where the shape covers either side, with left and right coverage flags."""
    segment, shape, left, right = _winding_numbers(noded, low, high, edge_to_segment)
    covered = (left > 0) | (right > 0)
    return segment[covered], shape[covered], left[covered] > 0, right[covered] > 0


def _winding_numbers(
    noded: Edges, low: np.ndarray, high: np.ndarray, edge_to_segment: np.ndarray
) -> tuple[np.ndarray, ...]:
    """Return (segment, shape) pairs for segments in a shape's bounding box, with left and right winding numbers.

    The right winding number is the sum of the directions of the shape's edges hit by a ray cast south from
    the segment's midpoint. Adding the shape's edges that coincide with the segment gives the left one.
    """
    num_shapes = noded.row.max(initial=-1) + 1
    midpoint = (low + high) / 2
    vertices = np.column_stack([noded.start.real, noded.start.imag])
    box_min = np.full((num_shapes, 2), np.inf)
    box_max = np.full((num_shapes, 2), -np.inf)
    np.minimum.at(box_min, noded.row, vertices)
    np.maximum.at(box_max, noded.row, vertices)
    shape, segment = concat_pairs(
        points_in_boxes(
            box_min.view(complex).ravel(), box_max.view(complex).ravel(), midpoint
        )
    )
    # The pairs are already sorted by shape, then by x.
    ray_keys = shape + 1j * midpoint.real[segment]
    direction = np.where(noded.start < noded.end, 1, -1)
    right = np.zeros(len(ray_keys), np.int64)
    for edge, ray in spans(
        *(
            np.searchsorted(ray_keys, noded.row + 1j * end.real[edge_to_segment])
            for end in (low, high)
        )
    ):
        candidate = edge_to_segment[edge]
        is_south = (
            _cross(
                high[candidate] - low[candidate],
                2 * (midpoint[segment[ray]] - low[candidate]),
            )
            > 0
        )
        np.add.at(right, ray[is_south], direction[edge[is_south]])
    pair_keys = shape << 32 | segment
    left = right.copy()
    key_order = np.argsort(pair_keys)
    np.add.at(
        left,
        key_order[
            np.searchsorted(
                pair_keys, noded.row << 32 | edge_to_segment, sorter=key_order
            )
        ],
        direction,
    )
    return segment, shape, left, right
