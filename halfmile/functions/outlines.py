"""Assemble unordered boundary edges into valid polygons."""

import cmath
from collections import defaultdict
from collections.abc import Iterator
from itertools import groupby
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column

from halfmile.functions.vertices import (
    POLYGONS,
    Edges,
    make_arrow_udf,
    from_complex,
    nest,
    to_complex,
    unnest,
)


class _Rings(NamedTuple):
    """Closed rings: each ring's batch `row` and vertex count (`size`), and their concatenated `points`."""

    row: np.ndarray
    size: np.ndarray
    points: np.ndarray


def polygonize(edges: Column | str) -> Column:
    """Build polygons from an array of directed edges (`start`, `end`) with the interior on their left."""

    def link(edge_lists: pa.Array) -> pa.Array:
        flat, row = unnest(edge_lists)
        return build_polygons(
            Edges(row, to_complex(flat.field("start")), to_complex(flat.field("end"))),
            len(edge_lists),
        )

    return make_arrow_udf(link, POLYGONS)(edges)


def build_polygons(edges: Edges, num_rows: int) -> pa.ListArray:
    """Build one multipolygon per row. It is empty if the row's edges enclose no area."""
    edges = edges.take(edges.start != edges.end)
    edges = edges.take(_argsort_by_row_and_point(edges.start, edges.row))
    # If no two edges share a start vertex, the k-th edge sorted by end precedes the k-th edge sorted by start.
    predecessor = _argsort_by_row_and_point(edges.end, edges.row)
    irregular = edges.end[predecessor] != edges.start
    irregular[1:] |= (edges.row[1:] == edges.row[:-1]) & (
        edges.start[1:] == edges.start[:-1]
    )
    touching = np.isin(edges.row, edges.row[irregular])
    new_index = np.cumsum(~touching) - 1
    disjoint_rings = _trace_disjoint_rings(
        edges.take(~touching), new_index[predecessor[~touching]]
    )
    return _assign_holes_to_shells(
        _Rings(
            *map(
                np.concatenate,
                zip(disjoint_rings, _trace_touching_rings(edges.take(touching))),
            )
        ),
        num_rows,
    )


def _argsort_by_row_and_point(points: np.ndarray, row: np.ndarray) -> np.ndarray:
    return np.lexsort((points.imag, points.real, row))


def _trace_disjoint_rings(edges: Edges, predecessor: np.ndarray) -> _Rings:
    """Find all edge cycles by vectorised pointer doubling, given each edge's `predecessor`."""
    head = np.arange(len(predecessor))
    rank = np.zeros(len(predecessor), np.int64)
    stride = 1
    while (is_lower := head[predecessor] < head).any():
        head = np.where(is_lower, head[predecessor], head)
        rank = np.where(is_lower, rank[predecessor] + stride, rank)
        predecessor = predecessor[predecessor]
        stride = 2 * stride
    heads, sizes = np.unique(head, return_counts=True)
    points = np.insert(
        edges.start[np.lexsort((rank, head))], np.cumsum(sizes), edges.start[heads]
    )
    return _Rings(edges.row[heads], sizes + 1, points)


def _trace_touching_rings(edges: Edges) -> _Rings:
    """Trace rings edge by edge for the rare shapes that self-touch at a vertex."""
    edges_by_row = groupby(
        zip(*(column.tolist() for column in edges)), key=lambda edge: edge[0]
    )
    rings = [
        (row, ring)
        for row, row_edges in edges_by_row
        for ring in _walk_rings([edge[1:] for edge in row_edges])
    ]
    rows, sizes = (
        np.array([(row, len(ring)) for row, ring in rings], np.int64).reshape(-1, 2).T
    )
    return _Rings(
        rows, sizes, np.array([point for _, ring in rings for point in ring], complex)
    )


def _assign_holes_to_shells(rings: _Rings, num_rows: int) -> pa.ListArray:
    """Treat anticlockwise rings as shells and assign each clockwise ring as a hole of its smallest enclosing shell."""
    points = rings.points
    offsets = np.cumsum(rings.size) - rings.size
    ring_ids = np.repeat(np.arange(len(offsets)), rings.size)
    height = points.imag - points.imag[offsets][ring_ids]
    area_terms = (points.real[:-1] - points.real[1:]) * (height[:-1] + height[1:])
    area = np.bincount(ring_ids[:-1], area_terms, len(offsets))
    area_order = np.lexsort((area, rings.row))
    shells = area_order[area[area_order] > 0]
    shell_rows = rings.row[shells]
    polygon_ids = np.full(len(offsets), -1)
    polygon_ids[shells] = np.arange(len(shells))
    coords = np.column_stack([points.real, points.imag])
    bbox_min, bbox_max = (
        ufunc.reduceat(coords, offsets)[shells] for ufunc in (np.minimum, np.maximum)
    )
    for hole in np.flatnonzero(area < 0):
        midpoint = coords[offsets[hole] : offsets[hole] + 2].mean(0)
        candidates = np.arange(
            *np.searchsorted(shell_rows, [rings.row[hole], rings.row[hole] + 1])
        )
        candidates = candidates[
            (
                (bbox_min[candidates] <= midpoint) & (midpoint <= bbox_max[candidates])
            ).all(1)
        ]
        outlines = (
            (k, points[offsets[shells[k]] :][: rings.size[shells[k]]])
            for k in candidates
        )
        polygon_ids[hole] = next(
            (
                k
                for k, ring in outlines
                if len(candidates) == 1 or _ring_contains(ring, complex(*midpoint))
            ),
            -1,
        )
    order = area_order[np.lexsort((area[area_order] < 0, polygon_ids[area_order]))]
    order = order[polygon_ids[order] >= 0]
    polygons = nest(
        nest(from_complex(points), rings.size).take(order),
        np.bincount(polygon_ids[order]),
    )
    return nest(polygons, np.bincount(shell_rows, minlength=num_rows))


def _walk_rings(edges: list[tuple[complex, complex]]) -> Iterator[list[complex]]:
    """Traverse the edges, taking the leftmost turn where rings touch, and yield a ring at each revisited vertex."""
    successors = defaultdict(list)
    for start, end in edges:
        successors[start].append(end)
    unvisited = set(edges)
    for start, end in edges:
        path = {start: None}
        while (start, end) in unvisited:
            unvisited.remove((start, end))
            if end in path:
                ring = [end]
                while end in path:
                    ring.append(path.popitem()[0])
                yield ring[::-1]
            path[end] = None
            start, end = end, _leftmost_turn(start, end, successors[end])


def _leftmost_turn(start: complex, end: complex, candidates: list[complex]) -> complex:
    if len(candidates) == 1:
        return candidates[0]
    return max(candidates, key=lambda point: cmath.phase((point - end) / (end - start)))


def _ring_contains(ring: np.ndarray, point: complex) -> bool:
    spans_y = (ring.imag[:-1] > point.imag) != (ring.imag[1:] > point.imag)
    a, b = ring[:-1][spans_y], ring[1:][spans_y]
    return (
        np.count_nonzero(
            point.real < a.real + (point.imag - a.imag) * (b - a).real / (b - a).imag
        )
        % 2
        == 1
    )
