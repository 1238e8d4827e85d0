"""NumPy plane sweeps that find nearby edges in bounded memory, without comparing all pairs.

NumPy orders complex numbers by their real part first, so `group + 1j * x` sorts by group and then by x.
"""

from collections.abc import Iterable, Iterator
from itertools import pairwise

import numpy as np

from halfmile.functions.vertices import Edges

Pairs = tuple[np.ndarray, np.ndarray]
_PAIR_BATCH_SIZE = 1 << 18


def spans(starts: np.ndarray, ends: np.ndarray) -> Iterator[Pairs]:
    """Yield all index pairs (i, j) with `starts[i] <= j < ends[i]`, in batches."""
    counts = np.maximum(ends - starts, 0)
    offsets = np.cumsum(counts) - counts
    for start, stop in pairwise(
        [*np.flatnonzero(np.diff(offsets // _PAIR_BATCH_SIZE, prepend=-1)), len(counts)]
    ):
        i = np.repeat(np.arange(start, stop), counts[start:stop])
        yield i, (starts - offsets)[i] + offsets[start] + np.arange(len(i))


def concat_pairs(batches: Iterable[Pairs]) -> Pairs:
    empty = np.zeros(0, np.int64)
    return tuple(map(np.concatenate, zip((empty, empty), *batches)))


def corners(start: np.ndarray, end: np.ndarray) -> Pairs:
    """Return the south-west and north-east corners of each edge's bounding box."""
    return tuple(
        ufunc(start.real, end.real) + 1j * ufunc(start.imag, end.imag)
        for ufunc in (np.minimum, np.maximum)
    )


def candidate_edge_pairs(edges: Edges) -> Iterator[Pairs]:
    """Yield the unordered pairs of edges in the same row whose bounding boxes intersect."""
    bbox_min, bbox_max = corners(edges.start, edges.end)
    order = np.argsort(edges.row + 1j * bbox_min.real)
    row = edges.row[order]
    bbox_min = bbox_min[order]
    bbox_max = bbox_max[order]
    south = bbox_min.imag.copy()
    north = bbox_max.imag.copy()
    sweep_ends = np.searchsorted(
        row + 1j * bbox_min.real, row + 1j * bbox_max.real, "right"
    )
    for i, j in spans(np.arange(len(order)) + 1, sweep_ends):
        overlaps = (south[i] <= north[j]) & (south[j] <= north[i])
        yield order[i[overlaps]], order[j[overlaps]]


def points_in_boxes(
    bbox_min: np.ndarray, bbox_max: np.ndarray, points: np.ndarray
) -> Iterator[Pairs]:
    """Yield (box, point) index pairs for points inside or on the boundary of each box, given by its `corners`."""
    order = np.argsort(points.real)
    x, y = points.real[order], points.imag[order]
    for box, point in spans(
        np.searchsorted(x, bbox_min.real), np.searchsorted(x, bbox_max.real, "right")
    ):
        inside = (bbox_min.imag[box] <= y[point]) & (y[point] <= bbox_max.imag[box])
        yield box[inside], order[point[inside]]


def find_proper_crossings(edges: Edges, tolerance: float) -> Iterator[Pairs]:
    """Yield the row and point of each crossing where every endpoint is over `tolerance` from the other edge's line."""
    edges = edges.take(edges.start != edges.end)
    start, end = edges.start, edges.end
    inverse_rotation = np.conj(end - start) / np.abs(end - start)

    def straddles(
        edge: np.ndarray, line: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        d_start, d_end = (
            ((point[edge] - start[line]) * inverse_rotation[line]).imag
            for point in (start, end)
        )
        return (
            (d_start * d_end < 0)
            & (np.minimum(np.abs(d_start), np.abs(d_end)) > tolerance),
            d_start,
            d_end,
        )

    for pair in candidate_edge_pairs(edges):
        i, j = np.minimum(*pair), np.maximum(*pair)
        crosses, d_start, d_end = straddles(i, j)
        crosses &= straddles(j, i)[0]
        i = i[crosses]
        fraction = d_start[crosses] / (d_start - d_end)[crosses]
        yield edges.row[i], start[i] + fraction * (end[i] - start[i])
