"""The bridge between geometry columns and NumPy, for arithmetic over whole Arrow batches.

Spark interprets lambdas over nested arrays one element at a time, which is several times slower
than NumPy for long formulas. Here a point is the complex number x + iy.
"""

from collections.abc import Callable, Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

POINT = "struct<x: double, y: double>"
RING = f"array<{POINT}>"
POLYGONS = f"array<array<{RING}>>"

# NumPy needs some tens of times the size of the shapes that it works on, and Spark's batches go by rows.
BYTES_AT_ONCE = 1 << 20


class Edges(NamedTuple):
    """Directed edges with their shape's interior on the left. `row` is the shape's batch row."""

    row: np.ndarray
    start: np.ndarray
    end: np.ndarray

    def take(self, which: np.ndarray) -> "Edges":
        return Edges(self.row[which], self.start[which], self.end[which])

    @staticmethod
    def of_all(*parts: "Edges") -> "Edges":
        return Edges(*(np.concatenate(column) for column in zip(*parts)))


def in_slices(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The same rows in the same order, as slices of at most `BYTES_AT_ONCE` or of a single row."""
    for batch in batches:
        if len(batch) <= 1 or batch.nbytes <= BYTES_AT_ONCE:
            yield batch
        else:
            yield from in_slices(
                [batch.slice(0, len(batch) // 2), batch.slice(len(batch) // 2)]
            )


def make_arrow_udf(
    function: Callable[..., pa.Array], returns: str
) -> Callable[..., Column]:
    """Wrap a function of Arrow arrays as a column function that is evaluated once per row.

    The function is pure. Declaring otherwise stops Spark from running it a second time inside
    every filter on its result. It gets a batch `in_slices`, so its memory does not grow with the batch.
    """

    def by_slice(*columns: pa.Array) -> pa.Array:
        batch = pa.record_batch(
            list(columns), names=[str(position) for position in range(len(columns))]
        )
        return pa.concat_arrays(
            [function(*rows.columns) for rows in in_slices([batch])]
        )

    by_slice.__name__ = function.__name__
    return F.arrow_udf(by_slice, returns).asNondeterministic()


def to_complex(points: pa.StructArray) -> np.ndarray:
    x, y = (points.field(axis).to_numpy(zero_copy_only=False) for axis in "xy")
    return np.column_stack([x, y]).view(complex).ravel()


def from_complex(points: np.ndarray, nulls: pa.Array | None = None) -> pa.StructArray:
    return pa.StructArray.from_arrays(
        [pa.array(points.real), pa.array(points.imag)], ["x", "y"], mask=nulls
    )


def list_lengths(lists: pa.ListArray) -> np.ndarray:
    return lists.value_lengths().fill_null(0).to_numpy()


def nest(
    values: pa.Array, sizes: np.ndarray | list[int], nulls: pa.Array | None = None
) -> pa.ListArray:
    """Cut `values` into consecutive lists of the given sizes."""
    offsets = np.concatenate([[0], np.cumsum(sizes)]).astype(np.int32)
    return pa.ListArray.from_arrays(pa.array(offsets), values, mask=nulls)


def unnest(lists: pa.ListArray) -> tuple[pa.Array, np.ndarray]:
    """All elements of the lists, and for each the position of its list."""
    return lists.flatten(), np.repeat(np.arange(len(lists)), list_lengths(lists))


def edges_of(shapes: pa.ListArray) -> Edges:
    """The edges of a batch of multipolygons, whichever way their rings were stored."""
    polygons, shape_of_polygon = unnest(shapes)
    rings, polygon_of_ring = unnest(polygons)
    vertices, ring_of_vertex = unnest(rings)
    points = to_complex(vertices)
    linked = np.flatnonzero(ring_of_vertex[:-1] == ring_of_vertex[1:])
    ring = ring_of_vertex[linked]
    start = points[linked]
    end = points[linked + 1]
    anticlockwise = (
        np.bincount(ring, (start.real - end.real) * (start.imag + end.imag), len(rings))
        > 0
    )
    is_shell = np.diff(polygon_of_ring, prepend=-1) != 0
    flip = (anticlockwise != is_shell)[ring]
    return Edges(
        shape_of_polygon[polygon_of_ring][ring],
        np.where(flip, end, start),
        np.where(flip, start, end),
    )
