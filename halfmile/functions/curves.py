"""Hilbert curve sort keys, for clustering spatially close rows together on disk."""

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

from halfmile.functions.vertices import make_arrow_udf

# The curve covers a 512-degree square at about two-metre resolution, so each one-degree cell is a contiguous key range.
_EXTENT_DEGREES = 512
_BITS = 25


def hilbert_key(bbox: str) -> Column:
    """Return the global Hilbert index of the centre of a bounding box in degrees. A null box maps to 0."""

    def curve_position(x: pa.Array, y: pa.Array) -> pa.Array:
        return pa.array(hilbert_distances(x.to_numpy(), y.to_numpy(), _BITS))

    midpoints = (f"({bbox}.{axis}min + {bbox}.{axis}max) / 2" for axis in "xy")
    grid_coords = (
        F.expr(f"nvl(floor(({mid} / {_EXTENT_DEGREES} + 0.5d) * {1 << _BITS}), 0)")
        for mid in midpoints
    )
    return make_arrow_udf(curve_position, "bigint")(*grid_coords)


def hilbert_distances(x: np.ndarray, y: np.ndarray, bits: int) -> np.ndarray:
    """Return each cell's distance along the Hilbert curve of a square grid `2 ** bits` cells wide."""
    distance = np.zeros(len(x), np.int64)
    for bit in reversed(range(bits)):
        east, north = (x >> bit) & 1, (y >> bit) & 1
        distance = 4 * distance + ((3 * east) ^ north)
        # In the two southern quadrants, the curve is reflected across a diagonal.
        x, y = np.where(north, x, y ^ -east), np.where(north, y, x ^ -east)
    return distance
