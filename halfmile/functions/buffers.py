"""Spark SQL expressions for buffers, modelled as regular 32-gons in the UTM plane with a vertex due east."""

import math
from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F

MILE_M = 1609.344
HALF_MILE_M = MILE_M / 2
SIDES = 32
SIDE_ANGLE = 2 * math.pi / SIDES


def apothem(radius_m: float) -> float:
    """Return the distance from a buffer's centre to its sides."""
    return radius_m * math.cos(SIDE_ANGLE / 2)


def buffer_area(radius_m: float) -> float:
    return SIDES * radius_m**2 * math.sin(SIDE_ANGLE) / 2


def buffer_ring(centre: str, radius: str) -> Column:
    """Build the closed ring of the buffer around a point, ordered clockwise from due east."""
    unit_vertices = _unit_vectors(
        -SIDE_ANGLE * (vertex % SIDES) for vertex in range(SIDES + 1)
    )
    return F.expr(
        f"""transform({unit_vertices},
        unit -> struct({centre}.x + {radius} * unit.x AS x, {centre}.y + {radius} * unit.y AS y))"""
    )


def side_normals(num_sides: int = SIDES) -> str:
    """Return SQL for the array of outward unit normals of a buffer's sides, anticlockwise from due east."""
    return _unit_vectors(SIDE_ANGLE * (side + 0.5) for side in range(num_sides))


def side_distance(dx: str, dy: str) -> str:
    """Return SQL projecting an offset onto the facing side's normal. Values up to the apothem are in the buffer."""
    return f"sqrt({dx} * {dx} + {dy} * {dy}) * cos(pmod(atan2({dy}, {dx}), {SIDE_ANGLE}d) - {SIDE_ANGLE / 2}d)"


def shared_buffer_area(dx: str, dy: str, radius_m: float) -> Column:
    """Compute the intersection area of two equal-radius buffers offset by (dx, dy).

    The intersection is symmetric about the sites' midpoint, so it is summed as a triangle fan from there.
    Each side direction contributes two triangles, whose base is the part of that side inside the other buffer.
    """
    inradius = f"{apothem(radius_m)}d"
    half_side = f"{radius_m * math.sin(SIDE_ANGLE / 2)}d"
    offsets = f"""transform({side_normals(SIDES // 2)},
        n -> struct(abs(n.x * {dx} + n.y * {dy}) AS depth, abs(n.x * {dy} - n.y * {dx}) AS shift))"""
    # At this depth, the other buffer is bounded by the sides rotated by `angle` from this one.
    chord_distance = f"least(abs({inradius} - o.depth), {inradius})"
    angle = f"(greatest(rint(acos({chord_distance} / {radius_m}d) / {SIDE_ANGLE}d), 1) * {SIDE_ANGLE}d)"
    half_chord = f"({inradius} - {chord_distance} * cos({angle})) / sin({angle})"
    base = f"least(greatest({half_side} + {half_chord} - o.shift, 0), 2 * {half_side})"
    return F.expr(
        f"aggregate({offsets}, 0d, (area, o) -> area + {base} * greatest({inradius} - o.depth / 2, 0))"
    )


def _unit_vectors(angles: Iterable[float]) -> str:
    return (
        "array("
        + ", ".join(f"struct({math.cos(a)}d AS x, {math.sin(a)}d AS y)" for a in angles)
        + ")"
    )
