"""Spark SQL expression builders that split a square tile among a few sites' buffers.

Each row must have a `half` column holding half the tile's width. Sites (`site_id`, `x`, `y`) and all
results are relative to the tile's centre. A tile part is a convex polygon, stored as an unclosed,
anticlockwise array of vertices. A half-plane (`x`, `y`, `bound`) contains the points p for which
x * p.x + y * p.y <= bound.
"""

import math

from halfmile.functions import buffers
from halfmile.functions.shapes import ring_area
from halfmile.functions.vertices import RING

_WHOLE_TILE = """array(struct(-half AS x, -half AS y), struct(half AS x, -half AS y),
    struct(half AS x, half AS y), struct(-half AS x, half AS y))"""


def crossing_sides(site: str, radius_m: float) -> str:
    """Return SQL for the outward normals of the site's buffer sides that exclude part of the tile."""
    return f"filter({buffers.side_normals()}, n -> half * (abs(n.x) + abs(n.y)) > {_half_plane_bound(site, 'n', radius_m)})"


def catchment_part(site: str, neighbours: str, radius_m: float) -> str:
    """Return SQL that clips the tile to a site's buffer and to its Voronoi cell among `neighbours`."""
    bisectors = f"""transform(filter({neighbours}, rival -> rival.site_id != {site}.site_id), rival -> struct(
        rival.x - {site}.x AS x, rival.y - {site}.y AS y,
        ((rival.x - {site}.x) * (rival.x + {site}.x) + (rival.y - {site}.y) * (rival.y + {site}.y)) / 2 AS bound))"""
    sides = f"transform({crossing_sides(site, radius_m)}, n -> {_half_plane(site, 'n', radius_m)})"
    return _clip(_WHOLE_TILE, f"concat({bisectors}, {sides})")


def covered_parts(sites: str, radius_m: float) -> str:
    """Return SQL for an array of non-overlapping parts that form the union of the sites' buffers within the tile.

    Each buffer in turn is intersected with the uncovered area. The remainder is split into wedges
    to keep every part convex: each wedge lies outside one buffer side but inside the previous one.
    """
    cos = math.cos(buffers.SIDE_ANGLE)
    sin = math.sin(buffers.SIDE_ANGLE)
    prev_normal = (
        f"struct({cos}d * n.x + {sin}d * n.y AS x, {cos}d * n.y - {sin}d * n.x AS y)"
    )
    outer_half_plane = f"struct(-n.x AS x, -n.y AS y, -{_half_plane_bound('site', 'n', radius_m)} AS bound)"
    sides_by_site = f"""transform({sites}, site -> transform({crossing_sides("site", radius_m)}, n -> struct(
        {_half_plane("site", "n", radius_m)} AS inside,
        array({outer_half_plane}, {_half_plane("site", prev_normal, radius_m)}) AS wedge)))"""
    clipped_parts = f"transform(ground.open, part -> struct(part AS whole, {_clip('part', 'sides.inside')} AS taken))"
    wedges = f"filter(transform(sides.wedge, wedge -> {_clip('cut.whole', 'wedge')}), part -> {_has_area('part')})"
    next_state = f"""aggregate({clipped_parts}, {_coverage_state("ground.covered", "array()")}, (next, cut) -> IF(
        {_has_area("cut.taken")},
        {_coverage_state("array_append(next.covered, cut.taken)", f"concat(next.open, {wedges})")},
        {_coverage_state("next.covered", "array_append(next.open, cut.whole)")}))"""
    initial_state = _coverage_state("array()", f"array({_WHOLE_TILE})")
    return f"aggregate({sides_by_site}, {initial_state}, (ground, sides) -> {next_state}, ground -> ground.covered)"


def _coverage_state(covered: str, uncovered: str) -> str:
    return f"struct(cast({covered} AS array<{RING}>) AS covered, cast({uncovered} AS array<{RING}>) AS open)"


def _has_area(part: str) -> str:
    return f"size({part}) > 2 AND {ring_area(f'concat({part}, slice({part}, 1, 1))')} > 1e-9"


def _half_plane_bound(site: str, normal: str, radius_m: float) -> str:
    return f"({normal}.x * {site}.x + {normal}.y * {site}.y + {buffers.apothem(radius_m)}d)"


def _half_plane(site: str, normal: str, radius_m: float) -> str:
    return f"struct({normal}.x AS x, {normal}.y AS y, {_half_plane_bound(site, normal, radius_m)} AS bound)"


def _clip(part: str, half_planes: str) -> str:
    """Return SQL that clips a part to all the half-planes (Sutherland and Hodgman, CACM 1974)."""
    a_out, b_out = (f"(plane.x * {p}.x + plane.y * {p}.y - plane.bound)" for p in "ab")
    crossing = ", ".join(
        f"a.{axis} + (b.{axis} - a.{axis}) * {a_out} / ({a_out} - {b_out}) AS {axis}"
        for axis in "xy"
    )
    return f"""aggregate({half_planes}, {part}, (shape, plane) -> CASE
        WHEN forall(shape, a -> {a_out} <= 0) THEN shape
        WHEN forall(shape, a -> {a_out} > 0) THEN array()
        ELSE flatten(zip_with(shape, concat(slice(shape, 2, size(shape)), slice(shape, 1, 1)), (a, b) -> CASE
            WHEN {a_out} <= 0 THEN IF({b_out} <= 0, array(a), array(a, struct({crossing})))
            ELSE IF({b_out} <= 0, array(struct({crossing})), array()) END))
        END)"""
