"""Brute-force reference geometry, implemented with different algorithms than the library uses.

A ring is an array of complex points without a closing vertex. A shape is a list of (sign, ring), with -1 for a hole.
"""

import numpy as np

A, FLATTENING = 6378137.0, 1 / 298.257222101
E2 = FLATTENING * (2 - FLATTENING)
E = E2**0.5
NODES, WEIGHTS = np.polynomial.legendre.leggauss(24)


def _isometric(latitude):
    return np.arctanh(np.sin(latitude)) - E * np.arctanh(E * np.sin(latitude))


def _latitude(isometric):
    latitude = np.arctan(np.sinh(isometric))
    for _ in range(9):
        latitude = np.arctan(np.sinh(isometric + E * np.arctanh(E * np.sin(latitude))))
    return latitude


def _meridian_radius(latitude):
    return A * (1 - E2) / (1 - E2 * np.sin(latitude) ** 2) ** 1.5


def _meridian_arc(latitude):
    return (
        _meridian_radius(np.multiply.outer(latitude, (NODES + 1) / 2))
        @ WEIGHTS
        * latitude
        / 2
    )


def project(lonlat, meridian=-117):
    """Project to exact transverse Mercator by numerically integrating the meridian arc to a complex latitude."""
    latitude = _latitude(
        _isometric(np.radians(np.imag(lonlat)))
        + 1j * np.radians(np.real(lonlat) - meridian)
    )
    arc = 0.9996 * _meridian_arc(latitude)
    return 500000 + arc.imag + 1j * arc.real


def unproject(metres, meridian=-117):
    arc = (np.imag(metres) + 1j * (np.real(metres) - 500000)) / 0.9996
    latitude = arc / A
    for _ in range(4):
        latitude = latitude - (_meridian_arc(latitude) - arc) / _meridian_radius(
            latitude
        )
    isometric = _isometric(latitude)
    return (
        np.degrees(isometric.imag)
        + meridian
        + 1j * np.degrees(_latitude(isometric.real))
    )


def buffer(centre, radius=804.672):
    """Return a 32-vertex buffer ring, ordered clockwise from due east."""
    return centre + radius * np.exp(-2j * np.pi * np.arange(32) / 32)


def as_shape(polygons):
    return [
        (
            -1 if ring_index else 1,
            np.array([complex(vertex["x"], vertex["y"]) for vertex in ring[:-1]]),
        )
        for polygon in polygons
        for ring_index, ring in enumerate(polygon)
    ]


def next_vertices(ring):
    return np.concatenate([ring[1:], ring[:1]])


def cross(a, b):
    return a.real * b.imag - a.imag * b.real


def signed_area(ring):
    return cross(ring - ring[0], next_vertices(ring) - ring[0]).sum() / 2


def planar_area(shape):
    return sum(sign * abs(signed_area(ring)) for sign, ring in shape)


def centroid(shape):
    moment = 0
    for sign, ring in shape:
        a = ring - ring[0]
        b = next_vertices(ring) - ring[0]
        moment += (
            sign
            * abs(signed_area(ring))
            * (ring[0] + ((a + b) * cross(a, b)).sum() / (3 * cross(a, b).sum()))
        )
    return moment / planar_area(shape)


def _densify_geodesics(ring, num_segments=40):
    """Subdivide each edge's 3D chord and project the new points onto the ellipsoid along its normals."""
    lat, lon = np.radians(ring.imag), np.radians(ring.real - ring[0].real)
    radius = 1 / np.sqrt(1 - E2 * np.sin(lat) ** 2)
    xy, z = (
        (
            coords[:, None]
            + np.outer(
                next_vertices(coords) - coords, np.arange(num_segments) / num_segments
            )
        ).ravel()
        for coords in (
            radius * np.cos(lat) * np.exp(1j * lon),
            radius * (1 - E2) * np.sin(lat),
        )
    )
    lat = np.arctan2(z, (1 - E2) * abs(xy))
    for _ in range(2):
        lat = np.arctan2(
            z + E2 * np.sin(lat) / np.sqrt(1 - E2 * np.sin(lat) ** 2), abs(xy)
        )
    return np.degrees(np.angle(xy)) + 1j * np.degrees(lat)


def ellipsoid_area(shape):
    """Compute ellipsoidal area from the spherical excess of geodesically densified rings on the authalic sphere."""

    def authalic_q(sin_lat):
        return (1 - E2) * (
            sin_lat / (1 - E2 * sin_lat**2) + np.arctanh(E * sin_lat) / E
        )

    area = 0
    for sign, vertices in shape:
        ring = _densify_geodesics(vertices)
        t = np.tan(
            np.arcsin(authalic_q(np.sin(np.radians(ring.imag))) / authalic_q(1)) / 2
        )
        tan_half_dlon = np.tan(np.radians((next_vertices(ring) - ring).real) / 2)
        area += (
            sign
            * abs(
                np.arctan(
                    tan_half_dlon * (t + next_vertices(t)) / (1 + t * next_vertices(t))
                ).sum()
            )
            * A**2
            * authalic_q(1)
        )
    return area


def bounds(shape):
    points = np.concatenate([ring for _, ring in shape])
    return points.real.min(), points.imag.min(), points.real.max(), points.imag.max()


def clip_to_half_plane(shape, a, b):
    """Clip each ring to the half-plane left of the line from a to b, using Sutherland-Hodgman."""
    result = []
    for sign, ring in shape:
        offset = cross(b - a, ring - a)
        inside = offset > 0
        if inside.any() and not inside.all():
            crosses = inside != next_vertices(inside)
            intersections = ring + (next_vertices(ring) - ring) * offset / np.where(
                crosses, offset - next_vertices(offset), 1
            )
            ring = np.column_stack([ring, intersections])[
                np.column_stack([inside, crosses])
            ]
        if inside.any():
            result.append((sign, ring))
    return result


def cutting_sides(shape, window):
    """Return the edges of a convex clip window that have at least one vertex of the shape outside them."""
    start = window if signed_area(window) > 0 else window[::-1]
    end = next_vertices(start)
    points = np.concatenate([ring for _, ring in shape])
    clips_shape = (cross((end - start)[:, None], points - start[:, None]) < 0).any(
        axis=1
    )
    return list(zip(start[clips_shape], end[clips_shape]))


def clip(shape, window):
    for a, b in cutting_sides(shape, window):
        shape = clip_to_half_plane(shape, a, b)
    return shape


def node_edges(shape):
    """Split each edge at the vertices on it, so that coincident edges left by clipping also cancel on the ellipsoid."""
    points = np.concatenate([ring for _, ring in shape])
    result = []
    for sign, ring in shape:
        ring = ring[ring != next_vertices(ring)]
        delta = (next_vertices(ring) - ring)[:, None]
        position = (points - ring[:, None]) / delta
        edge, vertex = np.nonzero(
            (abs(position.imag * delta) < 1e-13)
            & (position.real >= 0)
            & (position.real < 1)
        )
        result.append(
            (sign, points[vertex[np.lexsort((position.real[edge, vertex], edge))]])
        )
    return result


def subtract(shape, window):
    """Subtract a convex window from a shape, splitting each overlapping ring along the window's edges."""
    outside = []
    for part in ([signed_ring] for signed_ring in shape):
        if abs(planar_area(clip(part, window))) < 1e-9:
            outside += part
            continue
        for a, b in cutting_sides(part, window):
            outside += clip_to_half_plane(part, b, a)
            part = clip_to_half_plane(part, a, b)
    return outside


def intersection_area(shape, other):
    """Return the planar intersection area of two shapes, using a fan triangulation of each ring of `other`."""
    area = 0
    for sign, ring in other:
        orientation = sign * np.sign(signed_area(ring))
        for triangle in np.column_stack(
            [np.full(len(ring) - 2, ring[0]), ring[1:-1], ring[2:]]
        ):
            if abs(signed_area(triangle)) > 1e-9:
                area += (
                    orientation
                    * np.sign(signed_area(triangle))
                    * planar_area(clip(shape, triangle))
                )
    return area


def catchment(centre, neighbours, radius=804.672):
    """Return the buffer ring around `centre`, clipped to its Voronoi cell."""
    shape = [(1, buffer(centre, radius))]
    for other in neighbours:
        if 0 < abs(other - centre) < 2 * radius:
            midpoint = (centre + other) / 2
            shape = clip_to_half_plane(
                shape,
                midpoint,
                midpoint + 1000j * (other - centre) / abs(other - centre),
            )
    return shape[0][1]


def contains_point(shape, point):
    """Return whether the point is a vertex of the shape or lies inside it by the winding number test."""
    if any((ring == point).any() for _, ring in shape):
        return True
    return (
        sum(
            sign * abs(np.angle((next_vertices(ring) - point) / (ring - point)).sum())
            for sign, ring in shape
        )
        > np.pi
    )


def assert_valid(polygons, near=1e-13):
    """Assert that rings are closed and simple, edges neither cross nor overlap, and holes lie inside their shell."""
    for polygon in polygons:
        assert all(len(ring) >= 4 and ring[0] == ring[-1] for ring in polygon)
        shell, *holes = as_shape([polygon])
        assert all(
            contains_point([shell], point) for _, hole in holes for point in hole[:4]
        )
    rings = [ring[ring != next_vertices(ring)] for _, ring in as_shape(polygons)]
    assert all(len(set(ring)) == len(ring) for ring in rings)
    start = np.concatenate(rings)
    end = np.concatenate([next_vertices(ring) for ring in rings])
    direction = ((end - start) / abs(end - start))[:, None]
    rel_start = (start - start[:, None]) / direction
    rel_end = (end - start[:, None]) / direction
    straddles = (rel_start.imag * rel_end.imag < 0) & (
        np.minimum(abs(rel_start.imag), abs(rel_end.imag)) > near
    )
    assert not (straddles & straddles.T).any()
    midpoint = (rel_start.real + rel_end.real) / 2
    overlaps = (
        (abs(rel_start.imag) + abs(rel_end.imag) < near)
        & (midpoint > 0)
        & (midpoint < abs(end - start)[:, None])
    )
    assert overlaps.sum() == len(start)
