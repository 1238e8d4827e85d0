"""Brute-force detection of topology errors in a planar layer, comparing all pairs of edges and of zones."""

import numpy as np

from tests.support import geometry
from tests.support.world import Layer, group_by_key


def find_crossings(shape):
    start = np.concatenate([ring for _, ring in shape])
    delta = np.concatenate([geometry.next_vertices(ring) - ring for _, ring in shape])
    start = start[delta != 0]
    delta = delta[delta != 0]
    direction = (delta / abs(delta))[:, None]
    origin = start[:, None]
    start_dist = geometry.cross(direction, start - origin)
    end_dist = geometry.cross(direction, start + delta - origin)
    straddles = (np.minimum(start_dist, end_dist) < -0.001) & (
        np.maximum(start_dist, end_dist) > 0.001
    )
    i, j = np.nonzero(np.triu(straddles & straddles.T))
    return start[i] + delta[i] * geometry.cross(
        start[j] - start[i], delta[j]
    ) / geometry.cross(delta[i], delta[j])


def overlaps_of(layer):
    valid_layer = Layer(
        {code: shape for code, shape in layer.items() if not len(find_crossings(shape))}
    )
    pairs = [
        (a, b)
        for a, shape in valid_layer.items()
        for b, _ in valid_layer.near(shape)
        if a < b
    ]
    ordered_pairs = (
        sorted((valid_layer[a], valid_layer[b]), key=lambda shape: -len(shape[0][1]))
        for a, b in pairs
    )
    areas = (geometry.intersection_area(*shapes) for shapes in ordered_pairs)
    return [(*pair, area) for pair, area in zip(pairs, areas) if area > 1]


def expected_audit(layer_name, layer):
    areas = group_by_key(
        (code, area) for *pair, area in overlaps_of(layer) for code in pair
    )
    rows = []
    for code, shape in layer.items():
        num_crossings = len(find_crossings(shape))
        overlaps = areas.get(code, [])
        rows.append(
            (
                layer_name,
                code,
                num_crossings,
                *(
                    (None, None)
                    if num_crossings
                    else (len(overlaps), float(sum(overlaps)))
                ),
            )
        )
    return rows
