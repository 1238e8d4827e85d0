"""Planar routing: line splitting by grid cell, network reachability and minimum-cost transport."""

from collections.abc import Callable, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from halfmile.functions.shapes import distance
from halfmile.functions.vertices import to_complex
from halfmile.operators.skew import lookup_join
from halfmile.operators.spatial_join import CELL_KEY
from halfmile.runtime import materialize

_STARTS_PER_TASK = 500
# Origins are batched so that each batch's distance matrix has about this many entries.
_DISTANCE_BATCH_SIZE = 1 << 20
# Duality gap tolerance relative to the longest distance: 0.1 mm for a county 100 km across.
_TRANSPORT_GAP = 1e-9
_MAX_TRANSPORT_STEPS = 300


def split_lines_by_cell(lines: DataFrame, cell_size: float) -> DataFrame:
    """Split each planar line (`start`, `end`) into one row per grid cell in which it has a positive `length_m`."""
    passthrough_cols = [name for name in lines.columns if name not in ("start", "end")]
    size = f"{float(cell_size)}d"
    lines = lines.selectExpr(
        *passthrough_cols, "least(start, end) AS west", "greatest(start, end) AS east"
    )
    t_entry, t_exit = (
        f"try_divide((cell_x + {side}) * {size} - west.x, east.x - west.x)"
        for side in "01"
    )
    y0, y1 = (
        f"IF({t} = 1, east.y, west.y + {t} * (east.y - west.y))" for t in ("t0", "t1")
    )
    y_overlap = f"least(top, (cell_y + 1) * {size}) - greatest(bottom, cell_y * {size})"
    return (
        lines.withColumn("whole", distance("west", "east"))
        .selectExpr(
            "*",
            f"explode(sequence(floor(west.x / {size}), floor(east.x / {size}))) AS cell_x",
        )
        .selectExpr("*", f"greatest({t_entry}, 0) AS t0", f"least({t_exit}, 1) AS t1")
        .selectExpr("*", f"least({y0}, {y1}) AS bottom", f"greatest({y0}, {y1}) AS top")
        .selectExpr(
            "*",
            f"explode(sequence(floor(bottom / {size}), floor(top / {size}))) AS cell_y",
        )
        .selectExpr(
            *passthrough_cols,
            *CELL_KEY,
            f"whole * (t1 - t0) * nvl(try_divide({y_overlap}, top - bottom), 1) AS length_m",
        )
        .filter("length_m > 0")
    )


def sum_within_network_distance(
    origins: DataFrame, edges: DataFrame, rate_cols: Sequence[str], reach: float
) -> DataFrame:
    """For each origin (`id`, planar `centre`), sum each per-metre rate over the network within distance `reach`.

    `edges` is the materialized output of `layers.measure_edges` plus `rate_cols`. A path goes straight to the
    nearest vertex and may end partway along an edge. It stays within `reach` of its origin, so a task
    needs only the edges around one tile. Tiles with many origins are split across several tasks.
    """
    tile_width = 4 * reach

    def build_tile_sql(point: str, dx: float = 0, dy: float = 0) -> str:
        return f"struct(floor(({point}.x + {dx}d) / {tile_width}d) AS x, floor(({point}.y + {dy}d) / {tile_width}d) AS y)"

    def sum_reachable(task_origins: pa.Table, task_edges: pa.Table) -> pa.Table:
        sums = _sum_reachable_edges(
            to_complex(task_origins["centre"].combine_chunks()),
            task_edges,
            rate_cols,
            reach,
        )
        return pa.table([task_origins["id"], *sums.T.copy()], ["id", *rate_cols])

    origins = materialize(
        origins.selectExpr("id", "centre", f"{build_tile_sql('centre')} AS tile")
    )
    tiles = materialize(
        origins.groupBy("tile").agg(
            F.ceil(F.count("*") / _STARTS_PER_TASK).alias("parts")
        )
    )
    salted_origins = lookup_join(origins, tiles, ["tile"])
    salted_origins = salted_origins.selectExpr(
        "id", "centre", "struct(tile, pmod(xxhash64(id), parts) AS part) AS task"
    )
    corner_tiles = (
        build_tile_sql(end, dx, dy)
        for end in ("from_m", "to_m")
        for dx in (-reach, reach)
        for dy in (-reach, reach)
    )
    replicated_edges = edges.selectExpr(
        "*", f"explode(array_distinct(array({', '.join(corner_tiles)}))) AS tile"
    )
    replicated_edges = lookup_join(replicated_edges, tiles, ["tile"]).selectExpr(
        "*", "explode(sequence(0, parts - 1)) AS part"
    )
    replicated_edges = replicated_edges.selectExpr(
        *edges.columns, "struct(tile, part) AS task"
    )
    schema = origins.selectExpr("id", *(f"0d AS {rate}" for rate in rate_cols)).schema
    return (
        salted_origins.groupBy("task")
        .cogroup(replicated_edges.groupBy("task"))
        .applyInArrow(sum_reachable, schema)
    )


def _sum_reachable_edges(
    origins: np.ndarray, edges: pa.Table, rate_cols: Sequence[str], reach: float
) -> np.ndarray:
    sums = np.zeros((len(origins), len(rate_cols)))
    if not len(edges):
        return sums

    def concat_points(*names: str) -> np.ndarray:
        return np.concatenate(
            [to_complex(edges[name].combine_chunks()) for name in names]
        )

    # Vertices are numbered by longitude, then latitude, which breaks ties for the nearest vertex.
    _, first_occurrence, tail = np.unique(
        concat_points("start", "end"), return_index=True, return_inverse=True
    )
    vertices, (u, v), length = (
        concat_points("from_m", "to_m")[first_occurrence],
        np.split(tail, 2),
        edges["length_m"].to_numpy(),
    )
    order = np.argsort(tail)
    degree = np.bincount(tail)
    head = np.concatenate([v, u])[order]
    cost = np.tile(length, 2)[order]
    edge_offsets = np.cumsum(degree) - degree
    rates = np.column_stack([edges[rate] for rate in rate_cols])
    batch_size = max(1, _DISTANCE_BATCH_SIZE // len(tail))
    for offset in range(0, len(origins), batch_size):
        distances = np.abs(origins[offset : offset + batch_size, None] - vertices)
        origin_idx = np.arange(len(distances))
        vertex_idx = distances.argmin(1)
        remaining = np.zeros(distances.shape)
        remaining[origin_idx, vertex_idx] = np.maximum(
            reach - distances[origin_idx, vertex_idx], 0
        )
        while len(vertex_idx):
            out_degree = degree[vertex_idx]
            out_edges = np.repeat(
                edge_offsets[vertex_idx] - np.cumsum(out_degree) + out_degree,
                out_degree,
            ) + np.arange(out_degree.sum())
            new_remaining = (
                np.repeat(remaining[origin_idx, vertex_idx], out_degree)
                - cost[out_edges]
            )
            origin_idx = np.repeat(origin_idx, out_degree)
            vertex_idx = head[out_edges]
            improved = new_remaining > remaining[origin_idx, vertex_idx]
            np.maximum.at(
                remaining,
                (origin_idx[improved], vertex_idx[improved]),
                new_remaining[improved],
            )
            origin_idx, vertex_idx = np.divmod(
                np.unique(origin_idx[improved] * len(vertices) + vertex_idx[improved]),
                len(vertices),
            )
        sums[offset : offset + batch_size] = (
            np.minimum(remaining[:, u] + remaining[:, v], length) @ rates
        )
    return sums


def min_transport_cost(locations: np.ndarray, surplus: np.ndarray) -> float:
    """Return the minimum cost (amount times distance) of balancing `surplus` across complex-valued `locations`.

    The linear programme is solved with an interior-point method (Mehrotra, 1992), which takes a few dozen
    iterations of dense matrix operations regardless of the number of locations. It stops when the duality
    gap shows that the mean distance is within `_TRANSPORT_GAP` of the optimum.
    """
    supply = surplus[surplus > 0]
    demand = -surplus[surplus < 0]
    distances = np.abs(locations[surplus > 0, None] - locations[surplus < 0])
    if not distances.any():
        return 0.0
    total_supply = supply.sum()
    max_distance = distances.max()
    supply = supply / total_supply
    demand = demand / total_supply
    cost = distances / max_distance
    flow, slack = np.outer(supply, demand), cost + 1
    source_dual = -np.ones(len(supply))
    sink_dual = np.zeros(len(demand))
    for _ in range(_MAX_TRANSPORT_STEPS):
        gap = np.vdot(flow, slack)
        if gap < _TRANSPORT_GAP:
            return max(
                0.0,
                float(
                    (source_dual @ supply + sink_dual @ demand)
                    * total_supply
                    * max_distance
                ),
            )
        solve_direction = _make_newton_solver(flow, slack, supply, demand)
        flow_delta, slack_delta, _, _ = solve_direction(0.0)
        affine_gap = np.vdot(
            flow + _step_size(flow, flow_delta) * flow_delta,
            slack + _step_size(slack, slack_delta) * slack_delta,
        )
        target = np.clip((affine_gap / gap) ** 3, 0.1, 0.3) * gap / flow.size
        flow_delta, slack_delta, *dual_deltas = solve_direction(
            target - flow_delta * slack_delta
        )
        flow += _step_size(flow, flow_delta) * flow_delta
        dual_step = _step_size(slack, slack_delta)
        slack += dual_step * slack_delta
        source_dual = source_dual + dual_step * dual_deltas[0]
        sink_dual = sink_dual + dual_step * dual_deltas[1]
    raise ArithmeticError(
        f"The transport among {len(locations)} places did not converge"
    )


def _make_newton_solver(
    flow: np.ndarray, slack: np.ndarray, supply: np.ndarray, demand: np.ndarray
) -> Callable:
    """Return a function mapping target flow-slack products to Newton directions for flow, slack and both duals."""
    weight = flow / slack
    source_weight = weight.sum(1)
    scaled = weight / np.sqrt(source_weight)[:, None]
    # Eliminating the sources leaves a Laplacian over the sinks. Build its diagonal from row sums to avoid cancellation.
    laplacian = -scaled.T @ scaled
    np.fill_diagonal(laplacian, 0)
    np.fill_diagonal(laplacian, -laplacian.sum(1) * (1 + 1e-14))

    def solve_direction(target_products: np.ndarray | float) -> tuple[np.ndarray, ...]:
        target_flow = target_products / slack
        scaled_source_residual = (supply - target_flow.sum(1)) / source_weight
        sink_residual = demand - target_flow.sum(0) - scaled_source_residual @ weight
        sink_delta = np.append(0, np.linalg.solve(laplacian[1:, 1:], sink_residual[1:]))
        source_delta = scaled_source_residual - weight @ sink_delta / source_weight
        dual_delta = source_delta[:, None] + sink_delta
        return (
            target_flow - flow + weight * dual_delta,
            -dual_delta,
            source_delta,
            sink_delta,
        )

    return solve_direction


def _step_size(values: np.ndarray, change: np.ndarray) -> float:
    """Return a step size along `change`, capped at 1, that keeps every value safely above zero."""
    return 0.95 / max(-(change / values).min(), 0.95)
