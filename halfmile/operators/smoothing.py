"""Pycnophylactic smoothing (Tobler, JASA 1979), iterated to convergence.

Each step sets every zone-cell piece to the mean land density of its 3x3 neighbourhood, then rescales each
zone to its total. Large zones need hundreds of steps, so a shuffle per step is too expensive. Instead, the
map is partitioned into overlapping tiles of whole zones. Each task iterates on one tile with its boundary
held fixed, and tiles then exchange results (restricted additive Schwarz). This converges in a few passes.
"""

from itertools import product

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from halfmile.operators.spatial_join import CELL_KEY
from halfmile.runtime import materialize, materialize_and_measure, release_materialized

TILE_CELLS = 128
# Iteration limits. Reaching either means that smoothing failed to converge, and raises an error.
_STEP_ALARM, _PASS_ALARM = 200_000, 500
_NEIGHBOURHOOD_OFFSETS = list(product((-1, 0, 1), repeat=2))


def smooth_within_totals(
    pieces: DataFrame, zone_col: str, tolerance: float, tile_cells: int = TILE_CELLS
) -> DataFrame:
    """Smooth the `density` of materialized pieces (zone, cell, `sqmeters`), preserving each zone's `total`.

    Stops when another step would redistribute at most a `tolerance` fraction of any zone's total.
    """
    keys = [zone_col, *CELL_KEY]
    pieces = pieces.select(*keys, "total", "sqmeters", "density")
    tiles = materialize(_assign_tiles(pieces, zone_col, tile_cells))
    previous_pass = None
    schema = pieces.selectExpr("*", "density AS settled", "0d AS moved").schema

    def process_tile(tile: pa.Table) -> pa.Table:
        tile = tile.sort_by([(name, "ascending") for name in keys])
        smoothed, residual = _smooth_tile(tile, zone_col, tolerance / 2)
        tile = tile.append_column("settled", [smoothed]).append_column(
            "moved", [residual]
        )
        return tile.filter(tile["own"]).select(schema.names)

    for _ in range(_PASS_ALARM):
        current_pass, metrics = materialize_and_measure(
            tiles.join(pieces, keys).groupBy("tile").applyInArrow(process_tile, schema),
            moved=F.max("moved"),
        )
        release_materialized(previous_pass)
        if (metrics["moved"] or 0) <= tolerance:
            release_materialized(tiles)
            return current_pass.drop("settled", "moved")
        pieces = current_pass.withColumn("density", F.col("settled")).drop(
            "settled", "moved"
        )
        previous_pass = current_pass
    raise RuntimeError(
        f"Smoothing did not converge: a step still moves {metrics['moved']} of a zone's total"
    )


def _assign_tiles(pieces: DataFrame, zone_col: str, tile_cells: int) -> DataFrame:
    """Assign each `tile` the pieces of its `own` zones, of all zones it may update (`free`), and a fixed halo."""
    overlap = tile_cells // 8
    xs, ys = (
        f"sequence(floor((min({axis}) - {overlap}) / {tile_cells}), floor((max({axis}) + {overlap}) / {tile_cells}))"
        for axis in CELL_KEY
    )
    centre_tile_sql = ", ".join(
        f"floor((min(cell_{axis}) + max(cell_{axis})) / {2 * tile_cells}) AS {axis}"
        for axis in "xy"
    )
    zone_tiles = (
        pieces.groupBy(zone_col)
        .agg(
            F.expr(f"struct({centre_tile_sql}) AS home"),
            F.expr(f"{xs} AS xs"),
            F.expr(f"{ys} AS ys"),
        )
        .selectExpr(
            "*",
            "explode(flatten(transform(xs, x -> transform(ys, y -> struct(x AS x, y AS y))))) AS tile",
        )
        .selectExpr(zone_col, "tile", "tile = home AS own", "true AS free")
    )
    neighbours_sql = ", ".join(
        f"struct(cell_x + {dx} AS cell_x, cell_y + {dy} AS cell_y)"
        for dx, dy in _NEIGHBOURHOOD_OFFSETS
    )
    cells = (
        pieces.join(zone_tiles, zone_col)
        .selectExpr("tile", f"inline(array({neighbours_sql}))")
        .distinct()
    )
    return (
        cells.join(pieces.select(zone_col, *CELL_KEY), CELL_KEY)
        .join(zone_tiles, [zone_col, "tile"], "left")
        .fillna(False)
    )


def _smooth_tile(
    tile: pa.Table, zone_col: str, tolerance: float
) -> tuple[np.ndarray, np.ndarray]:
    """Return the densities once the `free` pieces converge, and the fraction of each zone's total moved by the first step."""
    x, y = (tile[axis].to_numpy() for axis in CELL_KEY)
    total, area, density, is_free = (
        tile[name].to_numpy() for name in ("total", "sqmeters", "density", "free")
    )
    zone_idx = tile[zone_col].combine_chunks().dictionary_encode().indices.to_numpy()
    stride = y.max() - y.min() + 3
    cell_ids, cell_idx = np.unique(
        (x - x.min()) * stride + y - y.min(), return_inverse=True
    )
    neighbour_ids = cell_ids + np.array(
        [[dx * stride + dy] for dx, dy in _NEIGHBOURHOOD_OFFSETS]
    )
    positions = np.searchsorted(cell_ids, neighbour_ids)
    neighbour_idx = np.where(
        cell_ids.take(positions, mode="clip") == neighbour_ids, positions, len(cell_ids)
    )

    def sum_neighbourhood(values: np.ndarray) -> np.ndarray:
        return np.bincount(cell_idx, values, len(cell_ids) + 1)[neighbour_idx].sum(0)[
            cell_idx
        ]

    def safe_divide(numerator: np.ndarray, denominator: np.ndarray) -> np.ndarray:
        return np.divide(
            numerator,
            denominator,
            out=np.zeros(len(denominator)),
            where=denominator > 0,
        )

    neighbourhood_area = sum_neighbourhood(area)
    initial_residual = None
    for _ in range(_STEP_ALARM):
        mean_density = sum_neighbourhood(density * area) / neighbourhood_area
        next_density = np.where(
            is_free,
            mean_density
            * safe_divide(total, np.bincount(zone_idx, mean_density * area)[zone_idx]),
            density,
        )
        residual = safe_divide(
            np.bincount(zone_idx, np.abs(next_density - density) * area)[zone_idx] / 2,
            total,
        )
        density = next_density
        initial_residual = residual if initial_residual is None else initial_residual
        if residual.max() <= tolerance:
            return density, initial_residual
    raise RuntimeError(
        f"Smoothing did not converge: a step still moves {residual.max()} of a zone's total"
    )
