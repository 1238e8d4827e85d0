"""A spatial join for bounding boxes of any size, with partitioning adapted to both sides.

A fixed grid suits only one box size: larger boxes are replicated to hundreds of cells, and smaller ones
are compared with everything in their cell. Here a k-d tree splits dense regions, unless the split would
replicate too many of either side's boxes. Cells therefore stay about as wide as the larger boxes, and
each row maps to only a few. Cells that are still too expensive for one task are salted into lanes.

The tree is built from a bounded sample, which affects the plan but not the result. Lanes use exact counts.
"""

import math
from collections.abc import Callable, Sequence
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from halfmile.functions.shapes import BOUNDS
from halfmile.functions.vertices import make_arrow_udf, nest
from halfmile.operators.merging import union_all
from halfmile.operators.skew import (
    ROWS_PER_TASK,
    assign_lanes,
    lookup_join,
    repartition_for_join,
)
from halfmile.runtime import (
    run_concurrently,
    core_count,
    leaves_cores_idle,
    materialize_and_measure,
    release_materialized,
    estimate_num_partitions,
)

SAMPLE_ROWS = 50_000
ROWS_PER_CELL = 512
PAIRS_PER_LANE = 4_000_000

_PAIRS_PER_TASK = 8 * PAIRS_PER_LANE
# A lane processed as a single group resolves most pairs in bulk, but holds all its rows in memory.
_PAIRS_PER_WHOLE_LANE = 64_000_000
_ROWS_PER_WHOLE_LANE = 25_000
# Maximum fraction of either side's boxes that may straddle a split.
_MAX_SHARE_COPIED = 0.4
# Minimum number of sampled boxes needed to choose a reliable split.
_MIN_SAMPLED = 48
_CUT_QUANTILES = np.linspace(0.2, 0.8, 7)


class BoxSample(NamedTuple):
    """Sampled boxes as rows of `xmin`, `ymin`, `xmax`, `ymax`, each representing `weight` rows of the source table."""

    boxes: np.ndarray
    weight: float


class KdCells:
    """A spatial partitioner: a k-d tree, with a uniform grid in each leaf whose sample is too sparse to split."""

    def __init__(
        self, samples: Sequence[BoxSample], rows_per_cell: int = ROWS_PER_CELL
    ):
        regions = [(samples, np.zeros((len(samples), 2)))]
        nodes = []
        for region, widths in regions:
            widths = np.array(
                [
                    _mean_width(s.boxes) if len(s.boxes) else fallback
                    for s, fallback in zip(region, widths)
                ]
            )
            target_cells = (
                sum(len(sample.boxes) * sample.weight for sample in region)
                / rows_per_cell
            )
            split = _find_best_split(region) if target_cells > 1 else None
            if split is None:
                nodes.append(
                    (0, 0.0, 0, *_fit_grid(region, target_cells, widths.max(0)))
                )
                continue
            axis, pivot = split
            nodes.append(
                (axis, pivot, len(regions), *_fit_grid(region, 1, widths.max(0)))
            )
            regions.append(
                (
                    [
                        BoxSample(boxes[boxes[:, axis] < pivot], weight)
                        for boxes, weight in region
                    ],
                    widths,
                )
            )
            regions.append(
                (
                    [
                        BoxSample(boxes[boxes[:, axis + 2] >= pivot], weight)
                        for boxes, weight in region
                    ],
                    widths,
                )
            )
        self._axis, self._at, self._child, self._origin, self._pitch, self._shape = map(
            np.array, zip(*nodes)
        )
        self._first_cell = np.cumsum(self._shape.prod(1)) - self._shape.prod(1)

    def cover(self, box: str) -> Column:
        """Return an array of each `cell` a box overlaps. `starts` flags whether it holds the `xmin` (1) or `ymin` (2)."""

        def kd_cells(*bounds: pa.Array) -> pa.Array:
            boxes = np.column_stack(
                [bound.to_numpy(zero_copy_only=False) for bound in bounds]
            )
            row, cell, starts = self.place(boxes)
            cells = pa.StructArray.from_arrays(
                [cell, starts.astype(np.int8)], ["cell", "starts"]
            )
            return nest(
                cells.take(np.argsort(row, kind="stable")),
                np.bincount(row, minlength=len(boxes)),
            )

        return make_arrow_udf(kd_cells, "array<struct<cell: bigint, starts: tinyint>>")(
            *(f"{box}.{b}" for b in BOUNDS)
        )

    def place(self, boxes: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Assign boxes to cells, returning the row index, cell ID and `starts` bitmask of each assignment."""
        row, node, starts = self._descend(boxes)
        shape = self._shape[node]
        first, last = (
            np.clip(
                (corner - self._origin[node]) // self._pitch[node], 0, shape - 1
            ).astype(np.int64)
            for corner in (boxes[row, :2], boxes[row, 2:])
        )
        span = last - first + 1
        idx = np.repeat(np.arange(len(row)), span.prod(1))
        x_offset, y_offset = np.divmod(
            np.arange(len(idx)) - np.searchsorted(idx, idx), span[idx, 1]
        )
        cell = (
            self._first_cell[node[idx]]
            + (first[idx, 0] + x_offset) * shape[idx, 1]
            + first[idx, 1]
            + y_offset
        )
        return row[idx], cell, starts[idx] & ((x_offset == 0) + 2 * (y_offset == 0))

    def _descend(self, boxes: np.ndarray) -> np.ndarray:
        row = np.flatnonzero(np.isfinite(boxes).all(1))
        frontier = np.stack([row, np.zeros_like(row), np.full_like(row, 3)])
        leaf_entries = []
        while True:
            is_leaf = self._child[frontier[1]] == 0
            leaf_entries.append(frontier[:, is_leaf])
            if is_leaf.all():
                return np.hstack(leaf_entries)
            row, node, starts = frontier[:, ~is_leaf]
            axis, child = self._axis[node], self._child[node]
            below = boxes[row, axis] < self._at[node]
            above = boxes[row, axis + 2] >= self._at[node]
            upper_entries = np.stack([row, child + 1, starts & ~(below << axis)])
            frontier = np.hstack(
                [np.stack([row, child, starts])[:, below], upper_entries[:, above]]
            )


class PartitionedSides(NamedTuple):
    """Both sides' replicated rows, each with its `cell` and `lane`, and the number of candidate pairs."""

    probes: DataFrame
    zones: DataFrame
    comparisons: float


def adaptive_box_join(
    probes: DataFrame, zones: DataFrame, pairs_per_lane: int = PAIRS_PER_LANE
) -> DataFrame:
    """Join rows whose `probe_box` and `zone_box` intersect. Both sides are scanned twice, first for boxes only.

    Pairs are deduplicated by keeping only the cell with their intersection's minimum corner. Null boxes never match.
    """
    # Small inputs are cheap to replicate, and smaller lanes balance the load across cores.
    pairs_per_lane = (
        max(1, pairs_per_lane // 16)
        if leaves_cores_idle(probes, zones)
        else pairs_per_lane
    )
    sides = partition_sides(probes, zones, pairs_per_lane)
    keys = ["cell", "lane"]
    min_partitions = _default_partition_count(zones)
    left = repartition_for_join(
        sides.probes,
        keys,
        max(min_partitions, math.ceil(sides.comparisons / _PAIRS_PER_TASK)),
    )
    overlaps = (
        f"probe_box.{a}min <= zone_box.{a}max AND zone_box.{a}min <= probe_box.{a}max"
        for a in "xy"
    )
    pairs = left.join(sides.zones.hint("merge"), keys).filter(
        " AND ".join(["probe_starts | zone_starts = 3", *overlaps])
    )
    return pairs.drop(*keys, "probe_starts", "zone_starts")


def join_by_lane(
    probes: DataFrame,
    zones: DataFrame,
    join_fn: Callable[[pa.Table, pa.Table], pa.Table],
    schema: StructType,
) -> DataFrame:
    """Partition as in `adaptive_box_join` and apply `join_fn` to each lane's probes and zones. Either may be empty.

    To avoid duplicates, `join_fn` should emit a pair only where `probe_starts | zone_starts` is 3.
    """
    sides = partition_sides(probes, zones, _PAIRS_PER_WHOLE_LANE, _ROWS_PER_WHOLE_LANE)
    keys = ["cell", "lane"]
    num_partitions = max(
        _default_partition_count(zones),
        estimate_num_partitions(zones, sides.comparisons, 2 * _PAIRS_PER_WHOLE_LANE),
    )
    left, right = (
        repartition_for_join(df, keys, num_partitions).groupBy(*keys)
        for df in (sides.probes, sides.zones)
    )
    return left.cogroup(right).applyInArrow(join_fn, schema)


def partition_sides(
    probes: DataFrame,
    zones: DataFrame,
    pairs_per_lane: int = PAIRS_PER_LANE,
    rows_per_lane: int = ROWS_PER_TASK,
) -> PartitionedSides:
    """Replicate both sides' rows to their cells and lanes, dropping cells that are empty on either side."""
    sides = {"left": (probes, "probe"), "right": (zones, "zone")}
    sampled = run_concurrently(
        zones.sparkSession,
        (
            partial(_sample_boxes, rows, f"{prefix}_box")
            for rows, prefix in sides.values()
        ),
    )
    cells = KdCells([sample for _, sample in sampled])
    assignments = [
        boxes.select(F.inline(cells.cover("box")), F.lit(1.0).alias(side))
        for side, (boxes, _) in zip(sides, sampled)
    ]
    counts = (
        union_all(assignments)
        .groupBy("cell")
        .agg(F.sum("left").alias("probes"), F.sum("right").alias("zones"))
    )
    lanes, metrics = materialize_and_measure(
        _plan_lanes(counts.dropna(), pairs_per_lane, rows_per_lane),
        pairs=F.sum("pairs"),
    )
    release_materialized(*(boxes for boxes, _ in sampled))

    def replicate_rows(side: str, rows: DataFrame, prefix: str) -> DataFrame:
        with_cells = rows.select(
            "*",
            F.inline(cells.cover(f"{prefix}_box")).alias("cell", f"{prefix}_starts"),
        )
        return assign_lanes(
            lookup_join(with_cells, lanes.drop("pairs"), ["cell"]), side
        )

    return PartitionedSides(
        *(replicate_rows(side, *args) for side, args in sides.items()),
        metrics["pairs"] or 0,
    )


def _default_partition_count(df: DataFrame) -> int:
    return max(
        core_count(df), int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    )


def _sample_boxes(rows: DataFrame, box: str) -> tuple[DataFrame, BoxSample]:
    """Materialize the `box` column and return it with a sample of at most `SAMPLE_ROWS` boxes."""
    boxes, metrics = materialize_and_measure(
        rows.select(F.col(box).alias("box")), rows=F.count("*")
    )
    sample_df = boxes.sample(
        min(1.0, SAMPLE_ROWS / max(metrics["rows"], 1)), seed=0
    ).limit(SAMPLE_ROWS)
    table = sample_df.select(*(f"box.{bound}" for bound in BOUNDS)).toArrow()
    sample = np.column_stack([bound.to_numpy() for bound in table.columns])
    return boxes, BoxSample(
        sample[np.isfinite(sample).all(1)], metrics["rows"] / max(len(sample), 1)
    )


def _plan_lanes(
    counts: DataFrame, pairs_per_lane: int, rows_per_lane: int
) -> DataFrame:
    """Split each cell's probes-by-zones cross product into near-square tiles to minimise row replication."""
    return (
        counts.selectExpr("*", "probes * zones AS pairs")
        .selectExpr(
            "*",
            f"ceil(greatest(pairs / {pairs_per_lane}, (probes + zones) / {rows_per_lane})) AS lanes",
        )
        .selectExpr(
            "*",
            "int(least(lanes, greatest(1, rint(sqrt(lanes * probes / zones))))) AS left_parts",
        )
        .selectExpr(
            "cell",
            "pairs",
            "left_parts",
            "int(ceil(lanes / left_parts)) AS right_parts",
        )
    )


def _mean_width(boxes: np.ndarray) -> np.ndarray:
    return (boxes[:, 2:] - boxes[:, :2]).mean(0)


def _box_centres(boxes: np.ndarray) -> np.ndarray:
    return (boxes[:, :2] + boxes[:, 2:]) / 2


def _find_best_split(samples: Sequence[BoxSample]) -> tuple[int, float] | None:
    """Return the axis and position of the valid split that minimises the larger child, or None if none is worthwhile."""
    samples = [sample for sample in samples if len(sample.boxes)]
    sizes, weights = np.array([(len(boxes), weight) for boxes, weight in samples]).T[
        :, :, None, None
    ]
    if sizes.sum() < _MIN_SAMPLED:
        return None
    pivots = np.vstack(
        [
            np.quantile(_box_centres(boxes), _CUT_QUANTILES, axis=0)
            for boxes, _ in samples
        ]
    )
    num_below = np.array([(boxes[:, None, :2] < pivots).sum(0) for boxes, _ in samples])
    num_above = np.array(
        [(boxes[:, None, 2:] >= pivots).sum(0) for boxes, _ in samples]
    )
    cost = (
        np.maximum((weights * num_below).sum(0), (weights * num_above).sum(0))
        / (weights * sizes).sum()
    )
    cost[(num_below + num_above > (1 + _MAX_SHARE_COPIED) * sizes).any(0)] = 1
    best_idx, axis = np.unravel_index(cost.argmin(), cost.shape)
    return (axis, pivots[best_idx, axis]) if cost[best_idx, axis] < 0.9 else None


def _fit_grid(
    samples: Sequence[BoxSample], cells: float, widths: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the origin, cell size and shape of a grid with about `cells` cells, each at least `widths` wide."""
    if cells <= 1:
        return np.zeros(2), np.ones(2), np.ones(2, np.int64)
    centres = np.vstack([_box_centres(boxes) for boxes, _ in samples])
    extent = np.ptp(centres, axis=0)
    cell_size = np.maximum(
        np.maximum(extent / math.ceil(math.sqrt(cells)), widths), 1e-9
    )
    shape = np.maximum(np.floor(extent / cell_size + 1e-6), 1)
    return centres.min(0), np.maximum(extent / shape, cell_size), shape.astype(np.int64)
