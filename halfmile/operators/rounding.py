"""Controlled rounding: round two-way tables to integers while keeping row, column and grand totals consistent.

A slack row and a slack column make every marginal total an integer. Fractional bits are then cleared from
the least significant upwards. Every row and column has an even number of cells with the current bit set, so
they form cycles along which the bit is alternately added and subtracted without changing any marginal total
(Doerr, Friedrich, Klein and Osbild, 2006). Each step is vectorized over all tables in an Arrow batch.
"""

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from halfmile.functions.vertices import make_arrow_udf, list_lengths, nest, unnest
from halfmile.runtime import repartition_if_small

_FRACTION_BITS = 24
_FIXED_POINT_ONE = 1 << _FRACTION_BITS


def round_tables(
    df: DataFrame, table_keys: Sequence[str], row_key: str, cells_col: str
) -> DataFrame:
    """Round the `cells_col` array in each row of each table, preserving null cells and dropping other non-key columns.

    Every cell, row sum and column sum is rounded down or up, and the table total is rounded to the
    nearest integer. The result is deterministic because each table depends only on its own rows.

    Rows containing only integers are not shuffled. A table's remaining rows are processed in one task; for
    a buffer, these are just the blocks its boundary crosses. `df` is read twice, so materialize it first.
    """

    def round_batch(tables: pa.Array) -> pa.Array:
        rows, table_idx = unnest(tables)
        values, row_idx = unnest(rows)
        unrounded = values.fill_null(0).to_numpy()
        col_idx = np.arange(len(row_idx)) - np.searchsorted(row_idx, row_idx)
        rounded = np.floor(unrounded).astype(np.int64) + compute_round_up_mask(
            table_idx, row_idx, col_idx, unrounded - np.floor(unrounded)
        )
        rounded_with_nulls = pa.array(
            rounded, mask=values.is_null().to_numpy(zero_copy_only=False)
        )
        return nest(nest(rounded_with_nulls, list_lengths(rows)), list_lengths(tables))

    has_fraction = F.expr(f"exists({cells_col}, cell -> cell != rint(cell)) IS TRUE")
    integer_rows = df.filter(~has_fraction).select(
        *table_keys, row_key, F.col(cells_col).cast("array<bigint>")
    )
    tables = repartition_if_small(df.filter(has_fraction), *table_keys).groupBy(
        *table_keys
    )
    sorted_tables = tables.agg(
        F.sort_array(F.collect_list(F.struct(row_key, cells_col))).alias("lines")
    )
    rounded = make_arrow_udf(round_batch, "array<array<bigint>>")(
        F.col("lines")[cells_col]
    )
    results = sorted_tables.select(
        *table_keys, F.col("lines")[row_key].alias(row_key), rounded.alias(cells_col)
    )
    return integer_rows.unionByName(
        results.select(*table_keys, F.inline(F.arrays_zip(row_key, cells_col)))
    )


def compute_round_up_mask(
    table_idx: np.ndarray,
    row_idx: np.ndarray,
    col_idx: np.ndarray,
    fractions: np.ndarray,
) -> np.ndarray:
    """Return 1 for cells that round up, otherwise 0. Cells must be sorted by `row_idx`, and rows by `table_idx`."""
    fixed_point = np.rint(fractions * _FIXED_POINT_ONE).astype(np.int64)
    num_tables = table_idx.max(initial=-1) + 1
    num_rows = len(table_idx)
    width = col_idx.max(initial=0) + 2
    col_idx = table_idx[row_idx] * width + col_idx + 1
    # Slack rows come first, each with its corner cell in column 0, followed by the slack cell of each data row.
    slack_rows = (
        -np.bincount(col_idx, fixed_point, num_tables * width)
        .astype(np.int64)
        .reshape(num_tables, width)
    )
    slack_rows[:, 0] = -slack_rows.sum(1)
    slack = (
        np.concatenate(
            [
                slack_rows.ravel(),
                -np.bincount(row_idx, fixed_point, num_rows).astype(np.int64),
            ]
        )
        % _FIXED_POINT_ONE
    )
    row_idx = np.concatenate(
        [
            np.arange(num_tables * width) // width - num_tables,
            np.arange(num_rows),
            row_idx,
        ]
    )
    col_idx = np.concatenate(
        [np.arange(num_tables * width), table_idx * width, col_idx]
    )
    fixed_point = np.concatenate([slack, fixed_point])
    order = np.flatnonzero(fixed_point % _FIXED_POINT_ONE)
    order = order[np.argsort(row_idx[order], kind="stable")]
    fixed_point[order] = _cancel_cycles(
        fixed_point[order],
        col_idx[order],
        is_corner=((row_idx < 0) & (col_idx % width == 0))[order],
    )
    return fixed_point[len(slack) :] >> _FRACTION_BITS


def _cancel_cycles(
    fixed_point: np.ndarray, col_idx: np.ndarray, is_corner: np.ndarray
) -> np.ndarray:
    """Clear the fractional bits of every cell. The first cell of each cycle sets its rounding direction.

    A corner cell holds the fractional part of its table's total and is always first, so it always moves towards
    the nearest integer. Other cells take their direction from a different hash bit each time to avoid bias.
    """
    direction_bits = np.where(
        is_corner,
        -(fixed_point >> (_FRACTION_BITS - 1)),
        (fixed_point * 0x9E3779B1) >> 12,
    )
    column_order = np.argsort(col_idx, kind="stable")
    for bit in range(_FRACTION_BITS):
        has_bit = (fixed_point >> bit) & 1 == 1
        active_cells = np.flatnonzero(has_bit)
        active_by_column = (np.cumsum(has_bit) - 1)[column_order[has_bit[column_order]]]
        first = np.arange(len(active_cells))
        row_partner = np.arange(len(active_cells)) ^ 1
        col_partner = np.empty_like(active_cells)
        col_partner[active_by_column] = active_by_column[row_partner]
        # Cells two steps apart in a cycle have the same sign; pointer jumping finds the first cell of each sign.
        successor = col_partner[row_partner]
        while ((candidate := first[successor]) < first).any():
            first = np.minimum(first, candidate)
            successor = successor[successor]
        first_rounds_up = (
            direction_bits[active_cells[np.minimum(first, first[row_partner])]] >> bit
        ) & 1 == 1
        fixed_point[active_cells] += np.where(
            (first < first[row_partner]) == first_rounds_up, 1 << bit, -1 << bit
        )
    return fixed_point
