"""Helpers for comparing results as multisets of rows, ignoring order."""

import math
from datetime import datetime

from pyspark.sql import DataFrame


def rows_of(df: DataFrame) -> list[tuple]:
    return list(zip(*(column.to_pylist() for column in df.toArrow().columns)))


def assert_rows(actual, expected, rel: float = 1e-9, within: float = 0.0) -> None:
    """Assert that rows match in any order, with relative tolerance `rel` or absolute tolerance `within` for floats."""
    actual, expected = (
        _sort_rows(rows_of(rows) if isinstance(rows, DataFrame) else rows)
        for rows in (actual, expected)
    )
    for actual_row, expected_row in zip(actual, expected):
        assert len(actual_row) == len(expected_row) and all(
            _values_match(a, b, rel, within) for a, b in zip(actual_row, expected_row)
        ), (actual_row, expected_row)
    assert len(actual) == len(expected)


def _sort_rows(rows) -> list[tuple]:
    normalized_rows = [
        tuple(
            value.replace(tzinfo=None) if isinstance(value, datetime) else value
            for value in row
        )
        for row in rows
    ]
    float_columns = {
        column
        for row in normalized_rows
        for column, value in enumerate(row)
        if isinstance(value, float)
    }

    def get_sort_key(row):
        return [
            (row[i] is not None, row[i])
            for i in sorted(range(len(row)), key=lambda column: column in float_columns)
        ]

    return sorted(normalized_rows, key=get_sort_key)


def _values_match(a, b, rel: float, within: float) -> bool:
    if (
        a is not None
        and b is not None
        and (isinstance(a, float) or isinstance(b, float))
    ):
        return math.isclose(a, b, rel_tol=rel, abs_tol=within)
    return a == b
