"""Expressions for counts that may be null, zero or negative."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def total(column: Column | str) -> Column:
    """Sum a column, treating nulls as 0."""
    return F.coalesce(F.sum(column), F.lit(0))


def ratio(numerator: str, denominator: str) -> Column:
    """Divide two SQL expressions, returning null unless the denominator is positive."""
    return F.expr(
        f"CASE WHEN ({denominator}) > 0 THEN ({numerator}) / ({denominator}) END"
    )
