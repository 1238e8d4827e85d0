"""Apportion zone counts to the pieces formed by intersecting zones with buffers."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from halfmile.operators.skew import salted_join

# Each row can fan out to thousands of matches, so keys are salted at a low row count.
_ROWS_PER_TASK = 1_000
_PIECES_PER_TASK = 100_000
_COPIES_PER_ROW = 1_000


def join_pieces(
    df: DataFrame,
    pieces: DataFrame,
    keys: Sequence[str],
    key_source: DataFrame | None = None,
) -> DataFrame:
    """Join rows to the stored pieces of their zone, salting zones that are skewed on either side."""
    return salted_join(
        df,
        pieces,
        keys,
        rows_per_task=_ROWS_PER_TASK,
        key_source=key_source,
        right_rows_per_task=_PIECES_PER_TASK,
    )


def attach_counts(
    pieces: DataFrame, counts: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Inner join each piece to the count rows of its zone.

    Count rows are deduplicated before the join, and `copies` records how many times each one
    occurred.
    """
    return join_pieces(_count_copies(counts), pieces, keys, key_source=counts)


def attach_count_rows(
    pieces: DataFrame, counts: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Like `attach_counts`, but restore duplicate count rows after the join."""
    chunked_counts = (
        _count_copies(counts)
        .selectExpr(
            "*", f"explode(sequence(0, copies - 1, {_COPIES_PER_ROW})) AS copies_before"
        )
        .withColumn(
            "copies", F.expr(f"int(least(copies - copies_before, {_COPIES_PER_ROW}))")
        )
    )
    joined = join_pieces(chunked_counts, pieces, keys, key_source=counts)
    return joined.selectExpr("*", "explode(sequence(1, copies)) AS copy").drop(
        "copies", "copies_before", "copy"
    )


def expand_to_sites(
    results: DataFrame,
    members: DataFrame,
    spot_col: str = "spot",
    site_col: str = "site_id",
) -> DataFrame:
    """Fan out the results of each spot to all its `members` (`site_id`, `spot`) using a salted join."""
    members = members.selectExpr(f"spot AS {spot_col}", f"site_id AS {site_col}")
    return salted_join(members, results, [spot_col], rows_per_task=_ROWS_PER_TASK).drop(
        spot_col
    )


def apportion(count_expr: str) -> Column:
    """Return a piece's integer share of a count: count times `area_proportion`, rounded half to even."""
    return F.expr(f"int({_apportion_sql(count_expr)})")


def apportioned_total(count_expr: str, alias: str) -> Column:
    """Sum `apportion` over the output of `attach_counts`. The result is null if every count is null."""
    return F.expr(f"sum(bigint({_apportion_sql(count_expr)}) * copies) AS {alias}")


def _apportion_sql(count_expr: str) -> str:
    return f"rint(({count_expr}) * area_proportion)"


def _count_copies(counts: DataFrame) -> DataFrame:
    return counts.groupBy(*counts.columns).agg(F.count("*").alias("copies"))
