"""Update and merge operations, expressed as DataFrame transformations."""

from collections.abc import Mapping, Sequence
from functools import reduce
from typing import Any

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def union_all(dfs: Sequence[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, keeping duplicates. Missing columns are filled with null."""
    return reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), dfs)


def update_where(
    df: DataFrame, condition: Column, values: Mapping[str, Any]
) -> DataFrame:
    """Update several columns at once where `condition`, evaluated on the original row, is true."""
    return df.withColumns(
        {
            name: F.when(condition, value).otherwise(F.col(name))
            for name, value in values.items()
        }
    )


def split_on_null_key(
    df: DataFrame, keys: Sequence[str]
) -> tuple[DataFrame, DataFrame]:
    """Split `df` into rows with no null key columns and rows with at least one."""
    keys_not_null = " AND ".join(f"{key} IS NOT NULL" for key in keys)
    return df.filter(keys_not_null), df.filter(f"NOT ({keys_not_null})")


def greatest_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str], **aggregates: str
) -> DataFrame:
    """For each key, return the `order_by` columns (integer or boolean) of the row that sorts highest by them.

    Nulls sort lowest. This uses an aggregation rather than a window, so skewed keys are reduced
    map-side. `aggregates` adds columns, given as SQL expressions over all of a key's rows.
    """
    dtypes = dict(df.dtypes)
    # Arrays are compared in a tight loop, which is much faster than comparing a wide struct field by field.
    ranked = df.selectExpr(
        "*", f"array({', '.join(f'bigint({name})' for name in order_by)}) AS rank"
    )
    extra_aggs = (F.expr(sql).alias(name) for name, sql in aggregates.items())
    columns = (
        f"{dtypes[name]}(rank[{position}]) AS {name}"
        for position, name in enumerate(order_by)
    )
    return (
        ranked.groupBy(*keys)
        .agg(F.max("rank").alias("rank"), *extra_aggs)
        .selectExpr(*keys, *columns, *aggregates)
    )


def upsert(
    existing: DataFrame | None, updates: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Upsert `updates` into `existing`, replacing rows with matching keys. Key matching is null-safe."""
    if existing is None:
        return updates
    join_condition = F.expr(
        " AND ".join(f"stored.{key} <=> changes.{key}" for key in keys)
    )
    return (
        existing.alias("stored")
        .join(updates.alias("changes"), join_condition, "left_anti")
        .unionByName(updates)
    )


def add_totals(
    existing: DataFrame | None, increments: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Add `increments` to `existing`, summing non-key columns by key and ignoring nulls. Key matching is null-safe."""
    if existing is None:
        return increments
    sums = (F.sum(name).alias(name) for name in increments.columns if name not in keys)
    return (
        existing.unionByName(increments)
        .groupBy(*keys)
        .agg(*sums)
        .select(increments.columns)
    )
