"""Helpers for passing input columns through an operator and for grouping rows on skewed keys."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from halfmile.operators.skew import sparse_lookup_join
from halfmile.runtime import materialize, materialize_and_measure, release_materialized

_PACKED_PREFIX = "row:"


def pack_columns(df: DataFrame, **temp_columns: Column) -> DataFrame:
    """Prefix all input columns to avoid name collisions, and add `temp_columns`."""
    passthrough = (
        _quoted_column(name).alias(_PACKED_PREFIX + name) for name in df.columns
    )
    return df.select(
        *passthrough, *(value.alias(name) for name, value in temp_columns.items())
    )


def unpack_columns(packed: DataFrame, **results: Column) -> DataFrame:
    """Restore the columns prefixed by `pack_columns`. Each result replaces a same-named column or is appended."""
    original_names = (
        name.removeprefix(_PACKED_PREFIX)
        for name in packed.columns
        if name.startswith(_PACKED_PREFIX)
    )
    columns = {
        name.lower(): _quoted_column(_PACKED_PREFIX + name).alias(name)
        for name in original_names
    }
    columns.update((name.lower(), value.alias(name)) for name, value in results.items())
    return packed.select(*columns.values())


def _quoted_column(name: str) -> Column:
    return F.col("`" + name.replace("`", "``") + "`")


def digest(value: Column) -> Column:
    """Return the first 128 bits of a text's SHA-256 as a compact shuffle key. Null is treated as empty."""
    return F.unhex(
        F.substring(F.sha2(F.coalesce(value.cast("string"), F.lit("")), 256), 1, 32)
    )


def document_key() -> Column:
    """Return a join key that distinguishes documents even with duplicate or null ids. It sorts by id, nulls last."""
    return F.expr(
        "struct(doc_id IS NULL AS unnamed, doc_id AS id, xxhash64(text) AS tag)"
    )


def shuffle_partitions(df: DataFrame) -> int:
    return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def with_salt(df: DataFrame, *spread_by: str) -> DataFrame:
    """Add a `salt` column that spreads each key's rows across shuffle partitions and is deterministic on retry."""
    return df.withColumn(
        "salt",
        F.pmod(F.xxhash64(*spread_by), F.lit(shuffle_partitions(df))).cast("int"),
    )


def with_group_totals(
    rows: DataFrame,
    keys: Sequence[str],
    spread_by: str,
    having: str = "true",
    **aggs: tuple[str, str],
) -> DataFrame:
    """Add group aggregates, such as `first=("min", "id")`, to each row without moving a whole group to one task.

    Partial aggregates are computed per salted key, merged per group, and joined back on the salted key.
    The aggregate function must be 'min', 'max' or 'sum'. Groups that fail `having` are dropped.
    """
    salted = with_salt(rows, spread_by)
    salted_keys = [*keys, "salt"]
    group_window = Window.partitionBy(*keys)
    partials = salted.groupBy(*salted_keys).agg(
        *(F.expr(f"{func}({col}) AS {name}") for name, (func, col) in aggs.items())
    )
    merged = (
        F.expr(f"{func}({name})").over(group_window).alias(name)
        for name, (func, _) in aggs.items()
    )
    return salted.join(
        partials.select(*salted_keys, *merged).filter(having).hint("merge"), salted_keys
    ).drop("salt")


def with_group_rank(
    rows: DataFrame, group: str, order_by: Sequence[Column | str]
) -> DataFrame:
    """Add each row's zero-based `rank` within its `group`, which must be non-null, and the group size as `rows`.

    Large groups are range-partitioned across tasks, even if all their rows are equal. Each partition numbers
    its rows locally, and offsets are computed from per-partition counts. Ties are broken arbitrarily.
    """
    with_row_ids = materialize(
        rows.withColumn("place", F.monotonically_increasing_id())
    )
    sort_keys = [group, *order_by, "place"]
    ordered = with_row_ids.repartitionByRange(*sort_keys).sortWithinPartitions(
        *sort_keys
    )
    position_cols = {
        "place": F.monotonically_increasing_id(),
        "task": F.spark_partition_id(),
    }
    numbered = materialize(ordered.withColumns(position_cols))
    release_materialized(with_row_ids)
    partition_stats = numbered.groupBy(group, "task").agg(
        F.max("place").alias("last"), F.count("*").alias("length")
    )
    group_window = Window.partitionBy(group)
    offset = F.sum("length").over(group_window.orderBy("task")) - 1 - F.col("last")
    offsets = partition_stats.select(
        group,
        "task",
        offset.alias("shift"),
        F.sum("length").over(group_window).alias("rows"),
    )
    joined = numbered.join(offsets.hint("merge"), [group, "task"])
    return joined.withColumn("rank", F.col("place") + F.col("shift")).drop(
        "place", "task", "shift"
    )


def split_by_group_size(
    rows: DataFrame, group: str, limit: int
) -> tuple[DataFrame, DataFrame | None]:
    """Return the rows of groups with at most `limit` rows, and the rows of larger groups (None if there are none)."""
    sizes = rows.groupBy(group).count()
    hot_keys, metrics = materialize_and_measure(
        sizes.filter(F.col("count") > limit).select(group), groups=F.count("*")
    )
    if not metrics["groups"]:
        return rows, None
    return sparse_lookup_join(rows, hot_keys, [group], "left_anti"), sparse_lookup_join(
        rows, hot_keys, [group], "left_semi"
    )
