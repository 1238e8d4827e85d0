"""Joins and window operations that keep tasks balanced when keys are skewed."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from halfmile.operators import bloom
from halfmile.runtime import (
    core_count,
    input_bytes,
    leaves_cores_idle,
    is_small_parquet_scan,
)

# Row limit for broadcasting a lookup table, assuming a few small columns per row.
MAX_BROADCAST_ROWS = 1_000_000
# Only the most frequent keys are salted. Any key past this limit has under 1 / MAX_HOT_KEYS of the rows.
MAX_HOT_KEYS = 10_000
ROWS_PER_TASK = 1_000_000
# Repetitive rows can compress to this size in Parquet. Used to identify inputs too small to be skewed.
_STORED_ROW_BYTES = 1
# Counting hot keys takes a separate job, which is not worthwhile below this row count.
_SKEW_CHECK_MIN_ROWS = 20_000


def fits_broadcast(table: DataFrame, max_rows: int | None = None) -> bool:
    """Count a table's rows to check whether it can be broadcast. Use a lower `max_rows` for wide rows."""
    return _is_broadcast_enabled(table) and table.count() <= (
        max_rows or MAX_BROADCAST_ROWS
    )


def prefilter_by_join_keys(
    facts: DataFrame, table: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Before a shuffle join, filter large `facts` by the join keys of a materialized `table`, or by their Bloom filter."""
    if leaves_cores_idle(facts):
        return facts
    if fits_broadcast(table):
        return facts.join(F.broadcast(table.select(*keys)), list(keys), "left_semi")
    return _split_by_bloom_filter(facts, table, keys)[0]


def lookup_join(
    facts: DataFrame, table: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join facts to a narrow lookup table, using a broadcast join if it fits and a salted join otherwise."""
    if fits_broadcast(table):
        return facts.join(F.broadcast(table), list(keys), how)
    return salted_join(facts, table, keys, how)


def sparse_lookup_join(
    facts: DataFrame, table: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Like `lookup_join`, but for low match rates. If the table is too large, broadcast a Bloom filter instead.

    Only fact rows that pass the filter are shuffled. A left or anti join rescans `facts` for the remaining rows.
    """
    if fits_broadcast(table):
        return facts.join(F.broadcast(table), list(keys), how)
    candidates, unmatched = _split_by_bloom_filter(facts, table, keys)
    joined = salted_join(candidates, table, keys, how)
    return (
        joined
        if how in ("inner", "left_semi")
        else joined.unionByName(unmatched, allowMissingColumns=True)
    )


def _is_broadcast_enabled(df: DataFrame) -> bool:
    return not df.sparkSession.conf.get(
        "spark.sql.autoBroadcastJoinThreshold"
    ).startswith("-")


def _split_by_bloom_filter(
    facts: DataFrame, table: DataFrame, keys: Sequence[str]
) -> tuple[DataFrame, DataFrame]:
    """Apply `bloom.split` within the broadcast limit. If a filter would not help, treat every row as a candidate."""
    if _is_broadcast_enabled(table) and bloom.keys_are_hash_compatible(
        facts, table, keys
    ):
        distinct_count = table.agg(F.approx_count_distinct(F.xxhash64(*keys))).first()[
            0
        ]
        if distinct_count <= MAX_BROADCAST_ROWS * bloom.MAX_KEYS_PER_BLOCK:
            return bloom.split(
                facts,
                table,
                keys,
                min(MAX_BROADCAST_ROWS, 1 + distinct_count // bloom.KEYS_PER_BLOCK),
            )
    return facts, facts.limit(0)


def join_aggregate(rows: DataFrame, aggregated: DataFrame, *keys: str) -> DataFrame:
    """Join rows to a table that was just aggregated by the same keys.

    Spark reuses the aggregation's partitioning for the join and then cannot split skewed partitions
    automatically, so large inputs are salted.
    """
    if _may_be_skewed(rows, ROWS_PER_TASK):
        return salted_join(rows, aggregated, keys)
    return rows.join(aggregated, list(keys))


def salted_join(
    left: DataFrame,
    right: DataFrame,
    keys: Sequence[str],
    how: str = "inner",
    *,
    rows_per_task: int = ROWS_PER_TASK,
    key_source: DataFrame | None = None,
    right_rows_per_task: int | None = None,
    tasks: int | None = None,
) -> DataFrame:
    """Perform an inner or left shuffle join, salting the hot keys of `left` to spread them across tasks.

    Matching rows of `right` are replicated for each salt value; other keys are unaffected.
    Hot keys are counted in `left`, or in `key_source` if it has the same keys and is cheaper to scan.
    Lower `rows_per_task` when each left row has many matches. The salt hashes the row and its partition
    ID, so even duplicates from different partitions are spread out, and task retries assign the same salts.

    With `right_rows_per_task`, an inner join also salts the hot keys of `right`.
    `tasks` sets the number of join partitions; by default Spark chooses it.
    """
    if right_rows_per_task and how != "inner":
        raise ValueError("Only an inner join can repeat the rows of its left side")
    keys = list(keys)
    salt_cols = []
    unsalted_right = right
    key_source = left if key_source is None else key_source
    if _may_be_skewed(key_source, rows_per_task):
        left, right = _salt_hot_keys(
            left, right, _hot_keys(key_source, keys, rows_per_task), keys, "left_salt"
        )
        salt_cols.append("left_salt")
    if right_rows_per_task and _may_be_skewed(unsalted_right, right_rows_per_task):
        right, left = _salt_hot_keys(
            right,
            left,
            _hot_keys(unsalted_right, keys, right_rows_per_task),
            keys,
            "right_salt",
        )
        salt_cols.append("right_salt")
    if tasks:
        left = repartition_for_join(left, keys + salt_cols, tasks)
    elif rows_per_task < ROWS_PER_TASK and leaves_cores_idle(left, right):
        left = repartition_for_join(left, keys + salt_cols, core_count(left))
    # Force a sort-merge join: Spark underestimates exploded and nested data and might broadcast either side.
    return left.join(right.hint("merge"), keys + salt_cols, how).drop(*salt_cols)


def _salt_hot_keys(
    skewed_df: DataFrame,
    replicated_df: DataFrame,
    hot: DataFrame,
    keys: list[str],
    salt_col: str,
) -> tuple[DataFrame, DataFrame]:
    """For hot keys, assign one salt to each row of `skewed_df` and copy each row of `replicated_df` for every salt."""
    hashed_salt = F.expr(f"nvl2(splits, pmod({_row_hash(skewed_df)}, splits), 0)")
    exploded_salts = F.expr("explode(sequence(0, coalesce(splits, 1) - 1))")
    return tuple(
        df.join(F.broadcast(hot), keys, "left")
        .withColumn(salt_col, salt_expr)
        .drop("splits")
        for df, salt_expr in ((skewed_df, hashed_salt), (replicated_df, exploded_salts))
    )


def assign_lanes(rows: DataFrame, side: str) -> DataFrame:
    """Derive a two-sided salt (`lane`) from each key's `left_parts` and `right_parts`, for the 'left' or 'right' side.

    Each row is hashed to one bucket on its own side and replicated across all buckets of the other, so
    any left and right rows with the same key share exactly one `lane`.
    """
    other_side = {"left": "right", "right": "left"}[side]
    bucket_sql = (
        f"IF({side}_parts = 1, 0, pmod({_row_hash(rows)}, {side}_parts)) AS {side}_part"
    )
    replicated = rows.selectExpr("*", bucket_sql).selectExpr(
        "*", f"explode(sequence(0, {other_side}_parts - 1)) AS {other_side}_part"
    )
    salted = replicated.withColumn(
        "lane", F.expr("bigint(left_part) * right_parts + right_part")
    )
    return salted.drop("left_part", "left_parts", "right_part", "right_parts")


def _row_hash(rows: DataFrame) -> str:
    hashable_cols = (
        f"`{name.replace('`', '``')}`"
        for name, dtype in rows.dtypes
        if "map<" not in dtype
    )
    return f"hash(spark_partition_id(), {', '.join(hashable_cols)})"


def _may_be_skewed(df: DataFrame, rows_per_task: int) -> bool:
    row_threshold = max(rows_per_task, _SKEW_CHECK_MIN_ROWS)
    return input_bytes(
        df
    ) > row_threshold * _STORED_ROW_BYTES and not is_small_parquet_scan(
        df, row_threshold
    )


def repartition_for_join(df: DataFrame, keys: list[str], partitions: int) -> DataFrame:
    """Force the partition count of a small but compute-intensive join.

    Spark resets a shuffle directly under a join to the session's partition count. Renaming a key
    across the shuffle puts a projection in between, so the join uses the requested count.
    """
    first_key, *other_keys = keys
    shuffled = df.withColumnRenamed(first_key, "shuffle_key").repartition(
        partitions, "shuffle_key", *other_keys
    )
    return shuffled.withColumnRenamed("shuffle_key", first_key)


def _hot_keys(df: DataFrame, keys: list[str], rows_per_task: int) -> DataFrame:
    max_tasks = max(
        core_count(df), int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    )
    # Salts hash to arbitrary partitions, so use several per task to balance the load.
    splits = F.expr(f"int(4 * least(ceil(count / {rows_per_task}), {max_tasks}))")
    return (
        df.groupBy(*keys)
        .count()
        .filter(F.col("count") > rows_per_task)
        .orderBy(F.desc("count"), *keys)
        .limit(MAX_HOT_KEYS)
        .select(*keys, splits.alias("splits"))
    )


def top_per_group(
    df: DataFrame, group: str, order_by: Sequence[Column | str], limit: int
) -> DataFrame:
    """Return the first `limit` rows of each group, with their 1-based `position`.

    Spark applies the limit within each task before the shuffle, so large groups add no extra cost.
    """
    position = F.row_number().over(Window.partitionBy(group).orderBy(*order_by))
    return df.withColumn("position", position).filter(F.col("position") <= limit)


def add_running_aggregate(
    df: DataFrame,
    keys: Sequence[str],
    order_col: str,
    agg_func: str,
    value: str,
    alias: str,
    bucket_width: int = 100_000,
) -> DataFrame:
    """Add the running 'sum' or 'max' of a non-negative `value`, ordered by the numeric `order_col`.

    To avoid processing a whole group in one task, `order_col` is split into ranges of `bucket_width`.
    Each bucket's running aggregate starts from the aggregate of all preceding buckets.
    """
    bucket_keys = [*keys, "span"]
    df = df.withColumn("span", F.floor(F.col(order_col) / bucket_width))
    preceding_window = (
        Window.partitionBy(*keys)
        .orderBy("span")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    prefix_aggregates = (
        df.groupBy(*bucket_keys)
        .agg(F.expr(f"{agg_func}({value}) AS of_span"))
        .select(
            *bucket_keys,
            F.coalesce(
                F.expr(f"{agg_func}(of_span)").over(preceding_window), F.lit(0)
            ).alias("carried"),
        )
    )
    running_in_bucket = F.expr(f"{agg_func}({value})").over(
        Window.partitionBy(*bucket_keys).orderBy(order_col)
    )
    result = {
        "sum": running_in_bucket + F.col("carried"),
        "max": F.greatest(running_in_bucket, "carried"),
    }[agg_func]
    return (
        df.join(prefix_aggregates, bucket_keys)
        .withColumn(alias, result)
        .drop("span", "carried")
    )
