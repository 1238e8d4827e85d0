"""Co-bucket two tables so that they can be joined repeatedly without a shuffle.

Bucketing alone would put all rows of a hot key into one bucket, and so into one task that adaptive
query execution cannot split. Hot keys are therefore detected at write time and salted into lanes: each
side distributes a hot key's rows across its own parts and replicates them for the other side's parts.
The `lane` salt column is part of the bucket key.
"""

import math
from collections.abc import Sequence
from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from halfmile.operators.skew import MAX_HOT_KEYS, assign_lanes
from halfmile.runtime import run_concurrently, input_bytes
from halfmile.sources.checksums import checksum
from halfmile.sources.store import BucketSpec, TableStore

BYTES_PER_BUCKET = 256 << 20
# Each bucket is sorted by a single task, and a count row is about 20x larger in memory than in Parquet.
ROWS_PER_BUCKET = 250_000
# Spark allows at most 100,000 buckets.
_MIN_BUCKETS, _MAX_BUCKETS = 8, 1 << 16


@dataclass(frozen=True)
class JoinSide:
    """One side of a bucketed join, stored as table `name`. The version `stamp` changes whenever `rows` does.

    A key with more than `rows_per_lane` rows is hot. Lower this threshold for joins with high fan-out.
    Filters on the `sort_by` columns skip most of the data in each bucket.
    """

    name: str
    stamp: str
    rows: DataFrame
    rows_per_lane: int = 100_000
    sort_by: Sequence[str] = ()


def bucket_count(df: DataFrame) -> int:
    """Choose a bucket count from size and row count, rounded up to a power of two for stability as data grows."""
    target_buckets = max(
        input_bytes(df) / BYTES_PER_BUCKET, df.count() / ROWS_PER_BUCKET, _MIN_BUCKETS
    )
    return min(1 << math.ceil(math.log2(target_buckets)), _MAX_BUCKETS)


def write_bucketed_tables(
    store: TableStore,
    left: JoinSide,
    right: JoinSide,
    keys: Sequence[str],
    buckets: int,
) -> None:
    """Write both sides for `join_bucketed_tables`. Rows with a null join key never match and are dropped.

    A side is rewritten only if its stamp, the bucket count or the salting of a hot key has changed,
    so a large table can be reused while the small table it joins to is replaced.
    """
    keys, sides = list(keys), {"left": left, "right": right}

    def load_hot_keys(role: str, side: JoinSide) -> DataFrame:
        stamp = repr((side.stamp, keys, side.rows_per_lane))
        parts = store.ensure(
            f"{side.name}_hot_keys",
            stamp,
            lambda: _parts(side.rows, keys, side.rows_per_lane),
        )
        # Lanes are hashed to buckets, so a few per bucket balance the load; more only add replication.
        return parts.selectExpr(
            *keys, f"int(least(parts, {4 * buckets})) AS {role}_parts"
        )

    def write_if_stale(role: str, side: JoinSide) -> None:
        stamp = repr((side.stamp, bucket_spec))
        if store.stamp(side.name) != stamp:
            with_parts = side.rows.dropna(subset=keys).join(
                F.broadcast(hot_keys), keys, "left"
            )
            salted = assign_lanes(
                with_parts.fillna(1, ["left_parts", "right_parts"]), role
            )
            store.replace_bucketed(side.name, salted, bucket_spec, side.sort_by, stamp)

    left_hot_keys, right_hot_keys = run_concurrently(
        store.spark, (partial(load_hot_keys, *side) for side in sides.items())
    )
    hot_keys = left_hot_keys.join(right_hot_keys, keys, "full")
    bucket_spec = BucketSpec(buckets, [*keys, "lane"], checksum(hot_keys))
    run_concurrently(
        store.spark, (partial(write_if_stale, *side) for side in sides.items())
    )


def join_bucketed_tables(store: TableStore, left: str, right: str) -> DataFrame:
    """Inner join two tables written by `write_bucketed_tables`, possibly in an earlier session.

    Filters and projections on the result are pushed down to both scans, and the plan has no exchange.
    """
    (left_df, left_spec), (right_df, right_spec) = store.read_bucketed(
        left
    ), store.read_bucketed(right)
    if left_spec != right_spec:
        raise ValueError(
            f"{left} and {right} were not stored together, or a stop came between them; store them again"
        )
    return left_df.join(right_df.hint("merge"), list(left_spec.columns)).drop("lane")


def _parts(df: DataFrame, keys: list[str], rows_per_lane: int) -> DataFrame:
    """Return the hottest keys and their salt factor (`parts`), rounded up to a power of two to absorb minor growth."""
    counts = (
        df.dropna(subset=keys)
        .groupBy(*keys)
        .count()
        .filter(F.col("count") > rows_per_lane)
    )
    hot_keys = counts.orderBy(F.desc("count"), *keys).limit(MAX_HOT_KEYS)
    return hot_keys.selectExpr(
        *keys, f"pow(2, ceil(log2(count / {rows_per_lane}))) AS parts"
    )
