"""Spark runtime utilities for shared scratch storage, lineage truncation and parallelism."""

import math
import tempfile
from collections.abc import Callable, Iterable, Iterator
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from functools import cache
from threading import Lock
from typing import Any
from urllib.parse import unquote
from weakref import WeakKeyDictionary

from pyspark import inheritable_thread_target
from pyspark.sql import Column, DataFrame, Observation, SparkSession

from halfmile.filesystem import Location, ScratchDirectory

# Below this input size per core, Spark coalesces a scan or a shuffle into fewer tasks than cores.
MIN_BYTES_PER_CORE = 8 << 20
# Reading more Parquet footers than this sequentially is slower than running a Spark job.
_MAX_FOOTERS = 16
# Spark's default Arrow batches can reach 64 MB, and a Python worker holds several copies of a batch.
BYTES_PER_BATCH = 2 << 20
_ARROW_BATCH_BYTES_KEY = "spark.sql.execution.arrow.maxBytesPerBatch"

_scratch_folders: WeakKeyDictionary[DataFrame, ScratchDirectory] = WeakKeyDictionary()
_limited_sessions: list[SparkSession] = []
_limit_lock = Lock()


def get_shared_folder(spark: SparkSession) -> str:
    """Return a folder that is accessible to all executors and survives executor loss."""
    folder = (
        spark.conf.get("spark.checkpoint.dir", None)
        or spark.sparkContext.getCheckpointDir()
    )
    if not folder and not spark.sparkContext.master.startswith("local"):
        raise RuntimeError(
            "Set spark.checkpoint.dir to a folder that every executor can reach."
        )
    return f"{(folder or _local_temp_folder()).rstrip('/')}/halfmile"


@cache
def _local_temp_folder() -> str:
    return tempfile.mkdtemp(prefix="halfmile-")


def create_scratch_folder(spark: SparkSession) -> ScratchDirectory:
    """Create an empty scratch folder under the shared folder. It lasts at most until the application exits."""
    return ScratchDirectory(Location(spark, f"{get_shared_folder(spark)}/scratch"))


def materialize(df: DataFrame, spark: SparkSession | None = None) -> DataFrame:
    """Write `df` to a scratch table in the shared folder and read it back.

    This truncates the lineage, survives executor loss, and gives the planner accurate size statistics.
    The table is read with `spark`, which defaults to the session of `df`.
    """
    spark = spark or df.sparkSession
    folder = create_scratch_folder(spark)
    df.write.mode("append").option(
        "mapreduce.fileoutputcommitter.marksuccessfuljobs", False
    ).parquet(folder.uri)
    table = spark.read.schema(df.schema).parquet(folder.uri)
    _scratch_folders[table] = folder
    return table


def release_materialized(*tables: DataFrame | None) -> None:
    """Delete the files of tables from `materialize` that are no longer needed. Other arguments are ignored."""
    for table in tables:
        if table is not None and table in _scratch_folders:
            _scratch_folders.pop(table).discard()


def materialize_and_measure(
    df: DataFrame, **aggregates: Column
) -> tuple[DataFrame, dict[str, Any]]:
    """Materialize `df` and return it with table-level aggregates observed during the write."""
    observation = Observation()
    table = materialize(
        df.observe(
            observation, *(expr.alias(name) for name, expr in aggregates.items())
        )
    )
    return table, observation.get


def input_bytes(df: DataFrame) -> int:
    """Return the total size of the input files of `df`. A source of unknown size is treated as very large."""
    sources = df._jdf.queryExecution().analyzed().collectLeaves()
    return sum(
        int(str(sources.apply(i).computeStats().sizeInBytes()))
        for i in range(sources.size())
    )


def is_small_parquet_scan(df: DataFrame, rows: int) -> bool:
    """Return whether `df` reads a single small Parquet table whose footers report at most `rows` rows."""
    sources = df._jdf.queryExecution().analyzed().collectLeaves()
    if sources.size() != 1 or sources.head().nodeName() != "LogicalRelation":
        return False
    relation = sources.head().relation()
    if relation.toString() != "parquet" or relation.sizeInBytes() > MIN_BYTES_PER_CORE:
        return False
    files = relation.inputFiles()
    row_counts = (
        Location(df.sparkSession, unquote(uri)).parquet_rows() for uri in files
    )
    return len(files) <= _MAX_FOOTERS and sum(row_counts) <= rows


def core_count(df: DataFrame) -> int:
    return df.sparkSession.sparkContext.defaultParallelism


def estimate_num_partitions(df: DataFrame, rows: int, rows_per_task: int) -> int:
    """Estimate the number of partitions from the row count, with at least one per core.

    Spark sizes partitions by compressed bytes, which are a poor indicator of memory use.
    """
    return max(core_count(df), math.ceil(rows / rows_per_task))


def leaves_cores_idle(*dfs: DataFrame) -> bool:
    """Return whether the inputs are so small that Spark would schedule fewer tasks than it has cores."""
    return sum(map(input_bytes, dfs)) < core_count(dfs[0]) * MIN_BYTES_PER_CORE


def repartition_if_small(df: DataFrame, *keys: str) -> DataFrame:
    """Repartition a small input across all cores before expensive work. Large inputs already have enough partitions."""
    return df.repartition(core_count(df), *keys) if leaves_cores_idle(df) else df


@contextmanager
def small_batches(spark: SparkSession) -> Iterator[None]:
    """Limit Arrow batches to `BYTES_PER_BATCH` within this context, unless the session already sets a limit.

    Rows are never split, regardless of size. Threads may enter concurrently; the last to exit unsets the limit.
    """
    with _limit_lock:
        should_limit = spark in _limited_sessions or not spark.conf.get(
            _ARROW_BATCH_BYTES_KEY, None
        )
        if should_limit:
            spark.conf.set(_ARROW_BATCH_BYTES_KEY, BYTES_PER_BATCH)
            _limited_sessions.append(spark)
    try:
        yield
    finally:
        if should_limit:
            with _limit_lock:
                _limited_sessions.remove(spark)
                if spark not in _limited_sessions:
                    spark.conf.unset(_ARROW_BATCH_BYTES_KEY)


def run_concurrently(spark: SparkSession, actions: Iterable[Callable[[], Any]]) -> list:
    """Run independent Spark actions concurrently and return their results in input order."""
    actions = list(actions)
    with ThreadPoolExecutor(max(len(actions), 1)) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
        return [future.result() for future in futures]
