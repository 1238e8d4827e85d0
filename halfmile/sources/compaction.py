"""Compact incrementally loaded warehouse tables into a few large files per partition.

Only partitions with new rows are rewritten; the others keep their files. Each row's load number and
the list of processed files are preserved, so later loads, merges and streams are unaffected.
"""

import math
from collections.abc import Sequence
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from halfmile.operators.skew import lookup_join
from halfmile.runtime import run_concurrently, core_count, input_bytes
from halfmile.sources.checksums import checksum
from halfmile.sources.layouts import CODE_DIGITS, SLICE_TAGS
from halfmile.sources.store import (
    Load,
    Warehouse,
    decode_partition_values,
    encode_partition_values,
)

TARGET_FILE_BYTES = 128 << 20
# File sizes are estimated from the old files, then measured. Partitions far off target get up to this many rewrites.
_MAX_RESIZE_PASSES = 3


class CompactionError(RuntimeError):
    """Raised when the compacted rows differ from the original rows. No data has been replaced."""


def compact(warehouse: Warehouse, target_bytes: int = TARGET_FILE_BYTES) -> None:
    """Compact all tables that have new loads in a single atomic commit.

    Tables with year, job type and segment columns are partitioned by them, with null treated as a
    regular partition value. The old files are left in place for the caller to expire.
    """
    if target_bytes < 1:
        raise ValueError(f"The target size must be positive, not {target_bytes}")
    last_loads = {
        name: int(table["loads"][-1])
        for name, table in warehouse.contents().items()
        if table["loads"]
    }
    if last_loads:
        load = warehouse.begin()
        rewrites = (
            partial(_compact_table, warehouse, load, *entry, target_bytes)
            for entry in last_loads.items()
        )
        run_concurrently(warehouse.spark, rewrites)
        load.commit()


def _compact_table(
    warehouse: Warehouse, load: Load, name: str, last_load: int, target_bytes: int
) -> None:
    table = warehouse.find(name, numbered=True).filter(F.col("load") <= last_load)
    partition_cols = list(SLICE_TAGS) if set(SLICE_TAGS) <= set(table.columns) else []
    last_compaction = warehouse.contents()[name].get("compacted", {"last_load": 0})
    # Safe to collect: each partition is a folder, so there are no more partitions than files Spark already lists.
    partitions = table.groupBy(*partition_cols).agg(
        F.count("*").alias("rows"), F.max("load").alias("load")
    )
    partitions = (
        partitions.select(_partition_key(partition_cols), "rows", "load")
        .filter("rows > 0")
        .collect()
    )
    files_per_row = (
        input_bytes(table) / max(sum(p.rows for p in partitions), 1) / target_bytes
    )
    target_file_counts = {
        p.slice: p.rows * files_per_row
        for p in partitions
        if p.load > last_compaction["last_load"]
    }
    is_rewritten = _partition_key(partition_cols).isin(list(target_file_counts))
    folder = load.compaction_folder(name)

    def read_compacted() -> DataFrame:
        return decode_partition_values(
            table.sparkSession.read.schema(table.schema).parquet(folder.uri),
            partition_cols,
        )

    _write_partitions(table, partition_cols, target_file_counts, folder.uri)
    for _ in range(_MAX_RESIZE_PASSES):
        if not (
            target_file_counts := _find_partitions_to_resize(
                read_compacted(), partition_cols, target_bytes
            )
        ):
            break
        _write_partitions(table, partition_cols, target_file_counts, folder.uri)
    checksums = run_concurrently(
        warehouse.spark,
        (
            partial(checksum, df)
            for df in (table.filter(is_rewritten), read_compacted())
        ),
    )
    if checksums[0] != checksums[1]:
        raise CompactionError(f"The rows in {folder.uri} are not those of table {name}")
    load.supersede(
        name,
        last_load,
        partition_cols,
        _list_unchanged_partitions(table, read_compacted(), len(partition_cols)),
    )


def _partition_key(partition_cols: Sequence[str]) -> Column:
    """Encode a row's partition values as one string. It reads no other columns, so filters on it prune partitions."""
    return F.concat_ws(
        "/", *(F.coalesce(F.hex(c), F.lit("null")) for c in partition_cols)
    ).alias("slice")


def _write_partitions(
    table: DataFrame,
    partition_cols: list[str],
    target_file_counts: dict[str, float],
    folder: str,
) -> None:
    """Write each given partition as roughly its target number of files, in separate tasks and sorted by geocode."""
    file_counts = [
        (name, max(1, round(count))) for name, count in target_file_counts.items()
    ]
    num_tasks = max(math.ceil(sum(target_file_counts.values())), core_count(table))
    file_counts_df = table.sparkSession.createDataFrame(
        file_counts, "slice string, files int"
    )
    df = lookup_join(
        table.select("*", _partition_key(partition_cols)).filter(
            F.col("slice").isin(list(target_file_counts))
        ),
        file_counts_df,
        ["slice"],
    )
    file_index = F.pmod(
        F.xxhash64(F.spark_partition_id(), *table.columns), F.col("files")
    )
    with_task_id = df.withColumn(
        "task", F.pmod(file_index + F.hash("slice"), F.lit(num_tasks)).cast("int")
    )
    with_task_id = encode_partition_values(
        with_task_id.select(*table.columns, "task"), partition_cols
    ).repartitionById(num_tasks, "task")
    sorted_df = with_task_id.drop("task").sortWithinPartitions(
        *partition_cols, *(c for c in table.columns if c in CODE_DIGITS), "load"
    )
    # The folder is exclusive to this compaction, so only its earlier attempts at these partitions are overwritten.
    writer = sorted_df.write.options(
        partitionOverwriteMode="dynamic", maxRecordsPerFile=0
    )
    writer.parquet(folder, mode="overwrite", partitionBy=partition_cols)


def _find_partitions_to_resize(
    compacted: DataFrame, partition_cols: list[str], target_bytes: int
) -> dict[str, float]:
    """Return target file counts for partitions whose mean file size is below 0.5x or above 1.5x the target.

    Partitions with a single undersized file are skipped.
    """
    files = compacted.select(
        *partition_cols, "_metadata.file_path", "_metadata.file_size"
    ).distinct()
    partitions = files.groupBy(_partition_key(partition_cols)).agg(
        F.count("*").alias("files"), F.sum("file_size").alias("size")
    )
    with_targets = partitions.withColumn("needed", F.col("size") / target_bytes)
    to_resize = with_targets.filter(
        "files > greatest(1, 2 * needed) OR needed > 1.5 * files"
    )
    return dict(to_resize.select("slice", "needed").collect())


def _list_unchanged_partitions(
    table: DataFrame, compacted: DataFrame, depth: int
) -> list[str]:
    """List partition folders from earlier compactions that `compacted` does not replace, relative to the table root."""
    old, new = (
        {tuple(path.split("/")[-depth - 2 : -1]) for path in df.inputFiles()}
        for df in (table, compacted)
    )
    rewritten = {folder[1:] for folder in new}
    return sorted(
        "/".join(parts)
        for parts in old
        if parts[0].startswith("compacted=") and parts[1:] not in rewritten
    )
