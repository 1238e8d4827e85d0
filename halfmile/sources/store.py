"""Crash-safe, versioned Parquet storage for output tables.

Every write goes to a new numbered folder and becomes visible only once its commit marker is
written. Nothing is overwritten or deleted, so readers always see the last committed write. Only
one job may write to an output folder at a time.
"""

import json
import logging
import math
import uuid
from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from contextlib import contextmanager
from functools import partial
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from halfmile.filesystem import Location
from halfmile.operators.merging import union_all
from halfmile.operators.skew import lookup_join
from halfmile.runtime import (
    run_concurrently,
    get_shared_folder,
    estimate_num_partitions,
)

_log = logging.getLogger(__name__)

_MARKER = "_finished.json"
_NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"
_EMPTY_TABLE_ENTRY = {"fields": {}, "loads": []}
_LOAD_FIELD = {"name": "load", "type": "integer", "nullable": True, "metadata": {}}
# Target rows per write task. Each task sorts its rows by output partition before writing.
ROWS_PER_WRITE = 200_000


def output_folder(spark: SparkSession, folder: str | None) -> Location:
    """Return the given folder, defaulting to a new one under the cluster's shared folder."""
    if not folder:
        folder = f"{get_shared_folder(spark)}/output/{uuid.uuid4().hex}"
        _log.info("No output folder was given; writing to %s", folder)
    return Location(spark, folder)


def _list_numbered_folders(folder: Location) -> list[str]:
    return [name for name in folder.names() if name.isdigit()]


def _next_number(folder: Location) -> str:
    return f"{max(map(int, _list_numbered_folders(folder)), default=0) + 1:08d}"


def _finished(folder: Location) -> Iterator[tuple[str, dict]]:
    """Yield the number and parsed marker of each committed write in a folder, newest first."""
    for number in reversed(_list_numbered_folders(folder)):
        marker_path = folder / f"{number}/{_MARKER}"
        if marker_path.exists():
            yield number, json.loads(marker_path.read_text())


def _read(
    spark: SparkSession, base_path: str, schema: dict, subfolders: Sequence[str] = ("",)
) -> DataFrame:
    read_schema = StructType.fromJson(schema)
    df = (
        spark.read.schema(read_schema)
        .option("basePath", base_path)
        .parquet(*(f"{base_path}/{folder}" for folder in subfolders))
    )
    # Spark puts partition columns last on read, so restore the original column order.
    return df.selectExpr(
        *(f"`{name.replace('`', '``')}`" for name in read_schema.names)
    )


def _read_partitions(
    table_dir: Location, schema: dict, partition_versions: Mapping[str, str]
) -> DataFrame:
    """Read each partition folder from the version that wrote it."""
    folders_by_version: dict[str, list[str]] = {}
    for folder, version in partition_versions.items():
        folders_by_version.setdefault(version, []).append(folder)
    dfs = [
        _read(table_dir.spark, f"{table_dir.uri}/{version}", schema, folders)
        for version, folders in folders_by_version.items()
    ]
    return union_all(
        dfs or [table_dir.spark.createDataFrame([], StructType.fromJson(schema))]
    )


def partition_folder(**values: str | int | None) -> str:
    """Build the Hive-style partition path for these values, which must not need escaping."""
    return "/".join(
        f"{name}={_NULL_PARTITION if value is None else value}"
        for name, value in values.items()
    )


def encode_partition_values(df: DataFrame, partition_by: Sequence[str]) -> DataFrame:
    """Hex-encode unsafe partition strings. Spark treats empty strings as null, and filesystems may ignore case."""
    encode_sql = r"IF({0} RLIKE r'^[A-Z0-9]+\z', {0}, concat('x-', hex({0})))"
    return df.withColumns(
        {
            name: F.expr(encode_sql.format(name))
            for name in _string_columns(df, partition_by)
        }
    )


def decode_partition_values(df: DataFrame, partition_by: Sequence[str]) -> DataFrame:
    """Reverse `encode_partition_values`. Partition pruning still applies to filters on the decoded columns."""
    decode_sql = "IF({0} LIKE 'x-%', string(unhex(substring({0}, 3))), {0})"
    return df.withColumns(
        {
            name: F.expr(decode_sql.format(name))
            for name in _string_columns(df, partition_by)
        }
    )


def _string_columns(df: DataFrame, columns: Sequence[str]) -> list[str]:
    return [name for name, dtype in df.dtypes if name in columns and dtype == "string"]


class BucketSpec(NamedTuple):
    """A table's bucketing scheme. Tables are compatible if all fields match, including the free-form `label`."""

    number: int
    columns: list[str]
    label: str = ""


@contextmanager
def _temp_catalog_table(spark: SparkSession) -> Iterator[str]:
    """Yield a name for an external table that is dropped on exit. Spark supports bucketing only via its catalog."""
    name = f"halfmile_{uuid.uuid4().hex}"
    try:
        yield name
    finally:
        spark.sql(f"DROP TABLE IF EXISTS {name}")


class TableStore:
    """Tables stored as versioned snapshots. A version may carry a `stamp` that identifies its inputs."""

    def __init__(self, spark: SparkSession, folder: str | None = None):
        self.spark = spark
        self.root = output_folder(spark, folder)

    def is_in(self, folder: str) -> bool:
        return Location(self.spark, folder).qualified_uri() == self.root.qualified_uri()

    def replace(
        self,
        name: str,
        df: DataFrame,
        partition_by: Sequence[str] = (),
        stamp: str = "",
        **parquet_options,
    ) -> DataFrame:
        """Write `df` as a new version and read it back. `df` may depend on the current version."""
        table_dir = self.root / name
        version_dir = table_dir / _next_number(table_dir)
        df.write.options(**parquet_options).partitionBy(*partition_by).parquet(
            version_dir.uri
        )
        schema = df.schema.jsonValue()
        (version_dir / _MARKER).write_text(
            json.dumps({"schema": schema, "stamp": stamp})
        )
        return _read(self.spark, version_dir.uri, schema)

    def replace_bucketed(
        self,
        name: str,
        df: DataFrame,
        bucket_spec: BucketSpec,
        sort_by: Sequence[str] = (),
        stamp: str = "",
    ) -> None:
        """Like `replace`, but write one file per bucket, sorted by `sort_by` and then by the bucket columns."""
        table_dir = self.root / name
        version_dir = table_dir / _next_number(table_dir)
        writer = df.repartition(
            bucket_spec.number, *bucket_spec.columns
        ).write.bucketBy(bucket_spec.number, bucket_spec.columns)
        with _temp_catalog_table(self.spark) as temp_table:
            writer.sortBy(*sort_by, *bucket_spec.columns).saveAsTable(
                temp_table, "parquet", path=version_dir.qualified_uri()
            )
        marker = {
            "schema": df.schema.jsonValue(),
            "stamp": stamp,
            "buckets": bucket_spec,
        }
        (version_dir / _MARKER).write_text(json.dumps(marker))

    def read_bucketed(self, name: str) -> tuple[DataFrame, BucketSpec]:
        """Read a table written by `replace_bucketed` through the catalog, so that Spark can use its bucketing."""
        version, marker = next(_finished(self.root / name), (None, {}))
        if "buckets" not in marker:
            raise FileNotFoundError(f"No bucketed table {name} in {self.root.uri}")
        bucket_spec = BucketSpec(*marker["buckets"])
        schema = StructType.fromJson(marker["schema"]).toNullable()
        path = json.dumps(
            (self.root / f"{name}/{version}").qualified_uri(), ensure_ascii=False
        )
        with _temp_catalog_table(self.spark) as temp_table:
            self.spark.sql(
                f"""
                CREATE TABLE {temp_table} ({schema.toDDL()}) USING parquet LOCATION {path}
                CLUSTERED BY ({", ".join(bucket_spec.columns)}) INTO {bucket_spec.number} BUCKETS"""
            )
            return self.spark.table(temp_table).select(schema.names), bucket_spec

    def replace_parts(
        self,
        name: str,
        df: DataFrame,
        partition_expr: Column,
        stamp: str,
        keep_others: bool = True,
    ) -> DataFrame:
        """Like `replace`, but write only the partitions in `df`. With `keep_others`, reuse the rest without copying."""
        table_dir = self.root / name
        partition_versions = (
            next((marker["parts"] for _, marker in _finished(table_dir)), {})
            if keep_others
            else {}
        )
        version = _next_number(table_dir)
        version_dir = table_dir / version
        df.withColumn("part", partition_expr).write.partitionBy("part").parquet(
            version_dir.uri
        )
        partition_versions |= {
            folder: version
            for folder in version_dir.names()
            if folder.startswith("part=")
        }
        (version_dir / _MARKER).write_text(
            json.dumps(
                {
                    "schema": df.schema.jsonValue(),
                    "stamp": stamp,
                    "parts": partition_versions,
                }
            )
        )
        return self.read(name)

    def replace_partitions(
        self,
        name: str,
        df: DataFrame,
        partition_by: Sequence[str],
        kept: Iterable[str],
        stamp: str,
        **parquet_options,
    ) -> None:
        """Like `replace`, but reuse the current version's `kept` partition folders. `df` must have no rows in them."""
        table_dir = self.root / name
        current_versions = self.partitions(name)
        version, written_folders = _next_number(table_dir), [""]
        version_dir = table_dir / version
        df.write.options(**parquet_options).partitionBy(*partition_by).parquet(
            version_dir.uri
        )
        for _ in partition_by:
            written_folders = [
                f"{parent}/{child}"
                for parent in written_folders
                for child in (version_dir / parent).names()
                if "=" in child
            ]
        partition_versions = {folder: current_versions[folder] for folder in kept} | {
            folder[1:]: version for folder in written_folders
        }
        marker = {
            "schema": df.schema.jsonValue(),
            "stamp": stamp,
            "partitions": partition_versions,
        }
        (version_dir / _MARKER).write_text(json.dumps(marker))

    def partitions(self, name: str) -> dict[str, str]:
        """Map each partition folder to its version, for a table written by `replace_partitions`."""
        return next(
            (marker.get("partitions", {}) for _, marker in _finished(self.root / name)),
            {},
        )

    def find(self, name: str, stamp: str | None = None) -> DataFrame | None:
        """Read the current version, or the latest one with the given stamp. Return None if not found."""
        table_dir = self.root / name
        for version, marker in _finished(table_dir):
            if stamp not in (None, marker["stamp"]):
                continue
            if "partitions" in marker:
                return _read_partitions(
                    table_dir, marker["schema"], marker["partitions"]
                )
            if "parts" not in marker:
                return _read(self.spark, f"{table_dir.uri}/{version}", marker["schema"])
            paths = (
                f"{table_dir.uri}/{part_version}/{folder}"
                for folder, part_version in marker["parts"].items()
            )
            return self.spark.read.schema(
                StructType.fromJson(marker["schema"])
            ).parquet(*paths)
        return None

    def read(self, name: str, stamp: str | None = None) -> DataFrame:
        df = self.find(name, stamp)
        if df is None:
            raise FileNotFoundError(
                f"No table {name} in {self.root.uri}"
                + (f" from {stamp}" if stamp else "")
            )
        return df

    def read_partitions(self, name: str, predicate: Callable[[str], bool]) -> DataFrame:
        """Read the partitions of a `replace_partitions` table that match `predicate`, without listing other files."""
        for _, marker in _finished(self.root / name):
            partition_versions = {
                folder: version
                for folder, version in marker["partitions"].items()
                if predicate(folder)
            }
            return _read_partitions(
                self.root / name, marker["schema"], partition_versions
            )
        raise FileNotFoundError(f"No table {name} in {self.root.uri}")

    def stamp(self, name: str) -> str | None:
        """Return the current version's stamp, or None if no version exists."""
        return next(
            (marker["stamp"] for _, marker in _finished(self.root / name)), None
        )

    def ensure(
        self,
        name: str,
        stamp: str,
        build: Callable[[], DataFrame],
        partition_by: Sequence[str] = (),
    ) -> DataFrame:
        """Replace the table with `build()` unless its current version already has this stamp."""
        return (
            self.read(name)
            if self.stamp(name) == stamp
            else self.replace(name, build(), partition_by, stamp)
        )


class Warehouse:
    """Append-only tables with atomic multi-table loads.

    Each commit marker lists every table's loads so far, so a read only needs to open one marker. A
    table's earlier loads may be compacted into other folders, where rows keep their original load ID.
    """

    def __init__(self, spark: SparkSession, folder: str | None = None):
        self.spark = spark
        self.root = output_folder(spark, folder)
        self._loads = self.root / "_loads"

    def begin(self) -> "Load":
        """Start a load with a new load ID. IDs are never reused, even if the load is interrupted."""
        return self._begin(1)

    def load_separately(
        self,
        tables: Mapping[str, DataFrame],
        key_col: str,
        partition_by: Sequence[str] = (),
    ) -> None:
        """Append each table's rows as one load per value of `key_col`, committing all loads atomically.

        Uses one write per table and one marker, regardless of the number of loads. Inputs should be materialised.
        """
        # Each load is a folder and a marker entry, so these collected lists are no larger than the marker.
        counts_by_table = run_concurrently(
            self.spark,
            (
                df.groupBy(key_col).count().orderBy(key_col).collect
                for df in tables.values()
            ),
        )
        if not any(counts_by_table):
            return
        load = self._begin(sum(map(len, counts_by_table)))
        writes = []
        load_ids = iter(load.numbers)
        for (name, df), key_counts in zip(tables.items(), counts_by_table):
            if loads := [
                (key, row_count, next(load_ids)) for key, row_count in key_counts
            ]:
                writes.append(
                    partial(
                        load.append_separately, name, df, key_col, loads, partition_by
                    )
                )
        run_concurrently(self.spark, writes)
        load.commit()

    def _begin(self, num_loads: int) -> "Load":
        first_id = int(_next_number(self._loads))
        load_ids = [
            f"{load_id:08d}" for load_id in range(first_id, first_id + num_loads)
        ]
        (self._loads / f"{load_ids[-1]}/_started").write_text("")
        return Load(self, load_ids, self._loads / f"{load_ids[-1]}/{_MARKER}")

    def last_load(self) -> int:
        """Return the ID of the latest committed load, or 0 if there is none."""
        return next((int(load_id) for load_id, _ in _finished(self._loads)), 0)

    def contents(self) -> dict[str, dict]:
        """Return each table's metadata: `fields` by name, `compacted` folders, later `loads` and the latest `stamp`."""
        return next((marker["tables"] for _, marker in _finished(self._loads)), {})

    def tables(self) -> set[str]:
        return set(self.contents())

    def stamp(self, name: str) -> str | None:
        """Return the stamp of the last load that wrote to this table, or None if there is no such load."""
        return self.contents().get(name, {}).get("stamp")

    def find(
        self, name: str, after: int = 0, numbered: bool = False
    ) -> DataFrame | None:
        """Read the table's committed loads with an ID greater than `after`, or return None if there are none.

        With `numbered`, include each row's load ID in a `load` column.
        """
        metadata = self.contents().get(name, _EMPTY_TABLE_ENTRY)
        base_path = f"{self.root.uri}/{name}"
        dfs = []
        schema = {"fields": [*metadata["fields"].values(), _LOAD_FIELD]}
        compacted = metadata.get("compacted")
        if compacted and compacted["last_load"] > after:
            compacted_df = _read(self.spark, base_path, schema, compacted["folders"])
            dfs.append(
                decode_partition_values(compacted_df, compacted["partition_by"]).filter(
                    F.col("load") > after
                )
            )
        if load_folders := [
            f"load={load_id}" for load_id in metadata["loads"] if int(load_id) > after
        ]:
            dfs.append(_read(self.spark, base_path, schema, load_folders))
        if not dfs:
            return None
        return union_all(dfs) if numbered else union_all(dfs).drop("load")

    def stream(self, name: str, schema: StructType, **options) -> DataFrame:
        """Stream the `schema` columns of the loads committed so far. Rows are emitted again after compaction."""
        metadata = self.contents().get(name, _EMPTY_TABLE_ENTRY)
        base_path = f"{self.root.uri}/{name}"

        def read_stream(folders: list[str]) -> DataFrame:
            # The number of sources must not change across restarts, so create one even if there are no folders.
            reader = self.spark.readStream.schema(schema).options(
                **options, **({"basePath": base_path} if folders else {})
            )
            return reader.parquet(
                f"{base_path}/{{{','.join(folders or ['none'])}}}"
            ).select(schema.names)

        loads_df = read_stream([f"load={load_id}" for load_id in metadata["loads"]])
        compacted = metadata.get("compacted")
        if not compacted:
            return loads_df.unionByName(read_stream([]))
        return loads_df.unionByName(
            decode_partition_values(
                read_stream(compacted["folders"]), compacted["partition_by"]
            )
        )

    def read(self, name: str) -> DataFrame:
        df = self.find(name)
        if df is None:
            raise FileNotFoundError(f"No table {name} in {self.root.uri}")
        return df


class Load:
    """A warehouse transaction whose writes are invisible until `commit`. It covers one load per ID in `numbers`."""

    def __init__(
        self, warehouse: Warehouse, load_ids: Sequence[str], marker_path: Location
    ):
        self._warehouse = warehouse
        self.numbers = load_ids
        self._number = load_ids[-1]
        self._marker = marker_path
        self._schemas: dict[str, dict] = {}
        self._written: dict[str, list[str]] = {}
        self._compacted: dict[str, dict] = {}

    def append(
        self, name: str, df: DataFrame, partition_by: Sequence[str] = ()
    ) -> DataFrame:
        """Append `df` to a table, creating the table if needed, and read back the written rows."""
        path = f"{self._warehouse.root.uri}/{name}/load={self._number}"
        df.write.partitionBy(*partition_by).parquet(path)
        self._schemas[name], self._written[name] = df.schema.jsonValue(), [self._number]
        return _read(self._warehouse.spark, path, self._schemas[name])

    def append_separately(
        self,
        name: str,
        df: DataFrame,
        key_col: str,
        loads: Sequence[tuple],
        partition_by: Sequence[str] = (),
    ) -> None:
        """Append `df` as one load per value of `key_col`. `loads` holds (key, row count, ID from `numbers`) tuples."""
        # Wrap the join key in a struct to make the join null-safe.
        load_plan_df = df.sparkSession.createDataFrame(
            [
                ((key,), math.ceil(row_count / ROWS_PER_WRITE), load_id)
                for key, row_count, load_id in loads
            ],
            f"load_key struct<{key_col}: {df.schema[key_col].dataType.simpleString()}>, load_files int, load string",
        )
        joined_df = lookup_join(
            df.withColumn("load_key", F.struct(key_col)), load_plan_df, ["load_key"]
        )
        salt = F.pmod(
            F.xxhash64(F.spark_partition_id(), *df.columns), F.col("load_files")
        ).alias("load_file")
        num_partitions = estimate_num_partitions(
            df, sum(row_count for _, row_count, _ in loads), ROWS_PER_WRITE
        )
        repartitioned_df = (
            joined_df.select(*df.columns, "load", salt)
            .repartition(num_partitions, "load", "load_file")
            .drop("load_file")
        )
        repartitioned_df.write.parquet(
            f"{self._warehouse.root.uri}/{name}", "append", ["load", *partition_by]
        )
        self._schemas[name], self._written[name] = df.schema.jsonValue(), [
            load_id for *_, load_id in loads
        ]

    def compaction_folder(self, name: str) -> Location:
        """Return a new folder for compacted rows and their load IDs, invisible until `supersede` and `commit`."""
        return self._warehouse.root / f"{name}/compacted={self._number}"

    def supersede(
        self,
        name: str,
        last_load: int,
        partition_by: Sequence[str],
        kept: Sequence[str],
    ) -> None:
        """On commit, replace the loads up to `last_load` with this compaction folder and the earlier ones in `kept`."""
        folders = [*kept, f"compacted={self._number}"]
        self._compacted[name] = {
            "folders": folders,
            "last_load": last_load,
            "partition_by": list(partition_by),
        }

    def commit(self, stamp: str = "") -> None:
        """Make the writes visible. Fails if a later load has already committed, as no reader would see this one."""
        if self._warehouse.last_load() >= int(self._number):
            raise RuntimeError(
                f"Another load into {self._warehouse.root.uri} finished first; run this one again"
            )
        tables = self._warehouse.contents()
        for name, compacted in self._compacted.items():
            uncompacted_ids = [
                load_id
                for load_id in tables[name]["loads"]
                if int(load_id) > compacted["last_load"]
            ]
            tables[name] |= {"compacted": compacted, "loads": uncompacted_ids}
        for name, schema in self._schemas.items():
            previous_metadata = tables.get(name, _EMPTY_TABLE_ENTRY)
            fields = {
                field["name"]: field for field in schema["fields"]
            } | previous_metadata["fields"]
            load_ids = [*previous_metadata["loads"], *self._written[name]]
            tables[name] = previous_metadata | {
                "fields": fields,
                "loads": load_ids,
                "stamp": stamp,
            }
        self._marker.write_text(json.dumps({"tables": tables}))
