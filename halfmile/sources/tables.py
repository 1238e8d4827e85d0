"""Schemas and readers for the input tables.

A table's source files are at `<folder>/<name>.parquet`, a single file or a folder. Count tables also include
all warehouse loads in that folder. Once a job stores an imported, cleaned or merged version there, the table
is that version plus any later loads, so one job's output folder can be the next job's input.

A stored version always takes precedence over the source files it replaced. If their rows change, reads fail.
"""

import hashlib
import json
from collections.abc import Sequence
from functools import partial
from typing import NamedTuple

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import NumericType, StructType

from halfmile.filesystem import Location
from halfmile.functions.geocodes import geocode_to_text
from halfmile.operators.deliveries import FILE_KEY
from halfmile.operators.merging import union_all
from halfmile.operators.skew import lookup_join
from halfmile.sources import layouts
from halfmile.sources.checksums import Identity
from halfmile.sources.store import TableStore, Warehouse

_SHAPE = "struct<kind: string, srid: int, polygons: array<array<array<struct<x: double, y: double>>>>>"
_POINT = "struct<kind: string, srid: int, x: double, y: double, z: double, m: double>"

SOURCE_FAMILIES = {
    "od_flows": layouts.OD,
    "rac_counts": layouts.RAC,
    "wac_counts": layouts.WAC,
    "crosswalk": layouts.CROSSWALK,
    "acs_population": layouts.ACS_POPULATION,
    "acs_workers": layouts.ACS_WORKERS,
    "decennial_population": layouts.DECENNIAL_POPULATION,
}
SCHEMAS = {
    **{name: family.ddl for name, family in SOURCE_FAMILIES.items()},
    "census_blocks": f"geoid10 string, blk_geom {_SHAPE}",
    "block_groups": f"geoid string, vintage int, bg_geom {_SHAPE}",
    "site_points": (
        f"site_id bigint, name string, latitude double, longitude double, site_geom {_POINT}, added_at timestamp"
    ),
    "delivery_lines": "batch_id bigint, file_name string, line_no bigint, line string, received_at timestamp",
    "url_manifest": "line_no bigint, line string",
}


class MapLayer(NamedTuple):
    """A spatial feature table: a SQL expression for each row's layer `name`, and its `key` and `geometry` columns."""

    name: str
    key: str
    geometry: str


LAYERS = {
    "census_blocks": MapLayer("'blocks'", "geoid10", "blk_geom"),
    "block_groups": MapLayer("concat('groups_', vintage)", "geoid", "bg_geom"),
    "site_points": MapLayer("'sites'", "site_id", "site_geom"),
}
ZONE_TABLES = ("census_blocks", "block_groups")


def table_path(folder: str, name: str) -> str:
    return f"{folder}/{name}.parquet"


class ChangedSourceError(RuntimeError):
    """Raised when source rows have changed since a stored output was derived from them."""


class Origin(NamedTuple):
    """A stored version's lineage: the source files (`plain`) and loads up to `last_load` it replaces in its folder.

    `made_from` is the input table's fingerprint, if that table was read from another folder.
    """

    plain: Identity
    last_load: int
    made_from: str

    @classmethod
    def of_next(
        cls, store: TableStore, name: str, with_loads: bool, made_from: str = ""
    ) -> "Origin":
        spark, folder = store.spark, store.root.uri
        source_identity = Identity.of(
            _plain_fingerprint(spark, folder, name),
            partial(_read_plain, spark, folder, name),
        )
        return cls(
            source_identity,
            Warehouse(spark, folder).last_load() if with_loads else 0,
            made_from,
        )

    @classmethod
    def of_current(cls, store: TableStore, name: str) -> "Origin | None":
        stamp = store.stamp(name)
        if stamp is None:
            return None
        source_identity, last_load, made_from = (
            json.loads(stamp) if stamp else (("", ""), 0, "")
        )
        return cls(Identity(*source_identity), last_load, made_from)

    @property
    def stamp(self) -> str:
        return json.dumps(self)


def replace_table(
    store: TableStore,
    name: str,
    rows: DataFrame,
    partition_by: Sequence[str] = (),
    *,
    with_loads: bool = False,
) -> DataFrame:
    """Store `rows` as a new version of an input table. Set `with_loads` if they include the folder's loads so far."""
    return store.replace(
        name, rows, partition_by, Origin.of_next(store, name, with_loads).stamp
    )


def read_table(
    spark: SparkSession, folder: str, name: str, before: DataFrame | None = None
) -> DataFrame:
    """Read a table's declared columns, converting numeric geocodes to strings.

    Jobs that compare or merge deliveries pass the delivered rows as `before` to exclude those files, even
    if they were already loaded. In that case every crosswalk release is kept, not just the latest.
    """
    df, last_load = _read_base_table(spark, folder, name)
    family = SOURCE_FAMILIES.get(name)
    loaded_df = (
        Warehouse(spark, folder).find(family.table, after=last_load) if family else None
    )
    if df is None and loaded_df is None:
        raise FileNotFoundError(f"No table {name} in {folder}")
    if family is None:
        return df
    if loaded_df is not None:
        loaded_df = (
            loaded_df
            if before is None
            else lookup_join(
                loaded_df, before.select(FILE_KEY).distinct(), FILE_KEY, "left_anti"
            )
        )
        df = loaded_df if df is None else union_all([df, loaded_df])
        df = (
            _get_latest_per_block(df)
            if family is layouts.CROSSWALK and before is None
            else df
        )
    return df.selectExpr(*(field.name for field in family.fields), *family.tags)


def read_layer(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read a map layer with all its columns, for jobs that rewrite it. Undeclared columns come last."""
    declared_df = read_table(spark, folder, name)
    stored_df = TableStore(spark, folder).find(name)
    if stored_df is not None or not declared_df.inputFiles():
        return declared_df if stored_df is None else stored_df
    inferred_schema = spark.read.parquet(table_path(folder, name)).schema
    extra_fields = (
        field
        for field in inferred_schema
        if field.name.lower() not in declared_df.columns
    )
    return spark.read.schema(StructType([*declared_df.schema, *extra_fields])).parquet(
        table_path(folder, name)
    )


def _read_base_table(
    spark: SparkSession, folder: str, name: str
) -> tuple[DataFrame | None, int]:
    """Return the stored version, falling back to the source files, and the ID of the last load it includes."""
    store = TableStore(spark, folder)
    read_source = partial(_read_plain, spark, folder, name)
    origin = Origin.of_current(store, name)
    if origin is None:
        return (
            read_source()
            if Location(spark, table_path(folder, name)).exists()
            else None
        ), 0
    source_fingerprint = _plain_fingerprint(spark, folder, name)
    if source_fingerprint and not origin.plain.still_describes(
        source_fingerprint, read_source
    ):
        raise ChangedSourceError(
            f"The rows of {table_path(folder, name)} have changed since {folder}/{name} was stored in their place; "
            "take the one that no longer counts out of the folder"
        )
    columns = (
        "*" if name in SOURCE_FAMILIES else StructType.fromDDL(SCHEMAS[name]).names
    )
    return store.read(name).select(columns), origin.last_load


def _read_plain(spark: SparkSession, folder: str, name: str) -> DataFrame:
    if name in SOURCE_FAMILIES:
        return _with_text_codes(spark, table_path(folder, name), SCHEMAS[name])
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(folder, name))


def _with_text_codes(spark: SparkSession, path: str, schema_ddl: str) -> DataFrame:
    try:
        inferred_schema = spark.read.parquet(path).schema
    except AnalysisException as error:
        if error.getCondition() != "UNABLE_TO_INFER_SCHEMA":
            raise
        inferred_schema = StructType()
    numeric_code_cols = numeric_codes(inferred_schema)
    fields = [
        inferred_schema[field.name] if field.name in numeric_code_cols else field
        for field in StructType.fromDDL(schema_ddl)
    ]
    df = spark.read.schema(StructType(fields)).parquet(path)
    return df.withColumns(
        {
            column: geocode_to_text(column, digits)
            for column, digits in numeric_code_cols.items()
        }
    )


def numeric_codes(schema: StructType) -> dict[str, int]:
    """Map each geocode column with a numeric type to its zero-padded width."""
    numeric_cols = (
        field.name for field in schema if isinstance(field.dataType, NumericType)
    )
    return {
        name: layouts.CODE_DIGITS[name]
        for name in numeric_cols
        if name in layouts.CODE_DIGITS
    }


def _get_latest_per_block(crosswalk_df: DataFrame) -> DataFrame:
    """Deduplicate the crosswalk to the latest row per block, since joins rely on a unique block key."""
    row_number_sql = "row_number() OVER (PARTITION BY tabblk2010 ORDER BY createdate DESC, batch_id DESC, tie_break) AS age"
    df = crosswalk_df.filter("tabblk2010 IS NOT NULL").selectExpr(
        "*", "xxhash64(*) AS tie_break"
    )
    return df.selectExpr("*", row_number_sql).filter("age = 1")


def _plain_fingerprint(spark: SparkSession, folder: str, name: str) -> str:
    source_path = Location(spark, table_path(folder, name))
    return source_path.fingerprint() if source_path.exists() else ""


def table_fingerprint(spark: SparkSession, folder: str, name: str) -> str:
    """Return a fingerprint that changes with the table's files, or an empty string if the table does not exist.

    Stored and loaded files are immutable, so hashing their paths is enough.
    """
    source_fingerprint = _plain_fingerprint(spark, folder, name)
    family = SOURCE_FAMILIES.get(name)
    dfs = (
        TableStore(spark, folder).find(name),
        Warehouse(spark, folder).find(family.table) if family else None,
    )
    files = [sorted(df.inputFiles()) for df in dfs if df is not None]
    return (
        f"{source_fingerprint}:{hashlib.sha256(repr(files).encode()).hexdigest()}"
        if files
        else source_fingerprint
    )


def stream_table(
    spark: SparkSession, folder: str, name: str, files_per_batch: int | None = None
) -> DataFrame:
    """Stream a table's source files and the loads committed before the stream starts.

    Raises `ChangedSourceError` if a stored version has replaced the table, since a stream cannot retract rows.
    """
    if TableStore(spark, folder).stamp(name) is not None:
        raise ChangedSourceError(
            f"{folder}/{name} was stored in place of the rows that arrived; it cannot be streamed"
        )
    options = {"maxFilesPerTrigger": files_per_batch} if files_per_batch else {}
    # The file source treats a literal path as a folder, so use a glob to also match a single file.
    source_df = (
        spark.readStream.schema(SCHEMAS[name])
        .options(**options)
        .parquet(table_path(folder, "{" + name + "}"))
    )
    if name not in SOURCE_FAMILIES:
        return source_df
    return source_df.unionByName(
        Warehouse(spark, folder).stream(
            SOURCE_FAMILIES[name].table, source_df.schema, **options
        )
    )
