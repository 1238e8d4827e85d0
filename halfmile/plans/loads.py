"""Validate delivered CSV files and load them into typed tables.

The loaders read the `delivery_lines` table. Given a `batch_id`, they instead treat `data_dir` as a
directory of `.csv` or `.csv.gz` files with headers and load it as that batch. A batch with any invalid line
adds no rows to its family's table, its invalid lines go to `quarantine`, and no file is loaded twice.
"""

import logging
from collections.abc import Sequence
from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from halfmile.functions.counts import total
from halfmile.functions.file_names import parse_family
from halfmile.operators.deliveries import (
    FILE_KEY,
    find_missing_files,
    bad_lines,
    describe_files,
)
from halfmile.operators.merging import union_all
from halfmile.operators.skew import lookup_join
from halfmile.runtime import materialize, repartition_if_small
from halfmile.sources import layouts
from halfmile.sources.compaction import TARGET_FILE_BYTES, compact
from halfmile.sources.csv_files import list_file_names, read_folder
from halfmile.sources.layouts import Family
from halfmile.sources.loading import (
    DELIVERED_FILES,
    EACH_FILE,
    BATCH_KEY,
    get_processed_files,
    load_batches,
)
from halfmile.sources.manifest import extract_urls, read_manifest, get_requested_files
from halfmile.sources.store import TableStore, Warehouse
from halfmile.sources.tables import read_table

_log = logging.getLogger(__name__)

_EMPLOYMENT_FAMILIES = (*layouts.YEARLY_FAMILIES, layouts.CROSSWALK)
_JOB_COUNT_COLUMNS = {layouts.OD: "s000", layouts.RAC: "c000", layouts.WAC: "c000"}


class MissingFilesError(FileNotFoundError):
    """A manifest names files that were not delivered."""


def _load_warehouse(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None,
    families: Sequence[Family],
    batch_id: int | None,
) -> Warehouse:
    warehouse = Warehouse(spark, out_dir)
    if batch_id is None:
        lines = read_table(spark, data_dir, "delivery_lines")
    else:
        lines = read_folder(
            spark, data_dir, families, batch_id, skip=get_processed_files(warehouse)
        )
    load_batches(lines, warehouse, families)
    return warehouse


def _load_family(
    family: Family,
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None,
    batch_id: int | None,
) -> DataFrame:
    return (
        _load_warehouse(spark, data_dir, out_dir, [family], batch_id)
        .read(family.table)
        .drop("file_name")
    )


def load_od(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    batch_id: int | None = None,
) -> DataFrame:
    """Load origin-destination flow files, reading the order of the two block code columns from each header."""
    return _load_family(layouts.OD, spark, data_dir, out_dir, batch_id)


def load_rac(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    batch_id: int | None = None,
) -> DataFrame:
    """Load residence-area files, tagged with the year, job type and segment parsed from the file names."""
    return _load_family(layouts.RAC, spark, data_dir, out_dir, batch_id)


def load_wac(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    batch_id: int | None = None,
) -> DataFrame:
    """Load workplace-area files, tagged with the year, job type and segment parsed from the file names."""
    return _load_family(layouts.WAC, spark, data_dir, out_dir, batch_id)


def load_crosswalk(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    batch_id: int | None = None,
) -> DataFrame:
    """Load geography crosswalk files, with zero-padded block, tract and block-group codes."""
    return _load_family(layouts.CROSSWALK, spark, data_dir, out_dir, batch_id)


def load_acs_population(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    batch_id: int | None = None,
) -> DataFrame:
    """Load block-group population estimates and their margins of error, restoring leading zeros."""
    return _load_family(layouts.ACS_POPULATION, spark, data_dir, out_dir, batch_id)


def load_acs_workers(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    batch_id: int | None = None,
) -> DataFrame:
    """Load block-group worker estimates, restoring leading zeros."""
    return _load_family(layouts.ACS_WORKERS, spark, data_dir, out_dir, batch_id)


def load_decennial_population(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    batch_id: int | None = None,
) -> DataFrame:
    """Load block-group census populations, restoring leading zeros."""
    return _load_family(
        layouts.DECENNIAL_POPULATION, spark, data_dir, out_dir, batch_id
    )


def build_warehouse(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    batch_id: int | None = None,
) -> DataFrame:
    """Create the flow, residence, workplace and crosswalk tables, load every batch and write the ledger.

    `rows_published` is counted from the written tables, so the ledger doubles as a reconciliation check.
    A batch is 'incomplete' if it was published but late-arriving files were rejected.
    """
    warehouse = _load_warehouse(
        spark, data_dir, out_dir, _EMPLOYMENT_FAMILIES, batch_id
    )
    published_counts = (
        _read_published_rows(warehouse, _EMPLOYMENT_FAMILIES)
        .groupBy(*BATCH_KEY)
        .count()
    )
    ledger = (
        warehouse.read(DELIVERED_FILES)
        .filter(F.col("family").isin([family.name for family in _EMPLOYMENT_FAMILIES]))
        .groupBy(*BATCH_KEY)
        .agg(
            F.count("*").alias("files"),
            *(F.sum(name).alias(name) for name in ("data_lines", "bad_lines")),
            F.expr(
                "IF(min(status) = max(status), min(status), 'incomplete') AS status"
            ),
        )
        .join(published_counts, list(BATCH_KEY), "left")
        .selectExpr("* EXCEPT (count)", "nvl(count, 0) AS rows_published")
    )
    return TableStore(spark, warehouse.root.uri).replace("ledger", ledger)


def load_landing_folder(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Load the flow, residence and workplace files under `data_dir`, which has one subdirectory per batch.

    Returns the row count and job total of each published file. Loading is incremental: reruns read only new files.
    """
    warehouse = Warehouse(spark, out_dir)
    families = layouts.YEARLY_FAMILIES
    load_batches(
        read_folder(spark, data_dir, families, skip=get_processed_files(warehouse)),
        warehouse,
        families,
    )
    rows_by_file = _read_published_rows(warehouse, families).groupBy(
        *FILE_KEY, "family"
    )
    return rows_by_file.agg(
        F.count("*").alias("rows_loaded"), total("jobs").alias("jobs")
    )


def compact_warehouse(
    spark: SparkSession, data_dir: str, *, target_bytes: int = TARGET_FILE_BYTES
) -> DataFrame:
    """Compact the warehouse in `data_dir` into a few large files per year, job type and segment.

    Rows are unchanged. Returns statistics for each slice of the flow, residence and workplace tables after compaction.
    """
    warehouse = Warehouse(spark, data_dir)
    slice_columns = layouts.SLICE_TAGS
    families = [
        family
        for family in layouts.YEARLY_FAMILIES
        if family.table in warehouse.tables()
    ]
    if not families:
        raise FileNotFoundError(f"No counts were loaded into {data_dir}")
    compact(warehouse, target_bytes)

    def get_file_stats(family: Family) -> DataFrame:
        rows = warehouse.read(family.table).select(
            "*", "_metadata.file_path", "_metadata.file_size"
        )
        grouped = rows.groupBy(
            F.lit(family.name).alias("source"),
            *slice_columns,
            "file_path",
            "file_size",
            "batch_id",
        )
        return grouped.agg(
            F.count("*").alias("rows"), total(_JOB_COUNT_COLUMNS[family]).alias("jobs")
        )

    files = F.collect_set(F.struct("file_path", "file_size"))
    return (
        union_all([get_file_stats(family) for family in families])
        .groupBy("source", *slice_columns)
        .agg(
            F.sum("rows").alias("row_count"),
            F.count_distinct("batch_id").alias("batches"),
            F.sum("jobs").alias("jobs"),
            F.size(files).cast("long").alias("files"),
            F.aggregate(
                files["file_size"], F.lit(0).cast("long"), lambda acc, size: acc + size
            ).alias("file_bytes"),
        )
    )


def _read_published_rows(warehouse: Warehouse, families: Sequence[Family]) -> DataFrame:
    """Return the file key, `family` and `jobs` of every row in the given families' tables."""
    return union_all(
        [
            warehouse.read(family.table).selectExpr(
                *FILE_KEY,
                f"'{family.name}' AS family",
                f"{_JOB_COUNT_COLUMNS.get(family, 0)} AS jobs",
            )
            for family in families
        ]
    )


def manifest_ingest(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    manifest_path: str | None = None,
    storage_root: str | None = None,
    strict: bool = False,
    at: datetime | None = None,
) -> DataFrame:
    """Load only the files listed in a URL manifest, add an ingestion timestamp and report each file's status.

    The manifest is the `url_manifest` table or the text file `manifest_path`. Files are looked up in
    `delivery_lines` or under `storage_root`. Each copy of a file is loaded or rejected independently.
    Missing files are recorded in `manifest_errors`; with `strict` they fail the run before anything is loaded.
    """
    at = at or datetime.now(timezone.utc)
    manifest = (
        read_manifest(spark, manifest_path)
        if manifest_path
        else read_table(spark, data_dir, "url_manifest")
    )
    deliveries = None if storage_root else read_table(spark, data_dir, "delivery_lines")
    available = (
        list_file_names(spark, storage_root)
        if storage_root
        else deliveries.select("file_name").distinct()
    )
    requested = materialize(
        get_requested_files(manifest).join(
            available.withColumn("found", F.lit(True)), "file_name", "left"
        )
    )
    store = TableStore(spark, out_dir)
    _report_missing(requested.filter("found IS NULL"), store, strict)

    file_names = requested.select("file_name")
    warehouse = Warehouse(spark, store.root.uri)
    if storage_root:
        lines = read_folder(
            spark, storage_root, wanted=file_names, skip=get_processed_files(warehouse)
        )
    else:
        lines = lookup_join(deliveries, file_names, ["file_name"], "left_semi")
    load_batches(lines, warehouse, layouts.FAMILIES, EACH_FILE, ingested_at=at)
    report = _manifest_report(requested, warehouse.read(DELIVERED_FILES)).withColumn(
        "ingested_at", F.lit(at)
    )
    return store.replace("manifest_report", report)


def _report_missing(missing: DataFrame, store: TableStore, strict: bool) -> None:
    errors = store.replace(
        "manifest_errors", missing.selectExpr("file_name", "'not delivered' AS error")
    )
    missing_count, example_file = errors.selectExpr(
        "count(*)", "min(file_name)"
    ).first()
    message = f"{missing_count} listed files are missing, among them {example_file}; table manifest_errors names them all"
    if missing_count and strict:
        raise MissingFilesError(message)
    if missing_count:
        _log.error(message)


def _manifest_report(requested: DataFrame, delivered: DataFrame) -> DataFrame:
    load_counts = delivered.groupBy("file_name").agg(
        F.expr("count_if(status = 'published') AS copies_loaded"),
        F.expr("count_if(status = 'rejected') AS copies_refused"),
        F.expr("sum(IF(status = 'published', data_lines, 0)) AS rows_loaded"),
    )
    status = (
        F.when(F.col("found").isNull(), "missing")
        .when(parse_family().isNull(), "unknown")
        .when(F.col("copies_loaded") == 0, "refused")
        .otherwise("loaded")
    )
    report = requested.join(load_counts, "file_name", "left").fillna(0)
    return report.select(
        "file_name",
        status.alias("status"),
        "copies_loaded",
        "copies_refused",
        "rows_loaded",
    )


def rejected_lines(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Validate every delivered line against its family's layout, and write the invalid lines with the reason."""
    lines = repartition_if_small(
        read_table(spark, data_dir, "delivery_lines"), "line_no"
    )
    return TableStore(spark, out_dir).replace("rejected_lines", bad_lines(lines))


def manifest_file_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split the URL manifest on whitespace and extract the file name from each URL."""
    return extract_urls(read_table(spark, data_dir, "url_manifest"))


def file_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    """List every delivered file with the state, family, year, job type and segment parsed from its name."""
    files = describe_files(read_table(spark, data_dir, "delivery_lines"))
    return files.select(
        *FILE_KEY,
        "family",
        "state",
        "year",
        "jt",
        "seg",
        "job_type",
        "data_lines",
        "received_at",
    )


def missing_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each batch's missing files, out of the 12 flow, 60 residence or 60 workplace files expected per year."""
    return find_missing_files(file_catalog(spark, data_dir))
