"""Update the stored count tables as new releases arrive.

Each job writes its result as a new table version, so an interrupted run leaves the previous version
readable and reruns are idempotent. Jobs that merge or compare delivered batches exclude them from the
stored rows, so it does not matter whether the batches were already loaded into the data directory.
"""

from functools import partial

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from halfmile.functions.counts import total
from halfmile.functions.geocodes import county_geoid
from halfmile.operators.merging import (
    greatest_per_key,
    split_on_null_key,
    union_all,
    update_where,
)
from halfmile.operators.skew import lookup_join
from halfmile.plans.inputs import ALL_JOB_TYPES, ALL_WORKERS, STUDY_YEAR
from halfmile.runtime import (
    run_concurrently,
    materialize,
    create_scratch_folder,
    repartition_if_small,
)
from halfmile.sources.layouts import FLOW_COUNTS, OD, SLICE_TAGS, WORKPLACE_COUNTS
from halfmile.sources.loading import load_batches
from halfmile.sources.store import TableStore, Warehouse
from halfmile.sources.tables import (
    SOURCE_FAMILIES,
    Origin,
    read_table,
    replace_table,
    table_fingerprint,
)

_FLOW_KEY = ["h_geocode", "w_geocode", "year", "job_type"]
_COUNTY_SLICE = ["county", *SLICE_TAGS]


def _load_stored_and_delivered(
    spark: SparkSession, data_dir: str, table_name: str, warehouse_dir: str
) -> tuple[DataFrame, DataFrame]:
    """Load a table's delivered batches into `warehouse_dir`. Return the table without them, and all loaded rows."""
    family = SOURCE_FAMILIES[table_name]
    warehouse = Warehouse(spark, warehouse_dir)
    load_batches(read_table(spark, data_dir, "delivery_lines"), warehouse, [family])
    delivered = warehouse.read(family.table)
    return read_table(spark, data_dir, table_name, before=delivered), delivered


def tag_untagged_rows(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    year: int = STUDY_YEAR,
    jt: int = ALL_JOB_TYPES,
    seg: str = ALL_WORKERS,
) -> DataFrame:
    """Backfill the year, job type and segment of residence rows left with a null year by an interrupted load."""
    counts = read_table(spark, data_dir, "rac_counts")
    tagged = update_where(
        counts, F.col("year").isNull(), {"year": year, "jt": jt, "seg": seg}
    )
    store = TableStore(spark, out_dir)
    table = replace_table(store, "rac_counts", tagged, with_loads=store.is_in(data_dir))
    return table.select("h_geocode", "c000", "createdate", *SLICE_TAGS)


def upsert_od(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Upsert delivered flows into the stored table, keeping one row per flow from its latest release.

    Ties on release date prefer delivered rows over stored rows, then higher counts, so the result is
    independent of batch order. Rows with a null key are written to a separate table. Later runs are
    incremental: they merge only new loads and overwrite only the affected year partitions.
    """
    store = TableStore(spark, out_dir)
    table_name = "od_flows"
    stored, _ = _load_stored_and_delivered(spark, data_dir, table_name, store.root.uri)
    source_fingerprint = (
        "" if store.is_in(data_dir) else table_fingerprint(spark, data_dir, table_name)
    )
    current_origin = Origin.of_current(store, table_name)
    next_origin = Origin.of_next(
        store, table_name, with_loads=True, made_from=source_fingerprint
    )
    is_incremental = (
        current_origin is not None
        and current_origin.made_from == source_fingerprint
        and "action" in store.read(table_name).columns
    )
    last_merged_load = current_origin.last_load if is_incremental else 0
    delivered = Warehouse(spark, store.root.uri).find(OD.table, after=last_merged_load)
    if delivered is not None:
        if is_incremental:
            affected_years = [
                row.year for row in delivered.select("year").distinct().collect()
            ]
            stored = store.read(table_name).filter(F.col("year").isin(affected_years))
        else:
            stored = stored.withColumn("action", F.lit("kept"))
        merged, null_key_rows = _get_latest_flows(stored, delivered)
        # Write the main table last, because its stamp marks these loads as processed.
        store.replace_parts(
            f"{table_name}_null_keys",
            null_key_rows,
            F.lit(last_merged_load),
            next_origin.stamp,
            keep_others=is_incremental,
        )
        store.replace_parts(
            table_name,
            merged,
            F.col("year"),
            next_origin.stamp,
            keep_others=is_incremental,
        )
    return store.read(table_name).selectExpr(
        *_FLOW_KEY, "jt", *FLOW_COUNTS, "createdate", "action"
    )


def _get_latest_flows(
    stored: DataFrame, delivered: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Return the latest row per key, and the rows with a null key. A stored row's `action` records its source."""
    candidates = union_all([stored, delivered.withColumn("action", F.lit("inserted"))])
    valid_rows, null_key_rows = split_on_null_key(
        candidates.withColumn("delivered", F.col("action") != "kept"), _FLOW_KEY
    )
    order_cols = ["createdate", "delivered", *FLOW_COUNTS, "jt"]
    latest = greatest_per_key(
        repartition_if_small(valid_rows, *_FLOW_KEY),
        _FLOW_KEY,
        order_cols,
        is_new="every(action = 'inserted')",
    )
    action = F.expr(
        "CASE WHEN is_new THEN 'inserted' WHEN delivered THEN 'updated' ELSE 'kept' END"
    )
    merged = latest.withColumns({"seg": F.expr("string(NULL)"), "action": action})
    return merged.select(stored.columns), null_key_rows.drop("action")


def replace_rac_slices(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Reload residence counts, overwriting each (county, year, job type, segment) slice with its latest batch."""
    store = TableStore(spark, out_dir)
    stored, delivered = _load_stored_and_delivered(
        spark, data_dir, "rac_counts", store.root.uri
    )
    columns = [*stored.columns, "batch_id"]
    stored = stored.withColumn("county", county_geoid("h_geocode"))
    delivered = delivered.filter("h_geocode IS NOT NULL").withColumn(
        "county", county_geoid("h_geocode")
    )
    latest_batches = materialize(
        delivered.groupBy(*_COUNTY_SLICE).agg(F.max("batch_id").alias("batch_id"))
    )
    unchanged = lookup_join(
        stored, latest_batches.drop("batch_id"), _COUNTY_SLICE, "left_anti"
    )
    replacements = lookup_join(
        delivered, latest_batches, latest_batches.columns, "left_semi"
    )
    table = replace_table(
        store,
        "rac_counts",
        union_all([unchanged, replacements]).select(columns),
        with_loads=True,
    )
    return table.select("h_geocode", "c000", "createdate", *SLICE_TAGS, "batch_id")


def crosswalk_history(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Merge crosswalk releases into an SCD Type 2 history of each block's place and postal area."""
    store = TableStore(spark, out_dir)
    stored, delivered = _load_stored_and_delivered(
        spark, data_dir, "crosswalk", store.root.uri
    )
    combined = union_all(
        [
            stored.selectExpr("*", "false AS delivered"),
            delivered.selectExpr("*", "true AS delivered"),
        ]
    )
    combined = combined.filter("tabblk2010 IS NOT NULL").withColumn(
        "valid_from", F.expr("nvl(createdate, 0)")
    )
    # Deduplicate by block and release date, so each window partition is bounded by the number of releases.
    deduplicated = greatest_per_key(
        combined, ["tabblk2010", "valid_from"], ["delivered", "stplc", "zcta"]
    )
    block_window = Window.partitionBy("tabblk2010").orderBy("valid_from")
    tracked_cols = F.struct("stplc", "zcta")
    history = (
        deduplicated.withColumn(
            "changed", ~tracked_cols.eqNullSafe(F.lag(tracked_cols).over(block_window))
        )
        .filter("changed")
        .select(
            "tabblk2010",
            "valid_from",
            F.lead("valid_from").over(block_window).alias("valid_to"),
            "stplc",
            "zcta",
        )
    )
    return store.replace("crosswalk_history", history)


def latest_wac_release(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Deduplicate workplace counts, keeping the latest release per key. Null-key rows go to a separate table."""
    counts = read_table(spark, data_dir, "wac_counts")
    key_cols = ["w_geocode", *SLICE_TAGS]
    valid_rows, null_key_rows = split_on_null_key(counts, key_cols)
    latest = greatest_per_key(
        valid_rows,
        key_cols,
        ["createdate", *WORKPLACE_COUNTS],
        rows_dropped="count(*) - 1",
    )
    latest = latest.selectExpr(*counts.columns, "rows_dropped")
    store = TableStore(spark, out_dir)
    write_latest = partial(
        replace_table,
        store,
        "wac_counts",
        latest,
        ["year"],
        with_loads=store.is_in(data_dir),
    )
    table, _ = run_concurrently(
        spark,
        [write_latest, partial(store.replace, "wac_counts_null_keys", null_key_rows)],
    )
    return table.select(*key_cols, "c000", "createdate", "rows_dropped")


def wac_release_diff(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Report which blocks each workplace batch would add, remove or change in a reload.

    A batch is compared only on the slices (county, year, job type, segment) that exist in the stored table.
    This is a dry run: only the diff is saved.
    """

    def sum_jobs_by_block(counts: DataFrame, alias: str, *extra_keys: str) -> DataFrame:
        valid_rows, _ = split_on_null_key(
            counts.withColumn("county", county_geoid("w_geocode")), _COUNTY_SLICE
        )
        return valid_rows.groupBy(*extra_keys, *_COUNTY_SLICE, "w_geocode").agg(
            total("c000").alias(alias)
        )

    scratch_folder = create_scratch_folder(spark)
    stored, delivered = _load_stored_and_delivered(
        spark, data_dir, "wac_counts", scratch_folder.uri
    )
    stored = sum_jobs_by_block(stored, "stored_jobs")
    delivered = sum_jobs_by_block(delivered, "delivered_jobs", "batch_id")
    stored_slices = stored.select(_COUNTY_SLICE).distinct()
    common_slices = materialize(
        delivered.select("batch_id", *_COUNTY_SLICE)
        .distinct()
        .join(stored_slices, _COUNTY_SLICE)
    )
    join_keys = ["batch_id", "w_geocode", *SLICE_TAGS]
    before = lookup_join(stored, common_slices, _COUNTY_SLICE).drop("county")
    after = lookup_join(
        delivered, common_slices, common_slices.columns, "left_semi"
    ).drop("county")
    change_type = "CASE WHEN stored_jobs IS NULL THEN 'added' WHEN delivered_jobs IS NULL THEN 'removed' ELSE 'changed' END"
    differences = (
        before.join(after, join_keys, "full")
        .filter("NOT stored_jobs <=> delivered_jobs")
        .selectExpr(
            *join_keys, f"{change_type} AS change", "stored_jobs", "delivered_jobs"
        )
    )
    report = TableStore(spark, out_dir).replace("wac_release_diff", differences)
    scratch_folder.discard()
    return report
