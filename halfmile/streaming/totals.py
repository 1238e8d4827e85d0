"""Incrementally update site and county totals as sites, revised counts and flows arrive.

Late data is always accepted, so these streams have no watermark.
"""

from collections.abc import Callable
from functools import cache, partial

from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from halfmile.functions import shapes
from halfmile.functions.counts import total
from halfmile.functions.geocodes import county_geoid
from halfmile.operators.apportion import (
    apportion,
    apportioned_total,
    attach_counts,
    join_pieces,
)
from halfmile.operators.flows import sum_between_areas
from halfmile.operators.merging import greatest_per_key, union_all, upsert
from halfmile.operators.overlay import spatial_join
from halfmile.operators.skew import lookup_join
from halfmile.operators.spatial_join import anchor_of, anchors_near
from halfmile.plans.inputs import RESIDENTS, Inputs, filter_slice
from halfmile.runtime import run_concurrently, materialize, release_materialized
from halfmile.sources.store import TableStore
from halfmile.sources.tables import stream_table
from halfmile.streaming import sinks

# Blocks are partitioned into half-degree tiles, with the few larger blocks stored separately: at most ~9,000 anchors.
_TILE_DEGREES = (0.5, 360)
# Revisions arrive per county, so blocks are hash-partitioned by county into this many regions.
_REGIONS = 64


def stream_new_site_totals(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Update resident totals per site name as sites arrive, and quarantine invalid sites.

    Valid blocks and their counts are written once, partitioned by tile. A micro-batch reads only tiles near its sites.
    """
    data = Inputs(spark, data_dir)
    store = TableStore(spark, out_dir)
    table = "streamed_site_totals"
    total_col = "total_residents_per_site"
    get_tables = cache(partial(_get_tiled_tables, data, store))

    def update_totals(batch_inputs: Inputs, batch_number: int) -> None:
        buffers = materialize(batch_inputs.buffers("site_id", "name"))
        anchors = anchors_near(
            buffers.select(shapes.ring_box("outline").alias("probe_box")), _TILE_DEGREES
        ).collect()
        blocks, counts = (
            df.filter(_isin_rows("anchor", anchors)).drop("anchor")
            for df in get_tables()
        )
        pieces = materialize(spatial_join(blocks, buffers))
        by_site = attach_counts(pieces, counts, ["geoid10"]).groupBy("site_id", "name")
        by_name = by_site.agg(apportioned_total("c000", total_col)).groupBy("name")
        deltas = by_name.agg(
            F.sum(total_col).alias(total_col), F.count("*").alias("site_count")
        )
        sinks.add_into(store, table, deltas, ["name"], batch_number)
        release_materialized(buffers, pieces)

    def process_batch(batch_df: DataFrame, batch_number: int) -> None:
        batch_inputs = data.with_sites(batch_df)
        invalid_sites = batch_inputs.unusable(["site_points"])
        quarantine_sites = partial(
            sinks.upsert_into, store, "unusable_sites", invalid_sites, ["feature_id"]
        )
        run_concurrently(
            spark,
            [quarantine_sites, partial(update_totals, batch_inputs, batch_number)],
        )

    sites = stream_table(spark, data_dir, "site_points", files_per_batch)
    sinks.finish(sinks.for_each_batch(sites, store, table, process_batch))
    return sinks.read_sink_table(
        store, table, f"name string, {total_col} bigint, site_count bigint"
    )


def _get_tiled_tables(data: Inputs, store: TableStore) -> tuple[DataFrame, DataFrame]:
    """Return the valid block and resident count tables, partitioned by `anchor` and rebuilt if missing or stale."""

    def ensure_table(name: str, build: Callable[[], DataFrame]) -> DataFrame:
        stamp = data.stamp("census_blocks", RESIDENTS.table)
        return store.ensure(
            name, stamp, lambda: build().hint("rebalance", "anchor"), ["anchor"]
        )

    bbox_df = data.blocks().withColumn("box", shapes.polygons_box())
    blocks = ensure_table(
        "tiled_blocks",
        lambda: bbox_df.withColumn("anchor", anchor_of("box", _TILE_DEGREES)).drop(
            "box"
        ),
    )
    anchors = blocks.select("geoid10", "anchor")
    return blocks, ensure_table(
        "tiled_residents",
        lambda: lookup_join(data.counts(RESIDENTS, "c000"), anchors, ["geoid10"]),
    )


def _isin_rows(column: str, rows: list[Row]) -> Column:
    return F.col(column).isin([row[column] for row in rows])


def _with_region(blocks: DataFrame) -> DataFrame:
    return blocks.withColumn(
        "region", F.pmod(F.hash(county_geoid("geoid10")), F.lit(_REGIONS))
    )


def stream_revised_site_totals(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Update employee totals per site and year as revised block counts supersede earlier ones.

    The latest release for each block and year is used, regardless of arrival order. Each micro-batch adds
    its blocks' latest contributions and retracts their previous ones, so sites and blocks must not change
    between runs. The block-site intersections are stored once, and a micro-batch reads and rewrites
    only the region partitions that contain its blocks.
    """
    data = Inputs(spark, data_dir)
    store = TableStore(spark, out_dir)
    table = "revised_site_totals"
    state_table = "standing_block_counts"
    key_cols = ["region", "geoid10", "year"]
    order_cols = ["createdate", "c000"]

    @cache
    def get_pieces() -> DataFrame:
        def build_pieces() -> DataFrame:
            return _with_region(data.block_pieces("site_id")).hint(
                "rebalance", "region"
            )

        return store.ensure(
            "regional_pieces",
            data.stamp("census_blocks", "site_points"),
            build_pieces,
            ["region"],
        )

    def save_state(state_df: DataFrame, stamp: str) -> None:
        if store.stamp(state_table) != stamp:
            store.replace_parts(
                state_table,
                state_df.hint("rebalance", "region"),
                F.col("region"),
                stamp,
            )

    def apply_revisions(batch_df: DataFrame, batch_number: int) -> None:
        region_filter = _isin_rows(
            "region", batch_df.select("region").distinct().collect()
        )
        # Read the previous micro-batch's snapshot so that a replay starts from the same state.
        previous = (
            store.read(state_table, sinks.batch_stamp(batch_number - 1))
            if batch_number
            else batch_df.limit(0)
        )
        previous = previous.filter(region_filter)
        retracted = previous.join(
            batch_df.select(key_cols).distinct(), key_cols, "left_semi"
        )
        latest = greatest_per_key(retracted.unionByName(batch_df), key_cols, order_cols)
        changes = union_all(
            [
                latest.selectExpr("*", "1 AS sign"),
                retracted.selectExpr("*", "-1 AS sign"),
            ]
        )
        joined = join_pieces(
            changes,
            get_pieces().filter(region_filter),
            ["region", "geoid10"],
            key_source=batch_df,
        )
        deltas = joined.groupBy("site_id", "year").agg(
            total(apportion("c000") * F.col("sign")).alias("employees")
        )
        update_totals = partial(
            sinks.add_into, store, table, deltas, ["site_id", "year"], batch_number
        )
        run_concurrently(
            spark,
            [
                partial(
                    save_state,
                    upsert(previous, latest, key_cols),
                    sinks.batch_stamp(batch_number),
                ),
                update_totals,
            ],
        )

    counts = filter_slice(
        stream_table(spark, data_dir, "wac_counts", files_per_batch), year=None
    )
    counts = _with_region(
        counts.selectExpr("w_geocode AS geoid10", "year", *order_cols)
    ).dropna(subset=key_cols)
    sinks.finish(sinks.for_each_batch(counts, store, table, apply_revisions))
    return sinks.read_sink_table(
        store, table, "site_id bigint, year int, employees bigint"
    )


def stream_county_flows(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Maintain a county-to-county matrix from a stream of flows, deduplicating repeated rows."""
    store = TableStore(spark, out_dir)
    table = "streamed_county_flows"
    group_cols = ["year", "job_type"]
    counties = Inputs(spark, data_dir).areas("cty")

    def update_totals(batch_df: DataFrame, batch_number: int) -> None:
        matrix = sum_between_areas(
            batch_df, counties, group_cols, {"flow_rows": "1", "jobs": "s000"}, "left"
        )
        sinks.add_into(
            store, table, matrix, [*group_cols, "home_cty", "work_cty"], batch_number
        )

    flows = stream_table(spark, data_dir, "od_flows", files_per_batch).dropna(
        subset=group_cols
    )
    distinct_flows = sinks.deduplicate_stream(flows).select(
        "h_geocode", "w_geocode", *group_cols, "s000"
    )
    with sinks.state_on_disk(spark):
        query = sinks.for_each_batch(distinct_flows, store, table, update_totals)
    sinks.finish(query)
    schema = "year int, job_type int, home_cty int, work_cty int, flow_rows bigint, jobs bigint"
    return sinks.read_sink_table(store, table, schema)
