"""Estimate how many people live or work within half a mile of each site.

Each site is buffered, the census zones are clipped to the buffers, and each zone's count is apportioned
to its clipped pieces by area, rounded half to even. The apportioned counts are summed by site name.
Sites with the same name are aggregated together, people in overlapping buffers are counted once per
buffer, and names with no matching count are omitted.
"""

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass
from datetime import datetime, timezone
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from halfmile.filesystem import Location
from halfmile.functions.buffers import HALF_MILE_M
from halfmile.functions.geodesy import DEFAULT_UTM_ZONE
from halfmile.operators.apportion import apportion, apportioned_total, attach_counts
from halfmile.operators.merging import union_all
from halfmile.operators.overlay import spatial_join_with_areas
from halfmile.operators.skew import prefilter_by_join_keys
from halfmile.operators.spatial_join import cell_size_for
from halfmile.plans import inputs
from halfmile.plans.inputs import STUDY_YEAR, Inputs, Side, Survey
from halfmile.runtime import run_concurrently, materialize, small_batches
from halfmile.sources.csv_files import export_csv, read_export
from halfmile.sources.loading import load_batches
from halfmile.sources.store import TableStore, Warehouse

NEW_SITES_FROM = datetime(2015, 10, 1, tzinfo=timezone.utc)


@dataclass(frozen=True)
class ZoneLayer:
    """A census zone layer, with the column names for zone area and piece area in its clipped table."""

    name: str
    table: str
    vintage: int | None
    key: str
    zone_area: str
    piece_area: str

    def pieces(
        self, data: Inputs, buffers: DataFrame, radius_m: float = HALF_MILE_M
    ) -> DataFrame:
        """Clip the layer to a materialized table of buffers with the given radius."""
        zones = data.zones(self.table, self.vintage, near=buffers)
        area_cols = (self.zone_area, self.piece_area)
        key_cols = [name for name in (self.key, "vintage") if name in zones.columns]
        pieces = spatial_join_with_areas(
            zones,
            buffers.select("site_id", "name", "outline"),
            *area_cols,
            cell_size_for(radius_m),
        )
        return pieces.select(
            "site_id", *key_cols, "name", *area_cols, "area_proportion"
        )


def block_group_layer(vintage: int | None = None) -> ZoneLayer:
    name = f"groups_{vintage}" if vintage else "groups"
    return ZoneLayer(
        name, "block_groups", vintage, "geoid", "bg_sqmeters", "new_bg_sqmeters"
    )


BLOCKS = ZoneLayer(
    "blocks", "census_blocks", None, "geoid10", "blk_sqmeters", "new_blk_sqmeters"
)


@dataclass(frozen=True)
class Measure:
    """A count to estimate, with the names of its intermediate and final outputs."""

    name: str
    source: Side | Survey
    piece_column: str
    total_column: str
    table: str
    file_name: str

    @property
    def layer(self) -> ZoneLayer:
        return (
            BLOCKS
            if isinstance(self.source, Side)
            else block_group_layer(self.source.vintage)
        )

    @property
    def piece_table(self) -> str:
        return f"{self.layer.name}_clipped_{self.name}"

    @property
    def count_table(self) -> str:
        return (
            self.source.table
            if isinstance(self.source, Side)
            else self.source.family.table
        )


# Published column, table and file names for the five measures.
RESIDENTS = Measure(
    name="residents",
    source=inputs.RESIDENTS,
    piece_column="remaining_residents_total",
    total_column="total_residents_per_site",
    table="tot_rac_per_site",
    file_name="total_residents_per_site.csv",
)
EMPLOYEES = Measure(
    name="employees",
    source=inputs.EMPLOYEES,
    piece_column="remaining_employees_total",
    total_column="total_employees_per_site",
    table="tot_wac_per_site",
    file_name="total_employees_per_site.csv",
)
POPULATION_2013 = Measure(
    name="population_2013",
    source=inputs.POPULATION_2013,
    piece_column="new_pop_tot",
    total_column="total_population_per_site",
    table="tot_pop_per_site",
    file_name="total_2013_population_per_site.csv",
)
WORKERS_2013 = Measure(
    name="workers_2013",
    source=inputs.WORKERS_2013,
    piece_column="new_worker_total",
    total_column="worker_total_per_site",
    table="worker_total_per_site",
    file_name="total_workers_per_site.csv",
)
POPULATION_2010 = Measure(
    name="population_2010",
    source=inputs.POPULATION_2010,
    piece_column="new_total_pop",
    total_column="total_population_per_site",
    table="tot_2010_pop_per_site",
    file_name="total_2010_population_per_site.csv",
)
MEASURES = (RESIDENTS, EMPLOYEES, POPULATION_2013, WORKERS_2013, POPULATION_2010)


class SiteTotalsPipeline:
    """Pipeline that computes and exports site totals from raw layers for any of the five measures.

    Each stage's output is persisted with a stamp identifying the parameters and input files. With
    `resume`, a stage whose stamp is up to date is read from storage instead of being recomputed.
    """

    def __init__(
        self,
        data: Inputs,
        out_dir: str | None,
        measures: Sequence[Measure] = MEASURES,
        *,
        year: int | None = STUDY_YEAR,
        radius_m: float = HALF_MILE_M,
        survey_files: Mapping[str, str] | None = None,
        resume: bool = False,
    ):
        self.data = data
        self.measures = measures
        self.year = year
        self.radius_m = radius_m
        self.resume = resume
        self.survey_files = dict(survey_files or {})
        self.store = TableStore(data.spark, out_dir)
        self._layer_tables = [
            *dict.fromkeys(measure.layer.table for measure in measures),
            "site_points",
        ]
        input_tables = [
            *self._layer_tables,
            *(measure.count_table for measure in measures),
        ]
        self._stamp = repr(
            (
                year,
                radius_m,
                data.utm_zone,
                [self._fingerprint(table) for table in input_tables],
            )
        )

    def run(self) -> list[DataFrame]:
        """Run all stages, concurrently where they are independent, and return each measure's totals."""
        spark = self.data.spark
        layers = list(dict.fromkeys(measure.layer for measure in self.measures))

        def clip_layers() -> dict[ZoneLayer, DataFrame]:
            buffers = self._stage(
                "site_buffers", partial(buffer_table, self.data, self.radius_m)
            )
            stages = {
                f"{layer.name}_clipped": partial(
                    layer.pieces, self.data, buffers, self.radius_m
                )
                for layer in layers
            }
            with small_batches(spark):
                return dict(
                    zip(
                        layers,
                        run_concurrently(
                            spark,
                            (partial(self._stage, *stage) for stage in stages.items()),
                        ),
                    )
                )

        def read_counts() -> dict[Measure, DataFrame]:
            return {
                measure: self._counts(measure)
                for measure in self.measures
                if not self._is_current(measure.piece_table)
            }

        def estimate_totals() -> list[DataFrame]:
            pieces, counts = run_concurrently(spark, [clip_layers, read_counts])
            actions = (
                partial(
                    self._totals, measure, pieces[measure.layer], counts.get(measure)
                )
                for measure in self.measures
            )
            return run_concurrently(spark, actions)

        validate = partial(
            self._stage,
            "unusable_features",
            partial(self.data.unusable, self._layer_tables),
        )
        return run_concurrently(spark, [estimate_totals, validate])[0]

    def _fingerprint(self, table: str) -> str:
        if table in self.survey_files:
            return Location(self.data.spark, self.survey_files[table]).fingerprint()
        return self.data.fingerprint(table)

    def _is_current(self, table: str) -> bool:
        return self.resume and self.store.stamp(table) == self._stamp

    def _stage(self, table: str, build: Callable[[], DataFrame]) -> DataFrame:
        if self._is_current(table):
            return self.store.read(table)
        return self.store.replace(table, build(), stamp=self._stamp)

    def _counts(self, measure: Measure) -> DataFrame:
        if isinstance(measure.source, Side):
            return self.data.counts(
                measure.source, f"c000 AS {measure.name}", year=self.year
            )
        survey_df = self.data.survey(
            measure.source, self.survey_files.get(measure.count_table)
        )
        return survey_df.selectExpr(
            "geoid", f"{measure.source.count} AS {measure.name}"
        )

    def _totals(
        self, measure: Measure, pieces: DataFrame, counts: DataFrame | None
    ) -> DataFrame:
        def apportion_counts() -> DataFrame:
            """Apportion each count, rounding before multiplying by its `copies`, so the pieces sum to the totals."""
            join_keys = [measure.layer.key]
            joined = attach_counts(
                pieces, prefilter_by_join_keys(counts, pieces, join_keys), join_keys
            )
            return joined.withColumn(
                measure.piece_column, apportion(measure.name) * F.col("copies")
            )

        apportioned = self._stage(measure.piece_table, apportion_counts)
        totals = self._stage(
            measure.table,
            partial(
                sum_by_site, apportioned, measure.piece_column, measure.total_column
            ),
        )
        self._export(totals, measure.file_name)
        return totals

    def _export(self, totals: DataFrame, file_name: str) -> None:
        target = self.store.root / file_name
        stamp_file = self.store.root / f"_exported/{file_name}.stamp"
        if not (
            self.resume
            and target.exists()
            and stamp_file.exists()
            and stamp_file.read_text() == self._stamp
        ):
            export_csv(totals, target)
            stamp_file.write_text(self._stamp)


def buffer_table(data: Inputs, radius_m: float) -> DataFrame:
    """Return each valid site's name, manually entered coordinates, `buff_geom` and `outline`."""
    return data.buffered_sites(radius_m).select(
        "site_id", "name", "latitude", "longitude", "buff_geom", "outline"
    )


def sum_by_site(rows: DataFrame, value: str, alias: str) -> DataFrame:
    """Sum `value` by site name and return (total, name) rows. The total is null if all its values are null."""
    return rows.groupBy("name").agg(F.sum(value).alias(alias)).select(alias, "name")


def _estimate_measure(
    measure: Measure,
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None,
    utm_zone: int | None = DEFAULT_UTM_ZONE,
    index_dir: str | None = None,
    survey_csv: str | None = None,
    **options,
) -> DataFrame:
    survey_files = {measure.count_table: survey_csv} if survey_csv else None
    data = Inputs(spark, data_dir, utm_zone, index_dir)
    return SiteTotalsPipeline(
        data, out_dir, [measure], survey_files=survey_files, **options
    ).run()[0]


def residents_per_site(
    spark: SparkSession, data_dir: str, out_dir: str | None = None, **options
) -> DataFrame:
    """Estimate the job holders who live near each site, from block counts; store and export the totals.

    Options are `year` (None sums over all years), `radius_m`, `utm_zone`, `index_dir` and `resume`.
    """
    return _estimate_measure(RESIDENTS, spark, data_dir, out_dir, **options)


def employees_per_site(
    spark: SparkSession, data_dir: str, out_dir: str | None = None, **options
) -> DataFrame:
    """Estimate the people who work near each site, from block counts; store and export the totals.

    Options are `year` (None sums over all years), `radius_m`, `utm_zone`, `index_dir` and `resume`.
    """
    return _estimate_measure(EMPLOYEES, spark, data_dir, out_dir, **options)


def acs_population_per_site(
    spark: SparkSession, data_dir: str, out_dir: str | None = None, **options
) -> DataFrame:
    """Estimate the 2013 population near each site, from block groups; store and export the totals.

    Options are `survey_csv` (a file to read in place of the table), `radius_m`, `utm_zone`, `index_dir` and `resume`.
    """
    return _estimate_measure(POPULATION_2013, spark, data_dir, out_dir, **options)


def acs_workers_per_site(
    spark: SparkSession, data_dir: str, out_dir: str | None = None, **options
) -> DataFrame:
    """Estimate the workers who lived near each site in 2013, from block groups; store and export the totals.

    Options are `survey_csv` (a file to read in place of the table), `radius_m`, `utm_zone`, `index_dir` and `resume`.
    """
    return _estimate_measure(WORKERS_2013, spark, data_dir, out_dir, **options)


def decennial_population_per_site(
    spark: SparkSession, data_dir: str, out_dir: str | None = None, **options
) -> DataFrame:
    """Estimate the 2010 census population near each site, from block groups; store and export the totals.

    Options are `survey_csv` (a file to read in place of the table), `radius_m`, `utm_zone`, `index_dir` and `resume`.
    """
    return _estimate_measure(POPULATION_2010, spark, data_dir, out_dir, **options)


def site_study(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    year: int | None = STUDY_YEAR,
    radius_m: float = HALF_MILE_M,
    utm_zone: int | None = DEFAULT_UTM_ZONE,
    index_dir: str | None = None,
) -> DataFrame:
    """Estimate all five measures, resuming an interrupted run, and return one column per measure by site name."""
    data = Inputs(spark, data_dir, utm_zone, index_dir)
    results = SiteTotalsPipeline(
        data, out_dir, year=year, radius_m=radius_m, resume=True
    ).run()
    all_totals = union_all(
        [
            totals.toDF(measure.name, "name")
            for measure, totals in zip(MEASURES, results)
        ]
    )
    return all_totals.groupBy("name").agg(
        *(F.max(measure.name).alias(measure.name) for measure in MEASURES)
    )


def export_site_totals(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    utm_zone: int | None = DEFAULT_UTM_ZONE,
    index_dir: str | None = None,
    **options,
) -> DataFrame:
    """Export the five estimates as CSV files and return the records read back from them.

    Options are passed to `SiteTotalsPipeline`.
    """
    pipeline = SiteTotalsPipeline(
        Inputs(spark, data_dir, utm_zone, index_dir), out_dir, **options
    )
    pipeline.run()

    def read_exported_totals(file_name: str) -> DataFrame:
        records = read_export(
            pipeline.store.root / file_name, "total bigint, name string"
        )
        return records.select(F.lit(file_name).alias("file_name"), "total", "name")

    return union_all([read_exported_totals(measure.file_name) for measure in MEASURES])


def deliveries_to_site_totals(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    radius_m: float = HALF_MILE_M,
) -> DataFrame:
    """Ingest delivered CSV lines, then store and export resident and employee totals by site name and year."""
    data = Inputs(spark, data_dir)
    store = TableStore(spark, out_dir)
    warehouse = Warehouse(spark, store.root.uri)
    load_deliveries = partial(
        load_batches,
        data.table("delivery_lines"),
        warehouse,
        [side.family for side in inputs.SIDES],
    )

    def clip_blocks() -> DataFrame:
        pieces = BLOCKS.pieces(
            data, materialize(buffer_table(data, radius_m)), radius_m
        )
        with small_batches(spark):
            return store.replace("blocks_clipped", pieces)

    def read_counts(side: Side) -> DataFrame:
        counts = inputs.filter_slice(warehouse.read(side.family.table), year=None)
        return counts.selectExpr(
            f"{side.geocode} AS geoid10", "year", f"c000 AS {side.name}"
        )

    _, pieces = run_concurrently(spark, [load_deliveries, clip_blocks])
    joined = attach_counts(
        pieces, union_all([read_counts(side) for side in inputs.SIDES]), ["geoid10"]
    )
    agg_exprs = (apportioned_total(side.name, side.name) for side in inputs.SIDES)
    totals = store.replace(
        "site_totals_by_year", joined.groupBy("name", "year").agg(*agg_exprs)
    )
    export_csv(totals, store.root / "site_totals_by_year.csv")
    return totals


def refresh_site_totals(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    new_from: datetime = NEW_SITES_FROM,
    year: int | None = STUDY_YEAR,
) -> DataFrame:
    """Upsert sites added since `new_from` into the stored resident totals, clipping only unprocessed sites.

    Per-site totals are stored in `residents_by_site`, so reruns are idempotent. Late-arriving, undated and
    moved sites are picked up, deleted sites are removed, and changes to the blocks or counts trigger a
    full recompute. `previous_total` covers sites that are undated or were added before `new_from`.
    """
    data = Inputs(spark, data_dir)
    store = TableStore(spark, out_dir)
    table = RESIDENTS.table
    total_col = RESIDENTS.total_column
    is_old = F.coalesce(F.col("added_at") < F.lit(new_from), F.lit(True))
    sites = data.table("site_points").select("site_id", "name", is_old.alias("old"))
    matched = (
        _refresh_residents_by_site(data, store, year)
        .filter("matched")
        .join(sites, "site_id")
    )
    if store.find(table) is None:
        store.replace(table, sum_by_site(matched.filter("old"), "residents", total_col))
    merged = materialize(
        matched.groupBy("name").agg(
            F.expr("sum(IF(old, residents, NULL)) AS previous_total"),
            F.sum("residents").alias(total_col),
            F.expr(
                "CASE WHEN every(old) THEN 'kept' WHEN any(old) THEN 'updated' ELSE 'inserted' END AS action"
            ),
        )
    )
    store.replace(table, merged.select(total_col, "name"))
    return merged


def _refresh_residents_by_site(
    data: Inputs, store: TableStore, year: int | None
) -> DataFrame:
    """Incrementally update each site's stored `residents`. `matched` flags sites with a count row in their buffer."""
    table = "residents_by_site"
    join_keys = ["site_id", "position"]
    stamp = f"{year} {data.stamp('census_blocks', RESIDENTS.count_table)}"
    sites = data.table("site_points").withColumn("position", F.xxhash64("site_geom"))
    existing = store.find(table, stamp)
    unprocessed = (
        sites
        if existing is None
        else materialize(sites.join(existing, join_keys, "left_anti"))
    )
    dfs = [] if existing is None else [existing.join(sites, join_keys, "left_semi")]
    if dfs and unprocessed.isEmpty():
        return dfs[0]
    pieces = data.with_sites(unprocessed).block_pieces("site_id")
    counts = prefilter_by_join_keys(
        data.counts(inputs.RESIDENTS, "c000", year=year), pieces, ["geoid10"]
    )
    totals = (
        attach_counts(pieces, counts, ["geoid10"])
        .groupBy("site_id")
        .agg(apportioned_total("c000", "residents"))
    )
    dfs.append(
        unprocessed.select(join_keys)
        .join(totals.withColumn("matched", F.lit(True)), "site_id", "left")
        .fillna(False)
    )
    return store.replace(table, union_all(dfs), stamp=stamp)
