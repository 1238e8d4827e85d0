"""Load and prepare the input tables shared by the jobs."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field, replace

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from halfmile.functions import shapes
from halfmile.functions.buffers import HALF_MILE_M
from halfmile.functions.counts import total
from halfmile.functions.geocodes import geocode_to_text
from halfmile.functions.geodesy import DEFAULT_UTM_ZONE, to_utm
from halfmile.operators import layers
from halfmile.operators.merging import union_all
from halfmile.operators.overlay import spatial_join
from halfmile.operators.skew import salted_join
from halfmile.operators.spatial_join import cell_size_for
from halfmile.runtime import (
    core_count,
    materialize,
    release_materialized,
    small_batches,
)
from halfmile.sources import layouts
from halfmile.sources.csv_files import read_csv_strict
from halfmile.sources.store import TableStore
from halfmile.sources.tables import LAYERS, ZONE_TABLES, read_table, table_fingerprint
from halfmile.sources.zone_index import ZoneIndex

STUDY_YEAR = 2013
ALL_WORKERS, ALL_JOB_TYPES = "S000", 0


@dataclass(frozen=True)
class Side:
    """Metadata for a block-level job count table, keyed by either residence or workplace."""

    name: str
    table: str
    geocode: str
    counts: tuple[str, ...]
    family: layouts.Family


@dataclass(frozen=True)
class Survey:
    """Metadata for a survey table of population or worker counts for one block group vintage."""

    family: layouts.Family
    vintage: int
    geocode: str
    count: str


RESIDENTS = Side(
    "residents", "rac_counts", "h_geocode", layouts.RESIDENCE_COUNTS, layouts.RAC
)
EMPLOYEES = Side(
    "employees", "wac_counts", "w_geocode", layouts.WORKPLACE_COUNTS, layouts.WAC
)
SIDES = (RESIDENTS, EMPLOYEES)

POPULATION_2013 = Survey(layouts.ACS_POPULATION, 2013, "acs_geoid", "pop_tot")
WORKERS_2013 = Survey(layouts.ACS_WORKERS, 2013, "acs_geoid", "worker_total")
POPULATION_2010 = Survey(
    layouts.DECENNIAL_POPULATION, 2010, "census_geoid", "total_pop"
)
SURVEYS = (POPULATION_2013, WORKERS_2013, POPULATION_2010)


def filter_slice(
    counts: DataFrame,
    year: int | None = STUDY_YEAR,
    jt: int = ALL_JOB_TYPES,
    seg: str = ALL_WORKERS,
) -> DataFrame:
    """Filter counts by job type, segment and year. If `year` is None, keep all years."""
    counts = counts.filter((F.col("seg") == seg) & (F.col("jt") == jt))
    return counts if year is None else counts.filter(F.col("year") == year)


def group_layer_name() -> Column:
    return F.expr(LAYERS["block_groups"].name)


@dataclass(frozen=True)
class Inputs:
    """Reader for the tables in a data directory. Blocks are keyed by `geoid10` and block groups by `geoid`.

    Zones are read from their index if `index_dir` is set or the data directory contains one; a stale index
    raises an error. If `utm_zone` is None, each site is buffered in its local UTM zone. DataFrames in `given`
    override the stored tables of the same name.
    """

    spark: SparkSession
    folder: str
    utm_zone: int | None = DEFAULT_UTM_ZONE
    index_dir: str | None = None
    given: Mapping[str, DataFrame] = field(default_factory=dict)

    def table(self, name: str) -> DataFrame:
        return (
            self.given[name]
            if name in self.given
            else read_table(self.spark, self.folder, name)
        )

    def index(self, table: str) -> ZoneIndex | None:
        """Return the spatial index to read in place of `table`, or None if no index applies."""
        if table not in ZONE_TABLES or table in self.given:
            return None
        index = ZoneIndex(
            TableStore(self.spark, self.index_dir or self.folder),
            self.folder,
            table,
            self.utm_zone,
        )
        return index.checked() if self.index_dir or index.exists() else None

    def fingerprint(self, table: str) -> str:
        index = self.index(table)
        return (
            index.stamp()
            if index
            else table_fingerprint(self.spark, self.folder, table)
        )

    def stamp(self, *tables: str) -> str:
        """Return a combined fingerprint of `tables` and the UTM zone, used to detect stale derived outputs."""
        return repr((self.utm_zone, [self.fingerprint(table) for table in tables]))

    def zones(
        self, table: str, vintage: int | None = None, near: DataFrame | None = None
    ) -> DataFrame:
        """Return the keys and `polygons` of a table's valid zones, plus `zone_box` and `zone_sqmeters` if indexed.

        `near` takes buffers or any rows with an `outline`; an index then prunes most zones that intersect none of them.
        """
        index = self.index(table)
        if index is None:
            zones = layers.usable_zones(
                self.table(table), LAYERS[table].geometry, self.utm_zone
            )
            return (
                zones if vintage is None else zones.filter(F.col("vintage") == vintage)
            )
        zones = index.zones(
            None
            if near is None
            else near.select(shapes.ring_box("outline").alias("probe_box"))
        )
        if table == "census_blocks":
            return zones.withColumnRenamed("geoid", "geoid10").drop("layer", "vintage")
        return (
            zones
            if vintage is None
            else zones.filter(F.col("layer") == f"groups_{vintage}")
        ).drop("layer")

    def blocks(self, near: DataFrame | None = None) -> DataFrame:
        """Return the `geoid10` and `polygons` of valid blocks."""
        return self.zones("census_blocks", near=near).select("geoid10", "polygons")

    def groups(
        self, vintage: int | None = None, near: DataFrame | None = None
    ) -> DataFrame:
        """Return the `geoid`, `vintage` and `polygons` of valid block groups."""
        return self.zones("block_groups", vintage, near).select(
            "geoid", "vintage", "polygons"
        )

    def sites(self) -> DataFrame:
        """Return valid sites with their `lonlat` and their `centre` projected to `utm_zone`, in metres."""
        return layers.usable_sites(self.table("site_points"), self.utm_zone)

    def with_sites(self, site_points: DataFrame) -> "Inputs":
        """Return a copy of these inputs with the `site_points` table overridden."""
        return replace(self, given={**self.given, "site_points": site_points})

    def unusable(self, tables: Sequence[str] = tuple(LAYERS)) -> DataFrame:
        """Return the `layer`, `feature_id` and `problem` of invalid features, which spatial jobs exclude."""

        def get_invalid_features(table: str) -> DataFrame:
            if index := self.index(table):
                return index.unusable()
            layer_sql, key_col, geom_col = LAYERS[table]
            validator = (
                shapes.zone_problem if table in ZONE_TABLES else shapes.site_problem
            )
            return layers.unusable_features(
                self.table(table),
                F.expr(layer_sql),
                key_col,
                validator(geom_col, self.utm_zone),
            )

        return union_all([get_invalid_features(table) for table in tables])

    def block_centres(self) -> DataFrame:
        """Return the `geoid10`, `centre` and `sqmeters` of valid blocks, projected to UTM."""
        return layers.zone_centres(self.blocks(), self.utm_zone)

    def buffered_sites(self, radius_m: float = HALF_MILE_M) -> DataFrame:
        """Return valid sites with `buff_geom` in metres and `outline` in degrees, for jobs that persist buffers."""
        # Shuffle the points first; otherwise each task starts Python workers for both the forward and inverse projections.
        sites = self.sites()
        return layers.buffer_sites(
            sites.repartition(core_count(sites), "site_id"), radius_m, self.utm_zone
        )

    def buffers(self, *site_columns: str, radius_m: float = HALF_MILE_M) -> DataFrame:
        """Return `site_columns` and the buffer `outline`, in degrees, for each valid site."""
        return layers.buffer_sites(self.sites(), radius_m, self.utm_zone).select(
            *site_columns, "outline"
        )

    def block_pieces(
        self, *site_columns: str, radius_m: float = HALF_MILE_M
    ) -> DataFrame:
        """Materialize the block-buffer intersections, with `site_columns`, `geoid10` and `area_proportion`."""
        buffers = materialize(self.buffers(*site_columns, radius_m=radius_m))
        block_site_pairs = spatial_join(
            self.blocks(near=buffers), buffers, cell_size_for(radius_m)
        )
        with small_batches(self.spark):
            intersections = materialize(block_site_pairs.drop("inside"))
        release_materialized(buffers)
        return intersections

    def spot_pieces(self) -> tuple[DataFrame, DataFrame]:
        """Return block-buffer intersections per distinct location (`spot`), and a `site_id` to `spot` mapping.

        Deduplicating co-located sites lets jobs run expensive per-intersection work once per location.
        """
        sites = self.sites().select("site_id", F.col("lonlat").alias("position"))
        locations = sites.groupBy("position").agg(F.min("site_id").alias("spot"))
        centres = locations.select(
            "spot", to_utm("position", self.utm_zone).alias("centre")
        )
        buffers = layers.buffer_sites(centres, utm_zone=self.utm_zone).select(
            "spot", "outline"
        )
        site_to_location = salted_join(sites, locations, ["position"]).drop("position")
        return (
            spatial_join(self.blocks(near=buffers), buffers).drop("inside"),
            site_to_location,
        )

    def areas(self, *columns: str) -> DataFrame:
        """Return the given crosswalk columns, keyed by `geoid10`."""
        return self.table("crosswalk").selectExpr("tabblk2010 AS geoid10", *columns)

    def counts(
        self,
        side: Side,
        *columns: str,
        year: int | None = STUDY_YEAR,
        jt: int = ALL_JOB_TYPES,
        seg: str = ALL_WORKERS,
    ) -> DataFrame:
        """Select `geoid10` and the given SQL expressions from a filtered count table, without deduplicating."""
        return filter_slice(self.table(side.table), year, jt, seg).selectExpr(
            f"{side.geocode} AS geoid10", *columns
        )

    def both_counts(self, *columns: str, year: int | None = STUDY_YEAR) -> DataFrame:
        """Union the all-jobs rows of both count tables, aliasing their totals as `residents` and `employees`."""
        return union_all(
            [
                self.counts(side, *columns, f"c000 AS {side.name}", year=year)
                for side in SIDES
            ]
        )

    def block_totals(self, *sides: Side, year: int | None = STUDY_YEAR) -> DataFrame:
        """Sum positive counts by `geoid10` into one column per side. Blocks with no positive count are omitted."""
        dfs = [
            self.counts(side, f"c000 AS {side.name}", year=year).filter(
                f"{side.name} > 0"
            )
            for side in sides
        ]
        return (
            union_all(dfs)
            .groupBy("geoid10")
            .agg(*(total(side.name).alias(side.name) for side in sides))
        )

    def commutes(self, year: int | None = STUDY_YEAR) -> DataFrame:
        """Return all-jobs commuting flows with a positive count for `year`, or for all non-null years if it is None."""
        year_filter = (
            F.col("year").isNotNull() if year is None else F.col("year") == year
        )
        flows = (
            self.table("od_flows")
            .filter(year_filter)
            .filter(f"job_type = {ALL_JOB_TYPES} AND s000 > 0")
        )
        return flows.select("h_geocode", "w_geocode", "year", "s000")

    def survey(self, survey: Survey, csv_path: str | None = None) -> DataFrame:
        """Read a survey from its table or a CSV file, keyed by `geoid` and `vintage`."""
        df = (
            read_csv_strict(self.spark, csv_path, survey.family)
            if csv_path
            else self.table(survey.family.table)
        )
        key_exprs = {
            "geoid": geocode_to_text(survey.geocode, layouts.GROUP_DIGITS),
            "vintage": F.lit(survey.vintage),
        }
        return df.withColumns(key_exprs).drop(survey.geocode, "label")
