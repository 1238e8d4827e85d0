"""Estimate how many people live or work in arbitrary polygons, such as school districts, service areas or flood plains.

Uses the same areal interpolation as the site estimates, with the area in place of the buffer: zones are clipped in
longitude and latitude, and each piece gets its zone's count times its share of the ellipsoidal area, rounded half
to even.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from halfmile.functions.geodesy import DEFAULT_UTM_ZONE
from halfmile.operators.apportion import apportioned_total, attach_counts
from halfmile.operators.layer_overlay import area_shares
from halfmile.operators.layers import LayerError
from halfmile.operators.merging import union_all
from halfmile.operators.skew import prefilter_by_join_keys
from halfmile.plans.inputs import STUDY_YEAR, Inputs, Side
from halfmile.plans.layer_overlays import read_polygon_table
from halfmile.plans.site_totals import MEASURES, ZoneLayer, Measure
from halfmile.runtime import materialize, release_materialized, small_batches
from halfmile.sources.store import TableStore

_ZONE_KEY = ["layer", "zone"]


def area_totals(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    areas: str = "block_groups",
    year: int | None = STUDY_YEAR,
    utm_zone: int | None = DEFAULT_UTM_ZONE,
    index_dir: str | None = None,
) -> DataFrame:
    """Estimate residents, employees, population and workers for every geometry in a polygon table.

    `areas` is a table name, as in `layer_overlay_shapes`. By default, block groups of both vintages get all
    five counts, regardless of the boundaries those were published on. Areas may overlap; people in an overlap
    are counted in each area. Each valid area yields a row with its original columns, and null for any measure
    with no matching count. The result is written to `<areas>_totals`, and the weights to `<areas>_pieces`.
    """
    inputs = Inputs(spark, data_dir, utm_zone, index_dir)
    store = TableStore(spark, out_dir)
    areas_df = read_polygon_table(inputs, areas)
    if conflicting_cols := {name.lower() for name in areas_df.columns} & {
        measure.name for measure in MEASURES
    }:
        raise LayerError(
            f"Table {areas} already has a column {', '.join(sorted(conflicting_cols))}"
        )
    targets = materialize(
        areas_df.selectExpr("struct(* EXCEPT (polygons)) AS area", "polygons")
    )
    outlines = targets.selectExpr("flatten(flatten(polygons)) AS outline")

    def load_zones(layer: ZoneLayer) -> DataFrame:
        return _select_with_zone_key(
            inputs.zones(layer.table, layer.vintage, near=outlines), layer, "polygons"
        )

    def load_counts(measure: Measure) -> DataFrame:
        by_block = isinstance(measure.source, Side)
        df = (
            inputs.counts(measure.source, "c000", year=year)
            if by_block
            else inputs.survey(measure.source)
        )
        return _select_with_zone_key(
            df,
            measure.layer,
            f"{'c000' if by_block else measure.source.count} AS {measure.name}",
        )

    zones = union_all(
        [
            load_zones(layer)
            for layer in dict.fromkeys(measure.layer for measure in MEASURES)
        ]
    )
    with small_batches(spark):
        pieces = store.replace(f"{areas}_pieces", area_shares(zones, targets))
    counts = prefilter_by_join_keys(
        union_all([load_counts(measure) for measure in MEASURES]), pieces, _ZONE_KEY
    )
    area_counts = union_all(
        [targets.select("area"), attach_counts(pieces, counts, _ZONE_KEY)]
    )
    totals = area_counts.groupBy("area").agg(
        *(apportioned_total(measure.name, measure.name) for measure in MEASURES)
    )
    totals = store.replace(
        f"{areas}_totals", totals.selectExpr("area.*", "* EXCEPT (area)")
    )
    release_materialized(targets)
    return totals


def _select_with_zone_key(
    df: DataFrame, layer: ZoneLayer, column_expr: str
) -> DataFrame:
    return df.selectExpr(
        f"'{layer.name}' AS layer", f"{layer.key} AS zone", column_expr
    )
