"""Import and export map layers as CSV files for exchange with a spatial database."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from halfmile.functions.geodesy import DEFAULT_UTM_ZONE
from halfmile.functions.vertices import POLYGONS
from halfmile.operators.merging import union_all
from halfmile.runtime import (
    run_concurrently,
    input_bytes,
    materialize,
    release_materialized,
    repartition_if_small,
)
from halfmile.sources.layer_files import (
    parse_layer,
    read_layer_files,
    with_geometry_as_text,
    write_layer_files,
)
from halfmile.sources.store import TableStore, output_folder
from halfmile.sources.tables import LAYERS, ZONE_TABLES, read_table, replace_table

_FEATURE_SCHEMA = (
    "layer string, feature_id string, problem string, name string, "
    f"x double, y double, z double, m double, polygons {POLYGONS}"
)
# Parsing is much slower than reading, so records from large files are repartitioned first.
_BYTES_PER_TASK = 128 << 20


def import_spatial_layers(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    srid: int | None = None,
    multiline: bool = True,
    utm_zone: int | None = DEFAULT_UTM_ZONE,
) -> DataFrame:
    """Import the block, block group and site layers into `out_dir` from a spatial database's CSV exports.

    `data_dir` may contain any of `census_blocks.csv`, `block_groups.csv` and `site_points.csv`. Geometry can be
    hex-encoded WKB, WKT (any case or spacing) or GeoJSON; `srid` is the default for geometries without an
    SRID. Invalid features are written to `<table>_rejected` with their raw text and `problem`. Returns
    all stored features, both valid and rejected.
    """
    store = TableStore(spark, out_dir)

    def import_table(table: str) -> list[DataFrame]:
        records = read_layer_files(spark, data_dir, table, multiline)
        if records is None:
            return []
        parsed = materialize(
            parse_layer(_repartition_records(records), table, srid, utm_zone)
        )
        layer_sql, key_col, geom_col = LAYERS[table]
        rejected = store.replace(
            f"{table}_rejected", parsed.filter("problem IS NOT NULL").drop(geom_col)
        )
        valid = replace_table(
            store,
            table,
            parsed.filter("problem IS NULL").drop("problem", "geometry_text"),
        )
        release_materialized(parsed)
        id_exprs = [
            f"{layer_sql} AS layer",
            f"string({key_col}) AS feature_id",
            *([] if table in ZONE_TABLES else ["name"]),
        ]
        coordinates = valid.selectExpr(*id_exprs, f"{geom_col}.*").drop("kind", "srid")
        return [rejected.selectExpr(*id_exprs, "problem"), coordinates]

    feature_dfs = sum(
        run_concurrently(spark, (partial(import_table, table) for table in LAYERS)), []
    )
    if not feature_dfs:
        raise FileNotFoundError(f"{data_dir} has no export of {', '.join(LAYERS)}")
    return union_all(
        [spark.createDataFrame([], _FEATURE_SCHEMA).limit(0), *feature_dfs]
    )


def export_spatial_layers(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Export the three layers to new CSV files with WKT geometry, for a spatial database or desktop GIS.

    Returns per-layer counts of the rows written (`features`) and of those with null geometry (`no_geometry`).
    """
    output_uri = output_folder(spark, out_dir).uri

    def export_table(table: str) -> DataFrame:
        write_layer_files(
            with_geometry_as_text(read_table(spark, data_dir, table), table),
            output_uri,
            table,
        )
        layer_sql, _, geom_col = LAYERS[table]
        by_layer = read_layer_files(spark, output_uri, table).groupBy(
            F.expr(layer_sql).alias("layer")
        )
        return by_layer.agg(
            F.count("*").alias("features"),
            F.count_if(F.isnull(geom_col)).alias("no_geometry"),
        )

    return union_all(
        run_concurrently(spark, (partial(export_table, table) for table in LAYERS))
    )


def _repartition_records(records: DataFrame) -> DataFrame:
    num_partitions = input_bytes(records) // _BYTES_PER_TASK
    return (
        records.repartition(num_partitions)
        if num_partitions > 2 * len(records.inputFiles())
        else repartition_if_small(records)
    )
