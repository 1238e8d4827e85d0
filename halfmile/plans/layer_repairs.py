"""Repair map layer geometries so that invalid features are neither excluded from estimates nor double counted."""

from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from halfmile.functions.geodesy import DEFAULT_UTM_ZONE
from halfmile.operators.layer_repair import LONLAT_ALIASES, repair_sites, repair_zones
from halfmile.operators.merging import union_all
from halfmile.plans.layer_overlays import MIN_SQMETERS
from halfmile.runtime import run_concurrently
from halfmile.sources.store import TableStore
from halfmile.sources.tables import (
    LAYERS,
    ZONE_TABLES,
    read_layer,
    replace_table,
    table_fingerprint,
)


def repair_layers(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    lonlat_srids: Sequence[int] = LONLAT_ALIASES,
    min_sqmeters: float = MIN_SQMETERS,
    utm_zone: int | None = DEFAULT_UTM_ZONE,
) -> DataFrame:
    """Repair mistyped, unclosed, self-intersecting and overlapping features, and write the layers to `out_dir`.

    All rows and columns are preserved, and `out_dir` may equal `data_dir`. Writes and returns `layer_repairs`, which
    lists each modified feature with its `repairs` and each feature needing manual review with its remaining `problem`.
    See `operators.layer_repair` for the rules. Add 0 to `lonlat_srids` if features with no SRID are known to be NAD83.
    """
    store = TableStore(spark, out_dir)

    def repair_table(table: str) -> DataFrame:
        (layer_sql, key_col, geom_col), source = LAYERS[table], read_layer(
            spark, data_dir, table
        )
        features = source.selectExpr(
            *(
                f"{layer_sql} AS layer",
                f"string({key_col}) AS feature_id",
                f"{geom_col} AS geometry",
            ),
            f"struct(* EXCEPT ({geom_col})) AS attributes",
        )
        repair_fn = (
            partial(repair_zones, min_sqmeters=min_sqmeters)
            if table in ZONE_TABLES
            else repair_sites
        )
        repaired = repair_fn(features, lonlat_srids, utm_zone)
        columns = (
            F.col("geometry") if name == geom_col else F.col("attributes")[name]
            for name in source.columns
        )
        replace_table(store, table, repaired.select(*columns).toDF(*source.columns))
        report = repaired.filter("size(repairs) > 0 OR problem IS NOT NULL")
        return report.selectExpr(
            "layer",
            "feature_id",
            "nullif(array_join(repairs, ','), '') AS repairs",
            "problem",
        )

    tables = [table for table in LAYERS if table_fingerprint(spark, data_dir, table)]
    if not tables:
        raise FileNotFoundError(f"{data_dir} has none of {', '.join(LAYERS)}")
    return store.replace(
        "layer_repairs",
        union_all(run_concurrently(spark, (partial(repair_table, t) for t in tables))),
    )
