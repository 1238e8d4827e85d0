"""Migrate a warehouse whose geocodes are stored as numbers and have therefore lost their leading zeros."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from halfmile.functions.counts import total
from halfmile.functions.geocodes import geocode_to_text, numeric_code_error
from halfmile.operators.merging import union_all
from halfmile.runtime import run_concurrently
from halfmile.sources.layouts import CODE_DIGITS
from halfmile.sources.store import TableStore
from halfmile.sources.tables import numeric_codes, replace_table, table_path

# Tables to migrate, each mapped to the SQL expression for a row's job count.
TABLES = {
    "od_flows": "s000",
    "rac_counts": "c000",
    "wac_counts": "c000",
    "crosswalk": "0",
}


def migrate_numeric_geocodes(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write the flow, residence, workplace and crosswalk tables with zero-padded string geocodes for map layer joins.

    Geocodes are never rounded or truncated: rows with a fractional, negative, non-finite or overlong geocode
    go to `<table>_bad_codes` with a `reason`. Returns the row count and job total per geocode in the written tables.
    """
    store = TableStore(spark, out_dir)
    return union_all(
        run_concurrently(
            spark, (partial(_migrate_table, data_dir, store, name) for name in TABLES)
        )
    )


def _migrate_table(data_dir: str, store: TableStore, name: str) -> DataFrame:
    source = store.spark.read.parquet(table_path(data_dir, name))
    code_widths = numeric_codes(source.schema)
    errors = (
        F.concat(F.lit(f"{column} is "), numeric_code_error(column, digits))
        for column, digits in code_widths.items()
    )
    reason = F.coalesce(*errors, F.lit(None).cast("string"))
    store.replace(
        f"{name}_bad_codes",
        source.filter(reason.isNotNull()).withColumn("reason", reason),
    )
    converted = source.filter(reason.isNull()).withColumns(
        {column: geocode_to_text(column, code_widths[column]) for column in code_widths}
    )
    migrated = replace_table(store, name, converted)
    code_columns = [column for column in CODE_DIGITS if column in migrated.columns]
    return (
        migrated.selectExpr(f"{TABLES[name]} AS jobs", *code_columns)
        .unpivot("jobs", code_columns, "code_column", "geocode")
        .groupBy(F.lit(name).alias("source"), "code_column", "geocode")
        .agg(F.count("*").alias("row_count"), total("jobs").alias("jobs"))
    )
