"""Streaming ingestion and monitoring of delivered lines."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from halfmile.functions.counts import total
from halfmile.functions.file_names import parse_family
from halfmile.operators.deliveries import (
    FILE_KEY,
    filter_valid_lines,
    validate_lines,
    parse_rows,
)
from halfmile.operators.merging import union_all
from halfmile.sources.layouts import RAC, WAC
from halfmile.sources.store import TableStore, Warehouse
from halfmile.sources.tables import stream_table
from halfmile.streaming import sinks


def stream_ingest_files(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Stream valid residence and workplace lines into typed tables and quarantine invalid ones.

    Each line is read and validated once, independently, so the query is stateless and no line waits for the rest
    of its delivery. Each micro-batch commits atomically across all tables. Returns per-file totals from those tables.
    """
    store = TableStore(spark, out_dir)
    families = (RAC, WAC)
    warehouse = Warehouse(spark, store.root.uri)
    lines = validate_lines(
        stream_table(spark, data_dir, "delivery_lines", files_per_batch), families
    )

    def split_by_table(df: DataFrame) -> dict[str, DataFrame]:
        return {
            **{
                f"streamed_{family.table}": parse_rows(
                    filter_valid_lines(df, family), family
                )
                for family in families
            },
            "streamed_quarantine": df.filter("reason IS NOT NULL").drop("family"),
            "streamed_headers": df.filter("line_no <= 1").drop("reason", "field_no"),
        }

    def write_batch(batch_df: DataFrame, batch_number: int) -> None:
        sinks.append_micro_batch(warehouse, split_by_table(batch_df), batch_number)

    sinks.finish(sinks.for_each_batch(lines, store, "streamed_lines", write_batch))

    empty_dfs = split_by_table(spark.createDataFrame([], lines.schema))
    existing = warehouse.tables()
    *typed, invalid, headers = (
        warehouse.read(table) if table in existing else df
        for table, df in empty_dfs.items()
    )
    metric_dfs = [
        df.selectExpr(*FILE_KEY, "1 AS good_rows", "c000 AS jobs") for df in typed
    ]
    metric_dfs += [
        invalid.selectExpr(*FILE_KEY, "1 AS bad_rows"),
        headers.select(FILE_KEY),
    ]
    agg_exprs = (total(name).alias(name) for name in ("good_rows", "bad_rows", "jobs"))
    return union_all(metric_dfs).groupBy(*FILE_KEY).agg(*agg_exprs)


def stream_hourly_arrivals(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Maintain a table of incoming file, line and character counts by UTC hour and file family.

    No watermark is set because batches can arrive days late and the state grows by only eight rows per hour.
    """
    store = TableStore(spark, out_dir)
    table = "hourly_arrivals"
    hourly_counts = (
        stream_table(spark, data_dir, "delivery_lines", files_per_batch)
        .groupBy(
            F.window("received_at", "1 hour"),
            F.coalesce(parse_family(), F.lit("other")).alias("family"),
        )
        .agg(
            F.expr("count_if(line_no = 1) AS files_started"),
            F.expr("count_if(line_no > 1) AS data_lines"),
            F.expr("sum(length(line)) AS characters"),
        )
        .selectExpr("window.start AS hour_start", "* EXCEPT (window)")
    )

    def upsert_batch(changes: DataFrame, _: int) -> None:
        sinks.upsert_into(store, table, changes, ["hour_start", "family"])

    sinks.finish(sinks.for_each_batch(hourly_counts, store, table, upsert_batch))
    return sinks.read_sink_table(store, table, hourly_counts.schema)
