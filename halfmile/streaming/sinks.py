"""Idempotent streaming sinks that avoid double counting when a micro-batch is replayed after a restart.

Each query processes the currently available files and then terminates. Progress is checkpointed
in the output folder, so a rerun, whether scheduled or after a failure, processes only new data.
"""

from collections.abc import Callable, Iterator, Mapping, Sequence
from contextlib import contextmanager
from functools import partial

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from halfmile.operators.merging import add_totals, upsert
from halfmile.runtime import run_concurrently, materialize, release_materialized
from halfmile.sources.store import TableStore, Warehouse

_STATE_STORE = "spark.sql.streaming.stateStore.providerClass"
_ROCKSDB = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"


def deduplicate_stream(rows: DataFrame) -> DataFrame:
    """Drop duplicate rows from a stream.

    Spark would shuffle all duplicates of a row to one task, so deduplicate map-side first to limit skew.
    """

    def deduplicate_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield from pa.table(batch).group_by(
                batch.schema.names, use_threads=False
            ).aggregate([]).to_batches()

    return rows.mapInArrow(deduplicate_batches, rows.schema).dropDuplicates()


def for_each_batch(
    rows: DataFrame,
    store: TableStore,
    name: str,
    handler: Callable[[DataFrame, int], None],
) -> StreamingQuery:
    """Call `handler` with each micro-batch's new or updated rows and its batch number.

    The batch is materialized first, so the streaming state advances exactly once regardless of what
    `handler` does, and its joins and aggregations run as regular batch queries with adaptive execution.
    """

    def process_batch(batch_df: DataFrame, batch_number: int) -> None:
        materialized_df = materialize(batch_df, store.spark)
        handler(materialized_df, batch_number)
        release_materialized(materialized_df)

    writer = rows.writeStream.outputMode("update").foreachBatch(process_batch)
    return (
        writer.option("checkpointLocation", f"{store.root.uri}/_progress/{name}")
        .trigger(availableNow=True)
        .start()
    )


def upsert_into(
    store: TableStore, table: str, changes: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Upsert `changes` into the stored table by `keys`. This operation is idempotent."""
    return store.replace(table, upsert(store.find(table), changes, keys))


def batch_stamp(batch_number: int) -> str:
    return f"micro-batch {batch_number}"


def add_into(
    store: TableStore,
    table: str,
    additions: DataFrame,
    keys: Sequence[str],
    batch_number: int,
) -> None:
    """Add a micro-batch's totals to the stored totals, unless the table's stamp shows it was already applied."""
    store.ensure(
        table,
        batch_stamp(batch_number),
        lambda: add_totals(store.find(table), additions, keys),
    )


def append_micro_batch(
    warehouse: Warehouse, tables: Mapping[str, DataFrame], batch_number: int
) -> None:
    """Atomically append a micro-batch to several tables, unless their stamps show it was already committed."""
    if all(warehouse.stamp(table) == batch_stamp(batch_number) for table in tables):
        return
    transaction = warehouse.begin()
    run_concurrently(
        warehouse.spark,
        (partial(transaction.append, table, df) for table, df in tables.items()),
    )
    transaction.commit(batch_stamp(batch_number))


def read_sink_table(
    store: TableStore, table: str, schema: StructType | str
) -> DataFrame:
    """Read a stream's output table, or return an empty DataFrame if no file has arrived yet."""
    df = store.find(table)
    return store.spark.createDataFrame([], schema) if df is None else df


def finish(*queries: StreamingQuery) -> None:
    """Wait for the queries to terminate. If one fails, stop the others."""
    try:
        for query in queries:
            query.awaitTermination()
    finally:
        for query in queries:
            query.stop()


@contextmanager
def state_on_disk(spark: SparkSession) -> Iterator[None]:
    """Use RocksDB instead of on-heap state for queries started in this context, unless a provider is already set."""
    if spark.conf.get(_STATE_STORE, None):
        yield
        return
    spark.conf.set(_STATE_STORE, _ROCKSDB)
    try:
        yield
    finally:
        spark.conf.unset(_STATE_STORE)
