"""Load delivered lines into a warehouse atomically and idempotently.

A load makes two passes. The first validates every line, writing invalid lines to `quarantine` and
each file's status to `delivered_files`. The second parses the accepted files into typed rows. Neither
pass gathers a whole file or batch into one group, so their sizes do not matter.
"""

from collections.abc import Sequence
from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from halfmile.functions.counts import total
from halfmile.operators.deliveries import (
    FILE_KEY,
    bad_lines,
    prefilter_lines,
    describe_files,
    filter_by_family,
    parse_rows,
)
from halfmile.operators.skew import lookup_join
from halfmile.runtime import (
    run_concurrently,
    repartition_if_small,
    estimate_num_partitions,
)
from halfmile.sources.layouts import Family
from halfmile.sources.store import ROWS_PER_WRITE, Load, Warehouse

QUARANTINE = "quarantine"
DELIVERED_FILES = "delivered_files"

# Load granularity: publish or reject a family's files per batch, or each file individually.
BATCH_KEY = ("batch_id", "family")
EACH_FILE = tuple(FILE_KEY)
# Repartition in chunks of consecutive lines to preserve locality while still splitting large files.
_LINES_PER_RUN = 10_000


class LoadGranularityError(ValueError):
    """Raised when a family previously loaded per batch is loaded per file into the same warehouse, or vice versa."""


def get_processed_files(warehouse: Warehouse) -> DataFrame | None:
    """Return the `batch_id` and `file_name` of already processed files, which a load would skip."""
    processed_df = warehouse.find(DELIVERED_FILES)
    return None if processed_df is None else processed_df.select(FILE_KEY)


def load_batches(
    lines: DataFrame,
    warehouse: Warehouse,
    families: Sequence[Family],
    unit: Sequence[str] = BATCH_KEY,
    ingested_at: datetime | None = None,
) -> None:
    """Publish each `unit` with no invalid lines to its family's table, and reject the rest.

    Each file is processed once, so corrections must arrive in a new batch. Files added to an already
    processed batch are marked `late`. They are rejected if that batch was rejected, and otherwise
    validated together as their own batch. If given, `ingested_at` is added as a column.
    """
    lines, unit = prefilter_lines(lines, families).select(
        *FILE_KEY, "family", "line_no", "line"
    ), list(unit)
    processed_df = warehouse.find(DELIVERED_FILES)
    if processed_df is not None:
        _require_same_granularity(processed_df, families, unit)
        lines = lookup_join(lines, processed_df.select(FILE_KEY), FILE_KEY, "left_anti")
        if (
            warehouse.tables() >= {family.table for family in families}
            and filter_by_family(lines, families).isEmpty()
        ):
            return
    load = warehouse.begin()
    quarantine_df = load.append(
        QUARANTINE, bad_lines(repartition_if_small(lines, "line_no"), families)
    )
    files = _assign_file_status(
        describe_files(lines).filter("family IS NOT NULL"),
        quarantine_df,
        unit,
        processed_df,
    )
    files = load.append(DELIVERED_FILES, files)
    run_concurrently(
        warehouse.spark,
        (
            partial(_publish, load, lines, files, family, ingested_at)
            for family in families
        ),
    )
    load.commit()


def _require_same_granularity(
    processed_df: DataFrame, families: Sequence[Family], unit: list[str]
) -> None:
    family_files_df = processed_df.filter(
        F.col("family").isin([family.name for family in families])
    )
    mismatch = family_files_df.filter(F.col("judged_by") != ", ".join(unit)).first()
    if mismatch:
        raise LoadGranularityError(
            f"This folder's {mismatch.family} files were judged by {mismatch.judged_by}; "
            f"loading them by {', '.join(unit)} needs a folder of its own"
        )


def _assign_file_status(
    files: DataFrame,
    quarantine_df: DataFrame,
    unit: list[str],
    processed_df: DataFrame | None,
) -> DataFrame:
    """Assign each new file a `status`, with a `reason` if it is rejected."""
    error_counts_df = quarantine_df.groupBy(*FILE_KEY).agg(
        F.count("*").alias("bad_lines")
    )
    files = (
        files.select(*FILE_KEY, "family", "work_first", "data_lines")
        .join(error_counts_df, FILE_KEY, "left")
        .fillna(0, "bad_lines")
    )
    if processed_df is None:
        files = files.withColumn("was_published", F.lit(None).cast("boolean"))
    else:
        previous_status_df = processed_df.groupBy(*unit).agg(
            F.expr("any(status = 'published') AS was_published")
        )
        files = files.join(previous_status_df, unit, "left")
    reason_sql = f"""CASE
        WHEN bad_lines > 0 THEN 'bad lines'
        WHEN sum(bad_lines) OVER (PARTITION BY {", ".join(unit)}) > 0 THEN 'bad lines in another file'
        WHEN NOT was_published THEN 'batch already rejected' END"""
    return files.withColumn("reason", F.expr(reason_sql)).selectExpr(
        *(*FILE_KEY, "family", "work_first", "data_lines", "bad_lines"),
        "nvl2(reason, 'rejected', 'published') AS status",
        "reason",
        "was_published IS NOT NULL AS late",
        f"'{', '.join(unit)}' AS judged_by",
    )


def _publish(
    load: Load,
    lines: DataFrame,
    files: DataFrame,
    family: Family,
    ingested_at: datetime | None,
) -> None:
    accepted_df = files.filter(f"family = '{family.name}' AND status = 'published'")
    data_lines_df = lookup_join(
        prefilter_lines(lines.filter("line_no > 1"), [family]),
        accepted_df.select(*FILE_KEY, "work_first"),
        FILE_KEY,
    )
    num_partitions = estimate_num_partitions(
        data_lines_df, accepted_df.agg(total("data_lines")).first()[0], ROWS_PER_WRITE
    )
    parsed_df = parse_rows(
        data_lines_df.repartition(
            num_partitions, *FILE_KEY, F.expr(f"line_no div {_LINES_PER_RUN}")
        ),
        family,
    )
    if ingested_at:
        parsed_df = parsed_df.withColumn("ingested_at", F.lit(ingested_at))
    load.append(family.table, parsed_df, partition_by=["year"] if family.tags else [])
