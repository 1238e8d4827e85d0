"""Read CSV files as numbered lines or validated tables, and export results to CSV."""

import re
import uuid
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from halfmile.filesystem import Location, ScratchDirectory
from halfmile.functions.csv_fields import csv_record, has_shape
from halfmile.functions.file_names import parse_family, strip_gz_suffix
from halfmile.operators.deliveries import (
    FILE_KEY,
    bad_lines,
    filter_by_family,
    parse_rows,
)
from halfmile.operators.skew import lookup_join, add_running_aggregate
from halfmile.runtime import materialize
from halfmile.sources.layouts import FAMILIES, Family

# A valid record cannot have more line breaks than the combined length limit of its text fields.
_MAX_LINES_PER_RECORD = 1 + max(
    sum(f.limit for f in family.fields if f.kind == "text") for family in FAMILIES
)


class BadLineError(ValueError):
    """Raised when a line in a CSV file does not match the expected schema."""


def read_folder(
    spark: SparkSession,
    folder: str,
    families: Sequence[Family] = FAMILIES,
    batch_id: int | None = None,
    wanted: DataFrame | None = None,
    skip: DataFrame | None = None,
) -> DataFrame:
    """Recursively read a folder's `.csv` and `.csv.gz` files of the given families as delivery lines.

    If `batch_id` is given, all files belong to that batch. Otherwise each folder containing files is a
    batch, with an ID parsed from its name (`7` or `batch_id=7`) or else hashed from its path. `wanted`
    restricts the result to the files in its `file_name` column, and `skip` excludes files matching its
    `batch_id` and `file_name`. Filters apply to the file listing, so excluded files are never opened.
    If a file and its `.gz` copy are in the same folder, only one is included.
    """
    path = F.col("_metadata.file_path")
    file_name_col = strip_gz_suffix("_metadata.file_name")
    parsed_batch_id = F.regexp_extract(
        path, r"/(?:batch_id=)?(-?[0-9]+)/[^/]*\z", 1
    ).try_cast("bigint")
    batch_id_col = F.coalesce(
        F.lit(batch_id).cast("bigint"),
        parsed_batch_id,
        F.xxhash64(F.regexp_replace(path, r"[^/]*\z", "")),
    )
    listing = spark.read.load(
        folder, "binaryFile", recursiveFileLookup=True, pathGlobFilter="*.csv{,.gz}"
    )
    files = filter_by_family(
        listing.select(
            batch_id_col.alias("batch_id"), file_name_col.alias("file_name"), "path"
        ),
        families,
    )
    if wanted is not None:
        files = files.join(wanted, "file_name", "left_semi")
    if skip is not None:
        files = files.join(skip, FILE_KEY, "left_anti")
    # Safe to collect: Spark's file listing already holds these paths. Escape characters Spark would treat as globs.
    paths = [
        re.sub(r"[\\*?\[\]{}]", r"\\\g<0>", row.path)
        for row in files.select("path").collect()
    ]
    return _assign_line_numbers(
        _with_file_metadata(
            spark.read.text(paths, lineSep="\n"), batch_id_col, file_name_col
        ),
        families,
    )


def list_file_names(spark: SparkSession, folder: str) -> DataFrame:
    """List the distinct `file_name`s under a folder, with any `.gz` suffix removed. No files are opened."""
    listing = spark.read.load(folder, "binaryFile", recursiveFileLookup=True)
    return listing.select(
        strip_gz_suffix(F.substring_index("path", "/", -1)).alias("file_name")
    ).distinct()


def read_csv_strict(spark: SparkSession, path: str, family: Family) -> DataFrame:
    """Read a crosswalk or survey file with a header, regardless of its name. Any invalid line raises `BadLineError`."""
    if family.tags:
        raise ValueError(
            f"Rows of {family.name} files are tagged from their names; use read_folder"
        )
    raw_lines = _with_file_metadata(
        spark.read.text(path, lineSep="\n"),
        F.lit(0).cast("bigint"),
        F.lit(f"us_{family.name}.csv"),
    )
    lines = _assign_line_numbers(raw_lines, [family])
    first_error = bad_lines(lines, [family]).orderBy("line_no").first()
    if first_error:
        error_location = f"line {first_error.line_no}" + (
            f", field {first_error.field_no}" if first_error.field_no else ""
        )
        raise BadLineError(f"{path}, {error_location}: bad {first_error.reason}")
    return parse_rows(lines.filter("line_no > 1"), family).drop(*FILE_KEY)


def _with_file_metadata(
    raw_lines: DataFrame, batch_id_col: Column, file_name_col: Column
) -> DataFrame:
    return raw_lines.select(
        batch_id_col.alias("batch_id"),
        file_name_col.alias("file_name"),
        F.col("_metadata.file_path").alias("path"),
        F.col("_metadata.file_block_start").alias("split_start"),
        F.col("value").alias("line"),
    )


def _assign_line_numbers(raw_lines: DataFrame, families: Sequence[Family]) -> DataFrame:
    """Number each file's lines from 1 without shuffling them into a single partition.

    Lines are staged with their position in the task that read them. Gzip files are not splittable,
    so staging also ensures they are decompressed only once and lets later passes run in parallel.
    """
    staged = materialize(
        raw_lines.withColumn("position", F.monotonically_increasing_id())
    )
    lines = lookup_join(
        staged, materialize(_compute_line_offsets(staged)), ["path", "split_start"]
    )
    lines = lines.selectExpr(*FILE_KEY, "path", "position + shift AS line_no", "line")
    text_families = [family for family in families if family.has_text]
    if text_families:
        allows_multiline = parse_family().isin(
            [family.name for family in text_families]
        )
        lines = lines.filter(~allows_multiline).unionByName(
            materialize(
                _merge_multiline_records(lines.filter(allows_multiline), text_families)
            )
        )
    return lines.drop("path")


def _compute_line_offsets(staged: DataFrame) -> DataFrame:
    """Compute the offset for each file split that converts a line's position in its task to its line number."""
    canonical_path = f"min(path) OVER (PARTITION BY {', '.join(FILE_KEY)})"
    duplicate_name_error = "raise_error(concat('One batch has two files of the same name: ', chosen, ' and ', path))"
    preceding_lines = "sum(lines) OVER (PARTITION BY path ORDER BY split_start) - lines"
    return (
        staged.groupBy(*FILE_KEY, "path", "split_start")
        .agg(F.min("position").alias("first_position"), F.count("*").alias("lines"))
        .selectExpr(
            "*",
            f"{canonical_path} AS chosen",
            f"{preceding_lines} - first_position + 1 AS shift",
        )
        .filter(
            f"IF(path IN (chosen, concat(chosen, '.gz')), path = chosen, {duplicate_name_error})"
        )
        .select("path", "split_start", "shift")
    )


def _merge_multiline_records(lines: DataFrame, families: Sequence[Family]) -> DataFrame:
    """Merge the lines of each record with line breaks in quoted fields, keeping its first `line_no`.

    A multiline record spans from one line with an odd number of quotes to the next, and must match its family's
    layout. An unterminated quote forms no such record, so its line is validated individually like any other.
    """
    annotated = lines.withColumn(
        "odd", F.expr("""(length(line) - length(replace(line, '"'))) % 2""")
    )
    annotated = add_running_aggregate(
        annotated, ["path"], "line_no", "sum", "odd", "odd_so_far"
    )
    annotated = add_running_aggregate(
        annotated, ["path"], "line_no", "max", "odd * line_no", "last_odd"
    )
    layout_checks = " ".join(
        f"WHEN '{family.name}' THEN {has_shape('line', family)}" for family in families
    )
    candidates = materialize(
        annotated.filter(
            f"odd_so_far > 0 AND line_no - last_odd < {_MAX_LINES_PER_RECORD}"
        )
        .withColumn(
            "stretch", F.expr("explode(sequence(odd_so_far - odd, odd_so_far))")
        )
        .groupBy(*FILE_KEY, "path", "stretch")
        .agg(
            F.min("line_no").alias("line_no"),
            F.max("line_no").alias("last_no"),
            F.expr(
                "sum(odd) = 2 AND count(*) = max(line_no) - min(line_no) + 1 AS closed"
            ),
            F.expr(
                r"array_join(array_sort(collect_list(struct(line_no, line))).line, '\n') AS line"
            ),
        )
        .withColumn("family", parse_family())
        .filter(f"closed AND CASE family {layout_checks} END")
    )
    join_keys = ["path", "line_no"]
    # A line that ends one record cannot also start the next.
    records = candidates.join(
        candidates.selectExpr("path", "last_no AS line_no"), join_keys, "left_anti"
    )
    merged_line_keys = records.selectExpr(
        "path", "explode(sequence(line_no, last_no)) AS line_no"
    )
    return lines.join(merged_line_keys, join_keys, "left_anti").unionByName(
        records.select(lines.columns)
    )


def export_csv(df: DataFrame, target: Location) -> None:
    """Write `df` as a single UTF-8 file with a header, atomically replacing any previous export.

    Rows are formatted in parallel, then a single task streams them to the file, preserving the order of `df`.
    """
    header = df.sparkSession.range(-1, 0, numPartitions=1).select(
        "id", F.lit(",".join(df.columns)).alias("record")
    )
    records = header.union(
        df.select(F.monotonically_increasing_id(), csv_record(*df.columns))
    )
    staging_folder = ScratchDirectory(target.parent(), "_export-")
    sorted_records = records.repartition(1).sortWithinPartitions("id").select("record")
    sorted_records.write.mode("append").option("maxRecordsPerFile", 0).text(
        staging_folder.uri, compression="none"
    )
    (part_file,) = (name for name in staging_folder.names() if name.startswith("part-"))
    (staging_folder / part_file).rename_to(target)
    staging_folder.discard()


def read_export(source: Location, schema: str) -> DataFrame:
    """Read a file written by `export_csv` with Spark's CSV reader, distinguishing nulls from empty strings."""
    # By default, empty strings are read as null and NUL acts as an escape. Sentinels that never occur disable both.
    sentinel_options = {
        "nullValue": uuid.uuid4().hex,
        "charToEscapeQuoteEscaping": "\uffff",
    }
    reader = source.spark.read.options(
        header=True, escape='"', multiLine=True, lineSep="\n", mode="FAILFAST"
    )
    return reader.options(**sentinel_options).csv(source.uri, schema)
