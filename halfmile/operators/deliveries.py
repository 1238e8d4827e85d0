"""Validate, parse and tag delivered CSV lines (`batch_id`, `file_name`, `line_no`, `line`)."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from halfmile.functions import csv_fields
from halfmile.functions.file_names import parse_family, may_be_of, parse_name_tags
from halfmile.sources.layouts import FAMILIES, JOB_TYPES, OD, YEARLY_FAMILIES, Family

FILE_KEY = ["batch_id", "file_name"]


def filter_by_family(lines: DataFrame, families: Sequence[Family]) -> DataFrame:
    """Keep rows from files in the given families and add a `family` column."""
    return lines.withColumn("family", parse_family()).filter(
        F.col("family").isin([family.name for family in families])
    )


def prefilter_lines(lines: DataFrame, families: Sequence[Family]) -> DataFrame:
    """Apply a cheap approximation of `filter_by_family` that may include false positives."""
    family_cases = " ".join(
        f"WHEN {may_be_of(family)} THEN '{family.name}'" for family in families
    )
    return lines.filter(" OR ".join(map(may_be_of, families))).withColumn(
        "family", F.expr(f"CASE {family_cases} END")
    )


def bad_lines(lines: DataFrame, families: Sequence[Family] = FAMILIES) -> DataFrame:
    """Return the data lines that violate their family's schema, with the `reason` and `field_no`."""
    return (
        prefilter_lines(lines.filter("line_no > 1"), families)
        .selectExpr(*FILE_KEY, "line_no", _validation_error_sql(families), "line")
        .filter(F.when(F.col("reason").isNotNull(), parse_family().isNotNull()))
    )


def validate_lines(lines: DataFrame, families: Sequence[Family]) -> DataFrame:
    """Validate these families' lines and add `family`. `reason` and `field_no` are null for headers and valid lines."""
    family_lines = filter_by_family(prefilter_lines(lines, families), families)
    return family_lines.selectExpr(
        *FILE_KEY, "family", "line_no", _validation_error_sql(families), "line"
    )


def filter_valid_lines(validated_lines: DataFrame, family: Family) -> DataFrame:
    """Filter the output of `validate_lines` to the valid data lines of one family."""
    return validated_lines.filter(
        f"family = '{family.name}' AND line_no > 1 AND reason IS NULL"
    )


def _validation_error_sql(families: Sequence[Family]) -> str:
    checks = " ".join(
        f"WHEN '{family.name}' THEN {csv_fields.line_error('line', family)}"
        for family in families
    )
    # Explode the error struct instead of selecting it, so a pushed-down filter does not validate each line again.
    return f"inline(array(IF(line_no > 1, CASE family {checks} END, NULL)))"


def parse_rows(lines: DataFrame, family: Family) -> DataFrame:
    """Parse one family's valid lines into typed columns by position, and add tags from the file name.

    Flow lines also need `work_first`, which indicates that their file lists the work block first.
    """
    values = [f"fields[{position}]" for position in range(len(family.fields))]
    if family is OD:
        values[:2] = (
            "IF(work_first, fields[1], fields[0])",
            "IF(work_first, fields[0], fields[1])",
        )
    casts = (
        f"{csv_fields.typed_value(value, field)} AS {field.name}"
        for value, field in zip(values, family.fields)
    )
    tags = parse_name_tags(family=f"'{family.name}'")
    parsed = lines.withColumns(
        {"fields": csv_fields.split_line("line", family), **tags}
    )
    return parsed.selectExpr(*FILE_KEY, *casts, *family.tags)


def describe_files(lines: DataFrame) -> DataFrame:
    """Return one row per file in each batch, with its `family`, tags, `data_lines` and `work_first`."""
    work_first = "line_no = 1 AND lower(line) RLIKE '(?s)w_geocode.*h_geocode'"
    extra_aggs = (
        [F.max("received_at").alias("received_at")]
        if "received_at" in lines.columns
        else []
    )
    return (
        lines.groupBy(*FILE_KEY)
        .agg(
            F.expr("count_if(line_no > 1) AS data_lines"),
            F.expr(f"bool_or({work_first}) AS work_first"),
            *extra_aggs,
        )
        # Using a generator ensures the family is parsed once per file, even if it is filtered on later.
        .withColumn("family", F.explode(F.array(parse_family())))
        .withColumns(parse_name_tags())
    )


def find_missing_files(files: DataFrame) -> DataFrame:
    """Return the names of the files missing from each partially delivered yearly set in a batch."""
    variant_cases = " ".join(
        f"WHEN '{family.name}' THEN array{family.variants}"
        for family in YEARLY_FAMILIES
    )
    expected = f"""flatten(transform(CASE family {variant_cases} END, variant ->
        transform(array{tuple(JOB_TYPES)}, job_type ->
            format_string('%s_%s_%s_JT%02d_%04d.csv', state, family, variant, job_type, year))))"""
    # A yearly set has at most 60 file names, so collect_set is bounded.
    return (
        files.filter("year IS NOT NULL")
        .groupBy("batch_id", "state", "family", "year")
        .agg(F.collect_set("file_name").alias("present"))
        .selectExpr(
            "batch_id",
            f"explode(array_except({expected}, present)) AS file_name",
            "state",
            "family",
            "year",
        )
    )
