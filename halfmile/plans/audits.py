"""Data quality checks on the stored count tables: internal consistency, reconciliation and referential integrity."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from halfmile.functions.counts import total
from halfmile.operators.merging import split_on_null_key, union_all
from halfmile.plans.inputs import ALL_WORKERS, SIDES, SURVEYS, Inputs, Side, Survey
from halfmile.sources.layouts import FLOW_BREAKDOWNS, SLICE_TAGS, WORKER_BREAKDOWNS

# Education covers only older workers, so it is not expected to add up to the total.
_COMPLETE_BREAKDOWNS = {
    name: columns for name, columns in WORKER_BREAKDOWNS.items() if name != "cd"
}


def area_measure_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum every count column of the residence and workplace tables by year, job type and segment."""
    inputs = Inputs(spark, data_dir)

    def sum_measures(side: Side) -> DataFrame:
        # Aggregate before unpivoting, so only the few total rows are converted to long format.
        measures = ", ".join(
            f"struct('{column}' AS measure, sum({column}) AS total, count(*) - count({column}) AS null_rows)"
            for column in side.counts
        )
        totals = (
            inputs.table(side.table)
            .groupBy(*SLICE_TAGS)
            .agg(F.expr(f"array({measures}) AS measures"))
        )
        return totals.selectExpr(
            f"'{side.name}' AS side", *SLICE_TAGS, "inline_outer(measures)"
        )

    return union_all([sum_measures(side) for side in SIDES])


def subtotal_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check that the breakdown columns of every count row add up to its total, by table and year."""
    inputs = Inputs(spark, data_dir)

    def audit_table(
        table: str, total_col: str, breakdowns: Mapping[str, Sequence[str]]
    ) -> DataFrame:
        diffs = (
            f"abs(bigint({total_col}) - {' - '.join(columns)}) AS {name}"
            for name, columns in breakdowns.items()
        )
        findings = ", ".join(
            f"""struct('{name}' AS breakdown, count(*) AS rows_checked, count_if({name} IS NULL) AS rows_incomplete,
                count_if({name} > 0) AS rows_wrong, coalesce(sum({name}), 0) AS jobs_off)"""
            for name in breakdowns
        )
        by_year = inputs.table(table).selectExpr("year", *diffs).groupBy("year")
        summary = by_year.agg(F.expr(f"array({findings}) AS findings"))
        return summary.selectExpr(
            f"'{table}' AS source", "year", "inline_outer(findings)"
        )

    area_audits = [
        audit_table(side.table, "c000", _COMPLETE_BREAKDOWNS) for side in SIDES
    ]
    return union_all([audit_table("od_flows", "s000", FLOW_BREAKDOWNS), *area_audits])


def flow_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the blocks whose home-to-work flows do not add up to their residence or workplace count."""
    inputs = Inputs(spark, data_dir)
    keys = ["side", "geocode", "year", "job_type"]
    endpoints = ", ".join(
        f"struct('{side.name}' AS side, {side.geocode} AS geocode)" for side in SIDES
    )
    flows = inputs.table("od_flows").selectExpr(
        f"inline(array({endpoints}))", "year", "job_type", "s000 AS flow_jobs"
    )
    area_counts = [
        inputs.table(side.table)
        .filter(F.col("seg") == ALL_WORKERS)
        .select(F.lit(side.name), side.geocode, "year", "jt", "c000")
        .toDF(*keys, "area_jobs")
        for side in SIDES
    ]
    valid_df, _ = split_on_null_key(union_all([flows, *area_counts]), keys)
    totals = valid_df.groupBy(*keys).agg(
        total("flow_jobs").alias("flow_jobs"), total("area_jobs").alias("area_jobs")
    )
    return totals.selectExpr("*", "flow_jobs - area_jobs AS difference").filter(
        "difference != 0"
    )


def unmatched_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the block codes whose jobs would be silently dropped by a join to the block geometries or the crosswalk."""
    inputs = Inputs(spark, data_dir)
    sources = {
        "rac": ("rac_counts", "h_geocode"),
        "wac": ("wac_counts", "w_geocode"),
        "od_home": ("od_flows", "h_geocode"),
        "od_work": ("od_flows", "w_geocode"),
    }
    codes = [
        inputs.table(table).selectExpr(
            f"'{source}' AS source", f"{geocode_col} AS geoid10"
        )
        for source, (table, geocode_col) in sources.items()
    ]
    return (
        union_all(codes)
        .groupBy("source", "geoid10")
        .count()
        .join(
            inputs.blocks().selectExpr("geoid10", "true AS has_shape").hint("merge"),
            "geoid10",
            "left",
        )
        .join(inputs.areas("true AS in_crosswalk").hint("merge"), "geoid10", "left")
        .fillna(False)
        .filter("NOT (has_shape AND in_crosswalk)")
        .selectExpr(
            "source",
            "geoid10 AS geocode",
            "has_shape",
            "in_crosswalk",
            "count AS row_count",
        )
    )


def unmatched_group_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the codes that the block-group estimates would silently drop or double-count.

    `problem` is 'no_shape' for a code with counts but no valid block group, 'no_counts' for a valid
    block group with no count row, and 'repeated' for a duplicate code whose rows would be summed.
    """
    inputs = Inputs(spark, data_dir)

    def load_code_occurrences(survey: Survey) -> DataFrame:
        counts = inputs.survey(survey).selectExpr(
            "geoid", "1 AS row_count", f"{survey.count} AS people"
        )
        groups = inputs.groups(survey.vintage).selectExpr("geoid", "1 AS shapes")
        return union_all([counts, groups]).withColumn(
            "survey", F.lit(survey.family.table)
        )

    problem = "CASE WHEN shapes = 0 THEN 'no_shape' WHEN row_count = 0 THEN 'no_counts' ELSE 'repeated' END AS problem"
    return (
        union_all([load_code_occurrences(survey) for survey in SURVEYS])
        .groupBy("survey", "geoid")
        .agg(*(total(name).alias(name) for name in ("shapes", "row_count", "people")))
        .filter("shapes = 0 OR row_count != 1")
        .selectExpr("survey", "geoid", problem, "row_count", "people")
    )


def heavy_work_blocks(
    spark: SparkSession, data_dir: str, *, min_share: float = 0.001
) -> DataFrame:
    """Find work blocks with a suspiciously large share of all flow rows, such as head offices.

    The counts are exact. Rows are partially aggregated within each task, so skewed keys add no extra cost.
    """
    flows = Inputs(spark, data_dir).table("od_flows").filter("w_geocode IS NOT NULL")
    counts = flows.groupBy("w_geocode").agg(F.count("*").alias("flow_rows"))
    counts = counts.withColumn("total_rows", counts.agg(F.sum("flow_rows")).scalar())
    return counts.filter(F.col("flow_rows") / F.col("total_rows") >= min_share)
