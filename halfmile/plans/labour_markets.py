"""Labour market areas: groups of tracts in which most people both live and work."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from halfmile.functions.counts import ratio, total
from halfmile.operators.graph import connected_components, relabel
from halfmile.operators.skew import lookup_join
from halfmile.plans.commuting import tract_flows
from halfmile.plans.inputs import STUDY_YEAR, Inputs
from halfmile.runtime import (
    run_concurrently,
    materialize,
    materialize_and_measure,
    release_materialized,
)

_AREA_METRICS = ("area_residents", "area_jobs", "live_and_work")


def labour_market_areas(
    spark: SparkSession,
    data_dir: str,
    *,
    containment: float = 0.5,
    year: int = STUDY_YEAR,
) -> DataFrame:
    """Cluster tracts into self-contained labour market areas based on commuting flows.

    An area is self-contained if the share of its residents who work in it and the share of its jobs
    held by its residents both exceed `containment`. Each tract starts as its own area. In each iteration,
    the less contained of the areas that fail this threshold merge with their most strongly linked
    area, using Smart's measure (Progress in Planning, 1974).

    Returns one row per tract with commuters, with its `area_id` (the area's minimum tract code) and the
    area's metrics. An area that fails the threshold always has flows to or from another, so every
    iteration merges some areas and the loop terminates with all of them self-contained.
    """
    if not 0 <= containment < 1:
        raise ValueError(f"No area can hold more than {containment} of its commuters")
    flows = materialize(
        tract_flows(Inputs(spark, data_dir), year).toDF("home", "work", "jobs")
    )
    areas, cutoff = _compute_containment(flows, containment)
    members = areas.selectExpr("area AS trct", "area")
    while cutoff is not None:
        previous_dfs = (flows, areas, members)
        components = connected_components(_find_merge_targets(flows, areas, cutoff))
        flows = relabel(relabel(flows, "home", components), "work", components)
        next_dfs = (
            flows.groupBy("home", "work").agg(F.sum("jobs").alias("jobs")),
            relabel(members, "area", components),
        )
        flows, members = run_concurrently(
            spark, (partial(materialize, df) for df in next_dfs)
        )
        areas, cutoff = _compute_containment(flows, containment)
        release_materialized(*previous_dfs, components)
    area_ids = members.groupBy("area").agg(
        F.min("trct").alias("area_id"), F.count("*").alias("area_tracts")
    )
    return lookup_join(
        members, materialize(area_ids.join(areas, "area")), ["area"]
    ).select(
        "trct",
        "area_id",
        "area_tracts",
        *_AREA_METRICS,
        ratio("live_and_work", "area_residents").alias("resident_containment"),
        ratio("live_and_work", "area_jobs").alias("job_containment"),
        (F.col("containment") > containment).alias("self_contained"),
    )


def _compute_containment(
    flows: DataFrame, threshold: float
) -> tuple[DataFrame, float | None]:
    """Return per-area metrics with `containment`, and the mean containment of areas at or below `threshold`, if any."""
    stack_sql = f"stack(2, home, jobs, 0L, IF(home = work, jobs, 0), work, 0L, jobs, 0L) AS (area, {', '.join(_AREA_METRICS)})"
    areas = (
        flows.selectExpr(stack_sql)
        .groupBy("area")
        .agg(*(total(name).alias(name) for name in _AREA_METRICS))
        .selectExpr(
            "*", "live_and_work / greatest(area_residents, area_jobs) AS containment"
        )
    )
    low_containment = F.when(F.col("containment") <= threshold, F.col("containment"))
    areas, stats = materialize_and_measure(areas, mean=F.avg(low_containment))
    # Add an epsilon so floating-point error cannot put the mean of identical values below all of them.
    return areas, (
        None if stats["mean"] is None else min(stats["mean"] + 1e-9, threshold)
    )


def _find_merge_targets(flows: DataFrame, areas: DataFrame, cutoff: float) -> DataFrame:
    """For each area `a` with containment at most `cutoff`, find the area `b` with the strongest size-normalized link."""
    links = (
        flows.filter("home != work")
        .join(
            areas.selectExpr(
                "area AS home", "area_residents", "containment AS at_home"
            ),
            "home",
        )
        .join(
            areas.selectExpr("area AS work", "area_jobs", "containment AS at_work"),
            "work",
        )
        .selectExpr(
            "stack(2, home, work, at_home, work, home, at_work) AS (a, b, containment)",
            "(jobs / area_residents) * (jobs / area_jobs) AS tie",
        )
        .filter(F.col("containment") <= cutoff)
    )
    bidirectional_links = links.groupBy("a", "b").agg(F.sum("tie").alias("tie"))
    return bidirectional_links.groupBy("a").agg(F.expr("min(struct(-tie, b)).b AS b"))
