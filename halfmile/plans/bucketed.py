"""Bucket zones or their pieces on the same key as their counts, so they can be joined without a shuffle.

The first run writes both sides of the join. Later runs with the same `out_dir` rewrite only what has changed:
a different measure needs just one bucketed join, and different sites rewrite the pieces but not the counts.
"""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from halfmile.functions.buffers import HALF_MILE_M
from halfmile.functions.counts import ratio
from halfmile.functions.geodesy import ellipsoid_area
from halfmile.operators.apportion import apportion
from halfmile.operators.colocated import (
    JoinSide,
    bucket_count,
    join_bucketed_tables,
    write_bucketed_tables,
)
from halfmile.operators.merging import union_all
from halfmile.plans.inputs import SIDES, SURVEYS, Inputs, Side, Survey
from halfmile.runtime import run_concurrently
from halfmile.sources.layouts import SLICE_TAGS
from halfmile.sources.store import TableStore

# Counts and pieces join many-to-many within a block, so both sides are split at a low row threshold.
_ROWS_PER_LANE = 2_000


def bucketed_site_totals(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    measure: str = "c000",
    year: int | None = None,
    radius_m: float = HALF_MILE_M,
    index_dir: str | None = None,
) -> DataFrame:
    """Sum a count column around each site, by side and slice, using a bucketed join of pieces and counts.

    As in the main estimates, every count row is included and each piece's share is rounded half to even.
    Null tags form their own slices, and a side without the `measure` column produces no rows.
    """
    sides = [side for side in SIDES if measure in side.counts]
    if not sides:
        raise ValueError(f"No count table has a column {measure}")
    inputs = Inputs(spark, data_dir, index_dir=index_dir)
    store = TableStore(spark, out_dir)
    joined_dfs = join_pieces_with_counts(inputs, store, sides, radius_m)
    piece_counts = union_all(
        [df.withColumn("side", F.lit(side.name)) for side, df in zip(sides, joined_dfs)]
    )
    piece_counts = (
        piece_counts if year is None else piece_counts.filter(F.col("year") == year)
    )
    return piece_counts.groupBy("site_id", "side", *SLICE_TAGS).agg(
        F.sum(apportion(measure)).alias("total")
    )


def join_pieces_with_counts(
    inputs: Inputs, store: TableStore, sides: list[Side], radius_m: float = HALF_MILE_M
) -> list[DataFrame]:
    """For each side, join every block piece to all count rows of its block, without a shuffle."""
    fingerprint = f"{radius_m} {inputs.stamp('census_blocks', 'site_points')}"
    pieces_df = store.ensure(
        "site_pieces",
        fingerprint,
        partial(inputs.block_pieces, "site_id", radius_m=radius_m),
    )

    def bucket_and_join(side: Side) -> DataFrame:
        counts_df = inputs.table(side.table).withColumnRenamed(side.geocode, "geoid10")
        pieces = JoinSide(
            f"pieces_beside_{side.table}", fingerprint, pieces_df, _ROWS_PER_LANE
        )
        counts = JoinSide(
            f"bucketed_{side.table}",
            inputs.stamp(side.table),
            counts_df,
            _ROWS_PER_LANE,
            SLICE_TAGS,
        )
        write_bucketed_tables(
            store, pieces, counts, ["geoid10"], bucket_count(counts_df)
        )
        return join_bucketed_tables(store, pieces.name, counts.name)

    return run_concurrently(
        inputs.spark, (partial(bucket_and_join, side) for side in sides)
    )


def bucketed_group_densities(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Compute people per square kilometre for each count of a valid block group, using a bucketed join.

    Each row of the three population and worker tables that matches a block group yields one row. The
    groups are stored with their geometries, so `join_bucketed_tables` also returns a mappable layer.
    """
    inputs = Inputs(spark, data_dir)
    store = TableStore(spark, out_dir)

    def compute_densities(survey: Survey) -> DataFrame:
        table = survey.family.table
        groups_df = inputs.groups(survey.vintage).withColumn(
            "sqmeters", ellipsoid_area("polygons")
        )
        groups = JoinSide(
            f"groups_beside_{table}", inputs.stamp("block_groups"), groups_df
        )
        counts = JoinSide(
            f"bucketed_{table}", inputs.stamp(table), inputs.survey(survey)
        )
        write_bucketed_tables(
            store, groups, counts, ["geoid", "vintage"], bucket_count(groups_df)
        )
        joined = join_bucketed_tables(store, groups.name, counts.name)
        joined = joined.selectExpr(
            f"'{table}' AS survey",
            "geoid",
            "vintage",
            f"{survey.count} AS total",
            "sqmeters",
        )
        return joined.withColumn("per_sq_km", ratio("total * 1e6", "sqmeters"))

    return union_all(
        run_concurrently(
            spark, (partial(compute_densities, survey) for survey in SURVEYS)
        )
    )
