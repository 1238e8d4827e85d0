"""Profile the population and jobs around each site from its buffer's intersections with the zones (pieces)."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from halfmile.functions.buffers import HALF_MILE_M, MILE_M
from halfmile.functions.counts import ratio, total
from halfmile.functions.geocodes import block_group_geoid
from halfmile.functions.geodesy import ellipsoid_area
from halfmile.operators.apportion import (
    apportion,
    apportioned_total,
    attach_count_rows,
    attach_counts,
    expand_to_sites,
    join_pieces,
)
from halfmile.operators.layers import buffer_sites
from halfmile.operators.merging import split_on_null_key, union_all
from halfmile.operators.overlay import spatial_join
from halfmile.operators.rounding import round_tables
from halfmile.operators.skew import (
    prefilter_by_join_keys,
    lookup_join,
    salted_join,
    top_per_group,
)
from halfmile.operators.spatial_join import cell_size_for, containing_zones
from halfmile.plans import inputs
from halfmile.plans.inputs import EMPLOYEES, RESIDENTS, SIDES, STUDY_YEAR, Inputs, Side
from halfmile.runtime import run_concurrently, materialize
from halfmile.sources.layouts import SLICE_TAGS, WORKER_BREAKDOWNS
from halfmile.sources.store import TableStore


def _side_totals(pieces: DataFrame, counts: DataFrame, *group_cols: str) -> DataFrame:
    joined = attach_counts(pieces, counts, ["geoid10"])
    return joined.groupBy(*group_cols).agg(
        *(apportioned_total(side.name, side.name) for side in SIDES)
    )


def apportioned_block_counts(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    year: int | None = STUDY_YEAR,
    jt: int = inputs.ALL_JOB_TYPES,
    seg: str = inputs.ALL_WORKERS,
) -> DataFrame:
    """Write the detail rows for the site totals: each clipped block's jobs and its rounded, apportioned count."""
    data = Inputs(spark, data_dir)
    store = TableStore(spark, out_dir)
    pieces = data.block_pieces("site_id", "name")

    def write_apportioned_counts(side: Side) -> DataFrame:
        joined = attach_count_rows(
            pieces,
            data.counts(side, "c000 AS jobs", year=year, jt=jt, seg=seg),
            ["geoid10"],
        )
        apportioned = joined.select(
            "site_id",
            "name",
            "geoid10",
            "jobs",
            apportion("jobs").alias("remaining_total"),
        )
        return store.replace(f"apportioned_{side.name}", apportioned).selectExpr(
            f"'{side.name}' AS side", "*"
        )

    return union_all(
        run_concurrently(
            spark, (partial(write_apportioned_counts, side) for side in SIDES)
        )
    )


def site_estimate_quality(
    spark: SparkSession, data_dir: str, *, year: int | None = STUDY_YEAR
) -> DataFrame:
    """Compute quality metrics for each site's resident estimate.

    `mapped_share` is the fraction of the buffer covered by valid blocks. `unrounded_residents` is
    the total without per-piece rounding. `fewest_residents` counts only fully contained blocks and
    `most_residents` all intersecting blocks, so they bound the true total for any distribution within a block.
    """
    data = Inputs(spark, data_dir)
    buffers = data.buffers("site_id").withColumn(
        "buffer_area", ellipsoid_area(F.expr("array(array(outline))"))
    )
    blocks = data.blocks(near=buffers).withColumn(
        "block_area", ellipsoid_area("polygons")
    )
    pieces = materialize(spatial_join(blocks, buffers))
    estimates = attach_counts(
        pieces, data.counts(RESIDENTS, "c000", year=year), ["geoid10"]
    ).select(
        "site_id",
        (apportion("c000") * F.col("copies")).alias("residents"),
        F.expr("c000 * copies * area_proportion AS unrounded_residents"),
        F.expr("IF(inside, c000, least(c000, 0)) * copies AS fewest_residents"),
        F.expr("IF(inside, c000, greatest(c000, 0)) * copies AS most_residents"),
    )
    mapped_shares = pieces.selectExpr(
        "site_id", "block_area * area_proportion / buffer_area AS mapped_share"
    )
    metrics = union_all([data.sites().select("site_id"), mapped_shares, estimates])
    return metrics.groupBy("site_id").agg(
        *(total(name).alias(name) for name in metrics.columns[1:])
    )


def site_job_profile(
    spark: SparkSession, data_dir: str, *, year: int | None = STUDY_YEAR
) -> DataFrame:
    """Profile the residents and employees around each site by age, earnings, industry and every other count."""
    data = Inputs(spark, data_dir)
    counts = union_all(
        [
            data.counts(side, f"'{side.name}' AS side", *side.counts, year=year)
            for side in SIDES
        ]
    )
    pieces, site_mapping = data.spot_pieces()
    joined = attach_counts(materialize(pieces), counts, ["geoid10"])
    wide_totals = joined.groupBy("spot", "side").agg(
        *(apportioned_total(count_col, count_col) for count_col in EMPLOYEES.counts)
    )
    profile = expand_to_sites(wide_totals, site_mapping).unpivot(
        ["site_id", "side"], None, "measure", "total"
    )
    return profile.filter(f"side = '{EMPLOYEES.name}' OR measure IN {RESIDENTS.counts}")


def site_rounded_breakdowns(
    spark: SparkSession,
    data_dir: str,
    *,
    breakdowns: tuple[str, ...] = ("ca", "ce", "cns", "cr", "ct", "cs"),
    year: int | None = STUDY_YEAR,
    radius_m: float = HALF_MILE_M,
    index_dir: str | None = None,
) -> DataFrame:
    """Apportion each site's residents and employees by block and category, using controlled rounding.

    Independent rounding zeroes out small categories and does not preserve totals. Instead, each site, side and
    breakdown is rounded as a block-by-measure table: every cell, block total and measure total is within one job
    of its exact value, and the grand total is the nearest integer. Cells without a positive count are omitted.
    """
    data = Inputs(spark, data_dir, index_dir=index_dir)
    join_keys = ["geoid10"]
    measures = {breakdown: WORKER_BREAKDOWNS[breakdown] for breakdown in breakdowns}
    measure_cols = sum(measures.values(), ())
    pieces = data.block_pieces("site_id", radius_m=radius_m)
    raw_counts = union_all(
        [
            data.counts(side, f"'{side.name}' AS side", *measure_cols, year=year)
            for side in SIDES
        ]
    )
    positive_sums = {
        name: F.sum(F.when(F.col(name) > 0, F.col(name))) for name in measure_cols
    }
    agg_exprs = (
        F.array(*(positive_sums[name] for name in cols)).alias(breakdown)
        for breakdown, cols in measures.items()
    )
    blocks = (
        prefilter_by_join_keys(raw_counts, pieces, join_keys)
        .groupBy("side", *join_keys)
        .agg(*agg_exprs)
    )
    counts = materialize(
        blocks.unpivot(["side", *join_keys], list(measures), "breakdown", "jobs")
    )
    joined = salted_join(
        pieces, counts.filter("array_max(jobs) > 0"), join_keys, rows_per_task=100_000
    )
    unrounded = materialize(
        joined.withColumn(
            "jobs", F.expr("transform(jobs, count -> count * area_proportion)")
        )
    )
    measure_map = F.create_map(
        *(
            F.lit(item)
            for breakdown, cols in measures.items()
            for item in (breakdown, list(cols))
        )
    )
    measure = measure_map[F.col("breakdown")][F.col("place")].alias("measure")
    return (
        round_tables(unrounded, ["site_id", "side", "breakdown"], "geoid10", "jobs")
        .select(
            "site_id",
            "side",
            *join_keys,
            "breakdown",
            F.posexplode("jobs").alias("place", "jobs"),
        )
        .filter("jobs IS NOT NULL")
        .select("site_id", "side", *join_keys, measure, "breakdown", "jobs")
    )


def site_slice_matrix(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write each site's resident and employee totals for every loaded year, job type and segment."""
    data = Inputs(spark, data_dir)
    side_dfs = [
        data.table(side.table).selectExpr(
            f"{side.geocode} AS geoid10", *SLICE_TAGS, f"c000 AS {side.name}"
        )
        for side in SIDES
    ]
    counts, _ = split_on_null_key(union_all(side_dfs), SLICE_TAGS)
    matrix = _side_totals(data.block_pieces("site_id"), counts, "site_id", *SLICE_TAGS)
    return TableStore(spark, out_dir).replace("site_slice_matrix", matrix)


def site_employment_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute annual employment around each site, with year-over-year change and growth rate."""
    data = Inputs(spark, data_dir)
    counts = data.counts(EMPLOYEES, "year", "c000", year=None).filter(
        "year IS NOT NULL"
    )
    joined = attach_counts(data.block_pieces("site_id"), counts, ["geoid10"])
    apportioned = joined.select(
        "site_id", "year", (apportion("c000") * F.col("copies")).alias("employees")
    )
    site_years = data.sites().select(
        "site_id", counts.agg(F.collect_set("year")).scalar().alias("years")
    )
    site_years = site_years.selectExpr("site_id", "explode(years) AS year")
    yearly_totals = (
        union_all([apportioned, site_years])
        .groupBy("site_id", "year")
        .agg(total("employees").alias("employees"))
    )
    prior_year_window = (
        Window.partitionBy("site_id").orderBy("year").rangeBetween(-1, -1)
    )
    return (
        yearly_totals.withColumn("earlier", F.max("employees").over(prior_year_window))
        .withColumns(
            {
                "change": F.expr("employees - earlier"),
                "growth": ratio("employees - earlier", "earlier"),
            }
        )
        .drop("earlier")
    )


def site_distance_bands(
    spark: SparkSession,
    data_dir: str,
    *,
    quarter_miles: tuple[int, ...] = (1, 2, 4),
    year: int | None = STUDY_YEAR,
) -> DataFrame:
    """Compare the residents and employees within a quarter, a half and one mile of each site."""
    data = Inputs(spark, data_dir)
    key_cols = ["site_id", "quarter_miles"]
    bands = data.sites().select(
        "site_id",
        "centre",
        F.explode(F.lit(list(quarter_miles))).alias("quarter_miles"),
    )
    buffers = buffer_sites(bands, F.col("quarter_miles") * (MILE_M / 4)).select(
        *key_cols, "outline"
    )
    pieces = spatial_join(
        data.blocks(near=buffers),
        buffers,
        cell_size_for(max(quarter_miles) * MILE_M / 4),
    )
    totals = _side_totals(pieces, data.both_counts(year=year), *key_cols)
    radius_window = Window.partitionBy("site_id").orderBy("quarter_miles")
    increments = {
        f"added_{side.name}": F.col(side.name)
        - F.lag(side.name, 1, 0).over(radius_window)
        for side in SIDES
    }
    return (
        bands.select(key_cols)
        .join(totals, key_cols, "left")
        .fillna(0)
        .withColumns(increments)
    )


def site_locations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each site's block, tract, county, place and postal area. Sites on a boundary get the lowest block code."""
    data = Inputs(spark, data_dir)
    area_cols = ("trct", "cty", "stplc", "zcta")
    sites = data.sites().select("site_id", "lonlat")
    containing_blocks = containing_zones(
        sites, "lonlat", data.blocks(near=sites.selectExpr("array(lonlat) AS outline"))
    )
    site_blocks = (
        union_all([containing_blocks, sites])
        .groupBy("site_id")
        .agg(F.min("geoid10").alias("geoid10"))
    )
    return lookup_join(
        materialize(site_blocks), data.areas(*area_cols), ["geoid10"], "left"
    ).select("site_id", "geoid10", *area_cols)


def top_sites_per_county(
    spark: SparkSession,
    data_dir: str,
    *,
    limit: int = 30,
    year: int | None = STUDY_YEAR,
) -> DataFrame:
    """Return each county's top sites by residents plus employees, with their jobs-per-resident ratio."""
    data = Inputs(spark, data_dir)
    sites = (
        site_locations(spark, data_dir)
        .filter("cty IS NOT NULL")
        .join(data.table("site_points").select("site_id", "name"), "site_id")
        .join(
            _side_totals(
                data.block_pieces("site_id"), data.both_counts(year=year), "site_id"
            ),
            "site_id",
            "left",
        )
        .fillna(0, [side.name for side in SIDES])
    )
    ranked = top_per_group(
        sites, "cty", [F.expr("residents + employees").desc(), "site_id"], limit
    )
    jobs_per_resident = ratio("employees", "residents").alias("jobs_per_resident")
    return ranked.select(
        "cty",
        "position",
        "site_id",
        "name",
        "residents",
        "employees",
        jobs_per_resident,
    )


def site_population_change(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute population change around each site from 2010 to 2013 and compare it with the 2013 margin of error."""
    data = Inputs(spark, data_dir)
    census = data.survey(inputs.POPULATION_2010).filter("total_pop IS NOT NULL")
    estimates = data.survey(inputs.POPULATION_2013).filter("pop_tot IS NOT NULL")
    buffers = data.buffers("site_id")
    pieces = materialize(spatial_join(data.groups(near=buffers), buffers))
    return (
        attach_counts(pieces, union_all([census, estimates]), ["geoid", "vintage"])
        .groupBy("site_id")
        .agg(
            apportioned_total("total_pop", "population_2010"),
            apportioned_total("pop_tot", "population_2013"),
            F.expr(
                "sqrt(sum(pow(greatest(moe, 0) * area_proportion, 2) * copies)) AS margin"
            ),
        )
        .withColumn("change", F.expr("population_2013 - population_2010"))
        .filter("change IS NOT NULL")
        .selectExpr(
            "* EXCEPT (margin)", "margin", "abs(change) > margin AS significant"
        )
    )


def job_weighted_population(
    spark: SparkSession, data_dir: str, *, year: int | None = STUDY_YEAR
) -> DataFrame:
    """Estimate the population around each site, allocating block group population to blocks by resident workers.

    Block groups with no resident workers fall back to area weighting.
    """
    data = Inputs(spark, data_dir)
    group_population = (
        data.survey(inputs.POPULATION_2013)
        .groupBy("geoid")
        .agg(F.sum("pop_tot").alias("people"))
    )
    # Block codes within a group differ in only three digits, so each window partition has at most 1,000 rows.
    resident_weight, area_weight = (
        f"try_divide({w}, sum({w}) OVER (PARTITION BY geoid))"
        for w in ("residents", "sqmeters")
    )
    block_population = (
        data.blocks()
        .select(
            "geoid10",
            block_group_geoid("geoid10").alias("geoid"),
            ellipsoid_area("polygons").alias("sqmeters"),
        )
        .join(data.block_totals(RESIDENTS, year=year), "geoid10", "left")
        .join(group_population, "geoid", "left")
        .fillna(0, ["residents", "people"])
        .selectExpr(
            "geoid10", f"people * coalesce({resident_weight}, {area_weight}) AS people"
        )
    )
    joined = join_pieces(
        materialize(block_population), data.block_pieces("site_id"), ["geoid10"]
    )
    return joined.groupBy("site_id").agg(
        F.expr("sum(people * area_proportion) AS population")
    )
