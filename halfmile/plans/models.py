"""Site clustering, a tract-level gravity model, population imputation and job forecasting."""

import logging
from collections.abc import Mapping
from functools import partial
from itertools import combinations

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from halfmile.functions.geocodes import block_group_geoid, tract_geoid
from halfmile.functions.geodesy import ellipsoid_area
from halfmile.functions.shapes import zone_problem
from halfmile.operators.flows import sum_between_areas
from halfmile.operators.merging import greatest_per_key, union_all
from halfmile.operators.overlay import spatial_join
from halfmile.operators.statistics import fit_linear, predict_linear
from halfmile.plans.inputs import EMPLOYEES, POPULATION_2013, SIDES, STUDY_YEAR, Inputs
from halfmile.runtime import run_concurrently, materialize, materialize_and_measure
from halfmile.sources.layouts import INDUSTRIES
from halfmile.sources.store import TableStore

_log = logging.getLogger(__name__)

_KMEANS_STARTS = 4
# K-means runs until its centres converge. Reaching this iteration limit is an error.
_KMEANS_ITERATION_LIMIT = 10_000
# Initial centres are sampled per partition, so the partition count depends only on the site count, not the Spark cluster.
_LEAST_PARTITIONS = 8
_SITES_PER_PARTITION = 25_000
# A variance or correlation matrix determinant below this threshold is treated as zero.
_SINGULARITY_TOLERANCE = 1e-12


def industry_mix(inputs: Inputs, year: int | None = STUDY_YEAR) -> DataFrame:
    """Return each industry's share of jobs as `mix`, for every `site_id` with more than 0.5 jobs in its buffer."""
    counts = inputs.counts(EMPLOYEES, *INDUSTRIES, year=year).groupBy("geoid10")
    block_jobs = counts.agg(
        *(F.expr(f"sum(greatest({name}, 0)) AS {name}") for name in INDUSTRIES)
    )
    # Sum integer millionths of a job so that totals are order-independent and reruns are deterministic.
    sums = (
        F.expr(f"sum(bigint(rint({name} * area_proportion * 1e6))) AS {name}")
        for name in INDUSTRIES
    )
    buffers = inputs.buffers("site_id")
    return (
        spatial_join(inputs.blocks(near=buffers).join(block_jobs, "geoid10"), buffers)
        .groupBy("site_id")
        .agg(*sums)
        .selectExpr("*", f"{' + '.join(INDUSTRIES)} AS jobs")
        .filter("jobs > 0.5e6")
        .selectExpr(
            "site_id",
            f"array({', '.join(f'{name} / jobs' for name in INDUSTRIES)}) AS mix",
        )
    )


def site_typology(
    spark: SparkSession, data_dir: str, out_dir: str | None = None, *, types: int = 6
) -> DataFrame:
    """Cluster sites by the industry mix of the jobs in their buffers, and write each cluster's mean mix.

    Returns each site's `cluster` and its `distance` from that cluster's mean. `assign_site_types`
    applies the stored means to new sites.
    """
    mixes, metrics = materialize_and_measure(
        industry_mix(Inputs(spark, data_dir)), sites=F.count("*")
    )
    centres = (
        _fit_kmeans_centres(mixes, metrics["sites"], types) if metrics["sites"] else []
    )
    assignments = mixes.withColumn(
        "cluster", _nearest_cluster(dict(enumerate(centres)))["cluster"]
    )
    mean_sql = ", ".join(f"avg(mix[{i}])" for i in range(len(INDUSTRIES)))
    means = assignments.groupBy("cluster").agg(
        F.count("*").alias("sites"), F.expr(f"array({mean_sql}) AS mean")
    )
    means = TableStore(spark, out_dir).replace("site_types", means)
    return assignments.join(F.broadcast(means), "cluster").selectExpr(
        "site_id", "cluster", f"{_distance_sql('mean')} AS distance"
    )


def assign_site_types(mixes: DataFrame, site_types: DataFrame) -> DataFrame:
    """Return the nearest cluster in `site_types`, and the distance to its mean, for each row of `industry_mix`."""
    means = {row.cluster: row.mean for row in site_types.collect()}
    return mixes.withColumn("nearest", _nearest_cluster(means)).select(
        "site_id", "nearest.cluster", "nearest.distance"
    )


def _fit_kmeans_centres(
    mixes: DataFrame, num_sites: int, num_clusters: int
) -> list[list[float]]:
    """Return the centres of the lowest-cost k-means run. Sampling depends on row order, so rows are sorted first."""
    partitioned = mixes.repartition(
        _LEAST_PARTITIONS + num_sites // _SITES_PER_PARTITION, "site_id"
    )
    vectors = (
        partitioned.sortWithinPartitions("site_id")
        .select(array_to_vector("mix").alias("features"))
        .persist()
    )
    try:
        estimators = (
            KMeans(k=num_clusters, seed=seed, maxIter=_KMEANS_ITERATION_LIMIT, tol=1e-5)
            for seed in range(_KMEANS_STARTS)
        )
        models = run_concurrently(
            mixes.sparkSession,
            (partial(estimator.fit, vectors) for estimator in estimators),
        )
        if any(model.summary.numIter >= _KMEANS_ITERATION_LIMIT for model in models):
            raise RuntimeError(
                f"k-means did not converge in {_KMEANS_ITERATION_LIMIT} steps"
            )
        best_model = min(models, key=lambda model: round(model.summary.trainingCost, 9))
        centres = [
            centre.tolist()
            for centre, size in zip(
                best_model.clusterCenters(), best_model.summary.clusterSizes
            )
            if size
        ]
    finally:
        vectors.unpersist()
    # With few distinct mixes, k-means can leave clusters empty. Reseed them from the sites farthest from any centre.
    while len(centres) < num_clusters:
        distance_and_mix = F.struct(
            _nearest_cluster(dict(enumerate(centres)))["distance"], "mix"
        )
        distance, mix = mixes.agg(F.max(distance_and_mix)).first()[0]
        if distance < _SINGULARITY_TOLERANCE:
            break
        centres.append(mix)
    return sorted(centres)


def _distance_sql(mean_sql: str) -> str:
    return f"sqrt(aggregate(zip_with(mix, {mean_sql}, (a, b) -> (a - b) * (a - b)), 0d, (sum, square) -> sum + square))"


def _nearest_cluster(means: Mapping[int, list[float]]) -> Column:
    structs_sql = ", ".join(
        f"struct({cluster_id}, array({', '.join(f'{x}d' for x in mean)}))"
        for cluster_id, mean in means.items()
    )
    clusters_sql = f"cast(array({structs_sql}) AS array<struct<cluster: int, mean: array<double>>>)"
    return F.expr(
        f"array_min(transform({clusters_sql}, type -> struct({_distance_sql('type.mean')} AS distance, type.cluster)))"
    )


def gravity_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a gravity model per year, relating commuting flows between tracts to tract size and distance.

    The least-squares model is ln(flow) = intercept + home_power ln(home tract commuters) +
    work_power ln(work tract commuters) + distance_power ln(km). Years without a unique solution get nulls.
    """
    inputs = Inputs(spark, data_dir)
    blocks = materialize(
        inputs.block_centres().withColumn("tract", tract_geoid("geoid10"))
    )
    flows = sum_between_areas(
        inputs.commutes(year=None),
        blocks.select("geoid10", "tract"),
        ["year"],
        {"jobs": "s000"},
    )
    centroids = blocks.groupBy("tract").agg(
        *(
            F.expr(f"sum(centre.{axis} * sqmeters) / sum(sqmeters) AS {axis}")
            for axis in "xy"
        )
    )
    pairs = flows = materialize(flows)
    for endpoint in ("home", "work"):
        tract_jobs = flows.groupBy(
            F.col(f"{endpoint}_tract").alias("tract"), "year"
        ).agg(F.sum("jobs").alias("jobs"))
        prefixed_columns = (
            f"{name} AS {endpoint}_{name}" for name in ("tract", "jobs", "x", "y")
        )
        tracts = tract_jobs.join(centroids, "tract").selectExpr(
            "year", *prefixed_columns
        )
        pairs = pairs.join(tracts, ["year", f"{endpoint}_tract"])
    samples = (
        pairs.selectExpr("*", "hypot(home_x - work_x, home_y - work_y) AS metres")
        .filter("metres > 1")
        .selectExpr(
            "year",
            "ln(jobs) AS f",
            "ln(home_jobs) AS h",
            "ln(work_jobs) AS w",
            "ln(metres / 1000) AS d",
        )
    )
    return _regress_by_year(samples).toDF(
        "year",
        "pairs",
        "intercept",
        "home_power",
        "work_power",
        "distance_power",
        "r_squared",
    )


def _regress_by_year(samples: DataFrame) -> DataFrame:
    """Regress `f` on `h`, `w` and `d` per year in one pass, solving the standardized normal equations by Cramer's rule."""
    moments = [f"avg({v}) AS mean_{v}" for v in "hwdf"]
    moments += [
        f"IF(var_pop({v}) > {_SINGULARITY_TOLERANCE}, sqrt(var_pop({v})), NULL) AS sd_{v}"
        for v in "hwdf"
    ]
    moments += [
        f"covar_pop({a}, {b}) AS cov_{a}{b}" for a, b in combinations("hwdf", 2)
    ]
    determinant = "1 + 2 * hw * hd * wd - hw * hw - hd * hd - wd * wd"
    return (
        samples.groupBy("year")
        .agg(F.count("*").alias("pairs"), *map(F.expr, moments))
        .selectExpr(
            "*",
            *(
                f"cov_{a}{b} / (sd_{a} * sd_{b}) AS {a}{b}"
                for a, b in combinations("hwdf", 2)
            ),
        )
        .selectExpr(
            "*",
            f"IF({determinant} > {_SINGULARITY_TOLERANCE}, {determinant}, NULL) AS det",
        )
        .selectExpr(
            "*",
            "(hf * (1 - wd * wd) + wf * (hd * wd - hw) + df * (hw * wd - hd)) / det AS beta_h",
            "(hf * (hd * wd - hw) + wf * (1 - hd * hd) + df * (hw * hd - wd)) / det AS beta_w",
            "(hf * (hw * wd - hd) + wf * (hw * hd - wd) + df * (1 - hw * hw)) / det AS beta_d",
        )
        .selectExpr("*", *(f"beta_{v} * sd_f / sd_{v} AS power_{v}" for v in "hwd"))
        .selectExpr(
            "year",
            "pairs",
            "mean_f - power_h * mean_h - power_w * mean_w - power_d * mean_d",
            *(f"power_{v}" for v in "hwd"),
            "beta_h * hf + beta_w * wf + beta_d * df",
        )
    )


def impute_group_population(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Impute missing 2013 block-group population estimates with a regression on job counts and area.

    Groups whose GEOID is a multiple of 7 are held out as the test set. Writes the model and its test
    error, alongside that of a baseline that predicts the training mean.
    """
    inputs = Inputs(spark, data_dir)
    counts = [
        inputs.counts(side, f"'{side.name}' AS side", "createdate", "c000")
        for side in SIDES
    ]
    # Duplicate and superseded rows would inflate the counts, so keep only the latest row per side and block.
    latest_counts = greatest_per_key(
        union_all(counts).filter("c000 > 0"),
        ["side", "geoid10"],
        ["createdate", "c000"],
    )
    jobs = latest_counts.groupBy(block_group_geoid("geoid10").alias("geoid")).agg(
        *(
            F.expr(f"sum(IF(side = '{side.name}', c000, 0)) AS {side.name}")
            for side in SIDES
        ),
        F.expr("count_if(side = 'residents') AS inhabited_blocks"),
    )
    estimates = inputs.survey(POPULATION_2013).filter("pop_tot >= 0")
    observed = estimates.groupBy("geoid").agg(F.avg("pop_tot").alias("observed"))
    area = ellipsoid_area(
        F.when(zone_problem("bg_geom").isNull(), F.col("bg_geom.polygons"))
    )
    features = {
        "residents": "residents",
        "inhabited_blocks": "inhabited_blocks",
        "log_employees": "log1p(employees)",
        "log_sqkm": "log1p(sqmeters / 1e6)",
    }
    split_sql = "CASE WHEN observed IS NULL THEN 'missing' WHEN bigint(geoid) % 7 = 0 THEN 'test' ELSE 'train' END AS role"
    groups, train_stats = materialize_and_measure(
        inputs.table("block_groups")
        .filter(F.col("vintage") == POPULATION_2013.vintage)
        .select("geoid", area.alias("sqmeters"))
        .join(jobs, "geoid", "left")
        .fillna(0)
        .join(observed, "geoid", "left")
        .selectExpr(
            "geoid",
            split_sql,
            "observed",
            *(f"{sql} AS {name}" for name, sql in features.items()),
        ),
        mean=F.expr("avg(IF(role = 'train', observed, NULL))"),
    )
    # Residuals grow with group size, so down-weight large groups.
    model = fit_linear(
        groups.filter("role = 'train'"),
        "observed",
        list(features),
        F.expr("1 / (residents + 100)"),
    )
    predicted = F.greatest(predict_linear(model), F.lit(0.0))
    scored = groups.select("geoid", "role", "observed", predicted.alias("predicted"))
    held_out = scored.filter("role = 'test'").select(
        "observed", "predicted", F.lit(train_stats["mean"]).cast("double")
    )
    _save_model_and_metrics(
        TableStore(spark, out_dir), "group_population", model, held_out
    )
    return scored


def forecast_tract_jobs(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    year: int = STUDY_YEAR,
) -> DataFrame:
    """Forecast each tract's jobs in `year` from earlier years, and evaluate against that year's actuals.

    A single pooled model predicts the annual change from the previous year's level and two lagged changes.
    Writes the model and its error, alongside that of a naive baseline that repeats the previous year.
    """
    inputs = Inputs(spark, data_dir)
    previous_col = f"jobs_{year - 1}"
    actual_col = f"jobs_{year}"
    counts = inputs.counts(EMPLOYEES, "year", "c000", year=None).filter(
        f"c000 > 0 AND year <= {year}"
    )
    history = materialize(
        counts.groupBy("geoid10", "year")
        .agg(F.sum("c000").alias("jobs"))
        .join(inputs.areas("trct").hint("merge"), "geoid10")
        .groupBy("trct", "year")
        .agg(F.sum("jobs").alias("jobs"))
        .groupBy("trct")
        .agg(
            F.expr("map_from_entries(collect_list(struct(year, jobs))) AS jobs"),
            F.min("year").alias("since"),
        )
        .filter(F.col("since") < year)
    )

    def lagged_jobs_sql(lag: int) -> str:
        # Backfill years before a tract's first year with its first value, to avoid a spurious jump from zero.
        return f"nvl(jobs[greatest(target - {lag}, since)], 0)"

    features = {
        "level": lagged_jobs_sql(1),
        "last_change": f"{lagged_jobs_sql(1)} - {lagged_jobs_sql(2)}",
        "earlier_change": f"{lagged_jobs_sql(2)} - {lagged_jobs_sql(3)}",
    }
    examples = history.selectExpr(
        "*", f"explode(sequence(since + 1, {year})) AS target"
    ).selectExpr(
        "trct",
        "target",
        f"{lagged_jobs_sql(0)} AS outcome",
        *(f"{sql} AS {name}" for name, sql in features.items()),
    )
    train_examples = examples.filter(F.col("target") < year).selectExpr(
        "*", "outcome - level AS change"
    )
    model = fit_linear(
        train_examples, "change", list(features), F.expr("1 / (level + 10)")
    )
    forecasts = examples.filter(F.col("target") == year).select(
        "trct",
        F.col("level").alias(previous_col),
        F.col("outcome").alias(actual_col),
        F.greatest(F.col("level") + predict_linear(model), F.lit(0.0)).alias(
            "forecast"
        ),
    )
    _save_model_and_metrics(
        TableStore(spark, out_dir),
        "tract_jobs",
        model,
        forecasts.select(actual_col, "forecast", previous_col),
    )
    return forecasts


def _save_model_and_metrics(
    store: TableStore, name: str, model: Mapping[str, float], held_out: DataFrame
) -> None:
    """Write the coefficients and the mean absolute errors on `held_out` (actual, model prediction, baseline prediction)."""
    values_sql = ", ".join(f"('{term}', {value}d)" for term, value in model.items())
    coefficients = store.spark.sql(
        f"VALUES {values_sql} AS model (term, coefficient)"
    ).coalesce(1)
    errors = held_out.toDF("truth", "model", "baseline").selectExpr(
        "count(*) AS test_rows",
        *(
            f"avg(abs({prediction_col} - truth)) AS {prediction_col}_error"
            for prediction_col in ("model", "baseline")
        ),
    )
    writes = [
        partial(store.replace, f"{name}_model", coefficients),
        partial(store.replace, f"{name}_errors", errors),
    ]
    _log.info("%s: %s", name, run_concurrently(store.spark, writes)[1].first().asDict())
