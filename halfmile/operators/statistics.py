"""Quantiles and regressions over grouped data, built on partial (map-side) aggregation."""

from collections.abc import Mapping, Sequence

from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from halfmile.runtime import materialize

_STEPS_PER_BUCKET = 2**15
INTERCEPT = "intercept"


def weighted_quantiles(
    df: DataFrame,
    keys: Sequence[str],
    value: str,
    weight: str,
    quantiles: Mapping[str, float],
    precision: float,
) -> DataFrame:
    """Compute the total `weight` and the named weighted quantiles of `value` per key, accurate to `precision` / 2.

    A coarse histogram locates the bucket containing each quantile, and only that bucket is sorted.
    This avoids a full sort of any group, regardless of its size.
    """
    keys, keys_sql = list(keys), ", ".join(keys)
    steps = df.groupBy(
        *keys, F.expr(f"bigint(rint({value} / {precision}d)) AS step")
    ).agg(F.sum(weight).alias("mass"))
    steps = materialize(
        steps.selectExpr("*", f"floor(step / {_STEPS_PER_BUCKET}) AS bucket")
    )
    target_ranks = ", ".join(
        f"struct('{name}' AS quantile, {q}d * {weight} AS rank)"
        for name, q in quantiles.items()
    )
    buckets = (
        steps.groupBy(*keys, "bucket")
        .agg(F.sum("mass").alias("in_bucket"))
        .selectExpr(
            "*",
            f"sum(in_bucket) OVER (PARTITION BY {keys_sql} ORDER BY bucket) - in_bucket AS below",
            f"sum(in_bucket) OVER (PARTITION BY {keys_sql}) AS {weight}",
        )
        .selectExpr("*", f"inline(array({target_ranks}))")
        .filter("below < rank AND rank <= below + in_bucket")
    )
    candidate_steps = (
        steps.join(buckets, [*keys, "bucket"])
        .selectExpr(
            "*",
            f"below + sum(mass) OVER (PARTITION BY {keys_sql}, quantile ORDER BY step) AS up_to",
        )
        .filter("up_to >= rank")
    )
    agg_exprs = (
        F.expr(f"min(IF(quantile = '{name}', step, NULL)) * {precision}d AS {name}")
        for name in quantiles
    )
    return candidate_steps.groupBy(*keys, weight).agg(*agg_exprs)


def fit_linear(
    train: DataFrame, label: str, features: Sequence[str], weight: Column
) -> dict[str, float]:
    """Fit weighted least squares and return the coefficients by feature and the intercept (all 0 for empty input)."""
    terms = [*features, INTERCEPT]
    if train.isEmpty():
        return dict.fromkeys(terms, 0.0)
    df = VectorAssembler(inputCols=list(features), outputCol="features").transform(
        train.withColumn("weight", weight)
    )
    # The small ridge penalty is only there to handle constant or collinear features.
    model = LinearRegression(
        labelCol=label, weightCol="weight", solver="normal", regParam=1e-6
    ).fit(df)
    # Partial sums are merged in nondeterministic order; rounding makes the result reproducible.
    return {
        term: float(f"{value:.7g}")
        for term, value in zip(terms, [*model.coefficients, model.intercept])
    }


def predict_linear(model: Mapping[str, float]) -> Column:
    """Return the prediction of a `fit_linear` model from a row's feature columns."""
    return F.expr(
        " + ".join(
            f"{coef}d * {1 if term == INTERCEPT else term}"
            for term, coef in model.items()
        )
    )
