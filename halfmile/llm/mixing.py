"""Mixing sources to target weights by Poisson replication, in built-in functions only."""

import math
from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from halfmile.llm.rows import pack_columns, shuffle_partitions, unpack_columns
from halfmile.operators.skew import lookup_join
from halfmile.runtime import materialize, materialize_and_measure

# No task makes more copies of one document than about this many.
COPIES_PER_TASK = 1_000
# Above this mean the chance of no copy nears the smallest double, so summing starts closer to the mean.
_LARGEST_RATE_FROM_ZERO = 500


def mix_sources(
    docs: DataFrame,
    weights: Mapping[str | None, float] | None = None,
    *,
    temperature: float = 2.0,
    epochs: float = 1.0,
    size: Column | None = None,
    seed: int = 0,
) -> DataFrame:
    """Repeat and drop documents so that each `source` has its target share, in one random order.

    `weights` are relative and are scaled to sum to one over the sources present; a source without a
    weight is left out. By default a source weighs its size to the power 1 / `temperature`. The mix is
    expected to be `epochs` times as large as the input. `size` measures a document, by default in
    UTF-8 bytes, and counts as at least 1, also for a null or empty text.

    Each document appears a Poisson number of times, whose mean is its source's target size over its
    real size. The draw is a hash of `seed`, `doc_id` and `text`, so retries and reruns give the same
    mix, and repeated rows draw alike. A null source is a source of its own, `None` in `weights`.

    Adds the source's `target_weight` and `rate`, the `copy` number from 0, and a `shuffle_key` in
    [0, 1) by which the result is ordered, within partitions and across them. These replace columns of
    their names. A text of any length is copied whole, and an empty table stays empty.
    """
    if (
        temperature <= 0
        or epochs < 0
        or any(weight < 0 for weight in (weights or {}).values())
    ):
        raise ValueError(
            "The temperature must be positive, and neither epochs nor weights negative"
        )
    rows = pack_columns(
        docs,
        origin=F.struct(F.col("source").alias("name")),
        size=F.greatest(F.octet_length("text") if size is None else size, F.lit(1)),
        draw=F.xxhash64(F.lit(seed), "doc_id", "text"),
    )
    rates, highest = materialize_and_measure(
        _compute_sampling_rates(rows, weights, temperature, epochs), rate=F.max("rate")
    )
    drawn = lookup_join(rows.drop("size"), rates, ["origin"])
    drawn = drawn.withColumn(
        "copies", poisson_quantile(F.col("rate"), _hash_to_uniform(F.col("draw")))
    )
    copies = _replicate(drawn, share_out=(highest["rate"] or 0) > COPIES_PER_TASK)
    copies = copies.withColumn(
        "shuffle_key", _hash_to_uniform(F.xxhash64("draw", "copy"))
    )
    mixed = unpack_columns(
        copies,
        **{
            name: F.col(name)
            for name in ("target_weight", "rate", "copy", "shuffle_key")
        },
    )
    # The keys are uniform, so equal ranges of them balance without the sampling pass of a global sort.
    partitions = shuffle_partitions(docs)
    key_range = F.floor(F.col("shuffle_key") * partitions).cast("int")
    return mixed.repartitionById(partitions, key_range).sortWithinPartitions(
        "shuffle_key"
    )


def poisson_quantile(rate: Column, chance: Column) -> Column:
    """The smallest count at which the Poisson distribution with mean `rate` exceeds `chance`.

    Terms more than ten standard deviations from the mean add nothing to a double and are skipped.
    """
    reach = 10 * F.sqrt(rate) + 10
    from_zero = rate <= _LARGEST_RATE_FROM_ZERO
    first = F.when(from_zero, 0).otherwise(F.floor(rate - reach))
    log_factorial = (
        first * F.ln(first) - first + F.ln(2 * math.pi * first) / 2 + 1 / (12 * first)
    )
    first_term = F.exp(
        F.when(from_zero, -rate).otherwise(first * F.ln(rate) - rate - log_factorial)
    )

    def state(count: Column, term: Column, below: Column) -> Column:
        return F.struct(count.alias("count"), term.alias("term"), below.alias("below"))

    def step(so_far: Column, count: Column) -> Column:
        reached = so_far["below"] + so_far["term"]
        return F.when(
            reached <= chance, state(count, so_far["term"] * rate / count, reached)
        ).otherwise(so_far)

    counts = F.sequence(first + 1, F.ceil(rate + reach))
    return F.aggregate(counts, state(first, first_term, F.lit(0.0)), step)["count"]


def _compute_sampling_rates(
    rows: DataFrame,
    weights: Mapping[str | None, float] | None,
    temperature: float,
    epochs: float,
) -> DataFrame:
    weight = (
        F.pow("size", 1 / temperature)
        if weights is None
        else _source_weight(F.col("origin.name"), weights)
    )
    sources = materialize(
        rows.groupBy("origin")
        .agg(F.sum("size").alias("size"))
        .withColumn("weight", weight)
    )
    share = F.col("weight") / sources.agg(F.sum("weight")).scalar()
    rate = share * epochs * sources.agg(F.sum("size")).scalar() / F.col("size")
    return sources.filter("weight > 0").select(
        "origin", share.alias("target_weight"), rate.alias("rate")
    )


def _source_weight(source: Column, weights: Mapping[str | None, float]) -> Column:
    named = (
        F.lit(item)
        for name, weight in weights.items()
        if name is not None
        for item in (name, float(weight))
    )
    of_name = F.try_element_at(F.create_map(*named).cast("map<string, double>"), source)
    return F.when(source.isNull(), float(weights.get(None, 0))).otherwise(of_name)


def _hash_to_uniform(hashed: Column) -> Column:
    return F.shiftrightunsigned(hashed, 11) / float(1 << 53)


def _replicate(drawn: DataFrame, share_out: bool) -> DataFrame:
    """One row per `copy`. With `share_out`, the many copies of one document are made by several tasks."""
    runs = drawn.selectExpr(
        "*",
        f"explode(IF(copies > 0, sequence(0, copies - 1, {COPIES_PER_TASK}), NULL)) AS run",
    )
    runs = (
        runs.repartition(shuffle_partitions(drawn), "draw", "run")
        if share_out
        else runs
    )
    return runs.selectExpr(
        "*",
        f"explode(sequence(run, least(run + {COPIES_PER_TASK}, copies) - 1)) AS copy",
    )
