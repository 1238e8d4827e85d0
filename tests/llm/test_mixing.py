import math
from collections import Counter
from functools import reduce
from itertools import accumulate, count, product

import pytest
import xxhash
from pyspark.sql import functions as F

from halfmile.llm.mixing import mix_sources, poisson_quantile
from tests.llm.support import assert_native, documents, collect_checked_rows
from tests.support.compare import rows_of

SCHEMA = "doc_id bigint, text string, source string"
SIZES = {"web": 9_000, "books": 800, None: 200, "unwanted": 50}
ROWS = [
    (i, "word " * (1 + i % 9), source)
    for i, source in enumerate(Counter(SIZES).elements())
]


def exact(rate, probability):
    pmf = (math.exp(k * math.log(rate) - rate - math.lgamma(k + 1)) for k in count())
    return next(k for k, cdf in enumerate(accumulate(pmf)) if cdf > probability)


def brute_force(rows, epochs):
    """Return the expected mix in shuffle order. Spark hashes multiple values by seeding each with the previous hash."""

    def spark_xxhash64(*values):
        return reduce(
            lambda seed, value: xxhash.xxh64_intdigest(value, seed),
            (v for v in values if v is not None),
            42,
        )

    def encode_long(value):
        return None if value is None else (value % 2**64).to_bytes(8, "little")

    sizes, mixed_rows = Counter(), []
    for _, text, source in rows:
        sizes[source] += max(len((text or "").encode()), 1)
    for doc_id, text, source in rows:
        rate = (
            math.sqrt(sizes[source])
            / sum(map(math.sqrt, sizes.values()))
            * epochs
            * sizes.total()
            / sizes[source]
        )
        row_hash = spark_xxhash64(
            bytes(4), encode_long(doc_id), None if text is None else text.encode()
        )
        for copy in range(exact(rate, (row_hash >> 11) / 2**53)):
            mixed_rows.append(
                (
                    (spark_xxhash64(encode_long(row_hash), encode_long(copy)) >> 11)
                    / 2**53,
                    doc_id,
                    text,
                    source,
                    copy,
                )
            )
    return sorted(mixed_rows, key=lambda row: row[0])


def test_mixed_rows_and_order_match_brute_force(spark):
    rows = [
        *ROWS[::20],
        *[(None, None, None), (-1, "", "books"), (-2, "é " * 20_000, "long")] * 2,
    ]
    mixed_df = mix_sources(documents(spark, rows, SCHEMA), epochs=3)
    assert rows_of(
        mixed_df.select("shuffle_key", "doc_id", "text", "source", "copy")
    ) == brute_force(rows, 3)


def test_poisson_quantiles_match_exact_cdf(spark):
    cases = list(
        product((1e-3, 0.7, 3.0, 499.0, 501.0, 2e4), (1e-9, 0.2, 0.5, 0.9, 0.99999))
    )
    cases_df = spark.createDataFrame([*cases, (0.0, 0.9)], "rate double, chance double")
    actual = cases_df.select(poisson_quantile(F.col("rate"), F.col("chance"))).collect()
    assert [row[0] for row in actual] == [*(exact(*case) for case in cases), 0]


def test_poisson_sampling_matches_source_weights(spark):
    weights = {"web": 5, "books": 4, None: 1, "absent": 7}
    mixed_df = mix_sources(
        documents(spark, ROWS, SCHEMA), weights, epochs=2, size=F.lit(1)
    )
    rows = collect_checked_rows(mixed_df, "source", "doc_id", "copy")
    source_counts = Counter(row[0] for row in rows)
    copy_counts = Counter(row[1] for row in rows)
    assert set(source_counts) == {"web", "books", None}
    for source, actual in source_counts.items():
        target = 2 * len(ROWS) * weights[source] / 10
        assert abs(actual - target) < 4 * math.sqrt(target)
    assert len(set(rows)) == len(rows) and all(
        0 <= copy < copy_counts[doc_id] for _, doc_id, copy in rows
    )
    unsampled_fraction = (
        sum(doc_id not in copy_counts for doc_id in range(SIZES["web"])) / SIZES["web"]
    )
    assert unsampled_fraction == pytest.approx(
        math.exp(-len(ROWS) / SIZES["web"]), abs=0.02
    )
    assert_native(mixed_df)


def test_order_is_global_and_depends_only_on_the_seed(spark):
    docs_df = documents(spark, ROWS[::10], SCHEMA)

    def collect_order(df, seed):
        return [
            (row.shuffle_key, row.doc_id, row["copy"])
            for row in mix_sources(df, seed=seed).collect()
        ]

    baseline = collect_order(docs_df, 1)
    assert (
        baseline
        == sorted(baseline)
        == collect_order(docs_df.repartition(7), 1)
        != collect_order(docs_df, 2)
    )


def test_oversamples_tiny_sources_with_edge_case_rows(spark):
    rows = [
        (None, None, None),
        (1, "", "empty"),
        (2, "x" * 8, "twice"),
        (2, "x" * 8, "twice"),
    ]
    mixed_df = mix_sources(
        documents(spark, rows, SCHEMA).withColumn("copy", F.lit("stale")), epochs=1_000
    )
    sample_counts = Counter(collect_checked_rows(mixed_df, "source", "rate"))
    assert {source: rate for source, rate in sample_counts} == pytest.approx(
        {None: 3_000, "empty": 3_000, "twice": 750}
    )
    assert sorted(sample_counts.values()) == pytest.approx(
        [1_500, 3_000, 3_000], rel=0.15
    )


def test_empty_table_and_non_positive_weights(spark):
    assert collect_checked_rows(mix_sources(documents(spark, [], SCHEMA)), "copy") == []
    assert (
        collect_checked_rows(
            mix_sources(documents(spark, ROWS[:5], SCHEMA), {"web": 0}), "copy"
        )
        == []
    )
    with pytest.raises(ValueError, match="negative"):
        mix_sources(documents(spark, [], SCHEMA), {"web": -1})
