"""Build training shards from raw documents: filter, deduplicate, decontaminate, mix and shard.

Each stage takes `(spark, docs, sf_dir)`, where `docs` is the full output of the previous stage and `sf_dir`
contains the `documents`, `labels` and `benchmark` tables. Every stage except the last preserves its input
columns, regardless of their names, and every stage accepts an empty DataFrame.
Texts are always evaluated in full and are never truncated, regardless of length.

Usage: `python corpus_pipeline.py DATA_DIR OUT_DIR [--master URL]`.
"""

import argparse
from collections.abc import Callable, Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from halfmile.llm import classifier, decontamination, jaccard, mixing, sharding
from halfmile.llm.queries import SHARDS, read, trusted_ids
from halfmile.llm.rows import pack_columns, unpack_columns
from halfmile.operators.merging import union_all
from halfmile.runtime import materialize, release_materialized
from halfmile.session import build_session
from halfmile.sources.store import TableStore
from halfmile.sources.tables import table_fingerprint


def keep_good_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Fit a quality classifier on these documents and their positive labels, and drop the documents it rejects.

    Null texts are treated as empty. If there are no positive labels, all documents are kept.
    """
    model = classifier.fit_on_trusted_ids(
        docs, trusted_ids(read(spark, sf_dir, "labels"))
    )
    return classifier.drop_low_quality(docs, model)


def keep_one_of_each_group(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep one row, with the smallest id, per near-duplicate cluster. Null and empty texts are not clustered."""
    return jaccard.drop_near_duplicates(docs)


def drop_benchmark_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that are at least 5% benchmark text. Null and empty texts are kept."""
    return decontamination.drop_contaminated(docs, read(spark, sf_dir, "benchmark"))


def mix_to_target_weights(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Sample one shuffled epoch, weighting each source (including null) by the square root of its size.

    A document may be omitted or repeated. Repeated documents keep their original id.
    """
    return unpack_columns(
        mixing.mix_sources(
            pack_columns(
                docs, **{name: docs[name] for name in ("doc_id", "text", "source")}
            )
        )
    )


def deal_into_shards(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Add or overwrite the `size`, `shard` and `slot` columns. Null texts are treated as empty.

    Slots are assigned in a separate random order, with each copy of a document placed independently.
    """
    return sharding.assign_shuffled_shards(docs, SHARDS)


STAGES = [
    ("quality_classifier", keep_good_quality),
    ("jaccard_join", keep_one_of_each_group),
    ("decontamination", drop_benchmark_passages),
    ("source_mixing", mix_to_target_weights),
    ("sharding", deal_into_shards),
]
# Input tables, keyed by the first stage that depends on them.
_STAGE_EXTRA_INPUTS = {
    "quality_classifier": ("documents", "labels"),
    "decontamination": ("benchmark",),
}


def run(spark: SparkSession, sf_dir: str, out_dir: str | None = None) -> DataFrame:
    """Run all stages on `documents`, materializing each stage's output as Parquet.

    Without `out_dir`, outputs are temporary tables. With it, they are persisted there by stage name,
    and a rerun resumes from the first stage that did not finish or whose input files have changed.
    The final output is partitioned into `shard=<n>` directories, where file name order matches slot order.
    """
    docs = read(spark, sf_dir, "documents")
    lineage = []
    for name, stage in STAGES:
        previous_docs = docs
        build = partial(stage, spark, docs, sf_dir)
        if out_dir:
            lineage += [
                name,
                *(
                    table_fingerprint(spark, sf_dir, table)
                    for table in _STAGE_EXTRA_INPUTS.get(name, ())
                ),
            ]
            docs = _load_or_build_stage(
                TableStore(spark, out_dir), name, repr(lineage), build
            )
        else:
            docs = materialize(build())
            release_materialized(previous_docs)
    return docs


def _load_or_build_stage(
    store: TableStore, name: str, stamp: str, build: Callable[[], DataFrame]
) -> DataFrame:
    if store.stamp(name) == stamp:
        return store.read(name)
    result = build()
    if not {"shard", "slot"} <= set(result.columns) or name != STAGES[-1][0]:
        return store.replace(name, result, stamp=stamp)
    materialized = materialize(result)
    shards = store.replace(name, sharding.sort_by_slot(materialized), ["shard"], stamp)
    release_materialized(materialized)
    return shards


def get_stage_stats(spark: SparkSession, sf_dir: str, out_dir: str) -> DataFrame:
    """Return `rows` and text `bytes` per `source` for the input (`step` 0) and each stage of a persisted run."""
    store = TableStore(spark, out_dir)
    tables = {"documents": read(spark, sf_dir, "documents")} | {
        name: store.read(name) for name, _ in STAGES
    }
    text_sizes = [
        docs.select(
            F.lit(step).alias("step"),
            F.lit(name).alias("stage"),
            "source",
            F.octet_length("text").alias("n"),
        )
        for step, (name, docs) in enumerate(tables.items())
    ]
    by_source = union_all(text_sizes).groupBy("step", "stage", "source")
    return by_source.agg(
        F.count("*").alias("rows"), F.expr("coalesce(sum(n), 0) AS bytes")
    )


def main(argv: Sequence[str] | None = None) -> None:
    parser = argparse.ArgumentParser(
        description="Turn raw documents into training shards, resuming after a stop."
    )
    parser.add_argument(
        "data_dir",
        metavar="DATA_DIR",
        help="the folder of documents, labels and benchmark",
    )
    parser.add_argument(
        "out_dir",
        metavar="OUT_DIR",
        help="the folder in which each stage's result is kept",
    )
    parser.add_argument(
        "--master", help="the Spark master, if not run through spark-submit"
    )
    args = parser.parse_args(argv)
    spark = build_session(args.master)
    run(spark, args.data_dir, args.out_dir)
    by_stage = get_stage_stats(spark, args.data_dir, args.out_dir).groupBy(
        "step", "stage"
    )
    by_stage.agg(F.sum("rows").alias("rows"), F.sum("bytes").alias("bytes")).orderBy(
        "step"
    ).show()


if __name__ == "__main__":
    main()
