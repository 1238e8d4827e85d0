"""Report queries that run each operator on a full table of a data directory with its production settings.

The directory contains `documents`, `labels`, `benchmark`, `pages` and `conversations` as `<name>.parquet`.
"""

import hashlib
from collections.abc import Iterator
from itertools import groupby

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from halfmile.llm import (
    chat,
    classifier,
    decontamination,
    fingerprints,
    jaccard,
    line_dedup,
    merkle,
    mixing,
    quality_rules,
    repair,
    sharding,
    substrings,
    warc,
)
from halfmile.llm.expressions import split_words
from halfmile.runtime import repartition_if_small
from halfmile.sources.store import output_folder
from halfmile.sources.tables import table_path

SHARDS = 40
_REPAIR_COUNTS = ["gaps", "blank", "duplicate", "truncated", "illegal", "cost"]


def read(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    return spark.read.parquet(table_path(data_dir, table))


def held_out() -> Column:
    """Return whether a document is in the one-third holdout split for evaluation. Null ids are never held out."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 3 == 1, F.lit(False))


def trusted_ids(labels: DataFrame) -> DataFrame:
    """Return the ids of positively labelled documents outside the holdout split. Negative labels are never used."""
    return labels.filter((F.col("quality") == 1) & ~held_out()).select("doc_id")


def jaccard_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster near-duplicate documents at a Jaccard threshold of 0.8 on five-word shingles."""
    joined = jaccard.jaccard_join(read(spark, data_dir, "documents"))
    return joined.select("doc_id", "n_shingles", "component_id")


def rule_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report counts and rule results per document. `base_failed` flags those that are too short or too repetitive."""
    evaluated = quality_rules.apply_rules(
        repartition_if_small(read(spark, data_dir, "documents"))
    )
    base_failed = F.arrays_overlap(
        "failed_rules", F.lit(["length", "repeated_words"])
    ).alias("base_failed")
    count_cols = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
    failed_rules = F.array_join("failed_rules", ",").alias("failed_rules")
    return evaluated.select("doc_id", *count_cols, base_failed, "kept", failed_rules)


def substring_removals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate 50-word passages, and report each document's removed word count and a hash of the remaining words."""
    deduplicated = substrings.remove_repeated_passages(
        read(spark, data_dir, "documents")
    )
    remaining_hash = F.sha2(F.concat_ws(" ", split_words(F.col("text"))), 256)
    return deduplicated.select(
        "doc_id", "n_words", "n_removed", remaining_hash.alias("kept_sha256")
    )


def shard_assignments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each document a shard and slot, balancing shards by bytes and colocating identical texts."""
    checksum = F.crc32(F.coalesce("text", F.lit("")))
    assigned = sharding.assign_shards(
        read(spark, data_dir, "documents").withColumn("text_crc32", checksum), SHARDS
    )
    return assigned.selectExpr(
        "doc_id",
        "size",
        "text_crc32",
        "'bytes' AS law",
        "shard",
        "slot",
        "int(NULL) AS grown_shard",
    )


def line_removals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove from each document the lines covered by previously seen three-line windows."""
    deduplicated = line_dedup.remove_repeated_lines(read(spark, data_dir, "documents"))
    return deduplicated.select("doc_id", "n_lines", "n_removed_lines", "text")


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score document quality with a positive-unlabelled classifier, and report the estimated class prior."""
    docs = read(spark, data_dir, "documents")
    model = classifier.fit_on_trusted_ids(
        docs, trusted_ids(read(spark, data_dir, "labels"))
    )
    scored = classifier.classify(docs, model).withColumns(
        {"held_out": held_out(), "prior": F.lit(model.prior)}
    )
    return scored.select("doc_id", "held_out", "score", "predicted", "prior")


def warc_round_trip(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write the pages to a WARC archive, read it back and report each record."""
    archive_uri = output_folder(spark, out_dir).uri
    warc.write_archive(read(spark, data_dir, "pages"), archive_uri)
    records = warc.read_archive(spark, archive_uri)
    return records.select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to", "file"
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sample one shuffled epoch of documents, weighting each source by the square root of its size."""
    return mixing.mix_sources(read(spark, data_dir, "documents"))


def benchmark_hits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's 13-gram overlap with benchmark items, and a hash of the matched item ids."""
    hits = decontamination.find_contamination(
        read(spark, data_dir, "documents"), read(spark, data_dir, "benchmark")
    )
    items_hash = F.sha2(
        F.array_join(F.sort_array(F.col("item_ids").cast("array<string>")), ","), 256
    )
    n_items = F.size("item_ids").cast("long").alias("n_items")
    return hits.select(
        "doc_id",
        "n_words",
        "n_hit",
        n_items,
        items_hash.alias("items_sha256"),
        "contaminated",
    )


def chat_round_trip_report(turns: DataFrame) -> DataFrame:
    """Format plain `text` turns, parse them back, and hash each conversation's turns and loss-span text."""
    formatted = chat.format_conversations(
        turns.withColumn("parts", chat.text_parts(F.col("text")))
    )
    parsed = chat.parse_turns(F.col("text"))
    lines = F.transform(
        parsed,
        lambda turn: F.concat(turn["role"], F.lit("\n"), turn["text"], F.lit("\n")),
    )
    round_tripped = formatted.select(
        "conv_id",
        lines.alias("lines"),
        chat.trained_text(F.col("text"), F.col("loss_spans")).alias("trained"),
        F.length("text").cast("long").alias("formatted_chars"),
    )
    return round_tripped.selectExpr(
        "conv_id",
        "bigint(size(lines)) AS n_turns",
        "sha2(array_join(lines, ''), 256) AS turns_sha256",
        "bigint(length(trained)) AS loss_chars",
        "sha2(trained, 256) AS loss_sha256",
        "formatted_chars",
    )


def repair_report(
    turns: DataFrame, expected: DataFrame, segment_turns: int = repair.SEGMENT_TURNS
) -> DataFrame:
    """Report fault counts, minimum-cost edits and a hash of the repaired turns for each `conv_id` in `expected`.

    Ids with no input turns get zero counts, an empty audit and the hash of the empty string.
    """
    lines = F.expr("transform(turns, turn -> concat(turn.role, ':', turn.text))")
    segments = (
        repair.repair_conversations(turns, segment_turns)
        .withColumn("lines", lines)
        .drop("turns")
    )
    digest = F.sha2(F.array_join("lines", "\n"), 256).alias("repaired_sha256")
    unsplit = segments.filter("whole").select(
        "conv_id", *_REPAIR_COUNTS, "audit", digest
    )
    sorted_segments = (
        segments.filter("NOT whole")
        .repartition("conv_id")
        .sortWithinPartitions("conv_id", "segment")
    )
    reports = unsplit.unionByName(
        sorted_segments.mapInArrow(
            _hash_conversation_segments, unsplit.schema.toNullable()
        )
    )
    expected_ids = expected.select(F.col("conv_id").alias("id")).distinct()
    joined = expected_ids.join(
        reports.hint("merge"), F.col("id").eqNullSafe(F.col("conv_id")), "left"
    )
    defaults = {
        **dict.fromkeys(_REPAIR_COUNTS, 0),
        "audit": "",
        "repaired_sha256": hashlib.sha256().hexdigest(),
    }
    return joined.drop("conv_id").withColumnRenamed("id", "conv_id").fillna(defaults)


def _hash_conversation_segments(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Combine each long conversation's sorted segments into one report row.

    Partial SHA-256 digests cannot be merged, so the segments are streamed through a single hasher.
    """
    segments = (batch.slice(row, 1) for batch in batches for row in range(len(batch)))
    for conv_id, parts in groupby(segments, key=lambda segment: segment["conv_id"]):
        counts, audits, hasher, separator = (
            dict.fromkeys(_REPAIR_COUNTS, 0),
            [],
            hashlib.sha256(),
            "",
        )
        for (segment,) in (part.to_pylist() for part in parts):
            counts = {
                name: total + (segment[name] or 0) for name, total in counts.items()
            }
            audits.append(segment["audit"])
            for line in segment["lines"]:
                hasher.update((separator + line).encode())
                separator = "\n"
        values = {
            **counts,
            "audit": "".join(audits),
            "repaired_sha256": hasher.hexdigest(),
        }
        yield pa.record_batch(
            {"conv_id": conv_id, **{name: [value] for name, value in values.items()}}
        )


def fingerprint_report(docs: DataFrame) -> DataFrame:
    """Fingerprint `text` and `edited_text`, and report the similarity of `text` to `edited_text` and `next_text`."""
    text_fp, edited_fp, next_fp = (
        fingerprints.fingerprint(F.col(name))
        for name in ("text", "edited_text", "next_text")
    )
    return docs.select(
        "doc_id",
        F.expr("bigint(length(nvl(text, ''))) AS n_chars"),
        F.expr("sha2(nvl(edited_text, ''), 256) AS edited_sha256"),
        text_fp.alias("fingerprint"),
        edited_fp.alias("edited_fingerprint"),
        fingerprints.fingerprint_similarity(text_fp, edited_fp).alias("near_edited"),
        fingerprints.fingerprint_similarity(text_fp, next_fp).alias("near_next"),
    )


def manifest_report(docs: DataFrame) -> DataFrame:
    """Build a Merkle manifest of the documents, and verify each one using `received_text` in place of `text`."""
    received_leaf = merkle.leaf_hash(
        *(F.col("received_text" if name == "text" else name) for name in merkle.FIELDS)
    )
    manifest = merkle.build_manifest(docs, carry={"received": received_leaf})
    witness = F.col("witness")
    proof_hash = F.sha2(merkle.concat_siblings(witness), 256).alias("proof_sha256")
    computed_root = merkle.folded_root(F.col("received"), witness).alias("folded_root")
    report = manifest.select(
        "doc_id", "leaf", "subroot", "root", proof_hash, computed_root
    )
    return report.withColumn("verified", F.col("folded_root") == F.col("root"))
