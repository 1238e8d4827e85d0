"""Test the report queries and the corpus pipeline against the sample tables."""

import hashlib
import os
import random
import re
import zlib
from collections import Counter, defaultdict
from itertools import pairwise
from pathlib import Path

import duckdb
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from halfmile.llm import classifier, queries
from halfmile.runtime import materialize
from halfmile.statements import read_job_sql
from tests.llm.support import documents, random_words, collect_checked_rows
from tests.llm.test_quality_rules import brute_force as rule_counts
from tests.support.compare import assert_rows, rows_of


@pytest.fixture(scope="module")
def folder():
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")


@pytest.fixture
def database(folder):
    with duckdb.connect() as connection:
        for table in ("documents", "labels", "benchmark", "pages", "conversations"):
            connection.read_parquet(f"{folder}/{table}.parquet").create_view(table)
        yield connection


@pytest.mark.parametrize(
    "query",
    [
        queries.jaccard_components,
        queries.substring_removals,
        queries.line_removals,
        queries.benchmark_hits,
    ],
)
def test_report_matches_reference_sql(spark, folder, database, query):
    expected = database.sql(read_job_sql(query))
    result_df = query(spark, folder)
    assert result_df.columns == expected.columns
    assert_rows(result_df, expected.fetchall())


def test_rule_counts_match_brute_force_and_results_agree_with_labels(
    spark, folder, database
):
    texts, labels = (
        dict(database.sql(f"FROM {t}").select("#1, #2").fetchall())
        for t in ("documents", "labels")
    )
    agreement_counts = Counter()
    for doc_id, *counts, base_failed, is_kept, _ in rows_of(
        queries.rule_verdicts(spark, folder)
    ):
        assert tuple(counts) == rule_counts(texts[doc_id])
        assert base_failed == (
            counts[0] < 10 or 100 * counts[4] > 20 * counts[0]
        ) and not (base_failed and is_kept)
        if doc_id in labels and not base_failed:
            agreement_counts[is_kept == labels[doc_id]] += 1
    assert agreement_counts[True] > 0.97 * agreement_counts.total()


def test_held_out_accuracy_on_both_classes(spark, folder, database):
    labels = dict(database.sql("SELECT doc_id, quality FROM labels").fetchall())
    confusion_matrix = Counter()
    for doc_id, held_out, _, predicted, _ in rows_of(
        queries.quality_scores(spark, folder)
    ):
        assert held_out == (zlib.crc32(str(doc_id).encode()) % 3 == 1)
        if held_out and doc_id in labels:
            confusion_matrix[labels[doc_id], predicted] += 1
    assert (
        confusion_matrix[1, 1] > 30 * confusion_matrix[1, 0]
        and confusion_matrix[0, 0] > 9 * confusion_matrix[0, 1]
    )


def test_classifier_rejects_text_corrupted_with_random_consonants(
    spark, folder, database
):
    docs_df, labels_df = (
        queries.read(spark, folder, table) for table in ("documents", "labels")
    )
    model = classifier.fit_on_trusted_ids(docs_df, queries.trusted_ids(labels_df))
    rng = random.Random(0)
    high_quality_rows = database.sql(
        "SELECT doc_id, text FROM documents JOIN labels USING (doc_id) WHERE quality = 1"
    ).fetchall()
    # The corruption is synthetic, generated for this test.
    corrupted_rows = [
        (doc_id, re.sub("[a-z]", lambda _: rng.choice("bcdfghjklmnpqrstvwxz"), text))
        for doc_id, text in high_quality_rows
    ]
    assert classifier.drop_low_quality(
        documents(spark, corrupted_rows), model
    ).count() < 0.04 * len(high_quality_rows)


def test_assigns_forty_shards_balanced_by_bytes(spark, folder, database):
    texts = dict(database.sql("SELECT doc_id, text FROM documents").fetchall())
    shard_bytes = Counter()
    for doc_id, size, checksum, strategy, shard, _, scaled_out_shard in rows_of(
        queries.shard_assignments(spark, folder)
    ):
        data = texts.pop(doc_id).encode()
        assert (size, checksum, strategy, scaled_out_shard) == (
            len(data) + 16,
            zlib.crc32(data),
            "bytes",
            None,
        )
        shard_bytes[shard] += size
    (max_group_bytes,) = max(
        database.sql(
            "SELECT sum(strlen(text) + 16) FROM documents GROUP BY text"
        ).fetchall()
    )
    assert (
        not texts
        and set(shard_bytes) == set(range(40))
        and max(shard_bytes.values()) <= shard_bytes.total() / 40 + max_group_bytes
    )


def test_warc_round_trip_preserves_pages(spark, folder, database):
    expected = database.sql(
        "SELECT page_id, strlen(html), sha1(html) FROM pages"
    ).fetchall()
    assert_rows(
        queries.warc_round_trip(spark, folder).select(
            "page_id", "payload_bytes", "payload_digest"
        ),
        expected,
    )


def test_chat_round_trip_preserves_conversations(spark, folder, database):
    turns_by_conversation = defaultdict(list)
    assistant_text = defaultdict(str)
    for conv_id, role, text in database.sql(
        "SELECT conv_id, role, text FROM conversations ORDER BY turn"
    ).fetchall():
        turns_by_conversation[conv_id].append(f"{role}\n{text}\n")
        assistant_text[conv_id] += text if role == "assistant" else ""

    def sha256(text):
        return hashlib.sha256(text.encode()).hexdigest()

    expected = [
        (
            conv_id,
            len(turns),
            sha256("".join(turns)),
            len(assistant_text[conv_id]),
            sha256(assistant_text[conv_id]),
        )
        for conv_id, turns in turns_by_conversation.items()
    ]
    sparse_turns_df = queries.read(spark, folder, "conversations").withColumn(
        "turn", F.col("turn") * 400
    )
    assert_rows(
        queries.chat_round_trip_report(sparse_turns_df).drop("formatted_chars"),
        expected,
    )


def test_each_pipeline_stage_consumes_previous_stage_output(spark, folder, database):
    stage_dfs = [queries.read(spark, folder, "documents")]
    for _, stage in corpus_pipeline.STAGES:
        stage_dfs.append(materialize(stage(spark, stage_dfs[-1], folder)))
    raw, filtered, deduplicated, decontaminated, mixed, sharded = (
        Counter(df.toArrow()["doc_id"].to_pylist()) for df in stage_dfs
    )
    assert all(df.dtypes == stage_dfs[0].dtypes for df in stage_dfs[:-1])
    labels = database.sql("SELECT doc_id, quality FROM labels").fetchall()
    assert sum(filtered[doc_id] == quality for doc_id, quality in labels) > 0.97 * len(
        labels
    )

    def count_matching_ids(df, query, condition):
        database.from_arrow(df.toArrow()).create_view("documents")
        return Counter(
            row[0]
            for row in database.sql(read_job_sql(query)).filter(condition).fetchall()
        )

    assert deduplicated == count_matching_ids(
        stage_dfs[1], queries.jaccard_components, "doc_id = component_id"
    )
    assert decontaminated == count_matching_ids(
        stage_dfs[2], queries.benchmark_hits, "NOT contaminated"
    )
    assert (
        raw > filtered > deduplicated > decontaminated
        and set(mixed) < set(decontaminated)
        and max(mixed.values()) > 1
        and sharded == mixed
    )
    assert_rows(corpus_pipeline.run(spark, folder), rows_of(stage_dfs[-1]))


def test_checkpointed_run_writes_forty_shuffled_shards(spark, folder, out):
    row_count, doc_ids = corpus_pipeline.run(spark, folder, out).count(), []
    for shard in range(40):
        files = sorted(Path(out).glob(f"sharding/*/shard={shard}/*.parquet"))
        shard_rows = [
            row
            for file in files
            for row in pq.ParquetFile(file).read(["slot", "doc_id"]).to_pylist()
        ]
        assert shard_rows and [row["slot"] for row in shard_rows] == list(
            range(len(shard_rows))
        )
        doc_ids += [row["doc_id"] for row in shard_rows]
    assert (
        len(doc_ids) == row_count > len(set(doc_ids)) + 100
        and sum(a == b for a, b in pairwise(doc_ids)) < 8
    )


@pytest.mark.parametrize("copies", [0, 2], ids=["empty", "odd rows"])
def test_stages_handle_edge_case_rows_and_column_name_collisions(spark, folder, copies):
    rows = [
        (None, None, None),
        (-1, "", "a"),
        (-2, " ".join(random_words(1, 20_000)), None),
        (-3, "short", "a"),
    ] * copies
    docs_df = documents(
        spark, rows, "doc_id bigint, text string, source string"
    ).withColumn("copy", F.lit("mine"))
    for name, stage in corpus_pipeline.STAGES:
        result_df = stage(spark, docs_df, folder)
        assert result_df.columns == docs_df.columns + (
            ["size", "shard", "slot"] if name == "sharding" else []
        )
        actual = collect_checked_rows(result_df, "doc_id", "text", "source", "copy")
        assert set(actual) <= {(*row, "mine") for row in rows}
        assert name == "source_mixing" or len(actual) == (
            len(set(rows)) if name == "jaccard_join" else len(rows)
        )
