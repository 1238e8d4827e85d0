"""Test that operators recover from lost shuffle output and that the pipeline resumes after an interruption."""

import os
import threading
from contextlib import contextmanager

import pyarrow.parquet as pq
import pytest

import corpus_pipeline
from halfmile.llm import queries
from tests.support.compare import assert_rows, rows_of

# Spark aborts a stage after four failed attempts.
LOSSES = 3


@pytest.fixture(scope="module")
def folder():
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")


@contextmanager
def losing_shuffle_output(spark):
    """Simulate executor loss by unregistering all shuffle output up to LOSSES times. Yield the affected job IDs."""
    status_tracker = spark.sparkContext.statusTracker()
    map_output_tracker = spark.sparkContext._jsc.sc().env().mapOutputTracker()
    stop_event, affected_jobs = threading.Event(), []

    def drop_shuffle_output():
        while len(affected_jobs) < LOSSES and not stop_event.wait(0.002):
            for job_id in status_tracker.getActiveJobsIds():
                # Only multi-stage jobs read shuffle output.
                if len(status_tracker.getJobInfo(job_id).stageIds) > 1 and (
                    not affected_jobs
                    or job_id >= affected_jobs[-1] + 8 * len(affected_jobs)
                ):
                    map_output_tracker.removeOutputsOnExecutor("driver")
                    affected_jobs.append(job_id)

    thread = threading.Thread(target=drop_shuffle_output)
    thread.start()
    try:
        yield affected_jobs
    finally:
        stop_event.set()
        thread.join()


@pytest.mark.parametrize(
    "query",
    [
        queries.jaccard_components,
        queries.substring_removals,
        queries.shard_assignments,
        queries.line_removals,
        queries.warc_round_trip,
        queries.source_mix,
        queries.benchmark_hits,
    ],
)
def test_lost_shuffle_output_does_not_change_results(spark, folder, query):
    with losing_shuffle_output(spark) as affected_jobs:
        recovered_rows = rows_of(query(spark, folder))
    assert affected_jobs
    assert_rows(query(spark, folder), recovered_rows)


def test_checkpointed_run_resumes_and_reruns_only_invalidated_stages(
    spark, folder, tmp_path, out, monkeypatch
):
    for table in ("documents", "labels", "benchmark"):
        pq.write_table(
            pq.read_table(f"{folder}/{table}.parquet"), tmp_path / f"{table}.parquet"
        )
    stage_names = [name for name, _ in corpus_pipeline.STAGES]
    executed_stages = []
    stages_to_interrupt = ["source_mixing"]

    def make_halving_stage(name):
        def run_stage(spark, docs_df, sf_dir):
            if name in stages_to_interrupt:
                raise InterruptedError(stages_to_interrupt.pop())
            executed_stages.append(name)
            return docs_df.filter(f"doc_id % {2 << stage_names.index(name)} = 0")

        return run_stage

    monkeypatch.setattr(
        corpus_pipeline,
        "STAGES",
        [(name, make_halving_stage(name)) for name in stage_names],
    )
    with pytest.raises(InterruptedError):
        corpus_pipeline.run(spark, str(tmp_path), out)
    corpus_pipeline.run(spark, str(tmp_path), out)
    assert executed_stages == stage_names
    pq.write_table(
        pq.read_table(f"{folder}/benchmark.parquet").slice(1),
        tmp_path / "benchmark.parquet",
    )
    result_df = corpus_pipeline.run(spark, str(tmp_path), out)
    assert executed_stages == stage_names + stage_names[2:]
    docs = pq.read_table(f"{folder}/documents.parquet").to_pylist()
    docs_by_step = [
        [doc for doc in docs if doc["doc_id"] % (1 << step) == 0] for step in range(6)
    ]
    assert_rows(
        result_df.select("doc_id"), [(doc["doc_id"],) for doc in docs_by_step[-1]]
    )
    assert_rows(
        corpus_pipeline.get_stage_stats(spark, str(tmp_path), out)
        .groupBy("step")
        .sum("rows", "bytes"),
        [
            (step, len(step_docs), sum(len(doc["text"].encode()) for doc in step_docs))
            for step, step_docs in enumerate(docs_by_step)
        ],
    )
