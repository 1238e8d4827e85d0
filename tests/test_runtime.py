from contextlib import ExitStack

import pytest

from halfmile.runtime import BYTES_PER_BATCH, small_batches

ARROW_BATCH_BYTES_KEY = "spark.sql.execution.arrow.maxBytesPerBatch"


def test_arrow_batch_limit_resets_after_last_overlapping_job_exits_even_on_error(spark):
    first_job = ExitStack()
    first_job.enter_context(small_batches(spark))
    with pytest.raises(RuntimeError, match="stopped"), small_batches(spark):
        first_job.close()
        assert spark.conf.get(ARROW_BATCH_BYTES_KEY) == str(BYTES_PER_BATCH)
        raise RuntimeError("stopped")
    assert spark.conf.get(ARROW_BATCH_BYTES_KEY, None) is None


def test_session_configured_arrow_batch_limit_is_preserved(spark):
    session = spark.newSession()
    session.conf.set(ARROW_BATCH_BYTES_KEY, "9m")
    with small_batches(session):
        assert session.conf.get(ARROW_BATCH_BYTES_KEY) == "9m"
    assert session.conf.get(ARROW_BATCH_BYTES_KEY) == "9m"
