"""Tests that a streaming job restarted after a post-write crash produces the same result as an uninterrupted run."""

from pathlib import Path

import pytest
from pyspark.errors import StreamingQueryException

from airgauge import streaming
from tests.compare import assert_matches_definition

pytestmark = pytest.mark.slow

# Crash after each table's second write so there is state to recover, or after the first if the job only writes once.
CRASH_AFTER_WRITE = dict.fromkeys(
    sorted(set(streaming.__all__) - {"archive_by_date"}), 2
)
CRASH_AFTER_WRITE |= {"stream_daily_aqi": 1, "stream_static_join": 1}


def restart_until_done(run_job):
    """Retry ``run_job`` after each injected crash and return its result and the crash count."""
    for crash_count in range(12):
        try:
            return run_job(), crash_count
        except StreamingQueryException as exc:
            assert "power cut" in str(exc)
    pytest.fail("the job never got to its end")


def test_archive_skips_written_batch_with_missing_checkpoint_commit(
    spark, awkward_data, home
):
    job = streaming.archive_by_date
    job(spark, awkward_data, output=home.path, slices=2)
    for commit_file in Path(home.path, "checkpoint", "commits").glob("*1*"):
        commit_file.unlink()
    assert_matches_definition(
        job(spark, awkward_data, output=home.path, slices=2), job, awkward_data
    )
