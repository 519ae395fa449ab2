import pytest

from tidewater.__main__ import JOBS, main


def test_runner_refuses_streaming_options_for_batch_jobs(small):
    with pytest.raises(SystemExit):
        main(["word_count", small, "--every", "1 second"])
    with pytest.raises(SystemExit):
        main(["word_count", small, "--run-dir", "/nowhere"])
    assert "ingest_person_topic" in JOBS and "late_share_per_partition_hour" in JOBS
