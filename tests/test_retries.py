"""Results are unchanged when a task fails after producing its output and is retried."""

import pytest
from pyspark import TaskContext

from stubatlas.jobs import JOBS
from stubatlas.scaling import tasks
from tests.support import assert_rows_equal


@pytest.mark.parametrize(
    "job", ["analyze_workspaces", "write_rewritten_files", "stream_broken_edits"]
)
def test_retrying_every_python_task_preserves_results(
    spark, odd, monkeypatch, tmp_path, job
):
    original_chunks = tasks._chunks

    def yield_then_fail_first_attempt(records):
        yield from original_chunks(records)
        if TaskContext.get().attemptNumber() == 0:
            (tmp_path / "a task was lost").touch()
            raise OSError("made-up loss of an executor")

    monkeypatch.setattr(tasks, "_chunks", yield_then_fail_first_attempt)
    assert_rows_equal(JOBS[job](spark, odd.folder), odd.answers.of(job))
    assert (tmp_path / "a task was lost").exists()
