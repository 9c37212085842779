"""Streaming tables converge to the same result regardless of row order, batching, duplicates or restarts."""

import random

import pyarrow.parquet as pq
import pytest

from stubatlas.plans import streams
from stubatlas.plans.corpus import Corpus
from stubatlas.sources.tables import Output
from stubatlas.streaming import attempts, edits, runs
from stubatlas.streaming.inbox import read_inbox
from tests.support import make_arrow_table, assert_rows_equal

# Job name -> (streaming table builder, input logs, static snapshot tables).
LIVE_TABLES = {
    "stream_run_results": (runs.run_results, ["test_runs"], []),
    "stream_library_status": (runs.library_status, ["test_runs"], []),
    "stream_hourly_runs": (runs.hourly_runs, ["test_runs"], []),
    "stream_stub_files": (edits.stub_files, ["file_edits"], ["files"]),
    "stream_broken_edits": (edits.broken_edits, ["file_edits"], ["libraries"]),
    "stream_retry_queue": (attempts.retry_queue, ["fill_attempts"], []),
    "stream_attempt_checks": (
        attempts.attempt_checks,
        ["fill_attempts", "test_runs"],
        [],
    ),
}


def delete_checkpoint_commit(output_dir, batch_id: int) -> None:
    """Simulate a crash after a batch is written but before it is committed to the checkpoint."""
    commit_files = [
        *output_dir.glob(f"positions/*/commits/{batch_id}"),
        *output_dir.glob(f"positions/*/commits/.{batch_id}.crc"),
    ]
    assert commit_files
    for commit_file in commit_files:
        commit_file.unlink()


@pytest.mark.parametrize("job", LIVE_TABLES)
def test_handles_out_of_order_rows_duplicates_and_crash_recovery(
    spark, odd, tmp_path, job
):
    build_table, log_names, snapshot_tables = LIVE_TABLES[job]
    shuffled_logs = {
        log: random.Random(5).sample(odd.tables[log], len(odd.tables[log]))
        for log in log_names
    }
    for batch_id in range(3):
        for log, rows in shuffled_logs.items():
            (tmp_path / log).mkdir(exist_ok=True)
            pq.write_table(
                make_arrow_table(log, rows[batch_id::3] + rows[:4]),
                tmp_path / log / f"{batch_id}.parquet",
            )
        static_dfs = [
            getattr(Corpus.read(spark, odd.folder), name) for name in snapshot_tables
        ]
        stream_dfs = [read_inbox(spark, f"{tmp_path}/{log}", log) for log in log_names]
        table = build_table(*static_dfs, *stream_dfs, Output(spark, f"{tmp_path}/out"))
        table.catch_up()
        if batch_id == 1:
            delete_checkpoint_commit(tmp_path / "out", batch_id)
    assert_rows_equal(table.read(), odd.answers.of(job))


def test_late_runs_are_quarantined_once_across_replays(spark, odd, tmp_path):
    for n_batches in (2, 2, 1):
        counts_df = streams.stream_hourly_runs(
            spark, odd.folder, str(tmp_path), n_batches=n_batches
        )
    assert_rows_equal(counts_df, odd.answers.of("stream_hourly_runs"))
    assert_rows_equal(
        spark.read.parquet(f"{tmp_path}/stream_hourly_runs/late_runs.parquet").select(
            "run_id"
        ),
        [(3,), (4,)],
    )
    assert spark.conf.get("spark.sql.streaming.stateStore.providerClass", None) is None
