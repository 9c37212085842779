"""Jobs that replay a stored log into a live table, in micro-batches by arrival order, and return the final table.

Use them to backfill or test a live table. For long-running streams, see ``stubatlas.streaming``.
"""

from pyspark.sql import DataFrame, SparkSession

from stubatlas.plans.corpus import Corpus
from stubatlas.sources.tables import Output, read_table
from stubatlas.streaming import attempts, edits, runs
from stubatlas.streaming.inbox import Replay, replay_logs


def stream_run_results(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    n_batches: int = 3
) -> DataFrame:
    """Summarize incoming test runs and append them without duplicates."""
    output = Output(spark, output_dir).subfolder("stream_run_results")
    log = Replay(output, data_dir, "test_runs", n_batches)
    return replay_logs(runs.run_results(log.stream, output), log)


def stream_library_status(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    n_batches: int = 3
) -> DataFrame:
    """Maintain a table of each library's latest full-suite verdict."""
    output = Output(spark, output_dir).subfolder("stream_library_status")
    log = Replay(output, data_dir, "test_runs", n_batches)
    return replay_logs(runs.library_status(log.stream, output), log)


def stream_hourly_runs(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    n_batches: int = 3
) -> DataFrame:
    """Count runs and failures per workspace and hour, quarantining runs that arrive too late."""
    output = Output(spark, output_dir).subfolder("stream_hourly_runs")
    log = Replay(output, data_dir, "test_runs", n_batches)
    return replay_logs(runs.hourly_runs(log.stream, output), log)


def stream_stub_files(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    n_batches: int = 3
) -> DataFrame:
    """Maintain a table of the files that still have unimplemented functions as edits arrive."""
    output = Output(spark, output_dir).subfolder("stream_stub_files")
    log = Replay(output, data_dir, "file_edits", n_batches)
    return replay_logs(
        edits.stub_files(
            read_table(spark, data_dir, "source_files"), log.stream, output
        ),
        log,
    )


def stream_broken_edits(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    n_batches: int = 3
) -> DataFrame:
    """Emit an alert whenever an edit leaves a library's Python file unreadable or unparsable."""
    output = Output(spark, output_dir).subfolder("stream_broken_edits")
    log = Replay(output, data_dir, "file_edits", n_batches)
    return replay_logs(
        edits.broken_edits(Corpus.read(spark, data_dir).libraries, log.stream, output),
        log,
    )


def stream_retry_queue(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    n_batches: int = 3
) -> DataFrame:
    """Maintain a table of the files that need a retry or have exhausted both attempts."""
    output = Output(spark, output_dir).subfolder("stream_retry_queue")
    log = Replay(output, data_dir, "fill_attempts", n_batches)
    return replay_logs(attempts.retry_queue(log.stream, output), log)


def stream_attempt_checks(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    n_batches: int = 3
) -> DataFrame:
    """Join the attempt and run streams, matching each successful attempt to the suite runs in the following hour."""
    output = Output(spark, output_dir).subfolder("stream_attempt_checks")
    attempt_log, run_log = (
        Replay(output, data_dir, name, n_batches)
        for name in ("fill_attempts", "test_runs")
    )
    return replay_logs(
        attempts.attempt_checks(attempt_log.stream, run_log.stream, output),
        attempt_log,
        run_log,
    )
