"""Live tables over a stream of test runs."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, isnull, unix_micros, when

from stubatlas.functions.instants import MICROS_PER_HOUR, truncate_to_utc_hour
from stubatlas.functions.run_output import succeeded
from stubatlas.keys import LIBRARY_KEY, TEST_KEY
from stubatlas.operators.runs import parse_run_results, latest_run, filter_suite_runs
from stubatlas.sources.tables import Output
from stubatlas.streaming.live import LiveTable, append_to, upsert_aggregate

# Runs logged more than this long after they start are routed to late_runs instead of being counted.
LATENESS_THRESHOLD_HOURS = 2


def run_results(runs: DataFrame, output: Output) -> LiveTable:
    """Append each run's summary and outcome, deduplicated by run_id."""
    return append_to(
        parse_run_results(runs).dropDuplicates(["run_id"]), output, "live_run_results"
    )


def library_status(runs: DataFrame, output: Output) -> LiveTable:
    """Track each library's latest suite run and last pass. Max ignores duplicates and order, so needs no dedup state."""
    status = (
        parse_run_results(filter_suite_runs(runs))
        .groupBy(*LIBRARY_KEY)
        .agg(
            latest_run("summary", "passed").alias("run"),
            F.max(when(col("passed"), col("started_at"))).alias("last_passed_at"),
        )
    )
    status = status.select(
        *LIBRARY_KEY,
        "run.run_id",
        "run.started_at",
        "run.summary",
        "run.passed",
        "last_passed_at"
    )
    return upsert_aggregate(status, LIBRARY_KEY, output, "library_status")


def hourly_runs(runs: DataFrame, output: Output) -> LiveTable:
    """Count runs per root and UTC hour, and append the late ones to ``late_runs``.

    Lateness is computed from each row's timestamps rather than a watermark, so it is independent of batch boundaries.
    """
    is_late = (
        unix_micros("logged_at") - unix_micros("started_at")
        > LATENESS_THRESHOLD_HOURS * MICROS_PER_HOUR
    )
    run_metadata = runs.select(
        "run_id", *TEST_KEY, "exit_code", "started_at", "logged_at"
    )
    on_time, late = (
        run_metadata.filter(condition).dropDuplicates(["run_id"])
        for condition in (~is_late, is_late)
    )
    hourly_counts = on_time.groupBy(
        "root_id", truncate_to_utc_hour("started_at").alias("hour_start")
    ).agg(
        count("*").alias("n_runs"),
        count_if(succeeded("exit_code")).alias("n_passed"),
        count_if(~succeeded("exit_code")).alias("n_failed"),
        count_if(isnull("exit_code")).alias("n_not_started"),
    )
    table = upsert_aggregate(
        hourly_counts, ["root_id", "hour_start"], output, "hourly_runs"
    )
    return LiveTable(
        output.spark,
        table.writers + append_to(late, output, "late_runs").writers,
        table.read,
    )
