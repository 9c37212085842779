"""Metrics from captured test runs. Run output is reduced to a few parsed values before any shuffle."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    col,
    count,
    count_if,
    inline,
    isnotnull,
    isnull,
    lit,
    percentile_approx,
    struct,
    unix_date,
    when,
)

from stubatlas.functions.definitions import STUB_EXCEPTION
from stubatlas.functions.instants import to_utc_date
from stubatlas.functions.run_output import (
    parse_failures,
    succeeded,
    parse_summary_count,
    extract_summary_line,
    parse_summary_seconds,
    strip_test_parameters,
)
from stubatlas.keys import LIBRARY_KEY, TEST_KEY
from stubatlas.scaling.skew import lookup_join

# Maps each count column to the keyword that follows its value in the summary line.
SUMMARY_COUNT_KEYWORDS = {
    "n_passed": "passed",
    "n_failed": "failed",
    "n_skipped": "skipped",
    "n_xfailed": "xfailed",
    "n_warnings": "warning",
    "n_errors": "error",
}
DURATION_QUANTILES = {"p50": 0.5, "p90": 0.9, "p99": 0.99}


def parse_run_results(runs: DataFrame) -> DataFrame:
    """Extract each row's summary line and verdict. Does not deduplicate, so it also works on streaming input."""
    summary = extract_summary_line("stdout", "stderr").alias("summary")
    passed = succeeded("exit_code").alias("passed")
    return runs.select("run_id", *TEST_KEY, "started_at", summary, passed)


def run_results(runs: DataFrame) -> DataFrame:
    return parse_run_results(runs).distinct()


def get_run_verdicts(runs: DataFrame) -> DataFrame:
    """Return distinct runs with their ``passed`` flag, without reading the captured output."""
    return parse_run_results(runs).drop("summary").distinct()


def filter_suite_runs(runs: DataFrame) -> DataFrame:
    return runs.filter(isnull("test_id"))


def filter_single_test_runs(runs: DataFrame) -> DataFrame:
    return runs.filter(isnotnull("test_id"))


def latest_run(*columns: str) -> Column:
    """Aggregate a group to its latest run by ``started_at``, then ``run_id``, as a struct of both and ``columns``."""
    return F.max(struct("started_at", "run_id", *columns))


def parse_run_counts(runs: DataFrame) -> DataFrame:
    """Parse the counts and duration from each run's summary line. All are null if the line is missing."""
    summary = col("summary")
    counts = [
        parse_summary_count(summary, keyword).alias(name)
        for name, keyword in SUMMARY_COUNT_KEYWORDS.items()
    ]
    summaries = parse_run_results(runs).select("run_id", "summary").distinct()
    return summaries.select(
        "run_id", *counts, parse_summary_seconds(summary).alias("seconds")
    )


def approx_run_seconds(runs: DataFrame) -> DataFrame:
    """Estimate quantiles of reported durations per root and scope (suite or single test) using mergeable sketches."""
    scope = when(isnull("test_id"), "suite").otherwise("single").alias("scope")
    durations = parse_run_results(runs).select(
        "run_id",
        "root_id",
        scope,
        parse_summary_seconds(col("summary")).alias("seconds"),
    )
    estimates = percentile_approx("seconds", list(DURATION_QUANTILES.values()))
    quantiles = [
        estimates[index].alias(name) for index, name in enumerate(DURATION_QUANTILES)
    ]
    stats = (
        durations.distinct()
        .groupBy("root_id", "scope")
        .agg(count("seconds").alias("n_runs"), *quantiles)
    )
    return stats.filter(col("n_runs") > 0)


def suite_evaluation(libraries: DataFrame, runs: DataFrame) -> DataFrame:
    """Return every library with the summary and verdict of its latest suite run, or ``not_run`` if it has none."""
    runs_by_library = run_results(filter_suite_runs(runs)).groupBy(*LIBRARY_KEY)
    latest_runs = runs_by_library.agg(
        count("*").alias("n_runs"), latest_run("summary", "passed").alias("run")
    )
    return (
        libraries.join(latest_runs, LIBRARY_KEY, "left")
        .fillna({"n_runs": 0})
        .withColumn("verdict", _verdict_label(col("run.passed"), "not_run"))
        .select(
            *LIBRARY_KEY,
            "library",
            "n_runs",
            "run.run_id",
            "run.started_at",
            "run.summary",
            "verdict"
        )
    )


def _verdict_label(passed: Column, null_label: str) -> Column:
    return when(passed, "passed").when(~passed, "failed").otherwise(null_label)


def compute_suite_daily_trend(runs: DataFrame) -> DataFrame:
    """Aggregate suite results per library and UTC day, with a rolling 7-day pass rate ending on that day."""
    daily_stats = (
        get_run_verdicts(filter_suite_runs(runs))
        .groupBy(*LIBRARY_KEY, to_utc_date("started_at").alias("day"))
        .agg(
            count("*").alias("n_runs"),
            count_if("passed").alias("n_passed"),
            latest_run("passed")["passed"].alias("last_passed"),
        )
    )
    window_7d = (
        Window.partitionBy(*LIBRARY_KEY).orderBy(unix_date("day")).rangeBetween(-6, 0)
    )
    return daily_stats.withColumn(
        "pass_rate_7d",
        F.sum("n_passed").over(window_7d) / F.sum("n_runs").over(window_7d),
    )


def get_latest_test_status(catalog: DataFrame, runs: DataFrame) -> DataFrame:
    """Return the latest verdict for every cataloged or individually run test, ignoring test parameters."""
    test_runs = get_run_verdicts(filter_single_test_runs(runs)).withColumn(
        "test_id", strip_test_parameters("test_id")
    )
    history = test_runs.groupBy(*TEST_KEY).agg(
        count("*").alias("n_runs"),
        count_if(~col("passed")).alias("n_failed"),
        latest_run("passed").alias("run"),
    )
    cataloged_tests = (
        catalog.select(*TEST_KEY).distinct().withColumn("in_catalog", lit(True))
    )
    tests = cataloged_tests.join(history, TEST_KEY, "full").fillna(
        {"in_catalog": False, "n_runs": 0, "n_failed": 0}
    )
    status_columns = {
        "last_run_id": col("run.run_id"),
        "status": _verdict_label(col("run.passed"), "never_run"),
    }
    return tests.withColumns(status_columns).drop("run")


def summarize_suite_failures(runs: DataFrame) -> DataFrame:
    """Summarize failures in suite output per library and test: total count, stub-caused count, first and last time."""
    suite_runs = filter_suite_runs(runs)
    failures = suite_runs.select(
        *LIBRARY_KEY, "run_id", "started_at", inline(parse_failures("stdout"))
    )
    failures_per_run = failures.groupBy(
        *LIBRARY_KEY, "failed_test", "run_id", "started_at"
    ).agg(bool_or(col("reason").startswith(STUB_EXCEPTION)).alias("by_stub"))
    test_stats = failures_per_run.groupBy(*LIBRARY_KEY, "failed_test").agg(
        count("*").alias("n_runs"),
        count_if("by_stub").alias("n_stub_runs"),
        F.min("started_at").alias("first_failed_at"),
        latest_run().alias("last_failure"),
    )
    latest_runs = suite_runs.groupBy(*LIBRARY_KEY).agg(latest_run().alias("last_run"))
    recency_columns = {
        "last_failed_at": col("last_failure.started_at"),
        "in_latest_run": col("last_failure") == col("last_run"),
    }
    return (
        lookup_join(test_stats, latest_runs, LIBRARY_KEY)
        .withColumns(recency_columns)
        .drop("last_failure", "last_run")
    )
