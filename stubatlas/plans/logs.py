"""Jobs that process the test run, fill attempt and file edit logs."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from stubatlas.operators import attempts, edits, failure_causes, runs, suites, timelines
from stubatlas.plans.corpus import Corpus
from stubatlas.scaling.skew import lookup_join
from stubatlas.settings import Exclusions
from stubatlas.sources.tables import Output, read_table, read_tables


def run_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the summary line of each test run."""
    return (
        runs.parse_run_results(read_table(spark, data_dir, "test_runs"))
        .select("run_id", "summary")
        .distinct()
    )


def run_verdict(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return whether each test run passed, based only on its exit code."""
    return runs.get_run_verdicts(read_table(spark, data_dir, "test_runs"))


def run_results(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Insert each run's summary line and verdict into the results table, skipping existing run IDs."""
    results = runs.run_results(read_table(spark, data_dir, "test_runs"))
    return Output(spark, output_dir).add_missing("run_results", results, ["run_id"])


def run_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse each run's summary into passed, failed, skipped, warning and error counts and a duration in seconds."""
    return runs.parse_run_counts(read_table(spark, data_dir, "test_runs"))


def approx_run_seconds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate typical and worst-case test durations per workspace using approximate quantiles."""
    return runs.approx_run_seconds(read_table(spark, data_dir, "test_runs"))


def suite_evaluation(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    exclusions: Exclusions = Exclusions()
) -> DataFrame:
    """Write the final evaluation: every library with the summary and verdict of its latest full-suite run."""
    libraries = Corpus.read(spark, data_dir, exclusions).libraries
    evaluation = runs.suite_evaluation(
        libraries, read_table(spark, data_dir, "test_runs")
    )
    return Output(spark, output_dir).write("suite_evaluation", evaluation)


def suite_daily_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute daily suite results per library, with a rolling seven-day pass rate."""
    return runs.compute_suite_daily_trend(read_table(spark, data_dir, "test_runs"))


def suite_failures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize the failing tests in suite output, counting the failures caused by unimplemented functions."""
    return runs.summarize_suite_failures(read_table(spark, data_dir, "test_runs"))


def test_last_status(
    spark: SparkSession, data_dir: str, *, exclusions: Exclusions = Exclusions()
) -> DataFrame:
    """Return each test's latest verdict, including cataloged tests that never ran and runs of uncataloged tests."""
    cataloged_tests = suites.flatten_tests(
        Corpus.read(spark, data_dir, exclusions).collected_tests()
    )
    return runs.get_latest_test_status(
        cataloged_tests, read_table(spark, data_dir, "test_runs")
    )


def flaky_tests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find tests whose verdict changed without any edit to their library."""
    return timelines.flaky_tests(
        *read_tables(spark, data_dir, "test_runs", "file_edits")
    )


def suite_regressions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each suite's pass-to-fail transitions, with the files edited just before and the time of recovery."""
    return timelines.suite_regressions(
        *read_tables(spark, data_dir, "test_runs", "file_edits")
    )


def attempt_outcomes(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write each attempted file's outcome (done, failed or pending retry) and a table of files that failed twice."""
    output = Output(spark, output_dir)
    outcomes = output.write(
        "attempt_outcomes",
        attempts.attempt_outcomes(read_table(spark, data_dir, "fill_attempts")),
    )
    output.write(
        "failed_files",
        outcomes.filter(col("outcome") == "failed").drop("outcome", "attempts_used"),
    )
    return outcomes


def attempt_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate each attempt that reported success against the resulting file."""
    return attempts.audit_attempts(
        *read_tables(spark, data_dir, "fill_attempts", "file_edits")
    )


def attempt_effect(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the library's suite verdict before and after each attempt."""
    return timelines.attempt_effect(
        *read_tables(spark, data_dir, "fill_attempts", "test_runs")
    )


def stub_lifetimes(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write each stub's history: when it was introduced, and when and how it was removed."""
    events = edits.build_stub_events(
        *read_tables(spark, data_dir, "source_files", "file_edits")
    )
    return Output(spark, output_dir).write(
        "stub_lifetimes", edits.stub_lifetimes(events)
    )


def stub_burndown(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count added, removed and remaining stubs per workspace and day."""
    source_files, file_edits = read_tables(
        spark, data_dir, "source_files", "file_edits"
    )
    return edits.compute_stub_burndown(
        edits.build_stub_events(source_files, file_edits), file_edits
    )


def cluster_failure_logs(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Cluster and write failed attempts and test runs, returning each with its likely cause and cluster size.

    The ``failure_causes`` table has one row per cluster, including an example.
    """
    logs = failure_causes.union_logs(
        *read_tables(spark, data_dir, "fill_attempts", "test_runs")
    )
    output = Output(spark, output_dir)
    clustered_logs = output.write("failure_logs", failure_causes.cluster_failures(logs))
    causes = output.write(
        "failure_causes", failure_causes.summarize_clusters(clustered_logs)
    )
    cluster_sizes = causes.select("cluster_id", col("n_logs").alias("cluster_size"))
    return lookup_join(clustered_logs, cluster_sizes, ["cluster_id"]).select(
        *clustered_logs.columns, "cluster_size"
    )
