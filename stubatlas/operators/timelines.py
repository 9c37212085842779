"""Correlate test runs with edits and attempts by time.

A range join would pair every run of a busy library with every edit. Instead, runs and events are unioned into one
timeline per library, and each row looks up its preceding and following rows, which requires only one sort.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    collect_set,
    count,
    count_if,
    greatest,
    isnotnull,
    isnull,
    posexplode,
    sort_array,
    struct,
    when,
)

from stubatlas.frames import union_all
from stubatlas.keys import FILE_KEY, LIBRARY_KEY, TEST_KEY
from stubatlas.operators.discovery import explode_ancestor_paths
from stubatlas.operators.runs import (
    filter_single_test_runs,
    get_run_verdicts,
    filter_suite_runs,
)
from stubatlas.scaling.skew import lookup_join
from stubatlas.scaling.windows import (
    RunningAggregate,
    first_after,
    last_before,
    with_running_aggregates,
)

# Non-run events have a null run_id, so they sort before runs with the same timestamp.
_RUN_ORDER = ["started_at", "run_id"]


def _build_timeline(
    runs: DataFrame, events: DataFrame, **aggregates: RunningAggregate
) -> DataFrame:
    """Union runs with events (timestamped by ``at``) and add the running aggregates per library."""
    # Including the event columns in the sort key lets many events with the same timestamp be split across tasks.
    sort_columns = [*_RUN_ORDER, *events.drop(*LIBRARY_KEY, "at").columns]
    return with_running_aggregates(
        union_all([runs, events.withColumnRenamed("at", "started_at")]),
        LIBRARY_KEY,
        sort_columns,
        **aggregates
    )


def _map_edits_to_libraries(edits: DataFrame, runs: DataFrame) -> DataFrame:
    """Return one row per edit and enclosing library, limited to libraries that have runs."""
    edits_by_ancestor = explode_ancestor_paths(
        edits.select(*FILE_KEY, col("edited_at").alias("at")).distinct()
    )
    return lookup_join(
        edits_by_ancestor,
        runs.select(*LIBRARY_KEY).distinct(),
        LIBRARY_KEY,
        "left_semi",
    )


def flaky_tests(runs: DataFrame, edits: DataFrame) -> DataFrame:
    """Return tests whose verdict flipped between consecutive runs with no edit to their library in between."""
    conclusive_runs = filter_single_test_runs(runs).filter(col("exit_code").isin(0, 1))
    history = with_running_aggregates(
        get_run_verdicts(conclusive_runs),
        TEST_KEY,
        _RUN_ORDER,
        previous=last_before(struct("started_at", "passed")),
    )
    flips = history.filter(col("passed") != col("previous.passed"))
    edit_times = _map_edits_to_libraries(edits, conclusive_runs).drop("path").distinct()
    timeline = _build_timeline(
        flips,
        edit_times,
        last_edit=last_before(when(isnull("run_id"), col("started_at"))),
    )
    is_unexplained = isnull("last_edit") | (
        col("last_edit") <= col("previous.started_at")
    )
    flip_counts = (
        timeline.filter(isnotnull("run_id"))
        .groupBy(*TEST_KEY)
        .agg(
            count("*").alias("n_flips"), count_if(is_unexplained).alias("n_unexplained")
        )
    )
    run_counts = history.groupBy(*TEST_KEY).agg(count("*").alias("n_runs"))
    return run_counts.join(flip_counts.filter(col("n_unexplained") > 0), TEST_KEY)


def suite_regressions(runs: DataFrame, edits: DataFrame) -> DataFrame:
    """Return each streak of failing suite runs after a pass, with its first run, suspect edits and recovery time."""
    suite_runs = filter_suite_runs(runs)
    timeline = _build_timeline(
        get_run_verdicts(suite_runs),
        _map_edits_to_libraries(edits, suite_runs),
        good_run_id=last_before(when(col("passed"), col("run_id"))),
        follows_pass=last_before(col("passed")),
        precedes_pass=first_after(col("passed")),
        recovered_at=first_after(when(col("passed"), col("started_at"))),
    )
    is_failure = ~col("passed")
    is_suspect_edit = isnull("run_id") & col("follows_pass") & ~col("precedes_pass")
    regressions = timeline.filter(
        isnotnull("good_run_id") & (is_failure | is_suspect_edit)
    )
    regressions = regressions.groupBy(*LIBRARY_KEY, "good_run_id", "recovered_at").agg(
        F.min(when(is_failure, struct(*_RUN_ORDER))).alias("first"),
        sort_array(collect_set("path")).alias("suspects"),
        count("run_id").alias("n_failing_runs"),
    )
    return regressions.select(
        "first.run_id",
        *LIBRARY_KEY,
        "first.started_at",
        "good_run_id",
        "suspects",
        "n_failing_runs",
        "recovered_at"
    )


def attempt_effect(attempts: DataFrame, runs: DataFrame) -> DataFrame:
    """Classify each attempt by comparing the last suite run before its start with the first at or after its end."""
    bounds = array("started_at", greatest("started_at", "ended_at"))
    boundary_events = attempts.select(
        "attempt_id", *LIBRARY_KEY, posexplode(bounds).alias("bound", "at")
    ).distinct()
    run = when(isnotnull("run_id"), struct("run_id", "passed"))
    timeline = _build_timeline(
        get_run_verdicts(filter_suite_runs(runs)),
        boundary_events,
        before=last_before(run),
        after=first_after(run),
    )
    adjacent_runs = (
        timeline.filter(isnotnull("attempt_id"))
        .groupBy("attempt_id", *LIBRARY_KEY)
        .agg(
            F.max(when(col("bound") == 0, col("before"))).alias("before"),
            F.max(when(col("bound") == 1, col("after"))).alias("after"),
        )
    )
    effect = (
        when(isnull("before") | isnull("after"), "unknown")
        .when(col("before.passed") & col("after.passed"), "still_passing")
        .when(col("before.passed"), "broke")
        .when(col("after.passed"), "fixed")
        .otherwise("still_failing")
    )
    run_ids = col("before.run_id").alias("before_run_id"), col("after.run_id").alias(
        "after_run_id"
    )
    return adjacent_runs.select(
        "attempt_id", *LIBRARY_KEY, *run_ids, effect.alias("effect")
    )
