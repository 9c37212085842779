"""Test that failure logs share a cluster if and only if they were generated from the same cause."""

import random
import string

import pytest

from stubatlas.plans import logs
from tests.brute_force.common import group_by
from tests.odd_rows import make_attempt, run
from tests.support import collect_rows

# Synthetic message templates; {n} is a random number and {w} a random word.
ATTEMPT_CAUSES = [
    "quota of {n} spent, wait {n} s",
    "lost the {w} connection",
    "crash in {w}\n  at line {n}",
    "",
]
RUN_CAUSES = [
    "KeyError: '{w}'",
    "NotImplementedError: {w} {w}",
    "TypeError: {w} is not callable",
    "assert {n} == 0",
]


def test_clusters_match_ground_truth_causes(spark, make_dataset, tmp_path):
    rng = random.Random(2)

    def render(template: str) -> str:
        return template.format(
            n=rng.randrange(500), w="".join(rng.choices(string.ascii_lowercase, k=6))
        )

    attempts = [
        make_attempt(n, 0, 1, log=render("reading {w}.py\n" + ATTEMPT_CAUSES[n % 4]))
        for n in range(80)
    ]
    attempts += [
        make_attempt(n, 0, 0, log=render("reading {w}.py\ndone"))
        for n in range(80, 100)
    ]
    runs = [
        run(
            n,
            0,
            1,
            render(
                ".F [100%]\nFAILED t.py::test_{w} - "
                + RUN_CAUSES[n % 4]
                + "\n1 failed in {n}s"
            ),
        )
        for n in range(80)
    ]
    folder = make_dataset(fill_attempts=attempts * 2, test_runs=runs).folder
    actual = collect_rows(
        logs.cluster_failure_logs(spark, folder, str(tmp_path)).select(
            "cluster_id", "source", "log_id", "cluster_size"
        )
    )
    clusters = [
        {(source, log_id % 4, size) for _, source, log_id, size in rows}
        for rows in group_by(actual, lambda row: row[0]).values()
    ]
    assert sorted(map(list, clusters)) == [
        [(source, cause, 20)] for source in ("attempt", "run") for cause in range(4)
    ]
    causes = {
        cause
        for (cause,) in collect_rows(
            spark.read.parquet(f"{tmp_path}/failure_causes.parquet").select("cause")
        )
    }
    assert {
        "lost the <*> connection",
        "crash in <*>",
        "NotImplementedError",
        "no message, exit code 1",
    } <= causes


@pytest.mark.parametrize("tables", ["odd", "sample", "empty"])
def test_each_failed_log_has_one_cluster_and_cluster_count_is_bounded(
    spark, request, tables
):
    dataset = request.getfixturevalue(tables)
    rows_by_source = {
        "attempt": dataset.tables["fill_attempts"],
        "run": dataset.tables["test_runs"],
    }
    failed_keys = {
        (source, row[0])
        for source, rows in rows_by_source.items()
        for row in rows
        if row.exit_code != 0
    }
    actual = collect_rows(
        logs.cluster_failure_logs(spark, dataset.folder).select(
            "source", "log_id", "cluster_id"
        )
    )
    assert sorted(row[:2] for row in actual) == sorted(failed_keys)
    assert len({row[2] for row in actual}) <= 30


def test_tracebacks_are_clustered_by_exception_not_header(spark, make_dataset):
    exception_lines = ["KeyError: 'a'", "KeyError: 'b'", "net.TimeoutError"]
    attempts = [
        make_attempt(n, 0, 1, log=f"Traceback (most recent call last):\n{text}")
        for n, text in enumerate(exception_lines)
    ]
    clusters_df = logs.cluster_failure_logs(
        spark, make_dataset(fill_attempts=attempts).folder
    )
    assert dict(collect_rows(clusters_df.select("cause", "cluster_size"))) == {
        "KeyError: <*>": 2,
        "net.TimeoutError": 1,
    }


def test_killed_attempt_is_labelled_by_signal_unless_log_has_error(spark, make_dataset):
    attempts = [
        make_attempt(1, 0, -9, log="working on a.py"),
        make_attempt(2, 0, -9, log="MemoryError"),
        make_attempt(3, 0, -15),
    ]
    causes_df = logs.cluster_failure_logs(
        spark, make_dataset(fill_attempts=attempts).folder
    ).select("log_id", "cause")
    assert dict(collect_rows(causes_df)) == {
        1: "killed by signal 9",
        2: "MemoryError",
        3: "killed by signal 15",
    }
