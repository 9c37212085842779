"""Jobs with an exact expected result match the brute-force reference on realistic data and hand-written edge cases."""

import pytest

from stubatlas.jobs import JOBS
from tests.brute_force import has_answer
from tests.support import assert_rows_equal

EXACT_JOBS = [name for name in JOBS if has_answer(name)]


@pytest.mark.parametrize("job", EXACT_JOBS)
@pytest.mark.parametrize("tables", ["odd", "sample", "empty"])
def test_job_matches_brute_force(job_results, request, tables, job):
    assert_rows_equal(
        job_results(tables, job), request.getfixturevalue(tables).answers.of(job)
    )


def test_only_jobs_with_dedicated_tests_are_excluded():
    assert set(JOBS) - set(EXACT_JOBS) == {
        "analyze_folders",
        "ingest_folders",
        "minimal_cycle_cuts",
        "untangle_import_cycles",
        "cluster_failure_logs",
        "approx_dependents",
        "approx_distinct_names",
        "approx_run_seconds",
        "predict_attempt_failure",
        "predict_test_failure",
    }
