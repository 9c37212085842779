"""Jobs reuse stored parse results instead of reparsing the corpus, and produce the same output."""

from pathlib import Path

import pytest

from stubatlas.jobs import JOBS
from stubatlas.plans import catalogs, corpus
from tests import odd_rows
from tests.support import assert_rows_equal, source_files, write_tables


@pytest.fixture(scope="module")
def parsed_folder(spark, tmp_path_factory) -> str:
    folder = write_tables(tmp_path_factory.mktemp("parsed"), **odd_rows.TABLES)
    catalogs.source_facts(spark, folder, folder)
    return folder


@pytest.mark.parametrize(
    "job",
    [
        "stub_report",
        "test_report",
        "placeholder_functions",
        "inherited_testcases",
        "stub_test_mentions",
        "library_progress",
        "missed_dependencies",
        "blocked_functions",
        "work_plan",
        "file_errors",
        "source_facts",
    ],
)
def test_jobs_reuse_stored_parse_results(spark, odd, parsed_folder, monkeypatch, job):
    monkeypatch.delattr(corpus, "parse_sources")
    assert_rows_equal(JOBS[job](spark, parsed_folder), odd.answers.of(job))


def test_stale_parse_results_are_ignored(spark, tmp_path: Path):
    folder = write_tables(
        tmp_path, source_files=source_files("r", {"a.py": odd_rows.STUB_SOURCE})
    )
    catalogs.parse_corpus(spark, folder, folder)
    write_tables(
        tmp_path,
        source_files=source_files(
            "r", {"a.py": odd_rows.STUB_SOURCE.replace("todo", "anew")}
        ),
    )
    assert_rows_equal(
        catalogs.stub_functions(spark, folder).select("function"), [("anew",)]
    )
