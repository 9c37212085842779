"""Stored tables: schema validation, reruns, upserts, and recovery after an interruption."""

from contextlib import contextmanager
from itertools import count

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrameWriter

from stubatlas.jobs import JOBS
from stubatlas.plans import analysis, dependencies, graphs, incremental, ingestion, logs
from stubatlas.settings import Exclusions
from stubatlas.sources import keyed_table, storage
from stubatlas.sources.keyed_table import KeyedTable
from stubatlas.sources.tables import SchemaMismatch
from tests.brute_force.graphs import broken, find_cyclic_components
from tests.odd_rows import STUB_SOURCE, make_edit
from tests.support import assert_rows_equal, collect_rows, source_files


class SimulatedInterruption(Exception):
    pass


@contextmanager
def stopping_at_write(number: int, folder):
    """Interrupt a job during its nth write under ``folder``, leaving a partially written table."""
    original_write = DataFrameWriter.parquet
    write_counter = count(1)

    def write_or_interrupt(writer, location):
        if location.startswith(str(folder)) and next(write_counter) == number:
            (folder / location).mkdir(parents=True)
            (folder / location / "part-0.parquet").write_text(
                "made-up remains of an unfinished file"
            )
            raise SimulatedInterruption
        original_write(writer, location)

    with pytest.MonkeyPatch.context() as patch, pytest.raises(SimulatedInterruption):
        patch.setattr(DataFrameWriter, "parquet", write_or_interrupt)
        yield


def test_schema_mismatch_reports_all_differences(spark, tmp_path):
    pq.write_table(
        pa.table({"root_id": [1], "path": ["p"], "size": [1.5]}),
        tmp_path / "source_files.parquet",
    )
    with pytest.raises(
        SchemaMismatch, match="root_id is bigint.*is_dir is absent.*size is double"
    ):
        ingestion.validate_corpus(spark, str(tmp_path))


def test_validation_splits_rows_into_valid_and_quarantined(spark, odd, tmp_path):
    ingestion.validate_corpus(spark, odd.folder, str(tmp_path))
    valid_df, quarantine_df = (
        spark.read.parquet(f"{tmp_path}/{name}.parquet")
        for name in ("source_files", "quarantine")
    )
    assert_rows_equal(
        valid_df.union(quarantine_df.select(*valid_df.columns)),
        set(odd.tables["source_files"]),
    )
    assert ingestion.validate_corpus(spark, str(tmp_path)).isEmpty()


def test_job_does_not_overwrite_its_input(spark, odd, make_dataset):
    folder = make_dataset(source_files=odd.tables["source_files"]).folder
    with pytest.raises(ValueError, match="another output folder"):
        ingestion.validate_corpus(spark, folder, folder)
    assert spark.read.parquet(f"{folder}/source_files.parquet").count() == len(
        odd.tables["source_files"]
    )


def test_incremental_load_adds_only_new_runs(spark, odd, make_dataset, tmp_path):
    runs = odd.tables["test_runs"]
    for batch in (runs[:10], runs[5:], runs[5:]):
        results = logs.run_results(
            spark, make_dataset(test_runs=batch).folder, str(tmp_path)
        )
    assert_rows_equal(results, odd.answers.of("run_results"))


@pytest.mark.parametrize(("compact_after", "rewrite_at"), [(100, 0), (2, 0), (2, 100)])
def test_upsert_keeps_highest_version_and_retains_tombstones(
    spark, tmp_path, monkeypatch, compact_after, rewrite_at
):
    def make_df(*rows):
        return spark.createDataFrame(
            rows, "key string, version int, value string, is_delete boolean"
        )

    monkeypatch.setattr(keyed_table, "COMPACT_AFTER", compact_after)
    monkeypatch.setattr(keyed_table, "REWRITE_AT_SHARE", rewrite_at)
    table = KeyedTable(spark, str(tmp_path), ["key"], ["version"])
    table.create(
        lambda: make_df(
            ("a", None, "first", False),
            ("b", None, "first", False),
            ("c", None, "first", False),
        )
    )
    table.upsert("x", make_df(("a", 5, "new", False), ("b", 5, None, True)))
    table.upsert("y", make_df(("d", 1, "added", False)))
    table.upsert(
        "z",
        make_df(
            ("a", 4, "late", False),
            ("b", 4, "late", False),
            ("d", 1, "written last", False),
        ),
    )
    table.upsert("x", make_df(("c", 9, "a repeated name is ignored", False)))
    reopened = KeyedTable(spark, str(tmp_path), ["key"], ["version"])
    assert_rows_equal(
        reopened.read(),
        [("a", 5, "new"), ("c", None, "first"), ("d", 1, "written last")],
    )


def test_merging_edits_is_order_independent_and_idempotent(
    spark, odd, make_dataset, tmp_path
):
    edits = odd.tables["file_edits"]
    for batch in (edits[::2], edits[1::2], edits[:7]):
        folder = make_dataset(
            source_files=odd.tables["source_files"], file_edits=batch
        ).folder
        merged = incremental.merge_file_edits(spark, folder, str(tmp_path), n_batches=2)
    assert_rows_equal(merged, odd.answers.of("merge_file_edits"))


def test_incremental_report_refresh_matches_full_recomputation(
    spark, odd, make_dataset, tmp_path
):
    edits = odd.tables["file_edits"]
    for batch in (edits[:5], edits, edits):
        dataset = make_dataset(
            source_files=odd.tables["source_files"], file_edits=batch
        )
        changes = incremental.refresh_stub_report(spark, dataset.folder, str(tmp_path))
        assert_rows_equal(changes, dataset.answers.of("refresh_stub_report"))
    merged = make_dataset(
        source_files=[row[:5] for row in odd.answers.of("merge_file_edits")]
    )
    stored_report = KeyedTable(
        spark,
        f"{tmp_path}/current_stub_report",
        ["root_id", "library_path", "rel_path"],
    )
    assert_rows_equal(stored_report.read(), merged.answers.of("stub_report"))


@pytest.mark.parametrize(
    ("job", "n_stops"),
    [("merge_file_edits", 3), ("refresh_dependency_edges", 4), ("resume_work_plan", 1)],
)
def test_job_recovers_from_interruption_after_every_write(
    spark, odd, tmp_path, job, n_stops
):
    for _ in range(n_stops):
        with stopping_at_write(2, tmp_path):
            JOBS[job](spark, odd.folder, str(tmp_path))
    assert_rows_equal(JOBS[job](spark, odd.folder, str(tmp_path)), odd.answers.of(job))


def test_analysis_resumes_without_rerunning_completed_stages(spark, odd, tmp_path):
    for write_number in (4, 3, 4):
        with stopping_at_write(write_number, tmp_path):
            analysis.analyze_workspaces(spark, odd.folder, str(tmp_path))
    marker_mtimes = {
        marker: marker.stat().st_mtime_ns
        for marker in tmp_path.glob("*.parquet/_SUCCESS")
    }
    assert_rows_equal(
        analysis.analyze_workspaces(spark, odd.folder, str(tmp_path)),
        odd.answers.of("analyze_workspaces"),
    )
    assert len(marker_mtimes) == 8 and all(
        marker.stat().st_mtime_ns == mtime for marker, mtime in marker_mtimes.items()
    )


def make_small_library(root: str, module_name: str) -> list[tuple]:
    headers = {
        "l/tests/test_x.py": "def test_x(): pass\n",
        "l/a.py": "",
        f"l/{module_name}.py": "from .a import x\n",
    }
    return source_files(
        root, {path: header + STUB_SOURCE for path, header in headers.items()}
    )


@pytest.mark.parametrize(
    "job", ["merge_file_edits", "refresh_dependency_edges", "analyze_workspaces"]
)
def test_new_snapshot_replaces_stored_results(spark, make_dataset, tmp_path, job):
    for name in ("old", "new"):
        files = make_small_library("one", name) + make_small_library(name, name)
        dataset = make_dataset(
            source_files=files,
            tree_entries=[(*row[:3], row[3].encode()) for row in files],
            file_edits=[make_edit(1, 0, "l/a.py", None, is_delete=True)],
        )
        assert_rows_equal(
            JOBS[job](spark, dataset.folder, str(tmp_path)), dataset.answers.of(job)
        )


def test_changed_rules_replace_stored_plan_and_preserve_tests(
    spark, make_dataset, tmp_path
):
    for rules in ([], [(1, "standard", "glob", "test_*")]):
        dataset = make_dataset(
            source_files=make_small_library("one", "b"), exclusion_rules=rules
        )
        files = analysis.analyze_with_rules(spark, dataset.folder, str(tmp_path))
        assert_rows_equal(files, dataset.answers.of("analyze_with_rules"))
    exclusions = Exclusions(names=("a.py",))
    files = analysis.analyze_with_rules(
        spark, dataset.folder, str(tmp_path), stub_exclusions=exclusions
    )
    assert_rows_equal(
        files.select("path", "n_tests", "step"),
        [("l/tests/test_x.py", 1, None), ("l/b.py", 0, 1)],
    )
    assert_rows_equal(
        spark.read.parquet(f"{tmp_path}/stub_catalog.parquet").select("files"),
        [([("b.py", ["todo"])],)],
    )


def test_refresh_recomputes_only_roots_with_unapplied_edits(
    spark, make_dataset, tmp_path, monkeypatch
):
    def spy_dependency_edges(modules):
        recomputed_roots.append(
            {root for (root,) in collect_rows(modules.select("root_id"))}
        )
        return original_dependency_edges(modules)

    def make_dataset_with_edits(n_edits: int):
        edits = [
            make_edit(i, 0, "l/a.py", "from .b import x\n", root=root)
            for i, root in enumerate("pqr"[:n_edits])
        ]
        return make_dataset(
            source_files=[
                row for root in "pqrs" for row in make_small_library(root, "b")
            ],
            file_edits=edits,
        )

    original_dependency_edges = incremental.dependency_edges
    recomputed_roots = []
    monkeypatch.setattr(incremental, "dependency_edges", spy_dependency_edges)
    incremental.refresh_dependency_edges(
        spark, make_dataset_with_edits(1).folder, str(tmp_path)
    )
    with stopping_at_write(2, tmp_path):
        incremental.refresh_dependency_edges(
            spark, make_dataset_with_edits(2).folder, str(tmp_path)
        )
    for dataset in [make_dataset_with_edits(3)] * 2:
        changes = incremental.refresh_dependency_edges(
            spark, dataset.folder, str(tmp_path)
        )
        assert_rows_equal(changes, dataset.answers.of("refresh_dependency_edges"))
    assert recomputed_roots == [set("pqrs"), {"p"}, {"q"}, {"q", "r"}]


def test_keyed_table_does_not_relist_old_folders(spark, tmp_path, monkeypatch):
    table = KeyedTable(spark, str(tmp_path), ["id"])
    listed_folders = []
    original_child_names = storage.child_names
    table.create(lambda: spark.range(1))
    table.upsert("first", spark.range(2))
    monkeypatch.setattr(
        storage,
        "child_names",
        lambda _, folder: listed_folders.append(folder)
        or original_child_names(spark, folder),
    )
    table.upsert("second", spark.range(3))
    assert table.read().count() == 3 and listed_folders == [f"{tmp_path}/000000003"]


def test_side_output_tables_contain_expected_rows(spark, odd, tmp_path):
    def read_output(name: str):
        return spark.read.parquet(f"{tmp_path}/{name}.parquet")

    for job in (
        graphs.break_cycles,
        logs.attempt_outcomes,
        dependencies.dependency_order,
    ):
        job(spark, odd.folder, str(tmp_path))
    assert_rows_equal(
        read_output("kept_edges"),
        [row[:3] for row in odd.answers.of("break_cycles") if row[3] is None],
    )
    expected_failures = [
        (*row[:4], *row[6:])
        for row in odd.answers.of("attempt_outcomes")
        if row[4] == "failed"
    ]
    assert_rows_equal(read_output("failed_files"), expected_failures)
    sccs, (_, break_nodes) = find_cyclic_components(odd.answers.corpus.graph), broken(
        odd.answers.corpus.graph
    )
    expected_cycles = [
        (*file, scc[0][1], len(scc), break_nodes.get(file))
        for file, scc in sccs.items()
    ]
    assert_rows_equal(read_output("import_cycles"), expected_cycles)
    assert expected_failures and expected_cycles
