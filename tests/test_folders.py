"""Test reading and writing folders on the local filesystem."""

import hashlib
import os
from dataclasses import replace

import pytest

from stubatlas.plans import ingestion, rewriting
from stubatlas.settings import ScanScope
from stubatlas.sources.folders import Listing, resolve_mounted_path, write_folders
from tests.odd_rows import RISKY_IMPORTS, STUB_SOURCE, TENSOR_USAGE_SOURCE
from tests.support import (
    make_arrow_table,
    assert_rows_equal,
    collect_rows,
    source_files,
)


def entries(spark, rows):
    return spark.createDataFrame(make_arrow_table("tree_entries", rows))


def test_round_trip_preserves_hidden_and_empty_entries(spark, tmp_path):
    rows = [
        ("r", "_lib", True, None),
        ("r", "_lib/tests", True, None),
        ("r", "_lib/__init__.py", False, b""),
        ("r", ".a b%20[1]*é", False, b"\xff\r\n"),
        ("../r", "x", False, b"x"),
    ]
    for _ in range(2):
        write_folders(entries(spark, rows), f"{tmp_path}/out")
    checksums_df = (
        Listing.of(spark, f"file:{tmp_path}/out")
        .with_original_ids(entries(spark, rows))
        .checksums()
    )
    expected_checksums = [
        (
            (None, None)
            if content is None
            else (len(content), hashlib.sha256(content).hexdigest())
        )
        for *_, content in rows
    ]
    assert_rows_equal(
        checksums_df,
        [
            (*row[:3], *size_and_hash, None)
            for row, size_and_hash in zip(rows, expected_checksums)
        ],
    )
    assert sorted(os.listdir(tmp_path)) == ["out", "out.staging"] and not os.listdir(
        tmp_path / "out.staging"
    )


def test_special_files_get_read_error_and_symlinks_cannot_escape_workspace(
    spark, tmp_path
):
    root = tmp_path / "trees" / "r"
    root.mkdir(parents=True)
    (tmp_path / "trees" / "loose.txt").write_text("belongs to no workspace")
    (root / "real.py").write_text("x = 1")
    (root / "alias.py").symlink_to("real.py")
    (root / "escape.py").symlink_to("../loose.txt")
    (root / "loop").symlink_to(".")
    os.mkfifo(root / "pipe.py")
    with open(os.fsencode(root) + b"/latin\xe9.py", "w") as file:
        file.write("y = 2")
    assert_rows_equal(
        ingestion.ingest_folders(spark, f"{tmp_path}/trees"),
        [
            ("r", "real.py", False, "x = 1", None),
            ("r", "alias.py", False, "x = 1", None),
            ("r", "latin�.py", False, "y = 2", None),
            ("r", "escape.py", False, None, "why"),
            ("r", "pipe.py", False, None, "why"),
            ("r", "loop", True, None, None),
        ],
    )


@pytest.mark.parametrize("path", ["../../elsewhere/x.py", "link/x.py"])
def test_write_rejects_paths_outside_target(spark, tmp_path, path):
    (tmp_path / "elsewhere").mkdir()
    (tmp_path / "out" / "r").mkdir(parents=True)
    (tmp_path / "out" / "r" / "link").symlink_to(tmp_path / "elsewhere")
    with pytest.raises(Exception, match="refusing to write"):
        write_folders(entries(spark, [("r", path, False, b"")]), f"{tmp_path}/out")
    assert not os.listdir(tmp_path / "elsewhere")


def test_scan_scope_filters_workspaces_and_skips_directories(spark, tmp_path):
    for path in ("mine/.git/objects/x", "mine/a.py", "other/b.py"):
        (tmp_path / path).parent.mkdir(parents=True, exist_ok=True)
        (tmp_path / path).touch()
    entries_df = Listing.of(
        spark, str(tmp_path), ScanScope(workspaces=("mine",), skip_dirs=(".git",))
    ).entries()
    assert_rows_equal(
        entries_df.select("root_id", "path"), [("mine", ".git"), ("mine", "a.py")]
    )


def test_file_over_spark_size_limit_is_listed_and_hashed_but_text_is_not_loaded(
    spark, tmp_path
):
    (tmp_path / "r").mkdir()
    with open(tmp_path / "r" / "sparse.py", "wb") as file:
        file.truncate(2**31)
    listing = Listing.of(spark, str(tmp_path))
    assert (
        "MapInArrow"
        not in listing.entries()._jdf.queryExecution().executedPlan().toString()
    )
    assert_rows_equal(listing.entries(), [("r", "sparse.py", False, 2**31)])
    assert_rows_equal(
        listing.checksums().selectExpr("length(sha256)", "read_error"), [(64, None)]
    )
    assert "2 GiB" in listing.texts().first().read_error


def test_directory_listing_failure_is_recorded(spark, tmp_path, monkeypatch):
    (tmp_path / "trees" / "r").mkdir(parents=True)
    with monkeypatch.context() as patch:
        # Create one level at a time with relative paths so that the full path can exceed PATH_MAX.
        patch.chdir(tmp_path / "trees" / "r")
        for _ in range(20):
            os.mkdir("d" * 250)
            os.chdir("d" * 250)
    ingested_rows = collect_rows(
        ingestion.ingest_folders(spark, f"{tmp_path}/trees", f"{tmp_path}/out").select(
            "root_id", "path"
        )
    )
    assert_rows_equal(
        spark.read.parquet(f"{tmp_path}/out/unlisted_folders.parquet"),
        [(*max(ingested_rows), "File name too long")],
    )


def test_job_fails_when_executors_do_not_share_mount(spark, tmp_path):
    (tmp_path / "r").mkdir()
    (tmp_path / "r" / "a.py").touch()
    listing = Listing.of(spark, str(tmp_path))
    unshared_listing = replace(
        listing,
        mount=listing.mount._replace(
            witness=os.fsencode(tmp_path / "only on one machine")
        ),
    )
    with pytest.raises(Exception, match="does not share the folder"):
        unshared_listing.texts().collect()


def test_folders_require_mounted_filesystem(spark):
    with pytest.raises(ValueError, match="mounted"):
        resolve_mounted_path(spark, "hdfs://cluster/trees")


def test_rerun_overwrites_corpus_and_quarantines_unsafe_entries(
    spark, make_dataset, tmp_path
):
    output_dir = f"{tmp_path}/env"
    first_upload = make_dataset(tree_entries=[("r", "old.py", False, b"")])
    second_upload = make_dataset(
        tree_entries=[
            ("r", "a", False, b""),
            ("r", "a/new.py", False, b""),
            ("r", "../x", False, b""),
        ]
    )
    for upload in (first_upload, second_upload, second_upload):
        corpus_df = ingestion.ingest_source_trees(spark, upload.folder, output_dir)
    assert_rows_equal(
        corpus_df.select("path", "is_dir"), [("a", True), ("a/new.py", False)]
    )
    quarantine_df = spark.read.parquet(f"{output_dir}/quarantine.parquet").select(
        "path", "problems"
    )
    assert_rows_equal(
        quarantine_df, [("a", ["file_is_folder"]), ("../x", ["bad_path"])]
    )


def test_write_rewritten_files_is_idempotent(spark, odd, tmp_path):
    first_run_rows = collect_rows(
        rewriting.write_rewritten_files(spark, odd.folder, str(tmp_path))
    )
    (tmp_path / "overlay" / "one" / "a" / "pkg" / "function.py").write_text("cut sho")
    assert_rows_equal(
        rewriting.write_rewritten_files(spark, odd.folder, str(tmp_path)),
        first_run_rows,
    )
    skipped_df = spark.read.parquet(f"{tmp_path}/skipped_files.parquet").select("path")
    assert_rows_equal(skipped_df, [("a/../up.py",), ("a/clash.py",)])


def test_rerun_removes_stale_overlay_files(spark, make_dataset, tmp_path):
    for path in ("l/old.py", "l/new.py"):
        corpus = make_dataset(
            source_files=source_files(
                "r",
                {
                    "l/tests/x": "",
                    path: RISKY_IMPORTS + TENSOR_USAGE_SOURCE + STUB_SOURCE,
                },
            )
        )
        assert_rows_equal(
            rewriting.write_rewritten_files(spark, corpus.folder, str(tmp_path)).select(
                "path"
            ),
            [(path,)],
        )
    assert os.listdir(tmp_path / "overlay" / "r" / "l") == ["new.py"]
