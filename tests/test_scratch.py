"""Scratch tables are written to the cluster's shared checkpoint directory, and cleanup removes nothing else."""

from pathlib import Path
from types import SimpleNamespace

import pytest

from stubatlas.sources import storage


def test_scratch_tables_use_checkpoint_dir_and_cleanup_preserves_other_files(spark):
    checkpoint_dir = Path(spark.conf.get("spark.checkpoint.dir"))
    (checkpoint_dir / "of another job").touch()
    files = [
        Path.from_uri(file) for file in storage.materialize(spark.range(5)).inputFiles()
    ]
    assert files and all(
        file.exists() and file.is_relative_to(checkpoint_dir) for file in files
    )
    storage.release_scratch(spark)
    assert (checkpoint_dir / "of another job").exists() and not any(
        file.exists() for file in files
    )


def test_cluster_without_checkpoint_dir_raises():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        storage.new_scratch_location(SimpleNamespace(conf={}, sparkContext=context))
