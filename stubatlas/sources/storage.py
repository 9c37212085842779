"""Scratch space on the cluster's shared storage, and Hadoop file system helpers."""

import tempfile
import uuid

from pyspark.sql import DataFrame, DataFrameWriter, SparkSession

# Makes the scratch directory unique to this process, so it never contains another process's files.
_PROCESS_TOKEN = uuid.uuid4().hex


def _resolve_hadoop_path(spark: SparkSession, location: str):
    path = spark._jvm.org.apache.hadoop.fs.Path(location)
    return path.getFileSystem(spark._jsc.hadoopConfiguration()), path


def exists(spark: SparkSession, location: str) -> bool:
    file_system, path = _resolve_hadoop_path(spark, location)
    return file_system.exists(path)


def create_writer_with_success_marker(
    rows: DataFrame, mode: str = "error"
) -> DataFrameWriter:
    """Return a writer that emits the ``_SUCCESS`` marker for ``is_complete``, even if the cluster disables it."""
    return rows.write.mode(mode).option(
        "mapreduce.fileoutputcommitter.marksuccessfuljobs", True
    )


def is_complete(spark: SparkSession, location: str) -> bool:
    """Return whether a Spark write to ``location`` completed successfully."""
    return exists(spark, f"{location}/_SUCCESS")


def child_names(spark: SparkSession, location: str) -> list[str]:
    """Return the sorted entry names in a directory, or an empty list if it does not exist."""
    file_system, path = _resolve_hadoop_path(spark, location)
    if not file_system.exists(path):
        return []
    return sorted(status.getPath().getName() for status in file_system.listStatus(path))


def make_folder(spark: SparkSession, location: str) -> None:
    file_system, path = _resolve_hadoop_path(spark, location)
    file_system.mkdirs(path)


def move_folder(spark: SparkSession, source: str, target: str) -> None:
    """Rename a directory within one file system."""
    file_system, source_path = _resolve_hadoop_path(spark, source)
    _, target_path = _resolve_hadoop_path(spark, target)
    file_system.mkdirs(target_path.getParent())
    if not file_system.rename(source_path, target_path):
        raise OSError(f"could not move {source} to {target}")


def get_size_bytes(spark: SparkSession, location: str) -> int:
    file_system, path = _resolve_hadoop_path(spark, location)
    return file_system.getContentSummary(path).getLength()


def estimate_input_bytes(rows: DataFrame) -> int:
    """Estimate the stored size of the source tables of ``rows``. An input of unknown size is treated as very large."""
    leaves = rows._jdf.queryExecution().analyzed().collectLeaves()
    return sum(
        int(str(leaves.apply(index).stats().sizeInBytes()))
        for index in range(leaves.size())
    )


def qualify_location(spark: SparkSession, location: str) -> str:
    """Return the fully qualified location, including the file system scheme that Spark resolves it to."""
    file_system, path = _resolve_hadoop_path(spark, location)
    return file_system.makeQualified(path).toString()


def _get_scratch_root(spark: SparkSession) -> str:
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if not checkpoint_dir:
        if sc.master.partition("[")[0] != "local":
            raise RuntimeError(
                "set spark.checkpoint.dir to a folder that every executor can reach"
            )
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="stubatlas-"))
        checkpoint_dir = sc.getCheckpointDir()
    return f"{checkpoint_dir.rstrip('/')}/stubatlas-{_PROCESS_TOKEN}"


def new_scratch_location(spark: SparkSession) -> str:
    """A location that nothing uses yet, below the shared folder named by ``spark.checkpoint.dir``."""
    return f"{_get_scratch_root(spark)}/{uuid.uuid4().hex}"


def materialize(rows: DataFrame) -> DataFrame:
    """Write ``rows`` to a scratch table and read it back.

    This truncates the lineage and survives executor loss. Unlike an RDD checkpoint, the table supports column
    pruning and gives the planner accurate size statistics, whereas estimates drift after a few iterations.
    """
    location = new_scratch_location(rows.sparkSession)
    rows.write.parquet(location)
    return rows.sparkSession.read.schema(rows.schema).parquet(location)


def release_scratch(spark: SparkSession) -> None:
    """Delete this process's scratch tables. DataFrames that still read from them become invalid."""
    file_system, path = _resolve_hadoop_path(spark, _get_scratch_root(spark))
    file_system.delete(path, True)
