"""Input schemas and I/O for Parquet tables, each stored in a directory as ``<name>.parquet``."""

import hashlib
import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from stubatlas.frames import fingerprint, fingerprint_input_files
from stubatlas.sources import storage

SCHEMAS = {
    "source_files": "root_id string, path string, is_dir boolean, content string, read_error string",
    "tree_entries": "root_id string, path string, is_dir boolean, raw_bytes binary",
    "workspaces": "root_id string, base_dir string, team string, rule_set string",
    "exclusion_rules": "rule_id bigint, rule_set string, kind string, match_text string",
    "test_runs": (
        "run_id bigint, root_id string, library_path string, test_id string, stdout string, stderr string, "
        "exit_code int, started_at timestamp, logged_at timestamp"
    ),
    "fill_attempts": (
        "attempt_id bigint, launch_id bigint, root_id string, library_path string, rel_path string, "
        "assistant string, log_text string, exit_code int, started_at timestamp, ended_at timestamp, "
        "logged_at timestamp"
    ),
    "file_edits": (
        "edit_id bigint, root_id string, path string, is_delete boolean, content string, read_error string, "
        "attempt_id bigint, edited_at timestamp, logged_at timestamp"
    ),
    "module_nodes": "root_id string, path string",
    "module_edges": "root_id string, path string, dep_path string",
}

# Takes a table's name and a function that builds it, and returns the stored table.
Stage = Callable[[str, Callable[[], DataFrame]], DataFrame]


class SchemaMismatch(ValueError):
    """Raised when a stored table does not match its declared schema."""


def table_location(folder: str, name: str) -> str:
    return f"{folder}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read an input table with its declared schema, avoiding a schema inference job."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_location(data_dir, name))


def read_tables(spark: SparkSession, data_dir: str, *names: str) -> list[DataFrame]:
    return [read_table(spark, data_dir, name) for name in names]


def check_schema(spark: SparkSession, data_dir: str, name: str) -> None:
    """Validate a stored table against its declared schema, raising ``SchemaMismatch`` with all differences."""
    expected = {
        field.name: field.dataType.simpleString()
        for field in StructType.fromDDL(SCHEMAS[name])
    }
    actual = dict(
        spark.read.option("mergeSchema", True)
        .parquet(table_location(data_dir, name))
        .dtypes
    )
    differences = [
        f"{column} is {actual.get(column, 'absent')} but should be {expected.get(column, 'absent')}"
        for column in expected | actual
        if expected.get(column) != actual.get(column)
    ]
    if differences:
        raise SchemaMismatch(f"{name}: {'; '.join(differences)}")


class Output:
    """The output directory for a job's tables. Defaults to a new scratch directory."""

    def __init__(self, spark: SparkSession, folder: str | None = None):
        self.spark, self.is_scratch = spark, not folder
        self.folder = folder or storage.new_scratch_location(spark)

    def apart_from(self, data_dir: str) -> "Output":
        """Raise if the output directory is ``data_dir``, where a table of the same name would overwrite the input."""
        if storage.qualify_location(
            self.spark, self.folder
        ) == storage.qualify_location(self.spark, data_dir):
            raise ValueError(
                f"{data_dir} holds the input of this job; choose another output folder"
            )
        return self

    def location(self, name: str) -> str:
        """Return a path for output other than a plain table, such as a streaming checkpoint."""
        return f"{self.folder}/{name}"

    def subfolder(self, name: str) -> "Output":
        return Output(self.spark, self.location(name))

    def write(self, name: str, rows: DataFrame) -> DataFrame:
        """Write a table, overwriting any previous version, and read it back."""
        location = table_location(self.folder, name)
        storage.create_writer_with_success_marker(rows, "overwrite").parquet(location)
        return self.spark.read.schema(rows.schema).parquet(location)

    def write_once(self, name: str, build: Callable[[], DataFrame]) -> DataFrame:
        """Return the stored table, building it first unless an earlier run finished it."""
        location = table_location(self.folder, name)
        if storage.is_complete(self.spark, location):
            return self.spark.read.parquet(location)
        return self.write(name, build())

    def signature(self, tables: list[DataFrame], *arguments: object) -> str:
        """Return a short hash of the input rows and job arguments, used to check if stored results are still valid.

        Fingerprints are cached here by input files, and skipped for scratch directories, which are never reused.
        """
        fingerprints = [] if self.is_scratch else list(map(self._content_of, tables))
        return hashlib.sha256(repr((fingerprints, arguments)).encode()).hexdigest()[:16]

    def _content_of(self, table: DataFrame) -> str:
        cache_dir = self.location(f"progress/inputs/{fingerprint_input_files(table)}")
        if not storage.child_names(self.spark, cache_dir):
            storage.make_folder(
                self.spark, f"{cache_dir}/{fingerprint(table, *table.columns)}"
            )
        return storage.child_names(self.spark, cache_dir)[0]

    def stages(self, signature: str) -> Stage:
        """Return a stage runner that resumes the latest run if its signature matches, or else starts a new run."""
        runs = storage.child_names(self.spark, self.location("progress/runs"))
        run_name = (
            runs[-1]
            if runs and runs[-1].endswith(signature)
            else f"{len(runs):09d}-{signature}"
        )
        progress_dir = self.location(f"progress/runs/{run_name}")
        storage.make_folder(self.spark, progress_dir)

        def run_stage(name: str, build: Callable[[], DataFrame]) -> DataFrame:
            if storage.exists(self.spark, f"{progress_dir}/{name}"):
                return self.write_once(name, build)
            rows = self.write(name, build())
            storage.make_folder(self.spark, f"{progress_dir}/{name}")
            return rows

        return run_stage

    def publish(self, name: str, populate: Callable[[str], None]) -> str:
        """Populate a staging directory, then rename it to ``name``. Archive any old version in ``<name>.previous``."""
        publish_id = uuid.uuid4().hex
        location = self.location(name)
        populate(f"{location}.incoming/{publish_id}")
        if storage.exists(self.spark, location):
            storage.move_folder(
                self.spark, location, f"{location}.previous/{publish_id}"
            )
        storage.move_folder(self.spark, f"{location}.incoming/{publish_id}", location)
        return location

    def add_missing(self, name: str, rows: DataFrame, keys: list[str]) -> DataFrame:
        """Insert rows whose keys are not yet in the table as a new ``load`` partition, and return the whole table.

        The partition is staged and then moved into place. A plain append could commit a failed run's leftover files.
        """
        location = table_location(self.folder, name)
        load_id = uuid.uuid4().hex
        storage.make_folder(self.spark, location)

        def read_target() -> DataFrame:
            return (
                self.spark.read.schema(rows.schema)
                .option("recursiveFileLookup", True)
                .parquet(location)
            )

        staging_dir = self.location(f"{name}.incoming/{load_id}")
        rows.join(read_target(), keys, "left_anti").select(*rows.columns).write.parquet(
            staging_dir
        )
        storage.move_folder(self.spark, staging_dir, f"{location}/load={load_id}")
        return read_target()
