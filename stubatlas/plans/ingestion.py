"""Jobs that ingest source code from raw bytes or directories into a validated ``source_files`` table."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import explode

from stubatlas.keys import FILE_KEY
from stubatlas.operators.ingestion import (
    decode_entries,
    get_quarantined_rows,
    get_valid_rows,
)
from stubatlas.settings import ScanScope
from stubatlas.sources.folders import Listing, write_folders
from stubatlas.sources.tables import Output, check_schema, read_table


def read_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decode uploaded bytes into source text. Unreadable files get a ``read_error`` without failing the job."""
    return decode_entries(read_table(spark, data_dir, "tree_entries").distinct())


def validate_corpus(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Validate the input corpus, write its valid and quarantined rows, and return each validation error."""
    check_schema(spark, data_dir, "source_files")
    files = read_table(spark, data_dir, "source_files")
    output = Output(spark, output_dir).apart_from(data_dir)
    quarantine = output.write("quarantine", get_quarantined_rows(files))
    output.write("source_files", get_valid_rows(files, quarantine))
    return quarantine.select(
        *FILE_KEY, explode("problems").alias("problem"), "n_copies"
    )


def list_folders(
    location: str, output: Output, scope: ScanScope = ScanScope()
) -> Listing:
    """List the workspace directories and write any that could not be listed to ``unlisted_folders``."""
    listing = Listing.of(output.spark, location, scope)
    output.write("unlisted_folders", listing.unlisted_folders())
    return listing


def unpack(entries: DataFrame, output: Output) -> Listing:
    """Quarantine unsafe uploads, write valid entries to one directory per root, and return their listing."""
    quarantine = output.write("quarantine", get_quarantined_rows(entries))
    # Use a separate directory for each distinct upload so that files from earlier uploads are not rescanned.
    location = output.location(f"workspaces/{output.signature([entries])}")
    write_folders(get_valid_rows(entries, quarantine), location)
    return list_folders(location, output).with_original_ids(entries)


def scan_tree(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Unpack the uploads and write a listing of files and directories with their sizes."""
    output = Output(spark, output_dir)
    return output.write(
        "listing", unpack(read_table(spark, data_dir, "tree_entries"), output).entries()
    )


def ingest_source_trees(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Unpack the uploads into directories, scan and decode the files, and write the result as the corpus."""
    output = Output(spark, output_dir)
    return output.write(
        "source_files",
        unpack(read_table(spark, data_dir, "tree_entries"), output).texts(),
    )


def ingest_folders(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    scope: ScanScope = ScanScope(),
) -> DataFrame:
    """Ingest existing directories as the corpus. The input contains one directory per workspace instead of tables."""
    output = Output(spark, output_dir)
    return output.write("source_files", list_folders(data_dir, output, scope).texts())
