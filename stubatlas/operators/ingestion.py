"""Decode ingested files and quarantine rows that are not valid filesystem entries."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    array_compact,
    bool_or,
    col,
    count,
    explode,
    isnotnull,
    isnull,
    size,
    when,
)

from stubatlas.frames import union_all
from stubatlas.functions.paths import parent_directories, is_invalid_path
from stubatlas.functions.text import decode_source
from stubatlas.keys import FILE_KEY
from stubatlas.scaling.skew import lookup_join
from stubatlas.sources.storage import materialize


def deduplicate_files(files: DataFrame) -> DataFrame:
    """Deduplicate by root_id and path. Repartitioning first means content is sorted once, even if later joined on that key."""
    return files.repartition(*FILE_KEY).dropDuplicates(FILE_KEY)


def decode_entries(entries: DataFrame) -> DataFrame:
    """Decode ``raw_bytes`` into ``content``. A file that cannot be decoded gets a ``read_error`` instead."""
    is_file = ~col("is_dir")
    error = when(isnull("raw_bytes"), "could not be opened")
    return entries.withColumn(
        "content", when(is_file, decode_source(col("raw_bytes")))
    ).select(
        *FILE_KEY,
        "is_dir",
        "content",
        when(is_file & isnull("content"), error.otherwise("not valid UTF-8")).alias(
            "read_error"
        ),
    )


def find_invalid_entries(entries: DataFrame) -> DataFrame:
    """Return one row per invalid (root_id, path), with its failed checks (``problems``) and row count.

    Paths are always validated; ``content`` and ``read_error`` are validated if those columns are present.
    """
    is_file = ~col("is_dir")
    checks = {"bad_path": is_invalid_path("path")}
    if "content" in entries.columns:
        has_content = isnotnull("content")
        has_error = isnotnull("read_error")
        checks["directory_with_content"] = ~is_file & has_content
        checks["no_content_no_error"] = is_file & ~has_content & ~has_error
        checks["content_and_error"] = is_file & has_content & has_error
    checked_entries = entries.select(
        *FILE_KEY,
        is_file.alias("is_file"),
        *(check.alias(name) for name, check in checks.items()),
    )
    parent_dirs = entries.filter(~checks["bad_path"]).select(
        "root_id", explode(parent_directories("path")).alias("path")
    )
    # Aggregating the union of entries and their parent directories takes one shuffle; a join would take two.
    check_results = (
        union_all([checked_entries, parent_dirs])
        .groupBy(*FILE_KEY)
        .agg(
            count("is_file").alias("n_copies"),
            (bool_or("is_file") & bool_or(isnull("is_file"))).alias("file_is_folder"),
            *(bool_or(name).alias(name) for name in checks),
        )
    )
    problems = array_compact(
        array(*(when(col(name), name) for name in [*checks, "file_is_folder"]))
    )
    return check_results.select(
        *FILE_KEY, problems.alias("problems"), "n_copies"
    ).filter(size("problems") > 0)


def get_quarantined_rows(entries: DataFrame) -> DataFrame:
    """Return the distinct invalid rows with all their columns, plus ``problems`` and ``n_copies``."""
    # Materializing the invalid keys tells Spark how small that side is, so the join need not shuffle file content.
    return lookup_join(
        entries, materialize(find_invalid_entries(entries)), FILE_KEY
    ).distinct()


def get_valid_rows(entries: DataFrame, quarantine: DataFrame) -> DataFrame:
    """Return the deduplicated rows that are not quarantined."""
    return deduplicate_files(entries).join(
        quarantine.select(*FILE_KEY), FILE_KEY, "left_anti"
    )
