"""Path-based discovery jobs for libraries, library files, exclusions and module names."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from stubatlas.functions import modules
from stubatlas.keys import FILE_KEY, LIBRARY_KEY
from stubatlas.operators import dependencies, discovery
from stubatlas.operators import exclusions as filters
from stubatlas.plans.corpus import Corpus
from stubatlas.settings import Exclusions
from stubatlas.sources.tables import read_table, read_tables


def library_dirs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every directory that has a tests subdirectory, including those in virtual environments."""
    return discovery.library_dirs(read_table(spark, data_dir, "source_files"))


def find_libraries(
    spark: SparkSession, data_dir: str, *, exclusions: Exclusions = Exclusions()
) -> DataFrame:
    """Find libraries at any depth, excluding virtual environments and installed packages."""
    return Corpus.read(spark, data_dir, exclusions).libraries


def top_level_libraries(
    spark: SparkSession, data_dir: str, *, exclusions: Exclusions = Exclusions()
) -> DataFrame:
    """Return the libraries directly under each workspace root."""
    return discovery.filter_top_level_libraries(
        Corpus.read(spark, data_dir, exclusions).libraries
    )


def _read_file_paths(spark: SparkSession, data_dir: str) -> DataFrame:
    return (
        read_table(spark, data_dir, "source_files")
        .filter(~col("is_dir"))
        .select(*FILE_KEY)
        .distinct()
    )


def exclude_names(
    spark: SparkSession, data_dir: str, *, exclusions: Exclusions = Exclusions()
) -> DataFrame:
    """Filter out files with an excluded basename."""
    return filters.exclude_names(_read_file_paths(spark, data_dir), exclusions.names)


def exclude_dirs(
    spark: SparkSession, data_dir: str, *, exclusions: Exclusions = Exclusions()
) -> DataFrame:
    """Filter out files in excluded directories."""
    return filters.exclude_dirs(_read_file_paths(spark, data_dir), exclusions.dirs)


def exclude_globs(
    spark: SparkSession, data_dir: str, *, exclusions: Exclusions = Exclusions()
) -> DataFrame:
    """Filter out files whose basename matches an exclusion glob."""
    return filters.exclude_globs(_read_file_paths(spark, data_dir), exclusions.globs)


def apply_exclusion_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every file with the matching exclusion rule from its workspace's rule set, if any."""
    tables = read_tables(
        spark, data_dir, "source_files", "workspaces", "exclusion_rules"
    )
    return filters.apply_exclusion_rules(*tables)


def library_files(
    spark: SparkSession, data_dir: str, *, exclusions: Exclusions = Exclusions()
) -> DataFrame:
    """Join files of all types to every library that contains them, without applying file exclusions."""
    libraries = Corpus.read(spark, data_dir, exclusions).libraries
    return discovery.join_libraries(
        _read_file_paths(spark, data_dir), libraries
    ).select(*LIBRARY_KEY, "path", "rel_path")


def relative_path(
    spark: SparkSession, data_dir: str, *, exclusions: Exclusions = Exclusions()
) -> DataFrame:
    """Return files of all types with their outermost library and their path relative to it."""
    libraries = Corpus.read(spark, data_dir, exclusions).libraries
    files = discovery.join_owning_library(_read_file_paths(spark, data_dir), libraries)
    return files.select(*FILE_KEY, "library_path", "rel_path")


def python_files(
    spark: SparkSession, data_dir: str, *, exclusions: Exclusions = Exclusions()
) -> DataFrame:
    """Return each library's Python files, including tests, after applying exclusions."""
    corpus = Corpus.read(spark, data_dir, exclusions)
    files = discovery.join_libraries(
        corpus.not_excluded(corpus.sources).select(*FILE_KEY).distinct(),
        corpus.libraries,
    )
    return files.select(*LIBRARY_KEY, "path", "rel_path")


def owning_library(
    spark: SparkSession, data_dir: str, *, exclusions: Exclusions = Exclusions()
) -> DataFrame:
    """Map each Python file to its outermost containing library."""
    files = Corpus.read(spark, data_dir, exclusions).owners()
    return files.select(*FILE_KEY, "library_path", "library", "rel_path", "n_libraries")


def module_name(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every Python file with its fully qualified module name."""
    files = Corpus.read(spark, data_dir).sources.select(*FILE_KEY).distinct()
    return files.withColumn("fqn", modules.module_name("path"))


def module_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each module name to the file it resolves to, with the number of candidate files."""
    return dependencies.module_index(Corpus.read(spark, data_dir).sources)
