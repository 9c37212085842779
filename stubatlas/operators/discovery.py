"""Find the libraries of each workspace and the files that belong to them. Only paths are read."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    col,
    concat,
    count_distinct,
    explode,
    explode_outer,
    isnotnull,
    left,
    length,
    lit,
    when,
)

from stubatlas.functions.paths import (
    parent_directories,
    base_name,
    has_segment,
    is_python_path,
    relative_path,
)
from stubatlas.keys import LIBRARY_KEY
from stubatlas.scaling.skew import lookup_join
from stubatlas.settings import Exclusions

# A directory is a library if it has a subdirectory with this name.
TESTS_DIRECTORY = "tests"


def filter_python_sources(files: DataFrame) -> DataFrame:
    """Keep only ``.py`` files. Duplicates are retained because deduplication is cheaper once the content is dropped."""
    return files.filter(~col("is_dir") & is_python_path("path"))


def library_dirs(files: DataFrame) -> DataFrame:
    """Find directories below the root with a ``tests`` subdirectory, whether listed or implied by descendant paths."""
    tests_suffix = f"/{TESTS_DIRECTORY}"
    normalized_path = when(col("is_dir"), concat("path", lit("/"))).otherwise(
        col("path")
    )
    library_path = left("directory", length("directory") - len(tests_suffix))
    return (
        files.filter(col("path").contains(tests_suffix))
        .select(
            "root_id", explode(parent_directories(normalized_path)).alias("directory")
        )
        .filter(
            col("directory").endswith(tests_suffix) & (col("directory") != tests_suffix)
        )
        .select(
            "root_id",
            library_path.alias("library_path"),
            base_name(library_path).alias("library"),
        )
        .distinct()
    )


def find_libraries(
    files: DataFrame, exclusions: Exclusions = Exclusions()
) -> DataFrame:
    """Return libraries at any depth outside virtual environments: root_id, library_path, library."""
    return library_dirs(files).filter(
        ~has_segment("library_path", exclusions.library_dirs)
    )


def filter_top_level_libraries(libraries: DataFrame) -> DataFrame:
    return libraries.filter(~col("library_path").contains("/")).select(*LIBRARY_KEY)


def find_outermost_libraries(libraries: DataFrame) -> DataFrame:
    """Return libraries that are not nested in another library. At most one of them contains any given path."""
    nested = join_libraries(
        libraries.select("root_id", col("library_path").alias("path")), libraries
    )
    return libraries.join(
        nested.select("root_id", col("path").alias("library_path")),
        LIBRARY_KEY,
        "left_anti",
    )


def explode_ancestor_paths(df: DataFrame) -> DataFrame:
    """Explode each row into one row per ancestor directory of its path, stored in ``library_path``.

    This turns a path prefix match into an equality, so containment can use an equi-join or a group-by.
    """
    return df.withColumn("library_path", explode(parent_directories("path")))


def _with_library_names(df: DataFrame) -> DataFrame:
    return df.withColumns(
        {
            "library": base_name("library_path"),
            "rel_path": relative_path("path", "library_path"),
        }
    )


def join_libraries(df: DataFrame, libraries: DataFrame) -> DataFrame:
    """Join each row to every library that contains its path, adding library_path, library and rel_path."""
    return _with_library_names(
        lookup_join(
            explode_ancestor_paths(df), libraries.select(*LIBRARY_KEY), LIBRARY_KEY
        )
    )


def filter_in_any_library(df: DataFrame, libraries: DataFrame) -> DataFrame:
    """Return the distinct rows whose path is inside a library."""
    return join_libraries(df, libraries).select(*df.columns).distinct()


def join_owning_library(df: DataFrame, libraries: DataFrame) -> DataFrame:
    """Join each distinct row to its outermost library and add ``n_libraries``, the number of containing libraries."""
    grouped = join_libraries(df, libraries).groupBy(*df.columns)
    path_length = length("library_path")
    outermost = grouped.agg(
        F.min(path_length).alias("length"),
        count_distinct(path_length).alias("n_libraries"),
    )
    return _with_library_names(
        outermost.withColumn("library_path", left("path", "length")).drop("length")
    )


def mark_in_library(df: DataFrame, libraries: DataFrame) -> DataFrame:
    """Deduplicate rows and add ``in_library``, which is true if any library contains the row's path."""
    exploded = df.withColumn("library_path", explode_outer(parent_directories("path")))
    matches = lookup_join(exploded, libraries, LIBRARY_KEY, "left")
    return matches.groupBy(*df.columns).agg(
        bool_or(isnotnull("library")).alias("in_library")
    )
