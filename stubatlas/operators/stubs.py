"""Find unimplemented functions and report them by definition, file and library."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    count,
    isnotnull,
    size,
    sort_array,
    split,
    struct,
)

from stubatlas.functions.definitions import (
    NAME_SEPARATOR,
    STUB_EXCEPTION,
    is_stub,
    join_names,
    classify_placeholder,
)
from stubatlas.functions.text import may_contain_identifier
from stubatlas.keys import FILE_KEY, LIBRARY_KEY
from stubatlas.operators.discovery import join_libraries, join_owning_library
from stubatlas.operators.facts import explode_part


def may_contain_stubs() -> Column:
    """Return a prefilter that is false for files that cannot contain a stub and so need no parsing."""
    return may_contain_identifier(col("content"), STUB_EXCEPTION)


def stub_functions(facts: DataFrame) -> DataFrame:
    """Return one row per stub definition: root_id, path, line, function, class_name."""
    stubs = explode_part(facts, "functions", "def").filter(is_stub(col("def")))
    name_columns = col("def.name").alias("function"), col("def.owner.name").alias(
        "class_name"
    )
    return stubs.select(*FILE_KEY, "def.line", *name_columns).distinct()


def placeholder_functions(facts: DataFrame) -> DataFrame:
    """Return functions that look unimplemented but are not stubs: root_id, path, line, function, kind."""
    definitions = explode_part(facts, "functions", "def").select(
        *FILE_KEY,
        "def.line",
        col("def.name").alias("function"),
        classify_placeholder(col("def")).alias("kind")
    )
    return definitions.filter(isnotnull("kind")).distinct()


def stub_files(modules: DataFrame, libraries: DataFrame) -> DataFrame:
    """Return one row per summarized module that has stubs and belongs to a library, with its outermost library."""
    return join_owning_library(modules.filter(size("stubs") > 0), libraries).drop(
        "library", "n_libraries"
    )


def stubs_by_library(modules: DataFrame, libraries: DataFrame) -> DataFrame:
    """Return one row per stub file and enclosing library."""
    return join_libraries(
        modules.filter(size("stubs") > 0).select(*FILE_KEY, "stubs"), libraries
    ).distinct()


def stub_report(library_stubs: DataFrame) -> DataFrame:
    return library_stubs.select(
        *LIBRARY_KEY, "rel_path", "library", join_names("stubs").alias("functions")
    )


def report_to_rows(report: DataFrame) -> DataFrame:
    """Convert a ``stub_report`` back to rows with a ``stubs`` array."""
    return report.select(
        *LIBRARY_KEY,
        "rel_path",
        "library",
        split("functions", NAME_SEPARATOR).alias("stubs")
    )


def build_stub_catalog(library_stubs: DataFrame) -> DataFrame:
    """Build one nested record per library. Records grow with library size, so prefer the report for huge libraries."""
    return library_stubs.groupBy(*LIBRARY_KEY, "library").agg(
        sort_array(
            collect_list(struct("rel_path", col("stubs").alias("functions")))
        ).alias("files"),
        count("*").alias("n_files"),
        F.sum(size("stubs")).alias("n_stubs"),
    )
