"""Parse source code into a table of facts. Every other analysis is a Spark query over that table."""

from collections.abc import Iterator
from functools import lru_cache, partial

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    arrays_zip,
    coalesce,
    col,
    explode,
    lit,
    trim,
    try_validate_utf8,
    when,
)
from pyspark.sql.types import DataType, StructType

from stubatlas.functions.definitions import count_tests, get_stub_names
from stubatlas.functions.modules import dependency_names
from stubatlas.keys import FILE_KEY
from stubatlas.scaling.tasks import map_partitions, rebalance_partitions
from stubatlas.syntax.outline import Field, outline_column
from stubatlas.syntax.trees import FileIndex, parse

# Vendored and generated files are often duplicates, so each task keeps an LRU cache of parse results.
_PARSE_CACHE_SIZE = 256


def _describe_files(columns: list[Field], records: Iterator[tuple]) -> Iterator[tuple]:
    @lru_cache(_PARSE_CACHE_SIZE)
    def extract_facts(content: str | None) -> tuple:
        tree, status, error = parse(content)
        file_index = FileIndex(tree) if tree and columns else None
        return (
            status,
            error,
            *[column.extract(tree, file_index) if tree else [] for column in columns],
        )

    return (record[:-1] + extract_facts(record[-1]) for record in records)


def parse_sources(
    files: DataFrame,
    *parts: str,
    keep: list[str] = FILE_KEY,
    distinct: bool = False,
    scan: DataFrame | None = None,
) -> DataFrame:
    """Parse ``content`` and return the ``keep`` columns, status, error and one array column for each of ``parts``.

    ``status`` is ok, read_error, syntax_error or too_complex; the arrays are empty unless it is ok. The parts are
    documented in ``syntax.outline``. This step blocks predicate pushdown and column pruning, so pass only the rows
    and parts you need. Content is parsed in the task that reads it, with no shuffle unless ``distinct`` is set.
    Deduplicating first is worthwhile when the facts are larger than the source text. A small table is first
    repartitioned with ``rebalance_partitions``, unless its underlying ``scan`` is already spread across the cores.
    """
    columns = dict(map(outline_column, parts))
    ddl_fields = [
        "status string",
        "error string",
        *(f"{name} {column.spark_type}" for name, column in columns.items()),
    ]
    sources = rebalance_partitions(
        files.select(*keep, "content"), FILE_KEY if distinct else (), scan
    )
    sources = sources.withColumn("content", try_validate_utf8("content"))
    return map_partitions(
        sources,
        partial(_describe_files, list(columns.values())),
        ", ".join(ddl_fields),
        kept=keep,
    )


def select_parts(
    facts: DataFrame, *parts: str, keep: list[str] = FILE_KEY
) -> DataFrame:
    """Project ``facts`` to the ``parse_sources`` schema for ``parts``. All requested fields must be present."""

    def prune_fields(name: str, column: Field) -> Column:
        element_type = DataType.fromDDL(column.spark_type).elementType
        if not isinstance(element_type, StructType):
            return col(name)
        return arrays_zip(
            *(col(f"{name}.{field}").alias(field) for field in element_type.names)
        ).alias(name)

    return facts.select(
        *keep,
        "status",
        "error",
        *(prune_fields(*outline_column(part)) for part in parts),
    )


def explode_part(facts: DataFrame, part: str, alias: str) -> DataFrame:
    """Explode a part into one row per element: root_id, path and the element as ``alias``."""
    return facts.select(*FILE_KEY, explode(part).alias(alias))


def summarize_facts(facts: DataFrame) -> DataFrame:
    """Reduce the parsed parts to the summary columns used for planning, keeping all other columns.

    ``functions`` becomes ``stubs`` and ``n_tests``; ``imports`` and ``refs`` become the dependency ``names``.
    """
    summary_cols = {}
    if "functions" in facts.columns:
        summary_cols |= {
            "stubs": get_stub_names("functions"),
            "n_tests": count_tests("functions"),
        }
    if "refs" in facts.columns:
        summary_cols["names"] = dependency_names("path", "imports", "refs")
    return facts.withColumns(summary_cols).drop(
        "status", "error", "functions", "imports", "refs"
    )


def file_errors(facts: DataFrame, rewrites: DataFrame) -> DataFrame:
    """Return the files that could not be read, parsed or rewritten: root_id, path, reason, detail.

    ``facts`` must include the ``read_error`` column, which records why a file could not be read.
    """
    read_error = when(
        (col("status") == "read_error") & (trim("read_error") != ""), col("read_error")
    )
    source_errors = facts.filter(col("status") != "ok").select(
        *FILE_KEY,
        col("status").alias("reason"),
        coalesce(read_error, "error").alias("detail"),
    )
    rewrite_errors = rewrites.filter(col("rewrite_status") == "refused").select(
        *FILE_KEY,
        lit("rewrite_refused").alias("reason"),
        col("refusal").alias("detail"),
    )
    return source_errors.distinct().unionByName(rewrite_errors)
