"""Find potentially circular imports and move them into the functions that use them. Inputs are never modified."""

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array_contains,
    coalesce,
    col,
    exists,
    is_valid_utf8,
    isnull,
    lit,
    when,
)

from stubatlas.functions.definitions import is_stub
from stubatlas.functions.modules import matches_risk_rule, get_modules_with_prefix
from stubatlas.functions.text import count_statement, remove_statement
from stubatlas.keys import FILE_KEY
from stubatlas.operators.discovery import filter_in_any_library
from stubatlas.operators.exclusions import apply_exclusions
from stubatlas.operators.facts import explode_part, parse_sources
from stubatlas.scaling.tasks import map_rows, rebalance_partitions
from stubatlas.settings import Exclusions, ImportLine, RiskRule
from stubatlas.syntax.imports import UnsafeMove, import_in_users
from stubatlas.syntax.trees import parse


def risky_imports(facts: DataFrame, rule: RiskRule = RiskRule()) -> DataFrame:
    """Return files matching the rule, with the ``modules`` they import under its prefix. Does not use the graph."""
    risky_files = facts.filter(matches_risk_rule("imports", rule))
    return risky_files.select(
        *FILE_KEY, get_modules_with_prefix("imports", rule.prefix).alias("modules")
    ).distinct()


def mark_risky(facts: DataFrame, rule: RiskRule = RiskRule()) -> DataFrame:
    return facts.withColumn("is_risky", matches_risk_rule("imports", rule))


def audit_circular_imports(risky_files: DataFrame, components: DataFrame) -> DataFrame:
    """Compare flagged files with actual import cycles, classifying files as confirmed, false_alarm or missed."""
    joined = components.join(
        risky_files.select(*FILE_KEY, lit(True).alias("is_risky")), FILE_KEY, "full"
    )
    finding = (
        when(isnull("component"), "false_alarm")
        .when(col("is_risky"), "confirmed")
        .otherwise("missed")
    )
    return joined.select(
        *FILE_KEY, finding.alias("finding"), "component", "component_size"
    )


def find_symbol_users(facts: DataFrame, symbol: str) -> DataFrame:
    """Find the non-async functions that reference ``symbol`` anywhere, as a name or an attribute."""
    definitions = explode_part(facts, "functions", "def").filter(
        ~col("def.is_async") & array_contains("def.mentions", symbol)
    )
    return definitions.select(*FILE_KEY, col("def.name").alias("function")).distinct()


def strip_import(sources: DataFrame, line: ImportLine = ImportLine()) -> DataFrame:
    """Remove the import line from each distinct file and add ``n_removed``. Matching is purely textual."""
    content = col("content")
    return (
        sources.select(*FILE_KEY, "content")
        .distinct()
        .select(
            *FILE_KEY,
            remove_statement(content, line.text).alias("content"),
            count_statement(content, line.text).alias("n_removed"),
        )
    )


def _localize_file_import(
    line: ImportLine, content: str, stripped: str
) -> tuple[str | None, str, str | None]:
    if parse(content).tree is None:
        return None, "unchanged", None
    try:
        return import_in_users(stripped, line.text, line.symbol), "rewritten", None
    except UnsafeMove as exc:
        return None, "refused", str(exc)


def _filter_with_import_line(sources: DataFrame, line: ImportLine) -> DataFrame:
    has_line = col("content").contains(line.text) & (
        count_statement(col("content"), line.text) > 0
    )
    return sources.filter(has_line & is_valid_utf8("content")).select(
        *FILE_KEY, "content"
    )


def _localize_import_per_file(sources: DataFrame, line: ImportLine) -> DataFrame:
    sources = sources.withColumn(
        "stripped", remove_statement(col("content"), line.text)
    )
    result_schema = "new_content string, rewrite_status string, refusal string"
    return map_rows(
        sources,
        ["content", "stripped"],
        partial(_localize_file_import, line),
        result_schema,
    )


def localize_import(sources: DataFrame, line: ImportLine = ImportLine()) -> DataFrame:
    """Return a rewrite per distinct file with the import line: root_id, path, new_content, rewrite_status, refusal.

    A rewrite is refused if the symbol is used at import time or in an async function, or if the result does not parse.
    """
    return _localize_import_per_file(
        rebalance_partitions(_filter_with_import_line(sources, line)), line
    ).distinct()


def localize_in_risky_stub_files(
    sources: DataFrame,
    libraries: DataFrame,
    rule: RiskRule = RiskRule(),
    line: ImportLine = ImportLine(),
    exclusions: Exclusions = Exclusions(),
) -> DataFrame:
    """Like ``localize_import``, but limited to stub files matching the rule. Only files with the line are parsed."""
    candidates = _filter_with_import_line(
        apply_exclusions(sources, exclusions), line
    ).withColumn("text", col("content"))
    facts = parse_sources(candidates, "functions", "imports", keep=[*FILE_KEY, "text"])
    targets = facts.filter(
        matches_risk_rule("imports", rule) & exists("functions", is_stub)
    )
    rewrites = _localize_import_per_file(
        targets.select(*FILE_KEY, col("text").alias("content")), line
    )
    return filter_in_any_library(rewrites, libraries)


def with_rewrite_status(
    files: DataFrame, rewrites: DataFrame, *extra_columns: str
) -> DataFrame:
    changes = rewrites.select(*FILE_KEY, "rewrite_status", *extra_columns)
    return files.join(changes, FILE_KEY, "left").fillna({"rewrite_status": "unchanged"})


def apply_rewrites(files: DataFrame, rewrites: DataFrame) -> DataFrame:
    """Apply any rewritten content to the already deduplicated ``files`` and add ``rewrite_status``."""
    merged = with_rewrite_status(files, rewrites, "new_content")
    return merged.withColumn("content", coalesce("new_content", "content")).drop(
        "new_content"
    )


def build_rewritten_corpus(files: DataFrame, rewrites: DataFrame) -> DataFrame:
    """Apply the rewrites, preserving the schema of ``files`` so that the result is valid input for any job."""
    return apply_rewrites(files, rewrites).select(*files.columns)
