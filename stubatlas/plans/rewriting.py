"""Jobs about circular imports. Those that rewrite code store a new copy and leave their input as it is."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, isnotnull, isnull, lit

from stubatlas.graph.components import cyclic_components
from stubatlas.graph.model import Graph
from stubatlas.keys import FILE_KEY
from stubatlas.operators import facts, rewriting
from stubatlas.operators.dependencies import dependency_edges, resolve_import_targets
from stubatlas.operators.ingestion import deduplicate_files, find_invalid_entries
from stubatlas.operators.untangling import CYCLE_BREAKING_PARTS, break_import_cycles
from stubatlas.plans.corpus import NAME_PARTS, Corpus
from stubatlas.settings import Exclusions, ImportLine, RiskRule
from stubatlas.sources.folders import Listing, write_folders
from stubatlas.sources.storage import materialize
from stubatlas.sources.tables import Output


def risky_imports(
    spark: SparkSession, data_dir: str, *, rule: RiskRule = RiskRule()
) -> DataFrame:
    """Find files at risk of a circular import using a prefix and substring heuristic."""
    package = rule.prefix.partition(".")[0]
    return rewriting.risky_imports(
        Corpus.read(spark, data_dir).facts("imports", about=package), rule
    )


def circular_import_audit(
    spark: SparkSession, data_dir: str, *, rule: RiskRule = RiskRule()
) -> DataFrame:
    """Compare the files flagged by the risk rule with the files in actual import cycles."""
    parsed = materialize(Corpus.read(spark, data_dir).facts(*NAME_PARTS).distinct())
    graph = Graph.of(parsed, dependency_edges(facts.summarize_facts(parsed)))
    return rewriting.audit_circular_imports(
        rewriting.risky_imports(parsed, rule), cyclic_components(graph)
    )


def symbol_users(
    spark: SparkSession, data_dir: str, *, symbol: str = ImportLine.symbol
) -> DataFrame:
    """Find the functions that reference a symbol."""
    return rewriting.find_symbol_users(
        Corpus.read(spark, data_dir).facts("functions+mentions", about=symbol), symbol
    )


def strip_import(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    line: ImportLine = ImportLine(),
) -> DataFrame:
    """Write every Python file with the given top-level import removed."""
    stripped = rewriting.strip_import(Corpus.read(spark, data_dir).sources, line)
    return Output(spark, output_dir).write("stripped_files", stripped)


def localize_import(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    line: ImportLine = ImportLine(),
) -> DataFrame:
    """Write every Python file with the given top-level import moved into the functions that use it, where safe."""
    sources = Corpus.read(spark, data_dir).sources.select(*FILE_KEY, "content")
    localized = rewriting.apply_rewrites(
        deduplicate_files(sources), rewriting.localize_import(sources, line)
    )
    return Output(spark, output_dir).write("localized_files", localized)


def _build_risky_rewrites(
    corpus: Corpus, rule: RiskRule, line: ImportLine
) -> DataFrame:
    return rewriting.localize_in_risky_stub_files(
        corpus.sources, corpus.libraries, rule, line, corpus.exclusions
    )


def rewrite_risky_files(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    rule: RiskRule = RiskRule(),
    line: ImportLine = ImportLine(),
    exclusions: Exclusions = Exclusions(),
) -> DataFrame:
    """Write a new corpus with the import moved to function scope in risky stub files.

    The ``rewrites`` table lists every candidate file, with the reason for each rejected rewrite.
    """
    corpus = Corpus.read(spark, data_dir, exclusions)
    output = Output(spark, output_dir).apart_from(data_dir)
    rewrites = output.write("rewrites", _build_risky_rewrites(corpus, rule, line))
    new_files = output.write(
        "source_files",
        rewriting.build_rewritten_corpus(deduplicate_files(corpus.files), rewrites),
    )
    return rewriting.with_rewrite_status(new_files, rewrites)


def write_sources(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    line: ImportLine = ImportLine(),
) -> DataFrame:
    """Write a drop-in copy of the corpus with the same schema, moving the import to function scope where safe."""
    corpus = Corpus.read(spark, data_dir)
    rewrites = rewriting.localize_import(corpus.sources, line)
    rewritten = rewriting.build_rewritten_corpus(
        deduplicate_files(corpus.files), rewrites
    )
    return (
        Output(spark, output_dir).apart_from(data_dir).write("source_files", rewritten)
    )


def write_rewritten_files(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    rule: RiskRule = RiskRule(),
    line: ImportLine = ImportLine(),
    exclusions: Exclusions = Exclusions(),
) -> DataFrame:
    """Export the rewritten risky files to the ``overlay`` directory and return a manifest of its contents.

    The overlay is published only once complete and fully replaces that of any previous run. Files with unsafe
    paths are recorded in the ``skipped_files`` table.
    """
    corpus = Corpus.read(spark, data_dir, exclusions)
    output = Output(spark, output_dir)
    rewritten = _build_risky_rewrites(corpus, rule, line).filter(
        col("rewrite_status") == "rewritten"
    )
    validated = materialize(
        rewritten.join(
            find_invalid_entries(corpus.files.select(*FILE_KEY, "is_dir")),
            FILE_KEY,
            "left",
        )
    )
    output.write(
        "skipped_files",
        validated.filter(isnotnull("problems")).select(*FILE_KEY, "problems"),
    )
    file_columns = {
        "is_dir": lit(False),
        "raw_bytes": col("new_content").cast("binary"),
    }
    entries = validated.filter(isnull("problems")).withColumns(file_columns)
    listing = Listing.of(
        spark, output.publish("overlay", partial(write_folders, entries))
    ).with_original_ids(validated)
    manifest = listing.checksums().filter(~col("is_dir"))
    return output.write(
        "written_files", manifest.select(*FILE_KEY, "n_bytes", "sha256")
    )


def file_errors(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    rule: RiskRule = RiskRule(),
    line: ImportLine = ImportLine(),
    exclusions: Exclusions = Exclusions(),
) -> DataFrame:
    """Write a table of the Python files that could not be read, parsed or safely rewritten, with the reason."""
    corpus = Corpus.read(spark, data_dir, exclusions)
    errors = facts.file_errors(
        corpus.facts(keep=[*FILE_KEY, "read_error"]),
        _build_risky_rewrites(corpus, rule, line),
    )
    return Output(spark, output_dir).write("file_errors", errors)


def untangle_import_cycles(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    exclusions: Exclusions = Exclusions(),
) -> DataFrame:
    """Write a new corpus with the imports that cause cycles moved into the functions that use them.

    Returns one row per file that was in a cycle, with its content and the imports moved or the reason it remains
    in a cycle.
    """
    corpus = Corpus.read(spark, data_dir, exclusions)
    output = Output(spark, output_dir).apart_from(data_dir)
    parsed = materialize(corpus.facts(*CYCLE_BREAKING_PARTS, about="import"))
    import_targets = materialize(
        resolve_import_targets(parsed, corpus.sources, corpus.libraries)
    )
    rewrites = output.write(
        "untangled_files", break_import_cycles(corpus.sources, parsed, import_targets)
    )
    output.write(
        "source_files",
        rewriting.build_rewritten_corpus(deduplicate_files(corpus.files), rewrites),
    )
    return rewrites
