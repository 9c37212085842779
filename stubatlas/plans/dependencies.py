"""Jobs that analyze imports and file dependencies."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, inline, isnotnull

from stubatlas.functions import modules
from stubatlas.graph.model import Graph, with_dependency_lists
from stubatlas.graph.ordering import build_order_report, topological_order
from stubatlas.keys import EDGE_KEY, FILE_KEY, LIBRARY_KEY
from stubatlas.operators import dependencies
from stubatlas.operators.facts import summarize_facts
from stubatlas.plans.corpus import NAME_PARTS, Corpus
from stubatlas.settings import Exclusions
from stubatlas.sources.storage import materialize
from stubatlas.sources.tables import Output


def module_imports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the module names each file imports, with relative imports resolved."""
    return dependencies.extract_module_imports(
        Corpus.read(spark, data_dir).facts("imports", about="import")
    )


def resolve_relative(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve each distinct relative import to an absolute name, or null if it points outside the workspace."""
    imports = (
        Corpus.read(spark, data_dir)
        .facts("imports", about="import")
        .select(*FILE_KEY, inline("imports"))
    )
    relative_imports = (
        imports.filter(col("level") > 0).select(*FILE_KEY, "level", "module").distinct()
    )
    return relative_imports.withColumn(
        "name", modules.resolve_relative_import("path", col("module"), col("level"))
    )


def name_references(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the unqualified names that each file calls or accesses an attribute on."""
    return dependencies.explode_names(
        Corpus.read(spark, data_dir).facts("refs"), "refs"
    )


def dependency_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each file's candidate dependencies: the union of its imports and name references."""
    return dependencies.explode_names(
        summarize_facts(Corpus.read(spark, data_dir).facts(*NAME_PARTS)), "names"
    )


def approx_distinct_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the number of distinct dependency names per workspace and across the corpus."""
    return dependencies.approx_distinct_names(
        summarize_facts(Corpus.read(spark, data_dir).facts(*NAME_PARTS)).distinct()
    )


def dependency_edges(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the edges of the file dependency graph."""
    return Output(spark, output_dir).write(
        "dependency_edges", Corpus.read(spark, data_dir).edges()
    )


def dependency_lists(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every Python file with a sorted list of the files it depends on."""
    corpus = Corpus.read(spark, data_dir)
    return with_dependency_lists(
        corpus.sources.select(*FILE_KEY).distinct(), corpus.edges()
    )


def dependency_order(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the topological order of all Python files, dependencies first.

    The ``import_cycles`` table lists the files in each cycle; ``dropped_in_round`` marks those chosen to break it.
    """
    report = materialize(build_order_report(Corpus.read(spark, data_dir).graph()))
    output = Output(spark, output_dir)
    cyclic_files = report.filter(isnotnull("component"))
    output.write(
        "import_cycles",
        cyclic_files.select(
            *FILE_KEY, "component", "component_size", "dropped_in_round"
        ),
    )
    return output.write(
        "dependency_order",
        report.select(*FILE_KEY, "level", "position", "cycle_broken", "dependencies"),
    )


def library_dependencies(
    spark: SparkSession, data_dir: str, *, exclusions: Exclusions = Exclusions()
) -> DataFrame:
    """Return the weighted dependencies between libraries in each workspace."""
    corpus = Corpus.read(spark, data_dir, exclusions)
    return dependencies.library_dependencies(corpus.edges(), corpus.owners())


def library_order(
    spark: SparkSession, data_dir: str, *, exclusions: Exclusions = Exclusions()
) -> DataFrame:
    """Compute the topological order of libraries, dependencies first."""
    corpus = Corpus.read(spark, data_dir, exclusions)
    owners = materialize(corpus.owners())
    library_edges = dependencies.library_dependencies(corpus.edges(), owners).select(
        *LIBRARY_KEY, "dep_library_path"
    )
    graph = Graph.of(
        owners.select(*LIBRARY_KEY).distinct().toDF(*FILE_KEY),
        library_edges.toDF(*EDGE_KEY),
    )
    return topological_order(graph).withColumnRenamed("path", "library_path")


def external_packages(
    spark: SparkSession, data_dir: str, *, exclusions: Exclusions = Exclusions()
) -> DataFrame:
    """Return usage counts for each package that libraries import from outside their own workspace."""
    corpus = Corpus.read(spark, data_dir, exclusions)
    facts = corpus.facts("imports", only=corpus.not_excluded, about="import")
    return dependencies.count_external_packages(facts, corpus.files, corpus.libraries)


def missed_dependencies(
    spark: SparkSession, data_dir: str, *, exclusions: Exclusions = Exclusions()
) -> DataFrame:
    """Find imports between files that exact module name matching misses."""
    corpus = Corpus.read(spark, data_dir, exclusions)
    facts = materialize(corpus.facts("imports+names", "refs", about="import"))
    targets = dependencies.resolve_import_targets(
        facts, corpus.sources, corpus.libraries
    )
    inexact_edges = materialize(targets.filter(~col("is_exact")).select(*EDGE_KEY))
    return dependencies.missed_dependencies(
        inexact_edges,
        dependencies.filter_dependency_edges(inexact_edges, summarize_facts(facts)),
    )
