"""Impact analysis jobs that traverse the full dependency graph, including fully implemented files."""

from pyspark.sql import DataFrame, SparkSession

from stubatlas.graph import reach
from stubatlas.keys import FILE_KEY
from stubatlas.operators import impact, planning
from stubatlas.operators.dependencies import dependency_edges
from stubatlas.operators.facts import summarize_facts
from stubatlas.plans.corpus import NAME_PARTS, Corpus
from stubatlas.settings import Exclusions
from stubatlas.sources.storage import materialize
from stubatlas.sources.tables import read_table


def top_blocking_stubs(
    spark: SparkSession, data_dir: str, *, exclusions: Exclusions = Exclusions()
) -> DataFrame:
    """Return the ten stub files with the most dependents in each workspace."""
    annotated = Corpus.read(spark, data_dir, exclusions).annotated_graph()
    return impact.top_blocking_stubs(annotated.graph, annotated.stub_files)


def hidden_stub_dependencies(
    spark: SparkSession, data_dir: str, *, exclusions: Exclusions = Exclusions()
) -> DataFrame:
    """Find dependencies between stub files that exist only via implemented files, which the work plan misses."""
    annotated = Corpus.read(spark, data_dir, exclusions).annotated_graph()
    steps = planning.order_stub_files(materialize(annotated.stub_files)).select(
        *FILE_KEY, "step"
    )
    return impact.hidden_stub_dependencies(annotated.graph, materialize(steps))


def relevant_tests(
    spark: SparkSession, data_dir: str, *, exclusions: Exclusions = Exclusions()
) -> DataFrame:
    """Find the test files to run after each stub file is implemented."""
    annotated = Corpus.read(spark, data_dir, exclusions).annotated_graph()
    return impact.relevant_tests(
        annotated.graph, annotated.stub_files, annotated.test_files
    )


def change_impact(
    spark: SparkSession, data_dir: str, *, exclusions: Exclusions = Exclusions()
) -> DataFrame:
    """Return every file directly or transitively affected by the edits, flagging test files to rerun."""
    annotated = Corpus.read(spark, data_dir, exclusions).annotated_graph()
    return impact.change_impact(
        annotated.graph, read_table(spark, data_dir, "file_edits"), annotated.test_files
    )


def blocked_functions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find implemented functions that are blocked by a direct or transitive call to a stub."""
    facts = Corpus.read(spark, data_dir).facts("functions+calls", *NAME_PARTS)
    modules = materialize(
        summarize_facts(impact.with_module_functions(facts)).distinct()
    )
    return impact.blocked_functions(modules, dependency_edges(modules))


def approx_dependents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each file's number of transitive dependents without computing the transitive closure."""
    return reach.approx_dependents(Corpus.read(spark, data_dir).graph())
