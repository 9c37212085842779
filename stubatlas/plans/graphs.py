"""Jobs that analyze dependency graphs supplied as ``module_nodes`` and ``module_edges``, without source code."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import isnull

from stubatlas.graph import breaking, centrality, components, cuts, ordering, reach
from stubatlas.graph.model import Graph
from stubatlas.keys import EDGE_KEY
from stubatlas.sources.tables import Output, read_table


def _read_graph(spark: SparkSession, data_dir: str) -> Graph:
    return Graph.cleaned(
        read_table(spark, data_dir, "module_nodes"),
        read_table(spark, data_dir, "module_edges"),
    )


def dependency_cycles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the modules in dependency cycles, grouped by strongly connected component."""
    return components.cyclic_components(_read_graph(spark, data_dir))


def break_cycles(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Mark each edge with the cycle-breaking round that drops it, and write the remaining DAG as ``kept_edges``."""
    output = Output(spark, output_dir)
    edges = output.write(
        "marked_edges", breaking.break_cycles(_read_graph(spark, data_dir))
    )
    output.write(
        "kept_edges", edges.filter(isnull("dropped_in_round")).select(*EDGE_KEY)
    )
    return edges


def topological_order(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the topological order of modules, dependencies first."""
    return ordering.topological_order(_read_graph(spark, data_dir))


def cycle_witnesses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one shortest cycle per strongly connected component to show which imports to remove."""
    return cuts.cycle_witnesses(_read_graph(spark, data_dir))


def minimal_cycle_cuts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find a minimal feedback arc set: edges whose removal breaks all cycles, with no redundant removals."""
    return cuts.minimal_cycle_cuts(_read_graph(spark, data_dir))


def independent_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group modules into weakly connected components, which can be worked on independently."""
    return components.independent_groups(_read_graph(spark, data_dir))


def transitive_reach(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each module's direct and transitive dependencies and dependents."""
    return reach.transitive_reach(_read_graph(spark, data_dir))


def module_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each module's PageRank centrality within its workspace."""
    return centrality.page_rank(_read_graph(spark, data_dir))
