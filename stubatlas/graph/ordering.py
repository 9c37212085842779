"""Topological ordering (dependencies first): levels, positions, and the critical path."""

from collections import Counter
from collections.abc import Iterator
from graphlib import TopologicalSorter
from itertools import groupby
from operator import itemgetter

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, isnotnull, lit

from stubatlas.frames import union_all
from stubatlas.graph.breaking import (
    build_cycle_report,
    victims_in_task,
    drop_break_node_dependencies,
)
from stubatlas.graph.components import find_sccs_local
from stubatlas.graph.model import Graph, with_dependency_lists
from stubatlas.graph.propagation import LONGEST_PATH, propagate
from stubatlas.keys import EDGE_KEY, FILE_KEY, ROOT_KEY
from stubatlas.scaling.skew import lookup_join
from stubatlas.scaling.tasks import map_groups
from stubatlas.scaling.windows import with_row_number
from stubatlas.sources.storage import materialize


def compute_levels(dag: Graph) -> DataFrame:
    """Compute each node's ``level``: 0 if it has no dependencies, otherwise 1 plus their maximum level."""
    seeds = dag.nodes.withColumn("value", lit(0))
    return propagate(dag.reversed(), seeds, LONGEST_PATH).withColumnRenamed(
        "value", "level"
    )


def _topological_sort_local(rows: Iterator[tuple[str, str | None]]) -> Iterator[tuple]:
    """Yield a ``build_order_report`` row per node from one root's sorted node rows (null dep_path) and edge rows."""
    deps = {
        path: [dep for _, dep in group if dep is not None]
        for path, group in groupby(rows, itemgetter(0))
    }
    scc_ids = find_sccs_local(
        (path, dep_path) for path in deps for dep_path in deps[path]
    )
    cycle_edges = (
        (path, dep_path)
        for path in scc_ids
        for dep_path in deps[path]
        if dep_path in scc_ids
    )
    break_rounds = {
        break_node: round_number
        for break_node, round_number, _ in victims_in_task(cycle_edges)
    }
    acyclic_deps = deps | dict.fromkeys(break_rounds, ())
    levels = {}
    for path in TopologicalSorter(acyclic_deps).static_order():
        levels[path] = 1 + max(map(levels.get, acyclic_deps[path]), default=-1)
    scc_sizes = Counter(scc_ids.values())
    for position, path in enumerate(sorted(deps, key=levels.get), 1):
        cycle_fields = (
            scc_ids.get(path),
            scc_sizes.get(scc_ids.get(path)),
            break_rounds.get(path),
        )
        yield path, levels[path], position, len(deps), deps[path], *cycle_fields


def _topological_sort_distributed(graph: Graph) -> DataFrame:
    cycles = materialize(build_cycle_report(graph))
    dag = drop_break_node_dependencies(
        graph, cycles.filter(isnotnull("dropped_in_round"))
    )
    ordered = with_row_number(compute_levels(dag), ROOT_KEY, ["level", "path"]).join(
        cycles, FILE_KEY, "left"
    )
    node_counts = graph.nodes.groupBy(*ROOT_KEY).agg(count("*").alias("n_nodes"))
    return lookup_join(
        with_dependency_lists(ordered, graph.edges), node_counts, ROOT_KEY
    )


def build_order_report(graph: Graph) -> DataFrame:
    """Topologically sort a graph, breaking any cycles first. A root that fits in one task takes a single pass.

    Each node's row has its level, its position among the root's n_nodes, its sorted dependencies, cycle_broken and,
    if the node is on a cycle, the columns of ``build_cycle_report``.
    """
    rows = graph.in_small_roots(union_all([graph.edges.select(*EDGE_KEY), graph.nodes]))
    output_schema = (
        "path string, level int, position bigint, n_nodes bigint, dependencies array<string>, "
        "component string, component_size bigint, dropped_in_round int"
    )
    report = map_groups(
        rows,
        ROOT_KEY,
        _topological_sort_local,
        output_schema,
        order=["path", "dep_path"],
    )
    if not graph.fits:
        report = report.unionByName(_topological_sort_distributed(graph.large_part()))
    return report.withColumn("cycle_broken", isnotnull("dropped_in_round"))


def topological_order(graph: Graph) -> DataFrame:
    return build_order_report(graph).select(
        *FILE_KEY, "level", "position", "cycle_broken"
    )


def compute_critical_path(dag: Graph, efforts: DataFrame) -> DataFrame:
    """Return each node's effort, earliest finish time and slack, assuming unlimited workers."""

    def compute_longest_paths(graph: Graph, output_col: str) -> DataFrame:
        weights = efforts.withColumnRenamed("effort", "weight")
        weighted = graph.with_edges(lookup_join(graph.edges, weights, FILE_KEY))
        seeds = graph.nodes.withColumn("value", lit(0).cast("long"))
        return propagate(weighted, seeds, LONGEST_PATH).withColumnRenamed(
            "value", output_col
        )

    metrics = union_all(
        [
            efforts,
            compute_longest_paths(dag.reversed(), "before"),
            compute_longest_paths(dag, "after"),
        ]
    )
    times = metrics.groupBy(*FILE_KEY).agg(
        *(F.max(name).alias(name) for name in ("effort", "before", "after"))
    )
    times = materialize(
        times.withColumn("earliest_finish", col("before") + col("effort"))
    )
    makespans = times.groupBy(*ROOT_KEY).agg(F.max("earliest_finish").alias("length"))
    slack = col("length") - col("after") - col("earliest_finish")
    return lookup_join(times, makespans, ROOT_KEY).select(
        *FILE_KEY, "effort", "earliest_finish", slack.alias("slack")
    )
