"""Break cycles in rounds by dropping the outgoing edges of one node per strongly connected component (SCC).

That node, the break node, is the SCC's smallest path. A naive implementation takes one pass per round, and a dense SCC
needs nearly one round per node. However, a node is a break node if and only if it is the smallest node on some cycle,
so an SCC can be split at any pivot: SCCs among the larger nodes are solved independently and contracted to single
nodes in the remaining graph. This bisection takes a logarithmic number of passes (Tarjan, "An improved algorithm for
hierarchical clustering using strong components", 1983). A break node's round is the number of break nodes whose SCCs
contained it.
"""

from collections import defaultdict
from collections.abc import Collection, Iterable, Iterator
from itertools import count

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    get,
    isnull,
    least,
    lit,
    row_number,
    sort_array,
    when,
    xxhash64,
)

from stubatlas.frames import union_all
from stubatlas.graph.components import (
    COMPONENT_KEY,
    find_sccs_local,
    find_cycle_edges,
    cyclic_components,
)
from stubatlas.graph.model import Graph, join_edge_endpoints
from stubatlas.graph.propagation import LONGEST_PATH, propagate
from stubatlas.keys import EDGE_KEY, FILE_KEY, ROOT_KEY
from stubatlas.scaling.skew import lookup_join, split_by_group_size
from stubatlas.scaling.tasks import map_groups
from stubatlas.settings import GRAPH_ROWS_PER_TASK
from stubatlas.sources.storage import materialize

Edge = tuple[str, str]
# The sample size only affects how evenly an SCC is split; any pivot yields the same break nodes.
_PIVOT_SAMPLE_SIZE = 101


def find_cycle_break_nodes(graph: Graph) -> DataFrame:
    """Return the nodes whose outgoing edges are dropped: root_id, path, dropped_in_round and original component."""
    break_nodes = _find_break_nodes_per_group(
        graph.in_small_roots(graph.edges), ROOT_KEY
    )
    return (
        break_nodes
        if graph.fits
        else break_nodes.unionByName(
            _find_break_nodes_in_sccs(materialize(find_cycle_edges(graph.large_part())))
        )
    )


def build_cycle_report(graph: Graph) -> DataFrame:
    """Return every node on a cycle with component and component_size; ``dropped_in_round`` is set for break nodes."""
    scc_edges = materialize(find_cycle_edges(graph))
    return (
        scc_edges.drop("dep_path")
        .distinct()
        .join(_find_break_nodes_in_sccs(scc_edges).drop("component"), FILE_KEY, "left")
    )


def break_cycles(graph: Graph) -> DataFrame:
    """Return every edge with ``dropped_in_round``, which is null for edges that remain in the acyclic graph."""
    return lookup_join(
        graph.edges, find_cycle_break_nodes(graph), FILE_KEY, "left"
    ).select(*EDGE_KEY, "dropped_in_round")


def drop_break_node_dependencies(graph: Graph, break_nodes: DataFrame) -> Graph:
    """Return the acyclic graph obtained by dropping the outgoing edges of ``break_nodes``."""
    return graph.with_edges(
        lookup_join(graph.edges, break_nodes.select(*FILE_KEY), FILE_KEY, "left_anti")
    )


def _split_at_pivot(
    edges: Collection[Edge], pivot: str
) -> tuple[Iterable[list[Edge]], set[Edge]]:
    """Return the SCCs among nodes >= ``pivot``, and the remaining edges with each such SCC contracted to one node."""
    scc_by_node = find_sccs_local(edge for edge in edges if min(edge) >= pivot)
    inner_sccs, outer_edges = defaultdict(list), set()
    for path, dep_path in edges:
        if path in scc_by_node and scc_by_node[path] == scc_by_node.get(dep_path):
            inner_sccs[scc_by_node[path]].append((path, dep_path))
        else:
            outer_edges.add(
                (scc_by_node.get(path, path), scc_by_node.get(dep_path, dep_path))
            )
    return inner_sccs.values(), outer_edges


def _find_break_parents(edges: Iterable[Edge]) -> Iterator[tuple[str, str]]:
    """Pair each break node with itself, and each node with the last other break node whose SCC contained it."""
    sccs, _ = _split_at_pivot(list(edges), "")
    # Each entry pairs an SCC with a bound: its nodes at or above that path are known to form no cycle.
    stack = [(scc, None) for scc in sccs]
    while stack:
        scc, acyclic_from = stack.pop()
        nodes = {path for path, _ in scc}
        candidates = sorted(
            node for node in nodes if acyclic_from is None or node < acyclic_from
        )
        if len(candidates) == 1:
            yield from ((node, candidates[0]) for node in nodes)
        else:
            pivot = candidates[len(candidates) // 2]
            inner_sccs, outer_edges = _split_at_pivot(scc, pivot)
            stack += [
                (outer_edges, pivot),
                *((inner_scc, acyclic_from) for inner_scc in inner_sccs),
            ]


def victims_in_task(edges: Iterator[Edge]) -> Iterator[tuple[str, int, str]]:
    """Yield (break node, round, component) tuples for a graph that fits in a single task."""
    pairs = list(_find_break_parents(edges))
    parents = {node: break_node for node, break_node in pairs if node != break_node}
    results = {}
    for break_node in sorted({break_node for _, break_node in pairs}):
        parent_round, component = (
            results[parents[break_node]] if break_node in parents else (0, break_node)
        )
        results[break_node] = (parent_round + 1, component)
        yield break_node, *results[break_node]


def _find_break_nodes_per_group(edges: DataFrame, keys: list[str]) -> DataFrame:
    output_schema = "path string, dropped_in_round int, component string"
    break_nodes = map_groups(
        edges.select(*keys, "path", "dep_path"), keys, victims_in_task, output_schema
    )
    return break_nodes.select(*FILE_KEY, "dropped_in_round", "component")


def _find_break_nodes_in_sccs(scc_edges: DataFrame) -> DataFrame:
    """Find break nodes in materialized ``find_cycle_edges`` output. Each SCC is sized and solved independently."""
    max_rows = GRAPH_ROWS_PER_TASK.of(scc_edges.sparkSession)
    small_sccs, large_sccs = split_by_group_size(
        scc_edges.drop("component_size"), COMPONENT_KEY, max_rows
    )
    break_nodes = _find_break_nodes_per_group(
        small_sccs.withColumnRenamed("component", "tangle"), ["root_id", "tangle"]
    )
    return (
        break_nodes
        if large_sccs is None
        else break_nodes.unionByName(_find_break_nodes_distributed(large_sccs))
    )


def _find_break_nodes_distributed(scc_edges: DataFrame) -> DataFrame:
    """Link each break node to its parent and compute its round as its depth in the resulting forest."""
    parents = materialize(_find_break_parents_distributed(scc_edges))
    break_nodes = parents.filter(col("path") == col("victim")).select(*FILE_KEY)
    parent_edges = parents.filter(col("path") != col("victim")).join(
        break_nodes, FILE_KEY, "left_semi"
    )
    forest = Graph.of(
        break_nodes, parent_edges.select("root_id", "victim", "path").toDF(*EDGE_KEY)
    )
    depths = propagate(forest, forest.nodes.withColumn("value", lit(1)), LONGEST_PATH)
    members = scc_edges.select(*FILE_KEY, "component").distinct()
    return depths.withColumnRenamed("value", "dropped_in_round").join(members, FILE_KEY)


def _choose_pivots(scc_edges: DataFrame, use_smallest: bool) -> DataFrame:
    """Choose a pivot per SCC that may have a second break node: the smallest or approximate median candidate."""
    may_be_on_cycle = isnull("acyclic_from") | (col("path") < col("acyclic_from"))
    candidates = scc_edges.filter((col("path") > col("component")) & may_be_on_cycle)
    if use_smallest:
        return candidates.groupBy(*COMPONENT_KEY).agg(F.min("path").alias("pivot"))
    sample_rank = row_number().over(
        Window.partitionBy(*COMPONENT_KEY).orderBy(xxhash64("path", "dep_path"))
    )
    sample = candidates.withColumn("draw", sample_rank).filter(
        col("draw") <= _PIVOT_SAMPLE_SIZE
    )
    median = get(sort_array(collect_list("path")), (F.count("*") / 2).cast("int"))
    return sample.groupBy(*COMPONENT_KEY).agg(median.alias("pivot"))


def _find_break_parents_distributed(scc_edges: DataFrame) -> DataFrame:
    """Split all SCCs in parallel until each subgraph fits in a task or has only one candidate break node."""
    max_rows = GRAPH_ROWS_PER_TASK.of(scc_edges.sparkSession)
    large_sccs = scc_edges.withColumn("acyclic_from", lit(None).cast("string"))
    results = []
    for step in count():
        # A median pivot bisects any SCC. Periodically try the smallest, which resolves a simple cycle in one step.
        pivots = materialize(_choose_pivots(large_sccs, use_smallest=step % 5 == 0))
        resolved_sccs = large_sccs.join(pivots, COMPONENT_KEY, "left_anti")
        results.append(
            resolved_sccs.select(*FILE_KEY, col("component").alias("victim")).distinct()
        )
        if pivots.isEmpty():
            break
        small_sccs, large_sccs = split_by_group_size(
            _split_at_pivot_distributed(lookup_join(large_sccs, pivots, COMPONENT_KEY)),
            COMPONENT_KEY,
            max_rows,
        )
        small_scc_edges = small_sccs.select(*COMPONENT_KEY, "path", "dep_path")
        results.append(
            map_groups(
                small_scc_edges,
                COMPONENT_KEY,
                _find_break_parents,
                "path string, victim string",
            ).drop("component")
        )
        if large_sccs is None:
            break
    return union_all(results)


def _split_at_pivot_distributed(scc_edges: DataFrame) -> DataFrame:
    """Apply the distributed equivalent of ``_split_at_pivot`` to materialized SCC edges with a ``pivot`` column."""
    upper_edges = scc_edges.filter(least("path", "dep_path") >= col("pivot"))
    members = cyclic_components(Graph.from_edges(upper_edges.select(*EDGE_KEY))).select(
        *FILE_KEY, col("component").alias("nested")
    )
    edges = join_edge_endpoints(scc_edges, materialize(members), "left")
    # An SCC's smallest node also represents the contracted SCC in the enclosing one, so it may appear in members.
    src_scc = when(col("path") >= col("pivot"), col("nested"))
    dst_scc = when(col("dep_path") >= col("pivot"), col("dep_nested"))

    def select_inner_or_outer(alias: str, inner_col: str, outer_expr: Column) -> Column:
        return (
            when(src_scc == dst_scc, col(inner_col)).otherwise(outer_expr).alias(alias)
        )

    split_edges = edges.select(
        "root_id",
        select_inner_or_outer("component", "nested", col("component")),
        select_inner_or_outer("acyclic_from", "acyclic_from", col("pivot")),
        select_inner_or_outer("path", "path", coalesce(src_scc, "path")),
        select_inner_or_outer("dep_path", "dep_path", coalesce(dst_scc, "dep_path")),
    )
    return materialize(split_edges.distinct())
