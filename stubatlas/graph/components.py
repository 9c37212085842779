"""Strongly connected components (SCCs) and weakly connected components, each identified by its smallest path."""

from collections import Counter, defaultdict
from collections.abc import Iterable, Iterator
from dataclasses import replace
from itertools import cycle
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    concat_ws,
    count,
    count_distinct,
    lit,
    when,
    xxhash64,
)

from stubatlas.frames import union_all
from stubatlas.graph.blocks import BLOCK_KEY, BlockedEdges
from stubatlas.graph.model import Graph, join_edge_endpoints
from stubatlas.graph.propagation import MIN_VALUE, propagate
from stubatlas.keys import EDGE_KEY, FILE_KEY, ROOT_KEY
from stubatlas.scaling.skew import lookup_join, split_by_group_size
from stubatlas.scaling.tasks import map_groups
from stubatlas.settings import GRAPH_ROWS_PER_TASK
from stubatlas.sources.storage import materialize

COMPONENT_KEY = ["root_id", "component"]
# Identifies an edge partition that no cycle crosses. ``is_component`` marks partitions known to be exactly one SCC.
_PART_KEY = ["root_id", "part"]


def find_sccs_local(edges: Iterable[tuple[str, str]]) -> dict[str, str]:
    """Map every node on a cycle to its SCC, using an iterative version of Tarjan's algorithm."""
    successors = defaultdict(list)
    for path, dep_path in edges:
        successors[path].append(dep_path)
    scc_by_node = {}
    lowlink = {}
    scc_stack = []
    assigned = set()
    dfs_stack = [(None, 0, iter(successors))]
    while dfs_stack:
        node, index, remaining = dfs_stack[-1]
        successor = next(
            (neighbor for neighbor in remaining if neighbor not in lowlink), None
        )
        if successor is not None:
            lowlink[successor] = len(scc_stack)
            dfs_stack.append(
                (successor, len(scc_stack), iter(successors.get(successor, ())))
            )
            scc_stack.append(successor)
            continue
        dfs_stack.pop()
        successor_lowlinks = [
            lowlink[neighbor]
            for neighbor in successors.get(node, ())
            if neighbor not in assigned
        ]
        lowlink[node] = min([index, *successor_lowlinks])
        if lowlink[node] == index:
            members, scc_stack[index:] = scc_stack[index:], []
            assigned.update(members)
            if successor_lowlinks:
                scc_by_node.update(dict.fromkeys(members, min(members)))
    return scc_by_node


def _find_cycle_edges_local(
    edges: Iterator[tuple[str, str]],
) -> Iterator[tuple[str, str, str, int]]:
    edges = list(edges)
    scc_by_node = find_sccs_local(edges)
    sizes = Counter(scc_by_node.values())
    for path, dep_path in edges:
        if path in scc_by_node and scc_by_node[path] == scc_by_node.get(dep_path):
            yield path, dep_path, scc_by_node[path], sizes[scc_by_node[path]]


def _find_cycle_edges_per_group(edges: DataFrame, keys: list[str]) -> DataFrame:
    output_schema = (
        "path string, dep_path string, component string, component_size bigint"
    )
    return map_groups(
        edges.select(*keys, "path", "dep_path"),
        keys,
        _find_cycle_edges_local,
        output_schema,
    ).drop("part")


def _split_by_blocks(graph: Graph) -> DataFrame:
    """Partition edges by block, with a separate partition for transit edges.

    A cycle either stays within one block or uses only transit edges, which are few if the graph has good locality.
    """
    edges = BlockedEdges.cut(graph.weighted_edges()).with_transit()
    partition_key = when(col("is_transit"), -1).otherwise(col("block"))
    return edges.select(
        *EDGE_KEY, partition_key.alias("part"), lit(False).alias("is_component")
    )


def _split_by_landmarks(graph: Graph) -> DataFrame:
    """Keep the edges whose endpoints have the same minimum upstream label and minimum downstream label.

    All nodes in an SCC share both labels, so cycles are preserved. Hashing the labels partitions any graph as evenly
    as random pivots would. A partition whose two labels are equal is a single SCC.
    """
    labels = graph.nodes.select(
        *FILE_KEY, concat_ws("/", F.hex(xxhash64("path")), "path").alias("value")
    )
    upstream = propagate(graph, labels, MIN_VALUE).withColumnRenamed(
        "value", "upstream"
    )
    downstream = propagate(graph.reversed(), labels, MIN_VALUE).withColumnRenamed(
        "value", "downstream"
    )
    edges = join_edge_endpoints(
        graph.edges, materialize(upstream.join(downstream, FILE_KEY))
    )
    labels_match = (col("upstream") == col("dep_upstream")) & (
        col("downstream") == col("dep_downstream")
    )
    partition_key = array("upstream", "downstream")
    is_component = col("upstream") == col("downstream")
    return edges.filter(labels_match).select(
        *EDGE_KEY, partition_key.alias("part"), is_component.alias("is_component")
    )


def _add_component_columns(scc_edges: DataFrame) -> DataFrame:
    """Add component and component_size to the edges of partitions that are each a single SCC."""
    component_stats = scc_edges.groupBy(*_PART_KEY).agg(
        F.min("path").alias("component"), count_distinct("path").alias("component_size")
    )
    return lookup_join(scc_edges, component_stats, _PART_KEY).drop(
        "part", "is_component"
    )


def find_cycle_edges(graph: Graph) -> DataFrame:
    """Return the edges on a cycle, including self-loops: root_id, path, dep_path, component, component_size.

    Large graphs are split alternately by block (cheap) and by label propagation (guaranteed to make progress) until
    each partition fits in a task or is a single SCC.
    """
    results = [_find_cycle_edges_per_group(graph.in_small_roots(graph.edges), ROOT_KEY)]
    pending_graph = None if graph.fits else graph.large_part()
    splitters = cycle([_split_by_blocks, _split_by_landmarks])
    max_rows = GRAPH_ROWS_PER_TASK.of(graph.edges.sparkSession)
    while pending_graph is not None:
        partitions = materialize(next(splitters)(pending_graph))
        small_partitions, large_partitions = split_by_group_size(
            partitions.filter(~col("is_component")), _PART_KEY, max_rows
        )
        results += [
            _find_cycle_edges_per_group(small_partitions, _PART_KEY),
            _add_component_columns(partitions.filter("is_component")),
        ]
        pending_graph = (
            None
            if large_partitions is None
            else Graph.from_edges(large_partitions.select(*EDGE_KEY))
        )
    return union_all(results)


def cyclic_components(graph: Graph) -> DataFrame:
    """Return one row per node on a cycle: root_id, path, component, component_size."""
    return find_cycle_edges(graph).drop("dep_path").distinct()


class Condensation(NamedTuple):
    """The DAG of SCCs, and a mapping from each original node to its component and component_size."""

    graph: Graph
    members: DataFrame


def condense(graph: Graph) -> Condensation:
    """Contract each SCC to a single node."""
    members = graph.nodes.join(cyclic_components(graph), FILE_KEY, "left").fillna(
        {"component_size": 1}
    )
    members = materialize(
        members.withColumn("component", coalesce("component", "path"))
    )
    edges = join_edge_endpoints(graph.edges, members.drop("component_size"))
    edges = edges.select(
        "root_id",
        col("component").alias("path"),
        col("dep_component").alias("dep_path"),
    )
    edges = edges.filter(col("path") != col("dep_path")).distinct()
    nodes = members.filter(col("path") == col("component")).select(*FILE_KEY)
    return Condensation(replace(graph, nodes=nodes, edges=edges), members)


def _find_weak_components_local(
    edges: Iterator[tuple[str, str]],
) -> Iterable[tuple[str, str]]:
    return find_sccs_local(
        pair for edge in edges for pair in (edge, edge[::-1])
    ).items()


def _find_weak_components_per_group(edges: DataFrame, keys: list[str]) -> DataFrame:
    return map_groups(
        edges.select(*keys, "path", "dep_path"),
        keys,
        _find_weak_components_local,
        "path string, group_path string",
    )


def _find_weak_components(graph: Graph) -> DataFrame:
    """Return the weakly connected component ID (group_path) of every node that has an edge.

    For large graphs, components are computed per block, and those that share a node form a smaller graph that is
    solved recursively. The number of steps therefore grows slowly with the length of the dependency chains.
    """
    small_root_components = _find_weak_components_per_group(
        graph.in_small_roots(graph.edges), ROOT_KEY
    )
    if graph.fits:
        return small_root_components
    block_components = materialize(
        _find_weak_components_per_group(
            BlockedEdges.cut(graph.large_part().edges).edges, BLOCK_KEY
        )
    )
    representatives = materialize(
        block_components.groupBy(*FILE_KEY).agg(F.min("group_path").alias("leader"))
    )
    merge_edges = block_components.join(representatives, FILE_KEY).filter(
        col("group_path") != col("leader")
    )
    merged = _find_weak_components(
        Graph.from_edges(
            merge_edges.select("root_id", "leader", "group_path")
            .distinct()
            .toDF(*EDGE_KEY)
        )
    )
    large_root_components = lookup_join(
        representatives,
        merged.withColumnRenamed("path", "leader"),
        ["root_id", "leader"],
        "left",
    )
    return small_root_components.unionByName(
        large_root_components.select(
            *FILE_KEY, coalesce("group_path", "leader").alias("group_path")
        )
    )


def independent_groups(graph: Graph) -> DataFrame:
    """Return every node with the ID (group_path) and size (group_size) of its weakly connected component."""
    groups = graph.nodes.join(_find_weak_components(graph), FILE_KEY, "left")
    groups = materialize(
        groups.withColumn("group_path", coalesce("group_path", "path"))
    )
    sizes = groups.groupBy("root_id", "group_path").agg(count("*").alias("group_size"))
    return lookup_join(groups, sizes, ["root_id", "group_path"]).select(
        *FILE_KEY, "group_path", "group_size"
    )
