"""Help resolve cycles: find a shortest cycle per strongly connected component (SCC) and a minimal feedback edge set."""

import random
from collections import defaultdict
from collections.abc import Iterable, Iterator

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    isnotnull,
    isnull,
    lit,
    size,
    sort_array,
    struct,
)

from stubatlas.frames import union_all
from stubatlas.graph.components import COMPONENT_KEY, find_sccs_local, find_cycle_edges
from stubatlas.graph.model import Graph, add_dep_prefix
from stubatlas.graph.propagation import MIN_HOPS, NEAREST_SEED, propagate
from stubatlas.keys import DEPENDENCY_KEY, EDGE_KEY, FILE_KEY
from stubatlas.scaling.skew import lookup_join, split_by_group_size
from stubatlas.scaling.tasks import map_groups
from stubatlas.settings import GRAPH_ROWS_PER_TASK
from stubatlas.sources.storage import materialize

AdjacencyMap = dict[str, set[str]]


def cycle_witnesses(graph: Graph) -> DataFrame:
    """Return the shortest cycle through each SCC's smallest ``path``, breaking ties lexicographically.

    Computes each node's distance back to the start node, then builds the cycle by always following the dependency
    with the smallest distance. This avoids enumerating partial cycles.
    """
    cycle_graph = graph.with_edges(materialize(find_cycle_edges(graph)))
    start_nodes = cycle_graph.edges.select(
        "root_id", col("component").alias("path")
    ).distinct()
    distances = propagate(
        cycle_graph.reversed(), start_nodes.withColumn("value", lit(0)), MIN_HOPS
    )
    candidates = lookup_join(
        cycle_graph.edges, add_dep_prefix(distances), DEPENDENCY_KEY
    )
    next_hops = candidates.groupBy(*FILE_KEY).agg(
        F.min(struct("dep_value", "dep_path"))["dep_path"].alias("dep_path")
    )
    seed_value = struct(lit(0).alias("index"), col("path").alias("component"))
    cycle_nodes = propagate(
        graph.with_edges(next_hops),
        start_nodes.withColumn("value", seed_value),
        NEAREST_SEED,
    )
    return (
        cycle_nodes.select(*FILE_KEY, "value.*")
        .groupBy(*COMPONENT_KEY)
        .agg(sort_array(collect_list(struct("index", "path")))["path"].alias("cycle"))
        .withColumn("cycle_length", size("cycle"))
    )


def minimal_cycle_cuts(graph: Graph) -> DataFrame:
    """Return every cycle edge with its component and a ``cut`` flag that marks a minimal feedback edge set.

    Each step splits an SCC by cutting the edges into its entry node with the highest in-degree (ties go to the
    greatest path). Initially every node is an entry; in a nested SCC, the entries are the nodes with an uncut incoming
    edge from the rest of the parent SCC. An entry therefore still reaches every node of its SCC, so restoring any cut
    edge would create a cycle. SCCs too large for one task are split with joins until their parts fit; the local and
    distributed implementations produce the same cuts.
    """
    scc_edges = find_cycle_edges(graph).withColumns(
        {"origin": col("component"), "is_entry": lit(True)}
    )
    if graph.fits:
        return _cut_edges_per_component(scc_edges)
    results = []
    while True:
        small, large = split_by_group_size(
            materialize(scc_edges),
            COMPONENT_KEY,
            GRAPH_ROWS_PER_TASK.of(scc_edges.sparkSession),
        )
        results.append(_cut_edges_per_component(small))
        if large is None:
            return union_all(results)
        resolved, scc_edges = _cut_edges_into_entry(large)
        results.append(resolved)


def _cut_edges_into_entry(scc_edges: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Run one distributed cut step. Return the resolved edges (cut or on no cycle) and the remaining SCC edges."""
    in_degrees = (
        scc_edges.filter("is_entry").groupBy(*COMPONENT_KEY, "dep_path").count()
    )
    top_entries = in_degrees.groupBy(*COMPONENT_KEY).agg(
        F.max(struct("count", "dep_path"))["dep_path"].alias("entry")
    )
    edges = lookup_join(scc_edges, top_entries, COMPONENT_KEY)
    edges = materialize(
        edges.select(
            *EDGE_KEY, "origin", (col("dep_path") == col("entry")).alias("cut")
        )
    )
    uncut_graph = Graph.from_edges(edges.filter(~col("cut")).select(*EDGE_KEY))
    edges = materialize(edges.join(find_cycle_edges(uncut_graph), EDGE_KEY, "left"))
    resolved = edges.filter(isnull("component"))
    remaining = edges.filter(isnotnull("component")).drop("cut")
    next_entries = resolved.select(
        *DEPENDENCY_KEY, lit(True).alias("is_entry")
    ).distinct()
    remaining = lookup_join(remaining, next_entries, DEPENDENCY_KEY, "left").fillna(
        {"is_entry": False}
    )
    return (
        resolved.select(*EDGE_KEY, col("origin").alias("component"), "cut"),
        remaining,
    )


def _cut_edges_per_component(scc_edges: DataFrame) -> DataFrame:
    keys = [*COMPONENT_KEY, "origin"]
    edges = scc_edges.select(*keys, "path", "dep_path", "is_entry")
    resolved = map_groups(
        edges, keys, cuts_in_task, "path string, dep_path string, cut boolean"
    )
    return resolved.select(*EDGE_KEY, col("origin").alias("component"), "cut")


class _SearchTree:
    """BFS tree of the members reachable from a pivot. Removing a member only requires searching its subtree again."""

    def __init__(
        self,
        pivot: str,
        members: set[str],
        successors: AdjacencyMap,
        predecessors: AdjacencyMap,
    ):
        self.members = members
        self.onward = successors
        self.backward = predecessors
        self.children = {}
        self._grow(pivot, set(members))

    def _grow(self, start: str, unvisited: set[str]) -> None:
        unvisited.remove(start)
        queue = [start]
        for node in queue:
            self.children[node] = self.onward[node] & unvisited
            unvisited -= self.children[node]
            queue += self.children[node]

    def lost_with(self, removed_node: str) -> set[str]:
        """Remove a member from the tree and return the other members that become unreachable."""
        subtree = [removed_node]
        for node in subtree:
            subtree += self.children.pop(node, ())
        unreachable = self.members.intersection(subtree[1:])
        for node in subtree:
            if node in unreachable and (
                parents := self.children.keys() & self.backward[node] & self.members
            ):
                self.children[parents.pop()].add(node)
                self._grow(node, unreachable)
        return unreachable


def cuts_in_task(
    edges: Iterable[tuple[str, str, bool]],
) -> Iterator[tuple[str, str, bool]]:
    """Run the ``minimal_cycle_cuts`` algorithm in memory on one SCC, given as (path, dep_path, is_entry) edges.

    After a cut, the SCC containing a random pivot is usually the largest part and is not recomputed. The choice of
    pivot affects only the running time.
    """
    successors = defaultdict(set)
    predecessors = defaultdict(set)
    initial_entries = set()
    cuts = set()
    for path, dep_path, is_entry in edges:
        successors[path].add(dep_path)
        predecessors[dep_path].add(path)
        if is_entry:
            initial_entries.add(dep_path)
    pending_sccs = [(set(successors), initial_entries)]
    while pending_sccs:
        members, entries = pending_sccs.pop()
        pivot = random.choice(list(members))
        trees = _SearchTree(pivot, members, successors, predecessors), _SearchTree(
            pivot, members, predecessors, successors
        )
        while members:
            _, entry = max(
                (len(predecessors[node] & members), node) for node in entries
            )
            cuts.update((path, entry) for path in predecessors[entry] & members)
            detached, sccs = trees[0].lost_with(entry) | trees[1].lost_with(
                entry
            ), defaultdict(set)
            for node, scc_id in find_sccs_local(
                (path, dep) for path in detached for dep in successors[path] & detached
            ).items():
                sccs[scc_id].add(node)
            pending_sccs += [
                (scc, {node for node in scc if (predecessors[node] - scc) & members})
                for scc in sccs.values()
            ]
            members -= detached | {entry}
            entries = {
                node
                for path in (entry, *detached)
                for node in successors[path] & members
            }
    return (
        (path, dep_path, (path, dep_path) in cuts)
        for path in successors
        for dep_path in successors[path]
    )
