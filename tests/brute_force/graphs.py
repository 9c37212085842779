"""Reference graph algorithms that search from every node. A graph maps each (root_id, path) to its dependency set."""

from functools import cache
from itertools import count

from tests.brute_force.common import group_by


def build_graph(nodes, edges) -> dict:
    graph = {tuple(node): set() for node in nodes}
    for root, path, dep_path in edges:
        if (root, path) in graph and (root, dep_path) in graph:
            graph[root, path].add((root, dep_path))
    return graph


def list_edges(graph) -> list[tuple]:
    return [(*node, dep[1]) for node in graph for dep in graph[node]]


def reverse_graph(graph) -> dict:
    return build_graph(
        graph, [(root, dep_path, path) for root, path, dep_path in list_edges(graph)]
    )


def compute_distances(graph, start, can_traverse=lambda node: True) -> dict:
    distances, queue = {start: 0}, [start]
    for node in queue:
        if node == start or can_traverse(node):
            for dep in sorted(graph[node] - distances.keys()):
                distances[dep] = distances[node] + 1
                queue.append(dep)
    return distances


def find_cyclic_components(graph) -> dict:
    """Map each node on a cycle to the sorted members of its strongly connected component."""
    reachable = {node: compute_distances(graph, node) for node in graph}
    components = {
        node: sorted(other for other in reachable[node] if node in reachable[other])
        for node in graph
    }
    return {
        node: members
        for node, members in components.items()
        if len(members) > 1 or node in graph[node]
    }


def broken(graph) -> tuple[dict, dict]:
    """Break cycles by repeatedly removing the outgoing edges of the smallest node in each cyclic component.

    Return the resulting DAG and a map from each such node to the round in which its edges were removed.
    """
    pruned_graph, break_round_by_node = dict(graph), {}
    for round_number in count(1):
        break_nodes = {
            members[0] for members in find_cyclic_components(pruned_graph).values()
        }
        if not break_nodes:
            return pruned_graph, break_round_by_node
        pruned_graph |= {node: set() for node in break_nodes}
        break_round_by_node |= dict.fromkeys(break_nodes, round_number)


def compute_topological_order(graph) -> dict:
    """Map each node to its (level, position, cycle_broken) in the topological order for its root."""
    dag, break_round_by_node = broken(graph)
    get_level = cache(
        lambda node: max((get_level(dep) + 1 for dep in dag[node]), default=0)
    )
    return {
        node: (get_level(node), position, node in break_round_by_node)
        for nodes in group_by(graph, lambda node: node[0]).values()
        for position, node in enumerate(
            sorted(nodes, key=lambda node: (get_level(node), node)), 1
        )
    }


class GraphAnswers:
    def __init__(self, nodes, edges):
        self.graph = build_graph(nodes, edges)

    def dependency_cycles(self):
        return [
            (*node, members[0][1], len(members))
            for node, members in find_cyclic_components(self.graph).items()
        ]

    def break_cycles(self):
        _, break_round_by_node = broken(self.graph)
        return [
            (*edge, break_round_by_node.get(edge[:2]))
            for edge in list_edges(self.graph)
        ]

    def topological_order(self):
        return [
            (*node, *order_info)
            for node, order_info in compute_topological_order(self.graph).items()
        ]

    def cycle_witnesses(self):
        for start in {
            members[0] for members in find_cyclic_components(self.graph).values()
        }:
            walks = [[start]]
            while not (
                cycles := [walk for walk in walks if start in self.graph[walk[-1]]]
            ):
                extended_walks = [
                    [*walk, dep] for walk in walks for dep in self.graph[walk[-1]]
                ]
                walks = [
                    min(candidates)
                    for candidates in group_by(
                        extended_walks, lambda walk: walk[-1]
                    ).values()
                ]
            yield *start, [path for _, path in min(cycles)], len(cycles[0])

    def independent_groups(self):
        reversed_graph = reverse_graph(self.graph)
        undirected_graph = {
            node: self.graph[node] | reversed_graph[node] for node in self.graph
        }
        components = {}
        for node in undirected_graph:
            if node not in components:
                members = compute_distances(undirected_graph, node)
                components |= dict.fromkeys(members, (min(members)[1], len(members)))
        return [(*node, *component) for node, component in components.items()]

    def transitive_reach(self):
        graphs = (self.graph, reverse_graph(self.graph))
        for node in self.graph:
            degrees = [len(graph[node] - {node}) for graph in graphs]
            yield *node, *degrees, *(
                len(compute_distances(graph, node)) - 1 for graph in graphs
            )

    def module_rank(self):
        for nodes in group_by(self.graph, lambda node: node[0]).values():
            deps = {node: self.graph[node] - {node} for node in nodes}
            scores = dict.fromkeys(nodes, 1 / len(nodes))
            for _ in range(20):
                dangling_mass = sum(scores[node] for node in nodes if not deps[node])
                next_scores = dict.fromkeys(
                    nodes, (0.15 + 0.85 * dangling_mass) / len(nodes)
                )
                for node in nodes:
                    for dep in deps[node]:
                        next_scores[dep] += 0.85 * scores[node] / len(deps[node])
                scores = next_scores
            yield from ((*node, score) for node, score in scores.items())
