"""Graph operators return the same results whether a graph fits in one task or is partitioned into blocks."""

import random
from collections import Counter
from contextlib import nullcontext
from functools import partial
from itertools import pairwise, product

import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark import TaskContext
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, lit

from stubatlas.graph import (
    breaking,
    centrality,
    components,
    cuts,
    ordering,
    propagation,
    reach,
)
from stubatlas.graph.model import Graph
from stubatlas.graph.propagation import MIN_HOPS, propagate
from stubatlas.plans import graphs as graph_jobs
from stubatlas.plans import impact
from stubatlas.settings import SEARCH_STEPS_PER_TASK
from tests.brute_force import graphs
from tests.support import (
    make_arrow_table,
    assert_rows_equal,
    in_parallel,
    collect_rows,
    settings,
    lower_task_limits,
)

EXACT_OPERATORS = {
    "dependency_cycles": components.cyclic_components,
    "break_cycles": breaking.break_cycles,
    "topological_order": ordering.topological_order,
    "cycle_witnesses": cuts.cycle_witnesses,
    "independent_groups": components.independent_groups,
    "transitive_reach": reach.transitive_reach,
    "module_rank": centrality.page_rank,
}


def make_edges(root: str, pairs) -> list[tuple]:
    return [(root, f"m{a:05d}", f"m{b:05d}") for a, b in pairs]


def get_nodes(edges: list[tuple]) -> list[tuple]:
    return sorted(
        {(root, endpoint) for root, *endpoints in edges for endpoint in endpoints}
    )


def to_spark_graph(spark, nodes: list[tuple], edges: list[tuple]) -> Graph:
    dfs = (
        spark.createDataFrame(make_arrow_table(*table))
        for table in [("module_nodes", nodes), ("module_edges", edges)]
    )
    return Graph.cleaned(*dfs)


def make_mixed_graph() -> tuple[list, list]:
    """Build a small root and a large one with a hub, a chain, isolated nodes and an SCC over the lowered task limit."""
    rng = random.Random(7)
    scc_edges = [
        *pairwise([*range(10, 24), 10]),
        *((rng.randrange(10, 24), rng.randrange(10, 24)) for _ in range(26)),
    ]
    other_edges = [
        *((node, 0) for node in range(1, 34, 2)),
        *pairwise(range(23, 30)),
        (29, 27),
        (5, 12),
        (4, 5),
        (5, 4),
        (8, 8),
    ]
    edges = make_edges("large", scc_edges + other_edges) + make_edges(
        "small", [(0, 1), (1, 0), (2, 1)]
    )
    return get_nodes(edges) + [("large", "loose"), ("small", "loose")], edges


def hops_to_some_nodes(graph: Graph):
    seeds = graph.nodes.withColumns({"channel": col("path"), "value": lit(0)})
    return propagate(
        graph, seeds, MIN_HOPS, targets=graph.nodes.filter(col("path").rlike("[05e]$"))
    )


MIXED_GRAPH_ANSWERS = graphs.GraphAnswers(*make_mixed_graph())
OPERATORS = EXACT_OPERATORS | {
    "hops": hops_to_some_nodes,
    "approx": reach.approx_dependents,
    "cuts": cuts.minimal_cycle_cuts,
}
EXECUTION_MODES = ["in one task", "in blocks"]


@pytest.fixture(scope="module")
def on_mixed_graph(spark):
    def run_operator(name: str, mode: str, session):
        with lower_task_limits(session) if mode == "in blocks" else nullcontext():
            graph = to_spark_graph(session, *make_mixed_graph())
            assert graph.fits == (mode == "in one task")
            return OPERATORS[name](graph)

    with in_parallel(
        spark,
        {
            key: partial(run_operator, *key)
            for key in product(OPERATORS, EXECUTION_MODES)
        },
    ) as results:
        yield results


@pytest.mark.parametrize("way", EXECUTION_MODES)
@pytest.mark.parametrize("name", EXACT_OPERATORS)
def test_operator_matches_brute_force(on_mixed_graph, name, way):
    assert_rows_equal(on_mixed_graph(name, way), getattr(MIXED_GRAPH_ANSWERS, name)())


@pytest.mark.parametrize("way", EXECUTION_MODES)
def test_propagate_isolates_channels_and_returns_only_targets(on_mixed_graph, way):
    distances = {
        start: graphs.compute_distances(MIXED_GRAPH_ANSWERS.graph, start)
        for start in MIXED_GRAPH_ANSWERS.graph
    }
    pairs = [
        (*end, start[1], hops)
        for start in distances
        for end, hops in distances[start].items()
    ]
    assert_rows_equal(
        on_mixed_graph("hops", way), [pair for pair in pairs if pair[1][-1] in "05e"]
    )


@pytest.mark.parametrize("way", EXECUTION_MODES)
def test_approx_dependents_is_exact_for_small_counts(on_mixed_graph, way):
    assert_rows_equal(
        on_mixed_graph("approx", way),
        [
            (*row[:2], row[3], row[5] + 1)
            for row in MIXED_GRAPH_ANSWERS.transitive_reach()
        ],
    )


def assert_minimal_cuts(actual: list[tuple], graph: dict) -> None:
    sccs = graphs.find_cyclic_components(graph)
    cycle_edges = [
        (root, a, b)
        for root, a, b in graphs.list_edges(graph)
        if (root, b) in sccs.get((root, a), ())
    ]
    assert sorted(row[:4] for row in actual) == sorted(
        (*edge, sccs[edge[:2]][0][1]) for edge in cycle_edges
    )
    remaining_graph = graphs.build_graph(
        graph, [row[:3] for row in actual if row[4] is False]
    )
    assert not graphs.find_cyclic_components(remaining_graph)
    assert all(
        (root, a) in graphs.compute_distances(remaining_graph, (root, b))
        for root, a, b, _, is_cut in actual
        if is_cut is not False
    )


@pytest.mark.parametrize("way", EXECUTION_MODES)
def test_cuts_break_all_cycles_and_are_minimal(on_mixed_graph, way):
    assert_minimal_cuts(
        collect_rows(on_mixed_graph("cuts", way)), MIXED_GRAPH_ANSWERS.graph
    )


def test_cuts_match_across_execution_modes(on_mixed_graph):
    assert_rows_equal(
        on_mixed_graph("cuts", "in blocks"),
        collect_rows(on_mixed_graph("cuts", "in one task")),
    )


def reference_cuts(edges: set[tuple], entry_nodes: set[str]) -> set[tuple]:
    _, entry_node = max(
        (sum(dst == node for _, dst in edges), node) for node in entry_nodes
    )
    cut_edges = {edge for edge in edges if edge[1] == entry_node}
    remaining_edges = [("r", *edge) for edge in edges - cut_edges]
    sccs = graphs.find_cyclic_components(
        graphs.build_graph(get_nodes(remaining_edges), remaining_edges)
    ).values()
    for scc in {frozenset(path for _, path in members) for members in sccs}:
        scc_edges = {edge for edge in edges if scc.issuperset(edge)}
        cut_edges |= reference_cuts(
            scc_edges, {dst for _, dst in edges - scc_edges} & scc
        )
    return cut_edges


@given(
    st.sets(st.tuples(st.sampled_from("abcdefghij"), st.sampled_from("abcdefghij"))),
    st.permutations("abcdefghij"),
)
def test_search_tree_cuts_match_full_recomputation(pairs, ring):
    edges = pairs | set(pairwise([*ring, ring[0]]))
    actual = {
        row[:2] for row in cuts.cuts_in_task((*edge, True) for edge in edges) if row[2]
    }
    assert actual == reference_cuts(edges, set(ring))


def test_cuts_are_not_quadratic_when_scc_shrinks_one_node_at_a_time():
    edges = make_edges(
        "r", [*pairwise(range(50_000)), *pairwise(reversed(range(50_000)))]
    )
    assert (
        sum(
            is_cut
            for *_, is_cut in cuts.cuts_in_task((*edge[1:], True) for edge in edges)
        )
        == 49_999
    )


def make_fan_in_fan_out_graph(n: int) -> tuple[list, list, list]:
    """Return (edges, sources, targets): n sources reach one target via n modules, and one source reaches n targets."""
    edges = [
        edge
        for i in range(n)
        for edge in pairwise([f"source {i}", "hub", f"module {i}", "target"])
    ]
    edges += [
        edge
        for i in range(n)
        for edge in pairwise(["source", f"part {i}", "base", f"target {i}"])
    ]
    edges = [("r", *edge) for edge in edges]
    return edges, *(
        [node for node in get_nodes(edges) if node[1].startswith(prefix)]
        for prefix in ("source", "target")
    )


@pytest.mark.parametrize("way", EXECUTION_MODES)
def test_searches_within_one_root_are_distributed_across_tasks(
    spark, monkeypatch, tmp_path, way
):
    def record_task_and_search(rule, successors, seeds):
        if "hub" in successors:
            (
                tmp_path
                / f"{TaskContext.get().stageId()} {TaskContext.get().partitionId()}"
            ).touch()
        return original_search(rule, successors, seeds)

    original_search, (edges, sources, targets) = (
        propagation._smallest_first,
        make_fan_in_fan_out_graph(40),
    )
    monkeypatch.setattr(propagation, "_smallest_first", record_task_and_search)
    with lower_task_limits(spark, 300 if way == "in blocks" else 10_000), settings(
        spark, {SEARCH_STEPS_PER_TASK.key: 100}
    ):
        endpoint_dfs = (
            spark.createDataFrame(nodes, ["root_id", "path"])
            for nodes in (sources, targets)
        )
        actual = collect_rows(
            reach.compute_hop_distances(
                to_spark_graph(spark, get_nodes(edges), edges), *endpoint_dfs
            )
        )
    pairs = [
        pair
        for i in range(40)
        for pair in [(f"source {i}", "target"), ("source", f"target {i}")]
    ]
    assert sorted(actual) == sorted(("r", *pair, 3) for pair in pairs)
    tasks_per_stage = Counter(marker.name.split()[0] for marker in tmp_path.iterdir())
    assert max(tasks_per_stage.values()) >= min(
        4, spark.sparkContext.defaultParallelism
    )


def test_each_root_is_searched_from_the_smaller_endpoint_set(spark, monkeypatch):
    def spy_propagate(graph, seeds, rule, targets):
        assert_rows_equal(seeds.select("root_id", "path"), [("in", "z"), ("out", "z")])
        return propagate(graph, seeds, rule, targets)

    edges = [edge for name in "abc" for edge in [("in", name, "z"), ("out", "z", name)]]
    graph = to_spark_graph(spark, get_nodes(edges), edges)
    endpoint_dfs = (
        graph.edges.select("root_id", col(column).alias("path")).distinct()
        for column in ("path", "dep_path")
    )
    monkeypatch.setattr(reach, "propagate", spy_propagate)
    assert_rows_equal(
        reach.compute_hop_distances(graph, *endpoint_dfs),
        [(*edge, 1) for edge in edges],
    )


@pytest.mark.parametrize("tables", ["odd", "sample", "empty"])
def test_cuts_do_not_depend_on_row_order(spark, request, make_dataset, tables):
    dataset = request.getfixturevalue(tables)
    cut_rows = collect_rows(graph_jobs.minimal_cycle_cuts(spark, dataset.folder))
    assert_minimal_cuts(cut_rows, dataset.answers.graphs.graph)
    reversed_dataset = make_dataset(
        **{
            name: dataset.tables[name][::-1]
            for name in ("module_nodes", "module_edges")
        }
    )
    assert_rows_equal(
        graph_jobs.minimal_cycle_cuts(spark, reversed_dataset.folder), cut_rows
    )


@given(
    st.sets(
        st.tuples(
            st.sampled_from(["", *"abcdefgh"]), st.sampled_from(["", *"abcdefgh"])
        )
    )
)
def test_bisection_matches_sequential_cycle_breaking(pairs):
    edges = [("r", *pair) for pair in pairs]
    graph = graphs.build_graph(get_nodes(edges), edges)
    sccs, (_, break_nodes) = graphs.find_cyclic_components(graph), graphs.broken(graph)
    assert components.find_sccs_local(pairs) == {
        node[1]: members[0][1] for node, members in sccs.items()
    }
    expected = {
        (node[1], break_pass, sccs[node][0][1])
        for node, break_pass in break_nodes.items()
    }
    assert set(breaking.victims_in_task(iter(pairs))) == expected


def test_ring_exceeding_task_limit_has_one_break_node(spark):
    ring = make_edges("ring", pairwise([*range(32), 0]))
    with lower_task_limits(spark):
        assert_rows_equal(
            breaking.find_cycle_break_nodes(
                to_spark_graph(spark, get_nodes(ring), ring)
            ),
            [("ring", "m00000", 1, "m00000")],
        )


def test_compute_levels_raises_on_cyclic_graph(spark):
    with pytest.raises(Exception, match="needs an acyclic graph"):
        ordering.compute_levels(to_spark_graph(spark, *make_mixed_graph())).collect()


def test_topological_order_has_no_depth_limit(spark):
    """Sort a 20,000-node ring and a 3,000-node bidirectional chain where all but the last node become break nodes."""
    ring = make_edges("ring", pairwise([*range(20_000), 0]))
    chain = make_edges(
        "two way", [*pairwise(range(3000)), *pairwise(reversed(range(3000)))]
    )
    order = ordering.topological_order(
        to_spark_graph(spark, get_nodes(ring + chain), ring + chain)
    )
    summary = order.groupBy("root_id").agg(F.max("level"), count_if("cycle_broken"))
    assert_rows_equal(summary, [("ring", 19_999, 1), ("two way", 1, 2999)])


@pytest.mark.parametrize("graph_rows", [100_000, 9000])
def test_dependent_counts_exceeding_bitmap_and_sketch_size(spark, graph_rows):
    n_nodes = 2 * reach.BITMAP_BITS + 100
    edges = make_edges("chain", pairwise(range(n_nodes)))
    with lower_task_limits(spark, graph_rows):
        graph = to_spark_graph(spark, get_nodes(edges), edges)
        assert_rows_equal(
            reach.count_transitive_dependents(graph),
            [(*node, index) for index, node in enumerate(get_nodes(edges))],
        )
        relative_errors = [
            abs(row[3] / expected - 1)
            for expected, row in enumerate(
                sorted(collect_rows(reach.approx_dependents(graph))), 1
            )
        ]
    assert len(relative_errors) == n_nodes and max(relative_errors) < 0.1


@pytest.mark.parametrize("tables", ["odd", "sample", "empty"])
def test_approximate_dependents_of_source_files(spark, request, tables):
    dataset = request.getfixturevalue(tables)
    dependents = graphs.reverse_graph(dataset.answers.corpus.graph)
    expected = [
        (
            *node,
            len(dependents[node] - {node}),
            len(graphs.compute_distances(dependents, node)),
        )
        for node in dependents
    ]
    assert_rows_equal(impact.approx_dependents(spark, dataset.folder), expected)
