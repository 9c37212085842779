"""Propagate values along edges until convergence: the operator behind distances, levels, components and reachability.

Each task processes a whole block of edges, so a shuffle is needed only where a path crosses a block boundary, not
at every hop. This is the block-centric model of Tian et al., "From 'think like a vertex' to 'think like a graph'"
(VLDB 2013). A root that fits in one task is a single block. If a block has many channels (independent propagations),
they are hash-partitioned into shards (the ``lane`` column), each processed with its own copy of the block.
"""

from collections import Counter, defaultdict
from collections.abc import Callable, Iterable, Iterator
from functools import partial
from heapq import heapify, heappop, heappush
from itertools import groupby
from operator import itemgetter
from typing import Any, NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    coalesce,
    col,
    count_distinct,
    equal_null,
    explode,
    least,
    lit,
    pmod,
    sequence,
    when,
    xxhash64,
)

from stubatlas.frames import union_all
from stubatlas.graph.blocks import BLOCK_KEY, BlockedEdges, find_reachable_nodes
from stubatlas.graph.model import Graph
from stubatlas.keys import FILE_KEY, ROOT_KEY
from stubatlas.scaling.skew import lookup_join
from stubatlas.scaling.tasks import map_groups
from stubatlas.settings import GRAPH_ROWS_PER_TASK, SEARCH_STEPS_PER_TASK
from stubatlas.sources.storage import materialize

_NODE_CHANNEL_KEY = ["root_id", "path", "channel"]
# Input row types of a block, in the order they are read.
_EDGE_ROW, _TARGET_ROW, _SEED_ROW = range(3)

Successors = dict[str, list[tuple[str, int]]]
# Takes the edges, seeds and optional targets of blocks, and propagates within each block independently.
PropagateFn = Callable[..., DataFrame]


class PropagationRule(NamedTuple):
    """Defines how a value changes along an edge and how the values that reach a node are aggregated."""

    # ``combine`` merges values within a task; ``aggregate`` is the equivalent Spark aggregate across tasks.
    combine: Callable[[list], Any]
    aggregate: Callable[[str], Column]
    extend: Callable[[Any, int], Any] = lambda value, weight: value

    @property
    def allows_cycles(self) -> bool:
        """Whether the rule converges on cyclic graphs. Only ``min`` rules do; all others require a DAG."""
        return self.combine is min


MIN_VALUE = PropagationRule(min, F.min)
MIN_HOPS = PropagationRule(min, F.min, lambda hops, weight: hops + weight)
# Values are structs of a distance followed by any fields that identify the seed, which also break ties.
NEAREST_SEED = PropagationRule(
    min, F.min, lambda value, weight: (value[0] + weight, *value[1:])
)
LONGEST_PATH = PropagationRule(max, F.max, lambda length, weight: length + weight)


def propagate(
    graph: Graph,
    seeds: DataFrame,
    rule: PropagationRule,
    targets: DataFrame | None = None,
) -> DataFrame:
    """Propagate each seed's ``value`` transitively along edges, from ``path`` to ``dep_path``.

    ``seeds`` must be unique by root_id, path and the optional ``channel`` column; channels propagate
    independently. Edge weights default to 1 if there is no ``weight`` column. The result has the columns of
    ``seeds``, with one row per reached node and channel (seeds included), restricted to ``targets`` if given.
    """
    columns, lanes = seeds.columns, None
    if "channel" in columns:
        seeds = materialize(seeds)
        lanes = _plan_channel_shards(graph, seeds)
    else:
        seeds = seeds.withColumn("channel", lit(0))
    propagate_fn = partial(_propagate_per_group, rule, lanes)
    inputs = [graph.weighted_edges(), seeds] + (
        [] if targets is None else [targets.select(*FILE_KEY)]
    )
    result = propagate_fn(ROOT_KEY, *map(graph.in_small_roots, inputs))
    if not graph.fits:
        large_result = _propagate_across_blocks(
            rule, partial(propagate_fn, BLOCK_KEY), *map(graph.in_large_roots, inputs)
        )
        result = result.unionByName(large_result)
    return result.select(*columns)


def _plan_channel_shards(graph: Graph, seeds: DataFrame) -> DataFrame | None:
    """Return the shard count ``n_lanes`` (at most one per core) of roots whose channels need several tasks, or None."""
    spark = seeds.sparkSession
    channel_counts = seeds.groupBy(*ROOT_KEY).agg(
        count_distinct("channel").alias("n_channels")
    )
    n_steps = col("n_channels") * least("count", lit(GRAPH_ROWS_PER_TASK.of(spark)))
    n_tasks = ceil(n_steps / SEARCH_STEPS_PER_TASK.of(spark))
    n_cores = lit(spark.sparkContext.defaultParallelism)
    sizes = channel_counts.join(graph.edges.groupBy(*ROOT_KEY).count(), ROOT_KEY)
    n_lanes = least(n_tasks, "n_channels", n_cores)
    lanes = materialize(
        sizes.filter(n_lanes > 1).select(*ROOT_KEY, n_lanes.alias("n_lanes"))
    )
    return None if lanes.isEmpty() else lanes


def _aggregate_values(rule: PropagationRule, values: DataFrame) -> DataFrame:
    return values.groupBy(*_NODE_CHANNEL_KEY).agg(
        rule.aggregate("value").alias("value")
    )


def _propagate_across_blocks(
    rule: PropagationRule,
    propagate_fn: PropagateFn,
    edges: DataFrame,
    seeds: DataFrame,
    targets: DataFrame | None = None,
) -> DataFrame:
    """Compute each block's outgoing values from its local seeds, then its incoming values, then propagate again."""
    blocks, seeds = BlockedEdges.cut(edges), materialize(seeds)
    local_seeds = blocks.route(seeds, "sends")
    outgoing = materialize(
        _aggregate_values(
            rule, propagate_fn(blocks.edges, local_seeds, blocks.nodes_that("is_exit"))
        )
    )
    incoming = blocks.route(
        _propagate_transit_values(rule, propagate_fn, blocks, outgoing), "is_entry"
    )
    if targets is not None:
        seeds, targets = (
            lookup_join(rows, targets, FILE_KEY, "left_semi")
            for rows in (seeds, blocks.nodes_that("receives"))
        )
    return _aggregate_values(
        rule,
        propagate_fn(
            blocks.edges, local_seeds.unionByName(incoming), targets
        ).unionByName(seeds),
    )


def _propagate_transit_values(
    rule: PropagationRule,
    propagate_fn: PropagateFn,
    blocks: BlockedEdges,
    outgoing: DataFrame,
) -> DataFrame:
    """Propagate the blocks' outgoing values through any number of intermediate blocks."""
    transit_edges = materialize(
        blocks.with_transit().filter("is_transit").drop("is_transit")
    )
    subgraph = Graph.from_edges(transit_edges.drop("block"))
    if not subgraph.fits and 2 * transit_edges.count() > blocks.n_edges:
        return _exchange_until_converged(
            rule, propagate_fn, blocks, transit_edges, outgoing
        )
    return outgoing.unionByName(
        propagate(
            subgraph, lookup_join(outgoing, subgraph.nodes, FILE_KEY, "left_semi"), rule
        )
    )


def _exchange_until_converged(
    rule: PropagationRule,
    propagate_fn: PropagateFn,
    blocks: BlockedEdges,
    transit_edges: DataFrame,
    outgoing: DataFrame,
) -> DataFrame:
    """Run one superstep per block boundary crossed, on updated blocks only. Used for graphs with poor locality."""
    values = updates = outgoing
    while not updates.isEmpty():
        incoming = blocks.route(updates, "is_entry")
        active_blocks = incoming.select(*BLOCK_KEY).distinct()
        edges, exits = (
            rows.join(active_blocks, BLOCK_KEY, "left_semi")
            for rows in (transit_edges, blocks.nodes_that("is_exit"))
        )
        candidates = union_all(
            [
                values.withColumn("previous", col("value")),
                propagate_fn(edges, incoming, exits),
            ]
        )
        merged = rule.aggregate("value")
        is_new = ~equal_null(merged, F.max("previous"))
        state = materialize(
            candidates.groupBy(*_NODE_CHANNEL_KEY).agg(
                merged.alias("value"), is_new.alias("is_new")
            )
        )
        values = state.drop("is_new")
        updates = state.filter("is_new").drop("is_new")
    return values


def _propagate_per_group(
    rule: PropagationRule,
    lanes: DataFrame | None,
    keys: list[str],
    edges: DataFrame,
    seeds: DataFrame,
    targets: DataFrame | None = None,
) -> DataFrame:
    """Propagate independently within each group of ``keys``, sharded by channel if ``lanes`` is given."""
    inputs = {_EDGE_ROW: edges, _SEED_ROW: seeds, _TARGET_ROW: targets}
    n_tasks = None
    rows = union_all(
        [
            df.withColumn("kind", lit(kind))
            for kind, df in inputs.items()
            if df is not None
        ]
    )
    if lanes is not None:
        n_lanes = coalesce("n_lanes", lit(1))
        seed_lane = array(pmod(xxhash64("channel"), n_lanes))
        all_lanes = sequence(lit(0), n_lanes - 1)
        lane = explode(when(col("kind") == _SEED_ROW, seed_lane).otherwise(all_lanes))
        rows = lookup_join(rows, lanes, ROOT_KEY, "left").withColumn("lane", lane)
        keys = [*keys, "lane"]
        spark = rows.sparkSession
        n_tasks = max(
            4 * spark.sparkContext.defaultParallelism,
            int(spark.conf.get("spark.sql.shuffle.partitions")),
        )
    dtypes = dict(seeds.dtypes)
    return map_groups(
        rows.select(*keys, "kind", "channel", "path", "value", "dep_path", "weight"),
        keys,
        partial(
            _propagate_in_block, rule._replace(aggregate=None), targets is not None
        ),
        f"path string, channel {dtypes['channel']}, value {dtypes['value']}",
        order=["kind", "channel"],
        n_tasks=n_tasks,
    ).drop("block", "lane")


def _propagate_in_block(
    rule: PropagationRule, has_targets: bool, rows: Iterator[tuple]
) -> Iterator[tuple]:
    """Load one block's edges into memory, then stream its seeds and propagate one channel at a time."""
    successors, targets, rank = defaultdict(list), set(), None
    for (kind, channel), group in groupby(rows, itemgetter(0, 1)):
        if kind == _EDGE_ROW:
            for _, _, path, _, dep_path, weight in group:
                successors[path].append((dep_path, weight))
        elif kind == _TARGET_ROW:
            targets = set(map(itemgetter(2), group))
            successors = _prune_to_targets(targets, successors)
        elif targets or not has_targets:
            seeds = map(itemgetter(2, 3), group)
            if rule.allows_cycles:
                values = _smallest_first(rule, successors, seeds)
            else:
                rank = rank or _topological_rank(successors)
                values = _propagate_in_rank_order(rule, successors, seeds, rank)
            yield from (
                (path, channel, value)
                for path, value in values
                if not has_targets or path in targets
            )


def _prune_to_targets(targets: set[str], successors: Successors) -> Successors:
    """Keep only the edges from which a target is reachable; no channel needs to explore the others."""
    ancestors = find_reachable_nodes(
        targets,
        (
            (dep_path, path)
            for path, edges in successors.items()
            for dep_path, _ in edges
        ),
    )
    return {
        path: [edge for edge in successors[path] if edge[0] in ancestors]
        for path in ancestors
    }


def _smallest_first(
    rule: PropagationRule, successors: Successors, seeds: Iterable[tuple]
) -> Iterator[tuple]:
    heap = [(value, node) for node, value in seeds]
    visited = set()
    heapify(heap)
    while heap:
        value, node = heappop(heap)
        if node not in visited:
            visited.add(node)
            yield node, value
            for successor, weight in successors.get(node, ()):
                if successor not in visited:
                    heappush(heap, (rule.extend(value, weight), successor))


def _topological_rank(successors: Successors) -> dict[str, int]:
    in_degrees = Counter(
        successor for edges in successors.values() for successor, _ in edges
    )
    order = [node for node in successors if node not in in_degrees]
    for node in order:
        for successor, _ in successors.get(node, ()):
            in_degrees[successor] -= 1
            if not in_degrees[successor]:
                order.append(successor)
    if in_degrees.total():
        raise ValueError(
            "this rule needs an acyclic graph; break or condense its cycles first"
        )
    return {node: index for index, node in enumerate(order)}


def _propagate_in_rank_order(
    rule: PropagationRule,
    successors: Successors,
    seeds: Iterable[tuple],
    rank: dict[str, int],
) -> Iterator[tuple]:
    messages = defaultdict(list)
    for node, value in seeds:
        messages[node].append(value)
    heap = sorted((rank.get(node, 0), node) for node in messages)
    while heap:
        _, node = heappop(heap)
        incoming = messages.pop(node)
        value = rule.combine(incoming) if len(incoming) > 1 else incoming[0]
        yield node, value
        for successor, weight in successors.get(node, ()):
            if successor not in messages:
                heappush(heap, (rank[successor], successor))
            messages[successor].append(rule.extend(value, weight))
