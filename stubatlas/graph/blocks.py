"""Partition graphs that are too large for one task into edge blocks.

Blocks are range partitions of the sorted edges. This keeps most of a package, and therefore most import chains, in one
block, while the edges of a high-degree node span as many blocks as needed. Only transit edges, the few that lie on a
path through a block, affect other blocks, and they form a much smaller graph.
"""

from collections import defaultdict
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import cached_property
from typing import Self

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, count_if, posexplode, spark_partition_id

from stubatlas.frames import union_all
from stubatlas.keys import EDGE_KEY, FILE_KEY
from stubatlas.scaling.skew import lookup_join
from stubatlas.scaling.tasks import map_groups
from stubatlas.settings import GRAPH_ROWS_PER_TASK
from stubatlas.sources.storage import materialize

BLOCK_KEY = ["root_id", "block"]


@dataclass(frozen=True)
class BlockedEdges:
    """Materialized ``edges`` with their partition ID in the ``block`` column."""

    edges: DataFrame
    n_edges: int

    @classmethod
    def cut(cls, edges: DataFrame) -> Self:
        edges = materialize(edges)
        n_edges, spark = edges.count(), edges.sparkSession
        # Each edge adds up to two node rows. Using more than the minimum blocks improves small-cluster utilization.
        min_blocks = 1 + 3 * n_edges // GRAPH_ROWS_PER_TASK.of(spark)
        n_blocks = max(
            min_blocks, min(4 * min_blocks, spark.sparkContext.defaultParallelism)
        )
        edges = materialize(
            edges.repartitionByRange(n_blocks, *EDGE_KEY).withColumn(
                "block", spark_partition_id()
            )
        )
        return cls(edges, n_edges)

    @cached_property
    def members(self) -> DataFrame:
        """One row per (block, node) pair, with flags for the node's roles in that block.

        ``sends`` and ``receives`` mark nodes with outgoing and incoming edges in the block. ``is_entry`` marks nodes
        where a path can arrive from another block and continue in this one; ``is_exit`` marks the reverse.
        """

        def has_role_in_other_block(role: str) -> Column:
            # A node has at most one row per block, so window partitions stay small even for high-degree nodes.
            return count_if(role).over(Window.partitionBy(*FILE_KEY)) > col(role).cast(
                "int"
            )

        endpoints = self.edges.select(
            *BLOCK_KEY, posexplode(array("path", "dep_path")).alias("end", "path")
        )
        has_outgoing = (F.min("end") == 0).alias("sends")
        has_incoming = (F.max("end") == 1).alias("receives")
        boundary_flags = {
            "is_entry": col("sends") & has_role_in_other_block("receives"),
            "is_exit": col("receives") & has_role_in_other_block("sends"),
        }
        return materialize(
            endpoints.groupBy(*FILE_KEY, "block")
            .agg(has_outgoing, has_incoming)
            .withColumns(boundary_flags)
        )

    def nodes_that(self, role: str) -> DataFrame:
        return self.members.filter(role).select(*FILE_KEY, "block")

    def route(self, node_values: DataFrame, role: str) -> DataFrame:
        """Replicate each row to every block in which its node has the given role."""
        return lookup_join(node_values, self.nodes_that(role), FILE_KEY)

    def with_transit(self) -> DataFrame:
        """Return the weighted edges, with ``is_transit`` marking those on a path from an entry node to an exit node."""
        boundary_nodes = self.members.filter(col("is_entry") | col("is_exit"))
        rows = union_all([self.edges, boundary_nodes]).select(
            *BLOCK_KEY, "path", "dep_path", "weight", "is_entry", "is_exit"
        )
        return map_groups(
            rows,
            BLOCK_KEY,
            _flag_transit_edges,
            "path string, dep_path string, weight bigint, is_transit boolean",
        )


def find_reachable_nodes(
    start_nodes: Iterable[str], edges: Iterable[tuple[str, str]]
) -> set[str]:
    """Return the start nodes and all nodes reachable from them, using an in-memory breadth-first search."""
    successors = defaultdict(list)
    for node, successor in edges:
        successors[node].append(successor)
    queue = list(start_nodes)
    for node in queue:
        queue += successors.pop(node, ())
    return set(queue)


def _flag_transit_edges(rows: Iterator[tuple]) -> Iterator[tuple]:
    edges, entry_nodes, exit_nodes = [], [], []
    for path, dep_path, weight, is_entry, is_exit in rows:
        if dep_path is not None:
            edges.append((path, dep_path, weight))
        if is_entry:
            entry_nodes.append(path)
        if is_exit:
            exit_nodes.append(path)
    reachable_from_entry = find_reachable_nodes(
        entry_nodes, ((path, dep_path) for path, dep_path, _ in edges)
    )
    can_reach_exit = find_reachable_nodes(
        exit_nodes,
        (
            (dep_path, path)
            for path, dep_path, _ in edges
            if path in reachable_from_entry
        ),
    )
    return (
        (
            path,
            dep_path,
            weight,
            path in reachable_from_entry and dep_path in can_reach_exit,
        )
        for path, dep_path, weight in edges
    )
