"""The graph data model shared by the operators in this package."""

from dataclasses import dataclass, replace
from typing import Self

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_list,
    explode,
    isnotnull,
    isnull,
    lit,
    sort_array,
)

from stubatlas.frames import union_all
from stubatlas.keys import DEPENDENCY_KEY, EDGE_KEY, FILE_KEY, ROOT_KEY
from stubatlas.scaling.skew import find_oversized_groups, lookup_join
from stubatlas.settings import GRAPH_ROWS_PER_TASK
from stubatlas.sources.storage import materialize


def add_dep_prefix(node_attrs: DataFrame) -> DataFrame:
    """Prefix all columns except the root key with ``dep_``, so the rows can be joined to an edge's destination."""
    return node_attrs.withColumnsRenamed(
        {name: f"dep_{name}" for name in node_attrs.columns if name not in ROOT_KEY}
    )


def join_edge_endpoints(
    edges: DataFrame, node_attrs: DataFrame, how: str = "inner"
) -> DataFrame:
    """Join node attributes to both endpoints of each edge; destination columns are prefixed with ``dep_``."""
    return lookup_join(
        lookup_join(edges, node_attrs, FILE_KEY, how),
        add_dep_prefix(node_attrs),
        DEPENDENCY_KEY,
        how,
    )


def with_dependency_lists(
    files: DataFrame, edges: DataFrame, output_col: str = "dependencies"
) -> DataFrame:
    """Add a sorted array of each file's dependencies, empty if none. The array's size is bounded by the file's size."""
    dep_lists = edges.groupBy(*FILE_KEY).agg(
        sort_array(collect_list("dep_path")).alias(output_col)
    )
    return files.join(dep_lists, FILE_KEY, "left").withColumn(
        output_col, coalesce(output_col, array())
    )


def reverse_edges(edges: DataFrame) -> DataFrame:
    return edges.withColumns({"path": col("dep_path"), "dep_path": col("path")})


@dataclass(frozen=True)
class Graph:
    """A directed graph of distinct ``nodes`` (root_id, path) and ``edges`` (root_id, path, dep_path) within each root.

    A node is usually a file, but any string can identify one. ``large_roots`` lists the roots that may not fit
    in one task, and is None if there are none. Graphs derived from this one inherit it.
    """

    nodes: DataFrame
    edges: DataFrame
    large_roots: DataFrame | None

    @classmethod
    def of(cls, nodes: DataFrame, edges: DataFrame) -> Self:
        """Materialize already deduplicated nodes and the edges between them, and detect oversized roots."""
        rows = materialize(union_all([edges, nodes.select(*FILE_KEY)]))
        large_roots = find_oversized_groups(
            rows, ROOT_KEY, GRAPH_ROWS_PER_TASK.of(rows.sparkSession)
        )
        return cls(
            nodes=rows.filter(isnull("dep_path")).select(*FILE_KEY),
            edges=rows.filter(isnotnull("dep_path")),
            large_roots=None if large_roots.isEmpty() else materialize(large_roots),
        )

    @classmethod
    def cleaned(cls, nodes: DataFrame, edges: DataFrame) -> Self:
        """Build a graph from raw tables, dropping duplicate rows and dangling edges."""
        nodes = nodes.select(*FILE_KEY).distinct()
        return cls.of(
            nodes,
            join_edge_endpoints(edges.select(*EDGE_KEY), nodes, "left_semi").distinct(),
        )

    @classmethod
    def from_edges(cls, edges: DataFrame) -> Self:
        """Build a graph from distinct edges, using their endpoints as the nodes."""
        return cls.of(
            edges.select(
                "root_id", explode(array("path", "dep_path")).alias("path")
            ).distinct(),
            edges,
        )

    @property
    def fits(self) -> bool:
        """Whether every root is known to be small enough for one task."""
        return self.large_roots is None

    def with_edges(self, edges: DataFrame) -> Self:
        """Return a copy with new edges. Root sizes are not recomputed, so the edge count should not grow much."""
        return replace(self, edges=edges)

    def weighted_edges(self) -> DataFrame:
        """Return the edges with their ``weight``, defaulting to 1 if the column is missing."""
        return self.edges.select(
            *EDGE_KEY,
            "weight" if "weight" in self.edges.columns else lit(1).alias("weight"),
        )

    def reversed(self) -> Self:
        """Return the graph with its edges reversed, pointing from each node to its dependents."""
        return self.with_edges(reverse_edges(self.edges))

    def in_small_roots(self, df: DataFrame) -> DataFrame:
        return df if self.fits else df.join(self.large_roots, ROOT_KEY, "left_anti")

    def in_large_roots(self, df: DataFrame) -> DataFrame:
        return df.join(self.large_roots, ROOT_KEY, "left_semi")

    def large_part(self) -> Self:
        return replace(
            self,
            nodes=self.in_large_roots(self.nodes),
            edges=self.in_large_roots(self.edges),
        )
