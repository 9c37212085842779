"""Connected components over edges between integer ids, for duplicate clusters of any size or shape.

Iterations follow the alternating star algorithm (Kiveris et al., 2014), except that each task contracts all the
edges in its partition at once. No step collects a component, or the edges of a high-degree node, in one place.
"""

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, coalesce, col, count, posexplode

from stubatlas.scaling.skew import lookup_join
from stubatlas.settings import GRAPH_ROWS_PER_TASK
from stubatlas.sources.storage import materialize

STAR_EDGE_SCHEMA = "node long, root long"


def union_roots(roots: np.ndarray, left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Union ``left`` and ``right`` pairwise and return the new ``roots`` (each index's smallest connected index)."""
    while (unmerged := roots[left] != roots[right]).any():
        left = roots[left[unmerged]]
        right = roots[right[unmerged]]
        roots = roots.copy()
        np.minimum.at(roots, np.maximum(left, right), np.minimum(left, right))
        while not np.array_equal(grandparents := roots[roots], roots):
            roots = grandparents
    return roots


def build_star_edges(left: np.ndarray, right: np.ndarray) -> pa.RecordBatch:
    """Reduce edges to a minimal equivalent set: one from each non-root id to the smallest id in its component."""
    ids, indexes = np.unique(np.concatenate([left, right]), return_inverse=True)
    roots = ids[
        union_roots(np.arange(len(ids)), indexes[: len(left)], indexes[len(left) :])
    ]
    return pa.record_batch({"node": ids[ids != roots], "root": roots[ids != roots]})


def _contract_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    if all_batches := list(batches):
        yield build_star_edges(
            *(
                column.to_numpy()
                for column in pa.Table.from_batches(all_batches).columns
            )
        )


def _has_converged(star_edges: DataFrame) -> bool:
    """Return whether every id is either a root or a leaf attached to exactly one root."""
    endpoints = star_edges.select(
        posexplode(array("root", "node")).alias("hangs", "id")
    )
    node_stats = endpoints.groupBy("id").agg(
        F.max("hangs").alias("hangs"), count("*").alias("n_links")
    )
    return node_stats.filter((col("hangs") == 1) & (col("n_links") > 1)).isEmpty()


def connected_components(star_edges: DataFrame) -> DataFrame:
    """Map each non-root ``node`` to its component's smallest id, given (node, root) edges with ``root < node``."""
    rows_per_task = GRAPH_ROWS_PER_TASK.of(star_edges.sparkSession)
    edges = star_edges = materialize(star_edges.select("node", "root"))
    while True:
        n_tasks = max(1, math.ceil(star_edges.count() / rows_per_task))
        star_edges = materialize(
            edges.distinct()
            .repartition(n_tasks, "node")
            .mapInArrow(_contract_partition, STAR_EDGE_SCHEMA)
        )
        if _has_converged(star_edges):
            return star_edges
        # Use a sort-merge join: this has a row for nearly every linked id, so a broadcast would collect the whole graph.
        parents = (
            star_edges.groupBy(col("node").alias("root"))
            .agg(F.min("root").alias("above"))
            .hint("merge")
        )
        edges = lookup_join(star_edges, parents, ["root"], "left").select(
            "node", coalesce("above", "root").alias("root")
        )


def with_component_id(df: DataFrame, star_edges: DataFrame) -> DataFrame:
    """Add ``component_id``: the smallest id reachable from the row's ``node`` via ``star_edges``, including itself."""
    labelled = df.join(connected_components(star_edges), "node", "left")
    return labelled.withColumn("component_id", coalesce("root", "node")).drop("root")
