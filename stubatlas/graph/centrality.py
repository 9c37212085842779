"""PageRank within each root, with scores propagated from a module to its dependencies."""

from collections.abc import Iterator
from functools import partial

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, try_divide, when

from stubatlas.frames import union_all
from stubatlas.graph.model import Graph
from stubatlas.keys import EDGE_KEY, FILE_KEY, ROOT_KEY
from stubatlas.scaling.skew import lookup_join
from stubatlas.scaling.tasks import map_groups
from stubatlas.sources.storage import materialize


def page_rank(graph: Graph, iterations: int = 20, damping: float = 0.85) -> DataFrame:
    """Compute each node's PageRank ``score``. Scores sum to 1 within each root.

    Self-loops are ignored. The score of a dangling node (no dependencies) is distributed over all nodes in its root.
    """
    graph = graph.with_edges(
        graph.edges.filter(col("path") != col("dep_path")).select(*EDGE_KEY)
    )
    small_root_rows = graph.in_small_roots(union_all([graph.edges, graph.nodes]))
    scores = map_groups(
        small_root_rows,
        ROOT_KEY,
        partial(_pagerank_local, iterations, damping),
        "path string, score double",
        ["path"],
    )
    if graph.fits:
        return scores
    return scores.unionByName(
        _pagerank_distributed(graph.large_part(), iterations, damping)
    )


def _next_score(incoming_mass, dangling_mass, n_nodes, damping: float):
    """Compute one PageRank update. Supports both NumPy arrays and Spark columns."""
    return (1 - damping) / n_nodes + damping * (incoming_mass + dangling_mass / n_nodes)


def _pagerank_local(
    iterations: int, damping: float, rows: Iterator[tuple[str, str | None]]
) -> Iterator[tuple]:
    rows = list(rows)
    node_index = {
        path: i
        for i, path in enumerate(path for path, dep_path in rows if dep_path is None)
    }
    edges = [
        (node_index[path], node_index[dep_path])
        for path, dep_path in rows
        if dep_path is not None
    ]
    src_ids, dst_ids = np.array(edges, dtype=np.int64).reshape(-1, 2).T
    n_nodes = len(node_index)
    out_degrees = np.bincount(src_ids, minlength=n_nodes)
    scores = np.full(n_nodes, 1 / n_nodes)
    for _ in range(iterations):
        incoming_mass = np.bincount(
            dst_ids, weights=scores[src_ids] / out_degrees[src_ids], minlength=n_nodes
        )
        scores = _next_score(
            incoming_mass, scores[out_degrees == 0].sum(), n_nodes, damping
        )
    return zip(node_index, scores.tolist())


def _pagerank_distributed(graph: Graph, iterations: int, damping: float) -> DataFrame:
    edges = materialize(graph.edges)
    out_degrees = (
        union_all([edges, graph.nodes])
        .groupBy(*FILE_KEY)
        .agg(count("dep_path").alias("degree"))
    )
    initial_scores = graph.nodes.groupBy(*ROOT_KEY).agg((1 / count("*")).alias("score"))
    scores = lookup_join(out_degrees, initial_scores, ROOT_KEY)
    for _ in range(iterations):
        scores = materialize(scores)
        root_totals = scores.groupBy(*ROOT_KEY).agg(
            count("*").alias("n_nodes"),
            F.sum(when(col("degree") == 0, col("score")).otherwise(0.0)).alias(
                "unclaimed"
            ),
        )
        contributions = lookup_join(edges, scores, FILE_KEY)
        contributions = contributions.select(
            "root_id",
            col("dep_path").alias("path"),
            try_divide("score", "degree").alias("share"),
        )
        nodes = union_all(
            [contributions, scores.select(*FILE_KEY, "degree", lit(0.0).alias("share"))]
        ).groupBy(*FILE_KEY)
        nodes = nodes.agg(
            F.max("degree").alias("degree"), F.sum("share").alias("received")
        )
        updated_score = _next_score(
            col("received"), col("unclaimed"), col("n_nodes"), damping
        )
        scores = lookup_join(nodes, root_totals, ROOT_KEY).select(
            *FILE_KEY, "degree", updated_score.alias("score")
        )
    return scores.drop("degree")
