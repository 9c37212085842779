"""Cluster near-duplicate vectors by cosine similarity using an inverted multi-index.

Exact duplicates are indexed once. Each distinct vector is a member of one primary cell and, as a query, probes as
many of its nearest cells as the target recall requires. Neighbouring cells are packed into shards, so a query is
shuffled once per shard rather than once per cell. An oversized cell is split across several shards, and a shard's
queries across several tiles. Each task verifies one tile and returns a link count and a star edge per vector, never
the pairs themselves.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    broadcast,
    coalesce,
    col,
    count,
    count_if,
    inline_outer,
    lit,
    posexplode,
    reverse,
    xxhash64,
)

from stubatlas.frames import union_all
from stubatlas.llm.batches import matrix_to_lists, lists_to_matrix
from stubatlas.llm.components import union_roots, with_component_id
from stubatlas.llm.expressions import build_struct
from stubatlas.llm.multi_index import CALIBRATION_ROWS, MultiIndex, normalize_rows
from stubatlas.llm.sampling import sample_by_hash
from stubatlas.llm.sharing import PortableBroadcast
from stubatlas.llm.vectors import select_valid_vectors
from stubatlas.scaling.skew import lookup_join
from stubatlas.sources.storage import materialize

_PAIRS_PER_PRODUCT = 2**20
_VERIFIED_SCHEMA = "node long, root long, n_links long"
_ROUTE_TYPE = pa.struct(
    {
        "shard": pa.int32(),
        "tile": pa.int32(),
        "resides": pa.bool_(),
        "visits": pa.bool_(),
    }
)


@dataclass(frozen=True)
class IndexPlan:
    # Target recall for pairs exactly at the similarity threshold. More similar pairs have higher recall.
    target_recall: float = 0.99
    # Target rows per cell. Codebooks grow with the square root of the row count, up to ``max_centroids``.
    cell_rows: int = 256
    max_centroids: int = 1024
    # The codebooks are fitted on at most this many distinct vectors. Held-out vectors calibrate the probe depth.
    sample_rows: int = 16_384
    # Each task verifies about ``shard_rows`` members against at most roughly ``tile_visitors`` queries.
    shard_rows: int = 16_384
    tile_visitors: int = 65_536

    def centroids_for(self, n_vectors: int) -> int:
        return min(
            max(math.ceil(math.sqrt(n_vectors / self.cell_rows)), 4), self.max_centroids
        )


class _ShardLayout:
    """Shard assignments for non-empty cells and tile counts for shards, computed from one row of counts per cell."""

    def __init__(self, indexed: DataFrame, n_vectors: int, plan: IndexPlan):
        probes = indexed.select(posexplode("cells").alias("step", "cell"))
        cell_counts = probes.groupBy("cell").agg(
            count_if(col("step") == 0).alias("residents"), count("*")
        )
        cell_counts = cell_counts.filter(col("residents") > 0).toArrow().sort_by("cell")
        self.shards: dict[int, range] = {}
        probes_per_shard, remaining_capacity = [], 0
        for cell, n_members, n_probes in zip(
            *(column.to_pylist() for column in cell_counts.columns)
        ):
            n_shards = math.ceil(n_members / plan.shard_rows)
            if n_members > remaining_capacity:
                probes_per_shard += [0] * n_shards
                remaining_capacity = plan.shard_rows
            remaining_capacity -= n_members
            self.shards[cell] = range(
                len(probes_per_shard) - n_shards, len(probes_per_shard)
            )
            for shard in self.shards[cell]:
                probes_per_shard[shard] += n_probes
        self.n_tiles = [
            math.ceil(min(n_probes, n_vectors) / plan.tile_visitors)
            for n_probes in probes_per_shard
        ]

    def routes(
        self, cells: list[int], member_salt: int, query_salt: int
    ) -> list[tuple[int, int, bool, bool]]:
        """Route a vector to all tiles of one primary shard as a member, and to one tile per probed shard as a query."""
        primary_shard = self.shards[cells[0]][member_salt % len(self.shards[cells[0]])]
        shards = {shard for cell in cells for shard in self.shards.get(cell, ())}
        probed_tiles = {(shard, query_salt % self.n_tiles[shard]) for shard in shards}
        tiles = probed_tiles | {
            (primary_shard, tile) for tile in range(self.n_tiles[primary_shard])
        }
        return [
            (shard, tile, shard == primary_shard, (shard, tile) in probed_tiles)
            for shard, tile in tiles
        ]


def _iter_cell_candidates(
    cells: np.ndarray, is_member: np.ndarray, is_query: np.ndarray
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield (query row indexes, member row indexes) for each cell, with the queries split into batches."""
    order = np.argsort(cells, axis=None)
    sorted_cells = cells.ravel()[order]
    rows = order // cells.shape[1]
    for cell in np.unique(cells[is_member, 0]):
        cell_rows = rows[
            np.searchsorted(sorted_cells, cell) : np.searchsorted(
                sorted_cells, cell, "right"
            )
        ]
        members = cell_rows[is_member[cell_rows] & (cells[cell_rows, 0] == cell)]
        queries = cell_rows[is_query[cell_rows]]
        batch_size = max(1, _PAIRS_PER_PRODUCT // len(members))
        for start in range(0, len(queries), batch_size):
            yield queries[start : start + batch_size], members


def _union_linked_pairs(
    roots: np.ndarray, query_idx: np.ndarray, member_idx: np.ndarray, linked: np.ndarray
) -> np.ndarray:
    """Union all pairs in the adjacency matrix ``linked``, taking only one link per row and column per iteration."""
    while (unmerged := linked & (roots[query_idx, None] != roots[member_idx])).any():
        row_mask = unmerged.any(axis=1)
        col_mask = unmerged.any(axis=0)
        roots = union_roots(
            roots, query_idx[row_mask], member_idx[unmerged.argmax(axis=1)[row_mask]]
        )
        roots = union_roots(
            roots, query_idx[unmerged.argmax(axis=0)[col_mask]], member_idx[col_mask]
        )
    return roots


def _verify_tile(tile: pa.Table, threshold: float) -> pa.Table:
    tile = tile.sort_by("node")
    nodes, copies, is_member, is_query = (
        tile[name].to_numpy() for name in ("node", "copies", "resides", "visits")
    )
    vectors = lists_to_matrix(tile["vector"])
    cells = lists_to_matrix(tile["cells"])
    roots = np.arange(len(nodes))
    n_links = np.zeros(len(nodes), np.int64)
    for queries, members in _iter_cell_candidates(cells, is_member, is_query):
        left, right = (vectors[rows].astype(np.float64) for rows in (queries, members))
        cosines = (
            left
            @ right.T
            / np.outer(np.linalg.norm(left, axis=1), np.linalg.norm(right, axis=1))
        )
        linked = (cosines >= threshold) & (queries[:, None] != members)
        row_mask = linked.any(axis=1)
        col_mask = linked.any(axis=0)
        query_idx = queries[row_mask]
        member_idx = members[col_mask]
        linked = linked[row_mask][:, col_mask]
        # Vectors that probe each other's primary cells are compared twice. Count only the smaller id's probe.
        primary_cells, inverse = np.unique(cells[query_idx, 0], return_inverse=True)
        is_mutual = (primary_cells[:, None, None] == cells[member_idx]).any(axis=2)[
            inverse
        ]
        linked &= (query_idx[:, None] < member_idx) | ~is_mutual
        n_links[query_idx] += linked @ copies[member_idx]
        n_links[member_idx] += copies[query_idx] @ linked
        roots = _union_linked_pairs(roots, query_idx, member_idx, linked)
    return pa.table({"node": nodes, "root": nodes[roots], "n_links": n_links}).filter(
        n_links > 0
    )


def _sample_unit_vectors(
    vectors: DataFrame, nodes: DataFrame, n_vectors: int, size: int
) -> np.ndarray:
    """Sample up to ``size`` distinct vectors, normalized to unit length and ordered independently of partitioning."""
    sampled = vectors.join(
        broadcast(sample_by_hash(nodes, "node", size, n_vectors)), "digest"
    )
    sample_table = (
        sampled.dropDuplicates(["node"])
        .select(xxhash64("node").alias("draw"), "vector")
        .toArrow()
    )
    return normalize_rows(lists_to_matrix(sample_table.sort_by("draw")["vector"]))


def _split_fit_and_calibration(
    sample: np.ndarray, plan: IndexPlan
) -> tuple[np.ndarray, np.ndarray]:
    """Split the sample into disjoint training and calibration sets, since training vectors need fewer probes.

    If the whole table is used for training, nothing is held out and the same vectors are used for calibration.
    """
    if len(sample) <= plan.sample_rows:
        return sample, sample
    n_train = min(
        plan.sample_rows, max(len(sample) - CALIBRATION_ROWS, len(sample) // 2)
    )
    return sample[:n_train], sample[n_train:]


def _assign_cells(
    vectors: DataFrame,
    nodes: DataFrame,
    n_vectors: int,
    threshold: float,
    plan: IndexPlan,
) -> DataFrame:
    """Return each node with its vector and the ``cells`` it probes, primary cell first."""
    sample = _sample_unit_vectors(
        vectors, nodes, n_vectors, plan.sample_rows + CALIBRATION_ROWS
    )
    training_set, calibration_set = _split_fit_and_calibration(sample, plan)
    index = MultiIndex.fit(training_set, plan.centroids_for(n_vectors))
    depth = index.calibrated_depth(calibration_set, threshold, plan.target_recall)

    @arrow_udf("array<int>")
    def find_nearest_cells(batch: pa.Array) -> pa.Array:
        return matrix_to_lists(
            index.nearest_cells(normalize_rows(lists_to_matrix(batch)), depth)
        )

    distinct_vectors = vectors.dropDuplicates(["digest"]).join(nodes, "digest")
    return distinct_vectors.select(
        "node", "copies", "vector", find_nearest_cells("vector").alias("cells")
    )


def _find_verified_links(
    vectors: DataFrame,
    nodes: DataFrame,
    n_vectors: int,
    threshold: float,
    plan: IndexPlan,
) -> DataFrame:
    """Return each tile's (node, root, n_links) rows. Expects equal-length vectors and one node per distinct vector."""
    indexed = materialize(_assign_cells(vectors, nodes, n_vectors, threshold, plan))
    layout = PortableBroadcast(
        nodes.sparkSession, _ShardLayout(indexed, n_vectors, plan)
    )

    @arrow_udf(
        "array<struct<shard: int, tile: int, resides: boolean, visits: boolean>>"
    )
    def compute_routes(
        cells: pa.Array, member_salts: pa.Array, query_salts: pa.Array
    ) -> pa.Array:
        columns = (
            lists_to_matrix(cells).tolist(),
            member_salts.to_pylist(),
            query_salts.to_pylist(),
        )
        return pa.array(list(map(layout.value.routes, *columns)), pa.list_(_ROUTE_TYPE))

    def verify(tile: pa.Table) -> pa.Table:
        return _verify_tile(tile, threshold)

    routed = indexed.select(
        "*", inline_outer(compute_routes("cells", xxhash64("node"), F.hash("node")))
    )
    return routed.groupBy("shard", "tile").applyInArrow(verify, _VERIFIED_SCHEMA)


def group_similar_embeddings(
    df: DataFrame,
    threshold: float = 0.9,
    plan: IndexPlan = IndexPlan(),
    id_col: str = "vec_id",
    vector_col: str = "embedding",
) -> DataFrame:
    """Return one row per integer id with ``n_links`` (direct neighbours) and ``component_id`` (smallest reachable id).

    A link is a candidate pair from the index whose double-precision cosine similarity is at least ``threshold``.
    Only vectors of equal length are compared. A vector that is null, empty or zero, or contains a null or non-finite
    value, has no links and forms its own component. Duplicate ids count once, with one vector chosen by hash. Rows
    with a null id are dropped, empty input yields no rows, and other columns are ignored.
    """
    spark = df.sparkSession
    digest = build_struct(
        forwards=xxhash64("vector"),
        back=xxhash64(lit(1), reverse("vector")),
        n=F.size("vector"),
    )
    vectors = select_valid_vectors(df, id_col, vector_col).withColumn("digest", digest)
    digests = materialize(vectors.groupBy("id").agg(F.min("digest").alias("digest")))
    nodes = materialize(
        digests.groupBy("digest").agg(
            F.min("id").alias("node"), count("*").alias("copies")
        )
    )
    dim_col = col("digest.n")
    links_per_dim = [
        _find_verified_links(
            vectors.filter(dim_col == dim),
            nodes.filter(dim_col == dim),
            n_vectors,
            threshold,
            plan,
        )
        for dim, n_vectors in nodes.groupBy(dim_col)
        .count()
        .filter(col("count") > 1)
        .collect()
    ]
    verified = (
        materialize(union_all(links_per_dim))
        if links_per_dim
        else spark.createDataFrame([], _VERIFIED_SCHEMA)
    )

    star_edges = verified.filter(col("root") < col("node"))
    degrees = verified.groupBy("node").agg(F.sum("n_links").alias("n_links"))
    labelled_nodes = with_component_id(nodes, star_edges).join(degrees, "node", "left")
    labelled_ids = lookup_join(digests, labelled_nodes, ["digest"])
    ids = df.select(col(id_col).cast("long").alias("id")).dropna().distinct()
    return ids.join(labelled_ids, "id", "left").select(
        col("id").alias(id_col),
        (coalesce("n_links", lit(0)) + coalesce("copies", lit(1)) - 1).alias("n_links"),
        coalesce("component_id", "id").alias("component_id"),
    )
