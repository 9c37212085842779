"""Exact k-nearest-neighbour search using a block matrix join on int8-quantised vectors.

Queries and candidates are hash-partitioned into blocks of bounded size, and each task processes one block of each.
Products of int8 tiles estimate distances to within the sum of the two quantisation errors. A pair is pruned if its
lower bound exceeds the upper bounds of k other candidates. Remaining pairs are recomputed in double precision and
merged with top-k heaps, first within a task and then across tasks. The bounds always hold, so no true neighbour is lost.
"""

import heapq
import math
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import explode, lit, pmod, sequence, size, xxhash64

from stubatlas.llm.batches import lists_to_matrix
from stubatlas.llm.vectors import select_valid_vectors
from stubatlas.scaling.tasks import map_groups

_TILE_QUERIES, _TILE_CANDIDATES = 128, 4096
_MAX_INT8_CODE = 127
# Allows for rounding error in distances computed from squared norms, relative to the vector's norm.
_ROUNDING_TOLERANCE = 1e-6
_NEIGHBOUR_SCHEMA = pa.schema(
    {"query_id": pa.int64(), "distance": pa.float64(), "id": pa.int64()}
)


class Tile(NamedTuple):
    """A batch of vectors and their int8 codes.

    The dequantised vectors, ``scales * codes``, are within ``errors`` of the originals and have squared ``norms``.
    """

    ids: np.ndarray
    vectors: np.ndarray
    codes: np.ndarray
    scales: np.ndarray
    norms: np.ndarray
    errors: np.ndarray


def quantise(ids: np.ndarray, vectors: np.ndarray) -> Tile:
    exact = vectors.astype(np.float64)
    scales = np.abs(exact).max(axis=1) / _MAX_INT8_CODE
    codes = np.rint(exact / scales[:, None]).astype(np.int8)
    dequantised = codes * scales[:, None]
    squared_norms = np.square(dequantised).sum(axis=1)
    errors = np.linalg.norm(
        exact - dequantised, axis=1
    ) + _ROUNDING_TOLERANCE * np.sqrt(squared_norms)
    return Tile(ids, vectors, codes, scales, squared_norms, errors)


def distance_bounds(queries: Tile, candidates: Tile) -> tuple[np.ndarray, np.ndarray]:
    """Return lower and upper bounds on the distance between each query and each candidate."""
    # NumPy matrix multiplication is only fast for floats. Pick a dtype that represents the dot products exactly.
    dtype = (
        np.float32 if queries.codes.shape[1] * _MAX_INT8_CODE**2 < 2**24 else np.float64
    )
    products = queries.codes.astype(dtype) @ candidates.codes.astype(dtype).T
    sq_dists = (
        queries.norms[:, None]
        + candidates.norms
        - 2 * queries.scales[:, None] * products * candidates.scales
    )
    estimates = np.sqrt(np.maximum(sq_dists, 0))
    max_errors = queries.errors[:, None] + candidates.errors
    return estimates - max_errors, estimates + max_errors


def _iter_tiles(block: pa.Table, tile_size: int) -> Iterator[Tile]:
    for start in range(0, len(block), tile_size):
        batch = block.slice(start, tile_size)
        yield quantise(batch["id"].to_numpy(), lists_to_matrix(batch["vector"]))


def _search_tile(
    queries: Tile, candidate_tiles: list[Tile], k: int, skip_own_id: bool
) -> pa.Table:
    # Store (-distance, -id) to get a max-heap whose root is the worst of the current top k.
    heaps: list[list[tuple[float, int]]] = [[] for _ in queries.ids]
    for candidates in candidate_tiles:
        lower, upper = distance_bounds(queries, candidates)
        is_self_match = (queries.ids[:, None] == candidates.ids) & skip_own_id
        upper[is_self_match] = np.inf
        thresholds = np.array(
            [-heap[0][0] if len(heap) == k else np.inf for heap in heaps]
        )
        if len(candidates.ids) >= k:
            thresholds = np.minimum(
                thresholds, np.partition(upper, k - 1, axis=1)[:, k - 1]
            )
        rerank_mask = (lower <= thresholds[:, None]) & ~is_self_match
        for query_idx in np.flatnonzero(rerank_mask.any(axis=1)):
            ids = candidates.ids[rerank_mask[query_idx]]
            vectors = candidates.vectors[rerank_mask[query_idx]]
            distances = np.sqrt(
                np.square(vectors.astype(np.float64) - queries.vectors[query_idx]).sum(
                    axis=1
                )
            )
            top_k = np.lexsort((ids, distances))[:k]
            for distance, candidate_id in zip(
                distances[top_k].tolist(), ids[top_k].tolist()
            ):
                push = (
                    heapq.heappush if len(heaps[query_idx]) < k else heapq.heappushpop
                )
                push(heaps[query_idx], (-distance, -candidate_id))
    rows = [
        (query_id, -neg_dist, -neg_id)
        for query_id, heap in zip(queries.ids.tolist(), heaps)
        for neg_dist, neg_id in heap
    ]
    return (
        pa.table(list(zip(*rows)), _NEIGHBOUR_SCHEMA.names).cast(_NEIGHBOUR_SCHEMA)
        if rows
        else _NEIGHBOUR_SCHEMA.empty_table()
    )


def _assign_and_replicate_blocks(
    vectors: DataFrame,
    block_col: str,
    n_blocks: int,
    other_block_col: str,
    n_other_blocks: int,
) -> DataFrame:
    """Deduplicate vectors by id, hash each to a block, and replicate it for every block on the other join side."""
    deduplicated = vectors.groupBy("id").agg(F.min("vector").alias("vector"))
    return deduplicated.select(
        "id",
        "vector",
        size("vector").alias("dimensions"),
        pmod(xxhash64("id"), lit(n_blocks)).cast("int").alias(block_col),
        explode(sequence(lit(0), lit(n_other_blocks - 1))).alias(other_block_col),
    )


def nearest_neighbours(
    queries: DataFrame,
    candidates: DataFrame,
    k: int = 10,
    skip_own_id: bool = True,
    block_rows: int = 32_768,
    id_col: str = "vec_id",
    vector_col: str = "embedding",
) -> DataFrame:
    """Return each query's ``k`` nearest candidates by Euclidean distance: query_id, rank (1-based), id and distance.

    Ties are broken by the smaller id. Rows with a null id are dropped, as are vectors that are null, empty, zero or
    contain a null or non-finite component. Only vectors of the same dimension are compared. Duplicate ids keep their
    smallest vector. A query with fewer than ``k`` candidates returns them all, so empty input returns no rows. Other
    columns are ignored. Each task holds about ``block_rows`` vectors from each side, regardless of their values.
    """
    n_query_blocks = max(1, math.ceil(queries.count() / block_rows))
    parallelism = queries.sparkSession.sparkContext.defaultParallelism
    n_blocks = math.ceil(
        max(candidates.count() / block_rows, parallelism / n_query_blocks)
    )
    query_blocks = _assign_and_replicate_blocks(
        select_valid_vectors(queries, id_col, vector_col),
        "query_block",
        n_query_blocks,
        "block",
        n_blocks,
    )
    candidate_blocks = _assign_and_replicate_blocks(
        select_valid_vectors(candidates, id_col, vector_col),
        "block",
        n_blocks,
        "query_block",
        n_query_blocks,
    )

    def search_block_pair(query_block: pa.Table, candidate_block: pa.Table) -> pa.Table:
        tiles = list(_iter_tiles(candidate_block, _TILE_CANDIDATES))
        results = (
            _search_tile(tile, tiles, k, skip_own_id)
            for tile in _iter_tiles(query_block, _TILE_QUERIES)
        )
        return pa.concat_tables([_NEIGHBOUR_SCHEMA.empty_table(), *results])

    def merge_top_k(rows: Iterator[tuple]) -> Iterator[tuple]:
        return (
            (rank, match_id, distance)
            for rank, (distance, match_id) in enumerate(heapq.nsmallest(k, rows), 1)
        )

    group_keys = ["dimensions", "query_block", "block"]
    matches = query_blocks.groupBy(*group_keys).cogroup(
        candidate_blocks.groupBy(*group_keys)
    )
    matches = matches.applyInArrow(
        search_block_pair, "query_id long, distance double, id long"
    )
    return map_groups(
        matches, ["query_id"], merge_top_k, "rank int, id long, distance double"
    ).withColumnRenamed("id", id_col)
