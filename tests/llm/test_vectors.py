import math
from itertools import product

import duckdb
import numpy as np
import pytest

from stubatlas.llm.embedding_duplicates import IndexPlan, group_similar_embeddings
from stubatlas.llm.multi_index import MultiIndex, normalize_rows
from stubatlas.llm.neighbours import distance_bounds, nearest_neighbours, quantise
from stubatlas.llm.queries import (
    NEAREST_EMBEDDINGS_SQL,
    duplicate_embeddings,
    nearest_embeddings,
)
from tests.llm.support import read_rows, find_connected_components, write_table

INVALID_VECTORS = [
    (90_000, None),
    (90_100, []),
    (90_200, [0.0] * 64),
    (90_300, [0.0] * 64),
    (90_400, [1.0] * 63 + [None]),
    (90_500, [1.0] * 63 + [math.nan]),
    (90_600, [1.0] * 63 + [-math.inf]),
    (None, [1.0] * 64),
]
MIXED_DIMENSION_VECTORS = [
    (91_000, [1.0, 2.0]),
    (91_001, [2.0, 4.1]),
    (91_100, [3.0]),
    (91_101, [5.0]),
    (91_200, [1.0] * 5),
]


def make_embeddings_df(spark, vectors: np.ndarray):
    return spark.createDataFrame(
        list(enumerate(vectors.tolist())), "vec_id long, embedding array<double>"
    )


def reference_adjacency_matrix(vectors: np.ndarray) -> np.ndarray:
    unit_vectors = normalize_rows(vectors)
    return (unit_vectors @ unit_vectors.T >= 0.9) & ~np.eye(
        len(unit_vectors), dtype=bool
    )


def test_nearest_neighbours_match_brute_force_sql(spark, large_sample, tmp_path):
    rows = read_rows(large_sample.folder, "embeddings", "vec_id", "embedding")
    duplicates = [(80_000 + i, rows[0][1]) for i in range(30)]
    folder = write_table(
        tmp_path,
        "embeddings",
        [*rows, rows[0], *duplicates, *INVALID_VECTORS, *MIXED_DIMENSION_VECTORS],
    )
    connection = duckdb.connect()
    connection.execute(f"CREATE VIEW embeddings AS FROM '{folder}/embeddings.parquet'")
    expected = sorted(connection.execute(NEAREST_EMBEDDINGS_SQL).fetchall())
    actual = sorted(nearest_embeddings(spark, folder).collect())
    assert [row[:3] for row in actual] == [row[:3] for row in expected]
    assert [row.score for row in actual] == pytest.approx(
        [row[3] for row in expected], rel=1e-12
    )


@pytest.mark.parametrize("block_rows", [40, 10_000])
def test_neighbour_ranking_is_exact_below_int8_resolution(spark, block_rows):
    rng = np.random.default_rng(1)
    mixed_scale_vectors = rng.normal(size=(200, 8)) * 10.0 ** rng.integers(
        -6, 6, (200, 1)
    )
    vectors = rng.permutation(
        np.vstack(
            [
                mixed_scale_vectors,
                1 + 1e-9 * rng.normal(size=(100, 8)),
                np.ones((100, 8)),
            ]
        )
    )
    embeddings_df = make_embeddings_df(spark, vectors)
    neighbours_df = nearest_neighbours(
        embeddings_df.filter("vec_id < 90"),
        embeddings_df,
        k=3,
        skip_own_id=False,
        block_rows=block_rows,
    )
    distances = np.sqrt(np.square(vectors[:90, None] - vectors).sum(axis=2))
    expected = np.argsort(distances, axis=1, kind="stable")[:, :3]
    assert [
        row.vec_id for row in sorted(neighbours_df.collect())
    ] == expected.ravel().tolist()


@pytest.mark.parametrize("dimensions", [1, 64, 2000])
def test_quantised_bounds_hold_and_are_tight(dimensions):
    vectors = np.random.default_rng(2).normal(size=(50, dimensions))
    tile = quantise(np.arange(50), vectors)
    (lower, upper), exact = distance_bounds(tile, tile), np.linalg.norm(
        vectors[:, None] - vectors, axis=2
    )
    assert (
        tile.codes.dtype == np.int8
        and (lower <= exact).all()
        and (exact <= upper).all()
    )
    assert (upper - lower).mean() < 0.03 * exact.mean()


def test_deduplication_handles_duplicate_mixed_dimension_and_invalid_vectors(
    spark, sample, tmp_path
):
    rows = read_rows(sample.folder, "embeddings", "vec_id", "embedding")
    base_vector = rows[7][1]
    edge_case_rows = [
        rows[7],
        (80_000, base_vector),
        (80_001, base_vector),
        (80_002, [3 * x for x in base_vector]),
        *INVALID_VECTORS,
        *MIXED_DIMENSION_VECTORS,
    ]
    actual = duplicate_embeddings(
        spark, write_table(tmp_path, "embeddings", rows + edge_case_rows)
    ).collect()
    expected_duplicates = dict.fromkeys([7, 80_000, 80_001, 80_002], (3, 7))
    expected_duplicates |= dict.fromkeys([91_000, 91_001], (1, 91_000)) | dict.fromkeys(
        [91_100, 91_101], (1, 91_100)
    )
    ids = sorted({vec_id for vec_id, _ in rows + edge_case_rows} - {None})
    assert [row[:3] for row in sorted(actual)] == [
        (vec_id, *expected_duplicates.get(vec_id, (0, vec_id))) for vec_id in ids
    ]
    assert all(row.kept == (row.vec_id == row.component_id) for row in actual)


def test_recall_is_high_near_threshold_without_false_positives(spark):
    rng = np.random.default_rng(3)
    base_vectors = normalize_rows(rng.normal(size=(2000, 64)))
    noise = rng.normal(size=(2000, 64))
    orthogonal_vectors = normalize_rows(
        noise - base_vectors * (noise * base_vectors).sum(axis=1, keepdims=True)
    )
    cosines = rng.uniform(0.89, 0.92, (2000, 1))
    vectors = np.vstack(
        [
            base_vectors,
            cosines * base_vectors + np.sqrt(1 - cosines**2) * orthogonal_vectors,
        ]
    )
    groups_df = group_similar_embeddings(
        make_embeddings_df(spark, vectors),
        plan=IndexPlan(cell_rows=8, sample_rows=1500),
    )
    actual = np.array([row.n_links for row in sorted(groups_df.collect())])
    expected = reference_adjacency_matrix(vectors).sum(axis=1)
    assert (actual <= expected).all() and actual.sum() >= 0.97 * expected.sum()


def test_recall_is_high_with_large_codebooks_and_small_training_sample(spark):
    rng = np.random.default_rng(6)
    base_vectors = normalize_rows(rng.normal(size=(2000, 64)))
    noise = rng.normal(size=(2000, 64))
    orthogonal_vectors = normalize_rows(
        noise - base_vectors * (noise * base_vectors).sum(axis=1, keepdims=True)
    )
    vectors = np.vstack(
        [
            base_vectors,
            0.901 * base_vectors + math.sqrt(1 - 0.901**2) * orthogonal_vectors,
        ]
    )
    groups_df = group_similar_embeddings(
        make_embeddings_df(spark, vectors), plan=IndexPlan(cell_rows=1, sample_rows=256)
    )
    recall = (
        sum(row.n_links for row in groups_df.collect())
        / reference_adjacency_matrix(vectors).sum()
    )
    assert 0.98 <= recall <= 1


def test_skewed_cluster_is_sharded_with_exact_link_counts(spark):
    rng = np.random.default_rng(4)
    dense_cluster = 1 + 0.3 * rng.normal(size=(300, 16))
    vectors = rng.permutation(
        np.vstack([rng.normal(size=(600, 16)), dense_cluster, dense_cluster[:20]])
    )
    plan = IndexPlan(target_recall=1.0, shard_rows=60, tile_visitors=200)
    adjacency = reference_adjacency_matrix(vectors)
    components = find_connected_components(
        range(len(vectors)), np.argwhere(adjacency).tolist()
    )
    actual = sorted(
        group_similar_embeddings(
            make_embeddings_df(spark, vectors), plan=plan
        ).collect()
    )
    assert actual == [
        (vec_id, n_links, components[vec_id])
        for vec_id, n_links in enumerate(adjacency.sum(axis=1).tolist())
    ]


def test_nearest_cells_returns_all_cells_in_distance_order():
    unit_vectors = normalize_rows(np.random.default_rng(5).normal(size=(200, 7)))
    index = MultiIndex.fit(unit_vectors, 5)
    centroids = np.array(
        [np.concatenate(codewords) for codewords in product(*index.codebooks)]
    )
    assert (
        index.nearest_cells(unit_vectors, 25)
        == np.linalg.norm(unit_vectors[:, None] - centroids, axis=2).argsort(axis=1)
    ).all()
