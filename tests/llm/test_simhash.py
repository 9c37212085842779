import random
import re
from collections import Counter
from itertools import combinations

import pytest
from xxhash import xxh64_intdigest

from stubatlas.llm.components import connected_components
from stubatlas.llm.queries import duplicate_documents
from stubatlas.llm.simhash import (
    SimHashConfig,
    drop_near_duplicates,
    group_fingerprints,
)
from stubatlas.settings import GRAPH_ROWS_PER_TASK
from tests.llm.support import (
    EDGE_CASE_DOCUMENTS,
    get_executed_plan,
    read_texts,
    find_connected_components,
    write_table,
)
from tests.support import find_broadcast_explodes, written_plans


def reference_fingerprint(text: str) -> int:
    words = re.findall(
        r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda match: match[0].lower(), text)
    )
    shingles = [words[i : i + 3] for i in range(max(len(words) - 2, bool(words)))]
    hash_counts = Counter(
        xxh64_intdigest(" ".join(shingle).encode(), 42) for shingle in shingles
    )
    bit_counts = (
        sum(count for value, count in hash_counts.items() if value >> bit & 1)
        for bit in range(64)
    )
    return sum(
        1 << bit for bit, count in enumerate(bit_counts) if 2 * count > len(shingles)
    )


def reference_clusters(
    fingerprints: dict[int, int], max_distance: int
) -> dict[int, int]:
    pairs = combinations(fingerprints, 2)
    edges = (
        (a, b)
        for a, b in pairs
        if (fingerprints[a] ^ fingerprints[b]).bit_count() <= max_distance
    )
    return find_connected_components(fingerprints, edges)


def test_clusters_match_all_pairs_reference(spark, sample, tmp_path):
    texts = read_texts(sample.folder)
    near_duplicates = [
        (10_000 + doc_id, f"{text} Extra words.") for doc_id, text in texts[:100]
    ]
    docs = [
        *texts,
        *near_duplicates,
        *EDGE_CASE_DOCUMENTS,
        (9100, "ONE"),
        (9101, "one\x0b"),
        (9102, "a b\xa0c D e"),
    ]
    fingerprints = {doc_id: reference_fingerprint(text or "") for doc_id, text in docs}
    clusters = reference_clusters(
        {doc_id: bits for doc_id, bits in fingerprints.items() if doc_id is not None}, 3
    )
    rows = duplicate_documents(
        spark, write_table(tmp_path, "documents", docs)
    ).collect()
    expected = [
        (doc_id, f"{fingerprints[doc_id]:016x}", clusters.get(doc_id))
        for doc_id, _ in docs
    ]
    assert Counter(map(tuple, rows)) == Counter(expected)
    assert any(
        fingerprints[doc_id] != fingerprints[component_id]
        for doc_id, component_id in clusters.items()
    )


@pytest.mark.parametrize(
    "settings", [SimHashConfig(page_size=8), SimHashConfig(max_distance=8, segments=4)]
)
def test_clusters_match_reference_on_skewed_fingerprints(spark, settings):
    rng = random.Random(1)
    centers = [0, 2**64 - 1, *(rng.getrandbits(64) for _ in range(150))]
    bit_flips = (
        rng.sample(range(64), rng.randint(0, settings.max_distance + 1))
        for _ in range(900)
    )
    sampled_centers = rng.choices(centers[:2], k=300) + rng.choices(centers, k=600)
    fingerprints = [
        center ^ sum(1 << bit for bit in bits)
        for center, bits in zip(sampled_centers, bit_flips)
    ]
    signed_fingerprints = (bits - (bits >> 63 << 64) for bits in fingerprints)
    fingerprints_df = spark.createDataFrame(
        enumerate(signed_fingerprints), "id long, fingerprint long"
    )
    actual = (
        group_fingerprints(fingerprints_df, settings)
        .select("id", "component_id")
        .collect()
    )
    assert dict(actual) == reference_clusters(
        dict(enumerate(fingerprints)), settings.max_distance
    )


@pytest.mark.parametrize(
    "settings", [SimHashConfig(), SimHashConfig(page_size=8)], ids=["sparse", "crowded"]
)
def test_does_not_broadcast_probes_or_index_tables(spark, settings):
    fingerprints_df = spark.createDataFrame(
        [(bit, 1 << bit) for bit in range(30)], "id long, fingerprint long"
    )
    with written_plans() as plans:
        clusters_df = group_fingerprints(fingerprints_df, settings)
    assert plans and find_broadcast_explodes(plans) == []
    assert [row.component_id for row in clusters_df.collect()] == [0] * 30


def test_does_not_broadcast_edges_or_clusters(spark):
    chain = [(1 << n_bits) - 1 for n_bits in range(60, -1, -3)]
    fingerprints = dict(enumerate([*chain, *chain[:5], 0xFF00, 0xFF00, 0xFF0000]))
    fingerprints_df = spark.createDataFrame(
        fingerprints.items(), "id long, fingerprint long"
    )
    with written_plans() as plans:
        clusters_df = group_fingerprints(fingerprints_df).select("id", "component_id")
    assert sorted(clusters_df.collect()) == sorted(
        reference_clusters(fingerprints, 3).items()
    )
    assert (
        plans
        and [
            plan
            for plan in [*plans, get_executed_plan(clusters_df)]
            if "BroadcastExchange" in plan
        ]
        == []
    )


def test_duplicate_id_does_not_merge_unrelated_clusters(spark):
    near_zero = [(5, 0), (7, 1)]
    near_ones = [(5, -1), (2, -2)]
    fingerprints_df = spark.createDataFrame(
        near_zero + near_ones, "id long, fingerprint long"
    )
    assert sorted(group_fingerprints(fingerprints_df).collect()) == [
        (2, -2, 2),
        (5, -1, 2),
        (5, 0, 5),
        (7, 1, 5),
    ]


def test_keeps_one_row_per_cluster_with_duplicate_ids(spark, tmp_path):
    expected_rows = [
        (1, "shared text"),
        (2, "its own words"),
        (3, "ONE OF TWO"),
        (3, "the other"),
        (5, None),
        (8, "alone"),
    ]
    dropped_rows = [
        (2, "shared text"),
        (3, "one of two"),
        (3, "the other"),
        (4, "one of two"),
        (6, ""),
        (None, "no id"),
    ]
    docs_df = spark.read.parquet(
        f"{write_table(tmp_path, 'documents', dropped_rows + expected_rows)}/documents.parquet"
    )
    deduplicated_df = drop_near_duplicates(docs_df)
    assert deduplicated_df.schema == docs_df.schema
    assert Counter(
        (row.doc_id, row.text) for row in deduplicated_df.collect()
    ) == Counter(expected_rows)


def test_dropping_few_duplicates_does_not_shuffle_or_sort_documents(spark, sample):
    plan = get_executed_plan(
        drop_near_duplicates(spark.read.parquet(f"{sample.folder}/documents.parquet"))
    )
    assert (
        "BroadcastHashJoin" in plan
        and "partitioning" not in plan
        and "Sort" not in plan
    )


def test_connected_components_handles_long_chains_and_hubs_across_tasks(spark):
    session = spark.newSession()
    node_ids = random.Random(2).sample(range(-500, 500), 600)
    session.conf.set(GRAPH_ROWS_PER_TASK.key, "150")
    edges = [
        *zip(node_ids[:300], node_ids[1:301]),
        *((node_ids[301], leaf) for leaf in node_ids[302:]),
    ]
    directed_edges = [(max(edge), min(edge)) for edge in edges]
    components_df = connected_components(
        session.createDataFrame(directed_edges, "node long, root long")
    )
    expected = [
        (node, root)
        for node, root in find_connected_components(node_ids, edges).items()
        if node != root
    ]
    assert sorted(components_df.collect()) == sorted(expected)


def test_merges_components_across_tasks_without_broadcast(spark):
    session = spark.newSession()
    session.conf.set(GRAPH_ROWS_PER_TASK.key, "8")
    chain_df = session.createDataFrame(
        [(node, node - 1) for node in range(1, 17)], "node long, root long"
    )
    with written_plans() as plans:
        components_df = connected_components(chain_df)
    assert sorted(components_df.collect()) == [(node, 0) for node in range(1, 17)]
    assert (
        any("Join" in plan for plan in plans)
        and [plan for plan in plans if "BroadcastExchange" in plan] == []
    )
