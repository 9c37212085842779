import os
import random
import struct
import zlib
from collections import Counter, defaultdict

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from stubatlas.llm.packing import (
    PackingPlan,
    Piece,
    balance_steps,
    pack_documents,
    pack_tiers,
)
from stubatlas.llm.queries import PACKING_TOKENIZER, packing_manifest
from tests.llm.support import EDGE_CASE_DOCUMENTS, read_texts, write_table

SMALL_PLAN = PackingPlan(tiers=(16, 32, 128), devices=2, pool_bytes=20_000)


@pytest.fixture(scope="module")
def tokenizer_path():
    return os.path.join(os.environ["TOKENIZER_DIR"], PACKING_TOKENIZER)


def make_pieces(lengths: list[int]) -> list[Piece]:
    tiers = [
        min(tier for tier in SMALL_PLAN.tiers if tier >= length) for length in lengths
    ]
    return [
        Piece(i, 0, length, length, tiers[i], bytes(4 * length))
        for i, length in enumerate(lengths)
    ]


def group_rows(rows, group_col: str, sort_col: str) -> dict:
    groups = defaultdict(list)
    for row in sorted(rows, key=lambda row: row[sort_col]):
        groups[row[group_col]].append(row)
    return groups


def test_packs_each_token_exactly_once_with_minimal_padding(
    spark, sample, tmp_path, tokenizer_path
):
    fragments = [
        *" \n\t\xa0̸́.!'<=ΣİÉe1",
        "'s",
        "It",
        "<|endoftext|>",
        "<|startoftext|>",
    ]
    rng = random.Random(1)
    fuzz_docs = [
        (10_000 + i, "".join(rng.choices(fragments, k=20))) for i in range(500)
    ]
    docs = dict([*read_texts(sample.folder), *EDGE_CASE_DOCUMENTS, *fuzz_docs])
    rows = packing_manifest(
        spark, write_table(tmp_path, "documents", list(docs.items()))
    ).collect()

    tokenizer = Tokenizer.from_file(tokenizer_path)
    pieces_by_doc = group_rows(rows, "doc_id", "start")
    assert pieces_by_doc.keys() == docs.keys()
    for doc_id, pieces in pieces_by_doc.items():
        ids = [*tokenizer.encode(docs[doc_id] or "", add_special_tokens=False).ids, 2]
        start = 0
        for piece in pieces:
            checksum = zlib.crc32(
                struct.pack(f"<{piece.length}I", *ids[start : start + piece.length])
            )
            assert (piece.start, piece.ids_crc32, piece.doc_tokens) == (
                start,
                checksum,
                len(ids),
            ) and piece.length
            start += piece.length
        assert start == len(ids)

    padding = 0
    for pieces in group_rows(rows, "sequence_id", "offset").values():
        ends = [piece.offset + piece.length for piece in pieces]
        assert [piece.offset for piece in pieces] == [0, *ends[:-1]] and ends[
            -1
        ] <= pieces[0].window_size
        padding += 0 if ends[-1] == pieces[0].window_size else 4096 - ends[-1]
    assert padding < 1024
    assert {row.window_size for row in rows} == {1024, 2048, 4096}
    assert sum(row.start % 4096 > 0 for row in rows) < 0.15 * len(docs)


def test_pools_are_independent_of_partitioning_and_bounded_under_duplicate_skew(
    spark, tokenizer_path
):
    rows = [(i, "word " * (i % 300)) for i in range(400)] + [(-1, "said again")] * 600
    docs_df = spark.createDataFrame(rows, "doc_id long, text string")
    first_run, second_run = (
        pack_documents(docs_df.repartition(n), tokenizer_path, 2, SMALL_PLAN).collect()
        for n in (1, 3)
    )
    assert sorted(first_run) == sorted(second_run)
    assert sum(row.length for row in first_run if row.doc_id == -1) == 600 * 3
    assert len({row.sequence_id >> 32 for row in first_run}) > 10
    assert set(
        Counter((row.sequence_id, row.offset) for row in first_run).values()
    ) == {1}


@settings(deadline=None)
@given(st.lists(st.integers(1, 128), max_size=60))
def test_all_windows_but_the_last_are_full(lengths):
    windows = pack_tiers(make_pieces(lengths), SMALL_PLAN)
    token_counts = Counter()
    for piece in (piece for window in windows for piece in window.pieces):
        assert len(piece.ids) == 4 * piece.length > 0
        token_counts[piece.doc_id] += piece.length
    assert token_counts == dict(enumerate(lengths))
    assert all(window.gap == 0 for window in windows[:-1]) and all(
        window.gap >= 0 for window in windows
    )


def test_fills_long_window_gaps_with_whole_documents_from_shorter_tiers():
    windows = pack_tiers(make_pieces([100, 25, 20, 8, 7, 9, 7]), SMALL_PLAN)
    layouts = [
        (window.size, [piece.length for piece in window.pieces]) for window in windows
    ]
    assert layouts == [(128, [100, 20, 8]), (32, [25, 7]), (16, [9, 7])]


def test_steps_balance_attention_cost_across_devices():
    rng = random.Random(2)
    windows = pack_tiers(
        make_pieces([min(128, 1 + int(rng.expovariate(1 / 25))) for _ in range(3000)]),
        SMALL_PLAN,
    )
    critical_path_cost = 0
    for step in balance_steps(windows, SMALL_PLAN):
        assert len({window.size for _, window in step}) == 1
        device_batches = [
            [window for device, window in step if device == i]
            for i in range(SMALL_PLAN.devices)
        ]
        assert all(
            sum(window.size for window in batch) <= SMALL_PLAN.longest
            for batch in device_batches
        )
        critical_path_cost += max(
            sum(window.attention_cost for window in batch) for batch in device_batches
        )
    assert critical_path_cost * SMALL_PLAN.devices < 1.02 * sum(
        window.attention_cost for window in windows
    )
