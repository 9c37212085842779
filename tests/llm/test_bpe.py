import os
from collections import Counter

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from stubatlas.llm.bpe import (
    ByteLevelBpe,
    decode_ids,
    encode_texts,
    merge_long_word,
    merge_short_word,
)
from stubatlas.llm.queries import BYTE_TOKENIZER, PACKING_TOKENIZER, token_report
from tests.llm.support import EDGE_CASE_DOCUMENTS, read_texts, sha256, write_table

TEXT_FRAGMENTS = [
    *" \n\t\r\x0b\x1c\x85\xa0 　.,!'<|é中1²",
    "  ",
    "'s",
    "'LL",
    "the",
    "a",
    "<|endoftext|>",
]


@pytest.fixture(scope="module")
def library():
    return Tokenizer.from_file(
        os.path.join(os.environ["TOKENIZER_DIR"], BYTE_TOKENIZER)
    )


@pytest.fixture(scope="module")
def bpe():
    return ByteLevelBpe(os.path.join(os.environ["TOKENIZER_DIR"], BYTE_TOKENIZER))


def test_token_report_matches_tokenizers_library(spark, sample, tmp_path, library):
    def expected_report(text: str) -> tuple:
        ids = library.encode(text, add_special_tokens=False).ids
        return (
            len(ids),
            sha256(",".join(map(str, ids))),
            sha256(library.decode(ids, skip_special_tokens=False)),
        )

    docs = [
        *read_texts(sample.folder),
        *EDGE_CASE_DOCUMENTS,
        (9100, "ab" * 100_000),
        (9101, " " * 50_000 + "x<|endoftext|>"),
    ]
    rows = token_report(spark, write_table(tmp_path, "documents", docs)).collect()
    assert Counter(map(tuple, rows)) == Counter(
        (doc_id, *expected_report(text or "")) for doc_id, text in docs
    )


@settings(max_examples=400, deadline=None)
@given(
    texts=st.lists(
        st.lists(
            st.sampled_from(TEXT_FRAGMENTS) | st.text(max_size=3), max_size=12
        ).map("".join),
        max_size=5,
    )
)
def test_batch_encoding_matches_per_text_encoding_and_round_trips(bpe, library, texts):
    ids = bpe.encode(pa.array(texts, pa.string()))
    assert ids.to_pylist() == [
        library.encode(text, add_special_tokens=False).ids for text in texts
    ]
    assert bpe.decode(ids).to_pylist() == texts


@settings(deadline=None)
@given(word=st.text("aeinst=", max_size=60))
def test_rank_array_merge_matches_heap_merge(bpe, word):
    assert merge_short_word(word.encode(), bpe.merge_ranks) == merge_long_word(
        word.encode(), bpe.merge_ranks
    )


def test_merges_lowest_rank_first_with_leftmost_tiebreak():
    assert merge_short_word(b"abc", {(b"b", b"c"): 0, (b"a", b"b"): 1}) == [b"a", b"bc"]
    assert merge_short_word(b"aaa", {(b"a", b"a"): 0}) == [b"aa", b"a"]


def test_decoding_skips_unknown_ids_and_replaces_invalid_utf8(spark, bpe, library):
    docs_df = spark.createDataFrame(
        [(0, "a 😀 text"), (1, None)], "doc_id long, text string"
    )
    partial_char_ids = library.encode("😀").ids[:1]
    rows = [(2, None), (3, [64, None, -5, 99_999, 65]), (4, partial_char_ids)]
    invalid_df = spark.createDataFrame(rows, "doc_id long, ids array<int>")
    decoded = dict(
        decode_ids(encode_texts(docs_df, bpe).union(invalid_df), bpe).collect()
    )
    assert decoded == {
        0: "a 😀 text",
        1: "",
        2: "",
        3: "ab",
        4: library.decode(partial_char_ids),
    }


def test_rejects_non_byte_level_tokenizer():
    with pytest.raises(ValueError, match="byte-level"):
        ByteLevelBpe(os.path.join(os.environ["TOKENIZER_DIR"], PACKING_TOKENIZER))
