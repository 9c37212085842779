"""Byte-level BPE encoding and decoding in a single pass over the rows, without a shuffle.

Short words are merged using a contiguous rank array: one list holds the token boundaries and another the rank of
each adjacent pair. Each step scans for the lowest rank, deletes its boundary, and updates the two neighbouring
ranks. Very long words use a heap to apply the same merges in the same order, since scans would take quadratic time.
"""

import heapq
import json
import re
import sys
from collections.abc import Iterator
from itertools import count, pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf
from tokenizers import Regex
from tokenizers.pre_tokenizers import Split

from stubatlas.llm.batches import to_binary_array, to_bytes_and_offsets, map_slices
from stubatlas.llm.expressions import text_or_empty
from stubatlas.llm.sharing import PortableBroadcast
from stubatlas.llm.wordwise import ID_BYTES, WordwiseEncoder

# The byte-level pre-tokenization pattern. Merges are applied to each resulting word separately.
WORD_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)
SHORT_WORD_CHARS = 128
_NO_MERGE = sys.maxsize

MergeRanks = dict[tuple[bytes, bytes], int]


def merge_short_word(word: bytes, merge_ranks: MergeRanks) -> list[bytes]:
    """Apply all BPE merges and return the tokens. ``ranks[i]`` is the rank of the pair split at ``bounds[i + 1]``."""
    get_rank = merge_ranks.get
    bounds = list(range(len(word) + 1))
    ranks = [
        get_rank((word[i : i + 1], word[i + 1 : i + 2]), _NO_MERGE)
        for i in range(len(word) - 1)
    ]
    while ranks and (min_rank := min(ranks)) != _NO_MERGE:
        i = ranks.index(min_rank)
        del bounds[i + 1], ranks[i]
        start, end = bounds[i], bounds[i + 1]
        merged = word[start:end]
        if i > 0:
            ranks[i - 1] = get_rank((word[bounds[i - 1] : start], merged), _NO_MERGE)
        if i < len(ranks):
            ranks[i] = get_rank((merged, word[end : bounds[i + 2]]), _NO_MERGE)
    return [word[start:end] for start, end in pairwise(bounds)]


def merge_long_word(word: bytes, merge_ranks: MergeRanks) -> list[bytes]:
    """Return the same tokens as ``merge_short_word`` in O(n log n), using a heap and a linked list of boundaries."""
    prev_bound = list(range(-1, len(word)))
    next_bound = list(range(1, len(word) + 2))
    heap: list[tuple[int, int]] = []

    def get_rank(bound: int) -> int | None:
        if 0 < bound < len(word) and next_bound[bound]:
            return merge_ranks.get(
                (word[prev_bound[bound] : bound], word[bound : next_bound[bound]])
            )
        return None

    def push_candidate(bound: int) -> None:
        if (rank := get_rank(bound)) is not None:
            heapq.heappush(heap, (rank, bound))

    for bound in range(len(word)):
        push_candidate(bound)
    while heap:
        rank, bound = heapq.heappop(heap)
        if rank == get_rank(bound):
            start, end = prev_bound[bound], next_bound[bound]
            next_bound[start], prev_bound[end], next_bound[bound] = end, start, 0
            push_candidate(start)
            push_candidate(end)
    return [word[start:end] for start, end in enumerate(next_bound[:-1]) if end]


def _build_symbol_to_byte_map() -> dict[int, int]:
    """Map vocabulary code points from 256 up to the non-printable bytes. Printable Latin-1 bytes need no mapping."""
    printable = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
    return dict(zip(count(256), (byte for byte in range(256) if byte not in printable)))


def _is_plain_byte_level(spec: dict) -> bool:
    splitter = spec.get("pre_tokenizer") or {}
    model = spec["model"]
    return (
        (model.get("type"), splitter.get("type"), splitter.get("use_regex", True))
        == ("BPE", "ByteLevel", True)
        and not (spec.get("normalizer") or splitter.get("add_prefix_space"))
        and not any(
            map(
                model.get,
                (
                    "dropout",
                    "continuing_subword_prefix",
                    "end_of_word_suffix",
                    "ignore_merges",
                ),
            )
        )
        and not any(
            token[flag]
            for token in spec["added_tokens"]
            for flag in ("single_word", "lstrip", "rstrip")
        )
    )


class ByteLevelBpe:
    """A byte-level BPE tokenizer that loads its vocabulary and merges from a ``tokenizers`` JSON file."""

    def __init__(self, path: str):
        spec = json.loads(Path(path).read_text(encoding="utf-8"))
        if not _is_plain_byte_level(spec):
            raise ValueError(f"{path} is not a plain byte-level BPE tokenizer")
        symbol_to_byte = _build_symbol_to_byte_map()
        vocabulary = spec["model"]["vocab"]
        token_bytes = {
            token: token.translate(symbol_to_byte).encode("latin-1")
            for token in vocabulary
        }
        merges = (
            merge.split(" ") if isinstance(merge, str) else merge
            for merge in spec["model"]["merges"]
        )
        self.merge_ranks = {
            (token_bytes[left], token_bytes[right]): rank
            for rank, (left, right) in enumerate(merges)
        }
        self._ids = {
            token_bytes[token]: token_id for token, token_id in vocabulary.items()
        }
        self._added_ids = {
            token["content"]: token["id"] for token in spec["added_tokens"]
        }
        longest_first = sorted(self._added_ids, key=len, reverse=True)
        self._added = re.compile(
            f"({'|'.join(map(re.escape, longest_first)) or '(?!)'})"
        )
        # Use the tokenizers regex engine: others use different Unicode versions and would disagree on newer letters.
        self._words = Split(Regex(WORD_PATTERN), "isolated")
        tokens = {token_id: token for token, token_id in self._ids.items()}
        tokens |= {
            token_id: token.encode() for token, token_id in self._added_ids.items()
        }
        # The last entry is an empty placeholder for unknown ids.
        self._tokens = pa.array(
            [tokens.get(token_id, b"") for token_id in range(max(tokens) + 2)],
            pa.large_binary(),
        )
        self._encoder = WordwiseEncoder(self._encode_all, self._added_ids)

    def _split(self, segment: str) -> list[str]:
        if segment.isascii() and segment.removeprefix(" ").isalpha():
            return [segment]
        return [word for word, _ in self._words.pre_tokenize_str(segment)]

    def _encode_all(self, texts: list[str]) -> Iterator[list[int]]:
        for text in texts:
            ids = []
            for segment in self._added.split(text):
                if segment in self._added_ids:
                    ids.append(self._added_ids[segment])
                    continue
                for word in self._split(segment):
                    merge = (
                        merge_short_word
                        if len(word) <= SHORT_WORD_CHARS
                        else merge_long_word
                    )
                    ids += map(
                        self._ids.__getitem__, merge(word.encode(), self.merge_ranks)
                    )
            yield ids

    def encode(self, texts: pa.Array) -> pa.Array:
        data, offsets = to_bytes_and_offsets(self._encoder.encode(texts))
        return pa.ListArray.from_arrays(
            (offsets // ID_BYTES).astype(np.int32), data.view(np.int32)
        )

    def decode(self, id_lists: pa.Array) -> pa.Array:
        ids = id_lists.flatten().fill_null(-1).to_numpy()
        unk_id = len(self._tokens) - 1
        data, offsets = to_bytes_and_offsets(
            self._tokens.take(np.where((ids < 0) | (ids > unk_id), unk_id, ids))
        )
        ends = np.cumsum(pc.list_value_length(id_lists).fill_null(0).to_numpy())
        texts = to_binary_array(data, offsets[np.append(0, ends)])
        return pa.array(
            [text.decode(errors="replace") for text in texts.to_pylist()], pa.string()
        )


def encode_texts(
    docs: DataFrame, bpe: ByteLevelBpe, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """Return each row's id and token ``ids``. Special tokens in the text map to their ids; none are inserted.

    Texts are never truncated, and a null or empty text yields no ids. Rank ties are broken by merging the leftmost
    pair first. Returns one row per input row, including rows with null or duplicate ids; empty input yields no rows.
    Other columns are ignored.
    """
    broadcast_bpe = PortableBroadcast(docs.sparkSession, bpe)
    ids = map_slices(
        text_or_empty(text_col),
        lambda texts: broadcast_bpe.value.encode(texts),
        "array<int>",
    )
    return docs.select(id_col, ids.alias("ids"))


def decode_ids(
    df: DataFrame, bpe: ByteLevelBpe, id_col: str = "doc_id", ids_col: str = "ids"
) -> DataFrame:
    """Return each row's id and ``decoded`` text, including special tokens.

    A null list decodes to an empty string, null and unknown ids are skipped, and invalid UTF-8 becomes U+FFFD.
    """
    broadcast_bpe = PortableBroadcast(df.sparkSession, bpe)

    @arrow_udf("string")
    def decode(id_lists: pa.Array) -> pa.Array:
        return broadcast_bpe.value.decode(id_lists)

    return df.select(id_col, decode(ids_col).alias("decoded"))


def round_trip(
    docs: DataFrame, bpe: ByteLevelBpe, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """Return the same ``ids`` as ``encode_texts`` along with their ``decoded`` text, using a single Python UDF."""
    broadcast_bpe = PortableBroadcast(docs.sparkSession, bpe)

    def encode_and_decode(texts: pa.Array) -> pa.Array:
        ids = broadcast_bpe.value.encode(texts)
        return pa.StructArray.from_arrays(
            [ids, broadcast_bpe.value.decode(ids)], ["ids", "decoded"]
        )

    result = map_slices(
        text_or_empty(text_col),
        encode_and_decode,
        "struct<ids: array<int>, decoded: string>",
    )
    return docs.select(id_col, result.alias("trip")).select(id_col, "trip.*")
