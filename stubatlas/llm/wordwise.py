"""Tokenize whole batches of text while encoding each distinct word only once."""

from array import array
from collections.abc import Callable, Iterable, Sequence
from string import ascii_letters, punctuation

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from stubatlas.llm.batches import to_binary_array, to_bytes_and_offsets

ID_BYTES = 4

_CACHE_BYTES = 40 * 1024 * 1024
_CACHE_SCHEMA = pa.schema({"word": pa.binary(), "ids": pa.binary()})


def _cut_table(added_tokens: Iterable[str]) -> np.ndarray:
    """Build a lookup table indexed by little-endian byte pair: 1 = split before, 2 = split between, 0 = no split."""
    protected_bytes = set("".join(added_tokens).encode())
    space_bytes, punct_bytes = (
        list(set(chars.encode()) - protected_bytes)
        for chars in (" \t\n\r", punctuation)
    )
    # In UTF-8, all non-ASCII whitespace starts with one of these four bytes.
    word_start_bytes = [
        byte for byte in range(0x21, 0x100) if byte not in (0xC2, 0xE1, 0xE2, 0xE3)
    ]
    table = np.zeros((256, 256), np.uint8)
    table[np.ix_(word_start_bytes, space_bytes)] = 1
    table[np.ix_(punct_bytes, list(ascii_letters.encode()))] = 2
    return table.ravel()


class WordwiseEncoder:
    """Pre-tokenizes texts into words and encodes each word separately, with caching.

    Texts are split before the last whitespace preceding a word and before punctuation following it. The token ids
    match whole-text encoding for any tokenizer that never merges across these boundaries. The cache is bounded and
    has no eviction: it holds the first words seen, which include the frequent ones, for the encoder's lifetime.
    """

    def __init__(
        self,
        encode_words: Callable[[list[str]], Iterable[Sequence[int]]],
        added_tokens: Iterable[str],
    ):
        self._encode_words = encode_words
        self._cut_table = _cut_table(added_tokens)
        self._cache = _CACHE_SCHEMA.empty_table()

    def encode(self, texts: pa.Array) -> pa.Array:
        """Encode each text as one binary value of little-endian uint32 token ids. Nulls are treated as empty."""
        data, offsets = to_bytes_and_offsets(texts)
        splits = self._cuts(data, offsets)
        words = to_binary_array(data, splits).dictionary_encode()
        ids, word_offsets = to_bytes_and_offsets(
            self._look_up(words.dictionary.cast(pa.binary())).take(words.indices)
        )
        return to_binary_array(ids, word_offsets[np.searchsorted(splits, offsets)])

    def _cuts(self, data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        split_codes = self._cut_table[data[1:].astype(np.uint16) << 8 | data[:-1]]
        is_boundary = np.zeros(len(data) + 1, bool)
        is_boundary[:-2] = split_codes == 1
        # Ignore byte pairs that span two texts.
        is_boundary[offsets - 1] = False
        is_boundary[1:-1] |= split_codes == 2
        is_boundary[offsets] = True
        return np.flatnonzero(is_boundary)

    def _look_up(self, vocab: pa.Array) -> pa.Array:
        hits = self._cache.filter(pc.is_in(self._cache["word"], vocab))
        misses = vocab.filter(pc.invert(pc.is_in(vocab, hits["word"].combine_chunks())))
        encoded = self._encode_words(
            [
                word.decode(errors="replace")
                for word in misses.to_numpy(zero_copy_only=False)
            ]
        )
        new_entries = pa.table(
            [misses, [array("I", ids).tobytes() for ids in encoded]],
            schema=_CACHE_SCHEMA,
        )
        if len(new_entries) and self._cache.nbytes + new_entries.nbytes <= _CACHE_BYTES:
            self._cache = pa.concat_tables([self._cache, new_entries])
        words, ids = (
            column.combine_chunks()
            for column in pa.concat_tables([hits, new_entries]).columns
        )
        return ids.take(pc.index_in(vocab, words))
