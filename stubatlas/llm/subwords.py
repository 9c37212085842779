"""Feature hashing of words, word bigrams and character n-grams for a text batch. Each distinct word is hashed once."""

from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from stubatlas.llm.batches import to_bytes_and_offsets

_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
_END_OF_TEXT = "</s>"


def _mix_hashes(hashes: np.ndarray, values: np.ndarray) -> np.ndarray:
    mixed = (hashes * _MULTIPLIER + values) * _MULTIPLIER
    return mixed ^ (mixed >> np.uint64(32))


class Subwords(NamedTuple):
    """Hashed features for a batch of texts, stored as bucket indices."""

    # Per token: the text index, the vocabulary index, and the bucket of the bigram ending at that token.
    texts: np.ndarray
    words: np.ndarray
    pair_buckets: np.ndarray
    # Per word feature (character n-gram or whole word): the vocabulary index and the bucket.
    owners: np.ndarray
    buckets: np.ndarray

    @classmethod
    def of(
        cls, texts: pa.Array, char_ngrams: tuple[int, ...], n_buckets: int
    ) -> "Subwords":
        """Extract hashed features. An end-of-text token is appended so that empty and null texts also have features."""
        terminated = pc.binary_join_element_wise(
            texts.cast(pa.string()).fill_null(""), _END_OF_TEXT, " "
        )
        tokenized = pc.ascii_split_whitespace(pc.ascii_ltrim_whitespace(terminated))
        tokens = tokenized.flatten().dictionary_encode()
        text_indices = pc.list_parent_indices(tokenized).to_numpy()

        # Delimit each vocabulary word with a tab and a newline, which cannot occur inside a word.
        delimited, _ = to_bytes_and_offsets(
            pc.binary_join_element_wise("\t", tokens.dictionary, "\n", "")
        )
        utf32_bytes = delimited.tobytes().decode(errors="replace").encode("utf-32-le")
        code_points = np.frombuffer(utf32_bytes, "<u4").astype(np.uint64)
        starts = np.flatnonzero(code_points == ord("\t"))
        char_to_word = np.cumsum(code_points == ord("\t")) - 1
        positions = (np.arange(len(code_points)) - starts[char_to_word]).astype(
            np.uint64
        )
        word_hashes = np.add.reduceat(_mix_hashes(positions, code_points), starts)
        feature_word_ids = [np.arange(len(starts))]
        hashes = [word_hashes]
        ngram_hashes = code_points
        for n in range(1, max(char_ngrams, default=0) + 1):
            if n in char_ngrams:
                within_word = char_to_word[: len(ngram_hashes)] == char_to_word[n - 1 :]
                feature_word_ids.append(char_to_word[n - 1 :][within_word])
                hashes.append(ngram_hashes[within_word])
            ngram_hashes = _mix_hashes(ngram_hashes[:-1], code_points[n:])

        word_ids = tokens.indices.to_numpy()
        # A text's first token pairs with the previous text's end-of-text token, which is the same for every text.
        current = word_hashes[word_ids]
        previous = word_hashes[np.roll(word_ids, 1)]
        # All repeated-word bigrams share one hash, so the repetition signal generalizes to unseen words.
        bigrams = np.where(
            current == previous, np.uint64(0), _mix_hashes(previous, current)
        )
        pair_buckets, buckets = (
            (x % np.uint64(n_buckets)).astype(np.int32)
            for x in (bigrams, np.hstack(hashes))
        )
        return cls(
            text_indices, word_ids, pair_buckets, np.hstack(feature_word_ids), buckets
        )

    def means(self, weights: np.ndarray) -> np.ndarray:
        """Return the mean feature weight of each text, given one weight per bucket."""
        word_sums = np.bincount(self.owners, weights[self.buckets])
        word_counts = np.bincount(self.owners)
        sums = np.bincount(
            self.texts, word_sums[self.words] + weights[self.pair_buckets]
        )
        return sums / np.bincount(self.texts, word_counts[self.words] + 1)

    def shares(self) -> tuple[np.ndarray, np.ndarray]:
        """Return the distinct buckets in the batch and the fraction of features in each."""
        counts = np.append(
            np.bincount(self.words)[self.owners], np.ones(len(self.pair_buckets))
        )
        buckets, inverse_indices = np.unique(
            np.append(self.buckets, self.pair_buckets), return_inverse=True
        )
        return buckets, (np.bincount(inverse_indices, counts) / counts.sum()).astype(
            np.float32
        )
