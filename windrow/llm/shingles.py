"""Hashed word n-gram (shingle) sets for a batch of texts, ordered consistently corpus-wide."""

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash

from windrow.llm.ragged import (
    RaggedArray,
    lengths_to_offsets,
    concat_ranges,
    run_start_mask,
)
from windrow.llm.words import split_words

# The odd number nearest to 2^64 divided by the golden ratio.
HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
SIGN_BIT = np.uint64(1 << 63)


class Shingler:
    """Builds sets of ``width``-word shingles, lowercasing ASCII letters only.

    Each shingle is a negative 63-bit hash. A hash in ``frequent_hashes`` is replaced by its index
    in that list, so frequent shingles sort last, in list order.
    """

    def __init__(self, width: int, frequent_hashes: np.ndarray | tuple = ()):
        self._width = width
        self._frequent = pd.Index(frequent_hashes, dtype=np.int64)

    def sets(self, texts: pa.Array) -> RaggedArray:
        """Return the sorted, deduplicated shingles of each text.

        A text with at least one but fewer than ``width`` words yields a single shingle.
        """
        shingles = self._shingles(RaggedArray.from_texts(texts))
        if len(self._frequent):
            indices = self._frequent.get_indexer(shingles.values)
            np.copyto(shingles.values, indices, where=indices >= 0)
        for row in shingles.rows():
            row.sort()
        is_first = run_start_mask(shingles.values)
        is_first[shingles.offsets[:-1][shingles.lengths > 0]] = True
        return shingles.where(is_first)

    def _shingles(self, texts: RaggedArray) -> RaggedArray:
        words = split_words(texts)
        lowercased = map(bytes.lower, words.vocabulary.to_numpy(zero_copy_only=False))
        word_hashes = np.fromiter(map(xxhash.xxh3_64_intdigest, lowercased), np.uint64)[
            words.codes
        ]

        lengths = np.diff(words.offsets)
        padded_lengths = np.maximum(lengths, self._width)
        word_hashes = np.insert(
            word_hashes, np.repeat(words.offsets[1:], padded_lengths - lengths), 0
        )
        window_hashes = np.zeros(max(len(word_hashes) - self._width + 1, 0), np.uint64)
        for offset in range(self._width):
            window_hashes += word_hashes[offset : offset + len(window_hashes)]
            window_hashes *= HASH_MULTIPLIER
            window_hashes ^= window_hashes >> np.uint64(29)

        counts = np.where(lengths > 0, padded_lengths - self._width + 1, 0)
        shingle_hashes = window_hashes[
            concat_ranges(lengths_to_offsets(padded_lengths)[:-1], counts)
        ]
        return RaggedArray(
            (shingle_hashes | SIGN_BIT).view(np.int64), lengths_to_offsets(counts)
        )
