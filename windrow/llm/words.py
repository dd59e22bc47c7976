"""Split a batch of texts into dictionary-encoded words, so each distinct word is processed once."""

from typing import NamedTuple

import numpy as np
import pyarrow as pa

from windrow.llm.ragged import RaggedArray, lengths_to_offsets

# A word is a run of any characters other than ASCII whitespace.
WORD_PATTERN = r"[^\x20\x09-\x0D]+"
SPACE, TAB, LINE_FEED, CARRIAGE_RETURN = b" \t\n\r"
# Lookup mask of the bytes that can end a UTF-8 encoded Unicode whitespace character.
WHITESPACE_LAST_BYTE_MASK = np.isin(
    np.arange(256),
    [chr(code).encode()[-1] for code in range(0x3001) if chr(code).isspace()],
)


class Words(NamedTuple):
    """The dictionary-encoded words of a batch of texts.

    Word ``i`` is ``vocabulary[codes[i]]`` and begins at byte ``starts[i]`` of the batch.
    ``offsets`` delimits the words of each text.
    """

    vocabulary: pa.Array
    codes: np.ndarray
    starts: np.ndarray
    offsets: np.ndarray


def char_start_mask(data: np.ndarray) -> np.ndarray:
    """Return a mask of the bytes that are not UTF-8 continuation bytes."""
    return data & 0xC0 != 0x80


def split_words(texts: RaggedArray) -> Words:
    """Split each text into the words matched by ``WORD_PATTERN``."""
    data = texts.values
    in_word = (data != SPACE) & ((data < TAB) | (data > CARRIAGE_RETURN))
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[1:-1] = in_word[1:] != in_word[:-1]
    is_boundary[texts.offsets] = True
    starts = np.flatnonzero(is_boundary[:-1] & in_word)
    ends = np.flatnonzero(is_boundary[1:] & in_word) + 1
    return _dictionary_encode_words(
        RaggedArray(data[in_word], lengths_to_offsets(ends - starts)), starts, texts
    )


def split_before_spaces(texts: RaggedArray) -> Words:
    """Split each text before the spaces that follow a word, preserving every byte."""
    data = texts.values
    space_indices = np.flatnonzero(data == SPACE)
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[space_indices] = ~WHITESPACE_LAST_BYTE_MASK[data[space_indices - 1]]
    is_boundary[texts.offsets] = True
    offsets = np.flatnonzero(is_boundary)
    return _dictionary_encode_words(RaggedArray(data, offsets), offsets[:-1], texts)


def _dictionary_encode_words(
    words: RaggedArray, starts: np.ndarray, texts: RaggedArray
) -> Words:
    encoded = words.to_binary().dictionary_encode()
    offsets = np.searchsorted(starts, texts.offsets)
    return Words(encoded.dictionary, encoded.indices.to_numpy(), starts, offsets)
