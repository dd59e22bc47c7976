"""Batched SentencePiece normalization that tracks the source offset of every byte."""

from typing import NamedTuple, Self

import numpy as np

from windrow.llm.piece_model import SPACE_MARK
from windrow.llm.ragged import RaggedArray, lengths_to_offsets, concat_ranges
from windrow.llm.words import SPACE, char_start_mask


class AlignedTexts(NamedTuple):
    """Normalized ``texts`` with byte offsets into the original batch.

    ``sources`` maps each byte to the start of the character or rule match that produced it.
    ``ends`` holds the end offset of each text's last piece.
    """

    texts: RaggedArray
    sources: np.ndarray
    ends: np.ndarray

    def without(self, indices: np.ndarray) -> Self:
        """Drop the bytes at ``indices``, which must be in ascending order."""
        if not len(indices):
            return self
        offsets = self.texts.offsets - np.searchsorted(indices, self.texts.offsets)
        texts = RaggedArray(np.delete(self.texts.values, indices), offsets)
        return AlignedTexts(texts, np.delete(self.sources, indices), self.ends)


class CharacterMap:
    """Precompiled rules: a double-array trie of inputs followed by null-terminated replacements."""

    def __init__(self, compiled: bytes):
        trie_end = 4 + int.from_bytes(compiled[:4], "little")
        units = np.frombuffer(compiled[4:trie_end], "<u4").astype(np.int64)
        # Unpack each unit's bit fields according to the Darts-clone format.
        self._labels = units & 0x800000FF
        self._values = units & 0x7FFFFFFF
        self._ends_rule = units & 0x100 != 0
        self._children = np.arange(len(units)) ^ units >> 10 << ((units & 0x200) >> 6)
        self._replacements = np.frombuffer(compiled[trie_end:], np.uint8)
        self._terminators = np.flatnonzero(self._replacements == 0)

    def apply(self, texts: RaggedArray) -> tuple[AlignedTexts, np.ndarray]:
        """Apply the rules left to right by longest prefix match, copying unmatched characters.

        Return the aligned texts and the offsets of matches whose replacement is empty.
        """
        data = texts.values
        positions = np.arange(len(data), dtype=np.int32)
        sources = np.maximum.accumulate(positions * char_start_mask(data))
        ends = texts.offsets[1:]
        if not len(self._labels):
            return AlignedTexts(texts, sources, ends), np.empty(0, np.int64)
        starts, lengths, replacements = self._matches(texts)
        output_lengths = (
            self._terminators[np.searchsorted(self._terminators, replacements)]
            - replacements
        )
        repeats = np.ones(len(data), np.int32)
        repeats[concat_ranges(starts, lengths)] = 0
        repeats[starts] = output_lengths
        output_offsets = lengths_to_offsets(repeats)
        output = np.repeat(data, repeats)
        output[concat_ranges(output_offsets[starts], output_lengths)] = (
            self._replacements[concat_ranges(replacements, output_lengths)]
        )
        normalized = RaggedArray(output, output_offsets[texts.offsets])
        return (
            AlignedTexts(normalized, np.repeat(sources, repeats), ends),
            starts[output_lengths == 0],
        )

    def _matches(self, texts: RaggedArray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return each applied rule's start, length and replacement, using a vectorized trie lookup."""
        data = texts.values
        lengths, replacements = np.zeros((2, len(data)), np.int32)
        is_boundary = np.zeros(len(data) + 1, bool)
        is_boundary[texts.offsets] = True
        starts = np.flatnonzero(char_start_mask(data))
        children = np.full(len(starts), self._children[0])
        depth = 0
        while len(starts):
            next_bytes = data[starts + depth]
            nodes = children ^ next_bytes
            is_match = self._labels[nodes] == next_bytes
            starts = starts[is_match]
            nodes = nodes[is_match]
            depth = depth + 1
            is_terminal = self._ends_rule[nodes]
            lengths[starts[is_terminal]] = depth
            replacements[starts[is_terminal]] = self._values[
                self._children[nodes[is_terminal]]
            ]
            has_next = ~is_boundary[starts + depth]
            starts = starts[has_next]
            children = self._children[nodes[has_next]]

        applied, prev_end = [], 0
        for start in np.flatnonzero(lengths).tolist():
            if start >= prev_end:
                applied.append(start)
                prev_end = start + lengths[start]
        return np.array(applied, np.int64), lengths[applied], replacements[applied]


def normalize(
    texts: RaggedArray, rules: CharacterMap, add_prefix: bool, squeeze_spaces: bool
) -> AlignedTexts:
    """Apply ``rules`` and the model's whitespace options, converting space markers to spaces."""
    (aligned, deleted), starts = rules.apply(texts), texts.offsets[:-1]
    if squeeze_spaces:
        first_deleted = np.append(deleted, len(texts.values))[
            np.searchsorted(deleted, starts)
        ]
        starts = np.minimum(_first_non_space_offsets(aligned, starts), first_deleted)
        aligned = _collapse_spaces(aligned)
    if add_prefix:
        non_empty = (aligned.texts if squeeze_spaces else texts).lengths > 0
        data, offsets = aligned.texts
        insert_offsets = offsets[:-1][non_empty]
        prefixed = RaggedArray(
            np.insert(data, insert_offsets, SPACE),
            offsets + lengths_to_offsets(non_empty),
        )
        aligned = AlignedTexts(
            prefixed,
            np.insert(aligned.sources, insert_offsets, starts[non_empty]),
            aligned.ends,
        )
    aligned = _replace_space_marks(aligned)
    return _strip_trailing_spaces(aligned) if squeeze_spaces else aligned


def _first_non_space_offsets(aligned: AlignedTexts, starts: np.ndarray) -> np.ndarray:
    """Return the source offset of each text's first non-space byte, or its start if it has none."""
    non_space = RaggedArray(aligned.sources, aligned.texts.offsets).where(
        aligned.texts.values != SPACE
    )
    return np.where(
        non_space.lengths > 0,
        np.append(non_space.values, 0)[non_space.offsets[:-1]],
        starts,
    )


def _collapse_spaces(aligned: AlignedTexts) -> AlignedTexts:
    is_space = aligned.texts.values == SPACE
    after_space = np.append(True, is_space)
    after_space[aligned.texts.offsets] = True
    return aligned.without(np.flatnonzero(is_space & after_space[:-1]))


def _strip_trailing_spaces(aligned: AlignedTexts) -> AlignedTexts:
    data, offsets = aligned.texts
    non_space_ends = np.append(0, np.flatnonzero(data != SPACE) + 1)
    ends = non_space_ends[
        np.searchsorted(non_space_ends, offsets[1:], "right") - 1
    ].clip(offsets[:-1])
    num_trailing = offsets[1:] - ends
    source_ends = np.where(
        num_trailing > 0, np.append(aligned.sources, 0)[ends], aligned.ends
    )
    return aligned._replace(ends=source_ends).without(concat_ranges(ends, num_trailing))


def _replace_space_marks(aligned: AlignedTexts) -> AlignedTexts:
    data, offsets = aligned.texts
    first, second, third = SPACE_MARK.encode()
    marker_starts = np.flatnonzero(data == first)
    marker_starts = marker_starts[
        (data[marker_starts + 1] == second) & (data[marker_starts + 2] == third)
    ]
    data = data.copy()
    data[marker_starts] = SPACE
    return aligned._replace(texts=RaggedArray(data, offsets)).without(
        (marker_starts[:, None] + [1, 2]).ravel()
    )
