"""PII tagging with a conditional random field (CRF) over word shape features."""

import re
from collections.abc import Sequence
from itertools import groupby
from string import ascii_letters

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from windrow.llm.crf import fit, viterbi
from windrow.llm.pii_patterns import Span
from windrow.llm.ragged import RaggedArray, run_offsets
from windrow.llm.words import Words, char_start_mask, split_words

# Context window: a word is labelled using the features of the words at these relative positions.
CONTEXT_OFFSETS = (-2, -1, 0, 1, 2)
MAX_CACHED_WORDS = 300_000
OPENING, CLOSING = "\"'<[{*", "\"'>]}*.,;:!?#$%&|"
ASSIGNMENT = re.compile(r"([A-Za-z_]{1,40})[=:][\"']?(?=.)")
# Cue words, grouped by what they indicate. These are the model's only lexical features.
CUES = {
    "title": "mr mrs ms miss dr prof herr frau mme",
    "name": "name",
    "street": "street road avenue lane drive boulevard",
    "phone": "phone call fax mobile",
    "identity": "ssn passport iban",
    "secret": "password passwd secret token api_key apikey access_key bearer",
    "at": "[at] (at)",
    "dot": "[dot] (dot)",
}
WORD_TO_CUE = {word: cue for cue, words in CUES.items() for word in words.split()}
CUE_PATTERN = f"(?i)(^|[^a-z])({'|'.join(map(re.escape, WORD_TO_CUE))})"
LETTER_SHAPE_TABLE = np.frombuffer(
    bytes.maketrans(ascii_letters.encode(), b"x" * 26 + b"X" * 26), np.uint8
)
LENGTH_BUCKETS = (0, 1, 2, 3, 4, *[5] * 3, *[8] * 4, *[12] * 4, *[16] * 8, 24)

WordFeatures = tuple[str, ...]


def _value_bounds(word: str) -> tuple[int, int]:
    """Return the bounds of a word's value, excluding outer quotes, punctuation and any ``key=``."""
    if word.isalpha() or word in WORD_TO_CUE:
        return 0, len(word)
    end = len(word.rstrip(CLOSING))
    start = end - len(word[:end].lstrip(OPENING))
    if assignment := ASSIGNMENT.match(word, start, end):
        start = assignment.end()
    return (start, end) if start < end else (0, len(word))


def _character_class(character: str) -> str:
    if character.isalpha():
        return "A" if character.isupper() else "a"
    return "9" if character.isdigit() else character


def extract_word_features(word: str) -> WordFeatures:
    """Return a word's features, such as ``shape 9-9`` and ``exact 999-9999`` for ``555-0100``."""
    start, end = _value_bounds(word)
    value = word[start:end]
    if value.isalpha():
        features = [
            (
                "shape A"
                if value.isupper()
                else "shape Aa" if value[0].isupper() else "shape a"
            )
        ]
    else:
        classes = "".join(map(_character_class, value))
        shape = "".join(char_class for char_class, _ in groupby(classes))
        looks_random = (
            shape.count("9") > 1 and len(shape) > 4 and shape.replace("_", "").isalnum()
        )
        features = ["shape scrambled" if looks_random else f"shape {shape[:12]}"]
        if "9" in shape:
            features.append(
                f"length {LENGTH_BUCKETS[min(len(value), len(LENGTH_BUCKETS) - 1)]}"
            )
        if "9" in shape and len(value) <= 14 and not looks_random:
            features.append(f"exact {classes}")
    if cue := WORD_TO_CUE.get(value.lower()):
        features.append(f"cue {cue}")
    if start and (cue := WORD_TO_CUE.get(word[:start].strip(OPENING + "=:").lower())):
        features.append(f"key {cue}")
    if end < len(word):
        features.append(f"before {word[end] if word[end] in '.,:' else 'mark'}")
    return tuple(features)


class Tagger:
    """A CRF sequence tagger trained on ``examples``, given as pairs of text and labelled spans.

    Each word is labelled with the kind of the span that overlaps it, if any. Adjacent words of the
    same kind are merged into one span. A model trained without examples predicts no spans.
    """

    def __init__(self, examples: Sequence[tuple[str, Sequence[Span]]], penalty: float):
        self.kinds = [
            None,
            *sorted({span.kind for _, spans in examples for span in spans}),
        ]
        self._remembered: dict[bytes, int] = {}
        self._forms: dict[WordFeatures, int] = {(): 0}
        texts = RaggedArray.from_texts(
            pa.array([text for text, _ in examples], pa.string())
        )
        words = split_words(texts)
        vocab_strings = [word.decode() for word in words.vocabulary.to_pylist()]
        features = sorted(
            {
                feature
                for word in vocab_strings
                for feature in extract_word_features(word)
            }
        )
        self._features = {feature: i for i, feature in enumerate(["word", *features])}

        starts = _to_code_point_offsets(texts, words.starts)
        ends = starts + np.fromiter(map(len, vocab_strings), np.int64)[words.codes]
        labels = RaggedArray(np.zeros(len(starts), np.int64), words.offsets)
        for (_, spans), first, last in zip(examples, words.offsets, words.offsets[1:]):
            for kind, start, end in spans:
                overlaps_span = (starts[first:last] < end) & (ends[first:last] > start)
                labels.values[first:last][overlaps_span] = self.kinds.index(kind)
        context_ids = self._neighbouring_forms(words)
        indicators = self._indicators()
        features = np.hstack(
            [indicators[feature_set_ids] for feature_set_ids in context_ids]
        )
        self._crf = fit(features, labels, len(self.kinds), penalty=penalty)

    def tag(self, texts: pa.Array) -> list[list[Span]]:
        """Predict the spans in each text using Viterbi decoding."""
        batch = RaggedArray.from_texts(texts)
        words = split_words(batch)
        context_ids = self._neighbouring_forms(words)
        scores = self._indicators() @ self._crf.weights.reshape(
            len(CONTEXT_OFFSETS), -1, len(self.kinds)
        )
        emissions = np.zeros((len(words.codes), len(self.kinds)), np.float32)
        for score_table, feature_set_ids in zip(scores.astype(np.float32), context_ids):
            emissions += score_table.take(feature_set_ids, axis=0)
        labels = viterbi(emissions, self._crf.transitions, words.offsets)

        tagged = np.flatnonzero(labels)
        text_indices = np.searchsorted(words.offsets, tagged, "right") - 1
        starts = _to_code_point_offsets(batch, words.starts[tagged])
        value_bounds = [
            _value_bounds(w.decode())
            for w in words.vocabulary.take(words.codes[tagged]).to_pylist()
        ]
        # The group id is constant across adjacent words in a text and increases at each gap or new text.
        group_ids = tagged - np.arange(len(tagged)) + text_indices
        runs = run_offsets(group_ids * len(self.kinds) + labels[tagged])
        spans = [[] for _ in range(batch.size)]
        for first, last in zip(runs[:-1], runs[1:] - 1):
            start = starts[first] + value_bounds[first][0]
            end = starts[last] + value_bounds[last][1]
            kind = self.kinds[labels[tagged[first]]]
            spans[text_indices[first]].append(Span(kind, int(start), int(end)))
        return spans

    def _neighbouring_forms(self, words: Words) -> list[np.ndarray]:
        """Return the feature set id at each context offset from each word, or 0 outside its text."""
        # Most words contain no cue, so masking their letters deduplicates them without changing features.
        vocab_strings = words.vocabulary.cast(pa.large_string())
        data, offsets = RaggedArray.from_texts(vocab_strings)
        masked_words = RaggedArray(LETTER_SHAPE_TABLE[data], offsets).to_binary()
        canonical = pc.if_else(
            pc.match_substring_regex(vocab_strings, CUE_PATTERN),
            words.vocabulary,
            masked_words,
        )
        canonical = canonical.dictionary_encode()
        feature_set_ids = np.fromiter(
            map(self._form_number, canonical.dictionary.to_pylist()), np.int32
        )
        feature_set_ids = feature_set_ids[canonical.indices.to_numpy()][words.codes]
        pad_width = max(map(abs, CONTEXT_OFFSETS))
        padded = np.insert(feature_set_ids, np.repeat(words.offsets, pad_width), 0)
        positions = np.flatnonzero(padded)
        return [padded[positions + offset] for offset in CONTEXT_OFFSETS]

    def _form_number(self, word: bytes) -> int:
        feature_set_id = self._remembered.get(word)
        if feature_set_id is None:
            feature_set = (
                "word",
                *filter(
                    self._features.__contains__, extract_word_features(word.decode())
                ),
            )
            feature_set_id = self._forms.setdefault(feature_set, len(self._forms))
            if len(self._remembered) < MAX_CACHED_WORDS and len(word) < 64:
                self._remembered[word] = feature_set_id
        return feature_set_id

    def _indicators(self) -> np.ndarray:
        """Build an indicator matrix with one row per feature set and one column per feature."""
        indicators = np.zeros((len(self._forms), len(self._features)), np.float32)
        for feature_set, feature_set_id in self._forms.items():
            indicators[
                feature_set_id, [self._features[feature] for feature in feature_set]
            ] = 1
        return indicators


def _to_code_point_offsets(texts: RaggedArray, byte_offsets: np.ndarray) -> np.ndarray:
    """Convert byte offsets within a batch to code point offsets within each text."""
    continuations = np.flatnonzero(~char_start_mask(texts.values))
    text_starts = texts.offsets[
        np.searchsorted(texts.offsets, byte_offsets, "right") - 1
    ]
    num_continuations = np.searchsorted(continuations, byte_offsets) - np.searchsorted(
        continuations, text_starts
    )
    return byte_offsets - text_starts - num_continuations
