"""Count byte-level BPE tokens without materializing each text's token list.

Each batch of texts is deduplicated into distinct words. Their pre-tokens are stored in one ragged
array, every sequence applies its lowest-ranked merge in the same vectorized step, and the remaining
symbols are counted. Normalization and pre-tokenization of non-Latin text are delegated to
``tokenizers``, since the rules differ between Unicode versions.
"""

import json
import re
from itertools import islice, repeat
from pathlib import Path

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from tokenizers import Tokenizer
from tokenizers.pre_tokenizers import ByteLevel

from windrow.llm.batches import Arrays, sanitized_text, with_batch_columns
from windrow.llm.merges import ABSORBED, MergeTable
from windrow.llm.ragged import RaggedArray
from windrow.llm.words import split_before_spaces

MAX_CACHED_WORDS = 400_000
UNSUPPORTED_OPTIONS = ("dropout", "continuing_subword_prefix", "ignore_merges")
UNSUPPORTED_TOKEN_OPTIONS = ("single_word", "lstrip", "rstrip", "normalized")
# Per-word tokenization requires these words to give the same pre-tokens joined and separately.
PRE_TOKENIZER_PROBE = ("One", " two's", "  3.", " -\n4", " é")
LATIN_CHARS = "".join(map(chr, range(0x250)))
NON_LATIN_PATTERN = re.compile(f"[^\0-{LATIN_CHARS[-1]}]")
# Default byte-level pre-tokenization pattern, used unless the tokenizer defines its own.
BYTE_LEVEL_SPLIT = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)


def count_tokens(docs: DataFrame, tokenizer_file: str) -> DataFrame:
    """Add ``n_tokens``, each text's token count under the tokenizer in the given ``.json`` file.

    No special tokens are added, and no truncation or padding is applied. A special token in the
    text counts as one token. Null or empty text has zero tokens. The tokenizer file is read on the
    driver and serialized with the tasks.
    """
    counter = TokenCounter(Path(tokenizer_file).read_text(encoding="utf-8"))
    return with_batch_columns(docs, sanitized_text(), "n_tokens bigint", counter.count)


class TokenCounter:
    """Counts tokens for a byte-level BPE tokenizer whose pre-tokens never span two words."""

    def __init__(self, tokenizer_json: str):
        config = json.loads(tokenizer_json)
        model = config["model"]
        added_tokens = config["added_tokens"]
        if (
            model["type"] != "BPE"
            or "ByteLevel" not in json.dumps(config["pre_tokenizer"])
            or any(model.get(option) for option in UNSUPPORTED_OPTIONS)
            or any(
                token[option]
                for token in added_tokens
                for option in UNSUPPORTED_TOKEN_OPTIONS
            )
            or any(" " in token["content"] for token in added_tokens)
        ):
            raise ValueError("only plain byte-level BPE tokenizers are supported")

        # Printable bytes map to themselves; the rest map, in order, to code points above 0xFF.
        alphabet = set(ByteLevel.alphabet())
        substitutes = iter(sorted(char for char in alphabet if ord(char) > 0xFF))
        byte_chars = [
            chr(byte) if chr(byte) in alphabet else next(substitutes)
            for byte in range(256)
        ]
        self._byte_of_letter = {char: byte for byte, char in enumerate(byte_chars)}

        tokenizer = Tokenizer.from_str(tokenizer_json)
        self._normalizer = tokenizer.normalizer
        self._splitter = tokenizer.pre_tokenizer
        special_tokens = sorted(
            (token["content"] for token in added_tokens), key=len, reverse=True
        )
        self._special = re.compile("|".join(map(re.escape, special_tokens)) or "(?!)")
        if sum(map(self._split, PRE_TOKENIZER_PROBE), []) != self._split(
            "".join(PRE_TOKENIZER_PROBE)
        ):
            raise ValueError("the tokenizer does not split its input before every word")
        first_step = config["pre_tokenizer"].get("pretokenizers", [{}])[0]
        self._pattern = regex.compile(
            first_step.get("pattern", {}).get("Regex", BYTE_LEVEL_SPLIT)
        )
        self._case = str.lower if self._split("A") == [b"a"] else str
        latin_probe = "".join(f"A{char}b {char}{char}1'S" for char in LATIN_CHARS)
        self._latin_is_simple = self._split_latin(latin_probe) == self._split(
            latin_probe
        )

        vocab = model["vocab"]
        suffix = model.get("end_of_word_suffix") or ""
        pairs = (
            pair.split(" ") if isinstance(pair, str) else pair
            for pair in model["merges"]
        )
        self._merges = MergeTable(
            (vocab[left], vocab[right], vocab[left + right], rank)
            for rank, (left, right) in enumerate(pairs)
        )
        self._inner = np.array([vocab[char] for char in byte_chars])
        self._final = np.array([vocab[char + suffix] for char in byte_chars])
        self._remembered: dict[bytes, int] = {}

    def count(self, texts: pa.Array) -> Arrays:
        """Return a single array holding the token count of each text."""
        words = split_before_spaces(RaggedArray.from_texts(texts))
        distinct_words = words.vocabulary.to_numpy(zero_copy_only=False)
        counts = np.fromiter(
            map(self._remembered.get, distinct_words, repeat(-1)), np.int64
        )
        uncached = counts < 0
        counts[uncached] = self._count_words(distinct_words[uncached])
        free_slots = MAX_CACHED_WORDS - len(self._remembered)
        self._remembered.update(
            islice(zip(distinct_words[uncached], counts[uncached].tolist()), free_slots)
        )
        return [RaggedArray(counts[words.codes], words.offsets).sums()]

    def _count_words(self, words: np.ndarray) -> np.ndarray:
        pre_tokens, offsets, special_counts = [], [0], []
        for word in words:
            parts = self._special.split(word.decode())
            for part in parts:
                use_fast_path = self._latin_is_simple and (
                    part.isascii() or not NON_LATIN_PATTERN.search(part)
                )
                pre_tokens += (
                    self._split_latin(part) if use_fast_path else self._split(part)
                )
            offsets.append(len(pre_tokens))
            special_counts.append(len(parts) - 1)
        return (
            RaggedArray(self._count_survivors(pre_tokens), np.array(offsets)).sums()
            + special_counts
        )

    def _split(self, text: str) -> list[bytes]:
        """Normalize and pre-tokenize a text that contains no special tokens."""
        if self._normalizer is not None:
            text = self._normalizer.normalize_str(text)
        pre_tokens = self._splitter.pre_tokenize_str(text)
        return [bytes(map(self._byte_of_letter.get, token)) for token, _ in pre_tokens]

    def _split_latin(self, text: str) -> list[bytes]:
        """Fast path of ``_split`` for tokenizers that only lowercase and split by regex."""
        return list(map(str.encode, self._pattern.findall(self._case(text))))

    def _count_survivors(self, pre_tokens: list[bytes]) -> np.ndarray:
        encoded = pa.array(pre_tokens, pa.large_binary()).dictionary_encode()
        data, offsets = RaggedArray.from_texts(encoded.dictionary)
        symbols = self._inner[data]
        last_indices = offsets[1:] - 1
        symbols[last_indices] = self._final[data[last_indices]]
        token_mask = RaggedArray(
            self._merges.merge(RaggedArray(symbols, offsets)) != ABSORBED, offsets
        )
        return token_mask.sums()[encoded.indices.to_numpy()]
