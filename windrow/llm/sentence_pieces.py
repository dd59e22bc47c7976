"""SentencePiece encoding and decoding, with each piece's byte offsets in the original text."""

import re
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from windrow.llm.batches import Arrays, sanitized_text, with_batch_columns
from windrow.llm.merges import ABSORBED, MergeTable
from windrow.llm.normalization import CharacterMap, normalize
from windrow.llm.piece_model import (
    BYTE,
    CONTROL,
    NORMAL,
    UNKNOWN,
    Piece,
    PieceModel,
    parse_model,
)
from windrow.llm.ragged import RaggedArray, concat_ranges
from windrow.llm.words import char_start_mask, split_before_spaces

# Matches the surrogates that Python's ``surrogateescape`` produces for invalid UTF-8 bytes.
ESCAPED_BYTE_PATTERN = re.compile("[\udc80-\udcff]")


def encode_pieces(
    docs: DataFrame, model_file: str, *, round_trip: bool = False
) -> DataFrame:
    """Add token ``ids`` matching the ``sentencepiece`` library's output, without BOS or EOS ids.

    ``begins`` and ``ends`` hold each piece's UTF-8 byte span in the original text. When one
    character or normalization rule yields several pieces, the last gets the span and the others get
    an empty one. Null or empty text has no pieces. The model file is read on the driver and
    serialized with the tasks.

    With ``round_trip``, the same pass also adds ``decoded``, as ``decode_pieces`` does.
    """
    model = parse_model(Path(model_file).read_bytes())
    encoder = PieceEncoder(model)
    decoder = PieceDecoder(model)

    def encode_batch(texts: pa.Array) -> Arrays:
        ids, begins, ends = encoder.encode(texts)
        return ids, begins, ends, *(decoder.decode(ids) if round_trip else ())

    fields = (
        "ids array<int>, begins array<int>, ends array<int>"
        + ", decoded string" * round_trip
    )
    return with_batch_columns(docs, sanitized_text(), fields, encode_batch)


def decode_pieces(df: DataFrame, model_file: str) -> DataFrame:
    """Decode ``ids`` into a new ``decoded`` text column.

    A null list decodes to an empty string, and a null or out-of-vocabulary id is treated as the
    unknown piece. Each byte piece that is not part of a valid UTF-8 character becomes U+FFFD.
    """
    decoder = PieceDecoder(parse_model(Path(model_file).read_bytes()))
    return with_batch_columns(df, F.col("ids"), "decoded string", decoder.decode)


def _parse_byte_piece(piece: Piece) -> int:
    """Return the byte value of a piece such as ``<0x0A>``."""
    return int(piece.text[1:-1], 16)


class PieceEncoder:
    """Normalizes texts, merges characters into pieces, and maps the pieces to source offsets."""

    def __init__(self, model: PieceModel):
        self._rules = (
            CharacterMap(model.character_map),
            model.add_prefix,
            model.squeeze_spaces,
        )
        self._size = len(model.pieces)
        self._byte_ids = np.zeros(256, np.int32)
        for piece_id, piece in enumerate(model.pieces):
            if piece.kind == BYTE:
                self._byte_ids[_parse_byte_piece(piece)] = piece_id

        normal_ids = {
            p.text: piece_id
            for piece_id, p in enumerate(model.pieces)
            if p.kind == NORMAL
        }
        # Characters without a piece of their own get symbols outside the vocabulary's id range.
        # The last lookup entry is the fallback for unlisted characters.
        chars = sorted(set("".join(normal_ids)))
        symbols = {char: self._size + n for n, char in enumerate(chars, 1)} | normal_ids
        self._symbols = np.full(ord(chars[-1]) + 2, self._size, np.int32)
        self._symbols[list(map(ord, chars))] = [symbols[char] for char in chars]
        _, ranks = np.unique(
            [-piece.score for piece in model.pieces], return_inverse=True
        )
        self._merges = MergeTable(
            (
                symbols[text[:split_at]],
                symbols[text[split_at:]],
                piece_id,
                ranks[piece_id],
            )
            for text, piece_id in normal_ids.items()
            for split_at in range(1, len(text))
            if text[:split_at] in symbols and text[split_at:] in symbols
        )

    def encode(self, texts: pa.Array) -> Arrays:
        """Return the piece ids, begin offsets and end offsets for each text."""
        original = RaggedArray.from_texts(texts)
        aligned = normalize(original, *self._rules)
        words = split_before_spaces(aligned.texts)
        ids, starts_in_word = self._segment(RaggedArray.from_texts(words.vocabulary))

        pieces = RaggedArray(
            np.arange(len(ids), dtype=np.int32), starts_in_word.offsets
        ).take(words.codes)
        starts = (
            np.repeat(words.starts, pieces.lengths)
            + starts_in_word.values[pieces.values]
        )
        offsets = pieces.offsets[words.offsets]
        counts = np.diff(offsets)
        text_starts = original.offsets[:-1].astype(np.int32)
        begins = aligned.sources[starts] - np.repeat(text_starts, counts)
        ends = np.roll(begins, -1)
        ends[offsets[1:][counts > 0] - 1] = (aligned.ends - text_starts)[counts > 0]
        return [
            RaggedArray(values, offsets).to_lists()
            for values in (ids[pieces.values], begins, ends)
        ]

    def _segment(self, words: RaggedArray) -> tuple[np.ndarray, RaggedArray]:
        """Return the flattened piece ids and, per word, the byte offset of each piece."""
        data = words.values
        char_starts = np.flatnonzero(char_start_mask(data))
        code_points = np.frombuffer(data.tobytes().decode().encode("utf-32-le"), "<u4")
        symbols = self._symbols.take(code_points, mode="clip")
        merged = self._merges.merge(
            RaggedArray(symbols, np.searchsorted(char_starts, words.offsets))
        )

        ids = np.full(len(data), ABSORBED, np.int32)
        ids[char_starts] = merged
        is_oov = merged >= self._size
        fallback_indices = concat_ranges(
            char_starts[is_oov], np.diff(char_starts, append=len(data))[is_oov]
        )
        ids[fallback_indices] = self._byte_ids[data[fallback_indices]]
        positions = np.arange(len(data)) - np.repeat(words.offsets[:-1], words.lengths)
        return ids[ids != ABSORBED], RaggedArray(positions, words.offsets).where(
            ids != ABSORBED
        )


class PieceDecoder:
    """Concatenates the pieces' surface forms and strips the prefix space added by encoding."""

    def __init__(self, model: PieceModel):
        def get_surface(piece: Piece) -> bytes:
            if piece.kind == BYTE:
                return bytes([_parse_byte_piece(piece)])
            special_surfaces = {UNKNOWN: model.unknown_surface, CONTROL: b""}
            return special_surfaces.get(piece.kind, piece.text.encode())

        self._surfaces = pa.array(map(get_surface, model.pieces), pa.large_binary())
        self._widths = pc.binary_length(self._surfaces).to_numpy()
        self._spaced = np.array(
            [p.kind == NORMAL and p.text[0] == " " for p in model.pieces]
        )
        self._unknown = [piece.kind for piece in model.pieces].index(UNKNOWN)
        self._most_stripped = np.inf if model.squeeze_spaces else int(model.add_prefix)

    def decode(self, id_lists: pa.Array) -> Arrays:
        """Return a single array holding the decoded text of each id list."""
        values, offsets = RaggedArray.from_lists(id_lists)
        in_vocab = (values >= 0) & (values < len(self._surfaces))
        ids = RaggedArray(
            np.where(in_vocab, values, self._unknown).astype(np.int32), offsets
        )
        surfaces = RaggedArray.from_texts(self._surfaces.take(ids.values))
        joined = RaggedArray(surfaces.values, surfaces.offsets[offsets])
        texts = (
            text[self._prefix(row) :] for text, row in zip(joined.rows(), ids.rows())
        )
        return [[_decode_utf8(text.tobytes()) for text in texts]]

    def _prefix(self, ids: np.ndarray) -> int:
        """Return the number of leading spaces to strip from the decoded text."""
        num_spaces = 0
        for piece_id in ids:
            num_spaces += int(self._spaced[piece_id])
            if (
                self._widths[piece_id] > self._spaced[piece_id]
                or num_spaces >= self._most_stripped
            ):
                break
        return min(num_spaces, self._most_stripped)


def _decode_utf8(data: bytes) -> str:
    try:
        return data.decode()
    except UnicodeDecodeError:
        return ESCAPED_BYTE_PATTERN.sub("�", data.decode(errors="surrogateescape"))
