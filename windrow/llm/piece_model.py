"""Parser for SentencePiece ``.model`` files, which contain a single Protocol Buffers message."""

import struct
from collections.abc import Iterator
from typing import NamedTuple

# Piece types, model types and field numbers defined by the file format.
NORMAL, UNKNOWN, CONTROL, USER_DEFINED, UNUSED, BYTE = range(1, 7)
UNIGRAM, BPE = 1, 2
PIECES, TRAINER, NORMALIZER, DENORMALIZER = 1, 2, 3, 5
TEXT, SCORE, KIND = 1, 2, 3
MODEL_KIND, SPACE_AS_SUFFIX, BYTE_FALLBACK, UNKNOWN_SURFACE = 3, 24, 35, 44
CHARACTER_MAP, ADD_PREFIX, SQUEEZE_SPACES, ESCAPE_SPACES = 2, 3, 4, 5
VARINT, LENGTH_PREFIXED, FIXED_WIDTHS = 0, 2, {1: 8, 5: 4}
# The marker that represents a space within a piece.
SPACE_MARK = "▁"


class Piece(NamedTuple):
    """A vocabulary entry, with space markers in ``text`` converted to plain spaces."""

    text: str
    score: float
    kind: int


class PieceModel(NamedTuple):
    """The vocabulary, ordered by token id, and the text normalization rules."""

    pieces: list[Piece]
    unknown_surface: bytes
    character_map: bytes
    add_prefix: bool
    squeeze_spaces: bool


def parse_model(data: bytes) -> PieceModel:
    """Parse a BPE model with byte fallback, raising ``ValueError`` for unsupported models."""
    fields = list(_iter_protobuf_fields(data))
    entries = (
        dict(_iter_protobuf_fields(value))
        for field_number, value in fields
        if field_number == PIECES
    )
    pieces = [
        Piece(
            entry[TEXT].decode().replace(SPACE_MARK, " "),
            struct.unpack("<f", entry.get(SCORE, bytes(4)))[0],
            entry.get(KIND, NORMAL),
        )
        for entry in entries
    ]
    trainer, normalizer, denormalizer = (
        dict(
            _iter_protobuf_fields(
                b"".join(
                    value
                    for field_number, value in fields
                    if field_number == spec_field
                )
            )
        )
        for spec_field in (TRAINER, NORMALIZER, DENORMALIZER)
    )
    unsupported_checks = {
        "is not BPE": trainer.get(MODEL_KIND, UNIGRAM) != BPE,
        "has no byte fallback": not trainer.get(BYTE_FALLBACK),
        "puts spaces after words": trainer.get(SPACE_AS_SUFFIX),
        "does not mark spaces": not normalizer.get(ESCAPE_SPACES, True),
        "has rules for denormalizing": denormalizer.get(CHARACTER_MAP),
        "has user-defined or unused pieces": any(
            p.kind in (USER_DEFINED, UNUSED) for p in pieces
        ),
        "has pieces that span words": any(
            " " in piece.text.lstrip(" ") for piece in pieces
        ),
    }
    if reasons := [reason for reason, applies in unsupported_checks.items() if applies]:
        raise ValueError(f"the model is not supported: it {', '.join(reasons)}")
    return PieceModel(
        pieces,
        trainer.get(UNKNOWN_SURFACE, " ⁇ ".encode()),
        normalizer.get(CHARACTER_MAP, b""),
        bool(normalizer.get(ADD_PREFIX, True)),
        bool(normalizer.get(SQUEEZE_SPACES, True)),
    )


def _iter_protobuf_fields(message: bytes) -> Iterator[tuple[int, int | bytes]]:
    position = 0

    def read_varint() -> int:
        nonlocal position
        value = shift = 0
        while message[position] & 0x80:
            value |= (message[position] & 0x7F) << shift
            position, shift = position + 1, shift + 7
        position += 1
        return value | message[position - 1] << shift

    while position < len(message):
        field_number, wire_type = divmod(read_varint(), 8)
        if wire_type == VARINT:
            yield field_number, read_varint()
        else:
            length = (
                read_varint()
                if wire_type == LENGTH_PREFIXED
                else FIXED_WIDTHS[wire_type]
            )
            position += length
            yield field_number, message[position - length : position]
