"""Avro binary encoding and decoding for topics with multiple writer schemas.

``from_avro`` is an optional Spark module, takes a single writer schema and does not validate
UTF-8. Encoding needs only built-in expressions. Decoding is sequential within a record, so it
runs in an Arrow UDF that is vectorized across the records of a batch, one field at a time.
"""

import json
import sys
from collections.abc import Mapping, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType, StringType, StructField, StructType

# Pickle this module by value so executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

ALL_BYTES = bytes(range(256))
MAX_VARINT_BYTES = 10
FIXED_SIZES = {"null": 0, "boolean": 1, "float": 4, "double": 8}
# Matches well-formed UTF-8 byte sequences, as defined in RFC 3629.
UTF8 = (
    r"\A(?:[\x00-\x7F]|[\xC2-\xDF][\x80-\xBF]"
    r"|\xE0[\xA0-\xBF][\x80-\xBF]|[\xE1-\xEC\xEE\xEF][\x80-\xBF]{2}|\xED[\x80-\x9F][\x80-\xBF]"
    r"|\xF0[\x90-\xBF][\x80-\xBF]{2}|[\xF1-\xF3][\x80-\xBF]{3}|\xF4[\x80-\x8F][\x80-\xBF]{2})*\z"
)


def encode_string(text: Column) -> Column:
    """Encode an Avro string: the byte length as a zigzag varint, followed by the bytes."""
    zigzag = F.octet_length(text).cast("long") * 2

    def varint_byte(remaining: Column) -> Column:
        byte = F.least(remaining, remaining % 0x80 + 0x80)
        return F.substring(F.lit(ALL_BYTES), (byte + 1).cast("int"), 1)

    def append_byte(acc: Column, shift: Column) -> Column:
        remaining = F.call_function("shiftright", zigzag, shift)
        return F.when(remaining > 0, F.concat(acc, varint_byte(remaining))).otherwise(
            acc
        )

    multibyte = F.aggregate(F.lit([0, 7, 14, 21, 28]), F.lit(b""), append_byte)
    return F.concat(
        F.when(zigzag < 0x80, varint_byte(zigzag)).otherwise(multibyte),
        text.cast("binary"),
    )


def encode_optional_string(text: Column) -> Column:
    """Encode a nullable string as the Avro union ``["null", "string"]``."""
    return F.coalesce(F.concat(F.lit(b"\x02"), encode_string(text)), F.lit(b"\x00"))


def decode_strings(
    payload: Column,
    schema_id: Column,
    schemas: Mapping[int, str],
    fields: Sequence[str],
) -> Column:
    """Decode each ``payload`` with its writer schema into a struct of ``sound`` and ``fields``.

    ``sound`` is true if the payload starts with a complete value whose strings are all valid UTF-8.
    Fields are matched by name; missing and non-string fields are null.
    """
    parsed_schemas = {
        writer_id: _resolve(json.loads(text), {}, "")
        for writer_id, text in schemas.items()
    }
    columns = [StructField("sound", BooleanType())] + [
        StructField(f, StringType()) for f in fields
    ]

    @F.arrow_udf(StructType(columns))
    def decode_avro(payloads: pa.Array, schema_ids: pa.Array) -> pa.Array:
        reader = _BatchReader(payloads, fields)
        for writer_id, schema in parsed_schemas.items():
            rows = (
                pc.indices_nonzero(pc.equal(schema_ids, writer_id))
                .to_numpy()
                .astype(np.int64)
            )
            reader.read_records(schema, rows)
        return reader.result()

    return decode_avro(payload, schema_id)


def _resolve(
    schema: str | list | dict, named_types: dict[str, dict], namespace: str
) -> dict:
    """Normalize every type to ``{"type": kind, ...}`` and resolve named type references."""
    if isinstance(schema, list):
        return {
            "type": "union",
            "branches": [_resolve(b, named_types, namespace) for b in schema],
        }
    if isinstance(schema, str):
        return (
            named_types.get(f"{namespace}.{schema}")
            or named_types.get(schema)
            or {"type": schema}
        )
    kind = schema["type"]
    if kind in ("array", "map"):
        item = _resolve(
            schema["items" if kind == "array" else "values"], named_types, namespace
        )
        item_schemas = [item] if kind == "array" else [{"type": "string"}, item]
        return {"type": "blocks", "parts": item_schemas}
    if kind not in ("record", "error", "enum", "fixed"):
        return _resolve(kind, named_types, namespace)
    prefix, _, name = schema["name"].rpartition(".")
    namespace = prefix or schema.get("namespace", namespace) or ""
    resolved = named_types[f"{namespace}.{name}".lstrip(".")] = dict(schema)
    if "fields" in schema:
        members = {
            f["name"]: _resolve(f["type"], named_types, namespace)
            for f in schema["fields"]
        }
        resolved.update(type="record", members=members)
    return resolved


class _BatchReader:
    """Vectorized Avro decoder with one cursor per record.

    Read methods advance the cursors for ``rows``, which must be indices in ascending order.
    """

    def __init__(self, payloads: pa.Array, fields: Sequence[str]):
        payloads = payloads.cast(pa.large_binary()).fill_null(b"")
        _, offsets, self.buffer = payloads.buffers()
        bounds = np.frombuffer(
            offsets, np.int64, len(payloads) + 1, payloads.offset * 8
        )
        self.data = np.frombuffer(self.buffer, np.uint8)
        self.cursor = bounds[:-1].copy()
        self.end = bounds[1:]
        self.sound = np.zeros(len(payloads), bool)
        self.found = {field: [] for field in fields}

    def read_records(self, schema: dict, rows: np.ndarray) -> None:
        self.sound[rows] = True
        self._read(schema, rows, wanted=self.found)

    def result(self) -> pa.StructArray:
        columns = [pa.array(self.sound)]
        for chunks in self.found.values():
            rows = np.concatenate(
                [np.empty(0, np.int64), *(rows for rows, _ in chunks)]
            )
            values = pa.chunked_array(
                [values for _, values in chunks], pa.large_binary()
            )
            indices = np.full(len(self.sound), -1)
            indices[rows] = np.arange(len(rows))
            ordered = values.take(pa.array(indices, mask=(indices < 0) | ~self.sound))
            columns.append(ordered.combine_chunks().cast(pa.string()))
        return pa.StructArray.from_arrays(columns, ["sound", *self.found])

    def _read(
        self,
        schema: dict,
        rows: np.ndarray,
        keep: list | None = None,
        wanted: dict | None = None,
    ) -> None:
        """Read a value per row, collecting strings in ``keep`` and record fields in ``wanted``."""
        rows = rows[self.sound[rows]]
        if not len(rows):
            return
        kind = schema["type"]
        if kind == "record":
            for name, member in schema["members"].items():
                self._read(member, rows, keep=(wanted or {}).get(name))
        elif kind == "union":
            branch_indices = self._index(rows, len(schema["branches"]))
            for index, branch in enumerate(schema["branches"]):
                self._read(branch, rows[branch_indices == index], keep, wanted)
        elif kind == "string":
            values = self._strings(rows)
            if keep is not None:
                keep.append((rows, values))
        elif kind == "bytes":
            self._skip(rows, self._long(rows))
        elif kind in ("int", "long"):
            self._long(rows)
        elif kind == "enum":
            self._index(rows, len(schema["symbols"]))
        elif kind == "blocks":
            self._blocks(schema["parts"], rows)
        else:
            self._skip(rows, schema["size"] if kind == "fixed" else FIXED_SIZES[kind])

    def _long(self, rows: np.ndarray) -> np.ndarray:
        cursor, end = self.cursor[rows], self.end[rows]
        zigzag = np.zeros(len(rows), np.uint64)
        incomplete = np.ones(len(rows), bool)
        for byte_index in range(MAX_VARINT_BYTES):
            active = np.flatnonzero(incomplete & (cursor < end))
            if not len(active):
                break
            byte = self.data[cursor[active]]
            zigzag[active] |= (byte & 0x7F).astype(np.uint64) << np.uint64(
                7 * byte_index
            )
            # The tenth byte can hold only one more bit of a 64-bit value.
            incomplete[active] = byte >= (
                0x80 if byte_index < MAX_VARINT_BYTES - 1 else 2
            )
            cursor[active] += 1
        self.cursor[rows] = cursor
        self.sound[rows] &= ~incomplete
        return (zigzag >> 1).astype(np.int64) ^ -(zigzag & 1).astype(np.int64)

    def _index(self, rows: np.ndarray, num_choices: int) -> np.ndarray:
        index = self._long(rows)
        self.sound[rows] &= (index >= 0) & (index < num_choices)
        return index

    def _skip(self, rows: np.ndarray, size: np.ndarray | int) -> np.ndarray:
        start = self.cursor[rows]
        in_bounds = (size >= 0) & (size <= self.end[rows] - start)
        self.sound[rows] &= in_bounds
        self.cursor[rows] = start + np.where(in_bounds, size, 0)
        return start

    def _strings(self, rows: np.ndarray) -> pa.Array:
        start = self._skip(rows, self._long(rows))
        # Slice the shared buffer into alternating strings and gaps, then take every other slice.
        offsets = np.column_stack([start, self.cursor[rows]]).ravel()
        buffers = [None, pa.py_buffer(offsets), self.buffer]
        slices = pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers)
        values = slices.take(np.arange(0, len(offsets), 2))
        self.sound[rows] &= pc.match_substring_regex(values, UTF8).to_numpy(
            zero_copy_only=False
        )
        return values

    def _blocks(self, item_schemas: list[dict], rows: np.ndarray) -> None:
        """Skip an array or map, encoded as count-prefixed blocks terminated by a count of 0."""
        remaining = np.zeros(len(rows), np.int64)
        while len(rows):
            at_block_start = remaining == 0
            count = self._long(rows[at_block_start])
            self._long(rows[at_block_start][count < 0])
            remaining[at_block_start] = np.abs(count)
            active = (remaining != 0) & self.sound[rows]
            rows, remaining = rows[active], remaining[active]
            item_start = self.cursor[rows]
            for item_schema in item_schemas:
                self._read(item_schema, rows)
            # Zero-byte items, such as nulls, do not need to be read individually.
            remaining = np.where(self.cursor[rows] > item_start, remaining - 1, 0)
