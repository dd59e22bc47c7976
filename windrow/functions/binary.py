"""Binary codecs for record keys, values and headers. Decoders return null for malformed input."""

from pyspark.sql import Column
from pyspark.sql import functions as F

LONG_BYTES = 8


def _to_column(value: Column | str) -> Column:
    return F.col(value) if isinstance(value, str) else value


def encode_text(text: Column | str) -> Column:
    """Encode a string as UTF-8 bytes."""
    return _to_column(text).cast("binary")


def decode_text(data: Column | str) -> Column:
    """Decode UTF-8 bytes without normalization, returning null if they are invalid."""
    return F.try_validate_utf8(_to_column(data).cast("string"))


def encode_long(number: Column | str) -> Column:
    """Encode an integer as eight big-endian two's-complement bytes."""
    return F.unhex(F.lpad(F.hex(number), 2 * LONG_BYTES, "0"))


def decode_long(data: Column | str) -> Column:
    """Decode a signed integer from exactly eight big-endian bytes."""
    return F.when(
        F.length(data) == LONG_BYTES, F.conv(F.hex(data), 16, -10).cast("long")
    )


def decode_int(data: Column | str) -> Column:
    """Decode a signed integer from exactly four big-endian bytes."""
    return F.shiftright(decode_long(F.concat(data, F.lit(bytes(4)))), 32)


def encode_windowed_key(name: Column | str, window_start_ms: Column | str) -> Column:
    """Encode a windowed key as a UTF-8 name followed by the eight-byte window start."""
    return F.concat(encode_text(name), encode_long(window_start_ms))


def decode_windowed_key(key: Column | str) -> tuple[Column, Column]:
    """Decode a windowed key into its name and window start."""
    name_length = F.length(key) - LONG_BYTES
    name = F.when(name_length >= 0, decode_text(F.substring(key, 1, name_length)))
    return name, decode_long(F.substring(key, -LONG_BYTES, LONG_BYTES))


def header(name: str, value: Column) -> Column:
    """Build one entry of a record's ``headers`` array."""
    return F.struct(F.lit(name).alias("header_key"), value.alias("header_value"))


def header_value(name: str, headers: Column | str = "headers") -> Column:
    """Return the value of the last header whose key exactly matches ``name``."""
    matches = F.filter(headers, lambda entry: entry["header_key"] == name)
    return F.try_element_at(matches, F.lit(-1))["header_value"]
