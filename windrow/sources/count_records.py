"""Wire format for page counts.

The key is the industry's character count, the industry and page in UTF-8, and the window start.
The value is the total count, or null for a tombstone. Numbers are encoded as eight bytes.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from windrow.functions.binary import (
    LONG_BYTES,
    decode_long,
    decode_windowed_key,
    encode_long,
    encode_windowed_key,
)
from windrow.operators.windows import WINDOW_START
from windrow.sources.schemas import PAGE_COUNT_CHANGES


def encode_count_changes(counts: DataFrame) -> DataFrame:
    """Encode each row of ``window_start_ms``, ``industry``, ``page`` and ``views`` as a record."""
    windowed_key = encode_windowed_key(F.concat("industry", "page"), WINDOW_START)
    return counts.select(
        F.concat(encode_long(F.length("industry")), windowed_key).alias("msg_key"),
        encode_long("views").alias("msg_value"),
    )


def decode_count_changes(records: DataFrame) -> DataFrame:
    """Decode batch or streaming records into the ``PAGE_COUNT_CHANGES`` schema."""
    key_length = F.length("msg_key")
    industry_page, start_ms = decode_windowed_key(
        F.substring("msg_key", LONG_BYTES + 1, key_length)
    )
    industry_length = decode_long(F.substring("msg_key", 1, LONG_BYTES)).cast("int")
    decoded_columns = {
        "window_start": F.timestamp_millis(start_ms),
        "industry": F.left("names", "cut"),
        "page": F.substring("names", F.col("cut") + 1, key_length),
        "view_count": decode_long("msg_value"),
    }
    with_key_parts = records.withColumns(
        {"names": industry_page, "cut": industry_length}
    )
    return with_key_parts.withColumns(decoded_columns).select(PAGE_COUNT_CHANGES.names)
