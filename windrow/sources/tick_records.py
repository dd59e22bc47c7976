"""Serialize and deserialize ticks and their windowed counts."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from windrow.functions.binary import (
    decode_long,
    decode_text,
    decode_windowed_key,
    encode_long,
    encode_text,
    encode_windowed_key,
)
from windrow.operators.changelog import latest_per_key
from windrow.operators.ordered import ARRIVAL_ORDER
from windrow.operators.windows import WINDOW_START
from windrow.sources.quarantine import NULL_VALUE, OK
from windrow.sources.records import write_keyed
from windrow.sources.topics import Topic


def publish_ticks(ticks_df: DataFrame, topic: Topic, *, ordered: bool = False) -> None:
    """Publish each tick keyed by symbol, with its value encoded as an 8-byte long."""
    key = encode_text("symbol")
    value = encode_long("tick_value")
    write_keyed(ticks_df, topic, key, value, ARRIVAL_ORDER, ordered=ordered)


def decode_ticks(records: DataFrame) -> DataFrame:
    """Add ``symbol``, ``tick_value`` and ``status`` to a batch or streaming DataFrame of records.

    The key and value are decoded independently, so an invalid one does not affect the other.
    """
    status = (
        F.when(F.col("msg_key").isNull(), "null_key")
        .when(F.col("symbol").isNull(), "bad_key")
        .when(F.col("msg_value").isNull(), NULL_VALUE)
        .when(F.col("tick_value").isNull(), "bad_value")
        .otherwise(OK)
    )
    decoded_cols = {
        "symbol": decode_text("msg_key"),
        "tick_value": decode_long("msg_value"),
    }
    return records.withColumns(decoded_cols).withColumn("status", status)


def encode_window_counts(counts: DataFrame) -> DataFrame:
    """Encode counts as records keyed by symbol and window, with ``ticks`` as an 8-byte long."""
    return counts.select(
        encode_windowed_key("symbol", WINDOW_START).alias("msg_key"),
        encode_long("ticks").alias("msg_value"),
    )


def encode_window_results(results: DataFrame) -> DataFrame:
    """Encode results as records keyed by symbol and window, with all other columns as JSON."""
    value_cols = results.drop("symbol", WINDOW_START).columns
    return results.select(
        encode_windowed_key("symbol", WINDOW_START).alias("msg_key"),
        encode_text(F.to_json(F.struct(*value_cols))).alias("msg_value"),
    )


def encode_window_count_strings(counts: DataFrame) -> DataFrame:
    """Encode the window start (key) and ``ticks`` (value) as decimal strings, without the symbol."""
    return counts.select(
        encode_text(F.col(WINDOW_START).cast("string")).alias("msg_key"),
        encode_text(F.col("ticks").cast("string")).alias("msg_value"),
    )


def latest_window_counts(records: DataFrame) -> DataFrame:
    """Return the latest record for each symbol and window, with raw and decoded columns."""
    symbol, window_start = decode_windowed_key("msg_key")
    return latest_per_key(records, ["msg_key"], ["msg_value"]).select(
        symbol.alias("symbol"),
        window_start.alias(WINDOW_START),
        decode_long("msg_value").alias("ticks"),
        "msg_key",
        "msg_value",
    )
