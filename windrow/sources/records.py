"""Record formats shared across topics: timestamped key-value records and JSON changelogs."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from windrow.functions.binary import (
    decode_long,
    decode_text,
    encode_long,
    encode_text,
    header,
    header_value,
)
from windrow.operators.changelog import latest_per_key
from windrow.sources.topics import Topic, event_time_header


def as_hex() -> list[Column]:
    """Return the key and value columns as uppercase hexadecimal."""
    return [F.hex("msg_key").alias("key_hex"), F.hex("msg_value").alias("value_hex")]


def as_text() -> list[Column]:
    """Return the key and value columns decoded as text."""
    return [
        decode_text("msg_key").alias("key_text"),
        decode_text("msg_value").alias("value_text"),
    ]


def source_headers(*columns: str) -> list[Column]:
    """Build lineage headers from the integer ``columns`` that identify a record's source row."""
    return [header(f"source_{name}", encode_long(name)) for name in columns]


def source_columns(*columns: str) -> list[Column]:
    """Decode the lineage headers written by ``source_headers`` into columns."""
    return [decode_long(header_value(f"source_{name}")).alias(name) for name in columns]


def write_keyed(
    df: DataFrame,
    topic: Topic,
    key: Column,
    value: Column,
    id_columns: Sequence[str],
    *,
    ordered: bool = False,
) -> None:
    """Publish key-value records partitioned by key, preserving their ``ts``.

    The integer ``id_columns`` identify the source row. If ``ordered`` is set, they also define
    the publish order.
    """
    sort_keys = {f"source_{name}": F.col(name) for name in id_columns if ordered}
    headers = F.array(event_time_header(), *source_headers(*id_columns))
    records = df.withColumns(
        {"msg_key": key, "msg_value": value, "headers": headers, **sort_keys}
    )
    records = records.select("ts", "msg_key", "msg_value", "headers", *sort_keys)
    topic.publish(records, order=list(sort_keys))


def encode_json_changes(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Encode each row with ``keys`` as the JSON key and the other columns as the JSON value."""
    value_columns = [name for name in df.columns if name not in keys]
    return df.select(
        encode_text(F.to_json(F.struct(*keys))).alias("msg_key"),
        encode_text(F.to_json(F.struct(*value_columns))).alias("msg_value"),
    )


def read_json_snapshot(
    records: DataFrame, schema: str, keys: Sequence[str]
) -> DataFrame:
    """Return the latest row per key from a changelog written by ``encode_json_changes``."""
    fields = StructType.fromDDL(schema)
    json_schemas = {
        "msg_key": StructType([field for field in fields if field.name in keys]),
        "msg_value": StructType([field for field in fields if field.name not in keys]),
    }
    parsed = {
        name: F.from_json(F.col(name).cast("string"), struct)
        for name, struct in json_schemas.items()
    }
    latest = latest_per_key(records, ["msg_key"], ["msg_value"])
    return (
        latest.withColumns(parsed)
        .select("msg_key.*", "msg_value.*")
        .select(fields.names)
    )
