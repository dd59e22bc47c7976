"""Schemas for all tables. Inputs are validated against these; schemas are never inferred."""

from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    DataType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

BYTES = BinaryType()
LONG = LongType()
TEXT = StringType()
TIME = TimestampType()


def columns(**types: DataType) -> StructType:
    """Build a schema of nullable columns."""
    return StructType(
        [StructField(name, data_type) for name, data_type in types.items()]
    )


def log_schema(**types: DataType) -> StructType:
    """Build a log schema: offset, partition and event time, followed by the given columns."""
    return columns(msg_offset=LONG, partition_no=LONG, ts=TIME, **types)


HEADERS = ArrayType(columns(header_key=TEXT, header_value=BYTES))
TOPIC = log_schema(topic=TEXT, msg_key=BYTES, msg_value=BYTES, headers=HEADERS)
PAGE_VIEWS = log_schema(user_name=TEXT, page=TEXT, industry=TEXT, flags=TEXT)
PAGE_COUNT_CHANGES = log_schema(
    window_start=TIME, industry=TEXT, page=TEXT, view_count=LONG
)
TICKS = log_schema(symbol=TEXT, tick_value=LONG)
COMMITTED_OFFSETS = columns(
    consumer_group=TEXT, topic=TEXT, partition_no=LONG, next_offset=LONG
)

TOPIC_TABLES = ("page_view_topic", "ranking_topic", "tick_topic", "timed_event_topic")
TABLES = dict.fromkeys(TOPIC_TABLES, TOPIC) | {
    "page_views": PAGE_VIEWS,
    "page_count_changes": PAGE_COUNT_CHANGES,
    "ticks": TICKS,
    "committed_offsets": COMMITTED_OFFSETS,
    "timed_events": columns(event_id=LONG, ts=TIME, info=TEXT),
    "writer_schemas": columns(schema_id=LONG, schema_json=TEXT),
    "text_files": columns(file_id=LONG, folder=TEXT, file_bytes=BYTES),
    "documents": columns(doc_id=LONG, text=TEXT, source=TEXT),
}
