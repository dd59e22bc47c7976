"""Wire format for page views: a zero magic byte, a four-byte schema ID, then an Avro record."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from windrow.functions import avro
from windrow.functions.binary import decode_int
from windrow.sources.quarantine import NULL_VALUE, OK
from windrow.sources.schemas import PAGE_VIEWS
from windrow.sources.tables import (
    REPARTITION_ROW_THRESHOLD,
    conform_to_schema,
    read_table,
    ensure_parallelism,
)
from windrow.sources.topics import Topic

MAGIC_BYTE = b"\x00"
SCHEMA_ID_BYTES = 4
# The writer schema used by this library, keyed by its default ID.
DEFAULT_SCHEMA_ID = 1
DEFAULT_SCHEMAS = {
    DEFAULT_SCHEMA_ID: """{"type": "record", "name": "PageView", "fields": [
        {"name": "user", "type": "string"},
        {"name": "page", "type": "string"},
        {"name": "industry", "type": "string"},
        {"name": "flags", "type": ["null", "string"], "default": null}]}"""
}
# Mapping from Avro field names to column names.
REQUIRED_FIELDS = {"user": "user_name", "page": "page", "industry": "industry"}
FIELDS = REQUIRED_FIELDS | {"flags": "flags"}
MAX_WRITER_SCHEMAS = 100_000
UNKNOWN_SCHEMA = "unknown_schema"


def load_writer_schemas(df: DataFrame) -> dict[int, str]:
    """Collect Avro schemas by ID from a DataFrame of ``schema_id`` and ``schema_json``."""
    rows = df.select("schema_id", "schema_json").take(MAX_WRITER_SCHEMAS + 1)
    if len(rows) > MAX_WRITER_SCHEMAS:
        raise ValueError(
            f"a topic can have at most {MAX_WRITER_SCHEMAS} writer schemas"
        )
    return dict(rows)


def read_writer_schemas(spark: SparkSession, data_dir: str) -> dict[int, str]:
    """Read the writer schemas from ``data_dir``."""
    return load_writer_schemas(read_table(spark, data_dir, "writer_schemas"))


def read_page_view_topic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read and decode the page view topic in ``data_dir``."""
    records = ensure_parallelism(
        read_table(spark, data_dir, "page_view_topic"), REPARTITION_ROW_THRESHOLD
    )
    return decode_page_views(records, read_writer_schemas(spark, data_dir))


def framed_schema_id() -> Column:
    """Return the schema ID from a record's value, or null if the value is not framed."""
    has_magic_byte = F.substring("msg_value", 1, 1) == F.lit(MAGIC_BYTE)
    return F.when(
        has_magic_byte, decode_int(F.substring("msg_value", 2, SCHEMA_ID_BYTES))
    )


def decode_page_views(records: DataFrame, schemas: Mapping[int, str]) -> DataFrame:
    """Add the page view columns, ``schema_id`` and ``status`` to batch or streaming records.

    The error statuses are ``bad_frame``, ``unknown_schema`` and ``bad_body``.
    """
    value = F.col("msg_value")
    schema_id = F.col("schema_id")
    body = F.substring(value, 2 + SCHEMA_ID_BYTES, F.length(value))
    is_valid = F.col("sound")
    for name in REQUIRED_FIELDS.values():
        is_valid &= F.col(name).isNotNull()
    status = (
        F.when(value.isNull(), NULL_VALUE)
        .when(schema_id.isNull(), "bad_frame")
        .when(~schema_id.isin(*schemas), UNKNOWN_SCHEMA)
        .when(~is_valid, "bad_body")
        .otherwise(OK)
    )
    decoded = avro.decode_strings(body, schema_id, schemas, list(FIELDS))
    return (
        records.withColumn("schema_id", framed_schema_id())
        # The generator blocks predicate pushdown, so filters cannot re-evaluate the decoder.
        .select("*", F.inline(F.array(decoded)).alias("sound", *FIELDS.values()))
        .withColumn("status", status)
        .drop("sound")
    )


def encode_page_views(
    views: DataFrame, schema_id: int = DEFAULT_SCHEMA_ID
) -> DataFrame:
    """Encode page views as keyless records, preserving their timestamp, partition and offset.

    A null user, page or industry fails the job, because those Avro fields are not nullable.
    """
    required_fields = [
        F.coalesce(
            avro.encode_string(F.col(name)),
            F.raise_error(f"a page view needs its {name}"),
        )
        for name in REQUIRED_FIELDS.values()
    ]
    prefix = F.lit(MAGIC_BYTE + schema_id.to_bytes(SCHEMA_ID_BYTES, "big", signed=True))
    value = F.concat(
        prefix, *required_fields, avro.encode_optional_string(F.col("flags"))
    )
    conformed = conform_to_schema(views, PAGE_VIEWS)
    return conformed.select(
        "partition_no", "msg_offset", "ts", value.alias("msg_value")
    )


def publish_page_views(
    views: DataFrame,
    topic: Topic,
    schema_id: int = DEFAULT_SCHEMA_ID,
    *,
    ordered: bool = False,
) -> None:
    """Publish each row to its original partition, in offset order if ``ordered`` is set."""
    topic.publish(
        encode_page_views(views, schema_id), order=["msg_offset"] if ordered else []
    )
