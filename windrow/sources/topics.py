"""Topics: partitioned logs of raw records, backed by Kafka or a folder of Parquet files.

Both backends are read with the ``schemas.TOPIC`` schema. Publishing requires ``msg_value``;
``msg_key``, ``ts``, ``headers`` and ``partition_no`` are optional. If no partition is specified,
records with the same key go to the same partition.
"""

from collections.abc import Sequence
from typing import Literal, Protocol

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from windrow.functions.binary import decode_long, encode_long, header, header_value
from windrow.sources.schemas import HEADERS
from windrow.sources.stored import OrderedSource

EVENT_TIME_HEADER = "event_time"
POSITIONS_SCHEMA = "partition_no bigint, next_offset bigint"
MAX_TIMESTAMP_MS = (2**63 - 1) // 1000

OffsetBoundary = Literal["earliest", "latest"]
# Where a stream with no checkpoint starts: earliest, latest, or explicit offsets (POSITIONS_SCHEMA).
StartingOffsets = OffsetBoundary | DataFrame


class Topic(Protocol):
    """The topic interface used by jobs. ``partitions`` is the partition count, if known."""

    spark: SparkSession
    name: str
    partitions: int | None

    def read(self) -> DataFrame:
        """Read all records currently in the topic."""

    def stream(self) -> DataFrame:
        """Stream the topic from the earliest offsets, with no ordering guarantee."""

    def feed(
        self, state_dir: str, start: StartingOffsets = "earliest"
    ) -> OrderedSource:
        """Stream each partition in offset order, for a job that checkpoints to ``state_dir``."""

    def publish(
        self, records: DataFrame, tag: str | None = None, order: Sequence[str] = ()
    ) -> None:
        """Append ``records``. Retries must pass the same ``tag``.

        Each partition is sorted by the integer columns in ``order``; only duplicates may tie.
        On Kafka, ordering routes each partition or key through one task, so use it only if needed.
        """


def with_event_time(records: DataFrame) -> DataFrame:
    """Add ``event_ms`` and its ``origin``: the event-time ``header``, else the ``record`` time."""
    header_ms = F.col("event_ms")
    return records.withColumn(
        "event_ms", decode_long(header_value(EVENT_TIME_HEADER))
    ).withColumns(
        {
            "event_ms": F.coalesce(header_ms, F.unix_millis("ts")),
            "origin": F.when(header_ms.isNull(), "record").otherwise("header"),
        }
    )


def restore_event_time(records: DataFrame) -> DataFrame:
    """Restore ``ts`` from the event-time header, unless the value would overflow a timestamp."""
    event_ms = F.col("event_ms")
    in_range = event_ms.between(-MAX_TIMESTAMP_MS, MAX_TIMESTAMP_MS)
    ts = F.when(in_range, F.timestamp_millis(event_ms)).otherwise(F.col("ts"))
    return with_event_time(records).withColumn("ts", ts).select(records.columns)


def event_time_header() -> Column:
    """Build a header that preserves ``ts`` when the transport assigns its own timestamps."""
    return header(EVENT_TIME_HEADER, encode_long(F.unix_millis("ts")))


def partition_bounds(records: DataFrame) -> DataFrame:
    """Return each partition's ``records`` count, ``first_offset`` and exclusive ``end_offset``."""
    return records.groupBy("partition_no").agg(
        F.count("*").alias("records"),
        F.min("msg_offset").alias("first_offset"),
        (F.max("msg_offset") + 1).alias("end_offset"),
    )


def with_defaults(records: DataFrame, **defaults: Column) -> DataFrame:
    """Add a null key, null headers and any other ``defaults`` where the column is missing."""
    null = F.lit(None)
    defaults = {
        "msg_key": null.cast("binary"),
        "headers": null.cast(HEADERS),
        **defaults,
    }
    missing = {
        name: value for name, value in defaults.items() if name not in records.columns
    }
    return records.withColumns(missing)
