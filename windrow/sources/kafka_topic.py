"""A Kafka topic accessed through Spark's Kafka connector."""

import json
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from windrow.functions.binary import header_value
from windrow.sources.schemas import TOPIC
from windrow.sources.stored import OrderedSource
from windrow.sources.topics import (
    EVENT_TIME_HEADER,
    StartingOffsets,
    event_time_header,
    restore_event_time,
    with_defaults,
)

# Maximum records per micro-batch, unless overridden by the maxOffsetsPerTrigger option.
BATCH_RECORDS = 50_000_000


@dataclass(frozen=True)
class KafkaTopic:
    """A Kafka topic with at-least-once publishing. Requires the ``spark-sql-kafka`` package.

    Spark's sink cannot set a record's timestamp, so ``ts`` is published as a header. Set
    ``header_time`` to restore it on read. ``options`` are passed through to the connector.
    """

    spark: SparkSession
    servers: str
    name: str
    partitions: int | None = None
    header_time: bool = False
    options: Mapping[str, str] = field(default_factory=dict)

    def read(self) -> DataFrame:
        reader = self.spark.read.format("kafka").options(
            **self.read_options("earliest")
        )
        return self.from_connector(reader.load())

    def stream(self, start: StartingOffsets = "earliest") -> DataFrame:
        reader = self.spark.readStream.format("kafka").option(
            "maxOffsetsPerTrigger", BATCH_RECORDS
        )
        return self.from_connector(reader.options(**self.read_options(start)).load())

    def feed(
        self, state_dir: str, start: StartingOffsets = "earliest"
    ) -> OrderedSource:
        return OrderedSource(self.stream(start))

    def publish(
        self, records: DataFrame, tag: str | None = None, order: Sequence[str] = ()
    ) -> None:
        options = {
            "kafka.bootstrap.servers": self.servers,
            "topic": self.name,
            **self.options,
        }
        self.to_connector(records, order).write.format("kafka").options(
            **options
        ).save()

    def read_options(self, start: StartingOffsets) -> dict[str, str]:
        """Return the connector options for reading from ``start``."""
        if isinstance(start, DataFrame):
            # The connector requires an offset for every partition; -2 means earliest.
            offsets = dict.fromkeys(range(self.partitions or 0), -2)
            offsets |= {
                row["partition_no"]: row["next_offset"] for row in start.collect()
            }
            start = json.dumps({self.name: offsets})
        return {
            "kafka.bootstrap.servers": self.servers,
            "subscribe": self.name,
            "includeHeaders": "true",
            "startingOffsets": start,
            **self.options,
        }

    def from_connector(self, df: DataFrame) -> DataFrame:
        """Rename and cast the Kafka source columns to the ``TOPIC`` schema."""
        columns = [
            "offset",
            "partition",
            "timestamp",
            "topic",
            "key",
            "value",
            "headers",
        ]
        records = df.select(
            [
                F.col(name).cast(target.dataType).alias(target.name)
                for name, target in zip(columns, TOPIC)
            ]
        )
        return restore_event_time(records) if self.header_time else records

    def to_connector(self, records: DataFrame, order: Sequence[str] = ()) -> DataFrame:
        """Convert records to the Kafka sink schema."""
        has_partition = "partition_no" in records.columns
        df = with_defaults(records)
        headers = F.col("headers")
        if "ts" in records.columns:
            headers_with_ts = F.array_append(
                F.coalesce(headers, F.array()), event_time_header()
            )
            headers = F.when(
                header_value(EVENT_TIME_HEADER).isNull(), headers_with_ts
            ).otherwise(headers)
        if order:
            # Kafka only guarantees ordering per producer and partition.
            df = df.repartition("partition_no" if has_partition else "msg_key")
            df = df.sortWithinPartitions(*order)
        return df.select(
            F.col("msg_key").alias("key"),
            F.col("msg_value").alias("value"),
            headers.cast("array<struct<key:string,value:binary>>").alias("headers"),
            *(
                [F.col("partition_no").cast("int").alias("partition")]
                if has_partition
                else []
            ),
        )
