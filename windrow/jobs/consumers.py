"""Reports for topic consumers: record validation, consumer lag and resume offsets."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from windrow.operators.joins import broadcast_if_small
from windrow.session import materialize
from windrow.sources.quarantine import Quarantine
from windrow.sources.topics import OffsetBoundary, partition_bounds

PARTITION = ["topic", "partition_no"]
OFFSET_KEY = ["consumer_group", *PARTITION]


def validate_records(decoded: DataFrame, quarantine: Quarantine) -> DataFrame:
    """Count framed records by partition, ``status`` and ``schema_id``; quarantine invalid ones."""
    with quarantine.checked(decoded, ["schema_id"]) as records:
        report = records.groupBy("partition_no", "status", "schema_id").agg(
            F.count("*").alias("records"), F.min("msg_offset").alias("first_offset")
        )
        return materialize(report)


def consumer_lag(offsets: DataFrame, records: DataFrame) -> DataFrame:
    """Compute each consumer group's lag per partition of the topics it has offsets for.

    Offsets have gaps, so lag is a record count rather than an offset difference. Without a
    committed offset, the whole partition counts as unconsumed.
    """
    # Split each partition at its committed offsets and aggregate the segments in a single pass.
    # The remaining steps use only these aggregates.
    boundaries = offsets.groupBy(PARTITION).agg(
        F.collect_set("next_offset").alias("cuts")
    )
    segment_start = F.array_max(
        F.filter("cuts", lambda boundary: boundary <= F.col("msg_offset"))
    )
    segments = materialize(
        records.join(broadcast_if_small(boundaries), PARTITION, "left")
        .withColumn("stretch", segment_start)
        .groupBy(*PARTITION, "stretch")
        .agg(
            F.count("*").alias("records"),
            F.max("msg_offset").alias("last_offset"),
            F.min("ts").alias("oldest"),
        )
    )
    subscriptions = offsets.select("consumer_group", "topic").distinct()
    nonempty_partitions = subscriptions.join(
        segments.select(PARTITION).distinct(), "topic"
    )
    is_unconsumed = F.col("next_offset").isNull() | (
        F.col("stretch") >= F.col("next_offset")
    )
    return (
        offsets.join(nonempty_partitions, OFFSET_KEY, "full")
        .join(segments, PARTITION, "left")
        .groupBy(*OFFSET_KEY, "next_offset")
        .agg(
            (F.max("last_offset") + 1).alias("end_offset"),
            F.zeroifnull(F.sum(F.when(is_unconsumed, F.col("records")))).alias(
                "waiting"
            ),
            F.unix_millis(F.min(F.when(is_unconsumed, F.col("oldest")))).alias(
                "oldest_ms"
            ),
        )
    )


def resume_positions(
    offsets: DataFrame, records: DataFrame, fallback: OffsetBoundary = "latest"
) -> DataFrame:
    """Return the ``next_offset`` to read per partition of a topic, given one group's ``offsets``.

    ``fallback`` applies when no offset is committed or it precedes the earliest retained offset.
    """
    fallback_cols = {"latest": "end_offset", "earliest": "first_offset"}
    if fallback not in fallback_cols:
        raise ValueError(f"the fallback is 'latest' or 'earliest', not {fallback!r}")
    committed = F.col("next_offset")
    position = F.when(committed >= F.col("first_offset"), committed).otherwise(
        F.col(fallback_cols[fallback])
    )
    return (
        partition_bounds(records)
        .join(offsets, "partition_no", "left")
        .select("partition_no", position.alias("next_offset"))
    )
