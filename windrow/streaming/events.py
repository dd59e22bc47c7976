"""Streaming jobs that detect late records in any topic based on arrival order."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from windrow.functions.time import floor_to
from windrow.operators.lateness import (
    POSITION,
    audit_lateness,
    count_accepted_and_dropped,
    with_first_open_window,
)
from windrow.operators.windows import WINDOW_START, Windows, tumbling_windows
from windrow.session import cached
from windrow.sources.event_records import BUCKET
from windrow.sources.records import encode_json_changes
from windrow.sources.stored import AppendTable
from windrow.sources.topics import Topic
from windrow.streaming.runner import Job, Run, Stage, start_foreach_batch
from windrow.streaming.state import BEFORE_ALL, WindowCloseTracker, PartitionStreamTimes

EVENT_WINDOWS = tumbling_windows(BUCKET)
EVENT_COUNTS_SCHEMA = "window_start_ms bigint, accepted bigint, dropped bigint"
LATENESS_AUDIT_SCHEMA = (
    "partition_no bigint, msg_offset bigint, delay_ms bigint, label string"
)


def start_event_counts(
    source: Topic,
    sink: Topic,
    late_table: AppendTable,
    config: Run,
    *,
    windows: Windows = EVENT_WINDOWS
) -> Job:
    """Publish each window's ``accepted`` and ``dropped`` counts as JSON whenever they change.

    Records that are too late for all their windows are appended in full to ``late_table``. A late
    record can arrive at any time, so a window's counts are never evicted from state.
    """
    tracker = WindowCloseTracker(source.spark, config, windows, partitions=None)
    is_too_late = floor_to(F.unix_millis("ts"), windows.hop_ms) < F.col("first_open_ms")
    sum_aggs = [F.sum(name).alias(name) for name in ("accepted", "dropped")]
    totals_stage = Stage(
        config,
        "totals",
        lambda partial_counts_df: partial_counts_df.groupBy(WINDOW_START).agg(
            *sum_aggs
        ),
        lambda updates_df, tag: sink.publish(
            encode_json_changes(updates_df, [WINDOW_START]), tag
        ),
    )

    def count_batch(batch_df: DataFrame, tag: str) -> None:
        with cached(batch_df), tracker.closers(batch_df, tag) as window_closes_df:
            late_table.append(
                with_first_open_window(batch_df, windows, window_closes_df).where(
                    is_too_late
                ),
                tag,
            )
            totals_stage(
                count_accepted_and_dropped(batch_df, windows, [], window_closes_df), tag
            )

    feed = source.feed(config.state_dir)
    return start_foreach_batch(
        feed,
        "event_counts",
        config,
        count_batch,
        stage=totals_stage,
        settings=(windows,),
    )


def start_lateness_audit(source: Topic, sink: AppendTable, config: Run) -> Job:
    """Append each record's partition, offset, ``delay_ms`` and ``label`` to ``sink`` exactly once."""
    stream_times = PartitionStreamTimes(source.spark, config)

    def audit_batch(batch_df: DataFrame, tag: str) -> None:
        with cached(
            stream_times.with_history(batch_df.select(*POSITION, "ts"), tag)
        ) as history_df:
            audit_df = audit_lateness(history_df)
            sink.append(audit_df.where(F.col("msg_offset") > BEFORE_ALL), tag)
            max_event_times_df = history_df.groupBy("partition_no").agg(
                F.unix_millis(F.max("ts"))
            )
            stream_times.advance(max_event_times_df.collect(), tag)

    return start_foreach_batch(
        source.feed(config.state_dir), "lateness_audit", config, audit_batch
    )
