"""Late record detection based on arrival order.

Each log partition has its own stream time: the maximum ``ts`` seen so far in ``msg_offset`` order.
A record's lateness is how far it lags behind stream time, and it is dropped from a window once
stream time has reached the window's end plus the grace period. Filter the log first if some of its
records must not advance stream time.
"""

from collections.abc import Mapping, Sequence
from dataclasses import replace

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from windrow.functions.time import floor_to
from windrow.operators.joins import broadcast_if_small
from windrow.operators.ordered import (
    MAX_ROWS_PER_WINDOW,
    ROWS,
    arrival_order,
    block_totals,
    with_running_totals,
)
from windrow.operators.windows import (
    WINDOW_START,
    Windows,
    aggregate_panes,
    alias_columns,
    with_windows,
)
from windrow.session import materialize

POSITION = ["partition_no", "msg_offset"]


def with_stream_time(log: DataFrame) -> DataFrame:
    """Add ``clock_ms``, the partition's stream time up to and including each record.

    The first of two passes computes the maximum timestamp and row count of each block of offsets.
    """
    order = arrival_order(log, ["partition_no"])
    maxima = {"clock_ms": F.unix_millis("ts")}
    blocks = materialize(block_totals(log, order, maxima=maxima))
    num_blocks, max_block_rows = blocks.agg(
        F.count("*"), F.zeroifnull(F.max(ROWS))
    ).first()
    order = replace(order, levels=0 if num_blocks <= MAX_ROWS_PER_WINDOW else 2)
    if max_block_rows <= MAX_ROWS_PER_WINDOW:
        return with_running_totals(log, order, maxima=maxima, blocks=blocks)
    # Only duplicates can make a block this large. Deduplicate, compute stream time and join back.
    deduplicated = log.select(*POSITION, "ts").distinct()
    stream_times = with_running_totals(
        deduplicated, order, maxima=maxima, blocks=blocks
    )
    return log.join(stream_times.drop("ts"), POSITION).select(*log.columns, "clock_ms")


def audit_lateness(log: DataFrame) -> DataFrame:
    """Add ``delay_ms`` and a ``label`` of ``late`` or ``on time`` to every record."""
    delay = F.col("clock_ms") - F.unix_millis("ts")
    lateness_columns = {
        "delay_ms": delay,
        "label": F.when(delay > 0, "late").otherwise("on time"),
    }
    return with_stream_time(log).withColumns(lateness_columns).drop("clock_ms")


def find_closing_offsets(
    log: DataFrame, slot_ms: int, deadlines_ms: Sequence[int]
) -> DataFrame:
    """Find the offsets where each partition's stream time reaches each event-time slot's deadlines.

    Deadlines are relative to the start of the slot. The result has one row per partition and
    non-empty slot; ``closers`` lists the first offset to reach each deadline, in ascending order.
    Its size scales with the time range rather than the record count, so records can be checked
    against it without being sorted or shuffled.
    """
    event_ms = F.unix_millis("ts")
    slot = F.col("slot_ms")
    phases = sorted({deadline % slot_ms for deadline in deadlines_ms})
    last_deadline = F.array_max(
        F.array(*(floor_to(event_ms - p, slot_ms) + p for p in phases))
    )
    first_offsets = log.groupBy(
        "partition_no",
        floor_to(event_ms, slot_ms).alias("slot_ms"),
        last_deadline.alias("reached_ms"),
    ).agg(F.min("msg_offset").alias("first_offset"), F.max("ts").alias("latest_ts"))

    # Merge the times reached by records and the slot deadlines into one timeline per partition.
    times = F.array("reached_ms", *(slot + deadline for deadline in deadlines_ms))
    timeline = first_offsets.select(
        "*", F.posexplode(times).alias("deadline_no", "time_ms")
    )
    latest_first = Window.partitionBy("partition_no").orderBy(F.desc("time_ms"))
    is_deadline = F.col("deadline_no") > 0
    closing_offset = F.min(F.when(~is_deadline, F.col("first_offset"))).over(
        latest_first
    )
    return (
        timeline.withColumn("closer", closing_offset)
        .where(is_deadline)
        .groupBy("partition_no", "slot_ms")
        .agg(
            F.sort_array(F.collect_set(F.struct("deadline_no", "closer"))).alias(
                "deadlines"
            ),
            F.max("latest_ts").alias("latest_ts"),
        )
        .select(
            "partition_no",
            "slot_ms",
            F.array_compact("deadlines.closer").alias("closers"),
            F.max("latest_ts")
            .over(Window.partitionBy("partition_no"))
            .alias("final_clock"),
        )
    )


def with_missed_deadlines(
    log: DataFrame, closing_offsets: DataFrame, slot_ms: int
) -> DataFrame:
    """Add ``slot_ms``, its closing offsets (``closers``) and the count of ``missed`` deadlines."""
    offset = F.col("msg_offset")
    slotted = log.withColumn("slot_ms", floor_to(F.unix_millis("ts"), slot_ms))
    # Most records precede the first closing offset. For the rest, count the earlier closing offsets.
    num_passed = (
        F.array_position(F.sort_array(F.array_append("closers", offset)), offset) - 1
    )
    num_missed = F.when(offset > F.get("closers", 0), num_passed).otherwise(0)
    return slotted.join(
        closing_offsets.drop("final_clock"), ["partition_no", "slot_ms"], "left"
    ).withColumn("missed", num_missed)


def window_deadlines(windows: Windows) -> list[int]:
    """Return the slot-relative close times of windows overlapping a one-hop slot, oldest first."""
    ends = range(windows.size_ms, 0, -windows.hop_ms)
    return [end + windows.grace_ms for end in reversed(ends)]


def with_first_open_window(
    log: DataFrame, windows: Windows, closing_offsets: DataFrame | None = None
) -> DataFrame:
    """Add ``first_open_ms``. A record's windows that start earlier were closed when it arrived.

    Streaming callers pass ``closing_offsets`` that account for earlier micro-batches.
    """
    deadlines = window_deadlines(windows)
    if closing_offsets is None:
        closing_offsets = broadcast_if_small(
            find_closing_offsets(log, windows.hop_ms, deadlines)
        )
    num_open = len(deadlines) - F.col("missed")
    first_open = F.col("slot_ms") - (num_open - 1) * windows.hop_ms
    annotated = with_missed_deadlines(log, closing_offsets, windows.hop_ms)
    return annotated.select(*log.columns, first_open.alias("first_open_ms"))


def _is_window_open() -> Column:
    return F.col(WINDOW_START) >= F.col("first_open_ms")


def drop_late(log: DataFrame, windows: Windows) -> DataFrame:
    """Return one row per record and window, excluding windows that closed before it arrived."""
    windowed = with_windows(with_first_open_window(log, windows), windows)
    return windowed.where(_is_window_open()).drop("first_open_ms")


def aggregate_on_time(
    log: DataFrame,
    windows: Windows,
    keys: Sequence[str],
    aggregates: Mapping[str, Column],
    merge: Mapping[str, Column],
    closing_offsets: DataFrame | None = None,
) -> DataFrame:
    """Like ``aggregate_windows`` with ``merge``, but drop records that arrive after window close."""
    annotated = with_first_open_window(log, windows, closing_offsets)
    if windows.overlap:
        panes = aggregate_panes(annotated, windows, keys, aggregates, ["first_open_ms"])
        partials = panes.where(_is_window_open())
    else:
        accepted = with_windows(annotated, windows).where(_is_window_open())
        partials = accepted.groupBy(WINDOW_START, *keys).agg(*alias_columns(aggregates))
    return partials.groupBy(WINDOW_START, *keys).agg(*alias_columns(merge))


def count_accepted_and_dropped(
    log: DataFrame,
    windows: Windows,
    keys: Sequence[str],
    closing_offsets: DataFrame | None = None,
) -> DataFrame:
    """Count the ``accepted`` and ``dropped`` records per key and window."""
    annotated = with_first_open_window(log, windows, closing_offsets)
    if windows.overlap:
        counts = aggregate_panes(
            annotated, windows, keys, {"records": F.count("*")}, ["first_open_ms"]
        )
    else:
        counts = with_windows(annotated, windows).withColumn("records", F.lit(1))
    record_count = F.col("records")
    return counts.groupBy(WINDOW_START, *keys).agg(
        F.sum(F.when(_is_window_open(), record_count).otherwise(0)).alias("accepted"),
        F.sum(F.when(_is_window_open(), 0).otherwise(record_count)).alias("dropped"),
    )
