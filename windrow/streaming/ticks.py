"""Streaming tick jobs: windowed counts, latest quotes, OHLC bars and a resumable consumer."""

from collections.abc import Callable, Mapping, Sequence
from contextlib import nullcontext
from datetime import timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from windrow.functions.time import DAY, HOUR, MINUTE, SECOND, time_bucket
from windrow.jobs.consumers import OFFSET_KEY, resume_positions
from windrow.jobs.ticks import complete_ticks
from windrow.operators.changelog import latest_per_key
from windrow.operators.lateness import aggregate_on_time
from windrow.operators.ordered import ARRIVAL_ORDER
from windrow.operators.windows import (
    WINDOW_START,
    Windows,
    hopping_windows,
    window_span,
    with_windows,
)
from windrow.session import cached_batch, materialize
from windrow.sources.quarantine import is_corrupt
from windrow.sources.schemas import COMMITTED_OFFSETS
from windrow.sources.stored import AppendTable, ResultTable
from windrow.sources.tick_records import decode_ticks, encode_window_counts
from windrow.sources.topics import (
    OffsetBoundary,
    StartingOffsets,
    Topic,
    partition_bounds,
)
from windrow.streaming.runner import (
    ZERO_INTERVAL,
    Job,
    Run,
    start_foreach_batch,
    to_changelog,
)
from windrow.streaming.state import (
    EXPIRES,
    WindowCloseTracker,
    with_global_watermark,
    warn_if_partition_count_unknown,
    create_window_merge_stage,
    drop_markers,
)

# An output topic and the function that encodes results as records for it.
Output = tuple[Topic, Callable[[DataFrame], DataFrame]]

# Each window accepts late ticks until one day after its start.
LIVE_TICK_WINDOWS = hopping_windows(MINUTE, 10 * SECOND, grace=DAY - MINUTE)
LATEST_TICKS_SCHEMA = "symbol string, tick_value bigint, ts timestamp"
TICK_BARS_SCHEMA = (
    "symbol string, window_start_ms bigint, open_value bigint, high_value bigint, "
    "low_value bigint, close_value bigint, ticks bigint"
)


def start_tick_windows(
    source: Topic,
    outputs: Sequence[Output],
    run: Run,
    *,
    windows: Windows = LIVE_TICK_WINDOWS,
    where: Column | str = "true",
    aggregates: Mapping[str, Column] | None = None,
    merge: Mapping[str, Column] | None = None,
    start: StartingOffsets = "latest",
) -> Job:
    """Aggregate ticks by symbol and window, and publish each updated result immediately.

    Only ticks matching ``where`` are aggregated or advance stream time. Each result has a ``ticks``
    count plus any additional ``aggregates``. ``merge`` maps the same names to expressions that
    combine partial aggregates; these expressions are also reapplied to their own output.
    """
    if not (aggregates or {}).keys() <= (merge or {}).keys():
        raise ValueError(
            "every aggregate needs an expression that merges its partial results"
        )
    aggregates = {"ticks": F.count("*"), **(aggregates or {})}
    merge = {"ticks": F.sum("ticks"), **(merge or {})}
    warn_if_partition_count_unknown(source.partitions)
    tracker = WindowCloseTracker(source.spark, run, windows, source.partitions)
    quarantine = run.quarantine(source.spark)

    def publish(updates: DataFrame, tag: str) -> None:
        maybe_cache = cached_batch if len(outputs) > 1 else nullcontext
        with maybe_cache(drop_markers(updates)) as results:
            for topic, encode in outputs:
                topic.publish(encode(results), tag)

    merge_stage = create_window_merge_stage(run, ["symbol"], merge, publish)

    def aggregate_batch(decoded_df: DataFrame, tag: str) -> None:
        with quarantine.screened(decoded_df, ["symbol", "tick_value"], tag) as valid_df:
            ticks = valid_df.where(where)
            with tracker.closers(ticks, tag) as closing_offsets:
                partials = aggregate_on_time(
                    ticks, windows, ["symbol"], aggregates, merge, closing_offsets
                )
                merge_stage(tracker.with_marker(partials), tag)

    return start_foreach_batch(
        source.feed(run.state_dir, start).transform(decode_ticks),
        "tick_windows",
        run,
        aggregate_batch,
        stage=merge_stage,
        settings=(windows, where, aggregates, merge),
        interval=ZERO_INTERVAL,
    )


def start_count_changelog(
    ticks: DataFrame, sink: Topic, run: Run, *, windows: Windows = LIVE_TICK_WINDOWS
) -> Job:
    """Publish updated window counts, using a global watermark. Ticks may arrive out of order.

    Once the watermark passes a window's grace period, its state is evicted and late ticks are
    dropped for that window.
    """

    def publish(updates: DataFrame, tag: str) -> None:
        sink.publish(encode_window_counts(updates), tag)

    windowed = with_global_watermark(
        with_windows(complete_ticks(ticks), windows), windows
    )
    counts = windowed.groupBy(EXPIRES, WINDOW_START, "symbol").agg(
        F.count("*").alias("ticks")
    )
    return to_changelog(counts, "count_changelog", run, publish, settings=(windows,))


def latest_ticks_table(spark: SparkSession, path: str) -> ResultTable:
    """Return the table that holds the latest quote for each symbol."""
    return ResultTable(spark, path, LATEST_TICKS_SCHEMA)


def start_latest_ticks(source: Topic, table: ResultTable, run: Run) -> Job:
    """Upsert into a ``latest_ticks_table``. Nulls are tombstones; corrupt records are skipped."""

    def upsert_batch(updates: DataFrame, tag: str) -> None:
        table.upsert(updates, ["symbol"], deleted=F.col("tick_value").isNull())

    ticks = decode_ticks(source.stream()).where(~is_corrupt())
    latest = latest_per_key(ticks, ["symbol"], ["tick_value", "ts"])
    return to_changelog(latest, "latest_ticks", run, upsert_batch)


def tick_bars_table(spark: SparkSession, path: str) -> ResultTable:
    """Return the table that holds one OHLC bar per window and symbol, partitioned by hour."""
    return ResultTable(spark, path, TICK_BARS_SCHEMA, "hour_ms", window_span(HOUR))


def tick_bars(ticks: DataFrame, size: timedelta = MINUTE) -> DataFrame:
    """Compute the open, high, low and close quotes per symbol and event-time window."""
    sort_key = F.struct("ts", *ARRIVAL_ORDER, "tick_value")
    return (
        complete_ticks(ticks)
        .groupBy("symbol", time_bucket(size).alias(WINDOW_START))
        .agg(
            F.min(sort_key)["tick_value"].alias("open_value"),
            F.max("tick_value").alias("high_value"),
            F.min("tick_value").alias("low_value"),
            F.max(sort_key)["tick_value"].alias("close_value"),
            F.count("*").alias("ticks"),
        )
    )


def start_tick_bars(
    ticks: DataFrame, table: ResultTable, run: Run, *, size: timedelta = MINUTE
) -> Job:
    """Upsert into a ``tick_bars_table``. A tick updates its bar no matter how late it arrives."""

    def upsert_batch(updates: DataFrame, tag: str) -> None:
        table.upsert(updates, [WINDOW_START, "symbol"])

    return to_changelog(
        tick_bars(ticks, size), "tick_bars", run, upsert_batch, settings=(size,)
    )


def offsets_table(spark: SparkSession, path: str) -> ResultTable:
    """Return the table that holds the committed offsets of consumer groups."""
    return ResultTable(spark, path, COMMITTED_OFFSETS)


def start_tick_consumer(
    source: Topic,
    group_id: str,
    offsets: ResultTable,
    sink: AppendTable,
    run: Run,
    *,
    fallback: OffsetBoundary = "latest",
) -> Job:
    """Decode ticks into ``sink``, resuming from and committing offsets for ``group_id``."""
    consumer_cols = {"consumer_group": F.lit(group_id), "topic": F.lit(source.name)}
    offsets.finish_swap()
    committed_offsets = offsets.read().where(
        (F.col("consumer_group") == group_id) & (F.col("topic") == source.name)
    )
    # Commit the starting offsets immediately so partitions with nothing to read are recorded too.
    start_offsets = materialize(
        resume_positions(committed_offsets, source.read(), fallback)
    )
    offsets.upsert(start_offsets.withColumns(consumer_cols), OFFSET_KEY)

    def consume_batch(records: DataFrame, tag: str) -> None:
        bounds = partition_bounds(sink.read(sink.append(decode_ticks(records), tag)))
        offsets.upsert(
            bounds.withColumns({"next_offset": F.col("end_offset"), **consumer_cols}),
            OFFSET_KEY,
        )

    records = source.feed(run.state_dir, start_offsets)
    return start_foreach_batch(
        records, "tick_consumer", run, consume_batch, interval=ZERO_INTERVAL
    )
