"""Window state in Spark's state store, evicted based on the stream times of all partitions.

A watermark is global and advances only between micro-batches, so using it to detect late records
makes results depend on batch boundaries. Instead, the upstream query filters each batch with the
batch operators and sends the next stage only partial aggregates of the on-time records. It also
sends one *marker*, a row with no window that indicates which windows every partition has closed.
Only markers advance that stage's watermark, so it evicts state but never drops a record.
"""

import json
import logging
from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from contextlib import contextmanager

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from windrow.operators.joins import MAX_BROADCAST_BYTES
from windrow.operators.lateness import POSITION, find_closing_offsets, window_deadlines
from windrow.operators.windows import WINDOW_START, Windows, alias_columns
from windrow.session import cached
from windrow.sources.tables import create_small_table
from windrow.streaming.runner import BatchHandler, BatchStateStore, Run, Stage

BEFORE_ALL = -(2**63)
# State is evicted once the watermark reaches the timestamp in this column.
EXPIRES = "expires"
# In the year 2255, just below the pandas timestamp limit. Later windows are never evicted.
LAST_EXPIRY_MS = 9 * 10**12
# A watermark delay longer than the time from the epoch to any timestamp.
NEVER = "106751991 days"

logger = logging.getLogger(__name__)


class PartitionStreamTimes:
    """Tracks each partition's stream time (maximum event time seen) across micro-batches."""

    def __init__(self, spark: SparkSession, run: Run):
        self._notes = BatchStateStore(spark, run, "clocks")

    def before(self, tag: str) -> dict[int, int]:
        """Return each partition's stream time at the start of this batch, in milliseconds."""
        return dict(self._notes.before(tag) or ())

    def with_history(self, df: DataFrame, tag: str) -> DataFrame:
        """Add each partition's previous stream time as a record at offset ``BEFORE_ALL``."""
        times_df = create_small_table(
            df.sparkSession, self.before(tag).items(), "number bigint, ms bigint"
        )
        seed_records = times_df.selectExpr(
            "number AS partition_no",
            f"{BEFORE_ALL}L AS msg_offset",
            "timestamp_millis(ms) AS ts",
        )
        return df.unionByName(seed_records, allowMissingColumns=True)

    def advance(
        self, stream_times: Iterable[Sequence[int]], tag: str
    ) -> dict[int, int]:
        """Save this batch's (partition, stream time) pairs and return the stored mapping."""
        return dict(self._notes.settle(tag, sorted(stream_times)))


class WindowCloseTracker:
    """Tracks window-closing offsets per partition, and the windows closed in all ``partitions``.

    Without a partition count, no window is known to be closed everywhere, so none is ever evicted.
    """

    def __init__(
        self, spark: SparkSession, run: Run, windows: Windows, partitions: int | None
    ):
        self.clocks = PartitionStreamTimes(spark, run)
        self._windows = windows
        self._partitions = partitions
        self._open_before = self._open_after = BEFORE_ALL

    @contextmanager
    def closers(self, df: DataFrame, tag: str) -> Iterator[DataFrame]:
        """Advance the stream times and yield the batch's closing offsets, cached until exit."""
        deadlines = window_deadlines(self._windows)
        history = self.clocks.with_history(df.select(*POSITION, "ts"), tag)
        with cached(
            find_closing_offsets(history, self._windows.hop_ms, deadlines)
        ) as offsets:
            stream_time = F.unix_millis(F.max("final_clock"))
            stats = (
                offsets.groupBy("partition_no").agg(stream_time, F.count("*")).collect()
            )
            updated_times = self.clocks.advance((row[:2] for row in stats), tag)
            self._open_before = self._open_from(self.clocks.before(tag))
            self._open_after = self._open_from(updated_times)
            estimated_bytes = (
                sum(row_count for *_, row_count in stats) * 8 * (len(deadlines) + 8)
            )
            yield (
                F.broadcast(offsets)
                if estimated_bytes <= MAX_BROADCAST_BYTES
                else offsets
            )

    def with_marker(self, partials: DataFrame) -> DataFrame:
        """Add expiry times and the batch's marker row. Rows in evicted windows fail the job."""
        start = F.col(WINDOW_START)
        error_msg = f"a record's window was released; are there over {self._partitions} partitions?"
        valid_start = F.when(start >= self._open_before, start).otherwise(
            F.raise_error(error_msg)
        )
        rows = with_expiry(partials.withColumn(WINDOW_START, valid_start))
        watermark_ms = min(max(self._open_after, 1), LAST_EXPIRY_MS) - 1
        watermark = F.timestamp_millis(F.lit(watermark_ms)).alias(EXPIRES)
        marker = partials.sparkSession.range(0, 1, 1, 1).select(watermark)
        return rows.unionByName(marker, allowMissingColumns=True)

    def _open_from(self, stream_times: dict[int, int]) -> int:
        if not self._partitions or len(stream_times) < self._partitions:
            return BEFORE_ALL
        # Partitions beyond the declared count may lag, but evicted windows must not reopen.
        return self._windows.first_open(
            sorted(stream_times.values())[-self._partitions]
        )


def warn_if_partition_count_unknown(partitions: int | None) -> None:
    """Warn that window state will never be evicted if the partition count is unknown."""
    if partitions is None:
        logger.warning(
            "no window is released, because the source does not say ?partitions=N"
        )


def with_expiry(rows: DataFrame) -> DataFrame:
    """Add ``EXPIRES``. The watermark starts at the epoch; older windows expire once it advances."""
    expiry_ms = F.least(F.greatest(WINDOW_START, F.lit(1)), F.lit(LAST_EXPIRY_MS))
    return rows.withColumn(EXPIRES, F.timestamp_millis(expiry_ms))


def with_global_watermark(rows: DataFrame, windows: Windows) -> DataFrame:
    """Add a watermark that closes a window once a later one starts after its grace period."""
    delay = f"{windows.size_ms + windows.grace_ms} milliseconds"
    return with_expiry(rows).withWatermark(EXPIRES, delay)


def released_by_markers(rows: DataFrame) -> DataFrame:
    """Watermark a stage's input so that only marker rows advance the watermark."""
    is_marker = F.col(WINDOW_START).isNull()
    markers = rows.where(is_marker).withWatermark(EXPIRES, "0 seconds")
    return markers.union(rows.where(~is_marker).withWatermark(EXPIRES, NEVER))


def drop_markers(rows: DataFrame) -> DataFrame:
    """Drop marker rows and the ``EXPIRES`` column."""
    return rows.where(F.col(WINDOW_START).isNotNull()).drop(EXPIRES)


def create_window_merge_stage(
    run: Run,
    keys: Sequence[str],
    merge: Mapping[str, Column],
    handler: BatchHandler,
    *,
    stage: Stage | None = None,
    when_closed: bool = False,
) -> Stage:
    """Create a stage that merges partial aggregates by window and key, including marker rows."""

    def merge_partials(partials: DataFrame) -> DataFrame:
        grouped = released_by_markers(partials).groupBy(EXPIRES, WINDOW_START, *keys)
        return grouped.agg(*alias_columns(merge))

    return Stage(
        run, "totals", merge_partials, handler, stage=stage, when_closed=when_closed
    )


def update_state_by_key(
    rows: DataFrame,
    keys: Sequence[str],
    payload: Column,
    update_fn: Callable[[object, object], tuple[object, list[dict]]],
    fields: str,
) -> DataFrame:
    """Maintain a small state value per key, for logic that built-in aggregates cannot express.

    ``update_fn`` takes the current state (initially ``None``) and one row's ``payload``. It returns
    the new state and zero or more output rows with the schema ``fields``. It must be a closure so
    that executors need not import it. If ``EXPIRES`` is in ``keys``, the watermark evicts the state.
    """
    has_expiry = EXPIRES in keys

    def update_group(
        key: tuple, batches: Iterator[pd.DataFrame], state: GroupState
    ) -> list[pd.DataFrame]:
        key_fields = json.loads(key[0])
        records = [row for batch in batches for row in batch.values]
        if state.hasTimedOut:
            state.remove()
        # Marker rows have no key fields.
        if state.hasTimedOut or not key_fields:
            return []
        value = json.loads(state.get[0]) if state.exists else None
        results = []
        for _, payload_json, *expiry in records:
            value, outputs = update_fn(value, json.loads(payload_json))
            results += (json.dumps(key_fields | output) for output in outputs)
        state.update((json.dumps(value),))
        if has_expiry:
            # A timeout fires after the watermark passes it; aggregates expire when it is reached.
            state.setTimeoutTimestamp(
                max(expiry[0] - 1, state.getCurrentWatermarkMs(), 1)
            )
        return [pd.DataFrame({"result": results})] if results else []

    # Serialize to JSON to preserve nulls and 64-bit integer precision, which pandas would lose.
    key_schema = rows.select([key for key in keys if key != EXPIRES]).schema
    serialized = rows.select(
        F.to_json(F.struct(*key_schema.names)).alias("key"),
        F.to_json(payload, {"ignoreNullFields": "false"}).alias("news"),
        *([F.unix_millis(EXPIRES).alias("expires_ms"), EXPIRES] if has_expiry else []),
    )
    timeout = (
        GroupStateTimeout.EventTimeTimeout
        if has_expiry
        else GroupStateTimeout.NoTimeout
    )
    results = serialized.groupBy("key").applyInPandasWithState(
        update_group, "result string", "value string", "update", timeout
    )
    return results.select(
        F.inline(F.array(F.from_json("result", f"{key_schema.toDDL()}, {fields}")))
    )
