"""Tumbling and hopping event-time windows, and windowed aggregations."""

import math
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from windrow.functions.time import floor_to, to_millis

WINDOW_START = "window_start_ms"
SPAN = "_span"
# Approximate row limit per task after exploding panes into windows. The rows are merged in memory.
WINDOW_ROWS_PER_TASK = 1_000_000
# Windows per span. Short spans balance tasks, while long ones duplicate fewer rows in the shuffle.
SPAN_LENGTH = 4


@dataclass(frozen=True)
class Windows:
    """Half-open windows that start at every multiple of the hop since the epoch.

    Operators that drop late records close a window ``grace_ms`` after its end.
    """

    size_ms: int
    hop_ms: int
    grace_ms: int = 0

    def __post_init__(self):
        if not 0 < self.hop_ms <= self.size_ms:
            raise ValueError("the hop must be positive and no longer than the window")
        if self.grace_ms < 0:
            raise ValueError("the grace period cannot be negative")

    @property
    def overlap(self) -> bool:
        """Whether a timestamp can belong to more than one window."""
        return self.hop_ms < self.size_ms

    @property
    def pane_ms(self) -> int:
        """The pane size: the largest fixed interval that is never split by a window boundary."""
        return math.gcd(self.size_ms, self.hop_ms)

    def starts(self, event_ms: Column) -> Column:
        """Return the start of each window containing ``event_ms``, as one row per window."""
        last_start = floor_to(event_ms, self.hop_ms)
        if not self.overlap:
            return last_start
        first_start = floor_to(event_ms - self.size_ms, self.hop_ms) + self.hop_ms
        return F.explode(
            F.sequence(first_start, last_start, F.lit(self.hop_ms).cast("long"))
        )

    def first_open(self, stream_time_ms: int) -> int:
        """Return the start of the oldest window still open at ``stream_time_ms``."""
        return (
            (stream_time_ms - self.size_ms - self.grace_ms) // self.hop_ms + 1
        ) * self.hop_ms


def tumbling_windows(size: timedelta, grace: timedelta = timedelta(0)) -> Windows:
    """Create consecutive, non-overlapping windows."""
    return hopping_windows(size, size, grace)


def hopping_windows(
    size: timedelta, hop: timedelta, grace: timedelta = timedelta(0)
) -> Windows:
    """Create windows of length ``size`` that start every ``hop``."""
    return Windows(to_millis(size), to_millis(hop), to_millis(grace))


def with_windows(df: DataFrame, windows: Windows) -> DataFrame:
    """Add ``WINDOW_START``, repeating each row for every window that contains its ``ts``."""
    return df.withColumn(WINDOW_START, windows.starts(F.unix_millis("ts")))


def window_span(span: timedelta) -> Column:
    """Truncate a row's window start to a longer ``span``, such as a day."""
    return floor_to(F.col(WINDOW_START), to_millis(span))


def with_spans(df: DataFrame, windows: Windows) -> DataFrame:
    """Add ``SPAN``, repeating each row for every time span in which one of its windows starts.

    Shuffling by span co-locates all rows of a window without shuffling a copy for each window.
    """
    span_ms = SPAN_LENGTH * windows.size_ms
    span_windows = Windows(span_ms + windows.size_ms - windows.pane_ms, span_ms)
    return df.withColumn(SPAN, span_windows.starts(F.unix_millis("ts")))


def with_windows_of_span(df: DataFrame, windows: Windows) -> DataFrame:
    """Apply ``with_windows`` to rows from ``with_spans``, keeping windows that start in the span."""
    span_start = floor_to(F.col(WINDOW_START), SPAN_LENGTH * windows.size_ms)
    return with_windows(df, windows).where(span_start.eqNullSafe(F.col(SPAN)))


def aggregate_panes(
    df: DataFrame,
    windows: Windows,
    keys: Sequence[str],
    aggregates: Mapping[str, Column],
    extra_keys: Sequence[str] = (),
) -> DataFrame:
    """Aggregate per key and pane, then repeat each result for every window containing its pane.

    With ``keys``, ``df`` is eagerly scanned once to estimate the number of panes, and grouping the
    result by window and ``keys`` needs no further shuffle.
    """
    pane = floor_to(F.unix_millis("ts"), windows.pane_ms)
    panes = df.groupBy(pane.alias("pane_ms"), *keys, *extra_keys).agg(
        *alias_columns(aggregates)
    )
    # Even hot keys are now reduced to their panes, so shuffle before exploding into windows.
    if keys:
        num_panes = df.agg(
            F.approx_count_distinct(F.xxhash64(pane, *keys, *extra_keys))
        ).first()[0]
        panes = _repartition_panes(
            panes, keys, num_panes * windows.size_ms // windows.hop_ms
        )
    return panes.withColumn(WINDOW_START, windows.starts(F.col("pane_ms"))).drop(
        "pane_ms"
    )


def _repartition_panes(
    panes: DataFrame, keys: Sequence[str], num_window_rows: int
) -> DataFrame:
    """Repartition panes by key, with enough partitions for the ``num_window_rows`` they expand to.

    By default, Spark sizes partitions by the shuffled panes, regardless of window overlap.
    """
    if num_window_rows <= WINDOW_ROWS_PER_TASK:
        return panes.repartition(*keys)
    parallelism = panes.sparkSession.sparkContext.defaultParallelism
    num_partitions = max(math.ceil(num_window_rows / WINDOW_ROWS_PER_TASK), parallelism)
    # Range partitioning gives each task few values of the first key, so a top-N within that key can
    # still drop most rows before its shuffle. Hashing would scatter every group across all tasks.
    return panes.repartitionByRange(num_partitions, *keys)


def aggregate_windows(
    df: DataFrame,
    windows: Windows,
    keys: Sequence[str],
    aggregates: Mapping[str, Column],
    *,
    where: Column | None = None,
    merge: Mapping[str, Column] | None = None,
) -> DataFrame:
    """Filter ``df``, then compute ``aggregates`` per key and window. Late rows are included.

    With ``merge``, ``aggregates`` are computed per pane and ``merge`` combines the panes of each
    window. Each row is then processed once, regardless of window overlap.
    """
    filtered = df if where is None else df.where(where)
    if merge is None:
        return (
            with_windows(filtered, windows)
            .groupBy(WINDOW_START, *keys)
            .agg(*alias_columns(aggregates))
        )
    panes = aggregate_panes(filtered, windows, keys, aggregates)
    return panes.groupBy(WINDOW_START, *keys).agg(*alias_columns(merge))


def count_windows(
    df: DataFrame, windows: Windows, keys: Sequence[str], output_col: str
) -> DataFrame:
    """Count rows per key and window, storing the result in ``output_col``."""
    merge = {output_col: F.sum(output_col)} if windows.overlap else None
    return aggregate_windows(df, windows, keys, {output_col: F.count("*")}, merge=merge)


def alias_columns(columns: Mapping[str, Column]) -> list[Column]:
    """Alias each column with its key in the mapping."""
    return [column.alias(name) for name, column in columns.items()]
