"""Window statistics and quality checks on stored ticks. A valid tick has a symbol and a quote."""

from dataclasses import replace
from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from windrow.functions.time import MINUTE, SECOND, to_millis, time_bucket
from windrow.operators.joins import broadcast_if_small
from windrow.operators.ordered import (
    ARRIVAL_ORDER,
    BLOCK,
    arrival_order,
    block_totals,
    with_running_totals,
)
from windrow.operators.ranking import lower_medians, top_n_per_group
from windrow.operators.skew import IS_HOT, flag_hot_keys
from windrow.operators.windows import (
    SPAN,
    WINDOW_START,
    Windows,
    aggregate_windows,
    count_windows,
    hopping_windows,
    with_spans,
    with_windows_of_span,
)
from windrow.session import SHUFFLE_PARTITIONS

TICK_WINDOWS = hopping_windows(60 * SECOND, 10 * SECOND)
NORMAL_QUOTES = (100, 999)
SYMBOL_SPAN = ("symbol", SPAN)


def complete_ticks(ticks: DataFrame) -> DataFrame:
    """Drop rows with a null symbol or quote."""
    return ticks.where(F.col("symbol").isNotNull() & F.col("tick_value").isNotNull())


def count_ticks(ticks: DataFrame, windows: Windows = TICK_WINDOWS) -> DataFrame:
    """Count ``ticks`` per symbol and window, including late and duplicate ticks."""
    return count_windows(complete_ticks(ticks), windows, ["symbol"], "ticks")


def quote_aggregations() -> dict[str, dict[str, Column]]:
    """Return the partial ``aggregates`` for quotes and the expressions that ``merge`` them."""
    return {
        "aggregates": {
            "ticks": F.count("*"),
            "min_value": F.min("tick_value"),
            "max_value": F.max("tick_value"),
            "sum_value": F.sum("tick_value"),
        },
        "merge": {
            "ticks": F.sum("ticks"),
            "min_value": F.min("min_value"),
            "max_value": F.max("max_value"),
            "sum_value": F.sum("sum_value"),
            "mean_value": F.sum("sum_value") / F.sum("ticks"),
        },
    }


def quote_statistics(
    ticks: DataFrame,
    windows: Windows = TICK_WINDOWS,
    bounds: tuple[int, int] = NORMAL_QUOTES,
) -> DataFrame:
    """Compute count, min, max, sum and mean of quotes within ``bounds``, per symbol and window."""
    in_bounds = F.col("tick_value").between(*bounds)
    return aggregate_windows(
        complete_ticks(ticks),
        windows,
        ["symbol"],
        where=in_bounds,
        **quote_aggregations()
    )


def top_symbols(
    ticks: DataFrame, windows: Windows = TICK_WINDOWS, depth: int = 10
) -> DataFrame:
    """Return the most active symbols in each window, with their ``rank``."""
    order = [F.desc("ticks"), F.asc("symbol")]
    return top_n_per_group(count_ticks(ticks, windows), [WINDOW_START], order, depth)


def tick_count_changelog(
    ticks: DataFrame, windows: Windows = TICK_WINDOWS
) -> DataFrame:
    """Return the running count of deduplicated ticks per symbol and window, in arrival order."""
    deduplicated = (
        complete_ticks(ticks).select(*ARRIVAL_ORDER, "ts", "symbol").distinct()
    )
    order = arrival_order(ticks, [WINDOW_START, *SYMBOL_SPAN])
    sums = {"ticks": F.lit(1)}
    # Only split hot spans into blocks. A sparse span would get almost one block per tick.
    spans = flag_hot_keys(with_spans(deduplicated, windows), SYMBOL_SPAN)
    blocks = block_totals(
        with_windows_of_span(spans.where(IS_HOT), windows), order, sums=sums
    )
    ticks_with_blocks = spans.withColumn(
        BLOCK, F.when(F.col(IS_HOT), order.block)
    ).drop(IS_HOT)
    return with_running_totals(
        with_windows_of_span(_shuffle_by_span(ticks_with_blocks), windows).drop("ts"),
        replace(order, block=F.col(BLOCK)),
        sums=sums,
        blocks=blocks,
        shuffle=_shuffle_by_span,
    ).drop(SPAN)


def _shuffle_by_span(rows: DataFrame) -> DataFrame:
    """Repartition by symbol, span and block.

    Without an explicit count, Spark coalesces partitions based on their size before ticks are
    exploded into windows. Spans are more skewed than single windows, so use twice the session's
    shuffle partitions.
    """
    num_partitions = 2 * int(rows.sparkSession.conf.get(SHUFFLE_PARTITIONS))
    return rows.repartition(num_partitions, *SYMBOL_SPAN, BLOCK)


def tick_gaps(ticks: DataFrame, threshold: timedelta = MINUTE) -> DataFrame:
    """Find event-time gaps longer than ``threshold`` between consecutive ticks of a symbol."""
    # Such a gap cannot fit in a threshold-sized bucket, so only each bucket's min and max matter.
    event_ms = F.unix_millis("ts")
    buckets = (
        complete_ticks(ticks)
        .groupBy("symbol", time_bucket(threshold))
        .agg(F.min(event_ms).alias("to_ms"), F.max(event_ms).alias("last_ms"))
    )
    from_ms = F.lag("last_ms").over(Window.partitionBy("symbol").orderBy("to_ms"))
    return (
        buckets.select("symbol", from_ms.alias("from_ms"), "to_ms")
        .withColumn("gap_ms", F.col("to_ms") - F.col("from_ms"))
        .where(F.col("gap_ms") > to_millis(threshold))
    )


def tick_spikes(
    ticks: DataFrame, span: timedelta = MINUTE, percent: int = 10
) -> DataFrame:
    """Find ticks that deviate by more than ``percent`` from their symbol's median for the span."""
    group_cols = [WINDOW_START, "symbol"]
    bucketed = complete_ticks(ticks).select(
        "partition_no",
        "msg_offset",
        time_bucket(span).alias(WINDOW_START),
        "symbol",
        "tick_value",
    )
    medians = broadcast_if_small(
        lower_medians(bucketed.distinct(), group_cols, "tick_value")
    )
    # Cast to decimal because the difference between two 64-bit quotes can overflow a long.
    value, median = (
        F.col(name).cast("decimal(20,0)") for name in ("tick_value", "median")
    )
    return (
        bucketed.join(medians, group_cols)
        .where(F.abs(value - median) * 100 > F.abs(median) * percent)
        .select("partition_no", "msg_offset", "symbol", "tick_value", "median")
        .withColumnRenamed("median", "median_value")
        .distinct()
    )
