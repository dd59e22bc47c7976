"""Reports on late-arriving data: delays, causes and impact on results."""

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from windrow.functions.time import DAY, HOUR, MINUTE, SECOND, to_millis
from windrow.jobs.articles import (
    DEFAULT_TOP_N,
    GROUP,
    HOURLY,
    filter_articles,
    format_rankings,
)
from windrow.operators.joins import broadcast_if_small
from windrow.operators.lateness import (
    POSITION,
    audit_lateness,
    find_closing_offsets,
    count_accepted_and_dropped,
    window_deadlines,
    with_missed_deadlines,
)
from windrow.operators.windows import (
    WINDOW_START,
    Windows,
    aggregate_windows,
    tumbling_windows,
)
from windrow.session import materialize

GRACE_PERIODS = (0 * SECOND, 10 * SECOND, MINUTE, 10 * MINUTE, HOUR, 6 * HOUR, DAY)
# Matches the lateness label that producers of timed events write after the second comma.
LATENESS_CLAIM_PATTERN = r"\A[^,]*,[^,]*,(on time|late)\z"


def lateness_profile(records: DataFrame, interval: timedelta = MINUTE) -> DataFrame:
    """Summarize late record counts and delays per partition and event-time ``interval``."""
    delay = F.col("delay_ms")
    aggregations = {
        "records": F.count("*"),
        "late_records": F.count_if(delay > 0),
        "max_delay_ms": F.max(delay),
        "mean_delay_ms": F.avg(F.when(delay > 0, delay)),
    }
    return aggregate_windows(
        audit_lateness(records),
        tumbling_windows(interval),
        ["partition_no"],
        aggregations,
    )


def check_lateness_claims(records: DataFrame) -> DataFrame:
    """Compare the lateness producers ``claimed`` with that ``observed`` from arrival order."""
    # Latin-1 maps every byte to a character, so invalid UTF-8 before the label cannot hide it.
    label = F.regexp_extract(
        F.decode("msg_value", "ISO-8859-1"), LATENESS_CLAIM_PATTERN, 1
    )
    claimed = F.coalesce(F.nullif(label, F.lit("")), F.lit("other"))
    claims = records.select(*POSITION, "ts", claimed.alias("claimed"))
    return (
        audit_lateness(claims)
        .groupBy("claimed", F.col("label").alias("observed"))
        .agg(
            F.count("*").alias("records"),
            F.max("delay_ms").alias("max_delay_ms"),
            F.avg("delay_ms").alias("mean_delay_ms"),
        )
    )


def grace_period_sweep(
    views: DataFrame,
    grace_periods: Sequence[timedelta] = GRACE_PERIODS,
    window_size: timedelta = HOUR,
) -> DataFrame:
    """Count ``kept`` and ``dropped`` article views and affected rankings for each grace period."""
    size_ms = to_millis(window_size)
    grace_periods_ms = sorted({to_millis(grace) for grace in grace_periods})
    articles = filter_articles(views)
    closing_offsets = find_closing_offsets(
        articles, size_ms, [size_ms + grace for grace in grace_periods_ms]
    )
    annotated_views = with_missed_deadlines(
        articles, broadcast_if_small(closing_offsets), size_ms
    )

    # A view that missed n deadlines is dropped under the n shortest grace periods.
    dropped_count_cols = [f"lost_{index}" for index in range(len(grace_periods_ms))]
    group_counts = annotated_views.groupBy("slot_ms", "industry").agg(
        F.count("*").alias("views"),
        *(
            F.count_if(F.col("missed") > index).alias(name)
            for index, name in enumerate(dropped_count_cols)
        ),
    )
    outcomes = [
        F.struct(
            F.lit(grace).cast("long").alias("grace_ms"),
            F.zeroifnull(F.sum(F.col("views") - F.col(name))).alias("kept"),
            F.zeroifnull(F.sum(name)).alias("dropped"),
            F.count_if(F.col(name) > 0).alias("groups_hit"),
        )
        for grace, name in zip(grace_periods_ms, dropped_count_cols)
    ]
    return group_counts.agg(F.array(*outcomes).alias("outcomes")).select(
        F.inline("outcomes")
    )


def late_ranking_corrections(
    views: DataFrame, windows: Windows = HOURLY, depth: int = DEFAULT_TOP_N
) -> DataFrame:
    """Return ``live_pages`` and ``corrected_pages`` for rankings that late views would change."""
    counts = materialize(
        count_accepted_and_dropped(
            filter_articles(views), windows, ["industry", "page"]
        )
    )
    accepted = F.col("accepted")
    dropped = F.col("dropped")
    dropped_counts = (
        counts.where(dropped > 0).groupBy(GROUP).agg(F.sum(dropped).alias("dropped"))
    )
    live = format_rankings(
        counts.where(accepted > 0).withColumn("views", accepted), depth
    )
    corrected = format_rankings(counts.withColumn("views", accepted + dropped), depth)
    return (
        dropped_counts.join(
            live.withColumnRenamed("top_pages", "live_pages"), GROUP, "left"
        )
        .join(corrected.withColumnRenamed("top_pages", "corrected_pages"), GROUP)
        .where(~F.col("live_pages").eqNullSafe(F.col("corrected_pages")))
    )


def window_closers(records: DataFrame, windows: Windows = HOURLY) -> DataFrame:
    """Find the record that closed each window with ``dropped`` records, per partition."""
    if windows.overlap:
        raise ValueError("closers are reported for tumbling windows")
    closing_offsets = broadcast_if_small(
        find_closing_offsets(records, windows.hop_ms, window_deadlines(windows))
    )
    dropped_counts = (
        with_missed_deadlines(records, closing_offsets, windows.hop_ms)
        .where(F.col("missed") > 0)
        .groupBy("partition_no", "slot_ms", F.get("closers", 0).alias("msg_offset"))
        .agg(F.count("*").alias("dropped"))
    )
    closing_records = records.select(*POSITION, "ts").join(
        broadcast_if_small(dropped_counts), POSITION
    )
    return closing_records.select(
        "partition_no",
        F.col("slot_ms").alias(WINDOW_START),
        F.col("msg_offset").alias("closer_offset"),
        F.unix_millis("ts").alias("closer_ms"),
        "dropped",
    ).distinct()
