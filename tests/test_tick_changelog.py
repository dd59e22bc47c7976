"""Test the tick count changelog against a Python reference, plus its shuffles and skew handling."""

import random
from collections import Counter

import pytest
from pyspark.sql import functions as F

from tests.support import (
    T0,
    assert_rows,
    at,
    create_df,
    to_epoch_ms,
    get_executed_plan,
    window_starts,
)
from windrow.jobs.ticks import tick_count_changelog
from windrow.operators.skew import IS_HOT, flag_hot_keys
from windrow.operators.windows import Windows
from windrow.sources.schemas import TICKS


def replay_ticks(ticks, windows):
    counts, updates = Counter(), []
    for offset, partition, ts, symbol, _ in sorted(
        {tick for tick in ticks if None not in tick}
    ):
        for start in window_starts(to_epoch_ms(ts), windows):
            counts[symbol, start] += 1
            updates.append((offset, partition, symbol, start, counts[symbol, start]))
    return updates


@pytest.mark.parametrize("burst", [False, True])
@pytest.mark.parametrize("windows", [Windows(10, 10), Windows(60, 10), Windows(7, 3)])
def test_running_counts_match_reference_across_time_and_offset_ranges(
    spark, windows, burst
):
    rng, ticks = random.Random(0), []
    for n in range(3000):
        symbol = rng.choice(["A", "a", "", None])
        ts_ms = rng.randrange(-100_000, 100_000)
        if burst and n % 3:
            symbol, ts_ms = "A", rng.randrange(-80, 80)
        ticks.append(
            ((n // 2) ** 4, n % 2, at(ts_ms), symbol, rng.choice([1, 2, 3, None]))
        )
    ticks += ticks[::7]
    assert_rows(
        tick_count_changelog(create_df(spark, ticks, TICKS), windows),
        replay_ticks(ticks, windows),
    )


@pytest.mark.parametrize(
    "ticks", [[], [(0, 0, at(T0), None, 1), (1, 0, at(T0), "A", None)]]
)
def test_empty_or_incomplete_input_emits_no_updates(spark, ticks):
    assert_rows(tick_count_changelog(create_df(spark, ticks, TICKS)), [])


def test_handles_null_offset_partition_or_timestamp(spark):
    ticks = [
        (None, 0, at(5)),
        (4, None, at(5)),
        (4, 0, at(5)),
        (5, 0, None),
        (2**40, 0, None),
    ]
    ticks_df = create_df(spark, [(*tick, "A", 1) for tick in ticks], TICKS)
    with_ts = [(None, 0, "A", 0, 1), (4, None, "A", 0, 2), (4, 0, "A", 0, 3)]
    without_ts = [(5, 0, "A", None, 1), (2**40, 0, "A", None, 2)]
    previous_window = [(*update[:3], -10, update[4]) for update in with_ts]
    assert_rows(tick_count_changelog(ticks_df, Windows(10, 10)), with_ts + without_ts)
    assert_rows(
        tick_count_changelog(ticks_df, Windows(20, 10)), with_ts + previous_window
    )


@pytest.fixture
def bursty(spark):
    """Return skewed ticks, half of which share the same symbol and timestamp."""
    return spark.range(60_000).selectExpr(
        "id * 4 AS msg_offset",
        "0L AS partition_no",
        "timestamp_seconds(id % 2 * id) AS ts",
        "if(id % 2 = 0, 'hot', string(id % 100)) AS symbol",
        "1L AS tick_value",
    )


def test_windows_are_exploded_after_last_shuffle(bursty):
    window_subplan = get_executed_plan(tick_count_changelog(bursty)).partition(
        "Window ["
    )[2]
    assert "Generate explode" in window_subplan.partition("Exchange")[0]


def test_hot_key_is_distributed_across_partitions(bursty):
    by_partition = tick_count_changelog(bursty).groupBy(F.spark_partition_id())
    sizes, max_counts = zip(
        *(row[1:] for row in by_partition.agg(F.count("*"), F.max("ticks")).collect())
    )
    assert (sum(sizes), max(max_counts)) == (360_000, 30_000)
    assert max(sizes) < sum(sizes) / 8


@pytest.mark.parametrize("key", [-1, None])
def test_flags_hot_key_with_few_false_positives(spark, key):
    df = create_df(spark, [(n if n % 5 else key,) for n in range(10_000)], "key bigint")
    rows = flag_hot_keys(df, ["key"]).collect()
    assert Counter(row[IS_HOT] for row in rows if row.key == key) == {True: 2000}
    assert len(rows) == 10_000
    assert sum(row[IS_HOT] for row in rows) < 2050
