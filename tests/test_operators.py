"""Test windowing, ranking and ordered scans against Python reference implementations."""

import random
from collections import Counter, defaultdict
from itertools import accumulate
from statistics import median_low

import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tests.support import (
    LONG_MAX,
    LONG_MIN,
    T0,
    assert_rows,
    at,
    create_df,
    get_executed_plan,
    window_starts,
)
from windrow.jobs.ticks import count_ticks
from windrow.operators import joins
from windrow.operators.ordered import arrival_order, with_previous, with_running_totals
from windrow.operators.ranking import lower_medians, rank_all, top_n_per_group
from windrow.operators.windows import Windows, aggregate_windows, count_windows
from windrow.sources.schemas import TICKS

LOG = "key string, msg_offset bigint, partition_no bigint, value bigint"
keyed_logs = st.lists(
    st.tuples(
        st.sampled_from("aab"),
        st.one_of(st.integers(0, 2**bits) for bits in (13, 18, 31, 49)),
        st.integers(0, 2),
        st.integers(-9, 9),
    ),
    min_size=40,
    unique_by=lambda row: row[1:3],
)


def group_by_key(rows):
    groups = defaultdict(list)
    for row in sorted(rows):
        groups[row[0]].append(row)
    return groups.values()


@pytest.fixture
def scattered(spark):
    """Return a session with AQE coalescing disabled, so small shuffle partitions stay separate."""
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    return session


def test_each_tick_is_counted_in_six_windows(spark):
    ticks = [(n, 0, at(T0 + 200 + 1000 * n), "AB"[n % 2], 100 + n) for n in range(120)]
    counts = [5, 10, 15, 20, 25, *[30] * 7, 25, 20, 15, 10, 5]
    expected = [
        (T0 + 10_000 * (n - 5), s, count)
        for n, count in enumerate(counts)
        for s in "AB"
    ]
    assert_rows(count_ticks(create_df(spark, ticks, TICKS)), expected)


@pytest.mark.parametrize(
    "windows", [Windows(10, 10), Windows(12, 4), Windows(10, 4), Windows(7, 3)]
)
def test_pane_based_counts_match_row_based_counts(spark, windows):
    timestamps_ms = [ms for ms in range(-25, 25) if ms % 7]
    df = create_df(spark, [(at(ms),) for ms in timestamps_ms], "ts timestamp")
    expected = Counter(
        start for ms in timestamps_ms for start in window_starts(ms, windows)
    ).items()
    assert_rows(count_windows(df, windows, [], "n"), expected)
    assert_rows(aggregate_windows(df, windows, [], {"n": F.count("*")}), expected)


def test_aggregate_windows_supports_custom_filter_and_aggregate(spark):
    df = create_df(
        spark,
        [(at(ms), "k", ms % 4) for ms in range(8)],
        "ts timestamp, k string, v int",
    )
    result_df = aggregate_windows(
        df, Windows(4, 2), ["k"], {"kinds": F.count_distinct("v")}, where=F.col("v") > 0
    )
    assert_rows(
        result_df, [(-2, "k", 1), (0, "k", 3), (2, "k", 3), (4, "k", 3), (6, "k", 2)]
    )


@pytest.mark.parametrize("lengths", [(0, 0, 0), (5, 6, 0), (5, 5, -1)])
def test_rejects_invalid_window_durations(lengths):
    with pytest.raises(ValueError):
        Windows(*lengths)


@given(keyed_logs)
def test_previous_rows_are_found_across_blocks(spark, rows):
    log_df = create_df(spark, rows, LOG)
    result_df = with_previous(log_df, arrival_order(log_df, ["key"]), ["value"])
    expected = [
        (*row, previous and previous[3:])
        for group in group_by_key(rows)
        for previous, row in zip([None, *group], group)
    ]
    assert_rows(result_df, expected)


@given(keyed_logs)
def test_running_totals_carry_across_blocks(spark, rows):
    log_df = create_df(spark, rows, LOG)
    value_col = F.col("value")
    order = arrival_order(log_df, ["key"])
    result_df = with_running_totals(
        log_df, order, sums={"sum": value_col}, maxima={"max": value_col}
    )
    expected = []
    for group in group_by_key(rows):
        values = [row[3] for row in group]
        totals = zip(accumulate(values), accumulate(values, max))
        expected += [(*row, *total) for row, total in zip(group, totals)]
    assert_rows(result_df, expected)


@pytest.fixture(scope="module")
def scores():
    choose = random.Random(0).choice
    rows = [
        (choose("aaab"), choose([1, 1, 1, 2, 2**40, LONG_MAX]), n) for n in range(2000)
    ]
    groups = [
        sorted(group, key=lambda row: (-row[1], row[2])) for group in group_by_key(rows)
    ]
    return rows, [(*row, rank) for group in groups for rank, row in enumerate(group, 1)]


@pytest.mark.parametrize("n", [1, 100, 1200])
def test_top_n_matches_prefix_of_full_ranking(scattered, scores, n):
    rows, ranked_rows = scores
    df = create_df(scattered, rows, "key string, score bigint, id int")
    result_df = top_n_per_group(df, ["key"], [F.desc("score"), "id"], n)
    assert_rows(result_df, [row for row in ranked_rows if row[-1] <= n])


def test_skewed_group_is_ranked_across_partitions(scattered, scores):
    rows, ranked_rows = scores
    df = create_df(scattered, rows, "key string, score bigint, id int")
    assert_rows(rank_all(df, ["key"], [F.desc("score"), "id"]), ranked_rows)


def test_medians_are_exact(scattered):
    rng = random.Random(0)
    groups = {
        "one": [7],
        "even": [1, 2, 3, 4],
        "extreme": [LONG_MIN, LONG_MAX, LONG_MAX - 1],
        "hot": [rng.randrange(500) for _ in range(2000)],
    }
    rows = [(key, value) for key, values in groups.items() for value in [*values, None]]
    result_df = lower_medians(
        create_df(scattered, rows, "key string, value bigint"), ["key"], "value"
    )
    assert_rows(
        result_df, [(key, median_low(values)) for key, values in groups.items()]
    )


def test_broadcast_join_respects_size_threshold(spark, monkeypatch):
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    monkeypatch.setattr(joins, "MAX_BROADCAST_BYTES", 1000)
    for num_rows, expect_broadcast in ((10, True), (1000, False)):
        joined_df = session.range(2000).join(
            joins.broadcast_if_small(session.range(num_rows)), "id"
        )
        assert ("BroadcastHashJoin" in get_executed_plan(joined_df)) == expect_broadcast
        assert joined_df.count() == num_rows
