"""Test the batch reports on small inputs with hand-computed expected results.

The user names and corrupt records are synthetic test data.
"""

import pytest

from tests.support import (
    HOUR_MS,
    LONG_MAX,
    MINUTE_MS,
    T0,
    assert_rows,
    at,
    create_df,
    frame_avro_record,
    record,
    view,
    view_record,
)
from windrow.functions.time import HOUR, MINUTE, SECOND
from windrow.jobs import (
    articles,
    consumers,
    late_data,
    page_counts,
    ticks,
    trends,
    words,
)
from windrow.operators.changelog import deduplicate_resends, to_retractions
from windrow.operators.windows import Windows, hopping_windows
from windrow.sources.page_view_records import DEFAULT_SCHEMAS, decode_page_views
from windrow.sources.quarantine import Quarantine
from windrow.sources.schemas import (
    COMMITTED_OFFSETS,
    PAGE_COUNT_CHANGES,
    PAGE_VIEWS,
    TICKS,
    TOPIC,
)

ONE_AM, TWO_AM, THREE_AM = (T0 + hours * HOUR_MS for hours in (1, 2, 3))


@pytest.fixture
def ranked(spark):
    """Return three hourly rankings, with the 02:00 window missing."""
    rankings = {
        T0: [("a", 5), ("b", 3)],
        ONE_AM: [("b", 9), ("c", 1)],
        THREE_AM: [("b", 2)],
    }
    rows = [
        (ms, "x", rank, *entry)
        for ms, pages in rankings.items()
        for rank, entry in enumerate(pages, 1)
    ]
    schema = "window_start_ms bigint, industry string, rank bigint, page string, views bigint"
    return create_df(spark, rows, schema)


def test_ranking_movers(ranked):
    assert_rows(
        trends.ranking_movers(ranked).drop("industry"),
        [
            (T0, "a", 1, None, "entered"),
            (T0, "b", 2, None, "entered"),
            (ONE_AM, "a", None, 1, "left"),
            (ONE_AM, "b", 1, 2, "stayed"),
            (ONE_AM, "c", 2, None, "entered"),
            (THREE_AM, "b", 1, None, "entered"),
        ],
    )


def test_missing_hour_breaks_ranking_streak(ranked):
    assert_rows(
        trends.ranking_streaks(ranked).drop("industry"),
        [
            ("a", T0, 1, 1, 5),
            ("b", T0, 2, 1, 12),
            ("c", ONE_AM, 1, 2, 1),
            ("b", THREE_AM, 1, 1, 2),
        ],
    )


@pytest.fixture
def updates(spark):
    """Return a ranking changelog: insert, no-op, out-of-order update, tombstone and reinsert."""
    rankings = [(10, "a\nb\n"), (50, "a\nb\n"), (30, "b\nc\n"), (60, None), (70, "c\n")]
    rows = [
        ("x", T0, 5000 * n, 0, at(ms), text) for n, (ms, text) in enumerate(rankings)
    ]
    key_schema = "industry string, window_start_ms bigint, msg_offset bigint, partition_no bigint"
    return create_df(spark, rows, f"{key_schema}, ts timestamp, top_pages string")


def test_unchanged_ranking_advances_stream_time_without_new_version(updates):
    assert_rows(
        trends.ranking_history(updates).drop("industry", "window_start_ms"),
        [
            (1, 10, 50, "a\nb\n"),
            (2, 50, 60, "b\nc\n"),
            (3, 60, 70, None),
            (4, 70, None, "c\n"),
        ],
    )


def test_ranking_churn(updates):
    assert_rows(trends.ranking_churn(updates), [("x", T0, 5, 4, 3, 1)])


@pytest.fixture
def disordered(spark):
    """Return views where page b arrives late twice, after 01:00:30 closes hour 0 of partition 0."""
    events = [(T0, "a"), (ONE_AM + 30_000, "a"), (T0 + 10_000, "b"), (T0 + 20_000, "b")]
    rows = [view(offset, *event) for offset, event in enumerate(events)]
    return create_df(spark, [*rows, view(9, T0, "c", "other", partition=1)], PAGE_VIEWS)


def test_lateness_profile(disordered):
    assert_rows(
        late_data.lateness_profile(disordered),
        [
            (T0, 0, 3, 2, HOUR_MS + 20_000, HOUR_MS + 15_000.0),
            (ONE_AM, 0, 1, 0, 0, None),
            (T0, 1, 1, 0, 0, None),
        ],
    )


def test_grace_period_must_extend_past_window_closing_record(disordered):
    sweep_df = late_data.grace_period_sweep(
        disordered, [0 * SECOND, 30 * SECOND, MINUTE]
    )
    assert_rows(sweep_df, [(0, 3, 2, 1), (30_000, 3, 2, 1), (60_000, 5, 0, 0)])


def test_late_views_correct_ranking_and_map_to_window_closing_record(disordered):
    corrections_df = late_data.late_ranking_corrections(disordered)
    assert_rows(corrections_df, [(T0, "telco", 2, "a\n", "b\na\n")])
    assert_rows(late_data.window_closers(disordered), [(0, T0, 1, ONE_AM + 30_000, 2)])


def test_compares_claimed_and_observed_lateness(spark):
    values = [
        (9, b"0,0,late"),
        (5, b"0,0,late"),
        (7, b"\xff,0,late"),
        (8, b"0,0,on time"),
    ]
    values.append((9, None))
    records_df = create_df(
        spark, [record(n, ms, None, v) for n, (ms, v) in enumerate(values)], TOPIC
    )
    assert_rows(
        late_data.check_lateness_claims(records_df),
        [
            ("late", "on time", 1, 0, 0.0),
            ("late", "late", 2, 4, 3.0),
            ("on time", "late", 1, 1, 1.0),
            ("other", "on time", 1, 0, 0.0),
        ],
    )


def test_consumer_lag_counts_records_not_offsets(spark):
    records = [record(offset, 100 - offset, None, None) for offset in (10, 20, 30)]
    records.append(record(4, 1, None, None, partition=1))
    offsets_df = create_df(
        spark, [("g", "test", 0, 20), ("g", "test", 7, 3)], COMMITTED_OFFSETS
    )
    lag_df = consumers.consumer_lag(offsets_df, create_df(spark, records, TOPIC))
    expected = [(0, 20, 31, 2, 70), (1, None, 5, 1, 1), (7, 3, None, 0, None)]
    assert_rows(lag_df.drop("consumer_group", "topic"), expected)


def test_validation_counts_errors_and_quarantines_malformed_records(spark, tmp_path):
    values = [None, b"{}", b"", frame_avro_record(9), frame_avro_record(1, b"\x7f")]
    records = [record(offset, T0, None, value) for offset, value in enumerate(values)]
    topic_df = create_df(spark, [*records, view_record(view(5, T0, "a"))], TOPIC)
    quarantine = Quarantine(spark, str(tmp_path))
    assert_rows(
        consumers.validate_records(
            decode_page_views(topic_df, DEFAULT_SCHEMAS), quarantine
        ),
        [
            (0, "null_value", None, 1, 0),
            (0, "bad_frame", None, 2, 1),
            (0, "unknown_schema", 9, 1, 3),
            (0, "bad_body", 1, 1, 4),
            (0, "ok", 1, 1, 5),
        ],
    )
    assert_rows(quarantine.table.read().select("msg_offset"), [(1,), (2,), (3,), (4,)])


def make_ticks_df(spark, *rows):
    return create_df(
        spark, [(n, 0, at(ms), *quote) for n, (ms, *quote) in enumerate(rows)], TICKS
    )


def test_tick_gaps_only_reports_intervals_over_one_minute(spark):
    ticks_df = make_ticks_df(
        spark, (120_001, "A", 1), (0, "A", 1), (60_000, "A", 1), (90_000, "A", None)
    )
    assert_rows(ticks.tick_gaps(ticks_df), [("A", 60_000, 120_001, 60_001)])


def test_tick_spikes_deviate_over_ten_percent_from_lower_median(spark):
    values = [89, 90, 100, 110, 111, LONG_MAX]
    ticks_df = make_ticks_df(
        spark, *((0, "A", value) for value in values), (MINUTE_MS, "A", 500)
    )
    spikes_df = ticks.tick_spikes(ticks_df.union(ticks_df.where("tick_value > 110")))
    expected = [(89, 100), (111, 100), (LONG_MAX, 100)]
    assert_rows(spikes_df.select("tick_value", "median_value"), expected)


def test_duplicate_ticks_increment_window_counts_once(spark):
    ticks_df = make_ticks_df(spark, (15, "A", 1), (5, "A", 1), (5, "B", 1))
    changelog_df = ticks.tick_count_changelog(ticks_df.union(ticks_df), Windows(20, 10))
    assert_rows(
        changelog_df.select("msg_offset", "window_start_ms", "ticks"),
        [(0, 0, 1), (0, 10, 1), (1, -10, 1), (1, 0, 2), (2, -10, 1), (2, 0, 1)],
    )


def test_top_symbols_break_ties_by_name(spark):
    ticks_df = make_ticks_df(
        spark, (5, "C", 1), (15, "C", 1), (5, "B", 1), (5, "A", 1), (5, None, 1)
    )
    top_symbols_df = ticks.top_symbols(ticks_df, Windows(20, 10), depth=2)
    assert_rows(
        top_symbols_df.select("window_start_ms", "rank", "symbol", "ticks"),
        [
            (-10, 1, "A", 1),
            (-10, 2, "B", 1),
            (0, 1, "C", 2),
            (0, 2, "A", 1),
            (10, 1, "C", 1),
        ],
    )


@pytest.fixture
def changes(spark):
    """Return a page count changelog with sparse offsets and every record duplicated."""
    counts = [
        ("a", 5),
        ("b", None),
        ("a", 5),
        ("a", 2),
        ("b", 1),
        ("b", None),
        ("c", 2),
        ("d", 7),
    ]
    rows = [(n**20, 0, at(0), at(T0), "x", *count) for n, count in enumerate(counts)]
    return create_df(spark, rows * 2, PAGE_COUNT_CHANGES)


def test_retractions_skip_no_op_records(changes):
    assert_rows(
        to_retractions(changes, ["page"], "view_count").drop(
            "msg_offset", "partition_no"
        ),
        [
            ("a", 5, None, "insert"),
            ("a", 2, 5, "update"),
            ("b", 1, None, "insert"),
            ("b", None, 1, "delete"),
            ("c", 2, None, "insert"),
            ("d", 7, None, "insert"),
        ],
    )


def test_latest_page_counts_are_sorted_by_views_descending(changes):
    expected = [(T0, "x", 3, [("d", 7), ("a", 2), ("c", 2)])]
    assert_rows(page_counts.collect_page_counts(changes), expected)


def test_deduplication_distinguishes_resends_from_exact_duplicates(spark):
    rows = [view(7, T0, "a"), *[view(3, T0, "a")] * 2, view(3, T0, "a", partition=1)]
    deduplicated_df = deduplicate_resends(create_df(spark, rows, PAGE_VIEWS), ["page"])
    assert_rows(deduplicated_df, [(0, "a", 3, 2, 3), (1, "a", 3, 1, 1)])


def test_vocabularies_and_top_words(spark):
    texts = [("s", "Zu zu b"), ("s", "a\tb zu"), ("s", None), (None, " ")]
    documents_df = create_df(spark, texts, "source string, text string")
    assert_rows(
        words.vocabulary(documents_df, "source"),
        [("s", 3, 6, 4, 3), (None, 1, 0, 0, 0)],
    )
    assert_rows(
        words.top_words(documents_df, "source", 2),
        [("s", 1, "zu", 3), ("s", 2, "b", 2)],
    )


@pytest.fixture
def visits(spark):
    """Return views where one reader loads page a three times and two read b in both industries."""
    rows = [view(n, T0, "a", "y", user="ann") for n in range(3)]
    later_ms = T0 + 40 * MINUTE_MS
    rows += [
        view(3, later_ms, "b", industry, user=user)
        for industry in "xy"
        for user in ("bo", "cy")
    ]
    return create_df(spark, [*rows, view(9, T0, "home", "z", flags=None)], PAGE_VIEWS)


def test_top_articles_with_totals_over_hopping_windows(visits):
    rankings_df = articles.top_articles_with_totals(
        visits, hopping_windows(HOUR, HOUR / 2), depth=1
    )
    hop_ms = 30 * MINUTE_MS
    expected = [
        (T0 - hop_ms, "y", "a\n", 3),
        (T0, "y", "a\n", 5),
        (T0 + hop_ms, "y", "b\n", 2),
    ]
    assert_rows(
        rankings_df, [*expected, (T0, "x", "b\n", 2), (T0 + hop_ms, "x", "b\n", 2)]
    )


def test_cross_industry_ranking_includes_top_industry(visits):
    expected = [(T0, 1, "b", 4, 2, "x"), (T0, 2, "a", 3, 1, "y")]
    assert_rows(articles.top_articles_all_industries(visits), expected)


def test_ranking_by_unique_readers_ignores_reloads(visits):
    expected = [
        (T0, "x", 1, "b", 2, 2),
        (T0, "y", 1, "b", 2, 2),
        (T0, "y", 2, "a", 1, 3),
    ]
    assert_rows(articles.top_articles_by_readers(visits), expected)


def test_industry_traffic(visits):
    expected = [
        (T0, "x", 2, 2, 2, 1, 1.0),
        (T0, "y", 5, 3, 5, 2, 0.6),
        (T0, "z", 1, 1, 0, 0, None),
    ]
    assert_rows(articles.industry_traffic(visits, depth=1), expected)
