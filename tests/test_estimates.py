"""Test queries with no exact SQL reference against error bounds and simple baselines."""

import random
import re
from collections import Counter, defaultdict

import numpy as np
import pytest

from tests.awkward_tables import generate_edge_case_tables, write_tables
from tests.support import (
    DAY_MS,
    HOUR_MS,
    LONG_MAX,
    T0,
    assert_rows,
    connect_duckdb,
    create_df,
    get_executed_plan,
    view,
)
from windrow.functions.time import HOUR
from windrow.jobs import forecasts, sketches
from windrow.jobs.articles import HOURLY
from windrow.jobs.page_counts import PAGE_COUNTS
from windrow.jobs.page_flow import count_page_transitions
from windrow.operators import graph
from windrow.plans import article_streams, articles_sql, estimates
from windrow.plans import shared_sql as sql
from windrow.session import SHUFFLE_PARTITIONS, with_settings
from windrow.sources.schemas import PAGE_VIEWS

ARTICLES = f"WITH {sql.articles()}, {sql.rankings(depth=10)}"


@pytest.fixture(scope="module", params=["ordinary", "awkward"])
def tables(request, data_dir, tmp_path_factory):
    if request.param == "ordinary":
        return data_dir
    return write_tables(tmp_path_factory.mktemp("awkward"), generate_edge_case_tables())


def fetch(tables_dir, query):
    return connect_duckdb(tables_dir).execute(query).fetchall()


def assert_near(estimate, expected):
    assert abs(estimate - expected) <= max(2, 0.05 * expected)


def solve_pagerank(estimated_quantiles, values, probabilities, relative_error):
    values = sorted(values)
    tolerance = relative_error * len(values) + 1
    assert list(estimated_quantiles) == sorted(estimated_quantiles)
    for estimate, p in zip(estimated_quantiles, probabilities, strict=True):
        assert estimate in [
            v for n, v in enumerate(values, 1) if abs(n - p * len(values)) <= tolerance
        ]


def assert_top_pages(rows, exact_counts, top_n, relative_error):
    tolerance = relative_error * exact_counts.total()
    assert [row.rank for row in rows] == list(
        range(1, min(top_n, len(exact_counts)) + 1)
    )
    assert rows == sorted(rows, key=lambda row: (-row.views, row.page.encode()))
    assert all(
        row.page in exact_counts
        and abs(row.views - exact_counts[row.page]) <= tolerance
        for row in rows
    )
    unranked_pages = exact_counts.keys() - {row.page for row in rows}
    assert len(unranked_pages) == len(exact_counts) - len(rows)
    assert all(
        exact_counts[page] <= rows[-1].views + tolerance for page in unranked_pages
    )


def test_approx_daily_top_articles_within_error_bound(spark, tables):
    expected = defaultdict(Counter)
    actual = defaultdict(list)
    views = fetch(
        tables, f"{ARTICLES} SELECT {sql.DAY_MS}, industry, page FROM articles"
    )
    for *group, page in views:
        expected[tuple(group)][page] += 1
    for row in estimates.approx_top_articles(spark, tables).sort("rank").collect():
        actual[row[:2]].append(row)
    assert actual.keys() == expected.keys()
    for group, rows in actual.items():
        assert_top_pages(rows, expected[group], 100, 0.001)


def test_approx_top_articles_when_cardinality_exceeds_sketch_capacity(spark):
    rng = random.Random(0)
    pages_by_industry = {
        "steep": [f"p{int(2 ** rng.uniform(0, 22))}" for _ in range(120_000)],
        "flat": [f"p{i}" for i in range(40_000)],
        "one hot page": ["a"] * 20_000 + [f"p{i}" for i in range(40_000)],
    }
    assert (
        min(len(set(pages)) for pages in pages_by_industry.values())
        > 3 * sketches.TRACKED_PAGES
    )
    views = [
        view(0, T0, page, industry)
        for industry, pages in pages_by_industry.items()
        for page in pages
    ]
    ranked_df = sketches.approx_top_articles(
        create_df(spark, views, PAGE_VIEWS), HOURLY
    )
    # The only per-page count runs on the few pages that remain after the window group limit.
    plan = get_executed_plan(ranked_df)
    assert (
        plan.count("partial_count") == 1
        and "dense_rank" in plan.partition("partial_count")[2]
    )
    rows = ranked_df.sort("rank").collect()
    for industry, pages in pages_by_industry.items():
        assert_top_pages(
            [r for r in rows if r.industry == industry], Counter(pages), 100, 0.001
        )


def test_approx_unique_readers_within_error_bound(spark, tables):
    select_list = f"{sql.DAY_MS}, industry, count(*), count(DISTINCT user_name)"
    expected = sorted(
        fetch(tables, f"{ARTICLES} SELECT {select_list} FROM articles GROUP BY ALL")
    )
    actual = sorted(estimates.approx_unique_readers(spark, tables).collect())
    assert [row[:3] for row in actual] == [row[:3] for row in expected]
    for row, expected_row in zip(actual, expected):
        assert_near(row.readers, expected_row[3])


def test_empty_user_name_counts_as_one_reader_across_hours(spark):
    views_df = create_df(
        spark, [view(n, T0 + n * HOUR_MS, "a", user="") for n in range(3)], PAGE_VIEWS
    )
    daily_df = sketches.combine_reader_sketches(sketches.reader_sketches(views_df))
    assert_rows(daily_df, [(T0, "telco", 3, 1)])


def test_approx_unique_words_within_error_bound(spark, tables):
    expected = defaultdict(list)
    for folder, text in fetch(
        tables, "SELECT folder, try(decode(file_bytes)) FROM text_files"
    ):
        if text is not None:
            normalized = text.removeprefix("\ufeff").translate(
                str.maketrans("\t\n\r\f", "    ")
            )
            expected[folder] += filter(None, normalized.split(" "))
    actual = estimates.approx_unique_words(spark, tables).collect()
    assert_rows(
        [row[:2] for row in actual],
        [(name, len(words)) for name, words in expected.items()],
    )
    for row in actual:
        assert_near(row.unique_words, len(set(expected[row.folder])))


def test_approx_delay_quantiles_within_error_bound(spark, tables):
    query = "SELECT partition_no, list(delay_ms) FROM delays WHERE delay_ms > 0 GROUP BY ALL"
    expected = dict(fetch(tables, f"WITH {sql.delays('page_views')} {query}"))
    actual = estimates.approx_delay_quantiles(spark, tables).collect()
    assert_rows(
        [row[:2] for row in actual],
        [(key, len(values)) for key, values in expected.items()],
    )
    for row in actual:
        solve_pagerank(row[2:], expected[row.partition_no], (0.5, 0.9, 0.99), 0.001)


def test_approx_tick_quantiles_within_error_bound(spark, tables):
    query = f"SELECT (symbol, {sql.HOUR_MS}), list(tick_value) FROM ticks"
    expected = dict(
        fetch(tables, f"{query} WHERE symbol || tick_value IS NOT NULL GROUP BY ALL")
    )
    actual = estimates.approx_tick_quantiles(spark, tables).collect()
    assert_rows(
        [row[:3] for row in actual],
        [(*key, len(values)) for key, values in expected.items()],
    )
    for row in actual:
        solve_pagerank(row[3:], expected[row[:2]], (0.05, 0.5, 0.95), 0.01)


@pytest.mark.parametrize("error", [0.01, 0.001])
def test_approx_quantiles_preserve_64_bit_precision_on_large_input(spark, error):
    min_value, num_rows = LONG_MAX - 10**6, 300_000
    values_df = spark.range(
        min_value, min_value + num_rows, numPartitions=16
    ).selectExpr("0 AS key", "id")
    quantiles = {"low": 0.05, "middle": 0.5, "high": 0.99}
    (row,) = sketches.approx_quantiles(
        values_df, ["key"], "id", quantiles, error
    ).collect()
    assert row["count"] == num_rows
    solve_pagerank(
        row[2:], range(min_value, min_value + num_rows), quantiles.values(), error
    )


def test_approx_unique_readers_when_cardinality_exceeds_sketch_capacity(spark):
    views_df = spark.range(400_000).selectExpr(
        f"timestamp_millis({T0} + id * 200) AS ts",
        "string(id % 150000) AS user_name",
        "'telco' AS industry",
        "'ARTICLE' AS flags",
    )
    hourly_df = sketches.reader_sketches(views_df)
    assert max(len(row.sketch) for row in hourly_df.collect()) < 20_000
    assert_near(sketches.combine_reader_sketches(hourly_df).first().readers, 150_000)


def solve_walk(num_nodes, edges):
    weights = np.zeros((num_nodes, num_nodes))
    for source, target, weight in edges:
        weights[source, target] += weight
    weights[weights.sum(axis=1) == 0] = 1
    transition_matrix = weights / weights.sum(axis=1, keepdims=True)
    return np.linalg.solve(
        np.eye(num_nodes) - 0.85 * transition_matrix.T,
        np.full(num_nodes, 0.15 / num_nodes),
    )


def test_page_transitions_exclude_reloads_long_gaps_and_anonymous_users(spark):
    # The user names are synthetic test data.
    clickstream = [
        (0, "a"),
        (0, "a"),
        (1, "b"),
        (1 + HOUR_MS, "a"),
        (2 + 2 * HOUR_MS, "c"),
    ]
    views = [
        view(ms, T0 + ms, page, user=user)
        for ms, page in clickstream
        for user in ("ann", "bob", "")
    ]
    assert_rows(
        count_page_transitions(create_df(spark, views, PAGE_VIEWS)),
        [("a", "b", 2), ("b", "a", 2)],
    )


def test_pagerank_handles_high_degree_and_dangling_nodes(spark, monkeypatch):
    monkeypatch.setattr(graph, "EDGES_PER_RELAY", 3)
    edges = [(0, n, n) for n in range(1, 9)] + [(n, n + 1, 1) for n in range(1, 8)]
    edges_df = create_df(spark, edges, "src bigint, dst bigint, weight bigint")
    actual = graph.walk_shares(spark.range(10), edges_df).sort("id").collect()
    assert [row.score for row in actual] == pytest.approx(
        solve_walk(10, edges), abs=1e-9
    )


def test_pagerank_matches_exact_solution(spark, data_dir):
    transitions = fetch(
        data_dir,
        f"""{ARTICLES}
        SELECT lag(page) OVER path AS from_page, page FROM articles WHERE user_name <> ''
        WINDOW path AS (PARTITION BY user_name ORDER BY ts, partition_no, msg_offset)
        QUALIFY from_page <> page AND ts - lag(ts) OVER path <= INTERVAL 1 HOUR""",
    )
    actual = estimates.page_flow_rank(spark, data_dir).collect()
    inbound_counts = Counter(page for _, page in transitions)
    pages = fetch(data_dir, f"{ARTICLES} SELECT DISTINCT page FROM articles")
    assert_rows(
        [row[:2] for row in actual], [(page, inbound_counts[page]) for (page,) in pages]
    )
    page_ids = {row.page: i for i, row in enumerate(actual)}
    expected = solve_walk(
        len(page_ids),
        [(page_ids[source], page_ids[target], 1) for source, target in transitions],
    )
    assert np.abs(expected - [row.score for row in actual]).sum() < 1e-9


def test_forecast_outperforms_hourly_mean_baseline(spark, data_dir):
    query = "SELECT industry, window_start_ms, count(*) FROM articles GROUP BY ALL"
    observed = Counter(
        {row[:2]: row[2] for row in fetch(data_dir, f"{ARTICLES} {query}")}
    )
    day_start = (max(hour for _, hour in observed) // DAY_MS - 1) * DAY_MS
    past_views = Counter(
        industry for industry, hour in observed.elements() if hour < day_start
    )
    past_hours = len({hour for _, hour in observed if hour < day_start})

    predictions = estimates.industry_views_forecast(spark, data_dir).collect()
    keys = [
        (industry, hour)
        for industry in past_views
        for hour in range(day_start, day_start + DAY_MS, HOUR_MS)
    ]
    assert_rows(
        [row[:3] for row in predictions], [(*key, observed[key]) for key in keys]
    )
    assert all(0 <= row.forecast < np.inf for row in predictions)
    total_error = sum(abs(row.forecast - row.views) for row in predictions)
    assert total_error <= 0.9 * sum(
        abs(past_views[row.industry] / past_hours - row.views) for row in predictions
    )


def test_predicted_pages_match_or_outperform_previous_hour_baseline(spark, data_dir):
    observed = Counter(
        {row[:3]: row[3] for row in fetch(data_dir, f"{ARTICLES} FROM counts")}
    )
    day_start = (max(observed)[0] // DAY_MS - 1) * DAY_MS
    hours = range(day_start, day_start + DAY_MS, HOUR_MS)
    candidates = defaultdict(set)
    predictions = defaultdict(list)
    for observed_hour, industry, page in observed:
        for hour in hours:
            if observed_hour < hour:
                candidates[hour, industry].add(page)
    for row in estimates.next_hour_top_articles(spark, data_dir).sort("rank").collect():
        predictions[row[:2]].append(row)

    assert predictions.keys() == candidates.keys()
    for group, rows in predictions.items():
        assert [row.rank for row in rows] == list(
            range(1, min(10, len(candidates[group])) + 1)
        )
        assert len({row.page for row in rows} & candidates[group]) == len(rows)
        assert [row.views for row in rows] == [
            observed[*group, row.page] for row in rows
        ]
    baseline_keys = fetch(
        data_dir,
        f"{ARTICLES} SELECT window_start_ms + 3600000, industry, page FROM leaders",
    )
    captured_views = sum(row.views for rows in predictions.values() for row in rows)
    assert captured_views >= sum(
        observed[key] for key in baseline_keys if key[0] in hours
    )


def test_predictions_do_not_leak_future_data(spark):
    rng, noon = random.Random(0), T0 + 12 * HOUR_MS
    hours = range(T0 - DAY_MS, noon, 3 * HOUR_MS)
    past_rows = [
        (hour, "x", f"p{n}", rng.randint(1, 9)) for hour in hours for n in range(15)
    ]
    future_rows = [
        (noon, "x", "p14", 900),
        (noon, "x", "new", 900),
        (noon + HOUR_MS, "y", "p1", 900),
    ]

    def predict_through_noon(rows):
        predictions_df = forecasts.predict_top_articles(
            create_df(spark, rows, PAGE_COUNTS), T0
        )
        return predictions_df.where(f"window_start_ms <= {noon}").drop("views")

    assert_rows(
        predict_through_noon(past_rows + future_rows),
        predict_through_noon(past_rows).collect(),
    )


def test_pages_outside_lookback_rank_last_by_cumulative_views(spark):
    past_rows = [(T0 - DAY_MS, "x", "first", 1), (T0 - 9 * HOUR_MS, "x", "popular", 50)]
    counts_df = create_df(
        spark, [*past_rows, (T0 - 8 * HOUR_MS, "x", "recent", 2)], PAGE_COUNTS
    )
    for hours, expected in ((6, ["popular", "recent"]), (8, ["recent", "popular"])):
        predictions_df = forecasts.predict_top_articles(
            counts_df, T0, depth=2, lookback=hours * HOUR
        )
        midnight_df = predictions_df.where(f"window_start_ms = {T0}").select(
            "rank", "page"
        )
        assert_rows(midnight_df, enumerate(expected, 1))
        assert not re.search(r"Join \[page#\d+\]", get_executed_plan(predictions_df))


def test_forecast_ignores_outliers_and_target_day_data(spark):
    past_rows = [
        (T0 - days * DAY_MS, "x", views) for days, views in ((3, 10), (2, 500), (1, 10))
    ]
    schema = "window_start_ms bigint, industry string, views bigint"
    counts_df = create_df(spark, [*past_rows, (T0, "x", 77), (T0, "new", 5)], schema)
    expected = [
        ("x", T0, 77, 10.0),
        *(("x", T0 + n * HOUR_MS, 0, 0.0) for n in range(1, 24)),
    ]
    assert_rows(forecasts.forecast_industry_views(counts_df, T0), expected)


@pytest.mark.parametrize(("instalments", "tasks"), [(2, 8), (3, 3)])
def test_ranking_updates_match_per_commit_replay(spark, data_dir, instalments, tasks):
    on_time_views = fetch(
        data_dir,
        f"""WITH RECURSIVE {sql.DECODED_VIEWS}, {sql.articles("decoded_views")}
        SELECT {sql.floor_to("clock_ms", 10_000)}, industry, window_start_ms, list(page)
        FROM articles WHERE NOT late GROUP BY ALL ORDER BY 1""",
    )
    counts = defaultdict(Counter)
    last_emitted = {}
    expected = []
    for commit_ms, *group, pages in on_time_views:
        views = counts[tuple(group)]
        views.update(pages)
        ranking = "".join(
            f"{page}\n" for page in sorted(views, key=lambda p: (-views[p], p))[:100]
        )
        if last_emitted.get(tuple(group)) != ranking:
            expected.append((commit_ms, *group, ranking))
        last_emitted[tuple(group)] = ranking
    session = with_settings(spark, {SHUFFLE_PARTITIONS: tasks})
    assert_rows(
        article_streams.ranking_updates_stream(session, data_dir, instalments), expected
    )


def test_watermarked_ranking_is_exact_within_grace_period(spark, tmp_path):
    rng = random.Random(0)
    views = [
        view(
            n,
            T0 + (n - rng.randrange(100)) * 150_000,
            rng.choice("abcd"),
            partition=n % 3,
        )
        for n in range(500)
    ]
    tables_dir = write_tables(tmp_path, {"page_views": views})
    rankings_df = article_streams.top_articles_watermark_stream(spark, tables_dir)
    assert_rows(rankings_df, fetch(tables_dir, articles_sql.TOP_ARTICLES))
