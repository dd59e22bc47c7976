"""Tests for the batch article ranking and the tables it maintains. User names are synthetic."""

import pytest

from tests.support import HOUR_MS, MINUTE_MS, T0, assert_rows, create_df, view
from windrow.functions.time import DAY, HOUR
from windrow.jobs import articles
from windrow.jobs.page_counts import ViewCountTable
from windrow.jobs.rankings_table import RANKINGS, backfill_rankings, rankings_table
from windrow.operators.windows import hopping_windows, tumbling_windows
from windrow.sources.schemas import PAGE_VIEWS
from windrow.sources.stored import ResultTable

ONE_AM = T0 + HOUR_MS
VIEWS = [
    view(0, T0 + 5 * MINUTE_MS, "news", user="ann"),
    view(1, T0 + 10 * MINUTE_MS, "news", flags="PROMO,ARTICLE"),
    view(2, T0 + 15 * MINUTE_MS, "index", flags="NOT_ARTICLE"),
    view(3, T0 + 20 * MINUTE_MS, "index", flags="article"),
    view(4, T0 + 25 * MINUTE_MS, "index", flags=None),
    view(5, T0 + 5 * HOUR_MS, "index", flags="HOME"),
    view(6, ONE_AM - 1, "about"),
    view(7, ONE_AM, "stuff", "finance"),
    view(8, T0 + 30 * MINUTE_MS, "index"),
    view(9, ONE_AM + 40 * MINUTE_MS, "news", "finance"),
    view(10, ONE_AM + 20 * MINUTE_MS, "stuff", "finance"),
]
FINANCE = (ONE_AM, "finance", "stuff\nnews\n")


@pytest.fixture
def views(spark):
    return lambda rows=VIEWS: create_df(spark, rows, PAGE_VIEWS)


def test_batch_ranking_includes_late_views(views):
    assert_rows(
        articles.top_articles(views()), [(T0, "telco", "index\nnews\nabout\n"), FINANCE]
    )


def test_only_article_views_close_windows(views):
    rankings = articles.format_rankings(articles.count_on_time_views(views()))
    assert_rows(rankings, [(T0, "telco", "news\nabout\nindex\n"), FINANCE])


def test_window_and_depth_are_configurable(views):
    rankings = articles.top_articles(views(), tumbling_windows(DAY), depth=1)
    assert_rows(rankings, [(T0, "telco", "index\n"), (T0, "finance", "stuff\n")])


def test_backfill_overwrites_only_affected_hours(spark, views, tmp_path):
    table = rankings_table(spark, str(tmp_path))
    older_row = (T0 - HOUR_MS, "telco", "kept\n")
    table.overwrite(
        create_df(
            spark,
            [older_row, (T0, "telco", "stale\n"), (T0, "gone", "stale\n")],
            RANKINGS,
        )
    )
    archive_df = views(VIEWS + VIEWS[6:7] * 3)
    live_df = views([view(4, T0, "in the archive too"), view(11, T0, "news")])

    backfill_rankings(archive_df, live_df, table)
    expected = [older_row, (T0, "telco", "news\nindex\nabout\n"), FINANCE]
    assert_rows(table.read(), expected)
    backfill_rankings(archive_df, live_df, rankings_table(spark, str(tmp_path)))
    assert_rows(spark.read.parquet(str(tmp_path)).drop("day_ms"), expected)


@pytest.mark.parametrize("windows", [articles.HOURLY, hopping_windows(HOUR, HOUR / 2)])
def test_load_handles_overlapping_and_out_of_order_batches(
    spark, views, tmp_path, windows
):
    table = ViewCountTable(spark, str(tmp_path), windows)
    for batch in (VIEWS[6:] * 2, VIEWS[:8], VIEWS):
        table.load(views(batch))
    assert_rows(table.read(), articles.count_views(views(), windows).collect())


def test_load_reads_only_affected_partitions(spark, views, tmp_path):
    table = ViewCountTable(spark, str(tmp_path))
    table.load(views([view(0, ONE_AM, "a")]))
    # Add a deliberately corrupt file so that any read of this hour's partition fails.
    (tmp_path / "ledger" / f"window_start_ms={ONE_AM}" / "broken.parquet").write_text(
        "broken"
    )
    table.load(views([view(1, T0, "a"), view(2, ONE_AM + HOUR_MS, "a")]))
    assert_rows(table.read().select("views"), [(1,)] * 3)


def test_interrupted_load_can_be_retried(spark, views, tmp_path, monkeypatch):
    def fail_merge(*_):
        raise InterruptedError

    ViewCountTable(spark, str(tmp_path)).load(views(VIEWS[:3]))
    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(ResultTable, "merge", fail_merge)
        ViewCountTable(spark, str(tmp_path)).load(views())
    table = ViewCountTable(spark, str(tmp_path))
    table.load(views())
    assert_rows(table.read(), articles.count_views(views()).collect())
