"""Rankings and counts over the stored page views."""

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from windrow.functions.time import DAY, HOUR, MINUTE
from windrow.jobs import articles, trends
from windrow.jobs.page_counts import ViewCountTable
from windrow.jobs.ranking_chain import RANKED_FIELDS, publish_rank_and_report
from windrow.jobs.rankings_table import backfill_rankings, rankings_table
from windrow.operators.changelog import deduplicate_resends
from windrow.operators.lateness import POSITION
from windrow.operators.windows import WINDOW_START, hopping_windows, tumbling_windows
from windrow.plans.workspace import Workspace
from windrow.session import scratch_dir
from windrow.sources.page_view_records import FIELDS, read_page_view_topic
from windrow.sources.tables import read_table, split_by_hash, ensure_parallelism


def _read_page_views(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "page_views")


def _hourly_top_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    return articles.top_pages(articles.count_views(_read_page_views(spark, data_dir)))


def top_articles(
    spark: SparkSession,
    data_dir: str,
    table_dir: str | None = None,
    window: timedelta = HOUR,
    depth: int = articles.DEFAULT_TOP_N,
) -> DataFrame:
    """Overwrite the rankings table with the 100 most viewed articles per industry and hour."""
    table = rankings_table(spark, table_dir or scratch_dir(spark, "top_articles"))
    rankings = articles.top_articles(
        _read_page_views(spark, data_dir), tumbling_windows(window), depth
    )
    table.overwrite(rankings)
    return table.read()


def anonymized_articles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return an anonymized feed of article views that is safe to share."""
    anonymized = articles.anonymize_views(
        articles.filter_articles(_read_page_views(spark, data_dir))
    )
    return anonymized.select(
        F.unix_millis("ts").alias("ts_ms"), "user_name", "page", "industry"
    )


def count_views(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count article views per hour, industry and page."""
    return articles.page_view_stats(
        articles.count_views(_read_page_views(spark, data_dir))
    )


def rank_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank every viewed article within its industry and hour, with no top-N limit."""
    return articles.rank_pages(articles.count_views(_read_page_views(spark, data_dir)))


def top_articles_replay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the hourly top 100 with counts, dropping late views as the streaming job does."""
    return articles.top_pages(
        articles.count_on_time_views(_read_page_views(spark, data_dir))
    )


def top_articles_daily(
    spark: SparkSession,
    data_dir: str,
    keys: Sequence[str] = ("industry",),
    window: timedelta = DAY,
    depth: int = 3,
) -> DataFrame:
    """Return each industry's three most viewed articles per UTC day."""
    counts = articles.count_views(
        _read_page_views(spark, data_dir), tumbling_windows(window), keys
    )
    return articles.top_pages(counts, depth, [WINDOW_START, *keys])


def top_articles_hopping(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each industry's top 100 over one-hour windows with a ten-minute hop."""
    windows = hopping_windows(HOUR, 10 * MINUTE)
    return articles.top_articles_with_totals(_read_page_views(spark, data_dir), windows)


def top_articles_all_industries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the hourly top 100 across industries, with each page's top industry by views."""
    return articles.top_articles_all_industries(_read_page_views(spark, data_dir))


def top_articles_by_readers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the hourly top 100 ranked by distinct readers instead of views."""
    return articles.top_articles_by_readers(_read_page_views(spark, data_dir))


def top_articles_backfill(
    spark: SparkSession, data_dir: str, table_dir: str | None = None
) -> DataFrame:
    """Backfill the complete rankings from both the archive and the raw topic."""
    workspace = Workspace(spark, "top_articles_backfill")
    table = rankings_table(spark, table_dir or workspace.path("rankings"))
    with workspace.quarantine().screened(
        read_page_view_topic(spark, data_dir), RANKED_FIELDS
    ) as topic_views:
        backfill_rankings(_read_page_views(spark, data_dir), topic_views, table)
    return table.read()


def top_articles_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run end to end: publish views, publish their rankings and read those back as report lines."""
    workspace = Workspace(spark, "top_articles_round_trip")
    views = ensure_parallelism(_read_page_views(spark, data_dir))
    topics = workspace.topic("page_views"), workspace.topic("rankings")
    return publish_rank_and_report(views, *topics, workspace.quarantine())


def industry_hourly_traffic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize views, readers, articles and top-100 coverage per industry and hour."""
    return articles.industry_traffic(_read_page_views(spark, data_dir))


def ranking_movers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the articles that entered, left or stayed in each top 100 since the previous hour."""
    return trends.ranking_movers(_hourly_top_pages(spark, data_dir))


def ranking_streaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each streak of consecutive hours that an article spent in an industry's top 100."""
    streaks = trends.ranking_streaks(_hourly_top_pages(spark, data_dir))
    return streaks.withColumnsRenamed(
        {"first_window_ms": "first_hour_ms", "windows": "hours"}
    )


def view_counts_merge(spark: SparkSession, data_dir: str, loads: int = 3) -> DataFrame:
    """Merge the page views into the hourly counts table in several batches and return the result."""
    table = ViewCountTable(spark, scratch_dir(spark, "view_counts_merge"))
    for batch in split_by_hash(_read_page_views(spark, data_dir), POSITION, loads):
        table.load(batch)
    return table.read()


def drop_resent_views(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate page views, keeping the first occurrence of each with its send and row counts."""
    payload_columns = list(FIELDS.values())
    return deduplicate_resends(
        _read_page_views(spark, data_dir), ["ts", *payload_columns]
    ).select(
        *POSITION,
        F.unix_millis("ts").alias("ts_ms"),
        *payload_columns,
        "sends",
        "copies"
    )
