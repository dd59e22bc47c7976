"""CLI commands. Each public function is a subcommand, and its parameters define the options."""

from datetime import timedelta
from typing import Literal

from pyspark.sql import DataFrame, SparkSession

from windrow.functions.text import WHITE_SPACE
from windrow.functions.time import DAY, HOUR, MINUTE, SECOND
from windrow.jobs import articles, ranking_chain
from windrow.jobs.articles import DEFAULT_TOP_N
from windrow.jobs.page_counts import ViewCountTable
from windrow.jobs.rankings_table import backfill_rankings, rankings_table
from windrow.jobs.ticks import quote_aggregations
from windrow.jobs.words import with_word_counts
from windrow.operators.windows import hopping_windows, tumbling_windows
from windrow.plans.catalog import named_queries
from windrow.sources import (
    count_records,
    event_records,
    page_view_records,
    tick_records,
)
from windrow.sources.quarantine import Quarantine
from windrow.sources.schemas import PAGE_VIEWS, TABLES, TICKS, TOPIC
from windrow.sources.stored import AppendTable
from windrow.sources.tables import conform_to_schema
from windrow.sources.text_files import read_texts
from windrow.sources.topics import OffsetBoundary, Topic
from windrow.streaming import articles as live_articles
from windrow.streaming import events as live_events
from windrow.streaming import page_counts as live_counts
from windrow.streaming import rankings as live_rankings
from windrow.streaming import ticks as live_ticks
from windrow.streaming.archive import start_page_view_archive
from windrow.streaming.runner import COMMIT_INTERVAL, Job, Run
from windrow.streaming.words import start_word_frequencies

NO_GRACE = timedelta(0)


def _read(spark: SparkSession, path: str, table: str) -> DataFrame:
    return conform_to_schema(spark.read.parquet(path), TABLES[table])


def _writer_schemas(spark: SparkSession, path: str | None) -> dict[int, str]:
    if path is None:
        return page_view_records.DEFAULT_SCHEMAS
    return page_view_records.load_writer_schemas(_read(spark, path, "writer_schemas"))


def _live_schemas(
    spark: SparkSession, path: str | None
) -> dict[int, str] | AppendTable:
    """Validate and return the schema table to watch for updates, or the defaults if no path."""
    writer_schemas = _writer_schemas(spark, path)
    return (
        AppendTable(spark, path, TABLES["writer_schemas"]) if path else writer_schemas
    )


def _write_or_show(result: DataFrame, output: str | None) -> None:
    if output is None:
        result.show(truncate=60)
    else:
        result.write.parquet(output)


def query(spark: SparkSession, name: str, data: str, output: str | None = None) -> None:
    """Run a named query on a folder of tables. Write the result to a new folder or preview it."""
    queries = named_queries()
    if name not in queries:
        raise ValueError(
            f"there is no query {name!r}; choose from {', '.join(sorted(queries))}"
        )
    _write_or_show(queries[name](spark, data), output)


def top_articles(
    spark: SparkSession,
    views: str,
    table: str,
    window: timedelta = HOUR,
    depth: int = DEFAULT_TOP_N,
) -> None:
    """Rank stored page views and overwrite a rankings table."""
    views_df = _read(spark, views, "page_views")
    windows = tumbling_windows(window)
    rankings_table(spark, table).overwrite(
        articles.top_articles(views_df, windows, depth)
    )


def backfill(
    spark: SparkSession,
    views: str,
    source: Topic,
    table: str,
    quarantine: str,
    schemas: str | None = None,
) -> None:
    """Backfill rankings from stored page views and a raw topic, overwriting the affected hours."""
    decoded_df = page_view_records.decode_page_views(
        source.read(), _writer_schemas(spark, schemas)
    )
    with Quarantine(spark, quarantine).screened(
        decoded_df, ranking_chain.RANKED_FIELDS
    ) as valid_df:
        backfill_rankings(
            _read(spark, views, "page_views"), valid_df, rankings_table(spark, table)
        )


def merge_counts(spark: SparkSession, views: str, table: str) -> None:
    """Merge a batch of page views into a table of hourly counts."""
    ViewCountTable(spark, table).load(_read(spark, views, "page_views"))


def round_trip(
    spark: SparkSession,
    views: str,
    view_topic: Topic,
    ranking_topic: Topic,
    quarantine: str,
    stage: Literal["all", "publish", "rank", "report"] = "all",
    output: str | None = None,
) -> None:
    """Publish and rank stored page views, then print the rankings or write them to a new folder."""
    if stage in ("all", "publish"):
        publish_views(spark, views, view_topic, ordered=True)
    if stage in ("all", "rank"):
        schemas = page_view_records.DEFAULT_SCHEMAS
        ranking_chain.rank_topic(
            view_topic, schemas, ranking_topic, Quarantine(spark, quarantine)
        )
    if stage in ("all", "report"):
        lines_df = ranking_chain.report_lines(ranking_topic.read())
        if output is None:
            ranking_chain.print_lines(lines_df)
        else:
            lines_df.select("line").write.text(output)


def publish_views(
    spark: SparkSession, table: str, sink: Topic, ordered: bool = False
) -> None:
    """Publish stored page views as framed Avro records."""
    page_view_records.publish_page_views(
        _read(spark, table, "page_views"), sink, ordered=ordered
    )


def publish_ticks(
    spark: SparkSession, table: str, sink: Topic, ordered: bool = False
) -> None:
    """Publish stored ticks keyed by symbol, preserving their event time."""
    tick_records.publish_ticks(_read(spark, table, "ticks"), sink, ordered=ordered)


def publish_events(
    spark: SparkSession, table: str, sink: Topic, incomplete: str, ordered: bool = False
) -> None:
    """Publish timed events, routing those with a null timestamp or info field to a side output."""
    events_df = _read(spark, table, "timed_events")
    incomplete_table = AppendTable(spark, incomplete, events_df.schema)
    event_records.publish_timed_events(
        events_df, sink, incomplete_table, ordered=ordered
    )


def count_words(
    spark: SparkSession,
    folder: str,
    separator: str = WHITE_SPACE,
    output: str | None = None,
) -> None:
    """Count total and distinct words for each file in a folder."""
    _write_or_show(
        with_word_counts(read_texts(spark, folder), separator).drop("text"), output
    )


def rank(
    spark: SparkSession,
    source: Topic,
    sink: Topic,
    run: Run,
    schemas: str | None = None,
    window: timedelta = HOUR,
    grace: timedelta = NO_GRACE,
    depth: int = DEFAULT_TOP_N,
    start: OffsetBoundary = "earliest",
) -> Job:
    """Stream raw page views and publish each industry's top articles to a rankings topic."""
    writer_schemas = _live_schemas(spark, schemas)
    windows = tumbling_windows(window, grace)
    return live_articles.start_top_articles(
        source, writer_schemas, sink, run, windows=windows, depth=depth, start=start
    )


def archive(
    spark: SparkSession,
    source: Topic,
    table: str,
    run: Run,
    schemas: str | None = None,
    waiting: str | None = None,
) -> Job:
    """Archive decoded page views exactly once, optionally buffering those with unknown schemas."""
    writer_schemas = _live_schemas(spark, schemas)
    views_table = AppendTable(spark, table, PAGE_VIEWS)
    pending_table = AppendTable(spark, waiting, TOPIC) if waiting else None
    return start_page_view_archive(
        source, writer_schemas, views_table, run, waiting=pending_table
    )


def rank_updates(
    spark: SparkSession,
    views: str,
    partitions: int,
    sink: Topic,
    run: Run,
    every: timedelta = COMMIT_INTERVAL,
) -> Job:
    """Stream a page view table and publish periodic snapshots of each ranking."""
    feed = AppendTable(spark, views, PAGE_VIEWS).feed()
    return live_articles.start_ranking_updates(
        feed, sink, run, partitions=partitions, commit=every
    )


def rank_closed(
    spark: SparkSession, views: str, partitions: int, sink: Topic, run: Run
) -> Job:
    """Stream a page view table and publish each ranking once, when its hourly window closes."""
    feed = AppendTable(spark, views, PAGE_VIEWS).feed()
    return live_articles.start_closed_rankings(feed, sink, run, partitions=partitions)


def rank_watermarked(
    spark: SparkSession, views: str, sink: Topic, run: Run, grace: timedelta = NO_GRACE
) -> Job:
    """Stream a page view table and update the rankings using a global watermark."""
    stream = AppendTable(spark, views, PAGE_VIEWS).stream()
    windows = tumbling_windows(HOUR, grace)
    return live_articles.start_watermarked_rankings(stream, sink, run, windows=windows)


def count_views(
    spark: SparkSession, views: str, partitions: int, sink: Topic, run: Run
) -> Job:
    """Stream a page view table and publish a changelog of hourly counts."""
    feed = AppendTable(spark, views, PAGE_VIEWS).feed()
    return live_articles.start_view_count_changelog(
        feed, sink, run, partitions=partitions
    )


def rank_changes(source: Topic, sink: Topic, run: Run) -> Job:
    """Consume the count-views changelog and publish each ranking when it changes."""
    changes_df = count_records.decode_count_changes(source.stream())
    return live_counts.start_rankings_from_changes(changes_df, sink, run)


def total_changes(source: Topic, sink: Topic, run: Run) -> Job:
    """Consume the count-views changelog and publish each industry's totals when they change."""
    changes_df = count_records.decode_count_changes(source.stream())
    return live_counts.start_industry_totals(changes_df, sink, run)


def report(
    spark: SparkSession, source: Topic, run: Run, output: str | None = None
) -> Job:
    """Write one line per published ranking to the console or to a folder of text files."""
    writer = (
        live_rankings.to_text_files(spark, output)
        if output
        else live_rankings.to_console
    )
    return live_rankings.start_ranking_report(source, [writer], run)


def ranked_pages(spark: SparkSession, source: Topic, table: str, run: Run) -> Job:
    """Keep a serving table of ranked pages in sync with the published rankings."""
    serving_table = live_rankings.ranked_pages_table(spark, table)
    return live_rankings.start_ranked_pages(source, serving_table, run)


def count_ticks(
    source: Topic,
    sink: Topic,
    run: Run,
    window: timedelta = MINUTE,
    hop: timedelta = 10 * SECOND,
    grace: timedelta = DAY - MINUTE,
    start: OffsetBoundary = "latest",
    where: str = "true",
    form: Literal["count", "text", "statistics"] = "count",
) -> Job:
    """Filter a tick stream and publish counts or statistics over hopping windows."""
    encode = {
        "count": tick_records.encode_window_counts,
        "text": tick_records.encode_window_count_strings,
        "statistics": tick_records.encode_window_results,
    }[form]
    options = {
        "windows": hopping_windows(window, hop, grace),
        "where": where,
        "start": start,
    }
    agg_options = quote_aggregations() if form == "statistics" else {}
    return live_ticks.start_tick_windows(
        source, [(sink, encode)], run, **options, **agg_options
    )


def latest_ticks(spark: SparkSession, source: Topic, table: str, run: Run) -> Job:
    """Maintain a table of the latest quote for each symbol."""
    return live_ticks.start_latest_ticks(
        source, live_ticks.latest_ticks_table(spark, table), run
    )


def tick_bars(spark: SparkSession, ticks: str, table: str, run: Run) -> Job:
    """Stream a tick table and maintain a table of one-minute OHLC bars."""
    stream = AppendTable(spark, ticks, TICKS).stream()
    return live_ticks.start_tick_bars(
        stream, live_ticks.tick_bars_table(spark, table), run
    )


def consume_ticks(
    spark: SparkSession,
    source: Topic,
    group: str,
    offsets: str,
    table: str,
    run: Run,
    fallback: OffsetBoundary = "latest",
) -> Job:
    """Decode ticks into a table, resuming from a consumer group's committed offsets."""
    offsets_table = live_ticks.offsets_table(spark, offsets)
    sink = AppendTable(spark, table, TICKS)
    return live_ticks.start_tick_consumer(
        source, group, offsets_table, sink, run, fallback=fallback
    )


def count_events(
    spark: SparkSession,
    source: Topic,
    sink: Topic,
    dropped: str,
    run: Run,
    window: timedelta = event_records.BUCKET,
    grace: timedelta = NO_GRACE,
) -> Job:
    """Count records per window and write dropped late records to a side output table."""
    dropped_table = AppendTable(spark, dropped, TOPIC)
    windows = tumbling_windows(window, grace)
    return live_events.start_event_counts(
        source, sink, dropped_table, run, windows=windows
    )


def audit(spark: SparkSession, source: Topic, table: str, run: Run) -> Job:
    """Label each incoming record in a topic as on time or late."""
    audit_table = AppendTable(spark, table, live_events.LATENESS_AUDIT_SCHEMA)
    return live_events.start_lateness_audit(source, audit_table, run)


def word_frequencies(folder: str, sink: Topic, run: Run) -> Job:
    """Update word frequencies as text files arrive in a folder."""
    return start_word_frequencies(folder, sink, run)
