"""Individual steps of the larger jobs, exposed as queries for inspecting intermediate results."""

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from windrow.functions.binary import decode_long, decode_text, encode_long, encode_text
from windrow.functions.time import second_of_minute, time_bucket
from windrow.jobs import articles
from windrow.jobs.page_counts import current_page_counts
from windrow.jobs.ticks import TICK_WINDOWS, complete_ticks
from windrow.operators.lateness import POSITION
from windrow.operators.ordered import ARRIVAL_ORDER
from windrow.operators.windows import WINDOW_START, with_windows
from windrow.plans.workspace import Workspace
from windrow.sources import event_records, records
from windrow.sources.tables import read_table
from windrow.sources.tick_records import latest_window_counts
from windrow.sources.topics import with_event_time
from windrow.streaming.replay import Replay
from windrow.streaming.ticks import start_count_changelog


def _read_page_views(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "page_views").withColumn(
        "ts_ms", F.unix_millis("ts")
    )


def _read_timed_events(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "timed_events")


def _read_count_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "page_count_changes")


def filter_articles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the page views flagged as articles, including their flags."""
    article_views = articles.filter_articles(_read_page_views(spark, data_dir))
    return article_views.select(
        *POSITION, "ts_ms", "user_name", "page", "industry", "flags"
    )


def anonymize_views(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mask user names and drop flags for all page views, including non-article views."""
    anonymized_views = articles.anonymize_views(_read_page_views(spark, data_dir))
    return anonymized_views.select("ts_ms", "user_name", "page", "industry")


def tumbling_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each page view to its hourly tumbling window."""
    windowed_views = with_windows(_read_page_views(spark, data_dir), articles.HOURLY)
    return windowed_views.select(*POSITION, "ts_ms", WINDOW_START)


def hopping_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each tick to its six hopping windows."""
    ticks = complete_ticks(read_table(spark, data_dir, "ticks"))
    return with_windows(ticks, TICK_WINDOWS).select(*POSITION, "symbol", WINDOW_START)


def page_view_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the anonymized view counts that the streaming job ranks, excluding late views."""
    return articles.page_view_stats(
        articles.count_on_time_views(_read_page_views(spark, data_dir))
    )


def top_n_per_group(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 100 pages per hour and industry by latest changelog count, one row per page."""
    return articles.top_pages(current_page_counts(_read_count_changes(spark, data_dir)))


def render_top_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Format the top 100 pages per hour and industry, by latest changelog count, as a text list."""
    return articles.format_rankings(
        current_page_counts(_read_count_changes(spark, data_dir))
    )


def with_time_bucket(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 10-second bucket of each unpublished event."""
    bucket = time_bucket(event_records.BUCKET).alias("bucket_ms")
    return _read_timed_events(spark, data_dir).select("event_id", bucket)


def with_second_of_minute(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each unpublished event's second of the minute, which becomes its message key."""
    return _read_timed_events(spark, data_dir).select(
        "event_id", second_of_minute().alias("second_id")
    )


def with_event_payload(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each unpublished event's message key and value, or null where they cannot be built."""
    payloads = event_records.with_event_payload(_read_timed_events(spark, data_dir))
    return payloads.select("event_id", "key_text", "value_text")


def write_keyed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish count changes to a topic keyed by page, preserving event time, and read them back."""
    topic = Workspace(spark, "write_keyed").topic("counts_by_page")
    key = encode_text("page")
    value = encode_long("view_count")
    records.write_keyed(
        _read_count_changes(spark, data_dir), topic, key, value, ARRIVAL_ORDER
    )
    return with_event_time(topic.read()).select(
        *records.source_columns(*POSITION),
        "event_ms",
        decode_text("msg_key").alias("page"),
        decode_long("msg_value").alias("views"),
    )


def to_changelog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest changelog count per symbol and window, including out-of-order ticks.

    The grace period covers the table's full time range, so no window's state is evicted before
    all of its ticks have arrived.
    """
    work = Workspace(spark, "to_changelog")
    ticks = read_table(spark, data_dir, "ticks")
    ts_ms = F.unix_millis("ts")
    windows = replace(
        TICK_WINDOWS, grace_ms=ticks.agg(F.max(ts_ms) - F.min(ts_ms)).first()[0] or 0
    )
    replay = Replay(ticks, instalments=3)
    sink = work.topic("tick_windows")
    tick_stream = replay.copy.stream(batch_bytes=None)
    replay.run(
        lambda: start_count_changelog(tick_stream, sink, work.run, windows=windows)
    )
    return latest_window_counts(sink.read()).select("symbol", WINDOW_START, "ticks")
