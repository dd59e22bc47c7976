"""Queries that publish tables to topics, decode topics, and monitor consumers."""

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from windrow.functions.binary import header_value
from windrow.jobs import articles, consumers
from windrow.operators.lateness import POSITION
from windrow.plans.workspace import Workspace
from windrow.sources import topics
from windrow.sources.event_records import decode_timed_events, publish_timed_events
from windrow.sources.page_view_records import (
    FIELDS,
    publish_page_views,
    read_page_view_topic,
)
from windrow.sources.ranking_records import (
    RANKING_KEY,
    decode_rankings,
    encode_rankings,
)
from windrow.sources.records import as_hex, as_text, source_columns
from windrow.sources.schemas import TOPIC_TABLES
from windrow.sources.tables import read_table, ensure_parallelism
from windrow.sources.tick_records import decode_ticks, publish_ticks


def _ts_ms() -> Column:
    return F.unix_millis("ts").alias("ts_ms")


def write_page_views(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish page views as framed Avro with null keys and return the records."""
    topic = Workspace(spark, "write_page_views").topic("page_views")
    publish_page_views(
        ensure_parallelism(read_table(spark, data_dir, "page_views")), topic
    )
    return topic.read().select(*POSITION, *as_hex())


def write_ticks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish ticks keyed by symbol with an event-time header and return the records."""
    topic = Workspace(spark, "write_ticks").topic("ticks")
    publish_ticks(ensure_parallelism(read_table(spark, data_dir, "ticks")), topic)
    event_time = F.hex(header_value(topics.EVENT_TIME_HEADER)).alias("event_time_hex")
    return topic.read().select(*source_columns(*POSITION), *as_hex(), event_time)


def write_timed_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish pending events keyed by second with a text payload and return the records."""
    workspace = Workspace(spark, "write_timed_events")
    events = read_table(spark, data_dir, "timed_events")
    topic = workspace.topic("timed_events")
    publish_timed_events(events, topic, workspace.table("incomplete", events.schema))
    published = topics.with_event_time(topic.read())
    return published.select(*source_columns("event_id"), "event_ms", *as_text())


def write_top_articles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the hourly top 100 articles keyed by industry and hour and return the records."""
    topic = Workspace(spark, "write_top_articles").topic("rankings")
    topic.publish(
        encode_rankings(
            articles.top_articles(read_table(spark, data_dir, "page_views"))
        )
    )
    return decode_rankings(topic.read()).select(*RANKING_KEY, *as_hex())


def read_page_views(
    spark: SparkSession, data_dir: str, fail_on_corrupt: bool = False
) -> DataFrame:
    """Return the valid page view records as typed rows and quarantine the corrupt ones."""
    workspace = Workspace(spark, "read_page_views")
    fields = list(FIELDS.values())
    decoded = read_page_view_topic(spark, data_dir)
    views = workspace.quarantine(fail_on_corrupt).sift(
        decoded, fields, workspace.path("decoded")
    )
    return views.select(*POSITION, _ts_ms(), *fields)


def page_view_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count page view records by partition, status and schema, and quarantine the corrupt ones."""
    quarantine = Workspace(spark, "page_view_validation").quarantine()
    return consumers.validate_records(read_page_view_topic(spark, data_dir), quarantine)


def read_ticks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every tick record with its status and the fields that could be decoded."""
    ticks = decode_ticks(read_table(spark, data_dir, "tick_topic"))
    return ticks.select(*POSITION, _ts_ms(), "symbol", "tick_value", "status")


def read_timed_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse each timed event's payload and validate it against the record's key and timestamp."""
    events = decode_timed_events(read_table(spark, data_dir, "timed_event_topic"))
    return events.select(*POSITION, "bucket_ms", "second_id", "info", "status")


def with_event_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each tick record's event time, taken from the header for relayed records."""
    records = topics.with_event_time(read_table(spark, data_dir, "tick_topic"))
    return records.select(*POSITION, "event_ms", "origin")


def consumer_lag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the number of unconsumed records per consumer group and partition."""
    topic_dfs = [
        read_table(spark, data_dir, name).select(
            F.lit(name).alias("topic"), *POSITION, "ts"
        )
        for name in TOPIC_TABLES
    ]
    offsets = read_table(spark, data_dir, "committed_offsets")
    return consumers.consumer_lag(
        offsets, reduce(lambda left, right: left.union(right), topic_dfs)
    )
