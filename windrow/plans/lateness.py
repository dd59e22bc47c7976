"""Queries that identify late records and measure their delay and the impact of dropping them."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from windrow.jobs import late_data
from windrow.jobs.articles import HOURLY, filter_articles
from windrow.operators import lateness
from windrow.operators.lateness import POSITION
from windrow.operators.windows import WINDOW_START, Windows
from windrow.plans.workspace import Workspace
from windrow.sources.records import read_json_snapshot
from windrow.sources.schemas import TOPIC
from windrow.sources.tables import read_table
from windrow.streaming import events as live
from windrow.streaming.replay import Replay


def _read_page_views(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "page_views")


def _read_event_topic(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "timed_event_topic")


def drop_late(
    spark: SparkSession, data_dir: str, windows: Windows = HOURLY
) -> DataFrame:
    """Return the article views that arrived before their window (hourly by default) closed."""
    on_time_views = lateness.drop_late(
        filter_articles(_read_page_views(spark, data_dir)), windows
    )
    ts_ms = F.unix_millis("ts").alias("ts_ms")
    return on_time_views.select(*POSITION, ts_ms, WINDOW_START, "industry", "page")


def audit_lateness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each page view's delay from arrival order and label it on time or late."""
    return lateness.audit_lateness(_read_page_views(spark, data_dir)).select(
        *POSITION, "delay_ms", "label"
    )


def lateness_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize out-of-order archived ticks per partition and minute to identify slow feeds."""
    profile = late_data.lateness_profile(read_table(spark, data_dir, "ticks"))
    return profile.select("partition_no", *profile.drop("partition_no").columns)


def grace_period_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the article views kept and dropped under seven grace periods, from zero to one day."""
    sweep = late_data.grace_period_sweep(_read_page_views(spark, data_dir))
    return sweep.selectExpr(
        "grace_ms div 1000 AS grace_seconds", "kept", "dropped", "groups_hit"
    )


def late_ranking_corrections(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the streaming rankings that change when late views are included, with corrections."""
    return late_data.late_ranking_corrections(_read_page_views(spark, data_dir))


def window_closers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the record that closed each hourly window in which a partition dropped article views."""
    return late_data.window_closers(filter_articles(_read_page_views(spark, data_dir)))


def timed_event_label_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare producer-reported lateness labels with those derived from arrival order."""
    return late_data.check_lateness_claims(_read_event_topic(spark, data_dir))


def timed_event_counts_stream(
    spark: SparkSession, data_dir: str, windows: Windows = live.EVENT_WINDOWS
) -> DataFrame:
    """Return the latest published accepted and dropped event counts per window (10s by default)."""
    work = Workspace(spark, "timed_event_counts_stream")
    replay = Replay(_read_event_topic(spark, data_dir))
    sink = work.topic("event_counts")
    dropped_table = work.table("dropped", TOPIC)
    replay.run(
        lambda: live.start_event_counts(
            replay.topic(), sink, dropped_table, work.run, windows=windows
        )
    )
    return read_json_snapshot(sink.read(), live.EVENT_COUNTS_SCHEMA, [WINDOW_START])


def audit_lateness_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each timed event's delay and lateness label as computed by the streaming audit."""
    work = Workspace(spark, "audit_lateness_stream")
    replay = Replay(_read_event_topic(spark, data_dir))
    sink = work.table("audited", live.LATENESS_AUDIT_SCHEMA)
    replay.run(lambda: live.start_lateness_audit(replay.topic(), sink, work.run))
    return sink.read()
