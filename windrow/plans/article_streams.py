"""Page view streaming jobs, run against a replay of the stored logs."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from windrow.functions.binary import decode_long, header_value
from windrow.functions.time import HOUR, floor_to, to_millis
from windrow.jobs.articles import GROUP, HOURLY, is_article
from windrow.jobs.page_counts import current_page_counts
from windrow.jobs.ranking_chain import RANKED_FIELDS
from windrow.operators.lateness import POSITION, with_stream_time
from windrow.operators.windows import aggregate_windows, tumbling_windows
from windrow.plans.workspace import Workspace
from windrow.sources.count_records import decode_count_changes
from windrow.sources.page_view_records import (
    FIELDS,
    read_page_view_topic,
    read_writer_schemas,
)
from windrow.sources.ranking_records import (
    COMMIT_HEADER,
    RANKING_KEY,
    current_rankings,
    ranking_updates,
)
from windrow.sources.schemas import PAGE_VIEWS, TOPIC
from windrow.sources.tables import read_table
from windrow.streaming import articles as live
from windrow.streaming.archive import ARCHIVED_VIEWS_SCHEMA, start_page_view_archive
from windrow.streaming.replay import Replay
from windrow.streaming.runner import COMMIT_INTERVAL

# With a global watermark, a single future-dated record closes the hour for every partition.
SHARED_CLOCK_GRACE = 6 * HOUR


def _read_article_views(spark: SparkSession, data_dir: str) -> DataFrame:
    return live.select_ranking_input(read_table(spark, data_dir, "page_views"))


def top_articles_stream(
    spark: SparkSession, data_dir: str, instalments: int = 2
) -> DataFrame:
    """Return the latest ranking the streaming job published for each industry and hour."""
    workspace = Workspace(spark, "top_articles_stream")
    replay = Replay(read_table(spark, data_dir, "page_view_topic"), instalments)
    schemas = read_writer_schemas(spark, data_dir)
    sink = workspace.topic("rankings")
    replay.run(
        lambda: live.start_top_articles(replay.topic(), schemas, sink, workspace.run)
    )
    key_hex = F.hex("msg_key").alias("key_hex")
    return current_rankings(sink.read()).select(*RANKING_KEY, key_hex, "top_pages")


def ranking_updates_stream(
    spark: SparkSession, data_dir: str, instalments: int = 2
) -> DataFrame:
    """Return all ranking updates: one per changed industry and hour at each 10-second commit."""
    workspace = Workspace(spark, "ranking_updates_stream")
    decoded = read_page_view_topic(spark, data_dir)
    sink = workspace.topic("rankings")
    views = workspace.quarantine().sift(
        decoded, RANKED_FIELDS, workspace.path("decoded")
    )
    # Replay the partitions in step, as they originally arrived, so no commit spans two batches.
    commit_start = floor_to(F.col("clock_ms"), to_millis(COMMIT_INTERVAL))
    timed_views = with_stream_time(live.select_ranking_input(views)).withColumn(
        "arrival_ms", commit_start
    )
    replay = Replay(timed_views.drop("clock_ms"), instalments, along="arrival_ms")
    replay.run(
        lambda: live.start_ranking_updates(
            replay.copy.feed(), sink, workspace.run, partitions=replay.partitions
        )
    )
    commit_ms = decode_long(header_value(COMMIT_HEADER)).alias("commit_ms")
    return ranking_updates(sink.read()).select(commit_ms, *RANKING_KEY, "top_pages")


def view_count_changelog_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest view count changelog record per hour, industry and page."""
    workspace = Workspace(spark, "view_count_changelog_stream")
    replay = Replay(_read_article_views(spark, data_dir))
    sink = workspace.topic("view_counts")
    replay.run(
        lambda: live.start_view_count_changelog(
            replay.copy.feed(), sink, workspace.run, partitions=replay.partitions
        )
    )
    return current_page_counts(decode_count_changes(sink.read()))


def top_articles_closed_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the rankings for hours closed in every partition, each published exactly once."""
    workspace = Workspace(spark, "top_articles_closed_stream")
    replay = Replay(_read_article_views(spark, data_dir))
    sink = workspace.topic("rankings")
    replay.run(
        lambda: live.start_closed_rankings(
            replay.copy.feed(), sink, workspace.run, partitions=replay.partitions
        )
    )
    return ranking_updates(sink.read()).select(*GROUP, "top_pages")


def top_articles_watermark_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest hourly top 100, computed with a global watermark across partitions."""
    workspace = Workspace(spark, "top_articles_watermark_stream")
    # A watermark only starts dropping records in the third micro-batch.
    replay = Replay(_read_article_views(spark, data_dir), instalments=3)
    views = replay.copy.stream(batch_bytes=None)
    sink = workspace.topic("rankings")
    windows = tumbling_windows(HOUR, SHARED_CLOCK_GRACE)
    replay.run(
        lambda: live.start_watermarked_rankings(
            views, sink, workspace.run, windows=windows
        )
    )
    return current_rankings(sink.read()).select(*GROUP, "top_pages")


def archive_page_views_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the raw topic into the archive table and return an hourly summary of it."""
    workspace = Workspace(spark, "archive_page_views_stream")
    replay = Replay(read_table(spark, data_dir, "page_view_topic"))
    schemas = read_writer_schemas(spark, data_dir)
    archive = workspace.table("page_views", PAGE_VIEWS)
    replay.run(
        lambda: start_page_view_archive(replay.topic(), schemas, archive, workspace.run)
    )
    aggregates = {
        "records": F.count("*"),
        "articles": F.count_if(is_article()),
        "pages": F.count_distinct("page"),
    }
    return aggregate_windows(archive.read(), HOURLY, ["industry"], aggregates)


def schema_rollout_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decode the page views, registering all but the oldest schema halfway through the replay."""
    workspace = Workspace(spark, "schema_rollout_stream")
    schemas = read_table(spark, data_dir, "writer_schemas")
    registry = workspace.table("schemas", schemas.schema)
    archive = workspace.table("views", ARCHIVED_VIEWS_SCHEMA)
    is_oldest = F.col("schema_id") == schemas.agg(F.min("schema_id")).first()[0]
    registry.append(schemas.where(is_oldest))

    replay = Replay(read_table(spark, data_dir, "page_view_topic"))
    source = replay.topic()
    pending = workspace.table("waiting", TOPIC)
    replay.run(
        lambda: start_page_view_archive(
            source, registry, archive, workspace.run, waiting=pending
        ),
        between=lambda: registry.append(schemas.where(~is_oldest)),
    )
    ts_ms = F.unix_millis("ts").alias("ts_ms")
    return archive.read().select(
        *POSITION, "schema_id", ts_ms, *FIELDS.values(), "recovered"
    )
