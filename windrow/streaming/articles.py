"""Streaming jobs that maintain the top articles per industry from page views."""

from collections.abc import Mapping
from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from windrow.functions.time import floor_to, to_millis
from windrow.jobs.articles import (
    DEFAULT_TOP_N,
    GROUP,
    HOURLY,
    filter_articles,
    format_rankings,
)
from windrow.jobs.ranking_chain import RANKED_FIELDS
from windrow.operators.lateness import POSITION, aggregate_on_time, with_stream_time
from windrow.operators.windows import WINDOW_START, Windows, with_windows
from windrow.sources.count_records import encode_count_changes
from windrow.sources.page_view_records import decode_page_views
from windrow.sources.ranking_records import encode_rankings
from windrow.sources.stored import AppendTable, OrderedSource
from windrow.sources.topics import StartingOffsets, Topic
from windrow.streaming.archive import WriterSchemas
from windrow.streaming.lists import MonotonicTopN
from windrow.streaming.runner import (
    COMMIT_INTERVAL,
    BatchHandler,
    Job,
    Run,
    Stage,
    parse_batch_id,
    start_foreach_batch,
    to_changelog,
)
from windrow.streaming.state import (
    BEFORE_ALL,
    EXPIRES,
    WindowCloseTracker,
    with_global_watermark,
    warn_if_partition_count_unknown,
    create_window_merge_stage,
    drop_markers,
)

PAGE_KEYS = ["industry", "page"]


def select_ranking_input(views_df: DataFrame) -> DataFrame:
    """Filter to article views and select the columns required by the ranking jobs."""
    return filter_articles(views_df).select(*POSITION, "ts", *RANKED_FIELDS)


def start_top_articles(
    source: Topic,
    schemas: Mapping[int, str] | AppendTable,
    sink: Topic,
    config: Run,
    *,
    windows: Windows = HOURLY,
    depth: int = DEFAULT_TOP_N,
    start: StartingOffsets = "earliest",
) -> Job:
    """Rank articles from the raw page views in ``source`` and publish changed rankings to ``sink``.

    If ``schemas`` is a table, it is reloaded for each batch, so new schemas need no restart.
    """
    totals_stage = _page_totals_stage(config, MonotonicTopN(config, sink, depth))
    count_batch = _make_count_handler(
        source.spark, config, windows, source.partitions, totals_stage
    )
    registry = WriterSchemas(source.spark, config, schemas)
    quarantine = config.quarantine(source.spark)

    def rank_batch(batch_df: DataFrame, tag: str) -> None:
        decoded_df = decode_page_views(batch_df, registry.for_batch(tag))
        with quarantine.screened(decoded_df, RANKED_FIELDS, tag) as valid_df:
            count_batch(valid_df, tag)

    feed = source.feed(config.state_dir, start)
    settings = (windows, depth)
    return start_foreach_batch(
        feed, "top_articles", config, rank_batch, stage=totals_stage, settings=settings
    )


def start_ranking_updates(
    source: OrderedSource,
    sink: Topic,
    config: Run,
    *,
    partitions: int | None,
    windows: Windows = HOURLY,
    depth: int = DEFAULT_TOP_N,
    commit: timedelta = COMMIT_INTERVAL,
) -> Job:
    """Publish an intermediate ranking for each changed industry and window per commit interval.

    Each view is assigned to a commit interval by its partition's stream time, and each ranking has
    the interval start in a header. A micro-batch can therefore span many intervals, and replaying a
    backlog produces the same rankings as a live run. If one partition lags another by more than a
    batch, an interval is emitted again with the lagging partition's views.
    """
    warn_if_partition_count_unknown(partitions)
    tracker = WindowCloseTracker(
        source.stream.sparkSession, config, windows, partitions
    )
    top_n_stage = MonotonicTopN(config, sink, depth, by_commit=True)

    def rank_batch(updates_df: DataFrame, tag: str) -> None:
        # A page's count as of a commit is its new total minus the views added by later commits.
        commits_df = updates_df.select("*", F.inline_outer("latest.steps"))
        views_at_commit = (F.col("views") - F.col("later")).alias("views")
        top_n_stage(
            commits_df.select(EXPIRES, *GROUP, "commit_ms", "page", views_at_commit),
            tag,
        )

    merge_aggs = {"views": F.sum("views"), "latest": F.max("latest")}
    totals_stage = create_window_merge_stage(
        config, PAGE_KEYS, merge_aggs, rank_batch, stage=top_n_stage
    )

    def count_batch(batch_df: DataFrame, tag: str) -> None:
        articles_df = filter_articles(batch_df)
        stream_time_df = with_stream_time(tracker.clocks.with_history(articles_df, tag))
        commit_time_df = stream_time_df.where(
            F.col("msg_offset") > BEFORE_ALL
        ).withColumn("commit_ms", floor_to(F.col("clock_ms"), to_millis(commit)))
        newest_first = Window.partitionBy(WINDOW_START, *PAGE_KEYS).orderBy(
            F.desc("commit_ms")
        )
        later_views = F.sum("views").over(newest_first) - F.col("views")
        commit_steps = F.collect_list(F.struct("commit_ms", "later")).alias("steps")
        latest_batch = F.struct(
            F.lit(parse_batch_id(tag)).cast("long").alias("batch"), commit_steps
        )
        with tracker.closers(articles_df, tag) as window_closes_df:
            partial_counts_df = (
                _count_on_time_views(
                    commit_time_df, windows, [*PAGE_KEYS, "commit_ms"], window_closes_df
                )
                .withColumn("later", later_views)
                .groupBy(WINDOW_START, *PAGE_KEYS)
                .agg(F.sum("views").alias("views"), latest_batch.alias("latest"))
            )
            totals_stage(tracker.with_marker(partial_counts_df), tag)

    settings = windows, depth, commit
    return start_foreach_batch(
        source,
        "ranking_updates",
        config,
        count_batch,
        stage=totals_stage,
        settings=settings,
    )


def start_view_count_changelog(
    source: OrderedSource,
    sink: Topic,
    config: Run,
    *,
    partitions: int | None,
    windows: Windows = HOURLY,
) -> Job:
    """Publish a page's total view count whenever it changes, for downstream stages to consume."""

    def publish_counts(updates_df: DataFrame, tag: str) -> None:
        sink.publish(encode_count_changes(drop_markers(updates_df)), tag)

    totals_stage = _page_totals_stage(config, publish_counts)
    count_batch = _make_count_handler(
        sink.spark, config, windows, partitions, totals_stage
    )
    return start_foreach_batch(
        source,
        "view_counts",
        config,
        count_batch,
        stage=totals_stage,
        settings=(windows,),
    )


def start_closed_rankings(
    source: OrderedSource,
    sink: Topic,
    config: Run,
    *,
    partitions: int,
    windows: Windows = HOURLY,
    depth: int = DEFAULT_TOP_N,
) -> Job:
    """Publish each ranking once, after all ``partitions`` with articles have closed its window."""

    def publish_rankings(final_counts_df: DataFrame, tag: str) -> None:
        sink.publish(
            encode_rankings(format_rankings(drop_markers(final_counts_df), depth)), tag
        )

    totals_stage = _page_totals_stage(config, publish_rankings, when_closed=True)
    count_batch = _make_count_handler(
        sink.spark, config, windows, partitions, totals_stage
    )
    return start_foreach_batch(
        source,
        "closed_rankings",
        config,
        count_batch,
        stage=totals_stage,
        settings=(windows,),
    )


def start_watermarked_rankings(
    views_df: DataFrame,
    sink: Topic,
    config: Run,
    *,
    windows: Windows = HOURLY,
    depth: int = DEFAULT_TOP_N,
) -> Job:
    """Maintain rankings using a global watermark with the grace period of ``windows``.

    This avoids the per-partition lateness check. The trade-off is that batch boundaries determine
    which late views are counted, and views from a partition that lags by more than the grace period
    are dropped.
    """
    windowed_df = with_global_watermark(
        with_windows(filter_articles(views_df), windows), windows
    )
    counts_df = windowed_df.groupBy(EXPIRES, *GROUP, "page").agg(
        F.count("*").alias("views")
    )
    top_n_stage = MonotonicTopN(
        config, sink, depth, watermark=lambda df: with_global_watermark(df, windows)
    )
    return to_changelog(
        counts_df,
        "watermarked_rankings",
        config,
        top_n_stage,
        settings=(windows, depth),
    )


def _page_totals_stage(
    config: Run, handler: BatchHandler, when_closed: bool = False
) -> Stage:
    return create_window_merge_stage(
        config, PAGE_KEYS, {"views": F.sum("views")}, handler, when_closed=when_closed
    )


def _count_on_time_views(
    views_df: DataFrame, windows: Windows, keys: list[str], window_closes_df: DataFrame
) -> DataFrame:
    partial_aggs = {"views": F.count("*")}
    merge_aggs = {"views": F.sum("views")}
    return aggregate_on_time(
        views_df, windows, keys, partial_aggs, merge_aggs, window_closes_df
    )


def _make_count_handler(
    spark: SparkSession,
    config: Run,
    windows: Windows,
    partitions: int | None,
    totals_stage: Stage,
) -> BatchHandler:
    """Create a batch handler that passes on-time article view counts to ``totals_stage``."""
    warn_if_partition_count_unknown(partitions)
    tracker = WindowCloseTracker(spark, config, windows, partitions)

    def count_batch(batch_df: DataFrame, tag: str) -> None:
        articles_df = filter_articles(batch_df)
        with tracker.closers(articles_df, tag) as window_closes_df:
            totals_stage(
                tracker.with_marker(
                    _count_on_time_views(
                        articles_df, windows, PAGE_KEYS, window_closes_df
                    )
                ),
                tag,
            )

    return count_batch
