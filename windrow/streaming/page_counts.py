"""Streaming jobs over a changelog of page counts that can increase, decrease or be deleted.

When a ranked page's count decreases, any other page may move up, so all counts must be retained.
Spark's state store holds one row per window, industry and page. Each micro-batch writes the rows it
changes, then scans all rows to re-aggregate the affected groups. A downstream stage stores each
group's summary, whose size does not grow with the group, and publishes only those that changed.
"""

from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from windrow.jobs.articles import DEFAULT_TOP_N, GROUP, collect_rankings
from windrow.jobs.page_counts import COUNT_KEY, parse_count_changes
from windrow.operators.changelog import latest_per_key
from windrow.operators.joins import broadcast_if_small
from windrow.session import cached_batch
from windrow.sources.records import encode_json_changes
from windrow.sources.topics import Topic
from windrow.streaming.lists import LISTS_SCHEMA, publish_lists
from windrow.streaming.runner import BatchHandler, Job, Run, Stage, start_foreach_batch
from windrow.streaming.state import update_state_by_key

TOTALS_SCHEMA = "pages bigint, views decimal(38,0)"
INDUSTRY_TOTALS_SCHEMA = f"window_start_ms bigint, industry string, {TOTALS_SCHEMA}"


def start_rankings_from_changes(
    changes: DataFrame, sink: Topic, run: Run, *, depth: int = DEFAULT_TOP_N
) -> Job:
    """Publish each ranking when it changes. An empty state directory triggers a full rebuild."""

    def rank_pages(counts: DataFrame) -> DataFrame:
        # Deleted pages rank last. Filter them after ranking so an emptied group still emits a row.
        live_entries = F.filter("ranking", lambda entry: entry["views"].isNotNull())
        summary = F.struct(live_entries["page"].alias("pages")).alias("summary")
        return collect_rankings(counts, depth).select(*GROUP, summary)

    stage = _create_change_filter_stage(
        run, "lists", LISTS_SCHEMA, partial(publish_lists, sink)
    )
    return _start(changes, "rankings_from_changes", run, rank_pages, stage, depth)


def start_industry_totals(changes: DataFrame, sink: Topic, run: Run) -> Job:
    """Publish ``pages`` and ``views`` per window and industry as JSON whenever they change.

    A page's new count replaces its previous count in the total.
    """

    def aggregate_totals(counts: DataFrame) -> DataFrame:
        views = F.sum(F.zeroifnull("views").cast("decimal(38,0)"))
        summary = F.struct(F.count("views").alias("pages"), views.alias("views"))
        return counts.groupBy(GROUP).agg(summary.alias("summary"))

    def publish(updates: DataFrame, tag: str) -> None:
        sink.publish(encode_json_changes(updates, GROUP), tag)

    stage = _create_change_filter_stage(run, "totals", TOTALS_SCHEMA, publish)
    return _start(changes, "industry_totals", run, aggregate_totals, stage)


def _create_change_filter_stage(
    run: Run, name: str, schema: str, publish: BatchHandler
) -> Stage:
    """Create a stage that emits a group's ``summary`` as ``schema`` columns when it changes."""

    def emit_if_changed(
        previous: dict | None, current: dict
    ) -> tuple[dict, list[dict]]:
        return current, [current] if current != previous else []

    def detect_changes(summaries: DataFrame) -> DataFrame:
        return update_state_by_key(
            summaries, GROUP, F.col("summary"), emit_if_changed, schema
        )

    return Stage(run, name, detect_changes, publish)


def _start(
    changes: DataFrame,
    name: str,
    run: Run,
    summarize: Callable[[DataFrame], DataFrame],
    stage: Stage,
    *settings: int,
) -> Job:
    """Track the latest record per page and send each affected group's summary to ``stage``."""

    def process_batch(state_df: DataFrame, tag: str) -> None:
        with cached_batch(state_df) as counts:
            key = F.struct(*GROUP)
            affected = counts.where("touched").select(key.alias("group")).distinct()
            pages = counts.join(
                broadcast_if_small(affected), key == F.col("group"), "left_semi"
            )
            stage(summarize(pages.drop("touched")), tag)

    # The batch timestamp is stable across retries. A clock moving backwards only flags extra rows.
    now = F.current_timestamp()
    timestamped = parse_count_changes(changes).withColumn("seen", now)
    # Tombstones retain their log position so that an older record cannot restore a deleted page.
    latest = latest_per_key(
        timestamped, COUNT_KEY, ["views"], F.max("seen").alias("seen")
    )
    rows = latest.select(*COUNT_KEY, "views", (F.col("seen") >= now).alias("touched"))
    return start_foreach_batch(
        rows, name, run, process_batch, stage=stage, settings=settings, mode="complete"
    )
