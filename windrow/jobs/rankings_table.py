"""The persisted rankings table and its backfill job."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from windrow.functions.time import DAY
from windrow.jobs.articles import DEFAULT_TOP_N, HOURLY, filter_articles, top_articles
from windrow.operators.joins import broadcast_if_small
from windrow.operators.lateness import POSITION
from windrow.operators.windows import WINDOW_START, Windows, window_span
from windrow.session import cached
from windrow.sources.stored import ResultTable
from windrow.sources.topics import partition_bounds

RANKINGS = "window_start_ms bigint, industry string, top_pages string"


def rankings_table(spark: SparkSession, path: str) -> ResultTable:
    """Return the rankings table, with one row per window and industry, partitioned by day."""
    return ResultTable(spark, path, RANKINGS, "day_ms", window_span(DAY))


def merge_article_logs(archive: DataFrame, live: DataFrame) -> DataFrame:
    """Union article views and deduplicate by partition and offset, preferring the archive."""
    columns = [*POSITION, "ts", "industry", "page", "flags"]
    # Only the tail of the archive can overlap the live log, so exclude the rest from the anti join.
    archive_with_bounds = archive.join(
        broadcast_if_small(partition_bounds(live)), "partition_no"
    )
    overlap = archive_with_bounds.where(
        F.col("msg_offset") >= F.col("first_offset")
    ).select(POSITION)
    unarchived = filter_articles(live).join(overlap, POSITION, "left_anti")
    return (
        filter_articles(archive)
        .select(columns)
        .union(unarchived.select(columns))
        .distinct()
    )


def backfill_rankings(
    archive: DataFrame,
    live: DataFrame,
    table: ResultTable,
    windows: Windows = HOURLY,
    depth: int = DEFAULT_TOP_N,
) -> None:
    """Rank archived and live views, including late ones, and overwrite the affected windows."""
    with cached(
        top_articles(merge_article_logs(archive, live), windows, depth)
    ) as rankings:
        table.merge(rankings, rankings.select(WINDOW_START).distinct())
