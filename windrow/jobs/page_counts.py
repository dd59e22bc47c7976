"""Hourly page counts as a changelog and as an incrementally loaded table."""

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from windrow.functions.page_lists import most_viewed_first
from windrow.functions.time import DAY
from windrow.jobs.articles import GROUP, HOURLY, filter_articles
from windrow.operators.changelog import latest_per_key
from windrow.operators.lateness import POSITION
from windrow.operators.windows import WINDOW_START, Windows, window_span, with_windows
from windrow.sources.folders import Folder
from windrow.sources.stored import ResultTable
from windrow.sources.tables import create_small_table

COUNT_KEY = [*GROUP, "page"]
PAGE_COUNTS = "window_start_ms bigint, industry string, page string, views bigint"
COUNTED_VIEWS = "partition_no bigint, msg_offset bigint, window_start_ms bigint, industry string, page string"


def parse_count_changes(changes: DataFrame) -> DataFrame:
    """Map a batch or streaming changelog to the standard columns. Null ``views`` is a tombstone."""
    return changes.select(
        *POSITION,
        F.unix_millis("window_start").alias(WINDOW_START),
        "industry",
        "page",
        F.col("view_count").alias("views"),
    )


def current_page_counts(changes: DataFrame) -> DataFrame:
    """Return the latest count for each non-deleted key, even if an earlier count was higher."""
    latest = latest_per_key(parse_count_changes(changes), COUNT_KEY, ["views"])
    return latest.where(F.col("views").isNotNull()).select(*COUNT_KEY, "views")


def collect_page_counts(changes: DataFrame) -> DataFrame:
    """Collect the current counts per window and industry into an array, most viewed first.

    Each group must fit in a single row. For larger groups, apply ``articles.rank_pages`` to
    ``current_page_counts`` to get the same ordering with one row per page.
    """
    entries = F.collect_list(F.struct("page", "views"))
    return (
        current_page_counts(changes)
        .groupBy(GROUP)
        .agg(
            F.count("*").alias("pages"), most_viewed_first(entries).alias("page_counts")
        )
    )


class ViewCountTable:
    """Persisted article counts. Page views can be loaded in any order and are counted only once.

    Each load appends new views to a ledger partitioned by window, then recomputes the affected
    windows without reading any others. Loads are idempotent and can be retried after a failure.
    """

    def __init__(self, spark: SparkSession, path: str, windows: Windows = HOURLY):
        self._spark, self._windows = spark, windows
        self._ledger = Folder(spark, f"{path}/ledger")
        self._counts = ResultTable(
            spark, f"{path}/counts", PAGE_COUNTS, "day_ms", window_span(DAY)
        )

    def read(self) -> DataFrame:
        """Return the ``views`` per window, industry and page."""
        return self._counts.read()

    def load(self, views: DataFrame) -> None:
        """Merge ``views`` into the table."""
        dedup_keys = [WINDOW_START, *POSITION]
        windowed_views = with_windows(filter_articles(views), self._windows).select(
            *POSITION, *COUNT_KEY
        )
        affected_windows = windowed_views.select(WINDOW_START).distinct().collect()
        new_views = windowed_views.dropDuplicates(dedup_keys).join(
            self._entered(affected_windows), dedup_keys, "left_anti"
        )
        writer = new_views.hint("rebalance", WINDOW_START).write.partitionBy(
            WINDOW_START
        )
        writer.mode("append").parquet(self._ledger.path)

        counts = (
            self._entered(affected_windows)
            .groupBy(COUNT_KEY)
            .agg(F.count("*").alias("views"))
        )
        windows = create_small_table(
            self._spark, affected_windows, f"{WINDOW_START} bigint"
        )
        self._counts.merge(counts.hint("rebalance", WINDOW_START), windows)

    def _entered(self, windows: list[Row]) -> DataFrame:
        partition_dirs = filter(
            self._ledger.exists, (f"{WINDOW_START}={start}" for (start,) in windows)
        )
        if not (paths := list(map(self._ledger.child, partition_dirs))):
            return create_small_table(self._spark, [], COUNTED_VIEWS)
        return self._spark.read.load(
            paths, "parquet", COUNTED_VIEWS, basePath=self._ledger.path
        )
