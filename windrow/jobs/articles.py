"""Article view counts and rankings by industry.

Unless stated otherwise, functions count rows rather than distinct readers, and include late and
duplicate rows.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from windrow.functions.page_lists import render_top_pages
from windrow.functions.time import HOUR
from windrow.operators.lateness import count_accepted_and_dropped
from windrow.operators.ranking import rank_all, top_n_per_group
from windrow.operators.windows import (
    WINDOW_START,
    Windows,
    aggregate_windows,
    count_windows,
    tumbling_windows,
)

ARTICLE_FLAG = "ARTICLE"
ANONYMOUS_USER = "user"
HOURLY = tumbling_windows(HOUR)
DEFAULT_TOP_N = 100
GROUP = [WINDOW_START, "industry"]


def is_article() -> Column:
    """Check whether ``flags`` contains the article flag as a case-sensitive substring."""
    return F.col("flags").contains(ARTICLE_FLAG)


def filter_articles(views: DataFrame) -> DataFrame:
    """Keep only views of article pages."""
    return views.where(is_article())


def anonymize_views(views: DataFrame) -> DataFrame:
    """Set ``user_name`` to a placeholder and drop the free-text ``flags`` column."""
    return views.withColumn("user_name", F.lit(ANONYMOUS_USER)).drop("flags")


def count_views(
    views: DataFrame, windows: Windows = HOURLY, keys: Sequence[str] = ("industry",)
) -> DataFrame:
    """Count article ``views`` per window, key and page."""
    return count_windows(filter_articles(views), windows, [*keys, "page"], "views")


def count_on_time_views(views: DataFrame, windows: Windows = HOURLY) -> DataFrame:
    """Like ``count_views``, but exclude views that arrived after their window closed."""
    counts = count_accepted_and_dropped(
        filter_articles(views), windows, ["industry", "page"]
    )
    return counts.where(F.col("accepted") > 0).select(
        *GROUP, "page", F.col("accepted").alias("views")
    )


def page_view_stats(counts: DataFrame, windows: Windows = HOURLY) -> DataFrame:
    """Prepare counts for publishing, with both window bounds and an anonymized user."""
    window_end = (F.col(WINDOW_START) + windows.size_ms).alias("window_end_ms")
    anonymized = anonymize_views(counts)
    return anonymized.select(
        WINDOW_START, window_end, "industry", "page", "user_name", "views"
    )


def _ranking_order(metric_col: str) -> list[Column]:
    return [F.desc(metric_col), F.asc("page")]


def rank_pages(counts: DataFrame, group_cols: Sequence[str] = GROUP) -> DataFrame:
    """Add each page's ``rank`` within its group, ordered by views descending, then by page."""
    return rank_all(counts, group_cols, _ranking_order("views"))


def top_pages(
    counts: DataFrame,
    depth: int = DEFAULT_TOP_N,
    group_cols: Sequence[str] = GROUP,
    by: str = "views",
) -> DataFrame:
    """Return the top ``depth`` pages per group with their ``rank``. Ties sort by page ascending."""
    other_cols = [name for name in counts.columns if name not in group_cols]
    return top_n_per_group(counts, group_cols, _ranking_order(by), depth).select(
        *group_cols, "rank", *other_cols
    )


def collect_rankings(
    counts: DataFrame, depth: int = DEFAULT_TOP_N, group_cols: Sequence[str] = GROUP
) -> DataFrame:
    """Collect each group's top ``depth`` pages and their views into a ``ranking`` array."""
    ranked_entries = F.collect_list(
        F.struct("rank", F.struct("page", "views").alias("entry"))
    )
    ranking = F.sort_array(ranked_entries)["entry"].alias("ranking")
    return top_pages(counts, depth, group_cols).groupBy(*group_cols).agg(ranking)


def format_rankings(
    counts: DataFrame, depth: int = DEFAULT_TOP_N, group_cols: Sequence[str] = GROUP
) -> DataFrame:
    """Format each group's top ``depth`` pages as a single ``top_pages`` string."""
    text = render_top_pages(F.col("ranking.page")).alias("top_pages")
    return collect_rankings(counts, depth, group_cols).select(*group_cols, text)


def top_articles(
    views: DataFrame, windows: Windows = HOURLY, depth: int = DEFAULT_TOP_N
) -> DataFrame:
    """Return a formatted ranking of the most viewed articles per window and industry."""
    return format_rankings(count_views(views, windows), depth)


def top_articles_with_totals(
    views: DataFrame, windows: Windows, depth: int = DEFAULT_TOP_N
) -> DataFrame:
    """Return ``top_articles`` with each group's total article ``views``, not just the top N."""
    totals = count_windows(filter_articles(views), windows, ["industry"], "views")
    return top_articles(views, windows, depth).join(totals, GROUP)


def top_articles_all_industries(
    views: DataFrame, windows: Windows = HOURLY, depth: int = DEFAULT_TOP_N
) -> DataFrame:
    """Rank articles across all industries and report the industry with the most views of each."""
    lead_industry = F.min(F.struct(-F.col("views"), "industry"))["industry"]
    page_totals = (
        count_views(views, windows)
        .groupBy(WINDOW_START, "page")
        .agg(
            F.sum("views").alias("views"),
            F.count("*").alias("industries"),
            lead_industry.alias("lead_industry"),
        )
    )
    return top_pages(page_totals, depth, [WINDOW_START])


def top_articles_by_readers(
    views: DataFrame, windows: Windows = HOURLY, depth: int = DEFAULT_TOP_N
) -> DataFrame:
    """Rank articles by distinct ``readers``, which crawlers, reloads and retries cannot inflate."""
    aggregations = {"readers": F.count_distinct("user_name"), "views": F.count("*")}
    counts = aggregate_windows(
        views, windows, ["industry", "page"], aggregations, where=is_article()
    )
    return top_pages(counts, depth, by="readers")


def industry_traffic(
    views: DataFrame, windows: Windows = HOURLY, depth: int = DEFAULT_TOP_N
) -> DataFrame:
    """Summarize views and readers per window and industry.

    ``top_share`` is the fraction of article views that went to the top ``depth`` pages.
    """
    aggregations = {"views": F.count("*"), "readers": F.count_distinct("user_name")}
    counts = count_views(views, windows)
    totals = counts.groupBy(GROUP).agg(
        F.sum("views").alias("total"), F.count("*").alias("pages")
    )
    top_n_totals = (
        top_pages(counts, depth).groupBy(GROUP).agg(F.sum("views").alias("listed"))
    )
    return (
        aggregate_windows(views, windows, ["industry"], aggregations)
        .join(totals, GROUP, "left")
        .join(top_n_totals, GROUP, "left")
        .select(
            *GROUP,
            *aggregations,
            F.zeroifnull("total").alias("article_views"),
            F.zeroifnull("pages").alias("article_pages"),
            (F.col("listed") / F.col("total")).alias("top_share"),
        )
    )
