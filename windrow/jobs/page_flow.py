"""Article PageRank based on readers' page-to-page transitions."""

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from windrow.functions.time import HOUR, to_millis
from windrow.jobs.articles import filter_articles
from windrow.operators.graph import walk_shares
from windrow.operators.ordered import assign_range_blocks, with_previous
from windrow.session import materialize

READING_ORDER = ["ts", "partition_no", "msg_offset"]


def count_page_transitions(views: DataFrame, max_gap: timedelta = HOUR) -> DataFrame:
    """Count direct transitions (``moves``) between different articles by identified users."""
    identified_views = filter_articles(views).where(F.col("user_name") != "")
    visits = identified_views.select("user_name", *READING_ORDER, "page").distinct()
    transitions = with_previous(
        *assign_range_blocks(visits, ["user_name"], READING_ORDER), ["page", "ts"]
    )
    within_max_gap = F.unix_micros("ts") - F.unix_micros(
        "previous.ts"
    ) <= 1000 * to_millis(max_gap)
    return (
        transitions.where((F.col("previous.page") != F.col("page")) & within_max_gap)
        .groupBy(F.col("previous.page").alias("from_page"), "page")
        .agg(F.count("*").alias("moves"))
    )


def compute_pagerank(
    views: DataFrame, max_gap: timedelta = HOUR, damping: float = 0.85
) -> DataFrame:
    """Compute each article's weighted PageRank ``score`` and inbound transitions (``moves_in``)."""
    articles = filter_articles(views).select("page").distinct()
    vertices = materialize(articles.withColumn("id", F.monotonically_increasing_id()))
    sources = vertices.select(
        F.col("page").alias("from_page"), F.col("id").alias("src")
    )
    edges = materialize(
        count_page_transitions(views, max_gap)
        .join(sources, "from_page")
        .join(vertices, "page")
        .select("src", F.col("id").alias("dst"), F.col("moves").alias("weight"))
    )
    inbound_counts = edges.groupBy(F.col("dst").alias("id")).agg(
        F.sum("weight").alias("moves_in")
    )
    return (
        vertices.join(walk_shares(vertices, edges, damping), "id")
        .join(inbound_counts, "id", "left")
        .select("page", F.zeroifnull("moves_in").alias("moves_in"), "score")
    )
