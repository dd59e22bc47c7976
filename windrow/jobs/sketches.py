"""Approximate aggregations using mergeable sketches, whose size does not grow with the data."""

import math
from collections.abc import Mapping, Sequence
from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from windrow.functions.text import words
from windrow.functions.time import DAY, floor_to, to_millis
from windrow.jobs.articles import (
    DEFAULT_TOP_N,
    GROUP,
    HOURLY,
    filter_articles,
    is_article,
    top_pages,
)
from windrow.operators.joins import broadcast_if_small
from windrow.operators.windows import (
    WINDOW_START,
    Windows,
    aggregate_windows,
    with_windows,
)
from windrow.session import materialize

# A frequent-items sketch of this size has a maximum error of about 0.02% of its group's row count.
TRACKED_PAGES = 10_000
# 2^14 registers give a HyperLogLog a standard error of 0.8%.
HLL_BITS = 14
# A KLL sketch of size k has a rank error below 3 / k at 99% confidence; this adds a safety margin.
KLL_SIZE_FACTOR = 15
MAX_KLL_SIZE = 65_535
READER_SKETCHES = "window_start_ms bigint, industry string, views bigint, sketch binary"


def approx_top_articles(
    views: DataFrame,
    windows: Windows,
    depth: int = DEFAULT_TOP_N,
    max_tracked: int = TRACKED_PAGES,
) -> DataFrame:
    """Estimate the top articles per window and industry using a frequent-items sketch.

    The sketch only reports pages whose counts exceed its error bound. If it reports too few, the
    list is padded with other pages in name order. Only those fallback pages are counted exactly,
    and their counts are all below the error bound.
    """
    articles = with_windows(filter_articles(views), windows)
    top_k = F.call_function("approx_top_k", "page", F.lit(depth), F.lit(max_tracked))
    estimates = materialize(
        articles.groupBy(GROUP).agg(
            top_k.alias("frequent"), F.count("*").alias("total")
        )
    )
    top_k_views = F.aggregate(
        "frequent.count", F.lit(0).cast("long"), lambda acc, x: acc + x
    )
    incomplete = estimates.where(
        (F.size("frequent") < depth) & (top_k_views != F.col("total"))
    )
    name_rank = F.dense_rank().over(Window.partitionBy(GROUP).orderBy("page"))
    fallback_counts = (
        articles.join(
            broadcast_if_small(incomplete.select(*GROUP, "frequent.item")), GROUP
        )
        .where(~F.array_contains("item", F.col("page")))
        .select(*GROUP, "page", name_rank.alias("place"))
        .where(F.col("place") <= depth)
        .groupBy(*GROUP, "page")
        .count()
    )
    counts = estimates.select(*GROUP, F.inline("frequent").alias("page", "views"))
    return top_pages(counts.union(fallback_counts), depth)


def _distinct_sketch(column: str) -> Column:
    # Hash the values first, because the sketch ignores empty strings.
    return F.hll_sketch_agg(
        F.when(F.col(column).isNotNull(), F.xxhash64(column)), HLL_BITS
    )


def reader_sketches(views: DataFrame, windows: Windows = HOURLY) -> DataFrame:
    """Count article ``views`` and build an HLL ``sketch`` of readers per window and industry."""
    aggregates = {"views": F.count("*"), "sketch": _distinct_sketch("user_name")}
    return aggregate_windows(
        views, windows, ["industry"], aggregates, where=is_article()
    )


def combine_reader_sketches(sketches: DataFrame, span: timedelta = DAY) -> DataFrame:
    """Merge sketches to estimate distinct ``readers`` per ``span`` without rescanning the views."""
    start = floor_to(F.col(WINDOW_START), to_millis(span)).alias(WINDOW_START)
    return sketches.groupBy(start, "industry").agg(
        F.sum("views").alias("views"),
        F.hll_sketch_estimate(F.hll_union_agg("sketch")).alias("readers"),
    )


def approx_vocabulary(documents: DataFrame, by: str) -> DataFrame:
    """Return the exact ``words`` count and approximate ``unique_words`` count per collection."""
    return (
        documents.select(by, F.explode_outer(words("text")).alias("word"))
        .groupBy(by)
        .agg(
            F.count("word").alias("words"),
            F.hll_sketch_estimate(_distinct_sketch("word")).alias("unique_words"),
        )
    )


def approx_quantiles(
    df: DataFrame,
    group_cols: Sequence[str],
    column: str,
    quantiles: Mapping[str, float],
    rank_error: float,
) -> DataFrame:
    """Return each group's ``count`` and integer quantiles, accurate to within ``rank_error``.

    A KLL sketch preserves 64-bit precision, whereas ``percentile_approx`` casts values to double.
    """
    sketch_size = min(math.ceil(KLL_SIZE_FACTOR / rank_error), MAX_KLL_SIZE)
    estimates = F.kll_sketch_get_quantile_bigint(
        "sketch", F.lit(list(quantiles.values()))
    )
    return (
        df.where(F.col(column).isNotNull())
        .groupBy(*group_cols)
        .agg(
            F.count("*").alias("count"),
            F.kll_sketch_agg_bigint(column, sketch_size).alias("sketch"),
        )
        .withColumn("estimates", estimates)
        .select(
            *group_cols,
            "count",
            *(F.get("estimates", i).alias(q) for i, q in enumerate(quantiles)),
        )
    )
