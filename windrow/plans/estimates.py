"""Queries that return estimates: sketch-based aggregates, PageRank and two forecasts."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from windrow.functions.text import file_text
from windrow.functions.time import DAY
from windrow.jobs import forecasts, page_flow, sketches
from windrow.jobs.articles import HOURLY, count_views, filter_articles
from windrow.jobs.ticks import complete_ticks
from windrow.operators.lateness import audit_lateness
from windrow.operators.windows import (
    WINDOW_START,
    count_windows,
    tumbling_windows,
    with_windows,
)
from windrow.plans.workspace import Workspace
from windrow.session import materialize
from windrow.sources.tables import read_table, ensure_parallelism


def _read_page_views(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "page_views")


def approx_top_articles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each industry's daily top 100, with counts within 0.1% of the group's views."""
    return sketches.approx_top_articles(
        _read_page_views(spark, data_dir), tumbling_windows(DAY)
    )


def approx_unique_readers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each industry's daily distinct article readers from stored hourly sketches."""
    sketch_table = Workspace(spark, "approx_unique_readers").table(
        "sketches", sketches.READER_SKETCHES
    )
    sketch_table.append(sketches.reader_sketches(_read_page_views(spark, data_dir)))
    return sketches.combine_reader_sketches(sketch_table.read())


def approx_unique_words(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count total words and estimate distinct words in each folder's decodable files."""
    files = ensure_parallelism(read_table(spark, data_dir, "text_files"))
    texts = files.select("folder", file_text(F.col("file_bytes")).alias("text"))
    return sketches.approx_vocabulary(texts.where(F.col("text").isNotNull()), "folder")


def approx_delay_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the p50, p90 and p99 delay of late page views per partition."""
    late_views = audit_lateness(_read_page_views(spark, data_dir)).where(
        F.col("delay_ms") > 0
    )
    quantiles = {"p50_ms": 0.5, "p90_ms": 0.9, "p99_ms": 0.99}
    estimates = sketches.approx_quantiles(
        late_views, ["partition_no"], "delay_ms", quantiles, 0.001
    )
    return estimates.withColumnRenamed("count", "late_records")


def approx_tick_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each symbol's hourly p05, p50 and p95 quotes, which are robust to outliers."""
    ticks = with_windows(complete_ticks(read_table(spark, data_dir, "ticks")), HOURLY)
    group_cols = ["symbol", WINDOW_START]
    quantiles = {"p05": 0.05, "p50": 0.5, "p95": 0.95}
    estimates = sketches.approx_quantiles(
        ticks, group_cols, "tick_value", quantiles, 0.01
    )
    return estimates.withColumnRenamed("count", "ticks")


def page_flow_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each article's PageRank from readers' page-to-page transitions."""
    return page_flow.compute_pagerank(_read_page_views(spark, data_dir))


def industry_views_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return forecast and actual hourly article views per industry for the last full day."""
    articles = filter_articles(_read_page_views(spark, data_dir))
    counts = materialize(count_windows(articles, HOURLY, ["industry"], "views"))
    return forecasts.forecast_industry_views(counts, forecasts.last_full_day(counts))


def next_hour_top_articles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each industry's top 10 for every hour of the last full day, alongside actual views."""
    counts = materialize(count_views(_read_page_views(spark, data_dir)))
    return forecasts.predict_top_articles(counts, forecasts.last_full_day(counts))
