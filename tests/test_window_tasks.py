"""Test how rows in overlapping windows are partitioned across tasks."""

import pytest
from pyspark.sql import functions as F

from tests.awkward_tables import generate_edge_case_tables, write_tables
from tests.support import (
    T0,
    assert_rows,
    connect_duckdb,
    get_executed_plan,
    get_reference_sql,
)
from windrow.jobs.articles import count_views
from windrow.operators.windows import Windows
from windrow.plans.catalog import named_queries

ROWS_PER_TASK = "windrow.operators.windows.WINDOW_ROWS_PER_TASK"


def single_views(spark, pages, industries=1):
    """Create one view per page, all with the same timestamp."""
    return spark.range(pages).select(
        F.timestamp_millis(F.lit(T0)).alias("ts"),
        (F.col("id") % industries).cast("string").alias("industry"),
        F.col("id").cast("string").alias("page"),
        F.lit("ARTICLE").alias("flags"),
    )


def partition_sizes(df):
    return [
        row["count"] for row in df.groupBy(F.spark_partition_id()).count().collect()
    ]


def test_high_window_fanout_is_distributed_across_partitions(spark):
    sizes = partition_sizes(count_views(single_views(spark, 5_000), Windows(600, 1)))
    assert sum(sizes) == 3_000_000
    assert max(sizes) < 1_500_000


@pytest.mark.parametrize("pages", [2_000, 8_000])
def test_partition_size_stays_bounded_as_page_count_grows(spark, monkeypatch, pages):
    monkeypatch.setattr(ROWS_PER_TASK, 1_000)
    sizes = partition_sizes(count_views(single_views(spark, pages), Windows(60, 10)))
    assert sum(sizes) == 6 * pages
    assert max(sizes) < 1_500


def test_industry_is_split_only_at_range_partition_boundaries(spark, monkeypatch):
    monkeypatch.setattr(ROWS_PER_TASK, 1_000)
    counts_df = count_views(single_views(spark, 2_000, industries=5), Windows(60, 10))
    assignments = (
        counts_df.select(F.spark_partition_id(), "industry").distinct().collect()
    )
    partition_ids = {partition_id for partition_id, _ in assignments}
    assert 5 < len(partition_ids) <= len(assignments) < len(partition_ids) + 5


@pytest.mark.parametrize(
    "name",
    [
        "top_articles_hopping",
        "top_symbols_hopping",
        "aggregate_windows",
        "count_ticks_no_grace",
    ],
)
def test_results_match_reference_with_small_partitions(
    spark, tmp_path, monkeypatch, name
):
    monkeypatch.setattr(ROWS_PER_TASK, 50)
    folder = write_tables(tmp_path, generate_edge_case_tables(seed=2))
    result_df = named_queries()[name](spark, folder)
    assert "Exchange rangepartitioning" in get_executed_plan(result_df)
    assert_rows(
        result_df, connect_duckdb(folder).execute(get_reference_sql(name)).fetchall()
    )
