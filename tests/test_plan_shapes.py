"""Test the physical plan properties that the jobs rely on at scale."""

import pytest

from tests.support import get_executed_plan
from windrow.jobs import articles
from windrow.plans.catalog import named_queries
from windrow.sources.tables import read_table


@pytest.fixture
def plan(spark, data_dir):
    return lambda name: get_executed_plan(named_queries()[name](spark, data_dir))


def test_ranking_prunes_aggregates_and_limits_before_shuffle(spark, data_dir):
    plan_text = get_executed_plan(
        articles.top_articles(read_table(spark, data_dir, "page_views"))
    )
    assert plan_text.count("Exchange hashpartitioning") == 2
    assert "StringContains(flags,ARTICLE)" in plan_text
    assert "user_name" not in plan_text
    assert "partial_count" in plan_text
    assert "100, Partial" in plan_text
    assert "Python" not in plan_text


@pytest.mark.parametrize(
    "name",
    [
        "drop_late",
        "read_page_views",
        "read_ticks",
        "read_timed_events",
        "with_event_time",
    ],
)
def test_records_are_not_shuffled(plan, name):
    plan_text = plan(name)
    assert "Exchange hashpartitioning" not in plan_text
    assert "Python" not in plan_text


def test_hopping_windows_are_exploded_after_first_aggregation(plan):
    plan_text = plan("count_ticks")
    assert plan_text.index("Generate explode") < plan_text.rindex("partial_count")


@pytest.mark.parametrize("name", ["audit_lateness", "tick_count_changelog"])
def test_ordered_scans_are_partitioned_by_block(plan, name):
    window_subplan = plan(name).partition("Window [")[2]
    upstream_exchange = window_subplan.partition("Exchange hashpartitioning")[
        2
    ].splitlines()[0]
    assert "_block" in upstream_exchange


@pytest.mark.parametrize("name", ["industry_hourly_traffic"])
def test_branches_reuse_shuffle_exchange(spark, data_dir, name):
    result_df = named_queries()[name](spark, data_dir)
    result_df.collect()
    assert "ReusedExchange" in get_executed_plan(result_df)
