"""Test resend deduplication against a Python reference, plus its shuffle and skew handling.

The user names are synthetic test data.
"""

import random
from collections import defaultdict

import pytest

from tests.support import (
    LONG_MAX,
    LONG_MIN,
    T0,
    assert_rows,
    at,
    create_df,
    get_executed_plan,
    view,
)
from windrow.operators import changelog
from windrow.operators.changelog import deduplicate_resends
from windrow.sources.schemas import PAGE_VIEWS

CONTENT = ["ts", "user_name", "page", "industry", "flags"]


def reference_send_counts(log_df):
    offsets_by_key = defaultdict(list)
    for offset, *key in log_df.collect():
        offsets_by_key[tuple(key)].append(offset)
    return [
        (
            *key,
            min(set(offsets) - {None}, default=None),
            len(set(offsets)),
            len(offsets),
        )
        for key, offsets in offsets_by_key.items()
    ]


@pytest.mark.parametrize("flood", [0, 1000])
def test_handles_nulls_resends_and_exact_duplicates(spark, flood):
    choose = random.Random(0).choice
    offsets = [None, LONG_MIN, 0, 1, LONG_MAX]
    column_values = [
        offsets,
        [None, 0, 1],
        [None, at(-1), at(T0)],
        *[[None, "", "a", "A"]] * 4,
    ]
    rows = [tuple(map(choose, column_values)) for _ in range(4000)]
    rows += [view(choose([n, *offsets]), T0, "hot", flags=None) for n in range(flood)]
    log_df = create_df(spark, rows, PAGE_VIEWS)
    assert_rows(deduplicate_resends(log_df, CONTENT), reference_send_counts(log_df))


def test_empty_input_returns_no_rows(spark):
    assert_rows(deduplicate_resends(create_df(spark, [], PAGE_VIEWS), CONTENT), [])


def test_views_are_shuffled_once(spark):
    rows = [view(n, T0 + n // 2, "a") for n in range(4000)]
    deduplicated_df = deduplicate_resends(create_df(spark, rows, PAGE_VIEWS), CONTENT)
    assert len(deduplicated_df.collect()) == 2000
    final_plan = (
        get_executed_plan(deduplicated_df).partition("Initial Plan")[0].splitlines()
    )
    assert sum("Exchange" in line and "user_name" in line for line in final_plan) == 1


@pytest.mark.parametrize("sends", [1, 1000])
def test_skewed_key_is_not_sorted_in_single_task(spark, monkeypatch, sends):
    original_sends_by_sorting = changelog._sends_by_sorting
    sorted_pages = set()

    def spy_sends_by_sorting(df, keys):
        sorted_pages.update(row.page for row in df.collect())
        return original_sends_by_sorting(df, keys)

    monkeypatch.setattr(changelog, "_sends_by_sorting", spy_sends_by_sorting)
    rows = [view(n % sends, T0, "hot") for n in range(1000)]
    rows += [view(n, T0 + n, "ordinary") for n in range(1000, 5000)]
    log_df = create_df(spark, rows, PAGE_VIEWS)
    assert_rows(deduplicate_resends(log_df, CONTENT), reference_send_counts(log_df))
    assert sorted_pages == {"ordinary"}
