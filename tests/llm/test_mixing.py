"""Test source mixing: target sizes, sampling error and per-document sampling probability."""

import random
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from tests.llm.support import with_conflicting_columns
from tests.support import assert_rows, create_df
from windrow.llm import mixing
from windrow.llm.mixing import apply_mix, cycling_weights, named_weights, plan_mix
from windrow.session import with_settings

SOURCE_DOCS_SCHEMA = "doc_id bigint, source string, text string"


def make_sized_docs(spark, sizes):
    return create_df(
        spark,
        [(n, s, "w " * size) for n, (s, size) in enumerate(sizes)],
        SOURCE_DOCS_SCHEMA,
    )


def test_excess_is_redistributed_until_no_source_exceeds_its_cap(spark):
    # Weights: B=3, a=1, é=2, null=3. Of 300 words, B is capped at 20, then null at 120; 160 remain.
    docs = make_sized_docs(spark, [("a", 60), ("B", 10), ("é", 70), (None, 60)])
    plan = plan_mix(docs, cycling_weights([3, 1, 2]), scale=1.5)
    expected = [
        ("a", 160 / 3, 60),
        ("B", 20.0, 20),
        ("é", 320 / 3, 140),
        (None, 120.0, 120),
    ]
    assert_rows(plan.select("source", "target", "taken"), expected)


def test_weights_cycle_across_range_partitions(spark):
    no_coalesce_spark = with_settings(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    )
    sources = [*sorted(f"host{i}" for i in range(299)), None]
    docs = make_sized_docs(
        no_coalesce_spark, [(source, 2) for source in reversed(sources)]
    )
    plan = plan_mix(docs, cycling_weights([3, 1, 2]))
    assert_rows(
        plan.select("source", "target"), list(zip(sources, [3.0, 1.0, 2.0] * 100))
    )


def test_plan_is_deterministic_and_within_half_a_document_of_each_target(
    spark, monkeypatch
):
    monkeypatch.setattr(mixing, "FAN_IN", 8)
    rng = random.Random(0)
    sizes = [(rng.choice("aaabcd"), int(rng.lognormvariate(2, 1))) for _ in range(3000)]
    docs = make_sized_docs(spark, sizes)
    weight = named_weights({"a": 1, "b": 1, "c": 0.7}, default=0.2)
    plan = plan_mix(docs, weight, scale=0.8).collect()
    by_source = defaultdict(list)
    for row in plan:
        by_source[row.source].append(row)
        assert abs(row.copies - row.target / row.source_size) < 1
    for rows in by_source.values():
        abs_error = abs(sum(row.taken for row in rows) - rows[0].target)
        assert abs_error <= max(row.size for row in rows) / 2
    assert_rows(plan_mix(docs.repartition(5), weight, scale=0.8), plan)


def test_sampling_probability_is_independent_of_document_size(spark):
    docs = make_sized_docs(spark, [("a", size) for size in (1, 8, 40) * 2000])
    plan = plan_mix(docs, F.lit(1), scale=0.3, seed=5)
    for _, sampling_rate in plan.groupBy("size").agg(F.avg("copies")).collect():
        assert sampling_rate == pytest.approx(0.3, abs=0.035)


def test_edge_case_rows_are_resampled_as_planned(spark):
    rows = [(1, "a", "x y"), (1, "a", "x y"), (None, None, "x\x0by"), (2, None, None)]
    rows += [(1, "a", "z"), (3, "unwanted", "w " * 200_000), (4, "wordless", "")]
    docs = with_conflicting_columns(create_df(spark, rows, SOURCE_DOCS_SCHEMA))
    plan = plan_mix(docs, named_weights({"unwanted": -1}, default=1))
    expected = [(1, 2, 4), (1, 2, 4), (1, 1, 2), (None, 2, 4)]
    expected += [(2, 0, 0), (3, 200_000, 0), (4, 0, 0)]
    assert_rows(plan.select("doc_id", "size", "taken"), expected)
    mixed_df = apply_mix(docs, plan)
    assert mixed_df.dtypes == docs.dtypes
    assert Counter(row.doc_id for row in mixed_df.collect()) == {1: 6, None: 2, 2: 2}


def test_empty_input_returns_no_rows(spark):
    assert plan_mix(make_sized_docs(spark, []), F.lit(1)).collect() == []
