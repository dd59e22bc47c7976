"""Tests for shard balancing, slot numbering and the placement of duplicate texts."""

import random
from collections import defaultdict

import pytest

from tests.llm.support import (
    DOCUMENTS,
    EDGE_CASE_TEXTS,
    documents,
    with_conflicting_columns,
)
from tests.support import assert_rows, create_df
from windrow.llm import sharding
from windrow.llm.sharding import assign_shards, write_shards


def shard_sizes(rows):
    """Return each shard's size in bytes, asserting that its slots are contiguous from zero."""
    shards = defaultdict(list)
    for row in rows:
        shards[row.shard].append(row)
    for shard_rows in shards.values():
        assert sorted(row.slot for row in shard_rows) == list(range(len(shard_rows)))
    return {
        shard: sum(row.size for row in shard_rows)
        for shard, shard_rows in shards.items()
    }


def make_skewed_texts(count):
    rng = random.Random(0)
    return [f"{n} " + "x" * int(rng.lognormvariate(4, 1)) for n in range(count)]


@pytest.mark.parametrize("samples_per_range", [8, 0.3])
def test_shards_are_balanced_with_heavily_duplicated_text(
    spark, monkeypatch, samples_per_range
):
    # The low sampling rate produces many oversized ranges.
    monkeypatch.setattr(sharding, "SAMPLES_PER_RANGE", samples_per_range)
    texts = make_skewed_texts(5000)
    rows = assign_shards(
        documents(spark, texts + texts[:500] + ["y" * 90] * 3000), 8
    ).collect()
    sizes = shard_sizes(rows)
    assert len(rows) == 8500 and sorted(sizes) == list(range(8))
    assert max(sizes.values()) < 1.06 * min(sizes.values())
    text_shard_pairs = {(row.text, row.shard) for row in rows if row.text[0] != "y"}
    assert len(text_shard_pairs) == len(texts)


def test_duplicate_rows_are_split_independently_of_input_partitioning(spark):
    rows = [
        *enumerate(make_skewed_texts(4000)),
        *[(7, "y" * 90), (None, "z" * 200)] * 1500,
    ]
    docs = create_df(spark, rows, DOCUMENTS)
    sharded_df = assign_shards(docs, 8)
    assert sharded_df.columns == ["doc_id", "text", "size", "shard", "slot"]
    sharded_rows = sharded_df.collect()
    assert_rows([row[:2] for row in sharded_rows], rows)
    sizes = shard_sizes(sharded_rows)
    assert len(sizes) == 8 and max(sizes.values()) < 1.06 * min(sizes.values())
    assert_rows(assign_shards(docs.repartition(5), 8), sharded_rows)


def test_written_shards_do_not_depend_on_partitioning(spark, tmp_path):
    docs = documents(spark, make_skewed_texts(300))
    path = str(tmp_path / "shards")
    write_shards(docs.repartition(7), path, 3)
    expected = assign_shards(docs, 3)
    assert_rows(spark.read.parquet(path).select(expected.columns), expected.collect())


def test_handles_edge_case_rows(spark):
    rows = [*enumerate(EDGE_CASE_TEXTS), (None, None), (-1, "é" * 500_000)] * 2
    sharded_rows = assign_shards(
        with_conflicting_columns(create_df(spark, rows, DOCUMENTS)), 8
    ).collect()
    assert set(shard_sizes(sharded_rows)) <= set(range(8))
    expected = [(doc_id, len((text or "").encode()) + 1) for doc_id, text in rows]
    assert_rows([(row.doc_id, row.size) for row in sharded_rows], expected)


@pytest.mark.parametrize("count", [0, 1])
def test_handles_empty_and_single_row_input(spark, count):
    sharded_df = assign_shards(documents(spark, ["a"] * count), 8)
    assert_rows(sharded_df.select("size", "slot"), [(2, 0)] * count)
