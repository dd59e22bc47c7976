"""Test embedding deduplication and nearest-neighbour search against all-pairs comparison."""

from itertools import product

import numpy as np
import pytest

from tests.llm.support import EMBEDDINGS, reference_components, with_conflicting_columns
from tests.support import assert_rows, create_df
from windrow.llm import cap_filters, neighbours
from windrow.llm.cap_filters import SphericalCapFilters
from windrow.llm.embedding_duplicates import embedding_groups
from windrow.llm.neighbours import nearest_neighbours
from windrow.llm.vectors import l2_normalize

INVALID_VECTORS = [
    None,
    [],
    [0.0, -0.0],
    [1.0, None],
    [1.0, float("nan")],
    [float("-inf"), 1.0],
]


def vectors_at_cosine(unit_vectors, cosine, rng):
    orthogonal = rng.normal(size=unit_vectors.shape)
    orthogonal = l2_normalize(
        orthogonal
        - unit_vectors * (unit_vectors * orthogonal).sum(axis=1, keepdims=True)
    )
    return cosine * unit_vectors + np.sqrt(1 - cosine**2) * orthogonal


def table(spark, vectors):
    return create_df(spark, enumerate(vectors.tolist()), EMBEDDINGS)


def test_list_decoding_returns_exactly_the_caps_containing_each_point(monkeypatch):
    monkeypatch.setattr(cap_filters, "MIN_WORDS", 12)
    filters = SphericalCapFilters(count=1, width=48, cosine=0.95, recall=0.9, seed=0)
    directions = np.array(
        [np.concatenate(codewords) for codewords in product(*filters._subcodes)]
    )
    points = l2_normalize(np.random.default_rng(1).normal(size=(200, 48))).astype(
        np.float32
    )
    expected = np.argwhere(points @ directions.T >= filters._threshold)
    assert sorted(filters.decode(points).T.tolist()) == expected.tolist() != []


@pytest.mark.parametrize(("count", "width"), [(100, 3), (50_000, 64), (10**7, 384)])
def test_filters_have_high_recall_at_threshold_and_few_false_positives(count, width):
    rng = np.random.default_rng(2)
    filters = SphericalCapFilters(count, width, cosine=0.95, recall=0.995, seed=0)
    unit_vectors = l2_normalize(rng.normal(size=(400, width)))
    base_caps, near_caps, far_caps = (
        [
            set(row.tolist())
            for row in filters.passed(
                vectors_at_cosine(unit_vectors, cosine, rng)
            ).rows()
        ]
        for cosine in (1, 0.95, 0)
    )
    assert np.mean(list(map(set.isdisjoint, base_caps, near_caps))) < 0.02
    assert np.mean(list(map(set.isdisjoint, base_caps, far_caps))) > 0.99


@pytest.mark.parametrize("block_size", [512, 16])
def test_link_counts_and_groups_match_brute_force(spark, block_size):
    rng = np.random.default_rng(3)
    base = l2_normalize(rng.normal(size=(120, 64)))
    chain = [base[:1]]
    for _ in range(8):
        chain.append(vectors_at_cosine(chain[-1], 0.96, rng))
    # Half of the cluster is close enough to its centre to skip pairwise comparison.
    cluster = vectors_at_cosine(
        base[[1] * 100], rng.uniform(0.96, 0.999, (100, 1)), rng
    )
    borderline = [
        vectors_at_cosine(base[2:22], 0.951, rng),
        vectors_at_cosine(base[22:42], 0.949, rng),
    ]
    duplicates = [base[42:45], base[42:45], base[45:48] * 1e20, cluster[:5]]
    vectors = rng.permutation(
        np.vstack([base, *chain, cluster, *borderline, *duplicates])
    )

    unit_vectors = l2_normalize(vectors.astype(np.float32).astype(float))
    adjacency = unit_vectors @ unit_vectors.T >= 0.95
    components = reference_components(
        range(len(unit_vectors)), np.argwhere(adjacency).tolist()
    )
    expected = [
        (n, int(adjacency[n].sum()) - 1, components[n], components[n] == n)
        for n in components
    ]
    result_df = embedding_groups(
        table(spark, vectors), recall=0.999_999, block_size=block_size
    )
    assert_rows(result_df, expected)


def test_invalid_vectors_have_no_links(spark):
    rows = [
        *enumerate(INVALID_VECTORS * 2),
        *[(20, [1.0, 0.0])] * 2,
        (21, [3.0]),
        (None, [1.0, 0.0]),
    ]
    expected = [(n, 0, n, True) for n in (*range(2 * len(INVALID_VECTORS)), None)]
    expected += [(20, 1, 20, True), (20, 1, 20, True), (21, 1, 20, False)]
    assert_rows(
        embedding_groups(with_conflicting_columns(create_df(spark, rows, EMBEDDINGS))),
        expected,
    )


@pytest.mark.parametrize("block_values", [1 << 21, 700])
def test_neighbours_are_exact(spark, monkeypatch, block_values):
    monkeypatch.setattr(neighbours, "LISTS_PER_MERGE", 4)
    rng = np.random.default_rng(4)
    base = rng.normal(size=(250, 16)) * rng.lognormal(size=(250, 1))
    # Duplicates produce ties, and differences within the cluster are lost in quantization.
    cluster = base[0] * 9 + rng.normal(size=(100, 16)) * 1e-4
    vectors = rng.permutation(np.vstack([base, cluster, cluster[:30]])).astype(
        np.float32
    )
    embeddings = table(spark, vectors)

    expected = []
    for query_id in range(0, len(vectors), 5):
        scores = (
            (vectors.astype(float) * vectors[query_id]).cumsum(axis=1)[:, -1].tolist()
        )
        top_k = sorted((-score, n) for n, score in enumerate(scores) if n != query_id)[
            :20
        ]
        expected += [
            (query_id, rank, n, -neg_score)
            for rank, (neg_score, n) in enumerate(top_k, 1)
        ]
    queries = embeddings.where("vec_id % 5 = 0")
    assert_rows(
        nearest_neighbours(queries, embeddings, 20, block_values=block_values), expected
    )


def test_search_excludes_invalid_vectors(spark):
    rows = [
        *enumerate(INVALID_VECTORS),
        *[(10, [1.0, 2.0])] * 2,
        (11, [-3.0]),
        (None, [1.0, 1.0]),
    ]
    embeddings = with_conflicting_columns(create_df(spark, rows, EMBEDDINGS))
    result_df = nearest_neighbours(embeddings, embeddings, 5)
    assert_rows(result_df, [(10, 1, 11, -3.0), (11, 1, 10, -3.0)])


def test_empty_input_returns_no_rows(spark):
    empty_df = create_df(spark, [], EMBEDDINGS)
    assert embedding_groups(empty_df).collect() == []
    assert nearest_neighbours(empty_df, empty_df, 3).collect() == []
