"""Test near-duplicate text detection against all-pairs comparison. All texts are synthetic."""

import random
from fractions import Fraction
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.support import (
    DOCUMENTS,
    EDGE_CASE_TEXTS,
    brute_force_groups,
    documents,
    reference_components,
    many_examples,
    random_words,
    shingle_set,
    with_conflicting_columns,
)
from tests.support import assert_rows, create_df
from windrow.llm import jaccard_join
from windrow.llm.cells import assign_cells
from windrow.llm.components import connected_components, local_component_ids
from windrow.llm.jaccard_join import drop_near_duplicates, near_duplicate_groups
from windrow.llm.prefix_tree import find_similar_pairs
from windrow.llm.ragged import RaggedArray
from windrow.llm.shingles import Shingler


@many_examples
@given(st.lists(st.text("aAbéÉ \n\x0b ", max_size=25), max_size=8), st.integers(1, 5))
def test_shingle_hashing_preserves_intersection_sizes(texts, width):
    sets = Shingler(width).sets(pa.array(texts, pa.string()))
    hashed = [set(row.tolist()) for row in sets.rows()]
    raw = [shingle_set(text, width) for text in texts]
    assert [len(a & b) for a in hashed for b in hashed] == [
        len(a & b) for a in raw for b in raw
    ]


@settings(max_examples=200)
@given(
    st.lists(
        st.tuples(st.sets(st.integers(-4, 6), min_size=1), st.integers(1, 3)),
        min_size=1,
    ),
    st.sampled_from([Fraction(1, 3), Fraction(3, 4), Fraction(1)]),
)
def test_prefix_tree_returns_each_similar_pair_once(members, similarity):
    sets, roles = zip(*members)
    indexed, probes = (np.flatnonzero(np.array(roles) & role) for role in (1, 2))
    ragged = RaggedArray.from_lists(pa.array(map(sorted, sets)))
    expected = [
        [a, b]
        for a, b in combinations(range(len(sets)), 2)
        if (a in indexed and b in probes or b in indexed and a in probes)
        and len(sets[a] & sets[b]) >= similarity * len(sets[a] | sets[b])
    ]
    assert (
        sorted(
            map(sorted, zip(*find_similar_pairs(ragged, indexed, probes, similarity)))
        )
        == expected
    )


def test_connected_components_of_path_star_and_random_graphs(spark):
    rng = random.Random(0)
    path = rng.sample(range(-40, 0), 40)
    edges = [*zip(path, path[1:]), *((n, n + 1) for n in range(40)), (50, 50)]
    edges += [(199, n) for n in range(100, 199)]
    edges += [(rng.randrange(200, 300), rng.randrange(200, 300)) for _ in range(70)]
    ids = np.arange(-40, 300)
    expected = reference_components(ids.tolist(), edges)
    assert local_component_ids(ids, *(np.array(edges).T + 40)).tolist() == list(
        expected.values()
    )
    result_df = connected_components(create_df(spark, edges, "id bigint, other bigint"))
    assert_rows(result_df, [(n, root) for n, root in expected.items() if n != root])


def test_items_sharing_a_key_are_paired_exactly_once(spark):
    rng = random.Random(0)
    keys = {n: {rng.randrange(90) for _ in range(rng.randrange(4))} for n in range(80)}
    items = create_df(
        spark,
        [(n, list(item_keys)) for n, item_keys in keys.items()],
        "id long, keys array<long>",
    )
    candidate_pairs = [
        (a.id, b.id)
        for a, b in combinations(sorted(assign_cells(items).collect()), 2)
        if a.cell == b.cell and (a.resident or b.resident)
    ]
    assert len(candidate_pairs) == len(set(candidate_pairs))
    assert set(candidate_pairs) >= {
        (a, b) for a, b in combinations(keys, 2) if keys[a] & keys[b]
    }


def make_adversarial_corpus():
    """Generate borderline duplicates, an edit chain, a dense cluster and boilerplate-heavy texts."""
    rng = random.Random(1)

    def apply_random_edits(words, num_edits):
        words = list(words)
        for _ in range(num_edits):
            index = rng.randrange(len(words))
            words[index : index + 1] = random_words(rng, rng.randint(0, 2))
        return words

    texts = []
    for length in (8, 20, 60, 60, 200, 2500):
        original = random_words(rng, length)
        texts += [
            apply_random_edits(original, rng.randint(0, 1 + length // 25))
            for _ in range(10)
        ]
    texts.append(random_words(rng, 100))
    for _ in range(20):
        texts.append(apply_random_edits(texts[-1], 2))
    cluster_base = random_words(rng, 120)
    boilerplate = random_words(rng, 60)
    texts += [apply_random_edits(cluster_base, rng.randint(0, 5)) for _ in range(90)]
    texts += [boilerplate + random_words(rng, rng.randint(3, 40)) for _ in range(50)]
    rng.shuffle(texts)
    return [" ".join(words) for words in texts] + EDGE_CASE_TEXTS * 2


@pytest.mark.parametrize(
    ("words", "percent", "block_size", "most_frequent"),
    [(5, 75, 256, 10**6), (5, 75, 8, 1), (2, 60, 8, 3000)],
)
def test_groups_match_brute_force(
    spark, monkeypatch, words, percent, block_size, most_frequent
):
    monkeypatch.setattr(jaccard_join, "MAX_FREQUENT_SHINGLES", most_frequent)
    texts = make_adversarial_corpus()
    result_df = near_duplicate_groups(
        documents(spark, texts),
        words=words,
        similarity=percent / 100,
        block_size=block_size,
    )
    assert_rows(
        result_df,
        [row[:3] for row in brute_force_groups(enumerate(texts), words, percent)],
    )


def test_every_link_is_counted_once(spark):
    texts = make_adversarial_corpus()
    result_df = near_duplicate_groups(
        documents(spark, texts), count_links=True, block_size=16
    )
    assert_rows(result_df, brute_force_groups(enumerate(texts)))


def test_heavily_repeated_rows_count_as_duplicates(spark):
    rows = [(1, "a b c d e f g h")] * 20_000 + [
        (2, "a b c d e f g"),
        (3, "something else"),
    ]
    result_df = near_duplicate_groups(
        create_df(spark, rows, DOCUMENTS), count_links=True
    )
    expected = [(1, 1, 20_000, 20_000), (2, 1, 20_000, 1), (3, 3, 0, 1)]
    assert_rows(
        result_df.groupBy("doc_id", "component_id", "n_links").count(), expected
    )


def test_deduplication_keeps_one_row_per_group(spark):
    rows = [
        (7, "a b c d e f g h"),
        (9, "A B\tc d e f\ng"),
        (8, "a b c d e f"),
        *[(3, "said twice")] * 2,
        (4, "one id"),
        (4, "two texts"),
        *[(None, "said twice")] * 2,
        (1, None),
        (2, None),
    ]
    docs = with_conflicting_columns(
        create_df(spark, rows, DOCUMENTS).select("text", "doc_id")
    )
    deduplicated_df = drop_near_duplicates(docs)
    assert deduplicated_df.dtypes == docs.dtypes
    # A Jaccard similarity of 3/4 exactly meets the threshold; 2/3 falls below it.
    assert_rows(
        deduplicated_df.select("doc_id", "text"), [rows[0], *rows[2:4], *rows[6:]]
    )


def test_empty_input_returns_no_rows(spark):
    assert near_duplicate_groups(documents(spark, [])).collect() == []
