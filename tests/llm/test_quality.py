"""Tests for the quality model, using synthetic prose and junk text."""

import random

import pytest

from tests.llm.support import (
    EDGE_CASE_TEXTS,
    documents,
    random_words,
    with_conflicting_columns,
)
from tests.support import assert_rows, create_df
from windrow.llm.quality import drop_low_quality, score_quality, train_quality_model

LABELS = "doc_id bigint, quality int"


def prose(chance, words=30):
    return " ".join(
        " ".join(random_words(chance, 10)).capitalize() + "."
        for _ in range(words // 10)
    )


def junk(chance, words=30):
    tokens = random_words(chance, words)
    return chance.choice(
        ["!! ".join(tokens).upper(), " | ".join(tokens), " ".join(tokens[:1] * words)]
    )


def corpus(seed, size=120):
    rng = random.Random(seed)
    generators = [prose if n % 3 else junk for n in range(size)]
    texts = [
        "\n".join(generator(rng) for _ in range(rng.randint(1, 5)))
        for generator in generators
    ]
    return texts, [int(generator is prose) for generator in generators]


@pytest.fixture(scope="module")
def model(spark):
    texts, labels = corpus(0)
    edge_case_labels = [(None, 1), (1, None), (1, 1), (2, 7), (len(texts), 1), (-5, 0)]
    docs = with_conflicting_columns(documents(spark, [*texts, None]))
    return train_quality_model(
        docs, create_df(spark, [*enumerate(labels), *edge_case_labels], LABELS)
    )


def test_classifies_held_out_documents(spark, model):
    texts, labels = corpus(1)
    filtered_df = drop_low_quality(documents(spark, texts), model).select("doc_id")
    assert_rows(filtered_df, [(n,) for n, label in enumerate(labels) if label])


def test_lines_are_scored_individually_and_weighted_by_length(spark, model):
    rng = random.Random(2)
    mostly_good = [junk(rng), "", prose(rng, 400), junk(rng)]
    mostly_bad = [prose(rng), junk(rng, 400), prose(rng)]
    docs = documents(spark, map("\n".join, (mostly_good, mostly_bad)))
    good, bad = score_quality(docs, model).sort("doc_id").collect()
    assert list(map(round, good.line_scores + bad.line_scores)) == [0, 1, 0, 1, 0, 1]
    assert bad.score < 0.3 and good.score > 0.7


def test_handles_edge_case_rows(spark, model):
    rng = random.Random(3)
    long_text = "\n".join(prose(rng, 10) for _ in range(20_000))
    docs = with_conflicting_columns(documents(spark, [*EDGE_CASE_TEXTS, long_text]))
    rows = (
        score_quality(docs.union(docs), model)
        .select("doc_id", "score")
        .sort("doc_id")
        .collect()
    )
    scores = [row.score for row in rows[::2]]
    assert rows[::2] == rows[1::2] and all(0 <= score <= 1 for score in scores)
    assert scores[:4] == [0] * 4 and scores[-1] > 0.9
    assert drop_low_quality(docs, model).dtypes == docs.dtypes
    assert score_quality(docs.limit(0), model).count() == 0


def test_training_without_labels_gives_neutral_scores(spark):
    docs = documents(spark, ["any text", "at\nall"])
    model = train_quality_model(docs, create_df(spark, [], LABELS))
    assert_rows(score_quality(docs, model).select("score"), [(0.5,), (0.5,)])
