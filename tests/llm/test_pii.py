"""Test PII detection and masking. All names, addresses, numbers and credentials are synthetic."""

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.support import (
    EDGE_CASE_TEXTS,
    documents,
    reference_pii_spans,
    with_conflicting_columns,
)
from tests.support import assert_rows, create_df
from windrow.llm.pii import find_personal_data, mask_personal_data, train_tagger
from windrow.llm.pii_examples import generate_training_examples
from windrow.llm.pii_patterns import find_pattern_spans

LABELLED_SCHEMA = "text string, spans array<struct<kind: string, start: int, end: int>>"
FRAGMENTS = [
    "a",
    "_",
    "@",
    ".",
    "-",
    " ",
    "+1",
    "(",
    "0",
    "25",
    "256",
    "1.2.",
    "4111 1111 ",
    "é",
]


@pytest.fixture(scope="module")
def tagger(spark):
    return train_tagger(generate_training_examples(spark))


@settings(max_examples=400)
@given(st.lists(st.sampled_from(FRAGMENTS), max_size=40).map("".join))
def test_pattern_spans_match_reference(text):
    assert find_pattern_spans(text) == reference_pii_spans(text)


@pytest.mark.parametrize(
    ("text", "expected"),
    [
        ("a@b.c_d@e.f", [("email", 0, 5), ("email", 5, 11)]),
        ("é 010.0.2.255, 999.1.2.3.4", [("ip", 2, 13)]),
        (
            "4111-1111-1111-1111; 4111111111111112; 4111111111111111 7",
            [("card", 0, 19)],
        ),
        ("+1 (202) 555-0100 or +1 555", [("phone", 0, 17)]),
        ("7" * 300_000 + ".1.1.1 " + "x" * 300_000, []),
    ],
    ids=["email", "ip", "card", "phone", "long runs"],
)
def test_invalid_matches_are_dropped_without_retry(text, expected):
    assert find_pattern_spans(text) == expected


def test_precision_and_recall_on_held_out_examples(spark, tagger):
    rows = generate_training_examples(spark, per_sentence=20, seed=1).collect()
    expected = {
        (n, s.kind, s.start, s.end) for n, row in enumerate(rows) for s in row.spans
    }
    tagged = tagger.tag(pa.array([row.text for row in rows]))
    predicted = {(n, *span) for n, spans in enumerate(tagged) for span in spans}
    assert len(predicted & expected) >= 0.9 * max(len(predicted), len(expected))


def test_masks_pii_in_unseen_sentences(spark, tagger):
    expected = {
        "Café ☕ with Dr. Ada Quill, today": "Café ☕ with Dr. [PERSON], today",
        "ring (202) 555-0143 or ada@example.org!": "ring [TELEPHONE] or [EMAIL]!",
        "moved to 12 Alder Street last year": "moved to [STREET] last year",
        "export password=9f3a61c07be2d84a55 now": "export password=[SECRET] now",
        "it is +1 (202) 555-0143 there": "it is [PHONE] there",
        "10.0.0.1@example.org": "[EMAIL]",
        "New York had 8,336 trees on 2020-04-01.": "New York had 8,336 trees on 2020-04-01.",
    }
    masked_df = mask_personal_data(documents(spark, expected), tagger)
    assert_rows(masked_df, enumerate(expected.values()))


@pytest.mark.parametrize("joint", [" ", ", ", ". ", "### ", "!! ", " | "])
def test_repeated_filler_text_is_not_tagged(tagger, joint):
    texts = [joint.join([word] * 300) for word in ("lorem", "Lorem", "LOREM")]
    assert tagger.tag(pa.array(texts)) == [[], [], []]


def test_spans_do_not_cross_document_boundaries(tagger):
    spans = tagger.tag(
        pa.array(["SSN 078-05-1120", "", "078-05-1120", "ask Dr.", "Quill"])
    )
    assert spans == [[("identifier", 4, 15)], [], [("identifier", 0, 11)], [], []]


def test_handles_edge_case_rows(spark, tagger):
    texts = [*EDGE_CASE_TEXTS, "plain words " * 100_000 + "ada@example.org"]
    docs = with_conflicting_columns(documents(spark, texts))
    expected = [(n, []) for n in range(len(EDGE_CASE_TEXTS))]
    expected.append((len(EDGE_CASE_TEXTS), [("email", 1_200_000, 1_200_015, True)]))
    result_df = find_personal_data(docs.union(docs), tagger)
    assert_rows(result_df.select("doc_id", "spans"), expected * 2)
    pii_free_df = docs.where(f"doc_id < {len(EDGE_CASE_TEXTS)}")
    assert_rows(mask_personal_data(pii_free_df, tagger), pii_free_df.collect())
    assert find_personal_data(docs.limit(0), tagger).count() == 0


def test_tagger_learns_from_custom_training_data(spark):
    badges = [(f"badge XY-{n}00 lost", [("badge", 6, 12)]) for n in range(1, 9)]
    edge_cases = [
        (None, None),
        ("nothing here", None),
        ("half a span", [("badge", None, 4), None]),
    ]
    texts = pa.array(["my badge QR-123 lost again"])
    assert train_tagger(create_df(spark, badges + edge_cases, LABELLED_SCHEMA)).tag(
        texts
    ) == [[("badge", 9, 15)]]
    assert train_tagger(create_df(spark, [], LABELLED_SCHEMA)).tag(texts) == [[]]
