"""Tests for token counting and SentencePiece against the reference libraries."""

import json
import random
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
import sentencepiece
from hypothesis import given
from hypothesis import strategies as st
from tokenizers import Tokenizer

from tests.llm.support import (
    EDGE_CASE_TEXTS,
    documents,
    many_examples,
    random_words,
    tricky_texts,
    with_conflicting_columns,
)
from tests.support import assert_rows, create_df
from windrow.llm import merges
from windrow.llm.merges import ABSORBED, MergeTable
from windrow.llm.piece_model import parse_model
from windrow.llm.queries import PIECE_MODEL, TOKENIZER, tokenizer_path
from windrow.llm.ragged import RaggedArray, lengths_to_offsets
from windrow.llm.sentence_pieces import (
    PieceDecoder,
    PieceEncoder,
    decode_pieces,
    encode_pieces,
)
from windrow.llm.token_counts import TokenCounter, count_tokens

LONG_TEXTS = [
    separator.join(random_words(random.Random(0), 20_000)) for separator in (" ", "")
]


@pytest.mark.parametrize("longest_in_lockstep", [0, 100])
def test_leftmost_lowest_rank_pair_merges_first(monkeypatch, longest_in_lockstep):
    monkeypatch.setattr(merges, "MAX_LOCKSTEP_LENGTH", longest_in_lockstep)
    table = MergeTable([(1, 1, 5, 2), (1, 2, 6, 1), (5, 1, 7, 0)])
    cases = {(1, 1, 1, 1): [7, 1], (1, 1, 2): [1, 6], (): [], (1,): [1], (2, 1): [2, 1]}
    sequences = RaggedArray(
        np.array(sum(cases, ())), lengths_to_offsets(list(map(len, cases)))
    )
    merged = table.merge(sequences)
    remaining_tokens = RaggedArray(merged, sequences.offsets).where(merged != ABSORBED)
    assert [row.tolist() for row in remaining_tokens.rows()] == list(cases.values())


@pytest.fixture(scope="module", params=[TOKENIZER, "byte_bpe_50k.json"])
def assert_counts(request):
    definition = Path(tokenizer_path(request.param)).read_text()
    counter = TokenCounter(definition)
    reference = Tokenizer.from_str(definition)

    def assert_matches_reference(texts):
        (counts,) = counter.count(pa.array(texts, pa.string()))
        assert counts.tolist() == [len(reference.encode(text).ids) for text in texts]

    return assert_matches_reference


def test_token_counts_for_edge_case_and_long_texts(assert_counts):
    assert_counts(EDGE_CASE_TEXTS[1:] + LONG_TEXTS)


@many_examples
@given(tricky_texts)
def test_token_counts_for_arbitrary_text(assert_counts, texts):
    assert_counts(texts)


def test_rejects_tokenizer_without_word_splitting():
    definition = json.loads(Path(tokenizer_path("byte_bpe_50k.json")).read_text())
    definition["pre_tokenizer"]["use_regex"] = False
    with pytest.raises(ValueError, match="before every word"):
        TokenCounter(json.dumps(definition))


def test_count_tokens_handles_edge_case_rows(spark):
    path = tokenizer_path(TOKENIZER)
    reference = Tokenizer.from_file(path)
    docs = with_conflicting_columns(documents(spark, EDGE_CASE_TEXTS))
    expected = [
        (n, len(reference.encode(text or "").ids))
        for n, text in enumerate(EDGE_CASE_TEXTS)
    ]
    assert_rows(
        count_tokens(docs.union(docs), path).select("doc_id", "n_tokens"), expected * 2
    )
    assert count_tokens(docs.limit(0), path).count() == 0


def encode_protobuf_field(field_number: int, payload: bytes) -> bytes:
    """Encode a length-delimited protobuf field, writing the length as a four-byte varint."""
    length = [
        len(payload) >> shift & 0x7F | (shift < 21) << 7 for shift in (0, 7, 14, 21)
    ]
    return bytes([field_number << 3 | 2, *length]) + payload


def model_with_normalization(
    rule_name: str | None, add_prefix: bool, collapse_whitespace: bool
) -> bytes:
    """Return the model with normalizer overrides appended (later protobuf fields take precedence)."""
    charmap_path = (
        Path(sentencepiece.__file__).with_name("package_data") / f"{rule_name}.bin"
    )
    character_map = (
        encode_protobuf_field(2, charmap_path.read_bytes()) if rule_name else b""
    )
    normalizer = encode_protobuf_field(
        3, character_map + bytes([3 << 3, add_prefix, 4 << 3, collapse_whitespace])
    )
    return Path(tokenizer_path(PIECE_MODEL)).read_bytes() + normalizer


@pytest.fixture(
    scope="module",
    params=[(None, True, False), ("nmt_nfkc", True, True), ("nfkc_cf", False, False)],
    ids=str,
)
def codec(request):
    model_proto = model_with_normalization(*request.param)
    reference = sentencepiece.SentencePieceProcessor(model_proto=model_proto)
    model = parse_model(model_proto)
    return PieceEncoder(model), PieceDecoder(model), reference


def assert_pieces(codec, texts):
    encoder, decoder, reference = codec
    ids, begins, ends = encoder.encode(pa.array(texts, pa.string()))
    actual = [
        list(zip(*row))
        for row in zip(ids.to_pylist(), begins.to_pylist(), ends.to_pylist())
    ]
    pieces = [reference.encode_as_proto(text).pieces for text in texts]
    assert actual == [
        [(piece.id, piece.begin, piece.end) for piece in row] for row in pieces
    ]
    assert decoder.decode(ids) == [[reference.decode(row) for row in ids.to_pylist()]]


def test_ids_and_spans_for_edge_case_and_long_texts(codec):
    assert_pieces(codec, EDGE_CASE_TEXTS[1:] + LONG_TEXTS)


@many_examples
@given(tricky_texts)
def test_ids_and_spans_for_arbitrary_text(codec, texts):
    assert_pieces(codec, texts)


@many_examples
@given(
    st.lists(st.lists(st.integers(0, 300) | st.integers(0, 31_999) | st.just(28_705)))
)
def test_decodes_arbitrary_ids(codec, id_sequences):
    _, decoder, reference = codec
    expected = [reference.decode(ids) for ids in id_sequences]
    assert decoder.decode(pa.array(id_sequences, pa.list_(pa.int32()))) == [expected]


def test_rejects_unigram_model():
    with pytest.raises(ValueError, match="is not BPE"):
        parse_model(
            model_with_normalization(None, True, False)
            + encode_protobuf_field(2, bytes([3 << 3, 1]))
        )


def test_edge_case_rows_round_trip_through_ids_and_spans(spark):
    path = tokenizer_path(PIECE_MODEL)
    docs = with_conflicting_columns(documents(spark, EDGE_CASE_TEXTS))
    rows = decode_pieces(encode_pieces(docs.union(docs), path), path).collect()
    assert len(rows) == 2 * len(EDGE_CASE_TEXTS)
    for row in rows:
        text_bytes = (row.text or "").encode()
        assert row.decoded == text_bytes.decode().replace("▁", " ")
        assert (
            b"".join(text_bytes[begin:end] for begin, end in zip(row.begins, row.ends))
            == text_bytes
        )
    assert decode_pieces(encode_pieces(docs.limit(0), path), path).count() == 0


def test_decodes_null_and_out_of_vocabulary_ids(spark):
    ids_df = create_df(spark, [(None,), ([None, -1, 32_000],)], "ids array<int>")
    decoded_df = decode_pieces(ids_df, tokenizer_path(PIECE_MODEL)).select("decoded")
    assert_rows(decoded_df, [("",), (" ⁇ " * 3,)])
