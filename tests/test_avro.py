"""Tests for Avro serialization of page views. User names and corrupt payloads are synthetic."""

import json

import pytest
from hypothesis import example, given
from hypothesis import strategies as st
from pyspark.errors import SparkRuntimeException

from tests.support import (
    T0,
    avro_long,
    avro_optional,
    avro_text,
    create_df,
    frame_avro_record,
    get_executed_plan,
    record,
    view,
    view_record,
)
from windrow.sources.page_view_records import (
    DEFAULT_SCHEMAS,
    decode_page_views,
    encode_page_views,
)
from windrow.sources.quarantine import is_ok
from windrow.sources.schemas import PAGE_VIEWS, TOPIC

FIELDS = ["user_name", "page", "industry", "flags"]
REQUIRED = [{"name": name, "type": "string"} for name in ("user", "page", "industry")]
BODY = avro_text("bob") + avro_text("news.html") + avro_text("telco")


def decode(spark, values, schemas=DEFAULT_SCHEMAS):
    records = create_df(
        spark, [record(n, T0, None, value) for n, value in enumerate(values)], TOPIC
    )
    return decode_page_views(records.coalesce(1), schemas)


def test_encoding_matches_known_bytes(spark):
    views = [view(0, T0, "news.html"), view(1, T0, "news.html", flags=None)]
    prefix = "00 00000001 06626F62 126E6577732E68746D6C 0A74656C636F"
    values = [
        row.msg_value
        for row in encode_page_views(create_df(spark, views, PAGE_VIEWS)).collect()
    ]
    assert values == [
        bytes.fromhex(f"{prefix} 02 0E41525449434C45"),
        bytes.fromhex(f"{prefix} 00"),
    ]


@given(
    st.lists(
        st.tuples(st.text(), st.text(), st.text(), st.none() | st.text()), min_size=20
    )
)
@example([("x" * size, "", "\x00", "") for size in (63, 64, 8191, 8192, 2**20)])
def test_round_trip_preserves_text(spark, texts):
    views = [view(n, T0, p, i, user=u, flags=f) for n, (u, p, i, f) in enumerate(texts)]
    records = encode_page_views(create_df(spark, views, PAGE_VIEWS))
    decoded = (
        decode_page_views(records, DEFAULT_SCHEMAS)
        .select("msg_value", *FIELDS)
        .collect()
    )
    assert decoded == [(view_record(row)[5], *row[3:]) for row in views]


def test_encoding_rejects_null_page(spark):
    with pytest.raises(SparkRuntimeException, match="needs its page"):
        encode_page_views(create_df(spark, [view(0, T0, None)], PAGE_VIEWS)).collect()


def test_decoding_reports_status_for_each_error_type(spark):
    cases = {
        frame_avro_record(1, BODY, b"\x00", b"trailing"): ("ok", 1),
        frame_avro_record(1, b"\x86\x80\x00bob", BODY[4:], b"\x00"): ("ok", 1),
        None: ("null_value", None),
        b"": ("bad_frame", None),
        b'{"page": "a"}': ("bad_frame", None),
        frame_avro_record(-7, BODY): ("unknown_schema", -7),
        frame_avro_record(1): ("bad_body", 1),
        frame_avro_record(1, BODY): ("bad_body", 1),
        frame_avro_record(1, BODY, b"\x04"): ("bad_body", 1),
        frame_avro_record(1, BODY, b"\x01"): ("bad_body", 1),
        frame_avro_record(1, b"\x80" * 11, BODY): ("bad_body", 1),
        frame_avro_record(1, b"\x80" * 9 + b"\x02", BODY[4:], b"\x00"): ("bad_body", 1),
        frame_avro_record(1, avro_long(2**63 - 1), BODY): ("bad_body", 1),
        frame_avro_record(1, BODY, avro_optional(b"\xed\xa0\x80")): ("bad_body", 1),
    }
    assert decode(spark, cases).select("status", "schema_id").collect() == list(
        cases.values()
    )


def test_handles_batch_with_no_decodable_records(spark):
    rows = decode(spark, [None, b""]).collect()
    assert [row.status for row in rows] == ["null_value", "bad_frame"]
    assert (
        decode(spark, [frame_avro_record(1, BODY)], {}).first().status
        == "unknown_schema"
    )


def test_skips_unknown_fields_of_any_type(spark):
    recursive_schema = {
        "type": "record",
        "name": "Chain",
        "namespace": "test",
        "fields": [
            {"name": "page", "type": "string"},
            {"name": "next", "type": ["null", "Chain"]},
        ],
    }
    size_prefixed_block = avro_long(-1) + avro_long(2) + avro_text("b")
    two_block_array = avro_long(1) + avro_text("a") + size_prefixed_block + b"\x00"
    samples = [
        ("boolean", b"\x01"),
        ("double", bytes(8)),
        ({"type": "long", "logicalType": "timestamp-millis"}, avro_long(T0)),
        ("bytes", avro_text(b"\xff")),
        ({"type": "enum", "name": "Kind", "symbols": ["a", "b"]}, avro_long(1)),
        ({"type": "fixed", "name": "Hash", "size": 3}, b"\xff\xff\xff"),
        (["float", "null", "int"], b"\x00" + bytes(4)),
        ({"type": "array", "items": "string"}, two_block_array),
        ({"type": "array", "items": "null"}, avro_long(2**60) + b"\x00"),
        (
            {"type": "map", "values": "int"},
            avro_long(1) + avro_text("k") + avro_long(9) + b"\x00",
        ),
        (
            recursive_schema,
            avro_text("inner") + b"\x02" + avro_text("deeper") + b"\x00",
        ),
    ]
    schemas = {
        n: json.dumps(
            {
                "type": "record",
                "name": "V",
                "fields": [{"name": "x", "type": t}, *REQUIRED],
            }
        )
        for n, (t, _) in enumerate(samples)
    }
    complete = [frame_avro_record(n, data, BODY) for n, (_, data) in enumerate(samples)]
    truncated = [value[:size] for value in complete for size in range(5, len(value))]
    rows = (
        decode(spark, complete + truncated, schemas).select("status", *FIELDS).collect()
    )
    assert rows[: len(complete)] == [("ok", "bob", "news.html", "telco", None)] * len(
        complete
    )
    assert {row.status for row in rows[len(complete) :]} == {"bad_body"}


def test_incompatible_schema_is_reported_as_bad_body(spark):
    assert (
        decode(spark, [frame_avro_record(1, BODY)], {1: '"string"'}).first().status
        == "bad_body"
    )


def test_filtering_does_not_decode_twice(spark):
    valid_df = (
        decode(spark, [frame_avro_record(1, BODY)])
        .where(is_ok())
        .where("flags = 'ARTICLE'")
    )
    assert get_executed_plan(valid_df).count("ArrowEvalPython") == 1
