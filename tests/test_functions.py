"""Test column expressions against known values. The corrupt bytes are synthetic test data."""

from datetime import timedelta

import pytest
from pyspark.sql import functions as F

from tests.support import LONG_MAX, LONG_MIN, T0, at, create_df, long_bytes
from windrow.functions import binary, text
from windrow.functions.time import SECOND, to_millis, second_of_minute, time_bucket
from windrow.jobs.words import with_word_counts


@pytest.fixture
def evaluate(spark):
    def evaluate_expression(expression, data_type, values):
        df = create_df(spark, [(value,) for value in values], f"x {data_type}")
        return [row[0] for row in df.select(expression).collect()]

    return evaluate_expression


def test_longs_round_trip_as_eight_big_endian_bytes(evaluate):
    numbers = [500, -5, 0, LONG_MIN, LONG_MAX]
    encoded = [long_bytes(number) for number in numbers]
    assert encoded[:2] == [
        bytes.fromhex("00000000000001F4"),
        bytes.fromhex("FFFFFFFFFFFFFFFB"),
    ]
    assert evaluate(binary.encode_long("x"), "bigint", [*numbers, None]) == [
        *encoded,
        None,
    ]
    assert evaluate(binary.decode_long("x"), "binary", encoded) == numbers


def test_decode_long_returns_null_for_invalid_length(evaluate):
    values = [b"", bytes(7), bytes(9), None]
    assert evaluate(binary.decode_long("x"), "binary", values) == [None] * 4


def test_decode_int_returns_signed_values(evaluate):
    values = [b"\x00\x00\x01\x04", b"\xff\xff\xff\xfe", b"\x01"]
    assert evaluate(binary.decode_int("x"), "binary", values) == [260, -2, None]


def test_encodes_and_decodes_windowed_keys(evaluate):
    key = bytes.fromhex("74656C636F 0000018CC251F400")
    assert evaluate(
        binary.encode_windowed_key("x", F.lit(T0)), "string", ["telco"]
    ) == [key]
    decoded = F.struct(*binary.decode_windowed_key("x"))
    keys = [key, long_bytes(-1), b"\xff" + long_bytes(0), b"short"]
    assert evaluate(decoded, "binary", keys) == [
        ("telco", T0),
        ("", -1),
        (None, 0),
        (None, None),
    ]


def test_time_buckets_and_seconds_round_down_before_epoch(evaluate):
    timestamps = [at(118_200), at(0), at(-1)]
    assert evaluate(time_bucket(10 * SECOND, "x"), "timestamp", timestamps) == [
        110_000,
        0,
        -10_000,
    ]
    assert evaluate(second_of_minute("x"), "timestamp", timestamps) == [58, 0, 59]


def test_to_millis_requires_whole_milliseconds():
    assert to_millis(timedelta(seconds=2.201)) == 2201
    with pytest.raises(ValueError, match="whole number"):
        to_millis(timedelta(microseconds=1500))


def test_word_counts(spark):
    expected = [
        ("Zu zu zu", 3, 2, 1),
        ("  a\tb\nc  ", 3, 3, 3),
        ("a,b;a", 1, 1, 1),
        ("a\u00a0b\vc", 1, 1, 1),
        ("\u039f\u0394\u039f\u03a3 \u03bf\u03b4\u03bf\u03c2", 2, 2, 1),
        ("", 0, 0, 0),
        (None, None, None, None),
    ]
    texts_df = create_df(spark, [row[:1] for row in expected], "text string")
    assert with_word_counts(texts_df).collect() == expected


def test_word_count_supports_custom_separator(evaluate):
    counts = evaluate(
        text.word_count("x", "[,;]+"), "string", ["x,y;;x", "x y", ", ,", ";"]
    )
    assert counts == [3, 1, 1, 0]


def test_text_is_tokenized_before_case_normalization(spark):
    texts_df = create_df(spark, [("aXbXA",)], "text string")
    assert with_word_counts(texts_df, "X").first()[1:] == (3, 3, 2)
    assert with_word_counts(texts_df, "x").first()[1:] == (1, 1, 1)


def test_file_text_strips_only_first_byte_order_mark(evaluate):
    files = [text.BYTE_ORDER_MARK * 2 + b"a", text.BYTE_ORDER_MARK, b"a\r\n", b"\xff"]
    assert evaluate(text.file_text(F.col("x")), "binary", files) == [
        "\ufeffa",
        "",
        "a\r\n",
        None,
    ]
