"""Test folder topics, the Kafka connector mapping, and text file I/O.

The broker addresses and corrupt file are synthetic test data.
"""

import json

import pytest
from pyspark.sql import functions as F

from tests.support import (
    LONG_MAX,
    T0,
    assert_rows,
    at,
    create_df,
    long_bytes,
    get_executed_plan,
    view,
)
from windrow.sources.event_records import decode_timed_events, publish_timed_events
from windrow.sources.folder_topic import FolderTopic
from windrow.sources.kafka_topic import KafkaTopic
from windrow.sources.locations import open_topic
from windrow.sources.page_view_records import publish_page_views
from windrow.sources.schemas import PAGE_VIEWS, TABLES, TICKS, TOPIC
from windrow.sources.stored import AppendTable
from windrow.sources.text_files import read_texts, write_files
from windrow.sources.tick_records import decode_ticks, publish_ticks
from windrow.sources.topics import POSITIONS_SCHEMA

KAFKA_SOURCE_SCHEMA = (
    "key binary, value binary, topic string, partition int, offset bigint, timestamp timestamp, "
    "headers array<struct<key:string,value:binary>>"
)


@pytest.fixture
def topic(spark, tmp_path):
    return FolderTopic(spark, str(tmp_path / "topic"), partitions=3)


@pytest.mark.parametrize("gap", [1, 2**57])
def test_publish_ticks_partitions_by_symbol_and_preserves_order_and_event_time(
    spark, topic, gap
):
    ticks = [((n // 2 - 5) * gap, n % 2, at(T0 - n), f"s{n % 5}", n) for n in range(60)]
    for batch in (ticks[:30], [], ticks[30:]):
        publish_ticks(create_df(spark, batch[::-1], TICKS), topic, ordered=True)

    written_df = (
        decode_ticks(topic.read())
        .withColumn("ms", F.unix_millis("ts"))
        .sort("msg_offset")
    )
    rows = written_df.collect()
    assert len({(row.partition_no, row.msg_offset) for row in rows}) == len(ticks)
    for i in range(5):
        symbol_rows = [row for row in rows if row.symbol == f"s{i}"]
        assert [(r.tick_value, r.ms) for r in symbol_rows] == [
            (n, T0 - n) for n in range(i, 60, 5)
        ]
        assert len({row.partition_no for row in symbol_rows}) == 1


def test_publish_page_views_preserves_partition_and_offset(spark, topic):
    publish_page_views(
        create_df(spark, [view(7, T0, "a", partition=11)], PAGE_VIEWS), topic
    )
    written_df = topic.read().select(
        "partition_no", "msg_offset", F.unix_millis("ts"), "msg_key"
    )
    assert_rows(written_df, [(11, 7, T0, None)])


def test_timed_events_round_trip(spark, topic, tmp_path):
    schema = TABLES["timed_events"]
    incomplete = AppendTable(spark, str(tmp_path / "incomplete"), schema)
    events = [
        (1, at(118_200), "late"),
        (2, at(-1), "a,b"),
        (3, None, "late"),
        (4, at(0), None),
    ]
    publish_timed_events(create_df(spark, events, schema), topic, incomplete)
    written_df = decode_timed_events(topic.read()).select(
        "msg_key", "msg_value", "info", "status"
    )
    assert_rows(
        written_df,
        [
            (b"58", b"110000,58,late", "late", "ok"),
            (b"59", b"-10000,59,a,b", "a,b", "ok"),
        ],
    )
    assert_rows(incomplete.read().select("event_id"), [(3,), (4,)])


def test_open_topic_parses_kafka_and_folder_locations(spark, tmp_path):
    kafka = open_topic(
        spark, "kafka://a:1,b:2/views?partitions=3&maxOffsetsPerTrigger=9"
    )
    assert kafka == KafkaTopic(
        spark, "a:1,b:2", "views", 3, options={"maxOffsetsPerTrigger": "9"}
    )
    folder = open_topic(spark, f"{tmp_path}/ticks.parquet?partitions=4")
    assert (folder.name, folder.partitions) == ("ticks", 4)
    with pytest.raises(ValueError, match="does not take"):
        open_topic(spark, f"{tmp_path}?partition=4")


def test_kafka_read_options_set_starting_offsets(spark):
    kafka = KafkaTopic(spark, "a:1", "views", partitions=2)
    assert kafka.read_options("latest")["startingOffsets"] == "latest"
    offsets = kafka.read_options(create_df(spark, [(1, 40)], POSITIONS_SCHEMA))[
        "startingOffsets"
    ]
    assert json.loads(offsets) == {"views": {"0": -2, "1": 40}}


@pytest.mark.parametrize("ordered", [False, True])
def test_kafka_publish_shuffles_only_when_ordered(spark, monkeypatch, ordered):
    plans = []
    kafka = KafkaTopic(spark, "a:1", "views")

    def capture_plan(self, records, tag=None, order=()):
        plans.append(get_executed_plan(self.to_connector(records, order)))

    monkeypatch.setattr(KafkaTopic, "publish", capture_plan)
    publish_ticks(
        create_df(spark, [(0, 0, at(T0), "A", 1)], TICKS), kafka, ordered=ordered
    )
    publish_page_views(
        create_df(spark, [view(0, T0, "a")], PAGE_VIEWS), kafka, ordered=ordered
    )
    assert ["Exchange" in plan for plan in plans] == [ordered] * 2


def test_event_time_round_trips_through_kafka_headers(spark):
    kafka = KafkaTopic(spark, "a:1", "views", header_time=True)
    records_df = create_df(
        spark,
        [(3, at(T0), b"v")],
        "partition_no bigint, ts timestamp, msg_value binary",
    )
    (sent,) = kafka.to_connector(records_df, order=["ts"]).collect()
    assert sent == (None, b"v", [("event_time", long_bytes(T0))], 3)

    header_cases = [
        [tuple(sent.headers[0])],
        None,
        [("event_time", long_bytes(LONG_MAX))],
    ]
    received = [(None, b"v", "views", 3, 8, at(5), headers) for headers in header_cases]
    result_df = kafka.from_connector(create_df(spark, received, KAFKA_SOURCE_SCHEMA))
    assert result_df.schema.simpleString() == TOPIC.simpleString()
    assert [row[0] for row in result_df.select(F.unix_millis("ts")).collect()] == [
        T0,
        5,
        5,
    ]


def test_text_files_round_trip(spark, tmp_path):
    folder = tmp_path / "with space"
    files = [(1, b"a\r\nb "), (17, b""), (-2, b"\xff"), (3, None)]
    write_files(
        create_df(spark, files, "file_id bigint, file_bytes binary"), str(folder)
    )
    for name in ("empty notes.txt", ".hidden", "_SUCCESS"):
        (folder / name).touch()
    (folder / "more notes+1%.txt").write_text("x")
    assert_rows(
        read_texts(spark, str(folder)),
        [
            ("1.txt", 1, 5, "a\r\nb "),
            ("17.txt", 17, 0, ""),
            ("-2.txt", -2, 1, None),
            ("empty notes.txt", None, 0, ""),
            ("more notes+1%.txt", None, 1, "x"),
        ],
    )
