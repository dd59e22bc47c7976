"""Test streaming jobs one micro-batch at a time, restarting the job for each batch.

The reader names and corrupt records are synthetic test data.
"""

import os
import random
import shutil
from dataclasses import replace
from itertools import count
from pathlib import Path

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import functions as F

from tests.support import (
    DAY_MS,
    HOUR_MS,
    T0,
    assert_rows,
    at,
    avro_optional,
    avro_text,
    create_df,
    frame_avro_record,
    long_bytes,
    record,
    view,
    view_record,
)
from windrow.functions.time import SECOND
from windrow.jobs.articles import GROUP, HOURLY
from windrow.operators.windows import Windows
from windrow.session import SHUFFLE_PARTITIONS, with_settings
from windrow.sources.count_records import decode_count_changes
from windrow.sources.folder_topic import FolderTopic
from windrow.sources.page_view_records import DEFAULT_SCHEMAS
from windrow.sources.records import as_text, read_json_snapshot
from windrow.sources.schemas import (
    COMMITTED_OFFSETS,
    PAGE_COUNT_CHANGES,
    PAGE_VIEWS,
    TABLES,
    TICKS,
    TOPIC,
)
from windrow.sources.stored import AppendTable, ResultTable
from windrow.sources.tick_records import (
    latest_window_counts,
    encode_window_count_strings,
    encode_window_counts,
    encode_window_results,
)
from windrow.streaming import articles, events, page_counts, ticks, words
from windrow.streaming.archive import ARCHIVED_VIEWS_SCHEMA, start_page_view_archive
from windrow.streaming.runner import COMMIT_INTERVAL, Run, Stage, start_foreach_batch

ONE_AM, TWO_AM = T0 + HOUR_MS, T0 + 2 * HOUR_MS


@pytest.fixture(scope="module")
def spark(spark):
    """Use few shuffle partitions, since each job start opens one state store per partition."""
    return with_settings(spark, {SHUFFLE_PARTITIONS: 2})


@pytest.fixture
def source(spark, tmp_path):
    return FolderTopic(spark, str(tmp_path / "source"), partitions=2)


@pytest.fixture
def sink(spark, tmp_path):
    return FolderTopic(spark, str(tmp_path / "sink"))


@pytest.fixture
def table(spark, tmp_path):
    table_ids = count()
    return lambda schema: AppendTable(
        spark, str(tmp_path / f"table{next(table_ids)}"), schema
    )


@pytest.fixture
def crashing(monkeypatch):
    """Return a runner that crashes a job after each new table write and restarts it until done.

    The runner returns the number of injected crashes.
    """
    original_adopt = AppendTable.adopt
    original_merge = ResultTable.merge

    def run_with_restarts(start_job):
        crashes = []

        def adopt_and_crash(self, staged):
            crashes.append(original_adopt(self, staged))
            raise InterruptedError("crash")

        def merge_and_crash_once(self, *args):
            original_merge(self, *args)
            if self not in crashes:
                crashes.append(self)
                raise InterruptedError("crash")

        with monkeypatch.context() as patch:
            patch.setattr(AppendTable, "adopt", adopt_and_crash)
            patch.setattr(ResultTable, "merge", merge_and_crash_once)
            while True:
                try:
                    start_job().awaitTermination()
                    return len(crashes)
                except StreamingQueryException as error:
                    assert "InterruptedError: crash" in str(error) and len(crashes) < 10

    return run_with_restarts


def append_rows(target, rows):
    target = target.table if isinstance(target, FolderTopic) else target
    target.append(create_df(target.spark, rows, target.schema).coalesce(1))


def read_state_keys(spark, state_dir):
    """Read a query's keys from Spark's state store."""
    return spark.read.load(f"{state_dir}/checkpoint", "statestore").select("key.*")


def read_ranking_state_windows(spark, run):
    window_start = F.get_json_object("key", "$.window_start_ms").cast("long")
    return read_state_keys(spark, run.path("lists")).select(window_start)


def lines(*pages):
    return "".join(f"{page}\n" for page in pages)


def test_commit_interval_defaults_to_ten_seconds_and_can_be_overridden():
    assert Run("state").trigger(COMMIT_INTERVAL) == {
        "processingTime": "10000 milliseconds"
    }
    assert Run("state", 0 * SECOND).trigger(COMMIT_INTERVAL) == {
        "processingTime": "0 milliseconds"
    }


def test_restart_rejects_changed_settings_or_missing_checkpoint(
    source, sink, run, tmp_path
):
    source.table.folder.create()
    articles.start_top_articles(source, DEFAULT_SCHEMAS, sink, run).awaitTermination()
    with pytest.raises(ValueError, match="other settings"):
        articles.start_top_articles(source, DEFAULT_SCHEMAS, sink, run, depth=200)
    shutil.copytree(
        run.state_dir, tmp_path / "part", ignore=shutil.ignore_patterns("checkpoint")
    )
    partial_state_run = replace(run, state_dir=str(tmp_path / "part"))
    with pytest.raises(ValueError, match="lost its checkpoint"):
        articles.start_top_articles(source, DEFAULT_SCHEMAS, sink, partial_state_run)


def test_fail_on_corrupt_raises_on_corrupt_record(source, sink, run):
    append_rows(source, [record(4, T0, None, b"broken", partition=1)])
    job = articles.start_top_articles(
        source, DEFAULT_SCHEMAS, sink, replace(run, fail_on_corrupt=True)
    )
    with pytest.raises(
        StreamingQueryException, match="bad_frame in partition 1 at offset 4"
    ):
        job.awaitTermination()


def test_closed_windows_are_evicted_from_state_across_restarts(
    spark, source, sink, run
):
    hours = [T0, ONE_AM, TWO_AM, TWO_AM]
    for offset, ts_ms in enumerate(hours):
        append_rows(
            source, [view_record(view(offset, ts_ms, "a", partition=p)) for p in (0, 1)]
        )
        articles.start_top_articles(
            source, DEFAULT_SCHEMAS, sink, run
        ).awaitTermination()
    assert_rows(
        read_state_keys(spark, run.path("totals")).select("window_start_ms"),
        [(TWO_AM,)],
    )
    assert_rows(read_ranking_state_windows(spark, run), [(TWO_AM,)])
    assert not list(Path(run.state_dir).rglob("*.parquet"))


@pytest.mark.parametrize("partitions", [None, 1])
def test_late_partition_causes_no_silent_data_loss(table, sink, run, partitions):
    views = table(PAGE_VIEWS)

    def count_views(rows):
        append_rows(views, rows)
        job = articles.start_view_count_changelog(
            views.feed(), sink, run, partitions=partitions
        )
        job.awaitTermination()
        return decode_count_changes(sink.read()).select("page", "view_count")

    count_views([view(0, T0, "a"), view(1, ONE_AM, "a")])
    lagging_views = [view(offset, T0, "b", partition=1) for offset in (0, 1)]
    if partitions is None:
        assert_rows(count_views(lagging_views), [("a", 1), ("a", 1), ("b", 2)])
    else:
        with pytest.raises(StreamingQueryException, match="window was released"):
            count_views(lagging_views)


def test_job_fails_when_stage_is_stopped_or_missing(table, run, tmp_path):
    numbers, received_rows = table("n bigint"), []

    def start_job(state_dir):
        config = Run(state_dir, 0 * SECOND)
        stage = Stage(
            config,
            "last",
            lambda df: df,
            lambda df, _: received_rows.extend(df.collect()),
        )
        return start_foreach_batch(numbers.feed(), "first", config, stage), stage

    append_rows(numbers, [(1,)])
    job, stage = start_job(run.state_dir)
    job.processAllAvailable()
    stage.stop(committed=None)
    append_rows(numbers, [(2,)])
    with pytest.raises(StreamingQueryException, match="stopped before the rest"):
        job.awaitTermination()

    shutil.copytree(
        run.state_dir, tmp_path / "part", ignore=shutil.ignore_patterns("last")
    )
    with pytest.raises(StreamingQueryException, match="last is missing"):
        start_job(str(tmp_path / "part"))[0].awaitTermination()

    job, _ = start_job(run.state_dir)
    job.processAllAvailable()
    job.stop()
    assert received_rows == [(1,), (2,)]


def test_backlog_is_processed_in_order_across_batches(spark, table, sink, run):
    views = table(PAGE_VIEWS)
    for start_offset, timestamps in (
        (0, (T0, T0)),
        (2, (ONE_AM, T0)),
        (4, (T0, ONE_AM)),
    ):
        rows = [
            view(offset, ts_ms, "a")
            for offset, ts_ms in enumerate(timestamps, start_offset)
        ]
        views.append(
            create_df(spark, rows, PAGE_VIEWS).repartitionByRange(
                2, F.desc("msg_offset")
            )
        )
    feed = views.feed(batch_bytes=1)
    articles.start_view_count_changelog(
        feed, sink, run, partitions=1
    ).awaitTermination()
    changes_df = decode_count_changes(sink.read()).sort("msg_offset")
    counts = changes_df.select(F.unix_millis("window_start"), "view_count").collect()
    assert counts == [(T0, 2), (ONE_AM, 1), (ONE_AM, 2)]


def view_record_with_schema(schema_id, offset, page):
    fields = map(avro_text, ("bob", page, "telco"))
    return record(
        offset,
        T0,
        None,
        frame_avro_record(schema_id, *fields, avro_optional("ARTICLE")),
    )


def test_unknown_schema_records_are_retried_and_archived_once(
    spark, source, table, run, crashing
):
    schemas, views, pending = map(
        table, (TABLES["writer_schemas"], ARCHIVED_VIEWS_SCHEMA, TOPIC)
    )

    def run_archive():
        crashing(
            lambda: start_page_view_archive(
                source, schemas, views, run, waiting=pending
            )
        )
        return views.read().select("page", "schema_id", "recovered")

    append_rows(schemas, [(1, DEFAULT_SCHEMAS[1])])
    valid_records = [
        view_record_with_schema(i, i, page) for i, page in enumerate("abc", 1)
    ]
    append_rows(
        source, [*valid_records, record(4, T0, None, frame_avro_record(2, b"\x7f"))]
    )
    assert_rows(run_archive(), [("a", 1, False)])
    append_rows(schemas, [(2, DEFAULT_SCHEMAS[1])])
    assert_rows(run_archive(), [("a", 1, False), ("b", 2, True)])
    quarantined_df = run.quarantine(spark).table.read()
    assert_rows(quarantined_df.select("msg_offset", "status"), [(4, "bad_body")])


def change(offset, page, view_count):
    return (offset, 0, at(T0), at(T0), "telco", page, view_count)


def test_totals_retract_previous_count_exactly_once(table, sink, run, crashing):
    changes = table(PAGE_COUNT_CHANGES)
    for batch in (
        [change(1, "a", 9), change(2, "b", 5)],
        [change(3, "a", 2), change(4, "b", None)],
    ):
        append_rows(changes, batch)
        crashing(lambda: page_counts.start_industry_totals(changes.stream(), sink, run))
    totals_df = read_json_snapshot(
        sink.read(), page_counts.INDUSTRY_TOTALS_SCHEMA, GROUP
    )
    assert_rows(totals_df, [(T0, "telco", 1, 2)])


@pytest.mark.parametrize(
    ("start_job", "published"),
    [
        (
            page_counts.start_rankings_from_changes,
            [lines(*range(299, 199, -1)), lines(*range(298, 198, -1)), ""],
        ),
        (
            page_counts.start_industry_totals,
            [
                '{"pages":300,"views":44850}',
                '{"pages":300,"views":44551}',
                '{"pages":0,"views":0}',
            ],
        ),
    ],
)
def test_large_group_state_is_keyed_by_page(
    spark, table, sink, run, start_job, published
):
    changes = table(PAGE_COUNT_CHANGES)
    pages = range(300)
    for batch in (
        [change(page, str(page), page) for page in pages],
        [change(300, "299", 0)],
        [change(301, "7", 7)],
        [change(400 + page, str(page), None) for page in pages],
    ):
        append_rows(changes, batch)
        start_job(changes.stream(), sink, run).awaitTermination()
    values_df = (
        sink.read().orderBy("msg_offset").select(F.col("msg_value").cast("string"))
    )
    assert [text for (text,) in values_df.collect()] == published
    assert_rows(
        read_state_keys(spark, run.state_dir),
        [(T0, "telco", str(page)) for page in pages],
    )


def ranking(offset, industry, text):
    return record(offset, T0, industry + long_bytes(T0), text)


def tick(offset, ts_ms, partition=0):
    return record(offset, ts_ms, b"A", long_bytes(100 + offset), partition=partition)


def test_tick_counts_start_at_latest_offset_then_resume_from_checkpoint(
    source, sink, run
):
    windows = Windows(20_000, 10_000, DAY_MS)
    outputs = [(sink, encode_window_counts)]
    for batch in ([tick(0, T0)], [tick(1, T0), tick(0, T0, 1)], [tick(2, T0 + 10_000)]):
        append_rows(source, batch)
        ticks.start_tick_windows(
            source, outputs, run, windows=windows
        ).awaitTermination()
    counts_df = latest_window_counts(sink.read()).select("window_start_ms", "ticks")
    assert_rows(counts_df, [(T0 - 10_000, 2), (T0, 3), (T0 + 10_000, 1)])


def test_checkpoint_takes_precedence_over_starting_offsets(source, sink, run):
    for offset, start in enumerate(("earliest", "latest")):
        append_rows(source, [tick(offset, T0)])
        ticks.start_tick_windows(
            source, [(sink, encode_window_counts)], run, windows=HOURLY, start=start
        ).awaitTermination()
    assert_rows(latest_window_counts(sink.read()).select("ticks"), [(2,)])


def test_tick_windows_accept_custom_filter_aggregates_and_sinks(
    spark, source, sink, run, tmp_path
):
    text_sink = FolderTopic(spark, str(tmp_path / "text"))
    outputs = [(sink, encode_window_results), (text_sink, encode_window_count_strings)]
    options = {
        "windows": HOURLY,
        "start": "earliest",
        "where": F.col("tick_value") != 101,
        "aggregates": {"highest": F.max("tick_value")},
        "merge": {"highest": F.max("highest")},
    }
    # The filtered-out tick would otherwise have closed the hourly window.
    for batch in ([tick(0, T0), tick(1, TWO_AM)], [tick(2, T0)]):
        append_rows(source, batch)
        ticks.start_tick_windows(source, outputs, run, **options).awaitTermination()
    expected = [(b'{"ticks":1,"highest":100}',), (b'{"ticks":2,"highest":102}',)]
    assert_rows(sink.read().select("msg_value"), expected)
    assert_rows(text_sink.read().select(as_text()), [(str(T0), "1"), (str(T0), "2")])


def test_count_changelog_evicts_windows_after_grace_period(spark, table, sink, run):
    ticks_table = table(TICKS)
    for timestamps in ({0: T0, 1: ONE_AM}, {2: ONE_AM}):
        append_rows(
            ticks_table,
            [(offset, 0, at(ts_ms), "A", 1) for offset, ts_ms in timestamps.items()],
        )
        ticks.start_count_changelog(
            ticks_table.stream(), sink, run, windows=HOURLY
        ).awaitTermination()
    assert_rows(latest_window_counts(sink.read()).select("ticks"), [(1,), (2,)])
    assert_rows(
        read_state_keys(spark, run.state_dir).select("window_start_ms"), [(ONE_AM,)]
    )


def test_latest_ticks_upsert_is_idempotent_on_replay(
    spark, source, run, tmp_path, crashing
):
    latest_table = ticks.latest_ticks_table(spark, str(tmp_path / "latest"))
    first_batch = [(5, b"A", 1), (6, b"B", 2), (7, b"C", 3)]
    for batch in (first_batch, [(4, b"A", 9), (8, b"B", None), (9, b"C", 4)]):
        append_rows(
            source,
            [
                record(n, T0, key, value and long_bytes(value))
                for n, key, value in batch
            ],
        )
        assert (
            crashing(lambda: ticks.start_latest_ticks(source, latest_table, run)) == 1
        )
    parquet_df = spark.read.parquet(latest_table.folder.path)
    assert_rows(parquet_df.select("symbol", "tick_value"), [("A", 1), ("C", 4)])


def test_late_tick_updates_its_bar_exactly_once(spark, table, run, tmp_path, crashing):
    ticks_table = table(TICKS)
    bars_table = ticks.tick_bars_table(spark, str(tmp_path / "bars"))
    for offset, (ts_ms, value) in enumerate([(T0 + 5, 20), (T0, 30)]):
        append_rows(ticks_table, [(offset, 0, at(ts_ms), "A", value)])
        assert (
            crashing(
                lambda: ticks.start_tick_bars(ticks_table.stream(), bars_table, run)
            )
            == 1
        )
    assert_rows(bars_table.read(), [("A", T0, 30, 30, 20, 20, 2)])


@pytest.mark.parametrize(
    ("fallback", "also_read"),
    [("latest", []), ("earliest", [(1, 5), (1, 6), (2, 5), (2, 6)])],
)
def test_consumer_resumes_from_committed_offsets(
    spark, source, table, run, tmp_path, fallback, also_read
):
    offsets = ticks.offsets_table(spark, str(tmp_path / "offsets"))
    consumed = table(TICKS)
    other_offsets = [("others", "source", 2, 5)]
    group_offsets = [("group", "source", 0, 6), ("group", "source", 1, 4)]
    offsets.overwrite(
        create_df(spark, group_offsets + other_offsets, COMMITTED_OFFSETS)
    )
    append_rows(
        source,
        [tick(offset, T0, partition) for offset in (5, 6) for partition in range(3)],
    )
    for config in (run, replace(run, state_dir=str(tmp_path / "elsewhere"))):
        job = ticks.start_tick_consumer(
            source, "group", offsets, consumed, config, fallback=fallback
        )
        job.awaitTermination()
    assert_rows(
        consumed.read().select("partition_no", "msg_offset"), [(0, 6), *also_read]
    )
    assert_rows(
        offsets.read(), [("group", "source", p, 7) for p in range(3)] + other_offsets
    )


@pytest.mark.parametrize(("grace_ms", "lost"), [(0, 1), (3000, 0)])
def test_late_events_go_to_the_side_output(source, sink, table, run, grace_ms, lost):
    dropped = table(TOPIC)
    windows = Windows(10_000, 10_000, grace_ms)
    for offset, second in enumerate((62, 58)):
        append_rows(source, [record(offset, T0 + 1000 * second, None, b"payload")])
        events.start_event_counts(
            source, sink, dropped, run, windows=windows
        ).awaitTermination()
    counts_df = read_json_snapshot(
        sink.read(), events.EVENT_COUNTS_SCHEMA, ["window_start_ms"]
    )
    assert_rows(counts_df, [(T0 + 50_000, 1 - lost, lost), (T0 + 60_000, 1, 0)])
    assert_rows(
        dropped.read().select("msg_offset", "msg_value"), [(1, b"payload")] * lost
    )


def test_lateness_audit_recovers_partition_stream_time_after_crashes(
    source, table, run, crashing
):
    audit_table = table(events.LATENESS_AUDIT_SCHEMA)
    for batch in (
        [tick(0, 50), tick(0, 10, 1)],
        [tick(1, 20), tick(2, 90), tick(1, 20, 1)],
    ):
        append_rows(source, batch)
        crashing(lambda: events.start_lateness_audit(source, audit_table, run))
    on_time = [
        (*position, 0, "on time") for position in ((0, 0), (0, 2), (1, 0), (1, 1))
    ]
    assert_rows(audit_table.read(), [(0, 1, 30, "late"), *on_time])


def test_each_file_is_counted_once_regardless_of_age(sink, run, tmp_path):
    input_dir = tmp_path / "inbox"
    input_dir.mkdir()
    for name, text, mtime_ms in (("new", "Zu zu", T0), ("old", "zu", T0 - 30 * DAY_MS)):
        (input_dir / name).write_text(text)
        os.utime(input_dir / name, (mtime_ms / 1000, mtime_ms / 1000))
        words.start_word_frequencies(str(input_dir), sink, run).awaitTermination()
    assert_rows(
        read_json_snapshot(sink.read(), words.WORD_FREQUENCIES_SCHEMA, ["word"]),
        [("zu", 3, 2)],
    )
