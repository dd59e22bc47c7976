"""Tests for the command-line interface, using synthetic tables."""

import os
import signal
import threading
from datetime import timedelta
from pathlib import Path

import pytest

from tests.awkward_tables import write_tables
from tests.support import T0, assert_rows, at, long_bytes, record, view, view_record
from windrow.cli import build_parser, main
from windrow.jobs.rankings_table import rankings_table
from windrow.sources.folder_topic import FolderTopic
from windrow.sources.tick_records import latest_window_counts

ONCE = "--state ~/state --until-caught-up"
TABLES = {
    "page_views": [view(0, T0, "a"), view(1, T0, "b"), view(2, T0, "b")],
    "page_view_topic": [view_record(view(3, T0, "c"))],
    "ticks": [(0, 0, at(T0), "A", 100), (1, 0, at(T0 + 1), "A", 101)],
    "tick_topic": [
        record(0, T0, b"A", b"not a number"),
        record(1, T0, b"A", long_bytes(100)),
    ],
}


@pytest.fixture
def command(spark, tmp_path, monkeypatch):
    """Return a CLI runner that expands ``~`` to the test's temporary directory."""
    monkeypatch.setattr("windrow.cli.build_session", lambda name: spark)
    write_tables(tmp_path, TABLES)
    return lambda line: main(line.replace("~", str(tmp_path)).split())


def test_parser_defaults():
    parse = build_parser().parse_args
    tick_args = parse("count-ticks --source a --sink b --state c".split())
    assert (
        tick_args.window.seconds,
        tick_args.hop.seconds,
        tick_args.grace.seconds,
    ) == (60, 10, 86_340)
    assert tick_args.start == "latest"
    rank_args = parse("rank --source a --sink b --state c --grace 90s".split())
    assert (rank_args.window, rank_args.grace) == (
        timedelta(hours=1),
        timedelta(seconds=90),
    )
    assert (rank_args.depth, rank_args.start) == (100, "earliest")


def test_lists_and_runs_named_queries(command, spark, tmp_path, capsys):
    assert command("list") == 0
    assert "count_views " in capsys.readouterr().out
    assert command("query --name count_views --data ~ --output ~/counts") == 0
    assert spark.read.parquet(str(tmp_path / "counts")).count() == 2
    assert command("query --name nothing --data ~") == 1


def test_rerun_overwrites_rankings(command, spark, tmp_path):
    for options in ("--window 7h", "--depth 1"):
        assert (
            command(
                f"top-articles --views ~/page_views.parquet --table ~/top {options}"
            )
            == 0
        )
    assert_rows(
        rankings_table(spark, str(tmp_path / "top")).read(), [(T0, "telco", "b\n")]
    )


@pytest.mark.parametrize("stages", [["all"], ["publish", "rank", "report"]])
def test_round_trip_runs_end_to_end_or_in_stages(command, capsys, stages):
    path_args = "--views ~/page_views.parquet --view-topic ~/in --ranking-topic ~/out --quarantine ~/q"
    for stage in stages:
        assert command(f"round-trip {path_args} --stage {stage}") == 0
    assert capsys.readouterr().out == f"telco@{T0}=b\na\n\n"


def test_round_trip_writes_report_to_files(command, tmp_path):
    path_args = "--views ~/page_views.parquet --view-topic ~/in --ranking-topic ~/out --quarantine ~/q"
    assert command(f"round-trip {path_args} --output ~/report") == 0
    assert (
        "".join(map(Path.read_text, tmp_path.glob("report/*.txt")))
        == f"telco@{T0}=b\na\n\n"
    )


def test_ticks_can_be_filtered_and_published_as_text(command, spark, tmp_path):
    assert command("publish-ticks --table ~/ticks.parquet --sink ~/in --ordered") == 0
    options = "--start earliest --hop 1m --where tick_value>100 --form text"
    assert command(f"count-ticks {ONCE} --source ~/in --sink ~/out {options}") == 0
    published = FolderTopic(spark, str(tmp_path / "out")).read()
    assert_rows(published.select("msg_key", "msg_value"), [(str(T0).encode(), b"1")])


@pytest.mark.parametrize(
    "line",
    [
        "backfill --views ~/page_views.parquet --source ~/page_view_topic.parquet --quarantine ~/q"
        " --table",
        "merge-counts --views ~/page_views.parquet --table",
        "publish-events --table ~/timed_events.parquet --incomplete ~/q --sink",
        "count-words --folder ~/texts --output",
        f"rank {ONCE} --source ~/page_view_topic.parquet --sink",
        f"rank-closed {ONCE} --views ~/page_views.parquet --partitions 1 --sink",
        f"rank-updates {ONCE} --views ~/page_views.parquet --partitions 1 --sink",
        f"rank-watermarked {ONCE} --views ~/page_views.parquet --sink",
        f"latest-ticks {ONCE} --source ~/tick_topic.parquet --table",
        f"tick-bars {ONCE} --ticks ~/ticks.parquet --table",
        f"consume-ticks {ONCE} --source ~/tick_topic.parquet --group g --offsets ~/o --table",
        f"count-events {ONCE} --source ~/tick_topic.parquet --dropped ~/q --sink",
        f"audit {ONCE} --source ~/tick_topic.parquet --table",
        f"word-frequencies {ONCE} --folder ~/texts --sink",
    ],
    ids=lambda line: line.split()[0],
)
def test_each_command_writes_to_output_path(command, tmp_path, line):
    (tmp_path / "texts").mkdir()
    (tmp_path / "texts" / "note.txt").write_text("two words")
    assert command(f"{line} ~/out") == 0
    assert list((tmp_path / "out").rglob("*.parquet"))


def test_streaming_job_stops_gracefully_on_sigterm(command, spark, tmp_path):
    job_finished = threading.Event()

    def send_sigterm_after_first_commit():
        while not job_finished.wait(0.2):
            if list(tmp_path.glob("out/commit=*")):
                return os.kill(os.getpid(), signal.SIGTERM)

    assert command("publish-ticks --table ~/ticks.parquet --sink ~/in") == 0
    threading.Thread(target=send_sigterm_after_first_commit).start()
    exit_code = command(
        "count-ticks --source ~/in --sink ~/out --state ~/state --start earliest --hop 1m"
    )
    job_finished.set()
    assert (exit_code, spark.streams.active) == (0, [])
    counts = latest_window_counts(FolderTopic(spark, str(tmp_path / "out")).read())
    assert_rows(counts.select("symbol", "window_start_ms", "ticks"), [("A", T0, 2)])


def test_failed_job_returns_exit_code_one(command, caplog):
    path_args = "--source ~/tick_topic.parquet --sink ~/out --state ~/state"
    assert command(f"count-ticks {path_args} --start earliest --fail-on-corrupt") == 1
    assert "bad_value in partition 0 at offset 0" in caplog.text


@pytest.mark.parametrize("start", ["earliest", "latest"])
def test_fails_on_nonexistent_source(command, tmp_path, start):
    assert (
        command(
            f"count-ticks --source ~/tiks --sink ~/out --state ~/state --start {start}"
        )
        == 1
    )
    assert not (tmp_path / "tiks").exists()
