"""Test single-step named queries on targeted edge-case inputs."""

import pytest

from tests.awkward_tables import write_tables
from tests.support import DAY_MS, T0, assert_rows, at, window_starts
from windrow.jobs.ticks import TICK_WINDOWS
from windrow.plans import steps
from windrow.streaming.replay import Replay


@pytest.mark.parametrize("batches", [3, 5])
def test_changelog_counts_very_late_ticks_in_any_batch(
    spark, tmp_path, monkeypatch, batches
):
    timestamps_ms = [T0, *[T0 + 400 * DAY_MS] * 8, T0]
    rows = [(offset, 0, at(ms), "A", 1) for offset, ms in enumerate(timestamps_ms)]
    monkeypatch.setattr(
        steps, "Replay", lambda ticks_df, **_: Replay(ticks_df, batches)
    )
    counts_df = steps.to_changelog(spark, write_tables(tmp_path, {"ticks": rows}))
    timestamp_by_window = {
        start: ms for ms in timestamps_ms for start in window_starts(ms, TICK_WINDOWS)
    }
    assert_rows(
        counts_df,
        [
            ("A", start, timestamps_ms.count(ms))
            for start, ms in timestamp_by_window.items()
        ],
    )
