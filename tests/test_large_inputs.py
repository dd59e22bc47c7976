"""Exercise the large-input code paths by lowering every size threshold."""

import pytest

from tests.awkward_tables import generate_edge_case_tables, write_tables
from tests.support import assert_rows, connect_duckdb, get_reference_sql
from windrow.operators import joins, lateness, ordered
from windrow.plans.catalog import named_queries
from windrow.session import with_settings
from windrow.streaming import state


@pytest.mark.parametrize(
    "name",
    [
        "audit_lateness",
        "consumer_lag",
        "count_ticks_no_grace",
        "tick_spikes",
        "top_articles_backfill",
        "view_count_changelog_stream",
        "window_closers",
    ],
)
def test_large_input_code_paths_match_reference_sql(spark, tmp_path, monkeypatch, name):
    monkeypatch.setattr(joins, "MAX_BROADCAST_BYTES", 0)
    monkeypatch.setattr(state, "MAX_BROADCAST_BYTES", 0)
    monkeypatch.setattr(lateness, "MAX_ROWS_PER_WINDOW", 2)
    monkeypatch.setattr(ordered, "LEVEL_BITS", 2)
    session = with_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": -1})

    tables_dir = write_tables(tmp_path, generate_edge_case_tables(seed=2))
    expected = connect_duckdb(tables_dir).execute(get_reference_sql(name)).fetchall()
    assert_rows(named_queries()[name](session, tables_dir), expected)
