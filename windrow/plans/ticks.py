"""Queries on the tick archive and on the tick topic."""

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from windrow.jobs import ticks
from windrow.operators.lateness import POSITION, count_accepted_and_dropped
from windrow.operators.windows import WINDOW_START, Windows
from windrow.plans.workspace import Workspace
from windrow.sources import tick_records
from windrow.sources.folder_topic import FolderTopic
from windrow.sources.records import as_hex, as_text
from windrow.sources.schemas import TICKS
from windrow.sources.tables import read_table, table_path
from windrow.sources.topics import OffsetBoundary
from windrow.streaming import ticks as live
from windrow.streaming.replay import Replay

SYMBOL_WINDOW = ["symbol", WINDOW_START]
QUOTE_RESULTS = "ticks bigint, min_value bigint, max_value bigint, sum_value bigint"


def _read_ticks(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "ticks")


def _move_keys_first(df: DataFrame) -> DataFrame:
    return df.select(
        *SYMBOL_WINDOW, *(name for name in df.columns if name not in SYMBOL_WINDOW)
    )


def count_ticks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count ticks per symbol in 60-second hopping windows that advance every 10 seconds."""
    return _move_keys_first(ticks.count_ticks(_read_ticks(spark, data_dir)))


def count_ticks_no_grace(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count accepted and dropped ticks per symbol and hopping window with no grace period."""
    valid_ticks = ticks.complete_ticks(_read_ticks(spark, data_dir))
    return _move_keys_first(
        count_accepted_and_dropped(valid_ticks, ticks.TICK_WINDOWS, ["symbol"])
    )


def aggregate_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute count, min, max, sum and mean of in-range quotes per symbol and hopping window."""
    return _move_keys_first(ticks.quote_statistics(_read_ticks(spark, data_dir)))


def write_window_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish hopping-window tick counts keyed by symbol and window, and read them back."""
    topic = Workspace(spark, "write_window_counts").topic("tick_windows")
    topic.publish(tick_records.encode_window_counts(count_ticks(spark, data_dir)))
    return tick_records.latest_window_counts(topic.read()).select(
        *SYMBOL_WINDOW, *as_hex()
    )


def window_count_strings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish hopping-window tick counts as text keyed by window only, and read them back."""
    topic = Workspace(spark, "window_count_strings").topic("tick_windows")
    topic.publish(
        tick_records.encode_window_count_strings(count_ticks(spark, data_dir))
    )
    return topic.read().select(as_text())


def tick_count_changelog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the full changelog of hopping-window counts, with an update after every tick."""
    changelog = ticks.tick_count_changelog(_read_ticks(spark, data_dir))
    return changelog.select(*POSITION, WINDOW_START, "symbol", "ticks")


def top_symbols_hopping(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 10 symbols by tick count in each hopping window."""
    ranked = ticks.top_symbols(_read_ticks(spark, data_dir))
    return ranked.select(WINDOW_START, "rank", "symbol", "ticks")


def tick_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find gaps longer than one minute in each symbol's feed."""
    return ticks.tick_gaps(_read_ticks(spark, data_dir))


def tick_spikes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find quotes that deviate by more than 10% from their symbol's median for that minute."""
    return ticks.tick_spikes(_read_ticks(spark, data_dir))


def tick_windows_stream(
    spark: SparkSession, data_dir: str, windows: Windows = live.LIVE_TICK_WINDOWS
) -> DataFrame:
    """Return the latest count published by the streaming job per symbol and hopping window."""
    work = Workspace(spark, "tick_windows_stream")
    replay = Replay(read_table(spark, data_dir, "tick_topic"))
    sink = work.topic("tick_windows")
    outputs = [(sink, tick_records.encode_window_counts)]
    replay.run(
        lambda: live.start_tick_windows(
            replay.topic(), outputs, work.run, windows=windows
        )
    )
    return tick_records.latest_window_counts(sink.read()).select(
        *SYMBOL_WINDOW, *as_hex()
    )


def tick_aggregates_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest published in-range quote statistics and text record per symbol and window."""
    work = Workspace(spark, "tick_aggregates_stream")
    replay = Replay(read_table(spark, data_dir, "tick_topic"))
    keyed_sink = work.topic("tick_windows")
    text_sink = work.topic("tick_window_strings")
    outputs = [
        (keyed_sink, tick_records.encode_window_results),
        (text_sink, tick_records.encode_window_count_strings),
    ]
    options = {
        "where": F.col("tick_value").between(*ticks.NORMAL_QUOTES),
        **ticks.quote_aggregations(),
    }
    replay.run(
        lambda: live.start_tick_windows(replay.topic(), outputs, work.run, **options)
    )

    values = F.from_json(F.col("msg_value").cast("string"), QUOTE_RESULTS).alias(
        "values"
    )
    latest_stats = tick_records.latest_window_counts(keyed_sink.read()).select(
        *SYMBOL_WINDOW, values
    )
    # Text records have no symbol, so join on window start and tick count instead.
    join_condition = F.expr(
        f"key_text = string({WINDOW_START}) AND value_text = string(ticks)"
    )
    text_records = text_sink.read().select(as_text()).distinct()
    return latest_stats.select(*SYMBOL_WINDOW, "values.*").join(
        text_records, join_condition, "left"
    )


def latest_ticks_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the tick topic into a table of each symbol's latest quote and return its rows."""
    work = Workspace(spark, "latest_ticks_stream")
    replay = Replay(read_table(spark, data_dir, "tick_topic"))
    table = live.latest_ticks_table(spark, work.path("latest_ticks"))
    replay.run(lambda: live.start_latest_ticks(replay.topic(), table, work.run))
    return table.read().selectExpr("symbol", "tick_value", "unix_millis(ts) AS ts_ms")


def tick_bars_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the stored ticks into a table of one-minute bars and return its rows."""
    work = Workspace(spark, "tick_bars_stream")
    replay = Replay(_read_ticks(spark, data_dir))
    table = live.tick_bars_table(spark, work.path("bars"))
    replay.run(lambda: live.start_tick_bars(replay.copy.stream(), table, work.run))
    return table.read()


def resume_ticks_stream(
    spark: SparkSession,
    data_dir: str,
    group: str = "tick_counter",
    fallback: OffsetBoundary = "latest",
) -> DataFrame:
    """Return the ticks a consumer group reads when resuming from its committed offsets."""
    work = Workspace(spark, "resume_ticks_stream")
    offsets = live.offsets_table(spark, work.path("offsets"))
    sink = work.table("ticks", TICKS)
    offsets.overwrite(read_table(spark, data_dir, "committed_offsets"))
    source = FolderTopic(spark, table_path(data_dir, "tick_topic"))
    run_config = replace(work.run, until_caught_up=True)
    query = live.start_tick_consumer(
        source, group, offsets, sink, run_config, fallback=fallback
    )
    query.awaitTermination()
    return sink.read().select(*POSITION, "symbol", "tick_value")
