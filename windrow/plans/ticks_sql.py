"""DuckDB SQL that defines the expected results of the queries in ``ticks``."""

from windrow.plans.shared_sql import (
    STREAM_TIME_MS,
    DECODED_TICKS,
    MINUTE_MS,
    NEWEST_FIRST,
    TEN_SECONDS_MS,
    TS_MS,
    long_to_hex,
)


def _hopping_window_ctes(source: str) -> str:
    return f"""complete AS (
    SELECT *, {STREAM_TIME_MS} AS clock_ms
    FROM {source} WHERE symbol IS NOT NULL AND tick_value IS NOT NULL),
hops AS (SELECT *, {TEN_SECONDS_MS} - 10000 * unnest(range(6)) AS window_start_ms FROM complete),
counts AS (SELECT symbol, window_start_ms, count(*) AS ticks FROM hops GROUP BY ALL)"""


_STORED_TICK_CTES = f"WITH {_hopping_window_ctes('ticks')}"
_KEY_HEX = f"hex(encode(symbol)) || {long_to_hex('window_start_ms')}"

COUNT_TICKS = f"{_STORED_TICK_CTES} SELECT * FROM counts"

COUNT_TICKS_NO_GRACE = f"""{_STORED_TICK_CTES}
SELECT symbol, window_start_ms, count(*) FILTER (window_start_ms + 60000 > clock_ms) AS accepted,
       count(*) FILTER (window_start_ms + 60000 <= clock_ms) AS dropped
FROM hops GROUP BY ALL"""

AGGREGATE_WINDOWS = f"""{_STORED_TICK_CTES}
SELECT symbol, window_start_ms, count(*) AS ticks, min(tick_value) AS min_value,
       max(tick_value) AS max_value, sum(tick_value)::BIGINT AS sum_value,
       avg(tick_value) AS mean_value
FROM hops WHERE tick_value BETWEEN 100 AND 999 GROUP BY ALL"""

WRITE_WINDOW_COUNTS = f"""{_STORED_TICK_CTES}
SELECT symbol, window_start_ms, {_KEY_HEX} AS key_hex, {long_to_hex("ticks")} AS value_hex
FROM counts"""

WINDOW_COUNT_STRINGS = f"""{_STORED_TICK_CTES}
SELECT window_start_ms::VARCHAR AS key_text, ticks::VARCHAR AS value_text FROM counts"""

TICK_COUNT_CHANGELOG = f"""{_STORED_TICK_CTES}
SELECT partition_no, msg_offset, window_start_ms, symbol, row_number() OVER (
    PARTITION BY symbol, window_start_ms ORDER BY msg_offset, partition_no) AS ticks
FROM (SELECT DISTINCT * FROM hops)"""

TOP_SYMBOLS_HOPPING = f"""{_STORED_TICK_CTES}
SELECT window_start_ms,
       row_number() OVER (PARTITION BY window_start_ms ORDER BY ticks DESC, symbol) AS rank,
       symbol, ticks
FROM counts QUALIFY rank <= 10"""

TICK_GAPS = f"""{_STORED_TICK_CTES}
SELECT symbol, lag(to_ms) OVER (PARTITION BY symbol ORDER BY to_ms) AS from_ms, to_ms,
       to_ms - from_ms AS gap_ms
FROM (SELECT DISTINCT symbol, {TS_MS} AS to_ms FROM complete) QUALIFY gap_ms > 60000"""

TICK_SPIKES = f"""{_STORED_TICK_CTES},
minutes AS (SELECT DISTINCT *, {MINUTE_MS} AS minute_ms FROM complete),
medians AS (
    SELECT symbol, minute_ms,
           list(tick_value ORDER BY tick_value)[(count(*) + 1) // 2] AS median_value
    FROM minutes GROUP BY symbol, minute_ms)
SELECT partition_no, msg_offset, symbol, tick_value, median_value
FROM minutes JOIN medians USING (symbol, minute_ms)
WHERE 10 * abs(tick_value::HUGEINT - median_value) > abs(median_value::HUGEINT)"""

TICK_WINDOWS_STREAM = f"""
WITH {DECODED_TICKS}, {_hopping_window_ctes("decoded_ticks")}
SELECT symbol, window_start_ms, {_KEY_HEX} AS key_hex, {long_to_hex("count(*)")} AS value_hex
FROM hops WHERE window_start_ms + 60000 + 86340000 > clock_ms GROUP BY symbol, window_start_ms"""

TICK_AGGREGATES_STREAM = f"""
WITH {DECODED_TICKS}, {_hopping_window_ctes("(FROM decoded_ticks WHERE tick_value BETWEEN 100 AND 999)")}
SELECT symbol, window_start_ms, count(*) AS ticks, min(tick_value) AS min_value,
       max(tick_value) AS max_value, sum(tick_value)::BIGINT AS sum_value,
       window_start_ms::VARCHAR AS key_text, count(*)::VARCHAR AS value_text
FROM hops WHERE window_start_ms + 60000 + 86340000 > clock_ms GROUP BY symbol, window_start_ms"""

LATEST_TICKS_STREAM = f"""
WITH {DECODED_TICKS}
SELECT symbol, tick_value, {TS_MS} AS ts_ms
FROM decoded_ticks WHERE symbol IS NOT NULL AND (msg_value IS NULL OR tick_value IS NOT NULL)
QUALIFY row_number() OVER (PARTITION BY symbol {NEWEST_FIRST}) = 1 AND tick_value IS NOT NULL"""

TICK_BARS_STREAM = f"""{_STORED_TICK_CTES}
SELECT symbol, {MINUTE_MS} AS window_start_ms,
       first(tick_value ORDER BY ts, msg_offset, partition_no) AS open_value,
       max(tick_value) AS high_value, min(tick_value) AS low_value,
       last(tick_value ORDER BY ts, msg_offset, partition_no) AS close_value, count(*) AS ticks
FROM complete GROUP BY ALL"""

RESUME_TICKS_STREAM = f"""
WITH {DECODED_TICKS}
SELECT partition_no, msg_offset, symbol, tick_value
FROM decoded_ticks JOIN committed_offsets AS stored USING (partition_no)
WHERE consumer_group = 'tick_counter' AND stored.topic = 'tick_topic'
QUALIFY next_offset BETWEEN min(msg_offset) OVER (PARTITION BY partition_no) AND msg_offset"""
