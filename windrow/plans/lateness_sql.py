"""DuckDB SQL equivalents of the queries in ``lateness``."""

from windrow.plans.shared_sql import (
    STREAM_TIME_MS,
    MINUTE_MS,
    TEN_SECONDS_MS,
    TS_MS,
    articles,
    delays,
    rankings,
)

_LABELS = "SELECT partition_no, msg_offset, delay_ms, label FROM delays"

DROP_LATE = f"""
WITH {articles()}
SELECT partition_no, msg_offset, {TS_MS} AS ts_ms, window_start_ms, industry, page
FROM articles WHERE NOT late"""

AUDIT_LATENESS = f"WITH {delays('page_views')} {_LABELS}"

AUDIT_LATENESS_STREAM = f"WITH {delays('timed_event_topic')} {_LABELS}"

LATENESS_PROFILE = f"""
WITH {delays("ticks")}
SELECT partition_no, {MINUTE_MS} AS window_start_ms, count(*) AS records,
       count(*) FILTER (delay_ms > 0) AS late_records, max(delay_ms) AS max_delay_ms,
       avg(delay_ms) FILTER (delay_ms > 0) AS mean_delay_ms
FROM delays GROUP BY ALL"""

GRACE_PERIOD_SWEEP = f"""
WITH {articles()},
verdicts AS (
    SELECT *, window_start_ms + 3600000 + 1000 * grace_seconds <= clock_ms AS lost
    FROM unnest([0, 10, 60, 600, 3600, 21600, 86400]::BIGINT[]) AS graces(grace_seconds)
    LEFT JOIN articles ON true)
SELECT grace_seconds, count(*) FILTER (NOT lost) AS kept, count(*) FILTER (lost) AS dropped,
       count(DISTINCT (window_start_ms, industry)) FILTER (lost) AS groups_hit
FROM verdicts GROUP BY ALL"""

LATE_RANKING_CORRECTIONS = f"""
WITH {articles()},
live AS (WITH {rankings("articles WHERE NOT late")} SELECT * FROM lists),
corrected AS (WITH {rankings()} SELECT * FROM lists),
losses AS (
    SELECT window_start_ms, industry, count(*) FILTER (late) AS dropped FROM articles GROUP BY ALL)
SELECT losses.*, live.top_pages AS live_pages, corrected.top_pages AS corrected_pages
FROM losses JOIN corrected USING (window_start_ms, industry)
LEFT JOIN live USING (window_start_ms, industry)
WHERE live_pages IS DISTINCT FROM corrected_pages"""

WINDOW_CLOSERS = f"""
WITH {articles()},
losses AS (
    SELECT partition_no, window_start_ms, count(*) AS dropped
    FROM articles WHERE late GROUP BY ALL)
SELECT partition_no, losses.window_start_ms, min(msg_offset) AS closer_offset,
       arg_min({TS_MS}, msg_offset) AS closer_ms, dropped
FROM losses JOIN articles USING (partition_no)
WHERE articles.window_start_ms > losses.window_start_ms GROUP BY ALL"""

TIMED_EVENT_LABEL_CHECK = f"""
WITH {delays("timed_event_topic")},
remarks AS (SELECT *, string_split(msg_value::VARCHAR, ',')[3:] AS remark FROM delays)
SELECT CASE WHEN remark IN (['on time'], ['late']) THEN remark[1] ELSE 'other' END AS claimed,
       label AS observed, count(*) AS records, max(delay_ms) AS max_delay_ms,
       avg(delay_ms) AS mean_delay_ms
FROM remarks GROUP BY ALL"""

TIMED_EVENT_COUNTS_STREAM = f"""
WITH verdicts AS (
    SELECT {TEN_SECONDS_MS} AS window_start_ms, window_start_ms + 10000 <= {STREAM_TIME_MS} AS late
    FROM timed_event_topic)
SELECT window_start_ms, count(*) FILTER (NOT late) AS accepted, count(*) FILTER (late) AS dropped
FROM verdicts GROUP BY ALL"""
