"""DuckDB SQL equivalents of the queries in ``steps``."""

from windrow.plans.changelogs_sql import (
    COLLECT_PAGE_COUNTS,
    TOP_PAGES_FROM_CHANGES_STREAM,
)
from windrow.plans.shared_sql import (
    HOUR_MS,
    SECOND_OF_MINUTE,
    TEN_SECONDS_MS,
    TS_MS,
    articles,
    rankings,
)
from windrow.plans.ticks_sql import COUNT_TICKS

FILTER_ARTICLES = f"""
SELECT partition_no, msg_offset, {TS_MS} AS ts_ms, user_name, page, industry, flags
FROM page_views WHERE contains(flags, 'ARTICLE')"""

ANONYMIZE_VIEWS = (
    f"SELECT {TS_MS} AS ts_ms, 'user' AS user_name, page, industry FROM page_views"
)

TUMBLING_WINDOWS = f"""
SELECT partition_no, msg_offset, {TS_MS} AS ts_ms, {HOUR_MS} AS window_start_ms FROM page_views"""

HOPPING_WINDOWS = f"""
SELECT partition_no, msg_offset, symbol,
       {TEN_SECONDS_MS} - 10000 * unnest(range(6)) AS window_start_ms
FROM ticks WHERE symbol IS NOT NULL AND tick_value IS NOT NULL"""

PAGE_VIEW_STATS = f"""
WITH {articles()}, {rankings("articles WHERE NOT late")}
SELECT window_start_ms, window_start_ms + 3600000 AS window_end_ms, industry, page,
       'user' AS user_name, views
FROM counts"""

TOP_N_PER_GROUP = f"""
SELECT window_start_ms, industry, generate_subscripts(page_counts[:100], 1) AS rank,
       unnest(page_counts[:100], recursive := true)
FROM ({COLLECT_PAGE_COUNTS})"""

RENDER_TOP_PAGES = (
    f"SELECT * FROM ({TOP_PAGES_FROM_CHANGES_STREAM}) WHERE top_pages <> ''"
)

WITH_TIME_BUCKET = f"SELECT event_id, {TEN_SECONDS_MS} AS bucket_ms FROM timed_events"

WITH_SECOND_OF_MINUTE = (
    f"SELECT event_id, {SECOND_OF_MINUTE} AS second_id FROM timed_events"
)

WITH_EVENT_PAYLOAD = f"""
SELECT event_id, {SECOND_OF_MINUTE}::VARCHAR AS key_text,
       {TEN_SECONDS_MS} || ',' || key_text || ',' || info AS value_text
FROM timed_events"""

WRITE_KEYED = f"""
SELECT partition_no, msg_offset, {TS_MS} AS event_ms, page, view_count AS views
FROM page_count_changes"""

TO_CHANGELOG = COUNT_TICKS
