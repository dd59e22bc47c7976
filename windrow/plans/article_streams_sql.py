"""DuckDB SQL equivalents of the queries in ``article_streams``."""

from windrow.plans.shared_sql import (
    DECODED_VIEWS,
    HOUR_MS,
    TS_MS,
    articles,
    long_to_hex,
    rankings,
)

_ON_TIME_RANKINGS = rankings("articles WHERE NOT late")

TOP_ARTICLES_STREAM = f"""
WITH RECURSIVE {DECODED_VIEWS}, {articles("decoded_views")}, {_ON_TIME_RANKINGS}
SELECT industry, window_start_ms, hex(encode(industry)) || {long_to_hex("window_start_ms")} AS key_hex,
       top_pages
FROM lists"""

VIEW_COUNT_CHANGELOG_STREAM = (
    f"WITH {articles()}, {_ON_TIME_RANKINGS} SELECT * FROM counts"
)

TOP_ARTICLES_CLOSED_STREAM = f"""
WITH {articles()}, {_ON_TIME_RANKINGS}
SELECT * FROM lists
WHERE window_start_ms + 3600000 <= ALL (SELECT max(clock_ms) FROM articles GROUP BY partition_no)"""

ARCHIVE_PAGE_VIEWS_STREAM = f"""
WITH RECURSIVE {DECODED_VIEWS}
SELECT {HOUR_MS} AS window_start_ms, industry, count(*) AS records,
       count(*) FILTER (contains(flags, 'ARTICLE')) AS articles, count(DISTINCT page) AS pages
FROM decoded_views GROUP BY ALL"""

SCHEMA_ROLLOUT_STREAM = f"""
WITH RECURSIVE {DECODED_VIEWS},
halves AS (
    SELECT partition_no, min(msg_offset)::HUGEINT + max(msg_offset) AS twice_halfway
    FROM page_view_topic GROUP BY ALL)
SELECT partition_no, msg_offset, schema_id, {TS_MS} AS ts_ms, user_name, page, industry, flags,
       2 * msg_offset::HUGEINT <= twice_halfway
           AND schema_id > (SELECT min(schema_id) FROM writer_schemas) AS recovered
FROM decoded_views JOIN halves USING (partition_no)"""
