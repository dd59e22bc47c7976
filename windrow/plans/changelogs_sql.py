"""DuckDB SQL equivalents of the queries in ``changelogs``."""

from windrow.plans.shared_sql import NEWEST_FIRST, TS_MS, hex_to_long

_LATEST_COUNTS = f"""WITH last_counts AS (
    SELECT epoch_ms(window_start) AS window_start_ms, industry, page, view_count
    FROM page_count_changes
    QUALIFY row_number() OVER (PARTITION BY window_start, industry, page {NEWEST_FIRST}) = 1)"""

_UPDATES = f"""WITH decoded AS (
    SELECT *, try(decode(unhex(left(hex(msg_key), -16)))) AS industry,
           {hex_to_long("right(hex(msg_key), 16)")} AS window_start_ms,
           try(decode(msg_value)) AS top_pages, string_split(top_pages, chr(10)) AS pieces,
           coalesce(if(pieces[-1] = '', array_pop_back(pieces), pieces), []) AS pages,
           industry || '@' || window_start_ms || '=' || coalesce(top_pages, 'null') AS line
    FROM ranking_topic WHERE octet_length(msg_key) >= 8),
updates AS (
    SELECT *, count(*) OVER (PARTITION BY msg_key) AS updates,
           row_number() OVER (PARTITION BY msg_key {NEWEST_FIRST}) = 1 AS is_last
    FROM decoded WHERE industry IS NOT NULL AND (msg_value IS NULL OR top_pages IS NOT NULL))"""

_OFFSET_ORDER_WINDOW = (
    "WINDOW in_order AS (PARTITION BY msg_key ORDER BY msg_offset, partition_no)"
)

COLLECT_PAGE_COUNTS = f"""{_LATEST_COUNTS}
SELECT window_start_ms, industry, count(*) AS pages,
       list(struct_pack(page, views := view_count) ORDER BY view_count DESC, page) AS page_counts
FROM last_counts WHERE view_count IS NOT NULL GROUP BY ALL"""

PAGE_COUNT_RETRACTIONS = """
WITH steps AS (
    SELECT *, view_count AS new_views, lag(view_count) OVER (
        PARTITION BY window_start, industry, page ORDER BY msg_offset, partition_no) AS old_views
    FROM (SELECT DISTINCT * FROM page_count_changes))
SELECT partition_no, msg_offset, epoch_ms(window_start) AS window_start_ms, industry, page,
       CASE WHEN old_views IS NULL THEN 'insert' WHEN new_views IS NULL THEN 'delete'
            ELSE 'update' END AS action,
       old_views, new_views
FROM steps WHERE old_views IS DISTINCT FROM new_views"""

TOP_PAGES_FROM_CHANGES_STREAM = f"""{_LATEST_COUNTS},
gathered AS (
    SELECT window_start_ms, industry, list(page || chr(10) ORDER BY view_count DESC, page)
        FILTER (view_count IS NOT NULL) AS lines
    FROM last_counts GROUP BY ALL)
SELECT window_start_ms, industry, coalesce(array_to_string(lines[:100], ''), '') AS top_pages
FROM gathered"""

INDUSTRY_TOTALS_STREAM = f"""{_LATEST_COUNTS}
SELECT window_start_ms, industry, count(view_count) AS pages,
       coalesce(sum(view_count), 0)::DECIMAL(38, 0) AS views
FROM last_counts GROUP BY ALL"""

READ_TOP_ARTICLES = f"""{_UPDATES}
SELECT industry, window_start_ms, top_pages, updates
FROM updates WHERE is_last AND top_pages IS NOT NULL"""

REPORT_LINES = f"""{_UPDATES}
SELECT industry, window_start_ms, line FROM updates WHERE is_last AND top_pages IS NOT NULL"""

RANKING_HISTORY = f"""{_UPDATES},
versions AS (
    SELECT *, max({TS_MS}) OVER in_order AS from_ms FROM updates {_OFFSET_ORDER_WINDOW}
    QUALIFY row_number() OVER in_order = 1
        OR top_pages IS DISTINCT FROM lag(top_pages) OVER in_order)
SELECT industry, window_start_ms, row_number() OVER in_order AS version_no, from_ms,
       lead(from_ms) OVER in_order AS to_ms, top_pages
FROM versions {_OFFSET_ORDER_WINDOW}"""

RANKING_CHURN = f"""{_UPDATES},
steps AS (SELECT *, coalesce(lag(pages) OVER in_order, []) AS earlier FROM updates {_OFFSET_ORDER_WINDOW})
SELECT industry, window_start_ms, count(*) AS updates,
       sum(list_unique(pages || earlier) - list_unique(earlier)::BIGINT)::BIGINT AS entries,
       sum(list_unique(pages || earlier) - list_unique(pages)::BIGINT)::BIGINT AS exits,
       count(*) FILTER (pages[1] <> earlier[1]) AS leader_changes
FROM steps GROUP BY ALL"""

RANKING_REPORT_STREAM = f"{_UPDATES} SELECT partition_no, msg_offset, line FROM updates"

RANKING_TABLE_UPSERT_STREAM = f"""{_UPDATES}
SELECT industry, window_start_ms, generate_subscripts(pages, 1) AS rank, unnest(pages) AS page
FROM updates WHERE is_last"""
