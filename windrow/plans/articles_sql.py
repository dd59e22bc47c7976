"""DuckDB SQL equivalents of the queries in ``articles``."""

from windrow.plans.shared_sql import (
    DAY_MS,
    DECODED_VIEWS,
    HOUR_MS,
    TS_MS,
    articles,
    floor_to,
    rankings,
)

_ALL_VIEWS = f"WITH {articles()}, {rankings()}"
_ON_TIME_VIEWS = f"WITH {articles()}, {rankings('articles WHERE NOT late')}"

TOP_ARTICLES = f"{_ALL_VIEWS} SELECT * FROM lists"

ANONYMIZED_ARTICLES = f"""
SELECT {TS_MS} AS ts_ms, 'user' AS user_name, page, industry
FROM page_views WHERE contains(flags, 'ARTICLE')"""

COUNT_VIEWS = f"""{_ALL_VIEWS}
SELECT window_start_ms, window_start_ms + 3600000 AS window_end_ms, industry, page,
       'user' AS user_name, views
FROM counts"""

RANK_PAGES = f"{_ALL_VIEWS} SELECT * FROM ranked"

TOP_ARTICLES_REPLAY = f"{_ON_TIME_VIEWS} SELECT * FROM leaders"

TOP_ARTICLES_DAILY = f"""
WITH {articles()}, days AS (SELECT {DAY_MS} AS window_start_ms, industry, page FROM articles),
{rankings("days", 3)}
SELECT * FROM leaders"""

TOP_ARTICLES_HOPPING = f"""
WITH {articles()},
hops AS (
    SELECT {floor_to(TS_MS, 600_000)} - 600000 * unnest(range(6)) AS window_start_ms, industry, page
    FROM articles),
{rankings("hops")},
totals AS (SELECT window_start_ms, industry, count(*) AS views FROM hops GROUP BY ALL)
SELECT * FROM lists JOIN totals USING (window_start_ms, industry)"""

TOP_ARTICLES_ALL_INDUSTRIES = f"""{_ALL_VIEWS},
totals AS (
    SELECT window_start_ms, page, sum(views)::BIGINT AS total, count(*) AS industries,
           first(industry ORDER BY views DESC, industry) AS lead_industry
    FROM counts GROUP BY ALL)
SELECT window_start_ms,
       row_number() OVER (PARTITION BY window_start_ms ORDER BY total DESC, page) AS rank,
       page, total AS views, industries, lead_industry
FROM totals QUALIFY rank <= 100"""

TOP_ARTICLES_BY_READERS = f"""
WITH {articles()},
counts AS (
    SELECT window_start_ms, industry, page, count(DISTINCT user_name) AS readers, count(*) AS views
    FROM articles GROUP BY ALL)
SELECT window_start_ms, industry,
       row_number() OVER (
           PARTITION BY window_start_ms, industry ORDER BY readers DESC, page) AS rank,
       page, readers, views
FROM counts QUALIFY rank <= 100"""

TOP_ARTICLES_BACKFILL = f"""
WITH RECURSIVE {DECODED_VIEWS},
merged AS (
    SELECT DISTINCT * FROM page_views
    UNION ALL
    SELECT msg_offset, partition_no, ts, user_name, page, industry, flags
    FROM decoded_views ANTI JOIN page_views USING (partition_no, msg_offset)),
{articles("merged")}, {rankings()}
SELECT * FROM lists"""

TOP_ARTICLES_ROUND_TRIP = f"""{_ON_TIME_VIEWS}
SELECT industry, window_start_ms, industry || '@' || window_start_ms || '=' || top_pages AS line
FROM lists"""

INDUSTRY_HOURLY_TRAFFIC = f"""{_ALL_VIEWS},
traffic AS (
    SELECT {HOUR_MS} AS window_start_ms, industry, count(*) AS views,
           count(DISTINCT user_name) AS readers
    FROM page_views GROUP BY ALL),
coverage AS (
    SELECT window_start_ms, industry, sum(views) AS total, count(*) AS pages,
           sum(views) FILTER (rank <= 100) AS listed
    FROM ranked GROUP BY ALL)
SELECT traffic.*, coalesce(total, 0)::BIGINT AS article_views, coalesce(pages, 0) AS article_pages,
       listed / total AS top_share
FROM traffic LEFT JOIN coverage USING (window_start_ms, industry)"""

RANKING_MOVERS = f"""{_ALL_VIEWS},
earlier AS (
    SELECT window_start_ms + 3600000 AS window_start_ms, industry, page, rank AS previous_rank
    FROM leaders),
compared AS (
    SELECT window_start_ms, industry, page, rank, previous_rank,
           CASE WHEN previous_rank IS NULL THEN 'entered' WHEN rank IS NULL THEN 'left'
                ELSE 'stayed' END AS move
    FROM leaders FULL JOIN earlier USING (window_start_ms, industry, page))
SELECT * FROM compared SEMI JOIN lists USING (window_start_ms, industry)"""

RANKING_STREAKS = f"""{_ALL_VIEWS},
starts AS (
    SELECT *, window_start_ms - 3600000 IS DISTINCT FROM lag(window_start_ms) OVER (
        PARTITION BY industry, page ORDER BY window_start_ms) AS begins
    FROM leaders),
runs AS (
    SELECT *, sum(begins::INT) OVER (PARTITION BY industry, page ORDER BY window_start_ms) AS run
    FROM starts)
SELECT industry, page, min(window_start_ms) AS first_hour_ms, count(*) AS hours,
       min(rank) AS best_rank, sum(views)::BIGINT AS views
FROM runs GROUP BY industry, page, run"""

VIEW_COUNTS_MERGE = f"""
WITH {articles("(SELECT DISTINCT * FROM page_views)")}, {rankings()}
SELECT * FROM counts"""

DROP_RESENT_VIEWS = f"""
SELECT partition_no, min(msg_offset) AS msg_offset, {TS_MS} AS ts_ms, user_name, page, industry,
       flags, count(DISTINCT msg_offset) AS sends, count(*) AS copies
FROM page_views GROUP BY partition_no, ts, user_name, page, industry, flags"""
