"""DuckDB SQL that defines the expected results of the queries in ``topics``."""

from windrow.plans.shared_sql import (
    DECODED_TICKS,
    DECODED_VIEWS,
    SECOND_OF_MINUTE,
    TEN_SECONDS_MS,
    TS_MS,
    articles,
    long_to_hex,
    rankings,
    hex_to_long,
)


def _avro_string_hex(column: str) -> str:
    return f"""array_to_string(list_transform(
        list_filter(range(0, 35, 7), lambda bits: bits = 0 OR 2 * strlen({column}) >> bits > 0),
        lambda bits: printf('%02X', (2 * strlen({column}) >> bits) % 128
            + if(2 * strlen({column}) >> bits >= 128, 128, 0))), '') || hex(encode({column}))"""


WRITE_PAGE_VIEWS = f"""
SELECT partition_no, msg_offset, NULL::VARCHAR AS key_hex,
       '0000000001' || {_avro_string_hex("user_name")} || {_avro_string_hex("page")}
       || {_avro_string_hex("industry")} || coalesce('02' || {_avro_string_hex("flags")}, '00') AS value_hex
FROM page_views"""

WRITE_TICKS = f"""
SELECT partition_no, msg_offset, hex(encode(symbol)) AS key_hex,
       {long_to_hex("tick_value")} AS value_hex, {long_to_hex(TS_MS)} AS event_time_hex
FROM ticks"""

WRITE_TIMED_EVENTS = f"""
SELECT event_id, {TS_MS} AS event_ms, {SECOND_OF_MINUTE}::VARCHAR AS key_text,
       {TEN_SECONDS_MS} || ',' || key_text || ',' || info AS value_text
FROM timed_events WHERE ts IS NOT NULL AND info IS NOT NULL"""

WRITE_TOP_ARTICLES = f"""
WITH {articles()}, {rankings()}
SELECT industry, window_start_ms, hex(encode(industry)) || {long_to_hex("window_start_ms")} AS key_hex,
       hex(encode(top_pages)) AS value_hex
FROM lists"""

READ_PAGE_VIEWS = f"""
WITH RECURSIVE {DECODED_VIEWS}
SELECT partition_no, msg_offset, {TS_MS} AS ts_ms, user_name, page, industry, flags
FROM decoded_views"""

PAGE_VIEW_VALIDATION = f"""
WITH RECURSIVE {DECODED_VIEWS}
SELECT partition_no,
       CASE WHEN msg_value IS NULL THEN 'null_value' WHEN schema_id IS NULL THEN 'bad_frame'
            WHEN schema_json IS NULL THEN 'unknown_schema' WHEN page IS NULL THEN 'bad_body'
            ELSE 'ok' END AS status,
       schema_id, count(*) AS records, min(msg_offset) AS first_offset
FROM framed LEFT JOIN writer_schemas USING (schema_id)
LEFT JOIN decoded_views USING (partition_no, msg_offset)
GROUP BY ALL"""

READ_TICKS = f"""
WITH {DECODED_TICKS}
SELECT partition_no, msg_offset, {TS_MS} AS ts_ms, symbol, tick_value,
       CASE WHEN msg_key IS NULL THEN 'null_key' WHEN symbol IS NULL THEN 'bad_key'
            WHEN msg_value IS NULL THEN 'null_value' WHEN tick_value IS NULL THEN 'bad_value'
            ELSE 'ok' END AS status
FROM decoded_ticks"""

READ_TIMED_EVENTS = f"""
WITH matched AS (
    SELECT *, regexp_extract(try(decode(msg_value)),
                             '(?s)^(-?[0-9]{{1,18}}),(-?[0-9]{{1,18}}),(.*)',
                             ['bucket', 'second', 'info']) AS fields
    FROM timed_event_topic)
SELECT partition_no, msg_offset, try_cast(fields.bucket AS BIGINT) AS bucket_ms,
       try_cast(fields.second AS BIGINT) AS second_id,
       if(bucket_ms IS NULL, NULL, fields.info) AS info,
       CASE WHEN msg_value IS NULL THEN 'null_value' WHEN bucket_ms IS NULL THEN 'malformed'
            WHEN bucket_ms = {TEN_SECONDS_MS} AND second_id = {SECOND_OF_MINUTE}
                AND msg_key = encode({SECOND_OF_MINUTE}::VARCHAR) THEN 'ok'
            ELSE 'mismatch' END AS status
FROM matched"""

WITH_EVENT_TIME = f"""
WITH stamped AS (
    SELECT *,
           hex(list_filter(headers, lambda h: h.header_key = 'event_time')[-1].header_value)
               AS stamp
    FROM tick_topic)
SELECT partition_no, msg_offset,
       if(length(stamp) = 16, {hex_to_long("stamp")}, {TS_MS}) AS event_ms,
       if(length(stamp) = 16, 'header', 'record') AS origin
FROM stamped"""

CONSUMER_LAG = f"""
WITH records AS (
    SELECT 'page_view_topic' AS topic, partition_no, msg_offset, ts FROM page_view_topic
    UNION ALL SELECT 'tick_topic', partition_no, msg_offset, ts FROM tick_topic
    UNION ALL SELECT 'ranking_topic', partition_no, msg_offset, ts FROM ranking_topic
    UNION ALL SELECT 'timed_event_topic', partition_no, msg_offset, ts FROM timed_event_topic),
watched AS (
    SELECT consumer_group, topic, partition_no FROM committed_offsets
    UNION
    SELECT consumer_group, topic, records.partition_no
    FROM committed_offsets JOIN records USING (topic))
SELECT consumer_group, topic, partition_no, next_offset, max(msg_offset) + 1 AS end_offset,
       count(msg_offset) FILTER (next_offset IS NULL OR msg_offset >= next_offset) AS waiting,
       min({TS_MS}) FILTER (next_offset IS NULL OR msg_offset >= next_offset) AS oldest_ms
FROM watched LEFT JOIN committed_offsets USING (consumer_group, topic, partition_no)
LEFT JOIN records USING (topic, partition_no)
GROUP BY ALL"""
