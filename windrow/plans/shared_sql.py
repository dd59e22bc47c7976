"""SQL expressions and common table expressions (CTEs) shared by the DuckDB queries."""


def hex_to_long(hex_expr: str) -> str:
    """Return SQL that parses 16 hexadecimal digits as a signed 64-bit integer."""
    return f"((('0x' || {hex_expr})::UBIGINT::HUGEINT + {2**63}) % {2**64} - {2**63})::BIGINT"


def long_to_hex(expr: str) -> str:
    """Return SQL that formats a signed 64-bit integer as 16 hexadecimal digits."""
    return f"lpad(hex(({expr})::BIGINT), 16, '0')"


def floor_to(expr: str, step: int) -> str:
    """Return SQL that rounds ``expr`` down to a multiple of ``step``."""
    return f"({expr} - ({expr} % {step} + {step}) % {step})"


TS_MS = f"({floor_to('epoch_us(ts)', 1000)} // 1000)"
HOUR_MS = floor_to(TS_MS, 3_600_000)
DAY_MS = floor_to(TS_MS, 86_400_000)
MINUTE_MS = floor_to(TS_MS, 60_000)
TEN_SECONDS_MS = floor_to(TS_MS, 10_000)
SECOND_OF_MINUTE = f"(({TS_MS} - {MINUTE_MS}) // 1000)"
STREAM_TIME_MS = f"max({TS_MS}) OVER (PARTITION BY partition_no ORDER BY msg_offset)"
NEWEST_FIRST = "ORDER BY msg_offset DESC, partition_no DESC"


def articles(views: str = "page_views") -> str:
    """Build the ``articles`` CTE: article views with hourly window, stream time and ``late`` flag."""
    return f"""articles AS (
    SELECT *, {HOUR_MS} AS window_start_ms, {STREAM_TIME_MS} AS clock_ms,
           window_start_ms + 3600000 <= clock_ms AS late
    FROM {views} WHERE contains(flags, 'ARTICLE'))"""


def rankings(views: str = "articles", depth: int = 100) -> str:
    """Build the ``counts``, ``ranked``, ``leaders`` and ``lists`` CTEs.

    ``views`` must have a ``window_start_ms`` column.
    """
    return f"""counts AS (
    SELECT window_start_ms, industry, page, count(*) AS views FROM {views} GROUP BY ALL),
ranked AS (
    SELECT *, row_number() OVER (
        PARTITION BY window_start_ms, industry ORDER BY views DESC, page) AS rank
    FROM counts),
leaders AS (SELECT window_start_ms, industry, rank, page, views FROM ranked WHERE rank <= {depth}),
lists AS (
    SELECT window_start_ms, industry, string_agg(page || chr(10), '' ORDER BY rank) AS top_pages
    FROM leaders GROUP BY ALL)"""


def delays(table_name: str) -> str:
    """Build the ``delays`` CTE, which adds ``delay_ms`` and ``label`` to every row of a table."""
    return f"""delays AS (
    SELECT *, {STREAM_TIME_MS} - {TS_MS} AS delay_ms, if(delay_ms > 0, 'late', 'on time') AS label
    FROM {table_name})"""


DECODED_TICKS = f"""decoded_ticks AS (
    SELECT *, try(decode(msg_key)) AS symbol,
           if(octet_length(msg_value) = 8, {hex_to_long("hex(msg_value)")}, NULL) AS tick_value
    FROM tick_topic)"""

# Parses the hex-encoded Avro payload one field at a time; requires WITH RECURSIVE. Supports only
# flat records of string and long fields, which may be nullable.
DECODED_VIEWS = """schema_fields AS (
    SELECT schema_id, place, field->>'name' AS name, field->'type' AS declared,
           place = count(*) OVER (PARTITION BY schema_id) AS is_last
    FROM writer_schemas, unnest(schema_json->'$.fields[*]') WITH ORDINALITY AS f(field, place)),
framed AS (
    SELECT *, CASE WHEN regexp_matches(hex(msg_value), '^00.{8}') THEN
        (('0x' || hex(msg_value)[3:10])::BIGINT + 2147483648) % 4294967296 - 2147483648
        END AS schema_id
    FROM page_view_topic),
reading AS (
    SELECT partition_no, msg_offset, ts, schema_id, 0::BIGINT AS place, false AS is_last,
           hex(msg_value)[11:] AS rest, map {}::MAP(VARCHAR, VARCHAR) AS texts
    FROM framed
    UNION ALL
    SELECT partition_no, msg_offset, ts, schema_id, place, is_last,
           body[length(varint) + digits + 1:], map_concat(texts, map {name: text})
    FROM (
        SELECT r.* EXCLUDE (place, is_last), f.place, f.is_last, f.name,
               json_type(declared) = 'ARRAY' AS is_union,
               if(is_union, declared->>('$[' || map {'00': 0, '02': 1}[rest[:2]] || ']'),
                  declared->>'$') AS kind,
               if(is_union, rest[3:], rest) AS body,
               if(kind = 'null', '', regexp_extract(body, '^([89A-F].){0,9}[0-7].')) AS varint,
               if(kind = 'string', least(list_sum(list_transform(
                   regexp_extract_all(varint, '..'),
                   lambda byte, i: ('0x' || byte)::INT % 128 * 128 ^ (i - 1))), 1e9), 0)::BIGINT
                   AS digits,
               if(kind = 'string', try(decode(unhex(substr(body, length(varint) + 1, digits)))),
                  NULL) AS text
        FROM reading r JOIN schema_fields f ON f.schema_id = r.schema_id AND f.place = r.place + 1)
    WHERE kind = 'null' OR varint <> '' AND (kind = 'long'
        OR text IS NOT NULL AND digits % 2 = 0 AND length(varint) + digits <= length(body))),
decoded_views AS (
    SELECT partition_no, msg_offset, ts, schema_id, texts['user'] AS user_name,
           texts['page'] AS page, texts['industry'] AS industry, texts['flags'] AS flags
    FROM reading WHERE is_last AND user_name || page || industry IS NOT NULL)"""
