"""Test data builders, pure Python reference implementations and assertion helpers."""

import importlib.util
from collections import Counter, defaultdict
from collections.abc import Iterable, Sequence
from datetime import UTC, datetime, timedelta
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from windrow.operators.windows import Windows
from windrow.plans.catalog import named_queries

EPOCH = datetime(1970, 1, 1, tzinfo=UTC)
T0 = 1_704_067_200_000
MINUTE_MS = 60_000
HOUR_MS = 3_600_000
DAY_MS = 86_400_000
LONG_MIN, LONG_MAX = -(2**63), 2**63 - 1


def at(epoch_ms: int) -> datetime:
    return EPOCH + timedelta(milliseconds=epoch_ms)


def to_epoch_ms(ts: datetime) -> int:
    return (ts - EPOCH) // timedelta(milliseconds=1)


def arrow_table(rows: Iterable[tuple], schema: StructType) -> pa.Table:
    return pa.Table.from_pylist(
        [dict(zip(schema.names, r)) for r in rows], to_arrow_schema(schema)
    )


def create_df(
    spark: SparkSession, rows: Iterable[tuple], schema: StructType | str
) -> DataFrame:
    schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    return spark.createDataFrame(arrow_table(rows, schema), schema)


def long_bytes(number: int) -> bytes:
    return number.to_bytes(8, "big", signed=True)


def avro_long(number: int) -> bytes:
    zigzag = (number << 1) ^ (number >> 63)
    varint_bytes = []
    while zigzag > 0x7F:
        varint_bytes.append(zigzag & 0x7F | 0x80)
        zigzag >>= 7
    return bytes([*varint_bytes, zigzag])


def avro_text(text: str | bytes) -> bytes:
    data = text.encode() if isinstance(text, str) else text
    return avro_long(len(data)) + data


def avro_optional(text: str | bytes | None) -> bytes:
    return b"\x00" if text is None else b"\x02" + avro_text(text)


def frame_avro_record(schema_id: int, *parts: bytes) -> bytes:
    return b"\x00" + schema_id.to_bytes(4, "big", signed=True) + b"".join(parts)


def view(
    offset,
    epoch_ms,
    page,
    industry="telco",
    *,
    partition=0,
    user="bob",
    flags="ARTICLE",
) -> tuple:
    """Build a row matching the ``PAGE_VIEWS`` schema."""
    return (offset, partition, at(epoch_ms), user, page, industry, flags)


def record(offset, epoch_ms, key, value, *, partition=0, headers=None) -> tuple:
    """Build a row matching the ``TOPIC`` schema."""
    return (offset, partition, at(epoch_ms), "test", key, value, headers)


def view_record(row: tuple) -> tuple:
    """Encode a ``PAGE_VIEWS`` row as a raw topic record with an Avro value."""
    offset, partition, ts, *required_fields, flags = row
    value = frame_avro_record(1, *map(avro_text, required_fields), avro_optional(flags))
    return (offset, partition, ts, "test", None, value, None)


def with_partition_clocks(records: Iterable[tuple]) -> list[tuple[tuple, int]]:
    """Pair each row, in offset order, with its partition's clock (running maximum event time)."""
    clocks, result = {}, []
    for row in sorted(records, key=lambda row: row[:2]):
        epoch_ms = to_epoch_ms(row[2])
        clocks[row[1]] = max(clocks.get(row[1], epoch_ms), epoch_ms)
        result.append((row, clocks[row[1]]))
    return result


def window_starts(epoch_ms: int, windows: Windows) -> range:
    return range(
        epoch_ms - epoch_ms % windows.hop_ms,
        epoch_ms - windows.size_ms,
        -windows.hop_ms,
    )


def reference_window_acceptance(
    records: Iterable[tuple], windows: Windows
) -> list[tuple[tuple, int, bool]]:
    """Return ``(row, window_start, accepted)`` for every window that each row falls in."""
    return [
        (row, start, start + windows.size_ms + windows.grace_ms > clock)
        for row, clock in with_partition_clocks(records)
        for start in window_starts(to_epoch_ms(row[2]), windows)
    ]


def reference_live_rankings(
    views: Iterable[tuple], windows: Windows, depth: int
) -> dict[tuple, str]:
    """Return the article ranking for each industry and window, excluding late views."""
    counts = defaultdict(Counter)
    for row, start, accepted in reference_window_acceptance(
        [v for v in views if "ARTICLE" in (v[6] or "")], windows
    ):
        if accepted:
            counts[row[5], start][row[4]] += 1
    return {
        key: "".join(
            f"{p}\n"
            for p in sorted(pages, key=lambda p: (-pages[p], p.encode()))[:depth]
        )
        for key, pages in counts.items()
    }


def _comparable(value: object) -> object:
    if isinstance(value, float):
        return float(f"{value:.10g}")
    if isinstance(value, dict):
        return _comparable(list(value.values()))
    return tuple(map(_comparable, value)) if isinstance(value, list | tuple) else value


def to_multiset(rows: DataFrame | Iterable[Sequence]) -> Counter:
    """Convert rows to a multiset for order-independent comparison."""
    return Counter(
        map(_comparable, rows.collect() if isinstance(rows, DataFrame) else rows)
    )


def assert_rows(
    actual: DataFrame | Iterable[Sequence], expected: Iterable[Sequence]
) -> None:
    actual_rows = to_multiset(actual)
    expected_rows = to_multiset(expected)
    unexpected = list(actual_rows - expected_rows)[:5]
    missing = list(expected_rows - actual_rows)[:5]
    assert (unexpected, missing) == ([], [])


def connect_duckdb(data_dir: str) -> duckdb.DuckDBPyConnection:
    """Open a DuckDB connection with a view for each Parquet table in ``data_dir``."""
    connection = duckdb.connect()
    for path in Path(data_dir).glob("*.parquet"):
        connection.read_parquet(str(path)).create_view(path.stem)
    return connection


def get_reference_sql(query_name: str) -> str | None:
    """Return the reference SQL for a named query, or ``None`` if it has none."""
    module = f"{named_queries()[query_name].__module__}_sql"
    if importlib.util.find_spec(module) is None:
        return None
    return getattr(importlib.import_module(module), query_name.upper(), None)


def get_executed_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()
