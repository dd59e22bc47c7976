"""A topic backed by a directory of Parquet files."""

import math
from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from windrow.sources.schemas import TOPIC
from windrow.sources.stored import BATCH_BYTES, VISIBLE, AppendTable, OrderedSource
from windrow.sources.topics import (
    POSITIONS_SCHEMA,
    StartingOffsets,
    partition_bounds,
    with_defaults,
)

DEFAULT_PARTITIONS = 8
MAX_OFFSETS_PER_PUBLISH = 2**50


class FolderTopic:
    """A Parquet-backed topic, created on first publish. Retried publishes are idempotent."""

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        partitions: int | None = None,
        batch_bytes: int = BATCH_BYTES,
    ):
        self.spark = spark
        self.name = path.rstrip("/").rpartition("/")[2].removesuffix(".parquet")
        self.partitions = partitions
        self.table = AppendTable(spark, path, TOPIC)
        self._batch_bytes = batch_bytes
        self._known_end: dict[str | None, int] = {}

    def read(self) -> DataFrame:
        if not self.table.folder.exists():
            raise FileNotFoundError(f"there is no topic at {self.table.folder.path}")
        return self.table.read()

    def stream(self) -> DataFrame:
        return self.table.stream(self._batch_bytes)

    def feed(
        self, state_dir: str, start: StartingOffsets = "earliest"
    ) -> OrderedSource:
        offsets_table = AppendTable(
            self.spark, f"{state_dir}/start_positions", POSITIONS_SCHEMA
        )
        if not (offsets_table.last_commit() or offsets_table.folder.exists("earliest")):
            self._pin(offsets_table, start)
        source = self.table.feed(self._batch_bytes)
        return (
            source.transform(partial(_filter_from_offsets, offsets_table.read()))
            if offsets_table.last_commit()
            else source
        )

    def publish(
        self, records: DataFrame, tag: str | None = None, order: Sequence[str] = ()
    ) -> None:
        now = F.timestamp_millis(F.unix_millis(F.current_timestamp()))
        df = with_defaults(records, ts=now)
        if {"partition_no", "msg_offset"} <= set(records.columns):
            # Records copied from another log keep their relative offsets, which preserves order.
            df = df.withColumn("position", F.col("msg_offset"))
        else:
            key_hash = F.xxhash64(F.coalesce("msg_key", "msg_value"))
            partition = F.pmod(key_hash, F.lit(self.partitions or DEFAULT_PARTITIONS))
            df = with_defaults(_with_positions(df, order), partition_no=partition)
        metadata = {
            "msg_offset": F.col("position") + self._end_offset(),
            "topic": F.lit(self.name),
        }
        self.table.append(df.withColumns(metadata), tag)

    def _pin(self, offsets_table: AppendTable, start: StartingOffsets) -> None:
        """Persist a job's initial starting offsets so that restarts reuse them."""
        if isinstance(start, DataFrame):
            offsets_table.append(start)
        elif start == "latest" and (records := self.read()).inputFiles():
            offsets_table.append(
                partition_bounds(records).withColumnRenamed("end_offset", "next_offset")
            )
        elif start in ("earliest", "latest"):
            offsets_table.folder.create("earliest")
        else:
            raise ValueError(
                f"a stream starts at 'earliest' or 'latest', not at {start!r}"
            )

    def _end_offset(self) -> int:
        """Return the exclusive end offset, relying on offsets increasing across commits."""
        end_offset = None
        for commit in self.table.newest_commits():
            is_cached = commit in self._known_end
            end_offset = (
                self._known_end[commit]
                if is_cached
                else _get_end_offset(self.table.read(commit))
            )
            if end_offset is not None:
                break
        # The directory may also contain files written externally.
        if end_offset is None and self.table.folder.last(VISIBLE):
            end_offset = _get_end_offset(self.table.read())
        self._known_end = {self.table.last_commit(): end_offset or 0}
        return end_offset or 0


def _get_end_offset(records: DataFrame) -> int | None:
    return records.agg(F.max("msg_offset") + 1).first()[0]


def _filter_from_offsets(positions: DataFrame, records: DataFrame) -> DataFrame:
    is_unread = F.coalesce(F.col("msg_offset") >= F.col("next_offset"), F.lit(True))
    return (
        records.join(positions, "partition_no", "left")
        .where(is_unread)
        .select(TOPIC.names)
    )


def _with_positions(records: DataFrame, order: Sequence[str]) -> DataFrame:
    """Add a ``position`` column that increases with the integer sort columns in ``order``.

    Offsets may have gaps, so the columns can be packed into one mixed-radix number. Records are
    sorted only if that number would be too large.
    """
    if not order:
        return records.withColumn("position", F.monotonically_increasing_id())
    zero = F.lit(0)
    ranges = records.select(
        [
            F.array(F.least(F.min(name), zero), F.greatest(F.max(name), zero))
            for name in order
        ]
    ).first()
    if math.prod(high - low + 1 for low, high in ranges) > MAX_OFFSETS_PER_PUBLISH:
        return _with_positions(records.orderBy(*order), ())
    position = zero.cast("long")
    for name, (low, high) in zip(order, ranges):
        position = position * (high - low + 1) + (F.col(name) - low)
    return records.withColumn("position", position)
