"""Quarantine handling for records that cannot be decoded.

Decoders keep a record's raw columns and add a ``status``. ``ok`` records are valid. A
``null_value`` is not an error: it is skipped or treated as a tombstone. Any other status marks
the record as corrupt.
"""

from collections.abc import Iterator, Sequence
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from windrow.session import cached
from windrow.sources.schemas import TOPIC
from windrow.sources.stored import AppendTable

OK = "ok"
NULL_VALUE = "null_value"
RAW_COLUMNS = ("msg_key", "msg_value", "headers")
QUARANTINED = StructType([*TOPIC, StructField("status", StringType())])


class CorruptRecordError(ValueError):
    """Raised when a record cannot be decoded and the job is configured to fail fast."""


def is_ok() -> Column:
    """Return a predicate that matches valid records."""
    return F.col("status") == OK


def is_corrupt() -> Column:
    """Return a predicate that matches corrupt records."""
    return ~F.col("status").isin(OK, NULL_VALUE)


def _clear_raw_columns_if_valid(decoded: DataFrame, fields: Sequence[str]) -> DataFrame:
    raw_columns = {name: F.when(is_corrupt(), F.col(name)) for name in RAW_COLUMNS}
    return decoded.withColumns(raw_columns).select(*QUARANTINED.names, *fields)


class Quarantine:
    """A table of corrupt records with their raw bytes, position and status.

    If ``fail_on_corrupt`` is set, the first corrupt record fails the job instead.
    """

    def __init__(self, spark: SparkSession, path: str, fail_on_corrupt: bool = False):
        self.table = AppendTable(spark, path, QUARANTINED)
        self.fail = fail_on_corrupt

    def set_aside(self, decoded: DataFrame, tag: str | None = None) -> None:
        """Quarantine the corrupt records in ``decoded``, or raise on one in fail-fast mode."""
        corrupt_df = decoded.where(is_corrupt())
        if not self.fail:
            self.table.append(corrupt_df.hint("rebalance"), tag)
        elif first_corrupt := corrupt_df.select(
            "status", "partition_no", "msg_offset"
        ).first():
            raise CorruptRecordError(
                "{} in partition {} at offset {}".format(*first_corrupt)
            )

    def sift(self, decoded: DataFrame, fields: Sequence[str], path: str) -> DataFrame:
        """Quarantine corrupt records and return the valid ones.

        Records are staged in a new table at ``path`` so that they are decoded only once.
        """
        _clear_raw_columns_if_valid(decoded, fields).write.parquet(path)
        staged_df = decoded.sparkSession.read.parquet(path)
        self.set_aside(staged_df)
        return staged_df.where(is_ok()).drop("topic", "status", *RAW_COLUMNS)

    @contextmanager
    def checked(
        self, decoded: DataFrame, fields: Sequence[str], tag: str | None = None
    ) -> Iterator[DataFrame]:
        """Quarantine corrupt records, then yield all records, including the corrupt ones.

        The result has each record's position, timestamp, status and ``fields``. Records are
        decoded once and cached for the ``with`` block; only corrupt ones keep their raw bytes.
        """
        with cached(_clear_raw_columns_if_valid(decoded, fields)) as df:
            self.set_aside(df, tag)
            yield df.drop("topic", *RAW_COLUMNS)

    @contextmanager
    def screened(
        self,
        decoded: DataFrame,
        fields: Sequence[str],
        tag: str | None = None,
        *,
        deletions: bool = False,
    ) -> Iterator[DataFrame]:
        """Like ``checked``, but yield only valid rows, plus tombstones if ``deletions`` is set."""
        with self.checked(decoded, fields, tag) as df:
            yield df.where(~is_corrupt() if deletions else is_ok()).drop("status")
