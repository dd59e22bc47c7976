"""Plain Parquet output tables with idempotent writes.

The tables work with any Parquet reader. Files are staged and then renamed into place, so a table
requires a file system with atomic renames and supports only one writer at a time.
"""

import uuid
from collections.abc import Callable, Iterator, Sequence
from typing import NamedTuple, Self

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from windrow.session import cached_batch
from windrow.sources.folders import Folder
from windrow.sources.tables import conform_to_schema

COMMIT_PREFIX = "commit="
COMMIT_NUMBER_DIGITS = 12
# Readers ignore names that start with an underscore.
TAG = "_tag"
READY = "_ready"
REPLACED = "_replaced"
VISIBLE = "[^_.]*"
# Approximate size limit of a micro-batch when a stream processes a backlog.
BATCH_BYTES = 4 << 30
BINARY_FILE = "path string, modificationTime timestamp, length bigint, content binary"


class OrderedSource(NamedTuple):
    """An order-preserving source. ``rows`` resolves each micro-batch of ``stream`` to its data."""

    stream: DataFrame
    rows: Callable[[DataFrame], DataFrame] = lambda batch_df: batch_df

    def transform(self, func: Callable[[DataFrame], DataFrame]) -> Self:
        """Return a source that also applies ``func`` to the rows of each batch."""
        return OrderedSource(self.stream, lambda batch_df: func(self.rows(batch_df)))

    def also_woken_by(self, other: DataFrame) -> Self:
        """Return a source where new rows in ``other`` also trigger a (possibly empty) batch."""
        trigger_df = other.select().where(F.lit(False))
        return OrderedSource(
            self.stream.unionByName(trigger_df, allowMissingColumns=True), self.rows
        )


def _commit(number: int) -> str:
    return f"{COMMIT_PREFIX}{number:0{COMMIT_NUMBER_DIGITS}d}"


def _new_staging_name() -> str:
    return f"_staging-{uuid.uuid4().hex}"


class _Table:
    def __init__(self, spark: SparkSession, path: str, schema: StructType | str):
        self.spark = spark
        self.folder = Folder(spark, path)
        self.schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema

    def _no_rows(self) -> DataFrame:
        return self.spark.createDataFrame([], self.schema).limit(0)


class AppendTable(_Table):
    """An append-only table in which each commit is an atomically added, numbered subfolder."""

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: StructType | str,
        file_format: str = "parquet",
    ):
        super().__init__(spark, path, schema)
        self._format = file_format
        self._last_number: int | None = None

    def newest_commits(self) -> Iterator[str]:
        """Yield commit folder names, newest first."""
        for commit in map(_commit, range(self._find_last_number(), 0, -1)):
            if not self.folder.exists(commit):
                return
            yield commit

    def last_commit(self) -> str | None:
        """Return the name of the latest commit, or None if there are no commits."""
        return next(self.newest_commits(), None)

    def ends_with(self, tag: str | None) -> bool:
        """Return whether the latest commit has the given tag."""
        return bool(tag) and self.folder.read_text(f"{self.last_commit()}/{TAG}") == tag

    def append(self, df: DataFrame, tag: str | None = None) -> str:
        """Append ``df`` unless the latest commit already has ``tag``. Return the commit name."""
        if self.ends_with(tag):
            # Force evaluation: a streaming aggregation only saves state when its rows are computed.
            df.write.format("noop").mode("append").save()
            return self.last_commit()
        staging_name = _new_staging_name()
        conform_to_schema(df, self.schema).write.save(
            self.folder.child(staging_name), self._format
        )
        if tag:
            self.folder.write_text(f"{staging_name}/{TAG}", tag)
        return self.adopt(self.folder.child(staging_name))

    def adopt(self, staging_path: str) -> str:
        """Move a staging folder into the table as the next commit. Return the commit name."""
        commit = _commit(self._find_last_number() + 1)
        self.folder.move_in(staging_path, commit)
        self._last_number += 1
        return commit

    def read(self, *commits: str) -> DataFrame:
        """Read the given commits, or the whole table if none are given."""
        if not (commits or self.folder.is_file() or self.folder.last(VISIBLE)):
            return self._no_rows()
        paths = list(map(self.folder.child, commits)) or self.folder.path
        return self.spark.read.load(
            paths, self._format, self.schema, recursiveFileLookup=True
        )

    def stream(
        self, batch_bytes: int | None = BATCH_BYTES, **options: object
    ) -> DataFrame:
        """Read the table as a stream, with no ordering guarantee."""
        rate_limit = {"maxBytesPerTrigger": batch_bytes} if batch_bytes else {}
        return self._follow(self._format, self.schema, **rate_limit, **options)

    def feed(self, batch_bytes: int = BATCH_BYTES) -> OrderedSource:
        """Stream the table in commit order, without splitting a commit across batches.

        Files added outside a commit have no known order and cannot be split across batches. If
        the table contains any, each batch reads all available data.
        """
        names = self.folder.names_descending(VISIBLE)
        if self.folder.is_file() or not all(
            name.startswith(COMMIT_PREFIX) for name in names
        ):
            return OrderedSource(self.stream(batch_bytes=None))
        files_df = self._follow(
            "binaryFile", BINARY_FILE, maxBytesPerTrigger=batch_bytes
        )
        return OrderedSource(files_df.select("path"), self._commits_led_by)

    def _commits_led_by(self, files_df: DataFrame) -> DataFrame:
        """Read the commits whose last file is in this batch; a commit's files may span batches."""
        batch_files = {tuple(path.split("/")[-2:]) for (path,) in files_df.collect()}
        commits = {commit for commit, _ in batch_files}
        if not all(commit.startswith(COMMIT_PREFIX) for commit in commits):
            raise ValueError(
                f"{self.folder.path} now holds files that were not appended to it"
            )
        to_read = [
            c for c in commits if (c, self.folder.last(f"{c}/{VISIBLE}")) in batch_files
        ]
        return self.read(*to_read) if to_read else self._no_rows()

    def _follow(
        self, file_format: str, schema: StructType | str, **options: object
    ) -> DataFrame:
        path = self.folder.path
        if self.folder.is_file():
            # The file source rejects a single file path, but accepts a glob matching just that file.
            path = f"{path[:-1]}[{path[-1]}]"
        reader = self.spark.readStream.options(**options)
        return reader.load(path, file_format, schema, recursiveFileLookup=True)

    def _find_last_number(self) -> int:
        """Return the latest commit number. List the folder once, then probe for newer commits."""
        if self._last_number is None:
            self._last_number = int(
                (self.folder.last(f"{COMMIT_PREFIX}*") or "0").removeprefix(
                    COMMIT_PREFIX
                )
            )
        while self.folder.exists(_commit(self._last_number + 1)):
            self._last_number += 1
        return self._last_number


class ResultTable(_Table):
    """A copy-on-write table that updates rows by rewriting their partitions.

    ``partition`` is an integer column expression, exposed to readers as ``partition_name``.
    Files not written by this instance are never deleted: when replaced, they are moved to the
    hidden ``_replaced`` subfolder. The next write completes any interrupted partition swap.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: StructType | str,
        partition_name: str = "part",
        partition: Column | None = None,
    ):
        super().__init__(spark, path, schema)
        self._partition_name = partition_name
        self._partition = F.lit(0) if partition is None else partition
        self._own_files: dict[str, set[str]] = {}

    def read(self) -> DataFrame:
        """Read the current contents of the table."""
        return self._read(self._partitions())

    def overwrite(self, df: DataFrame) -> None:
        """Replace the entire contents of the table with ``df``."""
        self.finish_swap()
        self._rewrite(self._partitions(), df)

    def merge(self, df: DataFrame, keys_df: DataFrame) -> None:
        """Delete the existing rows that match ``keys_df``, then insert ``df``.

        ``keys_df`` must have the key columns that determine the partition and cover all of ``df``.
        """
        self.finish_swap()
        partition_values = keys_df.select(self._partition).distinct().collect()
        if affected := {
            f"{self._partition_name}={value}" for (value,) in partition_values
        }:
            existing_df = self._read(set(filter(self.folder.exists, affected)))
            unmatched_df = existing_df.join(keys_df, keys_df.columns, "left_anti")
            self._rewrite(
                affected, unmatched_df.unionByName(conform_to_schema(df, self.schema))
            )

    def upsert(
        self, batch_df: DataFrame, keys: Sequence[str], deleted: Column | None = None
    ) -> None:
        """Upsert by ``keys``. Rows where ``deleted`` is true are tombstones that delete their key."""
        with cached_batch(batch_df) as df:
            self.merge(df if deleted is None else df.where(~deleted), df.select(*keys))

    def finish_swap(self) -> None:
        """Swap in all fully staged partitions, including any left by an interrupted run."""
        for staging_name in self.folder.names_descending(f"{READY}/*"):
            for name in self._partitions(f"{READY}/{staging_name}/"):
                if name in self._own_files and self._own_files[name] == self._files(
                    name
                ):
                    self.folder.remove(name)
                elif self.folder.exists(name):
                    self.folder.move_in(
                        self.folder.child(name), f"{REPLACED}/{staging_name}/{name}"
                    )
                self.folder.move_in(
                    self.folder.child(f"{READY}/{staging_name}/{name}"), name
                )

    def _partitions(self, prefix: str = "") -> set[str]:
        return set(self.folder.names_descending(f"{prefix}{self._partition_name}=*"))

    def _read(self, partitions: set[str]) -> DataFrame:
        paths = sorted(map(self.folder.child, partitions))
        return (
            self.spark.read.load(paths, "parquet", self.schema)
            if paths
            else self._no_rows()
        )

    def _rewrite(self, partitions: set[str], df: DataFrame) -> None:
        staging_name = _new_staging_name()
        output_df = conform_to_schema(df, self.schema).withColumn(
            self._partition_name, self._partition
        )
        output_df.write.partitionBy(self._partition_name).parquet(
            self.folder.child(staging_name)
        )
        written = self._partitions(f"{staging_name}/")
        for empty_partition in partitions - written:
            self.folder.create(f"{staging_name}/{empty_partition}")
        self.folder.move_in(self.folder.child(staging_name), f"{READY}/{staging_name}")
        self.finish_swap()
        self.folder.remove(f"{READY}/{staging_name}")
        self._own_files |= {name: self._files(name) for name in partitions | written}

    def _files(self, partition: str) -> set[str]:
        return set(self.folder.names_descending(f"{partition}/*"))
