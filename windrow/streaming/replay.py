"""Replay a stored log through a streaming job to simulate live ingestion."""

from collections.abc import Callable, Iterator
from contextlib import closing

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from windrow.session import scratch_dir
from windrow.sources.folder_topic import FolderTopic
from windrow.sources.folders import Folder
from windrow.sources.stored import AppendTable
from windrow.sources.tables import (
    REPARTITION_ROW_THRESHOLD,
    create_small_table,
    ensure_parallelism,
)
from windrow.streaming.runner import Job


class Replay:
    """Appends a log to a temporary ``copy`` in a fixed number of chunks (``instalments``).

    The files of a stored log are unordered. Each chunk holds the next equal-width offset range of
    every partition, so a stream over the copy reads each partition in order. If ``along`` names an
    integer column that is non-decreasing within each partition, the ranges use that column instead
    and are shared by all partitions. Chunk boundaries are deterministic for a given log.
    """

    def __init__(self, log: DataFrame, instalments: int = 2, along: str | None = None):
        spark = log.sparkSession
        self._home = Folder(spark, scratch_dir(spark, "replay"))
        self._instalments = instalments
        self.copy = AppendTable(spark, self._home.child("log"), log.schema)
        self.copy.folder.create()

        split_col = along or "msg_offset"
        stats = (
            log.groupBy("partition_no")
            .agg(F.min(split_col), F.max(split_col), F.count("*"))
            .collect()
        )
        self.partitions = len(stats)
        if sum(row_count for *_, row_count in stats) > REPARTITION_ROW_THRESHOLD:
            log = ensure_parallelism(log)
        bounds = [value for row in stats for value in row[1:3]]
        ranges = [
            (row[0], min(bounds), max(bounds)) if along else row[:3] for row in stats
        ]
        ranges_df = create_small_table(
            spark, ranges, "partition_no bigint, low bigint, high bigint"
        )
        # Use decimal arithmetic so the difference between two 64-bit integers cannot overflow.
        chunk_id = F.expr(
            f"({split_col} + 0.0 - low) * {instalments} DIV (high + 1.0 - low) AS number"
        )
        self._numbered = log.join(ranges_df, "partition_no").select(
            *log.columns, chunk_id
        )

    def topic(self) -> FolderTopic:
        """Return the copy as a topic. The log must contain raw records."""
        return FolderTopic(self.copy.spark, self.copy.folder.path, self.partitions)

    def deliveries(self) -> Iterator[int]:
        """Append each chunk to the copy and yield its index. Delete the copy on exit."""
        try:
            self._numbered.write.partitionBy("number").parquet(
                self._home.child("waiting")
            )
            for chunk_id in range(self._instalments):
                if self._home.exists(chunk_dir := f"waiting/number={chunk_id}"):
                    self.copy.adopt(self._home.child(chunk_dir))
                yield chunk_id
        finally:
            self._home.remove("waiting")
            self._home.remove("log")

    def run(
        self, start_job: Callable[[], Job], between: Callable | None = None
    ) -> None:
        """Start a job, wait for it to process each chunk in turn, then stop it.

        ``between`` is called before every chunk except the first.
        """
        with closing(self.deliveries()) as chunk_ids:
            job = start_job()
            try:
                for chunk_id in chunk_ids:
                    job.processAllAvailable()
                    if between and chunk_id + 1 < self._instalments:
                        between()
            finally:
                job.stop()
