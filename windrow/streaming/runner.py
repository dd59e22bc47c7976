"""Run streaming jobs and manage their state directories, triggers and stages.

Spark allows only one updating aggregation per query, with no batch operator before it. A job that
needs more runs as a chain of queries, each passing its output to the next through a directory. This
keeps all state that grows with the data in Spark's own state store.
"""

import json
import uuid
import zlib
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from dataclasses import dataclass
from datetime import timedelta
from typing import Self

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from windrow.functions.time import SECOND, to_millis
from windrow.session import SHUFFLE_PARTITIONS, shuffle_partitions, with_settings
from windrow.sources.folders import Folder
from windrow.sources.quarantine import Quarantine
from windrow.sources.stored import AppendTable, OrderedSource

COMMIT_INTERVAL = 10 * SECOND
ZERO_INTERVAL = timedelta(0)
NO_DATA_BATCHES_CONF = "spark.sql.streaming.noDataMicroBatches.enabled"

STREAM_DEFAULTS = {
    # Keep state off-heap and upload only the changes on each commit.
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    # Evict expired state when the next records arrive instead of running a no-data batch.
    NO_DATA_BATCHES_CONF: "false",
    "spark.sql.streaming.pollingDelay": "50ms",
    # Stopping during the first batch can leave a temporary file, which must not block a restart.
    "spark.sql.streaming.verifyCheckpointDirectoryEmptyOnStart": "false",
    # Batches are cached too briefly to benefit from compression.
    "spark.sql.inMemoryColumnarStorage.compressed": "false",
    # Let a restarted job reuse previously compiled code.
    "spark.sql.artifact.isolation.enabled": "false",
}

# On a local disk a plain rename is atomic and Hadoop already writes checksums. Spark's own
# mechanisms for both would spawn several processes per file.
LOCAL_STATE_DEFAULTS = {
    "spark.sql.streaming.checkpointFileManagerClass": (
        "org.apache.spark.sql.execution.streaming.checkpointing."
        "FileSystemBasedCheckpointFileManager"
    ),
    "spark.sql.streaming.checkpoint.fileChecksum.enabled": "false",
}

# Called with a micro-batch and its tag. A batch retried after a crash has the same tag.
BatchHandler = Callable[[DataFrame, str], object]


@dataclass(frozen=True)
class Run:
    """Runtime options for a job. Restarting with the same ``state_dir`` resumes the job.

    ``commit_interval`` overrides the job's default trigger interval. With ``until_caught_up``, the
    job stops after processing the data available at startup. Records that cannot be decoded fail
    the job if ``fail_on_corrupt`` is set. Otherwise they go to ``quarantine_dir``, which by default
    is next to the state directory rather than inside it, because raw bytes may identify a user.
    """

    state_dir: str
    commit_interval: timedelta | None = None
    until_caught_up: bool = False
    fail_on_corrupt: bool = False
    quarantine_dir: str | None = None

    def path(self, name: str) -> str:
        """Return the path of ``name`` under the job's state directory."""
        return f"{self.state_dir}/{name}"

    def quarantine(self, spark: SparkSession) -> Quarantine:
        """Return the quarantine for the job's corrupt records."""
        path = self.quarantine_dir or f"{self.state_dir.rstrip('/')}-quarantine"
        return Quarantine(spark, path, self.fail_on_corrupt)

    def trigger(self, default: timedelta) -> dict[str, str | bool]:
        """Return the keyword arguments for ``DataStreamWriter.trigger``."""
        if self.until_caught_up:
            return {"availableNow": True}
        interval = default if self.commit_interval is None else self.commit_interval
        return {"processingTime": f"{to_millis(interval)} milliseconds"}


class Stage:
    """A downstream query that acts as the batch handler of its upstream query.

    Applies ``transform`` to the stream of all input rows and passes each output batch to
    ``handler``, which may call the next ``stage``. Calls block until the rows are in the state
    store, so a slow stage applies backpressure and a failed stage stops the job. With
    ``when_closed``, an aggregation emits each row only once, as soon as the watermark passes it.
    """

    def __init__(
        self,
        run: Run,
        name: str,
        transform: Callable[[DataFrame], DataFrame],
        handler: BatchHandler,
        *,
        stage: Self | None = None,
        when_closed: bool = False,
    ):
        self._run = Run(run.path(name), ZERO_INTERVAL)
        self._next = stage
        self._name = name
        self._step = transform
        self._handle = handler
        self._when_closed = when_closed
        self._inbox: AppendTable | None = None
        self._job: Job | None = None
        self._handed: str | None = None

    def __call__(self, batch_df: DataFrame, tag: str) -> None:
        # A new batch starts only after the previous one commits, so that input cannot be retried.
        self._discard_handed()
        if self._job is None:
            self._start(batch_df, tag)
        is_retry = self._inbox.ends_with(tag)
        commit = self._inbox.append(batch_df, tag)
        self._handed = None if is_retry else commit
        self._job.processAllAvailable()
        if not self._job.query.isActive:
            raise RuntimeError(
                f"the stage {self._name} was stopped before the rest of its job"
            )

    def stop(self, committed: str | None) -> None:
        """Stop the query. ``committed`` is the tag of the last batch completed upstream."""
        if self._job is not None:
            self._job.stop()
            if self._inbox.ends_with(committed):
                self._discard_handed()

    def _start(self, batch_df: DataFrame, tag: str) -> None:
        if (
            parse_batch_id(tag)
            and not Folder(batch_df.sparkSession, self._run.state_dir).exists()
        ):
            raise ValueError(
                f"{self._run.state_dir} is missing; start with an empty state folder"
            )
        settings = {
            NO_DATA_BATCHES_CONF: str(self._when_closed).lower(),
            "spark.sql.streaming.multipleWatermarkPolicy": "max",
        }
        spark = with_settings(batch_df.sparkSession, settings)
        self._inbox = AppendTable(
            spark, self._run.path("inbox"), batch_df.schema.toNullable()
        )
        self._inbox.folder.create()
        # Consumed files may be deleted while the stage is listing the directory.
        result = self._step(
            self._inbox.stream(batch_bytes=None, ignoreMissingFiles=True)
        )
        mode = "append" if self._when_closed else "update"
        self._job = start_foreach_batch(
            result, self._name, self._run, self._handle, stage=self._next, mode=mode
        )

    def _discard_handed(self) -> None:
        if self._handed:
            self._inbox.folder.remove(self._handed)
            self._handed = None


class Job:
    """A running query and its downstream stage, with a ``StreamingQuery``-style interface."""

    def __init__(self, query: StreamingQuery, identity: str, stage: Stage | None):
        self.query = query
        self._identity, self._stage = identity, stage

    def processAllAvailable(self) -> None:
        """Block until every stage has processed all available data."""
        self.query.processAllAvailable()

    def awaitTermination(self, timeout: int | None = None) -> bool:
        """Wait up to ``timeout`` seconds if set. Return whether the job ended; raise on failure."""
        try:
            return self.query.awaitTermination(timeout) is not False
        finally:
            if not self.query.isActive:
                self.stop()

    def stop(self) -> None:
        """Stop all queries. An interrupted batch is retried on restart."""
        self.query.stop()
        if self._stage is not None:
            completed = [
                p.batchId
                for p in self.query.recentProgress
                if "addBatch" in p.durationMs
            ]
            self._stage.stop(f"{self._identity}-{completed[-1]}" if completed else None)


class BatchStateStore:
    """Persists a small value between micro-batches, alternating between two files."""

    def __init__(self, spark: SparkSession, run: Run, name: str):
        self._folder = Folder(spark, run.path(name))

    def before(self, tag: str) -> object:
        """Return the value saved by the previous batch, or ``None`` for the first batch."""
        batch_id = parse_batch_id(tag)
        value = self._read(batch_id - 1)
        if value is None and batch_id:
            raise ValueError(
                f"{self._folder.path} is incomplete; start with an empty state folder"
            )
        return value

    def settle(self, tag: str, value: object) -> object:
        """Save ``value`` unless a prior attempt at this batch saved one. Return the saved value."""
        batch_id = parse_batch_id(tag)
        if (existing := self._read(batch_id)) is not None:
            return existing
        self._folder.write_text(str(batch_id % 2), json.dumps({batch_id: value}) + "\n")
        return value

    def _read(self, batch_id: int) -> object:
        text = self._folder.read_text(str(batch_id % 2)) or ""
        # A missing trailing newline indicates a partial write caused by a crash.
        return json.loads(text).get(str(batch_id)) if text.endswith("\n") else None


def parse_batch_id(tag: str) -> int:
    """Extract the zero-based batch ID from a batch tag."""
    return int(tag.rpartition("-")[2])


def start_foreach_batch(
    source: OrderedSource | DataFrame,
    name: str,
    run: Run,
    handler: BatchHandler,
    *,
    stage: Stage | None = None,
    settings: tuple = (),
    interval: timedelta = COMMIT_INTERVAL,
    mode: str = "append",
) -> Job:
    """Start a job that passes each micro-batch of ``source`` to ``handler``.

    ``stage`` is the downstream stage that ``handler`` calls, if the handler is not itself a stage.
    ``settings`` are the parameters that affect the state, so they must not change across restarts.
    """
    ordered_source = (
        source if isinstance(source, OrderedSource) else OrderedSource(source)
    )
    spark = ordered_source.stream.sparkSession
    job_id = _identity(spark, run, f"{name}{settings}")
    writer = (
        ordered_source.stream.writeStream.queryName(f"{name}-{job_id}")
        .outputMode(mode)
        .option("checkpointLocation", run.path("checkpoint"))
        .trigger(**run.trigger(interval))
        .foreachBatch(
            lambda df, batch_id: handler(
                ordered_source.rows(df), f"{job_id}-{batch_id}"
            )
        )
    )
    with _apply_stream_defaults(spark, run):
        return Job(
            writer.start(), job_id, handler if isinstance(handler, Stage) else stage
        )


def to_changelog(
    agg_df: DataFrame,
    name: str,
    run: Run,
    handler: BatchHandler,
    *,
    settings: tuple = (),
) -> Job:
    """Start a job that passes the updated rows of a streaming aggregation to ``handler``."""
    return start_foreach_batch(
        agg_df, name, run, handler, settings=settings, mode="update"
    )


def _identity(spark: SparkSession, run: Run, job_signature: str) -> str:
    """Get or create a job ID tied to the state, so sinks can tell a fresh start from a retry."""
    id_dir = Folder(spark, run.path("identity"))
    checkpoint = Folder(spark, run.path("checkpoint"))
    fingerprint = f"{zlib.crc32(job_signature.encode()):08x}"
    if id_dir.last() is None:
        checkpoint.create()
        id_dir.create(fingerprint + uuid.uuid4().hex[:12])
    job_id = id_dir.last()
    if not job_id.startswith(fingerprint):
        raise ValueError(
            f"{run.state_dir} holds the state of another job or of other settings"
        )
    if not checkpoint.exists():
        raise ValueError(
            f"{run.state_dir} has lost its checkpoint; start with an empty folder"
        )
    return job_id


@contextmanager
def _apply_stream_defaults(spark: SparkSession, run: Run) -> Iterator[None]:
    """Temporarily apply streaming defaults to unset session configs while a job starts."""
    defaults = STREAM_DEFAULTS | {SHUFFLE_PARTITIONS: shuffle_partitions(spark)}
    if Folder(spark, run.state_dir).path.startswith("file:"):
        defaults |= LOCAL_STATE_DEFAULTS
    unset_keys = [key for key in defaults if spark.conf.get(key, None) is None]
    for key in unset_keys:
        spark.conf.set(key, defaults[key])
    try:
        yield
    finally:
        for key in unset_keys:
            spark.conf.unset(key)
