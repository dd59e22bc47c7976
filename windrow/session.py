"""Spark session setup and shared storage for intermediate results."""

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import AbstractContextManager, contextmanager, suppress

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession

CHECKPOINT_DIR = "spark.checkpoint.dir"
SHUFFLE_PARTITIONS = "spark.sql.shuffle.partitions"

SETTINGS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    # Clean up checkpoints that are no longer referenced by any DataFrame.
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # Recording the Python call site of every expression slows down each micro-batch.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # A micro-batch runs several plans; these settings let later batches reuse the generated code.
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.sql.artifact.isolation.enabled": "false",
}


def build_session(
    name: str = "windrow", settings: dict[str, str] | None = None
) -> SparkSession:
    """Get or create a session. The master and cluster size are left to ``spark-submit``."""
    spark = (
        SparkSession.builder.appName(name)
        .config(map=SETTINGS | (settings or {}))
        .getOrCreate()
    )
    spark.conf.set(SHUFFLE_PARTITIONS, shuffle_partitions(spark))
    return spark


def with_settings(spark: SparkSession, settings: dict[str, str | int]) -> SparkSession:
    """Return a new session with the configuration of ``spark``, overridden by ``settings``."""
    new_session = spark.newSession()
    inherited_conf = new_session.conf.getAll
    for key, value in spark.conf.getAll.items() - inherited_conf.items():
        # Static configs cannot be set, but are application-wide, so both sessions share them.
        with suppress(AnalysisException):
            new_session.conf.set(key, value)
    for key, value in settings.items():
        new_session.conf.set(key, value)
    return new_session


def _is_local(spark: SparkSession) -> bool:
    return spark.sparkContext.master.split("[")[0] == "local"


def shuffle_partitions(spark: SparkSession) -> int:
    """Return the configured shuffle partition count, defaulting to one partition per core.

    On a cluster, executors may still be starting, so the fallback is at least Spark's default.
    """
    cores = spark.sparkContext.defaultParallelism
    configured = int(spark.conf.get(SHUFFLE_PARTITIONS))
    if spark.conf.get(SHUFFLE_PARTITIONS, None) is not None:
        return configured
    return cores if _is_local(spark) else max(configured, cores)


def shared_dir(spark: SparkSession) -> str:
    """Return the directory shared by all executors. It must be configured except in local mode."""
    sc = spark.sparkContext
    checkpoint_dir = spark.conf.get(CHECKPOINT_DIR, None) or sc.getCheckpointDir()
    if checkpoint_dir is None:
        if not _is_local(spark):
            raise ValueError(
                f"set {CHECKPOINT_DIR} to a folder that all executors share"
            )
        checkpoint_dir = tempfile.mkdtemp(prefix="windrow-")
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(checkpoint_dir)
    return checkpoint_dir.rstrip("/")


def scratch_dir(spark: SparkSession, label: str) -> str:
    """Return a unique path under the shared directory."""
    return f"{shared_dir(spark)}/{label}-{uuid.uuid4().hex}"


def materialize(df: DataFrame) -> DataFrame:
    """Checkpoint ``df`` to the shared directory so that it survives executor loss."""
    shared_dir(df.sparkSession)
    return df.checkpoint()


@contextmanager
def cached(df: DataFrame) -> Iterator[DataFrame]:
    """Cache ``df`` for the duration of a ``with`` block. Lost partitions are recomputed."""
    df.persist()
    try:
        yield df
    finally:
        df.unpersist()


def cached_batch(df: DataFrame) -> AbstractContextManager[DataFrame]:
    """Like ``cached``, but for the output of a streaming aggregation.

    Spark 4.1 fails to read such a batch from the cache if it is sorted. A no-op ``coalesce``
    hides the ordering from the planner.
    """
    return cached(df.coalesce(2**31 - 1))
