"""Working directory for the tables, topics and state written by one run of a named query."""

from pyspark.sql import SparkSession
from pyspark.sql.types import StructType

from windrow.session import scratch_dir
from windrow.sources.folder_topic import FolderTopic
from windrow.sources.folders import Folder
from windrow.sources.quarantine import Quarantine
from windrow.sources.stored import AppendTable
from windrow.streaming.runner import ZERO_INTERVAL, Run


class Workspace:
    """A new directory under ``spark.checkpoint.dir``, retained because results are read from it."""

    def __init__(self, spark: SparkSession, label: str):
        self._spark = spark
        self._root = Folder(spark, scratch_dir(spark, label))
        self.run = Run(
            self.path("state"), ZERO_INTERVAL, quarantine_dir=self.path("quarantine")
        )

    def path(self, name: str) -> str:
        """Return a path inside the workspace."""
        return self._root.child(name)

    def topic(self, name: str) -> FolderTopic:
        """Create an empty topic."""
        self._root.create(name)
        return FolderTopic(self._spark, self.path(name))

    def table(self, name: str, schema: StructType | str) -> AppendTable:
        """Return an empty append-only table."""
        return AppendTable(self._spark, self.path(name), schema)

    def quarantine(self, fail_on_corrupt: bool = False) -> Quarantine:
        """Return the quarantine table for corrupt records."""
        return Quarantine(self._spark, self.path("quarantine"), fail_on_corrupt)
