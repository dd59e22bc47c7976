"""Basic file operations on any Hadoop-compatible file system."""

from collections.abc import Iterator
from contextlib import closing

from pyspark.sql import SparkSession


class Folder:
    """A handle to a directory that may not exist yet."""

    def __init__(self, spark: SparkSession, path: str):
        self._to_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        self._fs = self._to_path(path).getFileSystem(spark._jsc.hadoopConfiguration())
        self._root = self._fs.makeQualified(self._to_path(path))
        self.path: str = self._root.toString()

    @property
    def uri(self) -> str:
        """The path as a URI compatible with Arrow file systems."""
        return self._root.toUri().toASCIIString().replace("s3a://", "s3://", 1)

    def child(self, name: str) -> str:
        """Return the full path of a child entry."""
        return f"{self.path}/{name}"

    def exists(self, name: str = "") -> bool:
        """Return whether this path exists, or its child ``name`` if given."""
        return self._fs.exists(self._to_path(self.child(name)))

    def is_file(self) -> bool:
        """Return whether the path is a file."""
        return self._fs.isFile(self._root)

    def create(self, subfolder: str = "") -> None:
        """Create the directory and optional ``subfolder`` if they do not exist."""
        self._fs.mkdirs(self._to_path(self.child(subfolder)))

    def names_descending(self, pattern: str = "*") -> Iterator[str]:
        """Yield names matching a glob pattern in descending order, fetched lazily from the JVM."""
        for status in reversed(
            self._fs.globStatus(self._to_path(self.child(pattern))) or []
        ):
            yield status.getPath().getName()

    def last(self, pattern: str = "*") -> str | None:
        """Return the last matching name in sort order, or ``None`` if nothing matches."""
        return next(self.names_descending(pattern), None)

    def read_text(self, name: str) -> str | None:
        """Return the contents of a small file, or ``None`` if it does not exist."""
        if not self.exists(name):
            return None
        with closing(self._fs.open(self._to_path(self.child(name)))) as stream:
            return stream.readAllBytes().decode()

    def write_text(self, name: str, text: str) -> None:
        """Write ``text`` to a small file, overwriting any existing contents."""
        with closing(self._fs.create(self._to_path(self.child(name)))) as stream:
            stream.write(text.encode())

    def move_in(self, source: str, name: str) -> None:
        """Move ``source`` into this directory as ``name`` with a single rename."""
        target = self._to_path(self.child(name))
        self._fs.mkdirs(target.getParent())
        if not self._fs.rename(self._to_path(source), target):
            raise OSError(f"could not move {source} to {self.child(name)}")

    def remove(self, name: str) -> None:
        """Recursively delete an entry. Callers must only delete what they wrote in this run."""
        self._fs.delete(self._to_path(self.child(name)), True)
