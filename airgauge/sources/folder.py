"""Directory operations on any Hadoop-compatible file system that Spark is configured to access."""

import logging
import uuid
from collections.abc import Iterable
from functools import cached_property

from pyspark.sql import SparkSession

log = logging.getLogger(__name__)


class Folder:
    """A directory that may not exist yet; ``folder / "name"`` returns a child path.

    Like streaming checkpoints, the tables built on this class require atomic renames.
    """

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = str(path).rstrip("/")
        self._published: set[str] = set()

    def __truediv__(self, name: str) -> "Folder":
        child = Folder(self.spark, f"{self.path}/{name}")
        child._files = self._files
        return child

    def exists(self) -> bool:
        """Return whether a file or directory exists at the path."""
        return self._files.exists(self._hadoop_path)

    def names(self, prefix: str = "") -> list[str]:
        """Return the sorted entry names that start with ``prefix``, or an empty list if the directory is missing."""
        if not self.exists():
            return []
        entry_names = (
            status.getPath().getName()
            for status in self._files.listStatus(self._hadoop_path)
        )
        return sorted(name for name in entry_names if name.startswith(prefix))

    def size(self) -> int:
        """Return the total size in bytes of all files at or under the path."""
        return self._files.getContentSummary(self._hadoop_path).getLength()

    def text(self) -> str:
        """Read the file at the path as text. Intended for small files."""
        stream = self._files.open(self._hadoop_path)
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def make(self) -> None:
        """Create the directory if it does not exist."""
        if not self.exists():
            self._files.mkdirs(self._hadoop_path)

    def new_staging(self) -> "Folder":
        """Return a unique staging path in this directory. Its underscore prefix hides it from Spark's readers."""
        return self / f"_staged-{uuid.uuid4().hex}"

    def publish(self, staged: "Folder", name: str) -> None:
        """Atomically rename ``staged`` to ``name`` in this directory. The target must not already exist."""
        target = self / name
        self.make()
        if target.exists() or not self._files.rename(
            staged._hadoop_path, target._hadoop_path
        ):
            raise OSError(f"could not publish {staged.path} as {target.path}")
        self._published.add(name)
        log.info("published %s", target.path)

    def publish_text(self, name: str, content: str) -> None:
        """Atomically create a small text file in this directory."""
        staged = self.new_staging()
        stream = self._files.create(staged._hadoop_path, False)
        try:
            stream.write(bytearray(content.encode()))
        finally:
            stream.close()
        self.publish(staged, name)

    def withdraw(self, names: Iterable[str]) -> None:
        """Delete the named entries, skipping any that this instance did not publish."""
        for name in self._published.intersection(names):
            self._files.delete((self / name)._hadoop_path, True)
            self._published.remove(name)

    @cached_property
    def _hadoop_path(self):
        return getattr(self.spark._jvm, "org.apache.hadoop.fs.Path")(self.path)

    @cached_property
    def _files(self):
        return self._hadoop_path.getFileSystem(
            self.spark._jsparkSession.sessionState().newHadoopConf()
        )


class TemporaryFolder(Folder):
    """A temporary directory created under ``parent`` and deleted when the Spark application exits, if not earlier."""

    def __init__(self, parent: Folder):
        super().__init__(parent.spark, f"{parent.path}/airgauge-{uuid.uuid4().hex}")
        self.make()
        self._files.deleteOnExit(self._hadoop_path)

    def remove(self) -> None:
        """Delete the directory immediately."""
        self._files.delete(self._hadoop_path, True)
        self._files.cancelDeleteOnExit(self._hadoop_path)
