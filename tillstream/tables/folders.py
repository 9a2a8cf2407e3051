"""File system operations for tables on any Hadoop-compatible storage."""

import re
import uuid
from collections.abc import Callable
from typing import NamedTuple

from py4j.java_gateway import JavaClass, JavaObject
from pyspark.sql import SparkSession

from tillstream.session import new_scratch_path


class StorageUsage(NamedTuple):
    """A file count and total size in bytes."""

    files: int
    bytes: int


def validate_path_segment(name: str) -> str:
    """Return ``name`` if it is a safe path segment, otherwise raise ``ValueError``."""
    if not re.fullmatch(r"[A-Za-z0-9][\w.-]*", name, re.ASCII):
        raise ValueError(
            f"a name may only hold letters, digits, '_', '.' and '-', got {name!r}"
        )
    return name


class Folder:
    """A directory accessed through the Hadoop FileSystem API. Its methods never overwrite or delete data."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.path = path.rstrip("/")
        self._jvm = spark._jvm
        self._hadoop_path = self._java("org.apache.hadoop.fs.Path")
        self._system = self._hadoop_path(self.path).getFileSystem(
            spark._jsparkSession.sessionState().newHadoopConf()
        )

    def __truediv__(self, name: str) -> str:
        return f"{self.path}/{name}"

    @property
    def uri(self) -> str:
        """The fully qualified URI, for readers that do not know Hadoop's default file system."""
        return (
            self._system.makeQualified(self._hadoop_path(self.path))
            .toUri()
            .toASCIIString()
        )

    @property
    def mounted_path(self) -> str | None:
        """The local file system path, or None for remote storage such as HDFS or S3."""
        uri = self._system.makeQualified(self._hadoop_path(self.path)).toUri()
        return uri.getPath() if uri.getScheme() == "file" else None

    def _java(self, class_name: str) -> JavaClass:
        return getattr(self._jvm, class_name)

    def _at(self, name: str) -> JavaObject:
        return self._hadoop_path(self / name)

    def exists(self, name: str = "") -> bool:
        """Return whether the file or directory ``name`` exists under this directory."""
        return self._system.exists(self._at(name))

    def glob(self, pattern: str) -> list[str]:
        """Return the sorted relative paths that match ``pattern``."""
        statuses = self._system.globStatus(self._at(pattern))
        if not statuses:
            return []
        # Concatenate the paths in the JVM, because fetching them individually takes three Py4J calls each.
        paths = self._java("org.apache.hadoop.fs.FileUtil").stat2Paths(statuses)
        listing = self._java("scala.Predef").genericWrapArray(paths).mkString("\n")
        depth = pattern.count("/") + 1
        return sorted(
            "/".join(path.split("/")[-depth:]) for path in listing.splitlines()
        )

    def usage(self, name: str = "") -> StorageUsage:
        """Return the file count and total size of the file or directory ``name``."""
        summary = self._system.getContentSummary(self._at(name))
        return StorageUsage(summary.getFileCount(), summary.getLength())

    def make(self, name: str) -> None:
        """Create the empty directory ``name``, for example as a marker."""
        if not self._system.mkdirs(self._at(name)):
            raise OSError(f"could not create {self / name}")

    def move(self, source: str, target: str) -> None:
        """Rename ``source`` to ``target``, which must not exist yet."""
        self._system.mkdirs(self._at(target).getParent())
        if self.exists(target) or not self._system.rename(
            self._at(source), self._at(target)
        ):
            raise OSError(f"could not move {self / source} to {self / target}")

    def stage(self, name: str, write_fn: Callable[[str], None]) -> str:
        """Run ``write_fn`` on a new staging directory under ``name`` and return the directory's relative path.

        If an earlier attempt completed, return its directory without writing again.
        """
        ready_markers = self.glob(f"{name}/*.ready")
        if ready_markers:
            return ready_markers[0].removesuffix(".ready")
        attempt_dir = f"{name}/attempt-{uuid.uuid4().hex}"
        write_fn(self / attempt_dir)
        self.make(f"{attempt_dir}.ready")
        return attempt_dir

    def write_text(self, name: str, text: str) -> None:
        """Atomically create a small text file."""
        self.write_bytes(name, text.encode())

    def write_bytes(self, name: str, content: bytes) -> None:
        """Atomically create a small binary file."""
        temp_name = f"{name}.{uuid.uuid4().hex}"
        stream = self._system.create(self._at(temp_name), False)
        try:
            stream.write(content)
        finally:
            stream.close()
        self.move(temp_name, name)

    def read_text(self, name: str) -> str:
        """Return the contents of a small text file."""
        stream = self._system.open(self._at(name))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()


class ScratchFolder(Folder):
    """A new temporary directory under the shared scratch path.

    Deletion is supported only here, because all of its contents belong to the current run.
    """

    def __init__(self, spark: SparkSession, label: str) -> None:
        super().__init__(spark, new_scratch_path(spark, validate_path_segment(label)))

    def remove(self, pattern: str) -> None:
        """Recursively delete the paths that match ``pattern`` under this directory."""
        if ".." in pattern:
            raise ValueError(f"{pattern} leads out of {self.path}")
        for name in self.glob(pattern):
            if not self._system.delete(self._at(name), True):
                raise OSError(f"could not remove {self / name}")
