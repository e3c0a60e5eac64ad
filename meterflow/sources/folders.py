"""Path utilities for any file system that Spark can access."""

from __future__ import annotations

import re
import uuid
from dataclasses import dataclass

from pyspark.sql import SparkSession


@dataclass(frozen=True)
class Location:
    """A file or folder accessed through the session's Hadoop FileSystem API."""

    spark: SparkSession
    path: str

    def __truediv__(self, name: str) -> Location:
        return Location(self.spark, f"{str(self).rstrip('/')}/{name}")

    def __str__(self) -> str:
        return str(self.path)

    def exists(self) -> bool:
        return self._file_system().exists(self._hadoop_path())

    def holds_parquet(self) -> bool:
        """Return whether this is a file, or a folder that directly contains Parquet files."""
        return self._file_system().isFile(self._hadoop_path()) or bool(
            self._glob("*.parquet")
        )

    def folders(self, pattern: str, holding: str | None = None) -> list[str]:
        """Return sorted entry names matching a glob, optionally only those that contain the file ``holding``."""
        if holding:
            return sorted(
                path.getParent().getName()
                for path in self._glob(f"{pattern}/{holding}")
            )
        return sorted(path.getName() for path in self._glob(pattern))

    def read_text(self) -> str:
        stream = self._file_system().open(self._hadoop_path())
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def write_text(self, text: str) -> None:
        """Create a small file atomically, so readers never see a partial write."""
        temp_path = Location(self.spark, f"{self}.draft")._hadoop_path()
        stream = self._file_system().create(temp_path, False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        if not self._file_system().rename(temp_path, self._hadoop_path()):
            raise OSError(f"Could not create {self}")

    def _glob(self, pattern: str) -> list:
        escaped = Location(self.spark, re.sub(r"([\\*?\[\]{}])", r"\\\1", str(self)))
        return [
            status.getPath()
            for status in self._file_system().globStatus(
                (escaped / pattern)._hadoop_path()
            )
            or ()
        ]

    def _hadoop_path(self):
        return self.spark._jvm.org.apache.hadoop.fs.Path(str(self))

    def _file_system(self):
        return self._hadoop_path().getFileSystem(self.spark._jsc.hadoopConfiguration())


class TemporaryFolder(Location):
    """A uniquely named folder that this process creates and can therefore safely delete."""

    def __init__(self, parent: Location):
        super().__init__(parent.spark, str(parent / f"scratch-{uuid.uuid4().hex}"))
        self._file_system().mkdirs(self._hadoop_path())
        self._file_system().deleteOnExit(self._hadoop_path())

    def remove(self) -> None:
        """Delete the folder immediately rather than on application exit."""
        self._file_system().delete(self._hadoop_path(), True)
        self._file_system().cancelDeleteOnExit(self._hadoop_path())
