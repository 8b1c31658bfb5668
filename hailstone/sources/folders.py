"""Utilities for listing and creating directories on any Hadoop file system (local, HDFS, `s3a://`)."""

import re
import uuid
from collections.abc import Sequence
from typing import Any

from pyspark.sql import SparkSession

# Force Spark to write the _SUCCESS marker even if the cluster configuration disables it.
SUCCESS_MARKER_OPTIONS = {"mapreduce.fileoutputcommitter.marksuccessfuljobs": "true"}
SUCCESS_MARKER = "_SUCCESS"


class Folder:
    """A directory accessed using the session's Hadoop configuration."""

    def __init__(self, spark: SparkSession, path: str):
        self.path = path.rstrip("/")
        self._to_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        hadoop_conf = spark._jsparkSession.sessionState().newHadoopConf()
        self._files = self._to_path(self.path).getFileSystem(hadoop_conf)

    def create(self) -> None:
        self._files.mkdirs(self._to_path(self.path))

    def is_folder(self) -> bool:
        return self._files.isDirectory(self._to_path(self.path))

    def has(self, name: str) -> bool:
        return self._files.exists(self._to_path(f"{self.path}/{name}"))

    def find(self, pattern: str) -> list[str]:
        """Return the sorted paths matching a glob. Paths and pattern are relative to this directory."""
        depth = pattern.count("/") + 1
        paths = (status.getPath().toString() for status in self._matches(pattern))
        return sorted("/".join(path.split("/")[-depth:]) for path in paths)

    def count(self, pattern: str) -> int:
        """Count the paths matching a glob pattern."""
        return len(self._matches(pattern))

    def size_of(self, name: str) -> int:
        """Return the size of a file or subdirectory in bytes."""
        return self._files.getContentSummary(
            self._to_path(f"{self.path}/{name}")
        ).getLength()

    def write_new_file(self, name: str, text: str) -> None:
        """Write a small text file, failing if it already exists."""
        stream = self._files.create(self._to_path(f"{self.path}/{name}"), False)
        try:
            stream.write(text.encode("utf-8"))
        finally:
            stream.close()

    def _matches(self, pattern: str) -> Sequence[Any]:
        return (
            self._files.globStatus(self._to_path(f"{escape_glob(self.path)}/{pattern}"))
            or []
        )


class ScratchFolder(Folder):
    """A temporary directory under `parent`, uniquely named so it holds only its creator's files."""

    def __init__(self, spark: SparkSession, parent: str):
        super().__init__(spark, f"{parent}/scratch-{uuid.uuid4().hex}")

    def remove(self) -> None:
        self._files.delete(self._to_path(self.path), True)


def escape_glob(path: str) -> str:
    return re.sub(r"[\\*?\[\]{}]", r"\\\g<0>", path)
