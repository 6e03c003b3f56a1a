"""File system helpers that use Hadoop on the driver and Arrow inside tasks."""

import re
from collections.abc import Iterator
from contextlib import contextmanager

from pyarrow import fs
from pyspark.sql import SparkSession

from cartonledger.runtime import make_unique_path


class TaskFolder:
    """A serializable folder reference for tasks. The URI is qualified on the driver so that all executors agree."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        hadoop_fs, hadoop_path = _resolve_hadoop_path(spark, path)
        self._uri = re.sub(
            "^s3a:", "s3:", hadoop_fs.makeQualified(hadoop_path).toUri().toASCIIString()
        )
        self._opened: tuple[fs.FileSystem, str] | None = None

    def open(self) -> tuple[fs.FileSystem, str]:
        """Return the Arrow file system and the folder's path on it, connecting once per task."""
        self._opened = self._opened or fs.FileSystem.from_uri(self._uri)
        return self._opened


def get_folder_size(spark: SparkSession, path: str) -> int:
    """Return the total size in bytes of all files under ``path``."""
    hadoop_fs, hadoop_path = _resolve_hadoop_path(spark, path)
    return hadoop_fs.getContentSummary(hadoop_path).getLength()


def get_glob_size(spark: SparkSession, pattern: str) -> int:
    """Return the total size in bytes of all files at or under the paths matching a glob, or 0 if none match."""
    hadoop_fs, hadoop_path = _resolve_hadoop_path(spark, pattern)
    return sum(
        hadoop_fs.getContentSummary(status.getPath()).getLength()
        for status in hadoop_fs.globStatus(hadoop_path) or ()
    )


def find(spark: SparkSession, folder: str, pattern: str) -> list[list[str]]:
    """Return the sorted relative paths under ``folder`` that match a glob, each as a list of path segments."""
    hadoop_fs, hadoop_path = _resolve_hadoop_path(
        spark, re.sub(r"[*?\[\]{}\\]", r"\\\g<0>", folder) + "/" + pattern
    )
    depth = pattern.count("/") + 1
    return sorted(
        status.getPath().toString().split("/")[-depth:]
        for status in hadoop_fs.globStatus(hadoop_path) or ()
    )


def make_folder(spark: SparkSession, path: str) -> None:
    """Create a folder and its parents if they do not exist."""
    hadoop_fs, hadoop_path = _resolve_hadoop_path(spark, path)
    if not hadoop_fs.mkdirs(hadoop_path):
        raise OSError(f"Cannot create {path}")


@contextmanager
def scratch_folder(spark: SparkSession, purpose: str) -> Iterator[str]:
    """Yield a unique temporary path under the shared folder and delete it on exit."""
    path = make_unique_path(spark, purpose)
    try:
        yield path
    finally:
        hadoop_fs, hadoop_path = _resolve_hadoop_path(spark, path)
        hadoop_fs.delete(hadoop_path, True)


def _resolve_hadoop_path(spark: SparkSession, path: str) -> tuple:
    hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path
