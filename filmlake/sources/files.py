"""File operations through the Hadoop FileSystem API, using Spark's configuration."""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import SparkSession


def exists(spark: SparkSession, location: str) -> bool:
    """Return whether the file or directory exists."""
    fs, path = _resolve_hadoop_path(spark, location)
    return fs.exists(path)


def delete_on_exit(spark: SparkSession, directory: str) -> None:
    """Mark a directory this application has just written for deletion when the application exits."""
    fs, path = _resolve_hadoop_path(spark, directory)
    fs.deleteOnExit(path)


@contextmanager
def temporary_folder(spark: SparkSession, parent: str) -> Iterator[str]:
    """Create a temporary directory under ``parent`` and delete it when the context exits."""
    temp_dir = f"{parent}/{uuid.uuid4().hex}"
    fs, path = _resolve_hadoop_path(spark, temp_dir)
    fs.mkdirs(path)
    try:
        yield temp_dir
    finally:
        fs.delete(path, True)


def _resolve_hadoop_path(spark: SparkSession, location: str):
    path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(location)
    return path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), path


class MetadataFolder:
    """A directory of small text files, each written atomically."""

    def __init__(self, spark: SparkSession, directory: str):
        self._java = spark.sparkContext._jvm
        self._files, self._folder = _resolve_hadoop_path(spark, directory)

    def last_name(self, pattern: str) -> str | None:
        """Return the last file name in sort order that matches the glob, or None if nothing matches."""
        statuses = self._files.globStatus(self._path(pattern))
        return statuses[len(statuses) - 1].getPath().getName() if statuses else None

    def read(self, name: str) -> str:
        """Read a file as UTF-8 text."""
        stream = self._files.open(self._path(name))
        try:
            return self._java.org.apache.commons.io.IOUtils.toString(stream, "UTF-8")
        finally:
            stream.close()

    def create(self, name: str, text: str) -> None:
        """Write a temporary file and rename it to ``name``. Raises ``FileExistsError`` if ``name`` exists.

        Only HDFS rejects a rename onto an existing file. On a local disk or an object store, two
        concurrent writers creating the same file can both succeed.
        """
        temp_path = self._path(f"{uuid.uuid4().hex}.draft")
        target_path = self._path(name)
        stream = self._files.create(temp_path, False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        if self._files.exists(target_path) or not self._files.rename(
            temp_path, target_path
        ):
            raise FileExistsError(target_path.toString())

    def _path(self, name: str):
        return self._java.org.apache.hadoop.fs.Path(self._folder, name)
