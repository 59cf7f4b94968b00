"""File system helpers for any Hadoop-compatible storage."""

import re
from collections.abc import Iterator
from contextlib import closing, contextmanager

from pyspark.sql import SparkSession


def _resolve_path(spark: SparkSession, path: str):
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def exists(spark: SparkSession, path: str) -> bool:
    fs, hadoop_path = _resolve_path(spark, path)
    return fs.exists(hadoop_path)


def list_names(spark: SparkSession, directory: str) -> list[str]:
    """Return the sorted entry names in a directory, or an empty list if it does not exist."""
    fs, hadoop_path = _resolve_path(spark, directory)
    if not fs.exists(hadoop_path):
        return []
    return sorted(status.getPath().getName() for status in fs.listStatus(hadoop_path))


def glob(spark: SparkSession, directory: str, pattern: str) -> list[str]:
    """Return the sorted paths under ``directory`` that match a Hadoop glob pattern."""
    escaped_dir = re.sub(r"[][{}*?\\]", r"\\\g<0>", directory)
    fs, hadoop_path = _resolve_path(spark, f"{escaped_dir}/{pattern}")
    return sorted(
        status.getPath().toString() for status in fs.globStatus(hadoop_path) or []
    )


def size(spark: SparkSession, path: str) -> int:
    """Return the total size in bytes of all files at or under ``path``."""
    fs, hadoop_path = _resolve_path(spark, path)
    return fs.getContentSummary(hadoop_path).getLength()


def qualify_path(spark: SparkSession, path: str) -> str:
    """Qualify ``path`` with its scheme and host so that it resolves identically in every process."""
    fs, hadoop_path = _resolve_path(spark, path)
    return fs.makeQualified(hadoop_path).toString()


def write_bytes(spark: SparkSession, path: str, content: bytes) -> None:
    """Write a small file, creating parent directories as needed."""
    fs, hadoop_path = _resolve_path(spark, path)
    with closing(fs.create(hadoop_path)) as stream:
        stream.write(content)


def write_text(spark: SparkSession, path: str, text: str = "") -> None:
    """Write a small text file, such as a marker."""
    write_bytes(spark, path, text.encode())


def read_text(spark: SparkSession, path: str) -> str:
    fs, hadoop_path = _resolve_path(spark, path)
    with closing(fs.open(hadoop_path)) as stream:
        return bytes(stream.readAllBytes()).decode()


def _make_new_folder(spark: SparkSession, path: str):
    """Create a directory, failing if it exists so that cleanup never deletes pre-existing data."""
    fs, hadoop_path = _resolve_path(spark, path)
    if fs.exists(hadoop_path):
        raise FileExistsError(path)
    fs.mkdirs(hadoop_path)
    return fs, hadoop_path


def make_folder(spark: SparkSession, path: str) -> str:
    """Create a new directory and return its qualified path."""
    _make_new_folder(spark, path)
    return qualify_path(spark, path)


def make_temp_folder(spark: SparkSession, path: str) -> None:
    """Create a new directory that is deleted when the application exits."""
    fs, hadoop_path = _make_new_folder(spark, path)
    fs.deleteOnExit(hadoop_path)


@contextmanager
def transient_folder(spark: SparkSession, path: str) -> Iterator[str]:
    """Create a new directory that is deleted when the ``with`` block exits."""
    fs, hadoop_path = _make_new_folder(spark, path)
    try:
        yield path
    finally:
        fs.delete(hadoop_path, True)
