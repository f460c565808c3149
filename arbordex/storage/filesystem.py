"""Filesystem operations that DataFrame readers and writers do not provide, for any Hadoop URI."""

import re
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import SparkSession


def join_path(folder: str, *names: str) -> str:
    """Join `folder` and `names` into a single path."""
    return "/".join([folder.rstrip("/"), *names])


def with_suffix(path: str, suffix: str) -> str:
    """Return the sibling path formed by appending `.suffix` to `path`."""
    return f"{path.rstrip('/')}.{suffix}"


def escape_glob(path: str) -> str:
    """Escape a literal path for Spark readers, which treat every path as a glob pattern."""
    return re.sub(r"[\\*?\[\]{}]", r"\\\g<0>", path)


def _resolve(spark: SparkSession, path: str):
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    hadoop_conf = spark._jsparkSession.sessionState().newHadoopConf()
    return hadoop_path.getFileSystem(hadoop_conf), hadoop_path


def full_uri(spark: SparkSession, path: str) -> str:
    """Return the fully qualified URI of `path`, for libraries that lack Hadoop's defaults."""
    fs, hadoop_path = _resolve(spark, path)
    return fs.makeQualified(hadoop_path).toUri().toASCIIString()


def is_file(spark: SparkSession, path: str) -> bool:
    """Return whether `path` is an existing file rather than a folder or a glob pattern."""
    fs, hadoop_path = _resolve(spark, path)
    return fs.isFile(hadoop_path)


def glob(spark: SparkSession, pattern: str) -> list[str]:
    """Return the sorted paths that match a glob pattern."""
    fs, hadoop_path = _resolve(spark, pattern)
    return sorted(
        status.getPath().toString() for status in fs.globStatus(hadoop_path) or []
    )


def make_folder(spark: SparkSession, path: str) -> None:
    """Create a folder and its parents if they do not exist."""
    fs, hadoop_path = _resolve(spark, path)
    fs.mkdirs(hadoop_path)


def _make_scratch_folder(spark: SparkSession, parent: str):
    fs, temp_path = _resolve(spark, join_path(parent, f"scratch-{uuid.uuid4().hex}"))
    fs.mkdirs(temp_path)
    return fs, temp_path


def make_temp_folder(spark: SparkSession, parent: str) -> str:
    """Create a uniquely named folder in `parent` that is deleted when the application exits."""
    fs, temp_path = _make_scratch_folder(spark, parent)
    fs.deleteOnExit(temp_path)
    return temp_path.toString()


@contextmanager
def temporary_folder(spark: SparkSession, parent: str) -> Iterator[str]:
    """Create a uniquely named folder in `parent` that is deleted when the context exits."""
    fs, temp_path = _make_scratch_folder(spark, parent)
    try:
        yield temp_path.toString()
    finally:
        fs.delete(temp_path, True)


def rename(spark: SparkSession, source: str, target: str) -> None:
    """Rename a file or folder, raising FileExistsError if `target` already exists."""
    fs, source_path = _resolve(spark, source)
    _, target_path = _resolve(spark, target)
    if fs.exists(target_path):
        raise FileExistsError(target)
    if not fs.rename(source_path, target_path):
        raise OSError(f"could not rename {source} to {target}")
