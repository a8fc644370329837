"""Output paths on any storage that Spark can write: existence and renames by the session,
file streams for executors."""

from __future__ import annotations

import re

from pyarrow import fs
from pyspark.sql import SparkSession


def _hadoop(spark: SparkSession, path: str):
    target = spark._jvm.org.apache.hadoop.fs.Path(path)
    return target.getFileSystem(spark._jsc.hadoopConfiguration()), target


def path_exists(spark: SparkSession, path: str) -> bool:
    store, target = _hadoop(spark, path)
    return store.exists(target)


def any_match(spark: SparkSession, pattern: str) -> bool:
    """Whether a glob finds at least one file or folder."""
    store, target = _hadoop(spark, pattern)
    return bool(store.globStatus(target))


def path_within_store(spark: SparkSession, path: str) -> str:
    """The absolute path without scheme and host."""
    store, target = _hadoop(spark, path)
    return store.makeQualified(target).toUri().getPath()


def move_into_place(spark: SparkSession, staged: str, final: str) -> None:
    """Rename a finished folder, making the folders above its new place."""
    store, target = _hadoop(spark, final)
    store.mkdirs(target.getParent())
    if not store.rename(_hadoop(spark, staged)[1], target):
        raise OSError(f"could not move {staged} to {final}")


def open_store(uri: str) -> tuple[fs.FileSystem, str]:
    """The file system of a path or URI, and the path within it; usable on executors."""
    return fs.FileSystem.from_uri(re.sub(r"^file:/+", "/", uri))
