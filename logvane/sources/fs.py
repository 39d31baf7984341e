"""Listing and removing folders through the cluster's Hadoop file system, and access to files from tasks."""

from __future__ import annotations

import re

from pyarrow.fs import FileSystem
from pyspark.sql import SparkSession


def _fs_and_path(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs, hpath


def exists(spark: SparkSession, path: str) -> bool:
    fs, hpath = _fs_and_path(spark, path)
    return bool(fs.exists(hpath))


def is_folder(spark: SparkSession, path: str) -> bool:
    fs, hpath = _fs_and_path(spark, path)
    return bool(fs.exists(hpath)) and fs.getFileStatus(hpath).isDirectory()


def list_complete_subdirs(spark: SparkSession, path: str) -> list[str]:
    """Names of the sub-folders of ``path`` that hold a ``_SUCCESS`` marker."""
    fs, hpath = _fs_and_path(spark, path)
    if not fs.exists(hpath):
        return []
    names = []
    for status in fs.listStatus(hpath):
        if status.isDirectory():
            child = status.getPath()
            if fs.exists(spark.sparkContext._jvm.org.apache.hadoop.fs.Path(child, "_SUCCESS")):
                names.append(child.getName())
    return sorted(names)


def list_subdirs(spark: SparkSession, path: str) -> list[str]:
    """Names of the sub-folders of ``path``."""
    fs, hpath = _fs_and_path(spark, path)
    if not fs.exists(hpath):
        return []
    return sorted(s.getPath().getName() for s in fs.listStatus(hpath) if s.isDirectory())


def glob(spark: SparkSession, pattern: str) -> list[str]:
    """Paths of the files matching a glob pattern, sorted."""
    fs, hpath = _fs_and_path(spark, pattern)
    found = fs.globStatus(hpath)
    return sorted(s.getPath().toString() for s in (found or []) if s.isFile())


def remove_folder(spark: SparkSession, path: str) -> None:
    """Delete a folder that the caller has made itself."""
    fs, hpath = _fs_and_path(spark, path)
    fs.delete(hpath, True)


def open_store(path: str) -> tuple[FileSystem, str]:
    """The file system that holds ``path``, for use inside tasks, and the path there."""
    return FileSystem.from_uri(path if "://" in path else re.sub(r"^(file:)?/+", "file:///", path))
