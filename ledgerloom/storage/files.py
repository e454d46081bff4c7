"""Lightweight metadata operations on any file system that Spark supports."""

import json
from dataclasses import dataclass
from datetime import datetime, timedelta
from typing import Any

from pyspark.sql import SparkSession


@dataclass(frozen=True)
class FolderEntry:
    """A file or subfolder directly inside a folder. `modified_at` is in UTC."""

    name: str
    is_folder: bool
    modified_at: datetime


def get_fs_and_path(spark: SparkSession, path: str) -> tuple[Any, Any]:
    """Return the Hadoop `FileSystem` and `Path` objects for a path or URI."""
    hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def _modified_at(status: Any) -> datetime:
    return datetime(1970, 1, 1) + timedelta(milliseconds=status.getModificationTime())


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return the path qualified with its scheme and authority, matching the paths Spark reports."""
    fs, hadoop_path = get_fs_and_path(spark, path)
    return fs.makeQualified(hadoop_path).toString()


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or folder exists at the path."""
    fs, hadoop_path = get_fs_and_path(spark, path)
    return fs.exists(hadoop_path)


def get_size_bytes(spark: SparkSession, path: str) -> int:
    """Return the size in bytes of a file, or of all files under a folder."""
    fs, hadoop_path = get_fs_and_path(spark, path)
    return fs.getContentSummary(hadoop_path).getLength()


def modified_at(spark: SparkSession, path: str) -> datetime:
    """Return the modification time of a file or folder, in UTC."""
    fs, hadoop_path = get_fs_and_path(spark, path)
    return _modified_at(fs.getFileStatus(hadoop_path))


def list_folder(spark: SparkSession, path: str) -> list[FolderEntry]:
    """Return a folder's direct children sorted by name, or an empty list if it doesn't exist."""
    fs, hadoop_path = get_fs_and_path(spark, path)
    if not fs.exists(hadoop_path):
        return []
    entries = (
        FolderEntry(
            status.getPath().getName(), status.isDirectory(), _modified_at(status)
        )
        for status in fs.listStatus(hadoop_path)
    )
    return sorted(entries, key=lambda entry: entry.name)


def write_bytes(spark: SparkSession, path: str, content: bytes) -> None:
    """Write a small file, overwriting it if it exists."""
    fs, hadoop_path = get_fs_and_path(spark, path)
    stream = fs.create(hadoop_path, True)
    try:
        stream.write(content)
    finally:
        stream.close()


def write_json(spark: SparkSession, path: str, document: Any) -> None:
    """Write a small JSON file. Datetimes and decimals are serialised as strings."""
    text = json.dumps(document, indent=2, ensure_ascii=False, default=str)
    write_bytes(spark, path, text.encode())


def read_json(spark: SparkSession, path: str) -> Any:
    """Read a small JSON file."""
    fs, hadoop_path = get_fs_and_path(spark, path)
    stream = fs.open(hadoop_path)
    try:
        return json.loads(stream.readAllBytes())
    finally:
        stream.close()


def rename_if_absent(spark: SparkSession, source: str, target: str) -> bool:
    """Move a completed file to `target` with a single rename; return False if `target` exists."""
    fs, source_path = get_fs_and_path(spark, source)
    _, target_path = get_fs_and_path(spark, target)
    return not fs.exists(target_path) and fs.rename(source_path, target_path)
