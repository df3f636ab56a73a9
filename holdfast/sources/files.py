"""Lightweight metadata operations on any Hadoop-compatible file system. Not used to read or write table data."""

import json
from collections.abc import Iterator
from contextlib import contextmanager
from datetime import datetime, timezone
from typing import Any
from uuid import uuid4

from py4j.java_gateway import JavaObject
from pyspark.sql import SparkSession

# Table readers ignore folders whose names start with an underscore.
DRAFTS, REPLACED = "_drafts", "_replaced"


def _resolve_hadoop_path(
    spark: SparkSession, path: str
) -> tuple[JavaObject, JavaObject]:
    hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or folder exists."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    return fs.exists(hadoop_path)


def list_child_names(spark: SparkSession, folder: str) -> list[str]:
    """Return the sorted names of a folder's direct children, or an empty list if the folder does not exist."""
    fs, hadoop_path = _resolve_hadoop_path(spark, folder)
    if not fs.exists(hadoop_path):
        return []
    return sorted(status.getPath().getName() for status in fs.listStatus(hadoop_path))


def get_size_bytes(spark: SparkSession, path: str) -> int:
    """Return the size in bytes of a file, or the total size of a folder's contents."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    return fs.getContentSummary(hadoop_path).getLength()


def encoded_path(spark: SparkSession, path: str) -> str:
    """Return the URI-encoded absolute path, without scheme and host."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    return fs.makeQualified(hadoop_path).toUri().getRawPath()


def qualified_uri(spark: SparkSession, path: str) -> str:
    """Return the fully qualified URI, so that tasks resolve the same location regardless of their default file system."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    return fs.makeQualified(hadoop_path).toUri().toASCIIString()


def make_versioned_path(spark: SparkSession, path: str, sibling_folder: str) -> str:
    """Return a unique versioned path for `path` inside a sibling folder. These paths sort by name, then timestamp."""
    hadoop_path = _resolve_hadoop_path(spark, path)[1]
    version = f"{datetime.now(timezone.utc):%Y%m%dT%H%M%S%f}-{uuid4().hex[:8]}"
    return f"{hadoop_path.getParent().toString() or '.'}/{sibling_folder}/{hadoop_path.getName()}-{version}"


def move(spark: SparkSession, source: str, target: str) -> None:
    """Move a file or folder. Raises OSError if the target already exists or the rename fails."""
    fs, target_path = _resolve_hadoop_path(spark, target)
    fs.mkdirs(target_path.getParent())
    if fs.exists(target_path) or not fs.rename(
        _resolve_hadoop_path(spark, source)[1], target_path
    ):
        raise OSError(f"Could not move {source} to {target}.")


def archive_existing(spark: SparkSession, path: str) -> None:
    """Move any existing file or folder at `path` to the sibling `_replaced` folder."""
    if exists(spark, path):
        move(spark, path, make_versioned_path(spark, path, REPLACED))


@contextmanager
def replacing(spark: SparkSession, path: str) -> Iterator[str]:
    """Yield an unused path to write to. The output is at `path` once the block completes, and nothing is deleted.

    If `path` already exists, the write is staged. The old output stays in place until it completes and is then archived.
    """
    if not exists(spark, path):
        yield path
        return
    staging_path = make_versioned_path(spark, path, DRAFTS)
    yield staging_path
    archive_existing(spark, path)
    move(spark, staging_path, path)


@contextmanager
def temporary_folder(spark: SparkSession, parent: str) -> Iterator[str]:
    """Create a temporary folder under `parent` and delete it on exit. These are the only folders the library deletes."""
    folder = f"{parent}/temporary-{uuid4().hex}"
    fs, hadoop_path = _resolve_hadoop_path(spark, folder)
    fs.mkdirs(hadoop_path)
    try:
        yield folder
    finally:
        fs.delete(hadoop_path, True)


def write_json(spark: SparkSession, path: str, document: Any) -> None:
    """Write a small JSON document, creating its parent folder and archiving any existing file."""
    content = json.dumps(document, indent=1).encode()
    with replacing(spark, path) as write_path:
        fs, hadoop_path = _resolve_hadoop_path(spark, write_path)
        stream = fs.create(hadoop_path, False)
        try:
            stream.write(content)
        finally:
            stream.close()


def read_json(spark: SparkSession, path: str) -> Any:
    """Read a small JSON document."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    stream = fs.open(hadoop_path)
    try:
        return json.loads(bytes(stream.readAllBytes()))
    finally:
        stream.close()
