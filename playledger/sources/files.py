"""Helpers for small metadata files on any Hadoop-compatible file system."""

import uuid

from pyspark.sql import SparkSession

_OWNED_PATHS: dict[str, str] = {}


def _get_fs_and_path(spark: SparkSession, path: str):
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def _qualify_path(spark: SparkSession, path: str) -> str:
    fs, hadoop_path = _get_fs_and_path(spark, path)
    return fs.makeQualified(hadoop_path).toString()


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or folder exists at ``path``."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    return fs.exists(hadoop_path)


def glob_paths(spark: SparkSession, pattern: str) -> list[str]:
    """Return all paths matching a glob pattern, sorted by name."""
    fs, hadoop_path = _get_fs_and_path(spark, pattern)
    return [status.getPath().toString() for status in fs.globStatus(hadoop_path) or []]


def size(spark: SparkSession, path: str) -> int:
    """Return the total size in bytes of all files at or under ``path``."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    return fs.getContentSummary(hadoop_path).getLength()


def unique_path(parent: str) -> str:
    """Generate a unique path under ``parent`` and register it as owned by this run, so it can be removed later."""
    name = uuid.uuid4().hex
    _OWNED_PATHS[name] = f"{parent}/{name}"
    return _OWNED_PATHS[name]


def remove_if_owned(spark: SparkSession, path: str) -> bool:
    """Delete a folder only if ``unique_path`` generated its path in this run. Return whether it was deleted."""
    name = path.rpartition("/")[2]
    if name not in _OWNED_PATHS or _qualify_path(
        spark, _OWNED_PATHS[name]
    ) != _qualify_path(spark, path):
        return False
    fs, hadoop_path = _get_fs_and_path(spark, _OWNED_PATHS.pop(name))
    return fs.delete(hadoop_path, True)


def read_text(spark: SparkSession, path: str) -> str:
    """Read a small UTF-8 file into a string."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    stream = fs.open(hadoop_path)
    try:
        return bytes(stream.readAllBytes()).decode()
    finally:
        stream.close()


def create_text(spark: SparkSession, folder: str, name: str, text: str) -> None:
    """Create a small text file atomically by writing a hidden temporary file and renaming it."""
    temp_path = f"{folder}/.{uuid.uuid4().hex}"
    fs, hadoop_path = _get_fs_and_path(spark, temp_path)
    stream = fs.create(hadoop_path, False)
    try:
        stream.write(text.encode())
    finally:
        stream.close()
    move(spark, temp_path, f"{folder}/{name}")


def move(spark: SparkSession, source: str, target: str) -> None:
    """Move a file or folder. Raise ``FileExistsError`` if ``target`` already exists."""
    fs, target_path = _get_fs_and_path(spark, target)
    if fs.exists(target_path):
        raise FileExistsError(target)
    if not (
        fs.mkdirs(target_path.getParent())
        and fs.rename(_get_fs_and_path(spark, source)[1], target_path)
    ):
        raise OSError(f"Could not create {target}")


def make_folder(spark: SparkSession, path: str) -> str:
    """Create a folder and return its fully qualified path. Raise ``FileExistsError`` if it already exists."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    if fs.exists(hadoop_path) or not fs.mkdirs(hadoop_path):
        raise FileExistsError(f"Could not create {path} as a new folder")
    return _qualify_path(spark, path)


def make_temp_folder(spark: SparkSession, path: str) -> None:
    """Create a folder that is deleted on application exit. Raise ``FileExistsError`` if it already exists."""
    fs, hadoop_path = _get_fs_and_path(spark, make_folder(spark, path))
    fs.deleteOnExit(hadoop_path)
