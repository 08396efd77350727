"""Hadoop FileSystem helpers for operations that Spark's readers and writers do not provide."""

import re
from collections.abc import Iterator
from typing import NamedTuple

from pyspark.sql import SparkSession

# Non-data files created by writers: commit markers, in-progress output and checksums.
_MARKER_FILE_PATTERN = re.compile(
    r"_SUCCESS|_temporary|_spark_metadata|_(started|committed)_\d+|\..*\.crc|.*\._COPYING_"
)
_HIDDEN_FILE_PATTERN = re.compile(r"\..*|_[^=]*")


class FileInfo(NamedTuple):
    """A file's location, name, size and modification time."""

    location: str
    name: str
    n_bytes: int
    modified_millis: int


def join_path(folder: str, *parts: str) -> str:
    """Append path ``parts`` to ``folder``, which may be a URI."""
    return "/".join([str(folder).rstrip("/"), *parts])


def exists(spark: SparkSession, location: str) -> bool:
    """Check whether a file or folder exists at ``location``."""
    fs, path = _resolve_hadoop_path(spark, location)
    return fs.exists(path)


def is_complete(spark: SparkSession, folder: str) -> bool:
    """Check whether the folder has the ``_SUCCESS`` marker of a completed write."""
    return exists(spark, join_path(folder, "_SUCCESS"))


def mark_complete(spark: SparkSession, folder: str) -> None:
    """Create the ``_SUCCESS`` marker for a folder written by multiple Spark jobs."""
    fs, marker = _resolve_hadoop_path(spark, join_path(folder, "_SUCCESS"))
    fs.create(marker).close()


def is_folder(spark: SparkSession, location: str) -> bool:
    """Check whether ``location``, which must exist, is a folder."""
    fs, path = _resolve_hadoop_path(spark, location)
    return fs.getFileStatus(path).isDirectory()


def list_folder(spark: SparkSession, folder: str) -> list[str]:
    """Return the sorted names of a folder's direct children, or ``[]`` if it does not exist."""
    fs, path = _resolve_hadoop_path(spark, folder)
    if not fs.exists(path):
        return []
    return sorted(status.getPath().getName() for status in fs.listStatus(path))


def check_output_location(spark: SparkSession, folder: str, name: str) -> str:
    """Return ``<folder>/<name>``, raising if it contains anything other than Spark job output."""
    location = join_path(folder, name)
    unexpected = [
        x for x in list_folder(spark, location) if not x.startswith(("part-", "_", "."))
    ]
    if unexpected:
        raise FileExistsError(
            f"Will not replace {location}: {unexpected[0]} is not a job's result"
        )
    return location


def find_first_data_file(spark: SparkSession, location: str) -> str | None:
    """Return the first file name found at or under ``location``, skipping hidden paths."""
    fs, path = _resolve_hadoop_path(spark, location)
    root = fs.makeQualified(path).toString()
    files = fs.listFiles(path, True)
    while files.hasNext():
        file_path = files.next().getPath()
        if not re.search("/[_.]", file_path.toString().removeprefix(root)):
            return file_path.getName()
    return None


def list_skipped_files(spark: SparkSession, location: str) -> Iterator[FileInfo]:
    """Yield the files at or under ``location`` that Spark's readers skip, excluding marker files.

    Spark skips a file if it is empty, or if its name or a parent's starts with ``_`` or ``.``.
    """
    fs, path = _resolve_hadoop_path(spark, location)
    stack = [(path, False)]
    while stack:
        folder, is_parent_hidden = stack.pop()
        for status in fs.listStatus(folder):
            child = status.getPath()
            if _MARKER_FILE_PATTERN.fullmatch(name := child.getName()):
                continue
            is_hidden = is_parent_hidden or bool(_HIDDEN_FILE_PATTERN.fullmatch(name))
            if status.isDirectory():
                stack.append((child, is_hidden))
            elif is_hidden or not status.getLen():
                yield FileInfo(
                    child.toString(),
                    name,
                    status.getLen(),
                    status.getModificationTime(),
                )


def copy_file(spark: SparkSession, source: str, target: str) -> None:
    """Copy a file within or between file systems."""
    copy = getattr(spark._jvm, "org.apache.hadoop.fs.FileUtil").copy
    copy_args = *_resolve_hadoop_path(spark, source), *_resolve_hadoop_path(
        spark, target
    )
    copy(*copy_args, False, spark._jsc.hadoopConfiguration())


class ManagedFolder:
    """A folder created and owned by this application, and therefore safe to delete.

    It is deleted on exit unless ``is_lasting`` is set. Call :meth:`remove` to delete it earlier.
    """

    def __init__(self, spark: SparkSession, location: str, is_lasting: bool = False):
        self.location = location
        self._system, self._path = _resolve_hadoop_path(spark, location)
        if self._system.exists(self._path):
            raise FileExistsError(f"{location} already exists")
        self._system.mkdirs(self._path)
        if not is_lasting:
            self._system.deleteOnExit(self._path)

    def remove(self) -> None:
        """Delete the folder recursively."""
        self._system.delete(self._path, True)
        self._system.cancelDeleteOnExit(self._path)


def _resolve_hadoop_path(spark: SparkSession, location: str):
    path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(str(location))
    return path.getFileSystem(spark._jsc.hadoopConfiguration()), path
