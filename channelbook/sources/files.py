"""File utilities for any Hadoop-compatible file system configured in Spark, such as HDFS or an object store."""

from __future__ import annotations

import json
import uuid
from bisect import bisect_left
from collections.abc import Iterator, Sequence
from contextlib import closing, contextmanager
from typing import Any

from py4j.java_gateway import is_instance_of
from py4j.protocol import Py4JJavaError
from pyspark.sql import SparkSession

from channelbook.session import new_scratch_path


def _get_fs_and_path(spark: SparkSession, path: str) -> tuple[Any, Any]:
    """Return the Hadoop FileSystem and Path objects, for which PySpark has no wrapper."""
    hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def exists(spark: SparkSession, path: str) -> bool:
    fs, hadoop_path = _get_fs_and_path(spark, path)
    return fs.exists(hadoop_path)


def qualify_paths(spark: SparkSession, paths: Sequence[str]) -> list[str]:
    """Return fully qualified paths, including the file system scheme."""
    fs_path_pairs = (_get_fs_and_path(spark, path) for path in paths)
    return [
        fs.makeQualified(hadoop_path).toString() for fs, hadoop_path in fs_path_pairs
    ]


def list_names(spark: SparkSession, directory: str) -> list[str]:
    """List the entry names in a directory (empty if it does not exist). For a file, list its own name."""
    fs, hadoop_path = _get_fs_and_path(spark, directory)
    if not fs.exists(hadoop_path):
        return []
    return [status.getPath().getName() for status in fs.listStatus(hadoop_path)]


def list_files(spark: SparkSession, directory: str) -> list[str]:
    """Recursively list the full paths of the files in a directory (empty if it does not exist)."""
    fs, hadoop_path = _get_fs_and_path(spark, directory)
    files = []
    for status in fs.listStatus(hadoop_path) if fs.exists(hadoop_path) else []:
        child_path = status.getPath().toString()
        files += list_files(spark, child_path) if status.isDirectory() else [child_path]
    return files


def ends_with(spark: SparkSession, path: str, suffix: bytes) -> bool:
    """Return whether the file ends with ``suffix`` and has at least one byte before it."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    offset = fs.getFileStatus(hadoop_path).getLen() - len(suffix)
    if offset <= 0:
        return False
    with closing(fs.open(hadoop_path)) as stream:
        try:
            stream.seek(offset)
            return bytes(stream.readAllBytes()) == suffix
        except Py4JJavaError as error:
            # The last bytes of a truncated file may fail checksum verification.
            if error.java_exception.getClass().getSimpleName() != "ChecksumException":
                raise
            return False


def overwrite_file(spark: SparkSession, source: str, target: str) -> None:
    """Copy ``source`` over ``target``, writing a checksum file only if the target already had one."""
    fs, target_path = _get_fs_and_path(spark, target)
    is_checksum_fs = is_instance_of(
        spark.sparkContext._gateway, fs, "org.apache.hadoop.fs.ChecksumFileSystem"
    )
    if is_checksum_fs and not fs.exists(fs.getChecksumFile(target_path)):
        fs = fs.getRawFileSystem()
    file_util = getattr(spark._jvm, "org.apache.hadoop.fs.FileUtil")
    file_util.copy(
        *_get_fs_and_path(spark, source),
        fs,
        target_path,
        False,
        spark._jsc.hadoopConfiguration(),
    )


@contextmanager
def draft_folder(spark: SparkSession) -> Iterator[str]:
    """Yield a temporary shared directory and delete it on exit, so no copy of its data is left behind."""
    temp_dir = new_scratch_path(spark, "drafts")
    fs, hadoop_path = _get_fs_and_path(spark, temp_dir)
    fs.mkdirs(hadoop_path)
    try:
        yield temp_dir
    finally:
        fs.delete(hadoop_path, True)


def read_text(spark: SparkSession, path: str) -> str:
    fs, hadoop_path = _get_fs_and_path(spark, path)
    with closing(fs.open(hadoop_path)) as stream:
        return bytes(stream.readAllBytes()).decode()


def write_text(spark: SparkSession, path: str, text: str) -> None:
    """Write text to a file, overwriting it if it exists."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    with closing(fs.create(hadoop_path, True)) as stream:
        stream.write(text.encode())


def create_text(spark: SparkSession, path: str, text: str) -> None:
    """Create a text file atomically. An existing file is never overwritten."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    temp_path = hadoop_path.suffix(f".{uuid.uuid4().hex}.draft")
    with closing(fs.create(temp_path, False)) as stream:
        stream.write(text.encode())
    if fs.exists(hadoop_path) or not fs.rename(temp_path, hadoop_path):
        raise FileExistsError(f"{path} was written by another job")


class Document:
    """A JSON document stored as one numbered file per version in a directory; the highest version is current."""

    def __init__(self, spark: SparkSession, folder: str):
        self._spark = spark
        self._folder = folder
        self._known_version = 0

    def version(self) -> int:
        """Return the current version, or 0 if the document was never saved.

        Versions are contiguous, so an exponential search finds the latest without listing the directory.
        """
        fs, hadoop_path = _get_fs_and_path(self._spark, self._folder)

        def is_missing(version: int) -> bool:
            return not fs.exists(hadoop_path.suffix(f"/{version:08d}.json"))

        last_found, step = self._known_version, 1
        while not is_missing(last_found + step):
            last_found, step = last_found + step, 2 * step
        self._known_version = last_found + bisect_left(
            range(last_found + 1, last_found + step), True, key=is_missing
        )
        return self._known_version

    def path(self, version: int | None = None) -> str:
        version = self.version() if version is None else version
        if version == 0:
            raise FileNotFoundError(f"nothing has been saved in {self._folder}")
        return f"{self._folder}/{version:08d}.json"

    def load(self, version: int | None = None) -> Any:
        return json.loads(read_text(self._spark, self.path(version)))

    def save(self, content: Any, after: int | None = None) -> None:
        """Save the next version. If ``after`` is given, fail if another writer has saved since that version."""
        next_version = (self.version() if after is None else after) + 1
        create_text(
            self._spark, self.path(next_version), json.dumps(content, indent=2) + "\n"
        )
