"""Small-file and folder utilities that use Hadoop's FileSystem API to support any Spark path."""

from __future__ import annotations

import re
import uuid
from collections.abc import Collection, Iterable
from concurrent.futures import ThreadPoolExecutor
from contextlib import closing
from dataclasses import dataclass
from functools import cached_property
from pathlib import PurePosixPath

from pyspark.sql import SparkSession

# The placeholder Spark uses in partition directory names for a null or empty value.
NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"

_UNIQUE_SUFFIX_LENGTH = 16

_MAX_CONCURRENT_FILES = 16
_BYTES_PER_READ = 4096


def unique_name(prefix: str = "") -> str:
    """Generate a folder, view or database name that is unique across runs."""
    return f"{prefix}{uuid.uuid4().hex[:_UNIQUE_SUFFIX_LENGTH]}"


def read_first_lines(spark: SparkSession, paths: Iterable[str]) -> list[bytes]:
    """Read only the first line of each file, including its trailing LF if present.

    Compressed files are decompressed the same way as in Spark's built-in readers.
    """
    hadoop_conf = spark._jsparkSession.sessionState().newHadoopConf()
    hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
    codec_streams = getattr(
        spark._jvm, "org.apache.spark.sql.execution.datasources.CodecStreams"
    )

    def read_first_line(path: str) -> bytes:
        line = bytearray()
        with closing(
            codec_streams.createInputStream(hadoop_conf, hadoop_path(path))
        ) as stream:
            while not line.endswith(b"\n") and (
                chunk := stream.readNBytes(_BYTES_PER_READ)
            ):
                text, line_feed, _ = chunk.partition(b"\n")
                line += text + line_feed
        return bytes(line)

    with ThreadPoolExecutor(_MAX_CONCURRENT_FILES) as pool:
        return list(pool.map(read_first_line, paths))


class Folder:
    """A folder on shared storage. Does not support deletion; see `ManagedFolder`."""

    def __init__(self, spark: SparkSession, path: str):
        self._spark = spark
        self.path = path.rstrip("/")

    @property
    def qualified_path(self) -> str:
        """The absolute path, including the file system scheme."""
        return self._file_system.makeQualified(self._child("")).toString()

    @property
    def is_mounted(self) -> bool:
        """Whether the folder is on a locally mounted file system, not HDFS or an object store."""
        return self.qualified_path.startswith("file:")

    def has(self, name: str) -> bool:
        return self._file_system.exists(self._child(name))

    def names(self, subpath: str = "") -> list[str]:
        """List the entry names directly under the folder or `subpath`; empty if it is missing."""
        if not self.has(subpath):
            return []
        entries = self._file_system.listStatus(self._child(subpath))
        return sorted(entry.getPath().getName() for entry in entries)

    def read_text(self, name: str) -> str:
        stream = self._file_system.open(self._child(name))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def publish_text(self, name: str, text: str) -> None:
        self.publish_bytes(name, text.encode())

    def publish_bytes(self, name: str, content: bytes) -> None:
        """Create a file atomically. Raise `FileExistsError` if it already exists."""
        temp_path = self._child(unique_name(".draft-"))
        stream = self._file_system.create(temp_path, False)
        try:
            stream.write(content)
        finally:
            stream.close()
        if self.has(name) or not self._file_system.rename(temp_path, self._child(name)):
            self._file_system.delete(temp_path, False)
            raise FileExistsError(f"{self.path}/{name}")

    @cached_property
    def _hadoop_path(self):
        return getattr(self._spark._jvm, "org.apache.hadoop.fs.Path")

    @cached_property
    def _file_system(self):
        hadoop_conf = self._spark._jsparkSession.sessionState().newHadoopConf()
        return self._child("").getFileSystem(hadoop_conf)

    def _child(self, name: str):
        return self._hadoop_path(f"{self.path}/{name}")


class ManagedFolder(Folder):
    """A new folder under `parent`, uniquely named so that it only contains this run's data.

    This is the only kind of folder that the library deletes.
    """

    def __init__(self, spark: SparkSession, parent: str, prefix: str):
        self.name = unique_name(prefix)
        super().__init__(spark, f"{parent.rstrip('/')}/{self.name}")
        _MANAGED_FOLDERS[self.name] = self

    def remove(self, subpath: str = "") -> None:
        """Recursively delete the folder, or only `subpath` within it."""
        if ".." in subpath.split("/"):
            raise ValueError(f"{subpath!r} leads out of {self.path}")
        self._file_system.delete(self._child(subpath), True)
        if not subpath:
            _MANAGED_FOLDERS.pop(self.name, None)

    def remove_at_exit(self) -> None:
        """Mark the folder for deletion when the application exits. It must already exist."""
        self._file_system.deleteOnExit(self._child(""))


_MANAGED_FOLDERS: dict[str, ManagedFolder] = {}


@dataclass(frozen=True)
class CleanupResult:
    """Obsolete folders, split into those deleted and those left for their owner to delete."""

    removed: list[str]
    left_to_remove: list[str]


def clean_up_folders(parent: Folder, paths: Iterable[str]) -> CleanupResult:
    """Delete the `paths` under `parent` that belong to a folder created by this run."""
    result = CleanupResult([], [])
    for path in sorted(paths):
        name, _, subpath = path.partition("/")
        managed_folder = _MANAGED_FOLDERS.get(name)
        if (
            managed_folder
            and managed_folder.qualified_path == f"{parent.qualified_path}/{name}"
        ):
            managed_folder.remove(subpath)
            result.removed.append(f"{parent.path}/{path}")
        else:
            result.left_to_remove.append(f"{parent.path}/{path}")
    return result


def find_unreferenced_folders(
    parent: Folder, prefix: str, referenced: Collection[str]
) -> list[str]:
    """Return the paths of data folders and partitions under `parent` that are not `referenced`.

    Only folders that match the `ManagedFolder` naming pattern for `prefix` are considered.
    """
    ancestors = {
        str(ancestor) for path in referenced for ancestor in PurePosixPath(path).parents
    }
    pattern = re.compile(f"{re.escape(prefix)}[0-9a-f]{{{_UNIQUE_SUFFIX_LENGTH}}}")
    pending = list(filter(pattern.fullmatch, parent.names()))
    unreferenced = []
    while pending:
        path = pending.pop()
        if path in ancestors:
            pending += [f"{path}/{name}" for name in parent.names(path) if "=" in name]
        elif path not in referenced:
            unreferenced.append(path)
    return sorted(unreferenced)
