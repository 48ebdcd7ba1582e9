"""Manage small metadata files alongside the data, on any file system that Spark is configured to access."""

from __future__ import annotations

import hashlib
import json
import re
import uuid
from urllib.parse import unquote

from pyspark.sql import DataFrameReader, SparkSession

from keepstep.errors import ConcurrentWrite


def escape_glob(path: str) -> str:
    """Escape glob characters in a literal path, since Spark readers treat every path as a glob pattern."""
    return re.sub(r"([\\\[\]{}*?])", r"\\\1", path)


def snapshot_reader(spark: SparkSession) -> DataFrameReader:
    """Return a reader for a directory that receives new files over time.

    Within a query, Spark treats two scans of the same directory as identical, even if their file listings were
    taken at different times. A unique option value prevents it from reusing one scan for the other.
    """
    return spark.read.option("keepstep.listing", uuid.uuid4().hex)


def safe_folder_name(name: str) -> str:
    """Hash an arbitrary table or database name into a directory name that is valid on any file system."""
    return hashlib.sha256(name.encode()).hexdigest()[:32]


def normal_uri(uri: str) -> str:
    """Normalise a URI so that `file:///a` and `file:/a` compare equal."""
    return uri.replace(":///", ":/", 1)


class Folder:
    """A directory on HDFS, an object store or a mounted disk. Spark reports files by `uri` and reads them by `path`."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self._jvm = spark._jvm
        self._to_path = getattr(self._jvm, "org.apache.hadoop.fs.Path")
        hadoop_path = self._to_path(str(path))
        self._system = hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration())
        self.uri: str = normal_uri(
            self._system.makeQualified(hadoop_path).toUri().toString()
        )
        self.path = unquote(self.uri)

    def _child(self, name: str):
        return self._to_path(f"{self.path}/{name}")

    def exists(self, name: str = "") -> bool:
        return self._system.exists(self._child(name))

    def _matches(self, pattern: str):
        return (
            self._system.globStatus(
                self._to_path(f"{escape_glob(self.path)}/{pattern}")
            )
            or []
        )

    def glob(self, pattern: str) -> list[str]:
        """Return the URIs under this directory that match a glob pattern, sorted by name."""
        return [
            normal_uri(status.getPath().toUri().toString())
            for status in self._matches(pattern)
        ]

    def last_name(self, pattern: str) -> str | None:
        """Return the last matching filename in sort order, without loading the full listing into Python."""
        matches = self._matches(pattern)
        return matches[len(matches) - 1].getPath().getName() if len(matches) else None

    def read_text(self, name: str) -> str:
        stream = self._system.open(self._child(name))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def create_text(self, name: str, text: str) -> None:
        """Create a text file atomically. An existing file is never overwritten."""
        temp_path = self._child(f".draft-{uuid.uuid4().hex}")
        stream = self._system.create(temp_path, False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        if self.exists(name) or not self._system.rename(temp_path, self._child(name)):
            self._system.delete(temp_path, False)
            raise ConcurrentWrite(f"Another writer created {self.path}/{name} first")

    def remove_own_file(self, name: str) -> None:
        """Delete a file and any parent directories left empty. Use only on files and directories this run created."""
        self._system.delete(self._child(name), False)
        while (name := name.rpartition("/")[0]) and not len(
            self._system.listStatus(self._child(name))
        ):
            self._system.delete(self._child(name), False)


class ManagedFolder(Folder):
    """A directory with a unique random name. These are the only directories that the library deletes recursively."""

    def __init__(self, spark: SparkSession, parent: str, prefix: str) -> None:
        super().__init__(spark, f"{parent}/{prefix}-{uuid.uuid4().hex}")

    def remove(self) -> None:
        self._system.delete(self._to_path(self.path), True)


class Journal:
    """An append-only log of versioned JSON records in a directory. The highest version is current.

    The latest record is cached after the first listing. Later lookups only check that it exists and has no successor,
    so their cost is independent of the number of records. Old records must therefore be expired oldest first.
    """

    def __init__(self, spark: SparkSession, path: str) -> None:
        self._folder = Folder(spark, path)
        self._known: tuple[int, dict | None] = (0, None)

    def latest(self) -> tuple[int, dict | None]:
        """Return the latest `(version, record)`, or `(0, None)` if the journal is empty."""
        entry = version, _ = self._known
        if (
            version
            and not self._folder.exists(_record_filename(version + 1))
            and self._folder.exists(_record_filename(version))
        ):
            return entry
        name = self._folder.last_name("[0-9]*.json")
        entry = (
            (int(name.removesuffix(".json")), json.loads(self._folder.read_text(name)))
            if name
            else (0, None)
        )
        self._known = entry
        return entry

    def add(self, record: dict, after: int) -> None:
        """Append a record as version `after + 1`. Raises `ConcurrentWrite` if that version already exists."""
        payload = json.dumps(record)
        self._folder.create_text(_record_filename(after + 1), payload + "\n")
        self._known = after + 1, json.loads(payload)


def _record_filename(version: int) -> str:
    return f"{version:012d}.json"
