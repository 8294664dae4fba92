"""A result table kept as numbered, immutable versions under one folder.

Each version is a folder ``v=<number>-<token>`` holding one Parquet sub-folder per
part. A version counts once its ``_COMMITTED`` marker exists; the marker is created
only after every part's write job has committed, so a run stopped part-way leaves an
uncommitted folder that readers ignore and the next run simply writes a new one.
Nothing is overwritten, which keeps every step safe to repeat after a failure. A job that
writes many versions can have its own older ones removed (``keep``); versions of other
runs always stay.
"""

from __future__ import annotations

import re
import uuid
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

_VERSION = re.compile(r"^v=(\d+)-([0-9a-f]+)$")
COMMIT_MARKER = "_COMMITTED"


@dataclass(frozen=True)
class Version:
    number: int
    path: str


class VersionedTable:
    """Numbered versions of a table made of named Parquet parts.

    With ``keep``, only the last so many of the versions written through this object stay;
    it has to leave readers of an older version the time to finish.
    """

    def __init__(self, spark: SparkSession, location: str, parts: tuple[str, ...] = ("data",), keep: int | None = None):
        self.spark = spark
        self.location = location.rstrip("/")
        self.parts = parts
        self.keep = keep
        self._written: list[Version] = []

    def _fs(self):
        jvm = self.spark.sparkContext._jvm
        path = jvm.org.apache.hadoop.fs.Path(self.location)
        return jvm, path.getFileSystem(self.spark.sparkContext._jsc.hadoopConfiguration())

    def committed(self) -> list[Version]:
        """Committed versions, oldest first."""
        jvm, fs = self._fs()
        root = jvm.org.apache.hadoop.fs.Path(self.location)
        if not fs.exists(root):
            return []
        found = []
        for status in fs.listStatus(root):
            name = status.getPath().getName()
            m = _VERSION.match(name)
            if not m or not status.isDirectory():
                continue
            folder = f"{self.location}/{name}"
            if fs.exists(jvm.org.apache.hadoop.fs.Path(f"{folder}/{COMMIT_MARKER}")):
                found.append(Version(int(m.group(1)), folder))
        return sorted(found, key=lambda v: v.number)

    def latest(self) -> Version | None:
        """The committed version with the highest number, if any."""
        versions = self.committed()
        return versions[-1] if versions else None

    def read(self, version: Version, part: str | None = None) -> DataFrame:
        """One part of a committed version."""
        return self.spark.read.parquet(f"{version.path}/{part or self.parts[0]}")

    def write(self, number: int, frames: dict[str, DataFrame]) -> Version:
        """Writes a new version numbered ``number``; it counts once all parts are written."""
        if set(frames) != set(self.parts):
            raise ValueError(f"a version needs exactly the parts {self.parts}")
        folder = f"{self.location}/v={number:012d}-{uuid.uuid4().hex}"
        for part in self.parts:
            frames[part].write.mode("errorifexists").parquet(f"{folder}/{part}")
        jvm, fs = self._fs()
        fs.create(jvm.org.apache.hadoop.fs.Path(f"{folder}/{COMMIT_MARKER}"), False).close()
        version = Version(number, folder)
        self._written.append(version)
        while self.keep and len(self._written) > self.keep:
            self.remove(self._written[0])
        return version

    def remove(self, version: Version) -> None:
        """Deletes a version that was written through this object; others stay."""
        if version in self._written:
            self._written.remove(version)
            jvm, fs = self._fs()
            fs.delete(jvm.org.apache.hadoop.fs.Path(version.path), True)

    def has(self, version: Version, part: str) -> bool:
        """Whether a committed version holds the part."""
        jvm, fs = self._fs()
        return fs.exists(jvm.org.apache.hadoop.fs.Path(f"{version.path}/{part}"))
