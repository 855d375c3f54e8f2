"""Versions of one table, of which a run takes back those that it superseded itself."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from typing import NamedTuple, TypeVar

from pyspark.sql import DataFrame, SparkSession

from demandmart.sources.storage import COMMITS, _hadoop_path, commit_version, committed_versions, new_version_name, write_buckets, write_version

Written = TypeVar("Written")


class Removed(NamedTuple):
    files: int
    bytes: int


class VersionedTable:
    """Adds versions of a table under ``root`` and remembers which ones it wrote.

    Only those can expire: versions of other runs and any other file under ``root`` stay, whoever
    made them.  The newest versions stay too, so that running readers can finish.
    """

    def __init__(self, spark: SparkSession, root: str, keep: int = 2):
        self.spark, self.root, self.keep = spark, root, keep
        self.written: list[str] = []

    def add(self, df: DataFrame) -> str:
        """Write ``df`` as the next version and let readers see it; returns its path."""
        return self._add(lambda version: write_version(df, self.root, version))

    def add_buckets(self, df: DataFrame, buckets: int, keys: Sequence[str]) -> DataFrame:
        """Like :meth:`add`, with the files bucketed by ``keys``; returns the stored rows."""
        return self._add(lambda version: write_buckets(df, f"{self.root}/{version}", buckets, keys))

    def _add(self, write: Callable[[str], Written]) -> Written:
        version = new_version_name()
        self.written.append(version)
        written = write(version)
        commit_version(self.spark, self.root, version)
        return written

    def readable(self) -> set[str]:
        return set(committed_versions(self.spark, self.root))

    def expire(self) -> Removed:
        """Remove superseded versions.  Each first loses its marker, so new readers don't find it, then
        its files; what a stop leaves is removed when called again."""
        files = size = 0
        for version in self.written[:-self.keep]:
            fs, marker = _hadoop_path(self.spark, f"{self.root}/{COMMITS}/{version}")
            fs.delete(marker, False)
            _, folder = _hadoop_path(self.spark, f"{self.root}/{version}")
            if not fs.exists(folder):
                continue
            for status in fs.listStatus(folder):
                name = status.getPath().getName()
                if name.startswith("part-") or name == "_SUCCESS":      # what Spark's writer made
                    files, size = files + name.startswith("part-"), size + status.getLen()
                    fs.delete(status.getPath(), False)
            if not len(fs.listStatus(folder)):
                fs.delete(folder, False)
        return Removed(files, size)
