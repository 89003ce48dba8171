"""Versioned, all-or-nothing table snapshots on any Hadoop-compatible file system.

Each commit writes a whole table into a new attempt folder under ``v=<n>``.
Spark's output committer moves task files into place and writes ``_SUCCESS``
only when the whole job succeeded, so an attempt without that marker is an
aborted write: readers skip it, nothing is ever deleted or overwritten, and a
failed write leaves the previous snapshot current. Retrying a version (a rerun
after a failure, or a replayed streaming batch) adds a newer attempt to the
same version, and readers take the newest completed attempt.
"""

from __future__ import annotations

import time
import uuid

from pyspark.sql import DataFrame, SparkSession

from staffgate.runtime import list_dirs, path_exists, write_text

_PREFIX = "v="
_ATTEMPT = "attempt-"


def new_attempt() -> str:
    """A folder name that sorts after every earlier attempt."""
    return f"{_ATTEMPT}{time.time_ns():020d}-{uuid.uuid4().hex[:8]}"


class SnapshotStore:
    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    def _path(self, version: int) -> str:
        return f"{self.root}/{_PREFIX}{version:06d}"

    def _committed(self, version: int) -> str | None:
        """Path of the newest completed attempt of ``version``."""
        folder = self._path(version)
        done = [
            name for name in list_dirs(self.spark, folder)
            if name.startswith(_ATTEMPT) and path_exists(self.spark, f"{folder}/{name}/_SUCCESS")
        ]
        return f"{folder}/{max(done)}" if done else None

    def versions(self) -> list[int]:
        """Committed versions, oldest first."""
        out = []
        for name in list_dirs(self.spark, self.root):
            if name.startswith(_PREFIX) and name[len(_PREFIX):].isdigit():
                version = int(name[len(_PREFIX):])
                if self._committed(version) is not None:
                    out.append(version)
        return sorted(out)

    def current_version(self) -> int | None:
        versions = self.versions()
        return versions[-1] if versions else None

    def commit(self, df: DataFrame, version: int | None = None) -> int:
        """Write ``df`` as ``version`` (default: the next one) and return its number.

        Committing an explicit version again adds a newer attempt that readers prefer,
        which makes a retried streaming micro-batch idempotent when versions follow batch ids.
        """
        version = self._next_version() if version is None else version
        df.write.parquet(f"{self._path(version)}/{new_attempt()}")
        return version

    def commit_tables(self, tables: dict[str, DataFrame]) -> int:
        """Write several tables as the next version; its marker comes last, so readers see all of them or none."""
        version = self._next_version()
        attempt = f"{self._path(version)}/{new_attempt()}"
        for name, df in tables.items():
            df.write.parquet(f"{attempt}/{name}")
        write_text(self.spark, f"{attempt}/_SUCCESS", "")
        return version

    def _next_version(self) -> int:
        return (self.current_version() or 0) + 1

    def latest_at_most(self, version: int) -> int | None:
        """The newest committed version not above ``version``."""
        older = [v for v in self.versions() if v <= version]
        return older[-1] if older else None

    def read(self, version: int | None = None, table: str | None = None) -> DataFrame:
        """The table of a version (default: the newest), by name if the version holds several."""
        version = self.current_version() if version is None else version
        path = None if version is None else self._committed(version)
        if path is None:
            raise FileNotFoundError(f"no committed snapshot under {self.root}")
        return self.spark.read.parquet(f"{path}/{table}" if table else path)
