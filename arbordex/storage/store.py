"""A folder of Parquet tables that are updated atomically through numbered commits.

    LOCATION/commit-00000001/report.whole/    overwrites the table `report`
    LOCATION/commit-00000002/alerts.added/    appends to the table `alerts`

A commit is staged under `_pending` and published with a single folder rename, so a failed job
never leaves a partial commit. Published data is never modified or deleted, so readers of an
earlier commit are unaffected. A store supports only one writer at a time.
"""

import logging
from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from arbordex.storage import filesystem
from arbordex.storage.workspace import new_location

log = logging.getLogger(__name__)

_COMMIT_PREFIX = "commit-"
_OVERWRITE = "whole"
_APPEND = "added"


@dataclass(frozen=True)
class Commit:
    """The staged writes of an in-progress commit."""

    number: int
    folder: str

    def replace(
        self, table: str, df: DataFrame, partition_by: str | None = None
    ) -> None:
        """Overwrite `table` with `df`."""
        path = filesystem.join_path(self.folder, f"{table}.{_OVERWRITE}")
        df.write.parquet(path, partitionBy=partition_by)

    def append(self, table: str, df: DataFrame) -> None:
        """Append `df` to `table`."""
        df.write.parquet(filesystem.join_path(self.folder, f"{table}.{_APPEND}"))


@dataclass(frozen=True)
class Store:
    """A set of versioned tables under one location."""

    spark: SparkSession
    location: str

    @classmethod
    def new(cls, spark: SparkSession, label: str) -> "Store":
        """Create an empty store in the session's shared folder."""
        return cls(spark, new_location(spark, label))

    @classmethod
    def at(cls, spark: SparkSession, location: str | None, label: str) -> "Store":
        """Open the store at `location`, or create a new one if no location is given."""
        return cls(spark, location) if location else cls.new(spark, label)

    def last_commit(self) -> int:
        """Return the latest commit number, or -1 if the store is empty."""
        commits = self._find(f"{_COMMIT_PREFIX}*")
        return int(commits[-1].rpartition(_COMMIT_PREFIX)[2]) if commits else -1

    def is_empty(self) -> bool:
        """Return whether the store has no commits."""
        return self.last_commit() < 0

    @contextmanager
    def commit(self, commit_no: int | None = None) -> Iterator[Commit]:
        """Stage changes and publish them if the context exits without an error."""
        next_commit_no = self.last_commit() + 1
        if commit_no is None:
            commit_no = next_commit_no
        elif commit_no < next_commit_no:
            raise FileExistsError(f"{self.location} is already past commit {commit_no}")
        staging_root = filesystem.join_path(self.location, "_pending")
        commit_path = filesystem.join_path(
            self.location, f"{_COMMIT_PREFIX}{commit_no:08d}"
        )
        with filesystem.temporary_folder(self.spark, staging_root) as staging_path:
            yield Commit(commit_no, staging_path)
            filesystem.rename(self.spark, staging_path, commit_path)
        log.info("published %s", commit_path)

    def publish(self, table: str, df: DataFrame) -> DataFrame:
        """Overwrite `table` in its own commit and return the committed data."""
        with self.commit() as commit:
            commit.replace(table, df)
        return self.read(table, df.schema.toNullable().toDDL())

    def parts(self, table: str) -> list[str]:
        """List the current folders of `table`: its latest overwrite and all subsequent appends.

        The search starts with the latest block of 100 commit numbers and widens until it finds an
        overwrite, which avoids listing the older commits of a long-running stream.
        """
        part_pattern = f"{filesystem.escape_glob(table)}.{{{_OVERWRITE},{_APPEND}}}"
        leading_digits = f"{max(self.last_commit(), 0):08d}"[:-2]
        while True:
            parts = self._find(f"{_COMMIT_PREFIX}{leading_digits}*/{part_pattern}")
            overwrite_indices = [
                i for i, part in enumerate(parts) if part.endswith(_OVERWRITE)
            ]
            if overwrite_indices or not leading_digits.strip("0"):
                return parts[max(overwrite_indices, default=0) :]
            leading_digits = leading_digits[:-1]

    def read(self, table: str, schema: str | None = None) -> DataFrame:
        """Read the committed rows of `table`. Given a schema, a missing table reads as empty."""
        parts = [filesystem.escape_glob(part) for part in self.parts(table)]
        if not parts and schema is None:
            raise FileNotFoundError(f"{self.location} holds no table {table!r}")
        reader = self.spark.read if schema is None else self.spark.read.schema(schema)
        return reader.parquet(*parts)

    def _find(self, pattern: str) -> list[str]:
        location = filesystem.escape_glob(self.location)
        return filesystem.glob(self.spark, filesystem.join_path(location, pattern))
