"""Durable job output, stored as numbered directories of Parquet tables that are committed atomically.

Commits are immutable. An interrupted run leaves only a hidden staging directory, and newer commits
supersede older ones without modifying them, so readers always see a consistent state.
"""

from __future__ import annotations

from collections.abc import Callable
from contextlib import AbstractContextManager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from pageloom import storage


class CommitLog:
    """A single-writer commit log stored as `<root>/commit-<number>/<table>`, numbered consecutively from 0 or 1."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")
        self._last_seen = 0

    def __contains__(self, number: int) -> bool:
        return storage.exists(self.spark, self.folder(number))

    def folder(self, number: int) -> str:
        return f"{self.root}/commit-{number:09d}"

    def numbers(self, table: str | None = None) -> list[int]:
        """Return commit numbers in ascending order, optionally limited to commits containing `table`."""
        paths = storage.glob_paths(
            self.spark, self.root, f"commit-*/{table}" if table else "commit-*"
        )
        return [int(path.rpartition("/commit-")[2].partition("/")[0]) for path in paths]

    def holds(self, number: int, table: str) -> bool:
        return storage.exists(self.spark, f"{self.folder(number)}/{table}")

    def latest(self, table: str) -> list[int]:
        """Return `[number]` for the latest commit containing `table`, or `[]`. Older commits are not scanned."""
        return next(
            (
                [number]
                for number in reversed(range(self.next_number()))
                if self.holds(number, table)
            ),
            [],
        )

    def next_number(self) -> int:
        """Return the next commit number.

        Uses exponential search from the last seen commit to avoid listing the full history.
        """
        stride = 1
        while stride:
            if self._last_seen + stride in self:
                self._last_seen, stride = self._last_seen + stride, 2 * stride
            else:
                stride //= 2
        return self._last_seen + 1

    def commit(self, number: int | None = None) -> AbstractContextManager[str]:
        """Return a context manager that yields a staging directory and atomically publishes its tables on success."""
        return storage.staged(
            self.spark, self.folder(self.next_number() if number is None else number)
        )

    def read(
        self,
        table: str,
        schema: StructType | str,
        commit_numbers: list[int] | None = None,
        file_format: str = "parquet",
        **options: str,
    ) -> DataFrame:
        """Read the rows added to `table` by the given commits (all commits by default)."""
        commit_numbers = (
            self.numbers(table) if commit_numbers is None else commit_numbers
        )
        if not commit_numbers:
            return self.spark.createDataFrame([], schema).limit(0)
        paths = [f"{self.folder(number)}/{table}" for number in commit_numbers]
        return self.spark.read.load(paths, file_format, schema, **options)

    def read_latest(self, table: str, schema: StructType | str) -> DataFrame:
        """Read `table` from the latest commit that contains it."""
        return self.read(table, schema, self.latest(table))


class MergeOnReadTable:
    """A keyed table that supports updates without a full rewrite.

    Each update writes only its changes. Reads combine them with earlier rows using `merge`, an
    aggregation that preserves the input schema. Every `compact_every` updates, the table is compacted
    into a snapshot to bound read cost.
    """

    def __init__(
        self,
        log: CommitLog,
        schema: StructType | str,
        merge: Callable[[DataFrame], DataFrame],
        compact_every: int = 32,
    ):
        self.log = log
        self.schema = schema
        self.merge = merge
        self.compact_every = compact_every

    def stage(self, changes_df: DataFrame, staging_dir: str) -> None:
        """Write `changes_df` to an open commit, compacting when due. Must be called for every commit in the log."""
        if len(self._live_commits()[1]) + 1 < self.compact_every:
            changes_df.write.parquet(f"{staging_dir}/changes")
        else:
            self.merge(self.unmerged().unionByName(changes_df)).write.parquet(
                f"{staging_dir}/snapshot"
            )

    def unmerged(self) -> DataFrame:
        """Return the union of the latest snapshot and subsequent changes, which may contain duplicate keys."""
        snapshot_commits, change_commits = self._live_commits()
        df = self.log.read("changes", self.schema, change_commits)
        return (
            df.unionByName(self.log.read("snapshot", self.schema, snapshot_commits))
            if snapshot_commits
            else df
        )

    def read(self) -> DataFrame:
        return self.merge(self.unmerged())

    def _live_commits(self) -> tuple[list[int], list[int]]:
        snapshot_commits = self.log.latest("snapshot")
        later_commits = range(
            max(snapshot_commits, default=-1) + 1, self.log.next_number()
        )
        return snapshot_commits, [
            number for number in later_commits if number > 0 or number in self.log
        ]
