"""Versioned tables on plain Parquet, backed by an append-only commit log.

Each change is written to a new directory and becomes visible only once it is recorded in the log. Nothing
is overwritten or deleted, so a job can fail at any point and readers still see the last committed state.
Assumes a single writer, which accesses O(log n) commits for a history of length n.
"""

import uuid
from bisect import bisect_left
from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass
from posixpath import basename

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from pricegrove.operators.joins import skew_aware_join
from pricegrove.operators.staging import checkpoint_with_stats
from pricegrove.sources.files import create_marker, exists, glob_paths

# Maximum number of keys to push down as an IN predicate; larger key sets are pushed down as a range filter.
_MAX_IN_LIST_VALUES = 1000


@dataclass(frozen=True)
class CommitLog:
    """A directory of commits, versioned from 1, each containing one or more named tables."""

    spark: SparkSession
    path: str

    @contextmanager
    def commit(self, label: str) -> Iterator[str]:
        """Yield the directory for the next commit and publish it if the block exits without an error."""
        version = self.count() + 1
        name = f"{version:010d}-{uuid.uuid4().hex[:8]}-{label}"
        yield f"{self.path}/{name}"
        create_marker(self.spark, self._entry(version, name))

    def has(self, version: int = 1) -> bool:
        """Return whether the given commit version has been published."""
        return exists(self.spark, self._entry(version))

    def count(self) -> int:
        upper_bound = 1
        while self.has(upper_bound):
            upper_bound *= 2
        return (
            bisect_left(
                range(upper_bound),
                True,
                upper_bound // 2 + 1,
                key=lambda version: not self.has(version),
            )
            - 1
        )

    def newest(self) -> str | None:
        """Return the directory of the latest published commit, or None if the log is empty."""
        return self._folder(self.count()) if self.has() else None

    def commits(self) -> list[str]:
        """Return the directories of all published commits, oldest first."""
        return [
            f"{self.path}/{basename(entry)}"
            for entry in glob_paths(self.spark, f"{self.path}/_log/*/*")
        ]

    def latest(self, table: str, schema: StructType | str) -> DataFrame:
        """Read the latest snapshot of a table that every commit writes in full."""
        return self._read([f"{self.newest()}/{table}"] if self.has() else [], schema)

    def accumulated(self, table: str, schema: StructType | str) -> DataFrame:
        """Read an append-only table across all commits."""
        return self._read(
            [f"{commit_dir}/{table}" for commit_dir in self.commits()], schema
        )

    def latest_partitions(
        self, table: str, schema: StructType | str, partitions: set[str] | None = None
    ) -> DataFrame:
        """Read the latest version of each partition of a table, optionally limited to the given partition values."""
        latest_paths = {}
        for commit_dir in self.commits():
            latest_paths |= {
                path.rpartition("=")[2]: path
                for path in glob_paths(self.spark, f"{commit_dir}/{table}/*=*")
            }
        return self._read(
            [
                path
                for value, path in latest_paths.items()
                if partitions is None or value in partitions
            ],
            schema,
        )

    def compacting(
        self, table: str, rows: DataFrame, sort_columns: Sequence[str]
    ) -> DataFrame:
        """Return the sorted run that the next commit must write to append ``rows`` to a table read by ``search``.

        Uses LSM-style compaction: every second commit merges in the rows of the previous commit, every fourth those
        of the previous three, and so on. The table therefore has one sorted run per set bit in the commit count.
        """
        count = self.count()
        paths_to_merge = [
            f"{self._folder(version)}/{table}"
            for version in _get_run_commits(count)
            if version not in _get_run_commits(count + 1)
        ]
        if not paths_to_merge:
            return rows.sortWithinPartitions(*sort_columns)
        return rows.union(self._read(paths_to_merge, rows.schema)).orderBy(
            *sort_columns
        )

    def search(
        self, table: str, schema: StructType | str, rows: DataFrame, column: str
    ) -> DataFrame:
        """Look up the records whose ``column`` value appears in ``rows``, in a compacted table sorted by that column."""
        lookup_keys = checkpoint_with_stats(rows.select(column).distinct())
        stored_df = self._read(
            [
                f"{self._folder(version)}/{table}"
                for version in _get_run_commits(self.count())
            ],
            schema,
        )
        if lookup_keys.rows <= _MAX_IN_LIST_VALUES:
            return stored_df.where(
                F.col(column).isin([value for (value,) in lookup_keys.frame.collect()])
            )
        in_range_df = stored_df.where(
            F.col(column).between(
                *lookup_keys.frame.agg(F.min(column), F.max(column)).first()
            )
        )
        return skew_aware_join(in_range_df, lookup_keys, [column], "inner")

    def _entry(self, version: int, name: str = "*") -> str:
        return f"{self.path}/_log/{version:010d}/{name}"

    def _folder(self, version: int) -> str:
        return (
            f"{self.path}/{basename(glob_paths(self.spark, self._entry(version))[0])}"
        )

    def _read(self, paths: list[str], schema: StructType | str) -> DataFrame:
        return self.spark.read.schema(schema).parquet(*paths)


def _get_run_commits(count: int) -> list[int]:
    """Return the commit versions that hold a compacted table's sorted runs after ``count`` commits."""
    return [
        count >> bit << bit for bit in range(count.bit_length()) if count >> bit & 1
    ]
