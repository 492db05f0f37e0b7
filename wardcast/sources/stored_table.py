"""Parquet tables with atomic commits.

Each write goes to a new numbered subdirectory and is committed by a marker file written after the data.
Nothing is overwritten or deleted, so readers always see a consistent table and failed writes can be retried.
Concurrent writers are not supported. Keyed tables are sorted by key and written in small pages, so that
point lookups can use Parquet statistics instead of a full scan.
"""

import json
import uuid
from collections.abc import Callable, Sequence
from itertools import takewhile
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, regexp_extract
from pyspark.sql.types import StructType

from wardcast.functions.rows import quoted
from wardcast.operators.joins import skew_aware_left_join, build_key_range_filter
from wardcast.operators.relational import estimate_size_bytes, union_all
from wardcast.sources import folders

_MARKER = "_COMMITTED"

# Reads must resolve every merge since the last snapshot, so compact the latest ones once this many accumulate.
MAX_PENDING_MERGES = 16

ROWS_PER_PAGE = 1024


class _Commit(NamedTuple):
    path: str
    number: int
    kind: str
    tag: str
    """The writer's idempotency tag or, for a ``fold`` (compaction), the number of the first commit it replaces."""

    @property
    def is_change(self) -> bool:
        return self.kind in ("merge", "fold")

    def is_tagged(self, tag: str | None) -> bool:
        return self.kind != "fold" and self.tag == tag


class StoredTable:
    """A directory-backed table that supports overwrite, append, and upsert by ``keys``.

    A write with a ``tag``, such as a batch ID, is idempotent: writing the same tag again is a no-op.
    Set ``repeated_keys`` if many rows may share a key, so that reads use a skew-aware join.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        keys: Sequence[str] = (),
        repeated_keys: bool = False,
    ):
        self.spark = spark
        self.path = path
        self.keys = list(keys)
        self.repeated_keys = repeated_keys
        self._own_log: list[_Commit] | None = None

    def exists(self) -> bool:
        return bool(self._commits())

    def has(self, tag: str) -> bool:
        """Return whether a write with this tag has been committed."""
        return any(commit.is_tagged(tag) for commit in self._commits())

    def tags(self) -> list[str]:
        """Return the tags of all committed writes, oldest first."""
        return [
            commit.tag
            for commit in self._commits()
            if commit.tag and commit.kind != "fold"
        ]

    def replace(
        self, rows: DataFrame, tag: str = "", partition_by: Sequence[str] = ()
    ) -> DataFrame:
        """Overwrite the table with ``rows`` and return the stored result."""
        self._commit(rows, "snapshot", tag, partition_by)
        return self.read()

    def ensure(
        self, build_fn: Callable[[], DataFrame], partition_by: Sequence[str] = ()
    ) -> DataFrame:
        """Return the table, building and writing it first if it does not exist."""
        return (
            self.read()
            if self.exists()
            else self.replace(build_fn(), partition_by=partition_by)
        )

    def append(self, rows: DataFrame, tag: str = "") -> None:
        """Append rows to an unkeyed table."""
        if self.keys:
            raise ValueError("a table with keys is changed by merging")
        self._commit(rows, "append", tag)

    def merge(
        self, rows: DataFrame, removed: DataFrame | Column | None = None, tag: str = ""
    ) -> None:
        """Upsert ``rows``, replacing all stored rows with matching keys. Only the delta is written.

        ``removed`` is either a DataFrame of keys whose stored rows are deleted, whether or not ``rows``
        has replacements for them, or a condition that marks which of ``rows`` are tombstones.
        """
        if not self.keys:
            raise ValueError("merging needs a table with keys")
        if (
            sum(commit.is_change for commit in _get_active_commits(self._commits()))
            >= MAX_PENDING_MERGES
        ):
            self._fold()
        changes_df = rows.withColumn(
            "_removed", removed if isinstance(removed, Column) else lit(False)
        )
        if isinstance(removed, DataFrame):
            tombstones_df = removed.select(*self.keys, lit(True).alias("_removed"))
            changes_df = union_all(changes_df, tombstones_df, fill_missing=True)
        self._commit(changes_df, "merge", tag)

    def read(self, before: str | None = None) -> DataFrame:
        """Read the current table, or the version just before the write tagged ``before``."""
        commits = self._commits()
        if not commits:
            raise FileNotFoundError(f"nothing has been stored in {self.path}")
        active_commits = _get_active_commits(
            list(takewhile(lambda commit: not commit.is_tagged(before), commits))
        )
        if not active_commits:
            return self._scan(commits[:1]).drop("_removed").limit(0)

        merge_commits = [commit for commit in active_commits if commit.is_change]
        base_dfs = [
            self._scan(commits_of_kind)
            for kind in ("snapshot", "append")
            if (
                commits_of_kind := [
                    commit for commit in active_commits if commit.kind == kind
                ]
            )
        ]
        return (
            self._apply_merges(base_dfs, merge_commits)
            if merge_commits
            else union_all(*base_dfs)
        )

    def look_up(self, keys: DataFrame, before: str | None = None) -> DataFrame:
        """Return rows whose first key column, which must be an integer, matches the same column in ``keys``."""
        lookup_keys_df = keys.select(self.keys[0])
        return (
            self.read(before)
            .filter(build_key_range_filter(lookup_keys_df))
            .join(lookup_keys_df, self.keys[0], "left_semi")
        )

    def written(self, tag: str) -> DataFrame:
        """Return the rows written under this tag, excluding tombstones."""
        df = self._scan([commit for commit in self._commits() if commit.is_tagged(tag)])
        return (
            df.filter(~col("_removed")).drop("_removed")
            if "_removed" in df.columns
            else df
        )

    def superseded_folders(self) -> list[str]:
        """List the commit directories that the current version no longer references, for cleanup."""
        commits = self._commits()
        active_commits = set(_get_active_commits(commits))
        return [commit.path for commit in commits if commit not in active_commits]

    def _fold(self) -> None:
        """Compact the latest commits, starting at the first that is no larger than all later ones combined.

        This bounds write amplification: a row is rewritten about once each time the table doubles in size,
        and a small change never rewrites a large table.
        """
        active_commits = _get_active_commits(self._commits())
        sizes = [estimate_size_bytes(self._scan([commit])) for commit in active_commits]
        start_index = next(
            (i for i, size in enumerate(sizes) if size <= sum(sizes[i + 1 :])),
            len(sizes) - 2,
        )
        if start_index and all(
            commit.is_change for commit in active_commits[start_index:]
        ):
            changes_df = self._numbered(active_commits[start_index:])
            self._commit(
                self._in_ranges(self._latest(changes_df, changes_df)),
                "fold",
                str(active_commits[start_index].number),
            )
        else:
            self._commit(self._in_ranges(self.read()), "snapshot", "")

    def _in_ranges(self, rows: DataFrame) -> DataFrame:
        """Range-partition by key so files cover disjoint ranges, unless a hot key could skew one task."""
        return rows if self.repeated_keys else rows.repartitionByRange(*self.keys)

    def _numbered(self, merge_commits: list[_Commit]) -> DataFrame:
        commit_number = regexp_extract(
            "_metadata.file_path", r"/([0-9]+)-[^/]*/[^/]*$", 1
        ).cast("int")
        return self._scan(merge_commits).withColumn("_commit", commit_number)

    def _apply_merges(
        self, base_dfs: list[DataFrame], merge_commits: list[_Commit]
    ) -> DataFrame:
        changes_df = self._numbered(merge_commits)
        combined_df = union_all(
            *base_dfs,
            changes_df.filter(~col("_removed")).drop("_removed"),
            fill_missing=True,
        )
        return (
            self._latest(combined_df, changes_df)
            if len(base_dfs) + len(merge_commits) > 1
            else combined_df.drop("_commit")
        )

    def _latest(self, rows: DataFrame, changes_df: DataFrame) -> DataFrame:
        """Keep only the rows from the latest commit that touched each key."""
        latest_commit_df = changes_df.groupBy(*self.keys).agg(
            F.max("_commit").alias("_last")
        )
        if self.repeated_keys:
            joined_df = skew_aware_left_join(rows, latest_commit_df, self.keys)
        else:
            joined_df = rows.join(latest_commit_df, self.keys, "left")
        return (
            joined_df.filter(col("_commit").eqNullSafe(col("_last")))
            .select(*rows.columns)
            .drop("_commit")
        )

    def _commit(
        self, rows: DataFrame, kind: str, tag: str, partition_by: Sequence[str] = ()
    ) -> None:
        commits = self._commits()
        if tag and any(commit.is_tagged(tag) for commit in commits):
            return
        commit_number = commits[-1].number + 1 if commits else 0
        path = f"{self.path}/{commit_number:010d}-{uuid.uuid4().hex[:8]}-{kind}" + (
            f"-{tag}" if tag else ""
        )
        if self.keys:
            writer = rows.sortWithinPartitions(*self.keys).write.option(
                "parquet.page.row.count.limit", ROWS_PER_PAGE
            )
        else:
            writer = rows.write
        writer.parquet(path, partitionBy=list(partition_by))
        self._own_log = None
        folders.publish_text(self.spark, f"{path}/{_MARKER}", rows.schema.json())
        self._own_log = [*commits, _Commit(path, commit_number, kind, tag)]

    def _commits(self) -> list[_Commit]:
        """Return the commit log. The table's single writer caches it; other instances list the directory."""
        if self._own_log is not None:
            return self._own_log
        commits = []
        for marker_path in folders.glob_paths(
            self.spark, f"{folders.escape_glob(self.path)}/*/{_MARKER}"
        ):
            path = marker_path.removesuffix(f"/{_MARKER}")
            commit_number, _, kind_and_tag = path.rpartition("/")[2].split("-", 2)
            kind, _, tag = kind_and_tag.partition("-")
            commits.append(_Commit(path, int(commit_number), kind, tag))
        return commits

    def _scan(self, commits: list[_Commit]) -> DataFrame:
        schema = StructType.fromJson(
            json.loads(folders.read_text(self.spark, f"{commits[-1].path}/{_MARKER}"))
        )
        paths = [folders.escape_glob(commit.path) for commit in commits]
        return (
            self.spark.read.schema(schema)
            .parquet(*paths)
            .select(*map(quoted, schema.names))
        )


def _get_active_commits(commits: list[_Commit]) -> list[_Commit]:
    """Return the latest snapshot and all later commits, excluding those replaced by compaction."""
    active_commits = []
    for commit in commits:
        if commit.kind in ("snapshot", "fold"):
            first_replaced = int(commit.tag) if commit.kind == "fold" else 0
            active_commits = [
                earlier for earlier in active_commits if earlier.number < first_replaced
            ]
        active_commits.append(commit)
    return active_commits
