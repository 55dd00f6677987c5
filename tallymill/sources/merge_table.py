"""A Parquet table that merges each delivery (a named batch of changes) exactly once.

    <table>/data/<commit>/                    data files for one commit
    <table>/log/<commit>.<kind>.<delivery>    empty marker file, written once the data is complete

A commit without a log entry is ignored, so an interrupted merge leaves the table unchanged. The
commit log also tracks which deliveries have been merged.
"""

from collections.abc import Callable
from functools import reduce
from typing import NamedTuple
from urllib.parse import quote, unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, lit, max_by, struct

from tallymill.operators.skew import fits_broadcast
from tallymill.sources.folders import (
    ScopedPathManager,
    glob_exists,
    folder_bytes,
    list_names,
    write_small_file,
)
from tallymill.sources.tables import create_small_df

COMMIT_NO = "commit_no"
# Commit kinds. A compaction ('fold<n>') supersedes the last n live commits; a snapshot, all of them.
CHANGES = "changes"
FOLD = "fold"
SNAPSHOT = "snapshot"
# Maximum number of keys to push down as an IN predicate, which enables Parquet data skipping.
_MAX_PUSHDOWN_KEYS = 256
_KEY_BYTES = 128


class MergeStrategy(NamedTuple):
    """A rule for merging commits into the current state. Only rows with equal `keys` interact."""

    keys: tuple[str, ...]
    apply: Callable[[DataFrame], DataFrame]


class _Commit(NamedTuple):
    name: str
    kind: str
    delivery: str


class MergeTable:
    """A merge-on-read table handle that sees the commits present when it was opened, plus its own.

    A merge writes only the changed rows, so its cost scales with the delivery, not the table.
    Reads apply `combine` to the live commits, whose order is given by the `commit_no` column.
    Once more than `max_changes` commits of similar size accumulate, they are compacted into one,
    so a row is rewritten only when the table has grown severalfold.
    Only one writer is supported at a time; a handle made stale by another writer fails to commit.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: str,
        combine: MergeStrategy,
        max_changes: int = 8,
    ) -> None:
        self._spark = spark
        self._path = path.rstrip("/")
        self._schema = schema
        self._combine = combine
        self._max_changes = max_changes
        self._written = ScopedPathManager(spark, f"{self._path}/data")
        self._log = [
            _Commit(*map(unquote, entry.split(".", 2)))
            for entry in list_names(spark, f"{self._path}/log")
            if entry[0].isdigit()
        ]

    @property
    def deliveries(self) -> list[str]:
        """The names of the merged deliveries, oldest first."""
        return [commit.delivery for commit in self._log if commit.delivery]

    def has(self, delivery: str) -> bool:
        """Return whether `delivery` has already been merged."""
        if not delivery:
            raise ValueError("a delivery needs a name")
        return any(commit.delivery == delivery for commit in self._log)

    def read(self, keys_df: DataFrame | None = None) -> DataFrame:
        """Return the current rows, optionally filtered to the keys in `keys_df` before merging.

        If the later commits are small enough to broadcast their keys, unchanged rows in the oldest
        commit are not shuffled.
        """
        folders = self._live_folders()
        if not folders:
            return create_small_df(self._spark, [], self._schema)
        df = (
            self._rows(folders)
            if keys_df is None
            else _filter_by_keys(self._rows(folders), keys_df)
        )
        if len(folders) == 1:
            return df.drop(COMMIT_NO)
        base_df = df.filter(col(COMMIT_NO) == 0)
        changes_df = df.filter(col(COMMIT_NO) > 0)
        if keys_df is not None or not fits_broadcast(changes_df, _KEY_BYTES):
            return self._combined(df)
        key = struct(*self._combine.keys)
        changed_keys = broadcast(changes_df.select(key.alias("_key")))
        join_condition = key == col("_key")
        affected_df = base_df.join(changed_keys, join_condition, "left_semi").union(
            changes_df
        )
        unchanged_df = base_df.join(changed_keys, join_condition, "left_anti").drop(
            COMMIT_NO
        )
        return unchanged_df.union(self._combined(affected_df))

    def unused_folders(self) -> list[str]:
        """List data folders that are no longer live and can be deleted while no job uses the table.

        A handle cleans up only the folders it wrote, so unused folders accumulate across runs.
        """
        names = list_names(self._spark, f"{self._path}/data")
        return sorted(
            {f"{self._path}/data/{name}" for name in names} - {*self._live_folders()}
        )

    def merge(self, changes_df: DataFrame, delivery: str) -> None:
        """Merge `changes_df` (one row per key), unless `delivery` has already been merged."""
        if self.has(delivery):
            return
        self._commit(changes_df, CHANGES, delivery)
        if to_compact := self._due_for_folding():
            compacted_df = self._combined(self._rows(to_compact)).repartitionByRange(
                *self._combine.keys
            )
            self._commit(compacted_df, f"{FOLD}{len(to_compact)}", "")

    def replace(self, df: DataFrame, delivery: str) -> None:
        """Overwrite the table with `df`, unless `delivery` has already been merged."""
        if not self.has(delivery):
            self._commit(df, SNAPSHOT, delivery)

    def _live_folders(self) -> list[str]:
        folders: list[str] = []
        for commit in self._log:
            if commit.kind == SNAPSHOT:
                folders.clear()
            elif commit.kind != CHANGES:
                del folders[-int(commit.kind.removeprefix(FOLD)) :]
            folders.append(f"{self._path}/data/{commit.name}")
        return folders

    def _due_for_folding(self) -> list[str]:
        """Return the commit folders to compact, if more than `max_changes` qualify.

        Candidates are collected newest first, stopping at a commit over twice their total size.
        """
        remaining = self._live_folders()
        if len(remaining) <= self._max_changes:
            return []
        candidates = [remaining.pop()]
        total_bytes = folder_bytes(self._spark, candidates[0])
        while (
            remaining
            and (size := folder_bytes(self._spark, remaining[-1])) <= 2 * total_bytes
        ):
            candidates.insert(0, remaining.pop())
            total_bytes += size
        return candidates if len(candidates) > self._max_changes else []

    def _rows(self, folders: list[str]) -> DataFrame:
        commit_dfs = (
            self._spark.read.schema(self._schema).parquet(folder) for folder in folders
        )
        numbered_dfs = (
            df.withColumn(COMMIT_NO, lit(i)) for i, df in enumerate(commit_dfs)
        )
        return reduce(DataFrame.union, numbered_dfs)

    def _combined(self, df: DataFrame) -> DataFrame:
        return self._combine.apply(df).select(df.drop(COMMIT_NO).columns)

    def _commit(self, df: DataFrame, kind: str, delivery: str) -> None:
        previous_folders = self._live_folders()
        version = f"{len(self._log):010d}"
        folder = self._written.new(version)
        df.sortWithinPartitions(*self._combine.keys).write.parquet(folder)
        if glob_exists(self._spark, f"{self._path}/log/{version}-*"):
            raise RuntimeError(
                f"another writer has changed {self._path}; open it again"
            )
        name = folder.rpartition("/")[2]
        entry = f"{name}.{kind}.{quote(delivery, safe='')}"
        write_small_file(self._spark, f"{self._path}/log/{entry}", "")
        self._log.append(_Commit(name, kind, delivery))
        if kind != CHANGES:
            # Retain the previous version, which active readers may still be using.
            self._written.remove_all_but(folder, *previous_folders)


def upsert_strategy(*keys: str) -> MergeStrategy:
    """Return a merge strategy that keeps the row from the latest commit for each key."""

    def combine(df: DataFrame) -> DataFrame:
        value_cols = [name for name in df.columns if name not in (*keys, COMMIT_NO)]
        latest_values = max_by(struct(*value_cols), COMMIT_NO).alias("newest")
        return df.groupBy(*keys).agg(latest_values).select(*keys, "newest.*")

    return MergeStrategy(keys, combine)


def sum_strategy(*keys: str) -> MergeStrategy:
    """Return a merge strategy that sums every non-key column for each key."""

    def combine(df: DataFrame) -> DataFrame:
        counter_cols = [name for name in df.columns if name not in (*keys, COMMIT_NO)]
        return df.groupBy(*keys).agg(
            *(F.sum(name).alias(name) for name in counter_cols)
        )

    return MergeStrategy(keys, combine)


def _filter_by_keys(df: DataFrame, keys_df: DataFrame) -> DataFrame:
    """Filter `df` to the given keys. Files are sorted by key, so small lookups read few pages."""
    if len(key_rows := keys_df.take(_MAX_PUSHDOWN_KEYS + 1)) <= _MAX_PUSHDOWN_KEYS:
        for name in keys_df.columns:
            df = df.filter(col(name).isin({row[name] for row in key_rows}))
    elif not fits_broadcast(keys_df, _KEY_BYTES):
        return df.join(keys_df, keys_df.columns, "left_semi").select(df.columns)
    return df.join(broadcast(keys_df), keys_df.columns, "left_semi").select(df.columns)
