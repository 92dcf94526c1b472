"""A merge-on-read Parquet table that supports atomic incremental updates.

Each write creates a numbered commit directory, which becomes visible only after Spark writes its
``_SUCCESS`` marker, so an interrupted write leaves the table unchanged. Files are never deleted:
commits older than the latest snapshot are no longer read and can be expired by a storage retention
policy. Concurrent writers are not supported.
"""

import re
from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, lit, struct

from tillwatch.operators import keyed
from tillwatch.operators.keyed import DELETED_COLUMN
from tillwatch.operators.narrowing import (
    semi_join_on_keys,
    sifted_highest,
    sifted_lacking_keys,
)
from tillwatch.sources.folders import Folder
from tillwatch.sources.scratch import COMPACT_CODEC

# Commit kinds: the full table, all changes since the last snapshot, or the changes from one merge.
_SNAPSHOT = "snapshot"
_ROLLUP = "rollup"
_CHANGES = "changes"
_COMMIT_DIR_PATTERN = re.compile(rf"(\d+)-({_SNAPSHOT}|{_ROLLUP}|{_CHANGES})-(.+)")
_COMPACTION_RATIO = 0.25

# Below these thresholds, a full shuffle is cheaper than the extra jobs needed to prefilter.
PREFILTER_MIN_BYTES = 8 << 20
PREFILTER_MIN_ROWS = 500_000


class _Commit(NamedTuple):
    number: int
    kind: str
    label: str

    @property
    def name(self) -> str:
        return f"{self.number:08d}-{self.kind}-{self.label}"


def _get_key_columns(changes_df: DataFrame) -> list[str]:
    """Return the key columns, stored in ``_commit`` metadata so readers need only the table path."""
    return changes_df.schema["_commit"].metadata["keys"]


class StoredTable:
    """A table read as the latest snapshot under ``path``, merged with later changes on ``keys``.

    Each write commits a label atomically with its rows, which lets a job track its progress. Once
    ``max_changes`` change commits accumulate, they are compacted into a single rollup, or into a
    new snapshot sorted by key if they total at least a quarter of the current snapshot's size.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        keys: Sequence[str] = (),
        max_changes: int = 32,
    ):
        self._spark = spark
        self._folder = Folder(spark, path)
        self._max_changes = max_changes
        self.path = path
        self.keys = list(keys)

    def last_label(self) -> str | None:
        """Return the label of the latest completed commit, or ``None`` if there is none."""
        commits = self._live_commits()
        return commits[-1].label if commits else None

    def exists(self) -> bool:
        """Return whether the table has a completed commit."""
        return bool(self._live_commits())

    def read(self) -> DataFrame:
        """Read the current version of the table. Later writes do not affect the result."""
        commits = self._live_commits()
        if not commits:
            raise FileNotFoundError(f"no table has been stored at {self.path}")
        snapshot_df = self._newest_rows(commits[:1])
        if len(commits) == 1:
            return snapshot_df
        changes_df = self._newest_rows(commits[1:])
        is_large = self._folder.size_of(commits[0].name) >= PREFILTER_MIN_BYTES
        anti_join = sifted_lacking_keys if is_large else keyed.lacking_keys
        unchanged_df = anti_join(
            snapshot_df, changes_df.select(*_get_key_columns(changes_df))
        )
        return unchanged_df.unionByName(
            changes_df.filter(~col(DELETED_COLUMN)).select(*snapshot_df.columns)
        )

    def rows_matching(self, keys: DataFrame, like: DataFrame) -> DataFrame:
        """Semi-join the table with ``keys``. Before the first write, return ``like`` with no rows."""
        return (
            semi_join_on_keys(self.read(), keys)
            if self.exists()
            else like.filter(lit(False))
        )

    def replace(self, df: DataFrame, label: str) -> None:
        """Overwrite the table by committing ``df`` as a new snapshot."""
        self._write(df, _SNAPSHOT, label)

    def merge(self, changes_df: DataFrame, label: str) -> None:
        """Upsert one row per key, or delete the key where ``DELETED_COLUMN`` is true."""
        if DELETED_COLUMN not in changes_df.columns:
            changes_df = changes_df.withColumn(DELETED_COLUMN, lit(False))
        if not self.exists():
            self.replace(
                changes_df.filter(~col(DELETED_COLUMN)).drop(DELETED_COLUMN), label
            )
            return
        self._write(changes_df, _CHANGES, label)

        snapshot, *change_commits = self._live_commits()
        if len(change_commits) >= self._max_changes:
            change_bytes = sum(
                self._folder.size_of(commit.name) for commit in change_commits
            )
            if change_bytes >= _COMPACTION_RATIO * self._folder.size_of(snapshot.name):
                self.replace(self.read().orderBy(*self.keys), label)
            else:
                self._write(self._newest_rows(change_commits), _ROLLUP, label)

    def swap(self, old_df: DataFrame, new_df: DataFrame, label: str) -> None:
        """Replace the stored rows ``old_df`` with ``new_df``, writing only the changed keys."""
        if self.exists():
            new_df = keyed.to_merge_rows(keyed.diff_tables(old_df, new_df, self.keys))
        self.merge(new_df, label)

    def upsert(self, candidates_df: DataFrame, rank: Column, label: str) -> None:
        """Upsert the candidate with the highest ``rank`` per key, if it outranks the stored row.

        The result is independent of how candidates are batched, ordered or duplicated.
        """
        existing_df = self.rows_matching(
            candidates_df.select(*self.keys), like=candidates_df
        )
        combined_df = candidates_df.withColumn("_stored", lit(False)).unionByName(
            existing_df.withColumn("_stored", lit(True))
        )
        is_large_initial_load = (
            not self.exists() and candidates_df.count() >= PREFILTER_MIN_ROWS
        )
        deduplicate = sifted_highest if is_large_initial_load else keyed.keep_highest
        top_ranked_df = deduplicate(combined_df, self.keys, struct(rank, "_stored"))
        self.merge(top_ranked_df.filter(~col("_stored")).drop("_stored"), label)

    def _newest_rows(self, commits: list[_Commit]) -> DataFrame:
        df = self._spark.read.parquet(
            *(f"{self.path}/{commit.name}" for commit in commits)
        )
        if len(commits) == 1:
            return df
        return keyed.keep_highest(df, _get_key_columns(df), col("_commit"))

    def _write(self, df: DataFrame, kind: str, label: str) -> None:
        version = 1 + max(
            (commit.number for commit in self._started_commits()), default=0
        )
        if kind != _SNAPSHOT:
            commit_col = lit(version).alias("_commit", metadata={"keys": self.keys})
            df = df.drop("_commit").select("*", commit_col)
        writer = df.write.option(
            "mapreduce.fileoutputcommitter.marksuccessfuljobs", "true"
        )
        writer.parquet(
            f"{self.path}/{_Commit(version, kind, label).name}",
            compression=COMPACT_CODEC,
        )

    def _live_commits(self) -> list[_Commit]:
        """Return the latest completed snapshot, followed by the completed commits to apply to it."""
        live_commits = []
        for commit in sorted(self._started_commits(), reverse=True):
            is_compacted = (
                live_commits
                and live_commits[0].kind == _ROLLUP
                and commit.kind != _SNAPSHOT
            )
            if not is_compacted and self._folder.contains(f"{commit.name}/_SUCCESS"):
                live_commits.insert(0, commit)
                if commit.kind == _SNAPSHOT:
                    break
        return live_commits

    def _started_commits(self) -> list[_Commit]:
        matches = map(_COMMIT_DIR_PATTERN.fullmatch, self._folder.names())
        return [
            _Commit(int(match[1]), match[2], match[3]) for match in matches if match
        ]
