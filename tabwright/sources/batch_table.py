"""A crash-safe Parquet table with atomic batch commits.

Each batch is written to its own directory and is committed by creating an empty marker file. An
interrupted batch is therefore invisible to readers and can be retried. Files are never overwritten
or deleted, so concurrent reads are safe. Only one writer per table is supported at a time.
"""

import uuid
from collections.abc import Callable
from dataclasses import dataclass
from typing import NamedTuple
from urllib.parse import quote, unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from tabwright.sources.storage import create_marker, list_names

_SNAPSHOT, _CHANGES = "snapshot", "changes"


class _Commit(NamedTuple):
    """Commit metadata encoded in a marker file name."""

    sequence: str
    kind: str
    folder: str
    batch: str


def _list_commits(spark: SparkSession, path: str) -> list[_Commit]:
    return [
        _Commit(*unquote(name).split(".", 3))
        for name in list_names(spark, f"{path}/commits")
    ]


def _list_active_commits(spark: SparkSession, path: str) -> list[_Commit]:
    """Return the commits from the latest snapshot onward, or all if there is no snapshot."""
    commits = _list_commits(spark, path)
    snapshot_indices = [
        i for i, commit in enumerate(commits) if commit.kind == _SNAPSHOT
    ]
    return commits[max(snapshot_indices, default=0) :]


def obsolete_folders(spark: SparkSession, path: str) -> list[str]:
    """List data directories that are safe to delete while the writer and older readers are idle."""
    active_folders = {commit.folder for commit in _list_active_commits(spark, path)}
    folders = list_names(spark, f"{path}/data")
    return [f"{path}/data/{name}" for name in folders if name not in active_folders]


@dataclass(frozen=True)
class BatchTable:
    """A table at ``path`` that is appended to or replaced in named batches."""

    spark: SparkSession
    path: str
    schema: StructType

    def read(self) -> DataFrame:
        """Read the table as of the last committed batch."""
        return self._rows(_list_active_commits(self.spark, self.path))

    def split_at(self, batch_id: str) -> tuple[DataFrame, DataFrame]:
        """Return the rows committed before an appended batch, and the rows of that batch."""
        commits = _list_active_commits(self.spark, self.path)
        index = [commit.batch for commit in commits].index(batch_id)
        # Spark does not treat a scan of zero files as empty. limit(0) lets it prune joins with it.
        previous_df = self._rows(commits[:index]) if index else self._rows([]).limit(0)
        return previous_df, self._rows([commits[index]])

    def finished_batches(self) -> set[str]:
        return {commit.batch for commit in _list_commits(self.spark, self.path)}

    def append(self, batch_id: str, rows: DataFrame) -> None:
        """Append the rows idempotently, skipping a batch that is already committed."""
        if batch_id not in self.finished_batches():
            self._commit(_CHANGES, batch_id, rows)

    def n_folders(self) -> int:
        """Return the number of data directories that a read scans."""
        return len(_list_active_commits(self.spark, self.path))

    def replace(self, batch_id: str, rows: DataFrame) -> None:
        self._commit(_SNAPSHOT, batch_id, rows)

    def _rows(self, commits: list[_Commit]) -> DataFrame:
        folders = [f"{self.path}/data/{commit.folder}" for commit in commits]
        return self.spark.read.schema(self.schema).parquet(*folders)

    def _commit(self, kind: str, batch_id: str, rows: DataFrame) -> None:
        commits = _list_commits(self.spark, self.path)
        sequence = int(commits[-1].sequence) + 1 if commits else 0
        commit = _Commit(f"{sequence:012}", kind, uuid.uuid4().hex, batch_id)
        rows.write.parquet(f"{self.path}/data/{commit.folder}")
        create_marker(
            self.spark, f"{self.path}/commits/{quote('.'.join(commit), safe='')}"
        )


@dataclass(frozen=True)
class UpsertTable(BatchTable):
    """A merge-on-read table with one row per key, where most upserts write only their own batch.

    ``resolve`` deduplicates rows to one per key. It must be commutative, idempotent and
    associative, which makes late and replayed batches safe. Batches are stored as deltas and
    resolved at read time until ``max_changes`` of them accumulate and are compacted into a new
    snapshot.
    """

    resolve: Callable[[DataFrame], DataFrame]
    max_changes: int = 16

    def read(self) -> DataFrame:
        commits = _list_active_commits(self.spark, self.path)
        return (
            self.resolve(self._rows(commits))
            if len(commits) > 1
            else self._rows(commits)
        )

    def upsert(self, batch_id: str, rows: DataFrame) -> None:
        commits = _list_active_commits(self.spark, self.path)
        if len(commits) > self.max_changes:
            self.replace(batch_id, self.resolve(self._rows(commits).unionByName(rows)))
        else:
            self._commit(_CHANGES, batch_id, self.resolve(rows))
