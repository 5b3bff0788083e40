"""Merge-on-read tables that apply each batch of changes exactly once, tracked by batch id."""

import uuid
from collections.abc import Callable
from typing import NamedTuple
from urllib.parse import quote, unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from turnout.sources.folders import Folder
from turnout.sources.literals import literal_dataframe

# Above this many batches, compact regardless of size to limit how many readers have to merge.
_MAX_UNCOMPACTED = 64


class MergeTableSpec(NamedTuple):
    """A table's DDL schema and the ``fold`` function that merges changes into existing rows.

    Changes share the table's schema, and merging incrementally must give the same result as
    merging everything at once.
    """

    schema: str
    fold: Callable[[DataFrame], DataFrame] = lambda df: df


class _Commit(NamedTuple):
    """A folder under ``data`` containing a batch's changes, or a snapshot if ``batch`` is empty."""

    folder: str
    batch: str


class MergeStore:
    """Parquet tables committed together, stored as a snapshot plus subsequent change batches.

    A merge writes only its changes, once, to a new folder under ``data``, and then commits them
    with one empty marker file under ``commits``. A merge that fails before committing has no effect
    and is safe to retry. Files are never overwritten. Concurrent writers are not supported.
    """

    def __init__(
        self, spark: SparkSession, path: str, **tables: MergeTableSpec
    ) -> None:
        self.path = path
        self._spark = spark
        self._tables = tables
        self._data = f"{path}/data"
        self._markers = Folder(spark, f"{path}/commits")
        self._written: dict[str, Folder] = {}
        markers = sorted(
            name.split("_", 2) for name in self._markers.names() if name[0].isdigit()
        )
        self._commits = [
            _Commit(folder, unquote(batch_id)) for _, folder, batch_id in markers
        ]

    def batches(self) -> list[str]:
        """Return the ids of all committed batches, oldest first."""
        return [commit.batch for commit in self._commits if commit.batch]

    def merge(self, batch_id: str, **changes: DataFrame) -> bool:
        """Commit changes to every table. Skip an already committed batch and return False."""
        if not batch_id:
            raise ValueError("a batch needs a name")
        if batch_id in self.batches():
            return False
        self._commit(batch_id, changes)
        return True

    def read(self, table: str, keys: DataFrame | None = None) -> DataFrame:
        """Return a table's current rows. Call again after ``merge`` or ``compact``.

        Args:
            keys: Merge key values to filter on. Only matching rows are merged and returned.
        """
        snapshot, deltas = self._live()
        df = self._rows(table, snapshot + deltas)
        if keys is not None:
            df = df.join(keys, keys.columns, "semi")
        return self._tables[table].fold(df).select(*df.columns) if deltas else df

    def changes(self, table: str, *batch_ids: str) -> DataFrame:
        """Return the changes in the given batches. Compacted or unknown batches yield no rows."""
        return self._rows(table, [c for c in self._live()[1] if c.batch in batch_ids])

    def compact(self) -> None:
        """Compact batches into a new snapshot once they exceed the last snapshot's size.

        This threshold keeps the rewrite cost proportional to the changes. Having more than
        ``_MAX_UNCOMPACTED`` batches also triggers compaction. Superseded folders written by this
        instance are deleted.
        """
        snapshot, deltas = self._live()
        if len(deltas) <= _MAX_UNCOMPACTED and self._size(deltas) <= self._size(
            snapshot
        ):
            return
        self._commit("", {table: self.read(table) for table in self._tables})
        for commit in snapshot + deltas:
            if commit.folder in self._written:
                self._written.pop(commit.folder).remove()

    def obsolete_folders(self) -> list[str]:
        """List folders from earlier runs that no reader needs. Cleanup is up to the table owner."""
        live_folders = {commit.folder for commits in self._live() for commit in commits}
        obsolete_names = set(Folder(self._spark, self._data).names()) - live_folders
        return [f"{self._data}/{name}" for name in sorted(obsolete_names)]

    def _live(self) -> tuple[list[_Commit], list[_Commit]]:
        """Return the latest snapshot, if any, and the batches committed after it."""
        delta_start = max(
            (i + 1 for i, c in enumerate(self._commits) if not c.batch), default=0
        )
        return self._commits[:delta_start][-1:], self._commits[delta_start:]

    def _size(self, commits: list[_Commit]) -> int:
        return sum(
            Folder(self._spark, f"{self._data}/{c.folder}").n_bytes() for c in commits
        )

    def _rows(self, table: str, commits: list[_Commit]) -> DataFrame:
        schema = self._tables[table].schema
        if not commits:
            return literal_dataframe(self._spark, [], schema).limit(0)
        paths = [f"{self._data}/{commit.folder}/{table}" for commit in commits]
        return self._spark.read.schema(schema).parquet(*paths)

    def _commit(self, batch_id: str, table_dfs: dict[str, DataFrame]) -> None:
        commit_id = uuid.uuid4().hex
        folder = self._written[commit_id] = Folder(
            self._spark, f"{self._data}/{commit_id}"
        )
        folder.create()
        for table, (schema, _) in self._tables.items():
            table_dfs[table].to(StructType.fromDDL(schema)).write.parquet(
                f"{folder.path}/{table}"
            )
        self._markers.mark(
            f"{len(self._commits):010}_{commit_id}_{quote(batch_id, safe='')}"
        )
        self._commits.append(_Commit(commit_id, batch_id))
