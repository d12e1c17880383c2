"""Parquet streaming sinks that write each micro-batch exactly once."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame

from emberlens.sources import files

RETAINED_SNAPSHOTS_SETTING = "spark.emberlens.keptSnapshots"
_DEFAULT_RETAINED_SNAPSHOTS = 2
MAX_CHANGES_SETTING = "spark.emberlens.changesPerSnapshot"
_DEFAULT_MAX_CHANGES = 500

_SUCCESS_MARKER_OPTIONS = {"mapreduce.fileoutputcommitter.marksuccessfuljobs": "true"}


@dataclass(frozen=True)
class AppendTable:
    """An append-only table partitioned by batch id. ``empty`` is an empty DataFrame that defines its schema."""

    path: str
    empty: DataFrame

    def add(self, df: DataFrame, batch_id: int) -> str:
        """Write the batch, overwriting any output from an earlier attempt, and return its folder."""
        df.write.options(**_SUCCESS_MARKER_OPTIONS).mode("overwrite").parquet(
            self._folder(batch_id)
        )
        return self._folder(batch_id)

    def batches(self) -> list[int]:
        """Return the ids of all committed batches in ascending order."""
        names = files.list_complete_folders(self.empty.sparkSession, self.path)
        return sorted(int(name.removeprefix("batch=")) for name in names)

    def read(self, batch_ids: Sequence[int] | None = None) -> DataFrame:
        folders = [
            self._folder(batch_id)
            for batch_id in (self.batches() if batch_ids is None else batch_ids)
        ]
        return (
            self.empty.sparkSession.read.schema(self.empty.schema).parquet(*folders)
            if folders
            else self.empty
        )

    def size_in_bytes(self, batch_ids: Sequence[int]) -> int:
        return sum(
            files.size_in_bytes(self.empty.sparkSession, self._folder(batch_id))
            for batch_id in batch_ids
        )

    def _folder(self, batch_id: int) -> str:
        return f"{self.path}/batch={batch_id}"


class MergeTable:
    """A merge-on-read table that upserts new rows by key.

    To avoid rewriting the whole table for every batch, each batch is stored as a change set that readers merge with
    the latest snapshot. Changes are compacted into a new snapshot once they outgrow the previous one, which keeps the
    total work proportional to the input, or once there are too many to list. ``merge`` must return the same result
    regardless of how its input is split into batches.

    A reader may still be using a superseded snapshot, so the latest few are retained with their changes. Older folders
    are removed if this instance wrote them. Folders from earlier runs are left to the storage lifecycle policy.
    """

    def __init__(
        self, path: str, empty_df: DataFrame, merge: Callable[[DataFrame], DataFrame]
    ):
        self._snapshots = AppendTable(f"{path}/snapshots", empty_df)
        self._changes = AppendTable(f"{path}/changes", empty_df)
        self._merge = merge
        self._spark = empty_df.sparkSession
        self._own_folders: dict[int, str] = {}

    def add(self, df: DataFrame, batch_id: int) -> None:
        """Upsert ``df``, which must have one row per key."""
        snapshot_ids, change_ids = self._current()
        if batch_id <= max([*snapshot_ids, *change_ids], default=-1):
            return
        below_change_limit = len(change_ids) < int(
            self._spark.conf.get(MAX_CHANGES_SETTING, str(_DEFAULT_MAX_CHANGES))
        )
        if not snapshot_ids:
            self._own_folders[batch_id] = self._snapshots.add(df, batch_id)
        elif below_change_limit and self._changes.size_in_bytes(
            change_ids
        ) < self._snapshots.size_in_bytes(snapshot_ids):
            self._own_folders[batch_id] = self._changes.add(df, batch_id)
        else:
            existing_df = self._snapshots.read(snapshot_ids).unionByName(
                self._changes.read(change_ids)
            )
            self._own_folders[batch_id] = self._snapshots.add(
                self._merge(df.unionByName(existing_df)), batch_id
            )
            self._expire()

    def _expire(self) -> None:
        num_retained = max(
            int(
                self._spark.conf.get(
                    RETAINED_SNAPSHOTS_SETTING, str(_DEFAULT_RETAINED_SNAPSHOTS)
                )
            ),
            1,
        )
        oldest_retained_id = self._snapshots.batches()[-num_retained:][0]
        for batch_id in [
            batch_id for batch_id in self._own_folders if batch_id < oldest_retained_id
        ]:
            files.remove(self._spark, self._own_folders.pop(batch_id))

    def read(self) -> DataFrame:
        snapshot_ids, change_ids = self._current()
        snapshot_df = self._snapshots.read(snapshot_ids)
        return (
            self._merge(snapshot_df.unionByName(self._changes.read(change_ids))).select(
                snapshot_df.columns
            )
            if change_ids
            else snapshot_df
        )

    def _current(self) -> tuple[list[int], list[int]]:
        """Return the batch ids of the latest snapshot, if any, and of the changes written after it."""
        snapshot_ids = self._snapshots.batches()[-1:]
        return snapshot_ids, [
            batch_id
            for batch_id in self._changes.batches()
            if batch_id > max(snapshot_ids, default=-1)
        ]
