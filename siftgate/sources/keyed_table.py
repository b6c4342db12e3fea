"""A merge-on-read Parquet table for frequent, small upserts, such as streaming micro-batches.

Each upsert atomically writes only its own rows to a new folder, so its cost scales with the batch size rather
than the table size. The first batch is the base, and later batches are merged into it at read time. Every few
batches the table is compacted into a snapshot that becomes the new base, which bounds read amplification.
"""

from collections.abc import Callable, Sequence
from functools import partial

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from siftgate.errors import StateError
from siftgate.operators.frames import make_key_filter
from siftgate.operators.upsert import require_unique_keys
from siftgate.sources.files import Folder

_CHANGES_PREFIX = "changes-"
_SNAPSHOT_PREFIX = "whole-"


class KeyedTable:
    """A table with one row per key, updated by a single writer in ascending batch ID order.

    With `check_keys`, a batch containing a null or duplicate key is rejected.
    """

    def __init__(
        self,
        folder: Folder,
        key: Sequence[str],
        *,
        check_keys: bool = True,
        compact_every: int = 16,
    ) -> None:
        self.folder = folder
        self.key = list(key)
        self.check_keys = check_keys
        self.compact_every = compact_every

    def upsert(
        self,
        batch_id: int,
        rows: DataFrame,
        check: Callable[[DataFrame], None] | None = None,
        *,
        delete_where: str = "false",
        columns: Sequence[str] = ("*",),
    ) -> DataFrame:
        """Atomically insert or overwrite full rows and return the batch as stored.

        Reapplying a batch is a no-op. Rows matching `delete_where` delete their key. Only `columns` are stored,
        but the delete condition may reference other columns. `check` overrides the default key validation.
        """
        metadata_cols = [
            F.expr(f"{batch_id}L AS _batch"),
            F.expr(f"({delete_where}) IS TRUE AS _deleted"),
        ]
        changes = rows.select(*columns, *metadata_cols)
        if self.check_keys and not check:
            check = partial(require_unique_keys, key=self.key, what=f"batch {batch_id}")
        stored = self._part(_CHANGES_PREFIX, batch_id).write_table(changes, check)
        snapshot_path, change_paths = self._parts_through(batch_id)
        if len(change_paths) >= self.compact_every:
            self._part(_SNAPSHOT_PREFIX, batch_id).write_table(
                self._merge(snapshot_path, change_paths)
            )
        return stored.drop("_batch", "_deleted")

    def read(
        self, through: int | None = None, near: DataFrame | None = None
    ) -> DataFrame:
        """Read the current table, or the table as of batch `through` (inclusive).

        `near` holds distinct values of one key column. Nearly all non-matching rows are dropped before any shuffle.
        """
        snapshot_path, change_paths = self._parts_through(through)
        if snapshot_path is None and not change_paths:
            raise StateError(f"nothing has been written to {self.folder.path}")
        return self._merge(
            snapshot_path, change_paths, None if near is None else make_key_filter(near)
        )

    def exists(self, through: int | None = None) -> bool:
        """Return whether any batch has been applied, optionally only up to batch `through`."""
        return any(self._parts_through(through))

    def has_batch(self, batch_id: int) -> bool:
        """Return whether the given batch has been applied."""
        return self._part(_CHANGES_PREFIX, batch_id).exists()

    def superseded_folders(self) -> list[str]:
        """List folders no longer needed by readers or by a replay of the last batch. Nothing is deleted."""
        last_batch = max(self._batches(_CHANGES_PREFIX), default=0)
        base_id = max(
            (batch for batch in self._batches(_SNAPSHOT_PREFIX) if batch < last_batch),
            default=-1,
        )
        stale = [
            self._part(_SNAPSHOT_PREFIX, batch)
            for batch in self._batches(_SNAPSHOT_PREFIX)
            if batch < base_id
        ]
        compacted = [
            self._part(_CHANGES_PREFIX, batch)
            for batch in self._batches(_CHANGES_PREFIX)
            if batch <= base_id
        ]
        return [folder.path for folder in stale + compacted]

    def _merge(
        self,
        snapshot_path: str | None,
        change_paths: list[str],
        prune: Callable | None = None,
    ) -> DataFrame:
        def read(*paths: str) -> DataFrame:
            df = self.folder.spark.read.parquet(*paths)
            return prune(df) if prune else df

        if snapshot_path is None:
            base, change_paths = (
                read(change_paths[0]).filter("NOT _deleted").drop("_batch", "_deleted"),
                change_paths[1:],
            )
        else:
            base = read(snapshot_path)
        if not change_paths:
            return base
        latest = changes = read(*change_paths)
        if len(change_paths) > 1:
            # Each key has at most one row per batch, so window partitions stay small regardless of the data.
            row_number = F.row_number().over(
                Window.partitionBy(*self.key).orderBy(F.desc("_batch"))
            )
            latest = changes.withColumn("_age", row_number).filter("_age = 1")
        upserts = latest.filter("NOT _deleted").drop("_age", "_batch", "_deleted")
        # When few keys have changed, Spark broadcasts them and avoids shuffling the base table.
        join_condition = [base[name].eqNullSafe(changes[name]) for name in self.key]
        return base.join(changes, join_condition, "left_anti").unionByName(upserts)

    def _parts_through(self, last_batch: int | None) -> tuple[str | None, list[str]]:
        """Return the path of the latest snapshot, if any, and the paths of the change batches after it."""
        base_id = max(self._batches(_SNAPSHOT_PREFIX, last_batch), default=-1)
        batch_ids = [
            batch_id
            for batch_id in self._batches(_CHANGES_PREFIX, last_batch)
            if batch_id > base_id
        ]
        change_paths = [
            self._part(_CHANGES_PREFIX, batch_id).path for batch_id in batch_ids
        ]
        return (
            self._part(_SNAPSHOT_PREFIX, base_id).path if base_id >= 0 else None
        ), change_paths

    def _batches(self, prefix: str, last_batch: int | None = None) -> list[int]:
        batch_ids = (
            int(name.removeprefix(prefix)) for name in self.folder.children(prefix)
        )
        return [
            batch_id
            for batch_id in batch_ids
            if last_batch is None or batch_id <= last_batch
        ]

    def _part(self, prefix: str, batch_id: int) -> Folder:
        return self.folder / f"{prefix}{batch_id:012d}"
