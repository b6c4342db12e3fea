"""Versioned storage for the tables persisted between runs: staging, good, bad, the ledger and the summary.

Parquet cannot be updated in place, so each run writes the tables it changes to a new version (`turn`) folder,
then commits a manifest that records the location of every table:

    run-000007/_claim       lock naming the run that owns this version; other runs are rejected
    run-000007/<table>...   output written so far; reused on restart
    run-000007/_outcome     manifest of the folders that make up each table as of this version

Readers use the latest manifest, so a run's changes become visible atomically.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from functools import partial
from typing import Any

from pyspark.sql import DataFrame, SparkSession

from siftgate.concurrency import run_in_parallel
from siftgate.errors import QualityError, StateError
from siftgate.operators.frames import union_all
from siftgate.sources.files import Buckets, Folder


class StateStore:
    """Versioned tables stored under one root folder.

    `initial_readers` maps each table that predates this store to its reader. These tables are read in place
    until a run replaces them, so adopting existing state requires no copy.
    """

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        initial_readers: Mapping[str, Callable[[], DataFrame]] | None = None,
    ) -> None:
        self.spark = spark
        self.root = Folder(spark, root)
        self.opening = dict(initial_readers or {})
        self._written: dict[str, Folder] = {}

    def snapshot(self) -> Snapshot:
        """Return the latest committed snapshot."""
        for name in reversed(self.root.children("run-")):
            manifest = self.root / name / "_outcome"
            if manifest.exists():
                return Snapshot(self, manifest.read_note())
        return Snapshot(self, {"turn": 0, "finished": {}, "tables": {}})

    def snapshot_after(self, run_id: str) -> Snapshot:
        """Return the snapshot committed by the given run."""
        version = self.snapshot().finished[run_id]["turn"]
        return Snapshot(self, (self.turn_folder(version) / "_outcome").read_note())

    def read(self, table: str) -> DataFrame:
        """Read a table from the latest snapshot."""
        return self.snapshot().read(table)

    def begin(self, run_id: str, settings: str = "") -> Transaction | None:
        """Begin a transaction, or resume it if this run holds the lock. Return None if the run already finished."""
        snapshot = self.snapshot()
        if finished_run := snapshot.finished.get(run_id):
            if finished_run["settings"] != settings:
                raise StateError(
                    f"run {run_id} has already finished with {finished_run['settings']}"
                )
            return None
        requester = {"run_id": run_id, "settings": settings}
        txn = Transaction(
            snapshot, {run_id: {"turn": snapshot.turn + 1, "settings": settings}}
        )
        lock_owner = (txn.folder / "_claim").write_note(requester)
        if lock_owner != requester:
            raise StateError(
                f"run {lock_owner['run_id']} ({lock_owner['settings']}) has not finished; resume or abandon it first"
            )
        return txn

    def adopt_opening(self) -> None:
        """Copy in the initial tables that no run has replaced, so the store no longer depends on the originals."""
        if txn := self.begin("opening"):
            for table in self.opening.keys() - txn.before.stored.keys():
                txn.replace(table, txn.before.parts(table))
            txn.publish()

    def abandon(self) -> str | None:
        """Abort the unfinished run, if any, so that other runs can start. Return its ID."""
        txn = Transaction(self.snapshot(), {})
        lock = txn.folder / "_claim"
        if not lock.exists():
            return None
        txn.publish()
        return lock.read_note()["run_id"]

    def superseded_folders(self) -> list[str]:
        """List table folders of finished runs that the latest snapshot does not reference. Nothing is deleted."""
        snapshot = self.snapshot()
        active_parts = {
            (part["turn"], part["name"])
            for parts in snapshot.stored.values()
            for part in parts
        }
        active_paths = {
            (self.turn_folder(version) / name).path for version, name in active_parts
        }
        version_folders = [
            self.turn_folder(version) for version in range(1, snapshot.turn + 1)
        ]
        paths = [
            f"{folder.path}/{name}"
            for folder in version_folders
            for name in folder.children()
        ]
        return [path for path in paths if path not in active_paths]

    def purge(self) -> int:
        """Delete the superseded folders written by this instance and return the bytes freed.

        Folders written by other processes are skipped; their owners can find them with `superseded_folders`. Nothing
        is deleted while a run is unfinished, as resuming it may need older tables. Older snapshots become unreadable.
        """
        if (self.turn_folder(self.snapshot().turn + 1) / "_claim").exists():
            return 0
        superseded = set(self.superseded_folders())
        return sum(
            folder.remove_if_own()
            for path, folder in self._written.items()
            if path in superseded
        )

    def folder_to_write(self, version: int, name: str) -> Folder:
        """Return a table folder in the given version. If written through this instance, `purge` may later delete it."""
        folder = self.turn_folder(version) / name
        return self._written.setdefault(folder.path, folder)

    def turn_folder(self, version: int) -> Folder:
        """Return the run folder for the given version."""
        return self.root / f"run-{version:06d}"


class Snapshot:
    """A committed version of the store. It stays readable regardless of later runs, until it is purged."""

    def __init__(self, store: StateStore, outcome: dict[str, Any]) -> None:
        self.store = store
        self.turn: int = outcome["turn"]
        self.finished: dict[str, dict[str, Any]] = outcome["finished"]
        self.stored: dict[str, list[dict[str, Any]]] = outcome["tables"]

    @property
    def tables(self) -> list[str]:
        """The names of all tables."""
        return sorted({*self.stored, *self.store.opening})

    def buckets(self, table: str) -> Buckets | None:
        """Return the table's bucket spec, or None if it is not bucketed."""
        return next(
            (
                Buckets(*part["buckets"])
                for part in self.stored.get(table, ())
                if part.get("buckets")
            ),
            None,
        )

    def parts(self, table: str, *, for_join: bool = False) -> list[DataFrame]:
        """Return one DataFrame per folder of the table, or an empty list if the table does not exist.

        With `for_join`, the bucket spec is exposed to Spark, at the cost of a catalog call.
        """
        if table not in self.stored:
            return [self.store.opening[table]()] if table in self.store.opening else []
        buckets = self.buckets(table) if for_join else None
        return [
            (self.store.turn_folder(part["turn"]) / part["name"]).read_table(
                part["schema"], buckets
            )
            for part in self.stored[table]
        ]

    def read(self, table: str) -> DataFrame:
        """Read the full table, filling columns missing from older parts with nulls."""
        parts = sorted(self.parts(table), key=lambda part: -len(part.columns))
        if not parts:
            raise StateError(f"there is no table {table} in {self.store.root.path}")
        return union_all(parts, pad=True)


class Transaction:
    """An attempt to write the next version after snapshot `before`. Writes are not visible until `publish`.

    As a context manager, it commits on success. On a `QualityError`, which a retry would only repeat, it rolls back
    and releases the lock. On any other failure, it keeps the lock and its output so that the run can resume.
    """

    def __init__(
        self, before: Snapshot, finished_runs: dict[str, dict[str, Any]]
    ) -> None:
        self.before = before
        self.spark = before.store.spark
        self.folder = before.store.turn_folder(before.turn + 1)
        self._finishes = finished_runs
        self._replaced: dict[str, list[dict[str, Any]]] = {}

    def __enter__(self) -> Transaction:
        return self

    def __exit__(
        self, exc_type: type[BaseException] | None, *exc_details: object
    ) -> None:
        if exc_type is None:
            self.publish()
        elif issubclass(exc_type, QualityError):
            Transaction(self.before, {}).publish()

    def keep(
        self,
        name: str,
        df: DataFrame,
        check: Callable[[DataFrame], None] | None = None,
        buckets: Buckets | None = None,
    ) -> DataFrame:
        """Checkpoint a step's output if it passes `check`, and read it back. A restart reuses the existing output."""
        return self._folder_for(name).write_table(df, check, buckets)

    def keep_split(
        self,
        df: DataFrame,
        column: str,
        names: Mapping[str, str],
        buckets: Buckets | None,
    ) -> None:
        """Write `df` in one pass to the folders that `names` maps each value of `column` to, dropping that column."""
        Folder.write_split(
            df,
            column,
            {value: self._folder_for(name) for value, name in names.items()},
            buckets,
        )

    def keep_parts(
        self, table: str, parts: Sequence[DataFrame], buckets: Buckets | None
    ) -> dict[str, DataFrame]:
        """Write a table's parts grouped by schema, and return the stored DataFrames by folder name."""
        by_schema: dict[tuple, list[DataFrame]] = {}
        for part in parts:
            by_schema.setdefault(tuple(sorted(part.dtypes)), []).append(part)
        by_name = {
            f"{table}-{index}": union_all(group)
            for index, group in enumerate(by_schema.values())
        }
        writes = (
            partial(self.keep, name, df, buckets=buckets)
            for name, df in by_name.items()
        )
        return dict(zip(by_name, run_in_parallel(self.spark, *writes)))

    def expose(
        self,
        table: str,
        stored_parts: Mapping[str, DataFrame],
        buckets: Buckets | None = None,
    ) -> None:
        """Register already written folders as the table's contents, using the schemas of the given DataFrames."""
        self._replaced[table] = [
            {
                "turn": self.before.turn + 1,
                "name": name,
                "schema": df.schema.toNullable().toDDL(),
                "buckets": buckets,
            }
            for name, df in stored_parts.items()
        ]

    def replace(self, table: str, parts: Sequence[DataFrame]) -> list[DataFrame]:
        """Overwrite the table, even with no rows, and read it back. Keeps bucketing; does not add missing columns."""
        buckets = self.before.buckets(table)
        stored_parts = self.keep_parts(table, parts, buckets)
        self.expose(table, stored_parts, buckets)
        return list(stored_parts.values())

    def publish(self) -> None:
        """Atomically commit all replaced tables and release the lock."""
        manifest = {
            "turn": self.before.turn + 1,
            "finished": {**self.before.finished, **self._finishes},
            "tables": {**self.before.stored, **self._replaced},
        }
        if (self.folder / "_outcome").write_note(manifest)["finished"] != manifest[
            "finished"
        ]:
            raise StateError(
                f"{self.folder.path} was closed by someone else in the meantime"
            )

    def _folder_for(self, name: str) -> Folder:
        return self.before.store.folder_to_write(self.before.turn + 1, name)
