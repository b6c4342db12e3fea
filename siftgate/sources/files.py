"""Write-once directories on the cluster's shared file system.

Each directory is written to a hidden temporary path and committed by renaming, so partial output is never visible.
Like Structured Streaming checkpoints, this requires a file system with atomic renames. Nothing is ever overwritten.
"""

from __future__ import annotations

import json
import tempfile
from collections.abc import Callable, Iterator, Mapping
from contextlib import contextmanager
from functools import cache
from typing import Any, NamedTuple
from urllib.parse import quote
from uuid import uuid4

from pyspark.sql import DataFrame, DataFrameWriter, SparkSession

from siftgate.errors import StateError
from siftgate.functions.sqltext import literal, quoted

SHARED_FOLDER_SETTING = "spark.checkpoint.dir"

_SCRATCH_NAME = f"siftgate-{uuid4().hex}"


class Buckets(NamedTuple):
    """A Spark bucketing spec, which lets a stored table be joined on its key without a shuffle."""

    key: str
    number: int

    def deal(self, df: DataFrame) -> DataFrame:
        """Repartition to one partition per bucket, so that each bucket is written as a single file."""
        return df.repartition(self.number, self.key)


class Folder:
    """A path on any file system that Spark can access."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.spark = spark
        self.path = path.rstrip("/")
        self._is_own = False

    def __truediv__(self, name: str) -> Folder:
        return Folder(self.spark, f"{self.path}/{quote(name, safe='')}")

    def uri(self) -> str:
        """Return the fully qualified URI, including the scheme that tools other than Spark require."""
        file_system, path = self._resolve()
        return file_system.makeQualified(path).toString()

    def exists(self) -> bool:
        """Return whether this path exists."""
        file_system, path = self._resolve()
        return file_system.exists(path)

    def children(self, prefix: str = "") -> list[str]:
        """List the sorted names of non-hidden entries starting with `prefix`; empty if this is not a directory."""
        file_system, path = self._resolve()
        if not file_system.isDirectory(path):
            return []
        names = (status.getPath().getName() for status in file_system.listStatus(path))
        return sorted(
            name for name in names if name.startswith(prefix) and name[0] not in "._"
        )

    def size(self) -> int:
        """Return the total size in bytes of all files under this path."""
        file_system, path = self._resolve()
        return file_system.getContentSummary(path).getLength()

    def write_table(
        self,
        df: DataFrame,
        check: Callable[[DataFrame], None] | None = None,
        buckets: Buckets | None = None,
    ) -> DataFrame:
        """Write the DataFrame to this path as Parquet, unless an earlier attempt already did, and read it back.

        `check` validates the written rows before they are committed and can reject them by raising.
        """
        reader = self.spark.read.schema(df.schema)
        if not self.exists():
            temp_dir = self._draft()
            temp_dir._save(df.write, buckets)
            if check:
                check(reader.parquet(temp_dir.path))
            self._take(temp_dir)
        return reader.parquet(self.path)

    @staticmethod
    def write_split(
        df: DataFrame,
        column: str,
        targets: Mapping[str, Folder],
        buckets: Buckets | None,
    ) -> None:
        """Partition by `column` in a single write and move each partition to its target, skipping existing targets.

        All partitions are first committed together to a hidden path, so a retry moves the rest from the same write.
        """
        missing_targets = {
            value: target for value, target in targets.items() if not target.exists()
        }
        if missing_targets:
            parent, _, name = next(iter(targets.values())).path.rpartition("/")
            split_dir = Folder(df.sparkSession, f"{parent}/_split-{name}")
            if not split_dir.exists():
                temp_dir = split_dir._draft()
                temp_dir._save(df.write.partitionBy(column), buckets)
                split_dir._take(temp_dir)
            for value, target in missing_targets.items():
                partition_dir = Folder(
                    split_dir.spark, f"{split_dir.path}/{column}={value}"
                )
                file_system, path = partition_dir._resolve()
                file_system.mkdirs(path)
                target._take(partition_dir)

    def read_table(self, schema: str, buckets: Buckets | None = None) -> DataFrame:
        """Read the Parquet table at this path, given the schema and bucketing it was written with."""
        if buckets is None:
            return self.spark.read.schema(schema).parquet(self.path)
        bucketing = (
            f"CLUSTERED BY ({quoted(buckets.key)}) INTO {buckets.number} BUCKETS"
        )
        with self._catalog_entry() as name:
            self.spark.sql(
                f"CREATE TABLE {name} ({schema}) USING parquet {bucketing} LOCATION {literal(self.uri())}"
            )
            return self.spark.table(name)

    def remove_if_own(self) -> int:
        """Delete the directory if this instance wrote it, and return the number of bytes freed."""
        if not self._is_own:
            return 0
        size, (file_system, path) = self.size(), self._resolve()
        if not file_system.delete(path, True):
            raise StateError(f"could not delete {self.path}")
        self._is_own = False
        return size

    def write_note(self, metadata: dict[str, Any]) -> dict[str, Any]:
        """Write a small JSON metadata file and return the stored content. With concurrent writers, the first wins."""
        if not self.exists():
            temp_dir = self._draft()
            file_system, path = (temp_dir / "note.json")._resolve()
            stream = file_system.create(path, False)
            try:
                stream.write(json.dumps(metadata, indent=1).encode())
            finally:
                stream.close()
            self._take(temp_dir)
        return self.read_note()

    def read_note(self) -> dict[str, Any]:
        """Read the JSON metadata written by `write_note`."""
        file_system, path = (self / "note.json")._resolve()
        stream = file_system.open(path)
        try:
            return json.loads(stream.readAllBytes())
        finally:
            stream.close()

    def _save(self, writer: DataFrameWriter, buckets: Buckets | None) -> None:
        if buckets is None:
            writer.parquet(self.path)
            return
        with self._catalog_entry() as name:
            writer.bucketBy(buckets.number, buckets.key).saveAsTable(
                name, "parquet", path=self.uri()
            )

    @contextmanager
    def _catalog_entry(self) -> Iterator[str]:
        """Yield a temporary name for an external table, since Spark tracks bucketing only in its catalog."""
        name = f"siftgate_{uuid4().hex}"
        try:
            yield name
        finally:
            self.spark.sql(f"DROP TABLE IF EXISTS {name}")

    def _draft(self) -> Folder:
        return Folder(
            self.spark, f"{self.path.rpartition('/')[0]}/_drafts/{uuid4().hex}"
        )

    def _take(self, temp_dir: Folder) -> None:
        """Commit `temp_dir` by renaming it to this path. If another writer committed first, its output is kept."""
        file_system, path = self._resolve()
        if self.exists():
            return
        self._is_own = file_system.rename(temp_dir._resolve()[1], path)
        if not self._is_own and not self.exists():
            raise StateError(f"could not move {temp_dir.path} to {self.path}")

    def _resolve(self):
        path = getattr(self.spark._jvm, "org.apache.hadoop.fs.Path")(self.path)
        return (
            path.getFileSystem(self.spark.sparkContext._jsc.hadoopConfiguration()),
            path,
        )


def scratch_folder(spark: SparkSession, prefix: str) -> Folder:
    """Return a unique path for intermediate tables, deleted when the application exits.

    All scratch paths share one randomly named root that this process creates in the shared checkpoint directory.
    """
    scratch_root = Folder(spark, _shared_path(spark)) / _SCRATCH_NAME
    file_system, path = scratch_root._resolve()
    if not file_system.exists(path):
        file_system.mkdirs(path)
        file_system.deleteOnExit(path)
    return scratch_root / f"{prefix}-{uuid4().hex}"


def materialize(df: DataFrame, prefix: str) -> DataFrame:
    """Compute the DataFrame once by writing it to the shared scratch directory, and read it back.

    This truncates its lineage in a way that survives executor loss, and gives Spark accurate size statistics.
    """
    path = scratch_folder(df.sparkSession, prefix).path
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def _shared_path(spark: SparkSession) -> str:
    sc = spark.sparkContext
    if (
        checkpoint_dir := spark.conf.get(SHARED_FOLDER_SETTING, None)
        or sc.getCheckpointDir()
    ):
        return checkpoint_dir
    if not sc.master.startswith("local"):
        raise StateError(
            f"set {SHARED_FOLDER_SETTING} to a folder that every executor can reach"
        )
    return _local_mode_folder()


@cache
def _local_mode_folder() -> str:
    return tempfile.mkdtemp(prefix="siftgate-")
