"""Base class for streaming jobs.

A streaming aggregation keeps per-key state, such as the latest row and the row count, in Spark's state store.
In update mode it emits only the keys updated by each micro-batch, and the job upserts those into keyed tables.

There is no watermark: late data is never dropped, so state grows with the number of keys.
"""

from abc import ABC, abstractmethod
from collections.abc import Mapping, Sequence
from dataclasses import astuple
from functools import cached_property
from typing import ClassVar

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from siftgate.operators.enrich import LookupJoin, DeduplicatedTable
from siftgate.operators.frames import broadcast_if_small
from siftgate.session import scoped_settings
from siftgate.sources.files import Folder, materialize
from siftgate.sources.keyed_table import KeyedTable
from siftgate.sources.warehouse import Warehouse

# State grows with the key count, so keep it in RocksDB instead of on the heap. Session settings take precedence.
_STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


class StreamJob(ABC):
    """A streaming job that stores its tables and checkpoint under `root`. Restarting with the same root resumes it.

    `warehouse` provides the job's static tables.

    Attributes:
        sources: Names of the streaming source tables, in the order that `start` expects them.
        tables: Key columns of each output table, by table name. The first is the result table.
        links: Lookup joins to static tables. Each table is deduplicated by join key once, on first use.
    """

    sources: ClassVar[Sequence[str]]
    tables: ClassVar[Mapping[str, Sequence[str]]]
    links: ClassVar[Sequence[LookupJoin]] = ()

    def __init__(self, spark: SparkSession, root: str, warehouse: Warehouse) -> None:
        self.spark = spark
        self.root = Folder(spark, root)
        self.warehouse = warehouse

    @abstractmethod
    def aggregate(self, *streams: DataFrame) -> DataFrame:
        """Build the streaming aggregation that maintains per-key state."""

    def apply(self, changes: DataFrame, batch_id: int) -> None:
        """Upsert the updated keys, reading `changes` only once. By default, write them directly to the result table."""
        self.table().upsert(batch_id, changes)

    def table(self, name: str | None = None) -> KeyedTable:
        """Return an output table, by default the result. Keys are not validated, as aggregation makes them unique."""
        name = name or next(iter(self.tables))
        return KeyedTable(self.root / name, self.tables[name], check_keys=False)

    @cached_property
    def reduced_links(self) -> tuple[tuple[LookupJoin, ...], dict[str, DataFrame]]:
        """The lookup joins and their deduplicated tables, materialized on first use by this job instance."""
        tables = {
            join.table: materialize(
                join.one_per_key(self.warehouse[join.table]), "link"
            )
            for join in self.links
        }
        lookups = tuple(DeduplicatedTable(*astuple(join)) for join in self.links)
        return lookups, {name: broadcast_if_small(df) for name, df in tables.items()}

    def result(self) -> DataFrame:
        """Read the current contents of the result table."""
        return self.table().read()

    def start(
        self,
        *streams: DataFrame,
        every: str | None = None,
        partitions: int | None = None
    ) -> StreamingQuery:
        """Process all available data and stop, or keep running if `every` sets a trigger interval, e.g. '5 minutes'.

        The number of state `partitions` is fixed on the first start and defaults to the session's shuffle partitions.
        """
        trigger = {"processingTime": every} if every else {"availableNow": True}
        writer = (
            self.aggregate(*streams).writeStream.outputMode("update").trigger(**trigger)
        )
        writer = writer.option(
            "checkpointLocation", (self.root / "checkpoint").path
        ).foreachBatch(self._on_batch)
        settings = {
            name: self.spark.conf.get(name, None) or value
            for name, value in _STATE_SETTINGS.items()
        }
        if partitions:
            settings["spark.sql.shuffle.partitions"] = str(partitions)
        with scoped_settings(self.spark, settings):
            return writer.start()

    def _on_batch(self, changes: DataFrame, batch_id: int) -> None:
        if any(self.table(name).has_batch(batch_id) for name in self.tables):
            # A replayed batch is not written again, but it must still be computed for Spark to commit its state.
            changes.write.format("noop").mode("append").save()
        # Spark disables AQE for stateful streams. The merges are stateless and need it to handle skew.
        with scoped_settings(
            changes.sparkSession, {"spark.sql.adaptive.enabled": "true"}
        ):
            self.apply(changes, batch_id)
