"""Names of the state store tables, and views over them."""

from collections.abc import Callable, Iterable
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from siftgate.entities import ENTITIES, Entity
from siftgate.operators.frames import union_all
from siftgate.operators.verdicts import BAD, GOOD
from siftgate.sources.files import scratch_folder
from siftgate.sources.state import Snapshot, StateStore
from siftgate.sources.warehouse import Warehouse

# Each entity has its own staging, violations, good and bad tables. The ledger and summary tables are shared.
STAGING = "staging"
VIOLATIONS = "violations"
LEDGER = "ledger"
SUMMARY = "summary"

# The directory that holds a staging table as originally loaded, including each row's limit violations.
LOADED = "loaded"


def split_table_name(table: str) -> tuple[str, str]:
    """Split a table name into its kind and entity name. The entity name is empty for shared tables."""
    kind, _, entity_name = table.partition("_")
    return kind, entity_name


def exported_state(
    warehouse: Warehouse, entity_names: Iterable[str] | None = None
) -> dict[str, Callable[[], DataFrame]]:
    """Return loaders for a state store's initial tables, based on the warehouse's export of earlier runs.

    Includes the good and bad tables of the given entities, or of every entity in the export by default.
    """

    def read_routed_table(kind: str, entity_name: str) -> DataFrame:
        df = warehouse["routed_records"].filter(
            (F.col("table_name") == entity_name) & (F.col("routed_to") == kind)
        )
        return df.drop("table_name", "routed_to").withColumnRenamed(
            "uid", get_key_column(entity_name)
        )

    loaders = {
        LEDGER: lambda: warehouse["rule_ledger"],
        SUMMARY: lambda: warehouse["run_summary"],
    }
    for entity_name in (
        _exported_names(warehouse) if entity_names is None else entity_names
    ):
        loaders.update(
            {
                f"{kind}_{entity_name}": partial(read_routed_table, kind, entity_name)
                for kind in (GOOD, BAD)
            }
        )
    return loaders


def create_scratch_store(
    spark: SparkSession,
    warehouse: Warehouse | None = None,
    entity_names: Iterable[str] | None = None,
) -> StateStore:
    """Create a store in the shared scratch directory, either empty or seeded with the warehouse's exported state."""
    initial_tables = exported_state(warehouse, entity_names) if warehouse else None
    return StateStore(spark, scratch_folder(spark, "state").path, initial_tables)


def scan_reprocess_keys(snapshot: Snapshot, entity: Entity) -> DataFrame | None:
    """Return the entity's quarantined keys regardless of flag, or None if it has no quarantine table yet."""
    parts = snapshot.parts(entity.table(BAD))
    return union_all(part.select(entity.key) for part in parts) if parts else None


def routed_rows(
    snapshot: Snapshot, entity: Entity, columns: Iterable[str]
) -> DataFrame:
    """Union the entity's good and bad tables, selecting the key, `routed_to` and the given columns."""
    return union_all(
        snapshot.read(entity.table(kind)).select(
            entity.key, F.lit(kind).alias("routed_to"), *columns
        )
        for kind in (GOOD, BAD)
    )


def stored_keys(snapshot: Snapshot) -> DataFrame:
    """Return `store`, `scope` (the entity or rule) and `uid` for every staged, routed and ledger row."""
    dfs = []
    for table in snapshot.tables:
        kind, entity_name = split_table_name(table)
        if kind in (STAGING, GOOD, BAD):
            dfs.append(
                snapshot.read(table).select(
                    F.lit(kind), F.lit(entity_name), get_key_column(entity_name)
                )
            )
        elif kind == LEDGER:
            dfs.append(snapshot.read(table).select(F.lit(kind), "rule_id", "uid"))
    return union_all(df.toDF("store", "scope", "uid") for df in dfs)


def select_scopes(table: str, df: DataFrame) -> DataFrame:
    """Return `store` (the table kind) and `scope` (the row's rule or entity) for each row of a stored table."""
    kind, entity_name = split_table_name(table)
    scope = {LEDGER: F.col("rule_id"), SUMMARY: F.col("table_name")}.get(
        kind, F.lit(entity_name)
    )
    return df.select(F.lit(kind).alias("store"), scope.alias("scope"))


def get_key_column(entity_name: str) -> str:
    """Return the key column of an entity's stored tables, falling back to `uid` for undeclared entities."""
    return ENTITIES[entity_name].key if entity_name in ENTITIES else "uid"


def _exported_names(warehouse: Warehouse) -> list[str]:
    return [
        row.table_name
        for row in warehouse["routed_records"].select("table_name").distinct().collect()
    ]
