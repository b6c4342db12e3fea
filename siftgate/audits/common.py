"""Base views shared by the audit reports."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from siftgate.entities import PROJECT, REQUEST, Entity
from siftgate.functions.periods import VERSION_TIME
from siftgate.operators.frames import hint_sort_merge
from siftgate.operators.verdicts import BAD, GOOD
from siftgate.operators.versions import latest_per_key
from siftgate.sources.warehouse import Warehouse

# The entities whose earlier runs are in the exported state.
ROUTED_ENTITIES = (PROJECT, REQUEST)
# In the ledger, only the first letter of a rule id identifies which entity a uid belongs to.
RULE_ENTITY_EXPR = f"CASE left(rule_id, 1) WHEN 'P' THEN '{PROJECT.name}' WHEN 'R' THEN '{REQUEST.name}' END"


def current(
    warehouse: Warehouse, entity: Entity, columns: Sequence[str] | None = None
) -> DataFrame:
    """Return the key and the selected columns of each record's latest version."""
    return latest_per_key(warehouse[entity.source], entity.key, columns)


def with_entity_label(df: DataFrame, entity: Entity) -> DataFrame:
    """Prepend a `table_name` column and rename the key to `uid`, so that entities can be unioned."""
    return df.select(F.lit(entity.name).alias("table_name"), "*").withColumnRenamed(
        entity.key, "uid"
    )


def read_quarantine(warehouse: Warehouse, entity: Entity) -> DataFrame:
    """Return the entity's quarantined rows from the exported state, one per `uid`."""
    return warehouse["routed_records"].filter(
        (F.col("table_name") == entity.name) & (F.col("routed_to") == BAD)
    )


def with_quarantine_flag(
    df: DataFrame, warehouse: Warehouse, entity: Entity
) -> DataFrame:
    """Add `quarantined`, true if the key is in quarantine regardless of its `flag`. Keys in `df` must be unique."""
    quarantine_df = read_quarantine(warehouse, entity).selectExpr(
        f"uid AS {entity.key}", "true AS quarantined"
    )
    return df.join(hint_sort_merge(quarantine_df), entity.key, "left").fillna(
        {"quarantined": False}
    )


def open_failures(warehouse: Warehouse) -> DataFrame:
    """Return `table_name`, `uid` and `rule_id` of the ledger's open entries for projects and requests."""
    return (
        warehouse["rule_ledger"]
        .filter("recordcount > 0")
        .selectExpr(f"{RULE_ENTITY_EXPR} AS table_name", "uid", "rule_id")
        .filter("table_name IS NOT NULL")
    )


def get_previous_verdicts(warehouse: Warehouse, entity: Entity) -> DataFrame:
    """Return each exported record's key, `was_quarantined` flag and checked version's timestamp (`judged_version`)."""
    routed_df = warehouse["routed_records"].filter(F.col("table_name") == entity.name)
    return (
        routed_df.filter(F.col("routed_to").isin(GOOD, BAD))
        .groupBy(F.col("uid").alias(entity.key))
        .agg(
            F.expr(f"bool_or(routed_to = '{BAD}') AS was_quarantined"),
            F.expr(f"max({VERSION_TIME}) AS judged_version"),
        )
    )
