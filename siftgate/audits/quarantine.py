"""Quarantine backlog audits: aging, ownership and consistency across the state tables."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from siftgate import defaults
from siftgate.audits.common import (
    ROUTED_ENTITIES,
    current,
    open_failures,
    read_quarantine,
    with_quarantine_flag,
)
from siftgate.entities import PROJECT, REQUEST
from siftgate.functions.coercion import finite_or_null
from siftgate.functions.periods import VERSION_TIME, date_literal, month_number
from siftgate.functions.text import ascii_lower, trim_to_null
from siftgate.operators.frames import hint_sort_merge, union_all
from siftgate.operators.verdicts import BAD, GOOD
from siftgate.sources.files import materialize
from siftgate.sources.warehouse import Warehouse

# SQL predicate for each inconsistency that an interrupted run or a manual edit can cause.
_VIOLATION_CONDITIONS = {
    "in_both": "in_good AND in_bad",
    "good_with_failure": "in_good AND open_failures > 0",
    "bad_without_failure": "in_bad AND open_failures = 0",
    "failure_not_routed": "open_failures > 0 AND NOT (in_good OR in_bad)",
    "wrong_flag": "wrong_flag",
}
_FLAG_MISMATCH = f"CASE routed_to WHEN '{GOOD}' THEN flag IS NOT TRUE WHEN '{BAD}' THEN flag IS NOT FALSE END"


def quarantine_aging(
    spark: SparkSession, data_dir: str, as_of: date = defaults.AS_OF
) -> DataFrame:
    """Count quarantined records by age in months and source state: gone, unchanged or edited (worth revalidating)."""
    warehouse = Warehouse.from_parquet(spark, data_dir)
    backlog = []
    for entity in ROUTED_ENTITIES:
        latest_times = warehouse[entity.source].groupBy(
            F.col(entity.key).alias("source_key")
        )
        latest_times = latest_times.agg(F.expr(f"max({VERSION_TIME}) AS source_time"))
        quarantined = read_quarantine(warehouse, entity).filter("flag IS NOT TRUE")
        backlog.append(
            quarantined.join(
                hint_sort_merge(latest_times),
                F.col("uid") == F.col("source_key"),
                "left",
            )
        )
    aging = union_all(backlog).selectExpr(
        "table_name",
        f"{month_number(date_literal(as_of))} - {month_number(VERSION_TIME)} AS age_months",
        f"""CASE WHEN source_key IS NULL THEN 'gone'
                 WHEN coalesce(source_time > {VERSION_TIME}, source_time IS NOT NULL) THEN 'edited'
                 ELSE 'unchanged' END AS source_state""",
    )
    return aging.groupBy(*aging.columns).agg(F.count("*").alias("records"))


def state_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile the good, bad and ledger tables, returning one row per record and inconsistency."""
    warehouse = Warehouse.from_parquet(spark, data_dir)
    routed = warehouse["routed_records"].filter(
        F.col("table_name").isin([entity.name for entity in ROUTED_ENTITIES])
    )
    record_states = (
        routed.unionByName(open_failures(warehouse), allowMissingColumns=True)
        .groupBy("table_name", "uid")
        .agg(
            F.expr(f"bool_or(routed_to <=> '{GOOD}') AS in_good"),
            F.expr(f"bool_or(routed_to <=> '{BAD}') AS in_bad"),
            F.expr(f"bool_or({_FLAG_MISMATCH}) AS wrong_flag"),
            F.count("rule_id").alias("open_failures"),
        )
    )
    checks_sql = ", ".join(
        f"IF({condition}, '{name}', NULL)"
        for name, condition in _VIOLATION_CONDITIONS.items()
    )
    violations = record_states.selectExpr(
        "table_name", "uid", f"explode(array({checks_sql})) AS problem", "open_failures"
    )
    return violations.filter("problem IS NOT NULL")


def unit_quality_scorecard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up total and quarantined project counts and budgets by unit, by province and overall."""
    warehouse = Warehouse.from_parquet(spark, data_dir)
    owner_columns = ["responsibleprovinceid", "responsibleunitid"]
    amount = f"coalesce({finite_or_null('investbudgetamount')}, 0D)"
    unit_metrics = (
        with_quarantine_flag(
            current(warehouse, PROJECT, [*owner_columns, "investbudgetamount"]),
            warehouse,
            PROJECT,
        )
        .groupBy(*owner_columns)
        .agg(
            F.expr("count(*) AS projects"),
            F.expr("count_if(quarantined) AS quarantined"),
            F.expr(f"sum({amount}) AS budget"),
            F.expr(f"sum(IF(quarantined, {amount}, 0D)) AS quarantined_budget"),
        )
    )
    sums = [
        F.expr(f"coalesce(sum({name}), 0) AS {name}")
        for name in unit_metrics.columns
        if name not in owner_columns
    ]
    grains = {"unit": owner_columns, "province": owner_columns[:1], "total": []}
    rollups = (
        unit_metrics.groupBy(*keys).agg(F.lit(grain).alias("grain"), *sums)
        for grain, keys in grains.items()
    )
    return union_all(rollups, pad=True).selectExpr(
        "grain",
        *owner_columns,
        "projects",
        "quarantined",
        "try_divide(quarantined, projects) AS quarantined_share",
        "budget",
        "quarantined_budget",
    )


def top_failing_editors(
    spark: SparkSession, data_dir: str, top_n: int = 5
) -> DataFrame:
    """Return the top N editors for each request rule, ranked by open failures on their requests."""
    warehouse = Warehouse.from_parquet(spark, data_dir)
    editor = ascii_lower(
        f"coalesce({trim_to_null('updatedby')}, {trim_to_null('createdby')})"
    )
    requests = current(
        warehouse, REQUEST, ["createdby", "updatedby"]
    ).withColumnRenamed(REQUEST.key, "uid")
    failure_counts = (
        open_failures(warehouse)
        .filter(F.col("table_name") == REQUEST.name)
        .join(hint_sort_merge(requests), "uid")
        .groupBy("rule_id", F.expr(f"{editor} AS editor"))
        .agg(F.count("*").alias("open_failures"))
        .filter("editor IS NOT NULL")
    )
    failure_counts = materialize(failure_counts, "editor-failures")
    # Compute only the rank over this window so Spark can apply the top-N limit per task before the shuffle.
    rank = F.row_number().over(
        Window.partitionBy("rule_id").orderBy(F.desc("open_failures"), "editor")
    )
    top_editors = failure_counts.withColumn("place", rank).filter(
        F.col("place") <= top_n
    )
    totals = failure_counts.groupBy("rule_id").agg(
        F.sum("open_failures").alias("total")
    )
    return top_editors.join(totals, "rule_id").selectExpr(
        "rule_id",
        "place",
        "editor",
        "open_failures",
        "open_failures / total AS rule_share",
    )
