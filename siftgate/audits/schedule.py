"""Audits of completed and submitted runs: window coverage, backfill previews and retention previews."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from siftgate import defaults
from siftgate.audits.common import (
    ROUTED_ENTITIES,
    current,
    with_entity_label,
    with_quarantine_flag,
)
from siftgate.entities import ENTITIES
from siftgate.functions.periods import (
    CREATED,
    UPDATED,
    VERSION_TIME,
    changed_between,
    date_literal,
    month_of,
    month_start,
)
from siftgate.operators.frames import join_many_to_one, union_all
from siftgate.operators.retention import good_row_is_retained, with_manual_window
from siftgate.operators.summary import resolve_windows, run_header
from siftgate.operators.verdicts import GOOD
from siftgate.sources.files import materialize
from siftgate.sources.warehouse import Warehouse, scan_source

MAX_PREVIEW_MONTHS = 12

_IN_MANUAL_WINDOW = changed_between("window_start", "window_last")


def resolve_run_headers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ID, local trigger time and validated ingest window of each submitted run.

    `window_end` is exclusive: midnight after the last day of the window.
    """
    return run_header(
        resolve_windows(scan_source(spark, data_dir, "run_triggers"))
    ).selectExpr(
        "run_id",
        "trigger_id",
        "trigger_timestamp",
        "is_valid",
        "reprocess",
        "ingest_start_date",
        "ingest_end_date",
        "CAST(date_add(ingest_end_date, 1) AS TIMESTAMP_NTZ) AS window_end",
        "ingest_year",
        "ingest_month",
    )


def latest_manual_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each entity's latest manual window and the number of good rows it exempts from expiry."""
    warehouse = Warehouse.from_parquet(spark, data_dir)
    routed_counts = _count_by_days(
        warehouse["routed_records"], "table_name", "routed_to"
    )
    entity_names = spark.range(1).select(
        F.explode(F.lit(list(ENTITIES))).alias("table_name")
    )
    return (
        with_manual_window(
            routed_counts.unionByName(entity_names, allowMissingColumns=True),
            warehouse["run_summary"],
        )
        .groupBy("table_name", "window_start", "window_last")
        .agg(
            F.expr(
                f"sum(IF(routed_to = '{GOOD}' AND {_IN_MANUAL_WINDOW}, records, 0)) AS good_rows_inside"
            )
        )
    )


def retention_preview(
    spark: SparkSession, data_dir: str, as_of: date = defaults.AS_OF
) -> DataFrame:
    """Count the good rows each retention period would keep, expire, or keep only because the predicate is null."""
    warehouse = Warehouse.from_parquet(spark, data_dir)
    good_counts = _count_by_days(
        warehouse["routed_records"].filter(F.col("routed_to") == GOOD),
        "table_name",
        "flag",
    )
    return (
        with_manual_window(good_counts, warehouse["run_summary"])
        .selectExpr("*", f"explode(sequence(1, {MAX_PREVIEW_MONTHS})) AS retain_months")
        .withColumn(
            "retained",
            F.expr(good_row_is_retained(as_of, "retain_months", _IN_MANUAL_WINDOW)),
        )
        .groupBy("table_name", "retain_months")
        .agg(
            F.expr("sum(IF(retained, records, 0)) AS kept"),
            F.expr("sum(IF(NOT retained, records, 0)) AS expired"),
            F.expr("sum(IF(retained IS NULL, records, 0)) AS kept_by_null"),
        )
    )


def changes_never_checked(
    spark: SparkSession, data_dir: str, as_of: date = defaults.AS_OF
) -> DataFrame:
    """Find records whose current version was never validated: it has no timestamp, or no later run covered its dates.

    Changes since the start of the previous month are not yet due and are excluded.
    """
    warehouse = Warehouse.from_parquet(spark, data_dir)
    windows = warehouse["run_summary"].filter("ingest_start_date <= ingest_end_date")
    windows = windows.groupBy("table_name", "ingest_start_date", "ingest_end_date").agg(
        F.max("trigger_timestamp").alias("checked_at")
    )
    # Explode the windows into days to replace a range join with two equi-joins.
    latest_checks = (
        windows.selectExpr(
            "table_name",
            "checked_at",
            "explode(sequence(ingest_start_date, ingest_end_date)) AS day",
        )
        .groupBy("table_name", "day")
        .agg(F.max("checked_at").alias("checked_at"))
    )
    unchecked = []
    for entity in ROUTED_ENTITIES:
        checks = latest_checks.filter(F.col("table_name") == entity.name).drop(
            "table_name"
        )
        records = current(warehouse, entity, [CREATED, UPDATED]).selectExpr(
            entity.key,
            f"{VERSION_TIME} AS version_time",
            *(f"CAST({column} AS DATE)" for column in (CREATED, UPDATED)),
        )
        records = records.filter(
            f"(version_time < {date_literal(month_start(as_of, -1))}) IS NOT FALSE"
        )
        for column in (CREATED, UPDATED):
            records = join_many_to_one(records, checks, column, "day")
            records = records.filter("(checked_at >= version_time) IS NOT TRUE").drop(
                *checks.columns, column
            )
        unchecked.append(with_entity_label(records, entity))
    return union_all(unchecked).withColumn(
        "finding", F.expr("IF(version_time IS NULL, 'no_time', 'no_run')")
    )


def backfill_preview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the current records each submitted run would stage as changed, reprocessed or context.

    Records are pre-aggregated by created and updated date, then joined only to runs that overlap those months.
    """
    warehouse = Warehouse.from_parquet(spark, data_dir)
    runs = (
        resolve_windows(warehouse["run_triggers"])
        .filter(
            F.col("is_valid")
            & F.col("table_name").isin([entity.name for entity in ROUTED_ENTITIES])
        )
        .withColumn(
            "last_month", F.expr(f"add_months({month_of('trigger_timestamp')}, -1)")
        )
    )
    records = union_all(
        with_entity_label(
            with_quarantine_flag(
                current(warehouse, entity, [CREATED, UPDATED]), warehouse, entity
            ),
            entity,
        )
        for entity in ROUTED_ENTITIES
    )
    daily_counts = materialize(
        _count_by_days(records, "table_name", "quarantined"), "records-by-days"
    )
    backlog = (
        daily_counts.filter("quarantined")
        .groupBy("table_name")
        .agg(F.sum("records").alias("backlog"))
    )
    return (
        runs.join(_count_matches_per_run(daily_counts, runs), "run_id", "left")
        .join(backlog, "table_name", "left")
        .fillna(0, ["changed", "changed_in_quarantine", "context", "backlog"])
        .selectExpr(
            "run_id",
            "table_name",
            "changed AS dm_records",
            "IF(reprocess, backlog - changed_in_quarantine, 0L) AS re_records",
            "context AS na_records",
        )
    )


def _count_matches_per_run(daily_counts: DataFrame, runs: DataFrame) -> DataFrame:
    """For each run, count the records `changed` in its window, their quarantined subset, and its `context` records."""
    end_date = "greatest(ingest_start_date, ingest_end_date)"
    window_months = (
        f"sequence({month_of('ingest_start_date')}, {end_date}, INTERVAL 1 MONTH)"
    )
    runs_by_month = runs.selectExpr(
        "*", f"explode(array_union({window_months}, array(last_month))) AS month"
    )
    record_months = f"array_distinct(array({month_of(CREATED)}, {month_of(UPDATED)}))"
    counts_by_month = daily_counts.selectExpr("*", f"explode({record_months}) AS month")

    # A record can join to a run on two months. To avoid double counting, use its created month if the created
    # date is in the run's window or context month, and its updated month otherwise.
    created_in_scope = f"{CREATED} BETWEEN ingest_start_date AND ingest_end_date OR {month_of(CREATED)} = last_month"
    attribution_month = month_of(f"IF({created_in_scope}, {CREATED}, {UPDATED})")
    in_window = changed_between("ingest_start_date", "ingest_end_date")
    is_context = f"{changed_between('last_month', 'last_day(last_month)')} AND NOT (reprocess AND quarantined)"
    return (
        counts_by_month.join(runs_by_month, ["table_name", "month"])
        .filter(f"month = {attribution_month}")
        .groupBy("run_id")
        .agg(
            F.expr(f"sum(IF({in_window}, records, 0)) AS changed"),
            F.expr(
                f"sum(IF({in_window} AND quarantined, records, 0)) AS changed_in_quarantine"
            ),
            F.expr(
                f"sum(IF({in_window} IS NOT TRUE AND {is_context}, records, 0)) AS context"
            ),
        )
    )


def _count_by_days(df: DataFrame, *group_columns: str) -> DataFrame:
    """Count `records` per group by created and updated date. Periods span whole days, so daily grain is sufficient."""
    date_columns = [
        F.col(column).cast("date").alias(column) for column in (CREATED, UPDATED)
    ]
    return df.groupBy(*group_columns, *date_columns).agg(F.count("*").alias("records"))
