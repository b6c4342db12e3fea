"""End-to-end runs of the quality job over a Parquet warehouse, each returning a view of its output.

Every call creates a new state store in the shared scratch directory, seeded with the warehouse's exported state
unless noted otherwise. To run against a persistent store, use `run_quality_job` or the command line.
"""

import logging
from dataclasses import replace
from datetime import datetime
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from siftgate import defaults
from siftgate.entities import PAYMENT, PROJECT, REQUEST, Entity
from siftgate.functions.periods import CREATED, UPDATED
from siftgate.operators.frames import hint_sort_merge, union_all
from siftgate.operators.verdicts import BAD, GOOD
from siftgate.plans.maintenance import catch_up, expire_state
from siftgate.plans.quality_run import QualityRun, run_quality_job
from siftgate.plans.staging import stage_entity
from siftgate.plans.tables import (
    LEDGER,
    LOADED,
    STAGING,
    SUMMARY,
    VIOLATIONS,
    routed_rows,
    scan_reprocess_keys,
    select_scopes,
    create_scratch_store,
    stored_keys,
)
from siftgate.runs import DEFAULT_RETAIN_MONTHS, Run
from siftgate.sources.files import materialize
from siftgate.sources.state import Snapshot, StateStore
from siftgate.sources.warehouse import Warehouse

log = logging.getLogger(__name__)

_ROUTED_COLUMNS = (CREATED, UPDATED, "flag", "errordescriptions")


def project_monthly_run(
    spark: SparkSession, data_dir: str, run: Run = defaults.MONTHLY_RUN
) -> DataFrame:
    """Stage, validate and route last month's projects, apply retention and return the run's summary rows."""
    return _read_run_summary(_run_job(spark, data_dir, PROJECT, run), PROJECT, run)


def request_monthly_run(
    spark: SparkSession, data_dir: str, run: Run = defaults.MONTHLY_RUN
) -> DataFrame:
    """Run the monthly job for budget requests and return all rows of the good and bad tables."""
    return _read_routed_rows(_run_job(spark, data_dir, REQUEST, run), REQUEST)


def project_backfill_run(
    spark: SparkSession, data_dir: str, run: Run = defaults.BACKFILL_RUN
) -> DataFrame:
    """Manually backfill projects for a date range, exempting it from expiry, and return the good and bad rows."""
    return _read_routed_rows(_run_job(spark, data_dir, PROJECT, run), PROJECT)


def request_backfill_run(
    spark: SparkSession, data_dir: str, run: Run = defaults.REPROCESS_BACKFILL_RUN
) -> DataFrame:
    """Backfill requests, reprocess quarantined ones and return the summary, which counts the two separately."""
    return _read_run_summary(_run_job(spark, data_dir, REQUEST, run), REQUEST, run)


def request_reprocess_run(
    spark: SparkSession, data_dir: str, run: Run = defaults.REPROCESS_RUN
) -> DataFrame:
    """Reprocess quarantined requests along with last month's and return the ledger of unresolved failures."""
    return _run_job(spark, data_dir, REQUEST, run).read(LEDGER)


def project_reprocess_run(
    spark: SparkSession, data_dir: str, run: Run = defaults.REPROCESS_RUN
) -> DataFrame:
    """Reprocess quarantined projects along with last month's and return the outcome for each quarantined key."""
    warehouse = Warehouse.from_parquet(spark, data_dir)
    store = create_scratch_store(spark, warehouse, [PROJECT.name])
    quarantined_keys = scan_reprocess_keys(store.snapshot(), PROJECT).toDF("uid")
    job = QualityRun.begin(warehouse, store, PROJECT, run)
    job.complete()
    return with_key_outcomes(quarantined_keys, store, job).selectExpr(
        "uid",
        "coalesce(verdict, 'unchecked') AS outcome",
        "recordstatus",
        "errordescriptions",
        "in_good",
        "in_bad",
    )


def all_entities_run(
    spark: SparkSession, data_dir: str, run: Run = defaults.MONTHLY_RUN
) -> DataFrame:
    """Run projects and requests with a shared ledger and summary, and return row counts by store and scope."""
    warehouse = Warehouse.from_parquet(spark, data_dir)
    store = create_scratch_store(spark, warehouse)
    run_quality_job(warehouse, store, [PROJECT, REQUEST], run)
    return _count_by_scope(_current_scopes(store.snapshot()), "row_count")


def cross_entity_rules_run(
    spark: SparkSession, data_dir: str, run: Run = defaults.MONTHLY_RUN
) -> DataFrame:
    """Run all three entities with their approved cross-entity draft rules and return the records this run routed."""
    warehouse = Warehouse.from_parquet(spark, data_dir)
    store = create_scratch_store(spark, warehouse)
    jobs = run_quality_job(
        warehouse, store, [PROJECT, REQUEST, PAYMENT], run, with_drafts=True
    )

    def get_newly_routed_rows(job: QualityRun) -> DataFrame:
        routed_df = routed_rows(
            store.snapshot(), job.entity, ["flag", "errordescriptions"]
        )
        failed_rules_expr = "bigint(size(filter(results.recordcount, count -> count > 0))) AS failed_rules"
        validation = job.checked.judgement
        validated_df = validation.records.filter(str(validation.routes)).selectExpr(
            "uid", failed_rules_expr
        )
        joined_df = routed_df.withColumnRenamed(job.entity.key, "uid").join(
            hint_sort_merge(validated_df), "uid"
        )
        return joined_df.select(F.lit(job.entity.name).alias("table_name"), "*")

    return union_all(map(get_newly_routed_rows, jobs))


def rebuild_and_roll_forward(
    spark: SparkSession,
    data_dir: str,
    rebuild: Run = defaults.REBUILD_RUN,
    run: Run = defaults.REPROCESS_RUN,
) -> DataFrame:
    """Rebuild lost request state from point-in-time history, run the next month and return the good and bad rows."""
    warehouse = Warehouse.from_parquet(spark, data_dir)
    store = create_scratch_store(spark)
    run_quality_job(warehouse.as_of(rebuild.at), store, [REQUEST], rebuild)
    reopened_store = StateStore(spark, store.root.path)
    run_quality_job(warehouse, reopened_store, [REQUEST], run)
    staged_columns = [
        "recordstatus",
        "duplicatedcount",
        CREATED,
        UPDATED,
        "project_projectid",
    ]
    payload_columns = [
        "budgetrequested",
        "approveddate",
        "projectname",
        "coordinatorname",
        "costcenterid",
    ]
    return routed_rows(
        reopened_store.snapshot(),
        REQUEST,
        ["errordescriptions", *staged_columns, *payload_columns],
    )


def check_and_route_projects(
    spark: SparkSession, data_dir: str, run: Run = defaults.MONTHLY_RUN
) -> DataFrame:
    """Validate and route last month's projects, skipping retention, and return this run's rows with their errors."""
    warehouse = Warehouse.from_parquet(spark, data_dir)
    store = create_scratch_store(spark, warehouse, [PROJECT.name])
    job = QualityRun.begin(warehouse, store, PROJECT, run)
    with job.attempt:
        job.route(expire=False)
    routed_df = routed_rows(
        store.snapshot(),
        PROJECT,
        ["flag", "errordescriptions", "recordstatus", "duplicatedcount"],
    )
    # Rows from the exported state were not staged by this run, so their status is null.
    return routed_df.filter("recordstatus IS NOT NULL")


def resume_interrupted_run(
    spark: SparkSession, data_dir: str, run: Run = defaults.REPROCESS_RUN
) -> DataFrame:
    """Simulate recovery: stop a run before its summary, resume it, resubmit it and return the full summary table."""
    warehouse = Warehouse.from_parquet(spark, data_dir)
    store = create_scratch_store(spark, warehouse, [PROJECT.name])
    QualityRun.begin(warehouse, store, PROJECT, run).route()

    reopened_store = StateStore(spark, store.root.path, store.opening)
    run_quality_job(warehouse, reopened_store, [PROJECT], run)
    run_quality_job(warehouse, reopened_store, [PROJECT], run)
    return reopened_store.read(SUMMARY)


def catch_up_missed_months(
    spark: SparkSession, data_dir: str, at: datetime = defaults.CATCH_UP_TIME
) -> DataFrame:
    """Backfill each month that the project schedule missed and return the counts and ledger size after each run."""
    warehouse = Warehouse.from_parquet(spark, data_dir)
    store = create_scratch_store(spark, warehouse, [PROJECT.name])
    columns = [
        "ingest_start_date AS month_start",
        "trigger_id",
        "goodcount",
        "badcount",
    ]
    summaries = [
        store.read(SUMMARY).filter("false").selectExpr(*columns, "0L AS ledger_rows")
    ]
    for run in catch_up(warehouse, store, PROJECT, defaults.SCHEDULE_START, at):
        ledger_count = (
            store.snapshot_after(run.trigger_id(PROJECT.name)).read(LEDGER).count()
        )
        summaries.append(
            _read_run_summary(store, PROJECT, run).selectExpr(
                *columns, f"{ledger_count}L AS ledger_rows"
            )
        )
    return union_all(summaries).distinct()


def full_history_check(
    spark: SparkSession, data_dir: str, run: Run = defaults.FIRST_LOAD_RUN
) -> DataFrame:
    """Run the initial load, validating every project from empty state, and return per-rule metrics."""
    warehouse = Warehouse.from_parquet(spark, data_dir)
    store = create_scratch_store(spark)
    job = QualityRun.begin(warehouse, store, PROJECT, run)
    job.complete()
    rule_metrics = job.checked.judgement.results.groupBy("rule_id").agg(
        F.expr("count(*) AS checked"),
        F.expr("count_if(recordcount > 0) AS failed"),
        F.expr("count_if(recordcount IS NULL) AS undecided"),
        F.expr("coalesce(sum(recordcount), 0) AS total_count"),
    )
    return (
        rule_metrics.join(warehouse["ref_rule"], "rule_id", "left")
        .join(store.read(LEDGER).groupBy("rule_id").count(), "rule_id", "left")
        .selectExpr(
            "rule_id",
            "business_rule_id",
            *rule_metrics.columns[1:],
            "coalesce(count, 0) AS ledger_rows",
        )
    )


def empty_window_run(
    spark: SparkSession, data_dir: str, run: Run = defaults.IDLE_MONTH_RUN
) -> DataFrame:
    """Run a month with no changes over a populated staging table and return its summary and remaining row counts.

    The run must still truncate staging, write its summary and apply retention.
    """
    warehouse = Warehouse.from_parquet(spark, data_dir)
    store = create_scratch_store(spark, warehouse, [REQUEST.name])
    stage_entity(warehouse, store, REQUEST, defaults.REPROCESS_BACKFILL_RUN)
    job = QualityRun.begin(warehouse, store, REQUEST, run)
    job.complete()
    return _read_run_summary(store, REQUEST, run).selectExpr(
        "*",
        f"{job.checked.staged.count()}L AS staged_rows",
        f"{store.read(REQUEST.table(GOOD)).count()}L AS good_rows",
    )


def onboard_payment_entity(
    spark: SparkSession, data_dir: str, run: Run = defaults.MONTHLY_RUN
) -> DataFrame:
    """Run the first job for payments, a declarative entity with no custom code, and return the routed payments."""
    store = create_scratch_store(spark)
    run_quality_job(Warehouse.from_parquet(spark, data_dir), store, [PAYMENT], run)
    staged_columns = ["projectid", "project_projectid", "duplicatedcount"]
    validation_columns = ["flag", "errordescriptions"]
    routed_df = routed_rows(
        store.snapshot(), PAYMENT, [*staged_columns, *validation_columns]
    )
    return routed_df.select(
        PAYMENT.key, *staged_columns, "routed_to", *validation_columns
    )


def retention_run(
    spark: SparkSession,
    data_dir: str,
    at: datetime = defaults.MONTHLY_RUN.at,
    retain_months: int = DEFAULT_RETAIN_MONTHS,
) -> DataFrame:
    """Apply retention to the exported state and a project backfill's staging table, and return the retained keys."""
    store = _state_after_backfill(Warehouse.from_parquet(spark, data_dir))
    expire_state(store, at, retain_months)
    return stored_keys(store.snapshot())


def purge_expired_storage(
    spark: SparkSession,
    data_dir: str,
    at: datetime = defaults.MONTHLY_RUN.at,
    retain_months: int = DEFAULT_RETAIN_MONTHS,
) -> DataFrame:
    """Write, expire and purge the state used by `retention_run`, and count rows before, after and still on disk."""
    store = _state_after_backfill(Warehouse.from_parquet(spark, data_dir))
    store.adopt_opening()
    counts = materialize(
        _count_by_scope(_current_scopes(store.snapshot()), "rows_before"), "counts"
    )
    expire_state(store, at, retain_months)
    log.info("Purging freed %d bytes", store.purge())

    scopes_after_purge = {
        "rows_kept": _current_scopes(store.snapshot()),
        "rows_in_storage": _stored_scopes(store),
    }
    for count_column, df in scopes_after_purge.items():
        counts = counts.join(
            _count_by_scope(df, count_column), ["store", "scope"], "left"
        )
    return counts.fillna(0)


def with_key_outcomes(keys: DataFrame, store: StateStore, job: QualityRun) -> DataFrame:
    """Add a completed run's outcome to each `uid`: its `verdict` and errors, if any, plus `in_good` and `in_bad`."""
    results = job.checked.judgement.verdicts.selectExpr(
        "* EXCEPT (flag)", "IF(flag, 'passed', 'failed') AS verdict"
    )
    outcomes = keys.join(hint_sort_merge(results), "uid", "left")
    for kind in (GOOD, BAD):
        routed_keys = store.read(job.entity.table(kind)).selectExpr(
            f"{job.entity.key} AS uid", f"true AS in_{kind}"
        )
        outcomes = outcomes.join(hint_sort_merge(routed_keys), "uid", "left")
    return outcomes.fillna({"in_good": False, "in_bad": False})


def _state_after_backfill(warehouse: Warehouse) -> StateStore:
    """Create a store from the exported state and stage a project backfill with all source columns and no lookups."""
    store = create_scratch_store(warehouse.spark, warehouse)
    stage_entity(warehouse, store, replace(PROJECT, links=()), defaults.BACKFILL_RUN)
    return store


def _current_scopes(snapshot: Snapshot) -> DataFrame:
    return union_all(
        select_scopes(table, part)
        for table in snapshot.tables
        for part in snapshot.parts(table)
    )


def _stored_scopes(store: StateStore) -> DataFrame:
    """Return the scope of each row in every table directory of the store, including superseded ones."""
    dfs = []
    for run_dir in (store.root / name for name in store.root.children("run-")):
        for name in map(unquote, run_dir.children()):
            table = (
                name.replace(LOADED, STAGING, 1)
                if name.startswith(LOADED)
                else name.rpartition("-")[0]
            )
            dfs.append(
                select_scopes(table, store.spark.read.parquet((run_dir / name).path))
            )
    return union_all(dfs)


def _count_by_scope(df: DataFrame, count_column: str) -> DataFrame:
    return (
        df.filter(F.col("store") != VIOLATIONS)
        .groupBy("store", "scope")
        .agg(F.count("*").alias(count_column))
    )


def _run_job(
    spark: SparkSession, data_dir: str, entity: Entity, run: Run
) -> StateStore:
    warehouse = Warehouse.from_parquet(spark, data_dir)
    store = create_scratch_store(spark, warehouse, [entity.name])
    run_quality_job(warehouse, store, [entity], run)
    return store


def _read_run_summary(store: StateStore, entity: Entity, run: Run) -> DataFrame:
    return store.read(SUMMARY).filter(
        F.col("trigger_id") == run.trigger_id(entity.name)
    )


def _read_routed_rows(store: StateStore, entity: Entity) -> DataFrame:
    return routed_rows(store.snapshot(), entity, _ROUTED_COLUMNS).withColumnRenamed(
        entity.key, "uid"
    )
