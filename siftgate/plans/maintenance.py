"""Maintenance jobs for the monthly run: expire state, apply data steward decisions and backfill missed months."""

from collections.abc import Callable
from datetime import date, datetime, timedelta
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from siftgate.concurrency import run_in_parallel
from siftgate.entities import Entity
from siftgate.functions.periods import Period, month_of, month_start
from siftgate.operators import retention
from siftgate.operators.frames import broadcast_if_small
from siftgate.operators.upsert import require_unique_keys
from siftgate.operators.verdicts import BAD, GOOD
from siftgate.plans.quality_run import run_quality_job
from siftgate.plans.tables import (
    LEDGER,
    STAGING,
    SUMMARY,
    get_key_column,
    split_table_name,
)
from siftgate.runs import DEFAULT_RETAIN_MONTHS, MANUAL, SCHEDULED, Run
from siftgate.sources.files import materialize
from siftgate.sources.state import Snapshot, StateStore
from siftgate.sources.warehouse import Warehouse


def expire_state(
    store: StateStore, run_time: datetime, retain_months: int = DEFAULT_RETAIN_MONTHS
) -> None:
    """Atomically apply retention to the ledger and to every staging, good and bad table."""
    run = Run(run_time, retain_months=retain_months)
    transaction = store.begin(run.trigger_id("retention"), str(run))
    if transaction is None:
        return

    def apply_retention(table: str) -> None:
        if policy := _get_retention_policy(transaction.before, table, run):
            transaction.replace(
                table, [policy(part) for part in transaction.before.parts(table)]
            )

    with transaction:
        run_in_parallel(
            store.spark,
            *(partial(apply_retention, table) for table in transaction.before.tables),
        )


def apply_decisions(
    store: StateStore, decisions: DataFrame, run_time: datetime
) -> None:
    """Atomically update `flag` on quarantined rows, matching on `table_name` and `uid`.

    The next retention run releases rows flagged true. The update is idempotent and ignores keys that are not
    quarantined. Conflicting decisions for a key raise an error. A later verdict for the key overrides its flag.
    """
    decisions = decisions.selectExpr(
        "table_name", "bigint(uid) AS uid", "boolean(flag) AS flag"
    ).distinct()
    decisions = materialize(decisions.dropna(subset=["table_name", "uid"]), "decisions")
    require_unique_keys(decisions, ["table_name", "uid"], "decisions")
    transaction = store.begin(Run(run_time).trigger_id("decisions"))
    if transaction is None:
        return

    def update_flags(table: str) -> None:
        entity_name = split_table_name(table)[1]
        entity_decisions = decisions.filter(
            F.col("table_name") == entity_name
        ).selectExpr("uid AS _uid", "flag AS _flag")
        if count := entity_decisions.count():
            join_condition = F.col(get_key_column(entity_name)) == F.col("_uid")
            flag = F.expr("IF(_uid IS NULL, flag, _flag)")
            parts = transaction.before.parts(table, for_join=True)
            joined_parts = (
                part.join(
                    broadcast_if_small(entity_decisions, count), join_condition, "left"
                )
                for part in parts
            )
            transaction.replace(
                table,
                [
                    part.withColumn("flag", flag).drop(*entity_decisions.columns)
                    for part in joined_parts
                ],
            )

    with transaction:
        quarantine_tables = (
            table
            for table in transaction.before.tables
            if split_table_name(table)[0] == BAD
        )
        run_in_parallel(
            store.spark, *(partial(update_flags, table) for table in quarantine_tables)
        )


def find_missed_months(
    state: Snapshot, entity: Entity, since: date, before: date
) -> list[date]:
    """Return the first day of each month in which no scheduled run's ingest window starts.

    The range includes the month of `since` and excludes the month of `before`.
    """
    covered_months = set()
    for summary in state.parts(SUMMARY):
        scheduled_runs = summary.filter(
            (F.col("table_name") == entity.name) & (F.col("trigger_type") == SCHEDULED)
        )
        months = scheduled_runs.selectExpr(
            f"{month_of('ingest_start_date')} AS month"
        ).distinct()
        covered_months.update(
            row.month
            for row in months.filter(
                F.col("month").between(month_start(since), before)
            ).collect()
        )
    num_months = (before.year - since.year) * 12 + before.month - since.month
    return sorted(
        {month_start(since, offset) for offset in range(num_months)} - covered_months
    )


def catch_up(
    warehouse: Warehouse,
    store: StateStore,
    entity: Entity,
    since: date,
    run_time: datetime,
    retain_months: int = DEFAULT_RETAIN_MONTHS,
) -> list[Run]:
    """Backfill each missed month with a manual run, oldest first, and return the runs.

    Run timestamps are one minute apart, starting at `run_time`. The previous month is left to its scheduled run.
    Retrying with the same arguments resumes from the first incomplete month.
    """
    runs = []
    for offset, first_day in enumerate(
        find_missed_months(
            store.snapshot(), entity, since, Run(run_time).last_month.first
        )
    ):
        month = Period.month_of(first_day)
        date_range = month.first.isoformat(), month.last.isoformat()
        runs.append(
            Run(
                run_time + timedelta(minutes=offset),
                *date_range,
                MANUAL,
                retain_months=retain_months,
            )
        )
        run_quality_job(warehouse, store, [entity], runs[-1])
    return runs


def _get_retention_policy(
    state: Snapshot, table: str, run: Run
) -> Callable[[DataFrame], DataFrame] | None:
    kind, entity_name = split_table_name(table)
    if kind == GOOD:
        window = retention.NO_MANUAL_WINDOW
        if SUMMARY in state.tables:
            window = retention.latest_manual_window(state.read(SUMMARY), entity_name)
        return partial(
            retention.retain_good,
            as_of=run.at,
            months=run.retain_months,
            manual_window=window,
        )
    return {
        STAGING: partial(retention.retain_staging, as_of=run.at),
        BAD: retention.release_quarantine,
        LEDGER: retention.prune_rule_ledger,
    }.get(kind)
