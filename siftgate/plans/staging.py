"""Stages an entity: the latest version of each selected record, enriched and cast to its declared types."""

import logging
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from siftgate.concurrency import run_in_parallel
from siftgate.entities import Entity
from siftgate.functions.periods import CREATED, UPDATED
from siftgate.functions.sqltext import quoted
from siftgate.operators.conform import conform_schema, declared_types
from siftgate.operators.enrich import TableProvider, join_lookups
from siftgate.operators.frames import prefilter_by_keys, hint_sort_merge
from siftgate.operators.limits import (
    VIOLATIONS_COLUMN,
    limit_violations_expr,
    list_violations,
)
from siftgate.operators.retention import retain_staging, staged_row_expires
from siftgate.operators.selection import (
    CHANGED,
    filter_candidate_versions,
    select_incremental,
)
from siftgate.operators.upsert import require_unique_keys
from siftgate.operators.versions import (
    distinct_keys,
    latest_of_packed,
    latest_packed,
    latest_per_key,
    pack_versions,
    unpack_version,
)
from siftgate.plans.tables import LOADED, STAGING, VIOLATIONS, scan_reprocess_keys
from siftgate.runs import Run
from siftgate.sources.files import materialize
from siftgate.sources.state import Transaction, Snapshot, StateStore
from siftgate.sources.warehouse import Warehouse

log = logging.getLogger(__name__)


def stage_entity(
    warehouse: Warehouse, store: StateStore, entity: Entity, run: Run
) -> DataFrame:
    """Run only the staging step: overwrite the staging table and read it back."""
    warehouse.open(entity.source_tables)
    if attempt := store.begin(run.trigger_id(entity.table(STAGING)), str(run)):
        with attempt:
            inspect_staging(attempt, entity, stage_run(warehouse, attempt, entity, run))
    return store.read(entity.table(STAGING))


def find_existing_staging(snapshot: Snapshot, table: str, run: Run) -> DataFrame | None:
    """Return the staging table that `stage_entity` loaded with the same run id and settings, or None."""
    run_id = run.trigger_id(table)
    if snapshot.finished.get(run_id, {}).get("settings") != str(run):
        return None
    return snapshot.store.snapshot_after(run_id).read(table)


def stage_run(
    warehouse: Warehouse, attempt: Transaction, entity: Entity, run: Run
) -> DataFrame:
    """Stage the records that the run selects, including quarantined ones when reprocessing.

    Rows that expire at the end of the run are written separately, so `expire_staging` need not rewrite the rest.
    """
    reprocess_keys = (
        scan_reprocess_keys(attempt.before, entity) if run.reprocess else None
    )
    records = select_records(entity, warehouse, run, reprocess_keys)
    return load_staging(
        attempt,
        entity,
        records,
        staged_row_expires(run.at) if run.goes_beyond_last_month else None,
    )


def expire_staging(
    attempt: Transaction, entity: Entity, run: Run, staged: DataFrame
) -> None:
    """Apply retention to the rows that the run staged, dropping expired ones from the staging table."""
    table = entity.table(STAGING)
    retained_dir = _folders_by_expiry(entity)["false"]
    if (attempt.folder / retained_dir).exists():
        attempt.expose(table, {retained_dir: staged})
    elif run.goes_beyond_last_month:
        attempt.replace(table, [retain_staging(staged, run.at)])


def select_records(
    entity: Entity,
    warehouse: Warehouse,
    run: Run,
    reprocess_keys: DataFrame | None = None,
) -> DataFrame:
    """Return the rows to stage for a run, before type casting.

    Record selection, duplicate counts and lookups need only a few columns, so they are computed on a narrow
    projection. The wide rows are filtered at the scan, shuffled once by key and joined last.
    """
    history = warehouse[entity.source]
    narrow_columns = [CREATED, UPDATED, *_lookup_join_columns(entity, history)]
    latest_df = latest_per_key(
        history, entity.key, narrow_columns, count_duplicates=True
    )
    selected_df = select_incremental(latest_df, entity.key, run, reprocess_keys)
    enriched_df = join_lookups(selected_df, entity.key, entity.links, warehouse).drop(
        *narrow_columns
    )
    candidates = filter_candidate_versions(
        pack_versions(history, entity.key), run, reprocess_keys
    )
    records = latest_of_packed(candidates, entity.key).join(
        hint_sort_merge(enriched_df), entity.key
    )
    # Reference the whole struct after the join, or Spark unpacks it first and the join copies column by column.
    records = records.withColumn(
        "recordstatus", F.expr("IF(version IS NULL, NULL, recordstatus)")
    )
    return unpack_version(records, entity.key)


def select_all(
    entity: Entity, warehouse: TableProvider, latest_df: DataFrame
) -> DataFrame:
    """Like `select_records`, but select every row of a `latest_packed` result and mark it as changed."""
    join_columns = [
        f"version.{quoted(name)}"
        for name in _lookup_join_columns(entity, latest_df.select("version.*"))
    ]
    changed_df = latest_df.selectExpr(
        "*", *join_columns, f"'{CHANGED}' AS recordstatus"
    )
    return unpack_version(
        join_lookups(changed_df, entity.key, entity.links, warehouse), entity.key
    )


def conform_records(
    entity: Entity, records: DataFrame, *, note_breaches: bool = False
) -> DataFrame:
    """Cast the selected rows to their declared types and decode their point columns.

    With `note_breaches`, an extra column lists the limit violations, because a numeric overflow is
    indistinguishable from a null after the cast.
    """
    types = declared_types(records, entity.type_exceptions)
    extra_exprs = (
        [
            f"{limit_violations_expr(records, types, entity.text_limits)} AS {VIOLATIONS_COLUMN}"
        ]
        if note_breaches
        else []
    )
    return conform_schema(records, types, extra_exprs)


def load_staging(
    attempt: Transaction,
    entity: Entity,
    records: DataFrame,
    expiry_expr: str | None = None,
) -> DataFrame:
    """Overwrite the entity's staging table with the records, even if there are none.

    Rows matching `expiry_expr`, a predicate that must never evaluate to null, are written to a separate directory.
    Returns all rows as read back, including `VIOLATIONS_COLUMN` for `inspect_staging`.
    """
    df = conform_records(entity, records, note_breaches=True)
    if expiry_expr is None:
        dir_names = [entity.table(LOADED)]
        loaded = attempt.keep(dir_names[0], df)
    else:
        dirs_by_expiry = _folders_by_expiry(entity)
        attempt.keep_split(
            df.withColumn("_expires", F.expr(expiry_expr)),
            "_expires",
            dirs_by_expiry,
            None,
        )
        dir_names = list(dirs_by_expiry.values())
        loaded = attempt.spark.read.schema(df.schema).parquet(
            *((attempt.folder / name).path for name in dir_names)
        )
    attempt.expose(
        entity.table(STAGING), dict.fromkeys(dir_names, loaded.drop(VIOLATIONS_COLUMN))
    )
    return loaded


def inspect_staging(attempt: Transaction, entity: Entity, loaded: DataFrame) -> None:
    """Raise on duplicate keys. Limit violations are written to the violations table and do not fail the run."""
    _, violation_count = run_in_parallel(
        attempt.spark,
        partial(require_unique_keys, loaded, [entity.key], entity.table(STAGING)),
        partial(
            _store_violations, attempt, entity, list_violations(loaded, entity.key)
        ),
    )
    if violation_count:
        log.warning(
            "%d staged value(s) are beyond their limits; see %s",
            violation_count,
            entity.table(VIOLATIONS),
        )


def load_staging_strictly(
    attempt: Transaction, entity: Entity, warehouse: Warehouse
) -> bool:
    """Stage all current records unless any value violates its limits, and return whether they were loaded.

    The violations table is overwritten either way. A rejected load leaves the existing staging table unchanged.
    """
    history = warehouse[entity.source]
    if violation_count := _store_violations(
        attempt, entity, current_violations(entity, history)
    ):
        log.error(
            "Refusing to stage %s: %d value(s) are beyond their limits",
            entity.name,
            violation_count,
        )
        return False
    records = select_all(
        entity, warehouse, latest_packed(history, entity.key, count_duplicates=True)
    )
    require_unique_keys(
        load_staging(attempt, entity, records), [entity.key], entity.table(STAGING)
    )
    return True


def current_violations(entity: Entity, history: DataFrame) -> DataFrame:
    """Return the limit violations in the latest version of each record."""
    violations_expr = limit_violations_expr(
        history, declared_types(history, entity.type_exceptions), entity.text_limits
    )
    # Violations are rare, so finding their keys first usually avoids shuffling the wide rows of all other keys.
    suspect_keys = materialize(
        distinct_keys(history.filter(f"size({violations_expr}) > 0"), entity.key),
        "suspect-keys",
    )
    latest_df = latest_per_key(prefilter_by_keys(history, suspect_keys), entity.key)
    return list_violations(
        latest_df.selectExpr(
            quoted(entity.key), f"{violations_expr} AS {VIOLATIONS_COLUMN}"
        ),
        entity.key,
    )


def _folders_by_expiry(entity: Entity) -> dict[str, str]:
    return {
        "false": f"{entity.table(STAGING)}-lasting",
        "true": f"{entity.table(STAGING)}-expiring",
    }


def _lookup_join_columns(entity: Entity, source_df: DataFrame) -> list[str]:
    """Return the source columns used as lookup join keys, excluding the entity's primary key."""
    join_keys = {lookup.matched_column for lookup in entity.links} - {entity.key}
    return [name for name in source_df.columns if name in join_keys]


def _store_violations(
    attempt: Transaction, entity: Entity, violations: DataFrame
) -> int:
    return attempt.replace(entity.table(VIOLATIONS), [violations])[0].count()
