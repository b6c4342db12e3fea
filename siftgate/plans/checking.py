"""Validates staged records against the rule catalog. Shared by runs, dry runs, rule trials and streaming jobs."""

import logging
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import DataFrame, Row

from siftgate.entities import ENTITIES, Entity
from siftgate.operators.rules import drop_context_results, run_sql_rules
from siftgate.operators.summary import TOTALS, run_counts
from siftgate.operators.verdicts import aggregate_record_verdicts, require_sound_results
from siftgate.plans.staging import conform_records, select_records
from siftgate.plans.tables import STAGING
from siftgate.runs import Run
from siftgate.sources.catalog import SqlRule, load_rules
from siftgate.sources.files import materialize, scratch_folder
from siftgate.sources.warehouse import Warehouse

log = logging.getLogger(__name__)


@dataclass
class CheckOutcome:
    """Materialized validation output, one row per record. If `routes` is false, it has results but no verdicts."""

    records: DataFrame
    routes: bool

    @property
    def results(self) -> DataFrame:
        """Rule results, with one row per validated record and rule."""
        return self.records.selectExpr("uid", "inline(results)", "recordstatus")

    @property
    def verdicts(self) -> DataFrame:
        """The `uid`, `flag`, `recordstatus` and `errordescriptions` of each record."""
        return self.records.drop("results", "received").filter(str(self.routes))

    @property
    def totals(self) -> dict[str, int]:
        """Good and bad verdict counts, with reprocessed records counted separately."""
        return {name: self._overview[name] * self.routes for name in TOTALS}

    @property
    def rule_ids(self) -> tuple[str, str]:
        """The minimum and maximum rule id in the results."""
        return self._overview.lowest, self._overview.highest

    @cached_property
    def _overview(self) -> Row:
        id_range_aggs = [
            "min(array_min(results.rule_id)) AS lowest",
            "max(array_max(results.rule_id)) AS highest",
        ]
        return run_counts(self.records, *id_range_aggs).first()


def evaluate_results(
    results: DataFrame,
    warehouse: Warehouse,
    write: Callable[..., DataFrame] | None = None,
) -> CheckOutcome:
    """Aggregate rule results into a verdict per record, raising on duplicate rule ids or invalid result keys.

    `write(df, check)` persists the outcome, by default to a scratch folder. An empty rule reference is treated as
    invalid and produces no verdicts.
    """
    write = write or scratch_folder(warehouse.spark, "verdicts").write_table
    records = write(
        aggregate_record_verdicts(
            drop_context_results(results), warehouse.rule_reference
        ),
        require_sound_results,
    )
    if not warehouse.has_rule_reference:
        log.warning("The rule reference is empty, so no record is routed")
    return CheckOutcome(records, warehouse.has_rule_reference)


def preview_rule_results(
    warehouse: Warehouse,
    entity: Entity,
    run: Run,
    reprocess_keys: DataFrame | None = None,
) -> DataFrame:
    """Return the rule results that a run would produce, without modifying any state."""
    rules = load_rules(warehouse["rule_catalog"], entity.name)
    staging = stage_for_rules(warehouse, entity, run, rules, reprocess_keys)
    return evaluate_results(run_sql_rules(staging, rules), warehouse).results


def stage_for_rules(
    warehouse: Warehouse,
    entity: Entity,
    run: Run,
    rules: Sequence[SqlRule],
    reprocess_keys: DataFrame | None = None,
) -> dict[str, DataFrame]:
    """Materialize temporary staging tables, with all columns, for the entity and any others the rules reference."""
    staging = {}
    for staged_entity in (
        entity,
        *get_referenced_entities(rules, ENTITIES, besides=entity),
    ):
        warehouse.open(staged_entity.source_tables)
        records = select_records(
            staged_entity,
            warehouse,
            run,
            reprocess_keys if staged_entity is entity else None,
        )
        staging[staged_entity.table(STAGING)] = materialize(
            conform_records(staged_entity, records), "dry-run-staging"
        )
    return staging


def get_referenced_entities(
    rules: Sequence[SqlRule], entities: Mapping[str, Entity], besides: Entity
) -> list[Entity]:
    """Return the entities whose staging table any of the rules may read, excluding `besides`."""
    candidates = (entity for name, entity in entities.items() if name != besides.name)
    return [
        entity
        for entity in candidates
        if any(rule.may_read(entity.table(STAGING)) for rule in rules)
    ]
