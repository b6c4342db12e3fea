"""The data quality job for one entity: stage, validate, route, summarise and apply retention."""

from __future__ import annotations

import logging
from collections.abc import Callable, Iterable
from functools import cached_property, partial
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from siftgate.concurrency import run_in_parallel
from siftgate.entities import Entity
from siftgate.functions.periods import Period, changed_in
from siftgate.operators import retention
from siftgate.operators.frames import broadcast_if_small, union_all
from siftgate.operators.limits import VIOLATIONS_COLUMN
from siftgate.operators.rules import run_sql_rules
from siftgate.operators.summary import run_summary, with_run_header
from siftgate.operators.upsert import upsert_rule_ledger, exclude_keys
from siftgate.operators.verdicts import BAD, GOOD, join_rule_metadata, route
from siftgate.plans.checking import (
    CheckOutcome,
    get_referenced_entities,
    evaluate_results,
)
from siftgate.plans.staging import (
    expire_staging,
    inspect_staging,
    stage_entity,
    stage_run,
    find_existing_staging,
)
from siftgate.plans.tables import LEDGER, STAGING, SUMMARY, split_table_name
from siftgate.runs import Run
from siftgate.sources.catalog import SqlRule, load_rules, require_distinct_stated_ids
from siftgate.sources.files import Buckets
from siftgate.sources.state import Transaction, StateStore
from siftgate.sources.warehouse import Warehouse

log = logging.getLogger(__name__)


def run_quality_job(
    warehouse: Warehouse,
    store: StateStore,
    entities: Iterable[Entity],
    run: Run,
    *,
    with_drafts: bool = False,
) -> list[QualityRun]:
    """Run the full job for each entity sequentially on shared state, and return the runs completed by this call.

    `with_drafts` includes approved rules from the draft catalog. A rule may read any staging table: tables for the
    given entities are loaded before any rule runs, and all others are read from stored state.

    After a failure, retry with the same arguments: completed entities are skipped, and the
    interrupted entity resumes from the last table it wrote.
    """
    entities = {entity.name: entity for entity in entities}
    warehouse.open(
        [
            "rule_catalog",
            "ref_rule",
            *(name for entity in entities.values() for name in entity.source_tables),
        ]
    )
    drafts = warehouse["draft_catalog"] if with_drafts else None
    rules = {
        name: load_rules(warehouse["rule_catalog"], name, drafts) for name in entities
    }
    require_distinct_stated_ids(
        rule for entity_rules in rules.values() for rule in entity_rules
    )
    for name, entity in entities.items():
        for referenced_entity in get_referenced_entities(
            rules[name], entities, besides=entity
        ):
            stage_entity(warehouse, store, referenced_entity, run)

    completed_runs = []
    for name, entity in entities.items():
        if job := QualityRun.begin(warehouse, store, entity, run, rules[name]):
            job.complete()
            completed_runs.append(job)
    return completed_runs


class CheckedStaging(NamedTuple):
    """A run's staging table as loaded, together with its rule evaluation results."""

    staged: DataFrame
    judgement: CheckOutcome


class QualityRun:
    """A quality run for one entity. Each step is checkpointed, so a restart reads its output instead of recomputing it.

    Every step starts from the pre-run snapshot, so a restart reprocesses the same keys.
    Retention is applied at write time to avoid rewriting each table a second time.
    The good and bad tables are bucketed by key, so joins only shuffle the narrow verdicts DataFrame.
    """

    def __init__(
        self,
        warehouse: Warehouse,
        transaction: Transaction,
        entity: Entity,
        run: Run,
        rules: list[SqlRule],
    ) -> None:
        self.warehouse = warehouse
        self.attempt = transaction
        self.entity = entity
        self.run = run
        self.rules = rules
        self.trigger_id = run.trigger_id(entity.name)

    @classmethod
    def begin(
        cls,
        warehouse: Warehouse,
        store: StateStore,
        entity: Entity,
        run: Run,
        rules: list[SqlRule] | None = None,
    ) -> QualityRun | None:
        """Start or resume the run, or return None if it is complete. An invalid catalog fails before the run starts."""
        warehouse.open(["rule_catalog", "ref_rule", *entity.source_tables])
        rules = rules or load_rules(warehouse["rule_catalog"], entity.name)
        transaction = store.begin(run.trigger_id(entity.name), str(run))
        if transaction is None:
            log.info("Run %s has already finished", run.trigger_id(entity.name))
            return None
        return cls(warehouse, transaction, entity, run, rules)

    @cached_property
    def checked(self) -> CheckedStaging:
        """Stage the records, unless already staged for this run, and evaluate the rules against them."""
        transaction, entity = self.attempt, self.entity
        if (
            staged := find_existing_staging(
                transaction.before, entity.table(STAGING), self.run
            )
        ) is not None:
            return CheckedStaging(staged, self._judge(staged))
        loaded = stage_run(self.warehouse, transaction, entity, self.run)
        staged = loaded.drop(VIOLATIONS_COLUMN)
        inspect_step = partial(inspect_staging, transaction, entity, loaded)
        return CheckedStaging(
            staged,
            run_in_parallel(
                transaction.spark, inspect_step, partial(self._judge, staged)
            )[1],
        )

    def route(self, *, expire: bool = True) -> None:
        """Write the updated ledger, good and bad tables without writing the summary or committing."""
        run_in_parallel(self.attempt.spark, *self._routing_steps(self.checked, expire))

    def complete(self) -> None:
        """Run all remaining steps and commit the run's tables atomically."""
        with self.attempt:
            # Prefetch two small lookups for later steps in parallel with rule evaluation.
            lookups = [
                lambda: self._manual_window,
                lambda: self.warehouse.has_rule_reference,
            ]
            checked, *_ = run_in_parallel(
                self.attempt.spark, lambda: self.checked, *lookups
            )
            final_steps = [
                partial(
                    expire_staging, self.attempt, self.entity, self.run, checked.staged
                ),
                partial(self._write_summary, checked),
            ]
            run_in_parallel(
                self.attempt.spark,
                *self._routing_steps(checked, expire=True),
                *final_steps,
            )
        log.info("Run %s has finished", self.trigger_id)

    def _judge(self, staged: DataFrame) -> CheckOutcome:
        snapshot = self.attempt.before
        staging_tables = {self.entity.table(STAGING): staged}
        for table in set(snapshot.tables) - staging_tables.keys():
            if split_table_name(table)[0] == STAGING and any(
                rule.may_read(table) for rule in self.rules
            ):
                staging_tables[table] = find_existing_staging(
                    snapshot, table, self.run
                ) or snapshot.read(table)
        return evaluate_results(
            run_sql_rules(staging_tables, self.rules),
            self.warehouse,
            partial(self.attempt.keep, "verdicts"),
        )

    def _routing_steps(
        self, checked: CheckedStaging, expire: bool
    ) -> list[Callable[[], None]]:
        verdicts = broadcast_if_small(
            checked.judgement.verdicts, sum(checked.judgement.totals.values())
        )
        return [
            partial(self._write_routed, checked.staged, verdicts, expire),
            partial(self._write_ledger, checked.judgement, expire),
        ]

    def _write_ledger(self, outcome: CheckOutcome, expire: bool) -> None:
        parts = upsert_rule_ledger(
            self.attempt.before.parts(LEDGER), outcome.results, outcome.rule_ids
        )
        self.attempt.replace(
            LEDGER, list(map(retention.prune_rule_ledger, parts)) if expire else parts
        )

    def _write_routed(
        self, staged: DataFrame, verdicts: DataFrame, expire: bool
    ) -> None:
        """Upsert routed rows, replacing each key's existing rows in both good and bad so keys can move between them."""
        transaction = self.attempt
        key = self.entity.key
        destinations = (GOOD, BAD)
        num_partitions = int(transaction.spark.conf.get("spark.sql.shuffle.partitions"))
        buckets = transaction.before.buckets(self.entity.table(GOOD)) or Buckets(
            key, num_partitions
        )
        routed = route(buckets.deal(staged), key, verdicts)
        if expire:
            is_retained = retention.good_row_is_retained(
                self.run.at, self.run.retain_months, changed_in(self._manual_window)
            )
            routed = routed.filter(f"NOT flag OR {is_retained} IS NOT FALSE")

        part_names = {
            destination: f"{self.entity.table(destination)}-new"
            for destination in destinations
        }
        _, *retained_by_destination = run_in_parallel(
            transaction.spark,
            partial(transaction.keep_split, routed, "routed_to", part_names, buckets),
            *(
                partial(self._keep_unjudged, destination, verdicts, buckets, expire)
                for destination in destinations
            ),
        )
        new_rows = routed.drop("routed_to")
        for destination, retained_parts in zip(destinations, retained_by_destination):
            transaction.expose(
                self.entity.table(destination),
                {**retained_parts, part_names[destination]: new_rows},
                buckets,
            )

    def _keep_unjudged(
        self, destination: str, verdicts: DataFrame, buckets: Buckets, expire: bool
    ) -> dict[str, DataFrame]:
        snapshot = self.attempt.before
        table = self.entity.table(destination)
        parts = snapshot.parts(table, for_join=True)
        if expire and destination == GOOD:
            window = self._manual_window
            parts = [
                retention.retain_good(part, self.run.at, self.run.retain_months, window)
                for part in parts
            ]
        elif expire:
            parts = list(map(retention.release_quarantine, parts))
        if not snapshot.buckets(table):
            parts = list(map(buckets.deal, parts))
        evaluated_keys = verdicts.select(F.col("uid").alias(self.entity.key))
        return self.attempt.keep_parts(
            table, exclude_keys(parts, evaluated_keys), buckets
        )

    def _write_summary(self, checked: CheckedStaging) -> None:
        enriched_results = join_rule_metadata(
            checked.judgement.results, self.warehouse.rule_reference
        )
        current_summary = run_summary(
            enriched_results, checked.judgement.totals, self.entity.name, self.run
        )
        self.attempt.replace(SUMMARY, [*self._other_runs(), current_summary])

    @cached_property
    def _manual_window(self) -> Period:
        """The ingest window of the latest manual run, considering both the stored summary and the current run."""
        current_run = with_run_header(
            self.attempt.spark.range(1), self.entity.name, self.run
        )
        return retention.latest_manual_window(
            union_all([*self._other_runs(), current_run], pad=True), self.entity.name
        )

    def _other_runs(self) -> list[DataFrame]:
        return [
            part.filter(F.col("trigger_id") != self.trigger_id)
            for part in self.attempt.before.parts(SUMMARY)
        ]
