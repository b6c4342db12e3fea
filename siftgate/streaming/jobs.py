"""Streaming jobs. Their final results are independent of arrival order and micro-batch boundaries."""

import logging
from dataclasses import replace
from functools import cached_property, partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from siftgate.entities import FUNDING_CODE, PAYMENT, PROJECT, REQUEST
from siftgate.functions.periods import VERSION_TIME, month_of
from siftgate.operators import column_rules, rules
from siftgate.operators.enrich import join_lookups
from siftgate.operators.frames import (
    broadcast_if_small,
    join_many_to_one,
    prefilter_by_keys,
)
from siftgate.operators.limits import VIOLATIONS_COLUMN, list_violations
from siftgate.operators.upsert import LEDGER_KEY
from siftgate.operators.verdicts import route
from siftgate.operators.versions import (
    DUPLICATE_COUNT,
    distinct_keys,
    drop_null_keys,
    latest_packed,
    latest_per_key,
    version_rank,
)
from siftgate.plans.checking import evaluate_results
from siftgate.plans.staging import conform_records, select_all
from siftgate.plans.tables import STAGING
from siftgate.sources.catalog import SqlRule, load_rules
from siftgate.streaming.base import StreamJob

log = logging.getLogger(__name__)


class CurrentProjects(StreamJob):
    """Maintain the latest version of each project, with all columns and its duplicate count."""

    sources = (PROJECT.source,)
    tables = {"current": (PROJECT.key,)}

    def aggregate(self, versions: DataFrame) -> DataFrame:
        return latest_per_key(versions, PROJECT.key, count_duplicates=True)


class MonthlyDefectCounts(StreamJob):
    """Maintain running counts of request versions and their most common defects, by calendar month and unit."""

    sources = (REQUEST.source,)
    tables = {"counts": ("month_start", "requesterunit")}

    def aggregate(self, versions: DataFrame) -> DataFrame:
        return versions.groupBy(
            F.expr(f"{month_of(VERSION_TIME)} AS month_start"), "requesterunit"
        ).agg(
            F.expr("count(*) AS versions"),
            F.expr(f"count_if({REQUEST.key} IS NULL) AS missing_key"),
            F.expr("count_if(budgetrequested IS NULL) AS missing_amount"),
            F.expr("count_if(budgetrequested < 0) AS negative_amount"),
            F.expr("count_if(projectenddate < projectstartdate) AS reversed_dates"),
        )


class ProjectLedger(StreamJob):
    """Track open failures of three project rules. A failure is deleted from the ledger once a version fixes it."""

    sources = (PROJECT.source,)
    tables = {"ledger": LEDGER_KEY}

    def aggregate(self, versions: DataFrame) -> DataFrame:
        """Track each project's latest duration and, per duration rule, whether any version has failed it."""
        ever_failed = [
            F.max(count).alias(rule_id)
            for rule_id, count in self._duration_rules().items()
        ]
        latest_duration = F.expr(
            f"max({version_rank(versions, PROJECT.key, ['planday'])}).planday AS planday"
        )
        grouped = drop_null_keys(versions, PROJECT.key).groupBy(PROJECT.key)
        return grouped.agg(
            latest_duration,
            F.expr(f"{DUPLICATE_COUNT} AS duplicatedcount"),
            *ever_failed,
        )

    def apply(self, changes: DataFrame, batch_id: int) -> None:
        """Upsert failures. Write a tombstone for a passing result only if an earlier version may have failed."""
        checks = {"P01": F.nullifzero(column_rules.rule_unique())}
        checks |= {
            rule_id: F.when(F.col(rule_id) > 0, count)
            for rule_id, count in self._duration_rules().items()
        }
        results = column_rules.run_column_rules(changes, PROJECT.key, checks).filter(
            "recordcount IS NOT NULL"
        )
        self.table("ledger").upsert(batch_id, results, delete_where="recordcount = 0")

    @staticmethod
    def _duration_rules() -> dict[str, Column]:
        return {
            "P02": column_rules.rule_not_null("planday"),
            "P03": column_rules.rule_non_negative("planday"),
        }


class RequestQuality(StreamJob):
    """Validate budget requests against the catalog rules and route them as versions arrive. Records never expire.

    Good and bad records share one table, distinguished by `routed_to`, so a key is rerouted atomically.
    """

    sources = (REQUEST.source,)
    tables = {"routed": (REQUEST.key,), STAGING: (REQUEST.key,), "verdicts": ("uid",)}
    links = REQUEST.links

    def aggregate(self, versions: DataFrame) -> DataFrame:
        return latest_packed(versions, REQUEST.key, count_duplicates=True)

    def apply(self, changes: DataFrame, batch_id: int) -> None:
        """Stage, validate and route the updated keys. Rules are loaded once per job start."""
        staging_table, (lookups, lookup_tables) = (
            self.table(STAGING),
            self.reduced_links,
        )
        records = select_all(replace(REQUEST, links=lookups), lookup_tables, changes)
        staged = staging_table.upsert(
            batch_id, conform_records(REQUEST, records, note_breaches=True)
        )
        if violation_count := list_violations(staged, REQUEST.key).count():
            log.warning(
                "%d value(s) in batch %d are beyond their limits",
                violation_count,
                batch_id,
            )
        staged = staged.drop(VIOLATIONS_COLUMN)
        results = rules.run_sql_rules({REQUEST.table(STAGING): staged}, self._rules)
        if len(self._rules) > rules.RULES_PER_PLAN or not rules.is_row_level(results):
            # A cross-row rule can change its verdict for keys outside this batch.
            staged = staging_table.read(through=batch_id).drop(VIOLATIONS_COLUMN)
            results = rules.run_sql_rules({REQUEST.table(STAGING): staged}, self._rules)
        verdicts = evaluate_results(
            results, self.warehouse, partial(self.table("verdicts").upsert, batch_id)
        ).verdicts
        self.table("routed").upsert(
            batch_id, route(staged, REQUEST.key, broadcast_if_small(verdicts))
        )

    def violations(self) -> DataFrame:
        """Return the limit violations in the latest version of each request."""
        return list_violations(self.table(STAGING).read(), REQUEST.key)

    @cached_property
    def _rules(self) -> list[SqlRule]:
        return load_rules(self.warehouse["rule_catalog"], REQUEST.name)


class OrphanRequests(StreamJob):
    """Track requests that reference a missing project, until it arrives or a newer version references another."""

    sources = (REQUEST.source, PROJECT.source)
    tables = {"orphans": (REQUEST.key,), "arrivals": ("is_request", "id")}

    def aggregate(self, requests: DataFrame, projects: DataFrame) -> DataFrame:
        """Aggregate both streams into one state: each request's latest project ID, and the project IDs seen so far."""
        version_expr = (
            f"{version_rank(requests, REQUEST.key, ['projectid'])} AS version"
        )
        events = requests.selectExpr(
            "true AS is_request", f"{REQUEST.key} AS id", version_expr
        ).unionByName(
            projects.selectExpr("false AS is_request", f"{PROJECT.key} AS id"),
            allowMissingColumns=True,
        )
        latest = (
            drop_null_keys(events, "id")
            .groupBy("is_request", "id")
            .agg(F.max("version").alias("version"))
        )
        return latest.selectExpr(
            "is_request",
            "id",
            "version.projectid",
            "version._version_time AS version_time",
        )

    def apply(self, changes: DataFrame, batch_id: int) -> None:
        """Recheck updated requests, and existing orphans whose project arrived in this batch."""
        arrivals = self.table("arrivals")
        orphans = self.table("orphans")
        updates = arrivals.upsert(batch_id, changes)
        requests = updates.filter("is_request").selectExpr(
            f"id AS {REQUEST.key}", "projectid", "version_time"
        )
        new_projects = updates.filter("NOT is_request").select("id")
        project_ids = distinct_keys(
            updates.selectExpr("IF(is_request, projectid, id) AS id"), "id"
        )
        if orphans.exists(through=batch_id - 1):
            pending = prefilter_by_keys(
                orphans.read(through=batch_id - 1), new_projects.toDF("projectid")
            )
            pending = pending.join(requests, REQUEST.key, "left_anti")
            requests = requests.union(
                join_many_to_one(pending, new_projects, "projectid", "id", "left_semi")
            )
        known_projects = (
            arrivals.read(through=batch_id, near=project_ids)
            .filter("NOT is_request")
            .select("id")
        )
        joined = join_many_to_one(requests, known_projects, "projectid", "id")
        orphans.upsert(
            batch_id,
            joined,
            delete_where="projectid IS NULL OR id IS NOT NULL",
            columns=requests.columns,
        )


class PaymentChain(StreamJob):
    """Maintain each project's latest payment, with that payment's latest funding code and the code's amount."""

    sources = (PAYMENT.source, "payment_sources")
    tables = {"chain": ("projectid",), "newest": ("is_payment", "owner")}
    links = (FUNDING_CODE,)

    def aggregate(self, payments: DataFrame, funding_lines: DataFrame) -> DataFrame:
        """Aggregate both streams into one state: the latest payment per project and latest funding code per payment."""
        payment_expr = (
            f"{version_rank(payments, 'projectid', ['paymentid'])} AS payment"
        )
        line_expr = (
            f"{version_rank(funding_lines, 'paymentid', ['gscodedetailid'])} AS line"
        )
        events = payments.selectExpr(
            "true AS is_payment", "projectid AS owner", payment_expr
        ).unionByName(
            funding_lines.selectExpr(
                "false AS is_payment", "paymentid AS owner", line_expr
            ),
            allowMissingColumns=True,
        )
        target = F.expr(
            "coalesce(max(payment).paymentid, max(line).gscodedetailid) AS target"
        )
        return (
            drop_null_keys(events, "owner").groupBy("is_payment", "owner").agg(target)
        )

    def apply(self, changes: DataFrame, batch_id: int) -> None:
        """Rebuild the chain for each project whose latest payment changed or received a new funding line."""
        latest = self.table("newest")
        updates = latest.upsert(batch_id, changes)

        def get_payments(df: DataFrame) -> DataFrame:
            return df.filter("is_payment").selectExpr(
                "owner AS projectid", "target AS paymentid"
            )

        def get_lines(df: DataFrame) -> DataFrame:
            return df.filter("NOT is_payment").selectExpr(
                "owner AS funded", "target AS source_gscodedetailid"
            )

        pruned = prefilter_by_keys(
            get_payments(latest.read(batch_id)),
            get_lines(updates).selectExpr("funded AS paymentid"),
        )
        with_new_lines = join_many_to_one(
            pruned, get_lines(updates), "paymentid", "funded", "left_semi"
        )
        affected = get_payments(updates).union(with_new_lines).distinct()
        keys = distinct_keys(
            updates.selectExpr("IF(is_payment, target, owner) AS owner"), "owner"
        )
        joined = join_many_to_one(
            affected,
            get_lines(latest.read(through=batch_id, near=keys)),
            "paymentid",
            "funded",
        )
        chain = join_lookups(joined, "projectid", *self.reduced_links).selectExpr(
            "projectid",
            "paymentid",
            "source_gscodedetailid AS gscodedetailid",
            "code_amount AS amount",
        )
        self.table("chain").upsert(batch_id, chain)


STREAM_JOBS: dict[str, type[StreamJob]] = {
    "current-projects": CurrentProjects,
    "monthly-defect-counts": MonthlyDefectCounts,
    "project-ledger": ProjectLedger,
    "request-quality": RequestQuality,
    "orphan-requests": OrphanRequests,
    "payment-chain": PaymentChain,
}
