"""Data quality rule audits: coverage, overlap and quarantine impact."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from siftgate import defaults
from siftgate.audits.common import RULE_ENTITY_EXPR, open_failures, read_quarantine
from siftgate.entities import PROJECT, REQUEST, Entity
from siftgate.operators import column_rules
from siftgate.operators.enrich import join_lookups
from siftgate.operators.frames import hint_sort_merge, union_all
from siftgate.operators.report import ReportRule, rule_report, sort_rule_report
from siftgate.operators.rules import run_sql_rules
from siftgate.operators.verdicts import (
    BAD,
    aggregate_business_rule_verdicts,
    join_rule_metadata,
)
from siftgate.operators.versions import DUPLICATE_COUNT, latest_per_key
from siftgate.plans.checking import (
    evaluate_results,
    preview_rule_results,
    stage_for_rules,
)
from siftgate.runs import Run
from siftgate.sources.catalog import (
    LIVE_PREFIX,
    SANDBOX_PREFIX,
    extract_rule_cores,
    load_rules,
    read_rules,
    scan_rule_catalog,
    with_stated_rule_id,
)
from siftgate.sources.files import materialize
from siftgate.sources.warehouse import Warehouse, scan_source


def history_rule_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each project's raw rows with a duplicate key, a null planned duration or a negative planned duration.

    Rows with a null key are grouped as one project. The two timestamps are the project's earliest and latest edits.
    """
    checks = [
        ReportRule(
            name="Duplicate ProjectId",
            field="ProjectId",
            message="the project id is on more than one row",
            recordcount=F.expr(DUPLICATE_COUNT),
        ),
        ReportRule(
            name="Project Must contain relevant information",
            field="PlanDays",
            message="no planned duration",
            recordcount=F.sum(column_rules.rule_not_null("planday")),
        ),
        ReportRule(
            name="Project PlanDays shouldn't be negative number",
            field="PlanDays",
            message="planned duration below zero",
            recordcount=F.sum(column_rules.rule_non_negative("planday")),
        ),
    ]
    report = rule_report(
        scan_source(spark, data_dir, PROJECT.source), PROJECT.key, checks
    )
    labels = {
        "businessrule": F.lit("C1"),
        "datasetcode": F.lit("D_C01_001"),
        "table_name": F.lit(PROJECT.name),
    }
    return sort_rule_report(report.withColumns(labels))


def standard_rule_results(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate the built-in rules on all current projects in a single pass, without the rule catalog."""
    warehouse = Warehouse.from_parquet(spark, data_dir)
    columns = [
        "planday",
        "progressreportstatusid",
        "projectstartdate",
        "projectenddate",
    ]
    projects = latest_per_key(
        warehouse[PROJECT.source], PROJECT.key, columns, count_duplicates=True
    )
    checks = {
        "key_unique": column_rules.rule_unique(),
        "planday_filled": column_rules.rule_not_null("planday"),
        "planday_not_negative": column_rules.rule_non_negative("planday"),
        "status_known": column_rules.rule_reference_exists(
            "progressreportstatusid", "status_progressreportstatusid"
        ),
        "funding_code_known": column_rules.rule_reference_exists(
            "source_gscodedetailid", "code_gscodedetailid"
        ),
        "start_as_requested": column_rules.rule_cross_table(
            "projectstartdate", "request", "projectid"
        ),
        "end_as_requested": column_rules.rule_cross_table(
            "projectenddate", "request", "projectid"
        ),
    }
    enriched = join_lookups(projects, PROJECT.key, PROJECT.links, warehouse)
    return column_rules.run_column_rules(enriched, PROJECT.key, checks)


def business_rule_verdicts(
    spark: SparkSession, data_dir: str, run: Run = defaults.MONTHLY_RUN
) -> DataFrame:
    """Return the record-level detail for a run summary: one verdict per in-scope request and business rule."""
    warehouse = Warehouse.from_parquet(spark, data_dir)
    results = preview_rule_results(
        warehouse, REQUEST, run, _get_reprocess_keys(warehouse, REQUEST, run)
    )
    return aggregate_business_rule_verdicts(
        join_rule_metadata(results, warehouse.rule_reference)
    )


def sandbox_rule_trial(
    spark: SparkSession, data_dir: str, run: Run = defaults.MONTHLY_RUN
) -> DataFrame:
    """Preview the impact of promoting each sandbox project rule to live.

    `newly_quarantined` counts records that fail the sandbox rule but pass all live rules.
    """
    warehouse = Warehouse.from_parquet(spark, data_dir)
    live_rules = load_rules(warehouse["rule_catalog"], PROJECT.name)
    sandbox_rules = read_rules(warehouse["rule_catalog"], SANDBOX_PREFIX + PROJECT.name)
    staging = stage_for_rules(
        warehouse,
        PROJECT,
        run,
        live_rules + sandbox_rules,
        _get_reprocess_keys(warehouse, PROJECT, run),
    )
    # Evaluate the rule sets separately because a sandbox rule may reuse the ID of the live rule it will replace.
    baseline = evaluate_results(run_sql_rules(staging, live_rules), warehouse)
    results = (
        evaluate_results(run_sql_rules(staging, sandbox_rules), warehouse).results
        if sandbox_rules
        else baseline.results.limit(0)
    )
    return (
        results.join(
            hint_sort_merge(baseline.records.select("uid", "flag")), "uid", "left"
        )
        .groupBy("rule_id")
        .agg(
            F.expr("count(*) AS checked"),
            F.expr("count_if(recordcount > 0) AS failed"),
            F.expr("count_if(recordcount > 0 AND flag) AS newly_quarantined"),
        )
    )


def ledger_transitions(
    spark: SparkSession, data_dir: str, run: Run = defaults.REPROCESS_RUN
) -> DataFrame:
    """Dry-run the project rules and count opened, persisting, cleared and unchecked failures per rule."""
    warehouse = Warehouse.from_parquet(spark, data_dir)
    results = preview_rule_results(
        warehouse, PROJECT, run, _get_reprocess_keys(warehouse, PROJECT, run)
    )
    results = results.selectExpr("uid", "rule_id", "(recordcount > 0) IS TRUE AS fails")
    open_entries = (
        warehouse["rule_ledger"]
        .filter("recordcount > 0")
        .withColumn("is_open", F.lit(True))
    )
    return (
        results.join(open_entries, ["uid", "rule_id"], "full")
        .groupBy("rule_id")
        .agg(
            F.expr("count_if(fails AND is_open IS NULL) AS opened"),
            F.expr("count_if(fails AND is_open) AS persisting"),
            F.expr("count_if(NOT fails AND is_open) AS cleared"),
            F.expr("count_if(fails IS NULL) AS unchecked"),
            F.count("fails").alias("results"),
        )
        .filter(f"results > 0 OR {RULE_ENTITY_EXPR} = '{PROJECT.name}'")
        .drop("results")
    )


def rule_coverage_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile rule IDs across the catalog, rule reference table and ledger, reporting where each is missing."""
    warehouse = Warehouse.from_parquet(spark, data_dir)
    live_pages = warehouse["rule_catalog"].filter(
        F.col("table_fqn").startswith(LIVE_PREFIX)
    )
    live_rules = with_stated_rule_id(
        extract_rule_cores(scan_rule_catalog(live_pages))
    ).filter("rule_id IS NOT NULL")
    rule_sources = [
        live_rules.selectExpr("rule_id", "'catalog' AS place"),
        warehouse["ref_rule"].selectExpr("rule_id", "'reference' AS place"),
        warehouse["rule_ledger"].selectExpr(
            "rule_id", "'ledger' AS place", "recordcount"
        ),
    ]
    finding = "IF(is_live, IF(is_listed, 'ok', 'unlisted'), IF(is_listed, 'retired', 'unknown'))"
    return (
        union_all(rule_sources, pad=True)
        .groupBy("rule_id")
        .agg(
            F.expr("bool_or(place = 'catalog') AS is_live"),
            F.expr("bool_or(place = 'reference') AS is_listed"),
            F.expr("count_if(place = 'ledger') AS ledger_rows"),
            F.expr("count_if(recordcount > 0) AS open_failures"),
        )
        .withColumn("finding", F.expr(finding))
    )


def rule_cofailure(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count records that fail both rules in each pair of an entity's rules.

    High overlap suggests a shared root cause or a redundant rule. Records are pre-aggregated by their set of
    failed rules, so pairs are generated once per distinct set.
    """
    failures = scan_source(spark, data_dir, "rule_ledger").filter("recordcount > 0")
    # Ledger keys are unique, so each record's set is bounded by the number of rules.
    by_record = failures.groupBy("uid", F.substring("rule_id", 1, 1))
    rule_sets = by_record.agg(F.sort_array(F.collect_set("rule_id")).alias("rules"))
    pattern_counts = materialize(rule_sets.groupBy("rules").count(), "failure-patterns")
    exploded_rules = pattern_counts.selectExpr(
        "*", "posexplode(rules) AS (place, rule_a)"
    )
    failure_counts = exploded_rules.groupBy("rule_a").agg(
        F.sum("count").alias("a_failed")
    )
    return (
        exploded_rules.selectExpr(
            "count", "rule_a", "explode(slice(rules, place + 2, size(rules))) AS rule_b"
        )
        .groupBy("rule_a", "rule_b")
        .agg(F.sum("count").alias("both_failed"))
        .join(failure_counts, "rule_a")
        .join(failure_counts.toDF("rule_b", "b_failed"), "rule_b")
        .selectExpr(
            "rule_a",
            "rule_b",
            "both_failed",
            "a_failed",
            "b_failed",
            "both_failed / (a_failed + b_failed - both_failed) AS overlap_share",
        )
    )


def rule_retirement_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count quarantined records that fail each rule, and those that would be released by retiring only that rule."""
    warehouse = Warehouse.from_parquet(spark, data_dir)
    quarantined = warehouse["routed_records"].filter(F.col("routed_to") == BAD)
    return (
        open_failures(warehouse)
        .join(hint_sort_merge(quarantined), ["table_name", "uid"], "left_semi")
        .selectExpr("*", "count(*) OVER (PARTITION BY table_name, uid) AS failures")
        .groupBy("table_name", "rule_id")
        .agg(
            F.count("*").alias("held_records"),
            F.expr("count_if(failures = 1) AS sole_cause"),
        )
        .join(warehouse["ref_rule"], "rule_id", "left")
        .selectExpr(
            "table_name",
            "rule_id",
            "invalid_condition",
            "held_records",
            "sole_cause",
            "row_number() OVER (PARTITION BY table_name ORDER BY sole_cause DESC, rule_id) AS impact_rank",
        )
    )


def _get_reprocess_keys(
    warehouse: Warehouse, entity: Entity, run: Run
) -> DataFrame | None:
    return (
        read_quarantine(warehouse, entity).select(F.col("uid").alias(entity.key))
        if run.reprocess
        else None
    )
