"""Referential integrity and consistency audits across source tables."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from siftgate.audits.common import current
from siftgate.entities import PAYMENT_CHAIN, PROJECT, REQUEST
from siftgate.functions.coercion import to_money
from siftgate.functions.periods import VERSION_TIME
from siftgate.operators.enrich import join_lookups
from siftgate.operators.frames import hint_sort_merge, union_all
from siftgate.operators.versions import distinct_keys, drop_null_keys, latest_per_key
from siftgate.sources.warehouse import Warehouse

# Maps each foreign key column to the column it references.
REFERENCES = {
    "request_history.projectid": "project_history.projectid",
    "request_history.pastprojectid": "project_history.projectid",
    "monthly_payments.projectid": "project_history.projectid",
    "payment_sources.paymentid": "monthly_payments.paymentid",
    "payment_sources.gscodedetailid": "code_details.gscodedetailid",
    "project_history.progressreportstatusid": "progress_statuses.progressreportstatusid",
}


def orphan_references(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find orphaned foreign key values, with the count and latest timestamp of the rows that reference each."""
    warehouse = Warehouse.from_parquet(spark, data_dir)
    reports = []
    for source, target in REFERENCES.items():
        (source_table, source_column), (target_table, target_column) = source.split(
            "."
        ), target.split(".")
        # Aggregate both sides to one row per ID first so a catch-all ID cannot skew the join. Use a left join
        # because Spark would push an anti join below the aggregation.
        foreign_keys = (
            drop_null_keys(warehouse[source_table], source_column)
            .groupBy(F.col(source_column).alias("missing_id"))
            .agg(
                F.count("*").alias("referring_rows"),
                F.expr(f"max({VERSION_TIME}) AS last_seen"),
            )
        )
        target_keys = distinct_keys(warehouse[target_table], target_column)
        joined = foreign_keys.join(
            hint_sort_merge(target_keys),
            F.col("missing_id") == F.col(target_column),
            "left",
        )
        orphans = joined.filter(F.col(target_column).isNull())
        reports.append(
            orphans.selectExpr(f"'{source}' AS source_column", *foreign_keys.columns)
        )
    return union_all(reports)


def project_request_date_mismatch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find start and end date mismatches between each project and its latest budget request."""
    warehouse = Warehouse.from_parquet(spark, data_dir)
    date_columns = ["projectstartdate", "projectenddate"]
    latest_requests = latest_per_key(
        warehouse[REQUEST.source], "projectid", [REQUEST.key, *date_columns]
    )
    stack_args = ", ".join(
        f"'{name}', project.{name}, request.{name}" for name in date_columns
    )
    unpivot_expr = f"stack({len(date_columns)}, {stack_args}) AS (column_name, project_value, request_value)"
    return (
        current(warehouse, PROJECT, date_columns)
        .alias("project")
        .join(hint_sort_merge(latest_requests).alias("request"), "projectid")
        .selectExpr("projectid", REQUEST.key, unpivot_expr)
        .filter("project_value IS DISTINCT FROM request_value")
        .selectExpr(
            "projectid",
            "column_name",
            REQUEST.key,
            "project_value",
            "request_value",
            "datediff(CAST(request_value AS DATE), CAST(project_value AS DATE)) AS days_apart",
        )
    )


def payment_chain_breaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Look up each project's latest payment, funding code and amount, reporting the first lookup that fails."""
    warehouse = Warehouse.from_parquet(spark, data_dir)
    projects = distinct_keys(warehouse[PROJECT.source], PROJECT.key)
    return join_lookups(projects, PROJECT.key, PAYMENT_CHAIN, warehouse).selectExpr(
        "projectid",
        "payment_paymentid AS paymentid",
        "source_gscodedetailid AS gscodedetailid",
        "code_amount AS amount",
        """CASE WHEN payment_projectid IS NULL THEN 'no_payment'
                WHEN source_paymentid IS NULL THEN 'no_source'
                WHEN source_gscodedetailid IS NULL THEN 'no_code'
                WHEN code_gscodedetailid IS NULL THEN 'unknown_code'
                WHEN code_amount IS NULL THEN 'no_amount'
                ELSE 'complete' END AS chain_state""",
    )


def budget_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each project's budget with the exact sum of its deduplicated, non-deleted requests."""
    warehouse = Warehouse.from_parquet(spark, data_dir)
    request_totals = (
        current(warehouse, REQUEST, ["projectid", "budgetrequested", "isdeleted"])
        .filter("isdeleted IS NOT TRUE")
        .groupBy("projectid")
        .agg(
            F.count("*").alias("requests"),
            F.expr(f"sum({to_money('budgetrequested', 'double')}) AS total"),
        )
    )
    budgets = current(warehouse, PROJECT, ["investbudgetamount"]).selectExpr(
        "projectid", f"{to_money('investbudgetamount', 'double')} AS budget"
    )
    return budgets.join(
        hint_sort_merge(request_totals), "projectid", "left"
    ).selectExpr(
        "projectid",
        "budget",
        "coalesce(requests, 0) AS live_requests",
        "CAST(coalesce(total, 0) AS DECIMAL(38,2)) AS requested",
        """CASE WHEN requests IS NULL THEN 'no_requests'
                WHEN budget IS NULL THEN 'no_budget'
                WHEN coalesce(total, 0) > budget THEN 'over'
                ELSE 'within' END AS finding""",
    )
