"""Queries that replay a Parquet warehouse through each streaming job and return its final result."""

from pyspark.sql import DataFrame, SparkSession

from siftgate.entities import PROJECT, REQUEST
from siftgate.functions.periods import CREATED, UPDATED
from siftgate.streaming import jobs
from siftgate.streaming.replay import replay


def stream_request_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the routing result and failure reasons for the latest version of each budget request."""
    routed = replay(spark, data_dir, jobs.RequestQuality).result()
    return routed.select(
        REQUEST.key,
        "routed_to",
        "flag",
        "errordescriptions",
        "duplicatedcount",
        UPDATED,
    )


def stream_current_projects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the main columns of each project's latest version, with its duplicate count."""
    value_cols = [
        "planday",
        "progressreportstatusid",
        "investbudgetamount",
        "projectcode",
    ]
    projects = replay(spark, data_dir, jobs.CurrentProjects).result()
    return projects.select(
        PROJECT.key, CREATED, UPDATED, *value_cols, "duplicatedcount"
    )


def stream_rule_ledger(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the open project rule failures."""
    return replay(spark, data_dir, jobs.ProjectLedger).result()


def stream_monthly_defect_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count request versions and their defects by month and unit."""
    return replay(spark, data_dir, jobs.MonthlyDefectCounts).result()


def stream_orphan_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the requests that reference a missing project."""
    return replay(spark, data_dir, jobs.OrphanRequests).result()


def stream_payment_chain(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest payment, funding code and amount for each project with a payment."""
    return replay(spark, data_dir, jobs.PaymentChain).result()
