"""Change history audits. Each key's versions are scanned in order, with hot keys split into ranges to handle skew."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from siftgate import defaults
from siftgate.audits.common import current
from siftgate.entities import PAYMENT, PROJECT, REQUEST
from siftgate.functions.periods import CREATED, UPDATED, VERSION_TIME, date_literal
from siftgate.functions.sqltext import quoted, sql_array, string_array_literal
from siftgate.operators.frames import prefilter_by_keys
from siftgate.operators.timeline import Timeline
from siftgate.operators.versions import distinct_versions
from siftgate.sources.files import materialize
from siftgate.sources.warehouse import Warehouse, scan_source


def version_validity_intervals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each project version with its validity interval (SCD Type 2)."""
    value_columns = ["planday", "progressreportstatusid", "investbudgetamount"]
    history = scan_source(spark, data_dir, PROJECT.source)
    versions = _build_timeline(history, PROJECT.key).scan(
        distinct_versions(history, PROJECT.key, value_columns),
        totals={"version_no": "1"},
        following={"valid_to": "version_time"},
    )
    return versions.selectExpr(
        PROJECT.key,
        "version_time AS valid_from",
        "valid_to",
        "version_no",
        "valid_to IS NULL AS is_current",
        *(f"version.{name}" for name in value_columns),
    )


def column_change_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per column filled, cleared or changed by a budget request update, with the user who made it."""
    history = scan_source(spark, data_dir, REQUEST.source)
    tracked_columns = [
        name
        for name in history.columns
        if name not in (REQUEST.key, UPDATED, "updatedby")
    ]
    # Most requests were never edited, so prefilter to avoid shuffling their wide rows.
    edit_flags = history.groupBy(REQUEST.key).agg(
        F.expr(f"min({VERSION_TIME}) < max({VERSION_TIME}) AS edited")
    )
    edited_keys = materialize(
        edit_flags.filter("edited").select(REQUEST.key), "edited-keys"
    )
    versions = distinct_versions(prefilter_by_keys(history, edited_keys), REQUEST.key)
    edits = (
        _build_timeline(history, REQUEST.key)
        .scan(versions, previous={"was": "version"})
        .filter("was IS NOT NULL")
    )

    change_types = sql_array(
        _change_type_expr(f"was.{quoted(name)}", f"version.{quoted(name)}")
        for name in tracked_columns
    )
    changes = edits.selectExpr(
        REQUEST.key,
        "version_time",
        "version.updatedby",
        f"posexplode({change_types}) AS (place, change_kind)",
    )
    return changes.filter("change_kind IS NOT NULL").selectExpr(
        REQUEST.key,
        "version_time AS changed_at",
        f"{string_array_literal(tracked_columns)}[place] AS column_name",
        "change_kind",
        "updatedby",
    )


def defect_repair_times(
    spark: SparkSession, data_dir: str, as_of: date = defaults.AS_OF
) -> DataFrame:
    """Return each episode in which a project's planned duration was null or negative, with its length in days."""
    history = scan_source(spark, data_dir, PROJECT.source)
    timeline = _build_timeline(history, PROJECT.key)
    versions = timeline.scan(
        distinct_versions(history, PROJECT.key, ["planday"]),
        following={"repaired_at": "IF(version.planday >= 0, version_time, NULL)"},
    )
    # Invalid versions belong to the same episode if and only if they share the same next valid version.
    episodes = (
        versions.filter("version.planday IS NULL OR version.planday < 0")
        .groupBy(PROJECT.key, "repaired_at")
        .agg(
            F.expr("min_by(version.planday IS NULL, version_time) AS began_missing"),
            F.min("version_time").alias("version_time"),
            F.count("*").alias("defective_versions"),
        )
    )
    end_date = f"coalesce(CAST(repaired_at AS DATE), {date_literal(as_of)})"
    return timeline.scan(episodes, totals={"episode_no": "1"}).selectExpr(
        PROJECT.key,
        "episode_no",
        "version_time AS opened_at",
        "repaired_at",
        "IF(began_missing, 'missing', 'negative') AS first_defect",
        "defective_versions",
        f"greatest(datediff({end_date}, CAST(version_time AS DATE)), 0) AS days_open",
    )


def payment_period_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check whether each payment falls within the project period in effect when the payment was created.

    The as-of join unions payments and project versions into one timeline, which avoids joining each payment to
    every version of its project.
    """
    warehouse = Warehouse.from_parquet(spark, data_dir)
    period_columns = ["projectstartdate", "projectenddate"]
    # On a timestamp tie, the version sorts first so that it applies to the payment.
    order_by = ["at", "is_payment", "paymentid"]
    version_key_exprs = [
        "projectid",
        "version_time AS at",
        "false AS is_payment",
        "0L AS paymentid",
    ]
    payment_key_exprs = [
        "projectid",
        f"{CREATED} AS at",
        "true AS is_payment",
        "paymentid",
    ]
    project_rows = warehouse[PROJECT.source].selectExpr(
        "projectid", f"{VERSION_TIME} AS version_time"
    )
    event_keys = project_rows.selectExpr(*version_key_exprs).union(
        warehouse[PAYMENT.source].selectExpr(*payment_key_exprs)
    )

    versions = distinct_versions(
        warehouse[PROJECT.source], PROJECT.key, period_columns
    ).selectExpr(
        *version_key_exprs,
        "struct(version_time, version.projectstartdate, version.projectenddate) AS version",
    )
    payments = current(warehouse, PAYMENT, ["projectid", CREATED]).selectExpr(
        *payment_key_exprs
    )
    has_join_keys = "projectid IS NOT NULL AND at IS NOT NULL"
    events = versions.unionByName(
        payments.filter(has_join_keys), allowMissingColumns=True
    )
    matched = (
        Timeline(event_keys, "projectid", order_by)
        .scan(events, previous={"in_force": "version"})
        .filter("is_payment")
    )
    return matched.unionByName(
        payments.filter(f"NOT ({has_join_keys})"), allowMissingColumns=True
    ).selectExpr(
        "paymentid",
        "projectid",
        f"at AS {CREATED}",
        "in_force.*",
        """CASE WHEN in_force IS NULL THEN 'no_version'
                WHEN CAST(at AS DATE) < CAST(in_force.projectstartdate AS DATE) THEN 'before_start'
                WHEN CAST(at AS DATE) > CAST(in_force.projectenddate AS DATE) THEN 'after_end'
                ELSE 'ok' END AS finding""",
    )


def _build_timeline(history: DataFrame, key: str) -> Timeline:
    return Timeline(
        history.selectExpr(key, f"{VERSION_TIME} AS version_time"),
        key,
        ["version_time"],
    )


def _change_type_expr(was: str, now: str) -> str:
    return (
        f"CASE WHEN {was} <=> {now} THEN NULL WHEN {was} IS NULL THEN 'filled'"
        f" WHEN {now} IS NULL THEN 'cleared' ELSE 'changed' END"
    )
