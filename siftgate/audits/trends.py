"""Data quality trends computed from the run summaries."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from siftgate.functions.periods import month_number, month_of
from siftgate.operators.verdicts import BUSINESS_RULE
from siftgate.runs import SCHEDULED
from siftgate.sources.warehouse import scan_source

REGRESSION_BASELINE_MONTHS = 6


def quality_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each entity's monthly pass rate and the previous month's, using the latest attempt per month."""
    runs = _get_latest_run_totals(_load_scheduled_summary(spark, data_dir))
    rates = runs.withColumn(
        "pass_rate", F.expr("try_divide(goodcount, goodcount + badcount)")
    )
    return rates.withColumn(
        "previous_pass_rate",
        F.expr(f"max(pass_rate) {_preceding_months_window(1, 'table_name')}"),
    )


def business_rule_regressions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each business rule's monthly fail rate, flagging rates above 1.5 times the prior six-month baseline."""
    summary = _load_scheduled_summary(spark, data_dir)
    run_key = ["table_name", "month_start", "trigger_id"]
    runs = (
        _get_latest_run_totals(summary)
        .selectExpr(*run_key, "goodcount + badcount AS checked")
        .filter("checked > 0")
    )
    baseline = _preceding_months_window(
        REGRESSION_BASELINE_MONTHS, "table_name", *BUSINESS_RULE
    )
    # Cross-multiply as decimals so that rounding cannot flag a rate of exactly 1.5 times the baseline.
    regressed = "2BD * failcount * earlier_checked > 3BD * earlier_failed * checked"
    return (
        summary.dropna(subset=list(BUSINESS_RULE))
        .join(runs, run_key)
        .selectExpr(
            "*",
            f"sum(failcount) {baseline} AS earlier_failed",
            f"sum(checked) {baseline} AS earlier_checked",
        )
        .selectExpr(
            "table_name",
            "month_start",
            *BUSINESS_RULE,
            "failcount",
            "checked",
            "failcount / checked AS fail_rate",
            "earlier_failed / earlier_checked AS baseline_rate",
            f"({regressed}) IS TRUE AS regressed",
        )
    )


def _load_scheduled_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    summary = scan_source(spark, data_dir, "run_summary").filter(
        F.col("trigger_type") == SCHEDULED
    )
    return summary.withColumn("month_start", F.expr(month_of("ingest_start_date")))


def _get_latest_run_totals(summary: DataFrame) -> DataFrame:
    """Return the latest attempt per table and month. Run totals repeat on every row, so they are not summed."""
    attempts = summary.groupBy("table_name", "month_start", "trigger_id").agg(
        *(
            F.max(name).alias(name)
            for name in ("trigger_timestamp", "goodcount", "badcount")
        )
    )
    latest = F.max(
        F.struct("trigger_timestamp", "trigger_id", "goodcount", "badcount")
    ).alias("last")
    monthly = attempts.groupBy("table_name", "month_start").agg(
        latest, F.count("*").alias("attempts")
    )
    return monthly.select(
        "table_name",
        "month_start",
        "last.trigger_id",
        "attempts",
        "last.goodcount",
        "last.badcount",
    )


def _preceding_months_window(months: int, *keys: str) -> str:
    """Build an OVER clause for the preceding calendar months. Missing months do not extend the frame."""
    order_by = month_number("month_start")
    return f"OVER (PARTITION BY {', '.join(keys)} ORDER BY {order_by} RANGE BETWEEN {months} PRECEDING AND 1 PRECEDING)"
