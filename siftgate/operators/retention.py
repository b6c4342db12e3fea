"""Retention policies for stored tables. A row is dropped only when its retention predicate is false, not null."""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from siftgate.functions.periods import (
    Period,
    changed_between,
    changed_in,
    date_literal,
    month_start,
)
from siftgate.runs import MANUAL

# Sentinel window for tables that have never had a manual run.
NO_MANUAL_WINDOW = Period(date(1980, 1, 1), date(1980, 1, 1))


def latest_manual_windows(summary: DataFrame) -> DataFrame:
    """Return `window_start` and `window_last` of the latest manual run for each `table_name` that has one."""
    latest_run = F.max(
        F.struct("trigger_timestamp", "ingest_start_date", "ingest_end_date")
    ).alias("run")
    return (
        summary.filter(F.col("trigger_type") == MANUAL)
        .groupBy("table_name")
        .agg(latest_run)
        .selectExpr(
            "table_name",
            "run.ingest_start_date AS window_start",
            "run.ingest_end_date AS window_last",
        )
    )


def latest_manual_window(summary: DataFrame, table_name: str) -> Period:
    """Return the window of the table's latest manual run, or `NO_MANUAL_WINDOW` if there is none."""
    window = latest_manual_windows(
        summary.filter(F.col("table_name") == table_name)
    ).first()
    return (
        Period(window.window_start, window.window_last) if window else NO_MANUAL_WINDOW
    )


def with_manual_window(df: DataFrame, summary: DataFrame) -> DataFrame:
    """Add the latest manual run's `window_start` and `window_last`, joining on `table_name`."""
    return df.join(latest_manual_windows(summary), "table_name", "left").withColumns(
        {
            "window_start": F.expr(
                f"coalesce(window_start, {date_literal(NO_MANUAL_WINDOW.first)})"
            ),
            "window_last": F.expr(
                f"coalesce(window_last, {date_literal(NO_MANUAL_WINDOW.last)})"
            ),
        }
    )


def good_row_is_retained(as_of: date, months: int | str, in_manual_window: str) -> str:
    """Build the nullable SQL predicate for retaining a good row. `months` is a number or a column name."""
    current_month = date_literal(month_start(as_of))
    is_recent = changed_between(
        f"add_months({current_month}, -{months})", f"date_sub({current_month}, 1)"
    )
    return f"(flag AND ({is_recent} OR {in_manual_window}))"


def staged_row_expires(as_of: date) -> str:
    """Build the SQL predicate that matches expired staged rows. It never evaluates to null."""
    return f"({changed_in(Period.months_before(as_of, 1))} IS FALSE)"


def retain_staging(staging: DataFrame, as_of: date) -> DataFrame:
    """Drop staged rows that were neither created nor updated last month."""
    return staging.filter(f"NOT {staged_row_expires(as_of)}")


def retain_good(
    good: DataFrame, as_of: date, months: int, manual_window: Period
) -> DataFrame:
    """Drop good rows with a false `flag`, or with no change in the last `months` full months or the manual window."""
    return good.filter(
        f"{good_row_is_retained(as_of, months, changed_in(manual_window))} IS NOT FALSE"
    )


def release_quarantine(bad: DataFrame) -> DataFrame:
    """Drop quarantined rows that a data steward has flagged as passed."""
    return bad.filter("flag IS NOT TRUE")


def prune_rule_ledger(ledger: DataFrame) -> DataFrame:
    """Drop passing entries, which removes resolved failures from the ledger."""
    return ledger.filter("recordcount IS DISTINCT FROM 0")
