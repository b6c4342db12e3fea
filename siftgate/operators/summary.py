"""Builds run headers and per-run summaries."""

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from siftgate.functions.periods import LOCAL_ZONE, date_literal, month_of
from siftgate.functions.sqltext import literal
from siftgate.operators.selection import CHANGED, REPROCESSED
from siftgate.operators.verdicts import BUSINESS_RULE, aggregate_business_rule_verdicts
from siftgate.runs import DAY_PATTERN, MANUAL, Run
from siftgate.sources.schemas import REQUIRED_COLUMNS

# Maps each run total to the predicate for the verdicts it counts.
TOTALS = {
    "goodcount": f"flag AND recordstatus = '{CHANGED}'",
    "badcount": f"NOT flag AND recordstatus = '{CHANGED}'",
    "reprocess_goodcount": f"flag AND recordstatus = '{REPROCESSED}'",
    "reprocess_badcount": f"NOT flag AND recordstatus = '{REPROCESSED}'",
}


def resolve_windows(triggers: DataFrame, timezone: str = LOCAL_ZONE) -> DataFrame:
    """Parse raw run requests into a local timestamp, a reprocess flag, and the window's start and end dates.

    If either date is missing, the window defaults to last month. Otherwise, a malformed date results in a null
    window and sets `is_valid` to false.
    """

    def parse_date(column: str) -> str:
        pattern = literal(rf"\A(?!0000){DAY_PATTERN}\z")
        return f"CASE WHEN {column} RLIKE {pattern} THEN try_cast({column} AS DATE) END"

    trigger_month = month_of("trigger_timestamp")
    parsed_df = triggers.selectExpr(
        "run_id",
        "table_name",
        "trigger_type",
        f"convert_timezone('UTC', {literal(timezone)}, triggered_utc) AS trigger_timestamp",
        "coalesce(lower(reprocess) = 'true', false) AS reprocess",
        "coalesce(start_date, '') = '' OR coalesce(end_date, '') = '' AS _undated",
        f"{parse_date('start_date')} AS _first",
        f"{parse_date('end_date')} AS _last",
    ).withColumn(
        "is_valid", F.expr("_undated OR (_first IS NOT NULL AND _last IS NOT NULL)")
    )
    return parsed_df.selectExpr(
        "* EXCEPT (_undated, _first, _last)",
        f"CASE WHEN _undated THEN add_months({trigger_month}, -1) WHEN is_valid THEN _first END AS ingest_start_date",
        f"CASE WHEN _undated THEN date_sub({trigger_month}, 1) WHEN is_valid THEN _last END AS ingest_end_date",
    )


def run_header(windows: DataFrame) -> DataFrame:
    """Add `trigger_id`, `ingest_year` and `ingest_month`. The year and month are null for manual runs."""
    # Format via a string cast, because `date_format` would shift local times in a DST gap of the session time zone.
    timestamp_suffix = (
        "rpad(translate(CAST(trigger_timestamp AS STRING), '-: .', ''), 17, '0')"
    )
    return windows.selectExpr(
        "*",
        f"concat(table_name, '_', {timestamp_suffix}) AS trigger_id",
        f"CASE WHEN trigger_type <> '{MANUAL}' THEN year(ingest_start_date) END AS ingest_year",
        f"CASE WHEN trigger_type <> '{MANUAL}' THEN month(ingest_start_date) END AS ingest_month",
    )


def with_run_header(df: DataFrame, table_name: str, run: Run) -> DataFrame:
    """Add the run's header columns to every row."""
    run_df = df.selectExpr(
        "*",
        f"{literal(table_name)} AS table_name",
        f"TIMESTAMP_NTZ '{run.at.isoformat()}' AS trigger_timestamp",
        f"'{run.trigger_type}' AS trigger_type",
        f"{run.reprocess} AS reprocess",
        f"{date_literal(run.window.first)} AS ingest_start_date",
        f"{date_literal(run.window.last)} AS ingest_end_date",
    )
    return run_header(run_df)


def run_counts(verdicts: DataFrame, *extra_aggs: str) -> DataFrame:
    """Return one row of good and bad counts, split into changed and reprocessed records, plus any `extra_aggs`."""
    return verdicts.selectExpr(
        *(f"count_if({predicate}) AS {name}" for name, predicate in TOTALS.items()),
        *extra_aggs,
    )


def business_rule_failcounts(results: DataFrame) -> DataFrame:
    """Count failed records per business rule, split into changed and reprocessed. Includes rules with no failures."""
    # Passing results are only needed to keep their business rule in the output. Nulling their uid lets partial
    # aggregation reduce them to one row per business rule and task, so only failures are shuffled individually.
    masked_results = results.withColumn(
        "uid", F.when(F.col("recordcount") != 0, F.col("uid"))
    )
    return (
        aggregate_business_rule_verdicts(masked_results)
        .groupBy(*BUSINESS_RULE)
        .agg(
            F.expr(f"count_if(failed AND recordstatus = '{CHANGED}') AS failcount"),
            F.expr(
                f"count_if(failed AND recordstatus = '{REPROCESSED}') AS reprocess_failcount"
            ),
        )
    )


def run_summary(
    results: DataFrame, totals: Mapping[str, int], table_name: str, run: Run
) -> DataFrame:
    """Build the run summary: one row per business rule, or a single row of zeros if there are no verdicts.

    The header and totals are repeated on every row, so totals must not be summed across rows.
    """
    df = (
        business_rule_failcounts(results)
        if any(totals.values())
        else _empty_failcounts(results.sparkSession)
    )
    df = with_run_header(
        df.withColumns({name: F.lit(count) for name, count in totals.items()}),
        table_name,
        run,
    )
    return df.selectExpr(
        *(
            f"CAST({name} AS {dtype})"
            for name, dtype in REQUIRED_COLUMNS["run_summary"].items()
        )
    )


def _empty_failcounts(spark: SparkSession) -> DataFrame:
    return spark.sql(
        "SELECT NULL AS dataset_id, NULL AS business_rule_id, 0 AS failcount, 0 AS reprocess_failcount"
    )
