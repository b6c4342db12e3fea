"""Column profiling, type coercion loss and null-rate drift reports for the wide tables."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from siftgate.audits.common import ROUTED_ENTITIES, with_entity_label
from siftgate.entities import PROJECT
from siftgate.functions.coercion import finite_or_null
from siftgate.functions.periods import CREATED, month_number, month_of
from siftgate.functions.sqltext import literal, quoted
from siftgate.functions.text import trim_to_null, is_blank
from siftgate.operators.columns import count_flags, pack_flags, summarise_columns
from siftgate.operators.conform import COERCERS
from siftgate.operators.frames import union_all
from siftgate.operators.versions import latest_derived
from siftgate.sources.warehouse import Warehouse, scan_source

DRIFT_BASELINE_MONTHS = 3
DRIFT_MIN_PROJECTS = 30

# The SQL type of each per-value profiling metric, and the expressions that compute them for each source type.
_METRIC_TYPES = {
    "blank": "BOOLEAN",
    "length": "INT",
    "number": "DOUBLE",
    "time": "TIMESTAMP_NTZ",
    "truth": "BOOLEAN",
}
_METRIC_EXPRS_BY_TYPE = {
    "string": {"blank": is_blank("value"), "length": "length(value)"},
    "int": {"number": "value"},
    "bigint": {"number": "value"},
    "double": {"number": finite_or_null("value")},
    "timestamp_ntz": {"time": "value"},
    "boolean": {"truth": "value"},
}


def column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile nulls, blanks, lengths and min/max of every raw project and request column, to help write rules."""
    warehouse = Warehouse.from_parquet(spark, data_dir)
    return union_all(
        with_entity_label(profile_columns(warehouse[entity.source]), entity)
        for entity in ROUTED_ENTITIES
    )


def profile_columns(df: DataFrame) -> DataFrame:
    """Return one row of statistics per column. Metrics that do not apply to a column's type are null."""

    def build_metric_exprs(dtype: str) -> list[str]:
        exprs = _METRIC_EXPRS_BY_TYPE.get(dtype, {})
        return [
            f"CAST({exprs.get(name, 'NULL')} AS {sql_type}) AS {name}"
            for name, sql_type in _METRIC_TYPES.items()
        ]

    def null_unless_type(required_type: str, count_col: str) -> str:
        column_names = ", ".join(
            [
                "NULL",
                *(literal(name) for name, dtype in df.dtypes if dtype == required_type),
            ]
        )
        return f"IF(column_name IN ({column_names}), {count_col}, NULL) AS {count_col}"

    min_max_metrics = {
        "max_length": F.max("length"),
        "min_number": F.min("number"),
        "max_number": F.max("number"),
        "min_time": F.min("time"),
        "max_time": F.max("time"),
    }
    metrics = {
        **min_max_metrics,
        "blank_count": F.count_if("blank"),
        "true_count": F.count_if("truth"),
    }
    aggregates = [metric.alias(name) for name, metric in metrics.items()]
    row_count = df.count()
    return summarise_columns(df, build_metric_exprs, aggregates).selectExpr(
        "column_name",
        f"{row_count}L AS row_count",
        f"{row_count}L - filled AS null_count",
        null_unless_type("string", "blank_count"),
        *min_max_metrics,
        null_unless_type("boolean", "true_count"),
    )


def coercion_loss_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count non-blank values that become null in each coerced string column, and report the most frequent one."""
    warehouse = Warehouse.from_parquet(spark, data_dir)
    unpivoted_dfs = []
    for entity in ROUTED_ENTITIES:
        trimmed_df = warehouse[entity.source].selectExpr(
            *(f"{trim_to_null(name)} AS {name}" for name in entity.typed_text)
        )
        stack_args = ", ".join(
            f"'{name}', {name} IS NULL, IF({COERCERS[target_type](name, 'string')} IS NULL, {name}, NULL)"
            for name, target_type in entity.typed_text.items()
        )
        stack_expr = f"stack({len(entity.typed_text)}, {stack_args}) AS (column_name, is_missing, lost_text)"
        unpivoted_dfs.append(
            with_entity_label(trimmed_df.selectExpr(stack_expr), entity)
        )
    counts_df = (
        union_all(unpivoted_dfs)
        .groupBy("table_name", "column_name", "is_missing", "lost_text")
        .count()
    )
    # Add a zero-count row per column so that it still appears in the report when its table is empty.
    row_literals = (
        f"('{entity.name}', '{name}')"
        for entity in ROUTED_ENTITIES
        for name in entity.typed_text
    )
    zero_counts_df = spark.sql(
        f"SELECT *, true, CAST(NULL AS STRING), 0L FROM VALUES {', '.join(row_literals)}"
    )
    return (
        counts_df.union(zero_counts_df)
        .groupBy("table_name", "column_name")
        .agg(
            F.expr("sum(IF(is_missing, count, 0)) AS missing"),
            F.expr(
                "sum(IF(NOT is_missing AND lost_text IS NULL, count, 0)) AS converted"
            ),
            F.expr("sum(IF(lost_text IS NULL, 0, count)) AS lost"),
            F.expr(
                "min(IF(lost_text IS NULL, NULL, struct(-count, lost_text))).lost_text AS top_lost_value"
            ),
            F.expr("max(IF(lost_text IS NULL, 0, count)) AS top_lost_count"),
        )
    )


def completeness_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each column's null rate among a month's new projects with the preceding three months.

    A column has drifted if the rates differ by more than 20 percentage points and both samples are large enough.
    """
    history_df = scan_source(spark, data_dir, PROJECT.source)
    columns = [
        name for name in history_df.columns if name not in (PROJECT.key, CREATED)
    ]
    null_flags = pack_flags([f"{quoted(name)} IS NULL" for name in columns])
    projects_df = latest_derived(
        history_df, PROJECT.key, {"month_start": month_of(CREATED), "flags": null_flags}
    )
    monthly_df = count_flags(
        projects_df.filter("month_start IS NOT NULL"), ["month_start"], columns
    )
    monthly_df = monthly_df.withColumnsRenamed(
        {"flag": "column_name", "rows": "projects", "raised": "nulls"}
    )
    baseline_window = (
        f"OVER (PARTITION BY column_name ORDER BY {month_number('month_start')}"
        f" RANGE BETWEEN {DRIFT_BASELINE_MONTHS} PRECEDING AND 1 PRECEDING)"
    )
    with_baseline_df = monthly_df.selectExpr(
        "*",
        f"sum(nulls) {baseline_window} AS baseline_nulls",
        f"sum(projects) {baseline_window} AS baseline_projects",
    )
    # Cross-multiply the rates as decimals so that a difference of exactly 0.2 is not flagged as drift.
    diff_expr = "abs(CAST(nulls AS DECIMAL(17)) * baseline_projects - CAST(baseline_nulls AS DECIMAL(17)) * projects)"
    drift_condition = (
        f"least(projects, coalesce(baseline_projects, 0)) >= {DRIFT_MIN_PROJECTS}"
        f" AND 5 * {diff_expr} > CAST(projects AS DECIMAL(17)) * baseline_projects"
    )
    return with_baseline_df.selectExpr(
        "month_start",
        "column_name",
        "projects",
        "nulls / projects AS null_share",
        "baseline_nulls / baseline_projects AS baseline_share",
        f"{drift_condition} AS drifted",
    )
