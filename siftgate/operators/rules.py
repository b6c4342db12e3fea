"""Runs the data stewards' SQL rules against staged rows.

A rule returns a `recordcount` for each record: 0 if it passes, above 0 if it fails, null if the outcome is unknown.
Passing results are needed too, because they clear earlier failures from the ledger.
"""

import logging
import re
from collections.abc import Mapping, Sequence
from functools import partial
from itertools import batched

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from siftgate.concurrency import run_in_parallel
from siftgate.errors import RuleError
from siftgate.functions.coercion import INTEGRAL_TYPES
from siftgate.functions.sqltext import quoted
from siftgate.operators.frames import union_all
from siftgate.operators.selection import CHANGED, REPROCESSED
from siftgate.sources.catalog import SqlRule
from siftgate.sources.files import materialize

log = logging.getLogger(__name__)

RESULT_COLUMNS = ("uid", "rule_id", "recordcount", "recordstatus")
RULES_PER_PLAN = 200

_ROW_BY_ROW_OPERATORS = {
    "Scan",
    "BatchScan",
    "ColumnarToRow",
    "Filter",
    "Project",
    "Union",
}
_COUNT_ALL = r"\bcount\s*\(\s*\*\s*\)"
_GROUP_SIZE = re.compile(
    rf"{_COUNT_ALL}\s*over\s*\(\s*partition\s+by\s+([a-z]\w*(?:\s*,\s*[a-z]\w*)*)\s*\)",
    re.I,
)


def run_sql_rules(
    staging: Mapping[str, DataFrame], rules: Sequence[SqlRule]
) -> DataFrame:
    """Run the rules against the named staging tables and union the results. `position` is the rule's list index.

    Each rule runs as a subquery, so it cannot be a command. A `RuleError` names any rule that does not return the
    result columns with integral `uid` and `recordcount`. Long lists run in batches to keep each query plan small.
    """
    spark = next(iter(staging.values())).sparkSession
    results = run_in_parallel(
        spark,
        *(partial(_run_sql_rule, staging, rule, i) for i, rule in enumerate(rules)),
    )
    if len(results) <= RULES_PER_PLAN:
        return union_all(results)
    return union_all(
        materialize(union_all(batch), "rule-results")
        for batch in batched(results, RULES_PER_PLAN)
    )


def drop_context_results(results: DataFrame) -> DataFrame:
    """Drop results for context rows. This runs after the rules so that they can still compare against those rows."""
    return results.filter(F.col("recordstatus").isin(CHANGED, REPROCESSED))


def is_row_level(results: DataFrame) -> bool:
    """Return whether each result depends on a single staged row, with no join, window, aggregation or subquery."""
    plan = results.sparkSession.sql(
        "EXPLAIN FORMATTED SELECT * FROM {results}", results=results
    ).first()[0]
    operators = set(re.findall(r"^\(\d+\) (\w+)", plan, flags=re.MULTILINE))
    return (
        bool(operators)
        and operators <= _ROW_BY_ROW_OPERATORS
        and "Subquery" not in plan
    )


def rewrite_window_count_as_join(sql: str, view_name: str) -> str:
    """Rewrite a uniqueness rule's `COUNT(*) OVER (PARTITION BY ...)` as a join to grouped counts.

    The window would send all rows with a skewed value, such as a placeholder code, to one task. Only a simple
    `SELECT ... FROM <view>` with one such count is rewritten, where the two forms are guaranteed to be equivalent.
    """
    select_match = re.fullmatch(
        rf"\s*select\s(.*)\sfrom\s+{re.escape(view_name)}\s*", sql, flags=re.I | re.S
    )
    if not select_match or len(parts := _GROUP_SIZE.split(select_match[1])) != 3:
        return sql
    prefix, columns, suffix = parts
    if prefix.count("'") % 2 or re.search(
        r"\b(select|from)\b|--|[*\"`\\]", f"{prefix} {suffix}", flags=re.I
    ):
        return sql
    # Join on structs so that null keys match each other, as they do in a window partition.
    counts = f"SELECT struct({columns}) AS _group, count(*) AS _group_size FROM {view_name} GROUP BY {columns}"
    return f"SELECT {prefix} _group_size {suffix} FROM {view_name} LEFT JOIN ({counts}) ON struct({columns}) = _group"


def _run_sql_rule(
    staging: Mapping[str, DataFrame], rule: SqlRule, position: int
) -> DataFrame:
    tables = {
        name: df for name, df in staging.items() if rule.may_read(name)
    } or staging
    sql = rule.sql
    for name in tables:
        sql = rewrite_window_count_as_join(sql, name)
    if re.search(r"\)\s*over\b", sql, flags=re.I):
        log.warning(
            "Rule %s has a window, which puts all rows with one partition value into one task",
            rule.name,
        )

    ctes = ", ".join(f"{quoted(name)} AS (SELECT * FROM {{{name}}})" for name in tables)
    escaped_sql = sql.replace("{", "{{").replace("}", "}}")
    error_prefix = f"rule {rule.name} must be a query for {', '.join(RESULT_COLUMNS)}"
    try:
        spark = next(iter(tables.values())).sparkSession
        results = spark.sql(
            f"WITH {ctes} SELECT {', '.join(RESULT_COLUMNS)} FROM (\n{escaped_sql}\n)",
            **tables,
        )
    except AnalysisException as error:
        raise RuleError(
            f"{error_prefix}: {error.getMessage().strip().splitlines()[0]}"
        ) from error
    for name, (_, dtype) in zip(RESULT_COLUMNS, results.dtypes):
        if dtype not in (
            INTEGRAL_TYPES if name in ("uid", "recordcount") else ("string",)
        ):
            raise RuleError(f"{error_prefix}: {name} must not be {dtype}")
    return results.selectExpr(
        "bigint(uid) AS uid",
        "rule_id AS rule_id",
        "bigint(recordcount) AS recordcount",
        "recordstatus AS recordstatus",
        f"{position} AS position",
    )
