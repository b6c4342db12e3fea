"""Reads the data stewards' SQL rules from exported rule catalog pages, along with the rule metadata."""

import logging
import re
from collections import Counter
from collections.abc import Iterable
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from siftgate.errors import RuleError
from siftgate.functions.sqltext import literal
from siftgate.functions.text import trim_whitespace
from siftgate.operators.frames import broadcast_if_small

log = logging.getLogger(__name__)

LIVE_PREFIX = "dq.main.staging."
SANDBOX_PREFIX = "dq.main.sandbox."
USABLE = "usable"
NO_SQL = "no_sql"
NO_MARKERS = "no_markers"

# The parameter that holds a test case's SQL, and the comment markers that delimit the part to execute.
SQL_PARAMETER = "sqlExpression"
CORE_START = "/*__DQ_CORE_START__*/"
CORE_END = "/*__DQ_CORE_END__*/"

_CORE = literal(f"(?s){re.escape(CORE_START)}(.*?){re.escape(CORE_END)}")


@dataclass(frozen=True)
class SqlRule:
    """A test case with usable SQL. `rule_id` is the id declared in that SQL, if any."""

    name: str | None
    sql: str
    rule_id: str | None = None

    def may_read(self, table: str) -> bool:
        """Return whether the rule's SQL contains the table name."""
        return table in self.sql.lower()


def scan_rule_reference(
    reference_df: DataFrame, row_count: int | None = None
) -> DataFrame:
    """Select each rule's dataset, business rule and message, with a broadcast hint unless the table is too large.

    Results have few distinct rule ids, so shuffling on that key would leave only a few tasks with work.
    """
    return broadcast_if_small(
        reference_df.select(
            "rule_id", "dataset_id", "business_rule_id", "invalid_condition"
        ),
        row_count,
    )


def scan_rule_catalog(pages: DataFrame) -> DataFrame:
    """Return one row per test case, with the value of its first SQL parameter. Malformed pages are skipped."""
    # Spark ignores trailing content after a JSON value. Inside an array, it becomes a parse error or a second element.
    wrapped_json = F.concat(F.lit("["), "page_json", F.lit("]"))
    values = F.from_json(
        wrapped_json,
        "ARRAY<STRUCT<data: ARRAY<STRING>>>",
        {"allowSingleQuotes": "false"},
    )
    page = F.when(F.size(values) == 1, values[0])
    cases = pages.select(
        "page_id", "table_fqn", F.posexplode(page["data"]).alias("place", "case_json")
    )
    # Parse each nesting level separately, so that one malformed case does not drop the rest of its page.
    case = F.from_json("case_json", "name STRING, parameterValues ARRAY<STRING>")
    parameters = F.transform(
        case["parameterValues"],
        lambda text: F.from_json(text, "name STRING, value STRING"),
    )
    sql_parameter = F.get(
        F.filter(parameters, lambda parameter: parameter["name"] == SQL_PARAMETER), 0
    )
    return cases.select(
        "page_id",
        (F.col("place") + 1).alias("case_no"),
        "table_fqn",
        case["name"].alias("case_name"),
        sql_parameter["value"].alias("case_sql"),
    )


def extract_rule_cores(cases: DataFrame) -> DataFrame:
    """Replace `case_sql` with its first marker-delimited section, `core_sql`, and the extraction status, `outcome`."""
    outcome_expr = (
        f"CASE WHEN coalesce(case_sql, '') = '' THEN '{NO_SQL}'"
        f" WHEN case_sql RLIKE {_CORE} THEN '{USABLE}' ELSE '{NO_MARKERS}' END"
    )
    core_expr = f"CASE WHEN case_sql RLIKE {_CORE} THEN {trim_whitespace(f'regexp_extract(case_sql, {_CORE})')} END"
    return cases.withColumns(
        {"outcome": F.expr(outcome_expr), "core_sql": F.expr(core_expr)}
    ).drop("case_sql")


def with_stated_rule_id(rules_df: DataFrame) -> DataFrame:
    """Add `rule_id`: the string literal immediately before the first ' AS rule_id', or null."""
    sql_prefix = F.substring_index("core_sql", " AS rule_id", 1)
    rule_id_pattern = r"'([^']*)'\z"
    has_rule_id = F.col("core_sql").contains(" AS rule_id") & sql_prefix.rlike(
        rule_id_pattern
    )
    return rules_df.withColumn(
        "rule_id", F.when(has_rule_id, F.regexp_extract(sql_prefix, rule_id_pattern, 1))
    )


def warn_about_unmarked(rules_df: DataFrame) -> None:
    """Log a warning for each test case that is skipped because its SQL has no core markers."""
    for case in (
        rules_df.filter(F.col("outcome") == NO_MARKERS)
        .select("table_fqn", "case_name")
        .toLocalIterator()
    ):
        _warn_unmarked(case.table_fqn, case.case_name)


def load_rules(
    pages: DataFrame, table_name: str, drafts: DataFrame | None = None
) -> list[SqlRule]:
    """Load an entity's live rules, then its approved `drafts`. Raise if there are none, as nothing would be checked."""
    rules = read_rules(pages, LIVE_PREFIX + table_name)
    if drafts is not None:
        rules += read_rules(drafts.filter("approved"), SANDBOX_PREFIX + table_name)
    if not rules:
        raise RuleError(f"the catalog has no usable rule for {LIVE_PREFIX}{table_name}")
    require_distinct_stated_ids(rules)
    return rules


def read_rules(pages: DataFrame, table_fqn: str) -> list[SqlRule]:
    """Return the usable rules from all pages of one table, in catalog order."""
    rules_df = extract_rule_cores(
        scan_rule_catalog(pages.filter(F.col("table_fqn") == table_fqn))
    )
    cases = sorted(
        with_stated_rule_id(rules_df).collect(),
        key=lambda case: (case.page_id, case.case_no),
    )
    for case in cases:
        if case.outcome == NO_MARKERS:
            _warn_unmarked(table_fqn, case.case_name)
    return [
        SqlRule(case.case_name, case.core_sql, case.rule_id)
        for case in cases
        if case.outcome == USABLE
    ]


def require_distinct_stated_ids(rules: Iterable[SqlRule]) -> None:
    """Raise if two rules declare the same id, which would make their ledger entries collide."""
    id_counts = Counter(rule.rule_id for rule in rules if rule.rule_id is not None)
    if duplicate_ids := sorted(
        rule_id for rule_id, count in id_counts.items() if count > 1
    ):
        raise RuleError(f"several rules share the id {', '.join(duplicate_ids)}")


def _warn_unmarked(table_fqn: str, case_name: str | None) -> None:
    log.warning(
        "Skipping test case %s of %s: its SQL has no core markers", case_name, table_fqn
    )
