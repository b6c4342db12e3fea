"""Aggregates rule results into a pass/fail verdict per record and routes records accordingly."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from siftgate.errors import KeyViolationError, RuleError
from siftgate.operators.selection import CHANGED, REPROCESSED

GOOD = "good"
BAD = "bad"
BUSINESS_RULE = ("dataset_id", "business_rule_id")


def join_rule_metadata(results: DataFrame, rule_reference: DataFrame) -> DataFrame:
    """Add each rule's dataset, business rule and message, keeping results with no match in the rule reference."""
    # With a single rule, `rule_id` is a literal and constant folding would remove the join key. `stack` prevents that.
    keyed_df = results.selectExpr("* EXCEPT (rule_id)", "stack(1, rule_id) AS rule_id")
    return keyed_df.join(rule_reference, "rule_id", "left")


def aggregate_record_verdicts(
    results: DataFrame, rule_reference: DataFrame
) -> DataFrame:
    """Combine rule results into one verdict row per record in a single aggregation.

    `flag` is true if the record's `recordcount` values sum to 0. The `results` column lists its per-rule results,
    and `received` is their count before deduplication.
    """
    result_struct = F.struct("position", "rule_id", "recordcount")
    # Repartition first: each rule's results come from separate tasks, so map-side aggregation would combine nothing.
    enriched_df = join_rule_metadata(results.repartition("uid"), rule_reference)
    return enriched_df.groupBy("uid").agg(
        (_total_count() == 0).alias("flag"),
        _record_status(),
        error_descriptions(),
        F.sort_array(F.collect_set(result_struct)).alias("results"),
        F.count("*").alias("received"),
    )


def error_descriptions() -> Column:
    """Concatenate a record's distinct failure messages in rule order, using the rule id when there is no message."""
    failure = F.struct(
        "position", F.coalesce("invalid_condition", "rule_id").alias("message")
    )
    messages = F.sort_array(F.collect_set(F.when(F.col("recordcount") > 0, failure)))[
        "message"
    ]
    return F.array_join(F.array_distinct(messages), ", ").alias("errordescriptions")


def require_sound_results(verdicts: DataFrame) -> None:
    """Raise if several rules share an id, or if a result has a null or duplicate (`uid`, `rule_id`) key."""
    has_valid_keys = "uid IS NOT NULL AND received = size(array_distinct(array_compact(results.rule_id)))"
    results = verdicts.selectExpr(
        "uid", f"{has_valid_keys} AS is_sound", "inline(results)"
    )
    rule_checks = results.groupBy("rule_id").agg(
        F.expr("min(position) <> max(position) AS is_shared"),
        F.expr("bool_and(is_sound) AS is_sound"),
        F.expr("min(uid) FILTER (WHERE NOT is_sound) AS uid"),
    )
    if (
        violation := rule_checks.filter("is_shared OR NOT is_sound")
        .orderBy(F.desc("is_shared"), "rule_id")
        .first()
    ):
        if violation.is_shared:
            raise RuleError(f"several rules share the id {violation.rule_id}")
        raise KeyViolationError(
            f"rule results must have unique, non-null keys, but those of uid={violation.uid} do not"
        )


def aggregate_business_rule_verdicts(results: DataFrame) -> DataFrame:
    """Compute `failed` for each record and business rule. A business rule is a group of SQL rules."""
    return results.groupBy(*BUSINESS_RULE, "uid").agg(
        (_total_count() > 0).alias("failed"), _record_status()
    )


def join_verdict(staged_df: DataFrame, key: str, verdicts: DataFrame) -> DataFrame:
    """Inner-join staged rows to their verdicts, adding `flag` and `errordescriptions`."""
    return staged_df.join(
        verdicts.select(F.col("uid").alias(key), "flag", "errordescriptions"), key
    )


def route(staged_df: DataFrame, key: str, verdicts: DataFrame) -> DataFrame:
    """Join staged rows to their verdicts and set `routed_to` to `GOOD` or `BAD`. Rows with no verdict are dropped."""
    return join_verdict(staged_df, key, verdicts).withColumn(
        "routed_to", F.expr(f"IF(flag, '{GOOD}', '{BAD}')")
    )


def _total_count() -> Column:
    return F.coalesce(F.sum("recordcount"), F.lit(0))


def _record_status() -> Column:
    """Aggregate to one status per record. `bool_or` allows hash aggregation; `min` on a string would force a sort."""
    return F.expr(
        f"IF(bool_or(recordstatus = '{CHANGED}'), '{CHANGED}', '{REPROCESSED}') AS recordstatus"
    )
