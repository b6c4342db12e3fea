"""Built-in rules as Column expressions. Each computes a row's `recordcount`: 0 if it passes, positive if it fails."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def run_column_rules(df: DataFrame, key: str, rules: Mapping[str, Column]) -> DataFrame:
    """Evaluate rule expressions, keyed by rule id, in a single pass over the data."""
    results = [
        F.struct(
            F.lit(rule_id).alias("rule_id"),
            recordcount.cast("bigint").alias("recordcount"),
        )
        for rule_id, recordcount in rules.items()
    ]
    return df.select(F.col(key).alias("uid"), F.inline(F.array(*results)))


def fails_if(condition: Column) -> Column:
    """Build a rule that fails where the condition is true. A null condition passes."""
    return F.when(condition, 1).otherwise(0)


def rule_unique() -> Column:
    """Fail once for each stored row with a duplicate key. Requires the `duplicatedcount` column."""
    return F.col("duplicatedcount")


def rule_not_null(column: str) -> Column:
    """Fail if the value is null."""
    return fails_if(F.col(column).isNull())


def rule_non_negative(column: str) -> Column:
    """Fail if the value is negative."""
    return fails_if(F.col(column) < 0)


def rule_reference_exists(foreign_key: str, matched_key: str) -> Column:
    """Fail if a non-null foreign key has no match in the lookup join."""
    return fails_if(F.col(foreign_key).isNotNull() & F.col(matched_key).isNull())


def rule_cross_table(column: str, lookup_prefix: str, lookup_key: str) -> Column:
    """Fail if the lookup matched a row with a different value in the same column, using null-safe equality."""
    is_matched = F.col(f"{lookup_prefix}_{lookup_key}").isNotNull()
    return fails_if(
        is_matched & ~F.col(column).eqNullSafe(F.col(f"{lookup_prefix}_{column}"))
    )
