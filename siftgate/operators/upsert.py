"""Key-based upserts that return a table's new contents as a list of DataFrames."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from siftgate.errors import KeyViolationError
from siftgate.functions.sqltext import quoted
from siftgate.operators.frames import hint_sort_merge

LEDGER_KEY = ("uid", "rule_id")


def require_unique_keys(rows: DataFrame, key: Sequence[str], what: str) -> None:
    """Raise `KeyViolationError` on null or duplicate keys, which would make an upsert ambiguous."""
    is_violation = " OR ".join(
        ["_rows > 1", *(f"{quoted(name)} IS NULL" for name in key)]
    )
    key_counts = rows.groupBy(*key).agg(F.count("*").alias("_rows"))
    if violation := key_counts.filter(is_violation).orderBy(*key).first():
        values = ", ".join(f"{name}={violation[name]}" for name in key)
        raise KeyViolationError(
            f"{what} must have unique, non-null keys: {values} is on {violation['_rows']} row(s)"
        )


def upsert(
    target_parts: Sequence[DataFrame], updates: DataFrame, key: Sequence[str]
) -> list[DataFrame]:
    """Insert or replace whole rows by key and return the resulting table parts."""
    return [*exclude_keys(target_parts, hint_sort_merge(updates).select(*key)), updates]


def exclude_keys(target_parts: Sequence[DataFrame], keys: DataFrame) -> list[DataFrame]:
    """Anti-join each table part against `keys` to remove the matching rows."""
    return [part.join(keys, keys.columns, "left_anti") for part in target_parts]


def upsert_rule_ledger(
    ledger: Sequence[DataFrame], results: DataFrame, id_range: tuple[str, str]
) -> list[DataFrame]:
    """Upsert all rule results into the ledger, including passing and unknown ones.

    `id_range` is the minimum and maximum rule id in `results`. Entries outside it pass through without a shuffle.
    """
    in_range = F.col("rule_id").between(*id_range)
    merged = upsert(
        [part.filter(in_range) for part in ledger],
        results.select(*LEDGER_KEY, "recordcount"),
        LEDGER_KEY,
    )
    return [*merged, *(part.filter(~in_range.eqNullSafe(True)) for part in ledger)]
